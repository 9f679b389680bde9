"""Divergence of sources against plain Python over small made-up rows."""

import collections
import random
import re

import numpy as np
import pytest

from spikewatch.llm import source_divergence as sd

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
WHOLE = 1_000_000_000


def made_up_rows():
    """Sources of several languages, one with most rows, one without terms, and nulls in every column."""
    pick = random.Random(6)
    vocabulary = [a + b for a in "klmnÉß" for b in ("a", "O", "us", "-", "\U0001f600")]
    rows = [
        (pick.choice(["en", "de"]), pick.choice(["hot"] * 6 + ["a", "b", "é", "Z"]), " ".join(pick.choices(vocabulary, k=pick.randrange(30))), i)
        for i in range(200)
    ]
    return rows + [("en", "silent", None, 1), ("en", None, "Ka ka!", 1), (None, None, None, 1), (None, "b", "alone", 1), ("en", "a", rows[0][2], 1)] * 2


def expected(rows, documents, listed):
    found, held = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for lang, source, text, _ in rows:
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        found[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    out = set()
    value = lambda p, q: (p - q) * (p - q) // q
    for lang, documents_of in held.items():
        kept = [t for t, n in documents_of.items() if n >= documents]
        own = {s: c for (of, s), c in found.items() if of == lang}
        share = lambda c: {t: 1 + WHOLE * (c[t] + 1) // (sum(c[k] for k in kept) + len(kept)) for t in kept}
        shares, whole = {s: share(c) for s, c in own.items()}, share(sum(own.values(), collections.Counter()))
        for s, p in shares.items():
            pairs = [(o, sum(value(p[t], q[t]) for t in kept)) for o, q in shares.items() if o != s]
            terms = [(t, value(p[t], whole[t])) for t in kept if own[s][t] and p[t] > whole[t]]
            for part, items, last in (("pair", pairs, None), ("term", terms, listed)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                out |= {(lang, s, part, item, v, k + 1) for k, (item, v) in enumerate(items[:last])}
    return out


@pytest.mark.parametrize(("block", "bundle"), [(1 << 16, 8), (7, 2)])
def test_divergence_equals_plain_python(spark, monkeypatch, block, bundle):
    # Few terms in a block and few sources in a bundle send every pair through several tasks.
    monkeypatch.setattr(sd, "BLOCK", block)
    monkeypatch.setattr(sd, "BUNDLE", bundle)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "lang string, source string, text string, n long").repartition(3)
    got = sd.divergence(docs, listed=5).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == expected(rows, 3, 5)


def test_no_common_terms_and_empty_table(spark):
    docs = spark.createDataFrame([("en", "a", "one"), ("en", "b", "two"), ("de", "c", "")], "lang string, source string, text string")
    assert sorted(map(tuple, sd.divergence(docs).collect())) == [("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]
    assert sd.divergence(docs.limit(0)).count() == 0


def test_shares_stay_exact_beyond_64_bits():
    counts, total = [0, 1, 10**12, 10**15 - 1], 10**15
    assert sd.shares(np.array(counts), total).tolist() == [1 + WHOLE * (c + 1) // total for c in counts]

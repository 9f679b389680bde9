"""Spelling variants against a comparison of all pairs, over made-up words."""

import collections
import random

import pytest

from spikewatch.llm import spelling_variants as sv


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a != b and (a[k + 1 :] == b[k + 1 :] if len(a) == len(b) else a[k:] == b[k + 1 :])


def expected(counts, commoner=5):
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= commoner * counts[w]:
            form[w] = best
    rows = set()
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, n, len(near[w]), counts.get(form.get(w))))
    return rows


@pytest.fixture(scope="module")
def counts():
    """Made-up words: dense neighbourhoods, letters outside ASCII, chains of forms, ties, and words of many letters."""
    pick = random.Random(4)
    words = {"".join(pick.choice("abé") for _ in range(pick.randrange(6, 9))) for _ in range(250)}
    out = {w: pick.choice([5, 6, 30, 31, 160]) for w in sorted(words)}
    long = "".join(pick.choice("klmnop") for _ in range(300))
    out |= {"chained": 5, "chaines": 25, "chaises": 125, "thaises": 625, long: 50, "x" + long: 5, long + "y": 6, long[:150] + long[151:]: 7}
    return out | {"qqqqqq": 5, "qqqqqqq": 25, "rqqqqq": 25}


def test_variants_equal_a_comparison_of_all_pairs(spark, counts):
    rows = [(w, "x") for w, n in counts.items() for _ in range(n)] + [("rarely", "x")] * 4 + [("short", "x")] * 9 + [(None, "x")] * 9
    found = sv.spelling_variants(spark.createDataFrame(rows, "word string, n string").repartition(3)).collect()
    assert len(found) == len(counts) and {tuple(r) for r in found} == expected(counts)
    roots = {r["word"]: r["root"] for r in found}
    assert roots["chained"] == "thaises" and roots["qqqqqq"] == "qqqqqqq"


def test_each_pair_is_found_once(spark, counts):
    words = spark.createDataFrame([(w,) for w in counts], "word string")
    pairs = [frozenset(r) for r in sv.neighbours(words).collect()]
    assert collections.Counter(pairs) == collections.Counter(
        frozenset((a, b)) for a in counts for b in counts if a < b and one_edit_apart(a, b)
    )


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Élan ÉTUDES x1abcdefg, Naïveté\nnaiveté", "w"), (2, None, "w"), (2, "", "w"), (None, "Lettered", "w")], "doc_id long, text string, word string")
    got = sorted(r["word"] for r in sv.word_occurrences(docs).collect())
    assert got == sorted(["Études", "abcdefg", "naïveté", "naiveté", "lettered"])


def test_empty_table(spark):
    assert sv.spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_no_table_is_gathered_to_be_broadcast(spark, monkeypatch):
    """However small the tables look on disk."""
    plans = []
    saved = sv.saved

    def noted(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return saved(df, name)

    monkeypatch.setattr(sv, "saved", noted)
    found = sv.spelling_variants(spark.createDataFrame([("letters",)] * 30 + [("leters",)] * 5, "word string"))
    plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert {(r["word"], r["form"]) for r in found.collect()} == {("letters", None), ("leters", "letters")}
    assert any("SortMergeJoin" in plan for plan in plans) and not any("Broadcast" in plan for plan in plans)

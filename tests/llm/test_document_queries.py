"""The queries over a folder of tables, every column and digest against plain Python, on small made-up documents."""

import base64
import collections
import hashlib
import os
import random
import re

import pytest
import tiktoken

from spikewatch.llm import byte_bpe, line_dedup, near_texts, passage_index, repeated_passages, secret_scan

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

sha = lambda text: hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def prose(seed, n):
    pick = random.Random(seed)
    return [pick.choice("abcdÉ") + pick.choice("aeiou") + str(pick.randrange(30)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    shared = prose(1, 60)
    near = prose(2, 200)
    # Credentials below are made up for the test.
    secrets = (
        "PassWord = 'hunter2hunter2' and api_key: abc, token=short1\n"
        "é AKIA" + "ABCDEFGH12345678 deadbeefdeadbeefdeadbeef0 secret:\"x/y+z=12\""
    )
    return {
        3: " ".join(prose(3, 30) + shared + prose(4, 25)), 4: "\n".join(prose(5, 8) + shared[:40]), 5: " ".join(near), 6: " ".join([*near[:120], "New", *near[121:]]),
        7: None, 8: "", 9: " \t\n", 10: "One", 11: "y " * 80, 12: secrets, 13: "naïve \U0001f600\r\n  12345's  \x00tail ", 14: " ".join(near), 15: "a b c",
    }


@pytest.fixture(scope="module")
def items():
    return {1: " ".join(prose(1, 60)[5:30]).upper(), 2: "ONE!", 3: None, 10: " ".join(prose(1, 60)[20:34]), 4: "...", 5: "a, b, c"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, texts, items):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(list(items.items()), "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_repeated_passages(spark, folder, texts):
    words = {i: SPACED.findall(t or "") for i, t in texts.items()}
    seen = collections.Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    want = set()
    for i, w in words.items():
        gone = {j for k in range(len(w) - 34) if seen[tuple(w[k : k + 35])] > 1 for j in range(k, k + 35)}
        want.add((i, len(w), len(gone), sha(" ".join(x for j, x in enumerate(w) if j not in gone))))
    got = repeated_passages.documents_without_repeats(spark, folder).select("doc_id", "n_words", "n_removed", "kept_sha256")
    assert {tuple(r) for r in got.collect()} == want


def test_contaminated_documents(spark, folder, texts, items):
    phrases = {}
    for item, text in items.items():
        w = ALNUM.findall((text or "").translate(LOWER))
        phrases[item] = [w[k : k + 13] for k in range(max(len(w) - 12, 1))] if w else []
    want = set()
    for i, text in texts.items():
        w = ALNUM.findall((text or "").translate(LOWER))
        hit, found = set(), set()
        for item, of in phrases.items():
            for p in of:
                for k in range(len(w) - len(p) + 1):
                    if w[k : k + len(p)] == p:
                        hit.update(range(k, k + len(p)))
                        found.add(str(item))
        want.add((i, len(w), len(hit), len(found), sha(",".join(sorted(found))), bool(hit) and 20 * len(hit) >= len(w)))
    got = passage_index.contaminated_documents(spark, folder).select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert {tuple(r) for r in got.collect()} == want and any(r[3] > 1 for r in want)


def test_secrets(spark, folder, texts):
    assign = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
    kinds = (("assign", assign, 6), ("access", re.compile("AKIA[A-Z0-9]+"), 20), ("hex", re.compile("[0-9a-f]+"), 24))
    want = {}
    for i, text in texts.items():
        spans = [(m.start(), n, name, m.end()) for n, (name, p, least) in enumerate(kinds) for m in p.finditer(text or "") if len(m[m.lastindex or 0]) >= least]
        count = collections.Counter(s[2] for s in spans)
        want[i] = (count["assign"], count["access"], count["hex"], sha(",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(spans))))
    got = {r["doc_id"]: r for r in secret_scan.documents_with_secrets(spark, folder).collect()}
    assert {i: (r["n_assign"], r["n_access"], r["n_hex"], r["base_sha256"]) for i, r in got.items()} == want
    assert want[12][:3] == (3, 1, 1)
    base = [s for s in got[12]["spans"].split(",") if s.split(":")[0] in ("assign", "access", "hex")]
    assert sha(",".join(base)) == want[12][3]


def test_byte_bpe_equals_tiktoken(spark, folder, texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    want = set()
    for i, text in texts.items():
        ids = library.encode_ordinary(text or "")
        want.add((i, len(ids), sha(" ".join(map(str, ids))), sha(library.decode_bytes(ids))))
    assert {tuple(r) for r in byte_bpe.encoded_documents(spark, folder).collect()} == want


def test_near_duplicates(spark, folder, texts):
    sets = {}
    for i, text in texts.items():
        w = SPACED.findall((text or "").translate(LOWER))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = near_texts.near_duplicate_documents(spark, folder).select("doc_id", "n_shingles", "component_id", "kept")
    assert {tuple(r) for r in got.collect()} == {(i, len(sets[i]), root[i], root[i] == i) for i in sets}
    assert root[14] == root[6] == 5


def test_repeated_lines_whatever_the_columns_are_called(spark):
    """Rows that repeat an id count as one document; columns may have the names that joins like to use."""
    block = "one line\r\n  another line \n\nthe third\nthe fourth"
    rows = [(1, f"start\n{block}\nend", 5, "x"), (2, f"{block}\nown words", 6, "y"), (2, f"{block}\nown words", 6, "y"), (3, None, 7, "z"), (4, "", 8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _doc long, _later string")
    got = sorted(map(tuple, line_dedup.drop_repeated_lines(docs).collect()), key=str)
    cut = (2, "own words", 6, "y", 5, 4)
    assert got == sorted([(*rows[0], 6, 0), cut, cut, (*rows[3], 0, 0), (*rows[4], 0, 0)], key=str)

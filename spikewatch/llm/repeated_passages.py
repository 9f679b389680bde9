"""Substring dedup: take out every passage that recurs anywhere in the corpus.

A passage recurs if it holds a window of ``WINDOW`` words that starts in more
than one place.  The work is cut into shards of documents and goes in steps:

1. Fingerprint: each window is stood for by the smallest code among its short
   phrases.  Equal windows have equal marks, so only marks that occur twice in the
   corpus can lie in recurring passages.  Marks are about a twentieth of all words.
2. Confirm: only windows with such a mark are counted by their own code.
3. Locate: each shard gets the windows that recur and occur in it, takes one
   example of each from its texts, joins neighbours to passages, and compiles them to
   an Aho-Corasick automaton over words.  All texts of the shard stream through it.

The automaton holds passages cut into blocks of half a window: whatever
window recurs holds a whole block, so no occurrence is missed, and each word of
a passage is stored once.  A shard's automaton is bounded by the shard's text,
and the number of shards grows with the corpus.
"""

from __future__ import annotations

import hashlib

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spikewatch.llm.tables import id_and_text, saved, table
from spikewatch.llm.words import Words, chunks, split_words

WINDOW = 35
#: Words of the phrases that mark windows.
PHRASE = 6
#: Bytes of text in a shard, about.
SHARD_BYTES = 1 << 20
#: Letters that the automaton's words are mapped to; words that share a letter are told apart afterwards.
LETTERS = 1_000_000

DIGEST = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string"


def _slide(values: np.ndarray, length: int, least: bool) -> np.ndarray:
    """Smallest (or largest) of each ``length`` consecutive values, at the first one's place."""
    best, out, span = (np.minimum if least else np.maximum), values.copy(), 1
    while span < length:
        step = min(span, length - span)
        out[:-step] = best(out[:-step], out[step:])
        span += step
    return out


def window_marks(words: Words, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The mark of every word's window (largest code where none starts), and whether a word starts a marking phrase."""
    none = np.uint64((1 << 64) - 1)
    codes = np.full(len(words.code), none)
    at, code = words.grams(PHRASE)
    codes[at] = np.minimum(code, none - np.uint64(1))
    left = np.repeat(words.first[1:], words.counts) - np.arange(len(codes))
    marks = np.where(left >= window, _slide(codes, window - PHRASE + 1, True), none)
    if not len(codes):
        return marks, np.zeros(0, dtype=bool)
    # A phrase marks some window if it is the largest of the marks of all windows that hold it.
    held = np.where(marks == none, np.uint64(0), marks)
    padded = np.concatenate([np.zeros(window - PHRASE, dtype=np.uint64), held])
    return marks, (_slide(padded, window - PHRASE + 1, False)[: len(codes)] == codes) & (codes != none)


def kept_texts(words: Words, keep: np.ndarray) -> list[bytes]:
    """Each text's kept words, joined by one blank."""
    data = np.append(words.data, np.uint8(32))
    edge = np.zeros(len(data) + 1, dtype=np.int8)
    start, end = words.start[keep], words.end[keep]
    ends_text = np.zeros(len(words.start), dtype=bool)
    ends_text[words.first[1:][words.counts > 0] - 1] = True
    blank = end[~ends_text[keep]]
    data[blank] = 32
    edge[start] += 1
    edge[end] -= 1
    inside = np.cumsum(edge[:-1]) > 0
    inside[blank] = True
    place = np.concatenate([[0], np.cumsum(inside)])
    out = data[inside].tobytes()
    bounds = np.append(words.start, len(words.data))[words.first]
    return [out[place[a] : place[b]].rstrip(b" ") for a, b in zip(bounds[:-1], bounds[1:])]


def _fingerprints(batches):
    for part in chunks(batches, "text"):
        words = split_words(part.column("text"))
        _, marking = window_marks(words)
        at = np.flatnonzero(marking)
        codes = np.zeros(len(words.code), dtype=np.uint64)
        places, grams = words.grams(PHRASE)
        codes[places] = grams
        lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(at, words.first).astype(np.int32)), pa.array(codes[at].view(np.int64)))
        digests = [hashlib.sha256(t).hexdigest() for t in kept_texts(words, np.ones(len(words.start), dtype=bool))]
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(words.counts), pa.array(digests, pa.string()), lists],
            ["doc_id", "n_words", "kept_sha256", "marks"],
        )


def _concat(tables: pa.Table, name: str) -> pa.Array:
    column = tables.column(name)
    return pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)


def _suspects(docs: pa.Table, marks: pa.Table) -> pa.Table:
    """The shard's documents with a window whose mark recurs, and the shard's windows of that kind, each once or twice."""
    recurring = np.sort(_concat(marks, "mark").to_numpy(zero_copy_only=False).view(np.uint64))
    words = split_words(_concat(docs, "text"))
    own, _ = window_marks(words)
    hit = np.isin(own, recurring) if len(recurring) else np.zeros(len(own), dtype=bool)
    at, code = words.grams(WINDOW)
    code, counts = np.unique(code[hit[at]], return_counts=True)
    touched = docs.column("doc_id").take(pa.array(np.unique(words.row[hit])))
    docs = docs.filter(pc.is_in(docs.column("doc_id"), value_set=touched)).select(["shard", "doc_id", "text"])
    once, twice = code[counts == 1].view(np.int64), code[counts > 1].view(np.int64)
    lists = [[once, twice], *[[[], []]] * (docs.num_rows - 1)][: docs.num_rows]
    return docs.append_column("once", pa.array([x[0] for x in lists], pa.list_(pa.int64()))).append_column(
        "twice", pa.array([x[1] for x in lists], pa.list_(pa.int64()))
    )


def compile_passages(words: Words, letters: np.ndarray, example: np.ndarray, window: int = WINDOW) -> ahocorasick.Automaton:
    """Automaton over the passages that the windows starting at ``example`` (ascending) make up."""
    block = (window + 1) // 2
    automaton = ahocorasick.Automaton()
    breaks = np.flatnonzero(np.diff(example) > 1) + 1
    for run in np.split(example, breaks):
        for at in range(int(run[0]), int(run[-1]) + window - block + 1, block):
            automaton.add_word(_string(letters[at : at + block]), True)
    automaton.make_automaton()
    return automaton


def _string(letters: np.ndarray) -> str:
    return letters.tobytes().decode("utf-32-le", "surrogatepass")


def _located(docs: pa.Table, windows: pa.Table) -> pa.Table:
    """Digest rows of the shard's suspects, without the words of recurring passages."""
    texts, recurring = _concat(docs, "text"), np.sort(_concat(windows, "code").to_numpy(zero_copy_only=False).view(np.uint64))
    words = split_words(texts)
    at, code = words.grams(WINDOW)
    remove = np.zeros(len(words.start) + 1, dtype=np.int64)
    if len(recurring) and len(at):
        window_of = np.full(len(words.start) + WINDOW, -1)
        window_of[at] = np.arange(len(at))
        slot = np.minimum(np.searchsorted(recurring, code), len(recurring) - 1)
        known = recurring[slot] == code
        _, first = np.unique(np.where(known, slot, -1), return_index=True)
        example = np.sort(first[known[first]])
    if len(recurring) and len(at) and len(example):
        letters = (np.unique(words.code, return_inverse=True)[1] % LETTERS + 1).astype("<u4")
        automaton = compile_passages(words, letters, at[example])
        block = (WINDOW + 1) // 2
        seeds = np.fromiter((end for end, _ in automaton.iter(_string(letters))), dtype=np.int64) - block + 1
        for back in range(WINDOW - block + 1):
            start = seeds - back
            start = start[start >= 0]
            start = start[window_of[start] >= 0]
            start = start[known[window_of[start]]]
            np.add.at(remove, start, 1)
            np.add.at(remove, start + WINDOW, -1)
    gone = np.cumsum(remove)[:-1] > 0
    total = np.concatenate([[0], np.cumsum(gone)])
    removed = total[words.first[1:]] - total[words.first[:-1]]
    kept = kept_texts(words, ~gone)
    return pa.table({
        "doc_id": docs.column("doc_id"),
        "n_words": words.counts,
        "n_removed": removed,
        "kept_sha256": pa.array([hashlib.sha256(t).hexdigest() for t in kept], pa.string()),
        "kept": pa.array([t.decode() if n else None for t, n in zip(kept, removed)], pa.string()),
    })


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per document, with the words left after all recurring passages are gone.

    Words are runs without white space.  ``kept`` is the text left, words joined by one blank, or null
    where nothing was removed; ``kept_sha256`` is the digest of the words left in either case.  A window
    recurs if its words also start anywhere else, in the same document too; all its occurrences go.
    Null and empty texts have no words.  Rows that repeat a ``doc_id`` count as documents of their own, and so
    lose what they share.
    """
    docs = id_and_text(docs)
    prints = saved(docs.mapInArrow(_fingerprints, "doc_id long, n_words long, kept_sha256 string, marks array<long>"), "fingerprints")
    n_words = prints.agg(F.sum("n_words")).first()[0] or 0
    shards = max(1, n_words * 6 // SHARD_BYTES)
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("shard")

    marks = prints.select(shard, F.explode("marks").alias("mark")).groupBy("mark", "shard").count()
    by_mark = Window.partitionBy("mark")
    recurring = marks.withColumn("n", F.sum("count").over(by_mark)).where("n > 1").select("shard", "mark")
    suspects = saved(
        docs.select(shard, "doc_id", "text").groupBy("shard").cogroup(recurring.groupBy("shard")).applyInArrow(
            _suspects, "shard int, doc_id long, text string, once array<long>, twice array<long>"
        ),
        "suspects",
    )
    windows = suspects.select("shard", F.explode("once").alias("code"), F.lit(1).alias("k")).unionAll(
        suspects.select("shard", F.explode("twice").alias("code"), F.lit(2).alias("k"))
    )
    confirmed = windows.withColumn("n", F.sum("k").over(Window.partitionBy("code"))).where("n > 1").select("shard", "code")
    found = suspects.select("shard", "doc_id", "text").groupBy("shard").cogroup(confirmed.groupBy("shard")).applyInArrow(_located, DIGEST)
    touched = suspects.select(F.col("doc_id").alias("id"))
    clean = prints.join(touched, F.col("doc_id").eqNullSafe(F.col("id")), "left_anti")
    return clean.select("doc_id", "n_words", F.lit(0).cast("long").alias("n_removed"), "kept_sha256", F.lit(None).cast("string").alias("kept")).unionAll(found)


def documents_without_repeats(spark, data_dir: str) -> DataFrame:
    """How many words each document loses with the recurring passages, and the digest of the rest."""
    return remove_repeated_passages(table(spark, data_dir, "documents")).select("doc_id", "n_words", "n_removed", "kept_sha256")

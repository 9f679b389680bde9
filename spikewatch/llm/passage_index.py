"""Benchmark decontamination with a positional inverted index of the training documents.

The index is cut by document: each row of it is a segment with the postings of
some documents, as in a search engine.  A segment is built where its texts are
read, so building shuffles nothing, and phrases are searched in every segment
on its own.  Within a segment, a phrase is sought where its rarest word stands; its
other words' postings then have to hold the places beside it.

The benchmark's phrases go to every task, so a large benchmark is searched in parts of
checked size (``QUERY_BYTES``), each against the same saved index.  The words that the
parts hit are put together by document before they are counted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.llm.tables import LARGE_ROWS, id_and_text, saved, table
from spikewatch.llm.words import ALNUM, Words, chunks, split_words

#: Words of the longest phrase; shorter items are one phrase.
PHRASE = 13
#: Bytes of benchmark text that one search may send to every task; a longer text is searched alone.
QUERY_BYTES = 16 << 20
#: Bytes of text in one segment of the index.
SEGMENT_BYTES = 4 << 20
#: Places that are compared with phrases at once.
PLACES = 1 << 20

SEGMENT = "doc_ids array<long>, sizes array<int>, terms array<long>, ends array<int>, places array<int>"


class Phrases(NamedTuple):
    """Distinct phrases and the items they come from."""

    terms: np.ndarray  #: sorted codes of all distinct words
    words: np.ndarray  #: words of the texts, as indexes into terms
    first: np.ndarray  #: first word of each phrase
    size: np.ndarray  #: number of words of each phrase
    items: np.ndarray  #: items of all phrases, one phrase after the other, as indexes into names
    ends: np.ndarray  #: end of each phrase's items
    names: list[str]  #: the items' ids as text

    def items_of(self, phrase: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every item of each given phrase, with the index of the phrase in ``phrase``."""
        start = np.where(phrase > 0, self.ends[phrase - 1], 0)
        row, at = _expand(start, self.ends[phrase])
        return row, self.items[at]


def _expand(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All whole numbers in each pair of bounds, with the index of the pair."""
    n = end - start
    row = np.repeat(np.arange(len(n)), n)
    return row, np.arange(len(row)) + (start - np.cumsum(n) + n)[row]


def phrases(item_ids: list, texts: list[str | None], size: int = PHRASE) -> Phrases:
    """Every run of ``size`` words of each text; a text of fewer words, but not none, is one phrase."""
    words = split_words(pa.array(texts, pa.string()), ALNUM, lower=True)
    names = sorted({str(i) for i in item_ids if i is not None})
    number = {name: k for k, name in enumerate(names)}
    item = np.array([-1 if i is None else number[str(i)] for i in item_ids], dtype=np.int64)
    row, first = _expand(words.first[:-1], words.first[:-1] + np.where(words.counts > 0, np.maximum(words.counts - size + 1, 1), 0))
    length = np.minimum(words.counts, size)[row]
    _, one, phrase = np.unique(words.runs(first, first + length), return_index=True, return_inverse=True)
    held = np.unique((phrase * (len(names) + 1) + item[row] + 1)) if len(row) else np.zeros(0, np.int64)
    held = held[held % (len(names) + 1) > 0]
    terms, place = np.unique(words.code, return_inverse=True)
    return Phrases(
        terms, place.astype(np.int32), first[one], length[one], held % (len(names) + 1) - 1,
        np.searchsorted(held // (len(names) + 1), np.arange(len(one)), side="right"), names,
    )


def postings(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct terms, the end of each one's list, and all places, ascending within a term."""
    at = np.argsort(words.code, kind="stable")
    terms, starts = np.unique(words.code[at], return_index=True)
    return terms, np.append(starts[1:], len(at))[: len(terms)], at


def build_index(docs: DataFrame) -> DataFrame:
    """Segments of the positional index: documents, their numbers of words, terms, and the places of each term.

    Places count the words of a segment.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text", SEGMENT_BYTES):
            words = split_words(part.column("text"), ALNUM, lower=True)
            found, ends, places = postings(words)
            values = [part.column("doc_id"), words.counts.astype(np.int32), found.view(np.int64), ends.astype(np.int32), places.astype(np.int32)]
            lists = [
                pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v if isinstance(v, pa.Array) else pa.array(v)) for v in values
            ]
            yield pa.RecordBatch.from_arrays(lists, ["doc_ids", "sizes", "terms", "ends", "places"])

    return id_and_text(docs).mapInArrow(run, SEGMENT).withColumn("segment", F.monotonically_increasing_id())


class Segment:
    """One row of the index, ready for searches."""

    def __init__(self, row: pa.RecordBatch):
        column = lambda name: row.column(name)[0].values.to_numpy(zero_copy_only=False)
        self.doc_ids = row.column("doc_ids")[0].values
        self.first = np.concatenate([[0], np.cumsum(column("sizes"), dtype=np.int64)])
        self.terms, self.ends, self.places = column("terms").view(np.uint64), column("ends").astype(np.int64), column("places").astype(np.int64)
        self.starts = np.concatenate([[0], self.ends])[:-1]
        self.listed = np.repeat(np.arange(len(self.terms)), self.ends - self.starts)  #: term of each posting

    def document(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, places, side="right") - 1

    def candidates(self, query: Phrases) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Phrases whose words all occur here, with each place of their rarest word and its index in the phrase.

        The last array has the term of every word of the query.
        """
        if not len(self.terms) or not len(query.first):
            return
        slot = np.minimum(np.searchsorted(self.terms, query.terms), len(self.terms) - 1)
        often = np.where(self.terms[slot] == query.terms, (self.ends - self.starts)[slot], 0)[query.words]
        slot = slot[query.words]
        absent = np.concatenate([[0], np.cumsum(often == 0)])
        whole = np.flatnonzero(absent[query.first + query.size] == absent[query.first])
        if not len(whole):
            return
        first, last = query.first[whole], query.first[whole] + query.size[whole] - 1
        rarest = first
        for k in range(1, int(query.size.max())):
            at = np.minimum(first + k, last)
            rarest = np.where(often[at] < often[rarest], at, rarest)
        total = np.cumsum(often[rarest])
        at = 0
        while at < len(whole):
            to = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + PLACES, side="right")))
            term = slot[rarest[at:to]]
            row, place = _expand(self.starts[term], self.ends[term])
            yield whole[at:to][row], self.places[place], (rarest - first)[at:to][row], slot
            at = to

    def exact(self, query: Phrases) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Phrases and the places where they begin."""
        term_at = np.zeros(len(self.places), dtype=np.int64)
        term_at[self.places] = self.listed
        for phrase, place, offset, slot in self.candidates(query):
            place = place - offset
            inside = (place >= 0) & (place + query.size[phrase] <= len(term_at))
            phrase, place = phrase[inside], place[inside]
            for k in range(int(query.size.max())):
                longer = k < query.size[phrase]
                at = np.where(longer, k, 0)
                same = term_at[place + at] == slot[query.first[phrase] + at]
                phrase, place = phrase[same], place[same]
            whole = self.document(place) == self.document(place + query.size[phrase] - 1)
            yield phrase[whole], place[whole]

    def near(self, query: Phrases, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Phrases and places of their rarest word with every other word at most ``distance`` words away, in any order."""
        span = len(self.places) + 1
        posting = self.listed * span + self.places
        for phrase, place, _, slot in self.candidates(query):
            for k in range(int(query.size.max())):
                doc = self.document(place)
                term = slot[query.first[phrase] + np.minimum(k, query.size[phrase] - 1)] * span
                low = np.searchsorted(posting, term + np.maximum(place - distance, self.first[doc]))
                there = posting[np.minimum(low, len(posting) - 1)] < term + np.minimum(place + distance + 1, self.first[doc + 1])
                there &= low < len(posting)
                phrase, place = phrase[there], place[there]
            yield phrase, place


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Segment]]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield batch.column("segment").slice(row, 1), Segment(batch.slice(row, 1))


def find_near(index: DataFrame, query: Phrases, distance: int) -> DataFrame:
    """Proximity matches: ``doc_id``, ``item`` and ``place`` (word of the document) of each phrase's rarest word.

    All words of the phrase lie at most ``distance`` words from it, in any order.
    """
    names = pa.array(query.names, pa.string())

    def run(batches):
        for _, segment in _segments(batches):
            for phrase, place in segment.near(query, distance):
                row, item = query.items_of(phrase)
                doc = segment.document(place[row])
                yield pa.RecordBatch.from_arrays(
                    [segment.doc_ids.take(pa.array(doc)), names.take(pa.array(item)), pa.array(place[row] - segment.first[doc])], ["doc_id", "item", "place"]
                )

    return index.mapInArrow(run, "doc_id long, item string, place long")


def read_queries(benchmark: DataFrame, size: int = PHRASE) -> Iterator[Phrases]:
    """The phrases of a benchmark table (``item_id``, ``text``), in parts that fit into every task; one at least."""
    rows = benchmark.select("item_id", F.col("text").cast("string").alias("text")).where("text is not null")
    held = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if held > QUERY_BYTES:
        rows = rows.repartition(-(-held // QUERY_BYTES))
    ids, texts, total = [], [], 0
    for item, text in rows.toLocalIterator():
        n = len(text.encode())
        if texts and total + n > QUERY_BYTES:
            yield phrases(ids, texts, size)
            ids, texts, total = [], [], 0
        ids.append(item)
        texts.append(text)
        total += n
    yield phrases(ids, texts, size)


def _hits(index: DataFrame, query: Phrases) -> DataFrame:
    """The words hit by any phrase, and the items found, of each document (by its place in its segment) that has some."""
    names = pa.array(query.names, pa.string())

    def run(batches):
        for number, segment in _segments(batches):
            edges = np.zeros(int(segment.first[-1]) + 1, dtype=np.int64)
            pairs = [np.zeros(0, np.int64)]
            for phrase, place in segment.exact(query):
                np.add.at(edges, place, 1)
                np.add.at(edges, place + query.size[phrase], -1)
                found = np.unique(segment.document(place) * len(query.first) + phrase)
                row, item = query.items_of(found % len(query.first))
                pairs.append(np.unique(found[row] // len(query.first) * len(names) + item))
            hit = np.flatnonzero(np.cumsum(edges)[:-1] > 0)
            pairs = np.unique(np.concatenate(pairs))
            doc = np.unique(segment.document(hit))
            lists = [
                pa.ListArray.from_arrays(pa.array(np.append(np.searchsorted(of, doc), len(of)).astype(np.int32)), values)
                for of, values in (
                    (segment.document(hit), pa.array(hit.astype(np.int32))),
                    (pairs // max(len(names), 1), names.take(pa.array(pairs % max(len(names), 1)))),
                )
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(doc), number[0].as_py())), pa.array(doc.astype(np.int32)), *lists], ["segment", "doc", "places", "items"]
            )

    return index.mapInArrow(run, "segment long, doc int, places array<int>, items array<string>")


def search(index: DataFrame, queries: Iterable[Phrases], share: int = 20) -> DataFrame:
    """One row per indexed document: how much of it the phrases of all ``queries`` cover, and whose phrases they are."""
    hits = reduce(DataFrame.unionAll, [saved(_hits(index, query), "passage-hits") for query in queries])
    every = lambda name: F.array_distinct(F.flatten(F.collect_list(name)))
    found = hits.groupBy("segment", "doc").agg(F.size(every("places")).cast("long").alias("n_hit"), F.array_sort(every("items")).alias("items"))
    docs = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "sizes")).alias("doc", "of"))
    n_words, n_hit = F.col("of.sizes").cast("long"), F.coalesce("n_hit", F.lit(0).cast("long"))
    return docs.join(found, ["segment", "doc"], "left").select(
        F.col("of.doc_ids").alias("doc_id"), n_words.alias("n_words"), n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), ((n_hit > 0) & (share * n_hit >= n_words)).alias("contaminated"),
    )


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = PHRASE, share: int = 20) -> DataFrame:
    """One row per document: how much of it stands in the benchmark, and which items.

    ``n_hit`` counts the words inside any occurrence of a phrase of ``size`` words of an item,
    ``items`` are the items found.  A document is ``contaminated`` if some words are hit and they are
    at least one in ``share``.  Null and empty texts have no words; benchmark rows without words are
    never found, and items with equal ids count as one.
    """
    return search(saved(build_index(docs), "passage-index", LARGE_ROWS), read_queries(benchmark, size), share)


def contaminated_documents(spark, data_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and whether that makes it contaminated."""
    found = contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated",
    )

"""Audit of how the sources of each language differ in their words.

Terms are counted by language and source, and every source's counts become shares of its
language's vocabulary.  Two sources are compared by their divergence, a sum over that whole
vocabulary, in both directions.

Each source's counts are cut into blocks of terms, and a block is one sorted array of term
ids with one of counts.  Sources are dealt into bundles; a task gets the arrays of two
bundles for one block, so that any two sources meet in one task per block while an array is
sent once per bundle and not once per source.  For an unordered pair, the shorter array is
sought in the longer one by galloping.  That splits the terms into shared and one-sided
ones, which are priced one by one; terms that neither source has all cost the same and are
only counted.

A second part lists the terms that set a source apart from its language as a whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spikewatch.llm.tables import saved, table
from spikewatch.llm.words import chunks, separators, split_words

#: Letters and everything outside ASCII.
LETTERS = separators((0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
#: Documents of a language that must hold a term.
DOCUMENTS = 3
#: Shares are whole numbers of this part.
WHOLE = 1_000_000_000
#: Terms of a source that are listed.
LISTED = 200
#: Bytes of text that are counted at once.
COUNTED_BYTES = 4 << 20
#: Terms in a block, on average, and sources in a bundle.
BLOCK = 1 << 16
BUNDLE = 8


def _picked(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The byte spans of ``data`` as strings."""
    size = end - start
    ends = np.cumsum(size)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + size, size)
    bounds = np.concatenate([[0], ends]).astype(np.int32)
    return pa.StringArray.from_buffers(len(start), pa.py_buffer(bounds), pa.py_buffer(data[at]))


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, its occurrences ``n`` there and the documents ``docs`` that hold it; A-Z is lowered."""

    def run(batches):
        for part in chunks(batches, "text", COUNTED_BYTES):
            words = split_words(part.column("text"), LETTERS, lower=True)
            numbers: dict[tuple[str, str], int] = {}
            groups = zip(part.column("lang").to_pylist(), part.column("source").to_pylist())
            group = np.array([numbers.setdefault(g, len(numbers)) for g in groups], dtype=np.int64)
            row = words.row
            order = np.lexsort((row, words.code, group[row]))
            code, group, row = words.code[order], group[row][order], row[order]
            new = np.ones(len(order), dtype=bool)
            new[1:] = (code[1:] != code[:-1]) | (group[1:] != group[:-1])
            first = np.flatnonzero(new)
            new[1:] |= row[1:] != row[:-1]
            upto = np.concatenate([[0], np.cumsum(new)])
            last = np.append(first[1:], len(order))[: len(first)]
            names = [pa.array([g[i] for g in numbers], pa.string()).take(pa.array(group[first])) for i in (0, 1)]
            terms = _picked(words.data, words.start[order[first]], words.end[order[first]])
            yield pa.RecordBatch.from_arrays(
                [*names, terms, pa.array(last - first), pa.array(upto[last] - upto[first])], ["lang", "source", "term", "n", "docs"]
            )

    counted = docs.select("lang", "source", "text").mapInArrow(run, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def shares(count: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """1 + floor(WHOLE * (count + 1) / total), by long division, so that no product leaves 64 bits."""
    rest, out = np.asarray(count) + 1, 0
    for _ in range(3):
        rest = rest * 1000
        out, rest = out * 1000 + rest // total, rest % total
    return out + 1


def price(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    """What one term adds to the divergence of a source with the share ``own`` from one with the share ``other``."""
    return (own - other) * (own - other) // other


class _Source:
    """One source's counts in one block of terms."""

    def __init__(self, name: str, total: int, terms: pa.ListScalar):
        self.name = name
        self.ids, counts = (terms.values.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        self.shares, self.unseen = shares(counts, total), shares(np.zeros(1, np.int64), total)


def compare(a: _Source, b: _Source, terms: int) -> tuple[int, int]:
    """Divergence of ``a`` from ``b`` and of ``b`` from ``a`` over one block of so many terms."""
    if len(a.ids) > len(b.ids):
        return compare(b, a, terms)[::-1]
    # Both arrays ascend, so each search goes on from the place of the last one.
    at = np.searchsorted(b.ids, a.ids)
    shared = b.ids[np.minimum(at, len(b.ids) - 1)] == a.ids if len(b.ids) else np.zeros(0, dtype=bool)
    at = at[shared]
    only_b = np.ones(len(b.ids), dtype=bool)
    only_b[at] = False
    absent = terms - len(b.ids) - int((~shared).sum())
    parts = ((a.shares[shared], b.shares[at]), (a.shares[~shared], b.unseen), (a.unseen, b.shares[only_b]))
    return tuple(
        sum(int(price(*pair[::way]).sum()) for pair in parts) + absent * int(price(*(a.unseen, b.unseen)[::way])[0]) for way in (1, -1)
    )


def _compared(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
    """All unordered pairs with one source from each of two bundles, priced both ways."""
    sources = [[_Source(*row) for row in zip(t["source"].to_pylist(), t["total"].to_pylist(), t["terms"])] for t in (left, right)]
    one = key[2].as_py() == key[3].as_py()
    found = {"lang": [], "source": [], "item": [], "value": []}
    for a in sources[0]:
        for b in sources[1]:
            if not one or a.name < b.name:
                forth, back = compare(a, b, left["size"][0].as_py())
                for row in ((a.name, b.name, forth), (b.name, a.name, back)):
                    for column, value in zip(found.values(), (key[0].as_py(), *row)):
                        column.append(value)
    return pa.table(found, pa.schema({"lang": pa.string(), "source": pa.string(), "item": pa.string(), "value": pa.int64()}))


def _pair_part(groups: DataFrame, counts: DataFrame, blocks: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (another source of the language) and ``value``."""
    by_language = Window.partitionBy("lang")
    bundles = F.ceil(F.count("*").over(by_language) / BUNDLE).cast("int")
    dealt = groups.select("lang", "source", "total", bundles.alias("bundles"))
    dealt = dealt.withColumn("bundle", F.pmod(F.xxhash64("source"), F.col("bundles")).cast("int"))
    arrays = counts.groupBy("lang", "source", "block").agg(F.sort_array(F.collect_list(F.struct("id", "n"))).alias("terms"))
    # Each source has a row in every block, as terms that it lacks count as well.
    none = F.array().cast("array<struct<id: bigint, n: bigint>>")
    placed = dealt.join(blocks, "lang").join(arrays, ["lang", "source", "block"], "left").withColumn("terms", F.coalesce("terms", none))
    placed = saved(placed, "term-blocks")
    key, columns = ["lang", "block", "x", "y"], ["source", "total", "size", "terms"]
    left = placed.select("*", F.col("bundle").alias("x"), F.explode(F.sequence("bundle", F.col("bundles") - 1)).alias("y"))
    right = placed.select("*", F.explode(F.sequence(F.lit(0), F.col("bundle"))).alias("x"), F.col("bundle").alias("y"))
    pairs = left.select(*key, *columns).groupBy(*key).cogroup(right.select(*key, *columns).groupBy(*key))
    values = pairs.applyInArrow(_compared, "lang string, source string, item string, value long")
    return values.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _term_part(counts: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (a term with a larger share there than in the language) and ``value``."""

    def run(batches):
        for batch in batches:
            column = lambda name: batch.column(name).to_numpy(zero_copy_only=False)
            own, whole = shares(column("n"), column("total")), shares(column("lang_n"), column("lang_total"))
            some = pa.array(own > whole)
            values = batch.select(["lang", "source", "term"]).filter(some).columns
            yield pa.RecordBatch.from_arrays([*values, pa.array(price(own, whole)).filter(some)], ["lang", "source", "item", "value"])

    columns = ["lang", "source", "term", "n", "total", "lang_n", "lang_total"]
    return counts.select(*columns).mapInArrow(run, "lang string, source string, item string, value long")


def _ranked(part: str, values: DataFrame) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return values.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank"))


def divergence(docs: DataFrame, documents: int = DOCUMENTS, listed: int = LISTED) -> DataFrame:
    """How far each source departs from the others of its language, and by which terms.

    Rows have ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, the largest value first).
    In the part ``pair``, ``item`` is another source of the language and ``value`` the divergence from it; in
    the part ``term``, ``item`` is one of the ``listed`` terms that set the source apart from the whole language.

    Terms in fewer than ``documents`` documents of a language don't count there.  Nulls in ``text``, ``lang``
    and ``source`` are read as empty strings.  Every row is a document, repeated ones too.  A source without
    terms is compared like any other; an empty table gives no rows.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = saved(term_counts(docs), "term-counts")
    kept = counted.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n")).where(F.col("docs") >= documents)
    kept = saved(kept.select("lang", "term", "lang_n", F.monotonically_increasing_id().alias("id")), "kept-terms")
    languages = docs.select("lang").distinct().join(kept.groupBy("lang").agg(F.count("*").alias("size"), F.sum("lang_n").alias("all")), "lang", "left")
    size, every = F.coalesce("size", F.lit(0)), F.coalesce("all", F.lit(0))
    languages = saved(
        languages.select("lang", size.alias("vocabulary"), (every + size).alias("lang_total"), F.greatest(F.ceil(size / BLOCK), F.lit(1)).cast("int").alias("blocks")),
        "languages",
    )
    own = counted.select("lang", "source", "term", "n").join(kept, ["lang", "term"])
    totals = own.groupBy("lang", "source").agg(F.sum("n").alias("own"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang")
    groups = saved(groups.withColumn("total", F.coalesce("own", F.lit(0)) + F.col("vocabulary")).drop("own"), "sources")
    counts = saved(
        own.join(groups, ["lang", "source"]).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")), "kept-counts"
    )
    sizes = kept.join(languages, "lang").groupBy("lang", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block")).agg(F.count("*").alias("size"))
    blocks = languages.select("lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")).join(sizes, ["lang", "block"], "left")
    pairs = _ranked("pair", _pair_part(groups, counts, blocks.fillna(0, ["size"])))
    return pairs.unionAll(_ranked("term", _term_part(counts)).where(F.col("rank") <= listed))


def source_differences(spark, data_dir: str) -> DataFrame:
    """Divergence between the sources of each language, and the terms that mark each source."""
    return divergence(table(spark, data_dir, "documents"))

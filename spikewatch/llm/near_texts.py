"""Near-duplicate documents by a chosen-path similarity join.

Each document is a set of five-word shingles, sketched by minwise tokens: the
smallest shingle under each of many hash functions.  Two documents share a token
as often as their sets overlap.  In each of several trees (Christiani, Pagh and
Sivertsen, 2018), every node chooses a token position by its path and sends its
documents on by their tokens there.  Alike documents stay together, others part.
Small nodes are compared exhaustively by their sketches, large ones branch on;
more trees, not more branches per node, give the recall, so the rows of a level never
outnumber the documents times the trees.

What the trees connect is only a candidate.  All documents of a connected group are
then compared on their full shingle sets, in blocks if there are many, and only
pairs that truly overlap are links.  Equal sets are one class from the start, so
exact copies cost nothing further.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.llm.components import components, local_roots
from spikewatch.llm.tables import id_and_text, saved, table
from spikewatch.llm.words import SPACED, chunks, mix, split_words

SHINGLE = 5
TOKENS = 64
TREES = 12
#: Documents of a node, and of a group, that are compared at once.
SMALL = 128
#: Levels after which all that is left of a large node is a candidate; its documents share so many tokens.
LEVELS = 6
#: Sketches may show so much less than the sought similarity, about four standard deviations, before two documents are told apart.
MARGIN = 0.16

_FACTORS = mix(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> list[np.ndarray]:
    """Sorted distinct shingle codes of each text, A-Z lowered; fewer words than ``size``, but not none, are one shingle."""
    words = split_words(texts, SPACED, lower=True)
    at, code = words.grams(size)
    bounds = np.searchsorted(at, words.first)
    short = {k: words.grams(k) for k in set(words.counts.tolist()) if 0 < k < size}
    out = []
    for row, n in enumerate(words.counts.tolist()):
        if n >= size or not n:
            out.append(np.unique(code[bounds[row] : bounds[row + 1]]))
        else:
            places, codes = short[n]
            out.append(codes[np.searchsorted(places, words.first[row])][None])
    return out


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Minwise tokens of one set, 32 bits each."""
    least = np.full(TOKENS, np.uint64((1 << 64) - 1))
    for at in range(0, len(shingles), 2048):
        np.minimum(least, (shingles[at : at + 2048, None] * _FACTORS).min(axis=0), out=least)
    return (mix(least) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _sketches(batches):
    for part in chunks(batches, "text"):
        sets = shingle_sets(part.column("text"))
        some = [s if len(s) else np.zeros(1, np.uint64) for s in sets]
        yield pa.RecordBatch.from_arrays(
            [
                part.column("doc_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(np.array([np.bitwise_xor.reduce(s) for s in some], np.uint64).view(np.int64)),
                pa.array(np.array([mix(s).sum() for s in some], np.uint64).view(np.int64)),
                pa.array([sketch(s) for s in sets], pa.list_(pa.int32())),
            ],
            ["doc_id", "n_shingles", "crossed", "summed", "tokens"],
        )


def _branch(nodes: DataFrame) -> DataFrame:
    """The child that each document goes to, as the new ``node``."""
    place = F.pmod(F.xxhash64("node", F.lit("place")), F.lit(TOKENS)).cast("int")
    return nodes.select(F.xxhash64("node", F.get("tokens", place)).alias("node"), "id")


def _alike(group: pa.Table, least: float) -> pa.Table:
    """Links that span the documents of one node that their sketches don't tell apart."""
    ids = group.column("id").to_numpy()
    order = np.argsort(ids)
    tokens = pa.concat_arrays(group.column("tokens").chunks).flatten().to_numpy().reshape(-1, TOKENS)[order]
    ids = ids[order]
    linked = np.array([(tokens == own).sum(axis=1) for own in tokens]) >= least * TOKENS
    np.fill_diagonal(linked, False)
    root = local_roots(linked)
    some = root != np.arange(len(ids))
    return pa.table({"a": ids[some], "b": ids[root[some]]})


def candidate_links(sketches: DataFrame, similarity: float) -> DataFrame:
    """Links ``a`` and ``b`` that connect documents that may be alike, from ``id`` and ``tokens``."""
    trees = F.sequence(F.lit(0).cast("long"), F.lit(TREES - 1).cast("long"))
    nodes = sketches.select(F.explode(trees).alias("node"), "id", "tokens")
    small, rest = [], None
    for level in range(1, LEVELS + 1):
        children = saved(_branch(nodes), "nodes")
        sizes = children.groupBy("node").count().where("count > 1")
        met = saved(children.join(sizes, "node"), "met")
        small.append(met.where(F.col("count") <= SMALL))
        large = met.where(F.col("count") > SMALL)
        if large.isEmpty():
            break
        if level == LEVELS:
            first = large.groupBy("node").agg(F.min("id").alias("b"))
            rest = large.join(first, "node").where("id <> b").select(F.col("id").alias("a"), "b")
        nodes = large.join(sketches, "id").select("node", "id", "tokens")
    # The small nodes of all levels are compared together: a document is in one of each tree at most.
    links = reduce(DataFrame.unionAll, small).join(sketches, "id").groupBy("node").applyInArrow(
        lambda g: _alike(g, similarity - MARGIN), "a long, b long"
    )
    return links if rest is None else links.unionAll(rest)


def comparisons(groups: DataFrame) -> DataFrame:
    """``doc_id`` and the ``groups`` it is compared in, from ``id`` and ``component``: any two of a component meet in one."""
    sizes = groups.groupBy("component").count()
    blocks = F.when(F.col("count") <= SMALL, 1).otherwise(F.ceil(F.col("count") * 2 / SMALL)).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    placed = groups.join(sizes, "component").withColumn("blocks", blocks).withColumn("own", own)
    met = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.xxhash64("component", F.least("own", k), F.greatest("own", k)))
    return placed.select(F.col("id").alias("doc_id"), met.alias("groups"))


def _confirmed(group: pa.Table, percent: int) -> pa.Table:
    """Links that span the truly alike documents of one candidate group."""
    ids = group.column("id").to_numpy()
    order = np.argsort(ids)
    sets = [group.column("shingles")[int(i)].values.to_numpy(zero_copy_only=False) for i in order]
    ids, sizes = ids[order], np.array([len(s) for s in sets])
    # Common shingles of all pairs at once: number the shingles, then multiply the membership matrix in parts.
    every, number = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    common = np.zeros((len(sets), len(sets)), dtype=np.float64)
    by_number = np.argsort(number, kind="stable")
    for at in range(0, len(every), 8192):
        low, high = np.searchsorted(number[by_number], [at, at + 8192])
        part = by_number[low:high]
        held = np.zeros((len(sets), 8192), dtype=np.float32)
        held[row[part], number[part] - at] = 1
        common += held @ held.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, False)
    root = local_roots(linked)
    some = root != np.arange(len(ids))
    return pa.table({"a": ids[some], "b": ids[root[some]]})


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if the shared part of their shingle sets is at least ``percent`` hundredths of the
    union.  ``component_id`` is the smallest id reachable by links; ``kept`` marks it.  Null texts and texts
    without words have no shingles and link with nothing.  Rows that repeat a ``doc_id`` give a row each.
    """
    docs = id_and_text(docs)
    sketches = saved(docs.mapInArrow(_sketches, "doc_id long, n_shingles long, crossed long, summed long, tokens array<int>"), "sketches")
    key = ["n_shingles", "crossed", "summed"]
    classes = saved(
        sketches.where("n_shingles > 0 and doc_id is not null").groupBy(*key).agg(F.min("doc_id").alias("id"), F.first("tokens").alias("tokens")),
        "text-classes",
    )
    wanted = saved(comparisons(components(candidate_links(classes.select("id", "tokens"), percent / 100))), "comparisons")

    def full_sets(batches):
        for part in chunks(batches, "text"):
            sets = [s.view(np.int64) for s in shingle_sets(part.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("groups"), pa.array(sets, pa.list_(pa.int64()))], ["id", "groups", "shingles"]
            )

    sets = docs.join(wanted, "doc_id").select("doc_id", "text", "groups").mapInArrow(full_sets, "id long, groups array<long>, shingles array<long>")
    links = sets.select("id", "shingles", F.explode("groups").alias("group")).groupBy("group").applyInArrow(
        lambda g: _confirmed(g, percent), "a long, b long"
    )
    joined = components(links)
    labelled = classes.join(joined, "id", "left").select(*key, F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return sketches.drop("tokens").join(labelled, key, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def near_duplicate_documents(spark, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their shingles, and the one of each that stays."""
    return near_duplicates(table(spark, data_dir, "documents"), 85)

"""Near-duplicate embeddings by random hyperplanes, exact cosines and connected components.

The signs of a vector's products with random directions make up its key in each
of several tables; close vectors share most signs.  Vectors that meet in a table
are compared by their exact cosine.  The number of signs follows the logarithm
of the number of vectors and keeps buckets small; the number of tables
follows from the signs and the wanted recall.

Equal vectors are compared once, with their number.  Buckets larger than ``BLOCK``
are compared in pairs of blocks, each a task of its own, so none is cut short.
A pair counts in the first table where it meets, so tasks return counts and a few
links per vector, never all pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.llm.components import components, local_roots
from spikewatch.llm.tables import saved, table

COSINE = 0.9
#: Share of the pairs at exactly the least cosine that should be found; closer ones are found more often.
RECALL = 0.98
#: Vectors in a bucket for each of which the keys get no further sign.
CROWD = 16
#: Vectors of one block.
BLOCK = 2048


def plan(rows: int, cosine: float = COSINE, recall: float = RECALL) -> tuple[int, int]:
    """Signs per key and number of tables for so many vectors."""
    signs = max(4, math.ceil(math.log2(max(rows, 1) / CROWD)) if rows > CROWD else 4)
    meet = (1 - math.acos(cosine) / math.pi) ** signs
    return signs, math.ceil(math.log(1 - recall) / math.log(1 - meet))


def keys(vectors: np.ndarray, signs: int, tables: int, seed: int = 1) -> np.ndarray:
    """Key of each vector in each table, from directions that depend on the vectors' length only."""
    planes = np.random.default_rng([seed, vectors.shape[1]]).standard_normal((vectors.shape[1], tables * signs))
    bits = (vectors @ planes > 0).reshape(len(vectors), tables, signs)
    return bits @ (1 << np.arange(signs, dtype=np.int64))


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    column = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _links(group: pa.Table, cosine: float) -> pa.Table:
    """Links of one bucket, or of one pair of its blocks: counts per vector, and links that span its groups."""
    size = len(group.column("vector")[0])
    x, keyed = _matrix(group.column("vector"), size), _matrix(group.column("keys"), len(group.column("keys")[0]))
    ids, copies, side = (group.column(c).to_numpy() for c in ("vec_id", "copies", "side"))
    number, left, right = (group.column(c)[0].as_py() for c in ("number", "left", "right"))
    order = np.argsort(ids)
    x, keyed, ids, copies, side = x[order], keyed[order], ids[order], copies[order], side[order]
    degree, linked = np.zeros(len(ids), dtype=np.int64), np.zeros((len(ids), len(ids)), dtype=bool)
    for at in range(0, len(ids), 256):
        rows = slice(at, at + 256)
        near = x[rows] @ x.T >= cosine
        near[np.arange(near.shape[0]), np.arange(at, at + near.shape[0])] = False
        if left != right:
            near &= side[rows, None] != side[None, :]
        linked[rows] = near
        a, b = np.nonzero(near)
        a += at
        new = ~(keyed[a, :number] == keyed[b, :number]).any(axis=1) if number else np.ones(len(a), dtype=bool)
        np.add.at(degree, a[new], copies[b[new]])
    least = ids[local_roots(linked)]
    some = (degree > 0) | (least < ids)
    return pa.table({"vec_id": ids[some], "n": degree[some], "least": least[some]})


def link_vectors(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = COSINE, recall: float = RECALL) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors are linked from ``cosine`` on, in double precision.  ``component_id`` is the smallest id
    reachable by links, ``kept`` marks it.  Null, empty and zero vectors and those with null or
    non-finite components link with nothing; vectors of different lengths neither.  Rows that repeat an
    id count as copies of each other if their vectors are equal.
    """
    rows = embeddings.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("vector", lambda v: v != 0)
    rows = saved(rows.withColumn("vector", F.when(sound, F.col("vector"))), "vectors")
    classes = saved(
        rows.where("vector is not null and vec_id is not null").groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")),
        "vector-classes",
    )
    signs, tables = plan(classes.count(), cosine, recall)

    def hashed(batches):
        for batch in batches:
            vectors = [v.values.to_numpy(zero_copy_only=False) for v in batch.column("vector")]
            scaled = [v / m / np.linalg.norm(v / m) for v in vectors for m in [np.abs(v).max()]]
            found = [keys(v[None, :], signs, tables)[0] for v in scaled] if len({len(v) for v in scaled}) > 1 else list(keys(np.array(scaled), signs, tables)) if scaled else []
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("copies"), pa.array(scaled, pa.list_(pa.float64())), pa.array(found, pa.list_(pa.int64()))],
                ["vec_id", "copies", "vector", "keys"],
            )

    hashes = saved(classes.select("vec_id", "copies", "vector").mapInArrow(hashed, "vec_id long, copies long, vector array<double>, keys array<long>"), "vector-keys")
    met = hashes.select(F.size("vector").alias("width"), F.posexplode("keys").alias("number", "key"), "vec_id")
    full = met.groupBy("width", "number", "key").count().where("count > 1").select(
        "width", "number", "key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")
    )
    block = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    # A row goes to each pair of blocks that holds its own.
    sent = (
        met.join(full, ["width", "number", "key"])
        .withColumn("side", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"left": F.least("side", "other"), "right": F.greatest("side", "other")})
    )
    group = ["width", "number", "key", "left", "right"]
    found = saved(
        sent.select(*group, "side", "vec_id").join(hashes, "vec_id").groupBy(*group).applyInArrow(
            lambda t: _links(t, cosine), "vec_id long, n long, least long"
        ),
        "vector-links",
    )
    linked = found.groupBy("vec_id").agg(F.sum("n").alias("n"))
    joined = components(found.select(F.col("vec_id").alias("a"), F.col("least").alias("b")))
    grouped = (
        classes.join(linked, "vec_id", "left")
        .join(joined.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .select("vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    )
    out = rows.join(grouped, "vector", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def linked_embeddings(spark, data_dir: str) -> DataFrame:
    """Near duplicates of every embedding: number of links, component, and whether the vector stays."""
    return link_vectors(table(spark, data_dir, "embeddings"))

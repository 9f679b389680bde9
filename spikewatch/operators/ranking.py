"""Exact ranks over a whole table without funnelling it through one task.

Splits and samples need exact counts ("exactly ceil(n/4) rows"), which needs
a global order.  A window without ``partitionBy`` would send every row to one
task.  Instead rows are ordered by a seeded 64-bit hash, cut into hash-range
buckets, and each bucket's offset comes from running totals over the small
table of bucket counts.  The rank is that offset plus the row number inside
the bucket; buckets are ranked in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of hash-range buckets is 2**BUCKET_BITS; the bucket table stays this small.
BUCKET_BITS = 12


def seeded_hash(seed: int, *cols: str | Column) -> Column:
    """A reproducible pseudo-random 64-bit order key from a seed and key columns."""
    return F.xxhash64(F.lit(int(seed)), *cols)


def exact_rank(df: DataFrame, order_key: Column, tiebreak: list[str], by: list[str] | None = None,
               rank_col: str = "_rank", size_col: str = "_group_n", bits: int = BUCKET_BITS) -> DataFrame:
    """Add a 1-based rank by ``order_key`` (then ``tiebreak``) within ``by`` groups.

    Also adds the group's row count as ``size_col``.  ``order_key`` must be a
    64-bit integer spread evenly over its range, such as :func:`seeded_hash`.
    The bucket table has at most ``2**bits`` rows per group, so it is
    broadcast by construction.
    """
    by = list(by or [])
    d = df.withColumn("_h", order_key.cast("bigint")).withColumn("_b", F.shiftright("_h", 64 - bits))
    counts = d.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_c"))
    w_run = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(
        *by,
        "_b",
        F.coalesce(F.sum("_c").over(w_run), F.lit(0)).alias("_off"),
        F.sum("_c").over(Window.partitionBy(*by)).alias(size_col),
    )
    joined = d.join(F.broadcast(counts), [*by, "_b"])
    rn = F.row_number().over(Window.partitionBy(*by, "_b").orderBy("_h", *tiebreak))
    return joined.withColumn(rank_col, (F.col("_off") + rn).cast("bigint")).drop("_h", "_b", "_off")

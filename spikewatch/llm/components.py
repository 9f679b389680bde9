"""Connected components of a link table, as rounds of joins and groupings.

Each round hangs every node's neighbours on its smallest neighbour, first the
larger ones, then the smaller ones (the large-star and small-star steps of
Kiveris et al., 2014).  The links shrink to one star per component in a number of
rounds that grows with the logarithm of its size.  No step gathers a node's
neighbours in one task, so a node may have any number of them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.llm.tables import saved


def _hang(links: DataFrame, both: bool) -> DataFrame:
    """Links from each neighbour to the smallest neighbour of the node between them."""
    links = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both else links
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    met = links.join(least, "a")
    moved = met.where("b > a" if both else "b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved if both else moved.unionAll(least.select("a", F.col("least").alias("b")))


def _starred(links: DataFrame) -> bool:
    """Whether every id either has links to one smaller id only, or is such an id itself."""
    ends = links.select(F.col("a").alias("id"), F.lit(1).alias("below")).unionAll(links.select(F.col("b").alias("id"), F.lit(0).alias("below")))
    return ends.groupBy("id").agg(F.sum("below").alias("below"), F.min("below").alias("least")).where("below > least").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every id in ``links`` (``a`` and ``b``, long), which may repeat.

    Ids without links are left out; links from an id to itself count for nothing.
    """
    now = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _starred(now):
        large = _hang(now, True).where("a > b").distinct()
        now = saved(_hang(large, False).where("a > b").distinct(), "links")
    roots = now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(roots)


def local_roots(linked: np.ndarray) -> np.ndarray:
    """Smallest member that each member of one small group reaches, given the group's square link matrix."""
    root = np.arange(len(linked))
    seen = np.zeros(len(linked), dtype=bool)
    for first in np.flatnonzero(linked.any(axis=1)):
        if seen[first]:
            continue
        front = np.array([first])
        while len(front):
            seen[front], root[front] = True, first
            front = np.flatnonzero(linked[front].any(axis=0) & ~seen)
    return root

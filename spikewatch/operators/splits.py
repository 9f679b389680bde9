"""Reproducible training splits and exact-count sampling.

Every choice is a seeded hash of the row key, so the same seed gives the same
rows however the data is partitioned.  Per-symbol splits rank rows within
their symbol; global splits and samples use :func:`exact_rank`, which never
sends the table through a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spikewatch.operators.ranking import exact_rank, seeded_hash

SPLIT_FLAGS = [
    "working_train",
    "working_validation",
    "model_development_train",
    "model_development_test",
]

# Share of rows kept from each target stratum when undersampling.
KEEP_ZERO = 0.05
KEEP_SMALL = 0.15
SMALL_TARGET = 0.05


def _holdout(n: F.Column) -> F.Column:
    return F.ceil(n / F.lit(4.0))


def working_split(usable: DataFrame, seed: int = 0) -> DataFrame:
    """Split each symbol's usable rows: exactly ceil(n/4) validation rows, the rest train."""
    w = Window.partitionBy("symbol_id")
    rn = F.row_number().over(w.orderBy(seeded_hash(seed, "symbol_id", "date"), "date"))
    ranked = usable.select("symbol_id", "date", rn.alias("_rn"), F.count(F.lit(1)).over(w).alias("_n"))
    val = F.col("_rn") <= _holdout(F.col("_n"))
    return ranked.select("symbol_id", "date", (~val).alias("working_train"), val.alias("working_validation"))


def development_split(train: DataFrame, seed: int = 0) -> DataFrame:
    """Split rows across all symbols: exactly ceil(n/4) development test rows, the rest train."""
    r = exact_rank(train.select("symbol_id", "date"), seeded_hash(seed, "symbol_id", "date"), ["symbol_id", "date"])
    test = F.col("_rank") <= _holdout(F.col("_group_n"))
    return r.select("symbol_id", "date", (~test).alias("model_development_train"), test.alias("model_development_test"))


def _remove_count(n: F.Column, keep: F.Column) -> F.Column:
    return F.floor(n.cast("double") * (F.lit(1.0) - keep))


def undersample_targets(rows: DataFrame, seed: int = 0, zero: float = KEEP_ZERO, small: float = KEEP_SMALL,
                        target_col: str = "target") -> DataFrame:
    """Thin out over-common small targets with exact counts per stratum.

    Strata are target = 0, 0 < target < 0.05 and target >= 0.05; from a
    stratum of n rows floor(n * (1 - keep)) are removed, pseudo-randomly by seed.
    """
    t = F.col(target_col)
    stratum = F.when(t == 0, F.lit(0)).when(t < SMALL_TARGET, F.lit(1)).otherwise(F.lit(2))
    keep = F.when(F.col("_s") == 0, F.lit(zero)).when(F.col("_s") == 1, F.lit(small)).otherwise(F.lit(1.0))
    d = rows.where(t.isNotNull()).withColumn("_s", stratum)
    r = exact_rank(d, seeded_hash(seed, "symbol_id", "date"), ["symbol_id", "date"], by=["_s"])
    return r.where(F.col("_rank") > _remove_count(F.col("_group_n"), keep)).drop("_s", "_rank", "_group_n")


def reach(daily: DataFrame, num_days: int = 60, horizon: int = 10) -> DataFrame:
    """First day of each row's features (``reach_from``) and last day of its target (``reach_until``)."""
    own = Window.partitionBy("symbol_id").orderBy("date")
    return daily.select(
        "symbol_id", "date", F.lag("date", num_days - 1).over(own).alias("reach_from"), F.lead("date", horizon).over(own).alias("reach_until")
    )


def time_folds(daily: DataFrame, rows: DataFrame, starts: Sequence[str], months: int = 6, num_days: int = 60,
               horizon: int = 10) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Train and test rows of each fold: it tests the ``months`` from its start on and trains on what lies safely before.

    A row's features reach back ``num_days`` daily rows and its target ``horizon`` rows ahead.  A row is for training
    if its target was settled before the first day of any test row's features, so the two sides
    share no day.  A fold without test rows has no training rows either.  Rows that have the columns of :func:`reach`
    already are only filtered.
    """
    placed = rows if "reach_from" in rows.columns else rows.join(reach(daily, num_days, horizon), ["symbol_id", "date"])
    begin = {s: F.to_date(F.lit(s)) for s in starts}
    tested = {s: (F.col("date") >= b) & (F.col("date") < F.add_months(b, months)) for s, b in begin.items()}
    first = placed.agg(*[F.min(F.when(test, F.col("reach_from"))).alias(s) for s, test in tested.items()]).first()
    keep = lambda which: placed.where(which).select(*rows.columns)
    return {s: (keep(F.col("reach_until") < F.lit(first[s]).cast("date")), keep(test)) for s, test in tested.items()}


def label_rows(features: DataFrame, cut: float = 0.0) -> DataFrame:
    """Binary label of rows with a target: 1 when target > cut."""
    return features.where(F.col("target").isNotNull()).withColumn(
        "label", (F.col("target") > F.lit(float(cut))).cast("bigint")
    )


def undersample_class(labelled: DataFrame, percentage: float, seed: int = 0) -> DataFrame:
    """Keep every positive row and a ``percentage`` share of negatives, by exact count."""
    neg = labelled.where(F.col("label") == 0)
    pos = labelled.where(F.col("label") == 1)
    r = exact_rank(neg, seeded_hash(seed, "symbol_id", "date"), ["symbol_id", "date"])
    kept = r.where(F.col("_rank") > _remove_count(F.col("_group_n"), F.lit(float(percentage)))).drop("_rank", "_group_n")
    return pos.unionByName(kept)


def oversample_class(labelled: DataFrame, times: int = 3) -> DataFrame:
    """Repeat each positive row ``times`` times (``copy`` = 1..times); negatives once."""
    reps = F.when(F.col("label") == 1, F.lit(int(max(times, 1)))).otherwise(F.lit(1))
    out = labelled.select("*", F.explode(F.sequence(F.lit(1).cast("bigint"), reps.cast("bigint"))).alias("copy"))
    return out


def rows_in_split(flags: DataFrame, flag: str) -> DataFrame:
    """Rows whose named split flag is true."""
    if flag not in SPLIT_FLAGS + ["final_train", "final_validation"]:
        raise ValueError(f"unknown split flag {flag!r}")
    return flags.where(F.col(flag)).select("symbol_id", "date")


def set_split_flags(daily: DataFrame, members: DataFrame, flags: list[str], symbol_id: int | None = None,
                    now: str | None = None) -> DataFrame:
    """Clear ``flags`` (for one symbol or all) and set them from ``members``.

    ``members`` holds ``symbol_id``, ``date`` and the new flag values; rows
    outside it get false within the cleared scope and keep their values
    outside it.  With ``now``, ``modified_date`` is stamped where a true flag was
    cleared or the row is listed.
    """
    m = members.select("symbol_id", "date", *[F.col(f).alias(f"_new_{f}") for f in flags]).withColumn("_hit", F.lit(True))
    j = daily.join(m, ["symbol_id", "date"], "left")
    in_scope = F.lit(True) if symbol_id is None else (F.col("symbol_id") == F.lit(int(symbol_id)))
    out = []
    cleared = in_scope & F.greatest(*(F.coalesce(F.col(c), F.lit(False)) for c in flags))
    for c in daily.columns:
        if c == "modified_date" and now is not None:
            touched = F.coalesce(F.col("_hit"), F.lit(False)) | cleared
            out.append(F.when(touched, F.lit(now).cast("timestamp_ntz")).otherwise(F.col(c)).alias(c))
        elif c in flags:
            out.append(
                F.when(F.col("_hit"), F.col(f"_new_{c}")).when(in_scope, F.lit(False)).otherwise(F.col(c)).alias(c)
            )
        else:
            out.append(F.col(c))
    return j.select(*out)

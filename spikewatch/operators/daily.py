"""The daily table: one row per symbol and price day, its post counts and its target.

Post counts are aggregated before they are joined to prices, so the busiest
board only contributes one row per day to the join, and the partial (map-side)
aggregation absorbs its skew.  Forward averages, positions and the target are
computed in one window pass over ``symbol_id`` ordered by ``date``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spikewatch.functions.numeric import ramp_score
from spikewatch.operators.prices import price_measures


# Spacing of the serial id: idx = symbol_id * IDX_STRIDE + days since 1970-01-01.
IDX_STRIDE = 100_000

# Forward window sizes and gates of the spike target.
TARGET_MULTIPLE_5 = 5.0
TARGET_MULTIPLE_10 = 3.0
TARGET_MIN_POSITION = 60
TARGET_MIN_PRICE = 0.00015
TARGET_MIN_DOLLAR_VOLUME = 500.0
TARGET_TAIL = 11


def by_symbol(order: str = "date") -> Window:
    return Window.partitionBy("symbol_id").orderBy(order)


def daily_post_counts(posts: DataFrame) -> DataFrame:
    """Posts per symbol and calendar day of ``post_time``; tombstones form the NULL day."""
    return posts.groupBy("symbol_id", F.to_date("post_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n")
    )


def serial_idx(symbol_id="symbol_id", date="date") -> F.Column:
    """A stable serial id for a (symbol, day) key.

    Derived from the key rather than from a running counter, so recomputing a
    lost partition or rerunning a job gives every row the same id.
    """
    return F.col(symbol_id) * F.lit(IDX_STRIDE) + F.datediff(F.col(date), F.to_date(F.lit("1970-01-01"))).cast("bigint")


def combine_daily(prices: DataFrame, posts: DataFrame) -> DataFrame:
    """Join price days to that day's post count.

    One row per price row with ``ohlc_average``, ``dollar_volume`` and
    ``num_posts`` (0 when the day has no posts).  Tombstones never count and
    weekend posts match no price day.
    """
    counts = daily_post_counts(posts.where(F.col("post_time").isNotNull())).withColumnRenamed("day", "date")
    measures = price_measures(prices)
    joined = measures.join(counts, ["symbol_id", "date"], "left")
    return joined.select(
        serial_idx().alias("idx"),
        "symbol_id",
        "date",
        "ohlc_average",
        "dollar_volume",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("num_posts"),
    )


def uncombined_days(prices: DataFrame, daily: DataFrame) -> DataFrame:
    """Price days not yet in ``daily``."""
    return prices.select("symbol_id", "date").join(
        daily.select("symbol_id", "date"), ["symbol_id", "date"], "left_anti"
    )


def refresh_last_day(daily: DataFrame, posts: DataFrame) -> DataFrame:
    """Recount posts on each symbol's latest daily day; every other row is unchanged.

    Only the latest day per symbol is recounted, so late posts that arrived
    after that day was first combined are included.
    """
    last = daily.groupBy("symbol_id").agg(F.max("date").alias("date")).withColumn("_last", F.lit(True))
    counts = (
        daily_post_counts(posts.where(F.col("post_time").isNotNull()))
        .withColumnRenamed("day", "date")
        .join(last.select("symbol_id", "date"), ["symbol_id", "date"], "left_semi")
    )
    out = daily.join(last, ["symbol_id", "date"], "left").join(counts, ["symbol_id", "date"], "left")
    return out.select(
        *[
            (
                F.when(F.col("_last"), F.coalesce(F.col("n"), F.lit(0)).cast("bigint")).otherwise(F.col("num_posts"))
                if c == "num_posts"
                else F.col(c)
            ).alias(c)
            for c in daily.columns
        ]
    )


def forward_averages(daily: DataFrame) -> DataFrame:
    """Means of the next 5 and next 10 prices and a 12-row dollar volume, per row.

    ``a5`` averages ``ohlc_average`` over rows i+1..i+5, ``a10`` over
    i+1..i+10 and ``v`` averages ``dollar_volume`` over rows i-1..i+10.  Only
    existing rows count, NULLs are skipped and an empty set gives NULL.
    """
    w = by_symbol()
    return daily.select(
        "symbol_id",
        "date",
        F.avg("ohlc_average").over(w.rowsBetween(1, 5)).alias("a5"),
        F.avg("ohlc_average").over(w.rowsBetween(1, 10)).alias("a10"),
        F.avg("dollar_volume").over(w.rowsBetween(-1, 10)).alias("v"),
    )


def with_target(daily: DataFrame, multiple_5: float = TARGET_MULTIPLE_5,
                multiple_10: float = TARGET_MULTIPLE_10, position: str = "history",
                target_col: str = "defined_target", earlier: F.Column | None = None) -> DataFrame:
    """Add the spike score in [0, 1] to every row of a daily table.

    For a symbol's rows in date order with 0-based position ``i`` and count
    ``n``, the score is NULL for the last 11 rows; otherwise it is the mean of
    ``ramp(a5, 5)`` and ``ramp(a10, 3)`` when the price is non-zero,
    ``i > 60``, ``a10 > 0.00015`` and ``v > 500``, and 0 in every other case.

    ``position="history"`` counts ``i`` over the symbol's whole history.
    ``position="pending"`` counts it over the rows whose target is still NULL,
    which reproduces the older daily behaviour where new targets stayed 0.
    If ``daily`` has only the end of each history, ``earlier`` is the number
    of a symbol's rows before it.
    """
    w = by_symbol()
    df = daily
    if position == "pending":
        pend = F.col(target_col).isNull() if target_col in daily.columns else F.lit(True)
        df = df.withColumn("_pending", pend)
        wp = Window.partitionBy("symbol_id", "_pending").orderBy("date")
        i = F.row_number().over(wp) - 1
        n = F.count(F.lit(1)).over(Window.partitionBy("symbol_id", "_pending"))
    elif position == "history":
        i = F.row_number().over(w) - 1
        n = F.count(F.lit(1)).over(Window.partitionBy("symbol_id"))
    else:
        raise ValueError("position must be 'history' or 'pending'")
    p = F.col("ohlc_average")
    a5 = F.avg("ohlc_average").over(w.rowsBetween(1, 5))
    a10 = F.avg("ohlc_average").over(w.rowsBetween(1, 10))
    v = F.avg("dollar_volume").over(w.rowsBetween(-1, 10))
    if earlier is not None:
        i, n = i + earlier, n + earlier
    df = df.withColumn("_i", i).withColumn("_n", n).withColumn("_a5", a5).withColumn("_a10", a10).withColumn("_v", v)
    gate = (
        (p != 0)
        & (F.col("_i") > TARGET_MIN_POSITION)
        & (F.col("_a10") > TARGET_MIN_PRICE)
        & (F.col("_v") > TARGET_MIN_DOLLAR_VOLUME)
    )
    score = (ramp_score("_a5", p, multiple_5) + ramp_score("_a10", p, multiple_10)) / F.lit(2.0)
    target = (
        F.when(F.col("_i") >= F.col("_n") - TARGET_TAIL, F.lit(None).cast("double"))
        .when(F.coalesce(gate, F.lit(False)), score)
        .otherwise(F.lit(0.0))
    )
    cols = [c for c in daily.columns if c != target_col]
    return df.select(*cols, target.alias(target_col))


def define_target(daily: DataFrame, reset: bool = False, position: str = "history") -> DataFrame:
    """Targets to write into a daily table, keyed by (symbol_id, date).

    Without ``reset`` only rows whose stored target is NULL are returned, so a
    daily run fills new rows and leaves labelled ones alone; with ``reset``
    every row is returned.  Positions count over the full history unless
    ``position="pending"``.
    """
    scored = with_target(daily, position=position, target_col="_new_target")
    if not reset and "defined_target" in daily.columns:
        scored = scored.where(F.col("defined_target").isNull())
    return scored.select("symbol_id", "date", F.col("_new_target").alias("defined_target"))


def daily_defaults(rows: DataFrame, now: dt.datetime | str) -> DataFrame:
    """New daily rows with the table's defaults: eligible, flags false, no target or scores."""
    now_c = F.lit(now).cast("timestamp_ntz")
    out = rows
    if "idx" not in rows.columns:
        out = out.withColumn("idx", serial_idx())
    defaults = {
        "defined_target": F.lit(None).cast("double"),
        "pred_eligible": F.lit(True),
        "working_train": F.lit(False),
        "working_validation": F.lit(False),
        "model_development_train": F.lit(False),
        "model_development_test": F.lit(False),
        "model_development_prediction": F.lit(None).cast("double"),
        "final_train": F.lit(False),
        "final_validation": F.lit(False),
        "final_prediction": F.lit(None).cast("double"),
        "created_date": now_c,
        "modified_date": F.lit(None).cast("timestamp_ntz"),
    }
    for c, v in defaults.items():
        if c not in out.columns:
            out = out.withColumn(c, v)
    return out

"""Quote validation, business-day fill and price lookups.

Per-symbol windows here run over one symbol's business days, whose number is
bounded by the calendar, not by the data volume, so partitioning by
``symbol_id`` keeps every window group small however many symbols there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PRICE_VALUES = ["open", "high", "low", "close", "volume"]


def _is_weekday(date_col) -> F.Column:
    # dayofweek: 1 = Sunday ... 7 = Saturday
    return F.dayofweek(date_col).between(2, 6)


def validate_price_rows(rows: DataFrame, symbols: DataFrame) -> DataFrame:
    """Attach ``symbol_id`` and a ``reject_reason`` to every parsed quote row.

    The first failing rule names the reason: ``bad_date`` (no date),
    ``unknown_symbol`` (the ticker matches no registered symbol, any case),
    ``bad_close`` (no close) and ``bad_volume`` (no volume, or negative).
    Accepted rows have a NULL reason.  Every input row appears once.
    """
    keys = symbols.select(F.upper(F.trim("symbol")).alias("_t"), F.col("symbol_id").alias("_sid"))
    keys = keys.groupBy("_t").agg(F.min("_sid").alias("_sid"))
    joined = rows.join(keys, rows["ticker"] == keys["_t"], "left")
    reason = (
        F.when(F.col("date").isNull(), "bad_date")
        .when(F.col("_sid").isNull(), "unknown_symbol")
        .when(F.col("close").isNull(), "bad_close")
        .when(F.col("volume").isNull() | (F.col("volume") < 0), "bad_volume")
    )
    return joined.select(*rows.columns, F.col("_sid").alias("symbol_id"), reason.alias("reject_reason"))


def accepted_quotes(validated: DataFrame) -> DataFrame:
    """Accepted weekday quotes, one per symbol and date: the lowest line number wins."""
    ok = validated.where(F.col("reject_reason").isNull() & _is_weekday(F.col("date")))
    best = ok.groupBy("symbol_id", "date").agg(
        F.min(F.struct("line_no", *PRICE_VALUES)).alias("q")
    )
    return best.select("symbol_id", "date", *[F.col(f"q.{c}").alias(c) for c in PRICE_VALUES])


def business_day_fill(quotes: DataFrame, as_of: dt.date | str = "2021-07-01",
                      fill_volume: str = "carry") -> DataFrame:
    """Expand each symbol's quotes to every Monday-to-Friday date and carry values forward.

    ``quotes`` holds at most one quote per symbol and date.  Weekend quotes are
    dropped before filling, so a Saturday price never reaches Monday.  Dates
    run from the first weekday quote to the later of the last quote and the
    day before ``as_of``; holidays are kept.  Each column takes its own last
    known value.  With ``fill_volume="zero"`` a day without a quote has volume 0.
    """
    if fill_volume not in ("carry", "zero"):
        raise ValueError("fill_volume must be 'carry' or 'zero'")
    q = quotes.where(_is_weekday(F.col("date")))
    end = F.date_sub(F.lit(as_of).cast("date"), 1)
    spans = q.groupBy("symbol_id").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    spine = spans.select(
        "symbol_id",
        F.explode(F.sequence("lo", F.greatest("hi", end))).alias("date"),
    ).where(_is_weekday(F.col("date")))
    marked = q.withColumn("_quoted", F.lit(True))
    joined = spine.join(marked, ["symbol_id", "date"], "left")
    w = Window.partitionBy("symbol_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    filled = [F.last(c, ignorenulls=True).over(w).alias(c) for c in ["open", "high", "low", "close"]]
    if fill_volume == "carry":
        vol = F.last("volume", ignorenulls=True).over(w)
    else:
        vol = F.when(F.col("_quoted").isNull(), F.lit(0).cast("bigint")).otherwise(F.col("volume"))
    out = joined.select("symbol_id", "date", *filled, vol.cast("bigint").alias("volume"))
    return out.where(F.col("close").isNotNull())


def new_price_rows(filled: DataFrame, prices: DataFrame) -> DataFrame:
    """Filled days not yet stored; stored days are never compared or corrected."""
    return filled.join(prices.select("symbol_id", "date"), ["symbol_id", "date"], "left_anti")


def with_archive(prices: DataFrame, archive: DataFrame) -> DataFrame:
    """Stored quotes together with archived days; a day in both keeps its stored values."""
    return prices.unionByName(new_price_rows(archive, prices))


def price_measures(prices: DataFrame) -> DataFrame:
    """Average price and dollar volume per price row, in double precision.

    ``ohlc_average = (open + high + low + close) / 4`` and
    ``dollar_volume = (open + high + low + close) * volume / 4``.
    """
    s = F.col("open") + F.col("high") + F.col("low") + F.col("close")
    return prices.select(
        "symbol_id",
        "date",
        (s / F.lit(4.0)).alias("ohlc_average"),
        ((s * F.col("volume").cast("double")) / F.lit(4.0)).alias("dollar_volume"),
    )


def latest_dates(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Latest date per symbol."""
    return df.groupBy("symbol_id").agg(F.max(date_col).alias("max_date"))


def rows_per_symbol(df: DataFrame) -> DataFrame:
    """Row count per symbol."""
    return df.groupBy("symbol_id").agg(F.count(F.lit(1)).alias("n"))


def symbols_with_history(df: DataFrame, num_days: int = 60) -> DataFrame:
    """Symbols with strictly more than ``num_days`` rows."""
    return rows_per_symbol(df).where(F.col("n") > num_days)


def nth_date(prices: DataFrame, n: int = 160) -> DataFrame:
    """Each symbol's ``n``-th earliest date, or its last date when it has fewer."""
    w = Window.partitionBy("symbol_id").orderBy("date")
    ranked = prices.select("symbol_id", "date", F.row_number().over(w).alias("_rn"))
    return ranked.where(F.col("_rn") <= n).groupBy("symbol_id").agg(F.max("date").alias("nth_date"))


def stored_keys(posts: DataFrame, prices: DataFrame, symbol_id: int | None = None,
                between: tuple[int, int] | None = None) -> DataFrame:
    """Keys already stored: post numbers (kind ``post``) and price days (kind ``price``).

    A price day is given as days since 1970-01-01.  Optional filters restrict
    to one symbol and to an inclusive range of values.
    """
    p = posts.select(F.lit("post").alias("kind"), "symbol_id", F.col("post_number").alias("value"))
    q = prices.select(
        F.lit("price").alias("kind"),
        "symbol_id",
        F.datediff("date", F.lit("1970-01-01").cast("date")).cast("bigint").alias("value"),
    )
    out = p.unionByName(q)
    if symbol_id is not None:
        out = out.where(F.col("symbol_id") == F.lit(symbol_id))
    if between is not None:
        out = out.where(F.col("value").between(between[0], between[1]))
    return out.distinct()

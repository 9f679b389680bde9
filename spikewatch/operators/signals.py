"""Buy signals, the top list, the daily digest, the signal log and notices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spikewatch.operators.daily import forward_averages


def apply_threshold(scores: DataFrame, threshold: float = 0.2, score: str = "score") -> DataFrame:
    """``buy`` is true when the score is strictly above the threshold; NULL or NaN gives false."""
    s = F.col(score)
    buy = F.coalesce((s > F.lit(float(threshold))) & ~F.isnan(s), F.lit(False))
    return scores.withColumn("buy", buy)


def top_signals(scores: DataFrame, symbols: DataFrame, k: int = 5, score: str = "score") -> DataFrame:
    """The ``k`` highest scores (ties by symbol id) with upper-case ticker and a truncated percent."""
    order = [F.desc(score), F.asc("symbol_id")]
    top = scores.where(F.col(score).isNotNull()).orderBy(*order).limit(k)
    named = top.join(symbols.select("symbol_id", F.upper("symbol").alias("symbol")), "symbol_id", "left")
    return named.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
        "symbol_id",
        "symbol",
        F.col(score).alias("score"),
        F.floor(F.col(score) * 100).cast("bigint").alias("percent"),
    )


def signal_digest(signals: DataFrame, min_signals: int = 2) -> DataFrame:
    """One row per day with its buy tickers (upper case, by symbol id, joined by ", ").

    Only days with at least ``min_signals`` buys get a row.
    """
    per_day = signals.groupBy("date").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.array_sort(F.collect_list(F.struct("symbol_id", F.upper("symbol").alias("t")))).alias("_l"),
    )
    return per_day.where(F.col("n") >= min_signals).select(
        "date", "n", F.array_join(F.transform("_l", lambda x: x["t"]), ", ").alias("tickers")
    )


def signal_log_rows(signals: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Log rows for buy signals: their date (or ``as_of``) and upper-case ticker."""
    date = F.lit(as_of).cast("date") if as_of is not None else F.col("date")
    return signals.select(date.alias("date"), F.upper("symbol").alias("symbol"))


def append_signal_log(log: DataFrame, signals: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """The log after appending a dated row per signal; rows are never removed."""
    return log.select("date", "symbol").unionByName(signal_log_rows(signals, as_of))


def notice_text(renames: DataFrame) -> DataFrame:
    """Outbox rows for rename notices: subject, plain-text body and content type."""
    new = F.upper("new_symbol")
    old = F.upper("old_symbol")
    return renames.select(
        "symbol_id",
        F.lit("rename").alias("topic"),
        F.format_string("Ticker change: %s", new).alias("subject"),
        F.format_string(
            "The board %s changed its ticker from %s to %s (previous board code %s).",
            F.col("new_code"), old, new, F.col("old_code"),
        ).alias("body"),
        F.lit("text/plain").alias("content_type"),
    )


def _escape_html(c: Column) -> Column:
    for plain, safe in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        c = F.replace(c, F.lit(plain), F.lit(safe))
    return c


def summary_notices(digest: DataFrame) -> DataFrame:
    """Outbox rows that tell each digest's buys, as HTML."""
    return digest.select(
        F.lit("prediction").alias("topic"),
        "date",
        F.lit(None).cast("bigint").alias("symbol_id"),
        F.lit(None).cast("bigint").alias("requested"),
        F.concat(F.lit("Daily Summary for "), F.date_format("date", "yyyy-MM-dd")).alias("subject"),
        F.concat(F.lit("<html><body><p>Buy signals: "), _escape_html(F.col("tickers")), F.lit("</p></body></html>")).alias("body"),
        F.lit("text/html").alias("content_type"),
    )


def error_notices(failed: DataFrame) -> DataFrame:
    """Outbox rows that pass on the text of failed board fetches."""
    return failed.select(
        F.lit("error").alias("topic"), "date", "symbol_id", "requested",
        F.lit("ERROR ALERT").alias("subject"), F.col("text").alias("body"), F.lit("text/plain").alias("content_type"),
    )


def signal_backtest(scores: DataFrame, daily: DataFrame, threshold: float = 0.2) -> DataFrame:
    """What followed the buys, and what followed all scored days, month by month.

    ``scores`` has one ``score`` per symbol and day, ``daily`` the measures and targets.  Days without a target
    or with a price that is not above 0 do not count.  ``kind`` is ``buy`` or ``all`` (buys included), ``hits``
    the days whose target is above 0, and ``mean_gain`` the mean of the next five days' average price over the
    day's own, less 1.  A month without buys has no ``buy`` row.
    """
    key = ["symbol_id", "date"]
    counted = daily.where(F.col("defined_target").isNotNull() & (F.col("ohlc_average") > 0)).select(*key, "ohlc_average", "defined_target")
    rows = apply_threshold(scores, threshold).join(counted, key).join(forward_averages(daily).select(*key, "a5"), key)
    kinds = F.when(F.col("buy"), F.array(F.lit("all"), F.lit("buy"))).otherwise(F.array(F.lit("all")))
    return (
        rows.select(
            F.trunc("date", "month").alias("month"), F.explode(kinds).alias("kind"),
            (F.col("defined_target") > 0).cast("bigint").alias("hit"), (F.col("a5") / F.col("ohlc_average") - 1).alias("gain"),
        )
        .groupBy("month", "kind")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("hit").alias("hits"), F.avg("gain").alias("mean_gain"))
    )

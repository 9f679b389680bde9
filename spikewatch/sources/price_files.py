"""Parsing landed quote files.

Each landed file is one row holding the whole CSV text.  A file is a single
ticker's history, so it is split and exploded inside one task; the work is
spread over files, never over one file's lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.functions.text import parse_date, parse_double, parse_whole

PRICE_COLUMNS = ["date", "open", "high", "low", "close", "volume"]


def ticker_of_file(file_name) -> F.Column:
    """``ABC.csv`` gives ``ABC``: the name before ``.csv``, upper-cased."""
    return F.upper(F.regexp_replace(F.col(file_name) if isinstance(file_name, str) else file_name,
                                    r"(?i)\.csv$", ""))


def read_price_csv(price_files: DataFrame, footer_rows: int = 18) -> DataFrame:
    """Parse every landed quote file into typed rows.

    Line 1 is the header, whose names (any case) fix the column order.  The
    last ``footer_rows`` non-blank lines are a footer and blank lines are
    ignored.  ``line_no`` is the 1-based line position in the body.  A cell that
    is empty, ``null`` or unreadable gives NULL in that column and the row
    stays.  A file with no data lines adds nothing.

    Output: ticker, fetched_at, line_no, date, open, high, low, close, volume.
    """
    lines = F.split(F.col("body"), r"\r?\n", -1)
    files = price_files.select(
        ticker_of_file("file_name").alias("ticker"),
        "fetched_at",
        lines.alias("lines"),
    ).withColumn(
        "nonblank",
        F.filter(F.sequence(F.lit(1), F.greatest(F.size("lines"), F.lit(1))),
                 lambda i: F.trim(F.element_at("lines", i)) != ""),
    )
    header_pos = F.coalesce(F.try_element_at("nonblank", F.lit(1)), F.lit(0))
    header = F.transform(
        F.split(F.coalesce(F.try_element_at("lines", F.greatest(header_pos, F.lit(1))), F.lit("")), ",", -1),
        lambda h: F.lower(F.trim(h)),
    )
    last_data = F.size("nonblank") - footer_rows
    cutoff = F.when(last_data >= 2, F.try_element_at("nonblank", last_data)).otherwise(F.lit(0))
    per_file = files.select(
        "ticker",
        "fetched_at",
        header_pos.alias("_first"),
        cutoff.alias("_last"),
        *[F.array_position(header, c).cast("int").alias(f"ix_{c}") for c in PRICE_COLUMNS],
        F.posexplode_outer("lines").alias("_pos", "line"),
    )
    line_no = F.col("_pos") + 1
    rows = per_file.where(
        F.col("_pos").isNotNull() & (line_no > F.col("_first")) & (line_no <= F.col("_last")) & (F.trim("line") != "")
    ).withColumn("cells", F.split(F.col("line"), ",", -1))

    def cell(c: str) -> F.Column:
        ix = F.col(f"ix_{c}")
        return F.when(ix > 0, F.try_element_at("cells", ix))

    return rows.select(
        "ticker",
        "fetched_at",
        line_no.cast("bigint").alias("line_no"),
        parse_date(cell("date")).alias("date"),
        *[parse_double(cell(c)).alias(c) for c in ["open", "high", "low", "close"]],
        parse_whole(cell("volume")).alias("volume"),
    )


def newest_files(price_files: DataFrame) -> DataFrame:
    """Keep one file per ticker: the latest fetch, and on a tie the longer body."""
    best = price_files.groupBy(ticker_of_file("file_name").alias("ticker")).agg(
        F.max(F.struct("fetched_at", F.length("body").alias("len"))).alias("best")
    )
    return (
        price_files.withColumn("ticker", ticker_of_file("file_name"))
        .withColumn("len", F.length("body"))
        .join(best, "ticker")
        .where((F.col("fetched_at") == F.col("best.fetched_at")) & (F.col("len") == F.col("best.len")))
        .dropDuplicates(["ticker"])
        .select("file_name", "fetched_at", "body")
    )

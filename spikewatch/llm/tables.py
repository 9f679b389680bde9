"""Intermediate tables of the corpus jobs, written to the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.session import run_dir


#: For rows of megabytes.  Parquet otherwise looks at the size of a row group only after 100 rows, and a group
#: is held in memory as a whole where it is written and where it is read.
LARGE_ROWS = {"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}


def saved(df: DataFrame, name: str, options: dict[str, int] | None = None) -> DataFrame:
    """``df`` written once as Parquet and read back, so that later steps and lost executors don't repeat its work."""
    spark = df.sparkSession
    path = run_dir(spark, f"llm-{name}")
    df.write.options(**(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the two columns that text jobs need, as ``doc_id`` long and ``text`` string, whatever else the table holds."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))


def smallest(df: DataFrame, by: Column, number: int, rows: int) -> DataFrame:
    """The ``number`` rows of ``df`` with the smallest 64-bit hashes ``by``; ties by all other columns.

    ``rows`` is how many ``df`` has, or more.  With it, hashes far above the cut are dropped where they are
    read, and the tasks together pass on about ``4 * number`` rows rather than ``number`` each.
    """
    if rows > 4 * number:
        df = df.where(by < F.lit(int(2**64 * 4 * number / rows) - 2**63))
    return df.orderBy(by, *df.columns).limit(number)

"""Structured Streaming forms of the incremental loads.

Each stream reads files as they land, keeps its progress in a checkpoint
folder and writes every micro-batch under its batch id with overwrite, so a
batch replayed after a failure replaces its own output instead of adding to
it.  Run with ``trigger(availableNow=True)`` they process everything present
and stop, and their final result equals the batch jobs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from spikewatch.operators import messages as M
from spikewatch.schemas import LANDED_PAGES, MESSAGES, POSTS


def _batch_sink(out_dir: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{out_dir}/batch={batch_id:09d}"
        )

    return sink


def _read_batches(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """All batch outputs under ``out_dir``, or None before the first batch."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path) or not fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{out_dir}/batch=*")):
        return None
    return spark.read.parquet(f"{out_dir}/batch=*")


def _reader(spark: SparkSession, schema, max_files_per_trigger: int | None, file_glob: str | None):
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader


def _counted_posts(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """Every post that a post-count stream has counted, with its ``batch`` and ``month``; None before the first batch."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{out_dir}/posts")
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return None
    schema = "symbol_id bigint, day date, post_number bigint, batch int, month int"
    return spark.read.schema(schema).option("basePath", f"{out_dir}/posts").parquet(f"{out_dir}/posts")


def _post_count_sink(out_dir: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark, day = batch.sparkSession, F.to_date("post_time")
        posts = batch.select("symbol_id", day.alias("day"), "post_number", (F.year(day) * 100 + F.month(day)).alias("month")).distinct()
        counted = _counted_posts(spark, out_dir)
        if counted is not None:
            months = [r["month"] for r in posts.select("month").distinct().collect()]
            known = counted.where((F.col("batch") < batch_id) & F.col("month").isin(months)).alias("known")
            same = [F.col(f"new.{c}").eqNullSafe(F.col(f"known.{c}")) for c in ("symbol_id", "day", "post_number")]
            posts = posts.alias("new").join(known, same, "left_anti")
        posts.write.mode("overwrite").partitionBy("month").parquet(f"{out_dir}/posts/batch={batch_id}")
        new = _counted_posts(spark, out_dir).where(F.col("batch") == batch_id)
        _batch_sink(out_dir)(new.groupBy("symbol_id", "day").agg(F.count(F.lit(1)).alias("n")), batch_id)

    return sink


def stream_post_counts(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True,
                       file_glob: str | None = None):
    """Start the streaming post count: distinct post numbers per symbol and day.

    Tombstones (no time) are ignored.  A late post is counted in its own day however late it is, and a post
    seen twice counts once.  The stream itself keeps no state: counted posts are stored by the month of
    their day, and a batch is compared with the months of its own posts only, so neither memory nor the
    checkpoint grows with the history.  Each batch writes what it adds to the counts;
    :func:`read_post_counts` sums that up.
    """
    posts = _reader(spark, POSTS, max_files_per_trigger, file_glob).parquet(source).where(F.col("post_time").isNotNull())
    w = posts.writeStream.foreachBatch(_post_count_sink(out_dir)).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_post_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current counts from a post-count stream's output: the sum of what its batches added."""
    out = _read_batches(spark, out_dir)
    if out is None:
        return spark.createDataFrame([], "symbol_id bigint, day date, n bigint")
    return out.groupBy("symbol_id", "day").agg(F.sum("n").alias("n"))


def stream_messages(spark: SparkSession, source: str, stored_messages: DataFrame, lexicon: DataFrame,
                    out_dir: str, checkpoint: str, max_files_per_trigger: int | None = None,
                    file_glob: str | None = None):
    """Start the streaming sentiment backfill over landed page files.

    Each batch keeps message pages, takes the earliest landing per id, parses,
    classifies and scores it, and skips ids already stored or written by an
    earlier batch.  A replayed batch excludes only earlier batches' output and
    overwrites its own, so nothing is lost or repeated across a restart.
    """
    pages = _reader(spark, LANDED_PAGES, max_files_per_trigger, file_glob).parquet(source).where(F.col("kind") == "message")
    stored_ids = stored_messages.select("message_id")

    def sink(batch: DataFrame, batch_id: int) -> None:
        prior = stored_ids
        earlier = _read_batches(batch.sparkSession, out_dir)
        if earlier is not None:
            prior = prior.unionByName(earlier.where(F.col("batch_id") < batch_id).select("message_id"))
        new = M.load_messages(batch, prior, lexicon, F.current_timestamp())
        new.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{out_dir}/batch={batch_id:09d}"
        )

    return (
        pages.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_stream_messages(spark: SparkSession, out_dir: str) -> DataFrame:
    out = _read_batches(spark, out_dir)
    return spark.createDataFrame([], MESSAGES) if out is None else out.drop("batch_id")


# ---- per-symbol scoring ----------------------------------------------------

SCORE_STATE = "dates array<date>, ohlc array<double>, dv array<double>, np array<double>"
SCORE_OUT = "symbol_id bigint, date date, prediction double"


MEASURES = ["ohlc_average", "dollar_volume", "num_posts"]


def _window_scores(scorer, num_days: int, power: float):
    def fn(key, pdfs, state):
        new = pd.concat(list(pdfs), ignore_index=True)[["date", *MEASURES]].astype({c: float for c in MEASURES})
        new = new.sort_values(["date", *MEASURES]).drop_duplicates("date", keep="last")
        rows = new
        if state.exists:
            stored = pd.DataFrame(dict(zip(new.columns, map(list, state.get)))).astype({c: float for c in MEASURES})
            rows = pd.concat([stored[~stored["date"].isin(new["date"])], new]).sort_values("date")
        # A row's score changes with any row of its window, so each new row reaches num_days rows on.
        reached = np.convolve(rows["date"].isin(new["date"]), np.ones(num_days))[: len(rows)] > 0.5
        prediction = np.full(len(rows), np.nan)
        if len(rows) >= num_days:
            windows = np.lib.stride_tricks.sliding_window_view(rows[MEASURES].to_numpy(), num_days, axis=0)
            at = np.flatnonzero(reached[num_days - 1:])
            at = at[~np.isnan(windows[at]).any(axis=(1, 2))]
            if len(at):
                norms = np.sqrt((windows[at] ** 2).sum(axis=2, keepdims=True))
                raw = np.asarray(scorer((windows[at] / np.where(norms > 0, norms, 1.0)).reshape(len(at), -1)), dtype=float)
                prediction[at + num_days - 1] = np.maximum(raw, 0.0) ** (1.0 / power)
        state.update((list(rows["date"]), *([None if np.isnan(x) else x for x in rows[c].tolist()] for c in MEASURES)))
        yield pd.DataFrame({"symbol_id": key[0], "date": rows["date"], "prediction": prediction})[reached]

    return fn


def stream_scores(spark: SparkSession, source: str, scorer, out_dir: str, checkpoint: str,
                  num_days: int = 60, power: float = 2.0, max_files_per_trigger: int | None = None,
                  file_glob: str | None = None):
    """Start scoring daily rows as they arrive, each with its symbol's previous rows.

    Days may arrive in any order, and a day that arrives again replaces the one before: the rows after it whose
    windows hold it are scored once more, and :func:`read_stream_scores` takes each row's latest score.  For that, the
    state holds a symbol's whole history, which is four numbers a trading day.  ``scorer`` maps an
    (n, 3 * num_days) NumPy array of features to raw outputs; predictions undo the target power.  Rows without a
    full, complete window get NULL.
    """
    schema = "symbol_id bigint, date date, ohlc_average double, dollar_volume double, num_posts bigint"
    rows = _reader(spark, schema, max_files_per_trigger, file_glob).parquet(source)
    scored = rows.groupBy("symbol_id").applyInPandasWithState(
        _window_scores(scorer, num_days, power), SCORE_OUT, SCORE_STATE, "append", GroupStateTimeout.NoTimeout
    )
    return (
        scored.writeStream.outputMode("append")
        .foreachBatch(_batch_sink(out_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_stream_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest score of every row that a score stream has seen."""
    out = _read_batches(spark, out_dir)
    if out is None:
        return spark.createDataFrame([], SCORE_OUT)
    return out.groupBy("symbol_id", "date").agg(F.max_by("prediction", "batch_id").alias("prediction"))

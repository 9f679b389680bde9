"""Scoring daily rows with a fitted model and storing the scores."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.functions.numeric import target_power
from spikewatch.operators.features import feature_vectors, mark_ineligible

PREDICTION_COLUMNS = ("model_development_prediction", "final_prediction")


def rows_to_score(daily: DataFrame, mode: str = "overwrite", column: str = "final_prediction") -> DataFrame:
    """Keys of the rows that a scoring run picks from a daily table with ``pred_eligible``.

    ``overwrite`` picks every eligible row, ``append`` those whose ``column`` is still NULL (all when the
    table has no such column).  A stored 0 is a score.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    picked = daily.where("pred_eligible")
    if mode == "append" and column in daily.columns:
        picked = picked.where(F.col(column).isNull())
    return picked.select("symbol_id", "date")


def score_rows(daily: DataFrame, scorer: Callable[[DataFrame], DataFrame], mode: str = "overwrite",
               column: str = "model_development_prediction", num_days: int = 60, power: float = 2.0) -> DataFrame:
    """Predictions for every daily row: eligible rows are scored, the rest get NULL.

    ``scorer`` maps rows with ``features`` to rows with a raw output ``raw``;
    the prediction undoes the target power (a negative raw output gives 0).
    ``mode="overwrite"`` scores every eligible row; ``mode="append"`` only rows
    whose ``column`` is still NULL (all rows when the column is absent).
    Features are built over the full history before rows are chosen, so a
    row's window never loses its earlier days.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    picked = mark_ineligible(daily, num_days).where("pred_eligible").select("symbol_id", "date")
    if mode == "append" and column in daily.columns:
        picked = picked.join(daily.where(F.col(column).isNull()).select("symbol_id", "date"), ["symbol_id", "date"], "left_semi")
    pending = feature_vectors(daily, num_days, target_col="_none_", members=picked).drop("target")
    raw = scorer(pending).select("symbol_id", "date", "raw")
    scored = raw.select("symbol_id", "date", target_power(F.col("raw"), power, inverse=True).alias("prediction"))
    return daily.select("symbol_id", "date").join(scored, ["symbol_id", "date"], "left")


def write_predictions(daily: DataFrame, scores: DataFrame, column: str = "model_development_prediction",
                      now: dt.datetime | str = "2021-07-01 00:00:00") -> DataFrame:
    """The daily table with scores stored by key in the chosen prediction column.

    Rows with a score get it and ``modified_date = now``; other rows keep
    their stored values (NULL on a fresh table).
    """
    if column not in PREDICTION_COLUMNS:
        raise ValueError(f"column must be one of {PREDICTION_COLUMNS}")
    s = scores.select(
        "symbol_id", "date", F.col("prediction").alias("_p"), F.col("prediction").isNotNull().alias("_hit")
    )
    out = daily.join(s, ["symbol_id", "date"], "left")
    cols = []
    for c in PREDICTION_COLUMNS:
        old = F.col(c) if c in daily.columns else F.lit(None).cast("double")
        cols.append((F.when(F.col("_hit"), F.col("_p")).otherwise(old) if c == column else old).alias(c))
    old_mod = F.col("modified_date") if "modified_date" in daily.columns else F.lit(None).cast("timestamp_ntz")
    mod = F.when(F.col("_hit"), F.lit(now).cast("timestamp_ntz")).otherwise(old_mod).alias("modified_date")
    keep = [c for c in daily.columns if c not in (*PREDICTION_COLUMNS, "modified_date")]
    return out.select(*keep, *cols, mod)

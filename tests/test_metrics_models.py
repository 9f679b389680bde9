"""Metrics against brute force, sentiment on made-up messages, and model fits."""

import datetime as dt
import itertools
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from spikewatch.functions.numeric import target_power
from spikewatch.models.linear import LinearModel, fit_linear
from spikewatch.operators.signals import apply_threshold, signal_digest, top_signals


def test_signals(spark):
    scores = spark.createDataFrame([(1, 0.2), (2, 0.21), (3, float("nan")), (4, None)], "symbol_id bigint, score double")
    assert {r["symbol_id"]: r["buy"] for r in apply_threshold(scores).collect()} == {1: False, 2: True, 3: False, 4: False}
    symbols = spark.createDataFrame([(1, "aa"), (2, "bb")], "symbol_id bigint, symbol string")
    top = top_signals(scores.where("symbol_id < 3"), symbols, 5).collect()
    assert [(r["rank"], r["symbol"], r["percent"]) for r in top] == [(1, "BB", 21), (2, "AA", 20)]
    d = dt.date(2021, 6, 1)
    sig = spark.createDataFrame([(d, 2, "bb"), (d, 1, "aa"), (dt.date(2021, 6, 2), 1, "aa")],
                                "date date, symbol_id bigint, symbol string")
    assert [(r["date"], r["n"], r["tickers"]) for r in signal_digest(sig).collect()] == [(d, 2, "AA, BB")]


def planted(spark, n=600, k=6, seed=0):
    rng = np.random.default_rng(seed)
    x = rng.uniform(0, 1, size=(n, k))
    y = 0.8 * x[:, 0] - 0.3 * x[:, 1] + 0.1
    rows = [(i, [float(v) for v in x[i]], float(y[i])) for i in range(n)]
    return spark.createDataFrame(rows, "idx bigint, features array<double>, target double"), x, y


def test_fit_linear_matches_least_squares(spark):
    df, x, y = planted(spark)
    model = fit_linear(df)
    assert np.allclose(model.weights[:2], [0.8, -0.3], atol=1e-8) and abs(model.intercept - 0.1) < 1e-8
    dup = df.withColumn("features", F.concat("features", F.array(F.col("features")[0])))
    m2 = fit_linear(dup)
    design = np.hstack([x, x[:, :1]])
    xc = design - design.mean(axis=0)
    coef = np.linalg.pinv(xc) @ (y - y.mean())
    assert np.allclose(m2.weights, coef, atol=1e-6)
    scored = LinearModel(m2.weights, m2.intercept).predict(dup).select("prediction").collect()
    assert np.allclose([r["prediction"] for r in scored], y, atol=1e-6)


def test_linear_scores_are_computed_once_a_row(spark):
    """However often later steps read or filter a score, and with gaps where an array isn't whole."""
    rows = [(1, [1.0, 2.0]), (2, [1.0, None]), (3, None), (4, [1.0]), (5, [-3.0, 0.5]), (6, [float("nan"), 1.0])]
    df = spark.createDataFrame(rows, "id int, features array<double>")
    scored = LinearModel([2.0, 4.0], 1.0).predict(df)
    got = {r["id"]: r["prediction"] for r in scored.collect()}
    assert np.isnan(got.pop(6)) and got == {1: 11.0, 2: None, 3: None, 4: None, 5: -3.0}
    root = scored.select("id", target_power("prediction", inverse=True).alias("score")).where("score is not null and score < 9")
    assert root._jdf.queryExecution().optimizedPlan().toString().count("fn(") == 1
    assert [r["id"] for r in root.orderBy("id").collect()] == [1, 5, 6]

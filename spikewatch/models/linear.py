"""Least squares on feature arrays, and linear scoring.

The fit needs only ``X'X`` and ``X'y``.  Each partition adds up its own rows'
products with NumPy; the partial sums are exploded to (position, value) rows
and summed by Spark, so only the (k+1)^2 totals reach the driver, never the
rows.  The driver then solves the small system with a pseudo-inverse, which
gives the minimum-norm solution when the design is rank-deficient.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf


def _dot(weights: list[float]):
    """Product of the weights with each array; NULL if the array or one of its values is, or if the lengths differ."""

    def fn(arrays: pa.Array) -> pa.Array:
        sizes = arrays.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
        values = arrays.flatten()
        starts = np.cumsum(np.maximum(sizes, 0)) - np.maximum(sizes, 0)
        whole = np.flatnonzero(sizes == len(weights))
        x, gaps = values.to_numpy(zero_copy_only=False), values.is_null().to_numpy(zero_copy_only=False)
        total = np.zeros(len(whole))
        missing = np.zeros(len(whole), dtype=bool)
        # Added up value by value, so that a score doesn't depend on which rows are scored with it.
        for k, w in enumerate(weights):
            total += x[starts[whole] + k] * w
            if values.null_count:
                missing |= gaps[starts[whole] + k]
        out, known = np.zeros(len(sizes)), np.zeros(len(sizes), dtype=bool)
        out[whole], known[whole] = total, ~missing
        return pa.array(out, mask=~known)

    return fn


@dataclass
class LinearModel:
    """``raw = intercept + w . x``, optionally passed through ``tanh``."""

    weights: list[float]
    intercept: float = 0.0
    link: str = "identity"

    def raw(self, features: Column | str) -> Column:
        f = F.col(features) if isinstance(features, str) else features
        # Not deterministic by declaration only: Spark would repeat a deterministic
        # score wherever a later step filters on it or reads it twice.
        dot = arrow_udf(_dot(self.weights), "double").asNondeterministic()(f.cast("array<double>"))
        out = dot + F.lit(float(self.intercept))
        if self.link == "tanh":
            return F.tanh(out)
        if self.link != "identity":
            raise ValueError(f"unknown link {self.link!r}")
        return out

    def predict(self, df: DataFrame, features: str = "features", out: str = "prediction") -> DataFrame:
        return df.withColumn(out, self.raw(features))


def _partial_moments(width: int):
    k = width + 1

    def fn(batches):
        xtx = np.zeros((k, k))
        xty = np.zeros(k)
        n = 0
        for b in batches:
            if len(b) == 0:
                continue
            x = np.vstack(b["features"].to_numpy())
            x = np.hstack([np.ones((x.shape[0], 1)), x])
            y = b["y"].to_numpy(dtype=float)
            xtx += x.T @ x
            xty += x.T @ y
            n += x.shape[0]
        if n == 0:
            return
        vals = np.concatenate([xtx.ravel(), xty])
        yield pd.DataFrame({"pos": np.arange(vals.size, dtype=np.int64), "v": vals})

    return fn


def fit_linear(train: DataFrame, features: str = "features", target: str = "target") -> LinearModel:
    """Ordinary least squares with an intercept and no regularisation.

    Rows with a NULL target are ignored.  With a rank-deficient design the
    coefficients are the minimum-norm least-squares solution of the
    centred problem, as the usual pseudo-inverse fit gives.
    """
    data = train.where(F.col(target).isNotNull()).select(
        F.col(features).alias("features"), F.col(target).cast("double").alias("y")
    )
    first = data.select(F.size("features").alias("k")).first()
    if first is None:
        raise ValueError("no training rows")
    width = int(first["k"])
    k = width + 1
    sums = (
        data.mapInPandas(_partial_moments(width), "pos long, v double")
        .groupBy("pos")
        .agg(F.sum("v").alias("v"))
        .orderBy("pos")
    )
    vals = np.array([r["v"] for r in sums.collect()])
    xtx = vals[: k * k].reshape(k, k)
    xty = vals[k * k:]
    n = xtx[0, 0]
    mean_x = xtx[0, 1:] / n
    mean_y = xty[0] / n
    cxx = xtx[1:, 1:] - n * np.outer(mean_x, mean_x)
    cxy = xty[1:] - n * mean_x * mean_y
    coef = np.linalg.pinv(cxx, rcond=1e-10, hermitian=True) @ cxy
    intercept = mean_y - mean_x @ coef
    return LinearModel([float(c) for c in coef], float(intercept))

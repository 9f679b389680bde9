"""Numeric column expressions: the spike ramp, window scaling and the target power."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ramp_score(future: Column | str, price: Column | str, multiple: float) -> Column:
    """0 when ``future`` is below ``price``, 1 above ``multiple`` times it, linear between.

    A NULL input gives NULL.  The caller guarantees ``price != 0``; a zero price
    still gives NULL instead of raising.
    """
    a, p = _col(future), _col(price)
    return (
        F.when(a > F.lit(float(multiple)) * p, F.lit(1.0))
        .when(a < p, F.lit(0.0))
        .otherwise(F.try_divide(a - p, p * F.lit(float(multiple) - 1.0)))
    )


def l2_normalize(arr: Column | str) -> Column:
    """Divide an array of doubles by its Euclidean norm; an all-zero array stays zero."""
    a = _col(arr)
    norm = F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x * x))
    return F.when(norm == 0, a).otherwise(F.transform(a, lambda x: x / norm))


def target_power(c: Column | str, p: float = 2.0, inverse: bool = False) -> Column:
    """Raise a target to ``p`` for training, or undo it on a model output.

    The inverse maps a raw output to ``raw ** (1/p)``; a negative raw output
    (NaN after the root) becomes 0.
    """
    x = _col(c)
    if not inverse:
        return F.pow(x, F.lit(float(p)))
    root = F.pow(x, F.lit(1.0 / float(p)))
    return F.when(x < 0, F.lit(0.0)).otherwise(F.nanvl(root, F.lit(0.0)))

"""Ordered-series operators: running totals and Savitzky-Golay smoothing without a single-task window."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.operators.stats import running_sums


def running_total(df: DataFrame, by: Sequence[str], order: str, cols: Sequence[str]) -> DataFrame:
    """Cumulative sums ``<col>_running`` of ``cols`` within each ``by`` group in ``order``.

    A long series (or no ``by`` at all) is split into ranges with offsets, never one ordered task.
    """
    return running_sums(df, by, [order], cols)


def savgol_weights(window: int, degree: int) -> np.ndarray:
    """Hat matrix of a least-squares polynomial fit on ``window`` evenly spaced points.

    Row t gives the weights that evaluate the fitted polynomial at point t.
    """
    x = np.arange(window, dtype=np.float64) - (window - 1) / 2.0
    X = np.vander(x, min(degree + 1, window), increasing=True)
    return X @ np.linalg.pinv(X)


def savgol_smooth(series: DataFrame, index: str, value: str, window: int = 53, degree: int = 3, name: str = "smoothed") -> DataFrame:
    """Savitzky-Golay smoothing of a gap-free series indexed 0..N-1.

    Interior points take the fitted polynomial over the ``window`` points centred on them; the first
    and last half-windows take the polynomial fitted to the first, respectively last, window.  With
    fewer than ``window`` points the polynomial is fitted to the whole series.  Each point sends its
    weighted value to the targets whose window holds it, and the targets sum them, so the work is
    spread over the series instead of one ordered window.
    """
    n = series.count()
    w = min(window, n) if n else window
    if n == 0:
        return series.withColumn(name, F.lit(None).cast("double"))
    hat = savgol_weights(w, degree)
    half = (window - 1) // 2 if n >= window else 0
    table = F.array(*[F.array(*[F.lit(float(v)) for v in row]) for row in hat])
    src = series.select(F.col(index).alias("j"), F.col(value).cast("double").alias("y"))
    src = src.select("j", "y", F.explode(F.sequence(F.lit(-(w - 1)), F.lit(w - 1))).alias("d"))
    tgt = src.withColumn("i", F.col("j") + F.col("d")).filter((F.col("i") >= 0) & (F.col("i") < n))
    start = F.least(F.greatest(F.col("i") - F.lit(half), F.lit(0)), F.lit(n - w)) if n >= window else F.lit(0)
    tgt = tgt.withColumn("s", start).filter((F.col("j") >= F.col("s")) & (F.col("j") <= F.col("s") + (w - 1)))
    weight = F.element_at(F.element_at(table, (F.col("i") - F.col("s") + 1).cast("int")), (F.col("j") - F.col("s") + 1).cast("int"))
    sm = tgt.groupBy(F.col("i").alias(index)).agg(F.sum(weight * F.col("y")).alias(name))
    return series.join(sm, index, "left")

"""Simulated columns: strata, quantiles against numerical distribution functions, parameters that differ by row."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
from pyspark.sql import functions as F

from fathom.operators import variates


def one_in_each(u):
    """Whether sorted probabilities fall one by one into equal slices, give or take the error of a table."""
    n = len(u)
    at = np.sort(u) * n - np.arange(n)
    return at.min() > -1e-4 * n and at.max() < 1 + 1e-4 * n


def test_quantiles_take_parameters_from_columns(spark):
    rows = [(p, m, s) for p in (1e-9, 0.01, 0.5, 0.9, 1 - 1e-9) for m, s in ((0.0, 1.0), (5.0, 0.25))]
    df = spark.createDataFrame(rows, "p double, m double, s double")
    got = df.select(variates.normal_quantile(F.col("p"), F.col("m"), F.col("s")), variates.weibull_quantile(F.col("p"), F.col("s"), 10.0)).collect()
    for (p, m, s), (normal, weibull) in zip(rows, got, strict=True):
        assert math.isclose(normal, NormalDist(m, s).inv_cdf(p), abs_tol=1e-6)
        assert math.isclose(weibull, 10 * (-math.log1p(-p)) ** (1 / s), rel_tol=1e-12)


def test_small_numbers_of_strata(spark):
    for n in (1, 2, 7):
        got = variates.with_strata(spark.range(n), "id", n, ["a", "b"], 3).toPandas()
        assert all(sorted(np.floor(got[c] * n)) == list(range(n)) for c in "ab")

"""Random columns for simulations: stratified uniforms, and quantiles whose parameters may differ by row.

A draw is a uniform ``p`` put through a quantile function.  Uniforms that are stratified cover their range
evenly: of ``n`` rows exactly one falls in each ``n``-th of it, so a simulation needs far fewer rows for the
same accuracy.  Every value depends on the seed and the row's index only, never on the partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fathom.operators.generators import _beta_quantile_table, np_permutation, np_uniform, pert_shapes


def _column(value: Column | float) -> Column:
    return value if isinstance(value, Column) else F.lit(float(value))


def with_strata(df: DataFrame, index: str, n: int, names: Sequence[str], seed: int) -> DataFrame:
    """Adds uniforms strictly between 0 and 1, each with one value in every ``n``-th of that range.

    ``index`` numbers the rows from 0 to ``n - 1``.  The columns are independent: each has its own keyed
    permutation of the strata, worked out row by row without a sort or a shuffle.
    """
    def strata(stream: int) -> Column:
        @F.pandas_udf(T.DoubleType())
        def draw(rows: pd.Series) -> pd.Series:
            at = rows.to_numpy().astype(np.int64)
            return pd.Series((np_permutation(at, n, seed * 97 + stream) + 0.001 + 0.998 * np_uniform(seed, 1000 + stream, at)) / n)

        return draw(F.col(index))

    return df.withColumns({name: strata(k) for k, name in enumerate(names)})


@cache
def _normal_table() -> tuple[np.ndarray, np.ndarray]:
    """Probabilities below each of a dense row of points, from far in the lower tail up to the middle."""
    z = np.linspace(-12, 0, 240_001)
    return np.array([math.erfc(-x / math.sqrt(2)) / 2 for x in z]), z


def normal_quantile(p: Column, mean: Column | float = 0.0, sd: Column | float = 1.0) -> Column:
    """The value with probability ``p`` below it in a normal distribution."""
    @F.pandas_udf(T.DoubleType())
    def standard(ps: pd.Series) -> pd.Series:
        below, z = _normal_table()
        u = ps.to_numpy()
        return pd.Series(np.where(u < 0.5, 1, -1) * np.interp(np.minimum(u, 1 - u), below, z))

    return _column(mean) + _column(sd) * standard(p)


def pert_quantile(p: Column, low: float, mode: float, high: float, weight: float = 4.0) -> Column:
    """The value with probability ``p`` below it in a PERT distribution."""
    cdf, x = _beta_quantile_table(*pert_shapes(low, mode, high, weight))

    @F.pandas_udf(T.DoubleType())
    def quantile(ps: pd.Series) -> pd.Series:
        return pd.Series(low + (high - low) * np.interp(ps.to_numpy(), cdf, x))

    return quantile(p)


def weibull_quantile(p: Column, shape: Column | float, scale: Column | float) -> Column:
    """The value with probability ``p`` below it in a Weibull distribution: the age by which that share has failed."""
    return _column(scale) * F.pow(-F.log1p(-p), F.lit(1.0) / _column(shape))

"""Distribution statistics: histograms, moments and exact or approximate quantiles by group.

Exact quantiles never gather a group's values into one task: values are first counted per
(group, value), a running count over those distinct values gives each value's rank range, and
only the ranks a quantile needs are kept (two per probability).  Interpolation is linear between
order statistics at position p * (n - 1).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.session import cut_lineage

#: The fixed quantile ladder of a distribution profile: .001, .01, .05 to .90 by .05, .99, .999.
PROFILE_PROBS = (0.001, 0.01) + tuple(round(0.05 * i, 2) for i in range(1, 19)) + (0.99, 0.999)


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row frame to every row (broadcast equi-join on a constant key)."""
    return df.withColumn("__one", F.lit(1)).join(F.broadcast(one_row.withColumn("__one", F.lit(1))), "__one").drop("__one")


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on group keys where NULL matches NULL (a NULL group is a group of its own)."""
    keys = list(keys)
    if not keys:
        return attach_scalars(left, right)
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


def running_sums(df: DataFrame, by: Sequence[str], order: Sequence[str], cols: Sequence[str], totals: bool = False) -> DataFrame:
    """Running sums of ``cols`` in ``order`` within each ``by`` group, without one task per group.

    Rows are range-partitioned on (group, order), so a long group is spread over several ranges.
    The ranged rows are stored with the number of their range, so that every later step sees the same
    ranges.  Each (range, group) piece sums locally; a running sum over the few pieces of a group
    gives each piece its offset, which is joined back (one row per piece).  Adds ``<col>_running`` columns and,
    with ``totals``, ``<col>_total`` per group.  Ties in ``order`` are summed row by row.
    """
    by, order = list(by), list(order)
    keys = [*by, *order]
    ranged = cut_lineage(df.repartitionByRange(*[F.col(c).asc_nulls_first() for c in keys]).withColumn("__p", F.spark_partition_id()))
    local = Window.partitionBy("__p", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = ranged.groupBy("__p", *by).agg(*[F.sum(c).alias(f"__piece_{c}") for c in cols])
    before = Window.partitionBy(*by).orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = pieces.select(
        "__p",
        *by,
        *[F.coalesce(F.sum(f"__piece_{c}").over(before), F.lit(0)).alias(f"__offset_{c}") for c in cols],
        *([F.sum(f"__piece_{c}").over(whole).alias(f"{c}_total") for c in cols] if totals else []),
    )
    cond = F.col("l.__p") == F.col("r.__p")
    for k in by:
        cond = cond & F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}"))
    with_local = ranged
    for c in cols:
        with_local = with_local.withColumn(f"__local_{c}", F.sum(c).over(local))
    joined = with_local.alias("l").join(offsets.alias("r"), cond)
    return joined.select(
        *[F.col(f"l.{c}").alias(c) for c in df.columns],
        *[(F.col(f"r.__offset_{c}") + F.col(f"l.__local_{c}")).alias(f"{c}_running") for c in cols],
        *([F.col(f"r.{c}_total").alias(f"{c}_total") for c in cols] if totals else []),
    )


def exact_quantiles(
    df: DataFrame, by: Sequence[str], value: str, probs: Sequence[float], name: str = "quantiles"
) -> DataFrame:
    """Per group, the array of linearly interpolated quantiles in ``probs`` order (NULL values skipped)."""
    by = list(by)
    counted = df.filter(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("__c"))
    ranked = running_sums(counted, by, [value], ["__c"], totals=True)
    ranked = ranked.withColumnsRenamed({"__c_running": "__hi", "__c_total": "__n"}).withColumn("__lo", F.col("__hi") - F.col("__c"))
    targets = []
    for i, p in enumerate(probs):
        h = F.lit(float(p)) * (F.col("__n") - 1)
        k = F.floor(h)
        targets.append(F.struct(F.lit(i).alias("i"), F.lit(0).alias("j"), k.alias("pos"), h.alias("h")))
        targets.append(
            F.struct(F.lit(i).alias("i"), F.lit(1).alias("j"), F.least(k + 1, F.col("__n") - 1).alias("pos"), h.alias("h"))
        )
    hits = ranked.select(
        *by,
        F.col(value).cast("double").alias("__v"),
        F.explode(F.filter(F.array(*targets), lambda t: (t["pos"] >= F.col("__lo")) & (t["pos"] < F.col("__hi")))).alias("t"),
    )
    per_prob = hits.groupBy(*by, "t.i").agg(
        F.max(F.when(F.col("t.j") == 0, F.col("__v"))).alias("v0"),
        F.max(F.when(F.col("t.j") == 1, F.col("__v"))).alias("v1"),
        F.first("t.h").alias("h"),
    )
    per_prob = per_prob.withColumn("q", F.col("v0") + (F.col("h") - F.floor("h")) * (F.col("v1") - F.col("v0")))
    return per_prob.groupBy(*by).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("i", "q"))), lambda s: s["q"]).alias(name)
    )


def moments(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Count, mean, population std, extremes, population skewness and excess kurtosis per group."""
    v = F.col(value).cast("double")
    return df.filter(F.col(value).isNotNull()).groupBy(*by).agg(
        F.count(v).alias("n"),
        F.mean(v).alias("mean"),
        F.stddev_pop(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.skewness(v).alias("skewness"),
        F.kurtosis(v).alias("excess_kurtosis"),
    )


def distribution_profile(
    df: DataFrame, by: Sequence[str], value: str, probs: Sequence[float] = PROFILE_PROBS
) -> DataFrame:
    """Moments plus the exact quantile ladder per group; skewness and kurtosis NULL when std is 0."""
    m = moments(df, by, value)
    m = m.withColumn("skewness", F.when(F.col("std") != 0, F.col("skewness"))).withColumn(
        "excess_kurtosis", F.when(F.col("std") != 0, F.col("excess_kurtosis"))
    )
    return join_on_keys(m, exact_quantiles(df, by, value, probs), by)


def approx_quantiles(
    df: DataFrame, by: Sequence[str], value: str, probs: Sequence[float] = PROFILE_PROBS, accuracy: int = 10_000
) -> DataFrame:
    """Exact count and approximate quantiles per group from a mergeable sketch (rank error about n/accuracy)."""
    v = F.col(value).cast("double")
    return df.filter(F.col(value).isNotNull()).groupBy(*by).agg(
        F.count(v).alias("n"),
        F.percentile_approx(v, list(probs), accuracy).alias("quantiles"),
    )


def describe(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per group."""
    v = F.col(value).cast("double")
    stats = df.filter(F.col(value).isNotNull()).groupBy(*by).agg(
        F.count(v).alias("count"),
        F.mean(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )
    q = exact_quantiles(df, by, value, (0.25, 0.5, 0.75), "__q")
    out = join_on_keys(stats, q, by)
    return out.select(
        *by,
        "count",
        "mean",
        "stddev",
        "min",
        F.col("__q")[0].alias("q1"),
        F.col("__q")[1].alias("median"),
        F.col("__q")[2].alias("q3"),
        "max",
    )


def histogram(
    spark: SparkSession, df: DataFrame, value: str, bins: int, selected: Column | None = None
) -> DataFrame:
    """Equal-width counts from the minimum to the maximum; the maximum falls in the last bin.

    Selected and other rows share the bin edges.  All bins are present.  With equal values every
    row is in bin 1 and the width is 0.
    """
    v = F.col(value).cast("double")
    sel = F.coalesce(selected, F.lit(False)) if selected is not None else F.lit(False)
    vals = df.select(v.alias("__v"), sel.alias("__sel")).filter(F.col("__v").isNotNull())
    bounds = vals.agg(F.min("__v").alias("__lo"), F.max("__v").alias("__hi"), F.count(F.lit(1)).alias("__files"))
    bounds = bounds.withColumn("__w", (F.col("__hi") - F.col("__lo")) / F.lit(bins))
    placed = attach_scalars(vals, bounds).withColumn(
        "bin",
        F.when(F.col("__w") == 0, F.lit(1)).otherwise(
            F.least(F.floor((F.col("__v") - F.col("__lo")) / F.col("__w")).cast("int") + 1, F.lit(bins))
        ),
    )
    counts = placed.groupBy("bin").agg(
        F.count(F.when(F.col("__sel"), F.lit(1))).alias("selected_count"),
        F.count(F.when(~F.col("__sel"), F.lit(1))).alias("other_count"),
    )
    grid = attach_scalars(spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")), bounds)
    out = grid.join(counts, "bin", "left").fillna(0, ["selected_count", "other_count"])
    return out.select(
        "bin",
        (F.col("__lo") + (F.col("bin") - 1) * F.col("__w")).alias("lower"),
        (F.col("__lo") + F.col("bin") * F.col("__w")).alias("upper"),
        F.col("selected_count").cast("bigint").alias("selected_count"),
        F.col("other_count").cast("bigint").alias("other_count"),
        F.when(F.col("__w") == 0, F.lit(0.0))
        .otherwise((F.col("selected_count") + F.col("other_count")) / (F.col("__files") * F.col("__w")))
        .alias("density"),
    )


def histogram_distribution(hist: DataFrame, probs: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """A histogram (bin, lower, upper, count) read as a piecewise-uniform distribution.

    Per bin: pdf and cdf.  One summary row (bin 0) holds mean, variance and the quantiles, found by
    linear interpolation inside the bin where the cdf crosses p.  The histogram is small (one row
    per bin), so it is reduced with ordinary aggregates.
    """
    total = hist.agg(F.sum("count").alias("__total"))
    w = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    h = attach_scalars(hist, total)
    h = h.withColumn("__width", F.col("upper") - F.col("lower"))
    h = h.withColumn("__mass", F.col("count") / F.col("__total"))
    h = h.withColumn("cdf", F.sum("__mass").over(w)).withColumn("__cdf0", F.col("cdf") - F.col("__mass"))
    h = h.withColumn("pdf", F.when(F.col("__width") > 0, F.col("__mass") / F.col("__width")).otherwise(F.lit(0.0)))
    mid = (F.col("lower") + F.col("upper")) / 2
    summary_aggs = [
        F.sum(F.col("__mass") * mid).alias("mean"),
        F.sum(F.col("__mass") * (mid * mid + F.col("__width") * F.col("__width") / 12)).alias("__m2"),
    ]
    for p in probs:
        inside = (F.col("__cdf0") < F.lit(p)) & (F.col("cdf") >= F.lit(p)) & (F.col("__mass") > 0)
        at = F.col("lower") + (F.lit(p) - F.col("__cdf0")) / F.col("__mass") * F.col("__width")
        summary_aggs.append(F.min(F.when(inside, F.struct(F.col("bin"), at.alias("v")))).alias(f"__q{p}"))
    s = h.agg(*summary_aggs)
    names = [f"q{int(round(p * 100))}" for p in probs]
    summary = s.select(
        F.lit(0).alias("bin"),
        F.lit(None).cast("double").alias("pdf"),
        F.lit(None).cast("double").alias("cdf"),
        F.col("mean"),
        (F.col("__m2") - F.col("mean") * F.col("mean")).alias("variance"),
        *[F.col(f"`__q{p}`.v").alias(n) for p, n in zip(probs, names)],
    )
    per_bin = h.select(
        "bin",
        "pdf",
        "cdf",
        *[F.lit(None).cast("double").alias(c) for c in ["mean", "variance", *names]],
    )
    return per_bin.unionByName(summary)


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of columns, one row per pair (x, y, r).

    One aggregate computes every pair (population covariance over the product of deviations, which
    is NULL instead of an error for a constant column); the diagonal is 1 unless the column is
    constant or empty.
    """
    aggs = []
    for i, a in enumerate(cols):
        for b in cols[i + 1 :]:
            aggs.append(F.covar_pop(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"{a}|{b}|cov"))
        aggs.append(F.stddev_pop(F.col(a).cast("double")).alias(f"{a}|sd"))
    row = df.agg(*aggs)
    entries = []
    for a in cols:
        for b in cols:
            if a == b:
                r = F.when(F.col(f"`{a}|sd`") > 0, F.lit(1.0))
            else:
                key = f"{a}|{b}" if cols.index(a) < cols.index(b) else f"{b}|{a}"
                r = F.try_divide(F.col(f"`{key}|cov`"), F.col(f"`{a}|sd`") * F.col(f"`{b}|sd`"))
            entries.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), r.cast("double").alias("r")))
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.x", "e.y", "e.r")


"""Quantiles, histograms, correlations, salted joins and pair counts against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fathom.operators import joins, stats


def test_exact_quantiles_match_numpy(spark):
    rnd = random.Random(3)
    rows = [("g1", float(rnd.randint(0, 30))) for _ in range(500)] + [("g2", rnd.gauss(0, 1)) for _ in range(77)] + [(None, 5.0), (None, 7.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = stats.PROFILE_PROBS
    got = {r.g: r.quantiles for r in stats.exact_quantiles(df, ["g"], "v", probs).collect()}
    for g in ("g1", "g2", None):
        vals = np.array([v for k, v in rows if k == g])
        expected = np.quantile(vals, probs, method="linear")
        assert np.allclose(got[g], expected)


def test_histogram_edges_and_constant_values(spark):
    df = spark.createDataFrame([(float(v), v % 3 == 0) for v in range(101)], "v double, sel boolean")
    h = sorted(stats.histogram(spark, df, "v", 20, F.col("sel")).collect())
    assert len(h) == 20 and sum(r.selected_count + r.other_count for r in h) == 101
    assert h[-1].selected_count + h[-1].other_count == 6  # 95..100, the maximum included
    flat = stats.histogram(spark, spark.createDataFrame([(4.0,), (4.0,)], "v double"), "v", 5).collect()
    assert sorted((r.bin, r.other_count, r.density) for r in flat)[0] == (1, 2, 0.0)


def test_histogram_distribution_of_uniform_bins(spark):
    hist = spark.createDataFrame([(1, 0.0, 1.0, 1), (2, 1.0, 2.0, 1)], "bin int, lower double, upper double, count bigint")
    out = {r.bin: r for r in stats.histogram_distribution(hist).collect()}
    assert abs(out[0].mean - 1.0) < 1e-12 and abs(out[0].variance - 1 / 3) < 1e-12
    assert abs(out[0].q25 - 0.5) < 1e-12 and abs(out[0].q50 - 1.0) < 1e-12 and abs(out[0].q75 - 1.5) < 1e-12
    assert out[2].cdf == 1.0 and out[1].pdf == 0.5


def test_correlation_matrix(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, 7.0, 5.0)], "a double, b double, c double")
    m = {(r.x, r.y): r.r for r in stats.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(m) == 9 and m[("a", "a")] == 1.0 and m[("c", "c")] is None and m[("a", "c")] is None
    assert abs(m[("a", "b")] - np.corrcoef([1, 2, 3], [2, 4, 7])[0, 1]) < 1e-12 and m[("a", "b")] == m[("b", "a")]


def test_salted_join_equals_plain_join(spark):
    left = spark.createDataFrame([("hot", i) for i in range(300)] + [(f"k{i}", i) for i in range(50)] + [(None, 1)], "k string, v int")
    right = spark.createDataFrame([("hot", "x"), ("hot", "y"), ("k3", "z"), (None, "n")], "k string, w string")
    plain = sorted(map(tuple, left.join(right, "k").collect()))
    salted = sorted(map(tuple, joins.salted_join(left, right, "k", salts=8, min_share=0.1).collect()))
    assert salted == plain


def test_pair_counts_equal_join_size(spark):
    left = spark.createDataFrame([("a", "h1"), ("a", "h1"), ("a", "h2"), ("b", "h1"), ("c", "h2")], "k string, host string")
    right = spark.createDataFrame([("a",), ("a",), ("a",), ("b",)], "k string")
    got = {r.host: r.pairs for r in joins.pair_counts(left, right, "k", ["host"]).collect()}
    expected = {r.host: r["count"] for r in left.join(right, "k").groupBy("host").count().collect()}
    assert got == expected


def test_running_total_over_one_long_series(spark):
    from fathom.operators.windows import running_total

    df = spark.range(0, 3000).select(F.col("id").alias("t"), (F.col("id") % 7).alias("v"), F.lit(None).cast("string").alias("g"))
    got = {r.t: r.v_running for r in running_total(df, [], "t", ["v"]).collect()}
    acc, want = 0, {}
    for t in range(3000):
        acc += t % 7
        want[t] = acc
    assert got == want
    grouped = running_total(df.withColumn("g", (F.col("t") % 2).cast("string")), ["g"], "t", ["v"]).collect()
    assert max(r.v_running for r in grouped if r.g == "0") == sum(t % 7 for t in range(0, 3000, 2))


def test_salted_left_join_keeps_unmatched_rows_and_maps(spark):
    left = spark.createDataFrame([("hot", {"a": "1"})] * 40 + [("gone", {"a": "2"})] * 40, "k string, details map<string,string>")
    right = spark.createDataFrame([("hot", 1), ("other", 2)], "k string, w int")
    got = joins.salted_join(left, right, "k", salts=4, min_share=0.1, how="left").groupBy("k", "w").count().collect()
    assert sorted(map(tuple, got), key=repr) == [("gone", None, 40), ("hot", 1, 40)]
    with pytest.raises(ValueError):
        joins.salted_join(left, right, "k", how="full")

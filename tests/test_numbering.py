"""Running sums, event numbers and keys on a table large enough for several ranges, with further columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fathom.operators import changes, rows, stats

ROWS = 1_500_000


@pytest.fixture(scope="module")
def wide(spark):
    return spark.range(ROWS).select(
        ((F.col("id") * 7919) % ROWS).alias("t"), (F.col("id") % 3).alias("k"), F.lit(1).alias("one"), F.repeat(F.sha2(F.col("id").cast("string"), 256), 2).alias("note"))


def test_running_sums_keep_every_row_and_sum(wide):
    got = stats.running_sums(wide, [], ["t"], ["one"])
    assert got.agg(F.count("note"), F.sum((F.col("one_running") != F.col("t") + 1).cast("int"))).first() == (ROWS, 0)


def test_event_numbers_are_gapless_per_key(wide):
    got = rows.number_events(wide, "k", ["t"]).groupBy("k").agg(F.count("note").alias("n"), F.countDistinct("event_number").alias("d"), F.max("event_number").alias("m"))
    assert [(r.n, r.d, r.m) for r in got.collect()] == [(ROWS // 3,) * 3] * 3


def test_keys_are_unique_and_gapless(wide):
    got = changes.assign_identity(wide, ["t"], "key", start=1, rows_per_range=200_000)
    assert got.agg(F.count("note"), F.sum((F.col("key") != F.col("t") + 1).cast("int"))).first() == (ROWS, 0)

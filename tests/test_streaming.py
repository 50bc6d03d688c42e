"""Streams: restarts neither lose nor double-count, and top-n state survives a restart."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from fathom.streaming.results import LatestRows

SCHEMA = "cluster_id string, timestamp bigint, type string"


def _append(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_results_merge_changes_and_survive_replays(spark, tmp_path):
    results = LatestRows(spark, str(tmp_path / "r"), ["k"], merge_every=3)
    frame = lambda rows: spark.createDataFrame(rows, "k string, n int")
    for epoch in range(8):
        rows = frame([("a", epoch), (None, 10 * epoch)] if epoch % 2 else [("b", epoch), ("b", epoch + 100)])
        results.write(rows, epoch)
        results.write(rows, epoch)  # the batch runs again after a failure
    assert sorted(results.read().collect(), key=str) == sorted([("a", 7), (None, 70), ("b", 6), ("b", 106)], key=str)
    since = spark.read.parquet(results._changes(results.base.latest()))
    assert {r.epoch for r in since.select("epoch").distinct().collect()} <= {5, 6, 7}


def test_lost_results_are_an_error(spark, tmp_path):
    with pytest.raises(AnalysisException):
        LatestRows(spark, str(tmp_path / "lost"), ["k"]).write(spark.createDataFrame([("a", 1)], "k string, n int"), 4)

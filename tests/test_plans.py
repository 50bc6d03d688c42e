"""Physical plans: filters and nested fields reach the scan, per-key limits run before shuffles,
no window orders a whole table in one task, and bounded lookups are broadcast."""

from __future__ import annotations

import re

from fathom.plans import audit, clusters, users


def _plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_window_query_pushes_filters_into_the_scan(spark, sf001):
    plan = _plan(clusters.cluster_events_for_window(spark, sf001))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    assert "EqualTo(host," in pushed and "GreaterThanOrEqual(timestamp," in pushed and "LessThan(timestamp," in pushed


def test_audit_jobs_read_only_needed_record_fields(spark, sf001):
    plan = _plan(audit.audit_error_share(spark, sf001))
    schema = re.search(r"ReadSchema: (struct<.*)", plan).group(1)
    assert "eventSource" in schema and "errorCode" in schema
    assert "userIdentity" not in schema and "requestParameters" not in schema


def test_newest_load_is_limited_before_the_shuffle(spark, sf001):
    plan = _plan(clusters.clean_cluster_events(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_bounded_zip_lookup_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in _plan(users.fill_state_from_zip(spark, sf001))

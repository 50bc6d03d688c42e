"""Jobs whose result has no single SQL statement: checked by parsing, brute force, laws or round trips."""

from __future__ import annotations

import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from fathom.operators import windows
from fathom.plans import audit, clusters, imaging, scripts, users
from fathom.sources.tables import read_table


def test_users_as_json_parses_to_the_row(spark, sf001):
    docs = {r.user_id: json.loads(r.doc) for r in users.users_as_json(spark, sf001).collect()}
    for r in read_table(spark, sf001, "app_users").collect():
        want = {k: r[k] for k in ["user_id", "username", "display_name", "organization_name", "state", "email", "deleted"] if r[k] is not None}
        assert docs[r.user_id] == want


def test_slim_attributes_drop_only_bulky_keys(spark, sf001):
    got = clusters.slim_cluster_attributes(spark, sf001).collect()
    clean = clusters.clean_cluster_events(spark, sf001).filter(F.col("details")["attributes"].isNotNull()).collect()
    assert len(got) == len(clean)
    want = []
    for r in clean:
        try:
            obj = json.loads(r.details["attributes"])
            want.append(json.dumps({k: v for k, v in obj.items() if k not in ("spark_conf", "custom_tags")}, sort_keys=True) if isinstance(obj, dict) else None)
        except ValueError:
            want.append(None)
    have = [json.dumps(json.loads(r.attributes), sort_keys=True) if r.attributes else None for r in got]
    assert sorted(map(str, have)) == sorted(map(str, want))


def _data_files(df):
    return [f for f in df.inputFiles() if os.path.basename(f).startswith("part-")]


def test_single_csv_and_compaction_file_counts(spark, sf001):
    out = users.export_users_csv(spark, sf001)
    assert len(_data_files(out)) == 1 and out.count() == read_table(spark, sf001, "app_users").count()
    compacted = clusters.compact_cluster_events(spark, sf001)
    assert len(_data_files(compacted)) <= 2 and compacted.count() == read_table(spark, sf001, "cluster_events").count()


def test_partitions_hold_only_their_date(spark, sf001):
    df = clusters.cluster_events_by_date(spark, sf001)
    bad = df.filter(F.to_date(F.col("event_time")) != F.col("event_date")).count()
    assert bad == 0 and df.count() == clusters.clean_cluster_events(spark, sf001).count()


def _savgol_numpy(y, window=53, degree=3):
    n = len(y)
    if n < window:
        x = np.arange(n)
        return np.polyval(np.polyfit(x, y, min(degree, n - 1)), x)
    half = window // 2
    out = np.empty(n)
    x = np.arange(window)
    for i in range(n):
        s = min(max(i - half, 0), n - window)
        out[i] = np.polyval(np.polyfit(x, y[s:s + window], degree), i - s)
    return out


def test_smoothed_series_matches_local_fits(spark, sf001):
    rows = sorted(users.smoothed_daily_requests(spark, sf001).collect())
    y = np.array([r.requests for r in rows], dtype=float)
    days = [r.request_date for r in rows]
    assert all((b - a).days == 1 for a, b in zip(days, days[1:]))
    assert np.allclose([r.smoothed for r in rows], _savgol_numpy(y), atol=1e-6)


def test_cubic_series_is_left_unchanged(spark):
    for n in (30, 120):
        i = np.arange(n, dtype=float)
        y = 0.001 * i ** 3 - 0.2 * i ** 2 + 3 * i + 7
        series = spark.createDataFrame([(int(k), float(v)) for k, v in zip(i, y)], "i long, v double")
        got = sorted((r.i, r.smoothed) for r in windows.savgol_smooth(series, "i", "v").collect())
        assert np.allclose([s for _, s in got], y, atol=1e-6)


def test_approx_quantiles_rank_error(spark, sf001):
    got = {r.region: (r.n, r.quantiles) for r in audit.approx_records_per_file_quantiles(spark, sf001).collect()}
    vals = {}
    for r in audit.records_per_file(read_table(spark, sf001, "trail_files")).collect():
        vals.setdefault(r.region, []).append(r.records)
    from fathom.operators.stats import PROFILE_PROBS
    for region, xs in vals.items():
        xs = np.sort(np.array(xs))
        n, qs = got[region]
        assert n == len(xs)
        for p, q in zip(PROFILE_PROBS, qs):
            lo, hi = np.searchsorted(xs, q, "left") + 1, np.searchsorted(xs, q, "right")
            assert min(abs(r - p * n) for r in range(lo, hi + 1)) <= 0.01 * n + 1


def test_histogram_distribution_consistent(spark, sf001):
    hist = sorted(audit.trail_file_size_histogram(spark, sf001).collect())
    dist = {r.bin: r for r in audit.histogram_distribution(spark, sf001).collect()}
    total = sum(h.selected_count + h.other_count for h in hist)
    assert abs(dist[20].cdf - 1.0) < 1e-9
    mids = np.array([(h.lower + h.upper) / 2 for h in hist])
    mass = np.array([(h.selected_count + h.other_count) / total for h in hist])
    assert abs(dist[0].mean - float((mids * mass).sum())) < 1e-6 * max(1.0, abs(dist[0].mean))
    assert hist[0].lower <= dist[0].q25 <= dist[0].q50 <= dist[0].q75 <= hist[-1].upper


def test_audited_write_log(spark, sf001):
    log = scripts.audited_results_write(spark, sf001).collect()
    assert len(log) == 1 and log[0].operation == "WRITE" and log[0].files_written >= 1
    assert log[0].rows_written == read_table(spark, sf001, "conversion_results").count()
    assert log[0].tags == {"source": "conversion_results", "run": "1"}


def test_patches_and_renders(spark, sf0001):
    tiles = imaging.image_blocks(spark, sf0001)
    kept = tiles.filter(F.array_max("values") >= imaging.MIN_PEAK).count()
    patches = imaging.extract_patches(spark, sf0001)
    assert patches.count() == 4 * kept
    p = patches.filter("patch = 4").first()
    tile = tiles.filter((F.col("vec_id") == p.vec_id) & (F.col("block") == p.block)).first()["values"]
    assert np.allclose(p["values"], np.array(tile).reshape(4, 4)[2:4, 2:4].ravel())
    renders = imaging.render_series(spark, sf0001).collect()
    assert renders and all(len(r.image.data) == r.image.width * r.image.height * 3 for r in renders)


def test_user_dimension_second_merge_changes_nothing(spark, sf0001):
    fresh = users.build_dimension(*(read_table(spark, sf0001, t) for t in ("app_users", "user_identifiers", "user_requests", "refresh_runs")), users.RATES_AS_OF)
    first = users.refresh_dimension(None, fresh)
    assert first.count() == read_table(spark, sf0001, "app_users").count()
    second = users.refresh_dimension(first.drop("action"), fresh)
    assert {r.action for r in second.select("action").distinct().collect()} == {"unchanged"}


def test_plan_hides_no_python_in_relational_jobs(spark, sf001):
    for job in (clusters.session_milestones_lazy, users.user_category, audit.audit_error_share):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_tile_plan_has_one_task_per_mosaic_index(spark, sf0001):
    tasks = imaging.plan_tiles(spark, sf0001).collect()
    images = imaging.image_rows(spark, sf0001).count()
    assert len(tasks) == 4 * images
    assert {t.m for t in tasks} == {1, 2, 3, 4} and all(list(t.patch_starts) == [0, 2] for t in tasks)


def test_dimension_refresh_merges_into_the_stored_one(spark, sf001):
    from fathom.plans import users

    first = users.refresh_user_dimension(spark, sf001)
    expected = {r.action: r["count"] for r in users.apply_user_changes(spark, sf001).groupBy("action").count().collect()}
    got = {r.action: r["count"] for r in first.groupBy("action").count().collect()}
    assert got["inserted"] == expected["inserted"] and got["updated"] > 0 and sum(got.values()) == sum(expected.values())
    again = users.refresh_user_dimension(spark, sf001, previous=first)
    assert {r.action for r in again.select("action").distinct().collect()} == {"unchanged"}

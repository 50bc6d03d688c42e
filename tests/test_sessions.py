"""Marker sessions: the worked example, ties, and equality with a plain per-entity window."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from fathom.operators.sessions import session_elapsed, sessionize

T0 = dt.datetime(2026, 3, 7, 12, 0, tzinfo=dt.timezone.utc)


def _events(spark, rows):
    return spark.createDataFrame([(k, T0 + dt.timedelta(seconds=s), t) for k, s, t in rows], "k string, ts timestamp, type string")


def test_worked_example(spark):
    rows = [("a", 0, "RUNNING"), ("a", 10, "STARTING"), ("a", 75, "RUNNING"), ("a", 90, "RUNNING"),
            ("a", 200, "RESTARTING"), ("a", 200, "RESIZING"), ("a", 90201, "TERMINATING")]
    df = sessionize(_events(spark, rows), "k", "ts", F.col("type").isin("STARTING", "RESTARTING"))
    out = session_elapsed(df.filter("session_number > 0"), "ts", "session_start")
    got = sorted((r.session_number, r.type, r.elapsed) for r in out.collect())
    assert got == [
        (1, "RUNNING", "0:01:05"), (1, "RUNNING", "0:01:20"), (1, "STARTING", "0:00:00"),
        (2, "RESIZING", "0:00:00"), (2, "RESTARTING", "0:00:00"), (2, "TERMINATING", "25:00:01"),
    ]


def test_tied_markers_skip_a_number(spark):
    rows = [("b", 5, "STARTING"), ("b", 5, "EDITED"), ("b", 6, "RUNNING")]
    df = sessionize(_events(spark, rows), "k", "ts", F.col("type").isin("STARTING", "EDITED"))
    assert sorted(r.session_number for r in df.collect()) == [2, 2, 2]


def test_matches_plain_window_on_random_histories(spark):
    rnd = random.Random(7)
    rows = []
    for k in ["hot"] * 400 + [f"c{i}" for i in range(40)]:
        rows.append((k, rnd.randrange(0, 40_000), rnd.choice(["STARTING", "RUNNING", "RUNNING", None, "EDITED"])))
    ev = _events(spark, rows)
    marker = F.coalesce(F.col("type").isin("STARTING", "EDITED"), F.lit(False))
    w = Window.partitionBy("k").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    plain = ev.withColumn("n", F.sum(marker.cast("int")).over(w)).withColumn("s", F.max(F.when(marker, F.col("ts"))).over(w))
    expected = sorted(((r.k, r.ts, r.type, r.n, r.s) for r in plain.collect()), key=repr)
    for bucket in (60, 900, 86_400):
        got = sessionize(ev, "k", "ts", marker, bucket_seconds=bucket)
        assert sorted(((r.k, r.ts, r.type, r.session_number, r.session_start) for r in got.collect()), key=repr) == expected


def test_next_time_matches_lead(spark):
    from fathom.operators.sessions import next_time

    rnd = random.Random(11)
    rows = [(k, T0 + dt.timedelta(seconds=s)) for k in ["hot"] * 300 + ["a", "b"] * 20 for s in [rnd.randrange(0, 10 ** 6)]]
    df = spark.createDataFrame(rows, "k string, ts timestamp").dropDuplicates(["k", "ts"])
    w = Window.partitionBy("k").orderBy("ts")
    want = sorted((r.k, r.ts, r.n) for r in df.withColumn("n", F.lead("ts").over(w)).collect())
    for bucket in (3600, 86_400, 10 ** 7):
        got = sorted((r.k, r.ts, r.next_time) for r in next_time(df, "k", "ts", bucket_seconds=bucket).collect())
        assert [g[:2] for g in got] == [w_[:2] for w_ in want]
        assert [g[2] for g in got] == [w_[2] for w_ in want]

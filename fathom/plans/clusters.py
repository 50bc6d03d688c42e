"""Compute-cluster lifecycle analytics: clean polled events, sessions, milestones and profiles.

The polling API returns the same event in several consecutive loads, so the first step keeps each
event's newest load.  Sessions start at lifecycle markers; milestones are each session's first event
of every type, timed from the session start on UTC instants.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.functions.json import drop_json_keys
from fathom.functions.strings import fallback_code
from fathom.functions.time import local_wallclock, utc_date, utc_offset_minutes
from fathom.operators.changes import AmbiguousMatchError, upsert
from fathom.operators.joins import pair_counts, salted_join
from fathom.operators.rows import comparable, distinct_rows, duplicate_groups, keep_latest, number_events, restore
from fathom.operators.sessions import next_time, session_elapsed, sessionize
from fathom.operators.stats import attach_scalars, describe
from fathom.session import cut_lineage, run_folder
from fathom.sinks.files import append_evolving, compact, read_evolving, write_partitioned, zorder_rewrite
from fathom.sources.tables import read_table

#: Event types that open a new cluster session.
START_MARKERS = ("STARTING", "CREATING", "RESTARTING", "EDITED")

#: Keys of the event details map spread into columns by :func:`event_details_columns`.
DETAIL_KEYS = ("reason", "user", "current_num_workers", "target_num_workers", "attributes")

CLEAN_COLUMNS = ("cluster_id", "event_time", "type", "details", "host", "load_dt")


# --------------------------------------------------------------------------- DataFrame operators


def clean_events(raw: DataFrame) -> DataFrame:
    """Keep each event's newest load, fill a NULL type from its reason code, epoch ms to time.

    An event is (cluster_id, timestamp, type, host) with NULL types equal; all rows of the newest
    load of an event survive, exact repeats included.
    """
    latest = keep_latest(raw, ["cluster_id", "timestamp", "type", "host"], "load_dt")
    return latest.select(
        "cluster_id",
        F.timestamp_millis("timestamp").alias("event_time"),
        fallback_code(F.col("type"), F.col("details")).alias("type"),
        "details",
        "host",
        "load_dt",
    )


def latest_attributes(snapshots: DataFrame, by: Sequence[str] = ("cluster_id",)) -> DataFrame:
    """One attribute row per cluster, or per value of ``by``, from its newest snapshot.

    Ties on load_dt go to the greatest row by the output columns (NULL lowest).  A ``max`` over a
    struct is a partial aggregate, so a cluster with many snapshots never lands whole in one task.
    """
    fields = [
        F.col("load_dt"),
        F.col("cluster_name"),
        F.col("driver_node_type_id"),
        F.col("node_type_id"),
        F.col("num_workers"),
        F.try_element_at("autoscale", F.lit("min_workers")).alias("autoscale_min"),
        F.try_element_at("autoscale", F.lit("max_workers")).alias("autoscale_max"),
        F.col("spark_version"),
        F.col("state"),
        F.col("host"),
    ]
    best = snapshots.groupBy(*by).agg(F.max(F.struct(*fields)).alias("s"))
    return best.select(
        "cluster_id",
        "s.cluster_name",
        "s.driver_node_type_id",
        "s.node_type_id",
        "s.num_workers",
        "s.autoscale_min",
        "s.autoscale_max",
        "s.spark_version",
        "s.state",
        "s.host",
        "s.load_dt",
    )


def session_rows(clean: DataFrame, markers: Sequence[str] = START_MARKERS, bucket_seconds: int = 900) -> DataFrame:
    """Clean rows numbered into sessions; rows before the first marker and NULL types dropped."""
    numbered = sessionize(
        clean,
        "cluster_id",
        "event_time",
        F.col("type").isin(list(markers)),
        bucket_seconds=bucket_seconds,
    )
    kept = numbered.filter((F.col("session_number") > 0) & F.col("type").isNotNull())
    kept = kept.withColumn("session_id", F.concat_ws("_", "cluster_id", F.col("session_number").cast("string")))
    return session_elapsed(kept, "event_time", "session_start")


def milestones(rows: DataFrame, attributes: DataFrame) -> DataFrame:
    """Each session's first event of every type, with the cluster's latest attributes.

    Reduced to one row per (session, type) with a partial ``min`` before the attribute join.
    """
    first = rows.groupBy("session_id", "type").agg(
        F.min(F.struct("event_time", "seconds_elapsed", "elapsed", "cluster_id", "host")).alias("m")
    )
    first = first.select(
        "session_id",
        "m.cluster_id",
        "type",
        "m.event_time",
        "m.seconds_elapsed",
        "m.elapsed",
        "m.host",
    )
    attrs = attributes.select("cluster_id", "cluster_name", "driver_node_type_id", "node_type_id", "num_workers")
    return first.join(attrs, "cluster_id", "left").select(
        "session_id",
        "cluster_id",
        "type",
        "event_time",
        "seconds_elapsed",
        "elapsed",
        "cluster_name",
        "driver_node_type_id",
        "node_type_id",
        "num_workers",
        "host",
    )


def first_event_timing(milestone_rows: DataFrame) -> DataFrame:
    """Per type: sessions, total, maximum and mean seconds to its first occurrence."""
    return milestone_rows.groupBy("type").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("seconds_elapsed").cast("bigint").alias("total_seconds"),
        F.max("seconds_elapsed").cast("bigint").alias("max_seconds"),
        (F.sum("seconds_elapsed") / F.count(F.lit(1))).cast("double").alias("mean_seconds"),
    )


def overview(rows: DataFrame, attributes: DataFrame) -> DataFrame:
    """Distinct hosts, clusters, complete configurations and sessions, and the row count.

    Rows are first counted per session and host, so that no event row takes part in the join or in
    the distinct counts.
    """
    counted = rows.groupBy("cluster_id", "session_id", "host").agg(F.count(F.lit(1)).alias("rows"))
    joined = counted.join(
        attributes.select("cluster_id", "driver_node_type_id", "node_type_id", "num_workers"), "cluster_id", "left"
    )
    return joined.agg(
        F.count_distinct("host").alias("hosts"),
        F.count_distinct("cluster_id").alias("clusters"),
        F.count_distinct("driver_node_type_id", "node_type_id", "num_workers").alias("configurations"),
        F.count_distinct("session_id").alias("sessions"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("events"),
    )


def running_sessions(clean: DataFrame, stop_types: Sequence[str] = ("TERMINATING", "TERMINATED")) -> DataFrame:
    """``start`` and ``stop`` of every session: from its start marker to its first stop event, or to its last event without one."""
    numbered = sessionize(clean, "cluster_id", "event_time", F.col("type").isin(list(START_MARKERS))).where("session_number > 0")
    return numbered.groupBy("cluster_id", "session_number").agg(
        F.min("session_start").alias("start"),
        F.coalesce(F.min(F.when(F.col("type").isin(list(stop_types)), F.col("event_time"))), F.max("event_time")).alias("stop"),
    )


def hourly_load(sessions: DataFrame) -> DataFrame:
    """Per UTC hour in which a session runs: clusters, the seconds that they run, and the most that run at once.

    A session counts in every hour with its part, and no longer at the instant of its end.  For the peak, starts and
    ends are first added up by millisecond, so a task orders at most one row for each millisecond of an hour.
    """
    hour = 3_600_000
    spans = sessions.select("cluster_id", F.unix_millis("start").alias("start"), F.unix_millis("stop").alias("stop")).where("stop > start")
    parts = spans.withColumn("hour", F.explode(F.sequence(F.floor(F.col("start") / hour), F.floor((F.col("stop") - 1) / hour))))
    parts = cut_lineage(parts.select("hour", "cluster_id", F.greatest("start", F.col("hour") * hour).alias("start"), F.least("stop", (F.col("hour") + 1) * hour).alias("stop")))
    per_cluster = parts.groupBy("hour", "cluster_id").agg(F.sum(F.col("stop") - F.col("start")).alias("ms"))
    totals = per_cluster.groupBy("hour").agg(F.count("*").alias("clusters"), (F.sum("ms") / 1000).alias("running_seconds"))
    turns = parts.select("hour", F.explode(F.create_map("start", F.lit(1), "stop", F.lit(-1))).alias("at", "change"))
    moments = turns.groupBy("hour", "at").agg(F.sum("change").alias("change"))
    running = moments.select("hour", F.sum("change").over(Window.partitionBy("hour").orderBy("at")).alias("running"))
    peaks = running.groupBy("hour").agg(F.max("running").alias("peak_clusters"))
    return totals.join(peaks, "hour").select(F.timestamp_millis(F.col("hour") * hour).alias("hour"), "clusters", "running_seconds", "peak_clusters")


def uptime_by_config(clean: DataFrame, attributes: DataFrame) -> DataFrame:
    """Per configuration: clusters, sessions and the seconds they ran.

    Sessions are added up per cluster before the attributes are joined.
    """
    config = ["node_type_id", "driver_node_type_id", "num_workers"]
    sessions = running_sessions(clean)
    seconds = F.floor((F.unix_micros("stop") - F.unix_micros("start")) / 1_000_000)
    per_cluster = sessions.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("sessions"), F.sum(seconds).alias("seconds"))
    return per_cluster.join(attributes.select("cluster_id", *config), "cluster_id", "left").groupBy(*config).agg(
        F.count(F.lit(1)).alias("clusters"), F.sum("sessions").alias("sessions"), F.sum("seconds").cast("bigint").alias("running_seconds")
    )


def config_in_force(clean: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every event with the configuration of its cluster's newest snapshot at or before it.

    Snapshot times take part as the markers of a session count, whose latest marker at or before an
    event is the time of the snapshot to attach.  No task holds a whole cluster's events.
    """
    columns = ["cluster_id", "event_time", "type", "host"]
    config = ["cluster_name", "driver_node_type_id", "node_type_id", "num_workers", "autoscale_min", "autoscale_max", "spark_version"]
    states = latest_attributes(snapshots, ["cluster_id", "load_dt"]).select("cluster_id", F.col("load_dt").alias("snapshot_dt"), *config)
    events = clean.select(*columns, F.lit(False).alias("is_snapshot"))
    placed = F.col("cluster_id").isNotNull() & F.col("event_time").isNotNull()
    times = states.select("cluster_id", F.col("snapshot_dt").alias("event_time"), F.lit(True).alias("is_snapshot"))
    both = events.where(placed).unionByName(times.where(placed), allowMissingColumns=True)
    dated = sessionize(both, "cluster_id", "event_time", F.col("is_snapshot"), start="snapshot_dt").where(~F.col("is_snapshot"))
    dated = dated.select(*columns, "snapshot_dt").unionByName(events.where(~placed).select(*columns), allowMissingColumns=True)
    return dated.join(states, ["cluster_id", "snapshot_dt"], "left").select(*columns, *config, "snapshot_dt")


def host_summary(clean: DataFrame) -> DataFrame:
    """Per host: distinct clusters, distinct typed events (maps by entries) and rows.

    Pre-aggregates to one row per distinct event before counting, so each host's rows are
    combined map-side instead of being shipped for a multi-column distinct.
    """
    per_event = clean.groupBy(
        "host", "cluster_id", "event_time", "type", comparable(clean, "details").alias("details")
    ).agg(F.count(F.lit(1)).alias("rows"))
    return per_event.groupBy("host").agg(
        F.count_distinct("cluster_id").alias("distinct_clusters"),
        F.count(F.when(F.col("type").isNotNull(), F.lit(1))).alias("distinct_events"),
        F.sum("rows").cast("bigint").alias("event_count"),
    )


def activity_span(raw: DataFrame) -> DataFrame:
    """Per cluster: independent time extremes, distinct loads, rows and NULL-type rows."""
    t = F.timestamp_millis("timestamp")
    return raw.groupBy("cluster_id").agg(
        F.min(t).alias("first_event"),
        F.max(t).alias("last_event"),
        F.min("load_dt").alias("first_load"),
        F.max("load_dt").alias("last_load"),
        F.count_distinct("load_dt").alias("loads"),
        F.count(F.lit(1)).alias("event_rows"),
        F.count(F.when(F.col("type").isNull(), F.lit(1))).alias("null_type_rows"),
    )


def details_columns(clean: DataFrame, keys: Sequence[str] = DETAIL_KEYS) -> DataFrame:
    """One nullable string column per chosen details key."""
    return clean.select(
        "cluster_id",
        "event_time",
        "type",
        "host",
        "load_dt",
        *[F.try_element_at("details", F.lit(k)).alias(k) for k in keys],
    )


def key_skew(raw: DataFrame, key: str = "cluster_id", min_count: int = 1) -> DataFrame:
    """Row count and its base-10 log per key, for keys seen more than ``min_count`` times."""
    return (
        raw.groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > min_count)
        .withColumn("log10_rows", F.log10(F.col("rows").cast("double")))
    )


def type_host_matrix(clean: DataFrame) -> DataFrame:
    """Long-form counts of typed clean events per (host, type)."""
    return clean.filter(F.col("type").isNotNull()).groupBy("host", "type").agg(F.count(F.lit(1)).alias("events"))


def local_times(clean: DataFrame, zone: str = "America/New_York") -> DataFrame:
    """Wall-clock time in ``zone`` next to the UTC instant; durations stay on the instant."""
    return clean.select(
        "cluster_id",
        "event_time",
        "type",
        local_wallclock("event_time", zone).alias("local_time"),
        utc_offset_minutes("event_time", zone).alias("utc_offset_minutes"),
    )


def worker_range(attributes: DataFrame) -> DataFrame:
    """One row per allowed worker count of every autoscaling cluster (none when min > max)."""
    bounded = attributes.filter(
        F.col("autoscale_min").isNotNull()
        & F.col("autoscale_max").isNotNull()
        & (F.col("autoscale_min") <= F.col("autoscale_max"))
    )
    return bounded.select(
        "cluster_id", F.explode(F.sequence("autoscale_min", "autoscale_max")).alias("workers")
    ).select("cluster_id", F.col("workers").cast("bigint"))


#: Top-level keys dropped from the cluster attribute JSON by :func:`slim_attributes`.
BULKY_ATTRIBUTE_KEYS = ("spark_conf", "custom_tags")


def slim_attributes(clean: DataFrame, drop: Sequence[str] = BULKY_ATTRIBUTE_KEYS) -> DataFrame:
    """The attribute JSON of events that carry one, without the bulky top-level members.

    The object is parsed as a map of raw JSON members, filtered, and serialised again; members
    keep their original JSON text.  A value that is not a JSON object gives NULL.
    """
    raw = F.try_element_at("details", F.lit("attributes"))
    return clean.filter(raw.isNotNull()).select(
        "cluster_id", "event_time", "type", drop_json_keys(raw, drop).alias("attributes")
    )


def cluster_configs(snapshots: DataFrame) -> DataFrame:
    """Distinct (cluster, node types, autoscale, tags) configurations and their snapshot counts."""
    return distinct_rows(
        snapshots,
        ["cluster_id", "node_type_id", "driver_node_type_id", "autoscale", "custom_tags"],
        count_as="snapshots",
    )


def brush_counts(snapshots: DataFrame, workers=(4, 16), executors=(2, 8)) -> DataFrame:
    """Counts per state inside a selection on worker count and executor count (both inclusive)."""
    n_exec = F.coalesce(F.size("executors"), F.lit(0))
    n_exec = F.when(F.col("executors").isNull(), F.lit(0)).otherwise(n_exec)
    picked = snapshots.filter(
        F.col("num_workers").between(workers[0], workers[1]) & n_exec.between(executors[0], executors[1])
    )
    return picked.groupBy("state").agg(F.count(F.lit(1)).alias("selected"))


def events_in_window(spark: SparkSession, clean: DataFrame, host: str, start: datetime, stop: datetime) -> DataFrame:
    """Clean events of one host in [start, stop), with host and bounds bound as SQL parameters."""
    return spark.sql(
        "SELECT * FROM {events} WHERE host = :host AND event_time >= :start AND event_time < :stop",
        args={"host": host, "start": start, "stop": stop},
        events=clean,
    )


# --------------------------------------------------------------------------- jobs over tables


def _raw(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "cluster_events")


def _snapshots(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "cluster_snapshots")


def clean_cluster_events(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicated, typed cluster events with UTC event time."""
    return clean_events(_raw(spark, base))


def latest_cluster_attributes(spark: SparkSession, base: str) -> DataFrame:
    """Current attributes per cluster from its newest snapshot."""
    return latest_attributes(_snapshots(spark, base))


def session_milestones(spark: SparkSession, base: str) -> DataFrame:
    """First event of every type in every cluster session, timed from the session start.

    Runs as a job: the clean events, the latest attributes and the milestones are written as
    tables in a fresh run folder, and the milestone table is read back.  Writing the two inputs
    cuts the lineage, so a lost executor recomputes from the stored tables.
    """
    root = run_folder(spark, "session_milestones")
    clean_path, attrs_path, out_path = f"{root}/clean_events", f"{root}/latest_attributes", f"{root}/milestones"
    clean_cluster_events(spark, base).write.mode("overwrite").parquet(clean_path)
    latest_cluster_attributes(spark, base).write.mode("overwrite").parquet(attrs_path)
    clean = spark.read.parquet(clean_path)
    attrs = spark.read.parquet(attrs_path)
    milestones(session_rows(clean), attrs).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def session_milestones_lazy(spark: SparkSession, base: str) -> DataFrame:
    """The milestone table without writing tables (the clean events are checkpointed once)."""
    return milestones(session_rows(_checkpointed_clean(spark, base)), latest_cluster_attributes(spark, base))


def _checkpointed_clean(spark: SparkSession, base: str) -> DataFrame:
    """Clean events stored once in the checkpoint folder (only the columns sessions use): sessionizing reads them twice."""
    return cut_lineage(clean_cluster_events(spark, base).select("cluster_id", "event_time", "type", "host"))


def time_to_first_event_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Sessions, total, maximum and mean seconds from session start to each type's first event."""
    rows = session_rows(_checkpointed_clean(spark, base))
    first = rows.groupBy("session_id", "type").agg(F.min("seconds_elapsed").alias("seconds_elapsed"))
    return first_event_timing(first)


def session_spans(rows: DataFrame) -> DataFrame:
    """Per session: cluster, host, start marker time, last event time, events and whole seconds covered."""
    return rows.groupBy("session_id").agg(
        F.first("cluster_id").alias("cluster_id"),
        F.min("host").alias("host"),
        F.min("session_start").alias("session_start"),
        F.max("event_time").alias("last_event"),
        F.count(F.lit(1)).alias("events"),
        F.max("seconds_elapsed").alias("span_seconds"),
    )


def cluster_session_summary(spark: SparkSession, base: str) -> DataFrame:
    """Start, last event, event count and length of every cluster session."""
    return session_spans(session_rows(_checkpointed_clean(spark, base)))


def idle_gaps(rows: DataFrame, stop_type: str = "TERMINATED") -> DataFrame:
    """Per session whose last event is a stop event: seconds from that stop to the next session's start.

    Sessions are first reduced to one row each; the next session's start comes from a bucketed
    lead (sessions of a cluster start at distinct times), so no window holds a whole cluster.
    """
    per = rows.groupBy("cluster_id", "session_number").agg(
        F.min("session_start").alias("session_start"),
        F.max("event_time").alias("last_event"),
        F.max(F.when(F.col("type") == stop_type, F.col("event_time"))).alias("stopped_at"),
    )
    nxt = next_time(per, "cluster_id", "session_start", "next_start")
    gaps = nxt.filter((F.col("stopped_at") == F.col("last_event")) & F.col("next_start").isNotNull())
    secs = F.floor((F.unix_micros("next_start") - F.unix_micros("stopped_at")) / F.lit(1_000_000)).cast("bigint")
    return gaps.select(
        "cluster_id",
        F.concat_ws("_", "cluster_id", F.col("session_number").cast("string")).alias("session_id"),
        "stopped_at",
        "next_start",
        secs.alias("idle_seconds"),
    )


def cluster_idle_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Idle time between a cluster's termination and its next start, per session."""
    return idle_gaps(session_rows(_checkpointed_clean(spark, base)))


def cluster_uptime_by_config(spark: SparkSession, base: str) -> DataFrame:
    """Total running seconds per cluster configuration, to price configurations."""
    return uptime_by_config(_checkpointed_clean(spark, base), latest_cluster_attributes(spark, base))


def hourly_cluster_load(spark: SparkSession, base: str) -> DataFrame:
    """How many clusters ran in each hour, for how long and how many at once, to size pools and quotas."""
    return hourly_load(running_sessions(_checkpointed_clean(spark, base)))


def event_config_in_force(spark: SparkSession, base: str) -> DataFrame:
    """Every event with the configuration its cluster had then, to trace failures to configurations."""
    return config_in_force(_checkpointed_clean(spark, base), _snapshots(spark, base))


def numbered_cluster_events(spark: SparkSession, base: str) -> DataFrame:
    """Every polled event with its position in its cluster's history, from 1."""
    events = _raw(spark, base).select("cluster_id", "timestamp", "type", "host")
    return number_events(events, "cluster_id", ["timestamp", "type", "host"])


def name_events(raw: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Polled events with the newest name and node type of their cluster (NULL without a snapshot).

    One shared cluster may hold a large part of all events, so hot clusters are joined by several tasks.
    """
    names = latest_attributes(snapshots).select("cluster_id", "cluster_name", "node_type_id")
    return salted_join(raw.select("cluster_id", "timestamp", "type", "host"), names, "cluster_id", how="left")


def named_cluster_events(spark: SparkSession, base: str) -> DataFrame:
    """Every polled event with the current name and node type of its cluster."""
    return name_events(_raw(spark, base), _snapshots(spark, base))


def milestone_overview(spark: SparkSession, base: str) -> DataFrame:
    """Headline counts of the sessionized event rows."""
    rows = session_rows(_checkpointed_clean(spark, base))
    return overview(rows, latest_cluster_attributes(spark, base))


def host_event_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per host: distinct clusters, distinct events and rows left after cleaning."""
    return host_summary(clean_cluster_events(spark, base))


def repeated_cluster_events(spark: SparkSession, base: str) -> DataFrame:
    """Raw event rows occurring more than once in full, with their copy count."""
    return duplicate_groups(_raw(spark, base))


def cluster_activity_span(spark: SparkSession, base: str) -> DataFrame:
    """Per cluster first/last event and load, loads seen, rows and NULL-type rows."""
    return activity_span(_raw(spark, base))


def event_details_columns(spark: SparkSession, base: str) -> DataFrame:
    """Chosen details keys of clean events as columns."""
    return details_columns(clean_cluster_events(spark, base))


def cluster_key_skew(spark: SparkSession, base: str) -> DataFrame:
    """Base-10 log of row frequency per cluster, keys seen more than once."""
    return key_skew(_raw(spark, base))


def event_type_host_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Counts of clean typed events by host and type."""
    return type_host_matrix(clean_cluster_events(spark, base))


def cluster_events_local_time(spark: SparkSession, base: str) -> DataFrame:
    """Clean event times as New York wall-clock time next to the UTC instant."""
    return local_times(clean_cluster_events(spark, base))


def autoscale_worker_range(spark: SparkSession, base: str) -> DataFrame:
    """Allowed worker counts of every autoscaling cluster."""
    return worker_range(latest_cluster_attributes(spark, base))


def slim_cluster_attributes(spark: SparkSession, base: str) -> DataFrame:
    """Cluster attribute JSON of create and edit events without its bulky members."""
    return slim_attributes(clean_cluster_events(spark, base))


def distinct_cluster_configs(spark: SparkSession, base: str) -> DataFrame:
    """Distinct cluster configurations, map columns included."""
    return cluster_configs(_snapshots(spark, base))


def snapshot_worker_summary(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, sample deviation, extremes and quartiles of fixed worker counts per node type."""
    return describe(_snapshots(spark, base), ["node_type_id"], "num_workers")


def worker_brush_counts(spark: SparkSession, base: str) -> DataFrame:
    """Snapshot counts per state inside the worker and executor selection."""
    return brush_counts(_snapshots(spark, base))


#: Bound parameters of :func:`cluster_events_for_window`.
WINDOW_HOST = "ws-1042.cloud.example.net"
WINDOW_START = datetime(2026, 3, 8, tzinfo=timezone.utc)
WINDOW_STOP = datetime(2026, 3, 15, tzinfo=timezone.utc)


def cluster_events_for_window(spark: SparkSession, base: str) -> DataFrame:
    """Clean events of one workspace host within one week, parameters bound as values.

    The raw rows are narrowed first on the stored epoch milliseconds (bound values too), which the
    parquet scan can use to skip row groups; every copy of an event shares its host and time, so
    cleaning the narrowed rows gives the same result.
    """
    raw = spark.sql(
        "SELECT * FROM {raw} WHERE host = :host AND timestamp >= :start_ms AND timestamp < :stop_ms",
        args={
            "host": WINDOW_HOST,
            "start_ms": int(WINDOW_START.timestamp() * 1000),
            "stop_ms": int(WINDOW_STOP.timestamp() * 1000),
        },
        raw=_raw(spark, base),
    )
    return events_in_window(spark, clean_events(raw), WINDOW_HOST, WINDOW_START, WINDOW_STOP)


#: Jobs of this module, by name.
JOBS = (
    "clean_cluster_events",
    "latest_cluster_attributes",
    "session_milestones",
    "time_to_first_event_by_type",
    "milestone_overview",
    "cluster_session_summary",
    "cluster_idle_gaps",
    "host_event_summary",
    "repeated_cluster_events",
    "cluster_activity_span",
    "event_details_columns",
    "cluster_key_skew",
    "event_type_host_matrix",
    "cluster_events_local_time",
    "autoscale_worker_range",
    "slim_cluster_attributes",
    "distinct_cluster_configs",
    "worker_brush_counts",
    "snapshot_worker_summary",
    "cluster_events_for_window",
)


# --------------------------------------------------------------------------- writes and workloads


def cluster_events_by_date(spark: SparkSession, base: str) -> DataFrame:
    """Write clean events partitioned by UTC event date (rewrites replace the folder) and read back."""

    path = f"{run_folder(spark, 'events_by_date')}/events"
    clean = clean_cluster_events(spark, base).withColumn("event_date", utc_date("event_time"))
    write_partitioned(clean, path, ["event_date"], ["event_time", "cluster_id"])
    return spark.read.parquet(path).select(*CLEAN_COLUMNS, "event_date")


def cluster_events_clustered(spark: SparkSession, base: str) -> DataFrame:
    """Rewrite clean events to a new path co-located on cluster and time (Z-order), read back."""

    path = f"{run_folder(spark, 'events_clustered')}/events"
    zorder_rewrite(clean_cluster_events(spark, base), ["cluster_id", "event_time"], path)
    return spark.read.parquet(path).select(*CLEAN_COLUMNS)


def compact_cluster_events(spark: SparkSession, base: str) -> DataFrame:
    """Rewrite the raw event table into files of about 128 MiB at a new path, read back."""

    path = f"{run_folder(spark, 'events_compacted')}/events"
    return compact(spark, f"{base.rstrip('/')}/cluster_events.parquet", path, 134_217_728)


def skewed_join_count(spark: SparkSession, base: str) -> DataFrame:
    """Event-snapshot pairs per event host, and the share of the cluster with most events.

    The pair count is a sum over clusters of event rows times snapshot rows, so both sides are
    reduced to counts per cluster before joining: the busiest cluster costs one row, not a
    skewed partition of the cross product.
    """

    events = _raw(spark, base).select("cluster_id", "host")
    snaps = _snapshots(spark, base).select("cluster_id")
    per_cluster = events.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n"))
    hot = per_cluster.orderBy(F.col("n").desc(), F.col("cluster_id").asc()).limit(1).select(F.col("cluster_id").alias("__hot"))
    pairs = pair_counts(events, snaps, "cluster_id", ["host"])
    lc = events.groupBy("cluster_id", "host").agg(F.count(F.lit(1)).alias("__l"))
    rc = snaps.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("__r"))
    hot_pairs = (
        attach_scalars(lc, hot)
        .filter(F.col("cluster_id") == F.col("__hot"))
        .join(rc, "cluster_id")
        .groupBy("host")
        .agg(F.sum(F.col("__l") * F.col("__r")).cast("bigint").alias("hot_pairs"))
    )
    out = pairs.join(hot_pairs, "host", "left")
    return out.select("host", "pairs", F.coalesce("hot_pairs", F.lit(0)).cast("bigint").alias("hot_pairs"))


SNAPSHOT_COLUMNS = (
    "cluster_id", "cluster_name", "driver_node_type_id", "node_type_id", "num_workers", "autoscale", "spark_version",
    "state", "creator_user_name", "custom_tags", "executors", "host", "load_dt",
)


def upsert_loads(snapshots: DataFrame, current: DataFrame | None, out_path: str, loads: DataFrame | None = None) -> None:
    """Upsert snapshot loads into a current-state table keyed by cluster_id, written to ``out_path``.

    Exact repeats within a load collapse; a load holding two different rows for one cluster fails
    before anything is written.  Pending loads are applied in load order as one batch: for every
    cluster the row of its newest pending load replaces the stored one, which is what applying the
    loads one by one leaves.  Applying the same loads to the result changes nothing.
    """
    batch = snapshots if loads is None else snapshots.join(loads, "load_dt", "left_semi")
    keyed = batch.select(*[comparable(batch, c).alias(c) for c in SNAPSHOT_COLUMNS]).distinct()
    clash = keyed.groupBy("cluster_id", "load_dt").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).limit(1).collect()
    if clash:
        raise AmbiguousMatchError(f"load holds several rows for one cluster: {clash[0].asDict()}")
    types = {f.name: f.dataType for f in snapshots.schema.fields}
    newest = keep_latest(keyed, ["cluster_id"], "load_dt").select(*[restore(c, types[c]).alias(c) for c in SNAPSHOT_COLUMNS])
    if current is None:
        nxt = newest
    else:
        nxt = upsert(current.select(*SNAPSHOT_COLUMNS), newest, ["cluster_id"])
    nxt.write.mode("overwrite").parquet(out_path)


def upsert_cluster_state(spark: SparkSession, base: str) -> DataFrame:
    """Current-state cluster table after upserting every snapshot load in load order."""
    path = f"{run_folder(spark, 'cluster_state')}/state"
    upsert_loads(_snapshots(spark, base), None, path)
    return spark.read.parquet(path).select(*SNAPSHOT_COLUMNS)


#: Loads before this instant are appended without the tag and executor columns.
EVOLVE_SPLIT = datetime(2026, 4, 1, tzinfo=timezone.utc)


def append_evolving_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Append early loads without two columns, then later loads with them; read back merged."""

    path = f"{run_folder(spark, 'snapshots_evolving')}/snapshots"
    snaps = _snapshots(spark, base)
    early = snaps.filter(F.col("load_dt") < F.lit(EVOLVE_SPLIT)).drop("custom_tags", "executors")
    late = snaps.filter(F.col("load_dt") >= F.lit(EVOLVE_SPLIT))
    append_evolving(early, path)
    append_evolving(late, path)
    return read_evolving(spark, path).select(*SNAPSHOT_COLUMNS)


JOBS = JOBS + (
    "numbered_cluster_events",
    "named_cluster_events",
    "cluster_uptime_by_config",
    "hourly_cluster_load",
    "event_config_in_force",
    "cluster_events_by_date",
    "cluster_events_clustered",
    "compact_cluster_events",
    "skewed_join_count",
    "upsert_cluster_state",
    "append_evolving_snapshots",
)

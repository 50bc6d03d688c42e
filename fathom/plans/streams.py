"""Streaming jobs over the operational tables, each run to completion with ``availableNow``.

Each job streams a table's files into a checkpointed query, waits until all available input is
processed, and returns the result table read back (or its view).  Running a job again with the same
checkpoint and state folders resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.plans.audit import flatten_records
from fathom.session import run_folder
from fathom.sources.tables import SCHEMAS, table_path
from fathom.streaming import sinks
from fathom.streaming.sources import tail_table


def live_event_type_counts(spark: SparkSession, base: str) -> DataFrame:
    """Running row count per event type over the appended raw events, exposed as a view."""
    root = run_folder(spark, "live_type_counts")
    events = tail_table(spark, table_path(base, "cluster_events"), SCHEMAS["cluster_events"])
    sinks.running_counts(events, ["type"], f"{root}/counts", f"{root}/checkpoint", name="events").awaitTermination()
    view = sinks.latest_per_key(spark, f"{root}/counts", ["type"], ["events"])
    return sinks.register_view(view, "live_event_type_counts")


def latest_events_per_cluster(spark: SparkSession, base: str) -> DataFrame:
    """The ten most recent distinct events of every cluster, kept as streaming state."""
    root = run_folder(spark, "latest_events")
    events = tail_table(spark, table_path(base, "cluster_events"), SCHEMAS["cluster_events"]).select(
        "cluster_id", "timestamp", "type"
    )
    sinks.top_n_state(events, "cluster_id", ["timestamp", "type"], 10, f"{root}/state", f"{root}/checkpoint").awaitTermination()
    state = sinks.latest_state(spark, f"{root}/state")
    return state.select(
        "cluster_id", F.col("recency").cast("int"), F.timestamp_millis("timestamp").alias("event_time"), "type"
    )


def audit_event_stream_counts(spark: SparkSession, base: str) -> DataFrame:
    """Running count of audit records per event second and API name while files stream in."""
    root = run_folder(spark, "audit_stream_counts")
    files = tail_table(spark, table_path(base, "trail_files"), SCHEMAS["trail_files"])
    records = flatten_records(files, fields=["eventName"])
    sinks.running_counts(records, ["event_ts", "eventName"], f"{root}/counts", f"{root}/checkpoint", name="calls").awaitTermination()
    return sinks.latest_per_key(spark, f"{root}/counts", ["event_ts", "eventName"], ["calls"])


def audit_watch_files(spark: SparkSession, base: str) -> DataFrame:
    """Metadata of arriving audit files, streamed into a catalogue without reading their records."""
    root = run_folder(spark, "audit_watch")
    files = tail_table(spark, table_path(base, "trail_files"), SCHEMAS["trail_files"]).select("path", "modification_time", "length")
    query = files.writeStream.format("parquet").option("path", f"{root}/catalogue")
    sinks.run(query, f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/catalogue").select("path", "modification_time", "length")


JOBS = (
    "live_event_type_counts",
    "latest_events_per_cluster",
    "audit_event_stream_counts",
    "audit_watch_files",
)

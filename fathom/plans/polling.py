"""Polling of compute clusters: every workspace host's clusters, and each cluster's whole event history."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fathom.sinks.versions import VersionedTable
from fathom.sources.files import fetch_pages

CLUSTER = T.StructType([T.StructField("cluster_id", T.StringType())])
EVENT = T.StructType([
    T.StructField("timestamp", T.LongType()), T.StructField("type", T.StringType()), T.StructField("details", T.MapType(T.StringType(), T.StringType())),
])


def raw_tables(spark: SparkSession, folder: str) -> tuple[VersionedTable, VersionedTable]:
    """New stored tables for what the polls receive: clusters and events."""
    clusters = VersionedTable.create(spark, f"{folder}/clusters", "cluster_id string, host string, load_dt timestamp")
    events = VersionedTable.create(spark, f"{folder}/events", "cluster_id string, timestamp bigint, type string, details map<string,string>, host string, load_dt timestamp")
    return clusters, events


def _received(table: VersionedTable, fetched: DataFrame, polled_at: datetime) -> DataFrame:
    """Append what came without an error, and return the rows of this poll."""
    table.append(fetched.where("error IS NULL").withColumn("load_dt", F.lit(polled_at)))
    return table.read().where(F.col("load_dt") == F.lit(polled_at))


def poll(hosts: DataFrame, list_clusters: Callable, list_events: Callable, tables: tuple[VersionedTable, VersionedTable], polled_at: datetime) -> DataFrame:
    """Ask every host for its clusters and every cluster for all its events; returns the events of this poll.

    Both are appended to the stored raw tables.  ``list_clusters`` and ``list_events`` make clients for
    :func:`fathom.sources.files.fetch_pages`.  Hosts and clusters that fail are left to the next poll, which asks
    for whole histories again.
    """
    clusters, events = tables
    found = _received(clusters, fetch_pages(hosts.select("host").distinct(), list_clusters, CLUSTER), polled_at)
    return _received(events, fetch_pages(found.select("host", "cluster_id"), list_events, EVENT), polled_at)

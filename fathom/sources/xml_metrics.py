"""Cluster-monitoring XML (grid, cluster, host, metric) flattened to one normalised row per host metric."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

METRICS_SCHEMA = (
    "_NAME STRING, _LOCALTIME BIGINT, "
    "CLUSTER ARRAY<STRUCT<_NAME: STRING, _LOCALTIME: BIGINT, "
    "HOST ARRAY<STRUCT<_NAME: STRING, _IP: STRING, _REPORTED: BIGINT, "
    "METRIC ARRAY<STRUCT<_NAME: STRING, _VAL: STRING, _TYPE: STRING, _UNITS: STRING, _TN: BIGINT>>>>>>"
)


def flatten_xml_metrics(df: DataFrame, col: str, keep: list[str] | None = None) -> DataFrame:
    """Parse each XML document in ``col`` and return one row per (grid, cluster, host, metric)."""
    keep = keep or []
    doc = df.select(*keep, F.from_xml(F.col(col), METRICS_SCHEMA).alias("grid"))
    clusters = doc.select(*keep, F.col("grid._NAME").alias("grid"), F.explode("grid.CLUSTER").alias("c"))
    hosts = clusters.select(*keep, "grid", F.col("c._NAME").alias("cluster"), F.explode("c.HOST").alias("h"))
    metrics = hosts.select(
        *keep, "grid", "cluster", F.col("h._NAME").alias("host"), F.col("h._IP").alias("ip"),
        F.col("h._REPORTED").alias("reported"), F.explode("h.METRIC").alias("m"),
    )
    return normalize_metric(metrics, keep)


def normalize_metric(metrics: DataFrame, keep: list[str]) -> DataFrame:
    """Dotted lower-case id, metric name and instance, kind, numeric value and sample time."""
    name = F.col("m._NAME")
    parts = F.split(name, r"\.")
    numeric = F.col("m._TYPE").isin("double", "float", "int8", "uint8", "int16", "uint16", "int32", "uint32")
    value = F.when(numeric, F.col("m._VAL").try_cast("double"))
    sample = F.timestamp_seconds(F.col("reported") - F.coalesce(F.col("m._TN"), F.lit(0)))
    return metrics.select(
        *keep,
        F.lower(F.concat_ws(".", "grid", "cluster", "host", name)).alias("metric_id"),
        "grid",
        "cluster",
        "host",
        "ip",
        F.get(parts, 0).alias("metric"),
        F.when(F.size(parts) > 1, F.array_join(F.slice(parts, 2, F.size(parts)), ".")).alias("instance"),
        F.when(numeric, F.lit("gauge")).otherwise(F.lit("text")).alias("kind"),
        value.alias("value"),
        F.col("m._VAL").alias("raw_value"),
        F.col("m._UNITS").alias("units"),
        sample.alias("sample_time"),
    )

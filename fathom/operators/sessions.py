"""Marker-based sessions over entity event histories, without one task per entity.

A row's session number is the count of marker rows of its entity whose time is at or before its
own (a RANGE frame: tied rows share a number, tied markers skip one).  Its session start is the
latest marker time at or before it.

A plain ``Window.partitionBy(entity)`` would put each entity's whole history into one task, and a
single busy entity can hold a large share of all rows.  Instead time is cut into buckets:

1. per (entity, bucket): marker count and latest marker time (a partial aggregate);
2. per entity, over its buckets only: markers and latest marker in all earlier buckets;
3. per (entity, bucket): a RANGE window adds the bucket-local running values.

Step 2 handles one row per bucket, so the widest task holds one entity's one bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fathom.functions.strings import format_elapsed


def sessionize(
    df: DataFrame,
    key: str,
    ts: str,
    is_start: Column,
    bucket_seconds: int = 900,
    number: str = "session_number",
    start: str = "session_start",
) -> DataFrame:
    """Add the running marker count ``number`` and the latest marker time ``start``.

    Rows with NULL time cannot be ordered and are dropped.  Rows before the first marker get
    number 0 and a NULL start.
    """
    bucket = F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_seconds * 1_000_000))
    marked = df.filter(F.col(ts).isNotNull()).withColumn("__bucket", bucket).withColumn(
        "__marker", F.coalesce(is_start, F.lit(False)).cast("int")
    )
    marker_ts = F.when(F.col("__marker") == 1, F.col(ts))
    # One shuffle of the rows by (entity, bucket); both the bucket totals and the bucket-local
    # running values read this same exchange, so the input is computed and moved once.
    parted = marked.repartition(key, "__bucket")

    per_bucket = parted.groupBy(key, "__bucket").agg(
        F.sum("__marker").alias("__bucket_markers"), F.max(marker_ts).alias("__bucket_last")
    )
    earlier = Window.partitionBy(key).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        key,
        "__bucket",
        F.coalesce(F.sum("__bucket_markers").over(earlier), F.lit(0)).alias("__prior_markers"),
        F.max("__bucket_last").over(earlier).alias("__prior_last"),
    )

    local = Window.partitionBy(key, "__bucket").orderBy(ts).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = parted.withColumn("__local_markers", F.sum("__marker").over(local)).withColumn(
        "__local_last", F.max(marker_ts).over(local)
    )
    return (
        running.join(offsets, [key, "__bucket"], "inner")
        .withColumn(number, (F.col("__prior_markers") + F.col("__local_markers")).cast("bigint"))
        .withColumn(start, F.coalesce(F.col("__local_last"), F.col("__prior_last")))
        .drop("__bucket", "__marker", "__prior_markers", "__prior_last", "__local_markers", "__local_last")
    )


def session_elapsed(df: DataFrame, ts: str, start: str, seconds: str = "seconds_elapsed", text: str = "elapsed") -> DataFrame:
    """Whole seconds (truncated) from the session start, and the same as ``H:MM:SS``."""
    micros = F.unix_micros(F.col(ts)) - F.unix_micros(F.col(start))
    secs = F.floor(micros / F.lit(1_000_000)).cast("bigint")
    return df.withColumn(seconds, secs).withColumn(text, format_elapsed(F.col(seconds)))


def next_time(df: DataFrame, key: str, ts: str, name: str = "next_time", bucket_seconds: int = 86_400) -> DataFrame:
    """For rows with distinct ``ts`` per ``key``: the next larger ``ts`` of the same key (NULL for the last).

    Within (key, time bucket) a lead gives the next time; the last row of a bucket takes the first
    time of the key's next non-empty bucket, found by a lead over one row per bucket.  No window
    holds a whole key.
    """
    bucket = F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_seconds * 1_000_000))
    b = df.filter(F.col(ts).isNotNull()).withColumn("__bucket", bucket)
    within = Window.partitionBy(key, "__bucket").orderBy(ts)
    firsts = b.groupBy(key, "__bucket").agg(F.min(ts).alias("__first"))
    following = Window.partitionBy(key).orderBy("__bucket")
    next_bucket = firsts.select(key, "__bucket", F.lead("__first").over(following).alias("__next_bucket_first"))
    return (
        b.withColumn("__lead", F.lead(ts).over(within))
        .join(next_bucket, [key, "__bucket"])
        .withColumn(name, F.coalesce("__lead", "__next_bucket_first"))
        .drop("__bucket", "__lead", "__next_bucket_first")
    )

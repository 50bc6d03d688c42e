"""Streaming readers over arriving files and append-only tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def as_pattern(path: str) -> str:
    """A glob form of ``path`` so a file stream accepts a single file as well as a folder."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def tail_table(spark: SparkSession, path: str, schema: str, max_files: int | None = None) -> DataFrame:
    """Stream the appends of a parquet table (each new file is a micro-batch input)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(as_pattern(path))


def watch_files(spark: SparkSession, root: str, glob: str = "*", max_files: int | None = None) -> DataFrame:
    """Stream of arriving file metadata (path, modification time, length); content is never read."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = (
        spark.readStream.format("binaryFile").schema(schema).option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(root).select("path", F.col("modificationTime").alias("modification_time"), "length")


def rate_stream(spark: SparkSession, rows_per_second: int = 10) -> DataFrame:
    """Synthetic tick stream (timestamp, value) for exercising sinks."""
    return spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()

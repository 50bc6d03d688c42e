"""File writers: partitioned tables, co-located rewrites, compaction, evolving appends, single CSV."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.operators.stats import attach_scalars


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], within: Sequence[str], mode: str = "overwrite") -> None:
    """Write a table partitioned by ``by``; each stored partition holds only rows of its values.

    Rows are range-partitioned on ``by`` and then on the finer columns ``within``: a task writes few
    partition folders, and one value with a large share of the rows is written by several tasks.
    """
    df.repartitionByRange(*by, *within).write.mode(mode).partitionBy(*by).parquet(path)


def input_bytes(spark: SparkSession, path: str, glob: str = "*.parquet") -> int:
    """Total size of the data files under ``path`` (listed, never read)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(path)
    total = files.agg(F.sum("length").alias("b")).first()["b"]
    return int(total or 0)


def compact(spark: SparkSession, src: str, dst: str, target_bytes: int = 134_217_728) -> DataFrame:
    """Rewrite the parquet table at ``src`` into ``dst`` with about ``target_bytes`` per file.

    The stored pieces are dealt over ceil(input bytes / target) tasks, each of which writes one file.  A task reads
    its pieces as they are stored: rows that move between machines take many times the room of a compressed file.
    """
    n = max(1, math.ceil(input_bytes(spark, src) / target_bytes))
    spark.read.parquet(src).coalesce(n).write.mode("overwrite").parquet(dst)
    return spark.read.parquet(dst)


def _scaled(c: Column, lo: str, hi: str, bits: int) -> Column:
    span = F.col(hi) - F.col(lo)
    top = (1 << bits) - 1
    return F.when(span == 0, F.lit(0)).otherwise(
        F.least(F.floor((c - F.col(lo)) / span * F.lit(float(top + 1))), F.lit(top))
    ).cast("long")


def zorder_key(df: DataFrame, cols: Sequence[str], bits: int = 16) -> DataFrame:
    """Add ``__z``: the bits of each column's bucket interleaved (a Z-order curve).

    Numeric and time columns are scaled between their minimum and maximum; other columns are
    hashed, which keeps equal values together.
    """
    types = dict(df.dtypes)
    numeric, parts = [], {}
    for c in cols:
        t = types[c]
        if t.startswith("timestamp"):
            numeric.append((c, F.unix_micros(F.col(c)).cast("double")))
        elif t in ("date",):
            numeric.append((c, F.unix_date(F.col(c)).cast("double")))
        elif t in ("int", "bigint", "smallint", "tinyint", "double", "float") or t.startswith("decimal"):
            numeric.append((c, F.col(c).cast("double")))
        else:
            parts[c] = F.pmod(F.xxhash64(F.col(c)), F.lit(1 << bits))
    out = df
    if numeric:
        bounds = df.agg(*[F.min(e).alias(f"__lo_{c}") for c, e in numeric], *[F.max(e).alias(f"__hi_{c}") for c, e in numeric])
        out = attach_scalars(df, bounds)
        for c, e in numeric:
            parts[c] = F.coalesce(_scaled(e, f"__lo_{c}", f"__hi_{c}", bits), F.lit(0))
    z = F.lit(0).cast("long")
    k = len(cols)
    for b in range(bits):
        for i, c in enumerate(cols):
            bit = F.shiftright(parts[c], b).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(bit, b * k + i))
    out = out.withColumn("__z", z)
    return out.drop(*[c for c in out.columns if c.startswith("__lo_") or c.startswith("__hi_")])


def zorder_rewrite(df: DataFrame, cols: Sequence[str], path: str, files: int | None = None) -> None:
    """Write ``df`` to a new ``path`` with rows close on ``cols`` sharing files (rows unchanged)."""
    keyed = zorder_key(df, cols)
    ranged = keyed.repartitionByRange(files, "__z") if files else keyed.repartitionByRange("__z")
    ranged.sortWithinPartitions("__z").drop("__z").write.mode("overwrite").parquet(path)


def append_evolving(df: DataFrame, path: str) -> None:
    """Append rows whose schema may add columns; read the table back with ``merge_schema=True``."""
    df.write.mode("append").parquet(path)


def read_evolving(spark: SparkSession, path: str) -> DataFrame:
    """Read an appended table whose files gained columns over time (older rows read NULL)."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """CSV files with a header that :func:`read_csv_strings` reads back value for value."""
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )


def write_single_csv(df: DataFrame, path: str) -> None:
    """Exactly one CSV data file with a header; RFC-style quoting of commas, quotes and line breaks.

    ``df`` is computed in parallel; its rows then stream through one writer task, never collected.
    """
    write_csv(df.repartition(1), path)


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files of :func:`write_csv` with every column as text, outer spaces and empty texts included.

    The writer leaves NULL unquoted and quotes an empty text; a NUL character stands for the former here.
    """
    return (
        spark.read.option("header", "true")
        .option("escape", '"')
        .option("multiLine", "true")
        .option("inferSchema", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "\u0000")
        .csv(path)
    )

"""Catalog tables: full refreshes, external registration and table housekeeping, blob tables, write audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def replace_table(df: DataFrame, name: str) -> DataFrame:
    """Full refresh of a managed catalog table from a query (the new contents replace the old)."""
    df.write.mode("overwrite").saveAsTable(name)
    return df.sparkSession.table(name)


def register_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """An external table over existing files (dropping it leaves the files)."""
    spark.catalog.createTable(name, path=path, source=fmt)
    return spark.table(name)


def empty_clone(spark: SparkSession, source: str, name: str) -> DataFrame:
    """A new managed table with the schema of ``source`` and no rows."""
    spark.table(source).limit(0).write.saveAsTable(name)
    return spark.table(name)


def list_tables(spark: SparkSession, database: str | None = None) -> DataFrame:
    """Tables of a database as rows (name, database, type, temporary)."""
    rows = [(t.name, t.database, t.tableType, t.isTemporary) for t in spark.catalog.listTables(database)]
    return spark.createDataFrame(rows, "name string, database string, table_type string, is_temporary boolean")


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """Column names and types of a table."""
    return spark.sql(f"DESCRIBE TABLE {name}")


def write_blobs(df: DataFrame, path: str, content: str = "content") -> None:
    """Many small binary values in one uncompressed parquet table (compression gains nothing on them)."""
    df.withColumn(content, F.col(content).cast("binary")).write.option("compression", "none").mode("overwrite").parquet(path)


def audited_write(spark: SparkSession, df: DataFrame, path: str, log_path: str, tags: dict[str, str]) -> DataFrame:
    """Write ``df`` to ``path`` and append one log row: operation, rows and files written, caller tags.

    Rows are counted by an observation on the write itself, so the data is scanned once.
    """
    obs = Observation("audited_write")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    rows = obs.get["rows"]
    files = len(spark.read.parquet(path).inputFiles())
    entry = spark.createDataFrame(
        [("WRITE", int(rows), int(files), dict(tags))],
        "operation string, rows_written bigint, files_written bigint, tags map<string,string>",
    )
    entry.write.mode("append").parquet(log_path)
    return spark.read.parquet(log_path)

"""Tables that the operators share: cleaned documents, stored steps and distinct texts."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.session import run_folder

DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffles_dropped(spark: SparkSession):
    """While a step is written, let Spark delete its shuffle files as soon as the write has ended."""
    before = spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(DROP_SHUFFLES, before)


#: Folders and tables of the steps of each open :func:`temporary` block, the innermost last.
_open_blocks: ContextVar[tuple[list[tuple[str, str | None]], ...]] = ContextVar("open_blocks", default=())


def _new_folder(spark: SparkSession, name: str, table: str | None = None) -> str:
    path = run_folder(spark, name)
    if blocks := _open_blocks.get():
        blocks[-1].append((path, table))
    return path


@contextmanager
def temporary(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete all steps that are stored inside this block when it ends.

    The block gets a function that stores a result for whoever comes after it.  Only folders that the block itself
    has made are deleted; if it fails, they stay for a look at them.
    """
    outer = _open_blocks.get()
    made: list[tuple[str, str | None]] = []
    token = _open_blocks.set((*outer, made))

    def keep(df: DataFrame, name: str) -> DataFrame:
        inside = _open_blocks.set(outer)
        try:
            return stored(df, name)
        finally:
            _open_blocks.reset(inside)

    try:
        yield keep
    finally:
        _open_blocks.reset(token)
    for path, table in made:
        if table:
            spark.sql(f"DROP TABLE IF EXISTS {table}")
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint folder and continue from the copy.

    Later steps then start from files that every executor can read, whichever executors are lost.
    """
    spark = df.sparkSession
    path = _new_folder(spark, name)
    with _shuffles_dropped(spark):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, text)`` with one row per id and no NULL.

    Rows without an id are left out, a NULL text becomes empty, and of rows that share an id the
    smallest text counts.  The grouping for that runs only where an id really repeats.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.where("doc_id IS NOT NULL")
    repeated = docs.groupBy(F.col(id_col).alias("doc_id")).count().where("doc_id IS NOT NULL AND count > 1")
    if repeated.isEmpty():
        return rows
    return rows.groupBy("doc_id").agg(F.min("text").alias("text"))


def distinct_texts(rows: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Store every different text once, laid out by id, and say which documents carry it.

    ``rows`` is the result of ``documents``.  Returns ``texts (doc_id, text, copies)``, where
    ``doc_id`` is the smallest id with that text, and ``members (doc_id, first_id)`` for all
    documents.  ``texts`` is a table bucketed by ``doc_id``: later joins on the id move only the
    other, smaller side and never the texts again.
    """
    spark = rows.sparkSession
    keyed = rows.select("doc_id", F.md5("text").alias("digest"))
    firsts = keyed.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    members = stored(keyed.join(firsts, "digest").select("doc_id", "first_id", "copies"), f"{name}-members")
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    kept = members.where("doc_id = first_id").select("doc_id", "copies")
    texts = rows.join(kept, "doc_id").select("doc_id", "text", "copies").repartition(parts, "doc_id")
    table = f"texts_{uuid.uuid4().hex}"
    with _shuffles_dropped(spark):
        (texts.write.format("parquet").option("compression", "zstd").option("path", _new_folder(spark, name, table))
         .bucketBy(parts, "doc_id").sortBy("doc_id").saveAsTable(table))
    return spark.table(table), members.select("doc_id", "first_id")

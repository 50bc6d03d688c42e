"""File readers: CSV, JSON lines, text lines, typed API records, file catalogues, images, SQL views over files."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import batched

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, header: bool = True, infer: bool = False, null_value: str | None = None
) -> DataFrame:
    """Many CSV files as one table; a declared schema by default, inference only on request."""
    reader = spark.read.option("header", str(header).lower())
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(path)


def file_view(spark: SparkSession, name: str, fmt: str, path: str, options: Mapping[str, str] | None = None) -> DataFrame:
    """A temporary SQL view over raw files, queryable by name."""
    opts = ", ".join(f"{k} '{v}'" for k, v in {"path": path, **(options or {})}.items())
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` USING {fmt} OPTIONS ({opts})")
    return spark.table(name)


def read_json(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """A JSON-lines scan (declared schema when given)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of text files (column ``value``), blank lines included."""
    return spark.read.text(path)


def typed_records(df: DataFrame, json_col: str, schema: str, keep: list[str] | None = None) -> DataFrame:
    """API records held as JSON text, parsed under a declared nested schema; absent fields are NULL."""
    return df.select(*(keep or []), F.from_json(F.col(json_col), schema).alias("r")).select(*(keep or []), "r.*")


def file_inventory(spark: SparkSession, root: str, glob: str = "*", recursive: bool = True) -> DataFrame:
    """Path, size, modification time and path segments of files under ``root``; content is never read."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", str(recursive).lower()).load(root)
    )
    return files.select(
        "path", "length", F.col("modificationTime").alias("modification_time"),
        F.filter(F.split(F.regexp_replace("path", "^[a-z]+:/+", ""), "/"), lambda s: s != "").alias("segments"),
    )


def read_images(spark: SparkSession, root: str) -> DataFrame:
    """Decoded images as Spark image records; ``label=N`` folders become an integer ``label`` column.

    A file that cannot be decoded keeps its row, with its path in ``image.origin`` and a text in ``error``.
    """
    imgs = spark.read.format("image").option("dropInvalid", "false").load(root)
    imgs = imgs.withColumn("error", F.when(F.col("image.height") < 0, F.lit("not a readable image")))
    label = F.regexp_extract("image.origin", r"label=(-?[0-9]+)", 1)
    return imgs.withColumn("label", F.when(label != "", label.cast("int")))


def labelled_images(spark: SparkSession, root: str) -> DataFrame:
    """A tree of image files, one folder for each label, as one table of pixels.

    ``name`` is the file's name without its ending and ``folder`` the name of its folder.  A file that is no image keeps its
    row: ``readable`` is false and the pixel columns are NULL.
    """
    files = spark.read.format("image").option("dropInvalid", "false").option("recursiveFileLookup", "true").load(root)
    readable = F.col("image.height") > 0
    steps = F.split(F.url_decode(F.replace("image.origin", F.lit("+"), F.lit("%2B"))), "/")
    return files.select(
        F.regexp_replace(F.element_at(steps, -1), r"\.[^.]*$", "").alias("name"), F.element_at(steps, -2).alias("folder"), readable.alias("readable"),
        *[F.when(readable, F.col(f"image.{c}")).alias(c) for c in ("height", "width", "nChannels", "mode", "data")],
    )


def fetch_children(
    parents: DataFrame, id_col: str, fetch_factory: Callable[[], Callable[[object], list[dict]]], schema: T.StructType
) -> DataFrame:
    """Each parent's child records from an injected client (one client per partition).

    ``fetch(parent_id)`` returns a list of dicts with the fields of ``schema`` (minus ``id_col``),
    all of which are kept.  Failures become a row with an ``error`` text.  Calls repeat when tasks retry, so the client must be read-only.
    """
    out_schema = T.StructType([T.StructField(id_col, parents.schema[id_col].dataType)] + list(schema.fields) + [T.StructField("error", T.StringType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fetch = fetch_factory()
        for pdf in batches:
            rows = []
            for pid in pdf[id_col]:
                try:
                    for child in fetch(pid):
                        rows.append({id_col: pid, **{f.name: child.get(f.name) for f in schema.fields}, "error": None})
                except Exception as err:
                    rows.append({id_col: pid, **{f.name: None for f in schema.fields}, "error": f"{type(err).__name__}: {err}"})
            if rows:
                yield pd.DataFrame(rows, columns=[f.name for f in out_schema.fields])

    return parents.select(id_col).mapInPandas(run, out_schema)


Page = tuple[list[dict], object]

#: Fetched records that are handed to Spark together, from as many pages and parents as it takes.
HANDED_OVER = 5_000


def fetch_pages(parents: DataFrame, client: Callable[[], Callable[..., Page]], schema: T.StructType, attempts: int = 3) -> DataFrame:
    """Every record that a paged service has for each row of ``parents``, page after page until none is left.

    ``client()`` is called once per task and gives ``fetch(*parent, token)``, which returns a list of records and the
    token of the next page, or None after the last one; the first call has None.  One page and
    ``HANDED_OVER`` records at a time are in memory, and parents are spread over all tasks.  A call that fails is repeated; if it fails ``attempts`` times, the
    parent gets a last row with the ``error``, after the pages that came before.  Tasks may run again, so the service must only be read.
    """
    keys = parents.schema.fields
    out_schema = T.StructType([*keys, *schema.fields, T.StructField("error", T.StringType())])

    def page(fetch: Callable[..., Page], parent: tuple, token: object) -> Page:
        for left in reversed(range(attempts)):
            try:
                return fetch(*parent, token)
            except Exception:
                if not left:
                    raise
        raise ValueError("attempts must be positive")

    def received(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        fetch = client()
        for batch in batches:
            for parent in batch.itertuples(index=False, name=None):
                token, more = None, True
                while more:
                    try:
                        records, token = page(fetch, parent, token)
                        rows = [(*parent, *(r.get(f.name) for f in schema.fields), None) for r in records]
                    except Exception as err:
                        rows, token = [(*parent, *[None] * len(schema.fields), f"{type(err).__name__}: {err}")], None
                    more = token is not None
                    yield from rows

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batched(received(batches), HANDED_OVER):
            yield pd.DataFrame(rows, columns=out_schema.names, dtype=object)

    tasks = int(parents.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # a given number stays, however small the keys are
    return parents.repartition(tasks, *[f.name for f in keys]).mapInPandas(run, out_schema)


def with_lineage(df: DataFrame, origin: str, load_ts, file_col: Column | None = None) -> DataFrame:
    """Stamp rows with their origin, the load time (a parameter, not the clock) and the source file."""
    out = df.withColumn("origin", F.lit(origin)).withColumn("load_ts", F.lit(load_ts))
    return out.withColumn("source_file", file_col if file_col is not None else F.col("_metadata.file_path"))

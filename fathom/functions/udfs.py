"""Python functions callable from DataFrames and SQL, for logic the built-in expressions cannot state."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def parameterized_udf(fn: Callable, schema: str | T.DataType, **constants):
    """A (struct-returning) scalar function with constants bound in a closure.

    Row-at-a-time Python is the slow path: keep it to logic that built-in expressions cannot state.
    """
    def call(*args):
        return fn(*args, **constants)

    return F.udf(call, schema)


def register_sql_function(spark: SparkSession, name: str, fn: Callable, schema: str | T.DataType):
    """Make a Python function callable from SQL under ``name``."""
    return spark.udf.register(name, F.udf(fn, schema, useArrow=True))


def extract_file_metadata(files: DataFrame, reader: Callable[[str, bytes], list[dict]], schema: T.StructType) -> DataFrame:
    """Table function over files: ``reader(path, content)`` gives zero or more rows per file.

    Files are read on the executors; a file that fails gives one row with the ``error`` text and
    the other files of its batch still produce their rows.
    """
    out = T.StructType([T.StructField("path", T.StringType())] + list(schema.fields) + [T.StructField("error", T.StringType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for path, content in zip(pdf["path"], pdf["content"]):
                try:
                    for rec in reader(path, bytes(content)):
                        rows.append({"path": path, **{f.name: rec.get(f.name) for f in schema.fields}, "error": None})
                except Exception as err:
                    rows.append({"path": path, **{f.name: None for f in schema.fields}, "error": f"{type(err).__name__}: {err}"})
            if rows:
                yield pd.DataFrame(rows, columns=[f.name for f in out.fields])

    return files.select("path", "content").mapInPandas(run, out)

"""Calling a web service per row, with failures kept as data.

Requests run in ``mapInPandas``: one client per partition, an injectable transport, and a result row
(body, status, error) for every input row.  Task retries repeat calls, so use idempotent GETs and
materialise the result once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: A transport takes a URL and a timeout and returns (status, body); it may raise.
Transport = Callable[[str, float], tuple[int, str]]


def urllib_transport(url: str, timeout: float) -> tuple[int, str]:
    """GET with the standard library; HTTP errors return their status and body."""
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")


def enrich_http(
    df: DataFrame,
    id_col: str,
    url_template: str,
    transport_factory: Callable[[], Transport] = lambda: urllib_transport,
    timeout: float = 10.0,
) -> DataFrame:
    """One GET per row to ``url_template.format(id=...)``: (id, url, status, body, error)."""
    id_type = df.schema[id_col].dataType
    schema = T.StructType(
        [
            T.StructField(id_col, id_type),
            T.StructField("url", T.StringType()),
            T.StructField("status", T.IntegerType()),
            T.StructField("body", T.StringType()),
            T.StructField("error", T.StringType()),
        ]
    )

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        for pdf in batches:
            out = []
            for key in pdf[id_col]:
                url = url_template.format(id=key)
                try:
                    status, body = transport(url, timeout)
                    out.append((key, url, int(status), body, None))
                except Exception as err:
                    out.append((key, url, None, None, f"{type(err).__name__}: {err}"))
            if out:
                yield pd.DataFrame(out, columns=[f.name for f in schema.fields])

    return df.select(id_col).mapInPandas(call, schema)

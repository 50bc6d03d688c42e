"""Paged services, tables named in scripts, and image folders, on made-up answers and files."""

from __future__ import annotations

import struct
import zlib

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fathom.plans import scripts
from fathom.sources import files


def test_pages_are_followed_until_none_is_left(spark):
    parents = spark.createDataFrame([("a", 1), ("b", 0), ("c", 7), ("d", 2)], "name string, n int")

    def client():
        calls = {}

        def fetch(name, n, token):
            calls[name] = calls.get(name, 0) + 1
            if name == "d" and calls[name] == 1:
                raise ConnectionError("made-up outage that passes")
            if name == "c" and token == 2:
                raise ConnectionError("made-up outage that stays")
            page = token or 0
            return ([{"v": f"{name}{page}", "m": {"k": None}}] if n else []), page + 1 if page + 1 < n else None

        return fetch

    schema = T.StructType([T.StructField("v", T.StringType()), T.StructField("m", T.MapType(T.StringType(), T.StringType()))])
    got = files.fetch_pages(parents, client, schema).collect()
    assert sorted(r.v for r in got if r.v) == ["a0", "c0", "c1", "d0", "d1"] and all(r.m == {"k": None} for r in got if r.v)
    assert [(r.name, r.n, r.error) for r in got if r.error] == [("c", 7, "ConnectionError: made-up outage that stays")]


def test_small_pages_come_together_and_from_every_task(spark):
    parents = spark.range(400)
    schema = T.StructType([T.StructField("v", T.LongType())])
    client = lambda: lambda number, token: ([{"v": number}], None)
    fetched = files.fetch_pages(parents, client, schema)
    assert sorted(r.v for r in fetched.collect()) == list(range(400))
    assert fetched.select(F.spark_partition_id()).distinct().count() > 1

    taken = []

    class Parents:
        """Keeps what a task would run."""
        schema, sparkSession = parents.schema, spark
        repartition = lambda self, *by: self
        mapInPandas = lambda self, run, kind: taken.append(run)

    files.fetch_pages(Parents(), client, schema)
    frames = list(taken[0](iter([pd.DataFrame({"id": range(7000)})])))
    assert [len(f) for f in frames] == [files.HANDED_OVER, 7000 - files.HANDED_OVER]


def test_tables_used():
    uses = lambda sql: {u["table_name"]: (u["reads"], u["writes"]) for u in scripts.tables_used(sql)}
    assert uses("INSERT INTO [dbo].[A](x) SELECT * FROM dbo.b, dbo.c JOIN dbo.B -- FROM dbo.no\n ON 1=1 /* JOIN dbo.no") == {"dbo.a": (0, 1), "dbo.b": (2, 0)}
    assert uses("delete from dbo.a; DELETE x FROM dbo.a AS x") == {"dbo.a": (1, 1)}
    assert uses("UPDATE T SET v=1 FROM dbo.one o JOIN dbo.two AS t ON 1=1; SELECT 1 FROM dbo.three t") == {"dbo.one": (1, 0), "dbo.two": (1, 1), "dbo.three": (1, 0)}
    assert uses("MERGE INTO dbo.a USING dbo.b x; MERGE dbo.a USING(dbo.c); TRUNCATE TABLE dbo.d") == {"dbo.a": (0, 2), "dbo.b": (1, 0), "dbo.d": (0, 1)}
    assert uses("SELECT @from dbo.a, #into dbo.b, from_ dbo.c INTO #tmp FROM tmp") == {} and uses("") == {}
    assert uses("FROM/**/dbo.a") == {"dbo.a": (1, 0)}


def test_a_broken_script_does_not_lose_the_others(spark, tmp_path):
    rows = [("a.sql", b"SELECT 1 FROM dbo.a"), ("b.sql", b"\xff\xfe FROM dbo.b"), ("c.sql", b"DROP TABLE dbo.a"), ("d.sql", b"")]
    got = scripts.table_usage(spark.createDataFrame(rows, "path string, content binary").coalesce(1), str(tmp_path / "bad"))
    assert sorted(map(tuple, got.collect())) == [("a.sql", "dbo.a", 1, 0), ("c.sql", "dbo.a", 0, 1)]
    assert [r.path for r in spark.read.parquet(str(tmp_path / "bad")).collect()] == ["b.sql"]


def test_labelled_images(spark, tmp_path):
    part = lambda kind, data: struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))
    pixel = b"\x89PNG\r\n\x1a\n" + part(b"IHDR", struct.pack(">IIBBBBB", 1, 1, 8, 2, 0, 0, 0)) + part(b"IDAT", zlib.compress(b"\0\x01\x02\x03")) + part(b"IEND", b"")
    for folder, name, data in (("cats", "a+b 1.png", pixel), ("big dogs", "x.tar.png", b"no image"), ("cats", "é%20.png", pixel)):
        (tmp_path / "tree" / folder).mkdir(parents=True, exist_ok=True)
        (tmp_path / "tree" / folder / name).write_bytes(data)
    got = {(r.folder, r.name): (r.readable, r.height, r.data and bytes(r.data)) for r in files.labelled_images(spark, str(tmp_path / "tree")).collect()}
    assert got == {("cats", "a+b 1"): (True, 1, b"\3\2\1"), ("cats", "é%20"): (True, 1, b"\3\2\1"), ("big dogs", "x.tar"): (False, None, None)}

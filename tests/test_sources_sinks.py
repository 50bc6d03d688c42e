"""Readers and writers: round trips on small made-up files and tables."""

from __future__ import annotations

import struct
import zlib

from pyspark.sql import functions as F
from pyspark.sql import types as T

from fathom.functions import udfs
from fathom.operators import rows
from fathom.sinks import files as file_sinks
from fathom.sinks import tables
from fathom.sources import files


def test_csv_json_lines_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, "a,b", None), (2, 'say "hi"', "x\ny")], "id int, s string, t string")
    file_sinks.write_single_csv(df, str(tmp_path / "csv"))
    back = files.read_csv(spark, str(tmp_path / "csv"), "id int, s string, t string")
    back = spark.read.schema("id int, s string, t string").option("header", "true").option("escape", '"').option("multiLine", "true").csv(str(tmp_path / "csv"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    df.write.json(str(tmp_path / "json"))
    assert files.read_json(spark, str(tmp_path / "json"), "id int, s string, t string").count() == 2
    view = files.file_view(spark, "made_up_json", "json", str(tmp_path / "json"))
    assert spark.sql("SELECT count(*) FROM made_up_json").first()[0] == 2 and view.count() == 2
    (tmp_path / "lines.txt").write_text("NATION_A\n\nNATION_B\n")
    assert [r.value for r in files.read_lines(spark, str(tmp_path / "lines.txt")).collect()] == ["NATION_A", "", "NATION_B"]


def test_csv_keeps_spaces_empty_texts_and_nulls(spark, tmp_path):
    odd = [(" Ann ", ""), (None, " "), ("", None), ('"', ",\r\n"), ("\\", "\ttab")]
    df = spark.createDataFrame(odd, "a string, b string")
    file_sinks.write_single_csv(df, str(tmp_path / "csv"))
    back = file_sinks.read_csv_strings(spark, str(tmp_path / "csv"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(odd, key=repr)


def test_one_large_partition_value_is_written_by_several_tasks(spark, tmp_path):
    df = spark.range(0, 40_000).select(F.when(F.col("id") < 36_000, "hot").otherwise("cold").alias("day"), "id", F.sha2(F.col("id").cast("string"), 512).alias("pad"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        file_sinks.write_partitioned(df, str(tmp_path / "days"), ["day"], ["id"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(list((tmp_path / "days" / "day=hot").glob("*.parquet"))) > 1
    assert spark.read.parquet(str(tmp_path / "days")).count() == 40_000


def test_typed_records_and_lineage(spark):
    df = spark.createDataFrame([('{"a": 1, "b": {"c": "x"}}',), ('{"a": 2}',), ("not json",)], "j string")
    out = files.typed_records(df, "j", "a int, b struct<c: string>, missing string").collect()
    assert [(r.a, r.b.c if r.b else None, r.missing) for r in out] == [(1, "x", None), (2, None, None), (None, None, None)]
    stamped = files.with_lineage(df, "api", "2026-03-01", F.lit("mem")).first()
    assert (stamped.origin, stamped.load_ts, stamped.source_file) == ("api", "2026-03-01", "mem")


def _png(path, width=2, height=2):
    raw = b"".join(b"\x00" + bytes([10, 20, 30] * width) for _ in range(height))
    def chunk(kind, data):
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)
    png = b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")
    path.write_bytes(png)


def test_file_inventory_images_and_metadata(spark, tmp_path):
    for label in (0, 1):
        d = tmp_path / "imgs" / f"label={label}"
        d.mkdir(parents=True)
        _png(d / f"p{label}.png")
    broken = tmp_path / "broken"
    broken.mkdir()
    (broken / "made_up.png").write_bytes(b"not an image")
    bad = files.read_images(spark, str(broken)).first()
    assert bad.error and bad.image.origin.endswith("made_up.png")
    inv = files.file_inventory(spark, str(tmp_path / "imgs"), "*.png").collect()
    assert len(inv) == 2 and all("imgs" in r.segments for r in inv)
    imgs = sorted((r.label, r.image.width, r.image.nChannels, bytes(r.image.data)[:3]) for r in files.read_images(spark, str(tmp_path / "imgs")).collect())
    assert imgs == [(0, 2, 3, bytes([30, 20, 10])), (1, 2, 3, bytes([30, 20, 10]))]  # BGR order
    binary = spark.read.format("binaryFile").load(str(tmp_path / "imgs"))
    def reader(path, content):
        if path.endswith("p1.png"):
            raise ValueError("made-up unreadable file")
        return [{"size": len(content)}, {"size": 0}]
    meta = udfs.extract_file_metadata(binary, reader, T.StructType([T.StructField("size", T.LongType())])).collect()
    assert sum(1 for r in meta if r.error) == 1 and sum(1 for r in meta if r.size is not None) == 2


def test_fetch_children_and_udfs(spark):
    parents = spark.createDataFrame([(1,), (2,), (3,)], "pid long")
    def client():
        def fetch(pid):
            if pid == 3:
                raise ConnectionError("made-up outage")
            return [{"event": f"e{pid}.{i}"} for i in range(5)]
        return fetch
    out = files.fetch_children(parents, "pid", client, T.StructType([T.StructField("event", T.StringType())])).collect()
    assert sorted(r.event for r in out if r.event) == [f"e{p}.{i}" for p in (1, 2) for i in range(5)] and [r.pid for r in out if r.error] == [3]
    scale = udfs.parameterized_udf(lambda x, factor: {"v": x * factor}, "struct<v: double>", factor=2.5)
    assert spark.createDataFrame([(2.0,)], "x double").select(scale("x").alias("s")).first().s.v == 5.0
    udfs.register_sql_function(spark, "made_up_double", lambda x: x * 2, "long")
    assert spark.sql("SELECT made_up_double(21) AS v").first().v == 42


def test_catalog_tables(spark, tmp_path):
    df = spark.createDataFrame([(1, "a")], "id int, v string")
    df.write.parquet(str(tmp_path / "ext"))
    ext = tables.register_table(spark, "made_up_ext", str(tmp_path / "ext"))
    assert ext.count() == 1
    assert "made_up_ext" in {r.name for r in tables.list_tables(spark).collect()}
    assert {r.col_name for r in tables.describe_table(spark, "made_up_ext").collect()} >= {"id", "v"}
    spark.sql("DROP TABLE made_up_ext")


def test_compaction_merges_small_files(spark, tmp_path):
    src, dst = str(tmp_path / "small"), str(tmp_path / "compacted")
    spark.range(0, 20_000).repartition(20).write.parquet(src)
    total = file_sinks.input_bytes(spark, src)
    out = file_sinks.compact(spark, src, dst, target_bytes=total // 3)
    files = [f for f in out.inputFiles() if f.endswith(".parquet")]
    assert len(files) <= -(-total // (total // 3)) + 1 and out.count() == 20_000
    assert sorted(r.id for r in out.collect()) == list(range(20_000))


def test_compaction_keeps_the_stored_order_of_rows(spark, tmp_path):
    src = str(tmp_path / "sorted")
    spark.range(0, 5_000, 1, 1).write.parquet(src)
    assert [r.id for r in file_sinks.compact(spark, src, str(tmp_path / "compacted")).collect()] == list(range(5_000))


def test_zorder_rewrite_keeps_rows(spark, tmp_path):
    df = spark.createDataFrame([(f"c{i % 7}", i * 1000) for i in range(500)], "k string, t bigint")
    file_sinks.zorder_rewrite(df, ["k", "t"], str(tmp_path / "z"), files=4)
    back = spark.read.parquet(str(tmp_path / "z"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))

"""Smaller operators: joined updates, value counts, first rows, snapshots, generated columns, catalog refresh, ingest modes."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from fathom.operators import changes, rows
from fathom.sinks import tables
from fathom.streaming.sources import rate_stream


def test_update_from_requires_one_source_row(spark):
    target = spark.createDataFrame([(1, "CA", None), (2, "NY", "10001"), (3, None, None)], "id int, state string, zip string")
    lookup = spark.createDataFrame([(1, "90210"), (3, "30301")], "id int, zipcode string")
    out = changes.update_from(target, lookup, ["id"], {"zip": F.col("s__zipcode")}, where=F.col("zip").isNull())
    assert sorted(map(tuple, out.collect())) == sorted([(1, "CA", "90210"), (2, "NY", "10001"), (3, None, "30301")], key=repr)
    with pytest.raises(changes.AmbiguousMatchError):
        changes.update_from(target, lookup.unionByName(lookup), ["id"], {"zip": F.col("s__zipcode")})


def test_value_counts_first_rows_and_numbers(spark):
    df = spark.createDataFrame([("a", 3), ("a", 1), ("b", 2), ("a", 2)], "k string, t int")
    assert [tuple(r) for r in rows.value_counts(df, ["k"]).collect()] == [("a", 3), ("b", 1)]
    first = {r.k: r.t for r in rows.first_per_group(df, ["k"], [F.col("t").asc()]).collect()}
    assert first == {"a": 1, "b": 2}
    numbered = sorted((r.k, r.t, r.event_number) for r in rows.number_events(df, "k", ["t"]).collect())
    assert numbered == [("a", 1, 1), ("a", 2, 2), ("a", 3, 3), ("b", 2, 1)]


def test_snapshot_as_of_and_generated_columns(spark):
    hist = spark.createDataFrame([("v1", 1), ("v2", 2), ("v3", 3)], "version string, x int")
    assert [r.x for r in changes.snapshot_as_of(hist, "version", "v2").collect()] == [2]
    gen = changes.generated_columns(spark.createDataFrame([(3, 2.5)], "qty int, price double"), {"total": (F.col("qty") * F.col("price"), "decimal(15,4)")})
    assert str(gen.first().total) == "7.5000"


def test_replace_table_refreshes(spark):
    tables.replace_table(spark.createDataFrame([(1,)], "x int"), "made_up_refresh")
    again = tables.replace_table(spark.createDataFrame([(2,), (3,)], "x int"), "made_up_refresh")
    assert sorted(r.x for r in again.collect()) == [2, 3]
    clone = tables.empty_clone(spark, "made_up_refresh", "made_up_clone")
    assert clone.count() == 0 and clone.columns == ["x"]
    spark.sql("DROP TABLE made_up_refresh")
    spark.sql("DROP TABLE made_up_clone")


def _land(folder, name, records):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text("\n".join(json.dumps(r) for r in records) + "\n")


def test_rate_stream_ticks(spark, tmp_path):
    q = rate_stream(spark, 50).writeStream.format("memory").queryName("made_up_ticks").start()
    q.processAllAvailable()
    q.stop()
    assert spark.table("made_up_ticks").columns == ["timestamp", "value"]

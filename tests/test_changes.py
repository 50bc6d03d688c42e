"""Row-change operators: upserts, ordered merges, conditional updates, deletes, identities."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fathom.operators import changes


def _rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_upsert_replaces_and_inserts_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    source = spark.createDataFrame([(2, "B"), (3, "c")], "id int, v string")
    once = changes.upsert(target, source, ["id"])
    assert _rows(once, "id", "v") == [(1, "a"), (2, "B"), (3, "c")]
    assert _rows(changes.upsert(once, source, ["id"]), "id", "v") == _rows(once, "id", "v")


def test_upsert_of_a_whole_table_moves_no_row_of_it(spark):
    n = 2_000_000
    target = spark.range(n).select("id", F.lit(1).alias("v")).unionByName(spark.createDataFrame([(None, 3)], "id long, v int"))
    out = changes.upsert(target, spark.range(n).select("id", F.lit(2).alias("v")), ["id"])
    assert "SortMergeJoin" not in out._jdf.queryExecution().executedPlan().toString()
    assert {(r.v, r["count"]) for r in out.groupBy("v").count().collect()} == {(2, n), (3, 1)}


def test_upsert_changed_treats_blank_as_null(spark):
    target = spark.createDataFrame([(1, None, 5), (2, "x", 5), (3, "y", 5)], "id int, s string, n int")
    source = spark.createDataFrame([(1, "  ", 5), (2, "x", 6), (4, "z", None)], "id int, s string, n int")
    out = changes.upsert_changed(target, source, ["id"], ["s", "n"], blank_is_null=["s"])
    assert _rows(out, "id", "s", "n", "action") == [
        (1, None, 5, "unchanged"), (2, "x", 6, "updated"), (3, "y", 5, "unchanged"), (4, "z", None, "inserted")
    ]
    again = changes.upsert_changed(out, source, ["id"], ["s", "n"], blank_is_null=["s"])
    assert {r.action for r in again.collect()} == {"unchanged"}


def test_merge_clause_order_and_ambiguity(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id int, v string")
    source = spark.createDataFrame([(1, "delete", None), (2, "upsert", "B"), (4, "upsert", "d"), (5, "delete", None)],
                                   "id int, op string, v string")
    out = changes.merge(target, source, ["id"], [(F.col("s__op") == "delete", "delete"), (None, "update")],
                        [(F.col("s__op") == "upsert", "insert")], ["v"])
    assert _rows(out, "id", "v") == [(2, "B"), (3, "c"), (4, "d")]
    dup = source.unionByName(spark.createDataFrame([(2, "upsert", "X")], "id int, op string, v string"))
    with pytest.raises(changes.AmbiguousMatchError):
        changes.merge(target, dup, ["id"], [(None, "update")], [], ["v"])


def test_update_where_reads_old_values_and_delete_keeps_unknown(spark):
    df = spark.createDataFrame([(1, 10, 20), (2, None, 5)], "id int, a int, b int")
    out = changes.update_where(df, {"a": F.col("b"), "b": F.col("a")}, F.col("a") > 5)
    assert _rows(out, "id", "a", "b") == [(1, 20, 10), (2, None, 5)]
    kept = changes.delete_where(df, F.col("a") > 5)
    assert _rows(kept, "id") == [(2,)]


def test_add_column_position(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    out = changes.add_column(df, "x", "bigint", after="b")
    assert out.columns == ["a", "b", "x", "c"] and out.first().x is None


def test_assign_identity_is_gapless_and_partition_independent(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5003).alias("k"))
    a = {r.k: r.key for r in changes.assign_identity(df.repartition(13), ["k"], "key", start=1, rows_per_range=700).collect()}
    b = {r.k: r.key for r in changes.assign_identity(df.coalesce(1), ["k"], "key", start=1, rows_per_range=3000).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, 5001))
    assert [a[k] for k in sorted(a)] == list(range(1, 5001))


def test_refresh_first_last_fills_only_missing_first(spark):
    dim = spark.createDataFrame([(1, 100, 200), (2, None, None)], "user_id int, first_touch int, last_touch int")
    facts = spark.createDataFrame([(1, 50), (1, 300), (2, 7), (None, 1)], "creator int, t int")
    out = changes.refresh_first_last(dim, facts, "user_id", "creator", "t")
    assert _rows(out, "user_id", "first_touch", "last_touch") == [(1, 100, 300), (2, 7, 7)]

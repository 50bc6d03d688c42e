"""Stored tables: merges that change nothing, refused batches, earlier versions, lost writers, concurrent ones."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fathom.operators.changes import AmbiguousMatchError
from fathom.plans import upkeep
from fathom.sinks.versions import VersionedTable
from fathom.sources.tables import read_table

SCHEMA = "id long, name string, n int"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable.create(spark, str(tmp_path / "table"), SCHEMA)


def test_merge_inserts_updates_and_never_deletes(spark, table):
    merge = lambda data: table.merge(spark.createDataFrame(data, SCHEMA), ["id"], blank_is_null=["name"])
    assert table.read().count() == 0
    assert merge([(1, "a", 1), (2, None, 2), (3, "c", 3)]) == 1
    assert merge([(1, "A", 1), (2, "  ", 2), (4, "d", None)]) == 2
    assert rows(table.changes(2).select("id", "action")) == [(1, "updated"), (4, "inserted")]
    now = [(1, "A", 1), (2, None, 2), (3, "c", 3), (4, "d", None)]
    assert sorted(table.read().collect(), key=lambda r: r.id) == now
    assert merge([(1, "A", 1), (2, "", 2), (4, "d", None)]) == 2 and table.latest() == 2
    assert table.read(version=1).count() == 3 and table.read(version=0).count() == 0
    with pytest.raises(AmbiguousMatchError):
        merge([(1, "x", 1), (1, "y", 1)])
    log = {r.version: (r.operation, r.inserted, r.updated) for r in table.versions().collect()}
    assert log == {0: ("create", 0, 0), 1: ("merge", 3, 0), 2: ("merge", 1, 1)}


def test_versions_by_time_and_reopened_table(spark, table):
    table.replace(spark.createDataFrame([(1, "a", 1)], SCHEMA))
    first = table.versions().agg(F.max("written_at")).first()[0]
    again = VersionedTable(spark, table.path)
    again.append(spark.createDataFrame([(2, "b", 2)], SCHEMA))
    assert rows(table.read()) == [(1, "a", 1), (2, "b", 2)] and rows(again.read(as_of=first)) == [(1, "a", 1)]
    with pytest.raises(ValueError):
        table.read(version=9)


def test_refused_batches_leave_the_table_unchanged(spark, table):
    rules = {"positive": F.col("n") > 0, "named": F.col("name").isNotNull()}
    refused = table.insert_guarded(spark.createDataFrame([(1, "a", 1), (1, None, 0), (2, "b", 2), (3, "c", None), (None, "d", 4)], SCHEMA), "id", rules)
    assert rows(refused) == [(1, ["named", "positive"]), (3, ["positive"])]
    assert table.read().where("id = 2 OR id IS NULL").count() == table.read().count() == 2
    table.insert_guarded(spark.createDataFrame([(5, None, 1)], SCHEMA), "id", rules)
    assert table.read().count() == 2


def test_unfinished_and_competing_writers(spark, table):
    table._write(spark.createDataFrame([(7, "lost", 7)], SCHEMA), "data")  # a writer that was lost before its record
    assert table.read().count() == 0
    table._record(1, table._folders(0), "replace")
    with pytest.raises(AnalysisException):
        table._record(1, table._folders(0), "replace")


def test_third_nightly_run_changes_nothing(spark, sf0001, tmp_path):
    inputs = [read_table(spark, sf0001, name) for name in ("app_users", "user_updates", "user_requests")]
    staged = [upkeep.stage_users(*inputs, cut_off) for cut_off in upkeep.CUT_OFFS]
    table = VersionedTable.create(spark, str(tmp_path / "users"), staged[0].schema)
    assert [upkeep.merge_users(table, s) for s in (*staged, staged[1])] == [1, 2, 2]

"""Stored tables that outlive a run: every change makes a new version, and earlier ones stay readable.

A table is a folder.  ``data`` holds parquet folders that are written once and never changed; ``versions``
holds one small record for each version, which names the data folders that belong to it, says what
the change did and counts its rows.  A version exists from the moment its record is complete, so readers see the table
before a change or after it, and a writer that is lost half-way leaves the table as it was.  If two
writers build on the same version, the second one to finish fails.

Nothing is deleted here; old data folders can go when nobody needs their versions any more.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fathom.operators.changes import require_unique, upsert_changed
from fathom.operators.quality import constraint_violations

RECORD = "folders array<string>, operation string, inserted bigint, updated bigint, changes string, written_at timestamp"


class VersionedTable:
    """A table below ``path``; create it once with :meth:`create`, then open it with the constructor."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path.rstrip("/")

    @classmethod
    def create(cls, spark: SparkSession, path: str, schema: T.StructType | str) -> VersionedTable:
        """A new table without rows; fails if there is one already."""
        table = cls(spark, path)
        empty = spark.createDataFrame([], schema)
        table._record(0, [table._write(empty, "data")], "create")
        return table

    # ----------------------------------------------------------------- reading

    def versions(self) -> DataFrame:
        """One row per version: number, operation, rows inserted and updated, and when it was written."""
        return self._records().select("version", "operation", "inserted", "updated", "written_at")

    def latest(self) -> int:
        """Number of the newest version."""
        return self._records().agg(F.max("version")).first()[0]

    def read(self, version: int | None = None, as_of: datetime | None = None) -> DataFrame:
        """The rows of the newest version, of a given one, or of the one that was current at a time."""
        records = self._records()
        if version is not None:
            records = records.where(F.col("version") == version)
        if as_of is not None:
            records = records.where(F.col("written_at") <= F.lit(as_of))
        found = records.orderBy(F.col("version").desc()).select("folders").first()
        if found is None:
            raise ValueError(f"{self.path} has no version {version if as_of is None else f'at {as_of}'}")
        return self.spark.read.schema(self._schema()).parquet(*[f"{self.path}/{f}" for f in found.folders])

    def changes(self, version: int) -> DataFrame:
        """The rows that a merge inserted or updated, with ``action``."""
        found = self._records().where(F.col("version") == version).select("changes").first()
        if found is None or found.changes is None:
            raise ValueError(f"version {version} of {self.path} comes from no merge")
        return self.spark.read.parquet(f"{self.path}/{found.changes}")

    # ----------------------------------------------------------------- writing

    def replace(self, df: DataFrame) -> int:
        """The next version holds exactly these rows."""
        before = self.latest()
        folder, rows = self._counted(df)
        return self._record(before + 1, [folder], "replace", inserted=rows)

    def append(self, df: DataFrame) -> int:
        """The next version also holds these rows; the stored ones aren't written again."""
        before = self.latest()
        folder, rows = self._counted(df)
        return self._record(before + 1, [*self._folders(before), folder], "append", inserted=rows)

    def merge(self, staged: DataFrame, keys: Sequence[str], blank_is_null: Sequence[str] = ()) -> int:
        """Insert new keys, replace rows that differ from their staged ones, keep all others.

        The changed rows are stored first, as the log of the merge.  If there are none, the newest version
        stays the newest.  Rows whose key is NULL or repeated in ``staged`` are refused.
        """
        require_unique(staged, keys, "merge source")
        before = self.latest()
        stored = self.read(before)
        compare = [c for c in stored.columns if c not in keys]
        done = upsert_changed(stored, staged, keys, compare, blank_is_null)
        log = self._write(done.where("action <> 'unchanged'"), "changes")
        changed = self.spark.read.parquet(f"{self.path}/{log}")
        counts = {r.action: r["count"] for r in changed.groupBy("action").count().collect()}
        if not counts:
            return before
        kept = stored.join(changed.select(*keys), list(keys), "left_anti")
        folder = self._write(kept.unionByName(changed.drop("action")), "data")
        return self._record(before + 1, [folder], "merge", counts.get("inserted", 0), counts.get("updated", 0), log)

    def insert_guarded(self, rows: DataFrame, batch: str, rules: Mapping[str, Column]) -> DataFrame:
        """Append those batches in which every row keeps every rule; a batch with one bad row is refused as a whole.

        ``batch`` names the column that tells the batches apart.  A rule that is NULL for a row is broken.
        Returns the refused batches with the sorted names of their broken rules.  All batches of a call become
        one version, so readers never see a batch in part.
        """
        broken = constraint_violations(rows, [batch], rules).select(batch, F.explode("violations").alias("rule"))
        report = self._write(broken.groupBy(batch).agg(F.array_sort(F.collect_set("rule")).alias("broken_rules")), "refused")
        refused = self.spark.read.parquet(f"{self.path}/{report}")
        names = refused.select(F.col(batch).alias("refused_batch"))
        accepted = rows.join(names, F.col(batch).eqNullSafe(F.col("refused_batch")), "left_anti")
        self.append(accepted)
        return refused

    # ----------------------------------------------------------------- files

    def _records(self) -> DataFrame:
        return self.spark.read.schema(f"{RECORD}, version int").parquet(f"{self.path}/versions")

    def _schema(self) -> T.StructType:
        first = self._folders(0)
        return self.spark.read.parquet(f"{self.path}/{first[0]}").schema

    def _folders(self, version: int) -> list[str]:
        return self._records().where(F.col("version") == version).select("folders").first().folders

    def _write(self, df: DataFrame, kind: str) -> str:
        folder = f"{kind}/{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/{folder}")
        return folder

    def _counted(self, df: DataFrame) -> tuple[str, int]:
        seen = Observation()
        columns = self._schema().names
        folder = self._write(df.select(*columns).observe(seen, F.count(F.lit(1)).alias("rows")), "data")
        return folder, seen.get["rows"]

    def _record(self, version: int, folders: Sequence[str], operation: str, inserted: int = 0, updated: int = 0, log: str | None = None) -> int:
        row = self.spark.createDataFrame([(list(folders), operation, inserted, updated, log, datetime.now())], RECORD)
        row.coalesce(1).write.mode("error").parquet(f"{self.path}/versions/version={version}")
        return version

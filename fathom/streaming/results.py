"""Results of a stream that change by key: each batch stores only the keys it changed, and a read stays short.

A result has a base table and the changes since then.  After every so many batches both are merged into a new
base, so a read never goes back over all batches.  A batch that runs again after a failure stores equal rows
once more; readers take the rows of each key's newest batch, once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.operators.rows import keep_latest
from fathom.sinks.versions import VersionedTable


class LatestRows:
    """The newest rows of every key below ``path``; a key has one row or several that are replaced together."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str] = (), merge_every: int = 20) -> None:
        self.spark, self.path, self.keys, self.merge_every = spark, path.rstrip("/"), list(keys), merge_every
        self.base = VersionedTable(spark, f"{self.path}/base")

    def write(self, batch: DataFrame, epoch: int) -> None:
        """Store the rows of the keys that a batch changed; every so often merge the changes into a new base.

        Only the first batch may create the result.  If it is missing later, its rows are lost and the write fails.
        """
        rest = [c for c in batch.columns if c not in self.keys]
        rows = batch.select(F.struct(*self.keys).alias("key"), *rest, F.lit(epoch).cast("long").alias("epoch"))
        if epoch == 0 and not self._exists():
            rows.limit(0).write.parquet(self._changes(0))
            VersionedTable.create(self.spark, self.base.path, rows.schema)
        rows.write.mode("append").parquet(self._changes(self.base.latest()))
        if (epoch + 1) % self.merge_every == 0:
            self.merge()

    def merge(self) -> None:
        """Make the current rows the new base, with no changes since."""
        current, after = self._current(), self.base.latest() + 1
        current.limit(0).write.mode("append").parquet(self._changes(after))
        self.base.replace(current)

    def read(self) -> DataFrame:
        """The current rows."""
        current = self._current()
        return current.select("key.*", *[c for c in current.columns if c not in ("key", "epoch")])

    def _current(self) -> DataFrame:
        base = self.base.read()
        changes = self.spark.read.schema(base.schema).parquet(self._changes(self.base.latest()))
        return keep_latest(base.unionByName(changes), ["key"], "epoch").distinct()

    def _changes(self, since: int) -> str:
        return f"{self.path}/changes/{since}"

    def _exists(self) -> bool:
        try:
            return self.base.latest() is not None
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return False

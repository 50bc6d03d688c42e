"""A Merkle manifest of a dataset: one digest for the whole, one for each group, and a proof for each row.

Every row is a leaf, its digest taken over chosen columns.  Within a group the leaves are ordered by id,
and every ``fanout`` neighbours are hashed into a parent until one digest is left, the group's root; the
group roots are hashed in the same way into the root of the dataset.  Whoever holds only the root can
check a single row with the digests beside its path.

Each level is one aggregation: conditional aggregates spread the children of a parent over ``fanout``
columns.  Joined together these columns give the parent's digest; without a child's own column they are
its siblings.  Positions come from range pieces, so a group that holds most rows is spread over many tasks.

NULL columns are hashed as ``-`` and therefore differ from empty text.  Rows without a group form a group
of their own that comes first, rows without an id come first in theirs, and rows that share an id are
ordered by digest.  An empty table gives an empty manifest.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fathom.llm.tables import stored
from fathom.operators.stats import running_sums

FANOUT = 3


def digest_of(columns: Sequence[Column]) -> Column:
    """SHA-256 over the values as text, each with its length in bytes in front, so that no two rows read the same."""
    parts = [F.coalesce(F.concat(F.octet_length(c.cast("string")), F.lit(":"), c.cast("string")), F.lit("-")) for c in columns]
    return F.sha2(F.concat(*parts), 256)


def leaves(docs: DataFrame, columns: Sequence[str], group_col: str, id_col: str) -> DataFrame:
    """``doc_id``, ``grp`` and ``leaf`` of every row."""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(group_col).alias("grp"), digest_of([F.col(c) for c in columns]).alias("leaf"))


def _numbered(nodes: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Adds ``at``, the position within the group from 0, and ``n``, the size of the group."""
    counted = running_sums(nodes.withColumn("one", F.lit(1)), [group], order, ["one"], totals=True)
    return counted.select(*nodes.columns, (F.col("one_running") - 1).alias("at"), F.col("one_total").alias("n"))


def _slots(fanout: int) -> list[str]:
    return [f"slot{k}" for k in range(fanout)]


def _siblings(fanout: int) -> Column:
    """The digests before and after a node's own slot, from the slot columns of its parent."""
    own = F.col("at") % fanout
    side = lambda test: F.concat(*[F.when(test(k), F.coalesce(F.col(f"above.{c}"), F.lit(""))).otherwise("") for k, c in enumerate(_slots(fanout))])
    return F.struct(side(lambda k: own > k).alias("before"), side(lambda k: own < k).alias("after"))


def _with_path(nodes: DataFrame, parents: DataFrame, fanout: int) -> DataFrame:
    """Nodes with the siblings at every level above them, from the ``path`` of their parents."""
    of = parents.select(F.col("grp").alias("of"), F.col("at").alias("parent"), *_slots(fanout), "path")
    joined = nodes.alias("node").join(of.alias("above"), F.col("grp").eqNullSafe(F.col("of")) & (F.floor(F.col("at") / fanout) == F.col("parent")))
    return joined.select("node.*", F.concat(F.array(_siblings(fanout)), "path").alias("path"))


def tree(nodes: DataFrame, fanout: int = FANOUT, name: str = "manifest") -> tuple[DataFrame, DataFrame]:
    """Hash numbered nodes ``(grp, at, n, digest)`` up to one root per group.

    Returns ``roots (grp, digest)`` and the nodes with their ``path``: for each level, from the node
    up, the digests ``before`` and ``after`` it among its siblings.
    """
    levels, level, most = [], nodes, nodes.agg(F.max("n")).first()[0] or 0
    roots = nodes.where("n = 1").select("grp", "digest")
    while most > 1:
        slots = [F.max(F.when(F.col("at") % fanout == k, F.col("digest"))).alias(c) for k, c in enumerate(_slots(fanout))]
        runs = level.where("n > 1").groupBy("grp", F.floor(F.col("at") / fanout).alias("at"), F.ceil(F.col("n") / fanout).alias("n")).agg(*slots)
        whole = F.sha2(F.concat(*[F.coalesce(F.col(c), F.lit("")) for c in _slots(fanout)]), 256)
        level = stored(runs.withColumn("digest", whole), f"{name}-level")
        roots = roots.unionByName(level.where("n = 1").select("grp", "digest"))
        levels.append(level)
        most = -(-most // fanout)
    nothing = F.expr("CAST(array() AS array<struct<before: string, after: string>>)")
    above = None
    for level in reversed(levels):
        top = level.where("n = 1").withColumn("path", nothing)
        above = top if above is None else stored(top.unionByName(_with_path(level.where("n > 1"), above, fanout)), f"{name}-path")
    alone = nodes.where("n = 1").withColumn("path", nothing)
    return roots, alone if above is None else alone.unionByName(_with_path(nodes.where("n > 1"), above, fanout))


@dataclass
class Manifest:
    """``rows``: doc_id, grp, leaf and path of every leaf; ``groups``: grp, subroot, root and the subroot's own path."""

    rows: DataFrame
    groups: DataFrame
    columns: Sequence[str]
    group_col: str
    id_col: str

    def proofs(self) -> DataFrame:
        """``doc_id``, ``grp``, ``leaf``, ``subroot``, ``root`` and the whole ``path`` of every row."""
        of = self.groups.select(F.col("grp").alias("of"), "subroot", "root", F.col("path").alias("upper"))
        joined = self.rows.join(of, F.col("grp").eqNullSafe(F.col("of")))
        return joined.select("doc_id", "grp", "leaf", "subroot", "root", F.concat("path", "upper").alias("path"))


def build(docs: DataFrame, columns: Sequence[str], group_col: str = "source", id_col: str = "doc_id", fanout: int = FANOUT) -> Manifest:
    """Hash all rows of a table into a manifest."""
    rows = _numbered(leaves(docs, columns, group_col, id_col), "grp", ["doc_id", "leaf"])
    roots, paths = tree(rows.withColumnRenamed("leaf", "digest"), fanout)
    subroots = _numbered(stored(roots.select(F.lit(0).alias("grp"), F.col("grp").alias("named"), "digest"), "manifest-groups"), "grp", ["named"])
    root, upper = tree(subroots, fanout, "manifest-top")
    groups = upper.join(root.select("grp", F.col("digest").alias("root")), "grp").select(
        F.col("named").alias("grp"), F.col("digest").alias("subroot"), "root", "path")
    return Manifest(paths.select("doc_id", "grp", F.col("digest").alias("leaf"), "path"), stored(groups, "manifest-groups"), columns, group_col, id_col)


def siblings_digest(path: Column) -> Column:
    """One digest of all siblings along a path, from the leaf to the root and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings give."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def verify(copy: DataFrame, manifest: Manifest) -> DataFrame:
    """Check a copy of the table row by row against the manifest, with nothing but each row's path.

    Adds ``folded_root``, which the copy's row and the stored siblings give, and ``verified``, whether it is the
    root.  A row that the copy lacks has no folded root and isn't verified.  Where several rows share an id,
    each is checked against its equal in the copy, or else against the copy's row with the least digest.
    """
    own = leaves(copy, manifest.columns, manifest.group_col, manifest.id_col).select(F.col("doc_id").alias("copy_id"), F.col("leaf").alias("copied"))
    own = own.groupBy("copy_id").agg(F.min("copied").alias("copied"), F.max("copied").alias("last"))
    paths = manifest.proofs()
    repeated = own.where("copied <> last")
    checked = paths.join(own.drop("last"), F.col("doc_id").eqNullSafe(F.col("copy_id")), "left").drop("copy_id")
    if not repeated.isEmpty():
        equal = leaves(copy, manifest.columns, manifest.group_col, manifest.id_col).select(F.col("leaf").alias("same")).distinct()
        checked = checked.join(equal, F.col("leaf") == F.col("same"), "left").withColumn("copied", F.coalesce("same", "copied")).drop("same")
    folded = checked.withColumn("folded_root", fold(F.col("copied"), F.col("path"))).drop("copied")
    return folded.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))

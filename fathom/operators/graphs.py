"""Edge-list and tree summaries: undirected weights, labelled edges and subtree roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def undirected_weights(edges: DataFrame, src: str, dst: str, weight: str | None = None) -> DataFrame:
    """Weight of every unordered pair (a < b), gathering edges both ways; self edges dropped.  An edge weighs 1 without ``weight``."""
    e = edges.filter(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst)))
    return e.groupBy(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")).agg(
        (F.sum(weight) if weight else F.count(F.lit(1))).alias("weight")
    )


def tree_rollup(spark: SparkSession, nodes: DataFrame, node: str = "id", parent: str = "parent", size: str = "size") -> DataFrame:
    """Depth, child count, subtree size and share of the root for a tree of (node, parent, size) rows.

    Node keys must be unique.  The ancestor closure is a recursive CTE; a cycle exceeds the recursion
    limit and fails the job.  Subtree sizes are sums of own sizes over each node's descendants in
    that closure.  Other columns of ``nodes`` are kept.
    """
    keyed = nodes.withColumnsRenamed({node: "__node", parent: "__parent", size: "__size"})
    out = spark.sql(
        """
        WITH RECURSIVE up(id, anc, lvl) AS (
          SELECT __node, __node, 0 FROM {nodes}
          UNION ALL
          SELECT up.id, n.__parent, up.lvl + 1 FROM up JOIN {nodes} n ON n.__node = up.anc WHERE n.__parent IS NOT NULL
        ),
        depth AS (SELECT id, max(lvl) AS depth FROM up GROUP BY id),
        sub AS (SELECT up.anc AS id, sum(n.__size) AS subtree_size FROM up JOIN {nodes} n ON n.__node = up.id GROUP BY up.anc),
        kids AS (SELECT __parent AS id, count(*) AS children FROM {nodes} WHERE __parent IS NOT NULL GROUP BY __parent)
        SELECT n.*, CAST(d.depth AS INT) AS depth, CAST(coalesce(k.children, 0) AS INT) AS children,
               CAST(s.subtree_size AS BIGINT) AS subtree_size,
               s.subtree_size / nullif((SELECT sum(__size) FROM {nodes}), 0) AS share
        FROM {nodes} n
        JOIN depth d ON d.id = n.__node
        JOIN sub s ON s.id = n.__node
        LEFT JOIN kids k ON k.id = n.__node
        """,
        nodes=keyed,
    )
    return out.withColumnsRenamed({"__node": node, "__parent": parent, "__size": size})

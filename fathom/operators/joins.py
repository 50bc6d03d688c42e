"""Joins for skewed keys: salted joins and pair counts without materialising pairs.

Other joins are plain ``DataFrame.join``: with adaptive execution Spark measures both sides in bytes
while it runs, broadcasts a small one and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.operators.stats import attach_scalars


def hot_keys(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of the rows (at most 1 / min_share keys)."""
    total = df.agg(F.count(F.lit(1)).alias("__t"))
    per = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    return attach_scalars(per, total).filter(F.col("__n") >= F.col("__t") * F.lit(min_share)).select(key)


def salted_join(
    left: DataFrame, right: DataFrame, key: str, salts: int = 16, min_share: float = 0.01, how: str = "inner"
) -> DataFrame:
    """The rows of ``left.join(right, key, how)``, with hot keys spread over ``salts`` tasks.

    Left rows of hot keys take turns over the salts, so equal rows spread as well; right rows of hot
    keys are copied once per salt.  Cold keys keep salt 0 and are not copied.  ``how`` is 'inner' or
    'left': other joins would return the copies of right rows without a partner.  The hot-key list has
    at most 1 / min_share entries, so it is broadcast.  ``left`` should be a table or stored result, so
    that a repeated task numbers its rows as before.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is 'inner' or 'left', not {how!r}")
    hot = F.broadcast(hot_keys(left, key, min_share).withColumn("__hot", F.lit(True)))
    turn = F.pmod(F.monotonically_increasing_id(), F.lit(salts))
    lh = left.withColumn("__turn", turn).join(hot, key, "left")
    lh = lh.withColumn("__salt", F.when(F.col("__hot"), F.col("__turn")).otherwise(F.lit(0))).drop("__hot", "__turn")
    rh = right.join(hot, key, "left")
    copies = F.when(F.col("__hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    rh = rh.withColumn("__salt", F.explode(copies)).drop("__hot")
    return lh.join(rh, [key, "__salt"], how).drop("__salt")


def pair_counts(left: DataFrame, right: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Number of joined (left, right) pairs per ``by`` columns of the left side, without the join rows.

    Both sides are reduced to counts per key first (partial aggregates), so a key holding a large
    share of the rows costs one row, and the pairs are a sum of products.
    """
    lc = left.groupBy(key, *by).agg(F.count(F.lit(1)).alias("__l"))
    rc = right.groupBy(key).agg(F.count(F.lit(1)).alias("__r"))
    return lc.join(rc, key).groupBy(*by).agg(F.sum(F.col("__l") * F.col("__r")).cast("bigint").alias("pairs"))

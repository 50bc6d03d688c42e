"""Row changes on immutable files: each operator returns the next table state; the caller writes it.

Plain parquet tables have no MERGE, UPDATE or DELETE, so a change is a pure transform whose result is
written to a new path (or a new snapshot partition), never over the input it still reads.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fathom.session import cut_lineage, run_folder

from fathom.functions.strings import blank_to_null


class AmbiguousMatchError(ValueError):
    """Raised when several source rows match one target row."""


def require_unique(df: DataFrame, keys: Sequence[str], what: str = "source") -> None:
    """Raise :class:`AmbiguousMatchError` when a key occurs in more than one row."""
    dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") > 1).limit(1).collect()
    if dup:
        raise AmbiguousMatchError(f"{what} holds several rows for key {dup[0].asDict()}")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], source_keys: DataFrame | None = None) -> DataFrame:
    """Source rows replace target rows with the same key; new keys are inserted.

    Keys alone decide which target rows stay, and the list of those keys is stored.  If it is short, the target's
    rows never move between machines, however wide they are.  The source is appended whole.  Callers that can
    list the source keys more cheaply than by scanning the source pass them as ``source_keys``.
    """
    spark = target.sparkSession
    keys_df = source.select(*keys) if source_keys is None else source_keys.select(*keys)
    path = run_folder(spark, "upsert_keys")
    staying = target.select(*keys).join(keys_df, list(keys), "left_anti").distinct()
    staying.write.parquet(path)
    stay = spark.read.schema(staying.schema).parquet(path).select(*[F.col(k).alias(f"__stay_{k}") for k in keys])
    same = [F.col(k).eqNullSafe(F.col(f"__stay_{k}")) for k in keys]
    return target.join(stay, same, "left_semi").unionByName(source.select(*target.columns))


def latest_change(
    changes: DataFrame, key: str, order: str, tie: str, op_col: str | None = None, ops: Sequence[str] | None = None
) -> DataFrame:
    """One change per key: greatest ``order``, ties to the greatest ``tie``.

    With ``op_col``, the operation is trimmed and lower-cased first, and rows whose operation is not
    in ``ops`` are ignored before choosing.  A ``max`` over a struct is a partial aggregate, so a key
    with many changes is combined map-side.
    """
    df = changes
    if op_col is not None:
        df = df.withColumn(op_col, F.lower(F.trim(F.col(op_col))))
        if ops is not None:
            df = df.filter(F.col(op_col).isin(list(ops)))
    rest = [c for c in df.columns if c not in (key, order, tie)]
    best = df.groupBy(key).agg(F.max(F.struct(order, tie, *rest)).alias("__s"))
    return best.select(key, *[F.col(f"__s.{c}").alias(c) for c in (order, tie, *rest)]).select(*df.columns)


def _differs(a: Column, b: Column, blank_is_null: bool) -> Column:
    if blank_is_null:
        a, b = blank_to_null(a), blank_to_null(b)
    return ~a.eqNullSafe(b)


def upsert_changed(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    compare: Sequence[str],
    blank_is_null: Sequence[str] = (),
    action: str = "action",
) -> DataFrame:
    """Update matched rows only when a tracked column differs, insert new keys, never delete.

    ``blank_is_null`` columns treat NULL and empty or all-space strings as equal.  The result holds
    the keys, the tracked columns and ``action`` ('updated', 'inserted' or 'unchanged').
    """
    t = target.select(*keys, *[F.col(c).alias(f"__t_{c}") for c in compare]).withColumn("__in_t", F.lit(True))
    s = source.select(*keys, *[F.col(c).alias(f"__s_{c}") for c in compare]).withColumn("__in_s", F.lit(True))
    j = t.join(s, list(keys), "full_outer")
    in_t, in_s = F.coalesce(F.col("__in_t"), F.lit(False)), F.coalesce(F.col("__in_s"), F.lit(False))
    changed = F.lit(False)
    for c in compare:
        changed = changed | _differs(F.col(f"__t_{c}"), F.col(f"__s_{c}"), c in blank_is_null)
    act = F.when(in_t & in_s & changed, F.lit("updated")).when(~in_t, F.lit("inserted")).otherwise(F.lit("unchanged"))
    take_source = in_s & (~in_t | changed)
    return j.select(
        *keys,
        *[F.when(take_source, F.col(f"__s_{c}")).otherwise(F.col(f"__t_{c}")).alias(c) for c in compare],
        act.alias(action),
    )


def merge(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    matched: Sequence[tuple[Column | None, str]],
    not_matched: Sequence[tuple[Column | None, str]],
    columns: Sequence[str],
) -> DataFrame:
    """Ordered MERGE clauses; the first true clause of a row wins.

    ``matched`` clauses are (condition, 'delete' | 'update'); ``not_matched`` clauses are
    (condition, 'insert').  Conditions may use ``t__<col>`` and ``s__<col>`` names.  An update
    replaces ``columns`` with the source values, NULLs included.  Raises when one target row
    matches several source rows.
    """
    require_unique(source, on, "merge source")
    t = target.select(*on, *[F.col(c).alias(f"t__{c}") for c in columns]).withColumn("__in_t", F.lit(True))
    s = source.select(*on, *[F.col(c).alias(f"s__{c}") for c in source.columns if c not in on]).withColumn(
        "__in_s", F.lit(True)
    )
    j = t.join(s, list(on), "full_outer")
    in_t, in_s = F.coalesce(F.col("__in_t"), F.lit(False)), F.coalesce(F.col("__in_s"), F.lit(False))

    outcome = None
    for cond, act in matched:
        c = in_t & in_s & (F.coalesce(cond, F.lit(False)) if cond is not None else F.lit(True))
        outcome = (F.when if outcome is None else outcome.when)(c, F.lit(act))
    for cond, act in not_matched:
        c = ~in_t & in_s & (F.coalesce(cond, F.lit(False)) if cond is not None else F.lit(True))
        outcome = (F.when if outcome is None else outcome.when)(c, F.lit(act))
    outcome = (F.when(F.lit(False), F.lit("")) if outcome is None else outcome).otherwise(
        F.when(in_t, F.lit("keep")).otherwise(F.lit("skip"))
    )
    j = j.withColumn("__act", outcome).filter(F.col("__act").isin("keep", "update", "insert"))
    use_s = F.col("__act").isin("update", "insert")
    return j.select(
        *on, *[F.when(use_s, F.col(f"s__{c}")).otherwise(F.col(f"t__{c}")).alias(c) for c in columns]
    )


def update_from(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    set_cols: Mapping[str, Column],
    where: Column | None = None,
) -> DataFrame:
    """Assign columns from a joined source (at most one source row per key); other rows untouched.

    ``set_cols`` maps target columns to expressions over ``s__<col>`` source names and target
    columns.  ``where`` limits which matched rows change.
    """
    require_unique(source, on, "update source")
    s = source.select(*on, *[F.col(c).alias(f"s__{c}") for c in source.columns if c not in on]).withColumn(
        "__in_s", F.lit(True)
    )
    j = target.join(s, list(on), "left")
    hit = F.coalesce(F.col("__in_s"), F.lit(False))
    if where is not None:
        hit = hit & F.coalesce(where, F.lit(False))
    return j.select(
        *[(F.when(hit, set_cols[c]).otherwise(F.col(c)) if c in set_cols else F.col(c)).alias(c) for c in target.columns]
    )


def update_where(df: DataFrame, set_cols: Mapping[str, Column], where: Column) -> DataFrame:
    """Conditional assignment in one projection: every right-hand side sees the old row."""
    hit = F.coalesce(where, F.lit(False))
    return df.select(
        *[(F.when(hit, set_cols[c]).otherwise(F.col(c)) if c in set_cols else F.col(c)).alias(c) for c in df.columns],
        *[set_cols[c].alias(c) for c in set_cols if c not in df.columns],
    )


def delete_where(df: DataFrame, where: Column) -> DataFrame:
    """Remove rows where the predicate is true; an unknown (NULL) predicate keeps the row."""
    return df.filter(~F.coalesce(where, F.lit(False)))


def add_column(df: DataFrame, name: str, dtype: str, after: str | None = None) -> DataFrame:
    """A nullable typed column at a position (after ``after``, else last)."""
    new = F.lit(None).cast(dtype).alias(name)
    cols: list[Column] = []
    for c in df.columns:
        cols.append(F.col(c))
        if c == after:
            cols.append(new)
    if after is None or after not in df.columns:
        cols.append(new)
    return df.select(*cols)


def assign_identity(
    df: DataFrame,
    order: Sequence[str],
    name: str = "key",
    start: int = 1,
    rows_per_range: int = 2_000_000,
) -> DataFrame:
    """Gapless keys ``start, start + 1, ...`` in ``order`` (a total order), the same under any partitioning.

    Rows are range-partitioned on ``order`` and sorted within each range, so a row's key is its
    range's offset plus its position in the range.  Offsets come from a running sum over the range
    counts (one row per range, broadcast).  The position is read from the row id Spark assigns
    right after the sort, so no second shuffle and no window over the whole table is needed.  The
    numbered rows are stored before the ranges are counted, so rows and counts cannot disagree.
    Range boundaries do not change the result: any contiguous ranges give the global rank.
    """
    total = df.count()
    ranges = max(1, -(-total // rows_per_range))
    ranged = df.repartitionByRange(ranges, *[F.col(c).asc_nulls_first() for c in order]).sortWithinPartitions(
        *[F.col(c).asc_nulls_first() for c in order]
    )
    numbered = cut_lineage(ranged.withColumn("__rid", F.monotonically_increasing_id()).withColumn("__range", F.spark_partition_id()))
    counts = numbered.groupBy("__range").agg(F.count(F.lit(1)).alias("__cnt"))
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__range", F.coalesce(F.sum("__cnt").over(before), F.lit(0)).alias("__offset"))
    position = F.col("__rid") - F.shiftleft(F.col("__range").cast("long"), 33)
    out = numbered.join(F.broadcast(offsets), "__range").withColumn(
        name, (F.lit(start) + F.col("__offset") + position).cast("bigint")
    )
    return out.drop("__rid", "__range", "__offset")


def snapshot_as_of(history: DataFrame, version_col: str, as_of) -> DataFrame:
    """Rows of the latest snapshot at or before ``as_of`` (snapshots partitioned by ``version_col``)."""
    latest = history.filter(F.col(version_col) <= F.lit(as_of)).agg(F.max(version_col).alias("__v"))
    return history.join(F.broadcast(latest), history[version_col] == latest["__v"]).drop("__v")


def refresh_first_last(
    dim: DataFrame,
    facts: DataFrame,
    key: str,
    fact_key: str,
    ts: str,
    first: str = "first_touch",
    last: str = "last_touch",
) -> DataFrame:
    """From facts: overwrite last-seen with the latest time; fill first-seen only where it is NULL.

    Facts are reduced to one row per key (a partial aggregate) before the join.
    """
    per_key = facts.filter(F.col(fact_key).isNotNull()).groupBy(F.col(fact_key).alias(key)).agg(
        F.min(ts).alias("__min"), F.max(ts).alias("__max")
    )
    if first not in dim.columns:
        dim = dim.withColumn(first, F.lit(None).cast("timestamp"))
    if last not in dim.columns:
        dim = dim.withColumn(last, F.lit(None).cast("timestamp"))
    j = dim.join(per_key, key, "left")
    return j.withColumn(first, F.coalesce(F.col(first), F.col("__min"))).withColumn(
        last, F.coalesce(F.col("__max"), F.col(last))
    ).drop("__min", "__max")


def generated_columns(df: DataFrame, exprs: Mapping[str, tuple[Column, str]]) -> DataFrame:
    """Store derived values with explicit types, e.g. {"total": (qty * price, "decimal(15,4)")}."""
    return df.withColumns({name: expr.cast(dtype) for name, (expr, dtype) in exprs.items()})

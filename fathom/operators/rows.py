"""Row identity helpers: map-safe keys, newest-load filters, first rows per group, duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fathom.operators.stats import running_sums


def comparable(df: DataFrame, name: str) -> Column:
    """A column usable in grouping, DISTINCT and hashing, even when it holds maps.

    Maps become their entries sorted by key, recursively through arrays and structs, so two maps
    with the same entries compare equal whatever their insertion order.
    """
    return _comparable(F.col(name), df.schema[name].dataType)


def _comparable(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.MapType):
        entries = F.array_sort(F.map_entries(c))
        if _has_map(dtype.valueType):
            entries = F.transform(
                entries, lambda e: F.struct(e["key"].alias("key"), _comparable(e["value"], dtype.valueType).alias("value"))
            )
        return entries
    if isinstance(dtype, T.ArrayType) and _has_map(dtype.elementType):
        return F.transform(c, lambda e: _comparable(e, dtype.elementType))
    if isinstance(dtype, T.StructType) and _has_map(dtype):
        return F.struct(*[_comparable(c[f.name], f.dataType).alias(f.name) for f in dtype.fields])
    return c


def _has_map(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.MapType):
        return True
    if isinstance(dtype, T.ArrayType):
        return _has_map(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return any(_has_map(f.dataType) for f in dtype.fields)
    return False


def restore(name: str, dtype: T.DataType) -> Column:
    """Inverse of :func:`comparable` for a plain map column (sorted entries back to a map)."""
    if isinstance(dtype, T.MapType) and not _has_map(dtype.valueType):
        return F.map_from_entries(F.col(name))
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.MapType):
        return F.transform(F.col(name), lambda e: F.map_from_entries(e))
    return F.col(name)


def keep_latest(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Every row whose ``order`` value is the greatest among rows of its key (ties all survive).

    NULL key values compare equal.  One shuffle on the keys.  A rank filter lets Spark put a
    partial per-key limit in front of the shuffle, so older copies that share a map task with a
    newer one are dropped before they move.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn("__rank", F.rank().over(w)).filter(F.col("__rank") == 1).drop("__rank")


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Exactly one row per key: the first under ``order`` (supply a tie-breaker)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def number_events(df: DataFrame, key: str, order: Sequence[str], name: str = "event_number") -> DataFrame:
    """Position of each row within its entity's history (1-based; ties numbered in arbitrary order).

    A running count over range pieces, so a long history is numbered by several tasks.
    """
    numbered = running_sums(df.withColumn("__one", F.lit(1)), [key], list(order), ["__one"])
    return numbered.withColumn(name, F.col("__one_running").cast("int")).drop("__one", "__one_running")


def duplicate_groups(df: DataFrame, cols: Sequence[str] | None = None, name: str = "copies") -> DataFrame:
    """Groups of fully equal rows (maps compared by entries) with their size, only groups of two or more."""
    cols = list(cols or df.columns)
    keyed = df.select(*[comparable(df, c).alias(c) for c in cols])
    grouped = keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias(name)).filter(F.col(name) > 1)
    return grouped.select(*[restore(c, df.schema[c].dataType).alias(c) for c in cols], name)


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None, count_as: str | None = None) -> DataFrame:
    """Distinct values of ``cols`` (all columns by default), maps compared by entries.

    With ``count_as`` the number of input rows of each distinct value is added.
    """
    cols = list(cols or df.columns)
    keyed = df.select(*[comparable(df, c).alias(c) for c in cols])
    if count_as:
        out = keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_as))
        extra = [count_as]
    else:
        out = keyed.distinct()
        extra = []
    return out.select(*[restore(c, df.schema[c].dataType).alias(c) for c in cols], *extra)


def map_to_columns(df: DataFrame, col: str, keys: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One nullable column for each of the given map keys, after the columns in ``keep``."""
    return df.select(*keep, *[F.try_element_at(col, F.lit(k)).alias(k) for k in keys])


def value_counts(df: DataFrame, cols: Sequence[str | Column], name: str = "count") -> DataFrame:
    """Rows per value (or value combination), largest first."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name)).orderBy(F.col(name).desc())


def flag_by_rules(df: DataFrame, rules: dict[str, Column], exemptions: dict[str, Column] | None = None, name: str = "flag") -> DataFrame:
    """0/1 flag when any rule holds (NULL counts as not holding); an exemption disables its rule for a row."""
    exemptions = exemptions or {}
    hits = []
    for rule, pred in rules.items():
        ok = F.coalesce(pred, F.lit(False))
        if rule in exemptions:
            ok = ok & ~F.coalesce(exemptions[rule], F.lit(False))
        hits.append(ok.cast("int"))
    total = hits[0]
    for h in hits[1:]:
        total = total + h
    return df.withColumn(name, (total > 0).cast("int")).withColumn(f"{name}_rules_hit", total)

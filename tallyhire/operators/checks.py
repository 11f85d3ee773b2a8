"""Data-check operators.  A check returns its offending rows and passes when there are none."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def duplicate_groups(df: DataFrame, keys: Sequence[str], count_name: str = "n") -> DataFrame:
    """Key values that occur more than once, with their row count (nulls ignored).

    Keys are mostly unique, so they are dealt out before they are counted, not after."""
    nonnull = df
    for k in keys:
        nonnull = nonnull.filter(F.col(k).isNotNull())
    dealt = nonnull.select(*keys).repartition(*keys)
    return dealt.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).filter(F.col(count_name) > 1)


def check_not_null(df: DataFrame, col: str, where: Column | None = None) -> DataFrame:
    scoped = df if where is None else df.filter(where)
    return scoped.filter(F.col(col).isNull())


def check_accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    return df.filter(F.col(col).isNotNull() & ~F.col(col).isin(*values))


def check_relationship(child: DataFrame, col: str, parent: DataFrame, key: str,
                       where: Column | None = None) -> DataFrame:
    """Child rows whose non-null key has no parent row."""
    scoped = child if where is None else child.filter(where)
    p = parent.select(F.col(key).alias("_parent_key")).distinct()
    return scoped.filter(F.col(col).isNotNull()).join(p, F.col(col) == p["_parent_key"], "left_anti")


def count_without_parent(child: DataFrame, col: str, parent: DataFrame, key: str,
                         where: Column | None = None) -> DataFrame:
    """One row with the number (`failures`) of child rows whose non-null key has no parent row.

    Rows are counted per key first, so the join meets each key once, however many rows share it."""
    scoped = child if where is None else child.filter(where)
    rows = scoped.groupBy(col).agg(F.count(F.lit(1)).alias("_rows"))
    return check_relationship(rows, col, parent, key).agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("failures"))


def missing_from(df: DataFrame, other: DataFrame, on: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows of `df` with no match in `other` on the given (df column, other column) pairs."""
    o = other.select(*[F.col(b).alias(f"_o{i}") for i, (_, b) in enumerate(on)]).distinct()
    cond = None
    for i, (a, _) in enumerate(on):
        c = df[a] == o[f"_o{i}"]
        cond = c if cond is None else cond & c
    return df.join(o, cond, "left_anti")


def count_of(df: DataFrame, alias: str) -> DataFrame:
    """One-row DataFrame with the row count of `df`."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def side_by_side(*one_row_frames: DataFrame) -> DataFrame:
    """Put several one-row aggregates in one row (union then merge; no join)."""
    union = None
    cols = []
    for f in one_row_frames:
        cols.extend(f.columns)
        union = f if union is None else union.unionByName(f, allowMissingColumns=True)
    return union.agg(*[F.max(c).alias(c) for c in cols])

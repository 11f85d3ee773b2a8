"""Key operators: merged-id remapping, dimension key lookup, Unknown members, generated keys."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNKNOWN_KEY = -1


def remap_merged_ids(df: DataFrame, merges: DataFrame, id_col: str = "candidate_id",
                     keep_as: str = "source_candidate_id") -> DataFrame:
    """Replace a duplicate id by its survivor, one hop; the given id is kept in `keep_as`.

    `merges` holds only merged records (a small slice of the id table), so the
    join is cheap and adaptive execution can broadcast it at run time.
    """
    m = merges.select(F.col("candidate_id").alias("_dup_id"), F.col("merged_into_id").alias("_survivor_id"))
    # A broadcast hint on `merges` carries through this projection to the join.
    return (
        df.join(m, df[id_col] == m["_dup_id"], "left")
        .withColumn(keep_as, F.col(id_col))
        .withColumn(id_col, F.coalesce(F.col("_survivor_id"), F.col(id_col)))
        .drop("_dup_id", "_survivor_id")
    )


# Largest side, in rows, that a join broadcasts after counting it.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark `df` for broadcast when an exact count shows it is small; beyond that the join is
    left to the shuffle planner (sort-merge with adaptive skew handling).  Costs one count."""
    return F.broadcast(df) if df.count() <= max_rows else df


def with_unknown_member(dim: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Append the Unknown member row; columns not named in `values` are null."""
    row = [
        F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in dim.schema.fields
    ]
    unknown = dim.sparkSession.range(1).select(*row)
    return dim.unionByName(unknown)


def surrogate_key(df: DataFrame, order_col: str, key_col: str) -> DataFrame:
    """Number rows 1..n by `order_col` (binary string order).

    A global window runs in one task, so use it only on fixed-size reference lists.
    """
    w = Window.orderBy(F.col(order_col).asc())
    return df.withColumn(key_col, F.row_number().over(w).cast("int"))


def unique_by_name(codes: DataFrame, name_col: str, key_col: str) -> DataFrame:
    """One key per name (the smallest), so a name lookup can never fan out."""
    return codes.groupBy(name_col).agg(F.min(key_col).alias(key_col))


def key_or_unknown(col: Column | str, dtype: T.DataType | str = "bigint") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(UNKNOWN_KEY)).cast(dtype)

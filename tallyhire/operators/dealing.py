"""Dealing rows to tasks by key, in more parts the more rows there are.

Left to itself, Spark shuffles into a fixed number of parts, so that the rows which one task
must sort grow with the data until they no longer fit in its memory.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows that one task sorts or joins: status changes of this number take about 50 MB.
ROWS_PER_TASK = 500_000
# A key value with more rows than this is busy: dealt by that key, they would all meet in one task.
BUSY_ROWS = 500_000
# Key values are counted in so many groups, so that counting moves few rows however many values there are.
KEY_GROUPS = 65_536


def deal(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """`df`, of at most `rows` rows, dealt by `keys` so that a task gets about ROWS_PER_TASK of them."""
    return df.repartition(max(math.ceil(rows / ROWS_PER_TASK), df.sparkSession.sparkContext.defaultParallelism), *keys)


def deal_lookup(lookup: DataFrame, rows: int, key: str) -> DataFrame:
    """`lookup` dealt by `key` for a join with `rows` rows, which Spark then deals the same way.

    With few rows to join, nothing is fixed and a small lookup can be broadcast without a shuffle."""
    if rows <= ROWS_PER_TASK * lookup.sparkSession.sparkContext.defaultParallelism:
        return lookup
    return deal(lookup, rows, key)


def in_groups(key: str, groups: Sequence[int]) -> Column:
    """Whether the value of `key` belongs to one of `groups`, as `busy_groups` numbers them."""
    return _group(key).isin(*groups)


def _group(key: str) -> Column:
    # An id hashes alike in two tables only if it has one type.
    return F.pmod(F.hash(F.col(key).cast("long")), F.lit(KEY_GROUPS))


def busy_groups(df: DataFrame, rows: int, key: str) -> list[int]:
    """The groups of `key` values in which a busy one can be; none if `df`, of `rows` rows, is small.

    There is at most one for every BUSY_ROWS rows, and each holds a small share of the values."""
    if rows <= ROWS_PER_TASK * df.sparkSession.sparkContext.defaultParallelism:
        return []
    counts = df.groupBy(_group(key).alias("group")).count()
    return sorted(r.group for r in counts.where(F.col("count") > BUSY_ROWS).collect())

"""Positions of rows in sorted groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhire.sources.workspace import materialize, new_run_dir


def number_in_order(df: DataFrame, groups: Sequence[str], order: Sequence[Column], name: str = "position") -> DataFrame:
    """`df` with each row's position from 1 in its group, by `order`.

    Rows are sorted in ranges, so a large group is spread over many tasks; a position is
    the row's place in its range after the rows of the group's earlier ranges.  Columns of
    `groups` must not be null.  Rows alike in `order` are numbered in any order.
    """
    ranges = df.repartitionByRange(*groups, *order).withColumn("_range", F.spark_partition_id())
    ranges = materialize(ranges, new_run_dir(df.sparkSession, "ranges"))
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy(*groups, "_range").agg(F.count(F.lit(1)).alias("_rows")).select(
        *groups, "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    own = F.row_number().over(Window.partitionBy(*groups, "_range").orderBy(*order))
    return (ranges.withColumn("_own", own).join(starts, [*groups, "_range"])
            .select(*df.columns, (F.col("_start") + F.col("_own")).alias(name)))

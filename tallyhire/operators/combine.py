"""Multi-fact operators: pre-aggregation by key, label roll-up and drill-across.

Facts are never joined to each other.  Each fact is aggregated on its own,
first by dimension key (partial aggregation happens before the shuffle), then
the small per-key result is joined to the dimension and regrouped by labels.
Results from several facts are aligned with a union and a regroup, so null
labels match null labels and a measure with no rows in a group stays null.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhire.functions.money import MONEY_TOTAL


@dataclass(frozen=True)
class Agg:
    """A re-aggregatable measure: 'count' rows, 'sum' a column, 'money' (exact decimal sum)
    or 'avg' of a column (kept as sum and count until the last step)."""

    name: str
    kind: str
    column: str | None = None

    def partial(self) -> list[Column]:
        if self.kind == "count":
            return [F.count(F.lit(1)).alias(self.name)]
        if self.kind in ("sum", "money"):
            return [F.sum(self.column).alias(self.name)]
        if self.kind == "avg":
            return [F.sum(self.column).alias(f"{self.name}__s"), F.count(self.column).alias(f"{self.name}__n")]
        raise ValueError(self.kind)

    def merge(self) -> list[Column]:
        if self.kind == "avg":
            return [F.sum(f"{self.name}__s").alias(f"{self.name}__s"), F.sum(f"{self.name}__n").alias(f"{self.name}__n")]
        return [F.sum(self.name).alias(self.name)]

    def final(self) -> Column:
        if self.kind == "avg":
            return F.try_divide(F.col(f"{self.name}__s").cast("double"), F.col(f"{self.name}__n").cast("double")).alias(self.name)
        if self.kind == "money":
            return F.col(self.name).cast(MONEY_TOTAL).alias(self.name)
        if self.kind == "count":
            return F.col(self.name).cast("bigint").alias(self.name)
        return F.col(self.name).cast("bigint").alias(self.name)


def partial_by(fact: DataFrame, keys: Sequence[str | Column], aggs: Sequence[Agg]) -> DataFrame:
    return fact.groupBy(*keys).agg(*[c for a in aggs for c in a.partial()])


def finish(df: DataFrame, labels: Sequence[str], aggs: Sequence[Agg]) -> DataFrame:
    return df.select(*labels, *[a.final() for a in aggs])


def aggregate_by_labels(fact: DataFrame, fact_key: str, dim: DataFrame, dim_key: str,
                        labels: Sequence[str], aggs: Sequence[Agg], finalize: bool = True) -> DataFrame:
    """Measures of `fact` grouped by dimension labels.

    The fact is reduced to one row per key before the join, so the join and
    the label regroup touch at most one row per dimension member.
    """
    per_key = partial_by(fact, [F.col(fact_key).alias("_k")], aggs)
    d = dim.select(F.col(dim_key).alias("_dk"), *labels)
    joined = per_key.join(d, per_key["_k"] == d["_dk"], "left")
    merged = joined.groupBy(*labels).agg(*[c for a in aggs for c in a.merge()])
    return finish(merged, labels, aggs) if finalize else merged


def drill_across(parts: Sequence[tuple[DataFrame, Sequence[Agg]]], labels: Sequence[str],
                 drop_empty: bool = False) -> DataFrame:
    """Align per-fact results on their labels; a measure missing for a label set is null.

    Each part must be an unfinalised result (partial columns) grouped by `labels`.
    With `drop_empty`, label sets whose measures are all null are left out.
    """
    union = None
    all_aggs: list[Agg] = []
    for df, aggs in parts:
        all_aggs.extend(aggs)
        union = df if union is None else union.unionByName(df, allowMissingColumns=True)
    merged = union.groupBy(*labels).agg(*[c for a in all_aggs for c in a.merge()])
    out = finish(merged, labels, all_aggs)
    if drop_empty:
        present = None
        for a in all_aggs:
            c = F.col(a.name).isNotNull()
            present = c if present is None else present | c
        out = out.filter(present)
    return out


def global_totals(parts: Sequence[tuple[DataFrame, Sequence[Agg]]]) -> DataFrame:
    """One row of whole-fact measures, each fact aggregated separately, then the one-row
    partials are unioned and merged (no join between facts)."""
    union = None
    all_aggs: list[Agg] = []
    for df, aggs in parts:
        all_aggs.extend(aggs)
        row = df.agg(*[c for a in aggs for c in a.partial()])
        union = row if union is None else union.unionByName(row, allowMissingColumns=True)
    merged = union.agg(*[c for a in all_aggs for c in a.merge()])
    return finish(merged, [], all_aggs)

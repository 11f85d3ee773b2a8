"""Event-log operators: accumulating snapshots, first/last events and dwell times.

All of them partition by the application key (candidate, vacancy), never by the
vacancy alone, so a vacancy that carries a large share of the log is spread over
many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Funnel milestone codes: CV sent, interview, offer, placed.
MILESTONES = {"submitted": 400, "interview": 500, "offer": 600, "placed": 800}


def milestone_times(ts: str = "event_at", code: str = "status_to_code",
                    milestones: Mapping[str, int] = MILESTONES) -> dict[str, Column]:
    """First time that each milestone was reached, and first exit (any other code), as minima to group or to run over a window."""
    times = {f"{name}_at": F.min(F.when(F.col(code) == c, F.col(ts))) for name, c in milestones.items()}
    return times | {"exit_at": F.min(F.when(~F.col(code).isin(*milestones.values()), F.col(ts)))}


def milestone_aggregates(ts: str = "event_at", code: str = "status_to_code",
                         event_id: str = "status_history_id",
                         milestones: Mapping[str, int] = MILESTONES) -> list[Column]:
    """Aggregates of one application's events: first time each milestone was reached,
    first exit (any other code) and the latest code by (time, event id).

    Every aggregate is a min or max, so partial aggregation before the shuffle is
    exact and repeated rows cannot change the result.
    """
    aggs = [first.alias(name) for name, first in milestone_times(ts, code, milestones).items()]
    aggs.append(
        F.max(F.struct(F.col(ts), F.col(event_id), F.col(code)))[code].alias("current_status_code")
    )
    return aggs


def milestone_snapshot(events: DataFrame, keys: Sequence[str] = ("candidate_id", "joborder_id"),
                       **kwargs) -> DataFrame:
    """One row per application with milestone timestamps and its current status code."""
    return events.groupBy(*keys).agg(*milestone_aggregates(**kwargs))


def first_event(events: DataFrame, keys: Sequence[str], predicate: Column, ts: str = "event_at",
                alias: str = "first_at") -> DataFrame:
    """Earliest event time per key among events matching `predicate`."""
    return events.filter(predicate).groupBy(*keys).agg(F.min(ts).alias(alias))


def stage_dwell(events: DataFrame, keys: Sequence[str] = ("candidate_id", "joborder_id"),
                ts: str = "event_at", tie: str = "status_history_id",
                alias: str = "daysinpreviousstage") -> DataFrame:
    """Calendar days since the same application's previous event; null on its first."""
    w = Window.partitionBy(*keys).orderBy(F.col(ts), F.col(tie))
    return events.withColumn(alias, F.datediff(F.col(ts), F.lag(ts).over(w)))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The last row per key under `order` (descending order columns pick the latest)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")

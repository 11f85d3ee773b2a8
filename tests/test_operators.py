import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyhire.functions import composite_id
from tallyhire.operators.events import first_event, latest_per_key, milestone_snapshot, stage_dwell
from tallyhire.plans import reports, star
from tallyhire.plans.warehouse import Warehouse

from tests.tiny import tiny_sources

T = dt.datetime


def _events(spark):
    # Made-up events: a tie at the same instant and a repeated row.
    return spark.createDataFrame([
        (1, 1, 9, T(2025, 1, 1, 8), 400), (2, 1, 9, T(2025, 1, 3, 8), 500), (3, 1, 9, T(2025, 1, 3, 8), 650),
        (3, 1, 9, T(2025, 1, 3, 8), 650), (4, 2, 9, T(2025, 1, 2, 8), 300),
    ], "status_history_id bigint, candidate_id bigint, joborder_id bigint, event_at timestamp_ntz, status_to_code bigint")


def test_latest_and_first_events(spark):
    ev = _events(spark)
    last = latest_per_key(ev, ["candidate_id", "joborder_id"], [F.desc("event_at"), F.desc("status_history_id")])
    assert sorted((r.candidate_id, r.status_to_code) for r in last.collect()) == [(1, 650), (2, 300)]
    firsts = first_event(ev, ["candidate_id"], F.col("status_to_code") >= 500).collect()
    assert [(r.candidate_id, r.first_at) for r in firsts] == [(1, T(2025, 1, 3, 8))]
    snap = {r.candidate_id: r for r in milestone_snapshot(ev).collect()}
    assert snap[1].current_status_code == 650 and snap[2].exit_at == T(2025, 1, 2, 8)
    dwell = {r.status_history_id: r.daysinpreviousstage for r in stage_dwell(ev.distinct()).collect()}
    assert dwell[1] is None and dwell[2] == 2 and dwell[3] == 0


def test_composite_id_guards_its_range(spark):
    df = spark.createDataFrame([(3, 7)], "hi bigint, lo bigint")
    assert df.select(composite_id(F.col("hi"), F.col("lo"), 100)).collect()[0][0] == 307
    with pytest.raises(Exception):
        df.select(composite_id(F.col("hi"), F.col("lo") * 100, 100)).collect()


def test_drill_through_and_members_with_data(spark):
    w = Warehouse(spark, tiny_sources(spark))
    all_rows = reports.drill_through(w).collect()
    leeds = reports.drill_through(w, {"consultant.team": ["Leeds Team 1"]}).collect()
    assert {r.team for r in leeds} == {"Leeds Team 1"} and len(leeds) < len(all_rows)
    placed = reports.drill_through(w, metric=3).collect()
    assert all(r.placed > 0 for r in placed) and placed
    members = star.members_with_data(w, ["consultant.consultant_name"]).collect()
    assert {r.consultant_name for r in members} == {"Ada Boss", "Bo Seller", "Unknown"}

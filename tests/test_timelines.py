"""Candidate pools from stored sketches against exact counts."""

import datetime as dt

from pyspark.sql import functions as F

from tallyhire.functions.calendar import date_from_key
from tallyhire.plans import timelines
from tallyhire.plans.warehouse import Warehouse


def test_pool_is_close_to_exact_counts_and_grows_by_month(spark, sf001):
    w = Warehouse.open(spark, sf001)
    lines = w.fact_application_line.select("candidate_id", "disciplinekey", date_from_key(F.col("eventdatekey")).alias("day")).distinct().toPandas()
    got = {(r.month_end, r.disciplinekey): r.active_candidates for r in timelines.active_candidate_pool(spark, sf001).collect()}
    lines["month"] = [d.year * 12 + d.month for d in lines["day"]]
    expected = {}
    for month in range(2023 * 12 + 1, 2026 * 12 + 11):
        end = dt.date((month) // 12, month % 12 + 1, 1) - dt.timedelta(days=1)
        year = lines[(lines["month"] > month - 12) & (lines["month"] <= month)]
        expected |= {(end, k): n for k, n in year.groupby("disciplinekey")["candidate_id"].nunique().items()}
        if len(year):
            expected[end, None] = year["candidate_id"].nunique()
    assert set(got) == set(expected)
    assert all(abs(got[k] - n) <= max(0.05 * n, 2) for k, n in expected.items())

    # the last months' sketches can be made later
    split = dt.date(2026, 6, 1)
    sketches = timelines.monthly_candidate_sketches(w)
    later = sketches.where(F.col("month") < F.lit(split)).union(timelines.monthly_candidate_sketches(w, split))
    again = {(r.month_end, r.disciplinekey): r.active_candidates for r in timelines.pool_from_sketches(later).collect()}
    assert set(again) == set(expected) and all(abs(again[k] - n) <= max(0.05 * n, 2) for k, n in expected.items())

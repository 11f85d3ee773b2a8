"""Physical-plan assertions and invariants of the warehouse on the smallest data set."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhire.plans import analyses, reports, star
from tallyhire.plans.warehouse import Warehouse

PLAN_QUERIES = [
    reports.kpi_performance, reports.income_vs_target_by_period, reports.consultant_scorecard,
    reports.secured_consultant_scorecard, reports.application_detail, reports.metric_rollup_fiscal,
    reports.stage_transition_matrix, reports.top_clients, reports.consultant_monthly_activity,
    analyses.attainment_distribution, analyses.headcount_by_month, star.star_query,
]


@pytest.fixture(scope="module")
def small(data_dir):
    import os

    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("fn", PLAN_QUERIES, ids=lambda f: f.__name__)
def test_no_python_udf_or_cartesian_product(spark, small, fn):
    plan = fn(spark, small)._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_ledger_and_attributed_totals_agree(spark, small):
    rows = reports.ledger_vs_attributed(spark, small).collect()
    ledger = sum((r.ledger_income or Decimal(0)) for r in rows)
    attributed = sum((r.attributed_income or Decimal(0)) for r in rows)
    assert ledger == attributed


def test_every_team_granted_sees_the_unsecured_scorecard(spark, small):
    w = Warehouse.open(spark, small)
    teams = [r.team for r in w.dim_consultant.select("team").distinct().collect() if r.team is not None]
    grants = spark.createDataFrame([("all.teams@example.com", t, "test grant") for t in teams],
                                   "email string, team string, role_description string")
    w2 = Warehouse(spark, w.sources)
    w2.__dict__["sec_user_team"] = grants
    secured = star.star_measures(w2, ["Income", "Placements"], ["consultant.team"], email="All.Teams@example.com")
    plain = star.star_measures(w2, ["Income", "Placements"], ["consultant.team"])
    assert secured.subtract(plain).count() == 0 and plain.subtract(secured).count() == 0


def test_results_do_not_depend_on_partitioning(spark, small):
    w = Warehouse.open(spark, small, materialize_tables=False)
    spread = Warehouse(spark, w.sources.replace(
        crm_status_history=w.sources["crm_status_history"].repartition(7, "candidate_id")))
    a = w.table("fact_application")
    b = spread.table("fact_application")
    assert a.subtract(b).count() == 0 and b.subtract(a).count() == 0


def test_drill_totals_recompute_ratios(spark, small):
    w = Warehouse.open(spark, small)
    out = star.drill(w, ["CVs Sent", "CV to Interview %"], "fiscal", 2, totals=True)
    levels = {r.level for r in out.collect()}
    assert levels == {0, 1, 2}
    grand = out.filter(F.col("level") == 0).collect()[0]
    fa = w.fact_application.agg(F.count(F.lit(1)).alias("n"), F.sum("reachedinterview").alias("i")).collect()[0]
    assert grand.cvs_sent == fa.n
    assert grand.cv_to_interview_pct == pytest.approx(fa.i / fa.n)

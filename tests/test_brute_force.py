"""Queries without reference SQL against brute-force versions over the same sf0.01 tables."""

import datetime as dt
import math

import pandas as pd
import pytest

from tallyhire.plans import analyses, quality
from tallyhire.plans.warehouse import Warehouse


def test_approx_distinct_within_stated_error(spark, sf001):
    got = {r.clientkey: r.distinct_candidates for r in analyses.approx_distinct_candidates_by_client(spark, sf001).collect()}
    fa = Warehouse.open(spark, sf001).fact_application.select("clientkey", "candidate_id").toPandas()
    exact = fa.groupby("clientkey")["candidate_id"].nunique().to_dict()
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(0.05 * n, 2), (k, got[k], n)


def test_approx_quantiles_within_rank_error(spark, sf001):
    got = {r.work_arrangement: r for r in analyses.approx_days_to_fill_quantiles(spark, sf001).collect()}
    w = Warehouse.open(spark, sf001)
    p = w.fact_placement.select("vacancykey", "daystofill").toPandas()
    v = w.dim_vacancy.select("vacancykey", "work_arrangement").toPandas()
    df = p.merge(v, on="vacancykey", how="left").dropna(subset=["daystofill"])
    for label, grp in df.groupby("work_arrangement", dropna=False):
        values = sorted(grp["daystofill"].astype(int))
        n = len(values)
        row = got[label]
        assert row.n == n
        for q, value in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            allowed = {values[i - 1] for i in range(max(1, target - slack), min(n, target + slack) + 1)}
            assert value in allowed, (label, q, value)


def test_gate_counts_equal_each_check(spark, sf001):
    w = Warehouse.open(spark, sf001)
    gate = {r.check_name: r for r in quality.gate(w).collect()}
    for name, (severity, check) in quality.CHECKS.items():
        assert gate[name].failures == check(w).count(), name
        assert gate[name].severity == severity
    allowed = all(r.passed for r in gate.values() if r.severity == quality.ERROR)
    assert all(r.publish_allowed == allowed for r in gate.values())


def test_phase_targets_match_the_plan_formula(spark, sf001):
    profile = analyses.TargetProfile(tuple(0.6 + 0.1 * m for m in range(12)), ((3, 0.25), (9, 0.5)), 0.8, 0.1)  # made up
    got = analyses.phase_targets(spark, sf001, 120_000.0, profile=profile).toPandas()
    users = Warehouse.open(spark, sf001).dim_consultant.toPandas()
    expected = {}
    for u in users.itertuples():
        if u.consultantkey == -1 or u.team is None or u.team == "Unknown":
            continue
        m = max(u.start_date.replace(day=1), dt.date(2023, 1, 1))
        while m <= min(u.leave_date or dt.date(2026, 10, 1), dt.date(2026, 10, 1)):
            tenure = (m.year - u.start_date.year) * 12 + m.month - u.start_date.month + (m.day - u.start_date.day) / 31.0
            share = 0.25 if tenure < 3 else 0.5 if tenure < 9 else 1.0
            years = (m.year - (m.month < 4)) - 2022
            expected[(u.consultantkey, m)] = 10_000 * profile.season[m.month - 1] * share * (0.8 if u.is_manager else 1) * 1.1**years
            m = (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    assert len(got) == len(expected)
    for r in got.itertuples():
        raw = expected[(r.user_id, r.target_month)]
        assert abs(float(r.target_nfi_gbp) - raw) <= 25 + 1e-6 or abs(raw / 50 - round(raw / 50)) > 0.49


def test_expand_access_matches_python(spark, sf001):
    got = {(r.email, r.team) for r in analyses.expand_access(spark, sf001).collect()}
    users, offices = (pd.read_parquet(f"{sf001}/{t}.parquet") for t in ("crm_users", "ref_offices"))
    region = dict(zip(offices["office_name"], offices["region"]))
    places = {(u.team, u.office, region.get(u.office)) for u in users.itertuples() if isinstance(u.team, str)}
    expected = set()
    for g in pd.read_parquet(f"{sf001}/sec_access_grants.parquet").itertuples():
        held = {t for t, office, area in places if g.scope == "firm" or g.scope_value == {"team": t, "office": office, "region": area}[g.scope]}
        if g.scope == "firm" or (g.scope, g.scope_value) == ("team", "Unknown"):
            held.add("Unknown")
        expected |= {(g.user_email.lower(), t) for t in held}
    assert got == expected


@pytest.mark.parametrize("email", [None, "nobody@example.com"])
def test_secured_scorecard_is_a_subset_of_the_plain_one(spark, sf001, email):
    from tallyhire.plans import reports

    plain = {(r.consultant_name, r.team): r for r in reports.consultant_scorecard(spark, sf001).collect()}
    secured = reports.secured_consultant_scorecard(spark, sf001, email).collect()
    if email == "nobody@example.com":
        assert secured == []
    for r in secured:
        p = plain[(r.consultant_name, r.team)]
        assert (r.income, r.target_income, r.placements) == (p.income, p.target_income, p.placements)


def test_schema_tests_equal_each_test_run_alone(spark, sf001):
    w = Warehouse.open(spark, sf001)
    combined = {(r.table_name, r.column_name, r.test): r.failures for r in quality.run_declared_tests(w).collect()}
    alone = {(t, c, k): failing.count() for t, c, k, failing, _ in quality.declared_tests(w)}
    assert combined == alone

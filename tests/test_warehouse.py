import datetime as dt
from decimal import Decimal

import pytest

from tallyhire.plans import quality
from tallyhire.plans.star import star_measures
from tallyhire.plans.warehouse import Warehouse

from tests.tiny import tiny_sources


@pytest.fixture(scope="module")
def w(spark):
    return Warehouse(spark, tiny_sources(spark))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_payload_quarantine_and_fx(w):
    assert sorted(r.filename for r in w.bad_payloads.collect()) == [
        "calendar/bank_holidays.retry.json", "fx/rates_2025-02.retry.json"]
    fx = w.table("stage_fx_rates")
    assert fx.count() == 6  # the repeated (2025-01-03, EUR) pair is one row
    monthly = {(r.month_start_date, r.currency_code): (r.rate_per_gbp, r.rate_days_used)
               for r in w.table("fx_rate_monthly").collect()}
    assert monthly[(dt.date(2025, 1, 1), "EUR")] == (pytest.approx(1.21), 2)
    assert monthly[(dt.date(2025, 1, 1), "GBP")] == (1.0, None)
    assert (dt.date(2025, 1, 1), "MYR") not in monthly


def test_status_log_staging(w):
    s = w.table("stage_status_history")
    assert s.count() == 10  # exact repeat collapsed
    got = {r.status_history_id: (r.candidate_id, r.source_candidate_id) for r in s.collect()}
    assert got[5] == (10, 11)      # merged duplicate moved to its survivor
    assert got[10] == (11, 13)     # one hop only
    assert got[8] == (12, 12)
    assert [r.candidate_id for r in w.table("stage_candidates").collect()] == [10, 12]


def test_application_snapshot(w):
    fa = {(r.candidate_id, r.joborder_id): r for r in w.table("fact_application").collect()}
    a = fa[(10, 100)]
    assert (a.submitteddatekey, a.interviewdatekey, a.offerdatekey, a.placeddatekey) == (
        20250102, 20250109, 20250120, 20250201)
    assert (a.reachedinterview, a.isplaced, a.isexited, a.isopen, a.currentstagekey) == (1, 1, 0, 0, 800)
    assert (a.daystointerview, a.daystoplaced) == (7, 30)
    b = fa[(10, 101)]
    # tie at the same instant: the higher event id (code 999, unlisted) is current -> -1
    assert b.currentstagekey == -1 and b.isexited == 1 and b.exitdatekey == 20250106
    assert b.disciplinekey == -1 and b.officekey == -1 and b.industrykey == -1 and b.clientkey == 1001
    c = fa[(12, 999)]
    assert (c.vacancykey, c.clientkey, c.consultantkey, c.reachedoffer, c.reachedinterview) == (-1, -1, -1, 1, 0)
    assert c.can_relocate is None
    d = fa[(11, 100)]
    assert d.submitteddatekey == -1 and d.isexited == 1 and d.isopen == 0


def test_application_lines(w):
    lines = {r.applicationlineid: r for r in w.table("fact_application_line").collect()}
    assert lines[1].daysinpreviousstage is None
    assert lines[2].daysinpreviousstage == 7       # calendar dates, not elapsed hours
    assert lines[7].daysinpreviousstage == 0 and lines[7].statustokey == -1 and lines[7].statusfromkey == 700


def test_placements_and_fees(w):
    p = {r.placement_ref: r for r in w.table("fact_placement").collect()}
    one = p["PL-1"]
    assert one.bookedfeelocal == Decimal("16000.00")
    assert one.salarygbp == Decimal("67796.61")      # 80000 / 1.18 (February EUR)
    assert one.bookedfeegbp == Decimal("13559.32")
    assert (one.isfalloff, one.weeksworked, one.daystofill) == (1, 2, 31)
    assert p["PL-2"].bookedfeelocal is None and p["PL-2"].bookedfeegbp is None
    assert p["PL-3"].bookedfeelocal == Decimal("0.00") and p["PL-3"].consultantkey == -1
    assert p["PL-3"].officekey == -1
    f = {r.document_no: r for r in w.table("fact_fee_transaction").collect()}
    assert f["CRN-1"].netamountlocal == Decimal("-8000.00")
    assert f["INV-1"].originalinvoicedatekey == 20250120   # earliest invoice of the placement
    assert f["CRN-9"].vacancykey == -1 and f["CRN-9"].candidate_id is None
    assert f["CRN-9"].originalinvoicedatekey == -1
    assert f["INV-3"].netamountgbp is None                  # no MYR rate


def test_dimensions(w):
    cons = {r.consultantkey: r for r in w.table("dim_consultant").collect()}
    assert cons[1].is_manager and cons[1].email == "ada.boss@example.com"
    assert cons[2].manager_name == "Ada Boss" and cons[3].manager_name is None
    assert cons[-1].consultant_name == "Unknown" and cons[-1].is_active is False
    offices = {r.office_name: r.officekey for r in w.table("dim_office").collect()}
    assert offices == {"Amsterdam": 1, "Basel": 2, "Leeds": 3, "Unknown": -1}
    dd = {r.datekey: r for r in w.table("dim_date").collect()}
    assert dd[20250101].is_bank_holiday and dd[20250101].bank_holiday_name == "New Year’s Day"
    assert not dd[20250102].is_bank_holiday          # other divisions do not count
    assert dd[-1].fiscal_year == "Unknown" and dd[-1].date is None
    assert len(dd) == 2193
    assert dd[20260401].fiscal_week_number == 1 and dd[20260406].fiscal_week_number == 2


def test_checks_fire_on_planted_defects(w):
    assert rows(quality.fee_positive_failures(w), "placement_ref") == [("PL-3",)]
    assert rows(quality.fee_present_failures(w), "placement_ref") == [("PL-2",)]
    assert rows(quality.merge_target_failures(w), "candidate_id") == [(13,)]
    assert rows(quality.credit_note_placement_failures(w), "document_no") == [("CRN-9",)]
    assert rows(quality.fx_coverage_failures(w), "document_no") == [("CRN-1",), ("INV-3",)]  # no March rates
    assert rows(quality.offer_has_interview_failures(w), "joborder_id") == [(999,)]
    assert rows(quality.status_code_failures(w), "status_history_id") == [(7,)]
    assert quality.application_reconciliation(w).count() == 0
    assert quality.fee_reconciliation(w).count() == 0
    gate = {r.check_name: r for r in quality.gate(w).collect()}
    assert not gate["check_merge_targets"].passed and gate["check_fee_positive"].severity == "warn"
    assert all(not r.publish_allowed for r in gate.values())


def test_security_semi_joins_never_multiply(w):
    everything = star_measures(w, ["Income", "Target Income"], ["consultant.team"])
    secured = star_measures(w, ["Income", "Target Income"], ["consultant.team"], email="ADA.BOSS@EXAMPLE.COM")
    leeds = {r.team: (r.income, r.target_income) for r in everything.collect()}
    seen = {r.team: (r.income, r.target_income) for r in secured.collect()}
    assert seen["Leeds Team 1"] == leeds["Leeds Team 1"]   # two grants, counted once
    assert "Basel Team 1" not in seen
    assert star_measures(w, ["Income"], [], email="nobody@example.com").collect()[0].income is None


def test_unrelated_dimension_repeats_total(w):
    out = star_measures(w, ["Income", "Target Income"], ["industry.industry"]).collect()
    totals = {r.target_income for r in out}
    assert totals == {Decimal("31001.50")}


def test_a_measure_of_one_fact_by_an_unrelated_dimension(w):
    out = star_measures(w, ["Target Income"], ["industry.industry"]).collect()
    assert len(out) > 1 and {r.target_income for r in out} == {Decimal("31001.50")}


def test_measures_of_one_fact_go_by_their_own_dates(w):
    rows = star_measures(w, ["Income", "Income (attributed)"], ["date.date"]).collect()
    income = {r.date: (r.income, r.income_attributed) for r in rows}
    assert sum(a or 0 for a, _ in income.values()) == sum(b or 0 for _, b in income.values())
    assert any(a != b for a, b in income.values())

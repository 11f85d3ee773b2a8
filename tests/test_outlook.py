"""Management analyses on a tiny hand-made source set."""

from decimal import Decimal

from tallyhire.plans.outlook import find_leakage
from tallyhire.plans.warehouse import Warehouse

from tests.tiny import tiny_sources


def problems(sources):
    found = find_leakage(Warehouse(sources.spark, sources)).collect()
    return {(r.issue, r.candidate_id, r.joborder_id, r.placement_ref, r.amount_local) for r in found}


def test_wrong_invoices_and_placements_the_crm_does_not_know(spark):
    assert problems(tiny_sources(spark)) == {
        ("wrong_invoice", 10, 100, "PL-1", Decimal("-100.00")),
        ("not_in_crm", 10, 101, "PL-2", None), ("not_in_crm", 10, 101, "PL-3", None)}


def test_missing_invoices_and_credit_notes(spark):
    sources = tiny_sources(spark)
    found = problems(sources.replace(fin_documents=sources["fin_documents"].where("placement_ref = 'PL-404'")))
    assert {p for p in found if p[0] != "not_in_crm"} == {
        ("not_invoiced", 10, 100, "PL-1", Decimal("16000.00")), ("not_invoiced", 10, 101, "PL-2", None),
        ("not_credited", 10, 100, "PL-1", Decimal("-16000.00"))}  # PL-3 has no start date


def test_placements_that_finance_does_not_know(spark):
    sources = tiny_sources(spark)
    found = problems(sources.replace(fin_placements=sources["fin_placements"].where("placement_ref <> 'PL-1'")))
    assert ("not_in_finance", 10, 100, None, None) in found

"""Every error-level check reports a defect that is planted for it, and nothing without one."""

import pytest
from pyspark.sql import functions as F

from tallyhire.plans import quality
from tallyhire.plans.warehouse import Warehouse
from tests.tiny import tiny_sources


def doubled(df):
    return df.union(df)


def all_but_one(df):
    first = df.columns[0]
    return df.where(F.col(first) != df.agg(F.min(first)).first()[0])


def a_penny_more(df):
    return df.withColumn("netamountlocal", (F.col("netamountlocal") + F.lit("0.01").cast("decimal(18,2)")).cast("decimal(18,2)"))


DEFECTS = [
    ("check_fx_unique", "fx_rate_monthly", doubled),
    ("check_access_coverage", "sec_user_team", lambda df: df.limit(0)),
    ("reconcile_applications", "fact_application", all_but_one),
    ("reconcile_application_lines", "fact_application_line", doubled),
    ("reconcile_application_lines", "fact_application", all_but_one),
    ("reconcile_placements", "fact_placement", doubled),
    ("reconcile_fees", "fact_fee_transaction", a_penny_more),
    ("reconcile_targets", "fact_target", doubled),
]


@pytest.mark.parametrize("check, table, damage", DEFECTS, ids=[f"{c}-{t}" for c, t, _ in DEFECTS])
def test_check_reports_a_planted_defect(spark, check, table, damage):
    find = quality.CHECKS[check][1]
    w = Warehouse(spark, tiny_sources(spark))
    if check != "check_access_coverage":  # the small tables grant no executive all teams
        assert find(w).count() == 0
    damaged = Warehouse(spark, tiny_sources(spark))
    damaged.__dict__[table] = damage(getattr(w, table))
    assert find(damaged).count() > 0

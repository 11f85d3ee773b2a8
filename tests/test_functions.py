import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tallyhire.functions import (
    date_key,
    fiscal_period_label,
    fiscal_period_number,
    fiscal_quarter_number,
    fiscal_year_label,
    fiscal_year_number,
    parse_day_first,
    parse_year_month,
    salary_max,
    salary_min,
    to_money,
)


def test_salary_parsing_is_literal(spark):
    rows = [("£70k - £85k",), ("70000",), ("70,000",), ("CHF 120k",), ("72.5k",), ("70K",), ("Competitive",),
            ("",), (None,), ("70-85k",)]
    df = spark.createDataFrame(rows, "s string").select("s", salary_min(F.col("s")).alias("lo"),
                                                         salary_max(F.col("s")).alias("hi"))
    got = {r.s: (r.lo, r.hi) for r in df.collect()}
    assert got["£70k - £85k"] == (Decimal("70000.00"), Decimal("85000.00"))
    assert got["70000"] == (Decimal("70000.00"), Decimal("70000.00"))
    assert got["70,000"] == (Decimal("70000.00"), Decimal("70000.00"))
    assert got["CHF 120k"] == (Decimal("120000.00"), Decimal("120000.00"))
    assert got["72.5k"] == (Decimal("72.00"), Decimal("5000.00"))
    assert got["70K"] == (Decimal("70.00"), Decimal("70.00"))
    assert got["70-85k"] == (Decimal("70.00"), Decimal("85000.00"))
    assert got["Competitive"] == (None, None)
    assert got[""] == (None, None)
    assert got[None] == (None, None)


def test_money_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("1.005"),), (Decimal("-1.005"),), (Decimal("2.004"),)], "x decimal(10,3)")
    got = [r[0] for r in df.select(to_money(F.col("x"))).collect()]
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("2.00")]
    d = spark.createDataFrame([(100.0, 3.0)], "a double, r double").select(to_money(F.col("a") / F.col("r")))
    assert d.collect()[0][0] == Decimal("33.33")


def test_day_first_dates_with_and_without_zeros(spark):
    df = spark.createDataFrame([("3/7/2024",), ("03/07/2024",), ("31/12/2025",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_day_first(F.col("s"))).collect()]
    assert got == [dt.date(2024, 7, 3), dt.date(2024, 7, 3), dt.date(2025, 12, 31), None]
    ym = spark.createDataFrame([("2025-02",)], "m string").select(parse_year_month(F.col("m"))).collect()[0][0]
    assert ym == dt.date(2025, 2, 1)


def test_fiscal_calendar_starts_in_april(spark):
    days = [dt.date(2026, 3, 31), dt.date(2026, 4, 1), dt.date(2026, 9, 15), dt.date(2027, 1, 2)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    d = F.col("d")
    out = df.select(
        fiscal_year_number(d).alias("fy"), fiscal_year_label(fiscal_year_number(d)).alias("label"),
        fiscal_period_number(d).alias("p"), fiscal_period_label(fiscal_period_number(d)).alias("pl"),
        fiscal_quarter_number(d).alias("q"), date_key(d).alias("k"),
    ).collect()
    assert [(r.fy, r.label, r.p, r.pl, r.q) for r in out] == [
        (2025, "FY25/26", 12, "P12", 4), (2026, "FY26/27", 1, "P01", 1), (2026, "FY26/27", 6, "P06", 2),
        (2026, "FY26/27", 10, "P10", 4)]
    assert out[0].k == 20260331


def test_date_key_unknown(spark):
    df = spark.createDataFrame([(None,)], "d date")
    assert df.select(date_key(F.col("d"), -1)).collect()[0][0] == -1
    assert df.select(date_key(F.col("d"))).collect()[0][0] is None

"""Dimension builds.  Each dimension has one row per member plus an Unknown member
(key -1) that facts point at when a lookup fails, so facts never lose rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhire.functions import (
    date_key,
    fiscal_period_label,
    fiscal_period_number,
    fiscal_quarter_label,
    fiscal_quarter_number,
    fiscal_year_label,
    fiscal_year_number,
)
from tallyhire.functions.calendar import FISCAL_START_MONTH
from tallyhire.operators.keys import UNKNOWN_KEY, surrogate_key, with_unknown_member

UNKNOWN = "Unknown"
CALENDAR_START = dt.date(2022, 4, 1)
CALENDAR_END = dt.date(2028, 3, 31)
HOLIDAY_DIVISION = "england-and-wales"

dim_date_columns = (
    "datekey", "date", "day_of_week_number", "is_weekend", "is_bank_holiday", "bank_holiday_name",
    "is_working_day", "calendar_year", "calendar_quarter_number", "month_number", "year_month_key",
    "iso_year", "iso_week_number", "week_start_date", "fiscal_year_number", "fiscal_year",
    "fiscal_quarter_number", "fiscal_period_number", "fiscal_period", "fiscal_year_period_key",
    "fiscal_week_number",
)


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from start to end inclusive."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("date")
    )


def dim_date(spark: SparkSession, holidays: DataFrame, start: dt.date = CALENDAR_START,
             end: dt.date = CALENDAR_END, division: str = HOLIDAY_DIVISION,
             fiscal_start_month: int = FISCAL_START_MONTH) -> DataFrame:
    """Day calendar with weekend, bank-holiday, ISO-week and fiscal attributes.

    The calendar is bounded by its configured range, so holidays are broadcast
    into it.  Internal columns (fiscal quarter label, month start) are kept for
    reports; `dim_date_columns` is the published shape.
    """
    d = F.col("date")
    hol = (
        holidays.filter(F.col("division") == division)
        .groupBy("holiday_date")
        .agg(F.min("holiday_name").alias("bank_holiday_name"))
    )
    fy = fiscal_year_number(d, fiscal_start_month)
    fy_start = F.make_date(fy, F.lit(fiscal_start_month), F.lit(1))
    days = date_spine(spark, start, end).join(F.broadcast(hol), d == hol["holiday_date"], "left")
    dow = (F.weekday(d) + 1).cast("int")
    is_weekend = dow >= 6
    is_holiday = F.col("holiday_date").isNotNull()
    period = fiscal_period_number(d, fiscal_start_month)
    quarter = fiscal_quarter_number(d, fiscal_start_month)
    dim = days.select(
        date_key(d).alias("datekey"),
        d.alias("date"),
        dow.alias("day_of_week_number"),
        is_weekend.alias("is_weekend"),
        is_holiday.alias("is_bank_holiday"),
        F.col("bank_holiday_name"),
        (~is_weekend & ~is_holiday).alias("is_working_day"),
        F.year(d).cast("int").alias("calendar_year"),
        F.quarter(d).cast("int").alias("calendar_quarter_number"),
        F.month(d).cast("int").alias("month_number"),
        (F.year(d) * 100 + F.month(d)).cast("int").alias("year_month_key"),
        F.extract(F.lit("YEAROFWEEK"), d).cast("int").alias("iso_year"),
        F.weekofyear(d).cast("int").alias("iso_week_number"),
        F.trunc(d, "week").alias("week_start_date"),
        fy.alias("fiscal_year_number"),
        fiscal_year_label(fy).alias("fiscal_year"),
        quarter.alias("fiscal_quarter_number"),
        fiscal_quarter_label(quarter).alias("fiscal_quarter"),
        period.alias("fiscal_period_number"),
        fiscal_period_label(period).alias("fiscal_period"),
        (fy * 100 + period).cast("int").alias("fiscal_year_period_key"),
        (F.datediff(d, F.trunc(fy_start, "week")) / 7).cast("int").alias("_fw0"),
        F.trunc(d, "month").alias("month_start_date"),
    ).withColumn("fiscal_week_number", (F.col("_fw0") + 1).cast("int")).drop("_fw0")
    return with_unknown_member(
        dim,
        {
            "datekey": UNKNOWN_KEY,
            "bank_holiday_name": UNKNOWN,
            "fiscal_year": UNKNOWN,
            "fiscal_quarter": UNKNOWN,
            "fiscal_period": UNKNOWN,
        },
    )


dim_office_columns = (
    "officekey", "office_name", "city", "country_code", "country_name", "region", "region_sort_order",
    "currency_code",
)


def dim_office(offices: DataFrame) -> DataFrame:
    """Offices keyed 1..n by name (a fixed reference list)."""
    keyed = surrogate_key(offices, "office_name", "officekey").select(
        "officekey", "office_name", "city", "country_code", "country_name", "region",
        F.col("region_sort_order").cast("int").alias("region_sort_order"), "currency_code",
    )
    return with_unknown_member(
        keyed,
        {"officekey": UNKNOWN_KEY, "office_name": UNKNOWN, "city": UNKNOWN, "country_name": UNKNOWN,
         "region": UNKNOWN, "region_sort_order": 99},
    )


def code_list(codes: DataFrame, list_name: str) -> DataFrame:
    return codes.filter(F.col("list_name") == list_name)


dim_industry_columns = ("industrykey", "sub_sector", "industry", "industry_sort_order", "valid_from", "valid_to")


def dim_industry(codes: DataFrame) -> DataFrame:
    dim = code_list(codes, "industry").select(
        F.col("code").alias("industrykey"),
        F.col("name").alias("sub_sector"),
        F.col("group_name").alias("industry"),
        F.col("group_code").cast("bigint").alias("industry_sort_order"),
        "valid_from",
        "valid_to",
    )
    return with_unknown_member(
        dim, {"industrykey": UNKNOWN_KEY, "sub_sector": UNKNOWN, "industry": UNKNOWN, "industry_sort_order": 99}
    )


dim_discipline_columns = ("disciplinekey", "discipline", "valid_from", "valid_to")


def dim_discipline(codes: DataFrame) -> DataFrame:
    dim = code_list(codes, "discipline").select(
        F.col("code").alias("disciplinekey"), F.col("name").alias("discipline"), "valid_from", "valid_to"
    )
    return with_unknown_member(dim, {"disciplinekey": UNKNOWN_KEY, "discipline": UNKNOWN})


dim_stage_columns = ("stagekey", "status_name", "funnel_stage", "funnel_stage_order", "stage_type")


def dim_stage(codes: DataFrame) -> DataFrame:
    dim = code_list(codes, "status").select(
        F.col("code").alias("stagekey"),
        F.col("name").alias("status_name"),
        F.col("group_name").alias("funnel_stage"),
        F.col("sort_order").cast("int").alias("funnel_stage_order"),
        F.col("kind").alias("stage_type"),
    )
    return with_unknown_member(
        dim,
        {"stagekey": UNKNOWN_KEY, "status_name": "Unknown status", "funnel_stage": "Unknown exit",
         "funnel_stage_order": 7, "stage_type": "Exit"},
    )


dim_consultant_columns = (
    "consultantkey", "consultant_name", "email", "title", "team", "consultant_office", "managerkey",
    "manager_name", "is_manager", "start_date", "leave_date", "is_active",
)


def full_name(first, last) -> F.Column:
    """First and last name joined by one space; null if either part is null."""
    return F.concat(first, F.lit(" "), last)


def dim_consultant(users: DataFrame) -> DataFrame:
    """Users with manager name (self-join), manager flag and active flag."""
    u = users.alias("u")
    mgr = users.select(
        F.col("user_id").alias("_mgr_id"), full_name(F.col("first_name"), F.col("last_name")).alias("manager_name")
    )
    managers = users.filter(F.col("manager_user_id").isNotNull()).select(
        F.col("manager_user_id").alias("_managed_by")
    ).distinct()
    dim = (
        u.join(mgr, F.col("u.manager_user_id") == mgr["_mgr_id"], "left")
        .join(managers, F.col("u.user_id") == managers["_managed_by"], "left")
        .select(
            F.col("u.user_id").alias("consultantkey"),
            full_name(F.col("u.first_name"), F.col("u.last_name")).alias("consultant_name"),
            F.col("u.email").alias("email"),
            F.col("u.title").alias("title"),
            F.col("u.team").alias("team"),
            F.col("u.office").alias("consultant_office"),
            F.col("u.manager_user_id").alias("managerkey"),
            F.col("manager_name"),
            F.col("_managed_by").isNotNull().alias("is_manager"),
            F.col("u.start_date").alias("start_date"),
            F.col("u.leave_date").alias("leave_date"),
            F.col("u.leave_date").isNull().alias("is_active"),
        )
    )
    return with_unknown_member(
        dim,
        {"consultantkey": UNKNOWN_KEY, "consultant_name": UNKNOWN, "title": UNKNOWN, "team": UNKNOWN,
         "consultant_office": UNKNOWN, "is_manager": False, "is_active": False},
    )


dim_client_columns = (
    "clientkey", "client_name", "client_city", "client_country", "client_industry", "client_sub_sector",
    "client_since_date",
)


def dim_client(companies: DataFrame) -> DataFrame:
    dim = companies.select(
        F.col("company_id").alias("clientkey"),
        "client_name",
        "client_city",
        "client_country",
        "client_industry",
        "client_sub_sector",
        F.to_date("created_at").alias("client_since_date"),
    )
    return with_unknown_member(
        dim,
        {"clientkey": UNKNOWN_KEY, "client_name": UNKNOWN, "client_city": UNKNOWN,
         "client_industry": UNKNOWN, "client_sub_sector": UNKNOWN},
    )


dim_vacancy_columns = (
    "vacancykey", "job_title", "job_status", "vacancy_discipline", "work_arrangement", "owning_office",
    "vacancy_city", "vacancy_country", "openings", "salary_text", "salary_min", "salary_max",
    "salary_currency", "created_date", "expected_start_date",
)


def dim_vacancy(jobs: DataFrame, offices: DataFrame) -> DataFrame:
    """Vacancies with parsed salary range; salary currency is the owning office's currency."""
    ccy = offices.select(F.col("office_name").alias("_office"), F.col("currency_code").alias("salary_currency"))
    ccy = ccy.groupBy("_office").agg(F.min("salary_currency").alias("salary_currency"))
    dim = jobs.join(F.broadcast(ccy), jobs["owning_office"] == ccy["_office"], "left").select(
        F.col("joborder_id").alias("vacancykey"),
        "job_title",
        "job_status",
        F.coalesce(F.col("discipline"), F.lit(UNKNOWN)).alias("vacancy_discipline"),
        "work_arrangement",
        "owning_office",
        "vacancy_city",
        "vacancy_country",
        "openings",
        "salary_text",
        "salary_min",
        "salary_max",
        "salary_currency",
        F.to_date("created_at").alias("created_date"),
        "expected_start_date",
    )
    return with_unknown_member(
        dim,
        {"vacancykey": UNKNOWN_KEY, "job_title": UNKNOWN, "job_status": UNKNOWN, "vacancy_discipline": UNKNOWN,
         "work_arrangement": UNKNOWN, "owning_office": UNKNOWN, "vacancy_city": UNKNOWN},
    )


fx_rate_monthly_columns = ("month_start_date", "year_month_key", "currency_code", "rate_per_gbp", "rate_days_used")


def fx_rate_monthly(daily: DataFrame) -> DataFrame:
    from tallyhire.operators.currency import monthly_average_rate, with_identity_rate

    monthly = with_identity_rate(monthly_average_rate(daily))
    return monthly.select(
        "month_start_date",
        (F.year("month_start_date") * 100 + F.month("month_start_date")).cast("int").alias("year_month_key"),
        "currency_code",
        "rate_per_gbp",
        "rate_days_used",
    )


sec_user_team_columns = ("email", "team", "role_description")

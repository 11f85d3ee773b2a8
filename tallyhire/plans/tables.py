"""Query entry points that return one staged or gold table of a source folder.

Each takes (spark, source_dir) and returns the table in its published shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhire.plans.warehouse import Warehouse


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return Warehouse.open(spark, source_dir).table(name)


def stage_fx_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily FX rates flattened from the valid payloads: (rate_date, currency_code, rate_per_gbp)."""
    return _table(spark, source_dir, "stage_fx_rates")


def stage_bank_holidays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bank holidays flattened from the calendar payload: (division, holiday_date, holiday_name)."""
    return _table(spark, source_dir, "stage_bank_holidays")


def stage_job_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed vacancies with the free-text salary parsed into a minimum and maximum."""
    return _table(spark, source_dir, "stage_job_orders")


def stage_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Real candidates only; records merged into another are dropped."""
    return _table(spark, source_dir, "stage_candidates")


def stage_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct status changes with merged duplicate candidates moved to their survivor."""
    return _table(spark, source_dir, "stage_status_history")


def stage_placements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed finance placements: day-first dates, decimal money, survivor candidate ids."""
    return _table(spark, source_dir, "stage_placements")


def stage_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoices and credit notes with signed local amounts."""
    return _table(spark, source_dir, "stage_transactions")


def stage_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly GBP income targets per consultant, keyed to the first of the month."""
    return _table(spark, source_dir, "stage_targets")


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day calendar with holiday, ISO-week and fiscal attributes plus an Unknown member."""
    return _table(spark, source_dir, "dim_date")


def dim_office(spark: SparkSession, source_dir: str) -> DataFrame:
    """Offices keyed 1..n by name plus an Unknown member."""
    return _table(spark, source_dir, "dim_office")


def dim_industry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Client sub-sectors (retired included) plus an Unknown member."""
    return _table(spark, source_dir, "dim_industry")


def dim_discipline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Disciplines (retired included) plus an Unknown member."""
    return _table(spark, source_dir, "dim_discipline")


def dim_consultant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users with manager name, manager flag and active flag plus an Unknown member."""
    return _table(spark, source_dir, "dim_consultant")


def dim_client(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clients with industry labels plus an Unknown member."""
    return _table(spark, source_dir, "dim_client")


def dim_vacancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vacancies with salary range and office currency plus an Unknown member."""
    return _table(spark, source_dir, "dim_vacancy")


def dim_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status codes with funnel stage, order and type plus an Unknown member."""
    return _table(spark, source_dir, "dim_stage")


def fx_rate_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly average FX rate per currency, with GBP at 1.0 for every month with rates."""
    return _table(spark, source_dir, "fx_rate_monthly")


def sec_user_team(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row-level-security access list of lower-cased email and team."""
    return _table(spark, source_dir, "sec_user_team")


def fact_application(spark: SparkSession, source_dir: str) -> DataFrame:
    """One accumulating-snapshot row per application with milestones and conformed keys."""
    return _table(spark, source_dir, "fact_application")


def fact_application_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per status change with stage keys and days in the stage just left."""
    return _table(spark, source_dir, "fact_application_line")


def fact_placement(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per placement with GBP money, fall-off and days to fill."""
    return _table(spark, source_dir, "fact_placement")


def fact_fee_transaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per invoice or credit note in GBP, attributed to the original invoice date."""
    return _table(spark, source_dir, "fact_fee_transaction")


def fact_target(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per consultant-month income target."""
    return _table(spark, source_dir, "fact_target")

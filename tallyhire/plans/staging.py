"""Staged (silver) tables: typed, renamed and cleaned copies of the raw sources.

Each builder takes raw DataFrames and returns a lazy DataFrame.  Staged tables
carry every typed column later layers need; the `*_columns` tuples name the
published shape of each one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhire.functions import parse_day_first, parse_year_month, salary_max, salary_min
from tallyhire.functions.money import MONEY
from tallyhire.operators.dealing import deal
from tallyhire.operators.keys import broadcast_if_small, remap_merged_ids

FX_PREFIX = "fx/"
HOLIDAY_PREFIX = "calendar/"

FX_PAYLOAD_SCHEMA = "struct<rates: map<string, map<string, double>>>"
HOLIDAY_PAYLOAD_SCHEMA = "map<string, struct<events: array<struct<title: string, date: string>>>>"


# ---------------------------------------------------------------- payloads

def is_valid_json(content) -> F.Column:
    """True when the text is one well-formed JSON document (surrounding white space allowed)."""
    return content.isNotNull() & F.try_parse_json(content).isNotNull()


def bad_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads that are not valid JSON: the quarantine list."""
    return payloads.filter(~is_valid_json(F.col("content"))).select("filename", "fetched_at")


def valid_payloads(payloads: DataFrame) -> DataFrame:
    return payloads.filter(is_valid_json(F.col("content")))


def stage_fx_rates(payloads: DataFrame) -> DataFrame:
    """One row per (rate_date, currency_code) present in the valid FX payloads."""
    days = (
        valid_payloads(payloads)
        .filter(F.col("filename").startswith(FX_PREFIX))
        .select(F.explode(F.from_json("content", FX_PAYLOAD_SCHEMA)["rates"]).alias("day", "rates"))
    )
    return (
        days.select(F.to_date("day").alias("rate_date"), F.explode("rates").alias("currency_code", "rate_per_gbp"))
        .dropDuplicates(["rate_date", "currency_code", "rate_per_gbp"])
    )


def stage_bank_holidays(payloads: DataFrame) -> DataFrame:
    """One row per division and holiday from the valid calendar payloads."""
    divisions = (
        valid_payloads(payloads)
        .filter(F.col("filename").startswith(HOLIDAY_PREFIX))
        .select(F.explode(F.from_json("content", HOLIDAY_PAYLOAD_SCHEMA)).alias("division", "body"))
        .select("division", F.explode("body.events").alias("event"))
    )
    return divisions.select(
        "division",
        F.to_date("event.date").alias("holiday_date"),
        F.col("event.title").alias("holiday_name"),
    ).dropDuplicates()


# ---------------------------------------------------------------- CRM

stage_job_orders_columns = (
    "joborder_id", "salary_text", "salary_min", "salary_max", "discipline", "created_at", "expected_start_date",
)


def stage_job_orders(job_orders: DataFrame) -> DataFrame:
    return job_orders.select(
        "joborder_id",
        "company_id",
        F.col("recruiter").alias("recruiter_user_id"),
        F.col("owner").alias("owner_user_id"),
        F.col("title").alias("job_title"),
        F.col("status").alias("job_status"),
        F.col("city").alias("vacancy_city"),
        F.col("country").alias("vacancy_country"),
        F.col("openings").cast("int").alias("openings"),
        F.col("salary").alias("salary_text"),
        salary_min(F.col("salary")).alias("salary_min"),
        salary_max(F.col("salary")).alias("salary_max"),
        "discipline",
        "work_arrangement",
        "owning_office",
        F.col("date_created").cast("timestamp_ntz").alias("created_at"),
        F.col("start_date").alias("expected_start_date"),
    )


stage_candidates_columns = ("candidate_id", "can_relocate", "created_at")


def can_relocate_flag(text) -> F.Column:
    return F.when(text == "1", F.lit(True)).when(text == "0", F.lit(False))


def stage_candidates(candidates: DataFrame) -> DataFrame:
    """Real people only: records merged into another are dropped."""
    return candidates.filter(F.col("merged_into_id").isNull()).select(
        "candidate_id",
        can_relocate_flag(F.col("can_relocate")).alias("can_relocate"),
        F.col("date_created").cast("timestamp_ntz").alias("created_at"),
    )


def candidate_merges(candidates: DataFrame) -> DataFrame:
    """Duplicate id -> surviving id, one hop (a small slice of the candidate table)."""
    return candidates.filter(F.col("merged_into_id").isNotNull()).select("candidate_id", "merged_into_id")


stage_status_history_columns = (
    "status_history_id", "candidate_id", "source_candidate_id", "joborder_id",
    "event_at", "status_from_code", "status_to_code",
)


def status_events(history: DataFrame, candidates: DataFrame) -> DataFrame:
    """Typed status changes with merged duplicate candidates moved onto their survivor; re-exported
    rows still repeat, which a minimum or maximum does not notice."""
    events = history.select(
        F.col("candidate_joborder_status_history_id").alias("status_history_id"),
        "candidate_id",
        "joborder_id",
        F.col("date").cast("timestamp_ntz").alias("event_at"),
        F.col("status_from").alias("status_from_code"),
        F.col("status_to").alias("status_to_code"),
        F.col("date_modified").cast("timestamp_ntz").alias("modified_at"),
    )
    # The merge map is a small slice of the candidates; broadcasting it (after a size check)
    # keeps the largest table from being shuffled just to remap a few ids.
    merges = broadcast_if_small(candidate_merges(candidates))
    return remap_merged_ids(events, merges).select(*stage_status_history_columns, "modified_at")


def distinct_events(events: DataFrame, rows: int, dealt_by: Sequence[str] = ("candidate_id", "joborder_id")) -> DataFrame:
    """Status changes, at most `rows` of them, with re-exported rows counted once.

    The log is dealt by application, or by another key that an application has one value of, in parts that fit in memory, and sorted once.  Snapshots and dwell times work on the
    same groups in the same order, so they need no shuffle or sort of their own, and filters
    on an event's time or new status reach the scan.
    """
    event = dict.fromkeys([*dealt_by, "candidate_id", "joborder_id", "event_at", "status_history_id", "status_to_code"])
    copies = Window.partitionBy(*event).orderBy("status_history_id")
    dealt = deal(events, rows, *dealt_by)
    return dealt.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_copy")


def stage_status_history(history: DataFrame, candidates: DataFrame) -> DataFrame:
    """Distinct status changes with merged duplicate candidates moved onto their survivor."""
    return distinct_events(status_events(history, candidates), history.count())


stage_users_columns = (
    "user_id", "first_name", "last_name", "email", "title", "start_date", "office",
    "team", "manager_user_id", "leave_date",
)


def stage_users(users: DataFrame) -> DataFrame:
    return users.select(
        "user_id",
        "first_name",
        "last_name",
        F.lower("email").alias("email"),
        "title",
        F.to_date("date_created").alias("start_date"),
        "office",
        "team",
        "manager_user_id",
        F.to_date("date_left").alias("leave_date"),
    )


def stage_companies(companies: DataFrame) -> DataFrame:
    return companies.select(
        "company_id",
        F.col("name").alias("client_name"),
        F.col("city").alias("client_city"),
        F.col("country").alias("client_country"),
        F.col("owner").alias("owner_user_id"),
        F.col("date_created").cast("timestamp_ntz").alias("created_at"),
        F.col("industry").alias("client_industry"),
        F.col("sub_sector").alias("client_sub_sector"),
    )


# ---------------------------------------------------------------- finance

stage_placements_columns = (
    "placement_ref", "joborder_id", "candidate_id", "source_candidate_id", "consultant_user_id",
    "booking_office", "placed_date", "start_date", "leave_date", "salary", "fee_pct", "currency_code",
)


def stage_placements(placements: DataFrame, candidates: DataFrame) -> DataFrame:
    typed = placements.select(
        "placement_ref",
        "joborder_id",
        "candidate_id",
        "consultant_user_id",
        "booking_office",
        parse_day_first(F.col("date_placed")).alias("placed_date"),
        parse_day_first(F.col("start_date")).alias("start_date"),
        parse_day_first(F.col("leave_date")).alias("leave_date"),
        F.col("salary").cast(MONEY).alias("salary"),
        F.col("fee_pct").cast("decimal(5,2)").alias("fee_pct"),
        F.col("currency").alias("currency_code"),
    )
    return remap_merged_ids(typed, candidate_merges(candidates)).select(*stage_placements_columns)


stage_transactions_columns = (
    "document_no", "document_type", "placement_ref", "document_date", "net_amount_local", "currency_code",
)

CREDIT_NOTE = "CRN"
INVOICE = "INV"


def signed_amount(amount, doc_type) -> F.Column:
    """Credit notes reduce income; every other document type stays positive."""
    return F.when(doc_type == CREDIT_NOTE, -amount).otherwise(amount)


def stage_transactions(documents: DataFrame) -> DataFrame:
    return documents.select(
        F.col("doc_no").alias("document_no"),
        F.col("doc_type").alias("document_type"),
        "placement_ref",
        parse_day_first(F.col("doc_date")).alias("document_date"),
        signed_amount(F.col("net_amount").cast(MONEY), F.col("doc_type")).alias("net_amount_local"),
        F.col("currency").alias("currency_code"),
    )


stage_targets_columns = ("user_id", "target_month", "target_nfi_gbp")


def stage_targets(targets: DataFrame) -> DataFrame:
    return targets.select(
        "user_id",
        parse_year_month(F.col("month")).alias("target_month"),
        F.col("target_nfi_gbp").cast(MONEY).alias("target_nfi_gbp"),
    )


stage_user_team_columns = ("email", "team", "role_description")


def stage_user_team(access: DataFrame) -> DataFrame:
    """Access grants with case-blind emails; repeats kept."""
    return access.select(F.lower("user_email").alias("email"), "team", "role_description")

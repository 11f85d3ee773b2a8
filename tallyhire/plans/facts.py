"""Fact builds.

Facts carry every conformed key (vacancy, client, industry, discipline,
consultant, office) so report queries join only the dimensions they need.
Lookups never drop a fact row: a failed lookup gives the Unknown key -1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tallyhire.functions import date_key, to_money
from tallyhire.operators.currency import attach_monthly_rate, convert_to_base
from tallyhire.operators.dealing import in_groups
from tallyhire.operators.events import first_event, milestone_snapshot, milestone_times, stage_dwell
from tallyhire.operators.keys import key_or_unknown, unique_by_name
from tallyhire.plans.dimensions import code_list
from tallyhire.plans.staging import INVOICE, distinct_events

VACANCY_KEYS = ("vacancykey", "clientkey", "industrykey", "disciplinekey", "consultantkey", "officekey")
OFFER_CODE = 600
# Column by which status changes were dealt if some vacancies are busy.
SHARED_BY = "_shared_by"


def office_keys(dim_office: DataFrame) -> DataFrame:
    """Office name -> office key (a fixed reference list, broadcast wherever it is joined)."""
    return unique_by_name(
        dim_office.filter(F.col("officekey") != -1).select("office_name", "officekey"), "office_name", "officekey"
    )


def vacancy_keys(jobs: DataFrame, companies: DataFrame, codes: DataFrame, users: DataFrame,
                 dim_office: DataFrame) -> DataFrame:
    """Resolve each vacancy's conformed keys once: job -> client -> sub-sector, job -> discipline,
    recruiter and owning office.  Facts then make one join on joborder_id."""
    industry = unique_by_name(
        code_list(codes, "industry").select(F.col("name").alias("_sub_sector"), F.col("code").alias("industrykey")),
        "_sub_sector", "industrykey",
    )
    discipline = unique_by_name(
        code_list(codes, "discipline").select(F.col("name").alias("_discipline"), F.col("code").alias("disciplinekey")),
        "_discipline", "disciplinekey",
    )
    offices = office_keys(dim_office).withColumnRenamed("office_name", "_office")
    client = companies.select(F.col("company_id").alias("_company_id"), F.col("client_sub_sector").alias("_sub"))
    user_ids = users.select(F.col("user_id").alias("_user_id"))
    j = jobs.select("joborder_id", "company_id", "discipline", "recruiter_user_id", "owning_office")
    return (
        j.join(client, j["company_id"] == client["_company_id"], "left")
        .join(F.broadcast(industry), F.col("_sub") == industry["_sub_sector"], "left")
        .join(F.broadcast(discipline), j["discipline"] == discipline["_discipline"], "left")
        .join(user_ids, j["recruiter_user_id"] == user_ids["_user_id"], "left")
        .join(F.broadcast(offices), j["owning_office"] == offices["_office"], "left")
        .select(
            F.col("joborder_id").alias("_job_id"),
            F.col("joborder_id").alias("vacancykey"),
            F.col("company_id").alias("clientkey"),
            key_or_unknown("industrykey").alias("industrykey"),
            key_or_unknown("disciplinekey").alias("disciplinekey"),
            key_or_unknown("_user_id").alias("consultantkey"),
            key_or_unknown("officekey", "int").alias("officekey"),
        )
    )


def attach_vacancy_keys(df: DataFrame, keys: DataFrame, keep: tuple[str, ...] = VACANCY_KEYS,
                        busy: Sequence[int] = ()) -> DataFrame:
    """Left join on joborder_id; a vacancy missing from the CRM gives -1 for every key.

    Stating that a vacancy has one row lets Spark leave the join out where no key is used.
    Vacancies in the `busy` groups are broadcast, and their rows are dealt by candidate instead."""
    k = keys.select("_job_id", *keep).dropDuplicates(["_job_id"])
    if busy:
        out = _attach_with_busy(df, k, keep, busy)
    else:
        out = df.join(k, df["joborder_id"] == k["_job_id"], "left").drop("_job_id")
    for c in keep:
        out = out.withColumn(c, key_or_unknown(c, "int" if c == "officekey" else "bigint"))
    return out


def vacancy_or_candidate(busy: Sequence[int]) -> Column:
    """What to deal an application's rows by: its vacancy, or its candidate if the vacancy is in a `busy` group."""
    return F.when(in_groups("joborder_id", busy), F.col("candidate_id")).otherwise(F.col("joborder_id"))


def _attach_with_busy(df: DataFrame, keys: DataFrame, keep: tuple[str, ...], busy: Sequence[int]) -> DataFrame:
    few = keys.where(in_groups("_job_id", busy)).select(
        F.col("_job_id").alias("_busy_id"), *[F.col(c).alias(f"_busy_{c}") for c in keep])
    is_busy = in_groups("joborder_id", busy)
    # What a candidate's id happens to find among the vacancies is not used.
    dealt_by = F.col(SHARED_BY) if SHARED_BY in df.columns else vacancy_or_candidate(busy)
    found = df.join(keys, dealt_by == F.col("_job_id"), "left").join(
        F.broadcast(few), F.col("joborder_id") == F.col("_busy_id"), "left")
    return found.select(*df.columns, *[F.when(is_busy, F.col(f"_busy_{c}")).otherwise(F.col(c)).alias(c) for c in keep])


def stage_codes(dim_stage: DataFrame) -> DataFrame:
    return dim_stage.filter(F.col("stagekey") != -1).select(F.col("stagekey").alias("_stage_code"))


def known_code(df: DataFrame, codes: DataFrame, code_col: str, alias: str) -> DataFrame:
    """`alias` = the code when it is a listed stage, else -1 (broadcast: a fixed code list)."""
    c = codes.withColumnRenamed("_stage_code", "_sc")
    return (
        df.join(F.broadcast(c), df[code_col] == c["_sc"], "left")
        .withColumn(alias, key_or_unknown(F.col("_sc")))
        .drop("_sc")
    )


# ------------------------------------------------------------------ application snapshot

fact_application_columns = (
    "candidate_id", "joborder_id", *VACANCY_KEYS, "currentstagekey", "submitteddatekey", "interviewdatekey",
    "offerdatekey", "placeddatekey", "exitdatekey", "reachedinterview", "reachedoffer", "isplaced",
    "isexited", "isopen", "daystointerview", "daystooffer", "daystoplaced", "can_relocate",
)


def milestone_columns() -> list[Column]:
    """An application's date keys, flags and durations, from the times at which it reached its milestones."""
    def reached(c):
        return F.col(c).isNotNull().cast("int")

    def days_from_submitted(c):
        return F.datediff(F.col(c), F.col("submitted_at")).cast("int")

    return [
        date_key(F.col("submitted_at"), -1).alias("submitteddatekey"),
        date_key(F.col("interview_at")).alias("interviewdatekey"),
        date_key(F.col("offer_at")).alias("offerdatekey"),
        date_key(F.col("placed_at")).alias("placeddatekey"),
        date_key(F.col("exit_at")).alias("exitdatekey"),
        reached("interview_at").alias("reachedinterview"),
        reached("offer_at").alias("reachedoffer"),
        reached("placed_at").alias("isplaced"),
        reached("exit_at").alias("isexited"),
        (F.col("placed_at").isNull() & F.col("exit_at").isNull()).cast("int").alias("isopen"),
        days_from_submitted("interview_at").alias("daystointerview"),
        days_from_submitted("offer_at").alias("daystooffer"),
        days_from_submitted("placed_at").alias("daystoplaced"),
    ]


def attach_can_relocate(df: DataFrame, candidates: DataFrame) -> DataFrame:
    cand = candidates.select(F.col("candidate_id").alias("_cand_id"), "can_relocate").dropDuplicates(["_cand_id"])
    return df.join(cand, df["candidate_id"] == cand["_cand_id"], "left").drop("_cand_id")


def fact_application(events: DataFrame, job_keys: DataFrame, dim_stage: DataFrame,
                     candidates: DataFrame, busy: Sequence[int] = ()) -> DataFrame:
    """One accumulating-snapshot row per application (candidate, vacancy)."""
    snap = milestone_snapshot(events)
    snap = known_code(snap, stage_codes(dim_stage), "current_status_code", "currentstagekey")
    snap = attach_can_relocate(snap, candidates)
    snap = attach_vacancy_keys(snap, job_keys, busy=busy)
    return snap.select("candidate_id", "joborder_id", *VACANCY_KEYS, "currentstagekey", *milestone_columns(), "can_relocate")


# ------------------------------------------------------------------ status-change lines

fact_application_line_columns = (
    "applicationlineid", "candidate_id", "joborder_id", *VACANCY_KEYS, "statustokey", "statusfromkey",
    "eventdatekey", "event_at", "daysinpreviousstage",
)


def line_columns() -> list[Column]:
    return [
        F.col("status_history_id").alias("applicationlineid"),
        F.col("candidate_id"),
        F.col("joborder_id"),
        *[F.col(c) for c in VACANCY_KEYS],
        F.col("statustokey"),
        F.col("statusfromkey"),
        date_key(F.col("event_at")).alias("eventdatekey"),
        F.col("event_at"),
        F.col("daysinpreviousstage").cast("int").alias("daysinpreviousstage"),
    ]


def fact_application_line(events: DataFrame, job_keys: DataFrame, dim_stage: DataFrame,
                          busy: Sequence[int] = ()) -> DataFrame:
    codes = stage_codes(dim_stage)
    lines = stage_dwell(events)
    lines = known_code(lines, codes, "status_to_code", "statustokey")
    lines = known_code(lines, codes, "status_from_code", "statusfromkey")
    lines = attach_vacancy_keys(lines, job_keys, busy=busy)
    return lines.select(*line_columns())


# ------------------------------------------------------------------ both application facts from one shuffle

def application_history(events: DataFrame, rows: int, job_keys: DataFrame, dim_stage: DataFrame, busy: Sequence[int],
                        staged: Observation) -> DataFrame:
    """The status-change lines, of which the last one of an application also has its snapshot (`application`, else null).

    The log, of at most `rows` rows, is dealt by vacancy.  That keeps an application's rows together and
    puts them where the vacancy's keys are, so the log is shuffled once for both facts and their lookups.
    `staged` counts the distinct status changes (`rows`) before anything is looked up for them.
    """
    dealt_by = "joborder_id"
    if busy:
        events, dealt_by = events.withColumn(SHARED_BY, vacancy_or_candidate(busy)), SHARED_BY
    application = tuple(dict.fromkeys([dealt_by, "joborder_id", "candidate_id"]))
    lines = distinct_events(events, rows, application[:1]).observe(staged, F.count(F.lit(1)).alias("rows"))
    so_far = Window.partitionBy(*application).orderBy("event_at", "status_history_id", "status_to_code")
    lines = stage_dwell(lines, application)
    lines = lines.select("*", F.lead(F.lit(True)).over(so_far).isNull().alias("_is_last"),
                         *[first.over(so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(name)
                           for name, first in milestone_times().items()])
    codes = stage_codes(dim_stage)
    lines = known_code(lines, codes, "status_to_code", "statustokey")
    lines = known_code(lines, codes, "status_from_code", "statusfromkey")
    lines = attach_vacancy_keys(lines, job_keys, busy=busy)
    snapshot = F.struct(F.col("statustokey").alias("currentstagekey"), *milestone_columns())
    return lines.select(*line_columns(), F.when(F.col("_is_last"), snapshot).alias("application"))


def applications_of(history: DataFrame, candidates: DataFrame) -> DataFrame:
    """The application facts in an `application_history`."""
    snap = history.where(F.col("application").isNotNull()).select("candidate_id", "joborder_id", *VACANCY_KEYS, "application.*")
    return attach_can_relocate(snap, candidates).select(*fact_application_columns)


# ------------------------------------------------------------------ placements

PLACEMENT_KEYS = ("placement_ref", "candidate_id", "joborder_id", *VACANCY_KEYS)


def placement_keys(placements: DataFrame, job_keys: DataFrame, users: DataFrame,
                   dim_office: DataFrame) -> DataFrame:
    """Placement -> conformed keys.  Consultant and office come from finance (the person
    credited and the booking office), the other four from the vacancy."""
    user_ids = users.select(F.col("user_id").alias("_user_id"))
    offices = office_keys(dim_office).withColumnRenamed("office_name", "_office")
    p = attach_vacancy_keys(placements, job_keys, ("vacancykey", "clientkey", "industrykey", "disciplinekey"))
    p = (
        p.join(user_ids, p["consultant_user_id"] == user_ids["_user_id"], "left")
        .join(F.broadcast(offices), p["booking_office"] == offices["_office"], "left")
        .withColumn("consultantkey", key_or_unknown("_user_id"))
        .withColumn("officekey", key_or_unknown("officekey", "int"))
        .drop("_user_id", "_office")
    )
    return p


fact_placement_columns = (
    *PLACEMENT_KEYS, "placeddatekey", "startdatekey", "leavedatekey", "placement_currency", "salarylocal",
    "feepct", "bookedfeelocal", "salarygbp", "bookedfeegbp", "isfalloff", "weeksworked", "daystofill",
    "can_relocate",
)


def fact_placement(placements: DataFrame, job_keys: DataFrame, users: DataFrame, dim_office: DataFrame,
                   jobs: DataFrame, events: DataFrame, rates: DataFrame, candidates: DataFrame) -> DataFrame:
    p = placement_keys(placements, job_keys, users, dim_office)
    p = attach_monthly_rate(p, rates, "currency_code", "placed_date")
    offers = first_event(events, ["candidate_id", "joborder_id"], F.col("status_to_code") == OFFER_CODE,
                         alias="_first_offer_at")
    offers = offers.select(F.col("candidate_id").alias("_oc"), F.col("joborder_id").alias("_oj"), "_first_offer_at")
    created = jobs.select(F.col("joborder_id").alias("_cj"), F.col("created_at").alias("_job_created_at"))
    cand = candidates.select(F.col("candidate_id").alias("_cand_id"), "can_relocate").dropDuplicates(["_cand_id"])
    p = (
        p.join(offers, (p["candidate_id"] == offers["_oc"]) & (p["joborder_id"] == offers["_oj"]), "left")
        .join(created, p["joborder_id"] == created["_cj"], "left")
        .join(cand, p["candidate_id"] == cand["_cand_id"], "left")
    )
    fee_local = F.col("salary") * F.col("fee_pct") / F.lit(100)
    return p.select(
        *PLACEMENT_KEYS,
        date_key(F.col("placed_date"), -1).alias("placeddatekey"),
        date_key(F.col("start_date")).alias("startdatekey"),
        date_key(F.col("leave_date")).alias("leavedatekey"),
        F.col("currency_code").alias("placement_currency"),
        F.col("salary").alias("salarylocal"),
        F.col("fee_pct").alias("feepct"),
        to_money(fee_local).alias("bookedfeelocal"),
        convert_to_base(F.col("salary"), F.col("_rate")).alias("salarygbp"),
        convert_to_base(fee_local, F.col("_rate")).alias("bookedfeegbp"),
        F.col("leave_date").isNotNull().cast("int").alias("isfalloff"),
        (F.expr("datediff(leave_date, start_date) div 7") + 1).cast("int").alias("weeksworked"),
        F.datediff(F.col("_first_offer_at"), F.col("_job_created_at")).cast("int").alias("daystofill"),
        "can_relocate",
    )


# ------------------------------------------------------------------ fee documents

fact_fee_transaction_columns = (
    "document_no", "document_type", "placement_ref", "candidate_id", "joborder_id", *VACANCY_KEYS,
    "documentdatekey", "originalinvoicedatekey", "document_currency", "netamountlocal", "netamountgbp",
)


def fact_fee_transaction(documents: DataFrame, plc_keys: DataFrame, rates: DataFrame) -> DataFrame:
    """Invoices and credit notes at their own month's rate, attributed to the original invoice date.

    The original invoice is the earliest invoice of the placement (a group-by on
    the placement reference, so repeated invoices never fan out rows).
    """
    first_invoice = (
        documents.filter(F.col("document_type") == INVOICE)
        .groupBy(F.col("placement_ref").alias("_inv_ref"))
        .agg(F.min("document_date").alias("_original_invoice_date"))
    )
    k = plc_keys.select(F.col("placement_ref").alias("_plc_ref"), "candidate_id", "joborder_id", *VACANCY_KEYS)
    d = (
        documents.join(k, documents["placement_ref"] == k["_plc_ref"], "left")
        .join(first_invoice, documents["placement_ref"] == first_invoice["_inv_ref"], "left")
    )
    d = attach_monthly_rate(d, rates, "currency_code", "document_date")
    return d.select(
        "document_no",
        "document_type",
        "placement_ref",
        "candidate_id",
        "joborder_id",
        *[key_or_unknown(c, "int" if c == "officekey" else "bigint").alias(c) for c in VACANCY_KEYS],
        date_key(F.col("document_date"), -1).alias("documentdatekey"),
        date_key(F.col("_original_invoice_date"), -1).alias("originalinvoicedatekey"),
        F.col("currency_code").alias("document_currency"),
        F.col("net_amount_local").alias("netamountlocal"),
        convert_to_base(F.col("net_amount_local"), F.col("_rate")).alias("netamountgbp"),
    )


# ------------------------------------------------------------------ targets

fact_target_columns = ("consultantkey", "officekey", "datekey", "targetnfigbp")


def fact_target(targets: DataFrame, users: DataFrame, dim_office: DataFrame) -> DataFrame:
    """Consultant-month targets, keyed to the consultant's current office.

    Targets relate to date, consultant and office only."""
    u = users.select(F.col("user_id").alias("_user_id"), F.col("office").alias("_user_office"))
    offices = office_keys(dim_office).withColumnRenamed("office_name", "_office")
    t = (
        targets.join(u, targets["user_id"] == u["_user_id"], "left")
        .join(F.broadcast(offices), F.col("_user_office") == offices["_office"], "left")
    )
    return t.select(
        key_or_unknown("_user_id").alias("consultantkey"),
        key_or_unknown("officekey", "int").alias("officekey"),
        date_key(F.col("target_month"), -1).alias("datekey"),
        F.col("target_nfi_gbp").alias("targetnfigbp"),
    )

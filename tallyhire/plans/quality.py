"""Named data checks, reconciliations, declared column tests and the publishing gate.

Each check returns the rows that violate it; it passes when it returns none.
'warn' checks are reported and never block; any failing 'error' check stops
the gold export.  The gate is one lazy union of one-row counts, so all checks
run as a single Spark job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhire.functions.money import MONEY_TOTAL
from tallyhire.operators.checks import (
    check_accepted_values,
    check_not_null,
    check_relationship,
    count_of,
    count_without_parent,
    duplicate_groups,
    missing_from,
    side_by_side,
)
from tallyhire.plans.security import default_executive_email, granted_teams
from tallyhire.plans.warehouse import Warehouse

WARN = "warn"
ERROR = "error"


# ------------------------------------------------------------------ row checks (DataFrame level)

def fee_positive_failures(w: Warehouse) -> DataFrame:
    return w.stage_placements.filter(F.col("fee_pct") <= 0).select("placement_ref", "fee_pct")


def fee_present_failures(w: Warehouse) -> DataFrame:
    return w.sources["fin_placements"].filter(F.col("fee_pct").isNull()).select("placement_ref")


def offer_has_interview_failures(w: Warehouse) -> DataFrame:
    return w.fact_application.filter((F.col("reachedoffer") == 1) & (F.col("reachedinterview") == 0)).select(
        "candidate_id", "joborder_id")


def placed_has_offer_failures(w: Warehouse) -> DataFrame:
    return w.fact_application.filter((F.col("isplaced") == 1) & (F.col("reachedoffer") == 0)).select(
        "candidate_id", "joborder_id")


def fx_unique_failures(w: Warehouse) -> DataFrame:
    return duplicate_groups(w.fx_rate_monthly, ["month_start_date", "currency_code"])


def fx_coverage_failures(w: Warehouse) -> DataFrame:
    rates = w.fx_rate_monthly.filter(F.col("rate_per_gbp").isNotNull()).select("month_start_date", "currency_code")
    docs = w.stage_transactions.withColumn("_month", F.trunc("document_date", "month"))
    return missing_from(docs, rates, [("_month", "month_start_date"), ("currency_code", "currency_code")]).select(
        "document_no", "currency_code", "document_date")


def access_coverage_failures(w: Warehouse, email: str | None = None) -> DataFrame:
    who = default_executive_email(w) if email is None else email
    teams = w.dim_consultant.filter(F.col("team").isNotNull()).select("team").distinct()
    granted = granted_teams(w.sec_user_team, who)
    return missing_from(teams, granted, [("team", "team")])


def merge_target_failures(w: Warehouse) -> DataFrame:
    cands = w.sources["crm_candidates"]
    survivors = cands.filter(F.col("merged_into_id").isNull()).select("candidate_id")
    merged = cands.filter(F.col("merged_into_id").isNotNull()).select("candidate_id", "merged_into_id")
    return missing_from(merged, survivors, [("merged_into_id", "candidate_id")])


def credit_note_placement_failures(w: Warehouse) -> DataFrame:
    docs = w.sources["fin_documents"].select(F.col("doc_no").alias("document_no"),
                                             F.col("doc_type").alias("document_type"), "placement_ref")
    return missing_from(docs, w.sources["fin_placements"], [("placement_ref", "placement_ref")])


def discipline_present_failures(w: Warehouse) -> DataFrame:
    return w.sources["crm_job_orders"].filter(F.col("discipline").isNull()).select("joborder_id")


def salary_parsed_failures(w: Warehouse) -> DataFrame:
    return w.stage_job_orders.filter(F.col("salary_min").isNull()).select("joborder_id", "salary_text")


def status_code_failures(w: Warehouse) -> DataFrame:
    codes = w.sources["ref_codes"].filter(F.col("list_name") == "status").select("code")
    unknown = missing_from(w.status_events, codes, [("status_to_code", "code")])
    # Only these few are searched for re-exported rows, not the whole log.
    return unknown.select("candidate_id", "joborder_id", "event_at", "status_history_id", "status_to_code").distinct().select(
        "status_history_id", "status_to_code")


def application_reconciliation(w: Warehouse) -> DataFrame:
    pairs = w.status_events.select("candidate_id", "joborder_id").distinct()  # repeated rows make no difference
    both = side_by_side(count_of(w.fact_application, "fact_rows"), count_of(pairs, "expected_rows"))
    return both.filter(F.col("fact_rows") != F.col("expected_rows"))


def application_line_reconciliation(w: Warehouse) -> DataFrame:
    both = side_by_side(count_of(w.fact_application_line, "fact"), w.staged_count)
    count_issue = both.filter(F.col("fact") != F.col("staged")).select(
        F.lit("count").alias("issue"),
        F.concat(F.lit("fact="), F.col("fact").cast("string"), F.lit(" staged="), F.col("staged").cast("string"))
        .alias("detail"),
    )
    orphans = missing_from(w.fact_application_line, w.fact_application,
                           [("candidate_id", "candidate_id"), ("joborder_id", "joborder_id")]).select(
        F.lit("orphan").alias("issue"), F.col("applicationlineid").cast("string").alias("detail"))
    return count_issue.unionByName(orphans)


def placement_reconciliation(w: Warehouse) -> DataFrame:
    both = side_by_side(count_of(w.fact_placement, "fact_rows"), count_of(w.stage_placements, "staged_rows"))
    return both.filter(F.col("fact_rows") != F.col("staged_rows"))


def fee_reconciliation(w: Warehouse) -> DataFrame:
    fact = w.fact_fee_transaction.groupBy(F.col("document_currency").alias("_fc")).agg(
        F.count(F.lit(1)).alias("fact_count"), F.sum("netamountlocal").cast(MONEY_TOTAL).alias("fact_total"))
    ledger = w.stage_transactions.groupBy(F.col("currency_code").alias("_lc")).agg(
        F.count(F.lit(1)).alias("ledger_count"), F.sum("net_amount_local").cast(MONEY_TOTAL).alias("ledger_total"))
    joined = fact.join(ledger, fact["_fc"].eqNullSafe(ledger["_lc"]), "full")
    differs = ~F.col("fact_count").eqNullSafe(F.col("ledger_count")) | ~F.col("fact_total").eqNullSafe(
        F.col("ledger_total"))
    return joined.filter(differs).select(
        F.coalesce("_fc", "_lc").alias("currency_code"), "fact_count", "ledger_count", "fact_total", "ledger_total")


def target_reconciliation(w: Warehouse) -> DataFrame:
    fact = w.fact_target.agg(F.count(F.lit(1)).alias("fn"), F.sum("targetnfigbp").cast(MONEY_TOTAL).alias("ft"))
    staged = w.stage_targets.agg(F.count(F.lit(1)).alias("sn"), F.sum("target_nfi_gbp").cast(MONEY_TOTAL).alias("st"))
    both = side_by_side(fact, staged)
    totals = both.filter(
        (F.col("fn") != F.col("sn")) | ~F.col("ft").eqNullSafe(F.col("st"))
    ).select(
        F.lit("totals").alias("issue"),
        F.concat_ws("", F.lit("fact="), F.col("fn").cast("string"), F.lit("/"), F.col("ft").cast("string"),
                    F.lit(" staged="), F.col("sn").cast("string"), F.lit("/"), F.col("st").cast("string"))
        .alias("detail"),
    )
    dups = duplicate_groups(w.fact_target, ["consultantkey", "datekey"]).select(
        F.lit("duplicate").alias("issue"),
        F.concat(F.col("consultantkey").cast("string"), F.lit("/"), F.col("datekey").cast("string")).alias("detail"),
    )
    return totals.unionByName(dups)


# Every named check with its severity, in report order.
CHECKS: dict[str, tuple[str, Callable[[Warehouse], DataFrame]]] = {
    "check_fee_positive": (WARN, fee_positive_failures),
    "check_fee_present": (WARN, fee_present_failures),
    "check_offer_has_interview": (WARN, offer_has_interview_failures),
    "check_placed_has_offer": (WARN, placed_has_offer_failures),
    "check_discipline_present": (WARN, discipline_present_failures),
    "check_salary_parsed": (WARN, salary_parsed_failures),
    "check_status_codes_known": (WARN, status_code_failures),
    "check_credit_note_has_placement": (WARN, credit_note_placement_failures),
    "check_fx_unique": (ERROR, fx_unique_failures),
    "check_fx_coverage": (ERROR, fx_coverage_failures),
    "check_access_coverage": (ERROR, access_coverage_failures),
    "check_merge_targets": (ERROR, merge_target_failures),
    "reconcile_applications": (ERROR, application_reconciliation),
    "reconcile_application_lines": (ERROR, application_line_reconciliation),
    "reconcile_placements": (ERROR, placement_reconciliation),
    "reconcile_fees": (ERROR, fee_reconciliation),
    "reconcile_targets": (ERROR, target_reconciliation),
}


def gate(w: Warehouse) -> DataFrame:
    """One row per check: check_name, severity, failures, passed, publish_allowed."""
    rows = None
    for name, (severity, check) in CHECKS.items():
        counted = check(w).agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(name).alias("check_name"), F.lit(severity).alias("severity"), "failures")
        rows = counted if rows is None else rows.unionByName(counted)
    # Seventeen rows: a single window partition is the simplest way to share the decision.
    everything = Window.partitionBy()
    blocking = F.sum(F.when((F.col("severity") == ERROR) & (F.col("failures") > 0), 1).otherwise(0)).over(everything)
    return rows.select(
        "check_name", "severity", F.col("failures").cast("bigint"), (F.col("failures") == 0).alias("passed"),
        (blocking == 0).alias("publish_allowed"),
    )


# ------------------------------------------------------------------ declared column tests

def declared_tests(w: Warehouse) -> list[tuple[str, str, str, DataFrame, object]]:
    """(table, column, test, failing rows, how to count them) for the declared tests of staged and
    gold tables.  Row-level tests (not-null, accepted values) carry the predicate that marks a
    failing row, so all of one table's row tests can be counted in a single scan; relationship
    tests carry their count, taken per key."""
    t: list[tuple[str, str, str, DataFrame, object]] = []

    def unique(table, df, cols):
        t.append((table, ",".join(cols), "unique", duplicate_groups(df, cols), None))

    def not_null(table, df, col, where=None):
        failing = F.col(col).isNull() if where is None else (where & F.col(col).isNull())
        t.append((table, col, "not_null", check_not_null(df, col, where), (df, failing)))

    def accepted(table, df, col, values):
        failing = F.col(col).isNotNull() & ~F.col(col).isin(*values)
        t.append((table, col, "accepted_values", check_accepted_values(df, col, values), (df, failing)))

    def rel(table, df, col, parent_name, parent, key, where=None):
        t.append((table, col, f"relationships:{parent_name}.{key}", check_relationship(df, col, parent, key, where),
                  count_without_parent(df, col, parent, key, where)))

    # staged
    for name, key, present in (("stage_users", "user_id", ("first_name", "last_name", "email", "start_date")),
                               ("stage_companies", "company_id", ("client_name", "created_at"))):
        unique(name, getattr(w, name), [key])
        for c in (key, *present):
            not_null(name, getattr(w, name), c)
    unique("stage_job_orders", w.stage_job_orders, ["joborder_id"])
    not_null("stage_job_orders", w.stage_job_orders, "joborder_id")
    accepted("stage_job_orders", w.stage_job_orders, "job_status", ["Active", "Full", "Closed", "OnHold"])
    accepted("stage_job_orders", w.stage_job_orders, "work_arrangement", ["Hybrid", "Office", "Remote"])
    unique("stage_candidates", w.stage_candidates, ["candidate_id"])
    not_null("stage_candidates", w.stage_candidates, "candidate_id")
    unique("stage_status_history", w.stage_status_history, ["status_history_id"])
    for c in ("candidate_id", "joborder_id", "event_at", "status_to_code"):
        not_null("stage_status_history", w.stage_status_history, c)
    rel("stage_status_history", w.stage_status_history, "candidate_id", "stage_candidates", w.stage_candidates,
        "candidate_id")
    rel("stage_status_history", w.stage_status_history, "joborder_id", "stage_job_orders", w.stage_job_orders,
        "joborder_id")
    unique("stage_placements", w.stage_placements, ["placement_ref"])
    for c in ("placement_ref", "placed_date", "salary", "currency_code"):
        not_null("stage_placements", w.stage_placements, c)
    accepted("stage_placements", w.stage_placements, "currency_code",
             ["GBP", "EUR", "USD", "CHF", "HKD", "SGD", "MYR"])
    unique("stage_transactions", w.stage_transactions, ["document_no"])
    for c in ("document_no", "document_date", "net_amount_local", "currency_code"):
        not_null("stage_transactions", w.stage_transactions, c)
    accepted("stage_transactions", w.stage_transactions, "document_type", ["INV", "CRN"])
    rel("stage_transactions", w.stage_transactions, "placement_ref", "stage_placements", w.stage_placements,
        "placement_ref")
    unique("stage_targets", w.stage_targets, ["user_id", "target_month"])
    not_null("stage_targets", w.stage_targets, "target_nfi_gbp")
    unique("stage_fx_rates", w.stage_fx_rates, ["rate_date", "currency_code"])
    not_null("stage_fx_rates", w.stage_fx_rates, "rate_per_gbp")
    unique("stage_bank_holidays", w.stage_bank_holidays, ["division", "holiday_date"])
    not_null("sec_user_team", w.sec_user_team, "email")
    not_null("sec_user_team", w.sec_user_team, "team")
    # gold: keys unique and present
    for name, key in (("dim_date", "datekey"), ("dim_office", "officekey"), ("dim_industry", "industrykey"),
                      ("dim_discipline", "disciplinekey"), ("dim_consultant", "consultantkey"),
                      ("dim_client", "clientkey"), ("dim_vacancy", "vacancykey"), ("dim_stage", "stagekey"),
                      ("fact_application_line", "applicationlineid"), ("fact_placement", "placement_ref"),
                      ("fact_fee_transaction", "document_no")):
        df = getattr(w, name)
        unique(name, df, [key])
        not_null(name, df, key)
    unique("fact_application", w.fact_application, ["candidate_id", "joborder_id"])
    unique("fx_rate_monthly", w.fx_rate_monthly, ["month_start_date", "currency_code"])
    accepted("dim_stage", w.dim_stage, "stage_type", ["Start", "Pre-funnel", "Progress", "Exit"])
    # gold: every fact key points at a dimension member
    dims = {
        "vacancykey": ("dim_vacancy", w.dim_vacancy), "industrykey": ("dim_industry", w.dim_industry),
        "disciplinekey": ("dim_discipline", w.dim_discipline), "consultantkey": ("dim_consultant", w.dim_consultant),
        "officekey": ("dim_office", w.dim_office), "clientkey": ("dim_client", w.dim_client),
    }
    for fact in ("fact_application", "fact_application_line", "fact_placement", "fact_fee_transaction"):
        df = getattr(w, fact)
        for key, (dname, dim) in dims.items():
            not_null(fact, df, key)
            rel(fact, df, key, dname, dim, key)
    for key in ("consultantkey", "officekey"):
        rel("fact_target", w.fact_target, key, dims[key][0], dims[key][1], key)
    rel("fact_application", w.fact_application, "submitteddatekey", "dim_date", w.dim_date, "datekey")
    rel("fact_application", w.fact_application, "currentstagekey", "dim_stage", w.dim_stage, "stagekey")
    rel("fact_application_line", w.fact_application_line, "statustokey", "dim_stage", w.dim_stage, "stagekey")
    rel("fact_application_line", w.fact_application_line, "statusfromkey", "dim_stage", w.dim_stage, "stagekey")
    rel("fact_application_line", w.fact_application_line, "eventdatekey", "dim_date", w.dim_date, "datekey")
    rel("fact_placement", w.fact_placement, "placeddatekey", "dim_date", w.dim_date, "datekey")
    rel("fact_fee_transaction", w.fact_fee_transaction, "documentdatekey", "dim_date", w.dim_date, "datekey")
    rel("fact_fee_transaction", w.fact_fee_transaction, "originalinvoicedatekey", "dim_date", w.dim_date, "datekey")
    rel("fact_fee_transaction", w.fact_fee_transaction, "placement_ref", "fact_placement", w.fact_placement,
        "placement_ref", F.col("candidate_id").isNotNull())
    rel("fact_target", w.fact_target, "datekey", "dim_date", w.dim_date, "datekey")
    not_null("fact_fee_transaction", w.fact_fee_transaction, "netamountgbp")
    return t


def run_declared_tests(w: Warehouse) -> DataFrame:
    """Failure counts of every declared test: one aggregate per table for the row-level tests,
    one query per uniqueness or relationship test, all unioned into a single plan."""
    parts: list[DataFrame] = []
    row_tests: dict[int, tuple[DataFrame, list]] = {}
    for table, column, test, failing, counting in declared_tests(w):
        if isinstance(counting, tuple):
            df, cond = counting
            row_tests.setdefault(id(df), (df, []))[1].append((table, column, test, cond))
            continue
        counted = count_of(failing, "failures") if counting is None else counting
        parts.append(counted.select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(test).alias("test"),
            F.col("failures").cast("bigint")))
    for df, tests in row_tests.values():
        sums = df.agg(*[F.sum(F.when(cond, 1).otherwise(0)).cast("bigint").alias(f"_t{i}")
                        for i, (_, _, _, cond) in enumerate(tests)])
        labels = F.array(*[F.struct(F.lit(tb).alias("table_name"), F.lit(c).alias("column_name"),
                                    F.lit(tt).alias("test"), F.coalesce(F.col(f"_t{i}"), F.lit(0)).alias("failures"))
                           for i, (tb, c, tt, _) in enumerate(tests)])
        parts.append(sums.select(F.inline(labels)))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.withColumn("passed", F.col("failures") == 0)


# ------------------------------------------------------------------ query entry points

def _run(spark: SparkSession, source_dir: str, fn) -> DataFrame:
    return fn(Warehouse.open(spark, source_dir))


def check_fee_positive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Placements whose fee percentage is zero or negative (warn)."""
    return _run(spark, source_dir, fee_positive_failures)


def check_fee_present(spark: SparkSession, source_dir: str) -> DataFrame:
    """Placements with no fee percentage (warn)."""
    return _run(spark, source_dir, fee_present_failures)


def check_offer_has_interview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applications with an offer but no interview (warn)."""
    return _run(spark, source_dir, offer_has_interview_failures)


def check_placed_has_offer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applications placed without an offer (warn)."""
    return _run(spark, source_dir, placed_has_offer_failures)


def check_fx_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month and currency pairs with more than one monthly rate (error)."""
    return _run(spark, source_dir, fx_unique_failures)


def check_fx_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finance documents without a monthly rate for their currency and month (error)."""
    return _run(spark, source_dir, fx_coverage_failures)


def check_access_coverage(spark: SparkSession, source_dir: str, email: str | None = None) -> DataFrame:
    """Teams an executive's access list misses (error); defaults to the CRM's first user."""
    return access_coverage_failures(Warehouse.open(spark, source_dir), email)


def check_merge_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duplicates merged into a missing or itself merged record (error)."""
    return _run(spark, source_dir, merge_target_failures)


def check_credit_note_has_placement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finance documents whose placement reference is unknown (warn)."""
    return _run(spark, source_dir, credit_note_placement_failures)


def check_discipline_present(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vacancies with no discipline (warn)."""
    return _run(spark, source_dir, discipline_present_failures)


def check_salary_parsed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vacancies whose salary text holds no number (warn)."""
    return _run(spark, source_dir, salary_parsed_failures)


def check_status_codes_known(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status changes to a code missing from the status list (warn)."""
    return _run(spark, source_dir, status_code_failures)


def reconcile_applications(spark: SparkSession, source_dir: str) -> DataFrame:
    """Application snapshot rows against distinct staged candidate-vacancy pairs (error)."""
    return _run(spark, source_dir, application_reconciliation)


def reconcile_application_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status-change facts against the staged log, and lines without a header (error)."""
    return _run(spark, source_dir, application_line_reconciliation)


def reconcile_placements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Placement fact row count against staged placements (error)."""
    return _run(spark, source_dir, placement_reconciliation)


def reconcile_fees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fee fact against the finance ledger per currency, to the penny (error)."""
    return _run(spark, source_dir, fee_reconciliation)


def reconcile_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Target fact totals and grain against staged targets (error)."""
    return _run(spark, source_dir, target_reconciliation)


def quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every named check with severity, failures and the publishing decision."""
    return _run(spark, source_dir, gate)


def schema_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared uniqueness, not-null, accepted-value and relationship tests of staged and gold tables.

    Every table is read by several tests, so each is built and stored once first."""
    return run_declared_tests(Warehouse.open(spark, source_dir, materialize_tables=True).warm())

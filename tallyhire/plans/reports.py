"""Report queries over the star schema.

Every report aggregates each fact on its own (first by key, then by labels)
and sets results from different facts side by side with `drill_across`;
facts are never joined to each other.  Ratios are computed from the
aggregated numerators and denominators of the row's own group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhire.functions import date_from_key
from tallyhire.operators.combine import Agg, aggregate_by_labels, drill_across, global_totals, partial_by, finish
from tallyhire.plans.measures import funnel_metric, funnel_metric_name, ratio_column
from tallyhire.plans.security import default_executive_email, secure_fact, visible_consultants
from tallyhire.plans.warehouse import Warehouse

INCOME = Agg("income", "money", "netamountgbp")
TARGET = Agg("target_income", "money", "targetnfigbp")
PLACEMENTS = Agg("placements", "count")
FALL_OFFS = Agg("fall_offs", "sum", "isfalloff")
CVS = Agg("cvs_sent", "count")
AVG_DAYS_TO_FILL = Agg("avg_days_to_fill", "avg", "daystofill")


# ------------------------------------------------------------------ headline figures

def kpi_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Income, placements, CV-to-interview rate, income against target and average days to fill."""
    w = Warehouse.open(spark, source_dir)
    totals = global_totals([
        (w.fact_fee_transaction, [INCOME]),
        (w.fact_placement, [PLACEMENTS, AVG_DAYS_TO_FILL]),
        (w.fact_application, [Agg("_cvs", "count"), Agg("_reached_interview", "sum", "reachedinterview")]),
        (w.fact_target, [TARGET]),
    ])
    return totals.select(
        "income",
        "placements",
        ratio_column("_reached_interview", "_cvs").alias("cv_to_interview_pct"),
        "target_income",
        ratio_column("income", "target_income").alias("income_vs_target_pct"),
        "avg_days_to_fill",
    )


def kpi_team(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team-page headline: income, income against target, fall-off rate."""
    w = Warehouse.open(spark, source_dir)
    totals = global_totals([
        (w.fact_fee_transaction, [INCOME]),
        (w.fact_placement, [PLACEMENTS, FALL_OFFS]),
        (w.fact_target, [TARGET]),
    ])
    return totals.select(
        "income",
        ratio_column("income", "target_income").alias("income_vs_target_pct"),
        ratio_column("fall_offs", "placements").alias("fall_off_rate"),
    )


def funnel_steps(spark: SparkSession, source_dir: str) -> DataFrame:
    """The funnel as four rows: CVs sent, reached interview, reached offer, placements (finance count)."""
    w = Warehouse.open(spark, source_dir)
    t = global_totals([
        (w.fact_application, [CVS, Agg("reached_interview", "sum", "reachedinterview"),
                              Agg("reached_offer", "sum", "reachedoffer")]),
        (w.fact_placement, [PLACEMENTS]),
    ])
    def step(name, order, col):
        return F.struct(F.lit(name).alias("step"), F.lit(order).alias("step_order"),
                        F.col(col).cast("bigint").alias("value"))

    steps = F.array(
        step("CVs Sent", 1, "cvs_sent"),
        step("Reached Interview", 2, "reached_interview"),
        step("Reached Offer", 3, "reached_offer"),
        step("Placements", 4, "placements"),
    )
    return t.select(F.inline(steps)).select(
        "step", F.col("step_order").cast("int"), F.col("value").cast("bigint")
    )


# ------------------------------------------------------------------ funnel metric by attribute

def _metric_by(w: Warehouse, dim: DataFrame, fact_key: str, dim_key: str, labels: list[str],
               metric: int) -> DataFrame:
    value = funnel_metric(metric, "value")
    out = aggregate_by_labels(w.fact_application, fact_key, dim, dim_key, labels, [value, Agg("_cvs", "count")])
    return out.select(
        *labels,
        F.lit(funnel_metric_name(metric)).alias("metric_name"),
        F.col("value").cast("bigint").alias("value"),
        ratio_column("value", "_cvs").alias("pct_of_cvs"),
    )


def metric_over_time(spark: SparkSession, source_dir: str, metric: int = 0) -> DataFrame:
    """The selected funnel metric by fiscal year, quarter and period of CV submission."""
    w = Warehouse.open(spark, source_dir)
    return _metric_by(w, w.dim_date, "submitteddatekey", "datekey",
                      ["fiscal_year", "fiscal_quarter_number", "fiscal_period_number"], metric)


def metric_by_team(spark: SparkSession, source_dir: str, metric: int = 0) -> DataFrame:
    """The selected funnel metric by office, team and consultant (the vacancy's recruiter)."""
    w = Warehouse.open(spark, source_dir)
    return _metric_by(w, w.dim_consultant, "consultantkey", "consultantkey",
                      ["consultant_office", "team", "consultant_name"], metric)


def metric_by_industry(spark: SparkSession, source_dir: str, metric: int = 0) -> DataFrame:
    """The selected funnel metric by client industry and sub-sector."""
    w = Warehouse.open(spark, source_dir)
    return _metric_by(w, w.dim_industry, "industrykey", "industrykey", ["industry", "sub_sector"], metric)


def metric_by_discipline(spark: SparkSession, source_dir: str, metric: int = 0) -> DataFrame:
    """The selected funnel metric by discipline, largest first."""
    w = Warehouse.open(spark, source_dir)
    out = _metric_by(w, w.dim_discipline, "disciplinekey", "disciplinekey", ["discipline"], metric)
    return out.orderBy(F.desc_nulls_last("value"), F.asc_nulls_last("discipline"))


def metric_by_work_arrangement(spark: SparkSession, source_dir: str, metric: int = 0) -> DataFrame:
    """The selected funnel metric by work arrangement, largest first."""
    w = Warehouse.open(spark, source_dir)
    out = _metric_by(w, w.dim_vacancy, "vacancykey", "vacancykey", ["work_arrangement"], metric)
    return out.orderBy(F.desc_nulls_last("value"), F.asc_nulls_last("work_arrangement"))


# ------------------------------------------------------------------ income against target

def income_vs_target_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Income (by document date) beside target (by target month) per fiscal year and period."""
    w = Warehouse.open(spark, source_dir)
    labels = ["fiscal_year", "fiscal_period"]
    out = drill_across([
        (aggregate_by_labels(w.fact_fee_transaction, "documentdatekey", w.dim_date, "datekey", labels, [INCOME],
                             finalize=False), [INCOME]),
        (aggregate_by_labels(w.fact_target, "datekey", w.dim_date, "datekey", labels, [TARGET],
                             finalize=False), [TARGET]),
    ], labels, drop_empty=True)
    return out.select(*labels, "income", "target_income",
                      ratio_column("income", "target_income").alias("income_vs_target_pct"))


def income_vs_target_date_range(spark: SparkSession, source_dir: str, start: dt.date = dt.date(2025, 4, 1),
                                end: dt.date = dt.date(2026, 3, 31)) -> DataFrame:
    """Income and target inside an inclusive date range; a target counts when its first-of-month is inside."""
    w = Warehouse.open(spark, source_dir)
    lo, hi = _key(start), _key(end)
    fees = w.fact_fee_transaction.filter(F.col("documentdatekey").between(lo, hi))
    targets = w.fact_target.filter(F.col("datekey").between(lo, hi))
    t = global_totals([(fees, [INCOME]), (targets, [TARGET])])
    return t.select("income", "target_income", ratio_column("income", "target_income").alias("income_vs_target_pct"))


def _key(d: dt.date) -> int:
    return d.year * 10000 + d.month * 100 + d.day


def ledger_vs_attributed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Income per fiscal year by document date and by original invoice date (same grand total)."""
    w = Warehouse.open(spark, source_dir)
    ledger = Agg("ledger_income", "money", "netamountgbp")
    attributed = Agg("attributed_income", "money", "netamountgbp")
    fees = w.fact_fee_transaction
    out = drill_across([
        (aggregate_by_labels(fees, "documentdatekey", w.dim_date, "datekey", ["fiscal_year"], [ledger],
                             finalize=False), [ledger]),
        (aggregate_by_labels(fees, "originalinvoicedatekey", w.dim_date, "datekey", ["fiscal_year"], [attributed],
                             finalize=False), [attributed]),
    ], ["fiscal_year"], drop_empty=True)
    return out


def income_target_by_industry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Income by client industry; targets relate to no industry, so their overall total repeats on each row."""
    w = Warehouse.open(spark, source_dir)
    income = aggregate_by_labels(w.fact_fee_transaction, "industrykey", w.dim_industry, "industrykey",
                                 ["industry"], [INCOME], finalize=False)
    total = w.fact_target.agg(F.sum("targetnfigbp").alias("target_income")).withColumn("_total_row", F.lit(True))
    rows = income.withColumn("_total_row", F.lit(False)).unionByName(total, allowMissingColumns=True)
    # The result has one row per industry label (a bounded code list), so one window partition is fine.
    everywhere = Window.partitionBy()
    out = rows.withColumn("target_income", F.max("target_income").over(everywhere)).filter(~F.col("_total_row"))
    out = out.select("industry", F.col("income").cast("decimal(28,2)").alias("income"),
                     F.col("target_income").cast("decimal(28,2)").alias("target_income"))
    return out.withColumn("income_vs_target_pct", ratio_column("income", "target_income"))


# ------------------------------------------------------------------ consultants and teams

def _scorecard(w: Warehouse, fees: DataFrame, targets: DataFrame, placements: DataFrame) -> DataFrame:
    labels = ["consultant_name", "team"]
    dim = w.dim_consultant
    out = drill_across([
        (aggregate_by_labels(fees, "consultantkey", dim, "consultantkey", labels, [INCOME], finalize=False), [INCOME]),
        (aggregate_by_labels(targets, "consultantkey", dim, "consultantkey", labels, [TARGET], finalize=False), [TARGET]),
        (aggregate_by_labels(placements, "consultantkey", dim, "consultantkey", labels, [PLACEMENTS, FALL_OFFS],
                             finalize=False), [PLACEMENTS, FALL_OFFS]),
    ], labels, drop_empty=True)
    return out.select(
        *labels, "income", "target_income",
        ratio_column("income", "target_income").alias("income_vs_target_pct"),
        "placements",
        ratio_column("fall_offs", "placements").alias("fall_off_rate"),
    )


def consultant_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per consultant and team: income, target, attainment, placements and fall-off rate."""
    w = Warehouse.open(spark, source_dir)
    return _scorecard(w, w.fact_fee_transaction, w.fact_target, w.fact_placement)


def secured_consultant_scorecard(spark: SparkSession, source_dir: str, email: str | None = None) -> DataFrame:
    """The consultant scorecard as `email` may see it under team-based row-level security.

    Without an email, the firm's head (CRM user 1) is used.
    """
    w = Warehouse.open(spark, source_dir)
    who = default_executive_email(w) if email is None else email
    visible = visible_consultants(w.dim_consultant, w.sec_user_team, who)
    return _scorecard(
        w,
        secure_fact(w.fact_fee_transaction, visible),
        secure_fact(w.fact_target, visible),
        secure_fact(w.fact_placement, visible),
    )


def days_to_fill_by_team(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average days from vacancy creation to first offer by the credited consultant's team."""
    w = Warehouse.open(spark, source_dir)
    return aggregate_by_labels(w.fact_placement, "consultantkey", w.dim_consultant, "consultantkey", ["team"],
                               [AVG_DAYS_TO_FILL, PLACEMENTS])


def slicer_members(spark: SparkSession, source_dir: str, start: dt.date | None = None,
                   end: dt.date | None = None) -> DataFrame:
    """Consultants a slicer offers: those with CVs sent (optionally inside a submission date range)."""
    w = Warehouse.open(spark, source_dir)
    apps = w.fact_application
    if start is not None or end is not None:
        lo = _key(start) if start is not None else 0
        hi = _key(end) if end is not None else 99991231
        apps = apps.filter(F.col("submitteddatekey").between(lo, hi))
    out = aggregate_by_labels(apps, "consultantkey", w.dim_consultant, "consultantkey", ["team", "consultant_name"],
                              [CVS])
    return out.filter(F.col("cvs_sent") > 0)


def consultant_monthly_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per consultant and calendar month: CVs sent, interviews, placements, income and target,
    each from its own fact and dated by that fact's own date."""
    w = Warehouse.open(spark, source_dir)

    def month_of(key_col: str):
        k = F.col(key_col)
        return F.when(k > 0, F.make_date((k / 10000).cast("int"), (k / 100).cast("int") % 100, F.lit(1)))

    def part(fact, key_col, aggs):
        dated = fact.filter(F.col(key_col) > 0)
        return partial_by(dated, [F.col("consultantkey"), month_of(key_col).alias("month_start")], aggs), aggs

    reached = Agg("reached_interview", "sum", "reachedinterview")
    target = Agg("target", "money", "targetnfigbp")
    return drill_across([
        part(w.fact_application, "submitteddatekey", [CVS, reached]),
        part(w.fact_placement, "placeddatekey", [PLACEMENTS]),
        part(w.fact_fee_transaction, "documentdatekey", [INCOME]),
        part(w.fact_target, "datekey", [target]),
    ], ["consultantkey", "month_start"], drop_empty=True)


# ------------------------------------------------------------------ offices, clients, placements

def income_by_office(spark: SparkSession, source_dir: str) -> DataFrame:
    """Income per office of the placement behind each document, largest first."""
    w = Warehouse.open(spark, source_dir)
    out = aggregate_by_labels(w.fact_fee_transaction, "officekey", w.dim_office, "officekey",
                              ["office_name", "region"], [INCOME])
    return out.orderBy(F.desc_nulls_last("income"), F.asc_nulls_last("office_name"))


def top_clients(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The n clients with the highest income, with their placement counts."""
    w = Warehouse.open(spark, source_dir)
    aligned = drill_across([
        (partial_by(w.fact_fee_transaction, ["clientkey"], [INCOME]), [INCOME]),
        (partial_by(w.fact_placement, ["clientkey"], [PLACEMENTS]), [PLACEMENTS]),
    ], ["clientkey"])
    top = aligned.filter(F.col("income").isNotNull()).orderBy(F.desc("income"), F.asc("clientkey")).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("income"), F.asc("clientkey"))).cast("int"))
    # The client dimension grows with the data; the n ranked rows are what gets broadcast.
    names = w.dim_client.join(F.broadcast(ranked.select("clientkey")), "clientkey", "left_semi").select("clientkey", "client_name")
    return ranked.join(F.broadcast(names), "clientkey", "left").select("rank", "clientkey", "client_name", "income", "placements").orderBy("rank")


def placement_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Placement-level listing with client, consultant, placed date, booked fee in GBP and fall-off."""
    w = Warehouse.open(spark, source_dir)
    p = w.fact_placement
    clients = w.dim_client.select(F.col("clientkey").alias("_ck"), "client_name")
    consultants = w.dim_consultant.select(F.col("consultantkey").alias("_uk"), "consultant_name")
    out = p.join(clients, p["clientkey"] == clients["_ck"], "left").join(
        consultants, p["consultantkey"] == consultants["_uk"], "left")
    return out.select("placement_ref", "client_name", "consultant_name",
                      date_from_key(F.col("placeddatekey")).alias("placed_date"),
                      "bookedfeegbp", "isfalloff", "weeksworked")


def time_to_offer_by_arrangement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean days from vacancy creation to first offer for placed candidates, by work arrangement."""
    w = Warehouse.open(spark, source_dir)
    out = aggregate_by_labels(w.fact_placement, "vacancykey", w.dim_vacancy, "vacancykey", ["work_arrangement"],
                              [PLACEMENTS, Agg("avg_days_to_offer", "avg", "daystofill")])
    return out


# ------------------------------------------------------------------ stages

def stage_bottleneck(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average days spent in each funnel stage before leaving it (joined on the stage left)."""
    w = Warehouse.open(spark, source_dir)
    return aggregate_by_labels(w.fact_application_line, "statusfromkey", w.dim_stage, "stagekey", ["funnel_stage"],
                               [Agg("avg_days_in_stage", "avg", "daysinpreviousstage")])


def stage_transition_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Moves between funnel stages with the lower median of days in the stage left.

    The median is exact without holding a group's values in one task: lines are
    counted per (from, to, days) first, and a running count over the distinct
    day values of each pair finds the median position.
    """
    w = Warehouse.open(spark, source_dir)
    stages = w.dim_stage
    frm = stages.select(F.col("stagekey").alias("_fk"), F.col("funnel_stage").alias("from_stage"))
    to = stages.select(F.col("stagekey").alias("_tk"), F.col("funnel_stage").alias("to_stage"))
    per_key = w.fact_application_line.groupBy("statusfromkey", "statustokey", "daysinpreviousstage").agg(
        F.count(F.lit(1)).alias("_n"))
    labelled = (
        per_key.join(F.broadcast(frm), per_key["statusfromkey"] == frm["_fk"], "left")
        .join(F.broadcast(to), per_key["statustokey"] == to["_tk"], "left")
        .groupBy("from_stage", "to_stage", "daysinpreviousstage").agg(F.sum("_n").alias("_n"))
    )
    pair = Window.partitionBy("from_stage", "to_stage")
    ordered = pair.orderBy(F.col("daysinpreviousstage").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    valued = F.col("daysinpreviousstage").isNotNull()
    s = (
        labelled
        .withColumn("_transitions", F.sum("_n").over(pair))
        .withColumn("_valued", F.sum(F.when(valued, F.col("_n")).otherwise(0)).over(pair))
        .withColumn("_cum", F.sum(F.when(valued, F.col("_n")).otherwise(0)).over(ordered))
        .withColumn("_target", F.floor((F.col("_valued") - 1) / 2) + 1)
    )
    return s.groupBy("from_stage", "to_stage").agg(
        F.max("_transitions").cast("bigint").alias("transitions"),
        F.min(F.when(valued & (F.col("_cum") >= F.col("_target")), F.col("daysinpreviousstage"))).cast("int")
        .alias("median_days"),
    )


# ------------------------------------------------------------------ drill-through and roll-up

APPLICATION_DETAIL_LABELS = [
    "job_title", "job_status", "work_arrangement", "expected_start_date", "discipline", "client_name",
    "industry", "sub_sector", "can_relocate", "consultant_name", "team", "consultant_office",
]


def application_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drill-through table of funnel counts and average stage durations by vacancy, client,
    candidate and consultant attributes (no application id is shown)."""
    return drill_through(Warehouse.open(spark, source_dir))


def drill_through(w: Warehouse, filters=None, metric: int | None = None) -> DataFrame:
    """The application detail table under slicer filters carried from a summary visual.

    filters: {'dimension.column': values} as in star queries, applied to the application
    snapshot through its relationships.  metric: keep only rows where that funnel metric
    (0-5) is above zero.
    """
    from tallyhire.plans.star import filtered_fact

    apps = filtered_fact(w, "fact_application", filters or {})
    aggs = [
        Agg("reached_interview", "sum", "reachedinterview"), Agg("reached_offer", "sum", "reachedoffer"),
        Agg("placed", "sum", "isplaced"), Agg("did_not_progress", "sum", "isexited"), Agg("open", "sum", "isopen"),
        Agg("avg_days_to_interview", "avg", "daystointerview"), Agg("avg_days_to_offer", "avg", "daystooffer"),
        Agg("avg_days_to_placed", "avg", "daystoplaced"),
    ]
    keys = ["vacancykey", "clientkey", "industrykey", "disciplinekey", "consultantkey", "can_relocate"]
    per_keys = partial_by(apps, keys, aggs)
    v = w.dim_vacancy.select(F.col("vacancykey").alias("_vk"), "job_title", "job_status", "work_arrangement",
                             "expected_start_date")
    d = w.dim_discipline.select(F.col("disciplinekey").alias("_dk"), "discipline")
    c = w.dim_client.select(F.col("clientkey").alias("_ck"), "client_name")
    i = w.dim_industry.select(F.col("industrykey").alias("_ik"), "industry", "sub_sector")
    u = w.dim_consultant.select(F.col("consultantkey").alias("_uk"), "consultant_name", "team", "consultant_office")
    joined = (
        per_keys.join(v, per_keys["vacancykey"] == v["_vk"], "left")
        .join(F.broadcast(d), per_keys["disciplinekey"] == d["_dk"], "left")
        .join(c, per_keys["clientkey"] == c["_ck"], "left")
        .join(F.broadcast(i), per_keys["industrykey"] == i["_ik"], "left")
        .join(u, per_keys["consultantkey"] == u["_uk"], "left")
    )
    merged = joined.groupBy(*APPLICATION_DETAIL_LABELS).agg(*[col for a in aggs for col in a.merge()])
    out = finish(merged, APPLICATION_DETAIL_LABELS, aggs)
    if metric is not None and metric in range(1, 6):
        column = ("reached_interview", "reached_offer", "placed", "did_not_progress", "open")[metric - 1]
        out = out.filter(F.col(column) > 0)
    return out


def metric_rollup_fiscal(spark: SparkSession, source_dir: str) -> DataFrame:
    """CVs sent and CV-to-interview rate at every level of the fiscal hierarchy with subtotals."""
    w = Warehouse.open(spark, source_dir)
    per_key = partial_by(w.fact_application, [F.col("submitteddatekey").alias("_k")],
                         [CVS, Agg("reached_interview", "sum", "reachedinterview")])
    dates = w.dim_date.select(F.col("datekey").alias("_dk"), "fiscal_year", "fiscal_quarter", "fiscal_period")
    joined = per_key.join(F.broadcast(dates), per_key["_k"] == dates["_dk"], "left")
    rolled = joined.rollup("fiscal_year", "fiscal_quarter", "fiscal_period").agg(
        F.sum("cvs_sent").cast("bigint").alias("cvs_sent"),
        F.sum("reached_interview").cast("bigint").alias("reached_interview"),
        F.grouping_id().alias("_gid"),
    )
    level = (F.lit(3) - F.bit_count(F.col("_gid"))).cast("int")
    return rolled.select(
        level.alias("level"), "fiscal_year", "fiscal_quarter", "fiscal_period", "cvs_sent", "reached_interview",
        ratio_column("reached_interview", "cvs_sent").alias("cv_to_interview_pct"),
    )


def booked_fee_by_discipline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booked fee and salary in GBP by vacancy discipline, with the average fee percentage taken
    as booked fee over salary (not a mean of per-placement percentages), largest fee first."""
    from tallyhire.plans.star import star_measures

    out = star_measures(Warehouse.open(spark, source_dir), ["Placements", "Booked Fee", "Salary GBP", "Avg Fee %"],
                        ["discipline.discipline"])
    return out.orderBy(F.desc_nulls_last("booked_fee"), F.asc_nulls_last("discipline"))


def conversion_by_team(spark: SparkSession, source_dir: str) -> DataFrame:
    """Funnel conversion by the recruiter's team: CVs sent, CV-to-interview, interview-to-offer
    and offer-to-placed rates, each recomputed from the team's own counts."""
    from tallyhire.plans.star import star_measures

    return star_measures(Warehouse.open(spark, source_dir),
                         ["CVs Sent", "CV to Interview %", "Interview to Offer %", "Offer to Placed %"],
                         ["consultant.team"])

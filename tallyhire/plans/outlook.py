"""Management analyses: money lost between systems, income to come, and fair comparisons over time."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhire.functions import date_from_key
from tallyhire.functions.money import MONEY_TOTAL
from tallyhire.operators.combine import Agg, drill_across
from tallyhire.plans.analyses import AS_OF, rebate_percent
from tallyhire.plans.measures import ratio_column
from tallyhire.plans.staging import INVOICE
from tallyhire.plans.warehouse import Warehouse


# ------------------------------------------------------------------ CRM against finance

def revenue_leakage(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Money lost between CRM and finance, one row per problem."""
    return find_leakage(Warehouse.open(spark, source_dir), as_of)


def find_leakage(w: Warehouse, as_of: dt.date = AS_OF, invoice_days: int = 7, credit_days: int = 21) -> DataFrame:
    """Problems between CRM and finance, one row each, with the local amount at stake.

    A placement is unknown to finance or to the CRM, has no invoice `invoice_days` after its
    start, is invoiced at another amount than its booked fee, or has no credit note
    `credit_days` after a hire left inside the guarantee.
    """
    pair = ["candidate_id", "joborder_id"]
    placed = w.fact_application.where("isplaced = 1").select(*pair)
    unknown = placed.join(w.fact_placement.select(*pair), pair, "left_anti").select(
        F.lit("not_in_finance").alias("issue"), *pair, F.lit(None).cast("string").alias("placement_ref"),
        F.lit(None).cast(MONEY_TOTAL).alias("amount_local"))

    invoice = F.col("document_type") == INVOICE
    documents = w.fact_fee_transaction.groupBy("placement_ref").agg(
        F.count_if(invoice).alias("_invoices"), F.count_if(~invoice).alias("_credits"),
        F.sum(F.when(invoice, F.col("netamountlocal"))).alias("_invoiced"))
    p = (w.fact_placement.join(placed.withColumn("_in_crm", F.lit(True)), pair, "left")
         .join(documents, "placement_ref", "left"))
    fee = F.col("bookedfeelocal")
    due = lambda key, days: date_from_key(F.col(key)) <= F.date_sub(F.lit(as_of), days)
    none = lambda count: F.coalesce(F.col(count), F.lit(0)) == 0
    owed = F.when(F.col("isfalloff") == 1, rebate_percent()).otherwise(F.lit(0))

    def problem(name: str, found: Column, amount: Column) -> Column:
        return F.when(found, F.struct(F.lit(name).alias("issue"), amount.cast(MONEY_TOTAL).alias("amount_local")))

    problems = F.array_compact(F.array(
        problem("not_in_crm", F.col("_in_crm").isNull(), F.lit(None)),
        problem("not_invoiced", none("_invoices") & due("startdatekey", invoice_days), fee),
        problem("wrong_invoice", F.abs(fee - F.col("_invoiced")) > F.lit("0.01").cast("decimal(3,2)"), fee - F.col("_invoiced")),
        problem("not_credited", (owed > 0) & due("leavedatekey", credit_days) & none("_credits"), -F.round(fee * owed / 100, 2)),
    ))
    found = p.select(*pair, "placement_ref", F.inline(problems)).select("issue", *pair, "placement_ref", "amount_local")
    return unknown.unionByName(found)


# ------------------------------------------------------------------ applications

STAGE_DATES = {"Offer": "offerdatekey", "Interview": "interviewdatekey", "CV Sent": "submitteddatekey"}


def open_income_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Income to expect from open applications per discipline and furthest stage: their number, times
    the share of finished applications with that stage that were placed, times the discipline's average fee."""
    w = Warehouse.open(spark, source_dir)
    apps = w.fact_application
    reached = {stage: F.coalesce(F.col(key) != -1, F.lit(False)) for stage, key in STAGE_DATES.items()}
    furthest = F.coalesce(*[F.when(has, F.lit(stage)) for stage, has in reached.items()])
    open_ones = (apps.where("isopen = 1").groupBy("disciplinekey", furthest.alias("stage"))
                 .agg(F.count(F.lit(1)).alias("open_applications")).where("stage is not null"))

    finished = apps.where("isopen = 0").agg(*[
        F.struct(F.lit(stage).alias("stage"), F.try_divide(F.sum(F.when(has, F.col("isplaced"))).cast("double"),
                                                           F.count_if(has).cast("double")).alias("placement_rate")).alias(f"_{i}")
        for i, (stage, has) in enumerate(reached.items())])
    rates = finished.select(F.inline(F.array(*finished.columns)))

    fees = w.fact_placement.groupBy(F.col("disciplinekey").alias("_key")).agg(
        F.sum("bookedfeegbp").cast("double").alias("_sum"), F.count("bookedfeegbp").alias("_n"))
    # The disciplines are a code list, so one window partition is fine.
    everything = Window.partitionBy()
    disciplines = w.dim_discipline.join(fees, F.col("disciplinekey") == F.col("_key"), "left").select(
        "disciplinekey", "discipline", F.coalesce(
            F.try_divide(F.col("_sum"), F.col("_n")),
            F.try_divide(F.sum("_sum").over(everything), F.sum("_n").over(everything))).alias("avg_fee_gbp"))
    return (open_ones.join(F.broadcast(disciplines), "disciplinekey", "left").join(F.broadcast(rates), "stage", "left")
            .select("disciplinekey", "discipline", "stage", "open_applications", "placement_rate", "avg_fee_gbp",
                    (F.col("open_applications") * F.col("placement_rate") * F.col("avg_fee_gbp")).alias("expected_income_gbp")))


def conversion_maturity(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF,
                        days: Sequence[int] = (30, 60, 90, 180)) -> DataFrame:
    """Share of each month's CVs that reached interview, offer and placement within so many days;
    blank for months whose last CVs have not had that long by `as_of`."""
    w = Warehouse.open(spark, source_dir)
    steps = {"interview_rate": "daystointerview", "offer_rate": "daystooffer", "placed_rate": "daystoplaced"}
    month = F.trunc(date_from_key(F.col("submitteddatekey")), "month")
    cohorts = w.fact_application.where("submitteddatekey != -1").groupBy(month.alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("cvs_sent"),
        *[F.count_if(F.col(c) <= d).alias(f"{rate}_{d}") for rate, c in steps.items() for d in days])

    def row(d: int) -> Column:
        ripe = F.date_add(F.last_day("cohort_month"), d) <= F.lit(as_of)
        return F.struct(F.lit(d).alias("days"), "cvs_sent",
                        *[F.when(ripe, F.col(f"{rate}_{d}") / F.col("cvs_sent")).alias(rate) for rate in steps])

    return cohorts.select("cohort_month", F.inline(F.array(*map(row, days))))


# ------------------------------------------------------------------ consultants

def ramp_up_curve(spark: SparkSession, source_dir: str, first: dt.date = dt.date(2023, 1, 1),
                  last: dt.date = dt.date(2026, 10, 1)) -> DataFrame:
    """Placements and income per consultant-month by calendar months since joining, managers excluded.

    Months without output count; output before joining or after leaving does not.
    """
    w = Warehouse.open(spark, source_dir)
    staff = w.dim_consultant.where("consultantkey != -1 and not is_manager").select(
        "consultantkey", F.trunc("start_date", "month").alias("_joined"),
        F.greatest(F.trunc("start_date", "month"), F.lit(first)).alias("_from"),
        F.least(F.trunc("leave_date", "month"), F.lit(last)).alias("_to")).where("_joined is not null and _from <= _to")
    tenure = F.months_between("month", "_joined").cast("int").alias("tenure_month")

    def output(fact: DataFrame, key: str, agg: Agg) -> tuple[DataFrame, list[Agg]]:
        per_month = fact.groupBy("consultantkey", F.trunc(date_from_key(F.col(key)), "month").alias("month")).agg(*agg.partial())
        own = per_month.join(staff, "consultantkey").where(F.col("month").between(F.col("_from"), F.col("_to")))
        return own.groupBy(tenure).agg(*agg.merge()), [agg]

    months = staff.select("_joined", F.explode(F.sequence("_from", "_to", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    worked = Agg("consultant_months", "count")
    out = drill_across([
        (months.groupBy(tenure).agg(*worked.partial()), [worked]),
        output(w.fact_placement, "placeddatekey", Agg("placements", "count")),
        output(w.fact_fee_transaction, "documentdatekey", Agg("income_gbp", "money", "netamountgbp")),
    ], ["tenure_month"]).fillna(0, ["placements"]).withColumn("income_gbp", F.coalesce("income_gbp", F.lit(0).cast(MONEY_TOTAL)))
    return out.withColumns({"placements_per_month": ratio_column("placements", "consultant_months"),
                            "income_per_month": ratio_column("income_gbp", "consultant_months")})


# ------------------------------------------------------------------ hierarchies

def _hierarchy_members(w: Warehouse) -> DataFrame:
    """Every dimension member with its labels from the top down: `hierarchy`, `key`, `depth`, `label_1` to `label_4`."""
    day = F.col("date")
    calendar = [F.when(F.col("datekey") == -1, F.lit("Unknown")).otherwise(label) for label in (
        F.date_format(day, "yyyy"), F.concat(F.lit("Q"), F.quarter(day)), F.date_format(day, "MMMM"), F.date_format(day, "yyyy-MM-dd"))]
    paths = {
        "calendar": (w.dim_date, "datekey", calendar),
        "team": (w.dim_consultant, "consultantkey", ["consultant_office", "team", "consultant_name"]),
        "geography": (w.dim_office, "officekey", ["region", "office_name", "city"]),
        "industry": (w.dim_industry, "industrykey", ["industry", "sub_sector"]),
        "client": (w.dim_client, "clientkey", ["client_industry", "client_sub_sector", "client_name"]),
    }
    out = None
    for name, (dim, key, labels) in paths.items():
        labels = [F.col(c) if isinstance(c, str) else c for c in labels]
        labels += [F.lit(None).cast("string")] * (4 - len(labels))
        part = dim.select(F.lit(name).alias("hierarchy"), F.col(key).cast("bigint").alias("key"),
                          *[c.alias(f"label_{i}") for i, c in enumerate(labels, 1)])
        out = part if out is None else out.unionByName(part)
    return out


HIERARCHY_DEPTH = {"calendar": 4, "team": 3, "geography": 3, "industry": 2, "client": 3}


def drill_hierarchies(spark: SparkSession, source_dir: str) -> DataFrame:
    """CVs, placements, income and target at every level of five hierarchies, the grand total included.

    Each fact is read once and reduced to its dimension keys before labels are attached.
    Targets have no industry or client: there the overall target stands on every row.
    """
    w = Warehouse.open(spark, source_dir)
    shared = {"team": "consultantkey", "geography": "officekey"}
    all_keys = {**shared, "industry": "industrykey", "client": "clientkey"}

    def per_key(fact: DataFrame, keys: dict[str, str], agg: Agg) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(h).alias("hierarchy"), F.col(k).cast("bigint").alias("key")) for h, k in keys.items()])
        values = [agg.column] if agg.column else []
        return fact.select(F.inline(pairs), *values).groupBy("hierarchy", "key").agg(*agg.partial())

    aggs = [Agg("cvs_sent", "count"), Agg("placements", "count"), Agg("income", "money", "netamountgbp"),
            Agg("target_income", "money", "targetnfigbp")]
    facts = [
        per_key(w.fact_application, {"calendar": "submitteddatekey", **all_keys}, aggs[0]),
        per_key(w.fact_placement, {"calendar": "placeddatekey", **all_keys}, aggs[1]),
        per_key(w.fact_fee_transaction, {"calendar": "documentdatekey", **all_keys}, aggs[2]),
        per_key(w.fact_target, {"calendar": "datekey", **shared}, aggs[3]),
    ]
    depth = F.element_at(F.create_map(*[F.lit(x) for item in HIERARCHY_DEPTH.items() for x in item]), F.col("hierarchy"))
    labels = [f"label_{i}" for i in range(1, 5)]
    members = _hierarchy_members(w)
    parts = []
    for fact, agg in zip(facts, aggs):
        levels = fact.join(members, ["hierarchy", "key"], "left").withColumn("level", F.explode(F.sequence(F.lit(0), depth)))
        cut = levels.withColumns({c: F.when(F.col("level") >= i, F.col(c)) for i, c in enumerate(labels, 1)})
        parts.append((cut.groupBy("hierarchy", "level", *labels).agg(*agg.merge()), [agg]))
    out = drill_across(parts, ["hierarchy", "level", *labels], drop_empty=True)

    overall = w.fact_target.agg(F.sum("targetnfigbp").cast(MONEY_TOTAL).alias("_overall")).select(
        F.explode(F.array(F.lit("industry"), F.lit("client"))).alias("hierarchy"), "_overall")
    return (out.join(F.broadcast(overall), "hierarchy", "left")
            .withColumn("target_income", F.coalesce("target_income", "_overall")).drop("_overall")
            .withColumn("income_vs_target_pct", ratio_column("income", "target_income")))

"""Analyses of how things unfold: paths through the funnel, time to fill, gaps, trends and
exchange rates by the day, and the likeliest placement of documents that have lost theirs."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhire.functions import to_money
from tallyhire.functions.calendar import date_from_key
from tallyhire.functions.money import MONEY_TOTAL
from tallyhire.operators.currency import BASE_CURRENCY, convert_to_base
from tallyhire.plans.analyses import rebate_percent
from tallyhire.plans.staging import CREDIT_NOTE
from tallyhire.plans.warehouse import Warehouse
from tallyhire.sources.workspace import materialize, new_run_dir

FIRST_MONTH, LAST_MONTH = dt.date(2023, 1, 1), dt.date(2026, 10, 1)
AS_OF = dt.date(2026, 10, 31)


# ------------------------------------------------------------------ funnel paths

def common_status_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every opening sequence of status changes: how many applications begin with it, end there,
    and the mean days it takes.

    An application's events are put in order together; the busiest vacancy is spread over its
    applications.
    """
    events = Warehouse.open(spark, source_dir).stage_status_history
    steps = events.groupBy("candidate_id", "joborder_id").agg(
        F.array_sort(F.collect_list(F.struct("event_at", "status_history_id", "status_to_code"))).alias("e"))
    codes = steps.select(F.transform("e", lambda x: x["event_at"].cast("date")).alias("day"),
                         F.transform("e", lambda x: x["status_to_code"].cast("string")).alias("code"))
    opened = codes.select("day", "code", F.posexplode("code").alias("at", "_")).select(
        F.array_join(F.slice("code", F.lit(1), F.col("at") + 1), ">").alias("path"), (F.col("at") + 1).alias("steps"),
        (F.size("code") == F.col("at") + 1).alias("whole"), F.datediff(F.col("day")[F.col("at")], F.col("day")[0]).alias("days"))
    return opened.groupBy("path", "steps").agg(F.count("*").alias("reached"), F.count_if("whole").alias("ended"), F.avg("days").alias("avg_days"))


# ------------------------------------------------------------------ time to fill

def time_to_placement_survival(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Product-limit estimate of the share of vacancies still unfilled after so many days.

    Vacancies without a placement count as unfinished up to `as_of`.  The running products go
    over counts per day, not over vacancies.
    """
    w = Warehouse.open(spark, source_dir)
    placed = w.stage_placements.where(F.col("placed_date") <= F.lit(as_of)).groupBy(F.col("joborder_id").alias("_job")).agg(
        F.min("placed_date").alias("_placed"))
    jobs = w.stage_job_orders.where(F.to_date("created_at") <= F.lit(as_of))
    days = F.greatest(F.datediff(F.coalesce("_placed", F.lit(as_of)), "created_at"), F.lit(0))
    per_day = (jobs.join(placed, jobs["joborder_id"] == placed["_job"], "left")
               .groupBy("work_arrangement", days.alias("days"))
               .agg(F.count("*").alias("n"), F.count("_placed").alias("filled")))
    arrangement = Window.partitionBy("work_arrangement")
    left = per_day.withColumn("at_risk", F.sum("n").over(arrangement.orderBy(F.desc("days")))).where("filled > 0")
    so_far = arrangement.orderBy("days")
    share = F.when(F.min(F.col("at_risk") - F.col("filled")).over(so_far) == 0, F.lit(0.0)).otherwise(
        F.exp(F.sum(F.log1p(-F.col("filled") / F.col("at_risk"))).over(so_far)))
    return left.select("work_arrangement", "days", "at_risk", "filled", share.alias("unfilled_share"))


def months_without_placement(spark: SparkSession, source_dir: str, first: dt.date = FIRST_MONTH,
                             last: dt.date = LAST_MONTH) -> DataFrame:
    """Each consultant's longest and current run of calendar months without a placement."""
    w = Warehouse.open(spark, source_dir)
    month = lambda d: F.trunc(d, "month")
    begin = F.greatest(month("start_date"), F.lit(first))
    end = F.least(month(F.coalesce("leave_date", F.lit(last))), F.lit(last))
    people = w.dim_consultant.where("consultantkey != -1 and team is not null").select(
        "consultantkey", begin.alias("begin"), end.alias("end")).where("begin <= end")
    placed = w.fact_placement.select(F.col("consultantkey").alias("_key"), month(date_from_key(F.col("placeddatekey"))).alias("_month")).distinct()
    months = people.select("consultantkey", F.explode(F.sequence("begin", "end", F.expr("interval 1 month"))).alias("month"))
    months = months.join(placed, (months["consultantkey"] == placed["_key"]) & (months["month"] == placed["_month"]), "left")
    # months up to the next placement belong to one run, which the placement before it numbers
    runs = months.withColumn("run", F.count("_month").over(Window.partitionBy("consultantkey").orderBy("month"))).groupBy("consultantkey", "run").agg(
        F.count("*").alias("months"), F.count_if(F.col("_month").isNull()).cast("int").alias("length"),
        F.min(F.when(F.col("_month").isNull(), F.col("month"))).alias("begins"))
    longest = F.max(F.struct("length", "begins"))
    return runs.groupBy("consultantkey").agg(
        F.sum("months").cast("int").alias("months"), longest["length"].alias("longest_run"), longest["begins"].alias("longest_run_start"),
        F.max_by("length", "run").alias("current_run"))


# ------------------------------------------------------------------ money

def income_at_daily_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Income per currency and month at monthly average rates and at the rate of each document's day.

    The last rate on or before a day is looked up once for each currency and day that occurs.
    """
    w = Warehouse.open(spark, source_dir)
    docs, rates = w.stage_transactions, w.stage_fx_rates
    rates = rates.groupBy("currency_code", F.col("rate_date").alias("day")).agg(F.avg("rate_per_gbp").alias("rate"))
    asked = docs.select("currency_code", F.col("document_date").alias("day")).distinct()
    known = F.last("rate", ignorenulls=True).over(Window.partitionBy("currency_code").orderBy("day"))
    daily = (rates.unionByName(asked, allowMissingColumns=True).groupBy("currency_code", "day").agg(F.max("rate").alias("rate"))
             .select(F.col("currency_code").alias("_currency"), F.col("day").alias("_day"), known.alias("_daily")))
    monthly = w.fact_fee_transaction.select(F.col("document_no").alias("_doc"), "netamountgbp")
    docs = docs.join(monthly, docs["document_no"] == monthly["_doc"]).join(
        daily, docs["currency_code"].eqNullSafe(daily["_currency"]) & docs["document_date"].eqNullSafe(daily["_day"]))
    daily_gbp = F.when(F.col("currency_code") == BASE_CURRENCY, F.col("net_amount_local")).otherwise(
        convert_to_base(F.col("net_amount_local"), F.col("_daily")))
    total = lambda c: F.sum(c).cast(MONEY_TOTAL)
    return docs.withColumn("daily", daily_gbp).groupBy("currency_code", F.trunc("document_date", "month").alias("month_start")).agg(
        F.count("*").alias("documents"), total("net_amount_local").alias("income_local"), total("netamountgbp").alias("income_monthly_rate"),
        total("daily").alias("income_daily_rate"), total(F.col("daily") - F.col("netamountgbp")).alias("difference_gbp"))


def unusual_income_months(spark: SparkSession, source_dir: str, first: dt.date = FIRST_MONTH, last: dt.date = LAST_MONTH,
                          limit: float = 3.5) -> DataFrame:
    """Office months whose income lies far from the office's trend times the season.

    All medians are over office months, after the documents are summed.
    """
    fees = Warehouse.open(spark, source_dir).fact_fee_transaction.select(
        "officekey", F.trunc(date_from_key(F.col("documentdatekey")), "month").alias("month_start"), "netamountgbp")
    sums = fees.where(F.col("month_start").between(F.lit(first), F.lit(last))).groupBy("officekey", "month_start").agg(
        F.coalesce(F.sum("netamountgbp"), F.lit(0)).cast(MONEY_TOTAL).alias("income_gbp"))
    spine = sums.select("officekey").distinct().select("officekey", F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))).alias("month_start"))
    months = spine.join(sums, ["officekey", "month_start"], "left").fillna(0, ["income_gbp"])
    office = Window.partitionBy("officekey")
    income = F.col("income_gbp").cast("double")
    near = F.array_sort(F.collect_list(income).over(office.orderBy("month_start").rowsBetween(-6, 6)))
    months = months.withColumn("near", near).withColumn(
        "level", F.expr("(near[(size(near) - 1) div 2] + near[size(near) div 2]) / 2"))
    season = F.coalesce(F.median(F.when(F.col("level") > 0, income / F.col("level"))).over(Window.partitionBy(F.month("month_start"))), F.lit(1.0))
    months = months.withColumn("expected_gbp", F.round(F.col("level") * season, 2).cast(MONEY_TOTAL))
    deviation = (F.col("income_gbp") - F.col("expected_gbp")).cast("double")
    score = F.try_divide(deviation, F.lit(1.4826) * F.median(F.abs(deviation)).over(office))
    return months.select("officekey", "month_start", "income_gbp", "expected_gbp", score.alias("score"),
                         F.coalesce(F.abs(score) > limit, F.lit(False)).alias("is_unusual"))


#: Bins of amounts are a little wider than the tolerance, so a match is in the same or a neighbouring bin.
AMOUNT_TOLERANCE = 0.05
_BIN = -math.log(1 - AMOUNT_TOLERANCE) * 1.01


def _amount_bin(amount: Column) -> Column:
    return F.when(amount > 0, F.floor(F.ln(amount.cast("double")) / _BIN)).when(amount == 0, F.lit(-1_000_000)).cast("long")


def match_unknown_documents(w: Warehouse) -> DataFrame:
    """The likeliest placement of each finance document whose placement is not known.

    Placements of its currency to which no document of its type refers are compared by the
    amount they should bring, in bins of nearly equal amounts.
    """
    docs = w.stage_transactions
    refs = w.stage_placements.select(F.col("placement_ref").alias("_ref"))
    credit = F.col("document_type") == CREDIT_NOTE
    kind = F.when(credit, F.lit(True)).otherwise(F.lit(False))
    lost = docs.join(refs, docs["placement_ref"] == refs["_ref"], "left_anti").select(
        "document_no", "document_type", F.abs("net_amount_local").alias("amount_local"), "currency_code", "document_date")

    p = w.fact_placement
    due = p.select("placement_ref", "placement_currency", F.explode(F.array(
        F.struct(F.lit(False).alias("credit"), date_from_key(F.col("placeddatekey")).alias("since"), F.col("bookedfeelocal").alias("expected")),
        F.struct(F.lit(True).alias("credit"), date_from_key(F.col("leavedatekey")).alias("since"),
                 F.when((F.col("isfalloff") == 1) & (rebate_percent() > 0), to_money(F.col("bookedfeelocal") * rebate_percent() / F.lit(100)))
                 .alias("expected")))).alias("due")).select("placement_ref", "placement_currency", "due.*").where("expected is not null and since is not null")
    types = lost.select("document_type", kind.alias("credit")).distinct()  # invoices, credit notes and any others
    claimed = docs.select(F.col("placement_ref").alias("_claimed"), F.col("document_type").alias("_type")).distinct()
    open_ = due.join(F.broadcast(types), "credit").join(
        claimed, (F.col("placement_ref") == F.col("_claimed")) & (F.col("document_type") == F.col("_type")), "left_anti")
    open_ = open_.select(F.col("document_type").alias("_kind"), F.col("placement_currency").alias("_currency"), _amount_bin(F.col("expected")).alias("_bin"),
                         "placement_ref", "since", "expected")

    binned = lost.withColumn("bin", F.explode(F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda k: _amount_bin(F.col("amount_local")) + k)))
    apart = F.abs(F.col("expected") - F.col("amount_local"))
    pairs = binned.join(open_, (F.col("document_type") == F.col("_kind")) & (F.col("currency_code") == F.col("_currency")) & (F.col("bin") == F.col("_bin"))
                        & (F.col("since") <= F.col("document_date")) & (apart <= F.col("amount_local") * F.lit("0.05").cast("decimal(3,2)")))
    best = pairs.groupBy(F.col("document_no").alias("_doc")).agg(F.min(F.struct(
        apart.alias("apart"), (-F.unix_date("since")).alias("age"), "placement_ref", "expected")).alias("best"))
    return lost.join(best, lost["document_no"] == best["_doc"], "left").select(
        "document_no", "document_type", "amount_local", F.col("best.placement_ref").alias("matched_ref"), F.col("best.expected").alias("expected_local"))


# ------------------------------------------------------------------ distinct candidates

SKETCH_SIZE = 14  # 2^14 registers: an error of about 0.8%


def monthly_candidate_sketches(w: Warehouse, since: dt.date | None = None) -> DataFrame:
    """Per month and discipline a sketch of the candidates with an event in it, from `since` on."""
    lines = w.fact_application_line.select("candidate_id", "disciplinekey", "eventdatekey")
    if since is not None:
        lines = lines.where(F.col("eventdatekey") >= int(f"{since:%Y%m%d}"))
    return lines.groupBy(F.trunc(date_from_key(F.col("eventdatekey")), "month").alias("month"), "disciplinekey").agg(
        F.hll_sketch_agg("candidate_id", SKETCH_SIZE).alias("sketch"))


def pool_from_sketches(sketches: DataFrame, first: dt.date = FIRST_MONTH, last: dt.date = LAST_MONTH) -> DataFrame:
    """Distinct candidates active in the twelve months that end with each month, per discipline and (null) overall."""
    counted = F.explode(F.sequence("month", F.add_months("month", 11), F.expr("interval 1 month"))).alias("end")
    ends = sketches.select("disciplinekey", "sketch", counted).where(F.col("end").between(F.lit(first), F.lit(last)))
    merged = ends.groupBy("end", "disciplinekey").agg(F.hll_union_agg("sketch").alias("sketch"))
    overall = merged.groupBy("end").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.unionByName(overall, allowMissingColumns=True).select(
        F.last_day("end").alias("month_end"), "disciplinekey", F.hll_sketch_estimate("sketch").alias("active_candidates"))


def active_candidate_pool(spark: SparkSession, source_dir: str, first: dt.date = FIRST_MONTH, last: dt.date = LAST_MONTH) -> DataFrame:
    """The pool at every month end, from one stored sketch per month and discipline.

    A later month is added by storing `monthly_candidate_sketches(w, since=month)` beside the
    others; older events are not read again.
    """
    stored = materialize(monthly_candidate_sketches(Warehouse.open(spark, source_dir)), new_run_dir(spark, "candidate-sketches"))
    return pool_from_sketches(stored, first, last)


# ------------------------------------------------------------------ funnel over time

OPEN_CODES = (400, 500, 600)


def open_applications_by_month_end(spark: SparkSession, source_dir: str, first: dt.date = FIRST_MONTH,
                                   last: dt.date = LAST_MONTH) -> DataFrame:
    """Open applications per funnel stage at every month end, with the mean days since their last change.

    A status change counts from the end of its month to the month before the next change.  Only
    the first and the end of that span are summed; running totals over months give the rest, so
    an application that stays open for years adds two rows, not one a month.
    """
    w = Warehouse.open(spark, source_dir)
    order = Window.partitionBy("candidate_id", "joborder_id").orderBy("event_at", "status_history_id")
    day = F.to_date("event_at")
    steps = w.stage_status_history.select(
        "status_to_code", day.alias("day"), F.lead(day).over(order).alias("next"),
        F.min(F.col("status_to_code").isin(*OPEN_CODES)).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("open"))
    # the month ends at which this change is the latest: the next one's month no longer counts unless it ends before that change
    begins, ends = F.greatest(F.trunc("day", "month"), F.lit(first)), F.trunc("next", "month")
    spans = steps.where("open").select("status_to_code", "day", begins.alias("begins"), ends.alias("ends")).where(
        (F.col("ends").isNull() | (F.col("ends") > F.col("begins"))) & (F.col("begins") <= F.lit(last)))
    change = lambda month, sign: F.struct(F.col(month).alias("month"), F.lit(sign).alias("n"))
    stages = w.dim_stage.select(F.col("stagekey").alias("_code"), "funnel_stage")
    days = F.unix_date("day").cast("long")
    changes = (spans.select("status_to_code", days.alias("days"), F.explode(F.array(change("begins", 1), change("ends", -1))).alias("c"))
               .where("c.month is not null").groupBy("status_to_code", "c.month").agg(F.sum("c.n").alias("n"), F.sum(F.col("c.n") * F.col("days")).alias("days"))
               .join(F.broadcast(stages), F.col("status_to_code") == F.col("_code"), "left")
               .groupBy(F.coalesce("funnel_stage", F.lit("Unknown exit")).alias("funnel_stage"), "month").agg(F.sum("n").alias("n"), F.sum("days").alias("days")))
    spine = changes.select("funnel_stage").distinct().select(
        "funnel_stage", F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))).alias("month"))
    so_far = Window.partitionBy("funnel_stage").orderBy("month")
    totals = spine.join(changes, ["funnel_stage", "month"], "left").select(
        F.last_day("month").alias("month_end"), "funnel_stage", F.sum(F.coalesce("n", F.lit(0))).over(so_far).alias("open_applications"),
        F.sum(F.coalesce("days", F.lit(0))).over(so_far).alias("days"))
    waiting = F.unix_date("month_end") - F.col("days") / F.col("open_applications")
    return totals.where("open_applications > 0").select("month_end", "funnel_stage", "open_applications", waiting.alias("avg_days_waiting"))


WEEKLY_COUNTS = {"cvs_sent": 400, "interviews": 500, "offers": 600, "placed": 800}


def recent_weeks_vs_last_year(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF, weeks: int = 13) -> DataFrame:
    """Status changes per team in the latest complete weeks, beside those of the weeks 364 days earlier."""
    w = Warehouse.open(spark, source_dir)
    monday = as_of - dt.timedelta(days=as_of.isoweekday() % 7 + 7 * weeks - 1)
    sunday, year = monday + dt.timedelta(days=7 * weeks - 1), dt.timedelta(days=364)
    key = lambda d: int(f"{d:%Y%m%d}")
    recent = F.col("eventdatekey").between(key(monday), key(sunday))
    lines = w.fact_application_line.where((recent | F.col("eventdatekey").between(key(monday - year), key(sunday - year)))
                                          & F.col("statustokey").isin(*WEEKLY_COUNTS.values()))
    day = date_from_key(F.col("eventdatekey"))
    counts = [F.count_if((F.col("statustokey") == code) & (F.col("recent") == now)).alias(name + end)
              for end, now in (("", True), ("_year_ago", False)) for name, code in WEEKLY_COUNTS.items()]
    by_consultant = lines.select("consultantkey", "statustokey", recent.alias("recent"), F.trunc(F.when(recent, day).otherwise(F.date_add(day, 364)), "week")
                                 .alias("week_start")).groupBy("consultantkey", "week_start").agg(*counts)
    names = [n + end for end in ("", "_year_ago") for n in WEEKLY_COUNTS]
    people = w.dim_consultant.select(F.col("consultantkey").alias("_key"), "team")
    team = F.when(F.col("consultantkey") == -1, "Unknown").otherwise(F.col("team"))
    by_team = by_consultant.join(people, by_consultant["consultantkey"] == people["_key"], "left").groupBy(team.alias("team"), "week_start").agg(
        *[F.sum(n).alias(n) for n in names])
    calendar = w.dim_date.select(F.col("date").alias("_date"), "fiscal_week_number")
    return by_team.join(F.broadcast(calendar), by_team["week_start"] == calendar["_date"]).select(
        "team", "week_start", F.format_string("%d-W%02d", F.extract(F.lit("YEAROFWEEK"), "week_start"), F.weekofyear("week_start")).alias("iso_week"),
        F.format_string("FW%02d", "fiscal_week_number").alias("fiscal_week"), *names)

"""Business analyses run as Spark jobs over the warehouse tables.

Thresholds, dates and plan constants are parameters with the defaults the
business uses.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhire.functions import date_from_key, fiscal_year_label, fiscal_year_number, to_money
from tallyhire.operators.combine import Agg, aggregate_by_labels
from tallyhire.operators.links import follow_links
from tallyhire.operators.positions import number_in_order
from tallyhire.plans.measures import ratio_column
from tallyhire.plans.warehouse import Warehouse
from tallyhire.sources.raw import read_source, source_exists

AS_OF = dt.date(2026, 10, 31)


def _key(d: dt.date) -> int:
    return d.year * 10000 + d.month * 100 + d.day


# ------------------------------------------------------------------ staff

def headcount_by_month(spark: SparkSession, source_dir: str, first: dt.date = dt.date(2023, 1, 1),
                       last: dt.date = dt.date(2026, 10, 1)) -> DataFrame:
    """Headcount at each month end and leavers per month.

    Computed from monthly deltas (+1 at the start month, -1 at the month a
    leaver stops counting) and a running sum over the month spine, so no user
    is paired with every month.
    """
    w = Warehouse.open(spark, source_dir)
    users = w.stage_users.select("start_date", "leave_date")
    first_m, last_m = F.lit(first).cast("date"), F.lit(last).cast("date")
    start_m = F.trunc("start_date", "month")
    # A user stops counting at the month end on or after both the start and the leave date.
    stop_m = F.greatest(start_m, F.trunc("leave_date", "month"))
    plus = users.select(F.greatest(start_m, first_m).alias("month"), F.lit(1).alias("delta"))
    minus = users.filter(F.col("leave_date").isNotNull()).select(
        F.greatest(stop_m, first_m).alias("month"), F.lit(-1).alias("delta"))
    deltas = plus.unionByName(minus).filter(F.col("month") <= last_m).groupBy("month").agg(
        F.sum("delta").alias("delta"))
    leavers = users.filter(F.col("leave_date").isNotNull()).groupBy(
        F.trunc("leave_date", "month").alias("month")).agg(F.count(F.lit(1)).alias("leavers"))
    spine = spark.range(1).select(
        F.explode(F.sequence(first_m, last_m, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    # The spine is bounded by the month range, so one ordered window partition is fine.
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    out = (
        spine.join(deltas, "month", "left").join(leavers, "month", "left")
        .withColumn("headcount", F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(running))
    )
    return out.select(
        F.last_day("month").alias("month_end"),
        F.col("headcount").cast("bigint"),
        F.coalesce(F.col("leavers"), F.lit(0)).cast("bigint").alias("leavers"),
    ).orderBy("month_end")


TENURE_BANDS = (
    # (upper bound in years, exclusive; title)
    (1, "Associate Consultant"),
    (3, "Consultant"),
    (5, "Senior Consultant"),
)
SENIOR_TITLE = "Principal Consultant"
MANAGER_TITLE = "Team Manager"


def tenure_band(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Title band by tenure (to the leave date, or `as_of` while employed); managers apart."""
    w = Warehouse.open(spark, source_dir)
    c = w.dim_consultant.filter(F.col("consultantkey") != -1)
    years = F.datediff(F.coalesce(F.col("leave_date"), F.lit(as_of)), F.col("start_date")) / F.lit(365.0)
    band = F.when(F.col("is_manager"), F.lit(MANAGER_TITLE))
    for bound, title in TENURE_BANDS:
        band = band.when(F.col("tenure_years") < bound, F.lit(title))
    band = band.otherwise(F.lit(SENIOR_TITLE))
    return c.select(F.col("consultantkey").alias("user_id"), years.cast("double").alias("tenure_years"),
                    "is_manager").select("user_id", "tenure_years", band.alias("band"))


def settled_productivity(spark: SparkSession, source_dir: str, start: dt.date = dt.date(2023, 1, 2),
                         as_of: dt.date = AS_OF) -> DataFrame:
    """Placements after a year's tenure per settled consultant-year, managers excluded."""
    w = Warehouse.open(spark, source_dir)
    eligible = w.dim_consultant.filter((F.col("consultantkey") != -1) & ~F.col("is_manager")).select(
        "consultantkey", "start_date", "leave_date")
    settled_from = F.greatest(F.date_add("start_date", 365), F.lit(start))
    settled_to = F.least(F.coalesce(F.col("leave_date"), F.lit(as_of)), F.lit(as_of))
    years = eligible.select(
        (F.greatest(F.lit(0), F.datediff(settled_to, settled_from)) / F.lit(365.0)).alias("settled_years"))
    p = w.fact_placement.select("consultantkey", date_from_key(F.col("placeddatekey")).alias("placed_date"))
    e = eligible.select(F.col("consultantkey").alias("_ck"), "start_date")
    settled = p.join(e, p["consultantkey"] == e["_ck"], "inner").filter(
        (F.datediff("placed_date", "start_date") >= 365) & (F.col("placed_date") <= F.lit(as_of)))
    return _settled_output(settled, years)


def _settled_output(settled: DataFrame, years: DataFrame) -> DataFrame:
    placements = settled.agg(F.count(F.lit(1)).alias("settled_placements"))
    total_years = years.agg(F.sum("settled_years").alias("settled_years"))
    both = placements.unionByName(total_years, allowMissingColumns=True).agg(
        F.max("settled_placements").cast("bigint").alias("settled_placements"),
        F.coalesce(F.max("settled_years"), F.lit(0.0)).cast("double").alias("settled_years"),
    )
    return both.withColumn("placements_per_settled_year", ratio_column("settled_placements", "settled_years"))


# ------------------------------------------------------------------ funnel analyses

def cohort_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Funnel step rates per fiscal-year cohort of CV submission."""
    w = Warehouse.open(spark, source_dir)
    apps = w.fact_application.filter(F.col("submitteddatekey") != -1)
    submitted = date_from_key(F.col("submitteddatekey"))
    out = apps.groupBy(fiscal_year_label(fiscal_year_number(submitted)).alias("fiscal_year")).agg(
        F.count(F.lit(1)).alias("cvs_sent"), F.sum("reachedinterview").alias("_i"),
        F.sum("reachedoffer").alias("_o"), F.sum("isplaced").alias("_p"))
    return out.select(
        "fiscal_year", F.col("cvs_sent").cast("bigint"),
        ratio_column("_i", "cvs_sent").alias("cv_to_interview"),
        ratio_column("_o", "_i").alias("interview_to_offer"),
        ratio_column("_p", "_o").alias("offer_to_placed"),
    ).orderBy("fiscal_year")


SCARCE_DISCIPLINES = ("Actuarial", "Risk & Compliance")


def segment_conversion(spark: SparkSession, source_dir: str, clientkey: int | None = None,
                       scarce: tuple[str, ...] = SCARCE_DISCIPLINES) -> DataFrame:
    """Interview-to-offer conversion for one client (default: most applications) and for
    relocatable interviewees on vacancies of scarce disciplines."""
    w = Warehouse.open(spark, source_dir)
    apps = w.fact_application
    if clientkey is None:
        top = apps.groupBy("clientkey").agg(F.count(F.lit(1)).alias("_n")).orderBy(
            F.desc("_n"), F.asc("clientkey")).limit(1).select(F.col("clientkey").alias("_top"))
        client_apps = apps.join(top, apps["clientkey"] == top["_top"], "left_semi")
    else:
        client_apps = apps.filter(F.col("clientkey") == clientkey)
    client = client_apps.agg(
        F.sum("reachedinterview").alias("interviews"), F.sum("reachedoffer").alias("offers")
    ).select(F.lit("client").alias("segment"), "interviews", "offers")
    keys = w.dim_discipline.filter(F.col("discipline").isin(*scarce)).select(F.col("disciplinekey").alias("_dk"))
    reloc = apps.filter((F.col("reachedinterview") == 1) & (F.col("can_relocate") == F.lit(True)))
    reloc = reloc.join(F.broadcast(keys), reloc["disciplinekey"] == keys["_dk"], "left_semi")
    scarce_row = reloc.agg(F.count(F.lit(1)).alias("interviews"), F.sum("reachedoffer").alias("offers")).select(
        F.lit("relocatable_scarce").alias("segment"), "interviews", "offers")
    both = client.unionByName(scarce_row)
    return both.select(
        "segment",
        F.coalesce(F.col("interviews"), F.lit(0)).cast("bigint").alias("interviews"),
        F.coalesce(F.col("offers"), F.lit(0)).cast("bigint").alias("offers"),
    ).withColumn("interview_to_offer", ratio_column("offers", "interviews"))


def fill_rate(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF, min_age_days: int = 120) -> DataFrame:
    """Share of vacancies at least `min_age_days` old with at least one placement."""
    w = Warehouse.open(spark, source_dir)
    jobs = w.stage_job_orders.filter(F.to_date("created_at") <= F.date_sub(F.lit(as_of), min_age_days))
    placed = w.stage_placements.select(F.col("joborder_id").alias("_pj")).distinct()
    flagged = jobs.join(placed, jobs["joborder_id"] == placed["_pj"], "left").select(
        F.col("_pj").isNotNull().cast("int").alias("_filled"))
    out = flagged.agg(F.count(F.lit(1)).alias("mature_vacancies"), F.sum("_filled").alias("filled"))
    return out.select(
        F.col("mature_vacancies").cast("bigint"), F.coalesce(F.col("filled"), F.lit(0)).cast("bigint").alias("filled"),
    ).withColumn("fill_rate", ratio_column("filled", "mature_vacancies"))


def mature_fall_off(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF,
                    dimension: str = "team", min_age_days: int = 105) -> DataFrame:
    """Fall-off rate among placements whose start is at least 15 weeks old, by team or work arrangement."""
    w = Warehouse.open(spark, source_dir)
    p = w.fact_placement.filter(
        date_from_key(F.col("startdatekey")) <= F.date_sub(F.lit(as_of), min_age_days))
    aggs = [Agg("placements", "count"), Agg("fall_offs", "sum", "isfalloff")]
    if dimension == "work_arrangement":
        out = aggregate_by_labels(p, "vacancykey", w.dim_vacancy, "vacancykey", ["work_arrangement"], aggs)
        label = "work_arrangement"
    else:
        out = aggregate_by_labels(p, "consultantkey", w.dim_consultant, "consultantkey", ["team"], aggs)
        label = "team"
    return out.select(F.col(label).alias("group_value"), "placements", "fall_offs",
                      ratio_column("fall_offs", "placements").alias("fall_off_rate"))


# ------------------------------------------------------------------ money analyses

# Guarantee bands on weeks worked: (upper bound inclusive, rebate percent).
REBATE_BANDS = ((4, 100), (8, 50), (12, 25))


def rebate_percent() -> Column:
    """Share of the fee owed back for a hire who left after `weeksworked`."""
    pct = F.lit(0)
    for bound, rate in reversed(REBATE_BANDS):
        pct = F.when(F.col("weeksworked") <= bound, F.lit(rate)).otherwise(pct)
    return pct.cast("int")


def expected_rebate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebate owed on each placement whose hire left inside the guarantee."""
    w = Warehouse.open(spark, source_dir)
    p = w.fact_placement.filter(F.col("isfalloff") == 1)
    return p.select("placement_ref", "weeksworked", rebate_percent().alias("rebate_pct"), "bookedfeegbp").select(
        "placement_ref", "weeksworked", "rebate_pct",
        to_money(F.col("bookedfeegbp") * F.col("rebate_pct") / F.lit(100)).alias("rebate_gbp"))


def attainment_distribution(spark: SparkSession, source_dir: str,
                            fiscal_years: tuple[int, ...] = (2023, 2024, 2025),
                            min_target: float = 20_000, settled_days: int = 450) -> DataFrame:
    """Distribution of consultant-year attributed income against target (p10, median, p90 and
    the share within 85-110%), for all consultant-years and for settled full-year ones.

    A quantile is the ratio at 0-based position floor(q * (n - 1)) of the sorted ratios.
    """
    w = Warehouse.open(spark, source_dir)
    def fy_of(key):
        return fiscal_year_number(date_from_key(F.col(key)))

    targets = w.fact_target.filter(F.col("datekey") > 0).groupBy(
        "consultantkey", fy_of("datekey").alias("fy")).agg(F.sum("targetnfigbp").alias("target"))
    targets = targets.filter(F.col("fy").isin(*fiscal_years) & (F.col("target") > min_target))
    income = w.fact_fee_transaction.filter(F.col("originalinvoicedatekey") > 0).groupBy(
        F.col("consultantkey").alias("_ck"), fy_of("originalinvoicedatekey").alias("_fy")).agg(
        F.sum("netamountgbp").alias("income"))
    years = targets.join(income, (targets["consultantkey"] == income["_ck"]) & (targets["fy"] == income["_fy"]),
                         "left")
    people = w.dim_consultant.select(F.col("consultantkey").alias("_uk"), "start_date", "leave_date")
    years = years.join(people, years["consultantkey"] == people["_uk"], "left")
    ratio = (F.coalesce(F.col("income"), F.lit(0)).cast("double") / F.col("target").cast("double"))
    fy_start = F.make_date(F.col("fy"), F.lit(4), F.lit(1))
    fy_end = F.make_date(F.col("fy") + 1, F.lit(3), F.lit(31))
    settled = (F.datediff(fy_start, F.col("start_date")) >= settled_days) & (
        F.col("leave_date").isNull() | (F.col("leave_date") > fy_end))
    populations = F.when(F.coalesce(settled, F.lit(False)), F.array(F.lit("all"), F.lit("settled"))).otherwise(
        F.array(F.lit("all")))
    labelled = years.select(F.explode(populations).alias("population"), ratio.alias("ratio"))
    ranked = number_in_order(labelled, ["population"], [F.asc("ratio")])
    sizes = ranked.groupBy("population").agg(F.max("position").alias("_n"))
    ranked = ranked.join(F.broadcast(sizes), "population")

    def at(q):
        return F.max(F.when(F.col("position") - 1 == F.floor(F.lit(q) * (F.col("_n") - 1)), F.col("ratio")))

    out = ranked.groupBy("population").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), at(0.1).alias("p10"), at(0.5).alias("median"),
        at(0.9).alias("p90"),
        F.avg(F.col("ratio").between(0.85, 1.10).cast("double")).alias("share_within"),
    )
    pops = spark.createDataFrame([("all",), ("settled",)], "population string")
    return pops.join(out, "population", "left").select(
        "population", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "p10", "median", "p90",
        "share_within").orderBy("population")


# ------------------------------------------------------------------ planning

@dataclass(frozen=True)
class TargetProfile:
    """How a plan spreads an annual base over consultants and months."""
    season: tuple[float, ...]                # weight of each calendar month
    ramp: tuple[tuple[int, float], ...]      # (months of tenure, share of full output below that)
    manager_share: float
    yearly_growth: float


def observed_profile(w: Warehouse, steps: tuple[int, ...] = (6, 12, 18)) -> TargetProfile:
    """The profile that the stored targets follow, from averages per month, tenure, role and fiscal year."""
    people = w.dim_consultant.select("consultantkey", "start_date", "is_manager")
    month = date_from_key(F.col("datekey"))
    t = w.fact_target.where("datekey > 0 and targetnfigbp > 0").join(people, "consultantkey").select(
        F.month(month).alias("month"), fiscal_year_number(month).alias("fy"), "is_manager",
        F.months_between(month, F.col("start_date")).alias("tenure"), F.col("targetnfigbp").cast("double").alias("target"))
    full = (F.col("tenure") >= steps[-1]) & ~F.col("is_manager")
    mean = lambda rows, *keys: {r[0]: r[1] for r in rows.groupBy(*keys).agg(F.avg("target")).collect()}
    by_month, by_year = mean(t.where(full), "month"), mean(t.where(full), "fy")
    usual = sum(by_month.values()) / len(by_month) if by_month else 1.0
    band = F.lit(None).cast("int")
    for step in reversed(steps):
        band = F.when(F.col("tenure") < step, F.lit(step)).otherwise(band)
    by_tenure = mean(t.where("not is_manager").withColumn("band", band), "band")
    managers = mean(t.where(F.col("is_manager") & (F.col("tenure") >= steps[-1])), "is_manager").get(True, usual)
    years = sorted(by_year)[1:-1]  # the first and the last year may be cut
    growth = (by_year[years[-1]] / by_year[years[0]]) ** (1 / (years[-1] - years[0])) - 1 if len(years) > 1 else 0.0
    return TargetProfile(tuple(by_month.get(m, usual) / usual for m in range(1, 13)),
                         tuple((s, by_tenure.get(s, usual) / usual) for s in steps), managers / usual, growth)


def phase_targets(spark: SparkSession, source_dir: str, annual_base_gbp: float = 150_000.0,
                  first: dt.date = dt.date(2023, 1, 1), last: dt.date = dt.date(2026, 10, 1),
                  profile: TargetProfile | None = None) -> DataFrame:
    """Plan consultant-month income targets.

    A month's target is a twelfth of the annual base, weighted by season, tenure, role and
    the years since the plan's first fiscal year, to the nearest 50.  Without a profile, the
    one that the stored targets follow is used.
    One row per user with a team and each month employed inside [first, last].
    """
    w = Warehouse.open(spark, source_dir)
    profile = profile or observed_profile(w)
    staff = w.dim_consultant.filter((F.col("consultantkey") != -1) & (F.coalesce("team", F.lit("Unknown")) != "Unknown"))
    begin = F.greatest(F.trunc("start_date", "month"), F.lit(first))
    end = F.least(F.trunc(F.coalesce(F.col("leave_date"), F.lit(last)), "month"), F.lit(last))
    months = staff.filter(begin <= end).select(
        "consultantkey", "start_date", "is_manager", F.explode(F.sequence(begin, end, F.expr("INTERVAL 1 MONTH"))).alias("target_month"))
    tenure = F.months_between("target_month", F.col("start_date"), False)
    output = F.lit(1.0)
    for below, share in sorted(profile.ramp, reverse=True):
        output = F.when(tenure < below, F.lit(share)).otherwise(output)
    years = fiscal_year_number(F.col("target_month")) - fiscal_year_number(F.lit(first))
    weight = (F.element_at(F.array(*map(F.lit, profile.season)), F.month("target_month")) * output
              * F.when(F.col("is_manager"), F.lit(profile.manager_share)).otherwise(F.lit(1.0))
              * F.pow(F.lit(1 + profile.yearly_growth), years))
    return months.select(F.col("consultantkey").alias("user_id"), "target_month",
                         (F.round(F.lit(annual_base_gbp / 12) * weight / 50) * 50).cast("decimal(18,2)").alias("target_nfi_gbp"))


# ------------------------------------------------------------------ access

def expand_access(spark: SparkSession, source_dir: str, grants: DataFrame | None = None) -> DataFrame:
    """Expand firm, region, office and team grants into one row per email and team.

    `grants` holds (email, scope, scope_value) with scope 'firm', 'region',
    'office' or 'team'.  Without them, the folder's list of grants is used; without such a
    list, users without a team (executives) get the firm and everybody else their own team.
    Firm grants need no value and include the 'Unknown' team of users without a team.
    Grants of a place or team that no longer exists give nothing.
    """
    w = Warehouse.open(spark, source_dir)
    users = w.stage_users
    offices = w.sources["ref_offices"].select(F.col("office_name").alias("office"), "region")
    teams = users.filter(F.col("team").isNotNull()).select("team", "office").distinct().join(
        F.broadcast(offices), "office", "left")
    catalog = teams.select("team", "office", "region").unionByName(
        spark.createDataFrame([("Unknown", None, None)], "team string, office string, region string"))
    if grants is None and source_exists(spark, source_dir, "sec_access_grants"):
        grants = read_source(spark, source_dir, "sec_access_grants").select(F.col("user_email").alias("email"), "scope", "scope_value")
    if grants is None:
        grants = users.select(
            "email",
            F.when(F.col("team").isNull(), F.lit("firm")).otherwise(F.lit("team")).alias("scope"),
            F.when(F.col("team").isNull(), F.lit("all")).otherwise(F.col("team")).alias("scope_value"))
    value = F.when(F.col("scope") == "firm", F.lit("all")).otherwise(F.col("scope_value"))
    g = grants.select(F.lower("email").alias("email"), "scope", value.alias("scope_value")).distinct()
    per_scope = []
    for scope, col in (("team", "team"), ("office", "office"), ("region", "region")):
        sg = g.filter(F.col("scope") == scope)
        per_scope.append(sg.join(catalog.filter(F.col(col).isNotNull()), sg["scope_value"] == catalog[col])
                         .select("email", "team", "scope"))
    firm = g.filter(F.col("scope") == "firm")
    all_teams = catalog.select("team", F.lit("all").alias("_all"))
    per_scope.append(firm.join(all_teams, firm["scope_value"] == all_teams["_all"]).select("email", "team", "scope"))
    out = per_scope[0]
    for part in per_scope[1:]:
        out = out.unionByName(part)
    return out.groupBy("email", "team").agg(F.min("scope").alias("scope"))


# ------------------------------------------------------------------ link following

def resolve_merge_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every merged candidate's final survivor and the number of merge links followed."""
    w = Warehouse.open(spark, source_dir)
    cands = w.sources["crm_candidates"]
    merged = cands.filter(F.col("merged_into_id").isNotNull())
    links = merged.select(F.col("candidate_id").alias("node_id"), F.col("merged_into_id").alias("parent_id"))
    out = follow_links(merged.select(F.col("candidate_id").alias("start_id")), links, stop_at_missing_parent=False)
    return out.select(F.col("start_id").alias("candidate_id"), F.col("end_id").alias("survivor_id"), "hops")


def reporting_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's top manager (last existing user up the chain) and depth below them."""
    w = Warehouse.open(spark, source_dir)
    users = w.sources["crm_users"]
    links = users.select(F.col("user_id").alias("node_id"), F.col("manager_user_id").alias("parent_id"))
    out = follow_links(users.select(F.col("user_id").alias("start_id")), links, stop_at_missing_parent=True)
    return out.select(
        F.col("start_id").alias("user_id"), F.col("end_id").alias("top_manager_id"),
        F.when(F.col("end_id").isNotNull(), F.col("hops")).cast("int").alias("depth"))


# ------------------------------------------------------------------ sketches

def approx_distinct_candidates_by_client(spark: SparkSession, source_dir: str, log2_buckets: int = 14) -> DataFrame:
    """Estimate of distinct candidates per client from sketches that stay small for small clients.

    The relative standard error is about 1 / sqrt(2 ** log2_buckets), under 1% by default.
    """
    w = Warehouse.open(spark, source_dir)
    return w.fact_application.groupBy("clientkey").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("candidate_id", log2_buckets)).cast("bigint").alias("distinct_candidates"))


def approx_days_to_fill_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of days to fill per work arrangement
    (bounded-memory quantile sketches; rank error about 1/accuracy)."""
    w = Warehouse.open(spark, source_dir)
    p = w.fact_placement.filter(F.col("daystofill").isNotNull())
    v = w.dim_vacancy.select(F.col("vacancykey").alias("_vk"), "work_arrangement")
    joined = p.join(v, p["vacancykey"] == v["_vk"], "left")
    q = F.percentile_approx("daystofill", [0.5, 0.9], accuracy)
    return joined.groupBy("work_arrangement").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "work_arrangement", F.col("n").cast("bigint"), F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"))


# ------------------------------------------------------------------ log timeliness

def late_arrivals_by_month(spark: SparkSession, source_dir: str, late_after_days: int = 1) -> DataFrame:
    """How late status changes reach the log, per month of the change."""
    w = Warehouse.open(spark, source_dir)
    log = w.sources["crm_status_history"].dropDuplicates(["candidate_joborder_status_history_id"])
    lag = F.datediff(F.to_date("date_modified"), F.to_date("date"))
    return log.groupBy(F.trunc(F.to_date("date"), "month").alias("month_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("changes"),
        F.sum((lag > late_after_days).cast("int")).cast("bigint").alias("late_changes"),
        F.max(lag).cast("int").alias("max_lag_days"),
    ).orderBy("month_start")


def working_days_to_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days to fill counted in working days (weekends and England and Wales bank holidays
    excluded) per work arrangement: working days d with created < d <= first offer.

    A running count of working days over the bounded calendar turns each difference into
    two equi-joins against it (broadcast), so no placement is paired with a range of days.
    """
    w = Warehouse.open(spark, source_dir)
    days = w.dim_date.filter(F.col("datekey") > 0).select("date", "is_working_day")
    # The calendar has a fixed range (six fiscal years), so one ordered window partition is fine.
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    index = days.select("date", F.sum(F.col("is_working_day").cast("int")).over(running).alias("wd"))
    p = w.fact_placement.select("vacancykey", "daystofill")
    v = w.dim_vacancy.select(F.col("vacancykey").alias("_vk"), "work_arrangement", "created_date")
    pv = p.join(v, p["vacancykey"] == v["_vk"], "left").withColumn(
        "offer_date", F.date_add("created_date", F.col("daystofill")))
    start = index.select(F.col("date").alias("_d0"), F.col("wd").alias("_w0"))
    end = index.select(F.col("date").alias("_d1"), F.col("wd").alias("_w1"))
    dated = (pv.join(F.broadcast(start), pv["created_date"] == start["_d0"], "left")
             .join(F.broadcast(end), pv["offer_date"] == end["_d1"], "left"))
    out = dated.groupBy("work_arrangement").agg(
        F.count(F.lit(1)).cast("bigint").alias("placements"),
        F.avg(F.col("_w1") - F.col("_w0")).alias("avg_working_days_to_fill"),
        F.avg("daystofill").alias("avg_days_to_fill"),
    )
    return out

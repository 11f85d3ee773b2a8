"""Candidates to call first for each open vacancy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhire.functions.calendar import date_from_key
from tallyhire.operators.positions import number_in_order
from tallyhire.plans.warehouse import Warehouse

ANY_OFFICE = 0  # office keys are -1 or start at 1
BEST_FIRST = (F.desc, "reached_offer"), (F.desc, "last_interview"), (F.asc, "candidate_id")
STEP = 10_000


def candidate_pools(applications: DataFrame) -> DataFrame:
    """Interviewed candidates without a placement, ranked once per discipline and office.

    Who can relocate is in the discipline's pool for any office, with all interviews; others
    are in the pool of each office that interviewed them.
    """
    placed = applications.where("isplaced = 1").select("candidate_id").distinct()
    office = F.when(F.col("can_relocate"), F.lit(ANY_OFFICE)).otherwise(F.col("officekey"))
    pools = (applications.where("reachedinterview = 1 and disciplinekey != -1").join(placed, "candidate_id", "left_anti")
             .groupBy("candidate_id", "disciplinekey", office.alias("pool"))
             .agg((F.max("reachedoffer") == 1).alias("reached_offer"), F.max("interviewdatekey").alias("last_interview")))
    return number_in_order(pools, ["disciplinekey", "pool"], [by(name) for by, name in BEST_FIRST])


def shortlist(vacancies: DataFrame, applications: DataFrame, pools: DataFrame, n: int = 10) -> DataFrame:
    """The first `n` candidates of each vacancy's two pools who have not applied for it.

    `vacancies` has vacancykey, disciplinekey and officekey.  A vacancy reads only the first
    places of a pool: `n`, and one more for each of the pool's candidates who applied for it.
    """
    wanted = vacancies.select("vacancykey", "disciplinekey", F.explode(F.array(F.lit(ANY_OFFICE), "officekey")).alias("pool"))
    places = ["disciplinekey", "pool", "position"]
    applied = (applications.select("vacancykey", "candidate_id").join(wanted, "vacancykey")
               .join(pools.select("candidate_id", *places), ["candidate_id", "disciplinekey", "pool"])
               .select("vacancykey", *places).distinct())
    depth = applied.groupBy("vacancykey", "pool").agg(F.count(F.lit(1)).alias("applied"))
    last = F.lit(n) + F.coalesce("applied", F.lit(0))
    # in two steps, so that no row holds all places of a vacancy with very many applications
    read = (wanted.join(depth, ["vacancykey", "pool"], "left").withColumn("last", last)
            .withColumn("from", F.explode(F.sequence(F.lit(1), "last", F.lit(STEP))))
            .withColumn("position", F.explode(F.sequence("from", F.least(F.col("last"), F.col("from") + STEP - 1)))))
    free = read.select("vacancykey", *places).join(applied, ["vacancykey", *places], "left_anti").join(pools, places)
    rank = F.row_number().over(Window.partitionBy("vacancykey").orderBy(*[by(name) for by, name in BEST_FIRST]))
    return free.withColumn("rank", rank).where(F.col("rank") <= n).select(
        "vacancykey", "rank", "candidate_id", "reached_offer", date_from_key(F.col("last_interview")).alias("last_interview_date"))


def shortlist_for_open_vacancies(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every active vacancy the ten best candidates interviewed for others of its discipline.

    They can relocate or had an interview with the vacancy's office, were never placed and
    have not applied for it.  Those with an offer come first, then the latest interviewed.
    """
    w = Warehouse.open(spark, source_dir)
    active = w.dim_vacancy.where("job_status = 'Active'").select("vacancykey")
    vacancies = w.vacancy_keys.where("disciplinekey != -1").select("vacancykey", "disciplinekey", "officekey").join(active, "vacancykey", "left_semi")
    return shortlist(vacancies.distinct(), w.fact_application, candidate_pools(w.fact_application))

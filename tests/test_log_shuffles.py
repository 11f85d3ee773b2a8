"""How often reports shuffle the status log, by far the largest table."""

import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhire.operators import dealing
from tallyhire.operators.checks import count_without_parent
from tallyhire.plans import quality
from tallyhire.plans.warehouse import PublishedWarehouse, Warehouse
from tests.tiny import tiny_sources


@pytest.fixture(scope="module")
def w(spark):
    return Warehouse(spark, tiny_sources(spark))


@pytest.fixture
def long_log(spark, monkeypatch):
    """A warehouse whose log is too long for the session's own number of tasks, and the number it needs."""
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 2)
    w = Warehouse(spark, tiny_sources(spark))
    tasks = -(-w.sources["crm_status_history"].count() // 2)
    assert tasks > 4
    return w, tasks


@pytest.fixture
def busy_vacancy(spark, monkeypatch):
    """A warehouse in whose log, made up for the test, vacancy 100 has 400 of 500 rows, and a task should get 50."""
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 50)
    monkeypatch.setattr(dealing, "BUSY_ROWS", 50)
    log = spark.range(500).select(
        F.col("id").alias("candidate_joborder_status_history_id"), (F.col("id") + 1000).alias("candidate_id"),
        F.when(F.col("id") < 400, 100).when(F.col("id") < 420, 101).otherwise(F.col("id")).cast("long").alias("joborder_id"),
        F.lit("2025-01-02 09:00:00").cast("timestamp_ntz").alias("date"), F.lit(0).cast("long").alias("status_from"),
        F.lit(400).cast("long").alias("status_to"), F.lit("2025-01-02 09:00:00").cast("timestamp_ntz").alias("date_modified"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield Warehouse(spark, tiny_sources(spark).replace(crm_status_history=log))
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def most_rows_of_a_task(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def clients(df):
    return {r.clientkey: r["count"] for r in df.groupBy("clientkey").count().collect()}


def plan(df, part="executedPlan"):
    return getattr(df._jdf.queryExecution(), part)().toString()


def shuffles(df):
    return plan(df).count("Exchange hashpartitioning")


def test_totals_of_applications_shuffle_the_log_once(w):
    assert shuffles(w.fact_application.agg(F.count("*"), F.sum("reachedinterview"))) == 1


def test_moves_between_stages_shuffle_the_log_once(w):
    moves = w.fact_application_line.groupBy("statusfromkey", "statustokey", "daysinpreviousstage").count()
    assert shuffles(moves) == 2  # the log by application, then the counts


def test_applications_by_day_shuffle_the_log_once(w):
    by_day = w.fact_application.groupBy("submitteddatekey").agg(F.count("*"), F.sum("reachedinterview"))
    assert shuffles(by_day) == 2  # the log by application, then the counts


def test_only_the_days_asked_for_are_shuffled(w):
    recent = w.fact_application_line.where("eventdatekey >= 20250120").select("consultantkey", "statustokey")
    assert "20250120" in plan(recent, "optimizedPlan").split("RepartitionByExpression")[1]


def test_lines_are_sorted_by_application_once(w):
    days = {r.applicationlineid: r.daysinpreviousstage for r in w.fact_application_line.where("joborder_id = 100").collect()}
    assert days == {1: None, 2: 7, 3: 11, 4: 12, 10: None}
    assert plan(w.fact_application_line).count("Sort [candidate_id") == 1
    assert "HashAggregate(keys=[candidate_joborder_status_history_id" not in plan(w.fact_application_line)


def test_applications_with_an_offer_but_no_interview_shuffle_the_log_once(w):
    offers = w.fact_application.where("reachedoffer = 1 and reachedinterview = 0").select("candidate_id", "joborder_id")
    assert shuffles(offers) == 1
    assert [tuple(r) for r in offers.collect()] == [(12, 999)]


def test_applications_by_vacancy_look_up_vacancies_only(w):
    by_vacancy = w.fact_application.groupBy("vacancykey").count()
    assert shuffles(by_vacancy) == 4  # the log, applications and vacancies by vacancy, then the counts


def test_column_tests_read_stored_tables(spark, data_dir):
    tests = quality.schema_tests(spark, os.path.join(data_dir, "sf0.001"))
    assert "candidate_joborder_status_history_id" not in plan(tests)  # a column of the raw log only


def test_rows_without_parent_are_counted_per_key(spark):
    child = spark.createDataFrame([(1,), (2,), (2,), (3,), (None,)], "k int")
    parent = spark.createDataFrame([(1,), (1,), (None,)], "id int")
    assert count_without_parent(child, "k", parent, "id").first().failures == 3
    assert count_without_parent(child, "k", parent, "id", F.col("k") == 1).first().failures == 0


def test_moves_between_stages_need_no_larger_tasks_on_a_longer_log(long_log):
    w, tasks = long_log
    moves = w.fact_application_line.groupBy("statusfromkey", "statustokey", "daysinpreviousstage").count()
    assert f", {tasks}), REPARTITION_BY_NUM" in plan(moves)


def test_applications_by_day_need_no_larger_tasks_on_a_longer_log(long_log):
    w, tasks = long_log
    assert f", {tasks}), REPARTITION_BY_NUM" in plan(w.fact_application.groupBy("submitteddatekey").count())


def test_lines_look_up_vacancies_in_as_many_tasks_as_a_longer_log_needs(spark, long_log):
    w, tasks = long_log
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        recent = plan(w.fact_application_line.where("eventdatekey >= 20250120").select("consultantkey", "statustokey"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert re.search(rf"hashpartitioning\(joborder_id#\d+L, {tasks}\)", recent)


def test_lines_keep_their_rows_when_dealt_to_more_tasks(w, long_log):
    many, tasks = long_log
    assert many.fact_application_line.exceptAll(w.fact_application_line).isEmpty()
    assert many.fact_application_line.count() == w.fact_application_line.count()
    assert f", {tasks}), REPARTITION_BY_NUM" in plan(many.fact_application_line)


def test_offers_without_interview_need_no_larger_tasks_on_a_longer_log(long_log):
    w, tasks = long_log
    offers = quality.offer_has_interview_failures(w)
    assert f", {tasks}), REPARTITION_BY_NUM" in plan(offers)
    assert [tuple(r) for r in offers.collect()] == [(12, 999)]


def test_applications_look_up_vacancies_in_as_many_tasks_as_a_longer_log_needs(spark, long_log):
    w, tasks = long_log
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        by_vacancy = plan(w.fact_application.groupBy("vacancykey").count())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert re.search(rf"hashpartitioning\(joborder_id#\d+L, {tasks}\)", by_vacancy)


def test_the_gate_of_a_build_stores_no_copy_of_the_log(spark, tmp_path):
    w = Warehouse(spark, tiny_sources(spark), str(tmp_path)).warm()
    failures = {r.check_name: r.failures for r in quality.gate(w).collect()}
    assert failures["reconcile_applications"] == failures["reconcile_application_lines"] == 0
    assert not (tmp_path / "stage_status_history").exists()


def test_lines_of_a_busy_vacancy_are_shared_by_tasks(busy_vacancy):
    lines = busy_vacancy.fact_application_line
    assert clients(lines) == {1000: 400, 1001: 20, -1: 80}
    assert most_rows_of_a_task(lines) < 150


def test_applications_of_a_busy_vacancy_are_shared_by_tasks(busy_vacancy):
    applications = busy_vacancy.fact_application
    assert clients(applications) == {1000: 400, 1001: 20, -1: 80}
    assert most_rows_of_a_task(applications.select("candidate_id", "clientkey")) < 150


def test_offers_without_interview_are_read_from_applications_that_many_tasks_stored(spark, busy_vacancy, tmp_path):
    offers = busy_vacancy.sources["crm_status_history"].withColumn("status_to", F.lit(600).cast("long"))
    w = Warehouse(spark, busy_vacancy.sources.replace(crm_status_history=offers), str(tmp_path))
    assert quality.offer_has_interview_failures(w).count() == 500
    assert w.fact_application.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] < 150


def same_rows(one, other):
    return one.columns == other.columns and Counter(one.collect()) == Counter(other.collect())


def test_a_published_warehouse_has_the_same_application_facts(spark, w, tmp_path):
    published = PublishedWarehouse(spark, w.sources, str(tmp_path)).warm()
    for name in ("fact_application", "fact_application_line"):
        assert same_rows(published.table(name), w.table(name))
    assert published.staged_count.first().staged == 10  # a repeated row counts once
    assert same_rows(quality.gate(published), quality.gate(w))


def test_a_published_warehouse_has_the_same_facts_of_a_busy_vacancy(spark, busy_vacancy, tmp_path):
    published = PublishedWarehouse(spark, busy_vacancy.sources, str(tmp_path)).warm()
    for name in ("fact_application", "fact_application_line"):
        assert same_rows(published.table(name), busy_vacancy.table(name))
    by_file = published.application_history.groupBy(F.input_file_name()).count()
    assert by_file.agg(F.max("count")).first()[0] < 150


def test_a_published_warehouse_shuffles_and_stores_the_log_once_for_both_facts(spark, busy_vacancy, tmp_path):
    lazy = PublishedWarehouse(spark, busy_vacancy.sources)
    assert len(re.findall(r"hashpartitioning\(_shared_by", plan(lazy.application_history))) == 1
    assert "hashpartitioning(candidate_id" not in plan(lazy.application_history)
    PublishedWarehouse(spark, busy_vacancy.sources, str(tmp_path)).warm()
    assert not [n for n in ("fact_application", "fact_application_line", "stage_status_history") if (tmp_path / n).exists()]

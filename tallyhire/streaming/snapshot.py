"""The application milestone snapshot and daily status counts, kept up to date as the status log arrives.

Everything stored can be merged in any order and any number of times: milestones are
the earliest time of a code, the current status is that of the latest event, and the
count of a day only grows.  So a batch is stored as the rows it changed, in a Parquet
folder of its own, and readers take the minimum or maximum per key.  A batch costs as much as it has
rows, late rows update what they belong to, and one applied again changes nothing.

The streams keep their state and progress in Structured Streaming's checkpoint, from
which a stopped stream goes on.  On a cluster, choose the RocksDB state store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhire.operators.events import MILESTONES
from tallyhire.operators.keys import remap_merged_ids
from tallyhire.sources.workspace import path_exists

# Declared schema of the raw status log, for reading it as a stream.
STATUS_LOG_SCHEMA = T.StructType([
    T.StructField("candidate_joborder_status_history_id", T.LongType()),
    T.StructField("candidate_id", T.LongType()),
    T.StructField("joborder_id", T.LongType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("status_from", T.LongType()),
    T.StructField("status_to", T.LongType()),
    T.StructField("date_modified", T.TimestampNTZType()),
])

APPLICATION = ["candidate_id", "joborder_id"]
MILESTONE_COLUMNS = [f"{name}_at" for name in MILESTONES] + ["exit_at"]
SNAPSHOT_SCHEMA = ", ".join(
    [f"{c} bigint" for c in APPLICATION] + [f"{c} timestamp_ntz" for c in MILESTONE_COLUMNS]
    + ["latest struct<event_at: timestamp_ntz, status_history_id: bigint, status_to_code: bigint>"])
COUNTS_SCHEMA = "event_date date, status_to_code bigint, changes bigint"


def _milestones(raw: DataFrame, merges: DataFrame) -> DataFrame:
    """Milestones, first exit and latest event of every application in `raw`, a batch or a stream of the log."""
    events = remap_merged_ids(raw.select(
        F.col("candidate_joborder_status_history_id").alias("status_history_id"), *APPLICATION,
        F.col("date").alias("event_at"), F.col("status_to").alias("status_to_code")), merges)
    code = F.col("status_to_code")

    def first(condition: Column, name: str) -> Column:
        return F.min(F.when(condition, F.col("event_at"))).alias(name)

    return events.groupBy(*APPLICATION).agg(
        *[first(code == c, f"{name}_at") for name, c in MILESTONES.items()],
        first(~code.isin(*MILESTONES.values()), "exit_at"),
        F.max(F.struct("event_at", "status_history_id", "status_to_code")).alias("latest"))


def _store(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Add a batch's rows to the table in `folder`; those of an earlier try may stay, as repeats change nothing."""
    rows.write.mode("append").parquet(f"{folder}/batch={batch_id}")


def _stored(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder).drop("batch")


def _run(changes: DataFrame, folder: str, checkpoint: str) -> None:
    """Store the rows that each micro-batch changes, until all available files are read."""
    def store(rows: DataFrame, batch_id: int) -> None:
        _store(rows, folder, batch_id)

    (changes.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def _log_stream(spark: SparkSession, landing_path: str, files_per_trigger: int) -> DataFrame:
    return spark.readStream.schema(STATUS_LOG_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(landing_path)


def merge_status_batch(folder: str, batch_id: int, raw_batch: DataFrame, merges: DataFrame) -> bool:
    """Merge one batch of raw status rows into the snapshot in `folder`; False if it was merged before.

    `merges` maps merged candidates to their survivors."""
    if path_exists(raw_batch.sparkSession, f"{folder}/batch={batch_id}/_SUCCESS"):
        return False
    _store(_milestones(raw_batch, merges), folder, batch_id)
    return True


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """One row per application from everything merged so far."""
    latest = F.max("latest")["status_to_code"].alias("current_status_code")
    return _stored(spark, folder, SNAPSHOT_SCHEMA).groupBy(*APPLICATION).agg(*[F.min(c).alias(c) for c in MILESTONE_COLUMNS], latest)


def run_snapshot_stream(spark: SparkSession, landing_path: str, merges: DataFrame, folder: str,
                        checkpoint: str, files_per_trigger: int = 100) -> DataFrame:
    """Stream the status log from a landing folder into the snapshot until all available files are read."""
    _run(_milestones(_log_stream(spark, landing_path, files_per_trigger), merges), folder, checkpoint)
    return read_snapshot(spark, folder)


def read_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Status changes per event day and target status."""
    return _stored(spark, folder, COUNTS_SCHEMA).groupBy("event_date", "status_to_code").agg(F.max("changes").alias("changes"))


def run_daily_counts_stream(spark: SparkSession, landing_path: str, folder: str, checkpoint: str,
                            files_per_trigger: int = 100) -> DataFrame:
    """Stream the status log into counts per event day and status; a repeated change counts once, however late."""
    changes = _log_stream(spark, landing_path, files_per_trigger).dropDuplicates(["candidate_joborder_status_history_id"])
    counts = changes.groupBy(F.to_date("date").alias("event_date"), F.col("status_to").alias("status_to_code")).agg(
        F.count(F.lit(1)).alias("changes"))
    _run(counts, folder, checkpoint)
    return read_daily_counts(spark, folder)

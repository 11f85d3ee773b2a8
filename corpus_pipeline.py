"""The corpus pipeline: from raw documents to token files for training.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written as
Parquet and read again as the next stage's documents.  All stages but the last return
the columns of their input.  Extra columns pass through unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhire.llm import decontamination, near_duplicates, source_mix, token_files, toxicity
from tallyhire.llm.common import read_table
from tallyhire.sources.workspace import materialize, new_run_dir


def _packed(docs: DataFrame, *columns: str) -> DataFrame:
    """The rows as one struct `_row`, beside the columns that an operator reads."""
    return docs.select(F.struct("*").alias("_row"), *columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is under the threshold; the model learns from the folder's labels."""
    model = toxicity.train_on_labels(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return docs.where(toxicity.toxicity_score(model, F.col("text"), spark) < toxicity.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal or similar texts."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    found = decontamination.find_benchmark_passages(_packed(docs, "text"), read_table(spark, folder, "benchmark"))
    return found.where(F.size("runs") == 0).select("_row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources mixed to their target weights: a document comes as often as the mix takes it."""
    mixed = source_mix.mix_sources(_packed(docs, "doc_id", "source", "text"))
    taken = source_mix.repeat_taken(mixed, F.col("mix"))
    # a document cut at the end of its shard's quota has a shorter text
    row = F.col("_row").withField("text", F.col("text")).withField(
        "n_chars", F.when(F.col("text") == F.col("_row.text"), F.col("_row.n_chars")).otherwise(F.length("text")))
    return taken.select(row.alias("_row")).select("_row.*")


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the documents to token files; returns their index with checksums of the ids read back."""
    out = new_run_dir(spark, "training-tokens")
    out = out if "://" in out else f"file://{out}"
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_files.read_token_checksums(token_files.write_token_files(docs, out, tokenizer, end_id=2), out)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), new_run_dir(spark, f"stage-{name}"))
    return docs

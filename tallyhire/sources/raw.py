"""Access to the twelve raw source exports.

Each source is a Parquet dataset named after the source under one folder.
Reading is lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhire.sources.workspace import path_exists

# The raw sources of the warehouse: CRM, finance, access list, downloaded payloads, reference lists.
SOURCE_TABLES = (
    "crm_status_history",
    "crm_job_orders",
    "crm_candidates",
    "crm_users",
    "crm_companies",
    "fin_placements",
    "fin_documents",
    "fin_targets",
    "sec_team_access",
    "api_payloads",
    "ref_offices",
    "ref_codes",
)


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(source_path(source_dir, name))


def source_exists(spark: SparkSession, source_dir: str, name: str) -> bool:
    """Whether a source dataset is present, as the session's file system sees it."""
    return path_exists(spark, source_path(source_dir, name))


class Sources(Mapping):
    """The raw tables of one load, by name.

    Built either from a folder of Parquet datasets or from DataFrames supplied
    directly (a stand-in source set).  Lookups are lazy and memoised.
    """

    def __init__(self, spark: SparkSession, source_dir: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.source_dir is None or name not in SOURCE_TABLES:
                raise KeyError(name)
            self._frames[name] = read_source(self.spark, self.source_dir, name)
        return self._frames[name]

    def __iter__(self):
        return iter(SOURCE_TABLES)

    def __len__(self):
        return len(SOURCE_TABLES)

    def present(self, name: str) -> bool:
        if name in self._frames:
            return True
        return self.source_dir is not None and source_exists(self.spark, self.source_dir, name)

    def replace(self, **frames: DataFrame) -> "Sources":
        """A copy of this source set with some tables swapped for other DataFrames."""
        merged = {n: self[n] for n in SOURCE_TABLES if self.present(n)}
        merged.update(frames)
        return Sources(self.spark, None, merged)


#: Types of the source columns that are not text.
COLUMN_TYPES = {
    "crm_status_history": "candidate_joborder_status_history_id bigint, candidate_id bigint, joborder_id bigint, date timestamp_ntz,"
                          " status_from bigint, status_to bigint, date_modified timestamp_ntz",
    "crm_job_orders": "joborder_id bigint, company_id bigint, recruiter bigint, owner bigint, openings int, start_date date,"
                      " date_created timestamp_ntz, date_modified timestamp_ntz",
    "crm_candidates": "candidate_id bigint, date_created timestamp_ntz, date_modified timestamp_ntz, merged_into_id bigint,"
                      " merged_at timestamp_ntz",
    "crm_users": "user_id bigint, date_created timestamp_ntz, manager_user_id bigint, date_left timestamp_ntz, date_modified timestamp_ntz",
    "crm_companies": "company_id bigint, owner bigint, date_created timestamp_ntz, date_modified timestamp_ntz",
    "fin_placements": "joborder_id bigint, candidate_id bigint, consultant_user_id bigint",
    "fin_targets": "user_id bigint",
    "sec_team_access": "last_updated timestamp_ntz",
    "api_payloads": "fetched_at timestamp_ntz",
    "ref_offices": "region_sort_order int, last_updated timestamp_ntz",
    "ref_codes": "code bigint, group_code bigint, sort_order int, valid_from date, valid_to date, last_updated timestamp_ntz",
}


def typed(df: DataFrame, name: str) -> DataFrame:
    """A source landed as text with its columns' own types; text that is no such value becomes null."""
    types = dict(c.rsplit(" ", 1) for c in COLUMN_TYPES.get(name, "").split(", ") if c)
    types = {c.strip(): t for c, t in types.items()}
    return df.select(*[F.col(c).try_cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """A headered CSV export with every column kept as text; empty fields become null.

    Quotes are escaped by doubling.  Commas, quotes, line breaks and outer white space
    inside a quoted field survive.  Only an export with line breaks inside fields needs each
    of its files read by one task; all others are read in splits.
    """
    # A field that goes on in the next line leaves a line with an odd number of quotes.
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    breaks_inside = not spark.read.text(path).where(quotes % 2 == 1).isEmpty()
    return spark.read.csv(path, header=True, inferSchema=False, escape='"', multiLine=breaks_inside,
                          ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def read_json_text(spark: SparkSession, path: str) -> DataFrame:
    """Downloaded JSON files as one unparsed row per file: (filename, content, fetched_at).

    `path` may be a folder with subfolders; file names are relative to it, as in
    'fx/rates_2025-01.json'.  `fetched_at` is the file's modification time.
    """
    files = spark.read.option("recursiveFileLookup", True).text(path, wholetext=True)
    root = path.split("://")[-1].split("*")[0].rstrip("/") + "/"
    below = F.substring_index(F.url_decode("_metadata.file_path"), root, -1)
    return files.select(below.alias("filename"), F.col("value").alias("content"),
                        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("fetched_at"))

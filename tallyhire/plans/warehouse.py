"""The warehouse: every staged, dimension and fact table of one source load.

`Warehouse` wires the builders together and memoises each lazy DataFrame, so a
table used by several others (staged status log, vacancy keys, monthly rates)
is one plan.  With a persist folder, the shared inputs and every gold table
are written once and read back, cutting lineage: later queries and checks
read the stored tables instead of recomputing them.
"""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhire.operators.dealing import busy_groups, deal_lookup
from tallyhire.plans import dimensions as D
from tallyhire.plans import facts as X
from tallyhire.plans import staging as S
from tallyhire.sources.raw import SOURCE_TABLES, Sources, source_path
from tallyhire.sources.workspace import materialize, new_run_dir

GOLD_TABLES = (
    "dim_date", "dim_office", "dim_industry", "dim_discipline", "dim_consultant", "dim_client",
    "dim_vacancy", "dim_stage", "sec_user_team", "fact_application", "fact_application_line",
    "fact_placement", "fact_fee_transaction", "fact_target",
)

# Published column order of each staged and gold table.
PUBLISHED_COLUMNS = {
    "stage_job_orders": S.stage_job_orders_columns,
    "stage_candidates": S.stage_candidates_columns,
    "stage_status_history": S.stage_status_history_columns,
    "stage_placements": S.stage_placements_columns,
    "stage_transactions": S.stage_transactions_columns,
    "stage_targets": S.stage_targets_columns,
    "dim_date": D.dim_date_columns,
    "dim_office": D.dim_office_columns,
    "dim_industry": D.dim_industry_columns,
    "dim_discipline": D.dim_discipline_columns,
    "dim_consultant": D.dim_consultant_columns,
    "dim_client": D.dim_client_columns,
    "dim_vacancy": D.dim_vacancy_columns,
    "dim_stage": D.dim_stage_columns,
    "fx_rate_monthly": D.fx_rate_monthly_columns,
    "sec_user_team": D.sec_user_team_columns,
    "fact_application": X.fact_application_columns,
    "fact_application_line": X.fact_application_line_columns,
    "fact_placement": X.fact_placement_columns,
    "fact_fee_transaction": X.fact_fee_transaction_columns,
    "fact_target": X.fact_target_columns,
}


# Tables written once per session and source load when a warehouse is opened with
# materialisation: the shared inputs of several facts and every gold table.
MATERIALIZED = (
    "stage_status_history", "vacancy_keys", "placement_keys", "fx_rate_monthly", *GOLD_TABLES,
)

# Stored facts are sorted by their main date key inside each file, so Parquet row-group
# statistics let date-range filters skip most of a file (a local sort, no shuffle).
CLUSTER_BY = {
    "fact_application": "submitteddatekey",
    "fact_application_line": "eventdatekey",
    "fact_placement": "placeddatekey",
    "fact_fee_transaction": "documentdatekey",
    "fact_target": "datekey",
}

_OPEN: dict[tuple, "Warehouse"] = {}
_SEEN: set[tuple] = set()
# Source loads whose warehouses stay open in one process, least recently used dropped first.
OPEN_LIMIT = 4
_LOCKS: dict[tuple[int, str], threading.Lock] = {}
_LOCKS_GUARD = threading.Lock()

# Tables of one wave built as concurrent jobs.
WARM_THREADS = 4
# Build order for warming the cache: each wave only reads tables of earlier waves.
WARM_WAVES = (
    ("stage_status_history", "vacancy_keys", "fx_rate_monthly", "dim_date", "dim_office", "dim_industry",
     "dim_discipline", "dim_stage", "dim_consultant", "dim_client", "dim_vacancy", "sec_user_team"),
    ("fact_application", "fact_application_line", "placement_keys", "fact_target"),
    ("fact_placement", "fact_fee_transaction"),
)
# Intermediate tables a gold table reads.
WARM_NEEDS = {
    "fact_application": ("vacancy_keys",),
    "fact_application_line": ("vacancy_keys",),
    "fact_placement": ("vacancy_keys", "fx_rate_monthly"),
    "fact_fee_transaction": ("placement_keys", "vacancy_keys", "fx_rate_monthly"),
}


def _lock_for(w: "Warehouse", name: str) -> threading.Lock:
    with _LOCKS_GUARD:
        return _LOCKS.setdefault((id(w), name), threading.Lock())


def source_fingerprint(spark: SparkSession, source_dir: str) -> tuple:
    """(path, size, modification time) of every file of the source folder's tables.

    Listing runs through the Hadoop file system, so it costs metadata calls only.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    entries = []
    for name in SOURCE_TABLES:
        path = jvm.org.apache.hadoop.fs.Path(source_path(source_dir, name))
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            continue
        it = fs.listFiles(path, True)
        while it.hasNext():
            st = it.next()
            entries.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return tuple(sorted(entries))


class Warehouse:
    """All tables of one load as lazy DataFrames.

    With `persist_root`, each table in MATERIALIZED is written there on first use
    and read back, so later queries of the same session read the stored table
    instead of recomputing its lineage.
    """

    stored_tables = MATERIALIZED

    def __init__(self, spark: SparkSession, sources: Sources, persist_root: str | None = None):
        self.spark = spark
        self.sources = sources
        self.persist_root = persist_root

    @classmethod
    def open(cls, spark: SparkSession, source_dir: str, materialize_tables: bool | None = None) -> "Warehouse":
        """The warehouse of a source folder.

        materialize_tables: True writes each table once and shares the warehouse across
        queries of the session; False builds lazy plans only; None (default) does the
        latter on the first query of a source load and the former once it is reused, so
        a one-off query pays no writes and a session of queries builds each table once.
        """
        if materialize_tables is False:
            return cls(spark, Sources(spark, source_dir))
        key = (spark.sparkContext.applicationId, source_dir.rstrip("/"), source_fingerprint(spark, source_dir))
        if materialize_tables is None and key not in _SEEN and key not in _OPEN:
            _SEEN.add(key)
            return cls(spark, Sources(spark, source_dir))
        _SEEN.add(key)
        w = _OPEN.pop(key, None)
        if w is None or w.spark is not spark:
            w = cls(spark, Sources(spark, source_dir), new_run_dir(spark, "gold-cache"))
        _OPEN[key] = w
        while len(_OPEN) > OPEN_LIMIT:
            _OPEN.pop(next(iter(_OPEN)))
        return w

    def __getattribute__(self, name: str):
        if name in type(self).stored_tables:
            d = object.__getattribute__(self, "__dict__")
            if name in d:
                return d[name]
            with _lock_for(self, name):
                if name in d:
                    return d[name]
                df = object.__getattribute__(self, "_build")(name)
                root = d.get("persist_root")
                if root is not None:
                    order = CLUSTER_BY.get(name)
                    stored = df.sortWithinPartitions(order) if order else df
                    df = materialize(stored, f"{root}/{name}")
                d[name] = df
                return df
        return object.__getattribute__(self, name)

    def warm(self, names=GOLD_TABLES) -> "Warehouse":
        """Materialise tables in dependency waves; tables of one wave are built as concurrent jobs."""
        wanted = set(names)
        with ThreadPoolExecutor(max_workers=WARM_THREADS) as pool:
            for wave in WARM_WAVES:
                todo = [n for n in wave if n in wanted or any(n in WARM_NEEDS.get(x, ()) for x in wanted)]
                list(pool.map(lambda n: getattr(self, n), todo))
        return self

    def _build(self, name: str) -> DataFrame:
        return getattr(type(self), name).func(self)

    def table(self, name: str) -> DataFrame:
        """A staged or gold table in its published shape."""
        df = getattr(self, name)
        cols = PUBLISHED_COLUMNS.get(name)
        return df.select(*cols) if cols else df

    # ------------------------------------------------------------ staged
    @cached_property
    def bad_payloads(self) -> DataFrame:
        return S.bad_payloads(self.sources["api_payloads"])

    @cached_property
    def stage_fx_rates(self) -> DataFrame:
        return S.stage_fx_rates(self.sources["api_payloads"])

    @cached_property
    def stage_bank_holidays(self) -> DataFrame:
        return S.stage_bank_holidays(self.sources["api_payloads"])

    @cached_property
    def stage_job_orders(self) -> DataFrame:
        return S.stage_job_orders(self.sources["crm_job_orders"])

    @cached_property
    def stage_candidates(self) -> DataFrame:
        return S.stage_candidates(self.sources["crm_candidates"])

    @cached_property
    def status_events(self) -> DataFrame:
        return S.status_events(self.sources["crm_status_history"], self.sources["crm_candidates"])

    @cached_property
    def log_rows(self) -> int:
        """Rows of the status log, repeats included; Parquet files state theirs without being read."""
        return self.sources["crm_status_history"].count()

    @cached_property
    def busy_vacancies(self) -> list[int]:
        """Groups of vacancies in which one holds more of the status log than a task should get."""
        return busy_groups(self.sources["crm_status_history"], self.log_rows, "joborder_id")

    @cached_property
    def distinct_events(self) -> DataFrame:
        return S.distinct_events(self.status_events, self.log_rows)

    @cached_property
    def staged_count(self) -> DataFrame:
        """One row with the number (`staged`) of distinct status changes."""
        return self.distinct_events.agg(F.count(F.lit(1)).alias("staged"))

    @cached_property
    def stage_status_history(self) -> DataFrame:
        return self.distinct_events

    @cached_property
    def stage_users(self) -> DataFrame:
        return S.stage_users(self.sources["crm_users"])

    @cached_property
    def stage_companies(self) -> DataFrame:
        return S.stage_companies(self.sources["crm_companies"])

    @cached_property
    def stage_placements(self) -> DataFrame:
        return S.stage_placements(self.sources["fin_placements"], self.sources["crm_candidates"])

    @cached_property
    def stage_transactions(self) -> DataFrame:
        return S.stage_transactions(self.sources["fin_documents"])

    @cached_property
    def stage_targets(self) -> DataFrame:
        return S.stage_targets(self.sources["fin_targets"])

    @cached_property
    def sec_user_team(self) -> DataFrame:
        return S.stage_user_team(self.sources["sec_team_access"])

    # ------------------------------------------------------------ dimensions
    @cached_property
    def dim_date(self) -> DataFrame:
        return D.dim_date(self.spark, self.stage_bank_holidays)

    @cached_property
    def dim_office(self) -> DataFrame:
        return D.dim_office(self.sources["ref_offices"])

    @cached_property
    def dim_industry(self) -> DataFrame:
        return D.dim_industry(self.sources["ref_codes"])

    @cached_property
    def dim_discipline(self) -> DataFrame:
        return D.dim_discipline(self.sources["ref_codes"])

    @cached_property
    def dim_stage(self) -> DataFrame:
        return D.dim_stage(self.sources["ref_codes"])

    @cached_property
    def dim_consultant(self) -> DataFrame:
        return D.dim_consultant(self.stage_users)

    @cached_property
    def dim_client(self) -> DataFrame:
        return D.dim_client(self.stage_companies)

    @cached_property
    def dim_vacancy(self) -> DataFrame:
        return D.dim_vacancy(self.stage_job_orders, self.sources["ref_offices"])

    @cached_property
    def fx_rate_monthly(self) -> DataFrame:
        return D.fx_rate_monthly(self.stage_fx_rates)

    # ------------------------------------------------------------ facts
    @cached_property
    def vacancy_keys(self) -> DataFrame:
        return X.vacancy_keys(self.stage_job_orders, self.stage_companies, self.sources["ref_codes"],
                              self.stage_users, self.dim_office)

    @cached_property
    def placement_keys(self) -> DataFrame:
        return X.placement_keys(self.stage_placements, self.vacancy_keys, self.stage_users, self.dim_office)

    @cached_property
    def fact_application(self) -> DataFrame:
        return X.fact_application(self.distinct_events, deal_lookup(self.vacancy_keys, self.log_rows, "_job_id"), self.dim_stage,
                                  deal_lookup(self.stage_candidates, self.log_rows, "candidate_id"), self.busy_vacancies)

    @cached_property
    def fact_application_line(self) -> DataFrame:
        return X.fact_application_line(self.distinct_events, deal_lookup(self.vacancy_keys, self.log_rows, "_job_id"), self.dim_stage,
                                       self.busy_vacancies)

    @cached_property
    def fact_placement(self) -> DataFrame:
        return X.fact_placement(self.stage_placements, self.vacancy_keys, self.stage_users, self.dim_office,
                                self.stage_job_orders, self.status_events, self.fx_rate_monthly,
                                self.stage_candidates)

    @cached_property
    def fact_fee_transaction(self) -> DataFrame:
        return X.fact_fee_transaction(self.stage_transactions, self.placement_keys, self.fx_rate_monthly)

    @cached_property
    def fact_target(self) -> DataFrame:
        return X.fact_target(self.stage_targets, self.stage_users, self.dim_office)


class PublishedWarehouse(Warehouse):
    """A warehouse that is built to be checked and published once.

    The status log is by far its largest table, so it is shuffled and stored once for both application facts.
    Candidates are looked up, and rows sorted by date, only when the facts are published, as no check asks for either.
    """

    stored_tables = ("application_history", *[n for n in MATERIALIZED if n not in ("fact_application", "fact_application_line")])

    @cached_property
    def _staged(self) -> Observation:
        return Observation("staged_status_changes")

    @cached_property
    def application_history(self) -> DataFrame:
        return X.application_history(self.status_events, self.log_rows, deal_lookup(self.vacancy_keys, self.log_rows, "_job_id"),
                                     self.dim_stage, self.busy_vacancies, self._staged)

    @cached_property
    def staged_count(self) -> DataFrame:
        self.application_history  # counted while it is stored
        return self.spark.range(1).select(F.lit(self._staged.get["rows"]).alias("staged"))

    @cached_property
    def fact_application(self) -> DataFrame:
        candidates = deal_lookup(self.stage_candidates, self.log_rows, "candidate_id")
        return X.applications_of(self.application_history, candidates).sortWithinPartitions(CLUSTER_BY["fact_application"])

    @cached_property
    def fact_application_line(self) -> DataFrame:
        return self.application_history.drop("application").sortWithinPartitions(CLUSTER_BY["fact_application_line"])

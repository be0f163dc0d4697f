"""Merging sales extracts into the lake table, one committed load per extract, readable as of any load.

The table is an append-only history: each load appends the extract's validated rows (one per
``transaction_id``, NULL ids rejected) under its own ``load_id`` partition, and only then records
itself in a small loads log. Extracts pending together are applied in one Spark job. A load that crashed
before its log entry is not visible and is applied again on restart.

Now and then the merged table is written down as a snapshot, ever more rarely as it grows, so that all snapshots together
stay in proportion to the table. Reading takes the newest
snapshot that the asked time allows, and opens only the loads after it; per ``transaction_id`` the latest
load wins. Reading "as of" a time uses only the loads that arrived by then, so older states stay
reproducible whatever came later.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakecraft.functions.timestamps import to_utc_timestamp_strict
from lakecraft.lake.tables import list_dir, table_root
from lakecraft.operators.dedup import dedup_by_key
from lakecraft.plans.social import file_first_arrivals
from lakecraft.plans.sqlref import with_ctes
from lakecraft.plans.transactions import SALES_COLUMNS, clean_transactions, clean_transactions_sql
from lakecraft.sources.files import raw_table, source_id
from lakecraft.streaming.versioned import path_exists

LOADS_SCHEMA = "load_seq bigint, load_id string, file_name string, arrived_at timestamp"
# Loads between two snapshots of the merged table, at least, and the part of all loads (a fourth) that they must be.
SNAPSHOT_LOADS, SNAPSHOT_SHARE = 32, 4
# Default audit time (UTC wall clock).
DEFAULT_AS_OF = "2024-04-01 00:00:00"


class SalesHistory:
    """The versioned transactions table at ``root`` (``history/``, ``loads/`` and ``snapshots/`` below it)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.history = f"{root.rstrip('/')}/history"
        self.loads = f"{root.rstrip('/')}/loads"
        self.snapshots = f"{root.rstrip('/')}/snapshots"

    def committed(self) -> DataFrame:
        if not path_exists(self.spark, self.loads):
            return self.spark.createDataFrame([], LOADS_SCHEMA)
        return self.spark.read.schema(LOADS_SCHEMA).parquet(self.loads)

    def applied_files(self) -> set[str]:
        return {r["file_name"] for r in self.committed().select("file_name").distinct().collect()}

    def apply(self, raw: DataFrame, pending: list[tuple[str, object, int]]) -> int:
        """Append the extracts ``pending`` ((file name, arrival, load number)) in one job, then commit them.

        Each extract is deduplicated on its own and lands in its own ``load_id`` partition; the
        loads log entries are written together afterwards, so a crash before that leaves only
        invisible partitions, which the next run re-applies under new ids.
        """
        if not pending:
            return 0
        loads = [(seq, f"{seq:08d}-{uuid.uuid4().hex[:12]}", name, arrived) for name, arrived, seq in pending]
        log = self.spark.createDataFrame(loads, LOADS_SCHEMA)
        # One row per pending extract joins the extract's rows to its load number and id.
        extracts = raw.filter(F.col("transaction_id").isNotNull()).join(
            log.select(F.col("file_name").alias("source_file"), "load_seq", "load_id"), "source_file")
        # The rows of a load meet before the write, so that it gets one file and not one from every task.
        rows = clean_transactions(extracts, per=("load_seq", "load_id")).hint("rebalance", "load_id")
        obs = Observation(f"loads_{loads[0][1]}")
        rows.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("append").partitionBy("load_id").parquet(self.history)
        log.write.mode("append").parquet(self.loads)
        try:
            return int(obs.get["n"])
        except Exception:
            # An empty plan may skip the metric; count the new loads' committed rows instead.
            ids = [load_id for _, load_id, _, _ in loads]
            return self.spark.read.parquet(self.history).filter(F.col("load_id").isin(ids)).count()

    def last_load(self) -> int:
        return self.committed().agg(F.max("load_seq")).first()[0] or 0

    def load_rows(self, after: int = 0, loads: DataFrame | None = None) -> DataFrame:
        """The validated rows of each committed load numbered above ``after``, with ``load_seq`` and ``arrived_at``.

        ``loads`` restricts them to some entries of the loads log. If an extract was committed twice (a replay), the first commit counts.
        """
        if not path_exists(self.spark, self.history):
            return self.spark.createDataFrame([], f"{SALES_SCHEMA}, load_seq bigint, arrived_at timestamp")
        chosen = dedup_by_key(self.committed() if loads is None else loads, ["file_name"], ["load_seq", "load_id"]).select("load_id", "arrived_at")
        # Load ids begin with the padded load number, so older partitions are not even listed.
        later = self.spark.read.parquet(self.history).where(F.col("load_id") >= f"{after + 1:08d}")
        return later.join(chosen, "load_id").select(*SALES_COLUMNS, "load_seq", "arrived_at")

    def _merged(self, loads: DataFrame, last: int) -> DataFrame:
        """One row per transaction after the entries ``loads`` of the log, which hold all loads up to number ``last``."""
        whole = [p for p in list_dir(self.spark, self.snapshots) if path_exists(self.spark, f"{p}/_SUCCESS")]
        usable = [p for p in whole if int(p.rsplit("/", 1)[-1].split("-")[0]) <= last]
        newest = max(usable, default=None)
        rows = self.load_rows(int(newest.rsplit("/", 1)[-1].split("-")[0]) if newest else 0, loads).drop("arrived_at")
        if newest:
            rows = rows.unionByName(self.spark.read.schema(f"{SALES_SCHEMA}, load_seq bigint").parquet(newest))
        return dedup_by_key(rows, ["transaction_id"], ["load_seq", "source_row"], latest=True)

    def write_snapshots(self, every: int = SNAPSHOT_LOADS) -> None:
        """Write down the merged table after each ``every`` loads that have no snapshot yet. An unfinished one never counts."""
        done = [int(p.rsplit("/", 1)[-1].split("-")[0]) for p in list_dir(self.spark, self.snapshots) if path_exists(self.spark, f"{p}/_SUCCESS")]
        for upto in range(max(done, default=0) + every, self.last_load() + 1, every):
            self._merged(self.committed().where(F.col("load_seq") <= upto), upto).write.parquet(f"{self.snapshots}/{upto:08d}-{uuid.uuid4().hex[:12]}")

    def read(self, as_of: str | None = None) -> DataFrame:
        """The table after every committed load (arrived at or before ``as_of``, UTC text, when given)."""
        loads, last = self.committed(), self.last_load()
        if as_of is not None:
            in_time = F.col("arrived_at") <= to_utc_timestamp_strict(F.lit(as_of), "yyyy-MM-dd HH:mm:ss")
            first_late = loads.where(~in_time).agg(F.min("load_seq")).first()[0]
            loads, last = loads.where(in_time), last if first_late is None else first_late - 1
        return self._merged(loads, last).select(*SALES_COLUMNS)


SALES_SCHEMA = ("transaction_id bigint, first_name string, last_name string, car_name string, car_model string, "
            "country string, zip_code string, payment_method string, transaction_status string, amount float, "
                "car_model_year int, transaction_date date, source_file string, source_row bigint")


def sales_extracts(landing: DataFrame, pattern: str = r"^sales-.*\.db$") -> list[tuple[str, object]]:
    """Distinct sales extracts with their first arrival, in arrival order (ties by name).

    One row per file reaches the driver; this is the folder's file list, not table data.
    """
    firsts = file_first_arrivals(landing.filter(F.col("file_name").rlike(pattern)))
    return [(r["file_name"], r["first_arrival"]) for r in firsts.orderBy("first_arrival", "file_name").collect()]


def upsert_extracts(history: SalesHistory, raw: DataFrame, extracts: list[tuple[str, object]]) -> int:
    """Apply every extract not yet committed, numbered in the given order; returns the rows appended."""
    done = history.applied_files()
    seq = history.last_load()
    pending = []
    for file_name, arrived_at in extracts:
        if file_name not in done:
            seq += 1
            pending.append((file_name, arrived_at, seq))
            done.add(file_name)
    rows = history.apply(raw, pending)
    history.write_snapshots(max(SNAPSHOT_LOADS, history.last_load() // SNAPSHOT_SHARE))
    return rows


def merged_history(spark: SparkSession, tables: str) -> SalesHistory:
    """The history of a landing source after every extract so far; files are told apart by name within a source."""
    history = SalesHistory(spark, table_root(spark, f"lake.transactions_merged_{source_id(tables)}"))
    upsert_extracts(history, raw_table(spark, tables, "car_transactions"),
                    sales_extracts(raw_table(spark, tables, "landing_files")))
    return history


def upsert_transactions_job(spark: SparkSession, tables: str) -> DataFrame:
    """Merge every sales extract in arrival order; the merged table, one row per transaction."""
    return merged_history(spark, tables).read()


def transactions_as_of_load_job(spark: SparkSession, tables: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The merged table as it stood after the loads that arrived by ``as_of`` (UTC)."""
    return merged_history(spark, tables).read(as_of=as_of)


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _merged_sql(as_of_filter: str = "") -> str:
    loads = rf"""
SELECT file_name, row_number() OVER (ORDER BY first_arrival, file_name) AS load_seq
FROM (SELECT file_name, MIN(arrived_at) AS first_arrival FROM landing_files
      WHERE regexp_matches(file_name, '^sales-.*\.db$') GROUP BY 1) f {as_of_filter}"""
    extracts = """
SELECT t.*, l.load_seq FROM car_transactions t JOIN loads l ON t.source_file = l.file_name
WHERE t.transaction_id IS NOT NULL"""
    body = clean_transactions_sql("extracts", "load_seq DESC, source_row DESC", carry=", load_seq")
    return with_ctes("SELECT * EXCLUDE (load_seq) FROM merged", loads=loads, extracts=extracts, merged=body)


UPSERT_TRANSACTIONS_SQL = _merged_sql()
TRANSACTIONS_AS_OF_LOAD_SQL = _merged_sql(f"WHERE first_arrival <= TIMESTAMP '{DEFAULT_AS_OF}'")

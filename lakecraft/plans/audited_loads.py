"""Sales extracts that are checked before they reach the lake table.

Pending extracts are staged and validated first. Good ones are merged into a new version of the table, which one catalog
change swaps in; bad ones stay staged for review. The log of loads counts only together with the table version
it describes, so a run that stops anywhere leaves the previous table and log, and the next run repeats its work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecraft.lake.tables import committed_notes, committed_table, replace_table, table_root
from lakecraft.operators.dedup import dedup_by_key
from lakecraft.plans.sales_loads import SALES_SCHEMA, sales_extracts
from lakecraft.plans.sqlref import with_ctes
from lakecraft.plans.transactions import QUARANTINE_TRANSACTIONS_SQL, SALES_COLUMNS, clean_transactions, sale_reasons
from lakecraft.sources.files import raw_table, source_id
from lakecraft.streaming.versioned import path_exists

#: Share of bad rows, in percent, up to which a load passes.
MAX_BAD_PERCENT = 15
LOAD_COLUMNS = ("file_name", "load_order", "rows", "bad_rows", "passed", "table_rows")
#: ``batch`` names the loads staged together; ``merged`` tells that their outcome counts only with a table version noted with that name.
LOAD_SCHEMA = "file_name string, load_order int, rows bigint, bad_rows bigint, passed boolean, table_rows bigint, batch string, merged boolean"


class AuditedSales:
    """The lake table ``name`` of merged sales, with its loads log and staged extracts beside the versions."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name
        self.log, self.staged = (f"{table_root(spark, name)}/{part}" for part in ("loads", "staged"))

    def loads(self) -> DataFrame:
        """One row per load: its counts, whether it passed, and the rows of the table after it."""
        if not path_exists(self.spark, self.log):
            return self.spark.createDataFrame([], LOAD_SCHEMA)
        entries, notes = self.spark.read.schema(LOAD_SCHEMA).parquet(self.log), committed_notes(self.spark, self.name)
        return entries.where("NOT merged").unionByName(entries.where("merged").join(notes, F.col("batch") == F.col("note"), "left_semi"))

    def held_back(self) -> DataFrame | None:
        """The raw rows of failed loads, with the reasons against each, for review; None if no load failed."""
        failed = self.loads().where("NOT passed").select("batch", "load_order")
        folders = [f"{self.staged}/{row.batch}" for row in failed.select("batch").distinct().collect()]
        return self.spark.read.parquet(*folders).join(failed.select("load_order"), "load_order", "left_semi") if folders else None

    def apply(self, raw: DataFrame, extracts: list[tuple[str, object]], max_bad_percent: int = MAX_BAD_PERCENT) -> None:
        """Judge the extracts that are not in the log yet, in the given order, and merge those that pass.

        An extract passes if it has rows and at most ``max_bad_percent`` percent of them have a reason against them. All
        its rows are merged then, apart from those without an id, and replace earlier versions of the same sales.
        """
        known = {row.file_name for row in self.loads().select("file_name").collect()}
        pending = {order: name for order, name in enumerate((name for name, _ in extracts if name not in known), len(known) + 1)}
        commit, table = committed_table(self.spark, self.name)
        if not pending:
            return
        batch = uuid.uuid4().hex
        listed = self.spark.createDataFrame([(name, order) for order, name in pending.items()], "source_file string, load_order int")
        # A file that was delivered twice repeats its rows exactly.
        (raw.join(listed, "source_file").dropDuplicates(["source_file", "source_row"]).withColumn("reasons", sale_reasons())
         .write.parquet(f"{self.staged}/{batch}"))
        staged = self.spark.read.parquet(f"{self.staged}/{batch}")
        counts = {row.load_order: row for row in staged.groupBy("load_order").agg(F.count("*").alias("rows"), F.count_if(F.size("reasons") > 0).alias("bad")).collect()}
        passing = [order for order, row in counts.items() if 100 * row.bad <= max_bad_percent * row.rows]

        rows = clean_transactions(staged.where(F.col("load_order").isin(passing) & F.col("transaction_id").isNotNull()).drop("reasons"), per=("load_order",))
        before = self.spark.createDataFrame([], SALES_SCHEMA) if table is None else table
        first_seen = rows.groupBy("transaction_id").agg(F.min("load_order").alias("load_order")).join(before, "transaction_id", "left_anti")
        added = dict(first_seen.groupBy("load_order").count().collect())
        total, log = commit.rows if commit else 0, []
        merged = bool(passing) and total + len(added) > 0
        for order, name in pending.items():
            total += added.get(order, 0)
            n, bad = (counts[order].rows, counts[order].bad) if order in counts else (0, 0)
            log.append((name, order, n, bad, order in passing, total, batch, merged))
        self.spark.createDataFrame(log, LOAD_SCHEMA).coalesce(1).write.mode("append").parquet(self.log)
        if merged:
            both = before.withColumn("load_order", F.lit(0)).unionByName(rows)
            latest = dedup_by_key(both, ["transaction_id"], ["load_order", "source_row"], latest=True)
            replace_table(latest.select(*SALES_COLUMNS), self.name, note=batch)


def audited_sales_loads_job(spark: SparkSession, tables: str, max_bad_percent: int = MAX_BAD_PERCENT) -> DataFrame:
    """Check and merge every new sales extract in arrival order; one row per load so far."""
    sales = AuditedSales(spark, f"lake.transactions_audited_{source_id(tables)}")
    sales.apply(raw_table(spark, tables, "car_transactions"), sales_extracts(raw_table(spark, tables, "landing_files")), max_bad_percent)
    return sales.loads().select(*LOAD_COLUMNS)


# ---------------------------------------------------------------- reference SQL (DuckDB)

AUDITED_SALES_LOADS_SQL = with_ctes("""
SELECT file_name, load_order, rows, bad_rows, passed,
       (SELECT COUNT(DISTINCT t.transaction_id) FROM car_transactions t JOIN judged p ON p.file_name = t.source_file
        WHERE p.passed AND p.load_order <= j.load_order) AS table_rows
FROM judged j""", loads=r"""
SELECT file_name, CAST(row_number() OVER (ORDER BY MIN(arrived_at), file_name) AS INTEGER) AS load_order
FROM landing_files WHERE regexp_matches(file_name, '^sales-.*\.db$') GROUP BY file_name""", bad=QUARANTINE_TRANSACTIONS_SQL, judged=f"""
SELECT l.file_name, l.load_order, COALESCE(r.rows, 0) AS rows, COALESCE(b.rows, 0) AS bad_rows,
       COALESCE(r.rows, 0) > 0 AND 100 * COALESCE(b.rows, 0) <= {MAX_BAD_PERCENT} * COALESCE(r.rows, 0) AS passed
FROM loads l
LEFT JOIN (SELECT source_file, COUNT(DISTINCT source_row) AS rows FROM car_transactions GROUP BY 1) r ON r.source_file = l.file_name
LEFT JOIN (SELECT source_file, COUNT(DISTINCT source_row) AS rows FROM bad GROUP BY 1) b ON b.source_file = l.file_name""")

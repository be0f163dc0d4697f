"""Every version of each sale with the time it was valid, found by comparing successive extracts.

The history is a lake table that grows with each load: only sales that a new load holds are compared, the version that was
current until then is closed where the row differs, and everything else is carried over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecraft.lake.tables import committed_table, replace_table, table_scan
from lakecraft.plans.sales_loads import SalesHistory, merged_history
from lakecraft.plans.sqlref import with_ctes
from lakecraft.plans.transactions import SALES_COLUMNS, clean_transactions_sql
from lakecraft.sources.files import source_id

#: What makes two rows of a sale different versions.
COMPARED = tuple(c for c in SALES_COLUMNS if c not in ("transaction_id", "source_file", "source_row"))
VERSION_COLUMNS = ("transaction_id", "version", "valid_from", "valid_to", *COMPARED, "source_file")


def extend_versions(current: DataFrame | None, loads: DataFrame) -> DataFrame:
    """``current`` versions (None at first) after more ``loads``: rows with ``load_seq``, ``arrived_at`` and one row per sale and load.

    A load adds a version only where its row differs from the one before in any compared column; NULLs are equal.
    """
    new = loads.select("transaction_id", F.lit(None).cast("int").alias("version"), F.col("arrived_at").alias("valid_from"), *COMPARED, "source_file", "load_seq")
    untouched = None
    if current is not None:
        sent_again = loads.select("transaction_id").distinct()
        open_ = current.where("valid_to IS NULL")
        untouched = current.where("valid_to IS NOT NULL").unionByName(open_.join(sent_again, "transaction_id", "left_anti"))
        touched = open_.join(sent_again, "transaction_id", "left_semi").drop("valid_to").withColumn("load_seq", F.lit(0).cast("bigint"))
        new = new.unionByName(touched)
    in_order = Window.partitionBy("transaction_id").orderBy("load_seq")
    values = F.struct(*COMPARED)
    differs = F.lag("transaction_id").over(in_order).isNull() | ~values.eqNullSafe(F.lag(values).over(in_order))
    # An open version keeps its number; each change after it counts one on.
    counted = new.withColumn("step", F.coalesce("version", differs.cast("int"))).withColumn("version", F.sum("step").over(in_order).cast("int")).where("step > 0")
    closed = counted.withColumn("valid_to", F.lead("valid_from").over(in_order)).select(*VERSION_COLUMNS)
    return closed if untouched is None else untouched.select(*VERSION_COLUMNS).unionByName(closed)


def publish_versions(history: SalesHistory, name: str) -> DataFrame:
    """Bring the lake table ``name`` up to the last committed load, and return it.

    The number of that load is noted with the table's version, so a stopped run is repeated whole.
    """
    commit, current = committed_table(history.spark, name)
    done, last = int(commit.note) if commit else 0, history.last_load()
    if last > done:
        replace_table(extend_versions(current, history.load_rows(done)), name, note=str(last))
        commit, current = committed_table(history.spark, name)
    return extend_versions(None, history.load_rows()) if commit is None else table_scan(history.spark, name).select(*VERSION_COLUMNS)


def transaction_history_job(spark: SparkSession, tables: str) -> DataFrame:
    """Merge new sales extracts and publish the versions of every sale."""
    return publish_versions(merged_history(spark, tables), f"lake.transaction_history_{source_id(tables)}")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_VALUES = f"({', '.join(COMPARED)})"
TRANSACTION_HISTORY_SQL = with_ctes(f"""
SELECT transaction_id, CAST(row_number() OVER later AS INTEGER) AS version, first_arrival AS valid_from, lead(first_arrival) OVER later AS valid_to,
       {', '.join(COMPARED)}, source_file
FROM (SELECT *, lag(load_seq) OVER w AS before, lag({_VALUES}) OVER w AS old FROM sent WINDOW w AS (PARTITION BY transaction_id ORDER BY load_seq)) c
WHERE before IS NULL OR old IS DISTINCT FROM {_VALUES}
WINDOW later AS (PARTITION BY transaction_id ORDER BY load_seq)""", loads=r"""
SELECT file_name, first_arrival, row_number() OVER (ORDER BY first_arrival, file_name) AS load_seq
FROM (SELECT file_name, MIN(arrived_at) AS first_arrival FROM landing_files WHERE regexp_matches(file_name, '^sales-.*\.db$') GROUP BY 1) f""", extracts="""
SELECT t.*, l.load_seq, l.first_arrival FROM car_transactions t JOIN loads l ON t.source_file = l.file_name
WHERE t.transaction_id IS NOT NULL""", sent=clean_transactions_sql("extracts", "source_row DESC", ", load_seq, first_arrival", "transaction_id, load_seq"))

"""Lake maintenance and serving jobs: partitioned publishing, JSON records, catalog registration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecraft.functions.timestamps import utc_date
from lakecraft.lake.tables import (attach_warehouse, catalog_listing, json_records, new_version_path,
                                   publish_and_read, table_scan, write_json_lines)
from lakecraft.plans import ads, social, transactions, weblogs
from lakecraft.plans.sqlref import with_ctes
from lakecraft.session import warehouse_dir

# The tables the dataset publish jobs write, in publishing order.
PUBLISHED_TABLES = ("ad_events", "transactions", "web_logs", "social_posts")


def write_web_logs_by_date_job(spark: SparkSession, tables: str) -> DataFrame:
    """Publish parsed requests partitioned by their ``date`` string; filters on ``date`` prune files."""
    web = weblogs.web_logs_from(spark, tables)
    return publish_and_read(web, "lake.web_logs_by_date", partition_by=["date"])


def write_ad_events_by_day_job(spark: SparkSession, tables: str) -> DataFrame:
    """Publish cleaned ad events with ``event_date`` (UTC day), partitioned by it."""
    ev = ads.ad_events_from(spark, tables).withColumn("event_date", utc_date("timestamp"))
    return publish_and_read(ev, "lake.ad_events_by_day", partition_by=["event_date"])


def serve_records(spark: SparkSession, table: str, target: str) -> DataFrame:
    """Resolve ``table`` by name, write its rows as JSON lines to ``target``, return the records."""
    write_json_lines(table_scan(spark, table), target)
    return spark.read.text(target).select(F.col("value").alias("record"))


def serve_table_records_job(spark: SparkSession, tables: str) -> DataFrame:
    transactions.publish_transactions_job(spark, tables)
    return serve_records(spark, "lake.transactions", new_version_path(spark, "exports.transactions_records"))


def table_records(spark: SparkSession, table: str) -> DataFrame:
    """The records of ``table`` as a DataFrame, without writing them."""
    return json_records(table_scan(spark, table))


def attach_warehouse_catalog_job(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the four datasets, register them from the warehouse by name, and list them with row counts."""
    for job in (ads.publish_ad_events_job, transactions.publish_transactions_job,
                weblogs.publish_web_logs_job, social.publish_social_posts_job):
        job(spark, tables)
    return attach_and_count(spark, warehouse_dir(spark), "lake", PUBLISHED_TABLES)


def attach_and_count(spark: SparkSession, location: str, namespace: str, names) -> DataFrame:
    """Register tables from ``location`` and return ``namespace``, ``table_name``, ``row_count`` per table.

    Each count is an aggregate read through the registration; only the per-table counts reach the driver.
    """
    attach_warehouse(spark, location, namespace, tables=list(names))
    listed = catalog_listing(spark, namespace)["tables"]
    registered = {r["tableName"] for r in listed.collect()}
    rows = [(namespace, n, spark.table(f"{namespace}.{n}").count()) for n in names if n in registered]
    return spark.createDataFrame(rows, "namespace string, table_name string, row_count bigint")


# ---------------------------------------------------------------- reference SQL (DuckDB)

WRITE_WEB_LOGS_BY_DATE_SQL = weblogs.PUBLISH_WEB_LOGS_SQL

WRITE_AD_EVENTS_BY_DAY_SQL = with_ctes("SELECT *, CAST(timestamp AS DATE) AS event_date FROM ad_events",
                                           ad_events=ads.CLEAN_AD_EVENTS_SQL)

ATTACH_WAREHOUSE_CATALOG_SQL = with_ctes("""
SELECT 'lake' AS namespace, 'ad_events' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM ad_events
UNION ALL SELECT 'lake', 'transactions', COUNT(*) FROM transactions
UNION ALL SELECT 'lake', 'web_logs', COUNT(*) FROM web_logs
UNION ALL SELECT 'lake', 'social_posts', COUNT(*) FROM social_posts
""", ad_events=ads.CLEAN_AD_EVENTS_SQL, transactions=transactions.CLEAN_TRANSACTIONS_SQL,
    web_logs=weblogs.CLEAN_WEB_LOGS_SQL, social_posts=social.CLEAN_SOCIAL_POSTS_SQL)

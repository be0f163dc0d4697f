"""Monthly versions of the lake tables, kept readable and restorable, and what changed between them.

Each raw row is cleaned once, and the months whose versions hold it are worked out; a version is then only picked out and written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecraft.functions.timestamps import utc_date
from lakecraft.lake.tables import latest_commit, new_version_path, replace_table, table_root
from lakecraft.lake.versions import version_changes
from lakecraft.plans import ads, social, transactions, weblogs
from lakecraft.sources.files import raw_table

#: Raw table of each lake table.
SOURCES = {"ad_events": "ad_campaign_events", "transactions": "car_transactions", "web_logs": "web_log_lines", "social_posts": "social_feed"}


def while_best(rows: DataFrame, keys, latest: bool = False) -> DataFrame:
    """Of ``rows``, one per ``keys`` and month ``since``, those that come first by file and row (last if ``latest``) of all up to their month.

    ``until`` is the month in which a better row replaces one, NULL if none does.
    """
    place = F.struct("source_file", "source_row")
    in_order = Window.partitionBy(*keys).orderBy("since")
    best = (F.max if latest else F.min)(place).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return rows.withColumn("_best", best == place).where("_best").drop("_best").withColumn("until", F.lead("since").over(in_order))


def rows_by_month(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """All cleaned rows that a lake table ever holds: from month ``since`` on, and no longer from month ``until`` on, if that is not NULL."""
    arrived = (raw_table(spark, tables, "landing_files").groupBy(F.col("file_name").alias("source_file"))
               .agg(F.min(F.trunc(utc_date("arrived_at"), "month")).alias("since")).dropna())
    raw = raw_table(spark, tables, SOURCES[name]).join(arrived, "source_file")
    if name == "ad_events":
        return while_best(ads.clean_ad_events(raw, per=["since"]), ads.AD_KEY)
    if name == "transactions":
        return while_best(transactions.clean_transactions(raw, per=["since"]), ["transaction_id"], latest=True)
    once = raw.dropDuplicates(["source_file", "source_row"])
    rows = weblogs.parse_log_lines(once, keep=("since",)) if name == "web_logs" else social.clean_social_posts(once, keep=("since",))
    return rows.withColumn("until", F.lit(None).cast("date"))


def publish_months(spark: SparkSession, tables: str, name: str, months) -> None:
    """Publish a lake table for each of ``months`` (their first days) from the files that had arrived by its end, as the version of that name.

    A month without rows gets no version. The cleaned rows are written down once, in a new folder that stays on storage.
    """
    cleaned, staged = rows_by_month(spark, tables, name), new_version_path(spark, f"staged.{name}")
    cleaned.write.parquet(staged)
    rows = spark.read.schema(cleaned.schema).parquet(staged)
    for month in months:
        held = (F.col("since") <= F.lit(month)) & (F.col("until").isNull() | (F.col("until") > F.lit(month)))
        replace_table(rows.where(held).drop("since", "until"), f"lake.{name}", note=str(month))


def lake_table_versions_job(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the tables for each month with arrivals, and report the rows that each version added and removed."""
    arrivals = raw_table(spark, tables, "landing_files").select(F.trunc(utc_date("arrived_at"), "month").alias("month")).distinct().dropna()
    months = [row.month for row in arrivals.orderBy("month").collect()]  # one row per month
    parts = []
    for name in SOURCES:
        earlier = latest_commit(spark, table_root(spark, f"lake.{name}"))
        publish_months(spark, tables, name, months)
        found = version_changes(spark, f"lake.{name}", since=earlier.version if earlier else "")
        if found:
            parts.append(found.select(F.lit(name).alias("table_name"), F.to_date("note").alias("month"), "rows", "added", "removed"))
    return reduce(DataFrame.unionAll, parts) if parts else spark.createDataFrame([], "table_name string, month date, rows bigint, added bigint, removed bigint")

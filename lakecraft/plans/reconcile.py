"""The fate of every raw row on its way from a landing file to the lake tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecraft.plans import ads, social, transactions, weblogs
from lakecraft.plans.sqlref import with_ctes
from lakecraft.sources.files import raw_table

COUNTS = ("arrivals", "raw_rows", "published", "rejected", "superseded")


def per_file(rows: DataFrame, file_col: str = "source_file", **counts: Column) -> DataFrame:
    """Counts per file, with 0 for those of ``COUNTS`` that are not given."""
    return rows.groupBy(F.col(file_col).alias("file_name")).agg(*(counts.get(name, F.lit(0).cast("bigint")).alias(name) for name in COUNTS))


def reconcile(landing: DataFrame, raw: dict[str, DataFrame], published: dict[str, DataFrame]) -> DataFrame:
    """What became of each file's rows: ``published``, ``rejected`` or ``superseded`` by another row of their key.

    ``raw`` holds the five raw feeds by name; ``published`` the lake tables that keep one row per key, ``ad_events`` and ``transactions``,
    whose rows name their files. Web requests and posts are published row by row, passengers unchanged. Files that only arrived, or
    only occur in a feed, are listed as well.
    """
    every, request = F.count(F.lit(1)), F.coalesce(weblogs.is_request_line(), F.lit(False))
    incomplete = reduce(Column.__or__, (F.col(c).isNull() for c in ads.AD_REQUIRED))
    parts = [
        per_file(landing, "file_name", arrivals=every),
        per_file(raw["ad_campaign_events"], raw_rows=every, rejected=F.count_if(incomplete)),
        per_file(raw["car_transactions"], raw_rows=every),
        per_file(raw["web_log_lines"], raw_rows=every, published=F.count_if(request), rejected=F.count_if(~request)),
        *(per_file(raw[feed], raw_rows=every, published=every) for feed in ("social_feed", "passenger_list")),
        *(per_file(table, published=every) for table in published.values()),
    ]
    summed = reduce(DataFrame.unionByName, parts).groupBy("file_name").agg(*(F.sum(c).alias(c) for c in COUNTS))
    return summed.withColumn("superseded", F.col("raw_rows") - F.col("published") - F.col("rejected"))


def check_counts(report: DataFrame, expected: int) -> None:
    """Raise unless the files' published rows add up to ``expected``, the row counts of the lake tables, and none is missing or doubled."""
    total, least = report.agg(F.coalesce(F.sum("published"), F.lit(0)), F.coalesce(F.min("superseded"), F.lit(0))).first()
    if total != expected or least < 0:
        raise RuntimeError(f"files account for {total} published rows, but the lake tables hold {expected}")


def reconcile_landing_to_lake_job(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the lake tables, follow every raw row into them, and compare the sums with the tables' row counts."""
    feeds = {"ad_campaign_events": ads.publish_ad_events_job, "car_transactions": transactions.publish_transactions_job,
             "web_log_lines": weblogs.publish_web_logs_job, "social_feed": social.publish_social_posts_job}
    lake = {feed: publish(spark, tables) for feed, publish in feeds.items()}
    raw = {feed: raw_table(spark, tables, feed) for feed in (*feeds, "passenger_list")}
    report = reconcile(raw_table(spark, tables, "landing_files"), raw, {feed: lake[feed] for feed in ("ad_campaign_events", "car_transactions")})
    check_counts(report, sum(table.count() for table in lake.values()) + raw["passenger_list"].count())
    return report.select("file_name", *COUNTS)


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _count_sql(source: str, raw: str = "0", published: str = "0", rejected: str = "0", where: str = "", column: str = "source_file", arrivals: str = "0") -> str:
    return f"SELECT {column} AS file_name, {arrivals} AS arrivals, {raw} AS raw_rows, {published} AS published, {rejected} AS rejected FROM {source} {where} GROUP BY 1"


_MISSING = " OR ".join(f'"{c}" IS NULL' for c in ads.AD_REQUIRED)
_REQUEST = f"regexp_matches(value, '{weblogs.LOG_LINE_REGEX}')"
RECONCILE_LANDING_TO_LAKE_SQL = with_ctes("""
SELECT file_name, CAST(SUM(arrivals) AS BIGINT) AS arrivals, CAST(SUM(raw_rows) AS BIGINT) AS raw_rows, CAST(SUM(published) AS BIGINT) AS published,
       CAST(SUM(rejected) AS BIGINT) AS rejected, CAST(SUM(raw_rows) - SUM(published) - SUM(rejected) AS BIGINT) AS superseded
FROM counts GROUP BY 1""", ad_events=ads.CLEAN_AD_EVENTS_SQL, transactions=transactions.CLEAN_TRANSACTIONS_SQL, counts=" UNION ALL ".join([
    _count_sql("landing_files", column="file_name", arrivals="COUNT(*)"),
    _count_sql("ad_campaign_events", "COUNT(*)", rejected=f"COUNT(*) FILTER ({_MISSING})"),
    _count_sql("ad_events", published="COUNT(*)"),
    _count_sql("car_transactions", "COUNT(*)"),
    _count_sql("transactions", published="COUNT(*)"),
    _count_sql("web_log_lines", "COUNT(*)", f"COUNT(*) FILTER ({_REQUEST})", f"COUNT(*) FILTER (NOT {_REQUEST})"),
    _count_sql("social_feed", "COUNT(*)", "COUNT(*)"),
    _count_sql("passenger_list", "COUNT(*)", "COUNT(*)"),
]))

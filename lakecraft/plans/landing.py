"""Reports on the landing folder's arrivals and on the text layouts the feeds use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecraft.sources.files import raw_table

# Text layouts of raw ad times: (name, whole-text regex); digit positions only, not date validity.
AD_TIME_LAYOUTS = (
    ("slash_minutes", r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}\z"),
    ("iso_z", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"),
    ("plain", r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
)
# Text layouts of raw post times.
_SECONDS = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
POST_TIME_LAYOUTS = (
    ("millis", rf"^{_SECONDS}\.[0-9]{{1,3}}\z"),
    ("micros", rf"^{_SECONDS}\.[0-9]{{4,6}}\z"),
    ("z_suffix", rf"^{_SECONDS}\.[0-9]{{1,3}}Z\z"),
    ("offset", rf"^{_SECONDS}\.[0-9]{{1,3}}[+-][0-9]{{2}}:[0-9]{{2}}\z"),
    ("seconds", rf"^{_SECONDS}\z"),
)


def layout_of(col: str, layouts) -> F.Column:
    c = F.col(col)
    expr = F.when(c.isNull(), F.lit("null"))
    for name, regex in layouts:
        expr = expr.when(c.rlike(regex), F.lit(name))
    return expr.otherwise(F.lit("other"))


def timestamp_format_profile(ads_raw: DataFrame, posts_raw: DataFrame) -> DataFrame:
    """Rows per dataset, source file and time layout."""
    ads = ads_raw.groupBy(F.lit("ads").alias("dataset"), "source_file",
                          layout_of("timestamp", AD_TIME_LAYOUTS).alias("layout")).agg(F.count(F.lit(1)).alias("rows"))
    posts = posts_raw.groupBy(F.lit("social").alias("dataset"), "source_file",
                              layout_of("timestamp", POST_TIME_LAYOUTS).alias("layout")).agg(F.count(F.lit(1)).alias("rows"))
    return ads.unionByName(posts)


def redelivered_files(landing: DataFrame) -> DataFrame:
    """Landing files that arrived more than once, with first and last arrival."""
    return (landing.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("deliveries"), F.min("arrived_at").alias("first_arrival"),
                 F.max("arrived_at").alias("last_arrival"))
            .filter(F.col("deliveries") >= 2))


def timestamp_format_profile_job(spark, tables):
    return timestamp_format_profile(raw_table(spark, tables, "ad_campaign_events"), raw_table(spark, tables, "social_feed"))


def redelivered_files_job(spark, tables):
    return redelivered_files(raw_table(spark, tables, "landing_files"))


def _layout_sql(col: str, layouts) -> str:
    whens = " ".join(f"WHEN regexp_matches({col}, '{r}') THEN '{n}'" for n, r in layouts)
    return f"CASE WHEN {col} IS NULL THEN 'null' {whens} ELSE 'other' END"


TIMESTAMP_FORMAT_PROFILE_SQL = f"""
SELECT 'ads' AS dataset, source_file, {_layout_sql('timestamp', AD_TIME_LAYOUTS)} AS layout, CAST(COUNT(*) AS BIGINT) AS rows
FROM ad_campaign_events GROUP BY 1, 2, 3
UNION ALL
SELECT 'social', source_file, {_layout_sql('timestamp', POST_TIME_LAYOUTS)}, CAST(COUNT(*) AS BIGINT)
FROM social_feed GROUP BY 1, 2, 3
"""

REDELIVERED_FILES_SQL = """
SELECT file_name, CAST(COUNT(*) AS BIGINT) AS deliveries, MIN(arrived_at) AS first_arrival, MAX(arrived_at) AS last_arrival
FROM landing_files GROUP BY 1 HAVING COUNT(*) >= 2
"""

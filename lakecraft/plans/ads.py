"""Ad-server events: cleaning into one flagged row per ad and instant, and campaign KPIs.

Cleaning keeps the order of the original steps, because the order changes results: rows missing
a required field are dropped first, then times and costs are parsed, then one row per
``(ad_id, timestamp)`` is kept (first by ``source_file``, ``source_row``), then device and
event types are upper-cased and the 0/1 flags derived.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecraft.functions.numeric import coerce_numeric, exact_money_sum, safe_ratio
from lakecraft.functions.text import trim_spaces
from lakecraft.functions.timestamps import parse_mixed_timestamps, utc_date
from lakecraft.lake.tables import publish_and_read, sql_query
from lakecraft.operators.quality import KeyRule, quality_report
from lakecraft.sources.schemas import RAW_AD_EVENTS
from lakecraft.operators.cleaning import drop_incomplete, indicator_columns, normalize_text
from lakecraft.operators.dedup import dedup_by_key
from lakecraft.plans.sqlref import schema_check_sql, with_ctes
from lakecraft.sources.files import raw_table

AD_REQUIRED = ("ad_id", "campaignID", "event_type", "timestamp")
AD_KEY = ("ad_id", "timestamp")
AD_ORDER = ("source_file", "source_row")
# Event-type flags: output column -> exact upper-cased event type.
AD_FLAGS = {"impression": "IMPRESSION", "click": "CLICK", "conversion": "CONVERSION"}
AD_COLUMNS = ("ad_id", "campaignID", "event_type", "timestamp", "cost", "device_type", "car_name", "country",
              "source_file", "source_row", "impression", "click", "conversion")


def parse_ad_fields(raw: DataFrame) -> DataFrame:
    """Parse ``timestamp`` (three whole-text layouts, UTC) and ``cost`` (float, 0.0 when unreadable)."""
    cols = {"timestamp": parse_mixed_timestamps("timestamp")}
    if "cost" in raw.columns:
        cols["cost"] = coerce_numeric("cost")
    return raw.withColumns(cols)


def finish_ad_rows(df: DataFrame, keep=()) -> DataFrame:
    """Upper-case device and event types (not trimmed) and add the 0/1 event flags; ``keep`` names extra columns kept at the end."""
    out = normalize_text(df, upper=[c for c in ("device_type", "event_type") if c in df.columns])
    return indicator_columns(out, "event_type", AD_FLAGS).select(*[c for c in AD_COLUMNS if c in out.columns or c in AD_FLAGS], *keep)


def clean_ad_events(raw: DataFrame, columns: Sequence[str] | None = None, per: Sequence[str] = ()) -> DataFrame:
    """One flagged row per ad and instant from raw ad-server rows.

    ``columns`` names the optional columns a caller needs (``cost``, ``device_type``,
    ``car_name``, ``country``); the others are dropped before the deduplication shuffle. Key,
    ordering and required columns are always kept, so the surviving row is the same. ``per`` names
    extra key columns, within which events are deduplicated; they are kept at the end.
    """
    if columns is not None:
        raw = raw.select(*keep_columns(raw, (*AD_REQUIRED, *AD_ORDER, *columns, *per)))
    parsed = parse_ad_fields(drop_incomplete(raw, AD_REQUIRED))
    return finish_ad_rows(dedup_by_key(parsed, [*per, *AD_KEY], AD_ORDER), keep=per)


def keep_columns(df: DataFrame, wanted) -> list[str]:
    """``df``'s columns that are in ``wanted``, in ``df``'s order."""
    wanted = set(wanted)
    return [c for c in df.columns if c in wanted]


def kpi_aggregates(with_rows: bool = False) -> list[Column]:
    """Event counts and exact spend over cleaned ad rows."""
    aggs = [
        F.sum("impression").cast("bigint").alias("impressions"),
        F.sum("click").cast("bigint").alias("clicks"),
        F.sum("conversion").cast("bigint").alias("conversions"),
        exact_money_sum("cost").alias("spend"),
    ]
    return ([F.count(F.lit(1)).alias("rows")] if with_rows else []) + aggs


def with_rates(df: DataFrame) -> DataFrame:
    """Add ``ctr`` (clicks / impressions) and ``conversion_rate`` (conversions / clicks), NULL on 0."""
    return df.withColumns({
        "ctr": safe_ratio("clicks", "impressions"),
        "conversion_rate": safe_ratio("conversions", "clicks"),
    })


def campaign_kpis(ad_events: DataFrame, by: Sequence[str | Column] = ("campaignID",), with_rows: bool = True) -> DataFrame:
    """Impressions, clicks, conversions, spend, CTR and conversion rate per group of ``by``.

    One partial aggregation: each input partition pre-sums its rows before the shuffle, so a
    dominant campaign does not skew the reduce side.
    """
    return with_rates(ad_events.groupBy(*by).agg(*kpi_aggregates(with_rows)))


# ---------------------------------------------------------------- jobs on the raw feed folder

def ad_events_from(spark: SparkSession, tables: str, columns: Sequence[str] | None = None) -> DataFrame:
    return clean_ad_events(raw_table(spark, tables, "ad_campaign_events"), columns)


def publish_ad_events_job(spark: SparkSession, tables: str) -> DataFrame:
    """Clean the raw ad events and publish them as lake table ``lake.ad_events``."""
    return publish_and_read(ad_events_from(spark, tables), "lake.ad_events")


def campaign_kpis_job(spark: SparkSession, tables: str) -> DataFrame:
    return campaign_kpis(ad_events_from(spark, tables, ("cost",))).select(
        "campaignID", F.col("rows").cast("bigint").alias("rows"), "impressions", "clicks", "conversions", "spend", "ctr", "conversion_rate")


def campaign_daily_kpis_job(spark: SparkSession, tables: str) -> DataFrame:
    ads = ad_events_from(spark, tables, ("cost",)).filter(F.col("timestamp").isNotNull()).withColumn("day", utc_date("timestamp"))
    return campaign_kpis(ads, ("campaignID", "day"), with_rows=False)


def campaign_device_kpis_job(spark: SparkSession, tables: str) -> DataFrame:
    return campaign_kpis(ad_events_from(spark, tables, ("cost", "device_type")), ("campaignID", "device_type"), with_rows=False)


def car_ad_kpis_job(spark: SparkSession, tables: str) -> DataFrame:
    ads = ad_events_from(spark, tables, ("cost", "car_name")).withColumn("car", trim_spaces("car_name"))
    return campaign_kpis(ads, ("car",), with_rows=False)


def country_ad_kpis_job(spark: SparkSession, tables: str) -> DataFrame:
    ads = ad_events_from(spark, tables, ("cost", "country")).withColumn("country", trim_spaces("country"))
    return campaign_kpis(ads, ("country",), with_rows=False)


def top_campaigns_by_ctr(kpis: DataFrame, min_impressions: int = 100, k: int = 5) -> DataFrame:
    """The ``k`` best campaigns by CTR among those with at least ``min_impressions``; a top-k report."""
    ranked = (kpis.filter(F.col("impressions") >= min_impressions)
              .orderBy(F.col("ctr").desc_nulls_last(), F.col("clicks").desc(), F.col("campaignID").asc())
              .limit(k))
    # The window runs over the k rows left after the distributed top-k.
    w = Window.orderBy(F.col("ctr").desc_nulls_last(), F.col("clicks").desc(), F.col("campaignID").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "campaignID", "impressions", "clicks", "ctr")


def top_campaigns_by_ctr_job(spark: SparkSession, tables: str) -> DataFrame:
    return top_campaigns_by_ctr(campaign_kpis(ad_events_from(spark, tables, ("cost",))))


def approx_distinct_ads(ad_events: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Rows and a sketch's estimate of distinct ``ad_id`` per campaign.

    ``2**sketch_bits`` buckets give a standard error of 0.7% at most; few ads are counted exactly.
    """
    return ad_events.groupBy("campaignID").agg(
        F.count(F.lit(1)).alias("rows"), F.hll_sketch_estimate(F.hll_sketch_agg("ad_id", sketch_bits)).alias("distinct_ads"))


def approx_distinct_ads_job(spark: SparkSession, tables: str) -> DataFrame:
    return approx_distinct_ads(ad_events_from(spark, tables, ()))


def collapsed_ad_events(raw: DataFrame) -> DataFrame:
    """Per raw campaign: raw rows, rows dropped as incomplete, rows collapsed by the key, rows kept."""
    kept = clean_ad_events(raw, ()).groupBy("campaignID").agg(F.count(F.lit(1)).alias("kept"))
    raw_counts = raw.filter(F.col("campaignID").isNotNull()).groupBy("campaignID").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("ad_id").isNull() | F.col("event_type").isNull() | F.col("timestamp").isNull()).alias("incomplete"))
    return (raw_counts.join(kept, "campaignID", "left")
            .select("campaignID", "raw_rows", "incomplete",
                    (F.col("raw_rows") - F.col("incomplete") - F.coalesce("kept", F.lit(0))).alias("collapsed"),
                    F.coalesce("kept", F.lit(0)).cast("bigint").alias("kept")))


def collapsed_ad_events_job(spark: SparkSession, tables: str) -> DataFrame:
    return collapsed_ad_events(raw_table(spark, tables, "ad_campaign_events"))


def ad_car_countries_job(spark: SparkSession, tables: str) -> DataFrame:
    """Ad hoc SQL over the published lake table: the car and country of every cleaned ad event."""
    publish_ad_events_job(spark, tables)
    return sql_query(spark, "SELECT car_name, country FROM lake.ad_events")


# Device types the ad server may report.
DEVICE_TYPES = ("MOBILE", "DESKTOP", "TABLET")


def ad_quality_report(raw: DataFrame) -> DataFrame:
    """Rule violations of the raw ad events, all rules in one scan.

    The uniqueness rule needs rows grouped by (ad_id, parsed timestamp); the scan is grouped that
    way once, with every other rule summed per key and then in total.
    """
    ts = F.col("timestamp")
    parsed = parse_mixed_timestamps(ts)
    complete = F.col("ad_id").isNotNull() & F.col("campaignID").isNotNull() & F.col("event_type").isNotNull() & ts.isNotNull()
    rules = [("not_null", c, F.col(c).isNull()) for c in AD_REQUIRED]
    rules += [
        ("timestamp_format", "timestamp", ts.isNotNull() & parsed.isNull()),
        ("numeric", "cost", F.col("cost").isNotNull() & F.col("cost").try_cast("float").isNull()),
        ("allowed_values", "event_type", F.col("event_type").isNotNull() & ~F.upper("event_type").isin(*AD_FLAGS.values())),
        ("allowed_values", "device_type", F.col("device_type").isNotNull() & ~F.upper("device_type").isin(*DEVICE_TYPES)),
    ]
    keyed = raw.withColumns({"_ts": parsed, "_complete": complete})
    unique = KeyRule("unique", "ad_id,timestamp", ("ad_id", "_ts"), F.col("_complete"), mode="extra")
    return quality_report(keyed, rules, unique, schema_ddl=RAW_AD_EVENTS, schema_of=raw)


def quarantine_ad_events(raw: DataFrame) -> DataFrame:
    """Raw ad rows that cleaning drops or damages, with the first reason that applies."""
    missing = ~(F.col("ad_id").isNotNull() & F.col("campaignID").isNotNull() & F.col("event_type").isNotNull()
                & F.col("timestamp").isNotNull())
    reason = (F.when(missing, F.lit("missing_required"))
              .when(parse_mixed_timestamps("timestamp").isNull(), F.lit("bad_timestamp"))
              .when(F.col("cost").try_cast("float").isNull(), F.lit("bad_cost"))
              .when(~F.upper("event_type").isin(*AD_FLAGS.values()), F.lit("unknown_event_type")))
    return (raw.select("ad_id", "campaignID", "event_type", "timestamp", "cost", "source_file", "source_row",
                       reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def quality_report_ad_events_job(spark: SparkSession, tables: str) -> DataFrame:
    return ad_quality_report(raw_table(spark, tables, "ad_campaign_events"))


def quarantine_ad_events_job(spark: SparkSession, tables: str) -> DataFrame:
    """Write the quarantined rows to ``lake.ad_events_quarantine``; the cleaned table is not touched."""
    return publish_and_read(quarantine_ad_events(raw_table(spark, tables, "ad_campaign_events")), "lake.ad_events_quarantine")


# ---------------------------------------------------------------- reference SQL (DuckDB)

def clean_ad_events_sql(source: str = "ad_campaign_events", order: str = "source_file, source_row", carry: str = "") -> str:
    """Cleaned ad events in SQL: one row per (ad_id, timestamp), the first by ``order``."""
    return rf"""
SELECT ad_id, campaignID, upper(event_type) AS event_type, ts AS timestamp, cost, upper(device_type) AS device_type,
       car_name, country, source_file, source_row,
       CAST(CASE WHEN upper(event_type) = 'IMPRESSION' THEN 1 ELSE 0 END AS INTEGER) AS impression,
       CAST(CASE WHEN upper(event_type) = 'CLICK' THEN 1 ELSE 0 END AS INTEGER) AS click,
       CAST(CASE WHEN upper(event_type) = 'CONVERSION' THEN 1 ELSE 0 END AS INTEGER) AS conversion
FROM (
  SELECT *, row_number() OVER (PARTITION BY ad_id, ts ORDER BY {order}) AS rn
  FROM (
    SELECT ad_id, campaignID, event_type,
           CASE WHEN regexp_full_match(timestamp, '\d{{2}}/\d{{2}}/\d{{4}} \d{{2}}:\d{{2}}') THEN try_strptime(timestamp, '%m/%d/%Y %H:%M')
                WHEN regexp_full_match(timestamp, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}Z') THEN try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ')
                WHEN regexp_full_match(timestamp, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}') THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S')
           END AS ts,
           COALESCE(CAST(TRY_CAST(cost AS FLOAT) AS DOUBLE), 0.0) AS cost,
           device_type, car_name, country, source_file, source_row{carry}
    FROM {source}
    WHERE ad_id IS NOT NULL AND campaignID IS NOT NULL AND event_type IS NOT NULL AND timestamp IS NOT NULL
  ) parsed
) ranked
WHERE rn = 1
"""


CLEAN_AD_EVENTS_SQL = clean_ad_events_sql()

# Shared SQL fragments of the KPI columns.
KPI_SQL = """CAST(SUM(impression) AS BIGINT) AS impressions, CAST(SUM(click) AS BIGINT) AS clicks,
       CAST(SUM(conversion) AS BIGINT) AS conversions,
       CAST(COALESCE(SUM(CASE WHEN isfinite(cost) THEN CAST(ROUND(cost, 2) AS DECIMAL(18,2)) END), 0) AS DOUBLE) AS spend"""
RATES_SQL = """CAST(clicks AS DOUBLE) / NULLIF(impressions, 0) AS ctr, CAST(conversions AS DOUBLE) / NULLIF(clicks, 0) AS conversion_rate"""

PUBLISH_AD_EVENTS_SQL = with_ctes("SELECT * FROM ad_events", ad_events=CLEAN_AD_EVENTS_SQL)

CAMPAIGN_KPIS_SQL = with_ctes(f"""
SELECT campaignID, rows, impressions, clicks, conversions, spend, {RATES_SQL}
FROM (SELECT campaignID, CAST(COUNT(*) AS BIGINT) AS rows, {KPI_SQL} FROM ad_events GROUP BY campaignID) k
""", ad_events=CLEAN_AD_EVENTS_SQL)

CAMPAIGN_DAILY_KPIS_SQL = with_ctes(f"""
SELECT campaignID, day, impressions, clicks, conversions, spend, {RATES_SQL}
FROM (SELECT campaignID, CAST(timestamp AS DATE) AS day, {KPI_SQL} FROM ad_events WHERE timestamp IS NOT NULL GROUP BY 1, 2) k
""", ad_events=CLEAN_AD_EVENTS_SQL)

CAMPAIGN_DEVICE_KPIS_SQL = with_ctes(f"""
SELECT campaignID, device_type, impressions, clicks, conversions, spend, {RATES_SQL}
FROM (SELECT campaignID, device_type, {KPI_SQL} FROM ad_events GROUP BY 1, 2) k
""", ad_events=CLEAN_AD_EVENTS_SQL)

CAR_AD_KPIS_SQL = with_ctes(f"""
SELECT car, impressions, clicks, conversions, spend, {RATES_SQL}
FROM (SELECT trim(car_name, ' ') AS car, {KPI_SQL} FROM ad_events GROUP BY 1) k
""", ad_events=CLEAN_AD_EVENTS_SQL)

COUNTRY_AD_KPIS_SQL = with_ctes(f"""
SELECT country, impressions, clicks, conversions, spend, {RATES_SQL}
FROM (SELECT trim(country, ' ') AS country, {KPI_SQL} FROM ad_events GROUP BY 1) k
""", ad_events=CLEAN_AD_EVENTS_SQL)

TOP_CAMPAIGNS_BY_CTR_SQL = with_ctes(f"""
SELECT CAST(row_number() OVER (ORDER BY ctr DESC NULLS LAST, clicks DESC, campaignID) AS INTEGER) AS rank,
       campaignID, impressions, clicks, ctr
FROM (SELECT campaignID, impressions, clicks, {RATES_SQL}
      FROM (SELECT campaignID, {KPI_SQL} FROM ad_events GROUP BY campaignID) k) r
WHERE impressions >= 100
ORDER BY rank LIMIT 5
""", ad_events=CLEAN_AD_EVENTS_SQL)

COLLAPSED_AD_EVENTS_SQL = with_ctes("""
SELECT r.campaignID, r.raw_rows, r.incomplete, r.raw_rows - r.incomplete - COALESCE(k.kept, 0) AS collapsed,
       CAST(COALESCE(k.kept, 0) AS BIGINT) AS kept
FROM (SELECT campaignID, CAST(COUNT(*) AS BIGINT) AS raw_rows,
             CAST(COUNT(*) FILTER (WHERE ad_id IS NULL OR event_type IS NULL OR timestamp IS NULL) AS BIGINT) AS incomplete
      FROM ad_campaign_events WHERE campaignID IS NOT NULL GROUP BY campaignID) r
LEFT JOIN (SELECT campaignID, COUNT(*) AS kept FROM ad_events GROUP BY campaignID) k ON r.campaignID = k.campaignID
""", ad_events=CLEAN_AD_EVENTS_SQL)

SQL_AD_CAR_COUNTRIES_SQL = with_ctes("SELECT car_name, country FROM ad_events", ad_events=CLEAN_AD_EVENTS_SQL)

QUARANTINE_AD_EVENTS_SQL = r"""
SELECT ad_id, campaignID, event_type, timestamp, cost, source_file, source_row, reason FROM (
  SELECT *, CASE
      WHEN ad_id IS NULL OR campaignID IS NULL OR event_type IS NULL OR timestamp IS NULL THEN 'missing_required'
      WHEN (CASE WHEN regexp_full_match(timestamp, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(timestamp, '%m/%d/%Y %H:%M')
                 WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ')
                 WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S')
            END) IS NULL THEN 'bad_timestamp'
      WHEN TRY_CAST(cost AS FLOAT) IS NULL THEN 'bad_cost'
      WHEN upper(event_type) NOT IN ('IMPRESSION', 'CLICK', 'CONVERSION') THEN 'unknown_event_type'
    END AS reason
  FROM ad_campaign_events
) q WHERE reason IS NOT NULL
"""

_AD_TS_SQL = r"""CASE WHEN regexp_full_match(timestamp, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(timestamp, '%m/%d/%Y %H:%M')
                 WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ')
                 WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END"""

QUALITY_REPORT_AD_EVENTS_SQL = f"""
WITH p AS (
  SELECT *, {_AD_TS_SQL} AS ts,
         ad_id IS NOT NULL AND campaignID IS NOT NULL AND event_type IS NOT NULL AND timestamp IS NOT NULL AS complete
  FROM ad_campaign_events
)
SELECT rule, "column", CAST(violations AS BIGINT) AS violations, CAST((SELECT COUNT(*) FROM p) AS BIGINT) AS rows FROM (
  SELECT 'not_null' AS rule, 'ad_id' AS "column", COUNT(*) FILTER (WHERE ad_id IS NULL) AS violations FROM p
  UNION ALL SELECT 'not_null', 'campaignID', COUNT(*) FILTER (WHERE campaignID IS NULL) FROM p
  UNION ALL SELECT 'not_null', 'event_type', COUNT(*) FILTER (WHERE event_type IS NULL) FROM p
  UNION ALL SELECT 'not_null', 'timestamp', COUNT(*) FILTER (WHERE timestamp IS NULL) FROM p
  UNION ALL SELECT 'timestamp_format', 'timestamp', COUNT(*) FILTER (WHERE timestamp IS NOT NULL AND ts IS NULL) FROM p
  UNION ALL SELECT 'numeric', 'cost', COUNT(*) FILTER (WHERE cost IS NOT NULL AND TRY_CAST(cost AS FLOAT) IS NULL) FROM p
  UNION ALL SELECT 'allowed_values', 'event_type',
         COUNT(*) FILTER (WHERE event_type IS NOT NULL AND upper(event_type) NOT IN ('IMPRESSION', 'CLICK', 'CONVERSION')) FROM p
  UNION ALL SELECT 'allowed_values', 'device_type',
         COUNT(*) FILTER (WHERE device_type IS NOT NULL AND upper(device_type) NOT IN ('MOBILE', 'DESKTOP', 'TABLET')) FROM p
  UNION ALL SELECT 'unique', 'ad_id,timestamp',
         (SELECT COUNT(*) FROM p WHERE complete) - (SELECT COUNT(*) FROM (SELECT DISTINCT ad_id, ts FROM p WHERE complete) d)
  UNION ALL SELECT 'schema', '*', {schema_check_sql('ad_campaign_events',
      'ad_id VARCHAR, campaignID VARCHAR, event_type VARCHAR, timestamp VARCHAR, cost VARCHAR, device_type VARCHAR, '
      'car_name VARCHAR, country VARCHAR, source_file VARCHAR, source_row BIGINT')}
) r
"""

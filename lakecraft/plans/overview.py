"""Views across datasets: brand and country months, the checkout funnel and arrival lateness.

Each side is aggregated to one row per key before the sides are joined, so the joins combine
small per-(key, period) tables and never the raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecraft.functions.numeric import exact_money_sum, safe_ratio
from lakecraft.functions.text import file_date, trim_spaces, url_path
from lakecraft.functions.timestamps import utc_date, utc_month
from lakecraft.plans import ads as ads_plan
from lakecraft.plans import social as social_plan
from lakecraft.plans import transactions as tx_plan
from lakecraft.plans import weblogs as web_plan
from lakecraft.plans.sqlref import with_ctes
from lakecraft.sources.files import raw_table


def _full_join(frames: list[DataFrame], keys: list[str]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.join(f, keys, "full_outer")
    return out


def brand_monthly_overview(ad_events: DataFrame, transactions: DataFrame, scored_posts: DataFrame) -> DataFrame:
    """Per make and month: ad results, sales and revenue, post count and mean sentiment."""
    ads = (ad_events.select(trim_spaces("car_name").alias("make"), utc_month("timestamp").alias("month"),
                            "impression", "click", "conversion", "cost")
           .groupBy("make", "month").agg(*ads_plan.kpi_aggregates()))
    sales = (transactions.select(F.col("car_name").alias("make"), F.trunc("transaction_date", "month").alias("month"), "amount")
             .groupBy("make", "month").agg(F.count(F.lit(1)).alias("sales"), exact_money_sum("amount").alias("revenue")))
    posts = (scored_posts.select(F.col("car_make").alias("make"), utc_month("timestamp").alias("month"), "score")
             .groupBy("make", "month").agg(F.count(F.lit(1)).alias("posts"), F.avg("score").alias("mean_score")))
    sides = [s.filter(F.col("make").isNotNull() & F.col("month").isNotNull() & (F.col("make") != "unknown"))
             for s in (ads, sales, posts)]
    out = _full_join(sides, ["make", "month"])

    def count(c):
        return F.coalesce(c, F.lit(0)).cast("bigint").alias(c)

    return out.select("make", "month", count("impressions"), count("clicks"), count("conversions"),
                      F.coalesce("spend", F.lit(0.0)).alias("spend"), count("sales"), "revenue", count("posts"), "mean_score")


def country_monthly_overview(ad_events: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per country and month: ad spend and conversions next to sales, revenue and revenue per spend."""
    ads = (ad_events.select(trim_spaces("country").alias("country"), utc_month("timestamp").alias("month"), "conversion", "cost")
           .groupBy("country", "month").agg(exact_money_sum("cost").alias("spend"),
                                            F.sum("conversion").cast("bigint").alias("conversions")))
    sales = (transactions.select("country", F.trunc("transaction_date", "month").alias("month"), "amount")
             .groupBy("country", "month").agg(F.count(F.lit(1)).alias("sales"), exact_money_sum("amount").alias("revenue")))
    keep = F.col("country").isNotNull() & F.col("month").isNotNull() & ~F.col("country").isin("Unknown", "")
    out = ads.filter(keep).join(sales.filter(keep), ["country", "month"], "full_outer")
    return out.select("country", "month", F.coalesce("spend", F.lit(0.0)).alias("spend"),
                      F.coalesce("conversions", F.lit(0)).cast("bigint").alias("conversions"),
                      F.coalesce("sales", F.lit(0)).cast("bigint").alias("sales"), "revenue",
                      F.try_divide(F.col("revenue"), F.when(F.coalesce("spend", F.lit(0.0)) != 0, F.col("spend"))).alias("revenue_per_spend"))


def checkout_vs_sales_daily(web_logs: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per day: checkout requests and successes on the site next to recorded sales."""
    checkout = (web_logs.filter(F.col("date").isNotNull() & (url_path("endpoint") == "/checkout"))
                .groupBy(F.to_date("date").alias("day"))
                .agg(F.count(F.lit(1)).alias("checkout_requests"),
                     F.count_if(F.col("status_category") == "Success").alias("checkout_success")))
    sales = (transactions.filter(F.col("transaction_date").isNotNull())
             .groupBy(F.col("transaction_date").alias("day")).agg(F.count(F.lit(1)).alias("sales")))
    out = checkout.join(sales, "day", "full_outer")
    filled = out.select("day", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("checkout_requests", "checkout_success", "sales")])
    return filled.withColumn("sales_per_checkout", F.try_divide(F.col("sales").cast("double"),
                                                                 F.when(F.col("checkout_success") != 0, F.col("checkout_success"))))


def make_daily_conversions_vs_sales(ad_events: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per car make and UTC day: ad conversions next to recorded sales of that make.

    Makes are ad ``car_name`` trimmed of U+0020 spaces and sales ``car_name`` as cleaned; rows with
    a NULL make or day are left out. sales_per_conversion is NULL when there was no conversion.
    """
    conv = (ad_events.select(trim_spaces("car_name").alias("make"), utc_date("timestamp").alias("day"), "conversion")
            .groupBy("make", "day").agg(F.sum("conversion").cast("bigint").alias("conversions")))
    sales = (transactions.select(F.col("car_name").alias("make"), F.col("transaction_date").alias("day"))
             .groupBy("make", "day").agg(F.count(F.lit(1)).alias("sales")))
    keep = F.col("make").isNotNull() & F.col("day").isNotNull()
    out = conv.filter(keep).join(sales.filter(keep), ["make", "day"], "full_outer")
    filled = out.select("make", "day", F.coalesce("conversions", F.lit(0)).cast("bigint").alias("conversions"),
                        F.coalesce("sales", F.lit(0)).cast("bigint").alias("sales"))
    return filled.withColumn("sales_per_conversion", F.try_divide(F.col("sales").cast("double"),
                                                                   F.when(F.col("conversions") != 0, F.col("conversions"))))


def late_arrivals_report(ad_events: DataFrame, web_logs: DataFrame) -> DataFrame:
    """Per dataset and event day: rows, rows that came in a file dated after that day, and the worst delay."""
    both = (ad_events.select(F.lit("ads").alias("dataset"), "timestamp", "source_file")
            .unionByName(web_logs.select(F.lit("weblog").alias("dataset"), "timestamp", "source_file")))
    dated = (both.filter(F.col("timestamp").isNotNull())
             .select("dataset", utc_date("timestamp").alias("event_date"), file_date("source_file").alias("file_date")))
    delay = F.datediff("file_date", "event_date")
    return (dated.groupBy("dataset", "event_date")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(delay > 0).alias("late_rows"),
                 F.coalesce(F.max(F.greatest(delay, F.lit(0))), F.lit(0)).cast("int").alias("max_days_late")))


# ---------------------------------------------------------------- jobs on the raw feed folder

def brand_monthly_overview_job(spark, tables):
    scored = social_plan.scored_posts(spark, tables, ("post_content", "car_make", "timestamp"))
    return brand_monthly_overview(ads_plan.ad_events_from(spark, tables, ("cost", "car_name")),
                                  tx_plan.transactions_from(spark, tables, ("car_name", "amount", "transaction_date")), scored)


def country_monthly_overview_job(spark, tables):
    return country_monthly_overview(ads_plan.ad_events_from(spark, tables, ("cost", "country")),
                                    tx_plan.transactions_from(spark, tables, ("country", "amount", "transaction_date")))


def checkout_vs_sales_daily_job(spark, tables):
    # Only lines mentioning the checkout path can be checkout requests; the cheap substring test
    # spares the request regex on all other lines.
    lines = raw_table(spark, tables, "web_log_lines").filter(F.col("value").contains("/checkout"))
    return checkout_vs_sales_daily(web_plan.parse_log_lines(lines), tx_plan.transactions_from(spark, tables, ("transaction_date",)))


def make_daily_conversions_vs_sales_job(spark, tables):
    return make_daily_conversions_vs_sales(ads_plan.ad_events_from(spark, tables, ("car_name",)),
                                           tx_plan.transactions_from(spark, tables, ("car_name", "transaction_date")))


def late_arrivals_report_job(spark, tables):
    return late_arrivals_report(ads_plan.ad_events_from(spark, tables, ()),
                                web_plan.web_logs_from(spark, tables, keep=("source_file",)))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_ALL = {"ad_events": ads_plan.CLEAN_AD_EVENTS_SQL, "transactions": tx_plan.CLEAN_TRANSACTIONS_SQL}

BRAND_MONTHLY_OVERVIEW_SQL = with_ctes(f"""
SELECT COALESCE(a.make, s.make, p.make) AS make, COALESCE(a.month, s.month, p.month) AS month,
       CAST(COALESCE(a.impressions, 0) AS BIGINT) AS impressions, CAST(COALESCE(a.clicks, 0) AS BIGINT) AS clicks,
       CAST(COALESCE(a.conversions, 0) AS BIGINT) AS conversions, COALESCE(a.spend, 0.0) AS spend,
       CAST(COALESCE(s.sales, 0) AS BIGINT) AS sales, s.revenue, CAST(COALESCE(p.posts, 0) AS BIGINT) AS posts, p.mean_score
FROM (SELECT trim(car_name, ' ') AS make, CAST(date_trunc('month', timestamp) AS DATE) AS month, {ads_plan.KPI_SQL}
      FROM ad_events GROUP BY 1, 2 HAVING make IS NOT NULL AND month IS NOT NULL AND make <> 'unknown') a
FULL OUTER JOIN (SELECT car_name AS make, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
                        CAST(COUNT(*) AS BIGINT) AS sales, {tx_plan.REVENUE_SQL} AS revenue
                 FROM transactions GROUP BY 1, 2 HAVING make IS NOT NULL AND month IS NOT NULL AND make <> 'unknown') s
  ON a.make = s.make AND a.month = s.month
FULL OUTER JOIN (SELECT car_make AS make, CAST(date_trunc('month', timestamp) AS DATE) AS month, COUNT(*) AS posts,
                        AVG(score) AS mean_score
                 FROM scored GROUP BY 1, 2 HAVING make IS NOT NULL AND month IS NOT NULL AND make <> 'unknown') p
  ON COALESCE(a.make, s.make) = p.make AND COALESCE(a.month, s.month) = p.month
""", **_ALL, social_posts=social_plan.CLEAN_SOCIAL_POSTS_SQL, current_posts=social_plan.CURRENT_POSTS_SQL,
    tokens=social_plan.TOKENS_SQL, scored=social_plan.SCORES_SQL)

COUNTRY_MONTHLY_OVERVIEW_SQL = with_ctes(f"""
SELECT COALESCE(a.country, s.country) AS country, COALESCE(a.month, s.month) AS month, COALESCE(a.spend, 0.0) AS spend,
       CAST(COALESCE(a.conversions, 0) AS BIGINT) AS conversions, CAST(COALESCE(s.sales, 0) AS BIGINT) AS sales, s.revenue,
       s.revenue / NULLIF(COALESCE(a.spend, 0.0), 0) AS revenue_per_spend
FROM (SELECT trim(country, ' ') AS country, CAST(date_trunc('month', timestamp) AS DATE) AS month,
             CAST(COALESCE(SUM(CASE WHEN isfinite(cost) THEN CAST(ROUND(cost, 2) AS DECIMAL(18,2)) END), 0) AS DOUBLE) AS spend,
             SUM(conversion) AS conversions
      FROM ad_events GROUP BY 1, 2 HAVING country IS NOT NULL AND month IS NOT NULL AND country NOT IN ('Unknown', '')) a
FULL OUTER JOIN (SELECT country, CAST(date_trunc('month', transaction_date) AS DATE) AS month, COUNT(*) AS sales,
                        {tx_plan.REVENUE_SQL} AS revenue
                 FROM transactions GROUP BY 1, 2
                 HAVING country IS NOT NULL AND month IS NOT NULL AND country NOT IN ('Unknown', '')) s
  ON a.country = s.country AND a.month = s.month
""", **_ALL)

CHECKOUT_VS_SALES_DAILY_SQL = with_ctes("""
SELECT COALESCE(c.day, s.day) AS day, CAST(COALESCE(c.checkout_requests, 0) AS BIGINT) AS checkout_requests,
       CAST(COALESCE(c.checkout_success, 0) AS BIGINT) AS checkout_success, CAST(COALESCE(s.sales, 0) AS BIGINT) AS sales,
       CAST(COALESCE(s.sales, 0) AS DOUBLE) / NULLIF(COALESCE(c.checkout_success, 0), 0) AS sales_per_checkout
FROM (SELECT CAST(date AS DATE) AS day, COUNT(*) AS checkout_requests,
             COUNT(*) FILTER (WHERE status_category = 'Success') AS checkout_success
      FROM web_logs WHERE date IS NOT NULL AND split_part(endpoint, '?', 1) = '/checkout' GROUP BY 1) c
FULL OUTER JOIN (SELECT transaction_date AS day, COUNT(*) AS sales FROM transactions
                 WHERE transaction_date IS NOT NULL GROUP BY 1) s ON c.day = s.day
""", web_logs=web_plan.CLEAN_WEB_LOGS_SQL, transactions=tx_plan.CLEAN_TRANSACTIONS_SQL)

LATE_ARRIVALS_REPORT_SQL = with_ctes("""
SELECT dataset, event_date, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE file_date > event_date) AS BIGINT) AS late_rows,
       CAST(COALESCE(MAX(greatest(date_diff('day', event_date, file_date), 0)), 0) AS INTEGER) AS max_days_late
FROM (SELECT dataset, CAST(timestamp AS DATE) AS event_date,
             try_strptime(regexp_extract(source_file, '^[^-]*-(\\d{8})', 1), '%Y%m%d')::DATE AS file_date
      FROM (SELECT 'ads' AS dataset, timestamp, source_file FROM ad_events
            UNION ALL SELECT 'weblog', timestamp, source_file FROM web_logs) u
      WHERE timestamp IS NOT NULL) d
GROUP BY 1, 2
""", ad_events=ads_plan.CLEAN_AD_EVENTS_SQL, web_logs=web_plan.CLEAN_WEB_LOGS_WITH_FILE_SQL)

MAKE_DAILY_CONVERSIONS_VS_SALES_SQL = with_ctes("""
SELECT COALESCE(c.make, s.make) AS make, COALESCE(c.day, s.day) AS day, CAST(COALESCE(c.conversions, 0) AS BIGINT) AS conversions,
       CAST(COALESCE(s.sales, 0) AS BIGINT) AS sales,
       CAST(COALESCE(s.sales, 0) AS DOUBLE) / NULLIF(COALESCE(c.conversions, 0), 0) AS sales_per_conversion
FROM (SELECT trim(car_name, ' ') AS make, CAST(timestamp AS DATE) AS day, SUM(conversion) AS conversions
      FROM ad_events GROUP BY 1, 2 HAVING make IS NOT NULL AND day IS NOT NULL) c
FULL OUTER JOIN (SELECT car_name AS make, transaction_date AS day, COUNT(*) AS sales FROM transactions
                 GROUP BY 1, 2 HAVING make IS NOT NULL AND day IS NOT NULL) s
  ON c.make = s.make AND c.day = s.day
""", **_ALL)

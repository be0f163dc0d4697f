"""One-run refresh of the lake: republish every dataset, then recompute the dashboard tables.

Datasets are cleaned from the raw feeds and published first; the dashboards are then computed
from the published tables (read back by name), so they describe exactly what the lake holds and
their plans start from files rather than from the cleaning lineage. Every step is guarded: an
empty result keeps the previous table and a failure is reported without stopping later steps.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakecraft.lake.tables import guarded_write, table_scan
from lakecraft.plans import ads, social, transactions, weblogs
from lakecraft.sources.files import raw_table

REPORT_SCHEMA = "step string, table_name string, status string, rows bigint, error string"

# Dataset tables: name -> (raw feed, cleaning).
DATASETS: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "ad_events": ("ad_campaign_events", ads.clean_ad_events),
    "transactions": ("car_transactions", transactions.clean_transactions),
    "web_logs": ("web_log_lines", weblogs.clean_web_logs),
    "social_posts": ("social_feed", social.clean_social_posts),
    "passengers": ("passenger_list", lambda df: df),
}


def dashboards(spark: SparkSession, tables: str, namespace: str) -> dict[str, Callable[[], DataFrame]]:
    """Dashboard tables, each computed from the published lake tables."""
    def t(name):
        return table_scan(spark, f"{namespace}.{name}")

    def current():
        return social.current_posts(t("social_posts"))

    def scored():
        return social.sentiment_scores(current(), raw_table(spark, tables, "sentiment_lexicon"))

    return {
        "campaign_kpis": lambda: ads.campaign_kpis(t("ad_events")),
        "sales_trend_monthly": lambda: transactions.sales_trend(t("transactions"), "month"),
        "sales_trend_daily": lambda: transactions.sales_trend(t("transactions"), "day"),
        "traffic_heatmap": lambda: weblogs.traffic_heatmap(t("web_logs")),
        "log_trend": lambda: weblogs.log_trend(t("web_logs")),
        "daily_session_stats": lambda: weblogs.daily_session_stats(t("web_logs")),
        "word_frequencies": lambda: social.word_frequencies(current(), raw_table(spark, tables, "stop_words")),
        "sentiment_trend": lambda: social.sentiment_trend(scored()),
    }


def refresh_lake(spark: SparkSession, tables: str, namespace: str = "lake") -> DataFrame:
    """Republish the datasets and dashboards; one report row per step."""
    report = []
    for name, (feed, clean) in DATASETS.items():
        try:
            out = guarded_write(clean(raw_table(spark, tables, feed)), f"{namespace}.{name}")
        except Exception as exc:
            out = {"status": "failed", "rows": None, "error": f"{type(exc).__name__}: {exc}"}
        report.append(("dataset", name, out["status"], out["rows"], out["error"]))
    for name, build in dashboards(spark, tables, namespace).items():
        try:
            out = guarded_write(build(), f"{namespace}.dashboard_{name}")
        except Exception as exc:
            out = {"status": "failed", "rows": None, "error": f"{type(exc).__name__}: {exc}"}
        report.append(("dashboard", f"dashboard_{name}", out["status"], out["rows"], out["error"]))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def lake_refresh_job(spark: SparkSession, tables: str) -> DataFrame:
    return refresh_lake(spark, tables)

"""Plan and property checks of the pipelines: where they shuffle, that no Python runs, and that
results do not depend on how the input is partitioned."""

import pytest
from pyspark.sql import functions as F

from lakecraft.plans import ads, passengers, social, transactions, weblogs
from lakecraft.sources.files import raw_table

PIPELINES = [
    ("ad_campaign_events", ads.clean_ad_events, 1),
    ("car_transactions", transactions.clean_transactions, 1),
    ("web_log_lines", weblogs.clean_web_logs, 0),
    ("social_feed", social.clean_social_posts, 0),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("feed,clean,shuffles", PIPELINES, ids=[p[0] for p in PIPELINES])
def test_pipeline_plans(spark, sf001, feed, clean, shuffles):
    old = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(clean(raw_table(spark, sf001, feed)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", old)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert plan.count("Exchange") == shuffles


def test_passenger_cleaning_runs_no_python(spark, sf001):
    assert "EvalPython" not in _plan(passengers.clean_passengers(raw_table(spark, sf001, "passenger_list")))


def test_keys_are_unique_after_cleaning(spark, sf001):
    ad = ads.ad_events_from(spark, sf001)
    assert ad.groupBy("ad_id", "timestamp").count().filter("count > 1").count() == 0
    tx = transactions.transactions_from(spark, sf001)
    assert tx.groupBy("transaction_id").count().filter("count > 1").count() == 0


@pytest.mark.parametrize("parts", [1, 7])
def test_results_do_not_depend_on_partitioning(spark, sf001, parts):
    base = ads.campaign_kpis(ads.clean_ad_events(raw_table(spark, sf001, "ad_campaign_events")))
    moved = ads.campaign_kpis(ads.clean_ad_events(raw_table(spark, sf001, "ad_campaign_events").repartition(parts)))
    assert base.exceptAll(moved).count() == 0 and moved.exceptAll(base).count() == 0
    web = weblogs.sessions(weblogs.web_logs_from(spark, sf001))
    web_moved = weblogs.sessions(weblogs.clean_web_logs(raw_table(spark, sf001, "web_log_lines").repartition(parts)))
    assert web.exceptAll(web_moved).count() == 0 and web_moved.exceptAll(web).count() == 0


def test_range_checks_keep_rows(spark, sf001):
    raw = raw_table(spark, sf001, "social_feed")
    assert social.clean_social_posts(raw).count() == raw.count()
    lines = raw_table(spark, sf001, "web_log_lines")
    assert weblogs.clean_web_logs(lines).count() == lines.filter(weblogs.is_request_line("value")).count()
    tx = raw_table(spark, sf001, "car_transactions")
    assert transactions.validate_sales_fields(tx).count() == tx.count()
    assert transactions.validate_sales_fields(tx).filter(F.col("amount").isNull()).count() > 0

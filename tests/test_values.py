"""Values at the edge of what the feeds may hold."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakecraft.functions.numeric import exact_money_sum, money_sum_or_null
from lakecraft.functions.timestamps import parse_mixed_timestamps, parse_post_timestamp, parse_sales_date
from lakecraft.plans.landing import POST_TIME_LAYOUTS, layout_of
from lakecraft.plans.transactions import transaction_quality_report
from lakecraft.plans.weblogs import traffic_heatmap


def test_huge_amounts_do_not_fail_a_sum(spark):
    rows = [("a", 1e30), ("a", 0.1), ("b", 0.1), ("b", 0.2), ("b", float("nan")), ("b", float("inf")), ("c", None)]
    df = spark.createDataFrame(rows, "k string, cost double").groupBy("k").agg(exact_money_sum("cost").alias("s"), money_sum_or_null("cost").alias("n"))
    assert {r.k: (r.s, r.n) for r in df.collect()} == {"a": (1e30, 1e30), "b": (0.3, 0.3), "c": (0.0, None)}


def test_hours_are_utc_where_clocks_go_back(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        at = dt.datetime(2024, 11, 3, 6, 30, tzinfo=dt.timezone.utc).timestamp()
        df = spark.createDataFrame([(at,)], "s double").select(F.timestamp_seconds("s").alias("timestamp"))
        assert [tuple(r) for r in traffic_heatmap(df).collect()] == [(7, 6, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_closing_newline_is_part_of_the_text(spark):
    df = spark.createDataFrame([("2024-01-02T03:04:05.678\n", "01/02/2024 03:04\n", "1/2/2024\n")], "p string, a string, s string")
    got = df.select(parse_post_timestamp("p"), parse_mixed_timestamps("a"), parse_sales_date("s"), layout_of("p", POST_TIME_LAYOUTS)).first()
    assert tuple(got) == (None, None, None, "other")


@pytest.mark.parametrize("zip_code, bad", [("01234", 0), ("01234\n", 1), ("1234", 1)])
def test_zip_codes_are_five_digits(spark, zip_code, bad):
    schema = ("transaction_id bigint, first_name string, last_name string, car_name string, car_model string, country string, zip_code string, payment_method string, "
              "transaction_status string, amount double, car_model_year double, transaction_date string, source_file string, source_row bigint")
    df = spark.createDataFrame([(1, "a", "b", "c", "d", "e", zip_code, "f", "g", 1.0, 2000.0, "1/2/2024", "x", 1)], schema)
    assert [r.violations for r in transaction_quality_report(df).collect() if r["column"] == "zip_code"] == [bad]


def test_posts_of_two_sources_are_kept_apart(spark, sf0001, sf001, tmp_path):
    from lakecraft.plans.social import latest_post_engagement_job

    for tables in (sf001, sf0001):
        posts = {r.post_id for r in spark.read.parquet(f"{tables}/social_feed.parquet").select("post_id").distinct().collect()}
        assert {r.post_id for r in latest_post_engagement_job(spark, tables).collect()} == posts
    for name in ("social_feed", "landing_files"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert latest_post_engagement_job(spark, str(tmp_path)).count() == 0

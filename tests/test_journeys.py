import json

import pytest
from pyspark.errors import AnalysisException

from lakecraft.plans import journeys as j
from tests.helpers import assert_same_rows

CASES = {
    "session_paths": (j.session_paths_job, j.SESSION_PATHS_SQL),
    "checkout_funnel": (j.checkout_funnel_job, j.CHECKOUT_FUNNEL_SQL),
    "visitor_retention": (j.visitor_retention_weekly_job, j.VISITOR_RETENTION_WEEKLY_SQL),
    "conversions_to_sales": (j.campaign_conversions_to_sales_job, j.CAMPAIGN_CONVERSIONS_TO_SALES_SQL),
    "post_reach": (j.post_reach_by_hashtag_job, j.POST_REACH_BY_HASHTAG_SQL),
    "all_transactions": (j.all_transactions_job, j.SQL_ALL_TRANSACTIONS_SQL),
}


@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference(spark, sf001, odd, name):
    job, sql = CASES[name]
    assert assert_same_rows(job(spark, sf001), sql, sf001) > 0
    assert_same_rows(job(spark, odd), sql, odd)


def test_tables_are_served_by_name(spark, sf0001):
    served = j.serve_lake_tables_job(spark, sf0001)
    counts = {r.table_name: r["count"] for r in served.groupBy("table_name").count().collect()}
    assert counts == {n: spark.table(f"lake.{n}").count() for n in ("ad_events", "transactions", "web_logs", "social_posts")}
    assert list(json.loads(served.where("table_name = 'web_logs'").first().record)) == spark.table("lake.web_logs").columns
    with pytest.raises(AnalysisException):
        j.serve_tables(spark, ["no_such_table"])


def test_a_small_journey(spark):
    """Made-up requests: one session of four paths, and one of a single path."""
    rows = [("a", "2024-01-01 10:00:00", "/1"), ("a", "2024-01-01 10:20:00", "/2?x"), ("a", "2024-01-01 10:45:00", "/3"), ("a", "2024-01-01 11:15:00", "/1"),
            ("a", "2024-01-08 11:15:00", "/1"), ("b", None, "/9")]
    web = spark.createDataFrame(rows, "ip string, t string, endpoint string").selectExpr("ip", "cast(t as timestamp) timestamp", "endpoint")
    assert {tuple(r) for r in j.session_paths(web).collect()} == {("/1", "/2", "/3", 1, 1, 1), ("/2", "/3", "/1", 0, 1, 3), ("/1", None, None, 1, 1, 1)}
    assert sorted((r.weeks_later, r.visitors, r.retention) for r in j.visitor_retention_weekly(web).collect()) == [(0, 1, 1.0), (1, 1, 1.0)]


def test_funnel_needs_steps_in_order_and_in_time(spark):
    """Made-up sessions, one per address, as minutes after ten and paths."""
    visits = {"whole": [(0, "/cars/kia?x=1"), (1, "/cart"), (2, "/checkout")], "reversed": [(0, "/checkout"), (1, "/cart"), (2, "/cars")],
              "same time": [(0, "/cars"), (0, "/cart"), (5, "/checkout")], "late": [(0, "/cars"), (20, "/cart"), (40, "/x"), (61, "/checkout")],
              "again": [(0, "/cars"), (20, "/cars"), (40, "/cart"), (60, "/cart"), (80, "/checkout")], "just in time": [(0, "/cars"), (29, "/cart"), (58, "/x"), (60, "/checkout")],
              "cars only": [(0, "/carsharing"), (1, "/cars/"), (2, "/Cart")], "none": [(0, "/")]}
    rows = [(ip, minute, path) for ip, some in visits.items() for minute, path in some] * 2
    web = spark.createDataFrame(rows, "ip string, m int, endpoint string").selectExpr("ip", "timestampadd(MINUTE, m, timestamp'2024-01-01 10:00:00') timestamp", "endpoint")
    found = {r.step: (r.sessions, r.rate) for r in j.checkout_funnel(web).collect()}
    assert found == {1: (7, 7 / 8), 2: (4, 4 / 7), 3: (3, 3 / 4)}


def test_paths_of_a_session_without_end(spark):
    """A made-up crawler that never pauses, with hours of one request."""
    minutes = [0, 29, 58, 87, 116, 145, 146, 147, 175, 204, 233]
    web = spark.createDataFrame([("c", m, f"/{i}") for i, m in enumerate(minutes)], "ip string, m int, endpoint string").selectExpr(
        "ip", "timestampadd(MINUTE, m, timestamp'2024-01-01 10:00:00') timestamp", "endpoint")
    found = {tuple(r)[:5] for r in j.session_paths(web).collect()}
    assert found == {(f"/{i}", f"/{i + 1}", f"/{i + 2}", int(i == 0), 1) for i in range(len(minutes) - 2)}

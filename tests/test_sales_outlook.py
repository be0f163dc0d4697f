"""Forecasts, anomalies and the reconciliation of landing files, on made-up rows and against reference SQL."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakecraft.plans import anomalies, forecast, reconcile
from lakecraft.sources.schemas import RAW_SCHEMAS
from tests.helpers import assert_same_rows

START = dt.date(2024, 1, 3)


@pytest.mark.parametrize("job, sql", [(forecast.sales_forecast_daily_job, forecast.SALES_FORECAST_DAILY_SQL), (anomalies.ad_spend_anomalies_job, anomalies.AD_SPEND_ANOMALIES_SQL),
                                      (reconcile.reconcile_landing_to_lake_job, reconcile.RECONCILE_LANDING_TO_LAKE_SQL)], ids=["forecast", "anomalies", "reconcile"])
def test_jobs_match_reference(spark, sf001, odd, job, sql):
    assert assert_same_rows(job(spark, sf001), sql, sf001) > 0
    assert_same_rows(job(spark, odd), sql, odd)


def test_forecast_equals_a_direct_solution(spark):
    rng, sales, history = np.random.default_rng(0), [], np.zeros((2, 100))
    for make in (0, 1):
        for day in range(100):
            for _ in range(rng.integers(0, 4)):
                amount = float(rng.integers(1, 90000) / 4)
                history[make, day] += amount
                sales.append((f"make {make}", START + dt.timedelta(day), amount))
    sales += [("make 0", START, None), ("make 0", START + dt.timedelta(99), None), (None, START, 5.0), ("make 1", None, 5.0)]
    df = spark.createDataFrame(sales, "car_name string, transaction_date date, amount double")
    features = lambda days: np.array([[(START + dt.timedelta(int(d))).weekday() == w for w in range(7)] + [d] for d in days], float)
    found = {(r.car_name, (r.day - START).days): (r.expected_revenue, r.rmse) for r in forecast.sales_forecast(df, days=10).collect()}
    assert len(found) == 20
    for make in (0, 1):
        weights = np.linalg.lstsq(features(range(100)), history[make], rcond=None)[0]
        rmse = np.sqrt(np.mean((features(range(100)) @ weights - history[make])**2))
        for day, expected in zip(range(100, 110), features(range(100, 110)) @ weights):
            assert found[f"make {make}", day] == pytest.approx((expected, rmse), rel=1e-9)
    assert forecast.sales_forecast(df.where(F.col("transaction_date") < START + dt.timedelta(13))).count() == 0
    assert forecast.sales_forecast(df.limit(0)).count() == 0


def test_planted_faults_are_found_and_weekends_are_not(spark):
    rows = []
    for day in range(120):
        date = dt.datetime.combine(START + dt.timedelta(day), dt.time(12))
        cost = (10.0 if date.weekday() > 4 else 100.0) + day % 5
        rows.append(("c", date, 1 if day != 80 else 0, 0, 0, cost if day != 100 else 900.0))
    df = spark.createDataFrame(rows, "campaignID string, timestamp timestamp, impression int, click int, conversion int, cost double")
    found = lambda events: {((r.day - START).days, r.measure) for r in anomalies.spend_anomalies(events).collect()}
    assert found(df) == {(100, "spend")}
    assert found(df.where(F.col("timestamp") < dt.datetime(2024, 4, 13))) == {(100, "spend")}  # later days change no verdict


def test_every_row_has_one_fate(spark):
    raw = {name: spark.createDataFrame([], RAW_SCHEMAS[name]) for name in ("ad_campaign_events", "car_transactions", "web_log_lines", "social_feed", "passenger_list")}
    ad = lambda number, campaign, row: (number, campaign, "click", "2024-01-01 00:00:00", "1", None, None, None, "ads-1.csv", row)
    raw["ad_campaign_events"] = spark.createDataFrame([ad("a", "c", 1), ad("a", "c", 1), ad("a", "c", 2), ad("b", None, 3), ad("d", "c", 4)], RAW_SCHEMAS["ad_campaign_events"])
    raw["web_log_lines"] = spark.createDataFrame([("corrupt line", "web.txt", 1)], RAW_SCHEMAS["web_log_lines"])
    landing = spark.createDataFrame([("ads-1.csv", START), ("ads-1.csv", START), ("notes.md", START)], "file_name string, arrived_at date")
    report = reconcile.reconcile(landing, raw, {"ad_campaign_events": reconcile.ads.clean_ad_events(raw["ad_campaign_events"])})
    assert {tuple(r) for r in report.collect()} == {("ads-1.csv", 2, 5, 2, 1, 2), ("notes.md", 1, 0, 0, 0, 0), ("web.txt", 0, 1, 0, 1, 0)}
    reconcile.check_counts(report, 2)
    with pytest.raises(RuntimeError):
        reconcile.check_counts(report, 3)

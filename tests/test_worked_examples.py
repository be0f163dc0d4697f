"""Reports on a few made-up rows, against results worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from lakecraft.plans.ads import ad_quality_report, campaign_kpis, clean_ad_events, quarantine_ad_events
from lakecraft.plans.overview import country_monthly_overview
from lakecraft.plans.transactions import clean_transactions, sales_trend
from lakecraft.sources.schemas import RAW_AD_EVENTS, RAW_TRANSACTIONS

ADS = [  # ad, campaign, type, time, cost, device, car, country
    ("a", "C1", "impression", "2024-01-01 10:00:00", "1.10", "mobile", "Audi", "Peru"),
    ("a", "C1", "Impression", "2024-01-01 11:00:00", "0.205", "mobile", "Audi", "Peru"),
    ("a", "C1", "click", "2024-01-01 12:00:00", "N/A", "desktop", "Audi", "Peru"),
    ("a", "C1", "click", "01/01/2024 12:00", "9", "desktop", "Audi", "Peru"),  # the same ad and instant again
    ("b", "C1", "impression", "2024-02-01 10:00:00", "2", "mobile", "Audi", " Peru "),
    ("b", "C1", "conversion", "2024-02-01 11:00:00", "3", "tv", "Audi", "Peru"),
    ("c", "C2", "click", "soon", "4", "mobile", None, None),
    (None, "C2", "click", "2024-01-01 10:00:00", "5", "mobile", None, None),
]
SALES = [  # id, country, amount, date
    (1, "Peru", 100.0, "1/15/2024"), (1, "Peru", 150.0, "1/15/2024"), (2, "Peru", 50.0, "2/1/2024"), (3, None, 300.0, "4/1/2024"), (4, "Peru", -5.0, "4/2/2024")]


def ads(spark):
    return spark.createDataFrame([(*row, "ads-1.csv", n) for n, row in enumerate(ADS, 2)], RAW_AD_EVENTS)


def sales(spark):
    return spark.createDataFrame([(i, None, None, "Audi", "A1", country, "01234", "card", "paid", amount, 2020.0, day, "sales-1.db", n) for n, (i, country, amount, day) in enumerate(SALES)], RAW_TRANSACTIONS)


def test_rates_per_campaign(spark):
    rows = {r.campaignID: r for r in campaign_kpis(clean_ad_events(ads(spark))).collect()}
    c1, c2 = rows["C1"], rows["C2"]
    assert (c1.rows, c1.impressions, c1.clicks, c1.conversions, c1.ctr, c1.conversion_rate) == (5, 3, 1, 1, 1 / 3, 1.0)
    assert (c2.rows, c2.clicks, c2.ctr, c2.conversion_rate, c2.spend) == (1, 1, None, 0.0, 4.0)


def test_growth_needs_the_month_before(spark):
    rows = {r.month: (r.revenue, r.transactions, r.growth) for r in sales_trend(clean_transactions(sales(spark))).collect()}
    assert rows == {dt.date(2024, 1, 1): (150.0, 1, None), dt.date(2024, 2, 1): (50.0, 1, -2 / 3), dt.date(2024, 4, 1): (300.0, 2, None)}


def test_rule_violations_and_reasons(spark):
    found = {(r.rule, r["column"]): r.violations for r in ad_quality_report(ads(spark)).collect()}
    assert {k: v for k, v in found.items() if v} == {
        ("not_null", "ad_id"): 1, ("timestamp_format", "timestamp"): 1, ("numeric", "cost"): 1, ("allowed_values", "device_type"): 1, ("unique", "ad_id,timestamp"): 1}
    assert sorted((r.source_row, r.reason) for r in quarantine_ad_events(ads(spark)).collect()) == [(4, "bad_cost"), (8, "bad_timestamp"), (9, "missing_required")]


def test_months_of_a_country(spark):
    # 0.205 is read as a 32-bit float, a little less, and so rounds to 0.20.
    rows = country_monthly_overview(clean_ad_events(ads(spark)), clean_transactions(sales(spark))).where("country = 'Peru'").orderBy("month").select("month", F.round("spend", 2), "conversions", "sales", "revenue")
    assert [tuple(r) for r in rows.collect()] == [(dt.date(2024, 1, 1), 1.3, 0, 1, 150.0), (dt.date(2024, 2, 1), 5.0, 1, 1, 50.0), (dt.date(2024, 4, 1), 0.0, 0, 1, 0.0)]

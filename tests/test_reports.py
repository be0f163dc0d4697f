import pytest

from lakecraft.plans import ads, landing, overview, passengers, social
from lakecraft.plans import transactions as tx
from tests.helpers import assert_same_rows

CASES = [
    (ads.campaign_daily_kpis_job, ads.CAMPAIGN_DAILY_KPIS_SQL),
    (ads.campaign_device_kpis_job, ads.CAMPAIGN_DEVICE_KPIS_SQL),
    (ads.car_ad_kpis_job, ads.CAR_AD_KPIS_SQL),
    (ads.country_ad_kpis_job, ads.COUNTRY_AD_KPIS_SQL),
    (ads.top_campaigns_by_ctr_job, ads.TOP_CAMPAIGNS_BY_CTR_SQL),
    (ads.collapsed_ad_events_job, ads.COLLAPSED_AD_EVENTS_SQL),
    (ads.quality_report_ad_events_job, ads.QUALITY_REPORT_AD_EVENTS_SQL),
    (ads.quarantine_ad_events_job, ads.QUARANTINE_AD_EVENTS_SQL),
    (tx.quality_report_transactions_job, tx.QUALITY_REPORT_TRANSACTIONS_SQL),
    (tx.quarantine_transactions_job, tx.QUARANTINE_TRANSACTIONS_SQL),
    (social.quality_report_social_posts_job, social.QUALITY_REPORT_SOCIAL_POSTS_SQL),
    (passengers.export_clean_passengers_job, passengers.EXPORT_CLEAN_PASSENGERS_SQL),
    (passengers.passenger_medians_job, passengers.PASSENGER_MEDIANS_SQL),
    (landing.timestamp_format_profile_job, landing.TIMESTAMP_FORMAT_PROFILE_SQL),
    (overview.brand_monthly_overview_job, overview.BRAND_MONTHLY_OVERVIEW_SQL),
    (overview.country_monthly_overview_job, overview.COUNTRY_MONTHLY_OVERVIEW_SQL),
    (overview.checkout_vs_sales_daily_job, overview.CHECKOUT_VS_SALES_DAILY_SQL),
    (overview.late_arrivals_report_job, overview.LATE_ARRIVALS_REPORT_SQL),
    (overview.make_daily_conversions_vs_sales_job, overview.MAKE_DAILY_CONVERSIONS_VS_SALES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference(spark, sf001, job, sql):
    assert assert_same_rows(job(spark, sf001), sql, sf001) > 0


def test_redelivered_files_matches_reference(spark, sf001):
    # The small tables may hold no re-delivered file; the comparison still checks the result.
    assert_same_rows(landing.redelivered_files_job(spark, sf001), landing.REDELIVERED_FILES_SQL, sf001)


def test_repeat_buyers_matches_reference(spark, sf001):
    # The small tables may hold no repeat buyer; the comparison still checks the result.
    assert_same_rows(tx.repeat_buyers_job(spark, sf001), tx.REPEAT_BUYERS_SQL, sf001)


def test_repeat_buyers_on_made_up_sales(spark):
    # Made-up sales: Ann Lee buys twice (two makes), Bo Kim once, a nameless buyer twice.
    rows = [(1, "Ann", "Lee", "Norvik", 100.005), (2, "Ann", "Lee", "Lumio", 50.0), (3, "Bo", "Kim", "Norvik", 10.0),
            (4, None, "Lee", "Norvik", 1.0), (5, None, "Lee", "Norvik", 1.0)]
    df = spark.createDataFrame(rows, "transaction_id bigint, first_name string, last_name string, car_name string, amount double")
    out = [tuple(r) for r in tx.repeat_buyers(df.withColumn("amount", df["amount"].cast("float"))).collect()]
    assert out == [("Ann", "Lee", 2, 2, 150.0)]

from lakecraft.plans import ads
from tests.helpers import assert_same_rows


def test_publish_ad_events_matches_reference(spark, sf001):
    n = assert_same_rows(ads.publish_ad_events_job(spark, sf001), ads.PUBLISH_AD_EVENTS_SQL, sf001)
    assert n > 0


def test_campaign_kpis_matches_reference(spark, sf001):
    assert assert_same_rows(ads.campaign_kpis_job(spark, sf001), ads.CAMPAIGN_KPIS_SQL, sf001) > 0

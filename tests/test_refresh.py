from lakecraft.plans import ads, refresh, weblogs


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_refresh_publishes_datasets_and_dashboards(spark, sf001):
    report = {r["table_name"]: r for r in refresh.lake_refresh_job(spark, sf001).collect()}
    assert all(r["status"] == "written" for r in report.values()), report
    assert _same(spark.table("lake.dashboard_campaign_kpis").select(*ads.campaign_kpis_job(spark, sf001).columns),
                 ads.campaign_kpis_job(spark, sf001))
    assert _same(spark.table("lake.dashboard_log_trend"), weblogs.log_trend_job(spark, sf001))
    assert report["ad_events"]["rows"] == ads.ad_events_from(spark, sf001).count()

import pytest

from lakecraft.plans import weblogs as wl
from tests.helpers import assert_same_rows

CASES = [
    (wl.publish_web_logs_job, wl.PUBLISH_WEB_LOGS_SQL),
    (wl.traffic_heatmap_job, wl.TRAFFIC_HEATMAP_SQL),
    (wl.log_trend_job, wl.LOG_TREND_SQL),
    (wl.endpoint_error_rates_job, wl.ENDPOINT_ERROR_RATES_SQL),
    (wl.top_endpoints_job, wl.TOP_ENDPOINTS_SQL),
    (wl.browser_share_job, wl.BROWSER_SHARE_SQL),
    (wl.os_device_share_job, wl.OS_DEVICE_SHARE_SQL),
    (wl.heavy_ip_report_job, wl.HEAVY_IP_REPORT_SQL),
    (wl.user_agent_catalog_job, wl.USER_AGENT_CATALOG_SQL),
    (wl.sessionize_job, wl.SESSIONIZE_SQL),
    (wl.daily_session_stats_job, wl.DAILY_SESSION_STATS_SQL),
    (wl.session_entry_pages_job, wl.SESSION_ENTRY_PAGES_SQL),
    (wl.ip_session_summary_job, wl.IP_SESSION_SUMMARY_SQL),
    (wl.quality_report_web_logs_job, wl.QUALITY_REPORT_WEB_LOGS_SQL),
    (wl.quarantine_log_lines_job, wl.QUARANTINE_LOG_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_web_job_matches_reference(spark, sf001, job, sql):
    assert assert_same_rows(job(spark, sf001), sql, sf001) > 0

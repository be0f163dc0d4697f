import itertools
import random

import pytest

from lakecraft.plans import weblogs
from lakecraft.streaming.outages import OutageStream, hourly_runs, outages_of, outages_sql, without_alert
from lakecraft.streaming.weblog_stream import WebLogStream, WebStreamPaths
from tests.helpers import assert_same_rows
from tests.test_file_streams import NOW, put

COLUMNS = ("path", "started_at", "alerted_at", "recovered_at", "errors")


def test_outages_match_reference(spark, sf001, odd):
    sql = outages_sql(requests=weblogs.CLEAN_WEB_LOGS_SQL)
    for tables in (sf001, odd):
        assert_same_rows(outages_of(hourly_runs(weblogs.web_logs_from(spark, tables))).select(*COLUMNS), sql, tables)


def expected(requests):
    """Outages of (path, minute, failed) requests, one after the other."""
    found = []
    for path, own in itertools.groupby(sorted(requests), key=lambda r: r[0]):
        run = []
        for _, minute, failed in [*own, (path, None, False)]:
            if failed:
                run.append(minute)
                continue
            if len(run) >= 3:
                found.append((path, run[0], run[2], minute, len(run)))
            run = []
    return sorted(found, key=str)


def test_random_requests(spark):
    """Made-up requests over many hours, with equal times and quiet hours."""
    pick = random.Random(3)
    requests = [(f"/{p}", pick.randrange(0, 1500, 7), pick.random() < share) for p, share in enumerate((0.5, 0.8, 0.95, 1)) for _ in range(150)]
    web = spark.createDataFrame(requests, "endpoint string, m int, failed boolean").selectExpr(
        "endpoint", "timestampadd(MINUTE, m, timestamp'2024-01-01 00:00:00') timestamp", "if(failed, 'Server Error', 'Success') status_category")
    minute = lambda column: f"cast(timestampdiff(MINUTE, timestamp'2024-01-01 00:00:00', {column}) as int)"
    found = outages_of(hourly_runs(web)).selectExpr("path", *map(minute, COLUMNS[1:4]), "errors")
    assert sorted(map(tuple, found.collect()), key=str) == expected(requests)


@pytest.fixture
def log(tmp_path):
    """Lands made-up log files of (time, status) requests to one path."""
    paths = WebStreamPaths(*(f"{tmp_path}/{part}" for part in ("landing", "requests", "windows", "checkpoint")))
    line = '2024-01-01 {} - IP: 10.0.0.1 - Action: GET - Endpoint: /a - Status: {} - User-Agent: "x"\n'

    def land(spark, number, *requests):
        put(paths.landing, f"weblog-{number}.txt", "".join(line.format(*r) for r in requests), NOW + number)
        WebLogStream(spark, paths).run_requests()
        stream = OutageStream(spark, paths, f"{tmp_path}/outages")  # a new one each time, as after a restart
        stream.run_available()
        time = lambda t: t and f"{t:%H:%M}"
        return ([(time(r.started_at), time(r.alerted_at), time(r.recovered_at), r.errors) for r in stream.outages().orderBy("started_at").collect()],
                [time(r.alerted_at) for r in stream.alerts().orderBy("alerted_at").collect()])

    return land


def test_one_alert_per_outage_and_late_lines(spark, log):
    assert log(spark, 1, ("09:00:00", 200), ("09:50:00", 500), ("09:58:00", 500)) == ([], [])
    assert log(spark, 2, ("10:05:00", 503)) == ([("09:50", "10:05", None, 3)], ["10:05"])
    assert log(spark, 3, ("12:05:00", 503), ("12:10:00", 500), ("12:15:00", 500), ("12:20:00", 404)) == ([("09:50", "10:05", "12:20", 6)], ["10:05"])
    # A late success splits the outage in two, and a late error moves the start of the first.
    assert log(spark, 4, ("11:00:00", 200), ("09:40:00", 500)) == ([("09:40", "09:58", "11:00", 4), ("12:05", "12:15", "12:20", 3)], ["10:05", "12:15"])
    # Another late success withdraws the second outage.
    assert log(spark, 5, ("12:07:00", 200)) == ([("09:40", "09:58", "11:00", 4)], ["10:05", "12:15"])


def test_many_outages_of_one_path_are_matched_with_its_alerts_in_one_pass(spark):
    """Made-up outages of two minutes in every ten; all but two have had an alert, in their first or last second or between."""
    at = lambda seconds: f"timestamp_seconds(id * 600 + {seconds})"
    outages = spark.range(2_000).selectExpr("'/a' path", f"{at(0)} started_at", f"{at(60)} alerted_at", f"{at(120)} last_error_at")
    alerts = spark.range(2_000).selectExpr("'/a' path", f"{at('CASE id WHEN 7 THEN 121 WHEN 9 THEN -1 ELSE id % 3 * 60 END')} alerted_at")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = without_alert(outages, alerts)
        assert [r.started_at.minute + 60 * r.started_at.hour for r in found.orderBy("started_at").collect()] == [70, 90]
        found.collect()
        nodes, rows = [found._jdf.queryExecution().executedPlan()], []
        while nodes:
            node = nodes.pop()
            if node.metrics().contains("numOutputRows"):
                rows.append(node.metrics().apply("numOutputRows").value())
            nodes += [node.children().apply(i) for i in range(node.children().size())]
        assert rows and max(rows) <= 4_000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)

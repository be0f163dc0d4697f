"""File streams with made-up files that land late, again, or without usable rows."""

import os
import time

import pytest

from lakecraft.streaming.ad_stream import AdEventStream, AdStreamPaths, hourly_counters, read_events, read_hourly, read_progress
from lakecraft.streaming.weblog_stream import WebLogStream, WebStreamPaths, read_requests, read_windows

DAY = 86_400
NOW = time.time() - 40 * DAY


def put(folder, name, text, at):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w") as file:
        file.write(text)
    os.utime(f"{folder}/{name}", (at, at))


def ads(name, *rows):
    """Rows are (ad_id, time, cost)."""
    head = "ad_id,campaignID,event_type,timestamp,cost,device_type,car_name,country,source_file,source_row\n"
    return head + "".join(f"{i},C,click,{at},{cost},mobile,Audi,Peru,{name},{n}\n" for n, (i, at, cost) in enumerate(rows, 2))


@pytest.fixture
def ad_paths(tmp_path):
    return AdStreamPaths(*(f"{tmp_path}/{part}" for part in ("landing", "events", "hourly", "progress", "checkpoint")))


def test_ad_files_are_neither_lost_nor_doubled(spark, ad_paths):
    folder = ad_paths.landing
    run = lambda: AdEventStream(spark, ad_paths, arrivals=arrivals).run_available()
    arrivals = spark.createDataFrame([("ads-1.csv", 1), ("ads-2.csv", 2)], "file_name string, n long").selectExpr("file_name", "timestamp_seconds(n) first_arrival")
    put(folder, "ads-0.csv", ads("ads-0.csv", ("", "2024-01-01 00:00:00", 1)), NOW)  # nothing usable
    run()
    assert read_events(spark, ad_paths).count() == read_hourly(spark, ad_paths).count() == 0
    # The first file was delivered again, after the second, before the stream ran.
    put(folder, "ads-1.csv", ads("ads-1.csv", ("a", "2024-01-01 10:00:00", 1)), NOW + 9 * DAY)
    put(folder, "ads-2.csv", ads("ads-2.csv", ("a", "2024-01-01 10:00:00", 2), ("b", "2024-01-01 09:00:00", 2)), NOW + 8 * DAY)
    run()
    # 15 days later it comes once more, and a file lands with a time long past.
    put(folder, "ads-1.csv", ads("ads-1.csv", ("a", "2024-01-01 10:00:00", 1)), NOW + 24 * DAY)
    put(folder, "ads-3.csv", ads("ads-3.csv", ("c", "2024-01-01 11:00:00", 3)), NOW + 25 * DAY)
    run()
    put(folder, "ads-4.csv", ads("ads-4.csv", ("d", "2024-01-01 10:30:00", 4)), NOW - 9 * DAY)
    run()
    assert sorted((r.ad_id, r.cost) for r in read_events(spark, ad_paths).collect()) == [("a", 1), ("b", 2), ("c", 3), ("d", 4)]
    assert sum(r.clicks for r in read_hourly(spark, ad_paths).collect()) == 4
    assert [r.late_rows for r in read_progress(spark, ad_paths).orderBy("batch_id").collect()] == [0, 1, 0, 1]


def test_log_files_are_neither_lost_nor_doubled(spark, tmp_path):
    paths = WebStreamPaths(*(f"{tmp_path}/{part}" for part in ("landing", "requests", "windows", "checkpoint")))
    line = '2024-01-01 10:00:0{} - IP: 10.0.0.1 - Action: GET - Endpoint: /a - Status: 200 - User-Agent: "x"\n'
    put(paths.landing, "weblog-1.txt", line.format(1), NOW)
    WebLogStream(spark, paths).run_available()
    put(paths.landing, "weblog-2.txt", line.format(2), NOW + 15 * DAY)
    WebLogStream(spark, paths).run_available()
    put(paths.landing, "weblog-1.txt", line.format(1), NOW + 16 * DAY)
    put(paths.landing, "weblog-3.txt", line.format(3), NOW - 15 * DAY)
    WebLogStream(spark, paths).run_available()
    assert read_requests(spark, paths).count() == 3
    assert [r.requests for r in read_windows(spark, paths).collect()] == [3]


def test_a_long_backlog_of_logs_takes_several_batches(spark, tmp_path):
    """Made-up log lines, all of one date: their files are read in batches of limited size, and a busy date is written by several tasks."""
    paths = WebStreamPaths(*(f"{tmp_path}/{part}" for part in ("landing", "requests", "windows", "checkpoint")))
    line = '2024-01-01 10:{:02}:{:02} - IP: 10.0.0.1 - Action: GET - Endpoint: /{} - Status: 200 - User-Agent: "x"\n'
    text = lambda n: "".join(line.format(i // 60 % 60, i % 60, i * n * 7919) for i in range(3_000))
    for n in range(1, 7):
        put(paths.landing, f"weblog-{n}.txt", text(n), NOW + n)
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20000")
    try:
        WebLogStream(spark, paths, bytes_per_batch=3 * len(text(6))).run_available()
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    batches = [name for name in os.listdir(f"{paths.checkpoint}/requests/commits") if name.isdigit()]
    files = [name for name in os.listdir(f"{paths.requests}/date=2024-01-01") if name.endswith(".parquet")]
    assert len(batches) == 2 and len(files) > 2
    assert read_requests(spark, paths).count() == sum(r.requests for r in read_windows(spark, paths).collect()) == 18_000


def test_events_are_added_up_before_they_are_matched_with_hours(spark):
    """Made-up events of two campaigns in one hour: a task must send a campaign's hour once, not every event."""
    rows = spark.range(0, 10_000, 1, 4).selectExpr("concat('C', id % 2) campaignID", "timestamp'2024-01-01 05:00:00' window_start",
                                                   "1 impression", "0 click", "0 conversion", "'impression' event_type", "0.5D cost")
    touched = spark.createDataFrame([("C1",)], "campaignID string").selectExpr("campaignID", "timestamp'2024-01-01 05:00:00' window_start")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        found = hourly_counters(rows, touched)
        assert [(r.campaignID, r.impressions, r.spend) for r in found.collect()] == [("C1", 5_000, 2_500.0)]
        nodes, sent = [found._jdf.queryExecution().executedPlan()], []
        while nodes:
            node = nodes.pop()
            if node.nodeName() == "Exchange":
                sent.append(node.metrics().apply("shuffleRecordsWritten").value())
            nodes += [node.children().apply(i) for i in range(node.children().size())]
        assert sent and max(sent) <= 8
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)

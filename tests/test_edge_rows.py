"""Edge rows of every cleaning step. All rows here are made up for the tests."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from lakecraft.functions.numeric import coerce_numeric
from lakecraft.functions.timestamps import parse_mixed_timestamps, parse_post_timestamp, parse_sales_date
from lakecraft.functions.useragent import user_agent_parts
from lakecraft.operators.median import column_upper_medians, grouped_upper_median, impute_median
from lakecraft.plans.ads import clean_ad_events
from lakecraft.plans.social import clean_social_posts, hashtag_counts, word_frequencies
from lakecraft.plans.transactions import clean_transactions
from lakecraft.plans.weblogs import clean_web_logs, sessions
from lakecraft.sources.schemas import RAW_AD_EVENTS, RAW_SOCIAL_POSTS, RAW_TRANSACTIONS

UTC = dt.timezone.utc


def _epoch(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    return [r[0] for r in df.select(F.unix_timestamp(fn("c"))).collect()]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_ad_time_layouts_are_read_as_utc_in_any_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = _epoch(spark, ["03/05/2024 10:15", "2024-03-05T10:15:00Z", "2024-03-05 10:15:00", "2024-03-10 02:30:00",
                             "3/5/2024 10:15", "03/05/2024 10:15:30", "not a date", "2024-02-30 10:00:00", ""],
                     parse_mixed_timestamps)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    t = int(dt.datetime(2024, 3, 5, 10, 15, tzinfo=UTC).timestamp())
    assert got == [t, t, t, int(dt.datetime(2024, 3, 10, 2, 30, tzinfo=UTC).timestamp()), None, None, None, None, None]


def test_cost_values(spark):
    df = spark.createDataFrame([(v,) for v in ["12.34", "1e3", "-3", "$4", None, "NaN", "inf", "1,50", " 2.5"]], "c string")
    got = [r[0] for r in df.select(coerce_numeric("c")).collect()]
    assert got[:5] == [pytest.approx(12.34000015258789, abs=0), 1000.0, -3.0, 0.0, 0.0]
    assert math.isnan(got[5]) and got[6] == math.inf and got[7] == 0.0 and got[8] == 2.5


def _ad(ad_id, ev, ts, cost="1.00", file="ads-20240301-p000-0001.csv", row=2, campaign="CMP-24-001"):
    return (ad_id, campaign, ev, ts, cost, "mobile", "Make", "Land", file, row)


def test_ad_cleaning_edges(spark):
    raw = spark.createDataFrame([
        _ad("A1", "Click", "03/05/2024 10:15", row=2),
        _ad("A1", "impression", "2024-03-05T10:15:00Z", row=3),         # same instant, other layout
        _ad("A2", " click", "2024-03-05 10:15:00", row=4),
        _ad("A3", "click", None, row=5),                                 # dropped: no time
        _ad("A4", "click", "junk", row=6),
        _ad("A4", "conversion", "3/5/2024 10:15", row=7),                 # both unparseable: one row
        _ad("", "click", "2024-03-05 10:15:00", row=8),                   # empty id stays
        _ad(None, "click", "2024-03-05 10:15:00", row=9),                 # dropped
    ], RAW_AD_EVENTS)
    out = {(r["ad_id"], r["source_row"]): r for r in clean_ad_events(raw).collect()}
    assert set(out) == {("A1", 2), ("A2", 4), ("A4", 6), ("", 8)}
    assert (out[("A1", 2)]["click"], out[("A1", 2)]["event_type"]) == (1, "CLICK")
    a2 = out[("A2", 4)]
    assert (a2["impression"], a2["click"], a2["conversion"], a2["event_type"]) == (0, 0, 0, " CLICK")
    assert out[("A4", 6)]["timestamp"] is None


def _sale(tid, amount=100.0, year=2020.0, date="3/5/2024", country="France", file="sales-1.db", row=1, status="paid"):
    return (tid, " Ann ", "Lee", " Make ", "Model", country, "01234", "card", status, amount, year, date, file, row)


def test_sales_cleaning_edges(spark):
    raw = spark.createDataFrame([
        _sale(1, amount=None), _sale(2, amount=-1.0), _sale(3, amount=1e8), _sale(4, amount=100000001.0),
        _sale(5, amount=2e8), _sale(6, amount=float("nan")),
        _sale(7, year=1885.0), _sale(8, year=1886.0), _sale(9, year=2024.0), _sale(10, year=2025.0), _sale(11, year=2019.7),
        _sale(12, date="03/05/2024"), _sale(13, date="2/30/2024"), _sale(14, date="2024-03-05"),
        _sale(15, country=None), _sale(16, country="  "),
        _sale(17, status="paid", file="sales-1.db"), _sale(17, status="refunded", file="sales-2.db"),
        _sale(None, row=1), _sale(None, row=2),
    ], RAW_TRANSACTIONS)
    out = {r["transaction_id"]: r for r in clean_transactions(raw).collect()}
    assert [out[i]["amount"] for i in range(1, 7)] == [0.0, None, 1e8, 1e8, None, 0.0]
    assert [out[i]["car_model_year"] for i in range(7, 12)] == [None, 1886, 2024, None, 2019]
    assert out[1]["transaction_date"] == dt.date(2024, 3, 5) and out[12]["transaction_date"] == dt.date(2024, 3, 5)
    assert out[13]["transaction_date"] is None and out[14]["transaction_date"] is None
    assert out[15]["country"] == "Unknown" and out[16]["country"] == ""
    assert out[17]["transaction_status"] == "refunded"
    assert out[None]["source_row"] == 2 and len(out) == 18
    assert out[1]["first_name"] == "Ann" and out[1]["car_name"] == "Make"


def test_sales_dates(spark):
    df = spark.createDataFrame([(v,) for v in ["3/5/2024", "12/31/2024", "1/1/24", "13/1/2024", None]], "c string")
    assert [r[0] for r in df.select(parse_sales_date("c")).collect()] == [
        dt.date(2024, 3, 5), dt.date(2024, 12, 31), None, None, None]


def test_log_lines(spark):
    ok = '2024-03-05 09:15:00 - IP: 10.0.0.7 - Action: get - Endpoint: /cars?x=1 - Status: {s} - User-Agent: "curl/8.5.0"'
    lines = [ok.format(s=s) for s in (200, 301, 404, 503, 600)]
    lines += ["corrupt line", "", ok.format(s=200).replace("2024-03-05", "2024-13-45"), ok.format(s="20")]
    out = clean_web_logs(spark.createDataFrame([(v,) for v in lines], "value string")).collect()
    assert len(out) == 6
    assert [r["status_category"] for r in out[:5]] == ["Success", "Other", "Client Error", "Server Error", "Other"]
    assert out[0]["action"] == "GET" and out[0]["date"] == "2024-03-05" and out[0]["hour"] == "09"
    assert (out[5]["timestamp"], out[5]["date"], out[5]["hour"]) == (None, None, None)


# User agents and their expected parts: platform, os_device, browser_engine, browser.
AGENTS = [
    ("Mozilla/5.0 (Windows NT 10.0) AppleWebKit/537.36 (KHTML) Chrome/70.0.1 Safari/537.36 Edge/18.1",
     ("Mozilla/5.0", "Windows NT 10.0", "AppleWebKit/537.36", "Chrome/70.0.1")),
    ("Mozilla/5.0 (iPhone) AppleWebKit/605.1.15 Version/17.0 Safari/604.1",
     ("Mozilla/5.0", "iPhone", "AppleWebKit/605.1", "Safari/604.1")),
    ("Mozilla/5.0 (X11; Linux) Gecko/20100101 Firefox/121.0", ("Mozilla/5.0", "X11; Linux", "", "Firefox/121.0")),
    ("curl/8.5.0", ("curl/8.5.0", "", "", "")),
]


def test_user_agent_parts(spark):
    df = spark.createDataFrame([(a,) for a, _ in AGENTS], "ua string")
    parts = user_agent_parts("ua")
    got = [tuple(r) for r in df.select(*[parts[n] for n in ("platform", "os_device", "browser_engine", "browser")]).collect()]
    assert got == [p for _, p in AGENTS]


def test_post_edges(spark):
    def post(pid, ts="2024-03-05T10:15:00.123", action="viewed_post", likes=1):
        return (pid, ts, action, None, " F ", "Oslo", "Make", "M", "  text  ", {"likes": likes, "comments": 1, "shares": 1},
                "social-1.json", int(pid))
    raw = spark.createDataFrame([
        post("1"), post("2", ts="2024-03-05T10:15:00.1"), post("3", ts="2024-03-05T10:15:00.123456"),
        post("4", ts="2024-03-05T10:15:00"), post("5", ts="2024-03-05T10:15:00.123Z"),
        post("6", likes=None), post("7", likes=-5), post("8", likes=1000), post("9", likes=1001),
        post("10", action=" Liked_Post "), post("11", action="retweet"), post("12", action=None),
    ], RAW_SOCIAL_POSTS)
    out = {r["post_id"]: r for r in clean_social_posts(raw).collect()}
    assert out["1"]["timestamp"] == dt.datetime(2024, 3, 5, 10, 15, 0, 123000)
    assert out["2"]["timestamp"] == dt.datetime(2024, 3, 5, 10, 15, 0, 100000)
    assert [out[k]["timestamp"] for k in ("3", "4", "5")] == [None, None, None]
    assert [out[k]["likes"] for k in ("6", "7", "8", "9")] == [0, -5, 1000, None]
    assert [out[k]["action"] for k in ("10", "11", "12")] == ["liked_post", "unknown", "unknown"]
    assert out["1"]["age_group"] == "unknown" and out["1"]["gender"] == "F" and out["1"]["post_content"] == "text"
    post_ts = spark.createDataFrame([("2024-01-01T00:00:00.5",)], "c string").select(parse_post_timestamp("c")).first()[0]
    assert post_ts == dt.datetime(2024, 1, 1, 0, 0, 0, 500000)


def test_upper_median_and_imputation(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (3.0, None), (4.0, None), (None, None), (float("nan"), None)],
                               "a double, b int")
    med = {r["column_name"]: r for r in column_upper_medians(df, ["a", "b"]).collect()}
    assert (med["a"]["present"], med["a"]["missing"], med["a"]["fill_value"]) == (4, 2, 3.0)
    assert (med["b"]["present"], med["b"]["fill_value"]) == (0, None)
    filled = [r["a"] for r in impute_median(df, ["a", "b"]).collect()]
    assert filled == [1.0, 2.0, 3.0, 4.0, 3.0, 3.0]


def test_grouped_median_matches_sorting(spark):
    import random
    rnd = random.Random(7)
    rows = [("hot" if rnd.random() < 0.4 else f"g{rnd.randrange(20)}", float(rnd.randrange(1000))) for _ in range(5000)]
    rows += [("nulls", None), ("one", 5.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["present"], r["median"]) for r in grouped_upper_median(df, "v", ["g"]).collect()}
    expected = {}
    for g in {g for g, _ in rows}:
        vals = sorted(v for k, v in rows if k == g and v is not None)
        if vals:
            expected[g] = (len(vals), vals[len(vals) // 2])
    assert got == expected


def test_session_boundaries(spark):
    base = dt.datetime(2024, 3, 5, 10, 0, 0)
    times = [base, base + dt.timedelta(minutes=30), base + dt.timedelta(minutes=60, seconds=1),
             base + dt.timedelta(minutes=60, seconds=1)]
    web = spark.createDataFrame([("1.2.3.4", t, "/a") for t in times] + [("5.6.7.8", None, "/b")],
                                "ip string, timestamp timestamp, endpoint string")
    out = sorted((r["session_start"], r["requests"], r["duration_seconds"]) for r in sessions(web).collect())
    assert out == [(base, 2, 1800), (times[2], 2, 0)]


def test_tokens_and_hashtags(spark):
    posts = spark.createDataFrame([("1", "Love the #Norvik! 🚗 a I x2 NORVIK"), ("2", None), ("3", "#norvik #Norvik love")],
                                  "post_id string, post_content string")
    stop = spark.createDataFrame([("the",)], "word string")
    words = {r["word"]: r["occurrences"] for r in word_frequencies(posts, stop).collect()}
    assert words == {"norvik": 4, "love": 2, "x2": 1}
    tags = {r["tag"]: (r["posts"], r["uses"]) for r in hashtag_counts(posts).collect()}
    assert tags == {"norvik": (2, 3)}


def test_median_fallback_when_the_bracket_misses(spark, monkeypatch):
    import lakecraft.operators.median as median

    real = median.F

    class WrongBracket:
        """Functions module whose percentile_approx brackets only the minimum, forcing a miss."""

        def __getattr__(self, name):
            return getattr(real, name)

        @staticmethod
        def percentile_approx(col, _percentages, _accuracy):
            return real.array(real.min(col), real.min(col))

    monkeypatch.setattr(median, "F", WrongBracket())
    rows = [("a", float(v)) for v in (5, 1, 4, 2, 3, 9)] + [("b", 7.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["present"], r["median"]) for r in median.grouped_upper_median(df, "v", ["g"]).collect()}
    assert got == {"a": (6, 4.0), "b": (1, 7.0)}


def test_sessions_cross_bucket_boundaries(spark):
    # Requests every 20 minutes for three hours form one session across hour buckets; a hot
    # address with many rows at one instant still counts each request.
    base = dt.datetime(2024, 3, 5, 23, 50, 0)
    times = [base + dt.timedelta(minutes=20 * i) for i in range(10)] + [base] * 50
    web = spark.createDataFrame([("9.9.9.9", t, f"/p{i % 3}") for i, t in enumerate(times)],
                                "ip string, timestamp timestamp, endpoint string")
    out = sessions(web, with_entry=True).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["session_start"], r["session_end"], r["requests"], r["duration_seconds"]) == (base, times[9], 60, 3 * 3600)
    assert r["entry_path"] == "/p0"

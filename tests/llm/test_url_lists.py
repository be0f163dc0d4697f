import datetime as dt
import random
import time

from lakecraft.llm.url_lists import judge_captures

DAY = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
CHANGES = "list_name string, pattern string, changed_at timestamp, added boolean"


def covers(pattern, url):
    site, _, folder = pattern.partition("/")
    name, _, rest = url.split("://")[1].split("?")[0].split("#")[0].partition("/")
    name = name.rsplit("@")[-1].split(":")[0].lower()
    return (name == site or name.endswith("." + site)) and (not folder or (rest + "/").startswith(folder + "/"))


def test_captures_are_judged_by_the_lists_of_their_day(spark):
    rng = random.Random(0)
    sites = ["a.com", "b.a.com", "c.org", "x.b.a.com", "ba.com"]
    patterns = sites + ["a.com/p", "a.com/p/q", "c.org/p"]
    changes = [(rng.choice("LMN"), rng.choice(patterns), DAY(rng.randrange(40)), rng.random() < 0.6) for _ in range(120)]
    captures = [(i, f"http://{rng.choice(['', 'u@'])}{rng.choice(sites)}{rng.choice(['', ':80'])}{rng.choice(['', '/', '/p', '/p/q/r', '/pq', '/p?x=/q', '/p#q'])}", DAY(rng.randrange(45)))
                for i in range(400)]
    df = spark.createDataFrame([(*c, "x", 1) for c in captures], "id long, url string, fetched_at timestamp, pattern string, since int")
    expected = {}
    for i, url, at in captures:
        expected[i] = sorted({name for name, pattern, _, _ in changes if covers(pattern, url)
                              and (past := [c for c in changes if c[:2] == (name, pattern) and c[2] <= at]) and min(c[3] for c in past if c[2] == max(p[2] for p in past))})
    got = judge_captures(df, spark.createDataFrame(changes, CHANGES))
    assert got.columns == [*df.columns, "lists"]
    assert {r.id: r.lists for r in got.collect()} == expected and any(expected.values())


def test_odd_rows(spark):
    rows = [(1, None, DAY(1)), (2, "http://a.com/", None), (3, "no url", DAY(1)), (4, "HTTP://A.com./P//q", DAY(1)), (4, "HTTP://A.com./P//q", DAY(1)), (5, "http:///x", DAY(1))]
    df = spark.createDataFrame(rows, "id long, url string, fetched_at timestamp")
    changes = spark.createDataFrame([("L", "A.com/P/", DAY(0), True), ("L", "A.com/P/", DAY(0), True), (None, "a.com", DAY(0), True), ("M", None, DAY(0), True)], CHANGES)
    assert sorted((r.id, r.lists) for r in judge_captures(df, changes).collect()) == [(1, []), (2, []), (3, []), (4, ["L"]), (4, ["L"]), (5, [])]
    assert judge_captures(df.limit(0), changes).count() == 0
    assert {len(r.lists) for r in judge_captures(df, changes.limit(0)).collect()} == {0}


def test_any_column_names_and_very_long_urls(spark):
    names = ["url", "fetched_at", "judged_url", "judged_at", "pattern", "lists", "judged", "capture", "a.b"]
    deep = "http://" + "s." * 30_000 + "a.com/" + "p/" * 50_000
    df = spark.createDataFrame([(deep, DAY(1), *range(7)), ("http://b.org", DAY(1), *range(7))], ", ".join(f"`{n}` {t}" for n, t in zip(names, ["string", "timestamp"] + ["int"] * 7)))
    changes = spark.createDataFrame([("L", "a.com/p/p", DAY(0), True), ("M", "x.a.com", DAY(0), True)], CHANGES)
    started = time.monotonic()
    got = judge_captures(df, changes)
    assert got.columns == [n for n in names if n != "lists"] + ["lists"]
    assert [r.lists for r in got.orderBy("url").collect()] == [[], ["L"]]
    assert time.monotonic() - started < 20

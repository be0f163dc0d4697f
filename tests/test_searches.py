from lakecraft.plans import searches, trends
from tests.helpers import assert_same_rows


def test_jobs_match_reference(spark, sf001, odd):
    for job, sql in ((searches.search_terms_job, searches.SEARCH_TERMS_SQL), (trends.trending_words_daily_job, trends.TRENDING_WORDS_DAILY_SQL)):
        assert assert_same_rows(job(spark, sf001), sql, sf001) > 0
        assert_same_rows(job(spark, odd), sql, odd)


def test_terms_are_decoded(spark):
    """Made-up request targets and the terms they search for."""
    cases = {"/s?q=Kia+EV6": "kia ev6", "/s?page=2&q=a%20%20b%09": "a b", "/s?q=%C3%84pfel&q=x": "äpfel", "/s?q=100%&x": "100%", "/s?q=%zz%41": "%zza",
             "/s?q=%FF+%41": "%ff %41", "/s?q=%EF%BF%BD": "�", "/s?q=%EF%BF%BD%C3": "%ef%bf%bd%c3", "/s?q=a?b=c": "a?b=c", "/s?q=1%2B1": "1+1",
             "/s?q=": None, "/s?q=+%20": None, "/s?Q=a": None, "/s?xq=a": None, "/q=a": None, "/s": None, "/s?q=&q=a": None, "/s?a?q=b": None,
             "/s?q=" + "ab%20" * 20_000: ("ab " * 20_000).strip()}
    rows = spark.createDataFrame([(e,) for e in cases], "endpoint string").select("endpoint", searches.search_term("endpoint").alias("term"))
    assert {r.endpoint: r.term for r in rows.collect()} == cases


def test_visits_follow_the_last_search(spark):
    """Made-up sessions, as minutes after ten and request targets."""
    visits = {"long": [(0, "/home"), (1, "/s?q=suv"), (25, "/a"), (50, "/b"), (75, "/b"), (100, "/s?q=SUV"), (125, "/a?x=1"), (156, "/c")],
              "two": [(0, "/s?q=van"), (1, "/s?q=suv"), (2, "/a")], "together": [(5, "/a"), (5, "/s?q=van")], "none": [(0, "/s?q=")]}
    rows = [(ip, minute, target) for ip, some in visits.items() for minute, target in some]
    web = spark.createDataFrame(rows, "ip string, m int, endpoint string").selectExpr("ip", "timestampadd(MINUTE, m, timestamp'2024-01-01 10:00:00') timestamp", "endpoint")
    assert {tuple(r) for r in searches.search_terms(web).collect()} == {("suv", "/a", 3, 3, 2), ("suv", "/b", 3, 2, 1), ("van", None, 2, 0, 0)}


def test_a_new_word_trends(spark):
    """Made-up posts: one word on every day, and one that only the last day has."""
    texts = [(f"2024-01-{day:02}", "steady the") for day in range(1, 9) for _ in range(4)] + [("2024-01-08", "Recall recall x")] * 4 + [("2024-01-20", "recall")] * 4 + [(None, "recall")]
    posts = spark.createDataFrame([(i, *row) for i, row in enumerate(texts)], "post_id int, t string, post_content string").selectExpr("post_id", "cast(t as timestamp) timestamp", "post_content")
    found = trends.trending_words(posts, spark.createDataFrame([("the",)], "word string")).collect()
    assert [(str(r.day), r.rank, r.word, r.posts, round(r.expected, 6)) for r in found] == [("2024-01-08", 1, "recall", 4, round(8 / 29, 6))]

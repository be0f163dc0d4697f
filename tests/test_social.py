import pytest

from lakecraft.plans import social as so
from tests.helpers import assert_same_rows

CASES = [
    (so.publish_social_posts_job, so.PUBLISH_SOCIAL_POSTS_SQL),
    (so.word_frequencies_job, so.WORD_FREQUENCIES_SQL),
    (so.post_sentiment_scores_job, so.POST_SENTIMENT_SCORES_SQL),
    (so.sentiment_trend_job, so.SENTIMENT_TREND_SQL),
    (so.sentiment_by_location_job, so.SENTIMENT_BY_LOCATION_SQL),
    (so.engagement_by_brand_job, so.ENGAGEMENT_BY_BRAND_SQL),
    (so.action_mix_daily_job, so.ACTION_MIX_DAILY_SQL),
    (so.demographic_engagement_job, so.DEMOGRAPHIC_ENGAGEMENT_SQL),
    (so.top_posts_per_brand_job, so.TOP_POSTS_PER_BRAND_SQL),
    (so.hashtag_counts_job, so.HASHTAG_COUNTS_SQL),
    (so.capped_engagement_report_job, so.CAPPED_ENGAGEMENT_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_social_job_matches_reference(spark, sf001, job, sql):
    assert assert_same_rows(job(spark, sf001), sql, sf001) > 0


def test_scoring_sorts_no_tokens(spark, sf001):
    posts = spark.read.parquet(f"{sf001}/social_feed.parquet").select("post_id", "car_make", "post_content")
    scored = so.sentiment_scores(posts, spark.read.parquet(f"{sf001}/sentiment_lexicon.parquet"))
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan

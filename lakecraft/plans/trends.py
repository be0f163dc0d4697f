"""Words that social posts suddenly use more than in the days before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakecraft.functions.timestamps import utc_date
from lakecraft.functions.tokens import word_tokens
from lakecraft.plans import social
from lakecraft.plans.sqlref import with_ctes
from lakecraft.sources.files import raw_table


def trending_words(posts: DataFrame, stop_words: DataFrame, k: int = 10, least_posts: int = 3, days: int = 7) -> DataFrame:
    """The ``k`` words of each day whose posts exceed by far what the ``days`` before let expect; a top-k report.

    ``expected`` scales the word's share of earlier posts to the day, with one post added to both counts so that new words compare
    as well; ``score`` is the excess in units of its chance variation. Posts are counted per word and day first, so neither a
    frequent word nor a busy day meets in one task. Days without any post in the days before have no rows.
    """
    dated = posts.where("timestamp IS NOT NULL").withColumn("day", utc_date("timestamp"))
    before = lambda *keys: Window.partitionBy(*keys).orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    per_day = (dated.groupBy("day").agg(F.count(F.lit(1)).alias("day_posts"))  # one row per day
               .withColumn("earlier_posts", F.sum("day_posts").over(before())).where("earlier_posts > 0"))
    per_word = (dated.select("day", F.explode(F.array_distinct(word_tokens("post_content"))).alias("word")).where(F.length("word") > 1)
                .groupBy("word", "day").agg(F.count(F.lit(1)).alias("posts"))
                .join(stop_words.select("word").distinct(), "word", "left_anti")
                .withColumn("earlier", F.coalesce(F.sum("posts").over(before("word")), F.lit(0))).where(F.col("posts") >= least_posts))
    expected = F.col("day_posts") * (F.col("earlier") + 1) / (F.col("earlier_posts") + 1)
    scored = (per_word.join(per_day, "day").withColumn("expected", expected)
              .withColumn("score", (F.col("posts") - F.col("expected")) / F.sqrt("expected")).where("score > 0"))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("score"), "word"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("day", "rank", "word", "posts", "expected", "score")


def trending_words_daily_job(spark, tables):
    posts = social.current_posts(social.posts_from(spark, tables, ("timestamp", "post_content")))
    return trending_words(posts, raw_table(spark, tables, "stop_words"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

TRENDING_WORDS_DAILY_SQL = with_ctes("""
SELECT day, CAST(rank AS INTEGER) AS rank, word, posts, expected, score
FROM (SELECT *, row_number() OVER (PARTITION BY day ORDER BY score DESC, word) AS rank
      FROM (SELECT *, (posts - expected) / sqrt(expected) AS score
            FROM (SELECT d.day, u.word, u.posts, d.n * (COALESCE((SELECT SUM(e.posts) FROM used e WHERE e.word = u.word AND e.day BETWEEN d.day - 7 AND d.day - 1), 0) + 1) / (d.p + 1) AS expected
                  FROM used u JOIN (SELECT a.day, a.n, (SELECT SUM(b.n) FROM daily b WHERE b.day BETWEEN a.day - 7 AND a.day - 1) AS p FROM daily a) d USING (day)
                  WHERE u.posts >= 3 AND d.p > 0) x) y
      WHERE score > 0) z
WHERE rank <= 10
""", **social.CURRENT_POSTS_CTES, tokens=social.TOKENS_SQL,
    daily="SELECT CAST(timestamp AS DATE) AS day, COUNT(*) AS n FROM current_posts WHERE timestamp IS NOT NULL GROUP BY 1",
    used="""SELECT CAST(p.timestamp AS DATE) AS day, t.word, COUNT(DISTINCT post_id) AS posts FROM tokens t JOIN current_posts p USING (post_id)
WHERE p.timestamp IS NOT NULL AND length(t.word) > 1 AND t.word NOT IN (SELECT word FROM stop_words) GROUP BY 1, 2""")

"""Social posts about the car makes: flattening and validation, text analytics and engagement.

The raw feed is fetched repeatedly, so a post can appear in several files with growing counters.
"Current posts" keep, per ``post_id``, the row with the greatest ``source_file`` then
``source_row``. Text is tokenised into maximal runs of Unicode letters and digits after
lower-casing; sentiment is the number of positive minus negative lexicon words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecraft.functions.numeric import null_above_threshold, safe_ratio
from lakecraft.functions.text import restrict_vocabulary
from lakecraft.functions.timestamps import parse_post_timestamp, utc_date
from lakecraft.functions.tokens import hashtags, word_tokens
from lakecraft.lake.tables import publish_and_read, replace_table, table_scan
from lakecraft.operators.cleaning import fill_defaults, flatten_struct, normalize_text
from lakecraft.operators.dedup import dedup_by_key
from lakecraft.operators.quality import KeyRule, quality_report
from lakecraft.plans.sqlref import with_ctes
from lakecraft.sources.files import raw_table, source_id

COUNTERS = ("likes", "comments", "shares")
# Upper limits of the engagement counters; larger values are treated as bad data.
COUNTER_CAPS = {"likes": 1000, "comments": 500, "shares": 200}
PROFILE_FIELDS = ("age_group", "gender", "location", "car_make", "car_model")
# The post actions the feed may report.
ALLOWED_ACTIONS = ("viewed_post", "liked_post", "commented_on_post", "shared_post", "bookmarked_post")
SOCIAL_COLUMNS = ("post_id", "timestamp", "action", "age_group", "gender", "location", "car_make", "car_model",
                  "post_content", "source_file", "source_row", "likes", "comments", "shares")


def clean_social_posts(raw: DataFrame, columns=None, keep=()) -> DataFrame:
    """Flattened, validated posts, one per input row; no shuffle.

    ``columns`` names the output fields a caller needs (``post_id``, ``source_file`` and
    ``source_row`` are always kept); the others are never read, which keeps long post texts out
    of later shuffles when a report does not use them. ``keep`` names extra columns kept at the end.
    """
    if columns is not None:
        wanted = {"post_id", "source_file", "source_row", *columns, *keep}
        if wanted & set(COUNTERS):
            wanted.add("engagement_metrics")
        raw = raw.select(*[c for c in raw.columns if c in wanted])
    present = set(raw.columns)
    counters = COUNTERS if "engagement_metrics" in present else ()
    flat = flatten_struct(raw, "engagement_metrics", counters) if counters else raw
    if columns is not None:
        flat = flat.drop(*[c for c in counters if c not in columns])
    present = set(flat.columns)
    defaults = {**{f: "unknown" for f in PROFILE_FIELDS}, **{c: 0 for c in COUNTERS}}
    filled = fill_defaults(flat, {c: v for c, v in defaults.items() if c in present})
    timed = filled.withColumn("timestamp", parse_post_timestamp("timestamp")) if "timestamp" in present else filled
    trimmed = normalize_text(timed, trim=[c for c in PROFILE_FIELDS + ("post_content",) if c in present])
    cols = {c: null_above_threshold(c, cap) for c, cap in COUNTER_CAPS.items() if c in present}
    if "action" in present:
        cols["action"] = restrict_vocabulary("action", ALLOWED_ACTIONS, "unknown")
    out = trimmed.withColumns(cols) if cols else trimmed
    return out.select(*[c for c in SOCIAL_COLUMNS if c in present], *keep)


def current_posts(posts: DataFrame) -> DataFrame:
    """One row per post: the latest fetch by ``source_file``, then ``source_row``."""
    return dedup_by_key(posts, ["post_id"], ["source_file", "source_row"], latest=True)


def posts_from(spark: SparkSession, tables: str, columns=None) -> DataFrame:
    return clean_social_posts(raw_table(spark, tables, "social_feed"), columns)


def publish_social_posts_job(spark: SparkSession, tables: str) -> DataFrame:
    """Flatten and validate the raw posts and publish them as lake table ``lake.social_posts``."""
    return publish_and_read(posts_from(spark, tables), "lake.social_posts")


# ---------------------------------------------------------------- text analytics

def post_tokens(posts: DataFrame) -> DataFrame:
    """One row per token occurrence: ``post_id`` and ``word``."""
    return posts.select("post_id", F.explode(word_tokens("post_content")).alias("word"))


def word_frequencies(posts: DataFrame, stop_words: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most frequent words of two or more characters outside the stop list; a top-k report."""
    tokens = post_tokens(posts).filter(F.length("word") > 1)
    kept = tokens.join(stop_words.select("word").distinct(), "word", "left_anti")
    counts = kept.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
    order = [F.col("occurrences").desc(), F.col("word").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "word", "occurrences")


def sentiment_scores(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per post: ``score`` (positive minus negative lexicon words, each occurrence) and ``label``.

    Each post is exploded into its tokens, which are looked up in the lexicon and summed up again per
    post, in one pass over the posts. The other columns are part of the key, so the tokens need no sort. Posts without a hit score 0. The columns of ``posts`` are kept except
    ``post_content``; ``post_id`` must be unique.
    """
    lex = lexicon.select("word", F.col("polarity").cast("int").alias("polarity"))
    kept = [c for c in posts.columns if c not in ("post_id", "post_content")]
    tokens = posts.select("post_id", *kept, F.explode_outer(word_tokens("post_content")).alias("_word"))
    scored = (tokens.join(lex, F.col("_word") == F.col("word"), "left").groupBy("post_id", *kept)
              .agg(F.coalesce(F.sum("polarity"), F.lit(0)).cast("int").alias("score")))
    label = F.when(F.col("score") > 0, "positive").when(F.col("score") < 0, "negative").otherwise("neutral")
    return scored.withColumn("label", label)


def sentiment_trend(scored: DataFrame) -> DataFrame:
    return (scored.filter(F.col("timestamp").isNotNull())
            .groupBy(utc_date("timestamp").alias("day"), "car_make")
            .agg(F.count(F.lit(1)).alias("posts"), F.avg("score").alias("mean_score"),
                 *[F.count_if(F.col("label") == lab).alias(lab) for lab in ("positive", "negative", "neutral")]))


def sentiment_by_location(scored: DataFrame) -> DataFrame:
    return (scored.groupBy("location")
            .agg(F.count(F.lit(1)).alias("posts"), F.avg("score").alias("mean_score"),
                 F.avg(F.when(F.col("label") == "positive", 1.0).otherwise(0.0)).alias("positive_share"),
                 F.avg(F.when(F.col("label") == "negative", 1.0).otherwise(0.0)).alias("negative_share")))


def hashtag_counts(posts: DataFrame) -> DataFrame:
    """Posts using each tag and all its uses; aggregated per (tag, post) first, then per tag."""
    per_post = (posts.select("post_id", F.explode(hashtags("post_content")).alias("tag"))
                .groupBy("tag", "post_id").agg(F.count(F.lit(1)).alias("_uses")))
    return per_post.groupBy("tag").agg(F.count(F.lit(1)).alias("posts"), F.sum("_uses").cast("bigint").alias("uses"))


# ---------------------------------------------------------------- engagement

def engagement_by_brand(posts: DataFrame) -> DataFrame:
    return posts.groupBy("car_make").agg(
        F.count(F.lit(1)).alias("posts"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTERS],
        F.avg("likes").alias("avg_likes"))


def action_mix_daily(posts: DataFrame) -> DataFrame:
    return (posts.filter(F.col("timestamp").isNotNull())
            .groupBy(utc_date("timestamp").alias("day"), "action").agg(F.count(F.lit(1)).alias("actions")))


def demographic_engagement(posts: DataFrame) -> DataFrame:
    return posts.groupBy("age_group", "gender").agg(
        F.count(F.lit(1)).alias("posts"), *[F.avg(c).alias(f"avg_{c}") for c in COUNTERS])


def top_posts_per_brand(posts: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most engaging posts per make.

    ``row_number() <= k`` over a window lets Spark insert a partial per-group limit before the
    shuffle, so each input partition sends at most ``k`` rows per make.
    """
    engagement = sum((F.coalesce(F.col(c), F.lit(0)) for c in COUNTERS), F.lit(0)).cast("bigint")
    w = Window.partitionBy("car_make").orderBy(F.col("engagement").desc(), F.col("post_id").asc())
    return (posts.select("car_make", "post_id", engagement.alias("engagement"))
            .withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
            .select("car_make", "rank", "post_id", "engagement"))


def capped_engagement_report(raw: DataFrame) -> DataFrame:
    """How cleaning changed each raw counter: filled, blanked over the cap, negatives kept, largest value."""
    m = F.col("engagement_metrics")
    aggs = []
    for c, cap in COUNTER_CAPS.items():
        v = m.getField(c)
        aggs += [F.count_if(v.isNull()).alias(f"{c}_missing"), F.count_if(v > cap).alias(f"{c}_over"),
                 F.count_if(v < 0).alias(f"{c}_neg"), F.max(v).alias(f"{c}_max")]
    totals = raw.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("counter"), F.lit(cap).cast("bigint").alias("cap"),
                     F.col(f"{c}_missing").cast("bigint").alias("missing"), F.col(f"{c}_over").cast("bigint").alias("over_cap"),
                     F.col(f"{c}_neg").cast("bigint").alias("negative"), F.col(f"{c}_max").cast("bigint").alias("max_raw"))
            for c, cap in COUNTER_CAPS.items()]
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def social_quality_report(raw: DataFrame) -> DataFrame:
    """Rule violations of the raw posts, one row per rule."""
    ts = F.col("timestamp")
    m = F.col("engagement_metrics")
    action_ok = F.lower(F.btrim(F.col("action"), F.lit(" "))).isin(list(ALLOWED_ACTIONS))
    rules = [
        ("timestamp_format", "timestamp", ts.isNotNull() & parse_post_timestamp(ts).isNull()),
        ("not_null", "timestamp", ts.isNull()),
        ("not_null", "post_content", F.col("post_content").isNull()),
        ("not_null", "engagement_metrics", m.isNull()),
        ("allowed_values", "action", ~F.coalesce(action_ok, F.lit(False))),
    ]
    rules += [("over_cap", c, m.getField(c) > cap) for c, cap in COUNTER_CAPS.items()]
    rules += [("negative", c, m.getField(c) < 0) for c in COUNTERS]
    repeated = KeyRule("repeated_key", "post_id", ("post_id",), F.lit(True), mode="all")
    return quality_report(raw, rules, repeated)


def file_first_arrivals(landing: DataFrame) -> DataFrame:
    """One row per landing file name with its first arrival time."""
    return landing.groupBy("file_name").agg(F.min("arrived_at").alias("first_arrival"))


def latest_post_engagement(posts: DataFrame, landing: DataFrame) -> DataFrame:
    """One row per post from the file that arrived last (first arrivals; ties by name), then its last row."""
    arrivals = file_first_arrivals(landing).withColumnRenamed("file_name", "source_file")
    ordered = posts.join(arrivals, "source_file", "left")
    keep = ("post_id", "first_arrival", "source_file", "source_row", "timestamp", "action", "car_make") + COUNTERS
    return dedup_by_key(ordered.select(*keep), ["post_id"], ["first_arrival", "source_file", "source_row"], latest=True)


def merge_post_engagement(spark: SparkSession, incoming: DataFrame, table: str) -> DataFrame:
    """Merge newly fetched rows into ``table`` by ``post_id``: the latest fetch replaces older ones.

    Returns the table, or ``incoming`` itself if there has been no row yet.
    """
    if spark.catalog.tableExists(table):
        current = table_scan(spark, table)
        # The new version is written to its own folder, so reading the current one meanwhile is safe.
        merged = dedup_by_key(current.unionByName(incoming), ["post_id"], ["first_arrival", "source_file", "source_row"], latest=True)
    else:
        merged = incoming
    if not replace_table(merged, table) and not spark.catalog.tableExists(table):
        return incoming
    return table_scan(spark, table)


# ---------------------------------------------------------------- jobs on the raw feed folder

LATEST_POST_COLUMNS = ("post_id", "timestamp", "action", "car_make", "likes", "comments", "shares", "source_file")


def latest_post_engagement_job(spark, tables):
    posts = posts_from(spark, tables, ("timestamp", "action", "car_make") + COUNTERS)
    incoming = latest_post_engagement(posts, raw_table(spark, tables, "landing_files"))
    # Posts are identified within their source, so every source has a table of its own.
    return merge_post_engagement(spark, incoming, f"lake.post_engagement_{source_id(tables)}").select(*LATEST_POST_COLUMNS)


def word_frequencies_job(spark, tables):
    return word_frequencies(current_posts(posts_from(spark, tables, ("post_content",))), raw_table(spark, tables, "stop_words"))


def scored_posts(spark, tables, columns=("post_content", "car_make", "location", "timestamp")):
    posts = current_posts(posts_from(spark, tables, columns))
    return sentiment_scores(posts, raw_table(spark, tables, "sentiment_lexicon"))


def post_sentiment_scores_job(spark, tables):
    return scored_posts(spark, tables, ("post_content", "car_make")).select("post_id", "car_make", "score", "label")


def sentiment_trend_job(spark, tables):
    return sentiment_trend(scored_posts(spark, tables, ("post_content", "car_make", "timestamp")))


def sentiment_by_location_job(spark, tables):
    return sentiment_by_location(scored_posts(spark, tables, ("post_content", "location")))


def engagement_by_brand_job(spark, tables):
    return engagement_by_brand(current_posts(posts_from(spark, tables, ("car_make",) + COUNTERS)))


def action_mix_daily_job(spark, tables):
    return action_mix_daily(posts_from(spark, tables, ("timestamp", "action")))


def demographic_engagement_job(spark, tables):
    return demographic_engagement(current_posts(posts_from(spark, tables, ("age_group", "gender") + COUNTERS)))


def top_posts_per_brand_job(spark, tables):
    return top_posts_per_brand(current_posts(posts_from(spark, tables, ("car_make",) + COUNTERS)))


def hashtag_counts_job(spark, tables):
    return hashtag_counts(current_posts(posts_from(spark, tables, ("post_content",))))


def capped_engagement_report_job(spark, tables):
    return capped_engagement_report(raw_table(spark, tables, "social_feed"))


def quality_report_social_posts_job(spark, tables):
    return social_quality_report(raw_table(spark, tables, "social_feed"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

CLEAN_SOCIAL_POSTS_SQL = r"""
SELECT post_id,
       CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,3}')
            THEN try_strptime(regexp_extract(timestamp, '^(.{19})\.(\d+)$', 1) || '.' || rpad(regexp_extract(timestamp, '^(.{19})\.(\d+)$', 2), 3, '0'), '%Y-%m-%dT%H:%M:%S.%g') END AS timestamp,
       CASE WHEN lower(trim(action, ' ')) IN ('viewed_post', 'liked_post', 'commented_on_post', 'shared_post', 'bookmarked_post')
            THEN lower(trim(action, ' ')) ELSE 'unknown' END AS action,
       trim(COALESCE(age_group, 'unknown'), ' ') AS age_group, trim(COALESCE(gender, 'unknown'), ' ') AS gender,
       trim(COALESCE(location, 'unknown'), ' ') AS location, trim(COALESCE(car_make, 'unknown'), ' ') AS car_make,
       trim(COALESCE(car_model, 'unknown'), ' ') AS car_model, trim(post_content, ' ') AS post_content,
       source_file, source_row,
       CASE WHEN COALESCE(engagement_metrics.likes, 0) <= 1000 THEN COALESCE(engagement_metrics.likes, 0) END AS likes,
       CASE WHEN COALESCE(engagement_metrics.comments, 0) <= 500 THEN COALESCE(engagement_metrics.comments, 0) END AS comments,
       CASE WHEN COALESCE(engagement_metrics.shares, 0) <= 200 THEN COALESCE(engagement_metrics.shares, 0) END AS shares
FROM social_feed
"""

CURRENT_POSTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY source_file DESC, source_row DESC) AS rn FROM social_posts
) r WHERE rn = 1
"""

TOKENS_SQL = r"""
SELECT post_id, unnest(regexp_extract_all(lower(post_content), '[\p{L}\p{Nd}]+')) AS word FROM current_posts
"""

SCORES_SQL = """
SELECT p.*, CAST(COALESCE(s.score, 0) AS INTEGER) AS score,
       CASE WHEN COALESCE(s.score, 0) > 0 THEN 'positive' WHEN COALESCE(s.score, 0) < 0 THEN 'negative' ELSE 'neutral' END AS label
FROM current_posts p
LEFT JOIN (SELECT t.post_id, SUM(l.polarity) AS score FROM tokens t JOIN sentiment_lexicon l ON t.word = l.word GROUP BY 1) s
  ON p.post_id = s.post_id
"""

_SOCIAL = {"social_posts": CLEAN_SOCIAL_POSTS_SQL}
CURRENT_POSTS_CTES = {**_SOCIAL, "current_posts": CURRENT_POSTS_SQL}
_SCORED = {**CURRENT_POSTS_CTES, "tokens": TOKENS_SQL, "scored": SCORES_SQL}

PUBLISH_SOCIAL_POSTS_SQL = with_ctes("SELECT * FROM social_posts", **_SOCIAL)

WORD_FREQUENCIES_SQL = with_ctes("""
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, word) AS INTEGER) AS rank, word, occurrences
FROM (SELECT word, CAST(COUNT(*) AS BIGINT) AS occurrences FROM tokens
      WHERE length(word) > 1 AND word NOT IN (SELECT word FROM stop_words) GROUP BY 1) c
ORDER BY rank LIMIT 50
""", **CURRENT_POSTS_CTES, tokens=TOKENS_SQL)

POST_SENTIMENT_SCORES_SQL = with_ctes("SELECT post_id, car_make, score, label FROM scored", **_SCORED)

SENTIMENT_TREND_SQL = with_ctes("""
SELECT CAST(timestamp AS DATE) AS day, car_make, CAST(COUNT(*) AS BIGINT) AS posts, AVG(score) AS mean_score,
       CAST(COUNT(*) FILTER (WHERE label = 'positive') AS BIGINT) AS positive,
       CAST(COUNT(*) FILTER (WHERE label = 'negative') AS BIGINT) AS negative,
       CAST(COUNT(*) FILTER (WHERE label = 'neutral') AS BIGINT) AS neutral
FROM scored WHERE timestamp IS NOT NULL GROUP BY 1, 2
""", **_SCORED)

SENTIMENT_BY_LOCATION_SQL = with_ctes("""
SELECT location, CAST(COUNT(*) AS BIGINT) AS posts, AVG(score) AS mean_score,
       AVG(CASE WHEN label = 'positive' THEN 1.0 ELSE 0.0 END) AS positive_share,
       AVG(CASE WHEN label = 'negative' THEN 1.0 ELSE 0.0 END) AS negative_share
FROM scored GROUP BY 1
""", **_SCORED)

ENGAGEMENT_BY_BRAND_SQL = with_ctes("""
SELECT car_make, CAST(COUNT(*) AS BIGINT) AS posts, CAST(COALESCE(SUM(likes), 0) AS BIGINT) AS likes,
       CAST(COALESCE(SUM(comments), 0) AS BIGINT) AS comments, CAST(COALESCE(SUM(shares), 0) AS BIGINT) AS shares,
       AVG(likes) AS avg_likes
FROM current_posts GROUP BY 1
""", **CURRENT_POSTS_CTES)

ACTION_MIX_DAILY_SQL = with_ctes("""
SELECT CAST(timestamp AS DATE) AS day, action, CAST(COUNT(*) AS BIGINT) AS actions
FROM social_posts WHERE timestamp IS NOT NULL GROUP BY 1, 2
""", **_SOCIAL)

DEMOGRAPHIC_ENGAGEMENT_SQL = with_ctes("""
SELECT age_group, gender, CAST(COUNT(*) AS BIGINT) AS posts, AVG(likes) AS avg_likes, AVG(comments) AS avg_comments,
       AVG(shares) AS avg_shares
FROM current_posts GROUP BY 1, 2
""", **CURRENT_POSTS_CTES)

TOP_POSTS_PER_BRAND_SQL = with_ctes("""
SELECT car_make, rank, post_id, engagement FROM (
  SELECT car_make, post_id, engagement,
         CAST(row_number() OVER (PARTITION BY car_make ORDER BY engagement DESC, post_id) AS INTEGER) AS rank
  FROM (SELECT car_make, post_id, CAST(COALESCE(likes, 0) + COALESCE(comments, 0) + COALESCE(shares, 0) AS BIGINT) AS engagement
        FROM current_posts) e
) r WHERE rank <= 3
""", **CURRENT_POSTS_CTES)

HASHTAG_COUNTS_SQL = with_ctes(r"""
SELECT tag, CAST(COUNT(DISTINCT post_id) AS BIGINT) AS posts, CAST(COUNT(*) AS BIGINT) AS uses
FROM (SELECT post_id, lower(unnest(regexp_extract_all(post_content, '#([\p{L}\p{Nd}]+)', 1))) AS tag FROM current_posts) t
GROUP BY 1
""", **CURRENT_POSTS_CTES)

CAPPED_ENGAGEMENT_REPORT_SQL = """
SELECT counter, cap, missing, over_cap, negative, max_raw FROM (
  SELECT 1 AS pos, 'likes' AS counter, CAST(1000 AS BIGINT) AS cap,
         CAST(COUNT(*) FILTER (WHERE engagement_metrics.likes IS NULL) AS BIGINT) AS missing,
         CAST(COUNT(*) FILTER (WHERE engagement_metrics.likes > 1000) AS BIGINT) AS over_cap,
         CAST(COUNT(*) FILTER (WHERE engagement_metrics.likes < 0) AS BIGINT) AS negative,
         CAST(MAX(engagement_metrics.likes) AS BIGINT) AS max_raw FROM social_feed
  UNION ALL
  SELECT 2, 'comments', 500, COUNT(*) FILTER (WHERE engagement_metrics.comments IS NULL),
         COUNT(*) FILTER (WHERE engagement_metrics.comments > 500), COUNT(*) FILTER (WHERE engagement_metrics.comments < 0),
         MAX(engagement_metrics.comments) FROM social_feed
  UNION ALL
  SELECT 3, 'shares', 200, COUNT(*) FILTER (WHERE engagement_metrics.shares IS NULL),
         COUNT(*) FILTER (WHERE engagement_metrics.shares > 200), COUNT(*) FILTER (WHERE engagement_metrics.shares < 0),
         MAX(engagement_metrics.shares) FROM social_feed
) r
"""

QUALITY_REPORT_SOCIAL_POSTS_SQL = r"""
WITH p AS (SELECT * FROM social_feed)
SELECT rule, "column", CAST(violations AS BIGINT) AS violations, CAST((SELECT COUNT(*) FROM p) AS BIGINT) AS rows FROM (
  SELECT 'timestamp_format' AS rule, 'timestamp' AS "column",
         COUNT(*) FILTER (WHERE timestamp IS NOT NULL AND NOT (regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,3}')
             AND try_strptime(substr(timestamp, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL)) AS violations FROM p
  UNION ALL SELECT 'not_null', 'timestamp', COUNT(*) FILTER (WHERE timestamp IS NULL) FROM p
  UNION ALL SELECT 'not_null', 'post_content', COUNT(*) FILTER (WHERE post_content IS NULL) FROM p
  UNION ALL SELECT 'not_null', 'engagement_metrics', COUNT(*) FILTER (WHERE engagement_metrics IS NULL) FROM p
  UNION ALL SELECT 'allowed_values', 'action', COUNT(*) FILTER (WHERE NOT COALESCE(lower(trim(action, ' ')) IN
         ('viewed_post', 'liked_post', 'commented_on_post', 'shared_post', 'bookmarked_post'), false)) FROM p
  UNION ALL SELECT 'over_cap', 'likes', COUNT(*) FILTER (WHERE engagement_metrics.likes > 1000) FROM p
  UNION ALL SELECT 'over_cap', 'comments', COUNT(*) FILTER (WHERE engagement_metrics.comments > 500) FROM p
  UNION ALL SELECT 'over_cap', 'shares', COUNT(*) FILTER (WHERE engagement_metrics.shares > 200) FROM p
  UNION ALL SELECT 'negative', 'likes', COUNT(*) FILTER (WHERE engagement_metrics.likes < 0) FROM p
  UNION ALL SELECT 'negative', 'comments', COUNT(*) FILTER (WHERE engagement_metrics.comments < 0) FROM p
  UNION ALL SELECT 'negative', 'shares', COUNT(*) FILTER (WHERE engagement_metrics.shares < 0) FROM p
  UNION ALL SELECT 'repeated_key', 'post_id',
         (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM p GROUP BY post_id HAVING COUNT(*) > 1) d)
) r
"""

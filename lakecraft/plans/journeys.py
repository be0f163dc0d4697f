"""How visitors move and return, how ads lead to sales, and how far posts reach."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecraft.functions.numeric import safe_ratio
from lakecraft.functions.text import trim_spaces, url_path
from lakecraft.functions.timestamps import utc_date
from lakecraft.functions.tokens import hashtags
from lakecraft.lake.tables import new_version_path, sql_query, table_scan, write_json_lines
from lakecraft.operators.cleaning import drop_malformed
from lakecraft.plans import ads, social, transactions, weblogs
from lakecraft.plans.sqlref import with_ctes

HOUR_MICROS = 3_600_000_000
#: Paths of the car pages, the cart and the checkout.
FUNNEL_STEPS = (r"^/cars(?:/|\z)", r"^/cart\z", r"^/checkout\z")


def in_sessions(web: DataFrame, requests: DataFrame) -> DataFrame:
    """``requests``, some of the requests ``web`` with ``ip`` and ``timestamp``, each with its ``session_start`` and ``hour``.

    They find their session by address and hour, so an address with very many requests is spread over its hours.
    """
    hour = lambda column: F.floor(F.unix_micros(column) / HOUR_MICROS)
    spans = weblogs.sessions(web).select("ip", "session_start", "session_end", F.explode(F.sequence(hour("session_start"), hour("session_end"))).alias("hour"))
    return (requests.withColumn("hour", hour("timestamp")).join(spans, ["ip", "hour"])
            .filter(F.col("timestamp").between(F.col("session_start"), F.col("session_end"))).drop("session_end"))


def session_paths(web: DataFrame) -> DataFrame:
    """Every run of three successive paths in web sessions, with how often sessions open with it and hold it.

    Runs are found hour by hour, so a session that never ends is spread as well: requests of a session are at most half an hour
    apart, so the two after any request lie in its hour or the next one, whose requests are read along.
    """
    timed = drop_malformed(web, ["timestamp"]).select("ip", "timestamp", url_path("endpoint").alias("path"))
    placed = in_sessions(web, timed)
    first_hour = F.floor(F.unix_micros("session_start") / HOUR_MICROS)
    read_in = placed.withColumn("part", F.explode(F.when(F.col("hour") > first_hour, F.array("hour", F.col("hour") - 1)).otherwise(F.array("hour"))))
    order = Window.partitionBy("ip", "session_start", "part").orderBy("timestamp", "path")
    runs = (read_in.select("path", *(F.lead("path", k).over(order).alias(f"next{k}") for k in (1, 2)), "hour", "part",
                           F.when(F.col("part") == first_hour, F.row_number().over(order)).alias("place")).where("hour = part"))
    whole = F.col("next2").isNotNull() | (F.col("place") == 1)
    per = (runs.filter(whole).groupBy(F.col("path").alias("first_path"), F.col("next1").alias("second_path"), F.col("next2").alias("third_path"))
           .agg(F.count_if(F.col("place") == 1).alias("openings"), F.count(F.lit(1)).alias("occurrences")))
    # Runs are ranked through the few distinct numbers of openings, not all in one place.
    more = per.groupBy("openings").agg(F.count(F.lit(1)).alias("_runs"))
    above = Window.orderBy(F.desc("openings")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = more.select("openings", (F.coalesce(F.sum("_runs").over(above), F.lit(0)) + 1).cast("int").alias("rank"))
    return per.join(ranks, "openings").select("first_path", "second_path", "third_path", "openings", "occurrences", "rank")


def checkout_funnel(web: DataFrame, steps: Sequence[str] = FUNNEL_STEPS, limit_minutes: int = 60) -> DataFrame:
    """How many sessions of each day get through ``steps``, patterns of paths, one strictly after the other.

    A session reaches a step if some choice of its requests does so, with the last at most ``limit_minutes`` after the
    first. The latest possible start is carried from step to step. Only requests for a step are looked at, in parts as long as the limit,
    each read together with the part before, so long sessions are spread.
    """
    path = url_path("endpoint")
    step = F.coalesce(*(F.when(path.rlike(pattern), F.lit(k)) for k, pattern in enumerate(steps, 1)))
    wanted = web.where("timestamp IS NOT NULL").select("ip", "timestamp", step.alias("step")).where("step IS NOT NULL").distinct()
    t, limit = F.unix_micros("timestamp"), limit_minutes * 60_000_000
    own = F.floor(t / limit)
    placed = (in_sessions(web, wanted).withColumns({"t": t, "own": own}).withColumn("part", F.explode(F.array("own", F.col("own") + 1)))
              .withColumn("start", F.when(F.col("step") == 1, F.col("t"))))
    earlier = Window.partitionBy("ip", "session_start", "part").orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
    for k in range(2, len(steps) + 1):
        latest = F.max(F.when(F.col("step") == k - 1, F.col("start"))).over(earlier)
        placed = placed.withColumn("start", F.when(F.col("step") == k, latest).otherwise(F.col("start")))
    reached = (placed.where((F.col("own") == F.col("part")) & (F.col("t") - F.col("start") <= limit))
               .groupBy("ip", "session_start").agg(F.max("step").alias("reached")))
    every = weblogs.sessions(web).select("ip", "session_start")
    counts = [F.count(F.lit(1)), *(F.count_if(F.col("reached") >= k) for k in range(1, len(steps) + 1))]
    daily = every.join(reached, ["ip", "session_start"], "left").groupBy(utc_date("session_start").alias("day")).agg(F.array(*counts).alias("n"))
    return (daily.select("day", "n", F.explode(F.sequence(F.lit(1), F.lit(len(steps)))).alias("step"))
            .select("day", "step", F.get("n", F.col("step")).alias("sessions"), safe_ratio(F.get("n", F.col("step")), F.get("n", F.col("step") - 1)).alias("rate")))


def visitor_retention_weekly(web: DataFrame) -> DataFrame:
    """Per week of first visit and weeks since: how many of its visitors came that week."""
    visits = drop_malformed(web, ["timestamp"]).select("ip", F.trunc(utc_date("timestamp"), "week").alias("week")).distinct()
    first = visits.groupBy("ip").agg(F.min("week").alias("cohort_week"))
    per = (visits.join(first, "ip").groupBy("cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_later"))
           .agg(F.count(F.lit(1)).alias("visitors")))
    sizes = per.filter("weeks_later = 0").select("cohort_week", F.col("visitors").alias("cohort_size"))
    return per.join(sizes, "cohort_week").select("cohort_week", "weeks_later", "visitors", "cohort_size", (F.col("visitors") / F.col("cohort_size")).alias("retention"))


def campaign_conversions_to_sales(ad_events: DataFrame, sales: DataFrame, max_lag: int = 30) -> DataFrame:
    """Per make and number of days: conversions, sales so many days later, and average sales on all days and after conversions.

    A lag at which sales after conversions exceed the average suggests how long ads take to work. Both sides are
    summed up per make and day first.
    """
    converted = (ad_events.filter((F.col("conversion") == 1) & F.col("timestamp").isNotNull())
                 .groupBy(trim_spaces("car_name").alias("make"), utc_date("timestamp").alias("day")).agg(F.count(F.lit(1)).alias("c")).filter("make IS NOT NULL"))
    sold = (sales.groupBy(F.col("car_name").alias("make"), F.col("transaction_date").alias("sold_on")).agg(F.count(F.lit(1)).alias("s"))
            .filter("make IS NOT NULL AND sold_on IS NOT NULL"))
    # One row: the first and last day of either side.
    bounds = converted.agg(F.min("day").alias("d0"), F.max("day").alias("d1")).join(sold.agg(F.min("sold_on").alias("s0"), F.max("sold_on").alias("s1")))
    lags = bounds.select("*", F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag_days")).select(
        "lag_days", F.greatest("d0", F.date_sub("s0", F.col("lag_days"))).alias("since"), F.least("d1", F.date_sub("s1", F.col("lag_days"))).alias("until"))
    days = F.greatest(F.coalesce(F.date_diff("until", "since") + 1, F.lit(0)), F.lit(0))
    key = ["make", "lag_days"]
    before = converted.join(F.broadcast(lags), F.col("day").between(F.col("since"), F.col("until")))
    after = (before.withColumn("sold_on", F.date_add("day", F.col("lag_days"))).join(sold, ["make", "sold_on"], "left")
             .groupBy(key).agg(F.sum("c").alias("conversions"), F.sum(F.col("c") * F.coalesce("s", F.lit(0))).alias("_after")))
    later = (sold.join(F.broadcast(lags), F.date_sub("sold_on", F.col("lag_days")).between(F.col("since"), F.col("until")))
             .groupBy(key).agg(F.sum("s").alias("sales")))
    makes = converted.select("make").union(sold.select("make")).distinct().join(F.broadcast(lags.select("lag_days", days.alias("_days"))))
    count = lambda column: F.coalesce(column, F.lit(0)).alias(column)
    return (makes.join(after, key, "left").join(later, key, "left")
            .select(*key, count("conversions"), count("sales"), F.try_divide(F.coalesce("sales", F.lit(0)), "_days").alias("avg_sales"),
                    F.try_divide("_after", "conversions").alias("avg_sales_after")))


def post_reach_by_hashtag(posts: DataFrame) -> DataFrame:
    """Posts and engagement per hashtag and make; a post counts once for each tag it uses."""
    tagged = posts.select("car_make", *social.COUNTERS, F.explode(F.array_distinct(hashtags("post_content"))).alias("tag"))
    per = tagged.groupBy("tag", "car_make").agg(F.count(F.lit(1)).alias("posts"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in social.COUNTERS))
    return per.withColumn("engagement", sum(map(F.col, social.COUNTERS[1:]), F.col(social.COUNTERS[0]))).withColumn("avg_engagement", F.col("engagement") / F.col("posts"))


def serve_tables(spark: SparkSession, names) -> DataFrame:
    """Write lake tables as JSON lines to a new folder each, and return the records beside their table's name.

    Every name is looked up before anything is written; an unknown one raises.
    """
    found = {name: table_scan(spark, name) for name in names}
    parts = []
    for name, table in found.items():
        folder = new_version_path(spark, f"served.{name}")
        write_json_lines(table, folder)
        parts.append(spark.read.schema("record string").text(folder).select(F.lit(name).alias("table_name"), "record"))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- jobs on the raw feed folder

def session_paths_job(spark, tables):
    return session_paths(weblogs.web_logs_from(spark, tables))


def checkout_funnel_job(spark, tables):
    return checkout_funnel(weblogs.web_logs_from(spark, tables))


def visitor_retention_weekly_job(spark, tables):
    return visitor_retention_weekly(weblogs.web_logs_from(spark, tables))


def campaign_conversions_to_sales_job(spark, tables):
    return campaign_conversions_to_sales(ads.ad_events_from(spark, tables, ("car_name",)), transactions.transactions_from(spark, tables, ("car_name", "transaction_date")))


def post_reach_by_hashtag_job(spark, tables):
    return post_reach_by_hashtag(social.current_posts(social.posts_from(spark, tables, ("post_content", "car_make", *social.COUNTERS))))


def serve_lake_tables_job(spark, tables):
    """Publish the four datasets and serve each by its name."""
    for publish in (ads.publish_ad_events_job, transactions.publish_transactions_job, weblogs.publish_web_logs_job, social.publish_social_posts_job):
        publish(spark, tables)
    return serve_tables(spark, ("ad_events", "transactions", "web_logs", "social_posts"))


def all_transactions_job(spark, tables, sql="SELECT * FROM lake.transactions"):
    """Ad hoc SQL over the published sales."""
    transactions.publish_transactions_job(spark, tables)
    return sql_query(spark, sql)


# ---------------------------------------------------------------- reference SQL (DuckDB)

SESSION_PATHS_SQL = with_ctes("""
SELECT first_path, second_path, third_path, openings, occurrences, CAST(rank() OVER (ORDER BY openings DESC) AS INTEGER) AS rank
FROM (SELECT p1 AS first_path, p2 AS second_path, p3 AS third_path, CAST(COUNT(*) FILTER (WHERE place = 1) AS BIGINT) AS openings, CAST(COUNT(*) AS BIGINT) AS occurrences
      FROM (SELECT path AS p1, lead(path, 1) OVER w AS p2, lead(path, 2) OVER w AS p3, row_number() OVER w AS place
            FROM timed WINDOW w AS (PARTITION BY ip, sid ORDER BY timestamp, path)) r
      WHERE p3 IS NOT NULL OR place = 1 GROUP BY 1, 2, 3) g
""", web_logs=weblogs.CLEAN_WEB_LOGS_SQL, gaps="""
SELECT ip, timestamp, split_part(endpoint, '?', 1) AS path,
       CASE WHEN timestamp - lag(timestamp) OVER (PARTITION BY ip ORDER BY timestamp) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
FROM web_logs WHERE timestamp IS NOT NULL
""", timed="SELECT *, SUM(opens) OVER (PARTITION BY ip ORDER BY timestamp RANGE UNBOUNDED PRECEDING) AS sid FROM gaps")

CHECKOUT_FUNNEL_SQL = with_ctes("""
SELECT d.day, k.step, CAST(COUNT(*) FILTER (WHERE reached >= k.step) AS BIGINT) AS sessions,
       COUNT(*) FILTER (WHERE reached >= k.step) / NULLIF(COUNT(*) FILTER (WHERE reached >= k.step - 1), 0) AS rate
FROM (SELECT ip, sid, CAST(MIN(timestamp) AS DATE) AS day FROM timed GROUP BY 1, 2) d
JOIN (SELECT s.ip, s.sid, CASE WHEN bool_or(c.timestamp IS NOT NULL) THEN 3 WHEN bool_or(b.timestamp IS NOT NULL) THEN 2 WHEN bool_or(a.timestamp IS NOT NULL) THEN 1 ELSE 0 END AS reached
      FROM (SELECT DISTINCT ip, sid FROM timed) s
      LEFT JOIN steps a ON a.ip = s.ip AND a.sid = s.sid AND a.step = 1
      LEFT JOIN steps b ON b.ip = s.ip AND b.sid = s.sid AND b.step = 2 AND b.timestamp > a.timestamp AND b.timestamp <= a.timestamp + INTERVAL 60 MINUTE
      LEFT JOIN steps c ON c.ip = s.ip AND c.sid = s.sid AND c.step = 3 AND c.timestamp > b.timestamp AND c.timestamp <= a.timestamp + INTERVAL 60 MINUTE
      GROUP BY 1, 2) r ON r.ip = d.ip AND r.sid = d.sid
CROSS JOIN (VALUES (1), (2), (3)) k(step) GROUP BY 1, 2
""", web_logs=weblogs.CLEAN_WEB_LOGS_SQL, gaps="""
SELECT ip, timestamp, split_part(endpoint, '?', 1) AS path,
       CASE WHEN timestamp - lag(timestamp) OVER (PARTITION BY ip ORDER BY timestamp) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
FROM web_logs WHERE timestamp IS NOT NULL
""", timed="SELECT *, SUM(opens) OVER (PARTITION BY ip ORDER BY timestamp RANGE UNBOUNDED PRECEDING) AS sid FROM gaps", steps="""
SELECT DISTINCT ip, sid, timestamp, CASE WHEN path = '/cars' OR starts_with(path, '/cars/') THEN 1 WHEN path = '/cart' THEN 2 WHEN path = '/checkout' THEN 3 END AS step FROM timed""")

VISITOR_RETENTION_WEEKLY_SQL = with_ctes("""
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, CAST(COUNT(*) AS BIGINT) AS visitors,
       CAST(any_value(cohort_size) AS BIGINT) AS cohort_size, COUNT(*) / any_value(cohort_size) AS retention
FROM visits JOIN (SELECT ip, MIN(week) AS cohort_week FROM visits GROUP BY 1) f USING (ip)
JOIN (SELECT cohort_week, COUNT(*) AS cohort_size FROM (SELECT ip, MIN(week) AS cohort_week FROM visits GROUP BY 1) g GROUP BY 1) s USING (cohort_week)
GROUP BY 1, 2
""", web_logs=weblogs.CLEAN_WEB_LOGS_SQL, visits="SELECT DISTINCT ip, CAST(date_trunc('week', timestamp) AS DATE) AS week FROM web_logs WHERE timestamp IS NOT NULL")

CAMPAIGN_CONVERSIONS_TO_SALES_SQL = with_ctes("""
SELECT m.make, l.k AS lag_days, CAST(COALESCE(SUM(c.n), 0) AS BIGINT) AS conversions, CAST(COALESCE(SUM(s.n), 0) AS BIGINT) AS sales,
       COALESCE(SUM(s.n), 0) / NULLIF(COUNT(d.day), 0) AS avg_sales, SUM(c.n * COALESCE(s.n, 0)) / SUM(c.n) AS avg_sales_after
FROM (SELECT make FROM conversions UNION SELECT make FROM sold) m CROSS JOIN (SELECT CAST(unnest(range(31)) AS INTEGER) AS k) l
LEFT JOIN (SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM conversions) d
  ON d.day + l.k BETWEEN (SELECT MIN(day) FROM sold) AND (SELECT MAX(day) FROM sold)
LEFT JOIN conversions c ON c.make = m.make AND c.day = d.day
LEFT JOIN sold s ON s.make = m.make AND s.day = d.day + l.k
GROUP BY 1, 2
""", ad_events=ads.CLEAN_AD_EVENTS_SQL, transactions=transactions.CLEAN_TRANSACTIONS_SQL,
    conversions="""SELECT trim(car_name, ' ') AS make, CAST(timestamp AS DATE) AS day, COUNT(*) AS n FROM ad_events
WHERE conversion = 1 AND car_name IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1, 2""",
    sold="SELECT car_name AS make, transaction_date AS day, COUNT(*) AS n FROM transactions WHERE car_name IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1, 2")

POST_REACH_BY_HASHTAG_SQL = with_ctes(r"""
SELECT tag, car_make, CAST(COUNT(*) AS BIGINT) AS posts, CAST(SUM(l) AS BIGINT) AS likes, CAST(SUM(c) AS BIGINT) AS comments, CAST(SUM(s) AS BIGINT) AS shares,
       CAST(SUM(l + c + s) AS BIGINT) AS engagement, SUM(l + c + s) / COUNT(*) AS avg_engagement
FROM (SELECT DISTINCT post_id, car_make, COALESCE(likes, 0) AS l, COALESCE(comments, 0) AS c, COALESCE(shares, 0) AS s,
             lower(unnest(regexp_extract_all(post_content, '#([\p{L}\p{Nd}]+)', 1))) AS tag FROM current_posts) t
GROUP BY 1, 2
""", **social.CURRENT_POSTS_CTES)

SQL_ALL_TRANSACTIONS_SQL = transactions.PUBLISH_TRANSACTIONS_SQL

"""What visitors search for on the site, and where each search leads them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecraft.functions.text import url_path
from lakecraft.operators.cleaning import drop_malformed
from lakecraft.operators.sessions import session_fragments, time_bucket
from lakecraft.plans import weblogs
from lakecraft.plans.sqlref import with_ctes


def search_term(endpoint: str, parameter: str = "q") -> Column:
    """The term that a request searches for, in lower case and with single spaces; NULL if it searches for nothing.

    The first ``parameter`` of the query string counts. ``+`` is a space and percent codes are UTF-8; a ``%`` without two hex digits stays, and
    so do all codes of a term if they are not valid UTF-8.
    """
    target = F.col(endpoint)
    query = F.when(F.contains(target, F.lit("?")), F.substring(target, F.instr(target, "?") + 1, F.length(target)))
    written = F.regexp_extract(query, f"(?:^|&){parameter}=([^&]*)", 1)
    decoded = F.url_decode(F.regexp_replace(written, "%(?![0-9A-Fa-f]{2})", "%25"))
    # Decoding turns each invalid sequence into a replacement character that the term itself does not hold.
    valid = F.regexp_count(decoded, F.lit("�")) == F.regexp_count(written, F.lit("(?i)�|%EF%BF%BD"))
    term = F.when(valid, decoded).otherwise(F.translate(written, "+", " "))
    return F.nullif(F.btrim(F.regexp_replace(F.lower(term), r"(?U)\s+", " ")), F.lit(""))


def search_terms(web: DataFrame) -> DataFrame:
    """Per search term and path visited after it: searches for the term, visits, and sessions with such visits.

    The last search before a visit in its session leads to it. Sessions are followed in parts of an hour, and each part knows the last search
    of those before it, so a visitor that never pauses is spread over many tasks. A term that leads nowhere has one row without a path.
    """
    timed = drop_malformed(web, ["timestamp"]).select("ip", "timestamp", "endpoint", search_term("endpoint").alias("term"))
    last = F.max(F.when(F.col("term").isNotNull(), F.struct("timestamp", "endpoint", "term")))
    earlier = Window.partitionBy("ip", "_sid").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    parts = (session_fragments(timed, "ip", "timestamp", weblogs.SESSION_GAP_MINUTES, last=last)
             .select("ip", "_bucket", "_sid", "_start", "_end", F.max("last").over(earlier)["term"].alias("before")))
    placed = (timed.withColumn("_bucket", time_bucket("timestamp")).join(parts, ["ip", "_bucket"])
              .where(F.col("timestamp").between(F.col("_start"), F.col("_end"))))
    so_far = Window.partitionBy("ip", "_bucket", "_start").orderBy("timestamp", "endpoint")
    led = placed.select("ip", "_sid", F.coalesce(F.last("term", ignorenulls=True).over(so_far), "before").alias("led_by"),
                        F.when(F.col("term").isNull(), url_path("endpoint")).alias("path")).where("led_by IS NOT NULL")
    # Rows without a path count the searches themselves.
    per = (led.groupBy(F.col("led_by").alias("term"), "path", "ip", "_sid").agg(F.count(F.lit(1)).alias("n"))
           .groupBy("term", "path").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("in_sessions")))
    term = Window.partitionBy("term")
    counted = per.select("*", F.sum(F.when(F.col("path").isNull(), F.col("n"))).over(term).alias("searches"), F.count("path").over(term).alias("paths"))
    of_visits = lambda column: F.when(F.col("path").isNull(), 0).otherwise(F.col(column)).cast("bigint")
    return (counted.where("path IS NOT NULL OR paths = 0")
            .select("term", "path", "searches", of_visits("n").alias("visits"), of_visits("in_sessions").alias("sessions")))


def search_terms_job(spark, tables):
    return search_terms(weblogs.web_logs_from(spark, tables))


# ---------------------------------------------------------------- reference SQL (DuckDB)

SEARCH_TERMS_SQL = with_ctes("""
SELECT s.term, v.path, s.searches, COALESCE(v.visits, 0) AS visits, COALESCE(v.sessions, 0) AS sessions
FROM (SELECT term, COUNT(*) AS searches FROM requests WHERE term IS NOT NULL GROUP BY 1) s
LEFT JOIN (SELECT led_by, path, COUNT(*) AS visits, COUNT(DISTINCT (ip, sid)) AS sessions
           FROM (SELECT *, last_value(term IGNORE NULLS) OVER (PARTITION BY ip, sid ORDER BY timestamp, endpoint) AS led_by FROM requests) r
           WHERE term IS NULL AND led_by IS NOT NULL GROUP BY 1, 2) v ON v.led_by = s.term
""", web_logs=weblogs.CLEAN_WEB_LOGS_SQL, gaps=r"""
SELECT ip, timestamp, endpoint, split_part(endpoint, '?', 1) AS path,
       replace(regexp_extract(substr(endpoint, strpos(endpoint, '?')), '[?&]q=([^&]*)', 1), '+', ' ') AS written,
       CASE WHEN timestamp - lag(timestamp) OVER (PARTITION BY ip ORDER BY timestamp) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
FROM web_logs WHERE timestamp IS NOT NULL
""", requests=r"""
SELECT ip, timestamp, endpoint, path, SUM(opens) OVER (PARTITION BY ip ORDER BY timestamp RANGE UNBOUNDED PRECEDING) AS sid,
       CASE WHEN contains(endpoint, '?') THEN NULLIF(trim(regexp_replace(lower(COALESCE(TRY(url_decode(written)), written)), '\s+', ' ', 'g')), '') END AS term FROM gaps
""")

r"""Web-server logs: parsing raw lines into typed requests, sessions and traffic analytics.

A line is kept only when it contains the full request shape anywhere; the leftmost match gives
the fields. Lines are filtered with one ``rlike`` before the fields are extracted, so rejected
lines cost a single regex evaluation. Request times are UTC wall clocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecraft.functions.numeric import safe_ratio
from lakecraft.functions.text import bucket_ranges, url_path
from lakecraft.functions.timestamps import LOG_TIME_PATTERN, time_parts, to_utc_timestamp_strict, utc_date, utc_hour
from lakecraft.functions.useragent import browser_family, user_agent_parts
from lakecraft.lake.tables import publish_and_read
from lakecraft.operators.quality import KeyRule, quality_report
from lakecraft.operators.sessions import sessionize
from lakecraft.plans.sqlref import with_ctes
from lakecraft.sources.files import raw_table

# The request line: time, client address, verb, target, three-digit status and quoted agent.
LOG_LINE_REGEX = (r'(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) - IP: (\S+) - Action: (\S+) - Endpoint: (\S+)'
                  r' - Status: (\d{3}) - User-Agent: "(.*)"')
LOG_FIELDS = ("_time_text", "ip", "action", "endpoint", "status", "user_agent")
# Status classes: [lo, hi) ranges and their labels; anything else is 'Other'.
STATUS_CLASSES = ((200, 300, "Success"), (400, 500, "Client Error"), (500, 600, "Server Error"))
WEB_COLUMNS = ("timestamp", "ip", "action", "endpoint", "status", "user_agent", "platform", "os_device",
               "browser_engine", "browser", "date", "hour", "status_category")
SESSION_GAP_MINUTES = 30


def is_request_line(col: str = "value"):
    return F.col(col).rlike(LOG_LINE_REGEX)


def request_fields(col: str = "value") -> dict[str, F.Column]:
    """The six request fields of a line, one ``regexp_extract`` each.

    One extraction per field lets Catalyst drop the fields a query does not use, so a report on
    request times evaluates only the time group; lines without the shape give empty strings.
    """
    return {name: F.regexp_extract(F.col(col), LOG_LINE_REGEX, i + 1) for i, name in enumerate(LOG_FIELDS)}


def parse_log_lines(lines: DataFrame, col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed requests from raw lines; lines without the request shape are dropped.

    ``keep`` names raw columns (such as ``source_file``) to carry after the request columns.
    """
    fields = request_fields(col)
    parsed = lines.filter(is_request_line(col)).select(*[e.alias(n) for n, e in fields.items()], *keep)
    ts = to_utc_timestamp_strict(F.col("_time_text"), LOG_TIME_PATTERN)
    typed = parsed.withColumns({
        "timestamp": ts,
        "action": F.upper("action"),
        "status": F.col("status").try_cast("int"),
    })
    typed = typed.withColumns(user_agent_parts("user_agent"))
    typed = typed.withColumns(time_parts("_time_text", "timestamp"))
    typed = typed.withColumn("status_category", bucket_ranges("status", STATUS_CLASSES, "Other"))
    return typed.select(*WEB_COLUMNS, *keep)


def clean_web_logs(lines: DataFrame) -> DataFrame:
    """Parsed requests with agent parts, date and hour strings and status classes; no shuffle."""
    return parse_log_lines(lines)


def web_logs_from(spark: SparkSession, tables: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return parse_log_lines(raw_table(spark, tables, "web_log_lines"), keep=keep)


def publish_web_logs_job(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the raw log lines and publish them as lake table ``lake.web_logs``."""
    return publish_and_read(web_logs_from(spark, tables), "lake.web_logs")


# ---------------------------------------------------------------- analytics

def _errors(category: str):
    return F.count_if(F.col("status_category") == category)


def traffic_heatmap(web: DataFrame) -> DataFrame:
    return (web.filter(F.col("timestamp").isNotNull())
            .groupBy((F.weekday(utc_date("timestamp")) + 1).cast("int").alias("weekday"), utc_hour("timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("requests")))


def log_trend(web: DataFrame) -> DataFrame:
    out = (web.filter(F.col("date").isNotNull()).groupBy(F.to_date("date").alias("day"))
           .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("ip").alias("distinct_ips"),
                _errors("Success").alias("success"), _errors("Client Error").alias("client_error"),
                _errors("Server Error").alias("server_error"), _errors("Other").alias("other")))
    return out.withColumn("error_rate", safe_ratio(F.col("client_error") + F.col("server_error"), "requests"))


def endpoint_error_rates(web: DataFrame) -> DataFrame:
    out = (web.groupBy(url_path("endpoint").alias("path"))
           .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("ip").alias("distinct_ips"),
                _errors("Client Error").alias("client_errors"), _errors("Server Error").alias("server_errors")))
    return out.withColumn("error_rate", safe_ratio(F.col("client_errors") + F.col("server_errors"), "requests"))


def top_endpoints(web: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most requested paths; a top-k report."""
    order = [F.col("requests").desc(), F.col("path").asc()]
    top = endpoint_error_rates(web).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "path", "requests", "distinct_ips")


def _with_share(per: DataFrame) -> DataFrame:
    # ``per`` has one row per category; the total is a window over that small table.
    return per.withColumn("share", safe_ratio("requests", F.sum("requests").over(Window.partitionBy())))


def browser_share(web: DataFrame) -> DataFrame:
    per = web.groupBy(browser_family("browser").alias("family")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("ip").alias("distinct_ips"))
    return _with_share(per)


def os_device_share(web: DataFrame) -> DataFrame:
    return _with_share(web.groupBy("os_device").agg(F.count(F.lit(1)).alias("requests")))


def heavy_ip_report(web: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest client addresses; a top-k report."""
    per = web.groupBy("ip").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct(url_path("endpoint")).alias("distinct_paths"),
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
        _errors("Client Error").alias("client_errors"))
    # The total is a plain count of request lines: with column pruning its scan runs only the
    # line filter, no field extraction and no shuffle. It is one row, joined to the k report rows.
    total = web.agg(F.count(F.lit(1)).alias("_all"))
    order = [F.col("requests").desc(), F.col("ip").asc()]
    top = per.orderBy(*order).limit(k)
    ranked = top.join(F.broadcast(total), how="inner")
    return ranked.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "ip", "requests",
                         safe_ratio("requests", "_all").alias("share"), "distinct_paths", "first_seen", "last_seen",
                         "client_errors")


def approx_distinct_ips_daily(web: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Exact requests and a sketch's estimate of distinct client addresses per day.

    ``2**sketch_bits`` buckets give a standard error of 0.7% at most; few addresses are counted exactly.
    """
    return (web.filter(F.col("date").isNotNull()).groupBy(F.to_date("date").alias("day"))
            .agg(F.count(F.lit(1)).alias("requests"), F.hll_sketch_estimate(F.hll_sketch_agg("ip", sketch_bits)).alias("visitors")))


def user_agent_catalog(web: DataFrame) -> DataFrame:
    """Distinct agents with their parts and traffic; parts are parsed once per distinct agent."""
    per = web.groupBy("user_agent").agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("ip").alias("distinct_ips"))
    parts = user_agent_parts("user_agent")
    return per.select("user_agent", *[parts[n].alias(n) for n in ("platform", "os_device", "browser_engine", "browser")],
                      "requests", "distinct_ips")


def sessions(web: DataFrame, with_entry: bool = False) -> DataFrame:
    """Sessions per client address; optionally with the entry path of each session."""
    if not with_entry:
        return sessionize(web, "ip", "timestamp", SESSION_GAP_MINUTES)
    out = sessionize(web, "ip", "timestamp", SESSION_GAP_MINUTES, first_of=url_path("endpoint"))
    return out.withColumnRenamed("first_value", "entry_path")


def daily_session_stats(web: DataFrame) -> DataFrame:
    return (sessions(web).groupBy(utc_date("session_start").alias("day"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.avg("duration_seconds").alias("avg_duration_seconds"),
                 F.avg("requests").alias("avg_requests"), F.count_if(F.col("requests") == 1).alias("single_request"),
                 F.count_distinct("ip").alias("visitors")))


def session_entry_pages(web: DataFrame) -> DataFrame:
    return (sessions(web, with_entry=True).groupBy("entry_path")
            .agg(F.count(F.lit(1)).alias("sessions"), F.avg("requests").alias("avg_requests")))


def ip_session_summary(web: DataFrame) -> DataFrame:
    timed = web.filter(F.col("timestamp").isNotNull())
    per_ip = sessions(timed).groupBy("ip").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("requests").cast("bigint").alias("requests"),
        F.max("duration_seconds").alias("longest_seconds"))
    agents = timed.groupBy("ip").agg(F.count_distinct("user_agent").alias("agents"))
    return per_ip.join(agents, "ip", "inner").select("ip", "sessions", "requests", "longest_seconds", "agents")


def web_log_quality_report(lines: DataFrame) -> DataFrame:
    """Problem lines of the raw log, one row per rule."""
    fields = request_fields("value")
    kept = is_request_line("value")
    ts = to_utc_timestamp_strict(fields["_time_text"], LOG_TIME_PATTERN)
    status = fields["status"].try_cast("int")
    rules = [
        ("malformed", "", ~kept),
        ("bad_timestamp", "", kept & ts.isNull()),
        ("unknown_status", "", kept & ~status.between(100, 599)),
        ("empty_user_agent", "", kept & (fields["user_agent"] == "")),
    ]
    # 128 bits of hashes stand for a line in the shuffle.
    digests = {"_d0": F.xxhash64("value"), "_d1": F.xxhash64(F.lit(1), "value")}
    repeated = KeyRule("repeated_line", "", tuple(digests), F.lit(True), mode="extra")
    return quality_report(lines.withColumns(digests), rules, repeated, with_column=False)


def quarantine_log_lines(lines: DataFrame) -> DataFrame:
    """Raw lines that parsing drops (``malformed``) or cannot date (``bad_timestamp``)."""
    ts = to_utc_timestamp_strict(request_fields("value")["_time_text"], LOG_TIME_PATTERN)
    reason = F.when(~is_request_line("value"), F.lit("malformed")).when(ts.isNull(), F.lit("bad_timestamp"))
    return lines.select("source_file", "source_row", "value", reason.alias("reason")).filter(F.col("reason").isNotNull())


# ---------------------------------------------------------------- jobs on the raw feed folder

def traffic_heatmap_job(spark, tables):
    return traffic_heatmap(web_logs_from(spark, tables))


def log_trend_job(spark, tables):
    return log_trend(web_logs_from(spark, tables))


def endpoint_error_rates_job(spark, tables):
    return endpoint_error_rates(web_logs_from(spark, tables))


def top_endpoints_job(spark, tables):
    return top_endpoints(web_logs_from(spark, tables))


def browser_share_job(spark, tables):
    return browser_share(web_logs_from(spark, tables))


def os_device_share_job(spark, tables):
    return os_device_share(web_logs_from(spark, tables))


def heavy_ip_report_job(spark, tables):
    return heavy_ip_report(web_logs_from(spark, tables))


def approx_distinct_ips_daily_job(spark, tables):
    return approx_distinct_ips_daily(web_logs_from(spark, tables))


def user_agent_catalog_job(spark, tables):
    return user_agent_catalog(web_logs_from(spark, tables))


def sessionize_job(spark, tables):
    return sessions(web_logs_from(spark, tables))


def daily_session_stats_job(spark, tables):
    return daily_session_stats(web_logs_from(spark, tables))


def session_entry_pages_job(spark, tables):
    return session_entry_pages(web_logs_from(spark, tables))


def ip_session_summary_job(spark, tables):
    return ip_session_summary(web_logs_from(spark, tables))


def quality_report_web_logs_job(spark, tables):
    return web_log_quality_report(raw_table(spark, tables, "web_log_lines"))


def quarantine_log_lines_job(spark, tables):
    return quarantine_log_lines(raw_table(spark, tables, "web_log_lines"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_LINE = LOG_LINE_REGEX.replace("'", "''")


def clean_web_logs_sql(carry: str = "", source: str = "web_log_lines") -> str:
    """Parsed requests in SQL over ``source``; ``carry`` lists raw columns (leading comma) kept at the end."""
    return rf"""
SELECT ts AS timestamp, ip, upper(action) AS action, endpoint, CAST(status AS INTEGER) AS status, user_agent,
       regexp_extract(user_agent, '^([^ ]+)', 1) AS platform,
       regexp_extract(user_agent, '\(([^)]+)\)', 1) AS os_device,
       regexp_extract(user_agent, 'AppleWebKit/\d+\.\d+', 0) AS browser_engine,
       regexp_extract(user_agent, '(Chrome|Safari|Firefox|Edge)/[\d.]+', 0) AS browser,
       CASE WHEN ts IS NOT NULL THEN strftime(ts, '%Y-%m-%d') END AS date,
       CASE WHEN ts IS NOT NULL THEN strftime(ts, '%H') END AS hour,
       CASE WHEN CAST(status AS INTEGER) BETWEEN 200 AND 299 THEN 'Success'
            WHEN CAST(status AS INTEGER) BETWEEN 400 AND 499 THEN 'Client Error'
            WHEN CAST(status AS INTEGER) BETWEEN 500 AND 599 THEN 'Server Error' ELSE 'Other' END AS status_category{carry}
FROM (
  SELECT try_strptime(regexp_extract(value, '{_LINE}', 1), '%Y-%m-%d %H:%M:%S') AS ts,
         regexp_extract(value, '{_LINE}', 2) AS ip, regexp_extract(value, '{_LINE}', 3) AS action,
         regexp_extract(value, '{_LINE}', 4) AS endpoint, regexp_extract(value, '{_LINE}', 5) AS status,
         regexp_extract(value, '{_LINE}', 6) AS user_agent{carry}
  FROM {source} WHERE regexp_matches(value, '{_LINE}')
) p
"""


CLEAN_WEB_LOGS_SQL = clean_web_logs_sql()
CLEAN_WEB_LOGS_WITH_FILE_SQL = clean_web_logs_sql(", source_file")

PUBLISH_WEB_LOGS_SQL = with_ctes("SELECT * FROM web_logs", web_logs=CLEAN_WEB_LOGS_SQL)

TRAFFIC_HEATMAP_SQL = with_ctes("""
SELECT CAST(isodow(timestamp) AS INTEGER) AS weekday, CAST(hour(timestamp) AS INTEGER) AS hour, CAST(COUNT(*) AS BIGINT) AS requests
FROM web_logs WHERE timestamp IS NOT NULL GROUP BY 1, 2
""", web_logs=CLEAN_WEB_LOGS_SQL)

LOG_TREND_SQL = with_ctes("""
SELECT CAST(date AS DATE) AS day, CAST(COUNT(*) AS BIGINT) AS requests, CAST(COUNT(DISTINCT ip) AS BIGINT) AS distinct_ips,
       CAST(COUNT(*) FILTER (WHERE status_category = 'Success') AS BIGINT) AS success,
       CAST(COUNT(*) FILTER (WHERE status_category = 'Client Error') AS BIGINT) AS client_error,
       CAST(COUNT(*) FILTER (WHERE status_category = 'Server Error') AS BIGINT) AS server_error,
       CAST(COUNT(*) FILTER (WHERE status_category = 'Other') AS BIGINT) AS other,
       CAST(COUNT(*) FILTER (WHERE status_category IN ('Client Error', 'Server Error')) AS DOUBLE) / COUNT(*) AS error_rate
FROM web_logs WHERE date IS NOT NULL GROUP BY 1
""", web_logs=CLEAN_WEB_LOGS_SQL)

ENDPOINT_ERROR_RATES_SQL = with_ctes("""
SELECT split_part(endpoint, '?', 1) AS path, CAST(COUNT(*) AS BIGINT) AS requests,
       CAST(COUNT(DISTINCT ip) AS BIGINT) AS distinct_ips,
       CAST(COUNT(*) FILTER (WHERE status_category = 'Client Error') AS BIGINT) AS client_errors,
       CAST(COUNT(*) FILTER (WHERE status_category = 'Server Error') AS BIGINT) AS server_errors,
       CAST(COUNT(*) FILTER (WHERE status_category IN ('Client Error', 'Server Error')) AS DOUBLE) / COUNT(*) AS error_rate
FROM web_logs GROUP BY 1
""", web_logs=CLEAN_WEB_LOGS_SQL)

TOP_ENDPOINTS_SQL = with_ctes("""
SELECT CAST(row_number() OVER (ORDER BY requests DESC, path) AS INTEGER) AS rank, path, requests, distinct_ips
FROM (SELECT split_part(endpoint, '?', 1) AS path, CAST(COUNT(*) AS BIGINT) AS requests,
             CAST(COUNT(DISTINCT ip) AS BIGINT) AS distinct_ips FROM web_logs GROUP BY 1) g
ORDER BY rank LIMIT 20
""", web_logs=CLEAN_WEB_LOGS_SQL)

BROWSER_SHARE_SQL = with_ctes("""
SELECT family, requests, distinct_ips, CAST(requests AS DOUBLE) / SUM(requests) OVER () AS share
FROM (SELECT CASE WHEN browser = '' THEN 'other' ELSE split_part(browser, '/', 1) END AS family,
             CAST(COUNT(*) AS BIGINT) AS requests, CAST(COUNT(DISTINCT ip) AS BIGINT) AS distinct_ips
      FROM web_logs GROUP BY 1) g
""", web_logs=CLEAN_WEB_LOGS_SQL)

OS_DEVICE_SHARE_SQL = with_ctes("""
SELECT os_device, requests, CAST(requests AS DOUBLE) / SUM(requests) OVER () AS share
FROM (SELECT os_device, CAST(COUNT(*) AS BIGINT) AS requests FROM web_logs GROUP BY 1) g
""", web_logs=CLEAN_WEB_LOGS_SQL)

HEAVY_IP_REPORT_SQL = with_ctes("""
SELECT CAST(row_number() OVER (ORDER BY requests DESC, ip) AS INTEGER) AS rank, ip, requests,
       CAST(requests AS DOUBLE) / (SELECT COUNT(*) FROM web_logs) AS share, distinct_paths, first_seen, last_seen, client_errors
FROM (SELECT ip, CAST(COUNT(*) AS BIGINT) AS requests, CAST(COUNT(DISTINCT split_part(endpoint, '?', 1)) AS BIGINT) AS distinct_paths,
             MIN(timestamp) AS first_seen, MAX(timestamp) AS last_seen,
             CAST(COUNT(*) FILTER (WHERE status_category = 'Client Error') AS BIGINT) AS client_errors
      FROM web_logs GROUP BY 1) g
ORDER BY rank LIMIT 10
""", web_logs=CLEAN_WEB_LOGS_SQL)

USER_AGENT_CATALOG_SQL = with_ctes("""
SELECT user_agent, platform, os_device, browser_engine, browser, CAST(COUNT(*) AS BIGINT) AS requests,
       CAST(COUNT(DISTINCT ip) AS BIGINT) AS distinct_ips
FROM web_logs GROUP BY 1, 2, 3, 4, 5
""", web_logs=CLEAN_WEB_LOGS_SQL)

# Sessions: a request opens a session when it is the address's first or comes more than 30 minutes after the previous one.
SESSIONS_SQL = """
SELECT ip, MIN(timestamp) AS session_start, MAX(timestamp) AS session_end,
       CAST(date_diff('second', MIN(timestamp), MAX(timestamp)) AS BIGINT) AS duration_seconds,
       CAST(COUNT(*) AS BIGINT) AS requests, arg_min(path, (timestamp, path)) AS entry_path
FROM (
  SELECT *, SUM(new_session) OVER (PARTITION BY ip ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS session_no
  FROM (
    SELECT ip, timestamp, split_part(endpoint, '?', 1) AS path,
           CASE WHEN lag(timestamp) OVER (PARTITION BY ip ORDER BY timestamp) IS NULL
                  OR timestamp - lag(timestamp) OVER (PARTITION BY ip ORDER BY timestamp) > INTERVAL 30 MINUTE
                THEN 1 ELSE 0 END AS new_session
    FROM web_logs WHERE timestamp IS NOT NULL
  ) g
) s
GROUP BY ip, session_no
"""

SESSIONIZE_SQL = with_ctes("SELECT ip, session_start, session_end, duration_seconds, requests FROM sessions",
                           web_logs=CLEAN_WEB_LOGS_SQL, sessions=SESSIONS_SQL)

DAILY_SESSION_STATS_SQL = with_ctes("""
SELECT CAST(session_start AS DATE) AS day, CAST(COUNT(*) AS BIGINT) AS sessions, AVG(duration_seconds) AS avg_duration_seconds,
       AVG(requests) AS avg_requests, CAST(COUNT(*) FILTER (WHERE requests = 1) AS BIGINT) AS single_request,
       CAST(COUNT(DISTINCT ip) AS BIGINT) AS visitors
FROM sessions GROUP BY 1
""", web_logs=CLEAN_WEB_LOGS_SQL, sessions=SESSIONS_SQL)

SESSION_ENTRY_PAGES_SQL = with_ctes("""
SELECT entry_path, CAST(COUNT(*) AS BIGINT) AS sessions, AVG(requests) AS avg_requests FROM sessions GROUP BY 1
""", web_logs=CLEAN_WEB_LOGS_SQL, sessions=SESSIONS_SQL)

IP_SESSION_SUMMARY_SQL = with_ctes("""
SELECT s.ip, s.sessions, s.requests, s.longest_seconds, a.agents
FROM (SELECT ip, CAST(COUNT(*) AS BIGINT) AS sessions, CAST(SUM(requests) AS BIGINT) AS requests,
             MAX(duration_seconds) AS longest_seconds FROM sessions GROUP BY 1) s
JOIN (SELECT ip, CAST(COUNT(DISTINCT user_agent) AS BIGINT) AS agents FROM web_logs WHERE timestamp IS NOT NULL GROUP BY 1) a
  ON s.ip = a.ip
""", web_logs=CLEAN_WEB_LOGS_SQL, sessions=SESSIONS_SQL)

QUALITY_REPORT_WEB_LOGS_SQL = rf"""
WITH p AS (
  SELECT value, regexp_matches(value, '{_LINE}') AS kept,
         try_strptime(regexp_extract(value, '{_LINE}', 1), '%Y-%m-%d %H:%M:%S') AS ts,
         TRY_CAST(regexp_extract(value, '{_LINE}', 5) AS INTEGER) AS status,
         regexp_extract(value, '{_LINE}', 6) AS ua
  FROM web_log_lines
), n AS (SELECT COUNT(*) AS rows FROM p)
SELECT rule, CAST(violations AS BIGINT) AS violations, CAST((SELECT rows FROM n) AS BIGINT) AS rows FROM (
  SELECT 'malformed' AS rule, COUNT(*) FILTER (WHERE NOT kept) AS violations FROM p
  UNION ALL SELECT 'bad_timestamp', COUNT(*) FILTER (WHERE kept AND ts IS NULL) FROM p
  UNION ALL SELECT 'unknown_status', COUNT(*) FILTER (WHERE kept AND NOT (status BETWEEN 100 AND 599)) FROM p
  UNION ALL SELECT 'empty_user_agent', COUNT(*) FILTER (WHERE kept AND ua = '') FROM p
  UNION ALL SELECT 'repeated_line', COUNT(*) - COUNT(DISTINCT value) FROM p
) r
"""

QUARANTINE_LOG_LINES_SQL = rf"""
SELECT source_file, source_row, value,
       CASE WHEN NOT regexp_matches(value, '{_LINE}') THEN 'malformed' ELSE 'bad_timestamp' END AS reason
FROM web_log_lines
WHERE NOT regexp_matches(value, '{_LINE}')
   OR try_strptime(regexp_extract(value, '{_LINE}', 1), '%Y-%m-%d %H:%M:%S') IS NULL
"""

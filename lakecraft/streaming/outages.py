"""Alerts for site paths that fail, kept right while log files stream in late or out of order.

An outage is a run of server errors on one path, ended by the next request that succeeds. Runs are kept per path and hour. Each
micro-batch computes anew only the hours that it brings requests for, and outages are read by joining the runs of neighbouring hours,
so a late line can lengthen, split or withdraw an outage. Alerts are logged once per outage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecraft.functions.text import url_path
from lakecraft.operators.sessions import time_bucket
from lakecraft.plans.sqlref import with_ctes
from lakecraft.streaming.versioned import NEVER, append_version, path_exists, read_latest
from lakecraft.streaming.weblog_stream import WEB_SCHEMA, WebStreamPaths, read_requests

#: Server errors in a row that make an outage.
LEAST_ERRORS = 3
HOURS_SCHEMA = ("path string, hour bigint, runs array<struct<run: bigint, error: boolean, times: array<timestamp>, last: timestamp, errors: bigint, "
                "recovered_at: timestamp>>, _version bigint")
ALERTS_SCHEMA = "path string, started_at timestamp, alerted_at timestamp, _version bigint"
OUTAGE_COLUMNS = ("path", "started_at", "alerted_at", "recovered_at", "errors")


def hourly_runs(web: DataFrame, least_errors: int = LEAST_ERRORS) -> DataFrame:
    """Per path and hour, the runs of errors that are or may become part of an outage.

    Those are long runs, and any run that touches the start or end of the hour. An hour that opens with other requests keeps the first of them as
    well, as it ends a run of the hour before. Requests of the same second are counted first, so a busy path gives at most 7,200 rows an hour.
    """
    failed = F.coalesce(F.col("status_category") == "Server Error", F.lit(False))
    seconds = (web.where("timestamp IS NOT NULL").groupBy(url_path("endpoint").alias("path"), time_bucket("timestamp").alias("hour"), "timestamp", failed.alias("error"))
               .agg(F.count(F.lit(1)).alias("n")))
    order = Window.partitionBy("path", "hour").orderBy("timestamp", "error")
    turns = F.when(F.lag("error").over(order) != F.col("error"), 1).otherwise(0)
    first_times = F.array_repeat("timestamp", F.least("n", F.lit(least_errors)).cast("int"))
    runs = (seconds.withColumn("turns", turns).withColumn("run", F.sum("turns").over(order)).groupBy("path", "hour", "run", "error")
            .agg(F.slice(F.array_sort(F.flatten(F.collect_list(first_times))), 1, least_errors).alias("times"),
                 F.max("timestamp").alias("last"), F.sum("n").alias("errors")))
    next_run = F.lead(F.get("times", F.lit(0))).over(Window.partitionBy("path", "hour").orderBy("run"))
    kept = (F.col("run") == 0) | F.col("error") & ((F.col("errors") >= least_errors) | F.col("recovered_at").isNull())
    run = F.struct("run", "error", "times", "last", "errors", "recovered_at")
    return runs.withColumn("recovered_at", next_run).where(kept).groupBy("path", "hour").agg(F.sort_array(F.collect_list(run)).alias("runs"))


def outages_of(hours: DataFrame, least_errors: int = LEAST_ERRORS) -> DataFrame:
    """Outages from the runs of :func:`hourly_runs`: when each started, was due for an alert, had its last error and was over, and its errors."""
    runs = hours.select("path", "hour", F.inline("runs"))
    order = Window.partitionBy("path").orderBy("hour", "run")
    open_end = F.col("error") & F.col("recovered_at").isNull()
    goes_on = F.col("error") & (F.col("run") == 0) & F.coalesce(F.lag(open_end).over(order), F.lit(False))
    # After a run with an open end comes the next hour of the path: either more errors or the request that ends the outage.
    over_at = F.coalesce("recovered_at", F.when(~F.lead("error").over(order), F.lead(F.get("times", F.lit(0))).over(order)))
    joined = (runs.withColumns({"opens": F.when(goes_on, 0).otherwise(1), "over_at": over_at})
              .withColumn("outage", F.sum("opens").over(order)).where("error"))
    times = F.array_sort(F.flatten(F.collect_list("times")))
    return (joined.groupBy("path", "outage").agg(times.alias("times"), F.max("last").alias("last_error_at"), F.max("over_at").alias("recovered_at"), F.sum("errors").alias("errors"))
            .where(F.col("errors") >= least_errors)
            .select("path", F.get("times", F.lit(0)).alias("started_at"), F.get("times", F.lit(least_errors - 1)).alias("alerted_at"), "recovered_at", "errors", "last_error_at"))


def without_alert(outages: DataFrame, alerts: DataFrame) -> DataFrame:
    """Outages in whose time no alert was raised; so one keeps its alert when late lines move its start or end.

    Outages of a path never overlap, so an alert can only belong to the last one that started before it. Both are
    sorted by time once, instead of comparing every outage of a path with all its alerts.
    """
    starts = outages.select("path", F.col("started_at").alias("at"), F.lit(False).alias("raised"), F.struct("started_at", "alerted_at", "last_error_at").alias("outage"))
    marks = starts.unionByName(alerts.select("path", F.col("alerted_at").alias("at"), F.lit(True).alias("raised")), allowMissingColumns=True)
    latest = F.last("outage", ignorenulls=True).over(Window.partitionBy("path").orderBy("at", "raised"))
    known = F.bool_or(F.col("raised") & (F.col("at") <= F.col("outage.last_error_at")))
    return (marks.withColumn("outage", latest).where("outage IS NOT NULL").groupBy("path", "outage").agg(known.alias("known"))
            .where("NOT known").select("path", "outage.started_at", "outage.alerted_at"))


class OutageStream:
    """Follows the requests that a :class:`WebLogStream` commits, and keeps runs and alerts in ``folder``."""

    def __init__(self, spark: SparkSession, paths: WebStreamPaths, folder: str, least_errors: int = LEAST_ERRORS, files_per_batch: int | None = None):
        self.spark, self.paths, self.folder, self.least_errors, self.files_per_batch = spark, paths, folder, least_errors, files_per_batch

    def run_available(self) -> None:
        """Take in every request committed since the last run, and raise alerts for outages that have none yet."""
        reader = self.spark.readStream.schema(WEB_SCHEMA).option("maxFileAge", NEVER)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        query = (reader.parquet(self.paths.requests).writeStream.foreachBatch(self._follow)
                 .option("checkpointLocation", f"{self.paths.checkpoint}/outages").trigger(availableNow=True).start())
        query.awaitTermination()

    def _follow(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        touched = (batch.where("timestamp IS NOT NULL").select(url_path("endpoint").alias("path"), time_bucket("timestamp").alias("hour"), "date")
                   .distinct().persist())
        try:
            dates = [row.date for row in touched.select("date").distinct().collect()]
            if not dates:
                return
            requests = (read_requests(spark, self.paths).where(F.col("date").isin(dates))
                        .withColumns({"path": url_path("endpoint"), "hour": time_bucket("timestamp")})
                        .join(touched, ["path", "hour"], "left_semi"))
            append_version(hourly_runs(requests.drop("path", "hour"), self.least_errors), f"{self.folder}/hours", batch_id)
            hours = self._hours(spark).join(touched, "path", "left_semi")
            raised = self.alerts(spark).join(touched, "path", "left_semi")
            append_version(without_alert(outages_of(hours, self.least_errors), raised), f"{self.folder}/alerts", batch_id)
        finally:
            touched.unpersist()

    def _hours(self, spark: SparkSession) -> DataFrame:
        return read_latest(spark, f"{self.folder}/hours", ["path", "hour"], HOURS_SCHEMA)

    def alerts(self, spark: SparkSession | None = None) -> DataFrame:
        """The log of alerts as they were raised."""
        spark, log = spark or self.spark, f"{self.folder}/alerts"
        return (spark.read.schema(ALERTS_SCHEMA).parquet(log) if path_exists(spark, log) else spark.createDataFrame([], ALERTS_SCHEMA)).drop("_version")

    def outages(self) -> DataFrame:
        """All outages by the requests seen so far, late ones included."""
        return outages_of(self._hours(self.spark), self.least_errors).select(*OUTAGE_COLUMNS)


# ---------------------------------------------------------------- reference SQL (DuckDB)

def outages_sql(**requests: str) -> str:
    """Outages of the parsed requests that the last of the given expressions, named ``requests``, holds."""
    return with_ctes("""
SELECT path, MIN(timestamp) AS started_at, list_sort(list(timestamp))[3] AS alerted_at,
       (SELECT MIN(o.timestamp) FROM numbered o WHERE o.path = n.path AND NOT o.error AND o.earlier = n.earlier + 1) AS recovered_at, CAST(COUNT(*) AS BIGINT) AS errors
FROM numbered n WHERE error GROUP BY path, earlier HAVING COUNT(*) >= 3
""", **requests, numbered="""
SELECT path, timestamp, error, CAST(COUNT(*) FILTER (WHERE NOT error) OVER (PARTITION BY path ORDER BY timestamp, error, k ROWS UNBOUNDED PRECEDING) AS BIGINT) AS earlier
FROM (SELECT split_part(endpoint, '?', 1) AS path, timestamp, status_category = 'Server Error' AS error, row_number() OVER () AS k FROM requests WHERE timestamp IS NOT NULL) r
""")

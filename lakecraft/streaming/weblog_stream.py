"""Streaming load of web-log text files and a live five-minute traffic monitor.

Two streaming queries share the landing folder's progress:

* ``requests``: each newly landed ``.txt`` file is parsed exactly as the batch pipeline does and
  appended through Spark's file sink, whose commit log makes every file count exactly once, even
  after a restart or a replayed batch;
* ``windows``: reads the committed requests as a stream and, per micro-batch, recomputes the
  five-minute windows the batch touches from the whole requests table (distinct addresses stay
  exact, late lines land in their own window), appending them as a new version.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecraft.functions.timestamps import floor_to_minutes
from lakecraft.lake.tables import register_table
from lakecraft.plans.weblogs import WEB_COLUMNS, parse_log_lines
from lakecraft.streaming.versioned import NEVER, append_version, read_latest

WINDOW_MINUTES = 5
#: Bytes of log files that one micro-batch parses, so that a long backlog takes more batches, not larger tasks.
BATCH_BYTES = 1 << 30
WEB_SCHEMA = ("timestamp timestamp, ip string, action string, endpoint string, status int, user_agent string, "
              "platform string, os_device string, browser_engine string, browser string, date string, hour string, "
              "status_category string")
WINDOW_COLUMNS = ("window_start", "requests", "errors", "distinct_ips")


@dataclass
class WebStreamPaths:
    landing: str          # folder the log files land in
    requests: str         # parsed requests (file sink output)
    windows: str          # versioned five-minute windows
    checkpoint: str       # parent of both queries' checkpoints
    table: str | None = None  # catalog name of the requests table, if it should have one


class WebLogStream:
    def __init__(self, spark: SparkSession, paths: WebStreamPaths, file_glob: str = "weblog-*.txt", files_per_batch: int | None = None,
                 bytes_per_batch: int = BATCH_BYTES):
        self.spark = spark
        self.paths = paths
        self.file_glob = file_glob
        self.files_per_batch = files_per_batch
        self.bytes_per_batch = bytes_per_batch

    def run_requests(self) -> None:
        """Parse every newly landed log file once and append its requests."""
        reader = self.spark.readStream.format("text").option("pathGlobFilter", self.file_glob).option("maxFileAge", NEVER)
        # Spark takes only one of the two limits.
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", self.bytes_per_batch)
        lines = reader.load(self.paths.landing)
        # Rows are grouped by request date so each batch writes few files per date partition; a busy date's rows are split.
        parsed = parse_log_lines(lines).hint("rebalance", "date")
        query = (parsed.writeStream.format("parquet").option("path", self.paths.requests).partitionBy("date")
                 .option("checkpointLocation", f"{self.paths.checkpoint}/requests")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        if self.paths.table:
            schema = self.spark.createDataFrame([], WEB_SCHEMA).schema
            register_table(self.spark, self.paths.table, self.paths.requests, partition_by=("date",), schema=schema)

    def run_windows(self) -> None:
        """Bring the five-minute windows up to date with the committed requests."""
        reader = self.spark.readStream.schema(WEB_SCHEMA).option("maxFileAge", NEVER)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        committed = reader.parquet(self.paths.requests)
        query = (committed.writeStream.foreachBatch(self._refresh_windows)
                 .option("checkpointLocation", f"{self.paths.checkpoint}/windows")
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def run_available(self) -> None:
        self.run_requests()
        self.run_windows()

    def _refresh_windows(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        touched = (batch.filter(F.col("timestamp").isNotNull())
                   .select(floor_to_minutes("timestamp", WINDOW_MINUTES).alias("window_start"), "date").distinct().persist())
        try:
            dates = [r["date"] for r in touched.select("date").distinct().collect()]
            if not dates:
                return
            table = (read_requests(spark, self.paths).filter(F.col("date").isin(dates))
                     .withColumn("window_start", floor_to_minutes("timestamp", WINDOW_MINUTES)))
            scoped = table.join(touched.select("window_start").distinct(), "window_start", "left_semi")
            windows = request_windows(scoped)
            append_version(windows, self.paths.windows, batch_id)
        finally:
            touched.unpersist()


def request_windows(requests: DataFrame) -> DataFrame:
    """Requests, errors and distinct addresses per five-minute window of event time."""
    timed = requests.filter(F.col("timestamp").isNotNull())
    if "window_start" not in timed.columns:
        timed = timed.withColumn("window_start", floor_to_minutes("timestamp", WINDOW_MINUTES))
    return timed.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status_category").isin("Client Error", "Server Error")).alias("errors"),
        F.count_distinct("ip").alias("distinct_ips"))


def read_requests(spark: SparkSession, paths: WebStreamPaths) -> DataFrame:
    """Committed requests (the file sink's log excludes files of unfinished batches)."""
    return spark.read.schema(WEB_SCHEMA).parquet(paths.requests).select(*WEB_COLUMNS)


def read_windows(spark: SparkSession, paths: WebStreamPaths) -> DataFrame:
    schema = "window_start timestamp, requests bigint, errors bigint, distinct_ips bigint, _version bigint"
    return read_latest(spark, paths.windows, ["window_start"], schema).select(*WINDOW_COLUMNS)

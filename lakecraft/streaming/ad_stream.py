"""Streaming load of ad-server CSV files: append unseen events and keep hourly campaign counters.

Per micro-batch (all files landed since the last one, unless capped):

1. the rows are cleaned as in the batch pipeline, keeping the earliest copy of each
   ``(ad_id, timestamp)`` in the batch (lowest ``source_row`` within a file);
2. keys already in the events table are removed with an anti-join that reads only the event-date
   partitions the batch touches, and the rest is appended (a replayed batch appends nothing);
3. the hourly counters of every (campaign, hour) the batch touches are recomputed from the events
   table and appended as version ``batch_id``; late rows land in their own hour;
4. the batch's row counts, including late rows (older than the newest row of any earlier file), go
   to a progress log.

Files are ordered by their first arrival where the caller knows it. The folder only shows when a file was
last written, which a re-delivery moves forward.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecraft.functions.timestamps import utc_date, utc_hour_start
from lakecraft.operators.cleaning import drop_incomplete
from lakecraft.operators.dedup import dedup_by_key
from lakecraft.plans.ads import AD_COLUMNS, AD_KEY, AD_REQUIRED, finish_ad_rows, kpi_aggregates, parse_ad_fields
from lakecraft.sources.files import CSV_OPTIONS
from lakecraft.sources.schemas import RAW_AD_EVENTS
from lakecraft.streaming.versioned import NEVER, append_version, path_exists, read_latest

HOURLY_COLUMNS = ("campaignID", "window_start", "impressions", "clicks", "conversions", "spend")
EVENTS_SCHEMA = ("ad_id string, campaignID string, event_type string, timestamp timestamp, cost double, device_type string, car_name string, "
                 "country string, source_file string, source_row bigint, impression int, click int, conversion int, event_date date")
PROGRESS_SCHEMA = "batch_id bigint, rows_in bigint, rows_appended bigint, late_rows bigint, max_event_time timestamp"


@dataclass
class AdStreamPaths:
    landing: str        # folder the ad CSV files land in
    events: str         # events table, partitioned by event_date
    hourly: str         # versioned hourly counters
    progress: str       # per-batch counts
    checkpoint: str     # streaming checkpoint


class AdEventStream:
    """Appends ad files as they land; ``run_available`` processes every file landed so far.

    ``files_per_batch`` caps the files of one micro-batch (no cap by default). Within a batch the
    earliest-arrived copy of a key wins, so any cap gives the same table. ``arrivals`` has a row
    per file: ``file_name`` and ``first_arrival``; files without one count from their modification time.
    """

    def __init__(self, spark: SparkSession, paths: AdStreamPaths, file_glob: str = "ads-*.csv", files_per_batch: int | None = None,
                 arrivals: DataFrame | None = None):
        self.arrivals = arrivals
        self.spark = spark
        self.paths = paths
        self.file_glob = file_glob
        self.files_per_batch = files_per_batch

    def source(self) -> DataFrame:
        reader = (self.spark.readStream.format("csv").schema(RAW_AD_EVENTS).options(**CSV_OPTIONS)
                  .option("pathGlobFilter", self.file_glob).option("maxFileAge", NEVER))
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.load(self.paths.landing).withColumns({"_arrival": F.col("_metadata.file_modification_time"), "_file": F.col("_metadata.file_name")})

    def run_available(self) -> None:
        query = (self.source().writeStream.foreachBatch(self._process_batch)
                 .option("checkpointLocation", self.paths.checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()

    # -- one micro-batch ------------------------------------------------------------------

    def _process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.arrivals is not None:
            known = self.arrivals.select(F.col("file_name").alias("_known"), "first_arrival")
            batch = (batch.join(known, F.col("_file") == F.col("_known"), "left")
                     .withColumn("_arrival", F.coalesce("first_arrival", "_arrival")).drop("_known", "first_arrival"))
        parsed = parse_ad_fields(drop_incomplete(batch, AD_REQUIRED))
        first = dedup_by_key(parsed, AD_KEY, ["_arrival", "_file", "source_row"])
        self._write_batch(spark, first, batch_id)

    def _write_batch(self, spark: SparkSession, first: DataFrame, batch_id: int) -> None:
        first = first.persist()
        clean = finish_ad_rows(first).withColumn("event_date", utc_date("timestamp"))
        try:
            late = self._late_rows(spark, first, batch_id)
            days = [r["event_date"] for r in clean.select("event_date").distinct().collect()]
            new_rows = self._unseen(spark, clean, days).persist()
            appended = new_rows.count()
            new_rows.hint("rebalance", "event_date").write.mode("append").partitionBy("event_date").parquet(self.paths.events)
            new_rows.unpersist()
            self._refresh_hours(spark, clean, days, batch_id)
            self._record_progress(clean, batch_id, appended, late)
        finally:
            first.unpersist()

    def _existing(self, spark: SparkSession, days) -> DataFrame | None:
        if not path_exists(spark, self.paths.events):
            return None
        # Declared columns, because a table of files without usable rows has no file to read them from.
        table = spark.read.schema(EVENTS_SCHEMA).parquet(self.paths.events)
        known = [d for d in days if d is not None]
        cond = F.col("event_date").isin(known) if known else F.lit(False)
        if None in days:
            cond = cond | F.col("event_date").isNull()
        return table.filter(cond).select("ad_id", "timestamp", "event_date")

    def _unseen(self, spark: SparkSession, clean: DataFrame, days) -> DataFrame:
        existing = self._existing(spark, days)
        if existing is None:
            return clean
        cond = ((clean["ad_id"] == existing["ad_id"]) & clean["timestamp"].eqNullSafe(existing["timestamp"])
                & clean["event_date"].eqNullSafe(existing["event_date"]))
        return clean.join(existing, cond, "left_anti")

    def _refresh_hours(self, spark: SparkSession, clean: DataFrame, days, batch_id: int) -> None:
        touched = (clean.filter(F.col("timestamp").isNotNull())
                   .select("campaignID", utc_hour_start("timestamp").alias("window_start")).distinct())
        if not path_exists(spark, self.paths.events):
            return
        rows = (spark.read.schema(EVENTS_SCHEMA).parquet(self.paths.events).filter(F.col("timestamp").isNotNull())
                .filter(F.col("event_date").isin([d for d in days if d is not None]))
                .withColumn("window_start", utc_hour_start("timestamp")))
        append_version(hourly_counters(rows, touched).select(*HOURLY_COLUMNS), self.paths.hourly, batch_id)

    def _late_rows(self, spark: SparkSession, first: DataFrame, batch_id: int) -> int:
        """Rows older than the newest row of all files that arrived before theirs, in this batch or an earlier one."""
        before = None
        if path_exists(spark, self.paths.progress):
            before = (spark.read.schema(PROGRESS_SCHEMA + ", _version bigint").parquet(self.paths.progress)
                      .filter(F.col("batch_id") < batch_id).agg(F.max("max_event_time")).first()[0])
        # One row per file of the batch; the running maximum goes over these, not over events.
        file = ["_arrival", "_file"]
        newest = first.groupBy(*file).agg(F.max("timestamp").alias("newest"))
        earlier = Window.orderBy(*file).rowsBetween(Window.unboundedPreceding, -1)
        seen = newest.select(*file, F.greatest(F.max("newest").over(earlier), F.lit(before).cast("timestamp")).alias("seen"))
        return first.join(seen, file).filter(F.col("timestamp") < F.col("seen")).count()

    def _record_progress(self, clean: DataFrame, batch_id: int, appended: int, late: int) -> None:
        stats = clean.agg(F.count(F.lit(1)).alias("rows_in"), F.max("timestamp").alias("max_event_time"))
        out = stats.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "rows_in", F.lit(appended).cast("bigint").alias("rows_appended"),
                           F.lit(late).cast("bigint").alias("late_rows"), "max_event_time")
        append_version(out, self.paths.progress, batch_id)


def hourly_counters(rows: DataFrame, touched: DataFrame) -> DataFrame:
    """Counters of the ``touched`` campaigns and hours; events are added up first, so that the join sorts hours, not events."""
    return rows.groupBy("campaignID", "window_start").agg(*kpi_aggregates()).join(touched, ["campaignID", "window_start"], "left_semi")


def read_events(spark: SparkSession, paths: AdStreamPaths) -> DataFrame:
    """The appended events, columns as the batch pipeline publishes them."""
    if not path_exists(spark, paths.events):
        return spark.createDataFrame([], EVENTS_SCHEMA).select(*AD_COLUMNS)
    return spark.read.schema(EVENTS_SCHEMA).parquet(paths.events).select(*AD_COLUMNS)


def read_hourly(spark: SparkSession, paths: AdStreamPaths) -> DataFrame:
    """Current hourly counters per campaign: the latest recomputation of every window."""
    schema = ("campaignID string, window_start timestamp, impressions bigint, clicks bigint, conversions bigint, "
              "spend double, _version bigint")
    return read_latest(spark, paths.hourly, ["campaignID", "window_start"], schema).select(*HOURLY_COLUMNS)


def read_progress(spark: SparkSession, paths: AdStreamPaths) -> DataFrame:
    return read_latest(spark, paths.progress, ["batch_id"], PROGRESS_SCHEMA + ", _version bigint")

"""Append-only result tables whose readers take the latest version of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecraft.operators.dedup import dedup_by_key


# File age for streams that must not forget a file: by default a stream skips files that land with a time more
# than a week behind the newest, and reads re-delivered ones again after a week.
NEVER = "36500d"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def append_version(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Append ``df`` tagged with ``_version = batch_id``."""
    writer = df.withColumn("_version", F.lit(batch_id).cast("bigint")).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], schema: str | None = None) -> DataFrame:
    """The latest version of every key; rows of one version are identical copies when replayed."""
    if schema and not path_exists(spark, path):
        return spark.createDataFrame([], schema).drop("_version")
    reader = spark.read.schema(schema) if schema else spark.read
    df = reader.parquet(path)
    return dedup_by_key(df, list(keys), ["_version"], latest=True).drop("_version")

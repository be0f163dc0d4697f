"""Combining loads of one feed whose columns changed over time.

Each load is stored as its own Parquet folder below one table folder. Reading the folder with
Parquet schema merging gives one table: a column missing from a load reads as NULL for its rows,
and a column whose type differs between loads is rejected (Spark refuses to merge the types).
``evolve_schema`` in :mod:`lakecraft.lake.tables` does the same for DataFrames in memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lakecraft.lake.tables import evolve_schema


def write_load(df: DataFrame, table_dir: str, load_name: str) -> str:
    """Store one load below ``table_dir`` as ``load=<load_name>``; returns its folder."""
    path = f"{table_dir.rstrip('/')}/load={load_name}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_evolved(spark: SparkSession, table_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """All loads below ``table_dir`` as one table with the union of their columns."""
    df = spark.read.option("mergeSchema", "true").parquet(table_dir)
    return df.select(*columns) if columns else df


def combine_loads(*loads: DataFrame) -> DataFrame:
    """Union in-memory loads by column name; missing columns are NULL, conflicting types raise."""
    return evolve_schema(*loads)

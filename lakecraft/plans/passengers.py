"""Passenger example flow: keep the numeric columns, fill gaps with upper medians, export CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakecraft.lake.tables import csv_export, new_version_path
from lakecraft.operators.cleaning import select_columns
from lakecraft.operators.median import column_upper_medians, impute_median
from lakecraft.sources.files import csv_scan, raw_table

PASSENGER_COLUMNS = ("Age", "Fare", "Parch", "Pclass", "SibSp", "Survived")
CLEAN_PASSENGERS_SCHEMA = "Age double, Fare double, Parch int, Pclass int, SibSp int, Survived int"


def clean_passengers(raw: DataFrame, cols=PASSENGER_COLUMNS) -> DataFrame:
    """The numeric columns in order, each NULL or NaN replaced by the column's upper median."""
    return impute_median(select_columns(raw, cols), cols)


def export_clean_passengers(raw: DataFrame, target: str) -> DataFrame:
    """Clean ``raw``, write it as CSV with a header to ``target`` and return the CSV read back."""
    clean = clean_passengers(raw)
    csv_export(clean, target)
    return csv_scan(raw.sparkSession, target, schema=CLEAN_PASSENGERS_SCHEMA)


def export_clean_passengers_job(spark: SparkSession, tables: str) -> DataFrame:
    """Export to a new folder below the lake's ``exports`` area and return the exported rows."""
    target = new_version_path(spark, "exports.clean_passengers")
    return export_clean_passengers(raw_table(spark, tables, "passenger_list"), target)


def passenger_medians_job(spark: SparkSession, tables: str) -> DataFrame:
    return column_upper_medians(raw_table(spark, tables, "passenger_list"), PASSENGER_COLUMNS)


def _median_sql(c: str) -> str:
    present = f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if c in ("Age", "Fare") else "")
    return f"(SELECT list_sort(list({c}))[COUNT({c}) // 2 + 1] FROM passenger_list WHERE {present})"


EXPORT_CLEAN_PASSENGERS_SQL = "SELECT " + ", ".join(
    f"COALESCE({'CASE WHEN isnan(' + c + ') THEN NULL ELSE ' + c + ' END' if c in ('Age', 'Fare') else c}, {_median_sql(c)}) AS {c}"
    for c in PASSENGER_COLUMNS) + " FROM passenger_list"

PASSENGER_MEDIANS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST((SELECT COUNT(*) FROM passenger_list WHERE {c} IS NOT NULL"
    f"{' AND NOT isnan(' + c + ')' if c in ('Age', 'Fare') else ''}) AS BIGINT) AS present, "
    f"CAST((SELECT COUNT(*) FROM passenger_list WHERE {c} IS NULL"
    f"{' OR isnan(' + c + ')' if c in ('Age', 'Fare') else ''}) AS BIGINT) AS missing, "
    f"CAST({_median_sql(c)} AS DOUBLE) AS fill_value"
    for c in PASSENGER_COLUMNS)

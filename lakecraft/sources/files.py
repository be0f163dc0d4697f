"""File readers: CSV, text lines, JSON, and Parquet extracts of the raw feeds.

Every reader accepts a declared schema; inference costs an extra pass over the input and
turns values such as ``00123`` into numbers, so production loads pass the schema.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Schema = StructType | str

# CSV conventions of the feeds: header row, RFC 4180 quoting (a quote inside a value is doubled),
# an unquoted empty field is NULL and a quoted empty field ("") is the empty string. The NUL
# character never occurs in the text, so as ``nullValue`` it keeps the empty string distinct.
CSV_OPTIONS = {"header": "true", "escape": '"', "nullValue": "\u0000", "multiLine": "false"}

from lakecraft.sources.schemas import RAW_SCHEMAS


def csv_scan(spark: SparkSession, uri: str | list[str], schema: Schema | None = None, null_value: str | None = None, mode: str = "PERMISSIVE") -> DataFrame:
    """Read CSV with a header row; types from ``schema`` or, without one, inferred. Mode FAILFAST raises on malformed rows."""
    reader = spark.read.options(**CSV_OPTIONS).option("mode", mode)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(uri)


def text_scan(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per line, in column ``value``."""
    return spark.read.text(path)


def json_scan(spark: SparkSession, path: str | list[str], schema: Schema | None = None, multiline: bool = True, mode: str = "PERMISSIVE") -> DataFrame:
    """Read a JSON document or array (``multiline``) or JSON Lines, with an optional schema.

    A multi-line document cannot be split, so each file is one task; JSON Lines splits freely.
    """
    reader = spark.read.option("multiLine", multiline).option("mode", mode)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def raw_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A raw feed stored as ``<folder>/<name>.parquet``, read with its declared schema."""
    schema = RAW_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def source_id(folder: str) -> str:
    """A short name of a folder of raw feeds, for tables that are kept per source."""
    return hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:10]

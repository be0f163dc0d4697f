"""Loading a landing folder: every file with its reader, every dataset with its cleaning.

The folder is listed in name order. The extension picks the reader (``.csv``, ``.db`` SQLite,
``.txt`` lines, ``.json`` array); any other ending is reported ``unsupported``. The prefix before
the first ``-`` (or the whole name without its ending) picks the dataset and so the cleaning recipe
and target table; an unknown one is loaded unchanged into a table of that name. Files are read with strict parsing and counted per file from the scan's file metadata. When a scan fails,
its files are split in halves until the broken ones are alone; these are reported ``failed`` without stopping
the others. All readable files of a dataset, whatever their formats, are then cleaned together and published
once. A dataset whose rows are all empty never replaces its table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecraft.lake.tables import guarded_write, list_dir
from lakecraft.plans.ads import clean_ad_events
from lakecraft.plans.social import clean_social_posts
from lakecraft.plans.transactions import clean_transactions
from lakecraft.plans.weblogs import clean_web_logs
from lakecraft.sources.files import csv_scan, json_scan, text_scan
from lakecraft.sources.schemas import RAW_AD_EVENTS, RAW_PASSENGERS, RAW_SOCIAL_POSTS, RAW_TRANSACTIONS
from lakecraft.sources.sqlite import sqlite_columns, sqlite_scan

READERS = (".csv", ".db", ".txt", ".json")
REPORT_SCHEMA = "file_name string, dataset string, status string, rows bigint, error string"


@dataclass(frozen=True)
class Recipe:
    table: str
    schema: str | None
    clean: Callable[[DataFrame], DataFrame]


def _unchanged(df: DataFrame) -> DataFrame:
    return df


# Dataset prefix -> target table, raw schema and cleaning.
RECIPES = {
    "ads": Recipe("ad_events", RAW_AD_EVENTS, clean_ad_events),
    "sales": Recipe("transactions", RAW_TRANSACTIONS, clean_transactions),
    "weblog": Recipe("web_logs", None, clean_web_logs),
    "social": Recipe("social_posts", RAW_SOCIAL_POSTS, clean_social_posts),
    "passengers": Recipe("passengers", RAW_PASSENGERS, _unchanged),
}


def extension(name: str) -> str:
    dot = name.rfind(".")
    return name[dot:].lower() if dot > 0 else ""


def dataset_of(name: str) -> str:
    return name[:len(name) - len(extension(name))].split("-", 1)[0]


def read_files(spark: SparkSession, paths: list[str], ext: str, schema: str | None, sqlite_table: str) -> DataFrame:
    """Read files of one kind; the result has a ``_file`` column naming each row's file.

    Without a ``schema`` columns and types are taken from the files, for SQLite from the first file's first table.
    """
    if ext == ".csv":
        df = csv_scan(spark, paths, schema, mode="FAILFAST")
    elif ext == ".json":
        df = json_scan(spark, paths, schema, mode="FAILFAST")
    elif ext == ".txt":
        df = text_scan(spark, paths)
    elif ext == ".db":
        if schema is None:
            sqlite_table, schema = sqlite_columns(_local(paths[0]))
        return sqlite_scan(spark, [_local(p) for p in paths], sqlite_table, f"{schema}, _file string", file_column="_file")
    else:
        raise ValueError(f"no reader for {ext}")
    return df.withColumn("_file", F.col("_metadata.file_path"))


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def ingest_folder(spark: SparkSession, folder: str, namespace: str = "lake", recipes: dict[str, Recipe] | None = None,
                  sqlite_table: str = "car_transactions") -> DataFrame:
    """Load, clean and publish every file of ``folder``; one report row per file."""
    recipes = recipes or RECIPES
    files = [p for p in list_dir(spark, folder) if not _name(p).startswith((".", "_"))]
    report: dict[str, tuple] = {}
    datasets: dict[str, dict[str, list[str]]] = {}
    for path in files:
        name = _name(path)
        ext = extension(name)
        if ext not in READERS:
            report[name] = (name, None, "unsupported", None, None)
            continue
        datasets.setdefault(dataset_of(name), {}).setdefault(ext, []).append(path)

    for dataset, kinds in sorted(datasets.items()):
        recipe = recipes.get(dataset, Recipe(dataset, None, _unchanged))
        counts, parts = {}, []
        for ext, paths in sorted(kinds.items()):
            read = lambda some, ext=ext: read_files(spark, some, ext, None if ext == ".txt" else recipe.schema, sqlite_table)
            found, errors = _counted(read, paths)
            counts |= found
            report |= {name: (name, dataset, "failed", None, error) for name, error in errors.items()}
            filled = [p for p in paths if counts.get(_name(p))]
            if filled:
                parts.append(read(filled).drop("_file"))
        outcome = {"status": "empty", "error": None}
        if parts:
            outcome = _publish(parts, recipe, namespace)
        for name, n in counts.items():
            if n == 0:
                report[name] = (name, dataset, "empty", 0, None)
            elif outcome["status"] == "failed":
                report[name] = (name, dataset, "failed", n, outcome["error"])
            else:
                report[name] = (name, dataset, "written", n, None)
    rows = [report[k] for k in sorted(report)]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def _publish(parts: list[DataFrame], recipe: Recipe, namespace: str) -> dict:
    """Clean and publish a dataset's files of all formats as one table."""
    try:
        raw = parts[0]
        for part in parts[1:]:
            raw = raw.unionByName(part, allowMissingColumns=True)
        return guarded_write(recipe.clean(raw), f"{namespace}.{recipe.table}")
    except Exception as exc:  # rows that cannot be combined or cleaned; other datasets keep loading
        return {"status": "failed", "rows": None, "error": f"{type(exc).__name__}: {exc}"}


def _counted(read: Callable[[list[str]], DataFrame], paths: list[str]) -> tuple[dict[str, int], dict[str, str]]:
    """Rows of each readable file and the message of each other one, by file name."""
    try:
        df = read(paths).withColumn("_name", F.substring_index("_file", "/", -1))
        found = {r["_name"]: r["n"] for r in df.groupBy("_name").agg(*_counting(df)).collect()}
        return {_name(p): found.get(_name(p), 0) for p in paths}, {}
    except Exception as exc:
        if len(paths) == 1:
            return {}, {_name(paths[0]): f"{type(exc).__name__}: {exc}"}
        half = len(paths) // 2
        (counts, errors), (more, others) = _counted(read, paths[:half]), _counted(read, paths[half:])
        return counts | more, errors | others


def _counting(df: DataFrame) -> list:
    """Row count, plus a hash over every data column so the reader parses (and, in strict mode,
    rejects) every field; a count alone would let the parser skip the fields."""
    data = [F.col(c) for c in df.columns if not c.startswith("_")]
    return [F.count(F.lit(1)).alias("n"), F.max(F.xxhash64(*data)).alias("_parsed")]

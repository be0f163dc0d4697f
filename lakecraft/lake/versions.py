"""Reading, restoring and comparing the committed versions of lake tables."""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakecraft.lake.tables import COMMIT_SCHEMA, commit_location, committed_table, latest_commit, new_version_path, record_commit, table_root


def table_commits(spark: SparkSession, name: str, since: str = "") -> list[Row]:
    """The records of all versions committed after version ``since``, oldest first; one small row per version."""
    folder = table_root(spark, name)
    if latest_commit(spark, folder) is None:
        return []
    return spark.read.schema(COMMIT_SCHEMA).json(f"{folder}/commits").where(F.col("version") > since).orderBy("version").collect()


def find_version(spark: SparkSession, name: str, label: str) -> Row:
    """The newest version that was published under the name or with the note ``label``."""
    found = [commit for commit in table_commits(spark, name) if label in (commit.version, commit.note)]
    if not found:
        raise LookupError(f"table {name} has no version {label!r}")
    return found[-1]


def read_commit(spark: SparkSession, name: str, commit: Row) -> DataFrame:
    schema = StructType.fromJson(json.loads(commit["columns"]))
    return spark.read.schema(schema).format(commit.format).load(commit_location(table_root(spark, name), commit)).select(*schema.names)


def read_version(spark: SparkSession, name: str, label: str) -> DataFrame:
    """A table as it was published; ``label`` as in :func:`find_version`."""
    return read_commit(spark, name, find_version(spark, name, label))


def restore_version(spark: SparkSession, name: str, label: str, note: str | None = None) -> str:
    """Make an earlier version the newest one, without copying its files, and return the name of the new version."""
    old, folder = find_version(spark, name, label), table_root(spark, name)
    version = new_version_path(spark, name).rsplit("/", 1)[-1]
    record_commit(spark, folder, (version, old.rows, old.format, old.partition_by, old["columns"], note, old.folder or old.version))
    committed_table(spark, name)
    return version


def version_changes(spark: SparkSession, name: str, since: str = "") -> DataFrame | None:
    """Per version after ``since``: its rows, and how many of them were ``added`` to and ``removed`` from the version before.

    Rows are compared in all columns (a missing column is NULL), and each repeat counts; the first version adds all its rows. Each version is read
    once, and 128 bits of hashes stand for a row in the shuffle. None if there is no version.
    """
    commits = table_commits(spark, name, since)
    if not commits:
        return None
    columns = sorted({c for commit in commits for c in StructType.fromJson(json.loads(commit["columns"])).names})

    def digests(at: int, commit: Row) -> DataFrame:
        df = read_commit(spark, name, commit)
        values = [F.col(c) if c in df.columns else F.lit(None) for c in columns]
        # Hashes skip NULLs, so where they are is hashed as well.
        row = [F.concat(*(F.isnull(v).cast("int").cast("string") for v in values)), *values]
        return df.select(F.lit(at).alias("at"), F.xxhash64(*row).alias("d0"), F.xxhash64(F.lit(1), *row).alias("d1"))

    rows = reduce(DataFrame.unionAll, (digests(at, commit) for at, commit in enumerate(commits))).groupBy("d0", "d1", "at").agg(F.count(F.lit(1)).alias("n"))
    # A row counts for its version and against the next one.
    both = F.inline(F.array(F.struct("at", "n"), F.struct((F.col("at") + 1).alias("at"), (-F.col("n")).alias("n"))))
    change = rows.select("d0", "d1", both).groupBy("d0", "d1", "at").agg(F.sum("n").alias("n"))
    totals = change.groupBy("at").agg(*(F.sum(F.greatest(n, F.lit(0))).alias(c) for c, n in (("added", F.col("n")), ("removed", -F.col("n")))))
    listed = spark.createDataFrame([(at, c.version, c.note, c.rows) for at, c in enumerate(commits)], "at int, version string, note string, rows bigint")
    return listed.join(totals, "at").select("version", "note", "rows", "added", "removed")

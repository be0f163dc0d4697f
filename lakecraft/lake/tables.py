"""Publishing and reading lake tables on the session catalog.

A table ``<namespace>.<name>`` keeps its loads under ``<root>/<namespace>.db/<name>/``; each
publish writes a new version folder ``v-<UTC time>-<id>``, records it as committed and then points
the catalog entry at it. The new rows are therefore computed once, an empty or failed result leaves the previous
version in place, and readers never see a half-written table. Old versions are left on storage
for audits; removing them is a separate maintenance decision.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakecraft.session import warehouse_dir

DEFAULT_NAMESPACE = "lake"
# Folder beside a table's versions that records each complete one.
COMMITS = "commits"
#: ``folder`` names the folder of an earlier version whose files a restored version reads; it is NULL where a version has its own.
COMMIT_SCHEMA = "version string, rows bigint, format string, partition_by array<string>, columns string, note string, folder string"


def split_name(name: str, namespace: str = DEFAULT_NAMESPACE) -> tuple[str, str]:
    parts = name.split(".")
    return (parts[0], parts[1]) if len(parts) == 2 else (namespace, parts[-1])


def table_root(spark: SparkSession, name: str, root: str | None = None) -> str:
    ns, table = split_name(name)
    base = (root or warehouse_dir(spark)).rstrip("/")
    return f"{base}/{ns}.db/{table}"


def new_version_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{table_root(spark, name, root)}/v-{stamp}-{uuid.uuid4().hex[:8]}"


def _quote_ident(name: str) -> str:
    return ".".join("`" + p.replace("`", "``") + "`" for p in name.split("."))


def register_table(spark: SparkSession, name: str, location: str, fmt: str = "parquet",
                   partition_by: Sequence[str] = (), schema: StructType | None = None) -> None:
    """Point catalog entry ``name`` at existing files without copying them.

    An entry with the same columns is moved to the new files in one catalog change, so the name can be read
    at any time. New columns are added to the entry first, where they read as NULL until it is moved. Only where
    columns are gone or have other types is the old entry dropped; it is an external
    table, so dropping never deletes files. With ``schema`` the columns are declared
    (partition columns keep their types); without it they are read from the files.
    """
    ns, table = split_name(name)
    full = _quote_ident(f"{ns}.{table}")
    loc = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_ident(ns)}")
    # Partition columns come last in a data source table's declared columns.
    fields = None if schema is None else [f for f in schema.fields if f.name not in partition_by] + [schema[c] for c in partition_by]
    if spark.catalog.tableExists(f"{ns}.{table}"):
        kind = spark.sql(f"DESCRIBE TABLE EXTENDED {full}").filter(F.col("col_name") == "Type").collect()
        if kind and kind[0]["data_type"].upper() == "MANAGED":
            raise RuntimeError(f"{ns}.{table} is a managed table; refusing to drop it, as that deletes its files")
        columns = {(c.name, c.dataType, c.isPartition) for c in spark.catalog.listColumns(f"{ns}.{table}")}
        wanted = {(f.name, f.dataType.simpleString(), f.name in partition_by): f for f in fields or ()}
        if fields is not None and columns <= set(wanted) and all(partition in columns for partition in wanted if partition[2]):
            added = [f"{_quote_ident(f.name)} {f.dataType.simpleString()}" for key, f in wanted.items() if key not in columns]
            if added:
                spark.sql(f"ALTER TABLE {full} ADD COLUMNS ({', '.join(added)})")
            spark.sql(f"ALTER TABLE {full} SET LOCATION '{loc}'")
            spark.catalog.refreshTable(f"{ns}.{table}")
            return
        spark.sql(f"DROP TABLE {full}")
    cols = "" if fields is None else " (" + ", ".join(f"{_quote_ident(f.name)} {f.dataType.simpleString()}" for f in fields) + ")"
    parts = f" PARTITIONED BY ({', '.join(_quote_ident(c) for c in partition_by)})" if partition_by else ""
    # Partitions are found in the folder, not listed in the catalog, so that one change moves them all.
    listed = spark.conf.get("spark.sql.hive.manageFilesourcePartitions")
    spark.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
    try:
        spark.sql(f"CREATE TABLE {full}{cols} USING {fmt}{parts} LOCATION '{loc}'")
    finally:
        spark.conf.set("spark.sql.hive.manageFilesourcePartitions", listed)


def replace_table(df: DataFrame, name: str, partition_by: Sequence[str] = (), fmt: str = "parquet",
                  root: str | None = None, note: str | None = None) -> int:
    """Write ``df`` as the new version of table ``name`` and return the rows written.

    An empty result is not published: the previous version stays current and 0 is returned. ``note`` is recorded
    with the version, in the same step that makes it count.
    """
    spark = df.sparkSession
    path = new_version_path(spark, name, root)
    obs = Observation("published")
    if partition_by:
        # Group rows by partition value before writing, so each partition gets a few large files
        # instead of one small file per task; adaptive execution splits a hot value's rows.
        df = df.hint("rebalance", *partition_by)
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    rows = written_rows(spark, obs, "rows", path, df.schema, fmt)
    if rows > 0:
        record_commit(spark, table_root(spark, name, root), (path.rsplit("/", 1)[-1], rows, fmt, list(partition_by), df.schema.json(), note, None))
        register_table(spark, name, path, fmt, partition_by, df.schema)
    return rows


def written_rows(spark: SparkSession, obs: Observation, metric: str, path: str, schema: StructType,
                 fmt: str = "parquet") -> int:
    """Rows a write produced: from its observation, or, when an empty plan skipped the metric,
    from the written files (for Parquet a count reads only file footers)."""
    try:
        return int(obs.get[metric])
    except Exception:
        return spark.read.schema(schema).format(fmt).load(path).count()


def guarded_write(df: DataFrame, name: str, partition_by: Sequence[str] = (), fmt: str = "parquet",
                  root: str | None = None) -> dict:
    """Publish ``df`` as ``name`` and report ``{status, rows, error}`` instead of raising.

    status is ``written``, ``empty`` (nothing published, old table kept) or ``failed``.
    """
    try:
        rows = replace_table(df, name, partition_by, fmt, root)
    except Exception as exc:  # the failure is reported; other datasets keep loading
        return {"status": "failed", "rows": None, "error": f"{type(exc).__name__}: {exc}"}
    return {"status": "written" if rows > 0 else "empty", "rows": rows, "error": None}


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """A whole lake table by name; a missing table raises."""
    ns, table = split_name(name)
    return spark.table(f"{ns}.{table}")


def publish_and_read(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Publish ``df`` as ``name`` and return the table as read back through the catalog.

    When nothing was written (empty input) the empty cleaned frame itself is returned.
    """
    rows = replace_table(df, name, partition_by)
    if rows == 0:
        return df
    out = table_scan(df.sparkSession, name)
    return out.select(*df.columns)


def json_records(df: DataFrame) -> DataFrame:
    """One JSON object per row in column ``record``: every column, in order, NULLs as ``null``."""
    return df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                               {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}).alias("record"))


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write the records of :func:`json_records` as gzipped JSON lines text to the new folder ``path``.

    Every record repeats all column names, so plain text would take many times the size of the table.
    """
    json_records(df).write.mode("errorifexists").option("compression", "gzip").text(path)


def csv_export(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header row to the new folder ``path``.

    Exports go to a fresh folder per run (see :func:`new_version_path`) instead of deleting an
    earlier export in place; consumers read the newest folder.
    """
    df.write.mode("errorifexists").option("header", True).csv(path)


def evolve_schema(*dfs: DataFrame) -> DataFrame:
    """Union loads whose columns differ: missing columns read as NULL; a type conflict raises.

    Columns keep the order of first appearance. Conflicting types are rejected explicitly
    rather than widened, so a feed that changes a column's type is noticed.
    """
    if not dfs:
        raise ValueError("nothing to combine")
    seen: dict[str, str] = {}
    for d in dfs:
        for f in d.schema.fields:
            t = f.dataType.simpleString()
            if f.name in seen and seen[f.name] != t:
                raise TypeError(f"column {f.name!r} is {seen[f.name]} in one load and {t} in another")
            seen.setdefault(f.name, t)
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out.select(*seen.keys())


def latest_commit(spark: SparkSession, table_dir: str) -> Row | None:
    """The newest committed version below a table folder; versions of empty or broken publishes never count."""
    if not any(p.rstrip("/").endswith(f"/{COMMITS}") for p in list_dir(spark, table_dir)):
        return None
    return spark.read.schema(COMMIT_SCHEMA).json(f"{table_dir}/{COMMITS}").orderBy(F.desc("version")).first()


def record_commit(spark: SparkSession, table_dir: str, commit: tuple) -> None:
    """Make a complete version count, in one step."""
    spark.createDataFrame([commit], COMMIT_SCHEMA).coalesce(1).write.mode("append").json(f"{table_dir}/{COMMITS}")


def commit_location(table_dir: str, commit: Row) -> str:
    """The folder that holds the files of a committed version."""
    return f"{table_dir}/{commit.folder or commit.version}"


def committed_notes(spark: SparkSession, name: str) -> DataFrame:
    """The notes of all committed versions of a table, in column ``note``."""
    folder = table_root(spark, name)
    if latest_commit(spark, folder) is None:
        return spark.createDataFrame([], "note string")
    return spark.read.schema(COMMIT_SCHEMA).json(f"{folder}/{COMMITS}").select("note").dropna()


def committed_table(spark: SparkSession, name: str) -> tuple[Row | None, DataFrame | None]:
    """The newest committed version of a table with its record, both None if there is none.

    The catalog entry is moved to it as well, in case its writer stopped just before that.
    """
    folder = table_root(spark, name)
    commit = latest_commit(spark, folder)
    if commit is None:
        return None, None
    location, schema = commit_location(folder, commit), StructType.fromJson(json.loads(commit["columns"]))
    register_table(spark, name, location, commit.format, commit.partition_by, schema)
    return commit, spark.read.schema(schema).format(commit.format).load(location)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Paths of the entries directly below ``path`` on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(str(st.getPath().toString()) for st in fs.listStatus(hpath))


def attach_warehouse(spark: SparkSession, location: str, namespace: str = DEFAULT_NAMESPACE,
                     tables: Sequence[str] | None = None) -> list[str]:
    """Register the newest committed version of every table under ``<location>/<namespace>.db`` by name.

    Old registrations of those names are dropped (never their files). Returns the names.
    """
    base = f"{location.rstrip('/')}/{namespace}.db"
    done = []
    for table_dir in list_dir(spark, base):
        name = table_dir.rstrip("/").rsplit("/", 1)[-1]
        if tables is not None and name not in tables:
            continue
        commit = latest_commit(spark, table_dir)
        if commit is None:
            continue
        register_table(spark, f"{namespace}.{name}", commit_location(table_dir, commit), commit.format, commit.partition_by,
                       StructType.fromJson(json.loads(commit["columns"])))
        done.append(name)
    return done


def catalog_listing(spark: SparkSession, namespace: str = DEFAULT_NAMESPACE) -> dict[str, DataFrame]:
    """Catalogs, namespaces and the tables of ``namespace``; the session's current namespace is left alone."""
    return {"catalogs": spark.sql("SHOW CATALOGS"), "namespaces": spark.sql("SHOW NAMESPACES"),
            "tables": spark.sql(f"SHOW TABLES IN {_quote_ident(namespace)}")}


def sql_query(spark: SparkSession, sql: str) -> DataFrame:
    """Ad hoc SQL over lake tables, for example ``SELECT car_name, country FROM lake.ad_events``."""
    return spark.sql(sql)

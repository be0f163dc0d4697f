"""Partitioned reads of SQLite tables through a Python data source.

Files are dealt to tasks by their size, small ones together. Only files larger than a task's share are opened for planning, to
cut them into ``rowid`` ranges at ids that exist; so the number of ranges follows a file's size, however far apart its ids lie.
Each task opens its files itself and returns Arrow batches; no rows pass through the driver.
Every file must be readable at the same path from every executor. Tables without a ``rowid``
(views, ``WITHOUT ROWID`` tables) are read whole in one partition per file.
"""

from __future__ import annotations

import os
import sqlite3
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Bytes of files for one task, and rows of one Arrow batch. Rows take several times their file's bytes where a task sorts them.
TASK_BYTES, BATCH_ROWS = 32 << 20, 10_000
#: Bits of the whole-number types.
INTEGER_BITS = {"long": 64, "integer": 32, "short": 16, "byte": 8}


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _connect(path: str) -> sqlite3.Connection:
    return sqlite3.connect(f"file:{path}?mode=ro", uri=True)


@dataclass
class RowidRange:
    """The rows of one file's table from id ``first`` on, before ``stop``; None is no limit."""

    path: str
    first: int | None = None
    stop: int | None = None


@dataclass
class Ranges(InputPartition):
    """One task's work."""

    ranges: list[RowidRange]


class SqliteTableReader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        listed = options.get("paths") or options["path"]
        self.paths = [p for p in listed.split("\n") if p]
        self.table = options["table"]
        self.per_file = int(options["partitions"]) if options.get("partitions") else None
        self.task_bytes = int(options.get("task_bytes", str(TASK_BYTES)))
        self.file_column = options.get("file_column")
        self.schema = schema

    def _ranges(self, path: str, wanted: int) -> list[RowidRange]:
        """At most ``wanted`` ranges that hold all rows of a file, cut at existing ids near even distances."""
        con = _connect(path)
        try:
            table = _quote(self.table)
            first, last = con.execute(f"SELECT min(rowid), max(rowid) FROM {table}").fetchone()
            if first is None:
                return [RowidRange(path)]
            limits = {first + (last - first + 1) * k // wanted for k in range(1, wanted)}
            starts = {con.execute(f"SELECT min(rowid) FROM {table} WHERE rowid >= ?", (limit,)).fetchone()[0] for limit in limits}
        except sqlite3.OperationalError:
            return [RowidRange(path)]
        finally:
            con.close()
        cuts = [None, *sorted(starts - {first}), None]
        return [RowidRange(path, a, b) for a, b in zip(cuts, cuts[1:])]

    def partitions(self) -> list[Ranges]:
        tasks: list[Ranges] = []
        room = 0
        for path in self.paths:
            size = os.path.getsize(path)
            wanted = self.per_file or -(-size // self.task_bytes)
            if wanted > 1:
                tasks += [Ranges([part]) for part in self._ranges(path, wanted)]
                room = 0
            elif size <= room and not self.per_file:
                tasks[-1].ranges.append(RowidRange(path))
                room -= size
            else:
                tasks.append(Ranges([RowidRange(path)]))
                room = self.task_bytes - size
        return tasks

    def read(self, partition: Ranges) -> Iterator[pa.RecordBatch]:
        fields = [f for f in self.schema.fields if f.name != self.file_column]
        kinds, target = [f.dataType.typeName() for f in fields], to_arrow_schema(self.schema)
        columns = ", ".join(_quote(f.name) for f in fields) or "1"
        for part in partition.ranges:
            limits = [(sign, value) for sign, value in ((">=", part.first), ("<", part.stop)) if value is not None]
            where = " AND ".join(f"rowid {sign} ?" for sign, _ in limits) or "1"
            con = _connect(part.path)
            try:
                rows = con.execute(f"SELECT {columns} FROM {_quote(self.table)} WHERE {where}", [value for _, value in limits])
                while some := rows.fetchmany(BATCH_ROWS):
                    found = {f.name: _column(values, kind) for f, kind, values in zip(fields, kinds, zip(*some))}
                    if self.file_column:
                        found[self.file_column] = [part.path] * len(some)
                    yield pa.RecordBatch.from_pydict(found, schema=target)
            finally:
                con.close()


def _column(values: tuple, kind: str) -> list | tuple:
    """Values as a column's type wants them; SQLite does not hold to declared types."""
    python = {"string": str, "double": float, "float": float}.get(kind, int if kind in INTEGER_BITS else None)
    if kind in ("string", "double") and set(map(type, values)) <= {python, type(None)}:
        return values
    return [_coerce(value, kind) for value in values]


def _coerce(value, kind: str):
    """A single value converted to a column's type, or None where that cannot be done."""
    if value is None:
        return None
    try:
        if kind in INTEGER_BITS:
            whole = int(value)
            return whole if -(1 << INTEGER_BITS[kind] - 1) <= whole < 1 << INTEGER_BITS[kind] - 1 else None
        if kind in ("double", "float"):
            return float(value)
        if kind == "string":
            return value if isinstance(value, str) else str(value)
    except (TypeError, ValueError, OverflowError):
        return None
    return value


def sqlite_columns(path: str) -> tuple[str, str]:
    """Name and columns (as DDL) of the first table of a file: integers, other numbers, text and bytes by declared type."""
    con = _connect(path)
    try:
        found = con.execute("SELECT name FROM sqlite_master WHERE type = 'table' AND name NOT LIKE 'sqlite_%' ORDER BY name").fetchone()
        if found is None:
            raise ValueError(f"{path} holds no table")
        columns = con.execute(f"PRAGMA table_info({_quote(found[0])})").fetchall()
    finally:
        con.close()
    return found[0], ", ".join(f"`{name.replace('`', '``')}` {_spark_type(declared or '')}" for _, name, declared, *_ in columns)


def _spark_type(declared: str) -> str:
    upper = declared.upper()
    if "INT" in upper:
        return "bigint"
    if any(part in upper for part in ("CHAR", "CLOB", "TEXT")):
        return "string"
    return "binary" if "BLOB" in upper or not upper else "double"


class SqliteDataSource(DataSource):
    """``spark.read.format("sqlite").schema(...).option("path", p).option("table", t).load()``.

    Options: ``path`` or ``paths`` (newline-separated), ``table``, ``task_bytes`` (bytes of files
    per task; small files share one), or ``partitions`` (at most so many rowid ranges per file), and ``file_column`` (a string column of the schema that receives
    each row's file path).
    """

    @classmethod
    def name(cls):
        return "sqlite"

    def schema(self):
        raise ValueError("the sqlite source needs an explicit schema")

    def reader(self, schema: StructType):
        return SqliteTableReader(self.options, schema)


def sqlite_scan(spark: SparkSession, path: str | list[str], table: str, schema: StructType | str,
                partitions: int | None = None, file_column: str | None = None,
                task_bytes: int = TASK_BYTES) -> DataFrame:
    """Read every row of one SQLite table from one or many files.

    Tasks hold about ``task_bytes`` of files (small ones are read together), or, with
    ``partitions``, each file is split into at most that many rowid ranges.
    """
    spark.dataSource.register(SqliteDataSource)
    paths = [path] if isinstance(path, str) else list(path)
    reader = (spark.read.format("sqlite").schema(schema).option("paths", "\n".join(paths)).option("table", table)
              .option("task_bytes", str(task_bytes)))
    if partitions:
        reader = reader.option("partitions", str(partitions))
    if file_column:
        reader = reader.option("file_column", file_column)
    return reader.load()

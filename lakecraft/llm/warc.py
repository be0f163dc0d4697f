"""WARC archives as a Spark data source, and archiving of web pages with repeated payloads stored once.

Reading plans one task per archive, or per run of small ones. Conditions on record types and other
headers are pushed into the tasks, which parse a record's headers first and skip its
payload, without inflating it where the archive names record sizes, unless the record is wanted.
Archives are opened through Arrow's file systems, so paths may be local, S3, GCS or HDFS.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull,
                                    StringStartsWith, WriterCommitMessage)
from pyspark.sql.types import StructType

from .storage import checkpoint_dir, cut_lineage
from .warc_format import SAME_PAYLOAD, build, gzipped, records

#: Columns that hold a header as it is; conditions on them are pushed down.
HEADERS = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri", "date": "warc-date",
           "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
READ_SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload_bytes long, payload binary"
WRITTEN = ("record_type", "record_id", "target_uri", "refers_to", "payload_digest", "payload_bytes", "payload")
#: Bytes of archives for one task, at least and at most; of one written archive; and of payloads in one batch of rows.
LEAST_TASK_BYTES, TASK_BYTES, FILE_BYTES, BATCH_BYTES = 4 << 20, 128 << 20, 1 << 30, 16 << 20
BASE16_TO_32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


@dataclass
class Archives(InputPartition):
    """The archives that one task reads."""

    paths: list[str]


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: bool, parallelism: int):
        self.path, self.payload, self.parallelism, self.wanted = path, payload, parallelism, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for condition in filters:
            column = getattr(condition, "attribute", ("",))
            if len(column) == 1 and column[0] in HEADERS and isinstance(condition, (EqualTo, In, IsNotNull, StringStartsWith)):
                self.wanted.append(condition)
            else:
                yield condition

    def partitions(self) -> list[Archives]:
        files, root = open_folder(self.path)
        found = files.get_file_info(fs.FileSelector(root, recursive=True))
        archives = sorted((f.path, f.size) for f in found if f.is_file and f.base_name.endswith((".warc", ".warc.gz")) and f.base_name[0] not in "._")
        per_task = min(TASK_BYTES, max(LEAST_TASK_BYTES, sum(size for _, size in archives) // self.parallelism))
        tasks: list[list[str]] = []
        room = 0
        for path, size in archives:
            if not tasks or size > room:
                tasks.append([])
                room = per_task
            tasks[-1].append(path)
            room -= size
        return [Archives(paths) for paths in tasks or [[]]]

    def _keeps(self, values: dict[str, str | None]) -> bool:
        for condition in self.wanted:
            value = values[condition.attribute[0]]
            if value is None:
                return False
            if isinstance(condition, EqualTo) and value != condition.value or isinstance(condition, In) and value not in condition.value:
                return False
            if isinstance(condition, StringStartsWith) and not value.startswith(condition.value):
                return False
        return True

    def read(self, partition: Archives) -> Iterator[pa.RecordBatch]:
        files, _ = open_folder(self.path)
        names = [*HEADERS, "payload_bytes", "payload"]
        types = [*[pa.string()] * len(HEADERS), pa.int64(), pa.binary()]
        rows, held = [], 0

        def batch() -> pa.RecordBatch:
            columns = zip(*rows) if rows else [[] for _ in names]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for path in partition.paths:
            with files.open_input_file(path) as archive:
                for record in records(archive):
                    values = {column: record.headers.get(header) for column, header in HEADERS.items()}
                    if not self._keeps(values):
                        continue
                    length, payload = None, None
                    if self.payload:
                        length, payload = http_payload(record.headers, record.block())
                    rows.append((*values.values(), length, payload))
                    held += len(payload or b"") + 500
                    if held > BATCH_BYTES:
                        yield batch()
                        rows, held = [], 0
        yield batch()


def http_payload(headers: dict[str, str], block: bytes) -> tuple[int, bytes]:
    """Length and bytes of what a record carries. A revisit carries nothing, but its HTTP headers tell the length."""
    if not headers.get("content-type", "").startswith("application/http"):
        return len(block), block
    head, _, body = block.partition(b"\r\n\r\n")
    if headers.get("warc-type") != "revisit":
        return len(body), body
    told = [line.split(b":")[1] for line in head.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    return int(told[0]) if told else 0, body


@dataclass
class Written(WriterCommitMessage):
    """Archives of one task, still under their hidden names."""

    paths: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Writes each task's rows to archives of its own, which appear under their names only when all tasks are done."""

    def __init__(self, path: str, level: int):
        self.path, self.level = path, level
        self.date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        files, root = open_folder(self.path)
        files.create_dir(root, recursive=True)
        paths, archive = [], None
        for batch in iterator:
            for row in batch.to_pylist():
                if archive is None:
                    paths.append(f"{root}/.{uuid.uuid4().hex}.warc.gz")
                    archive = files.open_output_stream(paths[-1], compression=None)
                archive.write(gzipped(self._record(row), self.level))
                if archive.tell() >= FILE_BYTES:
                    archive.close()
                    archive = None
        if archive is not None:
            archive.close()
        return Written(paths)

    def _record(self, row: dict) -> bytes:
        headers = {"WARC-Type": row["record_type"], "WARC-Record-ID": row["record_id"], "WARC-Date": self.date, "WARC-Target-URI": row["target_uri"],
                   "WARC-Payload-Digest": row["payload_digest"], "WARC-Refers-To": row["refers_to"],
                   "WARC-Profile": SAME_PAYLOAD if row["record_type"] == "revisit" else None}
        return build(headers, {"Content-Type": "text/html; charset=utf-8", "Content-Length": row["payload_bytes"]}, row["payload"] or b"")

    def commit(self, messages: list[Written | None]) -> None:
        files, _ = open_folder(self.path)
        for path in (p for m in messages if m for p in m.paths):
            folder, _, name = path.rpartition("/")
            files.move(path, f"{folder}/{name[1:]}")

    def abort(self, messages: list[Written | None]) -> None:
        files, _ = open_folder(self.path)
        for path in (p for m in messages if m for p in m.paths):
            files.delete_file(path)


class WarcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return READ_SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true") == "true", int(self.options.get("parallelism", "1")))

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"], int(self.options.get("level", "6")))


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of all archives (``.warc``, ``.warc.gz``) below ``path``.

    Columns are the headers in ``HEADERS``, null where a record lacks one, ``payload_bytes`` and
    ``payload``: what an HTTP response carries, or the whole block of other records. Without
    ``payload`` only headers are read and the last two columns are null. A damaged archive is an error.
    """
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return (spark.read.format("warc").option("payload", str(payload).lower())
            .option("parallelism", str(spark.sparkContext.defaultParallelism)).load(path))


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in base 32, as archives name payloads."""
    digest = F.sha1(payload)
    parts = (F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31))
    return F.translate(F.concat(*parts), *BASE16_TO_32)


def archive_pages(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  revisit_bytes: int = 0, level: int = 6) -> None:
    """Write a record per page to archives in the folder ``path``.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, that with the smallest id is
    written as response and the others as revisits, which refer to it and carry no payload. Smaller
    payloads are always written. Null pages are empty ones. A page without an id is a response
    if no page with an id has its payload. Record ids are ``<urn:page:ID>``. Other columns are ignored.

    Only digests are grouped. The first page of each repeated payload is written down and then joined to the pages
    by equality; both sides come straight from a shuffle, so adaptive execution can split hot digests.
    """
    page_uri = lambda page: F.format_string("<urn:page:%s>", page.cast("string"))
    rows = (pages.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{url_col}`").alias("target_uri"),
                         F.coalesce(F.col(f"`{html_col}`").cast("string"), F.lit("")).cast("binary").alias("payload"))
            .withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "digest": base32_sha1(F.col("payload"))}))
    firsts = cut_lineage(rows.where(F.col("payload_bytes") >= revisit_bytes).groupBy("digest")
              .agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1").select("digest", "first"))
    again = (F.col("payload_bytes") >= revisit_bytes) & F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    records_ = rows.join(firsts, "digest", "left").select(
        F.when(again, "revisit").otherwise("response").alias("record_type"), page_uri(F.col("id")).alias("record_id"), "target_uri",
        F.when(again, page_uri(F.col("first"))).alias("refers_to"), F.concat(F.lit("sha1:"), "digest").alias("payload_digest"), "payload_bytes",
        F.when(~again, F.col("payload")).alias("payload"))
    pages.sparkSession.dataSource.register(WarcDataSource)
    records_.select(*WRITTEN).write.format("warc").option("level", str(level)).mode("append").save(path)


def pages_archived(spark: SparkSession, tables: str) -> DataFrame:
    """Archive the whole ``pages`` table in the shared checkpoint folder, and list what the archives hold.

    Digests of responses are computed anew from the payloads that were read back.
    """
    folder = f"{checkpoint_dir(spark)}/pages-{uuid.uuid4().hex}"
    archive_pages(spark.read.parquet(f"{tables}/pages.parquet"), folder)
    page = lambda column: F.regexp_extract(column, "^<urn:page:(.*)>$", 1).try_cast("long")
    digest = F.when(F.col("record_type") == "response", base32_sha1(F.col("payload"))).otherwise(F.substring_index("payload_digest", ":", -1))
    return read_warc(spark, folder).select(
        page("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"))

"""Approximate queries against exact values, and readers and writers on small made-up inputs."""

import math
import os
import sqlite3
import tempfile

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakecraft.lake.tables import guarded_write, table_scan
from lakecraft.plans import ads, transactions, weblogs
from lakecraft.plans.ingest import ingest_folder
from lakecraft.sources.schemas import RAW_TRANSACTIONS
from lakecraft.sources.sqlite import SqliteTableReader, sqlite_scan


def test_approx_distinct_ads_within_bounds(spark, sf001):
    est = {r["campaignID"]: (r["rows"], r["distinct_ads"]) for r in ads.approx_distinct_ads_job(spark, sf001).collect()}
    exact = {r["campaignID"]: (r["rows"], r["d"]) for r in ads.ad_events_from(spark, sf001).groupBy("campaignID")
             .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("ad_id").alias("d")).collect()}
    assert est.keys() == exact.keys()
    for k, (rows, d) in exact.items():
        assert est[k][0] == rows
        assert abs(est[k][1] - d) <= (2 if d < 40 else 0.05 * d), (k, est[k], d)


def test_approx_distinct_ips_within_bounds(spark, sf001):
    est = {r["day"]: (r["requests"], r["visitors"]) for r in weblogs.approx_distinct_ips_daily_job(spark, sf001).collect()}
    web = weblogs.web_logs_from(spark, sf001).filter(F.col("date").isNotNull())
    exact = {r["day"]: (r["n"], r["d"]) for r in web.groupBy(F.to_date("date").alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("ip").alias("d")).collect()}
    assert est.keys() == exact.keys()
    for k, (n, d) in exact.items():
        assert est[k][0] == n and abs(est[k][1] - d) <= 0.05 * d


def test_quantiles_are_amounts_with_close_ranks(spark, sf001):
    tx = transactions.transactions_from(spark, sf001).filter(F.col("transaction_date").isNotNull() & F.col("amount").isNotNull())
    by_month = {}
    for r in tx.select(F.trunc("transaction_date", "month").alias("m"), F.col("amount").cast("double").alias("a")).collect():
        by_month.setdefault(r["m"], []).append(r["a"])
    for r in transactions.amount_quantiles_approx_job(spark, sf001).collect():
        vals = sorted(by_month[r["month"]])
        assert r["sales"] == len(vals)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[name]
            assert v in vals
            target = math.ceil(q * len(vals))
            lo, hi = vals.index(v) + 1, len(vals) - vals[::-1].index(v)
            assert lo - 0.01 * len(vals) <= target <= hi + 0.01 * len(vals)


def test_guarded_write_keeps_old_table_on_empty(spark):
    first = spark.createDataFrame([(1,), (2,)], "x int")
    assert guarded_write(first, "lake.guard_check")["status"] == "written"
    out = guarded_write(first.filter("x > 5"), "lake.guard_check")
    assert out == {"status": "empty", "rows": 0, "error": None}
    assert sorted(r["x"] for r in table_scan(spark, "lake.guard_check").collect()) == [1, 2]


def _sales_db(path, rows):
    con = sqlite3.connect(path)
    con.execute("CREATE TABLE car_transactions (transaction_id INTEGER, first_name TEXT, last_name TEXT, car_name TEXT, "
                "car_model TEXT, country TEXT, zip_code TEXT, payment_method TEXT, transaction_status TEXT, amount REAL, "
                "car_model_year REAL, transaction_date TEXT, source_file TEXT, source_row INTEGER)")
    con.executemany("INSERT INTO car_transactions VALUES (?,?,?,?,?,?,?,?,?,?,?,?,?,?)", rows)
    con.commit()
    con.close()


def test_sqlite_reader_splits_rowid_ranges(spark):
    folder = tempfile.mkdtemp(prefix="sqlite-")
    # Made-up sales rows; one has text where a number is declared.
    rows = [(i, "A", "B", "M", "X", "FR", "01234", "card", "paid", 10.0 * i, 2020.0, "1/2/2024", "s.db", i) for i in range(1, 51)]
    rows.append((51, "A", "B", "M", "X", "FR", "01234", "card", "paid", "n/a", 2020.0, "1/2/2024", "s.db", 51))
    _sales_db(os.path.join(folder, "s.db"), rows)
    df = sqlite_scan(spark, os.path.join(folder, "s.db"), "car_transactions", RAW_TRANSACTIONS, partitions=3)
    assert df.rdd.getNumPartitions() == 3
    got = sorted((r["transaction_id"], r["amount"]) for r in df.collect())
    assert got == [(i, 10.0 * i) for i in range(1, 51)] + [(51, None)]


def test_ingest_reports_every_file(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    header = "ad_id,campaignID,event_type,timestamp,cost,device_type,car_name,country,source_file,source_row\n"
    # Made-up landing files: a good CSV, a header-only CSV, a broken SQLite file and a note.
    with open(os.path.join(folder, "ads-20240101-p000-0000.csv"), "w") as fh:
        fh.write(header + 'AD1,CMP-1,click,2024-01-01 10:00:00,"1,50",mobile,Make,"",ads-20240101-p000-0000.csv,2\n')
    with open(os.path.join(folder, "ads-20240102-p000-e000.csv"), "w") as fh:
        fh.write(header)
    with open(os.path.join(folder, "sales-20240101-p000-0000.db"), "w") as fh:
        fh.write("not a database, made up for the test")
    with open(os.path.join(folder, "notes-20240101.md"), "w") as fh:
        fh.write("made-up note")
    report = {r["file_name"]: r for r in ingest_folder(spark, folder, namespace="ingest_check").collect()}
    assert report["ads-20240101-p000-0000.csv"]["status"] == "written" and report["ads-20240101-p000-0000.csv"]["rows"] == 1
    assert report["ads-20240102-p000-e000.csv"]["status"] == "empty" and report["ads-20240102-p000-e000.csv"]["rows"] == 0
    assert report["sales-20240101-p000-0000.db"]["status"] == "failed" and report["sales-20240101-p000-0000.db"]["error"]
    assert report["notes-20240101.md"]["status"] == "unsupported" and report["notes-20240101.md"]["dataset"] is None
    row = spark.table("ingest_check.ad_events").first()
    assert (row["cost"], row["country"], row["click"]) == (0.0, "", 1)


def test_ingest_isolates_a_malformed_csv(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    header = "ad_id,campaignID,event_type,timestamp,cost,device_type,car_name,country,source_file,source_row\n"
    # Made-up ad files: one good, one whose row number is not a number (a malformed record).
    with open(os.path.join(folder, "ads-20240101-p000-0000.csv"), "w") as fh:
        fh.write(header + "AD1,CMP-1,click,2024-01-01 10:00:00,1.00,mobile,Make,Land,ads-20240101-p000-0000.csv,2\n")
    with open(os.path.join(folder, "ads-20240102-p000-0001.csv"), "w") as fh:
        fh.write(header + "AD2,CMP-1,click,2024-01-02 10:00:00,1.00,mobile,Make,Land,ads-20240102-p000-0001.csv,two\n")
    report = {r["file_name"]: r for r in ingest_folder(spark, folder, namespace="ingest_csv_check").collect()}
    assert report["ads-20240101-p000-0000.csv"]["status"] == "written"
    bad = report["ads-20240102-p000-0001.csv"]
    assert bad["status"] == "failed" and bad["rows"] is None and bad["error"]
    assert [r["ad_id"] for r in spark.table("ingest_csv_check.ad_events").collect()] == ["AD1"]


def test_registration_never_drops_a_managed_table(spark):
    import pytest

    from lakecraft.lake.tables import register_table

    spark.sql("CREATE DATABASE IF NOT EXISTS managed_check")
    spark.createDataFrame([(1,)], "x int").write.mode("overwrite").saveAsTable("managed_check.kept")
    with pytest.raises(RuntimeError):
        register_table(spark, "managed_check.kept", tempfile.mkdtemp(prefix="elsewhere-"))
    assert spark.table("managed_check.kept").count() == 1


def test_failed_publish_is_reported(spark):
    out = guarded_write(spark.createDataFrame([(1,)], "x int"), "lake.bad`name")
    assert out["status"] == "failed" and out["rows"] is None and out["error"]


def test_sqlite_files_are_planned_by_size_not_by_row_ids(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("sparse.db", "dense.db", "empty.db")]
    ids = [[1, 2, 7, 10**15], list(range(1, 3001)), []]
    for path, some in zip(paths, ids):
        con = sqlite3.connect(path)
        con.execute("CREATE TABLE t (id INTEGER PRIMARY KEY, label TEXT, size INTEGER)")
        con.executemany("INSERT INTO t VALUES (?, ?, ?)", [(i, i if i == 7 else f"row {i}", "big" if i == 7 else 2**40) for i in some])
        con.commit()
        con.close()
    for limits in ({}, {"task_bytes": 4096}, {"partitions": 5}):
        df = sqlite_scan(spark, paths, "t", "label string, id long, size int, file string", file_column="file", **limits)
        assert df.rdd.getNumPartitions() <= 40
        rows = df.collect()
        assert sorted((r.file, r.id) for r in rows) == sorted((p, i) for p, some in zip(paths, ids) for i in some)
        assert {r.label for r in rows if r.id == 7} == {"7"}
        assert all(r["size"] is None for r in rows)  # text and numbers that are too large


def test_large_sqlite_files_are_shared_by_several_tasks(tmp_path):
    con = sqlite3.connect(tmp_path / "large.db")
    con.execute("CREATE TABLE t (body BLOB)")
    con.executemany("INSERT INTO t VALUES (zeroblob(?))", [(1 << 20,)] * 40)
    con.commit()
    con.close()
    tasks = SqliteTableReader({"path": str(tmp_path / "large.db"), "table": "t"}, StructType()).partitions()
    assert [(r.first, r.stop) for task in tasks for r in task.ranges] == [(None, 21), (21, None)] and len(tasks) == 2

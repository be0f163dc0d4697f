"""Swapping, attaching and loading lake tables, on made-up files."""

import json
import sqlite3

from pyspark.sql import functions as F

from lakecraft.lake.tables import attach_warehouse, new_version_path, replace_table, table_root
from lakecraft.plans.ingest import ingest_folder


def test_a_swap_keeps_the_name_and_attaching_takes_the_committed_version(spark):
    for name, parts in (("lake.swap_plain", []), ("lake.swap_parts", ["day"])):
        rows = spark.range(6).withColumn("day", F.concat(F.lit("2024-01-0"), (F.col("id") % 3 + 1).cast("string")))
        assert replace_table(rows, name, parts) == 6
        held = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Created Time'").first()
        assert replace_table(rows.where("id < 4"), name, parts) == 4
        assert spark.table(name).count() == 4 and spark.table(name).where("day = '2024-01-01'").count() == 2
        assert spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Created Time'").first() == held  # the same entry
        assert replace_table(rows.limit(0), name, parts) == 0
        rows.write.parquet(new_version_path(spark, name))  # as a publish leaves it that broke before its commit
        spark.sql(f"DROP TABLE {name}")
        table = name.split(".")[1]
        assert attach_warehouse(spark, table_root(spark, name).rsplit("/", 2)[0], "lake", [table]) == [table]
        assert spark.table(name).count() == 4 and dict(spark.table(name).dtypes)["day"] == "string"


def test_formats_of_a_dataset_meet_in_one_table(spark, tmp_path):
    head = "ad_id,campaignID,event_type,timestamp,cost,device_type,car_name,country,source_file,source_row\n"
    (tmp_path / "ads-1.csv").write_text(head + "a,C,click,2024-01-01 10:00:00,1,mobile,Audi,Peru,ads-1.csv,2\n")
    (tmp_path / "ads-2.json").write_text(json.dumps([dict(ad_id="b", campaignID="C", event_type="click", timestamp="2024-01-01 10:00:00", source_file="ads-2.json", source_row=0)]))
    (tmp_path / "ads-3.json").write_text("\n{ not json")
    (tmp_path / "notes.md").write_text("x")
    con = sqlite3.connect(tmp_path / "crm_people.db")
    con.execute("CREATE TABLE people (id INTEGER, name VARCHAR(9), score REAL)")
    con.executemany("INSERT INTO people VALUES (?, ?, ?)", [(1, " É ", 0.5), (None, "", None)])
    con.commit()
    con.close()
    report = {r.file_name: r for r in ingest_folder(spark, str(tmp_path), namespace="mixed").collect()}
    assert {n: (r.dataset, r.status, r.rows) for n, r in report.items()} == {
        "ads-1.csv": ("ads", "written", 1), "ads-2.json": ("ads", "written", 1), "ads-3.json": ("ads", "failed", None),
        "crm_people.db": ("crm_people", "written", 2), "notes.md": (None, "unsupported", None)}
    assert "ads-3.json" in report["ads-3.json"].error and len(report["ads-3.json"].error) > 60
    assert {r.ad_id for r in spark.table("mixed.ad_events").collect()} == {"a", "b"}
    people = spark.table("mixed.crm_people")
    assert people.dtypes == [("id", "bigint"), ("name", "string"), ("score", "double")]
    assert sorted(map(tuple, people.collect()), key=repr) == [(1, " É ", 0.5), (None, "", None)]

import json

from pyspark.sql import functions as F

from lakecraft.lake.tables import json_records, new_version_path, write_json_lines
from lakecraft.plans import ads, lakeops, transactions, weblogs
from tests.helpers import assert_same_rows


def test_web_logs_by_date_round_trip_and_pruning(spark, sf001):
    out = lakeops.write_web_logs_by_date_job(spark, sf001)
    assert out.columns == list(weblogs.WEB_COLUMNS)
    assert_same_rows(out, weblogs.PUBLISH_WEB_LOGS_SQL, sf001)
    day = out.filter(F.col("date").isNotNull()).select("date").first()["date"]
    filtered = spark.table("lake.web_logs_by_date").filter(F.col("date") == day)
    plan = filtered._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan and day in plan
    assert filtered.count() == out.filter(F.col("date") == day).count()
    assert out.filter(F.col("date").isNull()).count() == spark.table("lake.web_logs_by_date").filter(F.col("date").isNull()).count()


def test_ad_events_by_day_round_trip_and_pruning(spark, sf001):
    out = lakeops.write_ad_events_by_day_job(spark, sf001)
    assert out.columns == list(ads.AD_COLUMNS) + ["event_date"]
    assert dict(out.dtypes)["event_date"] == "date"
    sql = ads.PUBLISH_AD_EVENTS_SQL.replace("SELECT * FROM ad_events", "SELECT *, CAST(timestamp AS DATE) AS event_date FROM ad_events")
    assert_same_rows(out, sql, sf001)
    plan = spark.table("lake.ad_events_by_day").filter(F.col("event_date") == F.lit("2024-03-01").cast("date"))
    assert "PartitionFilters: [isnotnull(event_date" in plan._jdf.queryExecution().executedPlan().toString()


def test_serve_table_records_is_an_exact_round_trip(spark, sf001):
    records = lakeops.serve_table_records_job(spark, sf001)
    table = spark.table("lake.transactions")
    assert records.count() == table.count()
    first = json.loads(records.first()["record"])
    assert list(first) == table.columns
    parsed = records.select(F.from_json("record", table.schema).alias("r")).select("r.*")
    assert parsed.exceptAll(table).count() == 0 and table.exceptAll(parsed).count() == 0


def test_attach_warehouse_catalog_twice(spark, sf001):
    first = lakeops.attach_warehouse_catalog_job(spark, sf001).collect()
    again = lakeops.attach_and_count(spark, spark.conf.get("spark.sql.warehouse.dir"), "lake", lakeops.PUBLISHED_TABLES).collect()
    assert sorted(first) == sorted(again)
    counts = {r["table_name"]: r["row_count"] for r in first}
    assert counts["transactions"] == transactions.transactions_from(spark, sf001).count()
    assert set(counts) == set(lakeops.PUBLISHED_TABLES)


def test_json_lines_take_less_room_than_their_text(spark, sf001):
    table = transactions.transactions_from(spark, sf001)
    path = new_version_path(spark, "exports.json_lines_check")
    write_json_lines(table, path)
    records = spark.read.text(path)
    assert records.exceptAll(json_records(table)).count() == 0 and records.count() == table.count()
    stored = spark.read.format("binaryFile").load(path).agg(F.sum("length")).first()[0]
    assert stored < records.agg(F.sum(F.length("value"))).first()[0] / 3

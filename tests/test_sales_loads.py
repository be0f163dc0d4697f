import datetime as dt

from pyspark.sql import functions as F

from lakecraft.lake.tables import list_dir, table_root
from lakecraft.plans import sales_loads
from lakecraft.plans.sales_loads import SalesHistory, sales_extracts, upsert_extracts
from lakecraft.sources.files import raw_table
from tests.helpers import assert_same_rows


def test_upsert_matches_reference_and_reruns_change_nothing(spark, sf001):
    first = sales_loads.upsert_transactions_job(spark, sf001)
    assert_same_rows(first, sales_loads.UPSERT_TRANSACTIONS_SQL, sf001)
    again = sales_loads.upsert_transactions_job(spark, sf001)
    assert again.exceptAll(first).count() == 0 and first.exceptAll(again).count() == 0
    assert first.filter(F.col("transaction_id").isNull()).count() == 0


def test_as_of_reads_an_earlier_load(spark, sf001):
    out = sales_loads.transactions_as_of_load_job(spark, sf001)
    assert_same_rows(out, sales_loads.TRANSACTIONS_AS_OF_LOAD_SQL, sf001)
    assert sales_loads.transactions_as_of_load_job(spark, sf001, as_of="2023-01-01 00:00:00").count() == 0


def test_resume_after_partial_loads(spark, sf001):
    root = table_root(spark, "lake.transactions_resume_check")
    extracts = sales_extracts(raw_table(spark, sf001, "landing_files"))
    raw = raw_table(spark, sf001, "car_transactions")
    history = SalesHistory(spark, root)
    upsert_extracts(history, raw, extracts[:1])
    after_first = history.read().count()
    upsert_extracts(SalesHistory(spark, root), raw, extracts)
    full = SalesHistory(spark, root).read()
    assert_same_rows(full, sales_loads.UPSERT_TRANSACTIONS_SQL, sf001)
    assert after_first <= full.count()


def test_snapshots_change_no_result(spark, sf01):
    root = table_root(spark, "lake.transactions_snapshot_check")
    history = SalesHistory(spark, root)
    raw, extracts = raw_table(spark, sf01, "car_transactions"), sales_extracts(raw_table(spark, sf01, "landing_files"))
    upsert_extracts(history, raw, extracts)
    times = [None, "2023-01-01 00:00:00", *(f"{arrived:%Y-%m-%d %H:%M:%S}" for _, arrived in extracts[::8])]
    before = [history.read(time).collect() for time in times]
    history.write_snapshots(every=5)
    assert len(list_dir(spark, history.snapshots)) == len(extracts) // 5
    for time, rows in zip(times, before):
        assert sorted(map(repr, history.read(time).collect())) == sorted(map(repr, rows))
    plan = history.read()._jdf.queryExecution().executedPlan().toString()
    assert f">= {len(extracts) // 5 * 5 + 1:08d})" in plan.split("PartitionFilters: [")[1].split("]")[0]  # only later loads are opened


def test_files_and_snapshots_stay_in_proportion_to_the_loads(spark):
    loads, arrived = 200, dt.datetime(2024, 1, 1)
    raw = spark.range(loads * 8).selectExpr(
        "id transaction_id", "'a' first_name", "'b' last_name", "'c' car_name", "'d' car_model", "'e' country", "'1' zip_code", "'f' payment_method",
        "'g' transaction_status", "1D amount", "2000D car_model_year", "'1/1/2024' transaction_date", f"concat('sales-', id % {loads}, '.db') source_file", "id source_row")
    history = SalesHistory(spark, table_root(spark, "lake.transactions_many_loads"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        upsert_extracts(history, raw, [(f"sales-{i}.db", arrived + dt.timedelta(hours=i)) for i in range(loads)])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(spark.read.parquet(history.history).inputFiles()) == loads
    assert len(list_dir(spark, history.snapshots)) == 4
    assert history.read().count() == loads * 8

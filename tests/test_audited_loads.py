import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakecraft.lake import tables as lake
from lakecraft.plans import audited_loads, sale_versions, sales_loads
from lakecraft.plans.audited_loads import AuditedSales, audited_sales_loads_job
from lakecraft.sources.schemas import RAW_TRANSACTIONS
from tests.helpers import assert_same_rows


def sale(number, file, row, **changed):
    """A made-up sale without faults, apart from ``changed``."""
    good = dict(transaction_id=number, first_name="A", last_name="B", car_name="Kia", car_model="Rio", country="Chile", zip_code="01234", payment_method="cash",
                transaction_status="pending", amount=100.0, car_model_year=2020.0, transaction_date="1/2/2024", source_file=file, source_row=row)
    return tuple({**good, **changed}[c.split()[0]] for c in RAW_TRANSACTIONS.split(", "))


DAY = [dt.datetime(2024, 1, d) for d in range(1, 10)]
ROWS = ([sale(i, "a.db", i) for i in range(1, 21)] + [sale(5, "a.db", 5)]  # one row is delivered twice
        + [sale(i, "b.db", i, country=None if i < 5 else "Peru") for i in range(1, 21)]  # 20% bad
        + [sale(i, "c.db", i, transaction_status="completed", country=None if i < 4 else "Peru") for i in range(1, 21)]  # just 15% bad
        + [sale(i, "d.db", i, transaction_status="completed") for i in range(15, 31)])


def test_good_loads_are_merged_and_bad_ones_held_back(spark):
    raw = spark.createDataFrame(ROWS, RAW_TRANSACTIONS)
    extracts = list(zip(["a.db", "b.db", "empty.db", "c.db", "d.db"], DAY))
    sales = AuditedSales(spark, "lake.audit_check")
    sales.apply(raw, extracts[:1])
    sales.apply(raw, extracts)
    sales.apply(raw, extracts + extracts[:2])
    found = sorted(tuple(r) for r in sales.loads().select(*audited_loads.LOAD_COLUMNS).collect())
    assert found == [("a.db", 1, 20, 0, True, 20), ("b.db", 2, 20, 4, False, 20), ("c.db", 4, 20, 3, True, 20), ("d.db", 5, 16, 0, True, 30), ("empty.db", 3, 0, 0, False, 20)]
    table = {r.transaction_id: r for r in spark.table("lake.audit_check").collect()}
    assert len(table) == 30 and table[1].source_file == "c.db" and table[20].source_file == "d.db"
    held = sales.held_back()
    assert {r.source_file for r in held.collect()} == {"b.db"} and held.where(F.size("reasons") > 0).count() == 4


@pytest.mark.parametrize("step", ["register_table", "before the commit"])
def test_a_crash_during_a_swap_leaves_the_old_table(spark, monkeypatch, step):
    name = f"lake.audit_crash_{step[:3]}"
    raw, extracts = spark.createDataFrame(ROWS, RAW_TRANSACTIONS), list(zip(["a.db", "c.db", "d.db"], DAY))
    sales = AuditedSales(spark, name)
    sales.apply(raw, extracts[:1])

    def crash(*_, **__):
        raise RuntimeError("the machine stopped")

    with monkeypatch.context() as patched:
        if step == "register_table":
            committed = lake.register_table
            calls = []
            patched.setattr(lake, "register_table", lambda *a, **k: crash() if calls.append(1) or len(calls) > 1 else committed(*a, **k))
        else:
            patched.setattr(audited_loads, "replace_table", crash)
        with pytest.raises(RuntimeError):
            sales.apply(raw, extracts)
        assert spark.table(name).count() == 20
    AuditedSales(spark, name).apply(raw, extracts)
    assert spark.table(name).count() == 30
    assert [r.table_rows for r in sales.loads().orderBy("load_order").collect()] == [20, 20, 30]


def test_job_matches_reference(spark, sf001, odd):
    for tables in (sf001, odd):
        assert_same_rows(audited_sales_loads_job(spark, tables), audited_loads.AUDITED_SALES_LOADS_SQL, tables)
        assert_same_rows(audited_sales_loads_job(spark, tables), audited_loads.AUDITED_SALES_LOADS_SQL, tables)


def loads_of(spark, rows):
    """Rows (load, id, status, amount) as the history gives them."""
    return spark.createDataFrame([(i, "A", "B", "Kia", "Rio", "Chile", "01234", "cash", status, amount, 2020, None, f"{n}.db", 1, n, DAY[n]) for n, i, status, amount in rows],
                                 f"{sales_loads.SALES_SCHEMA}, load_seq bigint, arrived_at timestamp")


def test_versions_follow_changes_whatever_loads_come_together(spark):
    rows = [(1, 1, "pending", 5.0), (1, 2, "pending", None), (2, 1, "pending", 5.0), (3, 1, "sold", 5.0), (3, 2, "pending", None), (4, 1, "pending", 5.0), (5, 2, "pending", 1.0), (5, 3, "sold", 1.0)]
    expected = [(1, 1, DAY[1], DAY[3], "pending"), (1, 2, DAY[3], DAY[4], "sold"), (1, 3, DAY[4], None, "pending"),
                (2, 1, DAY[1], DAY[5], "pending"), (2, 2, DAY[5], None, "pending"), (3, 1, DAY[5], None, "sold")]
    for cuts in ([5], [1, 2, 3, 4, 5], [2, 5]):
        current, done = None, 0
        for cut in cuts:
            current = sale_versions.extend_versions(current, loads_of(spark, [r for r in rows if done < r[0] <= cut]))
            done = cut
        found = current.select("transaction_id", "version", "valid_from", "valid_to", "transaction_status").collect()
        assert sorted((tuple(r) for r in found), key=lambda r: r[:2]) == expected


def test_versions_match_reference_and_the_table_at_any_time(spark, sf001, sf01, odd):
    for tables in (sf001, odd, sf01):
        versions = sale_versions.transaction_history_job(spark, tables)
        assert_same_rows(versions, sale_versions.TRANSACTION_HISTORY_SQL, tables)
    for time in ("2024-01-20 00:00:00", "2024-04-01 00:00:00", "2024-12-31 00:00:00"):
        at = F.lit(time).cast("timestamp")
        valid = versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).drop("version", "valid_from", "valid_to", "source_file")
        table = sales_loads.transactions_as_of_load_job(spark, tables, time).drop("source_file", "source_row")
        assert table.count() > 0 and valid.exceptAll(table).count() == 0 and table.exceptAll(valid).count() == 0
    again = sale_versions.transaction_history_job(spark, tables)
    assert again.exceptAll(versions).count() == 0 and again.count() == versions.count()

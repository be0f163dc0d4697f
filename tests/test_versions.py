from collections import Counter

import pytest

from lakecraft.lake.tables import replace_table, table_scan
from lakecraft.lake.versions import read_version, restore_version, version_changes
from lakecraft.plans import ads, social, transactions, weblogs
from lakecraft.plans.monthly_versions import lake_table_versions_job, while_best
from tests.helpers import _norm, duckdb_rows, spark_rows


def test_changes_and_restored_versions(spark):
    """Made-up versions with repeats, NULLs in either column, NaN, and a column that comes later."""
    name, nan = "versions_check.t", float("nan")
    first = spark.createDataFrame([("a", None, 1.0), (None, "a", nan), ("b", "b", nan), ("b", "b", nan)], "x string, y string, z double")
    second = spark.createDataFrame([(None, "a", nan), (None, "a", 1.0), ("b", "b", nan)], "x string, y string, z double")
    for label, rows in (("one", first), ("two", second), ("same", second), ("wide", second.selectExpr("*", "if(x is null, null, 1) w"))):
        replace_table(rows, name, note=label)
    changes = lambda: [(r.note, r.rows, r.added, r.removed) for r in version_changes(spark, name).orderBy("version").collect()]
    expected = [("one", 4, 4, 0), ("two", 3, 1, 2), ("same", 3, 0, 0), ("wide", 3, 1, 1)]
    assert changes() == expected
    restored = restore_version(spark, name, "one", note="back")
    restore_version(spark, name, restored)
    assert changes() == [*expected, ("back", 4, 3, 2), (None, 4, 0, 0)]
    same = lambda a, b: Counter(map(_norm, map(tuple, a.collect()))) == Counter(map(_norm, map(tuple, b.collect())))
    assert same(table_scan(spark, name), first) and same(read_version(spark, name, "two"), second) and same(read_version(spark, name, "back"), first)
    with pytest.raises(LookupError):
        read_version(spark, name, "three")
    assert version_changes(spark, "versions_check.none") is None


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_monthly_versions(spark, request, folder):
    tables = request.getfixturevalue(folder)
    found = {(r.table_name, str(r.month)): (r.rows, r.added, r.removed) for r in lake_table_versions_job(spark, tables).collect()}
    months = [str(m) for m, in duckdb_rows("SELECT DISTINCT CAST(date_trunc('month', arrived_at) AS DATE) AS m FROM landing_files ORDER BY 1", tables)[1]]
    expected = {}
    for name, source, sql in (("ad_events", "ad_campaign_events", ads.clean_ad_events_sql()), ("transactions", "car_transactions", transactions.CLEAN_TRANSACTIONS_SQL),
                              ("web_logs", "web_log_lines", weblogs.CLEAN_WEB_LOGS_SQL), ("social_posts", "social_feed", social.CLEAN_SOCIAL_POSTS_SQL)):
        before = Counter()
        for month in months:
            landed = f"""SELECT DISTINCT ON (source_file, source_row) * FROM main.{source} WHERE source_file IN
                         (SELECT file_name FROM landing_files WHERE date_trunc('month', arrived_at) <= DATE '{month}')"""
            rows = Counter(map(_norm, duckdb_rows(f"WITH {source} AS ({landed}) SELECT * FROM ({sql})", tables)[1]))
            if rows:
                expected[name, month] = (rows.total(), (rows - before).total(), (before - rows).total())
            before = rows
    assert found == expected
    last = read_version(spark, "lake.transactions", months[0])
    assert last.count() == expected["transactions", months[0]][0]
    restore_version(spark, "lake.transactions", months[0])
    assert spark_rows(table_scan(spark, "lake.transactions").groupBy().count())[1] == [(expected["transactions", months[0]][0],)]


def test_rows_last_until_a_better_one_arrives(spark):
    """Made-up rows of two keys, one of them NULL; places count by file and row, whatever the month."""
    rows = spark.createDataFrame([("a", 1, "m", 2), ("a", 2, "n", 1), ("a", 3, "m", 1), (None, 2, "n", 1), (None, 3, "z", 1)],
                                 "k string, since int, source_file string, source_row int")
    found = lambda latest: {(r.k, r.since, r.until) for r in while_best(rows, ["k"], latest).collect()}
    assert found(False) == {("a", 1, 3), ("a", 3, None), (None, 2, None)}
    assert found(True) == {("a", 1, 2), ("a", 2, None), (None, 2, 3), (None, 3, None)}

"""Car sales extracts: validation into one typed row per transaction, and sales analytics.

Step order matters and is kept: defaults are filled first (so a missing amount ends as 0.0
while a bad one ends NULL), types are enforced and ranges checked, one row per
``transaction_id`` is kept (the latest extract wins), dates are parsed, and text is trimmed last
(so a blank country ends as an empty string, not ``Unknown``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecraft.functions.numeric import cents, exact_money_sum, null_outside_range, safe_ratio, truncate_to_int
from lakecraft.functions.timestamps import parse_sales_date
from lakecraft.lake.tables import publish_and_read
from lakecraft.operators.cleaning import enforce_types, fill_defaults, normalize_text
from lakecraft.operators.dedup import dedup_by_key
from lakecraft.operators.median import grouped_upper_median
from lakecraft.operators.quality import KeyRule, quality_report
from lakecraft.plans.sqlref import schema_check_sql, with_ctes
from lakecraft.sources.files import raw_table
from lakecraft.sources.schemas import RAW_TRANSACTIONS

# Fill values for missing fields of a sale.
SALES_DEFAULTS = {"country": "Unknown", "zip_code": "00000", "payment_method": "unknown",
                  "transaction_status": "unknown", "amount": 0.0}
SALES_TRIMMED = ("first_name", "last_name", "car_name", "car_model", "country")
AMOUNT_RANGE = (0.0, 1e8)
FIRST_MODEL_YEAR = 1886
LAST_MODEL_YEAR = 2024
SALES_COLUMNS = ("transaction_id", "first_name", "last_name", "car_name", "car_model", "country", "zip_code",
                 "payment_method", "transaction_status", "amount", "car_model_year", "transaction_date",
                 "source_file", "source_row")


def validate_sales_fields(raw: DataFrame, max_year: int = LAST_MODEL_YEAR) -> DataFrame:
    """Fill defaults, make ``amount`` a range-checked float and ``car_model_year`` a range-checked int."""
    filled = fill_defaults(raw, {c: v for c, v in SALES_DEFAULTS.items() if c in raw.columns})
    cols = {}
    if "amount" in raw.columns:
        filled = enforce_types(filled, {"amount": "float"})
        cols["amount"] = null_outside_range("amount", *AMOUNT_RANGE)
    if "car_model_year" in raw.columns:
        cols["car_model_year"] = null_outside_range(truncate_to_int("car_model_year"), FIRST_MODEL_YEAR, max_year)
    return filled.withColumns(cols) if cols else filled


def finish_sales_rows(df: DataFrame, keep=()) -> DataFrame:
    """Parse the sale date and trim the text fields; ``keep`` names extra columns kept at the end."""
    out = df.withColumn("transaction_date", parse_sales_date("transaction_date")) if "transaction_date" in df.columns else df
    out = normalize_text(out, trim=[c for c in SALES_TRIMMED if c in out.columns])
    return out.select(*[c for c in SALES_COLUMNS if c in out.columns], *keep)


def clean_transactions(raw: DataFrame, max_year: int = LAST_MODEL_YEAR, columns=None, per=()) -> DataFrame:
    """One validated row per sale; all NULL ids count as one key; the latest extract's row wins.

    ``columns`` names the fields a caller needs; the others are dropped before the
    deduplication shuffle (the id and ordering columns are always kept). ``per`` names extra
    key columns, such as a load id, within which ids are deduplicated; they are kept at the end.
    """
    per = list(per)
    if columns is not None:
        wanted = {"transaction_id", "source_file", "source_row", *columns, *per}
        raw = raw.select(*[c for c in raw.columns if c in wanted])
    valid = validate_sales_fields(raw, max_year)
    latest = dedup_by_key(valid, [*per, "transaction_id"], ["source_file", "source_row"], latest=True)
    return finish_sales_rows(latest, keep=per)


def transactions_from(spark: SparkSession, tables: str, columns=None) -> DataFrame:
    return clean_transactions(raw_table(spark, tables, "car_transactions"), columns=columns)


def publish_transactions_job(spark: SparkSession, tables: str) -> DataFrame:
    """Validate the raw sales extracts and publish them as lake table ``lake.transactions``."""
    return publish_and_read(transactions_from(spark, tables), "lake.transactions")


# ---------------------------------------------------------------- analytics

def sales_trend(tx: DataFrame, grain: str = "month") -> DataFrame:
    """Revenue, sale count and growth over the immediately preceding calendar period.

    growth is NULL when the previous period has no sale or zero revenue. The previous period is
    found by an equi-join of the small per-period table with itself shifted by one period.
    """
    if grain == "month":
        name, period = "month", F.trunc("transaction_date", "month")
        next_period = F.add_months(F.col("month"), 1)
    elif grain == "day":
        name, period = "day", F.col("transaction_date")
        next_period = F.date_add(F.col("day"), 1)
    else:
        raise ValueError("grain must be 'month' or 'day'")
    per = (tx.filter(F.col("transaction_date").isNotNull()).groupBy(period.alias(name))
           .agg(exact_money_sum("amount").alias("revenue"), F.count(F.lit(1)).alias("transactions")))
    previous = per.select(next_period.alias(name), F.col("revenue").alias("_prev"))
    growth = F.try_divide(F.col("revenue") - F.col("_prev"), F.when(F.col("_prev") != 0, F.col("_prev")))
    return per.join(previous, name, "left").select(name, "revenue", "transactions", growth.alias("growth"))


def sales_by_country_month(tx: DataFrame) -> DataFrame:
    return (tx.filter(F.col("transaction_date").isNotNull())
            .groupBy("country", F.trunc("transaction_date", "month").alias("month"))
            .agg(exact_money_sum("amount").alias("revenue"), F.count(F.lit(1)).alias("transactions")))


def top_car_models(tx: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` car models with the highest revenue; a top-k report."""
    per = tx.groupBy("car_name", "car_model").agg(exact_money_sum("amount").alias("revenue"),
                                                   F.count(F.lit(1)).alias("transactions"))
    order = [F.col("revenue").desc(), F.col("transactions").desc(), F.col("car_name").asc_nulls_last(),
             F.col("car_model").asc_nulls_last()]
    top = per.orderBy(*order).limit(k)
    # The window runs over the k rows left after the distributed top-k.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "car_name", "car_model", "revenue", "transactions")


def payment_method_mix(tx: DataFrame) -> DataFrame:
    per = tx.groupBy("payment_method").agg(F.count(F.lit(1)).alias("transactions"),
                                           exact_money_sum("amount").alias("revenue"))
    # One row per payment method: the share's denominator is a window over that small table.
    return per.withColumn("share", safe_ratio("transactions", F.sum("transactions").over(Window.partitionBy())))


def status_mix_monthly(tx: DataFrame) -> DataFrame:
    per = (tx.filter(F.col("transaction_date").isNotNull())
           .groupBy(F.trunc("transaction_date", "month").alias("month"), "transaction_status")
           .agg(F.count(F.lit(1)).alias("transactions")))
    return per.withColumn("share", safe_ratio("transactions", F.sum("transactions").over(Window.partitionBy("month"))))


def model_year_distribution(tx: DataFrame) -> DataFrame:
    return tx.groupBy("car_model_year").agg(F.count(F.lit(1)).alias("transactions"),
                                            F.avg(F.col("amount").cast("double")).alias("avg_amount"))


def amount_median_by_country(tx: DataFrame) -> DataFrame:
    """Exact upper median of amounts per country (see :mod:`lakecraft.operators.median`)."""
    med = grouped_upper_median(tx.select("country", "amount"), "amount", ["country"])
    return med.select("country", F.col("present").cast("bigint").alias("sales"), F.col("median").cast("double").alias("median_amount"))


def amount_quantiles_approx(tx: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per month: exact sale count and sketch-based p50, p90, p99 (rank error at most n / accuracy)."""
    per = (tx.filter(F.col("transaction_date").isNotNull() & F.col("amount").isNotNull())
           .groupBy(F.trunc("transaction_date", "month").alias("month"))
           .agg(F.count(F.lit(1)).alias("sales"),
                F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy).alias("_q")))
    return per.select("month", "sales", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def sales_by_make_month(tx: DataFrame) -> DataFrame:
    per = (tx.filter(F.col("transaction_date").isNotNull())
           .groupBy("car_name", F.trunc("transaction_date", "month").alias("month"))
           .agg(exact_money_sum("amount").alias("revenue"), F.count(F.lit(1)).alias("transactions")))
    w = Window.partitionBy("month").orderBy(F.col("revenue").desc())
    return per.withColumn("month_rank", F.rank().over(w).cast("int"))


def repeat_buyers(tx: DataFrame) -> DataFrame:
    """Buyers (first and last name as cleaned, both present) with two or more sales.

    One row per buyer: sales, makes (distinct non-NULL car names) and revenue (exact cents).
    """
    return (tx.filter(F.col("first_name").isNotNull() & F.col("last_name").isNotNull())
            .groupBy("first_name", "last_name")
            .agg(F.count(F.lit(1)).alias("sales"), F.count_distinct("car_name").alias("makes"),
                 exact_money_sum("amount").alias("revenue"))
            .filter(F.col("sales") >= 2))


def duplicate_transactions_report(raw: DataFrame) -> DataFrame:
    """Ids sent in two or more raw rows: copies, distinct versions, files, first and last file."""
    content = [c for c in raw.columns if c not in ("source_file", "source_row")]
    return (raw.filter(F.col("transaction_id").isNotNull()).groupBy("transaction_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct(F.struct(*content)).alias("versions"),
                 F.count_distinct("source_file").alias("files"),
                 F.min("source_file").alias("first_file"), F.max("source_file").alias("last_file"))
            .filter(F.col("copies") >= 2))


def _real_sales_date(col: str = "transaction_date"):
    return parse_sales_date(col).isNotNull()


def transaction_quality_report(raw: DataFrame) -> DataFrame:
    """Rule violations of the raw sales extracts, one row per rule."""
    amount = F.col("amount")
    year = truncate_to_int("car_model_year")
    rules = [
        ("not_null", "transaction_id", F.col("transaction_id").isNull()),
        ("not_null", "amount", amount.isNull() | F.isnan(amount)),
        ("not_null", "transaction_date", F.col("transaction_date").isNull()),
        ("not_null", "country", F.col("country").isNull()),
        ("range", "amount", amount.isNotNull() & ~F.isnan(amount) & ~amount.between(*AMOUNT_RANGE)),
        ("range", "car_model_year", F.col("car_model_year").isNotNull() & ~F.coalesce(year.between(FIRST_MODEL_YEAR, LAST_MODEL_YEAR), F.lit(False))),
        ("date_format", "transaction_date", F.col("transaction_date").isNotNull() & ~_real_sales_date()),
        ("pattern", "zip_code", F.col("zip_code").isNotNull() & ~F.col("zip_code").rlike(r"^[0-9]{5}\z")),
    ]
    unique = KeyRule("unique", "transaction_id", ("transaction_id",), F.col("transaction_id").isNotNull(), mode="all")
    return quality_report(raw, rules, unique, schema_ddl=RAW_TRANSACTIONS)


# Reasons a raw sale is listed for correction, in reporting order.
SALES_REASONS = ("missing_id", "missing_amount", "amount_out_of_range", "year_out_of_range", "bad_date", "missing_country")


def sale_reasons() -> F.Column:
    """Why validation would replace or blank values of a raw sale: the names of all reasons, none for a good one."""
    amount = F.col("amount")
    as_float = amount.cast("float")
    year = truncate_to_int("car_model_year")
    checks = {
        "missing_id": F.col("transaction_id").isNull(),
        "missing_amount": amount.isNull() | F.isnan(amount),
        "amount_out_of_range": amount.isNotNull() & ~F.isnan(amount) & ~as_float.between(*AMOUNT_RANGE),
        "year_out_of_range": F.coalesce(~year.between(FIRST_MODEL_YEAR, LAST_MODEL_YEAR), F.lit(True)),
        "bad_date": ~_real_sales_date(),
        "missing_country": F.col("country").isNull(),
    }
    return F.filter(F.array(*[F.when(checks[r], F.lit(r)) for r in SALES_REASONS]), lambda x: x.isNotNull())


def quarantine_transactions(raw: DataFrame) -> DataFrame:
    """Raw sales whose values validation replaced or blanked, with every reason that applies."""
    return (raw.select("source_file", "source_row", "transaction_id", sale_reasons().alias("reasons"))
            .filter(F.size("reasons") > 0))


# ---------------------------------------------------------------- jobs on the raw feed folder

def sales_trend_monthly_job(spark, tables):
    return sales_trend(transactions_from(spark, tables, ("amount", "transaction_date")), "month")


def sales_trend_daily_job(spark, tables):
    return sales_trend(transactions_from(spark, tables, ("amount", "transaction_date")), "day")


def sales_by_country_month_job(spark, tables):
    return sales_by_country_month(transactions_from(spark, tables, ("country", "amount", "transaction_date")))


def top_car_models_job(spark, tables):
    return top_car_models(transactions_from(spark, tables, ("car_name", "car_model", "amount")))


def payment_method_mix_job(spark, tables):
    return payment_method_mix(transactions_from(spark, tables, ("payment_method", "amount")))


def status_mix_monthly_job(spark, tables):
    return status_mix_monthly(transactions_from(spark, tables, ("transaction_status", "transaction_date")))


def model_year_distribution_job(spark, tables):
    return model_year_distribution(transactions_from(spark, tables, ("car_model_year", "amount")))


def amount_median_by_country_job(spark, tables):
    return amount_median_by_country(transactions_from(spark, tables, ("country", "amount")))


def amount_quantiles_approx_job(spark, tables):
    return amount_quantiles_approx(transactions_from(spark, tables, ("amount", "transaction_date")))


def sales_by_make_month_job(spark, tables):
    return sales_by_make_month(transactions_from(spark, tables, ("car_name", "amount", "transaction_date")))


def repeat_buyers_job(spark, tables):
    return repeat_buyers(transactions_from(spark, tables, ("first_name", "last_name", "car_name", "amount")))


def duplicate_transactions_report_job(spark, tables):
    return duplicate_transactions_report(raw_table(spark, tables, "car_transactions"))


def quality_report_transactions_job(spark, tables):
    return transaction_quality_report(raw_table(spark, tables, "car_transactions"))


def quarantine_transactions_job(spark, tables):
    return quarantine_transactions(raw_table(spark, tables, "car_transactions"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

def clean_transactions_sql(source: str = "car_transactions", order: str = "source_file DESC, source_row DESC",
                           carry: str = "", key: str = "transaction_id") -> str:
    """Validated sales in SQL: one row per ``key``, the first by ``order``; ``carry`` keeps extra columns."""
    return rf"""
SELECT transaction_id, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name,
       trim(car_name, ' ') AS car_name, trim(car_model, ' ') AS car_model, trim(country, ' ') AS country,
       zip_code, payment_method, transaction_status, amount, car_model_year,
       CASE WHEN regexp_full_match(transaction_date, '\d{{1,2}}/\d{{1,2}}/\d{{4}}')
            THEN CAST(try_strptime(transaction_date, '%m/%d/%Y') AS DATE) END AS transaction_date,
       source_file, source_row{carry}
FROM (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS rn
  FROM (
    SELECT transaction_id, first_name, last_name, car_name, car_model,
           COALESCE(country, 'Unknown') AS country, COALESCE(zip_code, '00000') AS zip_code,
           COALESCE(payment_method, 'unknown') AS payment_method,
           COALESCE(transaction_status, 'unknown') AS transaction_status,
           CASE WHEN a BETWEEN 0 AND 1e8 THEN a END AS amount,
           CASE WHEN y BETWEEN 1886 AND 2024 THEN y END AS car_model_year,
           transaction_date, source_file, source_row{carry}
    FROM (
      SELECT *, CAST(CASE WHEN amount IS NULL OR isnan(amount) THEN 0.0 ELSE amount END AS FLOAT) AS a,
             CASE WHEN NOT isnan(car_model_year) THEN TRY_CAST(trunc(car_model_year) AS INTEGER) END AS y
      FROM {source}
    ) t
  ) filled
) ranked
WHERE rn = 1
"""


CLEAN_TRANSACTIONS_SQL = clean_transactions_sql()

CENTS_SQL = "CAST(ROUND(CAST(amount AS DOUBLE), 2) AS DECIMAL(18,2))"
REVENUE_SQL = f"CAST(COALESCE(SUM({CENTS_SQL}), 0) AS DOUBLE)"

PUBLISH_TRANSACTIONS_SQL = with_ctes("SELECT * FROM transactions", transactions=CLEAN_TRANSACTIONS_SQL)

SALES_TREND_MONTHLY_SQL = with_ctes(f"""
SELECT p.month, p.revenue, p.transactions, (p.revenue - q.revenue) / NULLIF(q.revenue, 0) AS growth
FROM per p LEFT JOIN per q ON q.month = p.month - INTERVAL 1 MONTH
""", transactions=CLEAN_TRANSACTIONS_SQL, per=f"""
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, {REVENUE_SQL} AS revenue,
       CAST(COUNT(*) AS BIGINT) AS transactions
FROM transactions WHERE transaction_date IS NOT NULL GROUP BY 1""")

SALES_TREND_DAILY_SQL = with_ctes(f"""
SELECT p.day, p.revenue, p.transactions, (p.revenue - q.revenue) / NULLIF(q.revenue, 0) AS growth
FROM per p LEFT JOIN per q ON q.day = CAST(p.day - INTERVAL 1 DAY AS DATE)
""", transactions=CLEAN_TRANSACTIONS_SQL, per=f"""
SELECT transaction_date AS day, {REVENUE_SQL} AS revenue, CAST(COUNT(*) AS BIGINT) AS transactions
FROM transactions WHERE transaction_date IS NOT NULL GROUP BY 1""")

SALES_BY_COUNTRY_MONTH_SQL = with_ctes(f"""
SELECT country, CAST(date_trunc('month', transaction_date) AS DATE) AS month, {REVENUE_SQL} AS revenue,
       CAST(COUNT(*) AS BIGINT) AS transactions
FROM transactions WHERE transaction_date IS NOT NULL GROUP BY 1, 2
""", transactions=CLEAN_TRANSACTIONS_SQL)

TOP_CAR_MODELS_SQL = with_ctes(f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, transactions DESC, car_name NULLS LAST, car_model NULLS LAST) AS INTEGER) AS rank,
       car_name, car_model, revenue, transactions
FROM (SELECT car_name, car_model, {REVENUE_SQL} AS revenue, CAST(COUNT(*) AS BIGINT) AS transactions
      FROM transactions GROUP BY 1, 2) g
ORDER BY rank LIMIT 10
""", transactions=CLEAN_TRANSACTIONS_SQL)

PAYMENT_METHOD_MIX_SQL = with_ctes(f"""
SELECT payment_method, transactions, revenue, CAST(transactions AS DOUBLE) / SUM(transactions) OVER () AS share
FROM (SELECT payment_method, CAST(COUNT(*) AS BIGINT) AS transactions, {REVENUE_SQL} AS revenue
      FROM transactions GROUP BY 1) g
""", transactions=CLEAN_TRANSACTIONS_SQL)

STATUS_MIX_MONTHLY_SQL = with_ctes("""
SELECT month, transaction_status, transactions,
       CAST(transactions AS DOUBLE) / SUM(transactions) OVER (PARTITION BY month) AS share
FROM (SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, transaction_status,
             CAST(COUNT(*) AS BIGINT) AS transactions
      FROM transactions WHERE transaction_date IS NOT NULL GROUP BY 1, 2) g
""", transactions=CLEAN_TRANSACTIONS_SQL)

MODEL_YEAR_DISTRIBUTION_SQL = with_ctes("""
SELECT car_model_year, CAST(COUNT(*) AS BIGINT) AS transactions, AVG(CAST(amount AS DOUBLE)) AS avg_amount
FROM transactions GROUP BY 1
""", transactions=CLEAN_TRANSACTIONS_SQL)

AMOUNT_MEDIAN_BY_COUNTRY_SQL = with_ctes("""
SELECT country, CAST(COUNT(amount) AS BIGINT) AS sales,
       CAST(list_sort(list(amount))[COUNT(amount) // 2 + 1] AS DOUBLE) AS median_amount
FROM transactions WHERE amount IS NOT NULL GROUP BY 1
""", transactions=CLEAN_TRANSACTIONS_SQL)

SALES_BY_MAKE_MONTH_SQL = with_ctes(f"""
SELECT car_name, month, revenue, transactions,
       CAST(rank() OVER (PARTITION BY month ORDER BY revenue DESC) AS INTEGER) AS month_rank
FROM (SELECT car_name, CAST(date_trunc('month', transaction_date) AS DATE) AS month, {REVENUE_SQL} AS revenue,
             CAST(COUNT(*) AS BIGINT) AS transactions
      FROM transactions WHERE transaction_date IS NOT NULL GROUP BY 1, 2) g
""", transactions=CLEAN_TRANSACTIONS_SQL)

DUPLICATE_TRANSACTIONS_REPORT_SQL = """
SELECT transaction_id, CAST(COUNT(*) AS BIGINT) AS copies,
       CAST(COUNT(DISTINCT (first_name, last_name, car_name, car_model, country, zip_code, payment_method,
                            transaction_status, amount, car_model_year, transaction_date)) AS BIGINT) AS versions,
       CAST(COUNT(DISTINCT source_file) AS BIGINT) AS files, MIN(source_file) AS first_file, MAX(source_file) AS last_file
FROM car_transactions WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 2
"""

QUALITY_REPORT_TRANSACTIONS_SQL = rf"""
WITH p AS (SELECT *, CASE WHEN NOT isnan(car_model_year) THEN TRY_CAST(trunc(car_model_year) AS INTEGER) END AS y
           FROM car_transactions)
SELECT rule, "column", CAST(violations AS BIGINT) AS violations, CAST((SELECT COUNT(*) FROM p) AS BIGINT) AS rows FROM (
  SELECT 'not_null' AS rule, 'transaction_id' AS "column", COUNT(*) FILTER (WHERE transaction_id IS NULL) AS violations FROM p
  UNION ALL SELECT 'not_null', 'amount', COUNT(*) FILTER (WHERE amount IS NULL OR isnan(amount)) FROM p
  UNION ALL SELECT 'not_null', 'transaction_date', COUNT(*) FILTER (WHERE transaction_date IS NULL) FROM p
  UNION ALL SELECT 'not_null', 'country', COUNT(*) FILTER (WHERE country IS NULL) FROM p
  UNION ALL SELECT 'range', 'amount', COUNT(*) FILTER (WHERE amount IS NOT NULL AND NOT isnan(amount) AND NOT (amount BETWEEN 0 AND 1e8)) FROM p
  UNION ALL SELECT 'range', 'car_model_year',
         COUNT(*) FILTER (WHERE car_model_year IS NOT NULL AND NOT COALESCE(y BETWEEN 1886 AND 2024, false)) FROM p
  UNION ALL SELECT 'date_format', 'transaction_date',
         COUNT(*) FILTER (WHERE transaction_date IS NOT NULL AND NOT (regexp_full_match(transaction_date, '\d{{1,2}}/\d{{1,2}}/\d{{4}}')
                          AND try_strptime(transaction_date, '%m/%d/%Y') IS NOT NULL)) FROM p
  UNION ALL SELECT 'pattern', 'zip_code', COUNT(*) FILTER (WHERE zip_code IS NOT NULL AND NOT regexp_full_match(zip_code, '[0-9]{{5}}')) FROM p
  UNION ALL SELECT 'unique', 'transaction_id',
         (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM p WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING COUNT(*) > 1) d)
  UNION ALL SELECT 'schema', '*', {schema_check_sql('car_transactions',
      'transaction_id BIGINT, first_name VARCHAR, last_name VARCHAR, car_name VARCHAR, car_model VARCHAR, country VARCHAR, '
      'zip_code VARCHAR, payment_method VARCHAR, transaction_status VARCHAR, amount DOUBLE, car_model_year DOUBLE, '
      'transaction_date VARCHAR, source_file VARCHAR, source_row BIGINT')}
) r
"""

QUARANTINE_TRANSACTIONS_SQL = r"""
SELECT source_file, source_row, transaction_id, reasons FROM (
  SELECT source_file, source_row, transaction_id, list_filter([
      CASE WHEN transaction_id IS NULL THEN 'missing_id' END,
      CASE WHEN amount IS NULL OR isnan(amount) THEN 'missing_amount' END,
      CASE WHEN amount IS NOT NULL AND NOT isnan(amount) AND NOT (CAST(amount AS FLOAT) BETWEEN 0 AND 1e8) THEN 'amount_out_of_range' END,
      CASE WHEN NOT COALESCE((CASE WHEN NOT isnan(car_model_year) THEN TRY_CAST(trunc(car_model_year) AS INTEGER) END) BETWEEN 1886 AND 2024, false)
           THEN 'year_out_of_range' END,
      CASE WHEN NOT COALESCE(regexp_full_match(transaction_date, '\d{1,2}/\d{1,2}/\d{4}') AND try_strptime(transaction_date, '%m/%d/%Y') IS NOT NULL, false)
           THEN 'bad_date' END,
      CASE WHEN country IS NULL THEN 'missing_country' END], lambda x: x IS NOT NULL) AS reasons
  FROM car_transactions
) q WHERE len(reasons) > 0
"""

REPEAT_BUYERS_SQL = with_ctes(f"""
SELECT first_name, last_name, CAST(COUNT(*) AS BIGINT) AS sales, CAST(COUNT(DISTINCT car_name) AS BIGINT) AS makes,
       {REVENUE_SQL} AS revenue
FROM transactions WHERE first_name IS NOT NULL AND last_name IS NOT NULL
GROUP BY 1, 2 HAVING COUNT(*) >= 2
""", transactions=CLEAN_TRANSACTIONS_SQL)

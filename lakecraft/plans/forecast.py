"""Expected revenue per car make, from its trend and weekday pattern.

The model of a make is a level for each weekday plus a slope per day, fitted by least squares. Once a weekday's mean is taken
out of its days and revenues, the slope follows from two sums, so the fit is a few partial aggregations, whatever the number of sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecraft.functions.numeric import exact_money_sum
from lakecraft.plans.sqlref import with_ctes
from lakecraft.plans.transactions import CLEAN_TRANSACTIONS_SQL, REVENUE_SQL, transactions_from

FORECAST_DAYS = 28
#: A shorter history has weekdays with a single day, which say nothing about a trend.
LEAST_HISTORY_DAYS = 14


def daily_revenue(sales: DataFrame) -> DataFrame:
    """``revenue`` per ``car_name`` and ``day``, 0 on days without sales, from the first to the last day of any make."""
    dated = sales.where("transaction_date IS NOT NULL AND car_name IS NOT NULL")
    sold = dated.groupBy("car_name", F.col("transaction_date").alias("day")).agg(exact_money_sum("amount").alias("revenue"))
    span = sold.agg(F.min("day"), F.max("day")).first()
    if span[0] is None:
        return sold
    days = F.explode(F.sequence(F.lit(span[0]), F.lit(span[1])))
    return (sold.select("car_name").distinct().select("car_name", days.alias("day")).join(sold, ["car_name", "day"], "left")
            .select("car_name", "day", F.coalesce("revenue", F.lit(0.0)).alias("revenue")))


def sales_forecast(sales: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """``expected_revenue`` of each make on each of the next ``days`` days, and ``rmse``, how far the model is from its history.

    Sales without a date or make are left out. A history of fewer than ``LEAST_HISTORY_DAYS`` days gives no rows.
    """
    daily = daily_revenue(sales).withColumns({"weekday": F.weekday("day"), "t": F.unix_date("day").cast("double")})
    same = Window.partitionBy("car_name", "weekday")
    centred = daily.withColumns({"t_mean": F.avg("t").over(same), "level": F.avg("revenue").over(same)})
    dt, dy = F.col("t") - F.col("t_mean"), F.col("revenue") - F.col("level")
    whole = Window.partitionBy("car_name")
    fitted = centred.withColumn("slope", F.try_divide(F.sum(dt * dy).over(whole), F.sum(dt * dt).over(whole)))
    # Each weekday of a make keeps what its forecasts need: its means, and the squared errors of its history.
    weekdays = (fitted.groupBy("car_name", "weekday", "slope", "t_mean", "level")
                .agg(F.count("*").alias("n"), F.sum(F.pow(dy - F.col("slope") * dt, F.lit(2))).alias("squares"), F.max("day").alias("last")))
    models = weekdays.withColumns({"rmse": F.sqrt(F.sum("squares").over(whole) / F.sum("n").over(whole)), "history": F.sum("n").over(whole), "last": F.max("last").over(whole)})
    ahead = models.where(F.col("history") >= LEAST_HISTORY_DAYS).withColumn("day", F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", days))))
    return (ahead.where(F.weekday("day") == F.col("weekday"))
            .select("car_name", "day", (F.col("level") + F.col("slope") * (F.unix_date("day") - F.col("t_mean"))).alias("expected_revenue"), "rmse"))


def sales_forecast_daily_job(spark: SparkSession, tables: str) -> DataFrame:
    return sales_forecast(transactions_from(spark, tables, ("car_name", "amount", "transaction_date")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

SALES_FORECAST_DAILY_SQL = with_ctes(f"""
SELECT m.car_name, CAST(s.last + CAST(a.i AS INTEGER) AS DATE) AS day, w.level + m.slope * (s.n + a.i - 1 - w.t_mean) AS expected_revenue, m.rmse
FROM models m CROSS JOIN span s CROSS JOIN range(1, {FORECAST_DAYS + 1}) a(i)
JOIN (SELECT DISTINCT car_name, weekday, t_mean, level FROM centred) w
  ON w.car_name = m.car_name AND w.weekday = isodow(s.last + CAST(a.i AS INTEGER))
WHERE s.n >= {LEAST_HISTORY_DAYS}""", transactions=CLEAN_TRANSACTIONS_SQL, sold=f"""
SELECT car_name, transaction_date AS day, {REVENUE_SQL} AS revenue FROM transactions WHERE transaction_date IS NOT NULL AND car_name IS NOT NULL GROUP BY 1, 2""", span="""
SELECT MIN(day) AS first, MAX(day) AS last, date_diff('day', MIN(day), MAX(day)) + 1 AS n FROM sold""", centred="""
SELECT *, AVG(t) OVER w AS t_mean, AVG(revenue) OVER w AS level
FROM (SELECT c.car_name, isodow(s.first + CAST(d.i AS INTEGER)) AS weekday, d.i AS t, COALESCE(r.revenue, 0) AS revenue
      FROM (SELECT DISTINCT car_name FROM sold) c CROSS JOIN span s CROSS JOIN range(0, 100000) d(i)
      LEFT JOIN sold r ON r.car_name = c.car_name AND r.day = s.first + CAST(d.i AS INTEGER) WHERE d.i < s.n) x
WINDOW w AS (PARTITION BY car_name, weekday)""", slopes="""
SELECT car_name, SUM((t - t_mean) * (revenue - level)) / SUM((t - t_mean) * (t - t_mean)) AS slope FROM centred GROUP BY 1""", models="""
SELECT c.car_name, ANY_VALUE(s.slope) AS slope, SQRT(AVG(POW(revenue - level - s.slope * (t - t_mean), 2))) AS rmse
FROM centred c JOIN slopes s ON s.car_name = c.car_name GROUP BY 1""")

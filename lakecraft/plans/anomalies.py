"""Days on which a campaign departs from its own weekday pattern."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecraft.functions.timestamps import utc_date
from lakecraft.plans.ads import CLEAN_AD_EVENTS_SQL, KPI_SQL, ad_events_from, campaign_kpis
from lakecraft.plans.sqlref import with_ctes

#: Earlier days of a weekday that make a pattern, earlier days with a pattern that tell how far days stray from it, and how many such
#: distances are too far (three standard deviations, if days were normally distributed).
LEAST_WEEKDAYS, LEAST_DAYS, MOST_SPREADS = 4, 7, 4.4478


def upper_median_before(value: Column, window, least: int) -> Column:
    """The upper median of the earlier rows' values in ``window``; NULL if there are fewer than ``least``."""
    earlier = F.sort_array(F.collect_list(value).over(window.rowsBetween(Window.unboundedPreceding, -1)))
    return F.when(F.size(earlier) >= least, F.get(earlier, F.floor(F.size(earlier) / 2).cast("int")))


def spend_anomalies(ad_events: DataFrame, least_weekdays: int = LEAST_WEEKDAYS, least_days: int = LEAST_DAYS, most_spreads: float = MOST_SPREADS) -> DataFrame:
    """Spend and click-through rates of a campaign's day that lie more than ``most_spreads`` spreads from what is typical.

    ``typical`` is the median of the same weekday before, ``spread`` the median distance of earlier days from what was typical for them. Both
    look back only, so later events never change a verdict. A day without events has no spend and no rate.

    Events are summed per campaign and day first; after that, a campaign has one row a day and measure.
    """
    daily = campaign_kpis(ad_events.where("timestamp IS NOT NULL AND campaignID IS NOT NULL"), ("campaignID", utc_date("timestamp").alias("day")), with_rows=False)
    spans = daily.groupBy("campaignID").agg(F.sequence(F.min("day"), F.max("day")).alias("days")).select("campaignID", F.explode("days").alias("day"))
    whole = spans.join(daily, ["campaignID", "day"], "left")
    values = F.inline(F.array(*(F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in (("spend", F.coalesce("spend", F.lit(0.0))), ("ctr", F.col("ctr"))))))
    measured = whole.select("campaignID", "day", values).where("value IS NOT NULL")
    series = ["campaignID", "measure"]
    typical = measured.withColumn("typical", upper_median_before(F.col("value"), Window.partitionBy(*series, F.weekday("day")).orderBy("day"), least_weekdays))
    # Days without a pattern have a NULL distance, which a list leaves out.
    judged = typical.withColumn("spread", upper_median_before(F.abs(F.col("value") - F.col("typical")), Window.partitionBy(*series).orderBy("day"), least_days))
    return (judged.where(F.abs(F.col("value") - F.col("typical")) > most_spreads * F.col("spread"))
            .select("campaignID", "day", "measure", "value", "typical", "spread"))


def ad_spend_anomalies_job(spark: SparkSession, tables: str) -> DataFrame:
    return spend_anomalies(ad_events_from(spark, tables, ("cost",)))


# ---------------------------------------------------------------- reference SQL (DuckDB)

AD_SPEND_ANOMALIES_SQL = with_ctes(f"""
SELECT campaignID, day, measure, value, typical, spread
FROM (SELECT t.*, (SELECT CASE WHEN COUNT(*) >= {LEAST_DAYS} THEN list_sort(list(abs(e.value - e.typical)))[COUNT(*) // 2 + 1] END FROM typical e
                   WHERE e.campaignID = t.campaignID AND e.measure = t.measure AND e.day < t.day AND e.typical IS NOT NULL) AS spread FROM typical t) j
WHERE abs(value - typical) > {MOST_SPREADS} * spread""", ad_events=CLEAN_AD_EVENTS_SQL, daily=f"""
SELECT campaignID, day, spend, CAST(clicks AS DOUBLE) / NULLIF(impressions, 0) AS ctr
FROM (SELECT campaignID, CAST(timestamp AS DATE) AS day, {KPI_SQL} FROM ad_events WHERE timestamp IS NOT NULL AND campaignID IS NOT NULL GROUP BY 1, 2) k""", whole="""
SELECT s.campaignID, s.day, COALESCE(d.spend, 0) AS spend, d.ctr
FROM (SELECT campaignID, CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM daily GROUP BY 1) s LEFT JOIN daily d USING (campaignID, day)""", measured="""
SELECT campaignID, day, 'spend' AS measure, spend AS value FROM whole UNION ALL SELECT campaignID, day, 'ctr', ctr FROM whole WHERE ctr IS NOT NULL""", typical=f"""
SELECT m.*, (SELECT CASE WHEN COUNT(*) >= {LEAST_WEEKDAYS} THEN list_sort(list(e.value))[COUNT(*) // 2 + 1] END FROM measured e
             WHERE e.campaignID = m.campaignID AND e.measure = m.measure AND e.day < m.day AND isodow(e.day) = isodow(m.day)) AS typical FROM measured m""")

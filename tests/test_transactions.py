import pytest

from lakecraft.plans import transactions as tx
from tests.helpers import assert_same_rows

CASES = [
    (tx.publish_transactions_job, tx.PUBLISH_TRANSACTIONS_SQL),
    (tx.sales_trend_monthly_job, tx.SALES_TREND_MONTHLY_SQL),
    (tx.sales_trend_daily_job, tx.SALES_TREND_DAILY_SQL),
    (tx.sales_by_country_month_job, tx.SALES_BY_COUNTRY_MONTH_SQL),
    (tx.top_car_models_job, tx.TOP_CAR_MODELS_SQL),
    (tx.payment_method_mix_job, tx.PAYMENT_METHOD_MIX_SQL),
    (tx.status_mix_monthly_job, tx.STATUS_MIX_MONTHLY_SQL),
    (tx.model_year_distribution_job, tx.MODEL_YEAR_DISTRIBUTION_SQL),
    (tx.amount_median_by_country_job, tx.AMOUNT_MEDIAN_BY_COUNTRY_SQL),
    (tx.sales_by_make_month_job, tx.SALES_BY_MAKE_MONTH_SQL),
    (tx.duplicate_transactions_report_job, tx.DUPLICATE_TRANSACTIONS_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_sales_job_matches_reference(spark, sf001, job, sql):
    assert assert_same_rows(job(spark, sf001), sql, sf001) > 0

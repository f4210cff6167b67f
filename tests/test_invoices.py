import pytest
from pyspark.sql import functions as F

from ledgerml.plans import invoices
from tests.oracle import assert_matches_sql

EXACT = [
    (invoices.invoice_clean, invoices.INVOICE_CLEAN_SQL),
    (invoices.invoice_summary, invoices.INVOICE_SUMMARY_SQL),
    (invoices.invoice_null_profile, invoices.INVOICE_NULL_PROFILE_SQL),
    (invoices.invoice_duplicate_count, invoices.INVOICE_DUPLICATE_COUNT_SQL),
    (invoices.invoice_preview, invoices.INVOICE_PREVIEW_SQL),
    (invoices.invoice_amount_describe, invoices.INVOICE_AMOUNT_DESCRIBE_SQL),
    (invoices.customer_rfm, invoices.CUSTOMER_RFM_SQL),
    (invoices.customer_churn_labels, invoices.CUSTOMER_CHURN_LABELS_SQL),
    (invoices.customer_lapse, invoices.CUSTOMER_LAPSE_SQL),
    (invoices.customer_distinct, invoices.CUSTOMER_DISTINCT_SQL),
    (invoices.recent_invoices, invoices.RECENT_INVOICES_SQL),
    (invoices.invoice_ratio_to_customer_mean, invoices.INVOICE_RATIO_TO_CUSTOMER_MEAN_SQL),
    (invoices.invoice_features, invoices.INVOICE_FEATURES_SQL),
    (invoices.monthly_revenue, invoices.MONTHLY_REVENUE_SQL),
    (invoices.monthly_revenue_by_customer, invoices.MONTHLY_REVENUE_BY_CUSTOMER_SQL),
    (invoices.revenue_rolling_mean, invoices.REVENUE_ROLLING_MEAN_SQL),
    (invoices.revenue_forecast_naive, invoices.REVENUE_FORECAST_NAIVE_SQL),
    (invoices.customer_revenue_forecast_naive, invoices.CUSTOMER_REVENUE_FORECAST_NAIVE_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_duckdb_query(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), sql, data_dir, rel=1e-7, abs_=1e-6)


def test_count_approx_within_five_percent(spark, mid_dir):
    got = invoices.customer_count_approx(spark, mid_dir).first()
    exact = invoices.customer_distinct(spark, mid_dir).count()
    assert abs(got["customers"] - exact) <= 0.05 * exact
    assert got["rows"] == invoices.invoice_clean(spark, mid_dir).count()


def test_quantiles_approx_rank_window(spark, mid_dir):
    amounts = sorted(r[0] for r in invoices.invoice_clean(spark, mid_dir).select("amount").collect())
    n = len(amounts)
    for row in invoices.invoice_amount_quantiles_approx(spark, mid_dir).collect():
        ranks = [i for i, v in enumerate(amounts) if v == row["value"]]
        assert ranks, "value must occur in the data"
        assert min(abs(r - row["q"] * n) for r in ranks) <= 0.01 * n + 1

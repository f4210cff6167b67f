"""Invoice jobs: the canonical table, its profiles, customer metrics and monthly series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerml.operators import cleaning, customers, profiling, timeseries
from ledgerml.plans.sqlparts import with_clean
from ledgerml.session import fresh_dir
from ledgerml.sources.files import written
from ledgerml.sources.models import save_model
from ledgerml.sources.tables import read_table


def load_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw invoice export, cleaned."""
    return cleaning.clean_invoices(read_table(spark, data_dir, "invoices"))


# ------------------------------------------------------------------ the canonical table

def invoice_clean(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Raw export to typed invoices (see ``cleaning.clean_invoices``)."""
    output_dir = output_dir or fresh_dir(spark, "invoice-clean")
    return written(load_clean(spark, data_dir), f"{output_dir}/invoices_clean")


INVOICE_CLEAN_SQL = with_clean("SELECT * FROM clean")


def invoice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, first and last invoice date and total revenue of the cleaned invoices."""
    return profiling.dataset_summary(load_clean(spark, data_dir))


INVOICE_SUMMARY_SQL = with_clean("""
SELECT count(*) AS rows, CAST(min(ts) AS DATE) AS date_start, CAST(max(ts) AS DATE) AS date_end,
       coalesce(sum(amount), 0.0) AS total_revenue
FROM clean""")


def invoice_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored type and non-null count of every raw invoice column."""
    return profiling.null_profile(read_table(spark, data_dir, "invoices"))


INVOICE_NULL_PROFILE_SQL = """
SELECT 'inv_no' AS column_name, 'string' AS data_type, count(inv_no) AS non_null, count(*) AS rows FROM invoices
UNION ALL SELECT 'inv_date', 'string', count(inv_date), count(*) FROM invoices
UNION ALL SELECT 'customer_name', 'string', count(customer_name), count(*) FROM invoices
UNION ALL SELECT 'document_total', 'string', count(document_total), count(*) FROM invoices
UNION ALL SELECT 'loaded_at', 'timestamp_ntz', count(loaded_at), count(*) FROM invoices
"""


def invoice_quarantine(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Raw invoice rows whose date or amount can't be read: cleaning drops the first and counts the second as 0."""
    output_dir = output_dir or fresh_dir(spark, "invoice-quarantine")
    return written(cleaning.unreadable_invoices(read_table(spark, data_dir, "invoices")), f"{output_dir}/quarantine")


def invoice_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows, and raw rows that repeat an earlier row exactly."""
    return profiling.duplicate_count(read_table(spark, data_dir, "invoices"))


INVOICE_DUPLICATE_COUNT_SQL = """
SELECT count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM invoices) d) AS duplicate_rows
FROM invoices
"""


def invoice_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` cleaned invoices in time order (a top-n, not a full sort)."""
    order = ["ts", "invoice_id", "customer", "amount", "loaded_at"]
    top = load_clean(spark, data_dir).select(*order).orderBy(*order).limit(n)
    # The window runs over the n selected rows only.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "invoice_id", "ts", "customer", "amount", "loaded_at")


INVOICE_PREVIEW_SQL = with_clean("""
SELECT CAST(row_number() OVER (ORDER BY ts, invoice_id, customer, amount, loaded_at) AS INTEGER) AS position,
       invoice_id, ts, customer, amount, loaded_at
FROM clean ORDER BY ts, invoice_id, customer, amount, loaded_at LIMIT 5""")


def invoice_amount_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, extremes and exact quartiles of cleaned amounts."""
    d = profiling.describe(load_clean(spark, data_dir), ["amount"])
    return d.drop("column_name")


INVOICE_AMOUNT_DESCRIBE_SQL = with_clean("""
SELECT count(amount) AS count, avg(amount) AS mean, stddev_samp(amount) AS std, min(amount) AS min,
       quantile_cont(amount, 0.25) AS p25, quantile_cont(amount, 0.5) AS p50,
       quantile_cont(amount, 0.75) AS p75, max(amount) AS max
FROM clean""")


def invoice_amount_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles of cleaned amounts with rank error at most 1% of the rows (one pass, no sort)."""
    qs = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    return profiling.approx_quantiles(load_clean(spark, data_dir), "amount", qs, accuracy=1000)


# ------------------------------------------------------------------ customers

def customer_rfm(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Recency (days to the day after the last invoice), frequency (rows) and monetary per customer."""
    output_dir = output_dir or fresh_dir(spark, "customer-rfm")
    return written(customers.rfm(load_clean(spark, data_dir)), f"{output_dir}/rfm")


CUSTOMER_RFM_SQL = with_clean("""
, act AS (SELECT customer, max(ts) AS last_ts, count(*) AS frequency, sum(amount) AS monetary
          FROM clean GROUP BY customer)
, snap AS (SELECT max(last_ts) + INTERVAL 1 DAY AS snapshot FROM act)
SELECT customer, CAST(date_diff('microsecond', last_ts, snapshot) // 86400000000 AS BIGINT) AS recency,
       frequency, monetary
FROM act, snap""")


def customer_churn_labels(spark: SparkSession, data_dir: str, days_window: int = 90,
                          output_dir: str | None = None) -> DataFrame:
    """churn = 1 for customers without an invoice in the last ``days_window`` days of the data."""
    output_dir = output_dir or fresh_dir(spark, "customer-churn-labels")
    return written(customers.churn_labels(load_clean(spark, data_dir), days_window), f"{output_dir}/churn_labels")


CUSTOMER_CHURN_LABELS_SQL = with_clean("""
, act AS (SELECT customer, max(ts) AS last_ts FROM clean GROUP BY customer)
, lim AS (SELECT max(last_ts) - INTERVAL 90 DAY AS cutoff FROM act)
SELECT customer, CAST(CASE WHEN last_ts > cutoff THEN 0 ELSE 1 END AS INTEGER) AS churn
FROM act, lim""")


def customer_lapse(spark: SparkSession, data_dir: str, days_window: int = 90) -> DataFrame:
    """Which customers lapsed and what they were worth: RFM and churn per customer."""
    return customers.customer_lapse(load_clean(spark, data_dir), days_window)


CUSTOMER_LAPSE_SQL = with_clean("""
, act AS (SELECT customer, max(ts) AS last_ts, count(*) AS frequency, sum(amount) AS monetary
          FROM clean GROUP BY customer)
, lim AS (SELECT max(last_ts) AS latest FROM act)
SELECT customer,
       CAST(date_diff('microsecond', last_ts, latest + INTERVAL 1 DAY) // 86400000000 AS BIGINT) AS recency,
       frequency, monetary,
       CAST(CASE WHEN last_ts > latest - INTERVAL 90 DAY THEN 0 ELSE 1 END AS INTEGER) AS churn
FROM act, lim""")


def customer_rfm_as_of(spark: SparkSession, data_dir: str, days_window: int = 90) -> DataFrame:
    """Recency, frequency and monetary value as they stood ``days_window`` days before the last invoice."""
    return customers.rfm_as_of(load_clean(spark, data_dir), days_window)


CUSTOMER_RFM_AS_OF_SQL = with_clean("""
, past AS (SELECT * FROM clean WHERE ts <= (SELECT max(ts) FROM clean) - INTERVAL 90 DAY)
, act AS (SELECT customer, max(ts) AS last_ts, count(*) AS frequency, sum(amount) AS monetary
          FROM past GROUP BY customer)
, snap AS (SELECT max(last_ts) + INTERVAL 1 DAY AS snapshot FROM act)
SELECT customer, CAST(date_diff('microsecond', last_ts, snapshot) // 86400000000 AS BIGINT) AS recency,
       frequency, monetary
FROM act, snap""")


def customer_name_merge(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every spelling of a customer with its most frequent spelling, so that revenue isn't split by typing."""
    output_dir = output_dir or fresh_dir(spark, "customer-name-merge")
    named = read_table(spark, data_dir, "invoices").where(F.col("customer_name").isNotNull())
    return written(customers.merge_names(cleaning.clean_invoices(named)), f"{output_dir}/customer_names")


def customer_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleaned customer names (exact after trimming; 'nan' included)."""
    return profiling.distinct_values(load_clean(spark, data_dir), "customer")


CUSTOMER_DISTINCT_SQL = with_clean("SELECT DISTINCT customer FROM clean")


def customer_count_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct customers (1% relative std) and the exact row count."""
    est = profiling.approx_distinct(load_clean(spark, data_dir), "customer", rsd=0.01)
    return est.select(F.col("distinct").alias("customers"), "rows")


def recent_invoices(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    """Cleaned invoices strictly after (largest ts - ``days`` days)."""
    recent = cleaning.filter_recent(load_clean(spark, data_dir), days)
    return recent.select("invoice_id", "ts", "customer", "amount", "loaded_at")


RECENT_INVOICES_SQL = with_clean("""
SELECT invoice_id, ts, customer, amount, loaded_at FROM clean
WHERE ts > (SELECT max(ts) FROM clean) - INTERVAL 90 DAY""")


def invoice_ratio_to_customer_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each invoice's amount over its customer's mean amount (+1e-6)."""
    out = customers.ratio_to_group_mean(load_clean(spark, data_dir))
    return out.select("invoice_id", "ts", "customer", "amount", "cust_mean", "ratio")


INVOICE_RATIO_TO_CUSTOMER_MEAN_SQL = with_clean("""
, m AS (SELECT customer, avg(amount) AS cust_mean FROM clean GROUP BY customer)
SELECT invoice_id, ts, c.customer, amount, cust_mean,
       CASE WHEN cust_mean + 0.000001 <> 0 THEN amount / (cust_mean + 0.000001) END AS ratio
FROM clean c JOIN m ON c.customer = m.customer""")


def invoice_features(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per-invoice regression features; the customer encoder is saved with them."""
    output_dir = output_dir or fresh_dir(spark, "invoice-features")
    features, encoder = customers.invoice_features(load_clean(spark, data_dir))
    save_model(encoder, f"{output_dir.rstrip('/')}/customer_encoder")
    return features


INVOICE_FEATURES_SQL = with_clean("""
, m AS (SELECT customer, avg(amount) AS cust_avg, count(*) AS cust_count FROM clean GROUP BY customer)
, enc AS (SELECT customer, CAST(row_number() OVER (ORDER BY customer) - 1 AS INTEGER) AS customer_enc FROM m)
SELECT invoice_id, ts, c.customer, amount, coalesce(cust_avg, 0.0) AS cust_avg,
       coalesce(cust_count, 0) AS cust_count, CAST(month(ts) AS INTEGER) AS month,
       CAST(isodow(ts) - 1 AS INTEGER) AS dayofweek,
       CAST(day(ts) = 1 AS INTEGER) AS is_month_start,
       CAST(CAST(ts AS DATE) = last_day(ts) AS INTEGER) AS is_month_end,
       coalesce(customer_enc, 0) AS customer_enc
FROM clean c JOIN m ON c.customer = m.customer JOIN enc ON c.customer = enc.customer""")


# ------------------------------------------------------------------ monthly series

def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per month end over the whole span, empty months 0."""
    return timeseries.resample_monthly(load_clean(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Total revenue per calendar month (ds = month end), with empty months as 0."""
    output_dir = output_dir or fresh_dir(spark, "monthly-revenue")
    return written(monthly_series(spark, data_dir), f"{output_dir}/monthly_timeseries")


MONTHLY_REVENUE_SQL = with_clean("""
, s AS (SELECT date_trunc('month', ts) AS m, sum(amount) AS y FROM clean GROUP BY 1)
, span AS (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS m FROM s)
SELECT CAST(last_day(span.m) AS DATE) AS ds, coalesce(s.y, 0.0) AS y
FROM span LEFT JOIN s ON span.m = s.m""")


def monthly_revenue_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per customer over each customer's own active span, gaps 0."""
    return timeseries.resample_monthly(load_clean(spark, data_dir), keys=["customer"])


MONTHLY_REVENUE_BY_CUSTOMER_SQL = with_clean("""
, s AS (SELECT customer, date_trunc('month', ts) AS m, sum(amount) AS y FROM clean GROUP BY 1, 2)
, span AS (SELECT customer, unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS m FROM s GROUP BY customer)
SELECT span.customer, CAST(last_day(span.m) AS DATE) AS ds, coalesce(s.y, 0.0) AS y
FROM span LEFT JOIN s ON span.customer = s.customer AND span.m = s.m""")


def revenue_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-month trailing mean of monthly revenue (the monthly series is one short row set)."""
    return timeseries.rolling_mean(monthly_series(spark, data_dir), "y", "ds", 3)


REVENUE_ROLLING_MEAN_SQL = MONTHLY_REVENUE_SQL.replace(
    "SELECT CAST(last_day(span.m) AS DATE) AS ds, coalesce(s.y, 0.0) AS y\nFROM span LEFT JOIN s ON span.m = s.m",
    "SELECT ds, y, avg(y) OVER (ORDER BY ds ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ma3 FROM ("
    "SELECT CAST(last_day(span.m) AS DATE) AS ds, coalesce(s.y, 0.0) AS y\nFROM span LEFT JOIN s ON span.m = s.m) t")


def revenue_forecast_naive(spark: SparkSession, data_dir: str, periods: int = 12,
                           output_dir: str | None = None) -> DataFrame:
    """Mean of the last three months, repeated for the next ``periods`` month ends."""
    output_dir = output_dir or fresh_dir(spark, "revenue-forecast-naive")
    return written(timeseries.forecast_naive(monthly_series(spark, data_dir), periods), f"{output_dir}/naive_forecast")


REVENUE_FORECAST_NAIVE_SQL = MONTHLY_REVENUE_SQL.replace(
    "SELECT CAST(last_day(span.m) AS DATE) AS ds, coalesce(s.y, 0.0) AS y\nFROM span LEFT JOIN s ON span.m = s.m",
    """, ser AS (SELECT CAST(last_day(span.m) AS DATE) AS ds, coalesce(s.y, 0.0) AS y FROM span LEFT JOIN s ON span.m = s.m)
, lastm AS (SELECT max(ds) AS last_ds, (SELECT avg(y) FROM (SELECT y FROM ser ORDER BY ds DESC LIMIT 3)) AS level FROM ser)
SELECT CAST(last_day(last_ds + to_months(CAST(k AS INTEGER))) AS DATE) AS ds, level AS yhat, 'naive' AS method
FROM lastm, range(1, 13) r(k)""")


def customer_revenue_forecast_naive(spark: SparkSession, data_dir: str, periods: int = 12) -> DataFrame:
    """The three-month-mean forecast for every customer's monthly series at once."""
    series = timeseries.resample_monthly(load_clean(spark, data_dir), keys=["customer"])
    return timeseries.forecast_naive(series, periods, keys=["customer"])


CUSTOMER_REVENUE_FORECAST_NAIVE_SQL = MONTHLY_REVENUE_BY_CUSTOMER_SQL.replace(
    "SELECT span.customer, CAST(last_day(span.m) AS DATE) AS ds, coalesce(s.y, 0.0) AS y\n"
    "FROM span LEFT JOIN s ON span.customer = s.customer AND span.m = s.m",
    """, ser AS (SELECT span.customer, CAST(last_day(span.m) AS DATE) AS ds, coalesce(s.y, 0.0) AS y
             FROM span LEFT JOIN s ON span.customer = s.customer AND span.m = s.m)
, ranked AS (SELECT *, row_number() OVER (PARTITION BY customer ORDER BY ds DESC) AS r FROM ser)
, lastm AS (SELECT customer, max(ds) AS last_ds, avg(y) AS level FROM ranked WHERE r <= 3 GROUP BY customer)
SELECT customer, CAST(last_day(last_ds + to_months(CAST(k AS INTEGER))) AS DATE) AS ds, level AS yhat, 'naive' AS method
FROM lastm, range(1, 13) r(k)""")

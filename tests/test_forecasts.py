import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from ledgerml.plans import forecasts, invoices


def _month_ends(n, start="2018-01-31"):
    return [d.date() for d in pd.date_range(start, periods=n, freq="ME")]


def test_customer_forecast_naive_rows_equal_naive_job(spark, small_dir):
    chain = forecasts.customer_revenue_forecast(spark, small_dir).where(F.col("method") == "naive")
    naive = invoices.customer_revenue_forecast_naive(spark, small_dir)
    joined = chain.alias("c").join(naive.alias("n"), ["customer", "ds"])
    assert joined.where(F.col("c.yhat") != F.col("n.yhat")).count() == 0
    assert joined.count() == chain.count()

"""Revenue forecasts: the invoice job's chain and each model on its own, overall and per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerml.operators import forecasting, timeseries
from ledgerml.plans.invoices import load_clean, monthly_series
from ledgerml.session import fresh_dir, materialize
from ledgerml.sources.files import write_table, written


def revenue_forecast_additive(spark: SparkSession, data_dir: str, periods: int = 12) -> DataFrame:
    """Trend-and-season model of monthly revenue: fitted history and 12 future months with 80% bounds."""
    return forecasting.forecast_additive(monthly_series(spark, data_dir), periods)


def revenue_forecast_sarima(spark: SparkSession, data_dir: str, periods: int = 12) -> DataFrame:
    """Seasonal ARIMA (1,1,1)(1,1,1,12) forecast of the next 12 months of revenue."""
    return forecasting.forecast_sarima(monthly_series(spark, data_dir), periods)


def revenue_forecast(spark: SparkSession, data_dir: str, periods: int = 12, prefer: str = "additive",
                     output_dir: str | None = None) -> DataFrame:
    """The invoice job's forecast: trend-and-season, else seasonal ARIMA, else the three-month mean."""
    output_dir = output_dir or fresh_dir(spark, "revenue-forecast")
    out = forecasting.forecast_chain(monthly_series(spark, data_dir), periods, prefer=prefer)
    method = out.select(F.first("method")).first()[0]
    return written(out, f"{output_dir}/{method}_forecast")


def revenue_forecast_backtest(spark: SparkSession, data_dir: str, months: int = 12,
                              output_dir: str | None = None) -> DataFrame:
    """Each method's forecast of the last ``months`` known months from those before, beside the actual revenue.

    A method that can't be fitted to the history has no rows; without any history there are none at all.
    """
    output_dir = output_dir or fresh_dir(spark, "revenue-forecast-backtest")
    series = materialize(monthly_series(spark, data_dir))
    split = F.last_day(F.add_months(series.select(F.max("ds")).scalar(), -months))
    history, held_out = series.where(F.col("ds") <= split), series.where(F.col("ds") > split)
    additive = forecasting.forecast_additive(history, months).select("ds", "yhat", F.lit("additive").alias("method"))
    forecasts = additive.unionByName(forecasting.forecast_sarima(history, months)).unionByName(
        timeseries.forecast_naive(history, months))
    out = written(forecasts.join(held_out, "ds").select("method", "ds", F.col("y").alias("actual"), "yhat"),
                  f"{output_dir}/backtest")
    error = F.col("actual") - F.col("yhat")
    write_table(out.groupBy("method").agg(F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse")),
                f"{output_dir}/errors")
    return out


def customer_revenue_forecast(spark: SparkSession, data_dir: str, periods: int = 12) -> DataFrame:
    """Twelve future months for every customer, the method chosen per customer."""
    series = timeseries.resample_monthly(load_clean(spark, data_dir), keys=["customer"])
    return forecasting.forecast_chain(series, periods, keys=["customer"])

"""Market price jobs: series extraction, scaling, lag windows, splits and rolling means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerml.operators import timeseries
from ledgerml.session import fresh_dir
from ledgerml.sources.models import save_model
from ledgerml.sources.tables import read_table


def load_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (symbol, trade_date) with a non-null close."""
    return timeseries.daily_series(read_table(spark, data_dir, "prices"))


def price_series(spark: SparkSession, data_dir: str, symbol: str | None = None,
                 start: str = "1900-01-01", end: str = "9999-12-31") -> DataFrame:
    """Closes of one symbol with start <= trade_date < end; fails when nothing matches.

    Without a symbol, the first symbol in code-point order is taken.
    """
    prices = read_table(spark, data_dir, "prices")
    sym = F.lit(symbol) if symbol is not None else prices.select(F.min("symbol")).scalar()
    rows = prices.where((F.col("symbol") == sym) & (F.col("trade_date") >= F.lit(start).cast("date"))
                        & (F.col("trade_date") < F.lit(end).cast("date")) & F.col("close").isNotNull())
    out = rows.select("trade_date", "close").dropDuplicates(["trade_date"])
    if out.isEmpty():
        raise ValueError(f"no prices for symbol {symbol!r} in [{start}, {end})")
    return out


PRICE_SERIES_SQL = """
SELECT DISTINCT trade_date, close FROM prices
WHERE symbol = (SELECT min(symbol) FROM prices) AND close IS NOT NULL
"""


def price_minmax_scale(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each symbol's closes scaled to [0, 1] by its own lo and hi (0 for a constant series), which are saved."""
    output_dir = output_dir or fresh_dir(spark, "price-minmax-scale")
    series = load_series(spark, data_dir)
    save_model(timeseries.minmax_params(series), f"{output_dir}/scaling")
    return timeseries.minmax_scale(series).select("symbol", "trade_date", "close", "scaled")


_SERIES_SQL = """
WITH s AS (SELECT DISTINCT symbol, trade_date, close FROM prices WHERE close IS NOT NULL)
"""

PRICE_MINMAX_SCALE_SQL = _SERIES_SQL + """
, b AS (SELECT symbol, min(close) AS lo, max(close) AS hi FROM s GROUP BY symbol)
SELECT s.symbol, trade_date, close, CASE WHEN hi > lo THEN (close - lo) / (hi - lo) ELSE 0.0 END AS scaled
FROM s JOIN b ON s.symbol = b.symbol
"""


def price_lag_windows(spark: SparkSession, data_dir: str, steps: int = 30) -> DataFrame:
    """Rows of the previous 30 closes (oldest first) and the next close, per symbol."""
    w = timeseries.lag_windows(load_series(spark, data_dir), steps)
    return w.select("symbol", "trade_date", "features", "label")


_WINDOWS_SQL = _SERIES_SQL + """
, p AS (SELECT symbol, trade_date, close,
               row_number() OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS pos,
               count(*) OVER (PARTITION BY symbol) AS n,
               list(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS features
        FROM s)
"""

PRICE_LAG_WINDOWS_SQL = _WINDOWS_SQL + """
SELECT symbol, trade_date, features, close AS label FROM p WHERE pos >= 30
"""


def price_split_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """95/5 chronological split into train and validation windows, with the in-sample fallback."""
    return timeseries.split_windows(load_series(spark, data_dir))


PRICE_SPLIT_WINDOWS_SQL = _WINDOWS_SQL + """
, q AS (SELECT *, CAST(floor(n * 0.95) AS BIGINT) AS n_train FROM p WHERE pos >= 30)
, r AS (SELECT *, (n - n_train) > 30 AS has_val, CAST(floor(n_train * 0.8) AS BIGINT) AS fb FROM q)
SELECT symbol, 'train' AS part, trade_date, false AS in_sample, features, close AS label FROM r WHERE pos < n_train
UNION ALL
SELECT symbol, 'validation', trade_date, false, features, close FROM r WHERE has_val AND pos >= n_train + 30
UNION ALL
SELECT symbol, 'validation', trade_date, true, features, close FROM r
WHERE NOT has_val AND pos < n_train AND pos >= fb + 30
"""


def price_last_closes(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """The latest 30 closes of every symbol, recency_rank 1 for the latest."""
    last = timeseries.last_values(load_series(spark, data_dir), n)
    return last.select("symbol", "trade_date", "close", F.col("recency_rank").cast("int"))


PRICE_LAST_CLOSES_SQL = _SERIES_SQL + """
SELECT symbol, trade_date, close, CAST(r AS INTEGER) AS recency_rank FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS r FROM s) x WHERE r <= 30
"""


def price_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each close and up to two preceding closes of the same symbol."""
    out = timeseries.rolling_mean(load_series(spark, data_dir), "close", "trade_date", 3, keys=["symbol"])
    return out.select("symbol", "trade_date", "close", "ma3")


PRICE_ROLLING_MEAN_SQL = _SERIES_SQL + """
SELECT symbol, trade_date, close,
       avg(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ma3
FROM s
"""

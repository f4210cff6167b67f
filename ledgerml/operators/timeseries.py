"""Regular and ordered series: resampling, rolling means, lag windows, splits, scaling.

Series are long tables ``(keys..., ds, y)`` with many series side by side;
every window is partitioned by the series keys, so one task holds one series
(bounded by the length of the calendar), never the fact table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _keys(keys: Sequence[str]) -> list[str]:
    return list(keys)


def resample_monthly(df: DataFrame, ts: str = "ts", value: str = "amount", keys: Sequence[str] = ()) -> DataFrame:
    """Sum of ``value`` per calendar month as ``(keys..., ds, y)``, ds = month end.

    Months without rows inside each series' range (its first to last month)
    are 0. The fact table is scanned once: a partial-then-final aggregate per
    (keys, month), then one small group per series holding its month sums as
    a map (bounded by the length of the calendar), from which the full month
    range is generated. No join.
    """
    keys = _keys(keys)
    month = F.trunc(F.col(ts), "month")
    sums = df.groupBy(*keys, month.alias("__m")).agg(F.sum(value).alias("__y"))
    per_series = sums.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("__m", "__y"))).alias("__sums"),
        F.min("__m").alias("__first"), F.max("__m").alias("__last"))
    months = per_series.select(*keys, "__sums",
                               F.explode(F.sequence("__first", "__last", F.expr("INTERVAL 1 MONTH"))).alias("__m"))
    return months.select(*keys, F.last_day("__m").alias("ds"),
                         F.coalesce(F.col("__sums")[F.col("__m")], F.lit(0.0)).cast("double").alias("y"))


def rolling_mean(series: DataFrame, value: str = "y", order: str = "ds", n: int = 3,
                 keys: Sequence[str] = (), name: str = "ma3") -> DataFrame:
    """Trailing mean of up to ``n`` observations, partial windows included.

    Without ``keys`` the whole frame is one series in one window partition, which
    is meant for a single short series such as the monthly revenue.
    """
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(1 - n, 0) if keys else \
        Window.orderBy(order).rowsBetween(1 - n, 0)
    return series.withColumn(name, F.avg(value).over(w))


def tail_mean(series: DataFrame, value: str = "y", order: str = "ds", n: int = 3,
              keys: Sequence[str] = ()) -> DataFrame:
    """Per series: its last ``order`` value and the mean of its last ``n`` values (``keys`` as in ``rolling_mean``)."""
    keys = _keys(keys)
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc()) if keys else Window.orderBy(F.col(order).desc())
    last = series.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= n)
    return last.groupBy(*keys).agg(F.max(order).alias("last_ds"), F.avg(value).alias("level"))


def future_month_ends(anchor: DataFrame, periods: int, last: str = "last_ds") -> DataFrame:
    """The next ``periods`` month ends after ``last`` for every anchor row (adds ``step`` and ``ds``)."""
    return anchor.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(periods)))).withColumn(
        "ds", F.last_day(F.add_months(F.col(last), F.col("step"))))


def forecast_naive(series: DataFrame, periods: int = 12, keys: Sequence[str] = (), n: int = 3) -> DataFrame:
    """Repeat the mean of the last ``n`` months for each of the next ``periods`` month ends."""
    keys = _keys(keys)
    anchor = tail_mean(series, "y", "ds", n, keys)
    fut = future_month_ends(anchor, periods)
    return fut.select(*keys, "ds", F.col("level").cast("double").alias("yhat"), F.lit("naive").alias("method"))


# ---------------------------------------------------------------- ordered price series

def daily_series(prices: DataFrame, key: str = "symbol", ts: str = "trade_date", value: str = "close") -> DataFrame:
    """Distinct (key, ts, value) rows with a non-null value; repeated rows count once."""
    return prices.select(key, ts, value).where(F.col(value).isNotNull()).dropDuplicates([key, ts])


def with_positions(series: DataFrame, key: str = "symbol", ts: str = "trade_date") -> DataFrame:
    """Add 0-based ``pos`` in date order and ``n`` (series length) per key."""
    w = Window.partitionBy(key).orderBy(ts)
    return series.withColumn("pos", F.row_number().over(w) - 1).withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy(key)))


def lag_windows(series: DataFrame, steps: int = 30, key: str = "symbol", ts: str = "trade_date",
                value: str = "close") -> DataFrame:
    """Rows of the previous ``steps`` values (oldest first) and the current value as label.

    Adds ``pos`` and ``n``; rows with fewer than ``steps`` predecessors are dropped.
    """
    w = Window.partitionBy(key).orderBy(ts)
    prev = F.collect_list(F.col(value).cast("double")).over(w.rowsBetween(-steps, -1))
    out = with_positions(series, key, ts).withColumn("features", prev)
    return out.where(F.col("pos") >= steps).select(
        key, ts, "pos", "n", "features", F.col(value).cast("double").alias("label"))


def split_windows(series: DataFrame, steps: int = 30, train_frac: float = 0.95, fallback_frac: float = 0.8,
                  key: str = "symbol", ts: str = "trade_date", value: str = "close") -> DataFrame:
    """Chronological train/validation windows per key, with the in-sample fallback.

    The first floor(train_frac * n) values train, the rest validate; windows are
    built inside each part. When validation yields no window, windows from the
    training values at positions floor(fallback_frac * n_train) onward are used
    and flagged ``in_sample``. All windows are lag windows of the whole series
    selected by position: one window pass, and a row goes to every part it belongs to.
    """
    win = lag_windows(series, steps, key, ts, value)
    n_train = F.floor(F.col("n") * F.lit(train_frac))
    win = win.withColumn("n_train", n_train.cast("long"))
    pos, has_validation = F.col("pos"), (F.col("n") - F.col("n_train")) > steps
    start = F.floor(F.col("n_train") * F.lit(fallback_frac))
    in_train = pos < F.col("n_train")
    parts = F.array_compact(F.array(
        F.when(in_train, F.struct(F.lit("train").alias("part"), F.lit(False).alias("in_sample"))),
        F.when(has_validation & (pos >= F.col("n_train") + steps),
               F.struct(F.lit("validation").alias("part"), F.lit(False).alias("in_sample"))),
        F.when(~has_validation & in_train & (pos >= start + steps),
               F.struct(F.lit("validation").alias("part"), F.lit(True).alias("in_sample")))))
    return win.withColumn("__p", F.explode(parts)).select(
        key, "__p.part", ts, "__p.in_sample", "features", "label")


def minmax_params(series: DataFrame, key: str = "symbol", value: str = "close") -> DataFrame:
    """Per key: ``lo`` and ``hi`` of the value, kept to map scaled values back."""
    return series.groupBy(key).agg(F.min(value).cast("double").alias("lo"), F.max(value).cast("double").alias("hi"))


def minmax_scale(series: DataFrame, key: str = "symbol", value: str = "close", name: str = "scaled") -> DataFrame:
    """(x - lo) / (hi - lo) per key; 0 for a constant series."""
    w = Window.partitionBy(key)
    lo = F.min(value).over(w)
    hi = F.max(value).over(w)
    return series.withColumn(name, F.when(hi > lo, (F.col(value) - lo) / (hi - lo)).otherwise(F.lit(0.0)))


def last_values(series: DataFrame, n: int = 30, key: str = "symbol", ts: str = "trade_date") -> DataFrame:
    """The latest ``n`` rows of every key with ``recency_rank`` 1 for the latest."""
    w = Window.partitionBy(key).orderBy(F.col(ts).desc())
    return series.withColumn("recency_rank", F.row_number().over(w)).where(F.col("recency_rank") <= n)

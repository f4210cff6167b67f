"""Price forecasting: one random forest over all symbols' 30-day windows, validation error, recursion.

Each symbol's closes are min-max scaled by its own range, so one forest pooled
over every symbol's training windows can serve all of them; predictions are
mapped back to price units with the symbol's lo and hi. The recursive forecast
keeps one state row per symbol (its latest 30 scaled values) and runs ten
narrow transforms, checkpointing the state after each step.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerml.operators import timeseries
from ledgerml.plans.prices import load_series
from ledgerml.session import fresh_dir, materialize
from ledgerml.sources.files import write_table
from ledgerml.sources.models import fingerprint, save_model, stored_model
from ledgerml.sources.tables import table_path

STEPS = 30
HORIZON = 10
N_TREES = 100
MAX_DEPTH = 8
SEED = 42


def scaled_series(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Series with ``scaled`` closes, and the per-symbol scaling table (symbol, lo, hi)."""
    series = load_series(spark, data_dir)
    scaling = materialize(timeseries.minmax_params(series))
    scaled = series.join(scaling, "symbol").withColumn(
        "scaled", F.when(F.col("hi") > F.col("lo"), (F.col("close") - F.col("lo")) / (F.col("hi") - F.col("lo")))
        .otherwise(F.lit(0.0)))
    return scaled, scaling


def fit_forest(spark: SparkSession, data_dir: str):
    """The pooled forest (fitted once per input) with the scaled windows and the scaling table."""
    scaled, scaling = scaled_series(spark, data_dir)
    windows = materialize(timeseries.split_windows(scaled.select("symbol", "trade_date", "scaled"),
                                                   STEPS, value="scaled")
                          .withColumn("__features", array_to_vector("features")))
    key = f"{fingerprint(spark, [table_path(data_dir, 'prices')])}-{N_TREES}-{MAX_DEPTH}-{SEED}"

    def fit():
        rf = RandomForestRegressor(featuresCol="__features", labelCol="label", numTrees=N_TREES, maxDepth=MAX_DEPTH,
                                   featureSubsetStrategy="all", seed=SEED)
        return rf.fit(windows.where(F.col("part") == "train"))

    model = stored_model(spark, "price-forest", key, fit, lambda m, p: save_model(m, p),
                         RandomForestRegressionModel.load)
    return model, windows, scaled, scaling


def recursive_forecast(model, scaled: DataFrame, scaling: DataFrame, horizon: int = HORIZON,
                       steps: int = STEPS) -> DataFrame:
    """Ten one-step predictions per symbol, each fed back into the 30-value window."""
    last = timeseries.last_values(scaled.select("symbol", "trade_date", "scaled"), steps)
    state = last.groupBy("symbol").agg(
        F.sort_array(F.collect_list(F.struct("trade_date", "scaled"))).alias("__w"),
        F.max("trade_date").alias("last_date"), F.count(F.lit(1)).alias("__n"))
    state = state.where(F.col("__n") == steps).select(
        "symbol", "last_date", F.transform("__w", lambda s: s["scaled"]).alias("window"))
    state = materialize(state)
    out = []
    for step in range(1, horizon + 1):
        pred = model.transform(state.withColumn("__features", array_to_vector("window"))).select(
            "symbol", "last_date", "window", F.col("prediction").alias("pred"))
        pred = materialize(pred)
        out.append(pred.select("symbol", F.lit(step).alias("step"),
                               F.date_add("last_date", step).alias("ds"), "pred"))
        state = materialize(pred.select("symbol", "last_date",
                                        F.concat(F.slice("window", 2, steps - 1), F.array("pred")).alias("window")))
    steps_df = out[0]
    for o in out[1:]:
        steps_df = steps_df.unionByName(o)
    return steps_df.join(scaling, "symbol").select(
        "symbol", F.col("step").cast("int"), "ds", (F.col("lo") + F.col("pred") * (F.col("hi") - F.col("lo"))).alias("yhat"))


def price_forecast(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validation MSE in price units per symbol of the pooled forest, with the in-sample flag."""
    output_dir = output_dir or fresh_dir(spark, "price-forecast")
    model, windows, scaled, scaling = fit_forest(spark, data_dir)
    val = model.transform(windows.where(F.col("part") == "validation")).join(scaling, "symbol")
    rng = F.col("hi") - F.col("lo")
    err = (F.col("prediction") - F.col("label")) * rng
    out = val.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_validation"), F.first("in_sample").alias("in_sample"),
                                    F.avg(err * err).alias("mse"))
    base = output_dir.rstrip("/")
    write_table(recursive_forecast(model, scaled, scaling), f"{base}/price_forecast_10d")
    save_model(model, f"{base}/forest")
    write_table(scaling, f"{base}/scaling")
    return out


def price_recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next ten closes of every symbol with at least 30 values, by recursive one-step prediction."""
    model, _, scaled, scaling = fit_forest(spark, data_dir)
    return recursive_forecast(model, scaled, scaling)

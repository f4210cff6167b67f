"""Evaluation: accuracy, confusion counts, per-class report, regression errors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accuracy(df: DataFrame, y: str, pred: str) -> DataFrame:
    return df.agg(F.avg((F.col(y) == F.col(pred)).cast("double")).alias("accuracy"))


def confusion_matrix(df: DataFrame, y: str, pred: str, labels: Sequence = (0, 1)) -> DataFrame:
    """Counts of (actual, predicted), every cell of the label grid included."""
    counts = df.groupBy(F.col(y).cast("int").alias("actual"), F.col(pred).cast("int").alias("predicted")).agg(
        F.count(F.lit(1)).alias("n"))
    grid = df.sparkSession.createDataFrame([(int(a), int(p)) for a in labels for p in labels],
                                           "actual int, predicted int")
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def classification_report(confusion: DataFrame, labels: Sequence = (0, 1)) -> DataFrame:
    """Per-class precision, recall, F1, support; accuracy; macro and weighted averages. 0/0 gives 0."""
    c = confusion
    per = None
    for lab in labels:
        tp = F.sum(F.when((F.col("actual") == lab) & (F.col("predicted") == lab), F.col("n")).otherwise(0))
        pp = F.sum(F.when(F.col("predicted") == lab, F.col("n")).otherwise(0))
        ap = F.sum(F.when(F.col("actual") == lab, F.col("n")).otherwise(0))
        row = c.agg(tp.alias("tp"), pp.alias("pp"), ap.alias("ap")).select(
            F.lit(str(lab)).alias("row_label"),
            F.coalesce(F.try_divide(F.col("tp"), F.col("pp")), F.lit(0.0)).alias("precision"),
            F.coalesce(F.try_divide(F.col("tp"), F.col("ap")), F.lit(0.0)).alias("recall"),
            F.col("ap").cast("long").alias("support"))
        row = row.withColumn("f1", F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                                           F.col("precision") + F.col("recall")), F.lit(0.0)))
        per = row if per is None else per.unionByName(row)
    per = per.select("row_label", "precision", "recall", "f1", "support")
    total = c.agg(F.sum("n").cast("long").alias("total"),
                  F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)).alias("correct"))
    acc = total.select(F.lit("accuracy").alias("row_label"), F.lit(None).cast("double").alias("precision"),
                       F.lit(None).cast("double").alias("recall"),
                       F.coalesce(F.try_divide(F.col("correct"), F.col("total")), F.lit(0.0)).alias("f1"),
                       F.col("total").alias("support"))
    macro = per.agg(F.lit("macro avg").alias("row_label"), F.avg("precision").alias("precision"),
                    F.avg("recall").alias("recall"), F.avg("f1").alias("f1"), F.sum("support").cast("long").alias("support"))
    wsum = F.sum("support")
    weighted = per.agg(F.lit("weighted avg").alias("row_label"),
                       F.coalesce(F.try_divide(F.sum(F.col("precision") * F.col("support")), wsum), F.lit(0.0)).alias("precision"),
                       F.coalesce(F.try_divide(F.sum(F.col("recall") * F.col("support")), wsum), F.lit(0.0)).alias("recall"),
                       F.coalesce(F.try_divide(F.sum(F.col("f1") * F.col("support")), wsum), F.lit(0.0)).alias("f1"),
                       wsum.cast("long").alias("support"))
    return per.unionByName(acc).unionByName(macro).unionByName(weighted)


def regression_metrics(df: DataFrame, y: str, pred: str) -> DataFrame:
    """n, MAE, MSE, RMSE and R^2 = 1 - SSres/SStot in one aggregate."""
    e = F.col(y) - F.col(pred)
    out = df.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("mse"),
                 F.var_pop(y).alias("__var"))
    return out.select(F.col("n").cast("long"), "mae", "mse", F.sqrt("mse").alias("rmse"),
                      (F.lit(1.0) - F.try_divide(F.col("mse"), F.col("__var"))).alias("r2"))


def log_loss(df: DataFrame, y: str, p: str, eps: float = 1e-15) -> DataFrame:
    """Binary cross-entropy with probabilities clipped to [eps, 1 - eps]."""
    q = F.least(F.greatest(F.col(p), F.lit(eps)), F.lit(1 - eps))
    return df.agg((-F.avg(F.col(y) * F.log(q) + (1 - F.col(y)) * F.log(1 - q))).alias("log_loss"))


def baseline(df: DataFrame, y: str) -> DataFrame:
    """Mean, population std and the MAE of always predicting the mean."""
    mean = df.select(F.avg(y)).scalar()
    return df.agg(F.avg(y).alias("target_mean"), F.stddev_pop(y).alias("target_std"),
                  F.avg(F.abs(F.col(y) - mean)).alias("baseline_mae"))


def even_grid(df: DataFrame, column: str, points: int = 300) -> DataFrame:
    """``points`` evenly spaced values from the column's min to its max, both included: (point, value)."""
    span = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
    grid = span.select(F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"), "lo", "hi")
    step = (F.col("hi") - F.col("lo")) / F.lit(max(points - 1, 1))
    return grid.select(F.col("point").cast("int"), (F.col("lo") + F.col("point") * step).alias(column))


def response_curve(df: DataFrame, column: str, score, points: int = 300) -> DataFrame:
    """A fitted model's response on an even grid of one feature: ``score`` maps a frame with the
    feature column to one with an added ``prediction`` or ``probability`` column."""
    return score(even_grid(df, column, points))

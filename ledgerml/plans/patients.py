"""Clinical table jobs: profiles, baseline and least squares (model jobs are in ``plans.regression``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerml.operators import linear, metrics, profiling
from ledgerml.plans.employees import _describe_sql
from ledgerml.sources.tables import read_table

MEASURES = ["age", "bmi", "bp", "tc", "ldl", "hdl", "tch", "ltg", "glu"]
NUMERIC = MEASURES + ["progression"]


def patient_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, extremes and exact quartiles of every numeric clinical column."""
    return profiling.describe(read_table(spark, data_dir, "patients"), NUMERIC)


PATIENT_DESCRIBE_SQL = _describe_sql("patients", NUMERIC)


def patient_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored type and non-null count of every clinical column."""
    return profiling.null_profile(read_table(spark, data_dir, "patients"))


_PATIENT_TYPES = [("patient_id", "bigint"), ("age", "bigint"), ("sex", "string")] + \
                 [(c, "double") for c in ["bmi", "bp", "tc", "ldl", "hdl", "tch", "ltg", "glu", "progression"]]
PATIENT_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count({c}) AS non_null, count(*) AS rows FROM patients"
    for c, t in _PATIENT_TYPES)


def patient_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, and rows repeating an earlier row exactly."""
    return profiling.duplicate_count(read_table(spark, data_dir, "patients"))


PATIENT_DUPLICATE_COUNT_SQL = """
SELECT count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM patients) d) AS duplicate_rows
FROM patients
"""


def patient_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population std of progression, and the MAE of always predicting the mean."""
    return metrics.baseline(read_table(spark, data_dir, "patients"), "progression")


PATIENT_BASELINE_SQL = """
SELECT avg(progression) AS target_mean, stddev_pop(progression) AS target_std,
       avg(abs(progression - (SELECT avg(progression) FROM patients))) AS baseline_mae
FROM patients
"""


def patient_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of progression on the nine measurements, with the fit's R^2 on every row."""
    rows = read_table(spark, data_dir, "patients").dropDuplicates()
    used = rows.where(F.greatest(*[F.col(c).isNull().cast("int") for c in NUMERIC]) == 0)
    fit = linear.fit_ols(used, MEASURES, "progression")
    r2 = metrics.regression_metrics(linear.ols_predict(used, fit, MEASURES), "progression", "prediction") \
        .select("r2").scalar()
    return linear.ols_table(used, MEASURES, "progression").withColumn("r2", r2)

"""Exam jobs: a fixed sigmoid rule, least-squares lines and a logistic pass model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerml.functions.numeric import sigmoid, threshold_label
from ledgerml.operators import linear, metrics, selection
from ledgerml.session import fresh_dir
from ledgerml.sources.files import write_table
from ledgerml.sources.tables import read_table

# The fixed pass rule: z = -1.5 + 0.6 * study_hours.
RULE_INTERCEPT = -1.5
RULE_SLOPE = 0.6


def load_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students with exact repeated rows counted once."""
    return read_table(spark, data_dir, "students").dropDuplicates()


def student_sigmoid_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass probability from the fixed rule through a sigmoid; 'Pass' only strictly above 0.5."""
    s = load_students(spark, data_dir)
    p = sigmoid(F.lit(RULE_INTERCEPT) + F.lit(RULE_SLOPE) * F.col("study_hours"))
    out = s.select("student_id", "study_hours", p.alias("probability"), "pass")
    return out.select("student_id", "study_hours", "probability",
                      threshold_label("probability", 0.5, "Pass", "Fail").alias("predicted"), "pass")


STUDENT_SIGMOID_SCORE_SQL = """
WITH s AS (SELECT DISTINCT * FROM students)
, p AS (SELECT *, 1.0 / (1.0 + exp(-(-1.5 + 0.6 * study_hours))) AS probability FROM s)
SELECT student_id, study_hours, probability, CASE WHEN probability > 0.5 THEN 'Pass' ELSE 'Fail' END AS predicted, pass
FROM p
"""


def student_sigmoid_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the fixed rule against the recorded outcome, with accuracy on every row."""
    scored = student_sigmoid_score(spark, data_dir).withColumn(
        "pred", (F.col("predicted") == "Pass").cast("int"))
    cm = metrics.confusion_matrix(scored, "pass", "pred")
    acc = scored.select(F.avg((F.col("pass") == F.col("pred")).cast("double"))).scalar()
    return cm.withColumn("accuracy", acc)


STUDENT_SIGMOID_CONFUSION_SQL = """
WITH s AS (SELECT DISTINCT * FROM students)
, p AS (SELECT CAST(pass AS INTEGER) AS actual,
               CAST(1.0 / (1.0 + exp(-(-1.5 + 0.6 * study_hours))) > 0.5 AS INTEGER) AS predicted FROM s)
, g AS (SELECT a AS actual, b AS predicted FROM (VALUES (0), (1)) x(a), (VALUES (0), (1)) y(b))
SELECT g.actual, g.predicted, count(p.actual) AS n,
       (SELECT avg(CAST(actual = predicted AS DOUBLE)) FROM p) AS accuracy
FROM g LEFT JOIN p ON g.actual = p.actual AND g.predicted = p.predicted
GROUP BY g.actual, g.predicted
"""


def student_gpa_simple_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of gpa on study hours: n, slope, intercept, r2."""
    s = load_students(spark, data_dir).where(F.col("gpa").isNotNull())
    return linear.simple_regression(s, "study_hours", "gpa")


STUDENT_GPA_SIMPLE_REGRESSION_SQL = """
WITH s AS (SELECT DISTINCT * FROM students WHERE gpa IS NOT NULL)
SELECT count(*) AS n, regr_slope(gpa, study_hours) AS slope, regr_intercept(gpa, study_hours) AS intercept,
       CASE WHEN var_pop(study_hours) > 0 THEN corr(gpa, study_hours) ^ 2 END AS r2
FROM s
"""


def student_gpa_line_curve(spark: SparkSession, data_dir: str, points: int = 300) -> DataFrame:
    """The fitted gpa line on an even grid of study hours, both ends included."""
    s = load_students(spark, data_dir).where(F.col("gpa").isNotNull())
    params = s.agg(F.regr_slope("gpa", "study_hours").alias("slope"),
                   F.regr_intercept("gpa", "study_hours").alias("intercept"),
                   F.min("study_hours").alias("lo"), F.max("study_hours").alias("hi"))
    pts = params.select("slope", "intercept", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    hours = F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / F.lit(points - 1)
    return pts.select(F.col("point").cast("int"), hours.alias("study_hours"),
                      (F.col("intercept") + F.col("slope") * hours).alias("predicted_gpa"))


STUDENT_GPA_LINE_CURVE_SQL = """
WITH s AS (SELECT DISTINCT * FROM students WHERE gpa IS NOT NULL)
, p AS (SELECT regr_slope(gpa, study_hours) AS slope, regr_intercept(gpa, study_hours) AS intercept,
               min(study_hours) AS lo, max(study_hours) AS hi FROM s)
SELECT CAST(i AS INTEGER) AS point, lo + i * (hi - lo) / 299 AS study_hours,
       intercept + slope * (lo + i * (hi - lo) / 299) AS predicted_gpa
FROM p, range(0, 300) r(i)
"""

GPA_FEATURES = ["study_hours", "attendance"]


def _gpa_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_students(spark, data_dir).where(F.col("gpa").isNotNull() & F.col("attendance").isNotNull())


def student_gpa_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares gpa = b0 + b1 * study_hours + b2 * attendance (null coefficients if singular)."""
    return linear.ols_table(_gpa_rows(spark, data_dir), GPA_FEATURES, "gpa")


_GPA_FIT_SQL = """
WITH s AS (SELECT DISTINCT * FROM students WHERE gpa IS NOT NULL AND attendance IS NOT NULL)
, m AS (SELECT avg(study_hours) AS m1, avg(attendance) AS m2, avg(gpa) AS my,
               var_pop(study_hours) AS s11, var_pop(attendance) AS s22, covar_pop(study_hours, attendance) AS s12,
               covar_pop(study_hours, gpa) AS s1y, covar_pop(attendance, gpa) AS s2y FROM s)
, b AS (SELECT *, (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12) AS b1,
                  (s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12) AS b2 FROM m)
, c AS (SELECT b1, b2, my - b1 * m1 - b2 * m2 AS b0 FROM b)
"""

STUDENT_GPA_OLS_SQL = _GPA_FIT_SQL + """
SELECT 'intercept' AS term, b0 AS coefficient FROM c
UNION ALL SELECT 'study_hours', b1 FROM c
UNION ALL SELECT 'attendance', b2 FROM c
"""


def student_gpa_ols_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, MAE, MSE, RMSE and R^2 of the gpa regression on the students it was fitted on."""
    rows = _gpa_rows(spark, data_dir)
    fit = linear.fit_ols(rows, GPA_FEATURES, "gpa")
    return metrics.regression_metrics(linear.ols_predict(rows, fit, GPA_FEATURES), "gpa", "prediction")


STUDENT_GPA_OLS_METRICS_SQL = _GPA_FIT_SQL + """
, e AS (SELECT gpa, gpa - (b0 + b1 * study_hours + b2 * attendance) AS e FROM s, c)
SELECT count(*) AS n, avg(abs(e)) AS mae, avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse,
       1 - sum(e * e) / sum((gpa - (SELECT avg(gpa) FROM s)) ^ 2) AS r2
FROM e
"""


def student_split(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Exactly ceil(0.2 n) test students, chosen by a seeded hash of student_id."""
    ids = load_students(spark, data_dir).select("student_id").distinct()
    return selection.exact_split(ids, "student_id", test_size, seed).select("student_id", "split")


STUDENT_SPLIT_SQL = """
WITH s AS (SELECT DISTINCT student_id FROM students)
, r AS (SELECT student_id, row_number() OVER (ORDER BY ('0x' || substr(md5('42:' || CAST(student_id AS VARCHAR)), 1, 15))::BIGINT, student_id) AS r,
               count(*) OVER () AS n FROM s)
SELECT student_id, CASE WHEN r <= ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split FROM r
"""


def _pass_model(students: DataFrame, C: float = 1.0):
    """Logistic regression of pass on study hours, fitted on the training students."""
    return linear.fit_logistic(students.where(F.col("split") == "train"), ["study_hours"], "pass", C=C)


def _pass_curve(students: DataFrame, model, assembler) -> DataFrame:
    finite = students.where(F.abs("study_hours") < float("inf"))
    curve = metrics.response_curve(finite, "study_hours", lambda g: linear.logistic_scores(model, assembler, g))
    return curve.select("point", "study_hours", "probability")


def student_pass_logistic(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                          seed: int = 42, C: float = 1.0) -> DataFrame:
    """Logistic regression of pass on study hours, fitted on ~80% and scored on the held-out students."""
    output_dir = output_dir or fresh_dir(spark, "student-pass-logistic")
    s = selection.train_test_split(load_students(spark, data_dir), "student_id", 0.2, seed)
    model, assembler = _pass_model(s, C)
    scored = linear.logistic_scores(model, assembler, s.where(F.col("split") == "test"))
    out = scored.select("student_id", "study_hours", "pass", "probability",
                        threshold_label("probability", 0.5).cast("int").alias("predicted"))
    write_table(metrics.accuracy(out, "pass", "predicted"), f"{output_dir}/test_accuracy")
    write_table(_pass_curve(s, model, assembler), f"{output_dir}/probability_curve")
    return out


def student_pass_curve(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Fitted probability of passing at 300 even steps of study hours, from the least to the most seen."""
    s = selection.train_test_split(load_students(spark, data_dir), "student_id", 0.2, seed)
    return _pass_curve(s, *_pass_model(s))

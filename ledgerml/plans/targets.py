"""Which kind of learning task each labelled table's target calls for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerml.operators import profiling
from ledgerml.sources.tables import read_table

TARGETS = [("employees", "attrition"), ("students", "pass"), ("quotes", "order_success"),
           ("patients", "progression")]


def target_task_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """n_distinct of each target's raw values and the task: binary, multiclass or regression."""
    out = None
    for table, target in TARGETS:
        kind = profiling.infer_task(read_table(spark, data_dir, table), target).select(
            F.lit(table).alias("table_name"), F.lit(target).alias("target"), "n_distinct", "task")
        out = kind if out is None else out.unionByName(kind)
    return out


TARGET_TASK_KIND_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS target, count(DISTINCT {c}) AS n_distinct,
       CASE WHEN count(DISTINCT {c}) = 2 THEN 'binary' WHEN count(DISTINCT {c}) > 2 THEN 'multiclass'
            ELSE 'regression' END AS task FROM {t}""" for t, c in TARGETS)

"""Parquet tables, one file or folder per table under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when a scan keeps less than a quarter of them busy.

    A few large files written as a single row group each are read by one task
    apiece; a round-robin repartition lets the per-row work that follows
    (parsing, cleaning) use every core. Inputs of many files are left as they
    are, since their scan is already parallel.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() * 4 < cores else df


def sized_for_iteration(df: DataFrame, rows_per_partition: int = 100_000) -> DataFrame:
    """Coalesce an iterative fit's cached input to about one partition per ``rows_per_partition`` rows.

    Boosting runs several small jobs per round; on small inputs the cost is
    per-task scheduling, so fewer, fuller partitions are faster. Large inputs
    keep (at least) one partition per ``rows_per_partition`` rows.
    """
    n = df.count()
    want = max(1, -(-n // rows_per_partition))
    return df.coalesce(want) if want < df.rdd.getNumPartitions() else df

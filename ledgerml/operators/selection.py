"""Splits and folds that depend only on a seed and the row key.

``randomSplit`` depends on partitioning and row order; these do not. A row's
draw is ``seeded_hash(seed, key)``, a 60-bit integer, so a split is a filter
(approximate share) or a distributed rank (exact count).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerml.functions.numeric import seeded_hash
from ledgerml.operators.ranking import rank_rows

HASH_RANGE = float(16 ** 15)


def split_flag(key: str, test_size: float = 0.2, seed: int = 42):
    """True for rows drawn into the test set (about ``test_size`` of them)."""
    return seeded_hash(seed, F.col(key)) < F.lit(int(test_size * HASH_RANGE))


def train_test_split(df: DataFrame, key: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split`` = 'test' for about ``test_size`` of the rows, else 'train'."""
    return df.withColumn("split", F.when(split_flag(key, test_size, seed), "test").otherwise("train"))


def exact_split(df: DataFrame, key: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split`` with exactly ceil(test_size * n) test rows: the lowest draws (ties by key)."""
    n = df.count()
    n_test = int(-(-test_size * n // 1))
    ranked = rank_rows(df.withColumn("__draw", seeded_hash(seed, F.col(key))), ["__draw", key], name="__pos")
    return ranked.withColumn("split", F.when(F.col("__pos") < n_test, "test").otherwise("train")).drop("__draw", "__pos")


def assign_folds(df: DataFrame, key: str, k: int = 5, seed: int = 42, stratify: str | None = None) -> DataFrame:
    """Add ``fold`` in 0..k-1.

    Stratified: within each class, rows ranked by their draw go to folds in
    turn, so the fold sizes of every class differ by at most one.
    Unstratified: the whole table is ranked the same way.
    """
    groups = [stratify] if stratify else []
    ranked = rank_rows(df.withColumn("__draw", seeded_hash(seed, F.col(key))), ["__draw", key],
                       groups=groups, name="__pos")
    return ranked.withColumn("fold", F.pmod(F.col("__pos"), F.lit(k)).cast("int")).drop("__draw", "__pos")

"""Exact positions in a sorted order without a single-partition window.

A window with ``orderBy`` but no ``partitionBy`` moves every row into one task.
Instead the rows are range-partitioned on the sort key, sorted inside each
partition and checkpointed; a small table of per-partition counts then gives
each partition its starting offset. The only data on the driver side is that
count table, whose size is bounded by the number of partitions times the
number of groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerml.session import materialize

_PART = "__part"
_LOCAL = "__local"

# Rows inside one partition are indexed from the low 33 bits of
# monotonically_increasing_id, whose high bits hold the partition index.
_LOCAL_BITS = 33


def _sort_cols(order: Sequence) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def rank_rows(df: DataFrame, order: Sequence, groups: Sequence[str] = (), name: str = "pos",
              num_partitions: int | None = None) -> DataFrame:
    """Add a 0-based position of each row within its group, following ``order``.

    ``order`` must give a total order within each group for a unique answer
    (add a tiebreak column); rows that tie keep a valid but arbitrary order.
    Groups of any size are handled: a hot group simply spans many partitions.
    """
    groups = list(groups)
    keys = [F.col(g) for g in groups] + _sort_cols(order)
    n = num_partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    sorted_df = materialize(df.repartitionByRange(int(n), *keys).sortWithinPartitions(*keys))
    indexed = sorted_df.select(
        "*",
        F.spark_partition_id().alias(_PART),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), _LOCAL_BITS)).alias(_LOCAL),
    )
    # One row per (partition, group): where the group starts in the partition and how many rows it has there.
    counts = indexed.groupBy(_PART, *groups).agg(F.min(_LOCAL).alias("__first"), F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(*groups).orderBy(_PART) if groups else Window.orderBy(_PART)
    # This window runs over the count table only (partitions x groups rows), never over the data.
    offsets = counts.select(
        _PART, *groups, "__first",
        (F.sum("__n").over(w.rowsBetween(Window.unboundedPreceding, -1))).alias("__offset"),
    ).fillna(0, subset=["__offset"])
    # The offset table has about (groups + partitions) rows, since range partitioning keeps
    # each group in a run of adjacent partitions; adaptive execution broadcasts it when
    # its measured size is small and shuffles otherwise.
    out = indexed.join(offsets, on=[_PART, *groups], how="inner")
    return out.select(
        *[c for c in df.columns],
        (F.col("__offset") + F.col(_LOCAL) - F.col("__first")).cast("long").alias(name),
    )


def number_rows(df: DataFrame, name: str = "row_number") -> DataFrame:
    """Number rows 1..n in the frame's current order (file order for a scan)."""
    base = materialize(df)
    indexed = base.select(
        "*",
        F.spark_partition_id().alias(_PART),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), _LOCAL_BITS)).alias(_LOCAL),
    )
    counts = indexed.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    # Window over one row per input partition.
    offsets = counts.select(
        _PART, F.coalesce(F.sum("__n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
                          F.lit(0)).alias("__offset"))
    out = indexed.join(F.broadcast(offsets), on=_PART, how="inner")
    return out.select(*df.columns, (F.col("__offset") + F.col(_LOCAL) + 1).cast("long").alias(name))


def dense_codes(df: DataFrame, column: str, code: str = "code") -> DataFrame:
    """Dictionary of the distinct non-null values of ``column`` numbered 0.. in code-point order."""
    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    return rank_rows(values, [column], name=code).select(column, F.col(code).cast("int").alias(code))

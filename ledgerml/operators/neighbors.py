"""Exact k-nearest-neighbour join over a k-d partition of the training rows.

Nodes with many rows are cut again and again at medians of their widest feature, up to
256 parts per pass, until every leaf holds a few hundred rows. Medians come from a bounded
sample of each node; the box around a leaf's rows comes from all of them. A query first
searches its own leaf, then the few leaves whose boxes are closest, and then every other
leaf whose box is no farther than the k-th neighbour found by then. So the result is exact,
however the values are distributed. Ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerml.session import materialize

CUTS_PER_PASS = 8
PARTS = 2 ** CUTS_PER_PASS
SAMPLE_ROWS = 16 * PARTS
# Leaves that a query searches before it fixes how far the rest may lie.
FIRST_LEAVES = 8


def knn_join(queries: DataFrame, train: DataFrame, features: Sequence[str], key: str,
             k: int = 3, rows_per_bucket: int = 256) -> DataFrame:
    """For each query, its ``k`` nearest training rows by ``key``.

    Returns ``(query_id, neighbour_id, dist2, rank)``, rank 1 being the nearest.

    Rows with a null, NaN or infinite feature take no part. Distances are Euclidean on the raw features.
    Leaves hold about ``rows_per_bucket`` training rows.
    """
    values = [f"v{i}" for i in range(len(features))]

    def numbers(df: DataFrame) -> DataFrame:
        finite = reduce(Column.__and__, [F.abs(F.col(c).cast("double")) < float("inf") for c in features])
        return df.where(finite).select(
            F.col(key).alias("id"), *[F.col(c).cast("double").alias(v) for c, v in zip(features, values)])

    # Of rows with equal features only the first k ids can be among the k nearest.
    alike = Window.partitionBy(*values).orderBy("id")
    rows = numbers(train).withColumn("n", F.row_number().over(alike)).where(F.col("n") <= k).drop("n")
    both = rows.withColumn("asks", F.lit(False)).unionByName(numbers(queries).withColumn("asks", F.lit(True)))
    placed, levels = partition_rows(both, values, rows_per_bucket, k)
    known = placed.where(~F.col("asks")).select("node", F.col("id").alias("neighbour_id"), *values)
    asked = placed.where("asks").select(F.col("id").alias("query_id"), F.col("node").alias("own"),
                                        *[F.col(v).alias(f"q{v}") for v in values])
    nearest = Window.partitionBy("query_id").orderBy("dist2", "neighbour_id")

    def best(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)

    def bounded(df: DataFrame, found: DataFrame) -> DataFrame:
        """Add the distance of the k-th neighbour found; without k of them it is infinite."""
        kth = found.where(F.col("rank") == k).select("query_id", F.col("dist2").alias("bound"))
        return df.join(kth, "query_id", "left").fillna(float("inf"), ["bound"])

    found = materialize(best(distances(asked.withColumn("node", F.col("own")), known, values)))
    if len(levels) > 1:
        order = Window.partitionBy("query_id").orderBy("least", "node")
        leaves = materialize(leaves_within(bounded(asked, found), levels, values)
                             .withColumn("turn", F.row_number().over(order)))
        first = distances(leaves.where(F.col("turn") <= FIRST_LEAVES), known, values)
        found = materialize(best(found.drop("rank").unionByName(first)))
        rest = bounded(leaves.where(F.col("turn") > FIRST_LEAVES), found).where(F.col("least") <= F.col("bound"))
        found = best(found.drop("rank").unionByName(distances(rest, known, values)))
    return found.select("query_id", "neighbour_id", "dist2", F.col("rank").cast("int"))


def partition_rows(rows: DataFrame, values: Sequence[str], leaf_rows: int, k: int) -> tuple[DataFrame, list[DataFrame]]:
    """Give each row the ``node`` of its leaf, and list each level's nodes with their boxes.

    The children of node ``p`` are numbered from ``p * PARTS``. Rows with ``asks`` follow the
    cuts but count for neither cuts nor boxes. At most ``k`` other rows may have equal values,
    so every node above the limit can be cut.
    """
    placed, levels, most = materialize(rows.withColumn("node", F.lit(1).cast("long"))), [], 2 * max(leaf_rows, k)
    while True:
        fresh = placed.where(~F.col("asks") & (F.col("node") >= PARTS ** len(levels)))
        nodes = materialize(fresh.groupBy("node").agg(
            F.count(F.lit(1)).alias("n"), *[F.min(v).alias(f"low_{v}") for v in values],
            *[F.max(v).alias(f"high_{v}") for v in values])
            .withColumn("parent", F.floor(F.col("node") / PARTS)).withColumn("leaf", F.col("n") <= most))
        levels.append(nodes)
        large = nodes.where(~F.col("leaf")).select("node", "n", F.least(
            F.ceil(F.log2(F.col("n") / leaf_rows)), F.lit(CUTS_PER_PASS)).cast("int").alias("depth"))
        if large.isEmpty():
            return placed, levels
        share = F.pmod(F.xxhash64("id", *values), F.lit(1 << 30)) / float(1 << 30)
        sample = fresh.join(large, "node").where(share < max(SAMPLE_ROWS, 4 * k) / F.col("n"))
        cuts = sample.select("node", "depth", *values).groupBy("node").applyInPandas(
            _median_cuts, "node long, depth int, axes array<int>, cuts array<double>")
        place = F.aggregate(F.sequence(F.lit(1), "depth"), F.lit(0), lambda at, _: at * 2 + 1 + (
            F.get(F.array(*values), F.get("axes", at)) > F.get("cuts", at)).cast("int"))
        child = F.col("node") * PARTS + place - F.pow(F.lit(2), F.col("depth")).cast("long") + 1
        placed = materialize(placed.join(materialize(cuts), "node", "left").select(
            "id", *values, "asks", F.when(F.col("depth").isNull(), F.col("node")).otherwise(child).alias("node")))


def _median_cuts(sample: pd.DataFrame) -> pd.DataFrame:
    """Cuts of one node as a complete binary tree in breadth-first order; larger values go right."""
    depth = int(sample["depth"].iloc[0])
    parts = {0: sample.drop(columns=["node", "depth"]).to_numpy()}
    axes, cuts = np.zeros(2 ** depth - 1, int), np.full(2 ** depth - 1, np.inf)
    for at in range(len(cuts)):
        part = parts.pop(at, None)
        if part is None:
            continue
        axis = int(np.ptp(part, axis=0).argmax())
        column = np.sort(part[:, axis])
        cut = column[(len(column) - 1) // 2]
        if cut == column[-1]:
            cut = max(column[column < cut], default=np.inf)
        axes[at], cuts[at] = axis, cut
        right = part[:, axis] > cut
        parts[2 * at + 1] = part[~right]
        if right.any():
            parts[2 * at + 2] = part[right]
    return pd.DataFrame({"node": [sample["node"].iloc[0]], "depth": [depth], "axes": [axes], "cuts": [cuts]})


def leaves_within(asked: DataFrame, levels: Sequence[DataFrame], values: Sequence[str]) -> DataFrame:
    """The leaves besides a query's own whose boxes lie no farther than its ``bound``."""
    # Summed in the same order as distances, so rounding never puts a box behind one of its rows.
    least = sum(F.greatest(F.col(f"low_{v}") - F.col(f"q{v}"), F.col(f"q{v}") - F.col(f"high_{v}"), F.lit(0.0)) ** 2
                for v in values)
    front, found = asked.withColumn("parent", F.lit(1).cast("long")), []
    for depth, nodes in enumerate(levels[1:]):
        # The root has at most PARTS children.
        children = F.broadcast(nodes) if depth == 0 else nodes
        near = front.join(children, "parent").withColumn("least", least).where(F.col("least") <= F.col("bound"))
        found.append(near.where(F.col("leaf") & (F.col("node") != F.col("own")))
                     .select("query_id", *[f"q{v}" for v in values], "node", "least"))
        front = near.where(~F.col("leaf")).select(*asked.columns, F.col("node").alias("parent"))
    return reduce(DataFrame.unionByName, found)


def distances(asked: DataFrame, known: DataFrame, values: Sequence[str]) -> DataFrame:
    """Compare each query with all training rows of the leaf named beside it."""
    dist2 = sum((F.col(f"q{v}") - F.col(v)) ** 2 for v in values)
    return asked.join(known, "node").select("query_id", "neighbour_id", dist2.alias("dist2"))

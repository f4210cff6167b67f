"""Whitening: uncorrelated components of unit variance, from all vectors of a table.

The covariance matrix is never formed for this. Each task reduces its centred rows to a
small triangular matrix, these are merged a few at a time until one is left, and the
singular values and vectors of that one are the deviations and directions looked for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerml.llm.bidiagonal import right_singular_vectors
from ledgerml.llm.vectorrows import comparable_vectors

# Rows that are held as a matrix at a time.
BLOCK_ROWS = 2048
# Triangular matrices that one task merges.
MERGED_AT_ONCE = 32


def _matrices(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Blocks of rows with their vectors, which are the last column."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            block = batch.slice(at, BLOCK_ROWS)
            yield block, block.column(block.num_columns - 1).flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _sums(vectors: DataFrame, length: int, size: int, kind: str, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all rows of the ``size`` numbers that ``part`` gives for a block of them."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in _matrices(batches, length):
            total = part(x) if total is None else total + part(x)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(total)], ["i", "s"])

    rows = vectors.mapInArrow(add, f"i int, s {kind}").groupBy("i").agg(F.sum("s").alias("s")).orderBy("i").collect()
    return np.array([r["s"] for r in rows])


def _triangular(vectors: DataFrame, length: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """R of the QR decomposition of all centred rows, which no machine holds together."""
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, length))
        for _, x in _matrices(batches, length):
            r = np.linalg.qr(np.vstack([r, centred(x)]), mode="r")
        if len(r):
            yield pa.RecordBatch.from_arrays(
                [pa.array([TaskContext.get().partitionId()], pa.int64()), pa.array([r.tobytes()])], ["part", "r"])

    def stacked(blobs) -> np.ndarray:
        return np.linalg.qr(np.vstack([np.frombuffer(b).reshape(-1, length) for b in blobs]), mode="r")

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": parts["part"].iloc[:1] // MERGED_AT_ONCE,
                             "r": [stacked(parts.sort_values("part")["r"]).tobytes()]})

    factors, left = vectors.mapInArrow(reduce, "part long, r binary"), vectors.rdd.getNumPartitions()
    while left > MERGED_AT_ONCE:
        factors = factors.groupBy(F.floor(F.col("part") / MERGED_AT_ONCE)).applyInPandas(merge, "part long, r binary")
        left = -(-left // MERGED_AT_ONCE)
    r = stacked([row["r"] for row in factors.orderBy("part").collect()])
    return np.vstack([r, np.zeros((length - len(r), length))])


def whiten(vectors: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Project whole-numbered vectors on their strongest components, each scaled to unit variance.

    ``vector_col`` holds arrays of whole numbers, as quantised embeddings have, so sums are
    exact and don't depend on partitioning. Returns one row per vector and component (from 1,
    by falling variance): ``id_col``, ``component``, ``n`` (vectors in all), ``deviation`` (sum
    over dimensions of (n x - sum of x) squared, exact; null beyond 64 bits), ``whitened``,
    ``explained`` (the component's share of the whole variance) and ``identity_error`` (how far
    the covariance of ``whitened`` is from the identity at most, measured over all vectors).

    Vectors that are null or empty, hold nulls, or differ in length from most others have no
    rows and don't count. Components without variance are left out, so a table whose vectors
    are all equal, or that is empty, gives no rows. Repeated rows count and return as often as
    they occur; ids may be null. Other columns are dropped.
    """
    rows, length = comparable_vectors(vectors.select(id_col, vector_col), vector_col)
    schema = (f"{id_col} {rows.schema[id_col].dataType.simpleString()}, component int, n long, deviation long, "
              "whitened double, explained double, identity_error double")
    if not length:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.withColumn(vector_col, F.col(vector_col).cast("array<long>"))
    counted = _sums(rows, length, length + 1, "long", lambda x: np.append(x.sum(axis=0), len(x)))
    n, total = int(counted[-1]), counted[:-1]

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - total) / n

    squares, directions = right_singular_vectors(_triangular(rows, length, centred), min(components, length))
    # Rounding leaves something where there is no variance at all.
    real = squares[: directions.shape[1]] > squares[0] * (length * np.finfo(float).eps) ** 2
    directions, variances = directions[:, real], squares[: len(real)][real] / n
    directions *= np.where(directions[np.abs(directions).argmax(axis=0), np.arange(real.sum())] < 0, -1.0, 1.0)
    k, scaled = len(variances), directions / np.sqrt(variances)
    if not k:
        return vectors.sparkSession.createDataFrame([], schema)

    def moments(x: np.ndarray) -> np.ndarray:
        w = centred(x) @ scaled
        return np.append(w.sum(axis=0), w.T @ w)

    moment = _sums(rows, length, k + k * k, "double", moments) / n
    covariance = moment[k:].reshape(k, k) - np.outer(moment[:k], moment[:k])
    error, explained = float(np.abs(covariance - np.eye(k)).max()), squares[:k] / squares.sum()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, x in _matrices(batches, length):
            off = n * x - total
            size, largest = len(x), int(np.abs(off).max())
            if largest ** 2 * length >= 1 << 63:
                off = off.astype(object)
            deviation = pa.array([d if d < 1 << 63 else None for d in (off ** 2).sum(axis=1).tolist()], pa.int64())
            each = np.repeat(np.arange(size), k)
            yield pa.RecordBatch.from_arrays([
                block.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), size)),
                pa.array(np.full(size * k, n)), deviation.take(pa.array(each)), pa.array((centred(x) @ scaled).ravel()),
                pa.array(np.tile(explained, size)), pa.array(np.full(size * k, error))],
                [f.split(" ")[0] for f in schema.split(", ")])

    return rows.mapInArrow(project, schema)

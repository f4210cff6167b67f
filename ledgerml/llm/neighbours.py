"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-random rotation, made of sign flips and fast Hadamard transforms, is followed by
the choice of the nearest signed axis: that is the vector's cell. Every vector lives in one
cell of each table; a query visits the cells nearest to it in all tables and is compared
exactly with what it meets there.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerml.llm.vectorrows import comparable_vectors
from ledgerml.session import materialize

TABLES = 4
# Different vectors that a cell should hold on average.
ROWS_PER_CELL = 256
# Queries whose true neighbours are found by brute force, to fit the number of visited cells.
MEASURED_QUERIES = 256
# Share of these neighbours that the visited cells must hold.
TARGET_RECALL = 0.95
# Vectors of a cell that one task compares at once; larger cells are cut into blocks.
BLOCK_ROWS = 4096


def hadamard(x: np.ndarray) -> np.ndarray:
    """Hadamard transform of each row, whose length is a power of two, without a matrix."""
    n, step = x.shape[1], 1
    while step < n:
        pairs = x.reshape(len(x), -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), n)
        step *= 2
    return x / np.sqrt(n)


@lru_cache(maxsize=64)
def _early_pairs(rows: int, columns: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in two sorted lists whose sum can be among the ``wanted`` smallest."""
    widths = np.minimum(columns, wanted // np.arange(1, min(rows, wanted) + 1))
    return np.repeat(np.arange(len(widths)), widths), np.concatenate([np.arange(w) for w in widths])


@dataclass(frozen=True)
class CrossPolytopes:
    """``axes`` has one number per rotation of a table: how many axes it chooses from; ``visits`` is per table."""

    length: int
    axes: tuple[int, ...]
    visits: int = 1
    seed: int = 11

    @classmethod
    def sized(cls, length: int, rows: int) -> CrossPolytopes:
        """About one cell for every ``ROWS_PER_CELL`` rows."""
        full, axes, cells = 1 << max(0, length - 1).bit_length(), [], rows / ROWS_PER_CELL
        while cells >= 2:
            axes.append(min(full, 1 << int(np.log2(cells / 2))))
            cells /= 2 * axes[-1]
        return cls(length, tuple(axes))

    @property
    def cells(self) -> int:
        return int(np.prod([2 * a for a in self.axes], dtype=np.int64))

    def _closeness(self, x: np.ndarray, table: int) -> list[np.ndarray]:
        """For each rotation, how near every row's direction is to the signed axes."""
        unit = x / np.abs(x).max(axis=1, keepdims=True)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        full, out = 1 << max(0, self.length - 1).bit_length(), []
        padded = np.pad(unit, ((0, 0), (0, full - self.length)))
        for i, axes in enumerate(self.axes):
            signs = np.random.default_rng([self.seed, table, i]).choice([-1.0, 1.0], (3, full))
            turned = padded
            for flip in signs:
                turned = hadamard(turned * flip)
            out.append(np.concatenate([turned[:, :axes], -turned[:, :axes]], axis=1))
        return out

    def home(self, x: np.ndarray) -> np.ndarray:
        """The cell of each row in every table."""
        out = np.zeros((len(x), TABLES), dtype=np.int64)
        for table in range(TABLES):
            for near in self._closeness(x, table):
                out[:, table] = out[:, table] * near.shape[1] + near.argmax(axis=1)
        return out

    def nearest(self, x: np.ndarray, wanted: int) -> np.ndarray:
        """The ``wanted`` nearest cells of each row in every table, nearest first."""
        wanted = min(wanted, self.cells)
        out = np.zeros((len(x), TABLES, wanted), dtype=np.int64)
        for table in range(TABLES):
            near = self._closeness(x, table)
            for row in range(len(x)):
                cells, cost = np.zeros(1, dtype=np.int64), np.zeros(1)
                for part in near:
                    gap = (part[row].max() - part[row]) ** 2
                    order = np.argsort(gap, kind="stable")[:wanted]
                    i, j = _early_pairs(len(cells), len(order), wanted)
                    total = cost[i] + gap[order][j]
                    first = np.argsort(total, kind="stable")[:wanted]
                    cells, cost = (cells[i] * len(gap) + order[j])[first], total[first]
                out[row, table] = cells
        return out


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _compare(block: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k nearest residents of every guest in one block of a cell, by distance, then id."""
    resident = block["resident"].to_numpy(bool)
    guests, hosts = block[~resident], block[resident]
    if not len(guests) or not len(hosts):
        return pd.DataFrame({"guest": [], "id": [], "score": []}).astype({"guest": "int64", "id": "int64", "score": "float64"})
    a, b, ids = _matrix(guests["v"]), _matrix(hosts["v"]), hosts["id"].to_numpy()
    out = []
    for at in range(0, len(a), 256):
        part = a[at: at + 256]
        squares = (part ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1)[None]
        rough = squares - 2 * part @ b.T
        # Rough distances only rule out rows that are farther than rounding could explain.
        bound = np.partition(rough, min(k, len(b)) - 1, axis=1)[:, min(k, len(b)) - 1: min(k, len(b))]
        i, j = np.nonzero(rough <= bound + 1e-11 * squares.max())
        score = np.sqrt(((part[i] - b[j]) ** 2).sum(axis=1))
        out.append(pd.DataFrame({"guest": guests["id"].to_numpy()[at + i], "id": ids[j], "score": score}))
    found = pd.concat(out).sort_values(["guest", "score", "id"])
    return found.groupby("guest").head(k)


def _search(guests: DataFrame, hosts: DataFrame, k: int) -> DataFrame:
    """The k nearest hosts of each guest among those that share a cell with it: ``guest``, ``id``, ``score``.

    Both sides have the columns cell (any type), id and v. Cells are cut into blocks by the
    number of their guests and hosts, so no task gets a crowded cell whole.
    """
    sizes = (hosts.select("cell", F.lit(1).alias("h"), F.lit(0).alias("g"))
             .unionByName(guests.select("cell", F.lit(0).alias("h"), F.lit(1).alias("g"))).groupBy("cell")
             .agg(F.ceil(F.sum("h") / BLOCK_ROWS).alias("h"), F.ceil(F.sum("g") / BLOCK_ROWS).alias("g"))
             .where("h > 0 and g > 0"))
    own = lambda blocks: F.pmod(F.xxhash64("id"), F.col(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))
    blocks = (hosts.join(sizes, "cell").select("*", own("h").alias("x"), every("g").alias("y"), F.lit(True).alias("resident"))
              .unionByName(guests.join(sizes, "cell").select("*", every("h").alias("x"), own("g").alias("y"),
                                                             F.lit(False).alias("resident"))))
    met = blocks.groupBy("cell", "x", "y").applyInPandas(lambda b: _compare(b, k), "guest long, id long, score double")
    return _first(met.groupBy("guest", "id").agg(F.min("score").alias("score")), "guest", k)


def _first(rows: DataFrame, by: str, k: int, place: str = "place") -> DataFrame:
    """The k rows of each ``by`` with the smallest score, then id, numbered from 1."""
    order = Window.partitionBy(by).orderBy("score", "id")
    return rows.withColumn(place, F.row_number().over(order)).where(F.col(place) <= k)


def _search_all(guests: DataFrame, hosts: DataFrame, rows: int, k: int) -> DataFrame:
    """As ``_search``, but every guest meets all of the ``rows`` hosts, which are dealt into blocks."""
    blocks = -(-rows // BLOCK_ROWS)
    return _search(guests.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("cell"), "id", "v"),
                   hosts.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("cell"), "id", "v"), k)


def fit_visits(hashing: CrossPolytopes, asked: DataFrame, different: DataFrame, rows: int, k: int) -> int:
    """The smallest number of visits per table that meets the wanted share of the measured queries' neighbours."""
    sample = asked.orderBy(F.xxhash64("id"), "id").limit(MEASURED_QUERIES).select("id", "v")
    pairs = _search_all(materialize(sample), different, rows, k)
    vectors = different.select(F.col("id").alias("other"), F.col("v").alias("w"))
    pairs = (pairs.where("guest <> id").join(different.select(F.col("id").alias("guest"), "v"), "guest")
             .join(vectors, F.col("id") == F.col("other")).select("v", "w").toPandas())
    if not len(pairs):
        return 1
    x, homes, wanted = _matrix(pairs["v"]), hashing.home(_matrix(pairs["w"])), 16
    while True:
        met = hashing.nearest(x, wanted) == homes[:, :, None]
        first = np.where(met.any(axis=2), met.argmax(axis=2) + 1, np.iinfo(np.int64).max).min(axis=1)
        needed = int(np.sort(first)[int(np.ceil(TARGET_RECALL * len(first))) - 1])
        if needed <= wanted or wanted >= hashing.cells:
            return min(needed, hashing.cells)
        wanted *= 4


def nearest_neighbours(vectors: DataFrame, asks: Column, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """For every row for which ``asks`` holds, its k nearest other rows by Euclidean distance.

    Returns ``query_id``, ``rank`` (from 1), ``id_col`` and ``score`` (the distance, in double
    precision), nearest first, ties by the smaller id. About ``TARGET_RECALL`` of the true
    neighbours are found: the number of visited cells is fitted to that on queries whose
    neighbours are known from brute force over all rows. Queries that meet too few rows are
    searched among all of them, so each gets k neighbours, or all there are.

    Rows without an id, and vectors that are null, empty or zero, hold null or non-finite
    entries, or differ in length from most others take no part. Equal vectors are hashed and
    compared once, and stand for all their ids. An id counts once, with the smallest of its
    vectors if it has several, and is never its own neighbour. An empty table gives no rows; other columns are dropped.
    """
    rows, length = comparable_vectors(
        vectors.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"),
                                                       F.col(vector_col).alias("v"), F.coalesce(asks, F.lit(False)).alias("asks")), "v")
    rows = rows.where(F.exists("v", lambda x: x != 0)).groupBy("id").agg(F.min("v").alias("v"), F.max("asks").alias("asks"))
    # One more than wanted, since a query may find itself. The window drops all other copies before they are shuffled.
    smallest = Window.partitionBy("v").orderBy("id")
    different = materialize(rows.withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= k + 1)
                            .groupBy("v").agg(F.min("id").alias("id"), F.sort_array(F.collect_set("id")).alias("ids")))
    queries = rows.where("asks").select(F.col("id").alias("query"), "v").join(different.select("v", "id"), "v").select("query", "id")
    queries = materialize(queries)
    asked = materialize(different.join(queries.select("id").distinct(), "id").select("id", "v"))
    total = different.count()
    if not total:
        return vectors.sparkSession.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    hashing = CrossPolytopes.sized(length, total)
    hashing = replace(hashing, visits=fit_visits(hashing, asked, different, total, k + 1))

    def cells(wanted: int):
        def place(batches):
            for batch in batches:
                for at in range(0, len(batch), 2048):
                    part = batch.iloc[at: at + 2048]
                    x = _matrix(part["v"])
                    found = hashing.nearest(x, wanted) if wanted else hashing.home(x)[:, :, None]
                    numbered = found + (np.arange(TABLES) * hashing.cells)[None, :, None]
                    yield pd.DataFrame({"id": part["id"], "cells": list(numbered.reshape(len(x), -1)), "v": part["v"]})
        return place

    schema = f"id long, cells array<long>, v {different.schema['v'].dataType.simpleString()}"
    placed = lambda df, wanted: materialize(df.select("id", "v").mapInPandas(cells(wanted), schema)).select(
        F.explode("cells").alias("cell"), "id", "v")
    found = materialize(_search(placed(asked, hashing.visits), placed(different, 0), k + 1))
    enough = found.groupBy("guest").count().where(F.col("count") >= min(k + 1, total)).select(F.col("guest").alias("id"))
    short = materialize(asked.join(enough, "id", "left_anti"))
    if not short.isEmpty():
        found = found.join(short.select(F.col("id").alias("guest")), "guest", "left_anti").unionByName(
            _search_all(short, different, total, k + 1))

    met = (found.select("guest", "id", "score").join(different.select("id", "ids"), "id")
           .select("guest", "score", F.explode("ids").alias("id")))
    answers = queries.withColumnRenamed("id", "guest").join(_first(met, "guest", k + 1), "guest").where("id <> query")
    return _first(answers.select("query", "id", "score"), "query", k, "rank").select(
        F.col("query").alias("query_id"), "rank", F.col("id").alias(id_col), "score")

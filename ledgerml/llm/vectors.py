"""Near-duplicate embeddings through an inverted multi-index.

The halves of the vectors have a codebook each, and every pair of centroids is a cell. A
vector lives in its nearest cell and is compared with the vectors in as many of the cells
nearest to it as it takes to find the wanted share of all close pairs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerml.llm.components import connected_components
from ledgerml.session import materialize

# Vectors that the codebooks are fitted on, at most.
SAMPLE = 20_000
# Vectors whose partners among all rows are found by brute force, to fit the number of visited cells.
QUERIES = 2048
# If fewer of them have partners, made-up partners at the least similarity are measured as well.
ENOUGH_ASKED = 200
ROWS_PER_CELL = 256
MAX_CENTROIDS = 1024
TARGET_RECALL = 0.995

# Rows of a cell that are compared in one go; larger cells are cut into blocks.
BLOCK_ROWS = 2048


def _distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (x ** 2).sum(1)[:, None] - 2 * x @ centroids.T + (centroids ** 2).sum(1)[None]


def _codebook(x: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """k-means centroids; fewer than k if the sample has fewer different rows."""
    x = np.unique(x, axis=0)
    centroids = x[rng.permutation(len(x))[:k]]
    for _ in range(rounds):
        nearest = _distances(x, centroids).argmin(axis=1)
        n = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, x)
        centroids = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], centroids)
    return centroids


def nearest_cells(left: np.ndarray, right: np.ndarray, wanted: int) -> list[int]:
    """The cells with the smallest sums of a left and a right distance, nearest first.

    Both lists are walked from their smallest entries; a heap holds the cells that border
    on those already taken, so only about ``wanted`` sums are ever formed.
    """
    a, b = np.argsort(left)[:wanted].tolist(), np.argsort(right)[:wanted].tolist()
    heap, seen, out = [(left[a[0]] + right[b[0]], 0, 0)], {(0, 0)}, []
    while heap and len(out) < wanted:
        _, i, j = heappop(heap)
        out.append(a[i] * len(right) + b[j])
        for step in ((i + 1, j), (i, j + 1)):
            if step[0] < len(a) and step[1] < len(b) and step not in seen:
                seen.add(step)
                heappush(heap, (left[a[step[0]]] + right[b[step[1]]], *step))
    return out


@dataclass(frozen=True)
class MultiIndex:
    left: np.ndarray
    right: np.ndarray
    visits: int

    def cells(self, unit: np.ndarray, wanted: int | None = None) -> list[list[int]]:
        half = self.left.shape[1]
        a, b = _distances(unit[:, :half], self.left), _distances(unit[:, half:], self.right)
        return [nearest_cells(x, y, wanted or self.visits) for x, y in zip(a, b)]

    @classmethod
    def fit(cls, unit: np.ndarray, centroids: int, seed: int = 3) -> MultiIndex:
        """Codebooks from a sample of unit vectors; one cell is visited until more turn out to be needed."""
        rng = np.random.default_rng(seed)
        half = unit.shape[1] // 2
        return cls(_codebook(unit[:, :half], centroids, rng), _codebook(unit[:, half:], centroids, rng), 1)

    def distances(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.left.shape[1]
        return _distances(unit[:, :half], self.left), _distances(unit[:, half:], self.right)


def _place(left: np.ndarray, right: np.ndarray, cell: tuple[int, int]) -> int:
    """Place of a cell, from 1, when cells are walked by the sum of their distances; ties count as before it."""
    bound = left[cell[0]] + right[cell[1]] + 1e-12
    near = left[left + right.min() <= bound]
    return int(np.searchsorted(np.sort(right), bound - near, side="right").sum())


def visits_needed(x: tuple[np.ndarray, np.ndarray], y: tuple[np.ndarray, np.ndarray], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For pairs of row i of ``x`` and j of ``y``, how many cells one must visit to meet the other in its home cell.

    ``x`` and ``y`` are distances to the left and to the right centroids.
    """
    x_home, y_home = (np.stack([part.argmin(axis=1) for part in side], axis=1) for side in (x, y))
    out = np.ones(len(i), dtype=np.int64)
    for at in np.flatnonzero((x_home[i] != y_home[j]).any(axis=1)):
        m, n = i[at], j[at]
        out[at] = min(_place(x[0][m], x[1][m], y_home[n]), _place(y[0][n], y[1][n], x_home[m]))
    return out


def _partners_at(unit: np.ndarray, least: float, rng: np.random.Generator) -> np.ndarray:
    """For each unit vector another one whose cosine with it is just ``least``, in a random direction."""
    side = rng.normal(size=unit.shape)
    side -= (side * unit).sum(1, keepdims=True) * unit
    side /= np.maximum(np.linalg.norm(side, axis=1, keepdims=True), 1e-300)
    return least * unit + max(0.0, 1 - least ** 2) ** 0.5 * side


def fit_visits(different: DataFrame, index: MultiIndex, queries: pd.DataFrame, dims: int, least: float) -> int:
    """The number of visits that finds the wanted share of the queries' partners.

    Every row is compared with every query of its group. All queries with partners weigh the
    same, so that one large group of copies doesn't hide what small ones need. ``different``
    and ``queries`` have the columns g, v and id.
    """
    unit = _unit(queries["v"], dims)
    held = different.sparkSession.sparkContext.broadcast((index, unit, queries["g"].to_numpy(), queries["id"].to_numpy()))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, asked, group, ids = held.value
        homes = index.distances(asked)
        found: Counter[tuple[int, int]] = Counter()
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                rows = batch.iloc[at: at + BLOCK_ROWS]
                x = _unit(rows["v"], dims)
                close = (x @ asked.T >= least) & (rows["g"].to_numpy()[:, None] == group) & (rows["id"].to_numpy()[:, None] != ids)
                some = np.flatnonzero(close.any(axis=1))
                if len(some):
                    i, j = np.nonzero(close[some])
                    found.update(zip(j.tolist(), visits_needed(index.distances(x[some]), homes, i, j).tolist()))
        yield pd.DataFrame({"query": [q for q, _ in found], "visits": [v for _, v in found], "pairs": list(found.values())},
                           dtype="int64")

    pairs = (different.select("g", "v", "id").mapInPandas(count, "query long, visits long, pairs long")
             .groupBy("query", "visits").agg(F.sum("pairs").alias("pairs")))
    share = F.col("pairs") / F.sum("pairs").over(Window.partitionBy("query"))
    needed = Counter({r.visits: r.share for r in pairs.select("visits", share.alias("share"))
                      .groupBy("visits").agg(F.sum("share").alias("share")).collect()})
    if sum(needed.values()) < ENOUGH_ASKED:
        own = np.arange(len(unit))
        partners = _partners_at(unit, least, np.random.default_rng(5))
        needed.update(visits_needed(index.distances(unit), index.distances(partners), own, own).tolist())
    visits, weights = zip(*sorted(needed.items()))
    return int(visits[(np.cumsum(weights) >= TARGET_RECALL * sum(weights) - 1e-9).argmax()])


def _unit(vectors: pd.Series, dims: int) -> np.ndarray:
    """Rows of length one in double precision, filled up with zeros to ``dims``."""
    out = np.zeros((len(vectors), dims))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    out /= np.maximum(np.abs(out).max(axis=1, keepdims=True), 1e-300)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _compare(block: pd.DataFrame, dims: int, least: float) -> pd.DataFrame:
    """Links between the visitors and the residents of (a block of) one cell.

    A pair that both sides can find is counted by each side for itself; one that only the
    visitor finds is counted here for both. Instead of all pairs, every linked row names
    the smallest row that the block connects it with.
    """
    role = block["resident"].to_numpy(bool)
    guests, hosts = block[~role], block[role]
    if not len(guests) or not len(hosts):
        return pd.DataFrame({"id": [], "links": [], "root": []}, dtype="int64")
    unit = lambda rows: np.frombuffer(b"".join(rows["unit"]), dtype=np.float64).reshape(-1, dims)
    guest, host = guests["id"].to_numpy(), hosts["id"].to_numpy()
    close = (unit(guests) @ unit(hosts).T >= least) & (guest[:, None] != host[None])
    guest_links, host_links = close @ hosts["copies"].to_numpy(), np.zeros(len(hosts), dtype=np.int64)
    home, copies = guests["home"].to_numpy(), guests["copies"].to_numpy()
    here, visited = hosts["home"].iloc[0], np.stack(hosts["visits"])
    for cell in np.unique(home[close.any(axis=1)]):
        if cell != here:
            from_cell = home == cell
            unseen = ~(visited == cell).any(axis=1)
            host_links += np.where(unseen, copies[from_cell] @ close[from_cell], 0)
    rows, cols = np.flatnonzero(close.any(axis=1)), np.flatnonzero(close.any(axis=0))
    guest_root, host_root = guest.copy(), host.copy()
    if len(rows):
        linked, g, h = close[np.ix_(rows, cols)], guest[rows], host[cols]
        top = np.iinfo(np.int64).max
        while True:
            new_h = np.minimum(h, np.where(linked, g[:, None], top).min(axis=0))
            new_g = np.minimum(g, np.where(linked, new_h[None], top).min(axis=1))
            if (new_h == h).all() and (new_g == g).all():
                break
            g, h = new_g, new_h
        guest_root[rows], host_root[cols] = g, h
    out = pd.DataFrame({"id": np.r_[guest, host], "links": np.r_[guest_links, host_links],
                        "root": np.r_[guest_root, host_root]})
    return out[(out["links"] > 0) | (out["id"] != out["root"])]


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98, id_col: str = "vec_id",
                           vector_col: str = "embedding", group_col: str = "label") -> DataFrame:
    """Link vectors of equal group whose cosine is at least ``least``.

    Returns ``id_col``, ``n_links`` (other vectors linked directly), ``component_id`` (the
    smallest id reachable by links) and ``kept`` (whether that is the row's own id). Equal
    vectors are compared once and counted as often as they occur. Rows without an id, a
    group or a usable vector (null, empty, all zero, or with null or non-finite components)
    link with nothing, and vectors of different length neither. Ids are whole numbers;
    repeated ids count as one node. The codebooks come from a bounded sample; the
    number of visited cells is raised until it finds enough of all partners of a fixed set of vectors.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"), F.col(group_col).alias("g"))
    usable = (F.col("id").isNotNull() & F.col("g").isNotNull() & F.coalesce(
        F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0),
        F.lit(False)))
    different = materialize(rows.where(usable).groupBy("g", "v").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")))
    sizes = different.groupBy("g").agg(F.count(F.lit(1)).alias("n"), F.max(F.size("v")).alias("dims")).agg(
        F.max("n").alias("n"), F.max("dims").alias("dims")).first()
    if not sizes["n"]:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"), F.col("id").isNotNull().alias("kept"))
    dims = max(2, sizes["dims"])
    sample = (different.select("v", F.xxhash64("g", F.size("v")).alias("g"), "id").orderBy(F.xxhash64("id"), "id")
              .limit(SAMPLE).toPandas())
    centroids = int(min(MAX_CENTROIDS, max(1, round((sizes["n"] / ROWS_PER_CELL) ** 0.5))))
    fitted = MultiIndex.fit(_unit(sample["v"], dims), centroids)
    keyed = different.select(F.xxhash64("g", F.size("v")).alias("g"), "v", "id")
    index = spark.sparkContext.broadcast(
        replace(fitted, visits=fit_visits(keyed, fitted, sample.head(QUERIES), dims, least)))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            unit = _unit(batch["v"], dims)
            cells = index.value.cells(unit)
            yield pd.DataFrame({"g": batch["g"], "id": batch["id"], "copies": batch["copies"],
                                "unit": [u.tobytes() for u in unit], "home": [c[0] for c in cells], "visits": cells})

    # Only vectors of the same group and length meet.
    slim = different.select(F.struct("g", F.size("v").alias("size")).alias("key"), "v", "id", "copies")
    slim = slim.select(F.xxhash64("key").alias("g"), "v", "id", "copies")
    placed = materialize(slim.mapInPandas(
        place, "g long, id long, copies long, unit binary, home long, visits array<long>"))
    visits = placed.withColumn("cell", F.explode("visits"))
    blocks = visits.groupBy("g", "cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    sized = visits.join(blocks, ["g", "cell"])
    guests = sized.select("*", own.alias("guest_block"), every.alias("host_block"), F.lit(False).alias("resident"))
    hosts = sized.where("cell = home").select("*", every.alias("guest_block"), own.alias("host_block"),
                                              F.lit(True).alias("resident"))
    found = materialize(guests.unionByName(hosts).groupBy("g", "cell", "guest_block", "host_block").applyInPandas(
        lambda block: _compare(block, dims, least), "id long, links long, root long"))

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    parts = connected_components(found.select("id", "root"), "id", "root").withColumnRenamed("node", "id")
    nodes = (different.select("g", "v", "id", "copies").join(links, "id", "left").join(parts, "id", "left")
             .select("g", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                     F.coalesce("component", "id").alias("component")))
    joined = rows.withColumn("u", usable).join(nodes.withColumn("u", F.lit(True)), ["u", "g", "v"], "left")
    component = F.coalesce("component", "id")
    return joined.select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(False)).alias("kept"))

"""Nearest neighbours against brute force, on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerml.llm import neighbours
from ledgerml.llm.neighbours import CrossPolytopes, hadamard, nearest_neighbours

RNG = np.random.default_rng(6)
SCHEMA = "vec_id long, embedding array<double>, rank string"


def brute_force(rows, asked, k):
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    out = {}
    for i in np.flatnonzero(np.isin(ids, asked)):
        distance = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        order = [j for j in np.lexsort((ids, distance)) if j != i][:k]
        out[int(ids[i])] = [(int(ids[j]), float(distance[j])) for j in order]
    return out


def answers(found):
    out = {}
    for r in found.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_hadamard_transform_keeps_angles():
    x = RNG.normal(size=(5, 16))
    assert np.allclose(hadamard(x) @ hadamard(x).T, x @ x.T) and np.allclose(hadamard(hadamard(x)), x)


def test_cells_come_in_order_and_start_at_home():
    hashing = CrossPolytopes(5, (8, 2))
    x = RNG.normal(size=(50, 5))
    every = hashing.nearest(x, 10**6)
    assert every.shape == (50, neighbours.TABLES, 64) and (np.sort(every, axis=2) == np.arange(64)).all()
    assert (every[:, :, 0] == hashing.home(x)).all() and (hashing.nearest(x, 7) == every[:, :, :7]).all()


def test_neighbours_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "ROWS_PER_CELL", 20)
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 50)
    centres = RNG.normal(size=(60, 12))
    rows = [(i, (centres[i % 60] * (1 + i % 3) + RNG.normal(size=12) * 0.3).tolist(), "r") for i in range(1500)]
    # A third of all rows are copies of one vector.
    rows += [(2000 + i, rows[0][1], "r") for i in range(700)]
    odd = [(3000, None, ""), (3100, [], ""), (3200, [0.0] * 12, ""), (3300, [float("nan")] * 12, ""), (None, rows[1][1], ""),
           (3400, [None] + [1.0] * 11, ""), (3500, [1.0, 2.0], ""), rows[20]]
    found = answers(nearest_neighbours(spark.createDataFrame(rows + odd, SCHEMA), F.col("vec_id") % 20 == 0, 5))
    want = brute_force(rows, [r[0] for r in rows if r[0] % 20 == 0], 5)
    assert found.keys() == want.keys() and all(len(found[q]) == 5 for q in want)
    assert all(found[q] == want[q] for q in want if q >= 2000)
    shared = [len({i for i, _ in found[q]} & {i for i, _ in want[q]}) for q in want]
    assert sum(shared) >= 0.9 * 5 * len(want)
    exact = {(q, i): s for q in want for i, s in want[q]}
    assert all(s == pytest.approx(exact[q, i], abs=1e-14) for q in found for i, s in found[q] if (q, i) in exact)


def test_small_tables_give_all_there_is(spark):
    rows = [(i, [1.0, float(i)], "") for i in range(4)]
    table = spark.createDataFrame(rows, SCHEMA)
    assert answers(nearest_neighbours(table, F.lit(True), 10)) == brute_force(rows, range(4), 10)
    assert nearest_neighbours(table.where("vec_id = 1"), F.lit(True)).count() == 0
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0

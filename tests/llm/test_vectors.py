import numpy as np
import pandas as pd

from ledgerml.llm.vectors import MultiIndex, fit_visits, near_duplicate_vectors, nearest_cells


def test_cells_come_in_order_of_distance():
    rng = np.random.default_rng(1)
    left, right = rng.random(9), rng.random(7)
    every = np.argsort((left[:, None] + right[None]).ravel(), kind="stable")
    assert nearest_cells(left, right, 20) == every[:20].tolist()


def test_links_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    rows = [(i, [float(x) for x in centres[i % 40] + rng.normal(size=16) * 0.08], i % 2) for i in range(1200)]
    rows += [(2000 + i, rows[0][1], 0) for i in range(5)]
    odd = [(3000, None, 0), (3001, [], 0), (3002, [0.0] * 16, 0), (3003, [float("nan")] * 16, 0), (3004, rows[0][1], None),
           (3005, [None] + [1.0] * 15, 0), (3006, [1.0, 2.0], 0)]
    found = {r.vec_id: r for r in near_duplicate_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    ids, unit = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    close = (unit @ unit.T >= 0.98) & (label[:, None] == label[None])
    want = close.sum(axis=1) - 1
    got = np.array([found[i].n_links for i in ids])
    assert (got <= want).all() and got.sum() >= 0.99 * want.sum() > 1000
    assert all(found[i].component_id <= i and found[i].kept == (found[i].component_id == i) for i in ids)
    assert all(found[i].n_links == 0 and found[i].kept for i in range(3000, 3007))


def test_visits_rise_until_rare_pairs_are_found(spark):
    rng = np.random.default_rng(4)
    unit = rng.normal(size=(3000, 16))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    index = MultiIndex.fit(unit, 64)
    rows = pd.DataFrame({"g": 0, "v": unit.tolist(), "id": range(3000)})
    # The queries' partners are among the other rows.
    queries = rows.head(300)
    side = rng.normal(size=(300, 16))
    side -= (side * unit[:300]).sum(1, keepdims=True) * unit[:300]
    near = 0.8 * unit[:300] + 0.6 * side / np.linalg.norm(side, axis=1, keepdims=True)
    rows = pd.concat([rows, pd.DataFrame({"g": 0, "v": near.tolist(), "id": range(3000, 3300)})])
    visits = fit_visits(spark.createDataFrame(rows), index, queries, 16, 0.799)
    assert visits > 64
    there, back = index.cells(unit[:300], visits), index.cells(near, visits)
    assert np.mean([b[0] in a or a[0] in b for a, b in zip(there, back)]) >= 0.98

"""Whitening against NumPy's own decompositions, on vectors made up for the tests."""

import numpy as np
import pytest

from ledgerml.llm.bidiagonal import right_singular_vectors
from ledgerml.llm.whitening import whiten

RNG = np.random.default_rng(3)
LEFT, RIGHT = (np.linalg.qr(RNG.normal(size=(30, 30)))[0] for _ in range(2))


@pytest.mark.parametrize("matrix", [
    RNG.normal(size=(40, 40)), LEFT @ np.diag(10.0 ** -np.arange(0, 7.5, 0.25)) @ RIGHT.T, np.zeros((4, 4)), np.eye(1),
    LEFT @ np.diag([5.0] * 10 + [2.0] * 10 + [1e-3] * 10) @ RIGHT.T, np.diag([3.0, 3, 1, 1, 0, 0]), np.outer(np.ones(9), np.arange(9)),
])
def test_singular_vectors(matrix):
    want = np.linalg.svd(matrix, compute_uv=False) ** 2
    values, v = right_singular_vectors(matrix, len(matrix))
    assert np.abs(values - want).max() <= 1e-14 * want.max()
    assert np.abs(v.T @ v - np.eye(len(v))).max() < 1e-11
    assert np.abs(matrix.T @ matrix @ v - v * values).max() <= 1e-13 * max(want.max(), 1)


def test_small_singular_values_keep_their_digits():
    # The diagonal and its neighbours fix even the smallest values of such a matrix to full precision.
    graded = np.diag(10.0 ** -np.arange(12)) + np.diag(10.0 ** -np.arange(1, 12), 1)
    values, _ = right_singular_vectors(graded, 0)
    assert np.prod(values) == pytest.approx(np.prod(np.diag(graded) ** 2), rel=1e-12)


@pytest.mark.parametrize("parts", [1, 70])
def test_whitened_vectors(spark, parts):
    x = np.floor(RNG.normal(size=(500, 6)) @ RNG.normal(size=(6, 6)) * 300).astype(int) + 100_000
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    odd = [(900, None, 0), (901, [], 0), (902, [None] * 6, 0), (903, [1, 2], 0)]
    found = whiten(spark.createDataFrame(rows + odd, "vec_id long, embedding array<long>, n int").repartition(parts), 4).toPandas()
    found = found.sort_values(["vec_id", "component"])
    assert len(found) == 500 * 4 and (found["n"] == 500).all() and (found["identity_error"] < 1e-10).all()
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    want = ((x - x.mean(axis=0)) @ directions / np.sqrt(values))[:, ::-1][:, :4]
    got = found["whitened"].to_numpy().reshape(-1, 4)
    assert np.abs(np.abs(got) - np.abs(want)).max() < 1e-9
    assert found["explained"].to_numpy()[:4] == pytest.approx(values[::-1][:4] / values.sum())
    assert found["deviation"].tolist()[::4] == [int(d) for d in ((500 * x - x.sum(axis=0)) ** 2).sum(axis=1)]


def test_tables_without_variance(spark):
    schema = "vec_id long, embedding array<long>"
    for rows in ([], [(1, None)], [(1, [3, 4])], [(1, [3, 4]), (2, [3, 4]), (2, [3, 4])]):
        assert whiten(spark.createDataFrame(rows, schema)).count() == 0
    line = whiten(spark.createDataFrame([(1, [0, 5]), (1, [0, 5]), (None, [0, 8])], schema)).collect()
    assert [r.component for r in line] == [1, 1, 1] and {r.vec_id for r in line} == {1, None}


def test_deviations_beyond_64_bits_are_null(spark):
    far = whiten(spark.createDataFrame([(1, [0]), (2, [1 << 40])], "vec_id long, embedding array<long>")).collect()
    assert [r.deviation for r in far] == [None, None] and [abs(r.whitened) for r in far] == [1.0, 1.0]

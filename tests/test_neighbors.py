import numpy as np
from pyspark.sql import functions as F

from ledgerml.operators import neighbors

FEATURES = [f"f{i}" for i in range(10)]


def _table(spark, points, first_id=0):
    rows = [(first_id + i, *map(float, p)) for i, p in enumerate(points)]
    return spark.createDataFrame(rows, "id long, " + ", ".join(f"{f} double" for f in FEATURES))


def test_ten_equally_spread_features_equal_brute_force_with_few_comparisons(spark, monkeypatch):
    draw = np.random.default_rng(5)
    # Every feature mixes the same three causes, so that none stands out.
    mix = np.linalg.qr(draw.normal(size=(10, 10)))[0][:, :3]
    points = draw.uniform(size=(6000, 3)) @ mix.T + draw.normal(scale=0.01, size=(6000, 10))
    points /= np.ptp(points, axis=0)
    asked, known = points[:300], points[300:]
    compared = []

    def counted(*args):
        pairs = distances(*args)
        compared.append(pairs.count())
        return pairs

    distances = neighbors.distances
    monkeypatch.setattr(neighbors, "distances", counted)
    found = neighbors.knn_join(_table(spark, asked), _table(spark, known, 1000), FEATURES, "id", 5, 32).collect()
    exact = ((asked[:, None] - known[None]) ** 2).sum(axis=2).argsort(axis=1)[:, :5] + 1000
    assert {(r.query_id, r["rank"]): r.neighbour_id for r in found} == {
        (q, rank): n for q, row in enumerate(exact.tolist()) for rank, n in enumerate(row, 1)}
    assert sum(compared) < 0.15 * len(asked) * len(known)


def test_nodes_are_cut_again_until_every_leaf_is_small(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "PARTS", 4)
    monkeypatch.setattr(neighbors, "CUTS_PER_PASS", 2)
    rows = spark.range(1000).select("id", *[F.pmod(F.xxhash64("id", F.lit(f)), F.lit(50)).cast("double").alias(f)
                                            for f in FEATURES[:2]])
    placed, levels = neighbors.partition_rows(rows.toDF("id", "v0", "v1").withColumn("asks", F.lit(False)), ["v0", "v1"], 8, 3)
    assert len(levels) > 3 and placed.count() == 1000
    assert max(r["count"] for r in placed.groupBy("node").count().collect()) <= 16
    found = neighbors.knn_join(rows, rows, FEATURES[:2], "id", 2, 8)
    points = [tuple(r) for r in rows.collect()]
    want = {(q, n, d, rank) for q, x, y in points for rank, (d, n) in enumerate(
        sorted(((x - a) ** 2 + (y - b) ** 2, i) for i, a, b in points)[:2], 1)}
    assert {tuple(r) for r in found.collect()} == want


def test_no_training_rows_and_values_that_are_no_numbers(spark):
    few = _table(spark, [[0.0] * 10, [float("nan")] * 10, [float("inf")] * 10])
    assert neighbors.knn_join(few, few.where("id < 0"), FEATURES, "id").isEmpty()
    assert [tuple(r) for r in neighbors.knn_join(few, few, FEATURES, "id").collect()] == [(0, 0, 0.0, 1)]

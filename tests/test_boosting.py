"""Boosted trees against a plain NumPy version, on small tables made up for the tests."""

import numpy as np
import pytest

from ledgerml.operators import boosting
from ledgerml.operators.boosting import BoostedTrees, fit_boosted

FEATURES = ["a", "b", "c"]


def plain_boosting(x, y, used, loss, rounds, depth, rate, penalty, least):
    """Predictions for all rows of trees fitted on the ``used`` ones, after each round."""
    mean = y[used].mean()
    margin = np.full(len(y), mean if loss == "squared" else np.log(mean / (1 - mean)))
    out = []

    def grow(rows, g, h, levels, step):
        G, H = g[rows & used].sum(), h[rows & used].sum()
        best = (1e-9 * G * G / (H + penalty), None)
        for f in range(x.shape[1]) if levels else ():
            values = np.unique(x[used, f])
            for v in (values[1:] + values[:-1]) / 2:
                low = rows & used & (x[:, f] <= v)
                gl, hl = g[low].sum(), h[low].sum()
                if hl >= least and H - hl >= least:
                    gain = gl ** 2 / (hl + penalty) + (G - gl) ** 2 / (H - hl + penalty) - G * G / (H + penalty)
                    if gain > best[0] + 1e-9:
                        best = gain, (f, v)
        if best[1] is None:
            step[rows] = -rate * G / (H + penalty)
            return
        f, v = best[1]
        grow(rows & (x[:, f] <= v), g, h, levels - 1, step)
        grow(rows & (x[:, f] > v), g, h, levels - 1, step)

    for _ in range(rounds):
        p = margin if loss == "squared" else 1 / (1 + np.exp(-margin))
        step = np.zeros(len(y))
        grow(np.ones(len(y), bool), p - y, np.ones(len(y)) if loss == "squared" else p * (1 - p), depth, step)
        margin = margin + step
        out.append(margin if loss == "squared" else 1 / (1 + np.exp(-margin)))
    return out


def table(spark, loss):
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.normal(size=240).round(2), rng.integers(0, 5, 240), np.zeros(240)])
    y = np.sin(2 * x[:, 0]) + x[:, 1] + rng.normal(size=240) * 0.3
    y = y if loss == "squared" else (y > 2).astype(float)
    rows = [(i, *map(float, r), float(v), i % 3) for i, (r, v) in enumerate(zip(x, y))]
    return x, y, spark.createDataFrame(rows, "id long, a double, b double, c double, y double, fold int")


@pytest.mark.parametrize("loss, penalty, least", [("logistic", 1.0, 1.0), ("squared", 0.0, 1.0)])
def test_boosting_matches_plain_version(spark, monkeypatch, tmp_path, loss, penalty, least):
    monkeypatch.setattr(boosting, "STORE_EVERY", 4)
    x, y, data = table(spark, loss)
    settings = dict(loss=loss, rounds=10, depth=3, rate=0.3, penalty=penalty, least=least)
    (model,) = fit_boosted(data, FEATURES, "y", **settings)
    stages = plain_boosting(x, y, np.ones(len(y), bool), **settings)
    model.save(spark, str(tmp_path / "model"))
    scores = lambda m: [r.prediction for r in m.predict(data, FEATURES).orderBy("id").collect()]
    assert scores(BoostedTrees.load(spark, str(tmp_path / "model"))) == pytest.approx(stages[-1])
    assert model.importances(3)[:2].sum() == pytest.approx(1) and model.importances(3)[2] == 0
    if loss == "squared":
        assert model.staged_loss(data, FEATURES, "y") == pytest.approx([((s - y) ** 2).mean() for s in stages])


def test_models_of_all_folds_are_fitted_together(spark):
    x, y, data = table(spark, "logistic")
    models = fit_boosted(data, FEATURES, "y", rounds=4, depth=2, fold_col="fold", folds=3)
    for fold, model in enumerate(models):
        want = plain_boosting(x, y, np.arange(len(y)) % 3 != fold, "logistic", 4, 2, 0.1, 1.0, 1.0)[-1]
        found = [r.prediction for r in model.predict(data.where(f"fold = {fold}"), FEATURES).orderBy("id").collect()]
        assert found == pytest.approx(want[fold::3])


def test_features_with_many_values_are_cut_at_quantiles(spark):
    rows = spark.range(5000).selectExpr("cast(id as double) as x0", "cast(id % 7 as double) as x1", "cast(null as double) as x2")
    many, few, none = boosting.thresholds(rows, ["x0", "x1", "x2"])
    assert 200 < len(many) < 256 and np.diff(many).max() < 60 and few.tolist() == [0.5, 1.5, 2.5, 3.5, 4.5, 5.5] and len(none) == 0


def test_sums_of_few_tasks_need_no_shuffle(spark, monkeypatch):
    _, _, data = table(spark, "squared")
    monkeypatch.setattr(boosting, "sized_for_iteration", lambda rows: rows.repartition(3))
    sc, margins = spark.sparkContext, []
    for tasks, stages in ((32, 1), (2, 2)):
        monkeypatch.setattr(boosting, "COLLECTED_TASKS", tasks)
        sc.setJobGroup(f"boosting-{tasks}", "fit")
        (model,) = fit_boosted(data, FEATURES, "y", "squared", rounds=3)
        tracker = sc.statusTracker()
        assert len(tracker.getJobInfo(max(tracker.getJobIdsForGroup(f"boosting-{tasks}"))).stageIds) == stages
        margins.append(model.value)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert margins[0] == pytest.approx(margins[1])

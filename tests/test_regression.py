import numpy as np

from ledgerml.operators.boosting import fit_boosted
from ledgerml.plans import patients, regression


def test_progression_model_laws(spark, mid_dir):
    out = regression.patient_gbt(spark, mid_dir, n_trees=60).collect()
    assert out
    mae = sum(abs(r.progression - r.prediction) for r in out) / len(out)
    base = patients.patient_baseline(spark, mid_dir).first()["baseline_mae"]
    assert mae < base
    loss = regression.patient_staged_loss(spark, mid_dir, n_trees=60).orderBy("round").collect()
    assert len(loss) == 60
    assert all(b.train_mse <= a.train_mse + 1e-9 for a, b in zip(loss, loss[1:]))
    imp = regression.patient_feature_importance(spark, mid_dir, n_trees=60).collect()
    assert len(imp) == 10 and abs(sum(r.importance for r in imp) - 1) < 1e-9
    assert sorted(r.rank for r in imp) == list(range(1, 11))


def test_permuted_noise_costs_nothing(spark):
    # Progression made up from the mass index alone; all other measures are noise.
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 10))
    x[:, regression.FEATURES.index("bmi")] += np.arange(400) % 7
    rows = [(i, *map(float, v), float(v[regression.FEATURES.index("bmi")])) for i, v in enumerate(x)]
    data = spark.createDataFrame(rows, ["patient_id", *regression.FEATURES, "progression"])
    model, = fit_boosted(data, regression.FEATURES, "progression", rounds=20, rate=0.3, **regression.SQUARED)
    drops = regression.permutation_drops(model, data, repeats=3).toPandas()
    assert len(drops) == 30 and sorted(drops["repeat"].unique()) == [0, 1, 2]
    mean = drops.groupby("feature")["drop"].mean()
    assert mean["bmi"] > 1.5 and mean.drop("bmi").abs().max() < 0.01


def test_patient_ols_matches_numpy(spark, mid_dir):
    import pandas as pd
    df = pd.read_parquet(f"{mid_dir}/patients.parquet").drop_duplicates()
    df = df.dropna(subset=patients.NUMERIC)
    x = np.c_[np.ones(len(df)), df[patients.MEASURES].to_numpy(float)]
    beta = np.linalg.lstsq(x, df["progression"].to_numpy(float), rcond=None)[0]
    got = {r.term: r.coefficient for r in patients.patient_ols(spark, mid_dir).collect()}
    assert abs(got["intercept"] - beta[0]) <= 1e-6 * max(1, abs(beta[0]))
    for name, b in zip(patients.MEASURES, beta[1:]):
        assert abs(got[name] - b) <= 1e-6 * max(1, abs(b))


def test_permuted_values_are_not_sent_through_the_driver(spark, small_dir):
    model, _, test = regression.fit_progression_model(spark, small_dir, n_trees=3)
    plan = regression.permutation_drops(model, test, repeats=2)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [__pos" in plan and "BroadcastHashJoin [__pos" not in plan

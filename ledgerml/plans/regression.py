"""Disease-progression regression: boosted trees, staged loss, importances, cross-validation, report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerml.functions.numeric import seeded_hash
from ledgerml.operators import metrics, selection
from ledgerml.operators.boosting import BoostedTrees, fit_boosted
from ledgerml.operators.ranking import rank_rows
from ledgerml.plans.patients import MEASURES
from ledgerml.session import fresh_dir, materialize
from ledgerml.sources.files import write_table
from ledgerml.sources.models import fingerprint, stored_model
from ledgerml.sources.tables import read_table, table_path

FEATURES = ["age", "is_male", "bmi", "bp", "tc", "ldl", "hdl", "tch", "ltg", "glu"]
SEED = 0


def load_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct patients with ``is_male`` and no null numeric feature."""
    p = read_table(spark, data_dir, "patients").dropDuplicates()
    p = p.withColumn("is_male", F.coalesce((F.col("sex") == "M").cast("double"), F.lit(0.0)))
    return p.where(F.greatest(*[F.col(c).isNull().cast("int") for c in MEASURES]) == 0)


# Squared-error boosting without a penalty on leaves: each step is a share of the mean residual.
SQUARED = dict(loss="squared", depth=3, penalty=0.0, least=1.0)


def _split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    p = materialize(selection.train_test_split(load_patients(spark, data_dir), "patient_id", 0.2, SEED))
    return p.where(F.col("split") == "train"), p.where(F.col("split") == "test")


def fit_progression_model(spark: SparkSession, data_dir: str, n_trees: int = 500):
    """The progression model of ``patient_gbt`` with its split; fitted once per input and parameters."""
    train, test = _split(spark, data_dir)
    key = f"{fingerprint(spark, [table_path(data_dir, 'patients')])}-{n_trees}-0.1-3-{SEED}"
    model = stored_model(spark, "progression-gbt", key,
                         fit=lambda: fit_boosted(train, FEATURES, "progression", rounds=n_trees, rate=0.1, **SQUARED)[0],
                         save=lambda m, path: m.save(spark, path), load=lambda path: BoostedTrees.load(spark, path))
    return model, train, test


def patient_gbt(spark: SparkSession, data_dir: str, output_dir: str | None = None, n_trees: int = 500) -> DataFrame:
    """Boosted trees (500 x depth 3, rate 0.1) for progression; predictions for held-out patients."""
    output_dir = output_dir or fresh_dir(spark, "patient-gbt")
    model, _, test = fit_progression_model(spark, data_dir, n_trees)
    out = model.predict(test, FEATURES).select("patient_id", "progression", "prediction")
    base = output_dir.rstrip("/")
    write_table(metrics.regression_metrics(out, "progression", "prediction"), f"{base}/test_metrics")
    model.save(spark, f"{base}/progression_model")
    return out


def patient_staged_loss(spark: SparkSession, data_dir: str, n_trees: int = 500) -> DataFrame:
    """Training and test MSE after each boosting round."""
    model, train, test = fit_progression_model(spark, data_dir, n_trees)
    tr, te = (model.staged_loss(rows, FEATURES, "progression") for rows in (train, test))
    rows = [(i + 1, float(a), float(b)) for i, (a, b) in enumerate(zip(tr, te))]
    return spark.createDataFrame(rows, "round int, train_mse double, test_mse double")


def importance_table(spark: SparkSession, model: BoostedTrees) -> DataFrame:
    ranked = sorted(zip(FEATURES, model.importances(len(FEATURES))), key=lambda t: (-t[1], t[0]))
    return spark.createDataFrame([(f, float(v), i + 1) for i, (f, v) in enumerate(ranked)],
                                 "feature string, importance double, rank int")


def patient_feature_importance(spark: SparkSession, data_dir: str, n_trees: int = 500) -> DataFrame:
    """Impurity-decrease importance of each feature in the boosted model, largest first."""
    model, _, _ = fit_progression_model(spark, data_dir, n_trees)
    return importance_table(spark, model)


def permutation_drops(model: BoostedTrees, test: DataFrame, repeats: int = 30, seed: int = SEED) -> DataFrame:
    """Drop in test R^2 when one feature is permuted among the test rows, per feature and repeat.

    The test rows are numbered by id once, and once per repeat by a seeded random draw; the
    row at id-rank r takes a feature's value from the row at draw-rank r. All features of a
    repeat follow the same draw.
    """
    base = test.select("patient_id", "progression", *FEATURES)
    numbered = rank_rows(base, ["patient_id"], name="__pos")
    draws = base.select(F.explode(F.array(*[F.lit(r) for r in range(repeats)])).alias("repeat"), "patient_id",
                        F.array(*[F.col(f).cast("double") for f in FEATURES]).alias("given"))
    draws = draws.withColumn("__draw", seeded_hash(seed, F.concat_ws(":", "repeat", "patient_id")))
    donors = (rank_rows(draws, ["__draw", "patient_id"], groups=["repeat"], name="__pos").groupBy("__pos")
              .agg(F.sort_array(F.collect_list(F.struct("repeat", "given"))).alias("__donors")))
    # Donors look small to the planner, which doesn't know how long the lists are; broadcasting them would fill the driver.
    given = numbered.join(donors.hint("merge"), "__pos").withColumn("__given", F.flatten(F.transform("__donors", lambda d: d["given"])))
    permuted = model.permuted_squares(given, FEATURES, "progression", "__given", repeats)
    r2 = metrics.regression_metrics(model.predict(base, FEATURES), "progression", "prediction").select("r2").first()[0]
    spread = base.select(F.var_pop("progression")).first()[0]
    return permuted.select("feature", "repeat", (F.lit(r2) - (1 - F.col("mse") / F.lit(spread))).alias("drop"))


def patient_permutation_importance(spark: SparkSession, data_dir: str, repeats: int = 30,
                                   n_trees: int = 500) -> DataFrame:
    """Mean and population std of the R^2 drop over 30 permutations of each feature."""
    model, _, test = fit_progression_model(spark, data_dir, n_trees)
    drops = permutation_drops(model, materialize(test), repeats)
    return drops.groupBy("feature").agg(F.avg("drop").alias("mean_drop"), F.stddev_pop("drop").alias("std_drop"))


def cv_mae(spark: SparkSession, data_dir: str, k: int = 5, n_trees: int = 200, learning_rate: float = 0.05) -> DataFrame:
    """Per fold: held-out rows and MAE of a boosted model fitted on the other folds; all are fitted side by side."""
    data = materialize(selection.assign_folds(load_patients(spark, data_dir), "patient_id", k, SEED))
    key = f"{fingerprint(spark, [table_path(data_dir, 'patients')])}-{n_trees}-{learning_rate}-3-{SEED}-{k}"

    def save(models: list[BoostedTrees], path: str) -> None:
        for fold, model in enumerate(models):
            model.save(spark, f"{path}/{fold}")

    models = stored_model(spark, "progression-cv", key, save=save,
                          fit=lambda: fit_boosted(data, FEATURES, "progression", rounds=n_trees, rate=learning_rate, fold_col="fold",
                                                  folds=k, **SQUARED),
                          load=lambda path: [BoostedTrees.load(spark, f"{path}/{fold}") for fold in range(k)])
    rows = []
    for fold, model in enumerate(models):
        m = model.predict(data.where(F.col("fold") == fold), FEATURES).agg(
            F.count(F.lit(1)).alias("n"), F.avg(F.abs(F.col("progression") - F.col("prediction"))).alias("mae")).first()
        rows.append((fold, int(m["n"]), float(m["mae"]) if m["mae"] is not None else None))
    return spark.createDataFrame(rows, "fold int, n bigint, mae double")


def patient_cv_gbt(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Five-fold cross-validated MAE of boosting with 200 trees at rate 0.05."""
    output_dir = output_dir or fresh_dir(spark, "patient-cv-gbt")
    out = cv_mae(spark, data_dir)
    write_table(out.agg(F.avg("mae").alias("mean_mae"), F.stddev_pop("mae").alias("std_mae")),
                f"{output_dir.rstrip('/')}/cv_summary")
    return out


def patient_regression_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Test metrics of the boosted model, the mean baseline, the lift over it and CV error, as (metric, value)."""
    output_dir = output_dir or fresh_dir(spark, "patient-regression-report")
    from ledgerml.plans import patients
    model, train, test = fit_progression_model(spark, data_dir)
    scored = model.predict(test, FEATURES)
    m = metrics.regression_metrics(scored, "progression", "prediction").first()
    b = patients.patient_baseline(spark, data_dir).first()
    cv = cv_mae(spark, data_dir)
    cvs = cv.agg(F.avg("mae").alias("m"), F.stddev_pop("mae").alias("s")).first()
    rows = [("test_mae", m["mae"]), ("test_mse", m["mse"]), ("test_rmse", m["rmse"]), ("test_r2", m["r2"]),
            ("baseline_mae", b["baseline_mae"]), ("target_mean", b["target_mean"]), ("target_std", b["target_std"]),
            ("improvement_pct", (b["baseline_mae"] - m["mae"]) / b["baseline_mae"] * 100),
            ("cv_mae_mean", cvs["m"]), ("cv_mae_std", cvs["s"])]
    report = spark.createDataFrame([(k, float(v)) for k, v in rows], "metric string, value double")
    base = output_dir.rstrip("/")
    write_table(patients.patient_describe(spark, data_dir), f"{base}/column_profile")
    write_table(patients.patient_null_profile(spark, data_dir), f"{base}/null_profile")
    write_table(patients.patient_duplicate_count(spark, data_dir), f"{base}/duplicate_count")
    imp = importance_table(spark, model)
    write_table(imp, f"{base}/impurity_importance")
    write_table(imp.where(F.col("rank") <= 3), f"{base}/top_features")
    perm = permutation_drops(model, materialize(test)).groupBy("feature").agg(
        F.avg("drop").alias("mean_drop"), F.stddev_pop("drop").alias("std_drop"))
    write_table(perm, f"{base}/permutation_importance")
    tr, te = (model.staged_loss(rows, FEATURES, "progression") for rows in (train, test))
    write_table(spark.createDataFrame([(i + 1, float(a), float(c)) for i, (a, c) in enumerate(zip(tr, te))],
                                      "round int, train_mse double, test_mse double"), f"{base}/staged_loss")
    model.save(spark, f"{base}/progression_model")
    write_table(report, f"{base}/report")
    return report

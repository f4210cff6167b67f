"""Small hand-made inputs with known answers, including dirty values."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ledgerml.functions.dates import elapsed_days
from ledgerml.functions.numeric import seeded_hash, sigmoid, threshold_label
from ledgerml.operators import cleaning, customers, metrics, neighbors, selection
from ledgerml.operators import timeseries
from ledgerml.operators.ranking import number_rows

RAW = "inv_no string, inv_date string, customer_name string, document_total string"


def test_headers_trimmed_and_amount_found_by_name(spark):
    df = spark.createDataFrame([("1", "2024-01-01", "a", "5")], "` inv_no ` string, ` inv_date ` string, "
                                                                 "`customer_name` string, `Document Total (INR)` string")
    out = cleaning.clean_invoices(df, amount_col="document_total")
    assert out.first().amount == 5.0
    with pytest.raises(ValueError):
        cleaning.clean_invoices(spark.createDataFrame([("1", "2024-01-01")], "inv_no string, inv_date string"))
    with pytest.raises(ValueError):
        cleaning.clean_invoices(spark.createDataFrame([("1", "5")], "inv_no string, document_total string"))


def test_trim_parse_and_missing_tokens(spark):
    rows = [(" A-1\t", " 2024-01-05 ", "  Café ", "1,200.50"),
            (None, "2024-01-06T10:00:00", None, "$3"),
            ("x", "2024-01-07", "b", "1e2"),
            ("y", "2024-01-08", "b", "-5"),
            ("z", "2024-01-09", "b", None),
            ("w", "2023-02-30", "b", "1"),
            ("v", "07/01/2024", "b", "1"),
            ("u", "x", "b", "1")]
    out = cleaning.clean_invoices(spark.createDataFrame(rows, RAW)).orderBy("ts").collect()
    assert [r.invoice_id for r in out] == ["A-1", "nan", "x", "y", "z"]
    assert [r.customer for r in out][:2] == ["Café", "nan"]
    assert [r.amount for r in out] == [0.0, 0.0, 100.0, -5.0, 0.0]
    assert out[1].ts == dt.datetime(2024, 1, 6, 10, 0, 0)
    assert out[0].year_month == "2024-01" and out[0].day == 5


def test_missing_id_numbers_rows_before_dropping_undated(spark):
    df = spark.createDataFrame([("2024-01-01", "a", "1"), ("bad", "a", "2"), ("2024-01-03", "a", "3")],
                               "inv_date string, customer_name string, document_total string").coalesce(1)
    out = cleaning.clean_invoices(df).orderBy("ts").collect()
    assert [r.invoice_id for r in out] == ["1", "3"]
    assert cleaning.clean_invoices(
        spark.createDataFrame([("1", "2024-01-01", "2")], "inv_no string, inv_date string, document_total string")
    ).first().customer == "UNKNOWN"


def test_number_rows_across_partitions(spark):
    df = spark.range(0, 1000, numPartitions=7)
    out = number_rows(df, "n").collect()
    assert sorted((r.id, r.n) for r in out) == [(i, i + 1) for i in range(1000)]


def test_elapsed_days_counts_24_hour_periods(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 3, 1))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert df.select(elapsed_days("b", "a")).first()[0] == 1


def test_monthly_resample_fills_empty_months_and_naive_forecast(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 15), 1.0), (dt.datetime(2024, 3, 2), 2.0)],
                               "ts timestamp_ntz, amount double")
    series = timeseries.resample_monthly(df)
    assert [(r.ds, r.y) for r in series.orderBy("ds").collect()] == [
        (dt.date(2024, 1, 31), 1.0), (dt.date(2024, 2, 29), 0.0), (dt.date(2024, 3, 31), 2.0)]
    fc = timeseries.forecast_naive(series, 12).orderBy("ds").collect()
    assert fc[0].ds == dt.date(2024, 4, 30) and fc[1].ds == dt.date(2024, 5, 31)
    assert all(r.yhat == 1.0 for r in fc) and len(fc) == 12


def test_rfm_frequency_counts_rows_and_churn_boundary(spark):
    latest = dt.datetime(2024, 6, 1)
    rows = [("i1", dt.datetime(2024, 1, 1), "a", 1.0), ("i1", dt.datetime(2024, 1, 1), "a", 1.0),
            ("i2", latest - dt.timedelta(days=90), "b", 2.0),
            ("i3", latest - dt.timedelta(days=90) + dt.timedelta(seconds=1), "c", 3.0),
            ("i4", latest, "d", 4.0)]
    clean = spark.createDataFrame(rows, "invoice_id string, ts timestamp_ntz, customer string, amount double")
    rfm = {r.customer: r for r in customers.rfm(clean).collect()}
    assert rfm["a"].frequency == 2 and rfm["d"].recency == 1
    churn = {r.customer: r.churn for r in customers.churn_labels(clean).collect()}
    assert churn == {"a": 1, "b": 1, "c": 0, "d": 0}


def test_sigmoid_rule_and_threshold(spark):
    df = spark.createDataFrame([(5.0, 0.5)], "h double, p double")
    r = df.select(sigmoid(F.lit(-1.5) + F.lit(0.6) * F.col("h")).alias("s"),
                  threshold_label("p", 0.5, "Pass", "Fail").alias("t")).first()
    assert abs(r.s - 0.817574) < 1e-6 and r.t == "Fail"


def test_knn_known_answer(spark):
    train = spark.createDataFrame([(1, 201.0, 150.0, 0), (2, 188.0, 200.0, 0), (3, 206.0, 999.0, 1),
                                   (4, 197.0, 599.0, 1)], "id long, w double, p double, label int")
    query = spark.createDataFrame([(9, 184.0, 300.0, None)], "id long, w double, p double, label int")
    nn = neighbors.knn_join(query, train, ["w", "p"], "id", k=3).orderBy("rank").collect()
    assert [r.dist2 for r in nn] == [10016.0, 22789.0, 89570.0]
    assert [r.neighbour_id for r in nn] == [2, 1, 4]


def test_exact_split_counts_and_seed_hash(spark):
    assert spark.range(1).select(seeded_hash(42, F.lit(7))).first()[0] == 378345120718761312
    for n, size, want in [(210, 0.2, 42), (60, 0.2, 12), (6, 0.3, 2)]:
        df = spark.range(n).withColumnRenamed("id", "k")
        out = selection.exact_split(df, "k", size, 42)
        assert out.where(F.col("split") == "test").count() == want
        again = selection.exact_split(df.repartition(5), "k", size, 42)
        assert sorted(out.collect()) == sorted(again.collect())


def test_confusion_and_report_zero_cells(spark):
    df = spark.createDataFrame([(1, 1), (1, 1)], "y int, p int")
    cm = {(r.actual, r.predicted): r.n for r in metrics.confusion_matrix(df, "y", "p").collect()}
    assert cm == {(0, 0): 0, (0, 1): 0, (1, 0): 0, (1, 1): 2}
    rep = {r.row_label: r for r in metrics.classification_report(metrics.confusion_matrix(df, "y", "p")).collect()}
    assert rep["0"].precision == 0.0 and rep["1"].f1 == 1.0 and rep["accuracy"].f1 == 1.0
    assert math.isclose(rep["macro avg"].f1, 0.5)


def test_split_windows_fallback_rule(spark):
    def series(n):
        return spark.createDataFrame([("S", dt.date(2020, 1, 1) + dt.timedelta(days=i), float(i)) for i in range(n)],
                                     "symbol string, trade_date date, close double")
    w600 = timeseries.split_windows(series(600)).where(F.col("part") == "validation").collect()
    assert w600 and all(r.in_sample for r in w600)
    w601 = timeseries.split_windows(series(601)).where(F.col("part") == "validation").collect()
    assert len(w601) == 1 and not w601[0].in_sample


def test_trim_strings_and_label_join(spark):
    from ledgerml.operators.joins import join_labels
    df = spark.createDataFrame([(" a\t", 1), (None, 2)], "s string, n int")
    assert [r.s for r in cleaning.trim_strings(df, null_token="nan").collect()] == ["a", "nan"]
    feats = spark.createDataFrame([("x",), ("y",)], "k string")
    labels = spark.createDataFrame([("x", 1)], "k string, churn int")
    assert {r.k: r.churn for r in join_labels(feats, labels, "k").collect()} == {"x": 1, "y": 0}


def test_even_grid_includes_both_ends(spark):
    df = spark.createDataFrame([(2.0,), (5.0,)], "h double")
    g = metrics.even_grid(df, "h", 4).orderBy("point").collect()
    assert [r.h for r in g] == [2.0, 3.0, 4.0, 5.0]


def test_elapsed_days_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 9, 12), dt.datetime(2024, 3, 10, 12, 0, 0, 500000))],
                               "a timestamp_ntz, b timestamp_ntz")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert df.select(elapsed_days("b", "a")).first()[0] == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)

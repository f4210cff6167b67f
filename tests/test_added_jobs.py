import math
import os
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerml.operators import cleaning, customers
from ledgerml.operators.ranking import number_rows
from ledgerml.plans import forecasts, imports, invoices, messages, streams, students
from ledgerml.sources.tables import read_table
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_past_customer_values(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(invoices.customer_rfm_as_of(spark, data_dir), invoices.CUSTOMER_RFM_AS_OF_SQL, data_dir, abs_=1e-6)


def test_spellings_share_the_most_frequent_name(spark):
    names = ["Caf\u00e9 Stra\u00dfe"] * 2 + ["CAFE\u0301  STRASSE"] + ["cafe strasse"] + ["b", "B"]
    rows = spark.createDataFrame([(n,) for n in names], "customer string")
    got = {r.customer: (r.merged_customer, r.frequency) for r in customers.merge_names(rows).collect()}
    assert got == {names[0]: (names[0], 2), names[2]: (names[0], 1), "cafe strasse": ("cafe strasse", 1),
                   "b": ("B", 1), "B": ("B", 1)}


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_name_merge_against_python(spark, request, which):
    data_dir = request.getfixturevalue(which)
    named = read_table(spark, data_dir, "invoices").where(F.col("customer_name").isNotNull())
    counts = Counter(r.customer for r in cleaning.clean_invoices(named).select("customer").collect())
    best = {}
    key = lambda n: unicodedata.normalize("NFC", " ".join(n.split()).upper())
    for n in sorted(counts, key=lambda n: (-counts[n], n)):
        best.setdefault(key(n), n)
    got = {(r.customer, r.merged_customer, r.frequency) for r in invoices.customer_name_merge(spark, data_dir).collect()}
    assert got == {(n, best[key(n)], c) for n, c in counts.items()}


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_quarantine_and_clean_rows_make_up_the_export(spark, request, which):
    data_dir = request.getfixturevalue(which)
    bad = invoices.invoice_quarantine(spark, data_dir)
    assert bad.where(F.col("bad_date").isNull() | F.col("bad_amount").isNull()).isEmpty()
    assert bad.where("bad_date").count() + invoices.load_clean(spark, data_dir).count() == \
        read_table(spark, data_dir, "invoices").count()


def test_unreadable_amounts(spark):
    amounts = ["0", " 1.5 ", "", None, "1,000", "$5", "1e999", "-3"]
    raw = spark.createDataFrame([("2024-01-01", a) for a in amounts], "inv_date string, document_total string")
    assert [r.document_total for r in cleaning.unreadable_invoices(raw).collect()] == ["", None, "1,000", "$5", "1e999"]


def test_backtest_holds_out_twelve_months(spark, mid_dir):
    got = forecasts.revenue_forecast_backtest(spark, mid_dir).toPandas()
    series = invoices.monthly_series(spark, mid_dir).toPandas().sort_values("ds")
    assert (got.groupby("method").size() == 12).all() and "naive" in set(got.method)
    naive = got[got.method == "naive"].sort_values("ds")
    assert list(naive.actual) == pytest.approx(list(series.y[-12:]))
    assert list(naive.yhat) == pytest.approx([series.y[-15:-12].mean()] * 12)


def test_pass_curve_follows_the_model(spark, mid_dir):
    curve = students.student_pass_curve(spark, mid_dir).toPandas().sort_values("point")
    odds = [math.log(p / (1 - p)) for p in curve.probability]
    assert len(curve) == 300
    steps = [b - a for a, b in zip(odds, odds[1:])]
    assert max(steps) - min(steps) < 1e-6


def test_unlabelled_messages_are_filtered_as_they_arrive(spark, odd_dir):
    new = messages.load_messages(spark, odd_dir).where("label_num IS NULL AND message IS NOT NULL").select("msg_id")
    want = messages.spam_naive_bayes(spark, odd_dir).join(new, "msg_id").toPandas().sort_values("msg_id")
    got = streams.spam_filter_stream(spark, odd_dir).toPandas().sort_values("msg_id")
    assert list(got.msg_id) == list(want.msg_id) and list(got.predicted) == list(want.predicted)
    assert list(got.score_spam) == pytest.approx(list(want.score_spam))


def test_spam_model_trains_from_tab_separated_text(spark, tmp_path):
    # Made-up labelled messages for the test.
    (tmp_path / "m.tsv").write_text("ham\tsee you there\nspam\twin cash now\nSPAM\t\"two\tparts\nand lines\"\n\tNA\n" * 10)
    rows = imports.import_messages(spark, str(tmp_path / "m.tsv"))
    assert {tuple(r) for r in rows.collect()} == {("ham", "see you there", 0), ("spam", "win cash now", 1),
                                                  ("SPAM", "two\tparts\nand lines", None), (None, None, None)}
    out = messages.classify_spam(number_rows(rows, "msg_id"), str(tmp_path / "out"))
    assert out.where("predicted = label_num").count() == out.count()

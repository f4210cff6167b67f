from pyspark.sql import functions as F

from ledgerml.operators import cleaning
from ledgerml.sources import files


def test_csv_with_dirty_headers_and_missing_tokens(spark, tmp_path):
    path = tmp_path / "export.csv"
    # Made-up invoice export for the test.
    path.write_text(" INV No ,Date,Customer Name, Document Total (INR) \n"
                    "A1,2024-01-05,Acme,12.5\n"
                    "A2,2024-01-06,NA,N/A\n"
                    "A3,x,Beta,3\n")
    df = files.read_csv(spark, str(path))
    assert df.columns == ["INV No", "Date", "Customer Name", "Document Total (INR)"]
    assert dict(df.dtypes)["Document Total (INR)"] == "double"
    assert df.where(F.col("Customer Name").isNull()).count() == 1
    clean = cleaning.clean_invoices(df, date_col="Date", amount_col="Document Total", id_col="INV No",
                                    customer_col="Customer Name").orderBy("invoice_id").collect()
    assert [(r.invoice_id, r.customer, r.amount) for r in clean] == [("A1", "Acme", 12.5), ("A2", "nan", 0.0)]


def test_tsv_and_writers_round_trip(spark, tmp_path):
    path = tmp_path / "messages.tsv"
    # Made-up labelled messages for the test.
    path.write_text("ham\thello there\nspam\tWIN \"cash\" now\n")
    df = files.read_tsv(spark, str(path), ["label", "message"])
    assert [tuple(r) for r in df.collect()] == [("ham", "hello there"), ("spam", 'WIN "cash" now')]
    files.write_csv(df, str(tmp_path / "out_csv"))
    back = files.read_csv(spark, str(tmp_path / "out_csv"), "label string, message string")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    files.write_json(df, str(tmp_path / "out_json"))
    assert spark.read.json(str(tmp_path / "out_json")).count() == 2

import random

import pytest
from pyspark.sql import functions as F

from ledgerml.plans import imports
from ledgerml.sources import files, quoted


@pytest.fixture
def short_ranges(spark):
    """Byte ranges of 200 bytes, so that small files are read by many tasks."""
    names = {"spark.sql.files.maxPartitionBytes": "200", "spark.sql.files.openCostInBytes": "0"}
    before = {n: spark.conf.get(n) for n in names}
    for n, v in names.items():
        spark.conf.set(n, v)
    yield
    for n, v in before.items():
        spark.conf.set(n, v)


def _values(rows):
    return sorted(map(tuple, rows.collect()), key=str)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_line_breaks_in_quotes_are_read_by_many_tasks(spark, tmp_path, short_ranges, end):
    # Made-up fields: quotes at any place, separators and line breaks, some longer than a byte range.
    draw = random.Random(4)
    parts = ["a", "bc", " ", '""', ",", end, end + end, "d,e", "é"]
    field = lambda: draw.choice([
        "", "plain", '5" pipe', 'x"', '"' + "".join(draw.choices(parts, k=draw.choice([0, 3, 9]))) + '"'])
    lines = [f"{i},{field()},{field()}" for i in range(400)]
    lines[100] = '100,"' + ("long line" + end) * 120 + '",after'
    lines[200] = ""
    path = tmp_path / "rows.csv"
    path.write_bytes((end.join(["id, first ,second", *lines]) + end).encode())
    found = files.read_delimited(spark, str(path))
    assert found.columns == ["id", "first", "second"] and found.rdd.getNumPartitions() > 20
    one_task = spark.read.options(header=True, quote='"', escape='"', multiLine=True).csv(str(path)).toDF(*found.columns)
    want = one_task.select([F.when(~F.col(c).isin(files.MISSING_TOKENS), F.col(c)).alias(c) for c in found.columns])
    assert found.count() == 399 and _values(found) == _values(want)


def test_a_quote_that_never_closes_takes_the_rest_of_its_file(spark, tmp_path, short_ranges):
    (tmp_path / "a.tsv").write_text('1\t"open\n' + "more\n" * 90)
    (tmp_path / "b.tsv").write_text("2\tx\n\n3\ty")
    records = {r.record for r in quoted.read_records(spark, str(tmp_path), "\t").collect()}
    assert records == {'1\t"open\n' + "\n".join(["more"] * 90), "2\tx", "3\ty"}


def test_empty_file(spark, tmp_path):
    (tmp_path / "empty.tsv").write_text("")
    assert files.read_tsv(spark, str(tmp_path / "empty.tsv"), ["label", "message"]).collect() == []


def test_an_imported_record_and_its_date_are_parsed_once(spark, tmp_path):
    (tmp_path / "a.csv").write_text('INV No,Date,Customer Name,Document Total\n1, 2024-02-03 ,A,"1,5"\n\n2,2024-02-30,B,7\n3,2024-02-04,C,8\n')
    found = imports.import_invoices(spark, str(tmp_path / "a.csv"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    # One call for dates with a time of day and one for those without.
    assert plan.count("from_csv(") == 1 and plan.count("try_make_timestamp_ntz(") == 2
    assert sorted(map(tuple, found.select("invoice_id", "amount", "year_month").collect())) == [("1", 0.0, "2024-02"), ("3", 8.0, "2024-02")]

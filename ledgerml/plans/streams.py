"""Streaming jobs run to completion over the exported tables.

Each call streams the table's Parquet files from the data folder with an
available-now trigger into a fresh output and checkpoint folder under the
work folder, waits, and returns the resulting table. In production the same
functions in ``ledgerml.streaming.jobs`` run continuously against a landing
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerml.operators import merge
from ledgerml.operators.cleaning import CANONICAL
from ledgerml.plans import messages
from ledgerml.plans.invoices import load_clean
from ledgerml.plans.sqlparts import with_clean
from ledgerml.session import fresh_dir
from ledgerml.sources.tables import read_table, table_path
from ledgerml.streaming import jobs


def _stream(spark: SparkSession, data_dir: str, table: str):
    """The table's files as a stream, whether it is one file or a folder of part files."""
    schema = read_table(spark, data_dir, table).schema
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, table))
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return jobs.source(spark, table_path(data_dir, table), schema)
    return jobs.source(spark, data_dir, schema, glob=f"{table}.parquet")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def invoice_stream_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the invoice export as a stream, appending to the canonical table; returns that table."""
    out = fresh_dir(spark, "invoice-stream-clean")
    _run(jobs.clean_stream(_stream(spark, data_dir, "invoices"), f"{out}/table", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/table")


def _totals(spark: SparkSession, data_dir: str, table: str, start, schema: str, name: str) -> DataFrame:
    out = fresh_dir(spark, name)
    _run(start(_stream(spark, data_dir, table), f"{out}/table", f"{out}/checkpoint"))
    return jobs.read_totals(spark, f"{out}/table", f"{schema}, __batch long")


def invoice_stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running revenue and invoice count per month from the invoice stream."""
    return _totals(spark, data_dir, "invoices", jobs.monthly_revenue_stream,
                   "year_month string, revenue double, invoices bigint", "invoice-stream-monthly")


def customer_running_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running last invoice time, invoice count and revenue per customer from the invoice stream."""
    return _totals(spark, data_dir, "invoices", jobs.customer_totals_stream,
                   "customer string, last_ts timestamp_ntz, invoices bigint, revenue double", "customer-stream")


def price_stream_last_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest known close per symbol from the price stream."""
    t = _totals(spark, data_dir, "prices", jobs.last_close_stream,
                "symbol string, last struct<trade_date:date, close:double>", "price-stream")
    return t.select("symbol", F.col("last.trade_date").alias("trade_date"), F.col("last.close").alias("close"))


def spam_filter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages without a label classified as they arrive, by a model saved before the stream starts."""
    out = fresh_dir(spark, "spam-filter")
    messages.fit_spam_model(messages.load_messages(spark, data_dir), f"{out}/model")
    arriving = messages.with_label_number(_stream(spark, data_dir, "messages")).where(
        F.col("label_num").isNull() & F.col("message").isNotNull())
    _run(jobs.scored_stream(arriving, lambda batch: messages.score_messages(batch, f"{out}/model"), ["msg_id"],
                            f"{out}/table", f"{out}/checkpoint"))
    return jobs.read_totals(spark, f"{out}/table",
                            "msg_id long, score_ham double, score_spam double, predicted string, __batch long")


def invoice_latest(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Upsert the cleaned invoices into a table keyed by invoice number and return its current version.

    Per invoice the latest loaded_at wins, then the larger amount, the later
    ts and the greater customer; rows without an invoice number are left out.
    """
    root = target or fresh_dir(spark, "invoice-latest")
    batch = load_clean(spark, data_dir).select(*CANONICAL).where(F.col("invoice_id") != "nan")
    merge.upsert(batch, root, ["invoice_id"], ["loaded_at", "amount", "ts", "customer"])
    return merge.read_table(spark, root, batch.schema)


INVOICE_LATEST_ORDER = ["loaded_at", "amount", "ts", "customer"]


INVOICE_STREAM_CLEAN_SQL = with_clean("SELECT * FROM clean")

INVOICE_STREAM_MONTHLY_REVENUE_SQL = with_clean(
    "SELECT year_month, sum(amount) AS revenue, count(*) AS invoices FROM clean GROUP BY year_month")

CUSTOMER_RUNNING_TOTALS_STREAM_SQL = with_clean(
    "SELECT customer, max(ts) AS last_ts, count(*) AS invoices, sum(amount) AS revenue FROM clean GROUP BY customer")

PRICE_STREAM_LAST_CLOSE_SQL = """
SELECT symbol, trade_date, close FROM (
  SELECT symbol, trade_date, close,
         row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC, close DESC) AS r
  FROM prices WHERE close IS NOT NULL) x
WHERE r = 1
"""

INVOICE_LATEST_SQL = with_clean("""
SELECT invoice_id, ts, customer, amount, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY invoice_id
                               ORDER BY loaded_at DESC, amount DESC, ts DESC, customer DESC) AS r
  FROM clean WHERE invoice_id <> 'nan') x
WHERE r = 1""")

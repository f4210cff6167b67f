"""Incremental jobs with Structured Streaming.

Sources are file streams (new Parquet files in a folder are new rows). Every
job keeps its progress in a checkpoint folder, so a stopped job resumes where
it left off:

* cleaning appends cleaned rows through the file sink (exactly-once through
  the sink's commit log);
* running totals keep per-key state in Spark's state store and, after each
  micro-batch, upsert the changed keys into a versioned keyed table, one
  version per batch id, so a replayed batch rewrites its own version.

There is no watermark: late rows, however old their invoice time, still
update their month or customer. State holds one row per key (month, customer,
symbol), never the rows themselves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerml.operators import merge
from ledgerml.operators.cleaning import clean_invoices


def source(spark: SparkSession, folder: str, schema, glob: str | None = None,
           max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream (optionally only names matching ``glob``)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")


def clean_stream(raw: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Clean each arriving row as ``clean_invoices`` does and append it to the Parquet table ``target``."""
    cleaned = clean_invoices(raw)
    writer = (cleaned.writeStream.format("parquet").option("path", target)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(writer, available_now).start()


def _upsert_sink(root: str, key: list[str]):
    def write(batch: DataFrame, batch_id: int) -> None:
        merge.upsert(batch.withColumn("__batch", F.lit(batch_id).cast("long")), root, key, ["__batch"],
                     version=batch_id)
    return write


def running_totals(stream: DataFrame, key: list[str], aggregates: list, target: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Per-key running aggregates, upserted into the versioned table ``target`` after each batch."""
    totals = stream.groupBy(*key).agg(*aggregates)
    writer = (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_upsert_sink(target, key)))
    return _trigger(writer, available_now).start()


def monthly_revenue_stream(raw: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Revenue and cleaned-row count per year_month, late rows included."""
    cleaned = clean_invoices(raw)
    return running_totals(cleaned, ["year_month"],
                          [F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("invoices")],
                          target, checkpoint, available_now)


def customer_totals_stream(raw: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Last invoice time, row count and revenue per cleaned customer."""
    cleaned = clean_invoices(raw)
    return running_totals(cleaned, ["customer"],
                          [F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("invoices"),
                           F.sum("amount").alias("revenue")],
                          target, checkpoint, available_now)


def last_close_stream(prices: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Latest trade date with a known close, and that close, per symbol."""
    known = prices.where(F.col("close").isNotNull())
    return running_totals(known, ["symbol"], [F.max(F.struct("trade_date", "close")).alias("last")],
                          target, checkpoint, available_now)


def scored_stream(rows: DataFrame, score: Callable[[DataFrame], DataFrame], key: list[str], target: str,
                  checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Score each arriving batch and upsert the results by ``key``, so that a repeated row counts once."""
    upsert = _upsert_sink(target, key)
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: upsert(score(batch), batch_id))
    return _trigger(writer, available_now).start()


def read_totals(spark: SparkSession, target: str, schema) -> DataFrame:
    """The current state of a running-totals table, without the batch marker."""
    return merge.read_table(spark, target, schema).drop("__batch")

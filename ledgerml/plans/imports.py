"""Deliveries as delimited text: an invoice export and labelled messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerml.operators import cleaning
from ledgerml.plans.messages import with_label_number
from ledgerml.sources.files import read_delimited, read_tsv

# Headers of the export and the names that the invoice jobs use.
INVOICE_HEADERS = {"INV No": "inv_no", "Date": "inv_date", "Customer Name": "customer_name",
                   "Document Total": "document_total", "Loaded At": "loaded_at"}


def read_invoice_export(spark: SparkSession, path: str) -> DataFrame:
    """A CSV export as the raw invoice table, which every invoice job can start from."""
    raw = cleaning.resolve_column(read_delimited(spark, path), "Document Total", contains=("document", "total"))
    return raw.withColumnsRenamed(INVOICE_HEADERS)


def import_invoices(spark: SparkSession, path: str) -> DataFrame:
    """A CSV export as the canonical invoice table; fails without a date or an amount column."""
    return cleaning.clean_invoices(read_invoice_export(spark, path))


def import_messages(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated ``label`` and ``message`` without a header, plus ``label_num`` for training."""
    return with_label_number(read_tsv(spark, path, ["label", "message"]))

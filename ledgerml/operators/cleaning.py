"""Cleaning the raw invoice export into the canonical invoice table.

Canonical columns: ``invoice_id, ts, customer, amount, loaded_at`` plus the
date parts ``year, month, day, year_month``. The whole cleaning is one
projection and one filter, so it fuses into the scan's code-generated stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType, TimestampNTZType, TimestampType

from ledgerml.functions.dates import date_parts, parse_timestamp
from ledgerml.functions.numeric import parse_amount
from ledgerml.functions.strings import text_or_token, trim_unicode
from ledgerml.operators.ranking import number_rows
from ledgerml.sources.tables import spread

CANONICAL = ["invoice_id", "ts", "customer", "amount", "loaded_at"]
CLEAN_COLUMNS = CANONICAL + ["year", "month", "day", "year_month"]
_TS = "__ts"


def normalize_headers(df: DataFrame) -> DataFrame:
    """Strip surrounding white space from column names."""
    return df.toDF(*[c.strip() for c in df.columns])


def resolve_column(df: DataFrame, name: str, contains: Sequence[str] = ()) -> DataFrame:
    """Make sure column ``name`` exists.

    If it is absent, the first column whose lower-cased name contains every
    word of ``contains`` is renamed to it; otherwise ``ValueError``.
    """
    if name in df.columns:
        return df
    if contains:
        for c in df.columns:
            if all(word in c.lower() for word in contains):
                return df.withColumnRenamed(c, name)
    raise ValueError(f"column {name!r} not found; columns: {df.columns}")


def _as_timestamp(df: DataFrame, column: str, trimmed: bool = False) -> Column:
    if isinstance(df.schema[column].dataType, (TimestampNTZType, TimestampType, DateType)):
        return F.col(column).cast("timestamp_ntz")
    text = F.col(column).cast("string")
    return parse_timestamp(text if trimmed else trim_unicode(text))


def _as_amount(df: DataFrame, column: str, default: float | None = 0.0, trimmed: bool = False) -> Column:
    if isinstance(df.schema[column].dataType, NumericType):
        x = F.col(column).cast("double")
        return F.when(F.abs(x) < F.lit(float("inf")), x).otherwise(F.lit(default))
    return parse_amount(F.col(column) if trimmed else trim_unicode(F.col(column)), default)


def clean_invoices(raw: DataFrame, date_col: str = "inv_date", amount_col: str = "document_total",
                   id_col: str = "inv_no", customer_col: str = "customer_name",
                   loaded_col: str = "loaded_at", null_token: str = "nan",
                   default_customer: str = "UNKNOWN") -> DataFrame:
    """Raw invoice export to the canonical typed invoice table.

    * Fails when the date column is missing, or when no amount column is found
      (a column whose name contains both 'document' and 'total' is accepted).
    * When the invoice-number column is absent, rows are numbered 1..n in file
      order before undated rows are dropped.
    * Text is trimmed of all Unicode white space; missing id/customer become
      ``null_token``; an absent customer column gives ``default_customer``.
    * Dates in 'yyyy-MM-dd HH:mm:ss', 'yyyy-MM-ddTHH:mm:ss' or 'yyyy-MM-dd'
      parse; anything else, impossible dates included, drops the row.
    * Amounts that are not plain finite numbers become 0.0.
    """
    df = normalize_headers(raw)
    if date_col not in df.columns:
        raise ValueError(f"date column {date_col!r} not found; columns: {df.columns}")
    df = resolve_column(df, amount_col, contains=("document", "total"))
    if id_col not in df.columns:
        df = number_rows(df, id_col).withColumn(id_col, F.col(id_col).cast("string"))
    if not df.isStreaming:
        df = spread(df)
    # Parsing looks at a text many times, so it is trimmed before. A generator keeps the optimizer from
    # copying the parsing into the filter and into every date part.
    texts = [c for c in (date_col, amount_col) if isinstance(df.schema[c].dataType, StringType)]
    df = df.withColumns({c: trim_unicode(c) for c in texts})
    df = df.withColumn(_TS, F.explode(F.array(_as_timestamp(df, date_col, trimmed=True))))
    customer = (text_or_token(F.col(customer_col).cast("string"), null_token)
                if customer_col in df.columns else F.lit(default_customer))
    loaded = (F.col(loaded_col).cast("timestamp_ntz") if loaded_col in df.columns
              else F.lit(None).cast("timestamp_ntz"))
    typed = df.select(
        text_or_token(F.col(id_col).cast("string"), null_token).alias("invoice_id"),
        F.col(_TS).alias("ts"),
        customer.alias("customer"),
        _as_amount(df, amount_col, trimmed=amount_col in texts).alias("amount"),
        loaded.alias("loaded_at"),
    ).where(F.col("ts").isNotNull())
    return typed.select(*CANONICAL, *date_parts("ts"))


def unreadable_invoices(raw: DataFrame, date_col: str = "inv_date", amount_col: str = "document_total") -> DataFrame:
    """Raw rows, unchanged, with ``bad_date`` or ``bad_amount`` true by the rules of ``clean_invoices``."""
    flagged = raw.withColumns({"bad_date": _as_timestamp(raw, date_col).isNull(),
                               "bad_amount": _as_amount(raw, amount_col, default=None).isNull()})
    return flagged.where(F.col("bad_date") | F.col("bad_amount"))


def filter_recent(clean: DataFrame, days: int = 90, ts: str = "ts") -> DataFrame:
    """Rows strictly after (largest ts - ``days`` days).

    The largest ts is a scalar subquery: Spark runs it once and inlines the value.
    """
    latest = clean.select(F.max(ts)).scalar()
    return clean.where(F.col(ts) > latest - F.make_dt_interval(days=F.lit(days)))


def trim_strings(df: DataFrame, null_token: str | None = None) -> DataFrame:
    """Trim all Unicode white space from both ends of every string column.

    With ``null_token``, missing strings become that text (as when text
    columns are converted with ``str``), so nameless rows form one group.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, StringType):
            c = text_or_token(c, null_token) if null_token is not None else trim_unicode(c)
        cols.append(c.alias(f.name))
    return df.select(cols)


def fill_missing(df: DataFrame, columns: Sequence[str] | None = None, value=0) -> DataFrame:
    """Constant imputation of nulls (and NaN in floating columns) in the given or all columns."""
    return df.fillna(value, subset=list(columns) if columns is not None else None)

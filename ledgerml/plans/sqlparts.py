"""Shared pieces of the DuckDB check queries."""

from ledgerml.functions.strings import WHITESPACE_CODE_POINTS

# The Unicode white-space characters as a DuckDB string expression.
WS_SQL = " || ".join(f"chr({c})" for c in WHITESPACE_CODE_POINTS)

# The canonical invoice table from the raw export.
INVOICE_CLEAN_SQL = r"""
SELECT invoice_id, ts, customer, amount, loaded_at,
       CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       CAST(day(ts) AS INTEGER) AS day, strftime(ts, '%Y-%m') AS year_month
FROM (
  SELECT coalesce(trim(inv_no, {WS}), 'nan') AS invoice_id,
         CASE WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                THEN try_strptime(replace(d, 'T', ' '), '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}')
                THEN try_strptime(d, '%Y-%m-%d') END AS ts,
         coalesce(trim(customer_name, {WS}), 'nan') AS customer,
         CASE WHEN regexp_full_match(a, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND isfinite(TRY_CAST(a AS DOUBLE)) THEN TRY_CAST(a AS DOUBLE) ELSE 0.0 END AS amount,
         loaded_at
  FROM (SELECT *, trim(inv_date, {WS}) AS d, trim(document_total, {WS}) AS a FROM invoices) raw
) typed
WHERE ts IS NOT NULL
""".replace("{WS}", WS_SQL)


def with_clean(body: str) -> str:
    """Prefix a query with the cleaned invoices as CTE ``clean``."""
    return f"WITH clean AS ({INVOICE_CLEAN_SQL})\n{body}"

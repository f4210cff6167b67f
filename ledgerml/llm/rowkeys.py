"""A key for document rows whose own id may be null or repeated."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """A struct of the id and a hash of the text.

    The struct itself is never null, so rows with a null id still join to themselves.
    Rows that are equal in id and text share a key and are treated as one document.
    """
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text"))

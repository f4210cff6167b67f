"""Rows of a table whose vectors can be compared with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def comparable_vectors(rows: DataFrame, vector_col: str) -> tuple[DataFrame, int]:
    """Rows with a finite vector of the commonest length, and that length (0 if there are none).

    Vectors that are null or empty, or hold null or non-finite entries, go, and so do those of
    another length; of two lengths that are as common, the longer one counts.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.coalesce(finite, F.lit(False)) & (F.size(vector_col) > 0))
    common = (usable.groupBy(F.size(vector_col).alias("size")).count()
              .orderBy(F.desc("count"), F.desc("size")).first())
    length = common["size"] if common else 0
    return usable.where(F.size(vector_col) == length), length

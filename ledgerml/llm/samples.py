"""Bounded samples of labelled rows to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerml.session import materialize


def per_class_sample(rows: DataFrame, label: str, size: int, id_col: str = "doc_id") -> DataFrame:
    """Up to ``size`` rows of each value of ``label``, chosen by a hash of their ids; null labels go.

    Values are counted first. Only the rows whose hashes lie in the lowest part of the range,
    about twice ``size`` of each value, are then ranked, so the task that ranks a value gets
    no more of them as the table grows. ``rows`` should hold little more than id and label.
    """
    named = materialize(rows.where(F.col(label).isNotNull()))
    counts = named.groupBy(label).agg(F.count(F.lit(1)).alias("__n"))
    draw = F.xxhash64(F.lit(7), id_col)
    low = (draw.cast("double") / 2.0 ** 64 + 0.5) * F.col("__n") <= 2 * size + 100
    order = Window.partitionBy(label).orderBy(draw, id_col)
    # One row per class, which the model keeps in memory too; without the hint every id would be dealt by class.
    return (named.join(F.broadcast(counts), label).where(low).withColumn("__place", F.row_number().over(order))
            .where(F.col("__place") <= size).select(rows.columns))


def texts_of(sample: DataFrame, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Join a bounded sample of ids to the documents' whole texts, without shuffling the documents."""
    return docs.select(id_col, text_col).join(F.broadcast(sample), id_col)

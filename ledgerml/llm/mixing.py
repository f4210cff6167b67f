"""Mix the sources of a corpus to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerml.operators.ranking import rank_rows
from ledgerml.session import materialize

# A source table of up to this many rows is broadcast; names are hashed first, so a row is small.
BROADCAST_SOURCES = 100_000

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Number of words parted by ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[int] = (1, 2, 3), max_copies: int = 3,
                   share: float = 1.0) -> DataFrame:
    """Words wanted of each source: columns ``source, source_size`` in, ``target`` added.

    Sources in code-point order, null last, take the weights in turn. Together they get
    ``share`` of all words, in proportion to their weights, but none gets more than
    ``max_copies`` times its size; what such a source cannot take goes to the others by
    weight. The sources that reach their limit are the first ones in order of limit over
    weight, so running sums give the common level of the rest directly. The windows run
    over one row per source.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1,
                                  F.lit(len(weights))) + 1).cast("int"))
    table = (sources.withColumn("weight", weight)
             .withColumn("limit", F.col("source_size") * float(max_copies)))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    level = ((F.sum("source_size").over(whole) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    table = table.withColumn("level", level).withColumn("place", F.row_number().over(order))
    free = F.when(F.col("level") <= F.col("limit") / F.col("weight"), F.struct("place", "level"))
    common = F.min(free).over(whole)["level"]
    return table.select("source", "source_size", F.when(common.isNull(), F.col("limit")).otherwise(
        F.least(F.col("limit"), common * F.col("weight"))).alias("target"))


def mix_sources(docs: DataFrame, size_col: str, id_col: str = "doc_id", source_col: str = "source",
                weights: Sequence[int] = (1, 2, 3), max_copies: int = 3, seed: int = 42) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``: how often the mix takes each document.

    Every document of a source is expected target / source_size times. The documents are
    laid side by side in order of size, each as long as its expected copies; a ruler with
    marks one apart and one offset per source is laid against them, and a document is
    taken once per mark that falls on it. Since neighbours are of like size, a source's
    words come out near its target. Offsets and the order of equal sizes depend on ``seed``
    and the rows alone, so reruns agree. A hot source spans many partitions.

    Rows with a null source form a source of their own; null or repeated ids and repeated
    rows are sampled like others; a source without words has target 0 and is not taken.
    Existing columns named like the added ones are replaced.
    """
    data = docs.drop("source_size", "target", "copies").withColumn("__source", F.struct(F.col(source_col).alias("s")))
    totals = data.groupBy("__source").agg(F.sum(size_col).cast("long").alias("source_size"))
    targets = materialize(source_targets(totals.select(F.col("__source.s").alias("source"), "source_size"),
                                         weights, max_copies)
                          .select(F.struct(F.col("source").alias("s")).alias("__source"), "source_size", "target"))
    ranked = rank_rows(data, [size_col, F.xxhash64(F.lit(seed), F.col(id_col)), id_col], ["__source"], "__place")
    side = F.broadcast(targets) if targets.count() <= BROADCAST_SOURCES else targets
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # Twenty bits of offset leave room for exact sums with places of up to 2**32.
    offset = (F.pmod(F.xxhash64(F.lit(seed), F.col("__source")), F.lit(1 << 20)) + 0.5) / float(1 << 20)
    marks = F.floor(offset + (F.col("__place") + 1) * each) - F.floor(offset + F.col("__place") * each)
    return (ranked.join(side, "__source").withColumn("copies", F.least(marks, F.lit(max_copies)).cast("int"))
            .drop("__source", "__place"))


def take_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row as often as ``copies`` says; rows that are not taken go."""
    return mixed.where("copies > 0").withColumn("__copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("__copy")

"""Upserts into a versioned keyed table (see ``sources.versioned``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerml.sources import versioned

# Buckets of a new table. A table of many terabytes wants more, so that a small batch rewrites little.
BUCKETS = 32


def keep_greatest(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (ties: any identical row).

    A max over a struct whose leading fields are ``order`` - an aggregate with a
    map-side partial step, so a key with many versions never gathers its rows in
    one place.
    """
    rest = [c for c in df.columns if c not in key and c not in order]
    best = df.groupBy(*key).agg(F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("__b"))
    return best.select(*key, *[F.col(f"__b.{c}").alias(c) for c in order + rest]).select(*df.columns)


def upsert(batch: DataFrame, root: str, key: Sequence[str], order: Sequence[str], version: int | None = None,
           buckets: int = BUCKETS) -> int:
    """Merge ``batch`` into the table at ``root``: per key the greatest ``order`` wins.

    Keys are dealt into buckets by their hash, and only the buckets that the batch touches are
    read and written again. ``buckets`` counts when the table is new. Writes version ``version``
    (default: latest + 1) from the latest version below it; merging the same batch again, or
    batches in another order, gives the same table. Returns the version written.
    """
    spark = batch.sparkSession
    if version is None:
        version = versioned.latest_version(spark, root) + 1
    held, known = versioned.bucket_versions(spark, root, before=version)
    buckets = known or buckets
    bucket = F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")
    batch = batch.persist()
    touched = [r[0] for r in batch.select(bucket).distinct().collect()]
    current = versioned.read_buckets(spark, root, batch.schema, held, touched)
    merged = keep_greatest(current.unionByName(batch), list(key), list(order)).withColumn(versioned.BUCKET, bucket)
    versioned.write_version(merged, root, version, held, touched, buckets)
    batch.unpersist()
    return version


def read_table(spark, root: str, schema) -> DataFrame:
    return versioned.read_version(spark, root, schema)

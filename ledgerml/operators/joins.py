"""Joins that decide between broadcast and shuffle by a measured size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Largest lookup table that is broadcast to every executor, in bytes.
BROADCAST_BYTES = 64 << 20


def _bytes(df: DataFrame) -> Column:
    """About how much memory all rows take: the text itself, and 16 bytes for each value and row."""
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema if isinstance(f.dataType, StringType)]
    return F.sum(sum(texts, F.lit(16 * (len(df.columns) + 1))).cast("long"))


def join_lookup(big: DataFrame, lookup: DataFrame, on: Sequence[str] | str, how: str = "left",
                max_broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Join a per-key lookup table (one row per key) onto a large table.

    The lookup side is measured first. Up to ``max_broadcast_bytes`` it is
    broadcast, so the large side is not shuffled and a hot key costs nothing
    extra. Above it, both sides are shuffled on the key. Each task then keeps only its part
    of the lookup in memory and streams the large side past it, so the rows of a hot key
    are neither sorted nor held; adaptive execution splits skewed partitions further.
    """
    size = lookup.agg(_bytes(lookup)).first()[0] or 0
    side = F.broadcast(lookup) if size <= max_broadcast_bytes else lookup.hint("shuffle_hash")
    return big.join(side, on=on, how=how)


def join_labels(features: DataFrame, labels: DataFrame, key: Sequence[str] | str, default=0) -> DataFrame:
    """Left-join per-key labels onto a feature table; keys without a label get ``default``."""
    label_cols = [c for c in labels.columns if c not in ([key] if isinstance(key, str) else list(key))]
    return join_lookup(features, labels, on=key, how="left").fillna(default, subset=label_cols)

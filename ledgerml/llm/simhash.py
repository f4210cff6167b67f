"""Near-duplicate texts by SimHash fingerprints, found through Golay-code keys."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerml.llm.components import connected_components
from ledgerml.llm.golay import nearby_codewords
from ledgerml.llm.rowkeys import row_key
from ledgerml.session import materialize

# The keys below find all pairs up to this distance; see ``_keys``.
MAX_DISTANCE = 3


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, as an unsigned number.

    Words are parted by ASCII white space and A-Z count as a-z. A bit is set when it is
    set in more than half of the shingles' hashes, repeats included. A text with fewer
    words than a shingle is one shingle; a text without words has fingerprint zero.
    """
    norm = b" ".join((text or "").encode("utf-8", "replace").lower().split())
    if not norm:
        return 0
    spaces = np.flatnonzero(np.frombuffer(norm, np.uint8) == 0x20)
    starts, ends = [0, *(spaces + 1).tolist()], [*spaces.tolist(), len(norm)]
    digest = xxhash.xxh64_intdigest
    if len(starts) < shingle:
        return digest(norm, 42) if len(starts) else 0
    hashes = np.array([digest(norm[s:e], 42) for s, e in zip(starts, ends[shingle - 1:])], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at: at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, name: str, text_col: str = "text", shingle: int = 3) -> DataFrame:
    """Add the fingerprint of each whole text as a signed long with the same bits."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.withColumn(name, prints(F.col(text_col)))


def _keys(prints: np.ndarray, every: bool) -> np.ndarray:
    """Bucket keys of 64-bit fingerprints, shape (n, 8) or (n, 48) with ``every`` near codeword.

    Of four 16-bit segments, three differing bits leave one equal. The other 48 bits form
    two halves, of which one differs in a single bit at most, so that its Golay codewords
    meet. A key holds the equal segment and one codeword index of one half.
    """
    bits = prints.view(np.uint64)
    mask = np.uint64(0xFFFF)
    parts = [(bits >> np.uint64(16 * i)) & mask for i in range(4)]
    out = []
    for i in range(4):
        a, b, c = (parts[j] for j in range(4) if j != i)
        rest = a | (b << np.uint64(16)) | (c << np.uint64(32))
        for half in range(2):
            word = (rest >> np.uint64(24 * half)) & np.uint64((1 << 23) - 1)
            near = nearby_codewords(word)
            near = near if every else near[:, :1]
            out.append((np.int64(2 * i + half) << 28) | (parts[i].astype(np.int64)[:, None] << 12) | near)
    return np.concatenate(out, axis=1)


def _bucketed(prints: DataFrame, every: bool) -> DataFrame:
    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fp"].to_numpy(np.int64)
            for at in range(0, len(values), 1 << 14):
                part = values[at: at + (1 << 14)]
                found = np.sort(_keys(part, every), axis=1)
                new = np.ones(found.shape, dtype=bool)
                new[:, 1:] = found[:, 1:] != found[:, :-1]
                yield pd.DataFrame({"key": found[new], "fp": np.repeat(part, new.sum(axis=1))})

    return prints.mapInPandas(keys, "key long, fp long")


def fingerprint_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """All pairs of the distinct values in column ``fp`` that differ in 1 to ``max_distance`` bits."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must lie between 0 and {MAX_DISTANCE}")
    left = _bucketed(prints, False).withColumnRenamed("fp", "a")
    right = _bucketed(prints, True).withColumnRenamed("fp", "b")
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    return left.join(right, "key").where(close).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Group texts whose fingerprints are chained by differences of at most ``max_distance`` bits.

    Returns ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest
    id of the group. Equal fingerprints are collapsed before the search, so thousands of
    copies cost one row. Texts that are null, empty or blank have fingerprint zero and are
    linked like any other. Repeated rows are returned as often as they come; a group whose
    ids are all null has a null ``component_id``. An empty table gives an empty result.
    """
    marked = materialize(with_fingerprints(docs.select(id_col, text_col), "fp", text_col, shingle)
                         .select(F.col(id_col), "fp"))
    prints = materialize(marked.groupBy("fp").agg(F.min(id_col).alias("first_id")))
    groups = connected_components(fingerprint_links(prints.select("fp"), max_distance))
    merged = prints.join(groups.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", F.coalesce("component", "fp").alias("component"), "first_id")
    lowest = merged.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = merged.join(lowest, "component").select("fp", "component_id")
    return marked.join(members, "fp").select(
        id_col, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                         max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Keep one document of each group of ``near_duplicates``: the one with the smallest id.

    Rows without an id are their groups' last choice: one of them stays only where no
    member has an id. Of repeated rows one stays.
    """
    slim = docs.select(F.struct(F.col(id_col).isNull().alias("unnamed"), row_key(id_col, text_col).alias("row"))
                       .alias("__member"), F.col(text_col).alias("__text"))
    groups = near_duplicates(slim, "__member", "__text", shingle, max_distance)
    keep = groups.select(F.col("component_id.row").alias("__row")).distinct()
    kept = docs.withColumn("__row", row_key(id_col, text_col)).join(keep, "__row", "left_semi")
    return kept.dropDuplicates(["__row"]).select(docs.columns)

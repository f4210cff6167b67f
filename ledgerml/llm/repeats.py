"""Remove byte strings that occur more than once in a corpus.

A string of ``length`` bytes that starts in two places is found in three steps. Of all runs
of GRAM bytes inside such a string the one with the smallest hash is its anchor, wherever
the string stands, so only strings around an anchor that occurs elsewhere can repeat. If
everything that such an anchor stands for is equal elsewhere, hashes settle it. Otherwise
the strings around equal anchors are suffix-sorted: prefix hashes and binary search give
the common extension of two suffixes in a logarithmic number of steps, a mergesort puts
them in order, and neighbours that agree over the full length are compared byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerml.llm import textbytes as tb
from ledgerml.session import materialize

GRAM = 64

# Different surroundings of one anchor that a task sorts at most. Beyond it every string is
# hashed and counted by itself, which spreads an anchor over all tasks.
MAX_SURROUNDINGS = 20_000

# Bytes of surroundings that are sorted in one go.
SORT_BYTES = 1 << 19

# A surrounding is packed into a long: its first string's start, then two offsets of 12 bits.
_BITS = 12


def _unpack(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start of the first string, number of strings after it, and the anchor's distance from the start."""
    mask = (1 << _BITS) - 1
    return place >> (2 * _BITS), (place >> _BITS) & mask, place & mask


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchors of all strings of ``length`` bytes: text, anchor hash, hash of the surroundings, place."""
    gram = min(GRAM, length)
    strings = len(data) - length + 1
    if strings < 1 or not (np.diff(offsets) >= length).any():
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    prefix = tb.prefix_hashes(data)
    _, down = tb.powers(len(data))
    hashes = tb.mix((prefix[gram:] - prefix[:-gram]) * down[: len(data) - gram + 1])
    # Half of the hash above the position: the minimum then also says where it stands, leftmost first.
    low = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    reach, width = 1, length - gram + 1
    while 2 * reach <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    low = np.minimum(low[:strings], low[width - reach: width - reach + strings])
    at = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    sizes = np.diff(offsets)
    text = np.repeat(np.arange(len(sizes)), np.maximum(sizes - length + 1, 0))
    start = np.arange(len(text)) + np.cumsum(np.minimum(sizes, length - 1))[text] - np.minimum(sizes, length - 1)[text]
    at = at[start]
    new = np.flatnonzero((at[1:] != at[:-1]) | (text[1:] != text[:-1])) + 1
    first, last = np.r_[0, new], np.r_[new, len(text)] - 1
    at, text, lo, hi = at[first], text[first], start[first], start[last]
    around = tb.mix(tb.span_hashes(prefix, lo, hi + length) + (at - lo).astype(np.uint64))
    place = (lo - offsets[text] << 2 * _BITS) | (hi - lo << _BITS) | (at - lo)
    return text, hashes[at], around, place


def _common(prefix: np.ndarray, down: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """Length of the common extension of suffixes a and b, up to ``length``, by binary search on hashes."""
    same = lambda n: (prefix[a + n] - prefix[a]) * down[a] == (prefix[b + n] - prefix[b]) * down[b]
    found = np.where(same(length), length, 0)
    open_ = np.flatnonzero(found == 0)
    a, b, got, step = a[open_], b[open_], np.zeros(len(open_), np.int64), 1 << (length.bit_length() - 1)
    while step:
        n = np.minimum(got + step, length)
        got = np.where(same(n), n, got)
        step >>= 1
    found[open_] = got
    return found


def sort_suffixes(data: np.ndarray, start: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Order of suffixes within their groups by their first ``length`` bytes.

    ``group`` is sorted. All groups are merged side by side, runs of 1, 2, 4 ... suffixes at
    a time: a suffix moves by the number of smaller ones in the neighbouring run.
    """
    prefix = tb.prefix_hashes(data)
    _, down = tb.powers(len(data))
    order = np.arange(len(start))
    first = np.searchsorted(group, group, side="left")
    end = np.searchsorted(group, group, side="right")
    width = 1
    while len(start) and width < (end - first).max():
        item = np.flatnonzero(end - first > width)
        run = (item - first[item]) // width
        begin = np.minimum(first[item] + (run ^ 1) * width, end[item])
        low, high = begin.copy(), np.minimum(begin + width, end[item])
        own = start[order]
        live = np.flatnonzero(low < high)
        while len(live):
            middle = (low[live] + high[live]) // 2
            a, b = own[item[live]], own[middle]
            n = _common(prefix, down, a, b, length)
            equal = n == length
            at = np.minimum(n, length - 1)
            before = np.where(equal, run[live] % 2 == 1, data[b + at] < data[a + at])
            low[live] = np.where(before, middle + 1, low[live])
            high[live] = np.where(before, high[live], middle)
            live = live[low[live] < high[live]]
        moved = first[item] + (run // 2) * 2 * width + (item - first[item]) % width + (low - begin)
        new = order.copy()
        new[moved] = order[item]
        order = new
        width *= 2
    return order


def repeated_strings(surroundings: list[bytes], anchor: np.ndarray, place: np.ndarray, length: int) -> np.ndarray:
    """Which strings of which surroundings occur in another one of the same anchor: rows (surrounding, start)."""
    data = np.frombuffer(b"".join(surroundings), np.uint8)
    begin = np.concatenate([[0], np.cumsum([len(s) for s in surroundings])])[:-1]
    _, more, to_anchor = _unpack(place)
    owner = np.repeat(np.arange(len(place)), more + 1)
    k = np.arange(len(owner)) - np.repeat(np.cumsum(more + 1) - more - 1, more + 1)
    # Equal strings have the anchor at the same distance.
    _, number = np.unique(anchor, return_inverse=True)
    group = (number[owner] << _BITS) | (to_anchor[owner] - k)
    order = np.argsort(group, kind="stable")
    group, start = group[order], begin[owner[order]] + k[order]
    order = order[by_suffix := sort_suffixes(data, start, group, length)]
    start = start[by_suffix]
    prefix, (_, down) = tb.prefix_hashes(data), tb.powers(len(data))
    pair = np.flatnonzero(group[1:] == group[:-1])
    pair = pair[_common(prefix, down, start[pair], start[pair + 1], length) == length]
    strings = np.lib.stride_tricks.sliding_window_view(data, length)
    hit = np.zeros(len(order), dtype=bool)
    for at in range(0, len(pair), 1 << 14):
        p = pair[at: at + (1 << 14)]
        p = p[(strings[start[p]] == strings[start[p + 1]]).all(axis=1)]
        hit[p] = hit[p + 1] = True
    found = np.sort(order[hit])
    return np.stack([owner[found], k[found]], axis=1)


def _packed(text: Column) -> Column:
    """Compressed UTF-8 bytes, which take less room in a shuffle."""

    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        squeeze = zstandard.ZstdCompressor(level=1).compress
        return pa.array([squeeze((t or "").encode("utf-8")) for t in texts.to_pylist()], pa.binary())

    return pack(text)


def _unpacked(packed: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(packed)


def _anchor_rows(docs: DataFrame, length: int) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, end, data, offsets in tb.chunks(batch.column(1)):
                text, anchor, around, place = anchors(data, offsets, length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[first:end][text]), pa.array(anchor.view(np.int64)), pa.array(around.view(np.int64)),
                     pa.array(place)], names=["doc", "anchor", "around", "place"])

    return docs.select("doc", "text").mapInArrow(rows, "doc long, anchor long, around long, place long")


def _sorted_spans(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """Spans of the strings that repeat in different surroundings of one anchor, for those that occur once."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, packed, members in zip(batch["doc"], batch["packed"], batch["members"]):
                text = _unpacked(packed)
                for m in members:
                    start, more = m["place"] >> 2 * _BITS, (m["place"] >> _BITS) & ((1 << _BITS) - 1)
                    out.append((doc, m["anchor"], m["place"], m["n"], text[start: start + more + length]))
                    if len(out) == 5_000:
                        yield pd.DataFrame(out, columns=["doc", "anchor", "place", "n", "bytes"])
                        out = []
            yield pd.DataFrame(out, columns=["doc", "anchor", "place", "n", "bytes"])

    def spans(part: pd.DataFrame) -> pd.DataFrame:
        place = part["place"].to_numpy(np.int64)
        which, k = repeated_strings(list(part["bytes"]), part["anchor"].to_numpy(), place, length).T
        own = (part["n"].to_numpy() == 1)[which]
        which, k = which[own], k[own]
        new = np.ones(len(which), dtype=bool)
        new[1:] = (which[1:] != which[:-1]) | (k[1:] != k[:-1] + 1)
        first = np.flatnonzero(new)
        last = np.r_[first[1:], len(which)] - 1 if len(first) else first
        start = place[which[first]] >> 2 * _BITS
        return pd.DataFrame({"doc": part["doc"].to_numpy()[which[first]], "start": start + k[first],
                             "end": start + k[last] + length})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        size = 0
        for batch in batches:
            if not len(batch):
                continue
            held.append(batch)
            size += batch["bytes"].str.len().sum()
            if size >= SORT_BYTES:
                rows = pd.concat(held, ignore_index=True)
                # The last anchor may go on in the next batch.
                cut_at = int(np.searchsorted(rows["anchor"].to_numpy(), rows["anchor"].iloc[-1]))
                if cut_at:
                    yield spans(rows.iloc[:cut_at])
                held = [rows.iloc[cut_at:]]
                size = held[0]["bytes"].str.len().sum()
        if held:
            yield spans(pd.concat(held, ignore_index=True))

    members = wanted.groupBy("doc").agg(F.collect_list(F.struct("anchor", "place", "n")).alias("members"))
    pieces = texts.join(members, "doc").select("doc", "packed", "members").mapInPandas(
        cut, "doc long, anchor long, place long, n long, bytes binary")
    return (pieces.repartition("anchor").sortWithinPartitions("anchor")
            .mapInPandas(compare, "doc long, start long, end long"))


def _counted_spans(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The same for anchors with very many surroundings: count each string's hash over all tasks."""

    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc, packed, members in zip(batch["doc"], batch["packed"], batch["members"]):
                data = np.frombuffer(_unpacked(packed), np.uint8)
                prefix = tb.prefix_hashes(data)
                for m in members:
                    start, more, _ = _unpack(np.array([m["place"]]))
                    at = start[0] + np.arange(more[0] + 1)
                    h = tb.mix(tb.span_hashes(prefix, at, at + length)).view(np.int64)
                    yield pd.DataFrame({"doc": doc, "anchor": m["anchor"], "string": h, "start": at, "n": m["n"]})

    members = wanted.groupBy("doc").agg(F.collect_list(F.struct("anchor", "place", "n")).alias("members"))
    found = texts.join(members, "doc").select("doc", "packed", "members").mapInPandas(
        strings, "doc long, anchor long, string long, start long, n long")
    twice = found.groupBy("anchor", "string").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    return found.where("n = 1").join(twice, ["anchor", "string"]).select(
        "doc", "start", (F.col("start") + length).alias("end"))


def remove_repeated_bytes(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text",
                          max_surroundings: int = MAX_SURROUNDINGS) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Texts count as UTF-8 bytes, null as empty. Strings stay within one text, may overlap and
    are judged on the input. Returns ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs), ``kept_sha256`` and ``kept`` (the bytes that are left, which may
    break a character). Ids are whole numbers, unique but for rows repeated in full, which
    count as copies of each other; rows without an id are told apart by their texts.
    """
    if not 2 <= length < 1 << _BITS:
        raise ValueError(f"length must lie between 2 and {(1 << _BITS) - 1}")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn(
        "doc", F.coalesce(F.col("id").cast("long"), F.xxhash64("text")))
    found = _anchor_rows(rows, length)
    twice = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("times"), F.min("around").alias("a"),
                                        F.max("around").alias("z")).where("times > 1")
    hits = materialize(found.join(twice.select("anchor", (F.col("a") != F.col("z")).alias("mixed")), "anchor"))

    # Of equal surroundings one is compared with the others of its anchor.
    member = F.min(F.struct("doc", "place"))
    around = materialize(hits.where("mixed").groupBy("anchor", "around").agg(F.count(F.lit(1)).alias("n"), member.alias("m"))
                         .select("anchor", "around", "n", "m.*"))
    large = (around.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where(F.col("kinds") > max_surroundings)
             .select("anchor"))
    texts = rows.select("doc", _packed(F.col("text")).alias("packed"))
    start = F.shiftright("place", 2 * _BITS)
    end = start + F.shiftright("place", _BITS).bitwiseAND((1 << _BITS) - 1) + length
    whole = (hits.where("not mixed").select("doc", "place")
             .unionByName(hits.where("mixed").join(around.where("n > 1").select("anchor", "around"), ["anchor", "around"])
                          .select("doc", "place")).select("doc", start.alias("start"), end.alias("end")))
    spans = whole.unionByName(_sorted_spans(texts, around.join(large, "anchor", "left_anti"), length))
    if not large.isEmpty():
        spans = spans.unionByName(_counted_spans(texts, around.join(large, "anchor", "left_semi"), length))
    by_doc = spans.groupBy("doc").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    def cut(packed: pd.Series, removed: pd.Series) -> pd.DataFrame:
        out = []
        for p, cuts in zip(packed, removed):
            text, kept, at, n = _unpacked(p), [], 0, 0
            for a, b in sorted((c["start"], c["end"]) for c in (() if cuts is None else cuts)):
                if a > at or not n:
                    kept.append(text[at:a])
                    n += 1
                at = max(at, b)
            rest = b"".join([*kept, text[at:]])
            out.append((len(text), len(text) - len(rest), n, hashlib.sha256(rest).hexdigest(), rest))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return (rows.select("id", "doc", _packed(F.col("text")).alias("packed")).join(by_doc, "doc", "left")
            .select(F.col("id").alias(id_col), cut("packed", "spans").alias("r")).select(id_col, "r.*"))

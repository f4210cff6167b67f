"""Texts of an Arrow batch as one byte array, with word spans and polynomial hashes.

The operators that look at every byte of a corpus work on numpy arrays over many
texts at once. A batch is cut into chunks of about half a megabyte (or one text, if that
is longer), so memory stays bounded whatever the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19

# Any odd multiplier is invertible modulo 2**64, which lets a hash of an inner span be
# taken from two prefix hashes.
MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(MULTIPLIER, -1, 1 << 64)

_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n + 1 powers of the multiplier and of its inverse, modulo 2**64."""
    if len(_powers["up"]) <= n:
        size = max(n + 1, CHUNK_BYTES + 1)
        for name, base in (("up", MULTIPLIER), ("down", _INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][: n + 1], _powers["down"][: n + 1]


def prefix_hashes(data: np.ndarray, values: np.ndarray = _BYTE_VALUES) -> np.ndarray:
    """S with S[i] the polynomial hash of the first i bytes; see ``span_hashes``."""
    up, _ = powers(len(data))
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * up[: len(data)], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of data[start:end] for every span, equal for equal bytes wherever they stand."""
    _, down = powers(len(prefix) - 1)
    return (prefix[ends] - prefix[starts]) * down[starts]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a hash's information over all of its bits, so that any of them may pick a bucket."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def binary_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column and the offset of each row; null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    return data, offsets


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of rows holding about ``size`` bytes: (first row, end row, bytes, offsets)."""
    if not len(column):
        return
    data, offsets = binary_column(column)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        end = min(len(column), max(end, first + 1))
        yield first, end, data[offsets[first]: offsets[end]], offsets[first: end + 1] - offsets[first]
        first = end


def runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of True that stay inside one text."""
    if not len(mask):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edge = np.zeros(len(mask) + 1, dtype=bool)
    edge[offsets] = True
    start = mask.copy()
    start[1:] &= ~mask[:-1] | edge[1:-1]
    end = mask.copy()
    end[:-1] &= ~mask[1:] | edge[1:-1]
    return np.flatnonzero(start), np.flatnonzero(end) + 1


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans of the words, which ASCII white space parts."""
    return runs(~_IS_SPACE[data], offsets)


def per_text(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The text that each sorted position belongs to."""
    return np.searchsorted(offsets, positions, side="right") - 1

"""The binary Golay code as a hash that forgives small differences.

Every 23-bit word lies within three bits of exactly one of the code's 4096 codewords,
and words one bit apart share a codeword within four bits of both. So the index of the
nearest codeword, looked up among all codewords within four bits of the other word,
finds every word at most one bit away.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

BITS = 23
# x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the code.
GENERATOR = 0b101011100011
_CHECK_BITS = 11


def _remainders() -> np.ndarray:
    """Remainder of x^i modulo the generator for each bit i."""
    out = []
    value = 1
    for _ in range(BITS):
        out.append(value)
        value <<= 1
        if value >> _CHECK_BITS:
            value ^= GENERATOR
    return np.array(out, dtype=np.int64)


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    bit = _remainders()
    low, high = np.zeros(1 << 12, np.int64), np.zeros(1 << 11, np.int64)
    for i in range(12):
        low[(np.arange(1 << 12) >> i) & 1 == 1] ^= bit[i]
    for i in range(11):
        high[(np.arange(1 << 11) >> i) & 1 == 1] ^= bit[12 + i]
    nearest, others = np.zeros(1 << _CHECK_BITS, np.int64), [[] for _ in range(1 << _CHECK_BITS)]
    for weight in range(5):
        for places in combinations(range(BITS), weight):
            error = sum(1 << p for p in places)
            remainder = int(np.bitwise_xor.reduce(bit[list(places)])) if places else 0
            if weight < 4:
                nearest[remainder] = error
            else:
                others[remainder].append(error)
    # A word three bits from its codeword has five more codewords four bits away; others have none.
    # Where there are none, the nearest error is repeated, which adds no new codeword.
    wide = np.array([[nearest[r], *(found or [nearest[r]] * 5)] for r, found in enumerate(others)], dtype=np.int64)
    return low, high, wide


_LOW, _HIGH, _ERRORS = _tables()


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Codeword indices within four bits of each 23-bit word, the nearest one first: shape (n, 6)."""
    words = words.astype(np.int64)
    remainder = _LOW[words & 0xFFF] ^ _HIGH[words >> 12]
    return (words[:, None] ^ _ERRORS[remainder]) >> _CHECK_BITS

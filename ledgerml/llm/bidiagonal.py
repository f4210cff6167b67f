"""Singular values and right singular vectors of a square matrix, through its bidiagonal form.

Householder reflections from both sides leave a diagonal and the entries above it. The
differential qd algorithm with shifts (dqds) finds the singular values of that form to
high relative accuracy, small ones included, as it never subtracts except for the shift.
Each vector then comes from a twisted factorisation: the shifted matrix is factored from
the top and from the bottom, and the two meet where the remainder is smallest.
"""

from __future__ import annotations

import numpy as np

_EPS = float(np.finfo(np.float64).eps)
# Stands for zero where a division needs something else; entries are scaled to at most one.
_TINY = 1e-150
# Values closer than this, relative to the larger one, have their vectors made orthogonal one by one.
_CLOSE = 1e-3


def _reflector(x: np.ndarray) -> np.ndarray:
    """Unit vector h so that x - 2 (h.x) h has only its first entry left."""
    h = x.copy()
    h[0] += np.copysign(np.linalg.norm(x), x[0])
    size = np.linalg.norm(h)
    return h / size if size else h


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper neighbours of U' A V, and V."""
    a, n = matrix.copy(), len(matrix)
    v = np.eye(n)
    for i in range(n - 1):
        h = _reflector(a[i:, i])
        a[i:, i:] -= 2 * np.outer(h, h @ a[i:, i:])
        if i < n - 2:
            h = _reflector(a[i, i + 1:])
            a[i:, i + 1:] -= 2 * np.outer(a[i:, i + 1:] @ h, h)
            v[:, i + 1:] -= 2 * np.outer(v[:, i + 1:] @ h, h)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float, bool]:
    """One differential qd step: new q and e, the last remainder, and whether the shift was too large before it."""
    new_q, new_e, d = [], [], q[0] - shift
    for i in range(len(e)):
        if d < 0:
            return new_q, new_e, d, True
        top = d + e[i]
        ratio = q[i + 1] / top
        new_q.append(top)
        new_e.append(max(e[i] * ratio, _TINY ** 2))
        d = d * ratio - shift
    new_q.append(d)
    return new_q, new_e, d, False


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of an upper bidiagonal matrix, largest first."""
    scale = max(np.abs(diagonal).max(initial=0), np.abs(above).max(initial=0))
    if not scale:
        return np.zeros(len(diagonal))
    q = ((diagonal / scale) ** 2).tolist()
    e = np.maximum((above / scale) ** 2, _TINY ** 2).tolist()
    found, shifted = [], 0.0
    while q:
        if not e or e[-1] <= _EPS ** 2 * (shifted + q[-1]) or q[-1] == 0.0 and e[-1] <= _TINY ** 2:
            found.append(shifted + q.pop())
            if e:
                e.pop()
            if not e:
                continue
            if q[0] < q[-1]:
                q, e = q[::-1], e[::-1]
            continue
        # The smallest value of the last two rows bounds the smallest of all from above.
        a, b, c = q[-2] + e[-1], (e[-1] * q[-1]) ** 0.5, q[-1]
        half = (a - c) / 2
        shift = max(0.0, c - b * b / (half + (half * half + b * b) ** 0.5)) if half >= 0 else c / 4
        while True:
            new_q, new_e, last, early = _step(q, e, shift)
            if not early and last >= 0:
                break
            # If only the last remainder is negative, it tells how far the shift went too far.
            better = 0.0 if early else shift + last
            shift = better if 0 < better < shift else shift / 4 if shift > _EPS * (shifted + q[-1]) else 0.0
        q, e, shifted = new_q, new_e, shifted + shift
    return np.sort(np.array(found))[::-1] * scale * scale


class _Twisted:
    """N D N' = B'B - value, where N is lower bidiagonal above row ``k`` and upper bidiagonal below it."""

    def __init__(self, diagonal: np.ndarray, above: np.ndarray, value: float):
        n = len(diagonal)
        own = diagonal ** 2
        self.down, self.top, rest_top = np.zeros(n), np.zeros(n), np.zeros(n)
        self.up, self.bottom, rest_bottom = np.zeros(n), np.zeros(n), np.zeros(n)
        s = -value
        for i in range(n):
            rest_top[i] = s
            self.top[i] = (own[i] + s) or _TINY
            if i < n - 1:
                self.down[i] = diagonal[i] * above[i] / self.top[i]
                s = self.down[i] * above[i] / diagonal[i] * s - value
        p = own[-1] - value
        for i in range(n - 1, -1, -1):
            rest_bottom[i] = p
            if i:
                p = p if above[i - 1] ** 2 + p else _TINY
                self.bottom[i] = above[i - 1] ** 2 + p
                ratio = own[i - 1] / self.bottom[i]
                self.up[i - 1] = above[i - 1] / diagonal[i - 1] * ratio
                p = p * ratio - value
        remainder = rest_top + rest_bottom + value
        self.k = int(np.abs(remainder).argmin())
        self.remainder = float(remainder[self.k]) or _TINY

    def vector(self, y: np.ndarray | None = None) -> np.ndarray:
        """Unit solution of N' x = y; without ``y`` that of the equation with the remainder alone."""
        x = np.zeros(len(self.top)) if y is None else y.copy()
        if y is None:
            x[self.k] = 1.0
        for i in range(self.k - 1, -1, -1):
            x[i] -= self.down[i] * x[i + 1]
        for i in range(self.k, len(x) - 1):
            x[i + 1] -= self.up[i] * x[i]
        return x / np.linalg.norm(x)

    def solve(self, right: np.ndarray) -> np.ndarray:
        """Direction of (B'B - value)^-1 times ``right``."""
        y, k = right.copy(), self.k
        for i in range(k):
            y[i + 1] -= self.down[i] * y[i]
        for i in range(len(y) - 1, k, -1):
            y[i - 1] -= self.up[i - 1] * y[i]
        y[:k] /= self.top[:k]
        y[k] /= self.remainder
        y[k + 1:] /= self.bottom[k + 1:]
        return self.vector(y / np.abs(y).max())


def right_singular_vectors(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values, largest first, and the vectors of the first ``wanted``, as columns."""
    diagonal, above, v = bidiagonalise(matrix)
    values = squared_singular_values(diagonal, above)
    scale = max(np.abs(diagonal).max(initial=0), np.abs(above).max(initial=0)) or 1.0
    # A zero on the diagonal would break the factors; one last digit of the largest entry changes nothing.
    diagonal = np.where(np.abs(diagonal) < _EPS * scale, _EPS * scale, diagonal) / scale
    above, rng, out = above / scale, np.random.default_rng(1), []
    for i, value in enumerate(values[:wanted] / scale ** 2):
        factors = _Twisted(diagonal, above, float(value))
        x = factors.vector()
        mates = [out[j] for j in range(i) if values[j] - values[i] <= _CLOSE * values[j] + _EPS * values[0]]
        if mates:
            near = np.stack(mates)
            x = x - near.T @ (near @ x)
            if np.linalg.norm(x) < 0.1:
                x = rng.normal(size=len(x))
            for _ in range(3):
                x = factors.solve(x - near.T @ (near @ x))
            for _ in range(2):
                x = x - near.T @ (near @ x)
                x /= np.linalg.norm(x)
        out.append(x)
    vectors = v @ np.stack(out, axis=1) if out else np.zeros((len(matrix), 0))
    return values, vectors

"""Numeric expressions: amount parsing, scores, thresholds and seeded hashes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal with optional sign, fraction and exponent, e.g. -12, 3.5, .5, 1.2e+03.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_amount(c, default: float | None = 0.0) -> Column:
    """Read trimmed text as a finite number; anything else gives ``default``.

    Thousands separators, currency signs, junk, empty text, null and values
    that overflow to infinity all give the default.
    """
    s = _col(c)
    x = F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))
    return F.when(F.abs(x) < F.lit(float("inf")), x).otherwise(F.lit(default))


def log_amount(c) -> Column:
    """``ln(1 + x)``, taken as 0 where it is undefined (x <= -1)."""
    x = _col(c)
    return F.when(x > -1, F.log1p(x)).otherwise(F.lit(0.0))


def sigmoid(z) -> Column:
    """The logistic function ``1 / (1 + e^-z)``."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_col(z)))


def linear_score(cols: Sequence, coefficients: Sequence[float], intercept: float = 0.0) -> Column:
    """``intercept + sum(coef_i * col_i)``."""
    out = F.lit(float(intercept))
    for c, w in zip(cols, coefficients):
        out = out + F.lit(float(w)) * _col(c)
    return out


def threshold_label(p, threshold: float = 0.5, positive=1, negative=0) -> Column:
    """``positive`` only when the score is strictly above the threshold."""
    return F.when(_col(p) > F.lit(threshold), F.lit(positive)).otherwise(F.lit(negative))


def seeded_hash(seed: int, key) -> Column:
    """A non-negative bigint from the first 15 hex digits of md5('<seed>:<key>').

    It depends only on the seed and the key, never on partitioning or row order,
    and the same value is easy to compute in any SQL engine.
    """
    text = F.concat(F.lit(f"{seed}:"), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")

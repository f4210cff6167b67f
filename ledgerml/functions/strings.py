"""Text expressions: Unicode trimming, missing-value tokens, tokenising, recoding."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Unicode White_Space code points: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark,
# en quad .. hair space, line separator, paragraph separator,
# narrow no-break space, medium mathematical space, ideographic space.
WHITESPACE_CODE_POINTS = (
    [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
WHITESPACE = "".join(chr(c) for c in WHITESPACE_CODE_POINTS)

# A term is a run of two or more Unicode letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c) -> Column:
    """Strip every Unicode white-space character from both ends."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def text_or_token(c, token: str = "nan") -> Column:
    """Trimmed text, with a missing value replaced by ``token``."""
    return F.coalesce(trim_unicode(c), F.lit(token))


@F.pandas_udf(StringType())
def compose(s: pd.Series) -> pd.Series:
    """Canonical composition (NFC), so that a letter and its accent are one character."""
    return s.str.normalize("NFC")


def spelling_key(c) -> Column:
    """Equal for texts that differ only in case, white space or Unicode composition."""
    return compose(F.upper(F.regexp_replace(_col(c), f"[{WHITESPACE}]+", " ")))


def tokenize(c) -> Column:
    """Lower-cased terms of a text as an array, in order of appearance."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(TOKEN_PATTERN), 0)


def map_labels(c, mapping: dict) -> Column:
    """Recode values through a dictionary; unmapped values become null."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), _col(c))

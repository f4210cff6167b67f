"""Column expressions used across the jobs; all run inside the JVM."""

from ledgerml.functions.dates import (
    calendar_features, date_parts, elapsed_days, floor_div, month_end, parse_timestamp,
)
from ledgerml.functions.numeric import (
    linear_score, log_amount, parse_amount, seeded_hash, sigmoid, threshold_label,
)
from ledgerml.functions.strings import map_labels, text_or_token, tokenize, trim_unicode

__all__ = [
    "calendar_features", "date_parts", "elapsed_days", "floor_div", "month_end", "parse_timestamp",
    "linear_score", "log_amount", "parse_amount", "seeded_hash", "sigmoid", "threshold_label",
    "map_labels", "text_or_token", "tokenize", "trim_unicode",
]

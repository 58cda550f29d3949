"""Column expressions built only from Spark built-ins (JVM-side, code-generated)."""

from strata.functions.ordering import best_first_key, pick_best
from strata.functions.text import normalize_email, normalize_status, strip_spaces, text_or_default
from strata.functions.time import (
    days_between,
    format_time,
    parse_exact_time,
    seconds_between,
    ts,
)

__all__ = [
    "best_first_key",
    "days_between",
    "format_time",
    "normalize_email",
    "normalize_status",
    "parse_exact_time",
    "pick_best",
    "seconds_between",
    "strip_spaces",
    "text_or_default",
    "ts",
]

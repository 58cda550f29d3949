"""Text normalisation.

Only the plain space (U+0020) is stripped: tabs and no-break spaces are data,
which is what Spark's ``trim`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: str | Column) -> Column:
    """Remove U+0020 spaces at both ends; NULL stays NULL."""
    return F.trim(_col(c))


def normalize_email(c: str | Column) -> Column:
    """Strip spaces and lower-case; no validation."""
    return F.lower(F.trim(_col(c)))


def normalize_status(c: str | Column) -> Column:
    """Strip spaces and upper-case; NULL stays NULL."""
    return F.upper(F.trim(_col(c)))


def text_or_default(c: str | Column, default: str) -> Column:
    """Replace NULL by ``default``, then strip, so blank text becomes empty."""
    return F.trim(F.coalesce(_col(c), F.lit(default)))

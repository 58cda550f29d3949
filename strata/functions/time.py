"""Time parsing and arithmetic on zone-less timestamps (``timestamp_ntz``).

Landing files hold times as text without a zone. Parsing builds the value from
its fields, so the result never depends on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly "yyyy-MM-dd HH:mm:ss": two-digit fields, nothing before or after.
_EXACT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_exact_time(c: str | Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text into ``timestamp_ntz``.

    Anything else (padding, a ``T``, fractions, one-digit fields, an invalid
    calendar date such as 2024-02-30) gives NULL, never an error.
    """
    s = _col(c)
    fields = F.try_make_timestamp_ntz(
        F.substring(s, 1, 4).cast("int"),
        F.substring(s, 6, 2).cast("int"),
        F.substring(s, 9, 2).cast("int"),
        F.substring(s, 12, 2).cast("int"),
        F.substring(s, 15, 2).cast("int"),
        F.substring(s, 18, 2).cast("decimal(8,6)"),
    )
    # A seconds field of 60 would roll into the next minute; it is not valid text.
    return F.when(s.rlike(_EXACT_TIME) & (F.substring(s, 18, 2) < F.lit("60")), fields)


def format_time(c: str | Column) -> Column:
    """Write a timestamp as ``yyyy-MM-dd HH:mm:ss`` text, fractions cut off; NULL stays NULL.

    A zone-less value is written as it is, whatever the session time zone.
    """
    return F.substring(_col(c).cast("string"), 1, 19)


def ts(value: str | _dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal from text or a naive datetime."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp_ntz")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def days_between(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down."""
    return F.floor(seconds_between(start, end) / F.lit(86400)).cast("bigint")

"""Deterministic "newest row per key" selection.

A ticket's newest state is the row with the greatest update time, a NULL time
losing to any real one. Rows at the same time are ranked by ascending values
of the status, then the other columns in schema order, NULL last. That makes
the choice repeatable, whatever the order rows arrive in.

The choice is expressed as ``min`` over one flat struct that carries the sort
fields followed by the remaining columns, so Spark combines rows map-side
before the shuffle: a ticket that holds a large share of all rows is reduced
inside each task instead of being sent whole to one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def descending_micros(time_col: str) -> Column:
    """Minus the microseconds since 1970 of a zone-less timestamp, built from its fields."""
    t = F.col(time_col)
    seconds = F.unix_date(F.to_date(t)).cast("long") * 86400 + F.hour(t) * 3600 + F.minute(t) * 60
    micros = seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("long")
    return -micros


def best_first_key(time_col: str | None, tie_cols: Sequence[str]) -> list[Column]:
    """Flat sort fields whose ascending order puts the preferred row first.

    Each tie column contributes a NULL flag and its value, so NULL sorts last;
    the value field keeps the column's name.
    """
    fields = []
    if time_col is not None:
        fields += [
            F.col(time_col).isNull().alias("_t_null"),
            descending_micros(time_col).alias("_t_desc"),
        ]
    for i, c in enumerate(tie_cols):
        fields += [F.col(c).isNull().alias(f"_n{i}"), F.col(c).alias(c)]
    return fields


def pick_best(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str | None,
    tie_cols: Sequence[str],
    payload: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the newest by ``time_col``, ties broken by ``tie_cols``.

    Returns ``keys`` followed by ``payload`` (default: every other column, in
    the input's order).
    """
    keys = list(keys)
    if payload is None:
        payload = [c for c in df.columns if c not in keys]
    payload = list(payload)
    ties = [c for c in tie_cols if c not in keys]
    rest = [F.col(c) for c in payload if c not in ties]
    packed = F.struct(*best_first_key(time_col, ties), *rest)
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, *[F.col("_best")[c].alias(c) for c in payload])

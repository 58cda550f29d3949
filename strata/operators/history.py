"""Type-2 status history (slowly changing dimension) as joins over DataFrames.

A history row is one version of a ticket: its cleaned columns plus
``effective_start_date`` (the state's update time), ``effective_end_date``
(the run that closed it, NULL while open) and ``is_current``.

Parquet has no in-place MERGE, so a refresh step is computed as a new
DataFrame - closed rows unchanged, current rows possibly closed, new versions
appended - and stored as a new snapshot by ``strata.sources.storage``.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.ordering import pick_best
from strata.functions.time import ts
from strata.operators.sequence import with_neighbour
from strata.schema import HISTORY_COLUMNS, KEY, STATUS


def _time(value: str | _dt.datetime | Column) -> Column:
    return value if isinstance(value, Column) else ts(value)


def open_versions(
    latest: DataFrame, time_col: str = "last_updated_at", columns: Sequence[str] = HISTORY_COLUMNS
) -> DataFrame:
    """Turn newest states into open versions: start = update time, no end, current."""
    return latest.withColumns(
        {
            "effective_start_date": F.col(time_col),
            "effective_end_date": F.lit(None).cast("timestamp_ntz"),
            "is_current": F.lit(True),
        }
    ).select(*columns)


def current_versions(history: DataFrame) -> DataFrame:
    """Rows in force: the input of every report."""
    return history.filter(F.col("is_current"))


def closed_versions(history: DataFrame) -> DataFrame:
    """Superseded rows."""
    return history.filter(~F.col("is_current"))


def not_current(history: DataFrame) -> DataFrame:
    """Rows a history step passes through unchanged: every row that is not current."""
    return history.filter(~F.coalesce(F.col("is_current"), F.lit(False)))


def _same(a: Sequence[Column], b: Sequence[Column], null_safe: bool) -> Column:
    cond = F.lit(True)
    for x, y in zip(a, b):
        cond = cond & (x.eqNullSafe(y) if null_safe else (x == y))
    return cond


def _differs(a: Sequence[Column], b: Sequence[Column], null_safe: bool) -> Column:
    """True when any pair differs. Without null safety a NULL never differs."""
    cond = F.lit(False)
    for x, y in zip(a, b):
        cond = cond | (~x.eqNullSafe(y) if null_safe else F.coalesce(x != y, F.lit(False)))
    return cond


def scd2_merge(
    history: DataFrame,
    latest: DataFrame,
    as_of: str | _dt.datetime | Column,
    keys: Sequence[str] = (KEY,),
    tracked: Sequence[str] = (STATUS,),
    null_safe: bool = True,
    columns: Sequence[str] = HISTORY_COLUMNS,
) -> DataFrame:
    """One history step from the newest state of each key.

    ``latest`` holds one open version per key (see ``open_versions``). A
    current history row whose key is in ``latest`` with different tracked
    values is closed at ``as_of``; a ``latest`` row is inserted unless a
    current row of its key already has the same tracked values. Keys absent
    from ``latest`` are left alone and nothing is deleted.

    ``null_safe=False`` keeps plain SQL comparison: NULL matches nothing, so
    NULL rows are never closed and are inserted again on every step.
    ``columns`` are the history's columns, for tables other than the tickets.
    """
    closed, updated, inserted = scd2_parts(history, latest, as_of, keys, tracked, null_safe, columns)
    return closed.unionByName(updated).unionByName(inserted)


def scd2_expire(
    current: DataFrame,
    latest: DataFrame,
    as_of: str | _dt.datetime | Column,
    keys: Sequence[str] = (KEY,),
    tracked: Sequence[str] = (STATUS,),
    null_safe: bool = True,
    columns: Sequence[str] = HISTORY_COLUMNS,
) -> DataFrame:
    """Current rows, each closed at ``as_of`` when its key's newest state has other tracked values."""
    keys = list(keys)
    tracked = list(tracked)
    end = _time(as_of)
    probe = latest.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in tracked], F.lit(True).alias("_hit"))
    flagged = current.join(probe, keys, "left")
    diff = _differs([F.col(c) for c in tracked], [F.col(f"_new_{c}") for c in tracked], null_safe)
    close = F.coalesce(F.col("_hit"), F.lit(False)) & diff
    return flagged.select(
        *[c for c in columns if c not in ("effective_end_date", "is_current")],
        F.when(close, end).otherwise(F.col("effective_end_date")).alias("effective_end_date"),
        F.when(close, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
    ).select(*columns)


def scd2_new_versions(
    current: DataFrame,
    latest: DataFrame,
    keys: Sequence[str] = (KEY,),
    tracked: Sequence[str] = (STATUS,),
    null_safe: bool = True,
    columns: Sequence[str] = HISTORY_COLUMNS,
) -> DataFrame:
    """Newest states with no current row of equal key and tracked values: the versions to insert.

    ``current`` may be read as it was before the expiry: a row the expiry
    closes has other values, so it could never have matched here.
    """
    keys = list(keys)
    tracked = list(tracked)
    cur = current.select(*[F.col(k).alias(f"_cur_{k}") for k in keys], *[F.col(c).alias(f"_cur_{c}") for c in tracked])
    cond = F.lit(True)
    for k in keys:
        cond = cond & (F.col(k) == F.col(f"_cur_{k}"))
    cond = cond & _same([F.col(c) for c in tracked], [F.col(f"_cur_{c}") for c in tracked], null_safe)
    return latest.join(cur, cond, "left_anti").select(*columns)


def scd2_parts(
    history: DataFrame,
    latest: DataFrame,
    as_of: str | _dt.datetime | Column,
    keys: Sequence[str] = (KEY,),
    tracked: Sequence[str] = (STATUS,),
    null_safe: bool = True,
    columns: Sequence[str] = HISTORY_COLUMNS,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """One history step, as (rows closed before, current rows after expiry, new versions).

    Both joins are equi-joins on the key against the current rows only; the
    closed rows pass through without a shuffle.
    """
    closed = not_current(history).select(*columns)
    current = current_versions(history).select(*columns)
    updated = scd2_expire(current, latest, as_of, keys, tracked, null_safe, columns)
    inserted = scd2_new_versions(current, latest, keys, tracked, null_safe, columns)
    return closed, updated, inserted


def expire_conflicting(
    history: DataFrame,
    as_of: str | _dt.datetime | Column,
    key: str = KEY,
    tracked: str = STATUS,
) -> DataFrame:
    """Close every current row whose key has another row with a different value.

    This is the literal expiry of a generic SCD2 helper: it compares the
    table with itself, over current and closed rows. NULL values never match,
    so NULL rows are never closed and close nothing. A key qualifies for
    closing iff its non-NULL values are not all equal, so one aggregate per key
    (min != max) replaces the correlated EXISTS; it is combined map-side, so
    a key with many versions does not overload one task.
    """
    end = _time(as_of)
    spread = history.groupBy(key).agg((F.min(tracked) != F.max(tracked)).alias("_mixed"))
    spread = spread.filter(F.col("_mixed")).select(key, F.lit(True).alias("_mixed"))
    # Only current rows can close; closed rows pass through without a shuffle,
    # and the join sees at most a few current rows per key.
    closed = not_current(history).select(*HISTORY_COLUMNS)
    joined = current_versions(history).join(spread, key, "left")
    close = F.col(tracked).isNotNull() & F.coalesce(F.col("_mixed"), F.lit(False))
    updated = joined.select(
        *[c for c in HISTORY_COLUMNS if c not in ("effective_end_date", "is_current")],
        F.when(close, end).otherwise(F.col("effective_end_date")).alias("effective_end_date"),
        F.when(close, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
    ).select(*HISTORY_COLUMNS)
    return closed.unionByName(updated)


def in_force_at(history: DataFrame, t: str | _dt.datetime | Column) -> DataFrame:
    """Versions in force at instant ``t``: start <= t and (no end or end > t).

    Rows with no start are never in force. A key can have two rows at ``t``
    because versions start at event time but end at run time.
    """
    at = _time(t)
    start = F.col("effective_start_date")
    stop = F.col("effective_end_date")
    return history.filter(start.isNotNull() & (start <= at) & (stop.isNull() | (stop > at)))


def rebuild_from_states(cleaned: DataFrame, tie_cols: Sequence[str]) -> DataFrame:
    """A full status history from every landed state, one version per status change.

    Rows of a ticket at one update time reduce to the tie winner; the rest are
    ordered by update time (NULL first). The first row and each row whose
    status differs from the previous one open a version, which the next such
    row closes at its own update time; the last version stays current.
    Neighbours are found per (ticket, day), so a busy ticket is spread over
    many tasks. The reduced states are read several times, so they are
    checkpointed once to the session's checkpoint folder.
    """
    states = pick_best(cleaned, [KEY, "last_updated_at"], None, tie_cols).select(*cleaned.columns)
    states = states.checkpoint(eager=True)
    marked = with_neighbour(states, KEY, ["last_updated_at"], [STATUS])
    kept = marked.filter(F.col("_prev").isNull() | ~F.col(STATUS).eqNullSafe(F.col("_prev")[STATUS]))
    versions = with_neighbour(kept.drop("_prev"), KEY, ["last_updated_at"], ["last_updated_at"], "_next", True)
    return versions.select(
        *[c for c in cleaned.columns],
        F.col("last_updated_at").alias("effective_start_date"),
        F.col("_next")["last_updated_at"].alias("effective_end_date"),
        F.col("_next").isNull().alias("is_current"),
    ).select(*HISTORY_COLUMNS)


def roll_back(history: DataFrame, since: str | _dt.datetime | Column) -> DataFrame:
    """The history as it was before every refresh at or after ``since``.

    Versions those refreshes wrote (``_cleaned_at``) go; versions they closed
    (``effective_end_date``) are current again. This undoes history steps,
    because a step does nothing else.
    """
    at, end = _time(since), F.col("effective_end_date")
    undone = F.coalesce(end >= at, F.lit(False))
    return history.where(F.col("_cleaned_at") < at).withColumns(
        {"is_current": undone | F.col("is_current"), "effective_end_date": F.when(~undone, end)}
    )


def repair(history: DataFrame) -> DataFrame:
    """The history with unbroken chains: one current version per ticket, neighbours of different status.

    A ticket's versions are ordered by the run that wrote them, then by start
    (NULL first), then by their other values (NULL last). Of versions in a row
    with one status the first stays. Each is closed by the run that wrote the
    next; the last is current. Repairing again changes nothing. Neighbours are
    found per ticket and day, and the input is stored once in between.
    """
    columns = history.columns
    others = [c for c in columns if c not in (KEY, "_cleaned_at", "effective_start_date")]
    rank = F.struct("effective_start_date", *[x for c in others for x in (F.col(c).isNull(), F.col(c))])
    ordered = history.withColumn("_rank", rank)
    marked = with_neighbour(ordered, KEY, ["_cleaned_at", "_rank"], [STATUS])
    kept = marked.where(F.col("_prev").isNull() | ~F.col(STATUS).eqNullSafe(F.col("_prev")[STATUS])).drop("_prev")
    chained = with_neighbour(kept.checkpoint(eager=True), KEY, ["_cleaned_at", "_rank"], ["_cleaned_at"], "_next", True)
    return chained.withColumns(
        {"effective_end_date": F.col("_next")["_cleaned_at"], "is_current": F.col("_next").isNull()}
    ).select(*columns)

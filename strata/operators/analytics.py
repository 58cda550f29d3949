"""Analyses of the stored status history.

Versions start at event time but end at run time, so a ticket can have two
versions in force at once; every analysis here counts what is stored and
never repairs it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.functions.ordering import pick_best
from strata.functions.time import days_between, seconds_between, ts
from strata.operators.clean import TIE_COLUMNS
from strata.operators.history import in_force_at
from strata.operators.sequence import with_neighbour
from strata.schema import COMPLETED, FINAL_STATUSES, KEY, OPEN_STATUSES, REOPEN_FROM, STATUS, UPDATED

# Rank error of the approximate quantiles: 1/ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000


def _time(value: str | _dt.datetime | Column) -> Column:
    return value if isinstance(value, Column) else ts(value)


# Order of a ticket's versions: start, write time, status; each ascending, NULL first.
VERSION_ORDER = ["effective_start_date", "_cleaned_at", STATUS]


def with_previous_status(history: DataFrame) -> DataFrame:
    """Adds ``_prev`` = struct(current_status) of the ticket's previous version (NULL for the first)."""
    return with_neighbour(history, KEY, VERSION_ORDER, [STATUS])


def status_transitions(history: DataFrame) -> DataFrame:
    """Counts of (from, to) status pairs between consecutive versions of each ticket."""
    pairs = with_previous_status(history.select(KEY, *VERSION_ORDER))
    return (
        pairs.filter(F.col("_prev").isNotNull())
        .groupBy(F.col("_prev")[STATUS].alias("from_status"), F.col(STATUS).alias("to_status"))
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def reopened_tickets(history: DataFrame) -> DataFrame:
    """Tickets that went from COMPLETED or FAILED straight back to an open status."""
    marked = with_previous_status(history.select(KEY, *VERSION_ORDER)).withColumn(
        "_reopen", F.col("_prev")[STATUS].isin(REOPEN_FROM) & F.col(STATUS).isin(OPEN_STATUSES)
    )
    # The last version is the greatest in version order (NULL lowest), found map-side.
    last = F.max(F.struct(*[F.col(c) for c in VERSION_ORDER])).alias("_last")
    out = marked.groupBy(KEY).agg(
        F.count_if("_reopen").cast("bigint").alias("reopenings"),
        F.count(F.lit(1)).alias("versions"),
        last,
    )
    return out.filter(F.col("reopenings") > 0).select(
        KEY, "reopenings", "versions", F.col("_last")[STATUS].alias("last_status")
    )


def status_counts_at(history: DataFrame, t) -> DataFrame:
    """Per status among the versions in force at ``t``: distinct tickets and versions."""
    return in_force_at(history, t).groupBy(STATUS).agg(
        F.count_distinct(KEY).alias("tickets"), F.count(F.lit(1)).alias("versions")
    )


def time_in_status(history: DataFrame, as_of) -> DataFrame:
    """Per status: versions, total seconds spent (open versions up to ``as_of``), mean hours."""
    start = F.col("effective_start_date")
    end = F.coalesce(F.col("effective_end_date"), _time(as_of))
    spans = history.filter(start.isNotNull()).select(STATUS, seconds_between(start, end).alias("_s"))
    out = spans.groupBy(STATUS).agg(F.count(F.lit(1)).alias("versions"), F.sum("_s").cast("bigint").alias("total_seconds"))
    return out.withColumn("avg_hours", F.col("total_seconds") / F.col("versions") / F.lit(3600.0))


def stale_open_tickets(history: DataFrame, as_of, days: int = 14) -> DataFrame:
    """Current open versions not updated for more than ``days`` days before ``as_of``."""
    at = _time(as_of)
    updated = F.col("last_updated_at")
    limit = F.timestamp_add("HOUR", F.lit(-24 * int(days)), at)
    rows = history.filter(
        F.col("is_current") & F.col(STATUS).isin(OPEN_STATUSES) & updated.isNotNull() & (updated < limit)
    )
    return rows.select(
        KEY, STATUS, "owner_name", "owner_email", "department", "last_updated_at",
        days_between(updated, at).alias("idle_days"),
    )


def lifecycle_summary(history: DataFrame) -> DataFrame:
    """One line per ticket: version counts, first and last start, whether it ever ended."""
    status = F.col(STATUS)
    return history.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("is_current")).cast("bigint").alias("current_versions"),
        F.count_distinct(status).alias("distinct_statuses"),
        F.min("effective_start_date").alias("first_start"),
        F.max("effective_start_date").alias("last_start"),
        F.coalesce(F.max(status.isin(FINAL_STATUSES)), F.lit(False)).alias("ever_final"),
    )


def resolution_hours(history: DataFrame) -> DataFrame:
    """Per ticket: department and hours from creation to its first COMPLETED version.

    The first version is the least start (ties: least department, NULL last),
    picked with ``min`` over a struct so rows combine before the shuffle.
    """
    done = history.filter(
        (F.col(STATUS) == F.lit(COMPLETED))
        & F.col("effective_start_date").isNotNull()
        & F.col("request_created_at").isNotNull()
    )
    first = done.groupBy(KEY).agg(
        F.min(
            F.struct(
                F.col("effective_start_date").alias("start"),
                F.col("department").isNull().alias("dept_null"),
                F.col("department").alias("department"),
                F.col("request_created_at").alias("created"),
            )
        ).alias("_f")
    )
    return first.select(
        KEY,
        F.col("_f.department").alias("department"),
        (seconds_between(F.col("_f.created"), F.col("_f.start")) / F.lit(3600.0)).alias("hours"),
    )


def resolution_time_quantiles(history: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per department: tickets, and approximate median and 90th percentile of resolution hours.

    ``percentile_approx`` keeps a bounded sketch per group, merged map-side.
    """
    hours = resolution_hours(history)
    q = F.percentile_approx("hours", [0.5, 0.9], accuracy)
    out = hours.groupBy("department").agg(F.count(F.lit(1)).alias("tickets"), q.alias("_q"))
    return out.select("department", "tickets", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"))


def backlog_by_day(cleaned: DataFrame) -> DataFrame:
    """Per day with updates: new, finished and reopened tickets, and all that are open at its end.

    Each ticket's rows reduce to its last state of a day before they meet, so
    that only changes from one such day to the next are summed. Open tickets
    are the running total of those changes, over one row per day.
    """
    dated = cleaned.where(F.col(UPDATED).isNotNull()).withColumn("day", F.to_date(UPDATED))
    state = pick_best(dated, [KEY, "day"], UPDATED, TIE_COLUMNS, payload=[STATUS])
    state = state.withColumn("_open", ~F.coalesce(F.col(STATUS).isin(FINAL_STATUSES), F.lit(False)))
    before = F.lag("_open").over(Window.partitionBy(KEY).orderBy("day"))
    days = state.withColumn("_before", before).groupBy("day").agg(
        F.count_if(F.col("_before").isNull()).alias("new_tickets"),
        F.count_if(~F.col("_open") & F.coalesce("_before", F.lit(True))).alias("finished"),
        F.count_if(F.col("_open") & ~F.coalesce("_before", F.lit(True))).alias("reopened"),
    )
    change = F.col("new_tickets") + F.col("reopened") - F.col("finished")
    return days.withColumn("open_tickets", F.sum(change).over(Window.orderBy("day")))

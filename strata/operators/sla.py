"""Service-level report over landing files that carry a priority and a due time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.time import parse_exact_time, ts
from strata.operators.clean import latest_per_key
from strata.schema import KEY, OPEN_STATUSES, STATUS, UPDATED


def with_due_times(cleaned: DataFrame) -> DataFrame:
    """The newest state of each ticket that has ever had a priority or due time.

    ``cleaned`` holds the rows of all landing files, ``priority`` and
    ``sla_due_at`` included. Each of the two comes from the newest row that
    has one (of rows at one time, the greatest), whatever files came later.
    """
    def newest(column: str, known: Column) -> Column:
        return F.max(F.when(known, F.struct(UPDATED, column)))[column].alias(column)

    given = cleaned.groupBy(KEY).agg(
        newest("priority", F.col("priority").isNotNull()),
        newest("sla_due_at", parse_exact_time("sla_due_at").isNotNull()),
        F.bool_or(F.col("priority").isNotNull() | F.col("sla_due_at").isNotNull()).alias("_given"),
    )
    state = latest_per_key(cleaned.drop("priority", "sla_due_at"))
    return state.join(given.where("_given").drop("_given"), KEY)


def sla_breaches(newest: DataFrame, as_of) -> DataFrame:
    """Per priority and department among tickets whose newest state is open.

    ``newest`` holds one cleaned row per ticket with ``priority`` and the
    raw ``sla_due_at`` text. ``breached`` counts due times before ``as_of``;
    ``no_due_time`` counts missing or unreadable due times.
    """
    due = parse_exact_time("sla_due_at")
    at = ts(as_of)
    open_rows = newest.filter(F.col(STATUS).isin(OPEN_STATUSES)).select("priority", "department", due.alias("_due"))
    return open_rows.groupBy("priority", "department").agg(
        F.count(F.lit(1)).alias("open_tickets"),
        F.count_if(F.col("_due") < at).cast("bigint").alias("breached"),
        F.count_if(F.col("_due").isNull()).cast("bigint").alias("no_due_time"),
    )

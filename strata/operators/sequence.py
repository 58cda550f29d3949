"""Neighbouring rows of a ticket, computed without sending a whole ticket to one task.

A window partitioned by ticket alone puts every row of a busy ticket in one
task. Here each ticket's rows are split into day buckets of their first sort
column: the window runs per (ticket, day), and the row before a bucket's
first row comes from a small per-(ticket, day) summary carrying each
bucket's last row. The summary has at most one row per ticket and day, so
even a ticket holding a third of all rows spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Day bucket for rows whose first sort column is NULL (they sort first).
_FIRST_DAY = "0001-01-01"


def day_bucket(time_col: str) -> Column:
    """The day of ``time_col``; NULL times go to a bucket before every real day."""
    return F.coalesce(F.to_date(F.col(time_col)), F.lit(_FIRST_DAY).cast("date"))


def with_neighbour(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    values: Sequence[str],
    name: str = "_prev",
    following: bool = False,
) -> DataFrame:
    """Add ``name``: struct of ``values`` from the previous (or next) row of the same ``key``.

    Rows are ordered by the columns ``order``, each ascending with NULL first;
    the first of them must be a timestamp (it chooses the day bucket). The
    first (or last) row of a key gets NULL. Rows equal in every ``order``
    column must agree on ``values``, or which of them counts as previous is
    left open.
    """
    order = list(order)
    bucketed = df.withColumn("_bucket", day_bucket(order[0]))
    sort = [F.col(c).asc_nulls_first() for c in order]
    if following:
        sort = [F.col(c).desc_nulls_last() for c in order]
    inner = Window.partitionBy(key, "_bucket").orderBy(*sort)
    whole = inner.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    row = F.struct(*[F.col(v).alias(v) for v in values])
    local = (
        bucketed.withColumn("_near", F.lag(row).over(inner))
        .withColumn("_edge", F.row_number().over(inner) == F.lit(1))
        .withColumn("_tail", F.last(row).over(whole))
    )
    # One row per (key, bucket) carrying the bucket's last row (first row when
    # looking forward), taken from the windowed rows so both branches share
    # one exchange and the input is read once.
    across = Window.partitionBy(key).orderBy(F.col("_bucket").desc() if following else F.col("_bucket"))
    buckets = local.filter(F.col("_edge")).select(key, "_bucket", F.lag("_tail").over(across).alias("_from_bucket"))
    joined = local.join(buckets, [key, "_bucket"], "left")
    out = joined.withColumn(name, F.when(F.col("_edge"), F.col("_from_bucket")).otherwise(F.col("_near")))
    return out.drop("_bucket", "_near", "_edge", "_tail", "_from_bucket")

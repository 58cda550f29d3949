"""Count reports over the current history versions (the gold layer).

Each report groups the rows in force; NULL is a group like any other value
and distinct counts skip NULL. Every report carries ``_updated_at``, the run
time. Outputs are small (one row per group), so their final sort is cheap.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.time import ts
from strata.schema import COMPLETED, FAILED, PENDING

# Relative standard deviation for the approximate distinct counts: a 1% sketch
# keeps estimates within 5% with a wide margin.
APPROX_RSD = 0.01


def _time(value: str | _dt.datetime | Column) -> Column:
    return value if isinstance(value, Column) else ts(value)


def sort_by_volume(df: DataFrame, count_col: str) -> DataFrame:
    """Descending by count."""
    return df.orderBy(F.col(count_col).desc())


def sort_by_group_volume(df: DataFrame, group_col: str, count_col: str) -> DataFrame:
    """Group value, then count, both descending; NULL groups last."""
    return df.orderBy(F.col(group_col).desc_nulls_last(), F.col(count_col).desc())


def requests_by_status(current: DataFrame, as_of) -> DataFrame:
    """Per status: versions, distinct tickets, distinct departments."""
    out = current.groupBy("current_status").agg(
        F.count("request_id").alias("total_requests"),
        F.count_distinct("request_id").alias("unique_requests"),
        F.count_distinct("department").alias("departments_affected"),
    )
    return sort_by_volume(out.withColumn("_updated_at", _time(as_of)), "total_requests")


def requests_by_department(current: DataFrame, as_of) -> DataFrame:
    """Per department and status: versions and distinct order types."""
    out = current.groupBy("department", "current_status").agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.count_distinct("order_type").alias("order_types_count"),
    )
    return sort_by_group_volume(out.withColumn("_updated_at", _time(as_of)), "department", "total_requests")


def requests_by_location(current: DataFrame, as_of) -> DataFrame:
    """Per location and status: versions, distinct departments and order types."""
    out = current.groupBy("location", "current_status").agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.count_distinct("department").alias("departments_count"),
        F.count_distinct("order_type").alias("order_types_count"),
    )
    return sort_by_group_volume(out.withColumn("_updated_at", _time(as_of)), "location", "total_requests")


def owner_workload(current: DataFrame, as_of, by: Sequence[str] = ("owner_name", "owner_email", "department")) -> DataFrame:
    """Per owner name, email and department, or other columns: total and per-outcome counts.

    Statuses other than PENDING, COMPLETED and FAILED count only in the total.
    """
    status = F.col("current_status")
    out = current.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.count_if(status == F.lit(PENDING)).cast("bigint").alias("pending_requests"),
        F.count_if(status == F.lit(COMPLETED)).cast("bigint").alias("completed_requests"),
        F.count_if(status == F.lit(FAILED)).cast("bigint").alias("failed_requests"),
    )
    return sort_by_volume(out.withColumn("_updated_at", _time(as_of)), "total_requests")


def priority_workload(current: DataFrame, as_of) -> DataFrame:
    """The owners' workload per priority; versions from files without a priority count under NULL."""
    return owner_workload(current, as_of, ("priority", "owner_name", "owner_email"))


GOLD_REPORTS = {
    "requests_by_status": requests_by_status,
    "requests_by_department": requests_by_department,
    "requests_by_location": requests_by_location,
    "owner_workload": owner_workload,
}

# Stored files keep no order, so a report is sorted again when it is read.
REPORT_ORDER = {
    "requests_by_status": lambda df: sort_by_volume(df, "total_requests"),
    "requests_by_department": lambda df: sort_by_group_volume(df, "department", "total_requests"),
    "requests_by_location": lambda df: sort_by_group_volume(df, "location", "total_requests"),
    "owner_workload": lambda df: sort_by_volume(df, "total_requests"),
    "priority_workload": lambda df: sort_by_volume(df, "total_requests"),
}


def status_distribution(history: DataFrame) -> DataFrame:
    """Current rows per status in a column named ``count``, largest first."""
    out = history.filter(F.col("is_current")).groupBy("current_status").agg(F.count(F.lit(1)).alias("count"))
    return sort_by_volume(out, "count")


def approx_requests_by_status(current: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Per status: exact versions, estimated distinct tickets and departments.

    HyperLogLog++ sketches merge map-side and need fixed memory per group,
    so this stays cheap however large the history grows.
    """
    return current.groupBy("current_status").agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.approx_count_distinct("request_id", rsd).alias("approx_unique_requests"),
        F.approx_count_distinct("department", rsd).alias("approx_departments"),
    )

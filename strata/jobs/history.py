"""Jobs over the stored status history: point-in-time views, analyses and reports.

Each ``*_SQL`` constant states the same result in plain SQL over tables named
as in the input folder; the tests compare each job with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.jobs import defaults as D
from strata.operators import analytics, reports
from strata.operators.history import closed_versions, current_versions, expire_conflicting, in_force_at
from strata.operators.audit import history_audit as _history_audit
from strata.plans.layout import Layout
from strata.plans.pipeline import replace_report
from strata.schema import HISTORY_COLUMNS
from strata.sources.storage import work_root
from strata.sources.tables import read_table


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ticket_history")


SNAPSHOT_COLUMNS = [
    "request_id", "current_status", "owner_name", "owner_email", "department", "location",
    "effective_start_date", "effective_end_date", "is_current",
]


def history_as_of_snapshot(spark: SparkSession, folder: str, t: str = D.POINT_IN_TIME) -> DataFrame:
    """Versions in force at instant ``t``."""
    return in_force_at(_history(spark, folder), t).select(*SNAPSHOT_COLUMNS)


HISTORY_AS_OF_SNAPSHOT_SQL = f"""
SELECT {", ".join(SNAPSHOT_COLUMNS)} FROM ticket_history
WHERE effective_start_date IS NOT NULL AND effective_start_date <= TIMESTAMP '{D.POINT_IN_TIME}'
  AND (effective_end_date IS NULL OR effective_end_date > TIMESTAMP '{D.POINT_IN_TIME}')
"""


def status_counts_as_of(spark: SparkSession, folder: str, t: str = D.POINT_IN_TIME) -> DataFrame:
    """Tickets and versions per status at instant ``t``."""
    return analytics.status_counts_at(_history(spark, folder), t)


STATUS_COUNTS_AS_OF_SQL = f"""
SELECT current_status, count(DISTINCT request_id)::BIGINT AS tickets, count(*)::BIGINT AS versions
FROM ticket_history
WHERE effective_start_date IS NOT NULL AND effective_start_date <= TIMESTAMP '{D.POINT_IN_TIME}'
  AND (effective_end_date IS NULL OR effective_end_date > TIMESTAMP '{D.POINT_IN_TIME}')
GROUP BY current_status
"""

_VERSION_WINDOW = (
    "PARTITION BY request_id ORDER BY effective_start_date ASC NULLS FIRST, "
    "_cleaned_at ASC NULLS FIRST, current_status ASC NULLS FIRST"
)


def status_transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of status pairs between consecutive versions of a ticket."""
    return analytics.status_transitions(_history(spark, folder))


STATUS_TRANSITION_COUNTS_SQL = f"""
WITH o AS (
  SELECT lag(current_status) OVER w AS from_status, current_status AS to_status, row_number() OVER w AS rn
  FROM ticket_history WINDOW w AS ({_VERSION_WINDOW})
)
SELECT from_status, to_status, count(*)::BIGINT AS transitions FROM o WHERE rn > 1 GROUP BY ALL
"""


def time_in_status(spark: SparkSession, folder: str, as_of: str = D.HISTORY_AS_OF) -> DataFrame:
    """Versions, total seconds and mean hours per status; open versions count up to ``as_of``."""
    return analytics.time_in_status(_history(spark, folder), as_of)


TIME_IN_STATUS_SQL = f"""
WITH s AS (
  SELECT current_status,
         date_diff('second', effective_start_date, coalesce(effective_end_date, TIMESTAMP '{D.HISTORY_AS_OF}')) AS secs
  FROM ticket_history WHERE effective_start_date IS NOT NULL
)
SELECT current_status, count(*)::BIGINT AS versions, sum(secs)::BIGINT AS total_seconds,
       (sum(secs)::BIGINT / count(*)::BIGINT / 3600.0)::DOUBLE AS avg_hours
FROM s GROUP BY current_status
"""


def reopened_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets that went from COMPLETED or FAILED straight back to an open status."""
    return analytics.reopened_tickets(_history(spark, folder))


REOPENED_TICKETS_SQL = f"""
WITH o AS (
  SELECT request_id, current_status, lag(current_status) OVER w AS prev, row_number() OVER w AS rn,
         last_value(current_status) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_status
  FROM ticket_history WINDOW w AS ({_VERSION_WINDOW})
)
SELECT request_id,
       count(*) FILTER (WHERE rn > 1 AND prev IN ('COMPLETED', 'FAILED')
                        AND current_status IN ('PENDING', 'IN_PROGRESS', 'APPROVED', 'ON_HOLD'))::BIGINT AS reopenings,
       count(*)::BIGINT AS versions,
       any_value(last_status) AS last_status
FROM o GROUP BY request_id HAVING reopenings > 0
"""


def stale_open_tickets(
    spark: SparkSession, folder: str, as_of: str = D.HISTORY_AS_OF, days: int = D.STALE_DAYS
) -> DataFrame:
    """Current open versions idle for more than ``days`` days before ``as_of``."""
    return analytics.stale_open_tickets(_history(spark, folder), as_of, days)


STALE_OPEN_TICKETS_SQL = f"""
SELECT request_id, current_status, owner_name, owner_email, department, last_updated_at,
       floor(date_diff('second', last_updated_at, TIMESTAMP '{D.HISTORY_AS_OF}') / 86400)::BIGINT AS idle_days
FROM ticket_history
WHERE is_current AND current_status IN ('PENDING', 'IN_PROGRESS', 'APPROVED', 'ON_HOLD')
  AND last_updated_at IS NOT NULL
  AND last_updated_at < TIMESTAMP '{D.HISTORY_AS_OF}' - INTERVAL {D.STALE_DAYS} DAY
"""


def ticket_lifecycle_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One line per ticket from its versions."""
    return analytics.lifecycle_summary(_history(spark, folder))


TICKET_LIFECYCLE_SUMMARY_SQL = """
SELECT request_id, count(*)::BIGINT AS versions, count(*) FILTER (WHERE is_current)::BIGINT AS current_versions,
       count(DISTINCT current_status)::BIGINT AS distinct_statuses,
       min(effective_start_date) AS first_start, max(effective_start_date) AS last_start,
       coalesce(bool_or(current_status IN ('COMPLETED', 'FAILED', 'CANCELLED')), false) AS ever_final
FROM ticket_history GROUP BY request_id
"""


def current_status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Current versions per status, largest first."""
    return reports.status_distribution(_history(spark, folder))


CURRENT_STATUS_DISTRIBUTION_SQL = """
SELECT current_status, count(*)::BIGINT AS count FROM ticket_history WHERE is_current GROUP BY current_status
"""


def current_ticket_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The versions in force."""
    return current_versions(_history(spark, folder)).select(*HISTORY_COLUMNS)


CURRENT_TICKET_VERSIONS_SQL = f"SELECT {', '.join(HISTORY_COLUMNS)} FROM ticket_history WHERE is_current"


def closed_history_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The superseded versions."""
    return closed_versions(_history(spark, folder)).select(*HISTORY_COLUMNS)


CLOSED_HISTORY_VERSIONS_SQL = f"SELECT {', '.join(HISTORY_COLUMNS)} FROM ticket_history WHERE NOT is_current"


def history_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Total, current and closed versions."""
    return _history_audit(_history(spark, folder))


HISTORY_AUDIT_SQL = """
SELECT count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE is_current)::BIGINT AS current_rows,
       count(*) FILTER (WHERE NOT is_current)::BIGINT AS closed_rows
FROM ticket_history
"""


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return current_versions(_history(spark, folder))


def _stored_report(spark: SparkSession, folder: str, name: str, as_of: str, root: str | None) -> DataFrame:
    layout = Layout(root or work_root(spark, name), D.ENV)
    return replace_report(spark, layout, name, _current(spark, folder), as_of)


def requests_by_status(
    spark: SparkSession, folder: str, as_of: str = D.RUN_AS_OF, root: str | None = None
) -> DataFrame:
    """Per current status: current versions, distinct tickets, distinct departments.

    Replaces the report stored under ``root`` (default: a fresh work folder) and returns it.
    """
    return _stored_report(spark, folder, "requests_by_status", as_of, root)


REQUESTS_BY_STATUS_SQL = f"""
SELECT current_status, count(request_id)::BIGINT AS total_requests,
       count(DISTINCT request_id)::BIGINT AS unique_requests,
       count(DISTINCT department)::BIGINT AS departments_affected,
       TIMESTAMP '{D.RUN_AS_OF}' AS _updated_at
FROM ticket_history WHERE is_current GROUP BY current_status
"""


def requests_by_department(
    spark: SparkSession, folder: str, as_of: str = D.RUN_AS_OF, root: str | None = None
) -> DataFrame:
    """Per department and current status: current versions and distinct order types.

    Replaces the report stored under ``root`` (default: a fresh work folder) and returns it.
    """
    return _stored_report(spark, folder, "requests_by_department", as_of, root)


REQUESTS_BY_DEPARTMENT_SQL = f"""
SELECT department, current_status, count(*)::BIGINT AS total_requests,
       count(DISTINCT order_type)::BIGINT AS order_types_count, TIMESTAMP '{D.RUN_AS_OF}' AS _updated_at
FROM ticket_history WHERE is_current GROUP BY department, current_status
"""


def requests_by_location(
    spark: SparkSession, folder: str, as_of: str = D.RUN_AS_OF, root: str | None = None
) -> DataFrame:
    """Per location and current status: current versions, distinct departments and order types.

    Replaces the report stored under ``root`` (default: a fresh work folder) and returns it.
    """
    return _stored_report(spark, folder, "requests_by_location", as_of, root)


REQUESTS_BY_LOCATION_SQL = f"""
SELECT location, current_status, count(*)::BIGINT AS total_requests,
       count(DISTINCT department)::BIGINT AS departments_count,
       count(DISTINCT order_type)::BIGINT AS order_types_count, TIMESTAMP '{D.RUN_AS_OF}' AS _updated_at
FROM ticket_history WHERE is_current GROUP BY location, current_status
"""


def owner_workload(
    spark: SparkSession, folder: str, as_of: str = D.RUN_AS_OF, root: str | None = None
) -> DataFrame:
    """Per owner name, email and department: current versions in total and per outcome.

    Replaces the report stored under ``root`` (default: a fresh work folder) and returns it.
    """
    return _stored_report(spark, folder, "owner_workload", as_of, root)


OWNER_WORKLOAD_SQL = f"""
SELECT owner_name, owner_email, department, count(*)::BIGINT AS total_requests,
       count(*) FILTER (WHERE current_status = 'PENDING')::BIGINT AS pending_requests,
       count(*) FILTER (WHERE current_status = 'COMPLETED')::BIGINT AS completed_requests,
       count(*) FILTER (WHERE current_status = 'FAILED')::BIGINT AS failed_requests,
       TIMESTAMP '{D.RUN_AS_OF}' AS _updated_at
FROM ticket_history WHERE is_current GROUP BY owner_name, owner_email, department
"""


def approx_unique_requests_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Exact versions and estimated distinct tickets and departments per status."""
    return reports.approx_requests_by_status(_current(spark, folder))


def approx_resolution_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per department: approximate median and 90th percentile of hours to first completion."""
    return analytics.resolution_time_quantiles(_history(spark, folder))


def expire_conflicting_versions(spark: SparkSession, folder: str, as_of: str = D.RUN_AS_OF) -> DataFrame:
    """The literal expiry: close current versions whose ticket has another non-NULL status."""
    return expire_conflicting(_history(spark, folder), as_of)


_KEEP = [c for c in HISTORY_COLUMNS if c not in ("effective_end_date", "is_current")]
EXPIRE_CONFLICTING_VERSIONS_SQL = f"""
WITH m AS (
  SELECT request_id FROM ticket_history GROUP BY request_id HAVING min(current_status) <> max(current_status)
), f AS (
  SELECT h.*, (h.is_current AND h.current_status IS NOT NULL AND m.request_id IS NOT NULL) AS c
  FROM ticket_history h LEFT JOIN m ON h.request_id = m.request_id
)
SELECT {", ".join(_KEEP)},
       CASE WHEN c THEN TIMESTAMP '{D.RUN_AS_OF}' ELSE effective_end_date END AS effective_end_date,
       CASE WHEN c THEN false ELSE is_current END AS is_current
FROM f
"""

"""Checks on the landing feed: file defects, late arrivals, ties, key variants, volume, owners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.jobs import defaults as D
from strata.jobs.sql_parts import NEWEST_ORDER_SQL, TIE_ORDER_SQL, bronze_sql, cleaned_sql, parse_time_sql
from strata.operators.clean import TIE_COLUMNS, normalize
from strata.operators.bronze import to_bronze
from strata.operators import analytics, quality
from strata.sources.tables import read_table


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "request_feed")


def validate_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing file: rows and each defect the history build absorbs."""
    return quality.validate_landing_files(_feed(spark, folder))


VALIDATE_LANDING_FILES_SQL = f"""
WITH d AS (
  SELECT landing_path, request_id, orderType, requested_by_name, request_created_at, current_status,
         last_updated_at, latest_comment, owner_name, owner_email, location, department, count(*) AS n
  FROM request_feed GROUP BY ALL
)
SELECT landing_path, sum(n)::BIGINT AS rows,
       coalesce(sum(n) FILTER (WHERE request_id IS NULL), 0)::BIGINT AS null_keys,
       coalesce(sum(n) FILTER (WHERE request_id IS NOT NULL AND trim(request_id, ' ') <> request_id), 0)::BIGINT
         AS padded_keys,
       coalesce(sum(n) FILTER (WHERE last_updated_at IS NOT NULL AND ({parse_time_sql("last_updated_at")}) IS NULL), 0)::BIGINT
         AS bad_update_times,
       coalesce(sum(n) FILTER (WHERE last_updated_at IS NULL), 0)::BIGINT AS missing_update_times,
       coalesce(sum(n) FILTER (WHERE current_status IS NULL), 0)::BIGINT AS null_status,
       (sum(n) - count(*))::BIGINT AS repeated_rows
FROM d GROUP BY landing_path
"""


def late_arrival_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that landed after a newer state of their ticket had already landed."""
    return quality.late_arrivals(_feed(spark, folder))


_KEYED_SQL = f"""
SELECT trim(request_id, ' ') AS request_id, {parse_time_sql("last_updated_at")} AS last_updated_at,
       upper(trim(current_status, ' ')) AS status, landing_path, landing_mtime
FROM request_feed"""

LATE_ARRIVAL_ROWS_SQL = f"""
WITH k AS (SELECT * FROM ({_KEYED_SQL}) WHERE request_id IS NOT NULL AND last_updated_at IS NOT NULL),
f AS (SELECT request_id, landing_mtime, max(last_updated_at) AS newest FROM k GROUP BY ALL),
s AS (SELECT request_id, landing_mtime,
             max(newest) OVER (PARTITION BY request_id ORDER BY landing_mtime
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newer_seen FROM f)
SELECT k.request_id, k.last_updated_at, k.landing_path, k.landing_mtime, s.newer_seen
FROM k JOIN s ON k.request_id = s.request_id AND k.landing_mtime = s.landing_mtime
WHERE s.newer_seen > k.last_updated_at
"""


def conflicting_status_ties(spark: SparkSession, folder: str) -> DataFrame:
    """(ticket, update time) pairs with two or more distinct normalised statuses."""
    return quality.conflicting_status_ties(_feed(spark, folder))


CONFLICTING_STATUS_TIES_SQL = f"""
WITH k AS (SELECT * FROM ({_KEYED_SQL}) WHERE request_id IS NOT NULL AND last_updated_at IS NOT NULL)
SELECT request_id, last_updated_at,
       (count(DISTINCT status) + max(CASE WHEN status IS NULL THEN 1 ELSE 0 END))::BIGINT AS statuses,
       count(*)::BIGINT AS rows, min(status) AS winning_status
FROM k GROUP BY request_id, last_updated_at
HAVING count(DISTINCT status) + max(CASE WHEN status IS NULL THEN 1 ELSE 0 END) >= 2
"""


def key_variant_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Keys written in several raw forms that strip to one."""
    return quality.key_variant_collisions(_feed(spark, folder))


KEY_VARIANT_COLLISIONS_SQL = """
SELECT trim(request_id, ' ') AS request_id, count(DISTINCT request_id)::BIGINT AS raw_forms, count(*)::BIGINT AS rows
FROM request_feed WHERE request_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT request_id) >= 2
"""


def daily_update_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Landed updates and tickets per day and normalised status."""
    return quality.daily_update_volume(_feed(spark, folder))


DAILY_UPDATE_VOLUME_SQL = f"""
SELECT CAST(({parse_time_sql("last_updated_at")}) AS DATE) AS day, upper(trim(current_status, ' ')) AS status,
       count(*)::BIGINT AS updates, count(DISTINCT trim(request_id, ' '))::BIGINT AS tickets
FROM request_feed GROUP BY 1, 2
"""


def owner_identity_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Owner emails used under several owner names."""
    return quality.owner_identity_conflicts(_feed(spark, folder))


OWNER_IDENTITY_CONFLICTS_SQL = """
SELECT lower(trim(owner_email, ' ')) AS owner_email, count(DISTINCT trim(owner_name, ' '))::BIGINT AS names,
       count(*)::BIGINT AS rows
FROM request_feed WHERE owner_email IS NOT NULL GROUP BY 1 HAVING count(DISTINCT trim(owner_name, ' ')) >= 2
"""


def owner_handoffs(spark: SparkSession, folder: str, as_of: str = D.RUN_AS_OF) -> DataFrame:
    """Tickets whose owner changed between landed states, with the number of handoffs."""
    cleaned = normalize(to_bronze(_feed(spark, folder), D.ENV, as_of), as_of)
    return quality.owner_handoffs(cleaned, TIE_COLUMNS)


OWNER_HANDOFFS_SQL = f"""
WITH bronze AS ({bronze_sql()}),
cleaned AS ({cleaned_sql()}),
r AS (SELECT *, row_number() OVER (PARTITION BY request_id, last_updated_at ORDER BY {TIE_ORDER_SQL}) AS _rn
      FROM cleaned),
s AS (SELECT *, lag(owner_name) OVER w AS _pn, lag(owner_email) OVER w AS _pe, row_number() OVER w AS _k,
             last_value(owner_name) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS _last
      FROM r WHERE _rn = 1 WINDOW w AS (PARTITION BY request_id ORDER BY last_updated_at ASC NULLS FIRST))
SELECT request_id, count(*)::BIGINT AS states,
       count(*) FILTER (WHERE _k > 1 AND (owner_name IS DISTINCT FROM _pn OR owner_email IS DISTINCT FROM _pe))::BIGINT
         AS handoffs,
       count(DISTINCT owner_email)::BIGINT AS owners,
       any_value(_last) AS last_owner_name
FROM s GROUP BY request_id HAVING handoffs > 0
"""


def landing_delay_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing day: rows, dated rows, mean and longest delay to landing, rows over a day late."""
    return quality.landing_delay_by_day(_feed(spark, folder))


LANDING_DELAY_BY_DAY_SQL = f"""
WITH d AS (SELECT CAST(landing_mtime AS DATE) AS landing_day,
                  date_diff('second', {parse_time_sql("last_updated_at")}, landing_mtime) / 3600.0 AS h
           FROM request_feed)
SELECT landing_day, count(*)::BIGINT AS rows, count(h)::BIGINT AS dated_rows, avg(h)::DOUBLE AS avg_delay_hours,
       max(h)::DOUBLE AS max_delay_hours, count(*) FILTER (WHERE h > 24.0)::BIGINT AS over_one_day
FROM d GROUP BY landing_day
"""


def backlog_by_day(spark: SparkSession, folder: str, as_of: str = D.RUN_AS_OF) -> DataFrame:
    """New, finished, reopened and open tickets per day with updates."""
    return analytics.backlog_by_day(normalize(to_bronze(_feed(spark, folder), D.ENV, as_of), as_of))


BACKLOG_BY_DAY_SQL = f"""
WITH bronze AS ({bronze_sql()}), c AS (SELECT * FROM ({cleaned_sql()}) WHERE last_updated_at IS NOT NULL),
days AS (SELECT DISTINCT last_updated_at::DATE AS day FROM c),
state AS (
  SELECT days.day, c.request_id, coalesce(c.current_status NOT IN ('COMPLETED', 'FAILED', 'CANCELLED'), true) AS open
  FROM days JOIN c ON c.last_updated_at < days.day + INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY days.day, c.request_id ORDER BY {NEWEST_ORDER_SQL}) = 1),
s AS (SELECT *, lag(open) OVER (PARTITION BY request_id ORDER BY day) AS before FROM state)
SELECT day, count(*) FILTER (before IS NULL) AS new_tickets,
       count(*) FILTER (NOT open AND coalesce(before, true)) AS finished,
       count(*) FILTER (open AND NOT before) AS reopened, count(*) FILTER (open) AS open_tickets
FROM s GROUP BY day
"""

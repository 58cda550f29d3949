"""Jobs that keep the stored tables in order: two-part history, refresh by name, retention, rollback, repair."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.time import ts
from strata.jobs import defaults as D
from strata.jobs.silver import SILVER_RUN_CHANGES_SQL, feed_as_bronze
from strata.jobs.sql_parts import CLEANED_COLUMNS_SQL, HISTORY_COLUMNS_SQL, NEWEST_ORDER_SQL, cleaned_sql, latest_sql, parse_time_sql
from strata.operators.bronze import to_bronze
from strata.operators.history import repair, roll_back
from strata.plans.layout import Layout
from strata.plans.named_tables import HISTORY, RAW, refresh_named_tables
from strata.plans.pipeline import purge_finished, read_history, refresh_gold, refresh_silver
from strata.schema import HISTORY_COLUMNS
from strata.sources.catalog import replace_table
from strata.sources.history_store import HistoryStore
from strata.sources.storage import work_root
from strata.sources.tables import read_table


def history_compaction(
    spark: SparkSession, folder: str, as_of1: str = D.COMPACTION_AS_OF_1, as_of2: str = D.COMPACTION_AS_OF_2
) -> DataFrame:
    """The history after two refreshes, with the refresh that closed each version (``closed_in``).

    Each refresh reads the files landed until its own time. It writes current
    versions and those it closes; versions closed before are not touched.
    """
    layout = Layout(work_root(spark, "compaction"), D.ENV)
    feed = read_table(spark, folder, "request_feed")
    ingested = F.when(F.col("landing_mtime") <= ts(as_of1), ts(as_of1)).otherwise(ts(as_of2))
    for as_of in (as_of1, as_of2):
        bronze = to_bronze(feed.where(F.col("landing_mtime") <= ts(as_of)), D.ENV, ingested)
        refresh_silver(spark, layout, as_of, bronze=bronze, initial_history=read_table(spark, folder, "ticket_history"))
    return HistoryStore(spark, layout.silver).read(closed_in=True)


def _compaction_step_sql(n: int, as_of: str) -> str:
    differs = "l.request_id IS NOT NULL AND c.current_status IS DISTINCT FROM l.current_status"
    keep = ", ".join(f"c.{c}" for c in HISTORY_COLUMNS if c not in ("effective_end_date", "is_current"))
    return f"""
b{n} AS (
  SELECT * REPLACE ({parse_time_sql("request_created_at")} AS request_created_at, {parse_time_sql("last_updated_at")} AS last_updated_at),
         CASE WHEN landing_mtime <= '{D.COMPACTION_AS_OF_1}' THEN TIMESTAMP '{D.COMPACTION_AS_OF_1}'
              ELSE TIMESTAMP '{D.COMPACTION_AS_OF_2}' END AS _ingested_at
  FROM request_feed WHERE landing_mtime <= '{as_of}'),
l{n} AS (
  SELECT {CLEANED_COLUMNS_SQL}, last_updated_at AS effective_start_date, CAST(NULL AS TIMESTAMP) AS effective_end_date,
         true AS is_current FROM ({cleaned_sql(as_of, f"b{n}")})
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY {NEWEST_ORDER_SQL}) = 1),
h{n} AS (
  SELECT * FROM h{n - 1} WHERE NOT is_current
  UNION ALL
  SELECT {keep}, CASE WHEN {differs} THEN TIMESTAMP '{as_of}' ELSE c.effective_end_date END, NOT ({differs}),
         CASE WHEN {differs} THEN {n} END
  FROM h{n - 1} c LEFT JOIN l{n} l ON c.request_id = l.request_id WHERE c.is_current
  UNION ALL
  SELECT *, NULL FROM l{n} l WHERE NOT EXISTS (
    SELECT 1 FROM h{n - 1} c WHERE c.is_current AND c.request_id = l.request_id
                               AND c.current_status IS NOT DISTINCT FROM l.current_status))"""


HISTORY_COMPACTION_SQL = f"""
WITH h0 AS (SELECT {HISTORY_COLUMNS_SQL}, CASE WHEN NOT is_current THEN 0::BIGINT END AS closed_in FROM ticket_history),
{_compaction_step_sql(1, D.COMPACTION_AS_OF_1)},
{_compaction_step_sql(2, D.COMPACTION_AS_OF_2)}
SELECT * FROM h2
"""


def refresh_from_named_tables(
    spark: SparkSession,
    folder: str,
    env: str = D.ENV,
    as_of: str = D.RUN_AS_OF,
    bronze: str = "bronze",
    silver: str = "silver",
    gold: str = "gold",
) -> DataFrame:
    """Store bronze and history as catalog tables of a new environment, then refresh it by name alone."""
    env = f"{env}_{uuid.uuid4().hex[:8]}"
    replace_table(spark, f"{env}_{bronze}.{RAW}", feed_as_bronze(spark, folder, env, as_of))
    replace_table(spark, f"{env}_{silver}.{HISTORY}", read_table(spark, folder, "ticket_history"))
    return refresh_named_tables(spark, env, as_of, bronze, silver, gold)


def _groups_sql(report: str, columns: str) -> str:
    return f"SELECT 'gold', '{report}', count(*) FROM (SELECT DISTINCT {columns} FROM now)"


REFRESH_FROM_NAMED_TABLES_SQL = f"""
WITH changes AS ({SILVER_RUN_CHANGES_SQL}), {latest_sql()},
now AS (
  SELECT h.current_status, h.department, h.location, h.owner_name, h.owner_email FROM ticket_history h
  LEFT JOIN latest l ON h.request_id = l.request_id
  WHERE h.is_current AND (l.request_id IS NULL OR h.current_status IS NOT DISTINCT FROM l.current_status)
  UNION ALL
  SELECT l.current_status, l.department, l.location, l.owner_name, l.owner_email FROM latest l
  WHERE NOT EXISTS (SELECT 1 FROM ticket_history h WHERE h.is_current AND h.request_id = l.request_id
                                                    AND h.current_status IS NOT DISTINCT FROM l.current_status))
SELECT 'bronze' AS layer, 'raw_requests' AS table_name, count(*) AS row_count FROM request_feed
UNION ALL
SELECT 'silver', 'requests_scd', (SELECT count(*) FROM ticket_history) + (SELECT count(*) FROM changes WHERE change = 'inserted')
UNION ALL {_groups_sql("requests_by_status", "current_status")}
UNION ALL {_groups_sql("requests_by_department", "department, current_status")}
UNION ALL {_groups_sql("requests_by_location", "location, current_status")}
UNION ALL {_groups_sql("owner_workload", "owner_name, owner_email, department")}
"""


def purge_finished_tickets(
    spark: SparkSession, folder: str, as_of: str = D.COMPACTION_AS_OF_2, days: int = D.RETENTION_DAYS
) -> DataFrame:
    """The history without tickets that finished over ``days`` days before ``as_of``; they leave bronze, too."""
    layout = Layout(work_root(spark, "purge"), D.ENV)
    bronze, history = feed_as_bronze(spark, folder, as_of=as_of), read_table(spark, folder, "ticket_history")
    purge_finished(spark, layout, as_of, days, bronze=bronze, history=history)
    return read_history(spark, layout)


PURGE_FINISHED_TICKETS_SQL = f"""
WITH {latest_sql()}
SELECT {HISTORY_COLUMNS_SQL} FROM ticket_history h WHERE NOT EXISTS (
  SELECT 1 FROM latest l WHERE l.request_id = h.request_id AND l.current_status IN ('COMPLETED', 'FAILED', 'CANCELLED')
    AND l.last_updated_at < TIMESTAMP '{D.COMPACTION_AS_OF_2}' - INTERVAL {D.RETENTION_DAYS} DAY)
"""


def roll_back_refreshes(spark: SparkSession, folder: str, since: str = D.POINT_IN_TIME) -> DataFrame:
    """The history as it was before the refreshes since ``since``, stored with its reports."""
    layout = Layout(work_root(spark, "rollback"), D.ENV)
    HistoryStore(spark, layout.silver).commit(roll_back(read_table(spark, folder, "ticket_history"), since))
    refresh_gold(spark, layout, since)
    return read_history(spark, layout)


ROLL_BACK_REFRESHES_SQL = f"""
SELECT * REPLACE (CASE WHEN effective_end_date < '{D.POINT_IN_TIME}' THEN effective_end_date END AS effective_end_date,
                  is_current OR coalesce(effective_end_date >= '{D.POINT_IN_TIME}', false) AS is_current)
FROM (SELECT {HISTORY_COLUMNS_SQL} FROM ticket_history) WHERE _cleaned_at < '{D.POINT_IN_TIME}'
"""


def repair_stored_history(spark: SparkSession, folder: str) -> DataFrame:
    """The stored history with one current version per ticket and unbroken chains."""
    store = HistoryStore(spark, Layout(work_root(spark, "repair"), D.ENV).silver)
    store.commit(repair(read_table(spark, folder, "ticket_history")))
    return store.read()


_REPAIR_ORDER = "_cleaned_at, effective_start_date NULLS FIRST, " + ", ".join(
    f"{c} NULLS LAST" for c in HISTORY_COLUMNS if c not in ("request_id", "_cleaned_at", "effective_start_date")
)
REPAIR_STORED_HISTORY_SQL = f"""
WITH o AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY {_REPAIR_ORDER}) AS n FROM ticket_history),
k AS (SELECT * FROM o QUALIFY n = 1 OR current_status IS DISTINCT FROM lag(current_status) OVER (PARTITION BY request_id ORDER BY n))
SELECT * EXCLUDE (n) REPLACE (lead(_cleaned_at) OVER w AS effective_end_date, lead(n) OVER w IS NULL AS is_current)
FROM k WINDOW w AS (PARTITION BY request_id ORDER BY n)
"""

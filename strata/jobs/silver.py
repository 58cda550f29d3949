"""Jobs from landing rows (read as bronze) to cleaned rows and history steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs import defaults as D
from strata.jobs.sql_parts import (
    CLEANED_COLUMNS_SQL,
    HISTORY_COLUMNS_SQL,
    NEWEST_ORDER_SQL,
    TIE_ORDER_SQL,
    bronze_sql,
    cleaned_sql,
    latest_sql,
    parse_time_sql,
)
from strata.operators.audit import stage_counts as _stage_counts
from strata.operators.bronze import bronze_audit as _bronze_audit
from strata.operators.bronze import preview, quarantine_missing_time, to_bronze
from strata.operators.clean import TIE_COLUMNS, clean_requests, latest_per_key, normalize
from strata.operators.history import current_versions, open_versions, rebuild_from_states, scd2_parts
from strata.operators.quality import untracked_attribute_drift as _drift
from strata.operators.sla import sla_breaches, with_due_times
from strata.plans.layout import Layout
from strata.plans.pipeline import (
    newest_versions,
    read_history,
    refresh_silver,
    refresh_silver_incremental,
)
from strata.schema import HISTORY_COLUMNS, KEY, STATUS
from strata.sources.history_store import HistoryStore
from strata.sources.storage import work_root
from strata.sources.tables import read_table


def feed_as_bronze(spark: SparkSession, folder: str, env: str = D.ENV, as_of: str = D.RUN_AS_OF) -> DataFrame:
    """The landing feed table read as bronze rows, all ingested at ``as_of``."""
    return to_bronze(read_table(spark, folder, "request_feed"), env, as_of)


def clean_bronze_rows(spark: SparkSession, folder: str, as_of: str = D.RUN_AS_OF) -> DataFrame:
    """One cleaned row per raw key and update time."""
    return clean_requests(feed_as_bronze(spark, folder, as_of=as_of), as_of)


CLEAN_BRONZE_ROWS_SQL = f"""
WITH bronze AS ({bronze_sql()}),
cleaned AS ({cleaned_sql()}),
r AS (SELECT *, row_number() OVER (PARTITION BY _raw_key, last_updated_at ORDER BY {TIE_ORDER_SQL}) AS _rn
      FROM cleaned)
SELECT {CLEANED_COLUMNS_SQL} FROM r WHERE _rn = 1
"""


def rows_missing_update_time(
    spark: SparkSession, folder: str, env: str = D.ENV, as_of: str = D.RUN_AS_OF
) -> DataFrame:
    """Bronze rows without a usable update time, with the original text."""
    return quarantine_missing_time(read_table(spark, folder, "request_feed"), env, as_of)


ROWS_MISSING_UPDATE_TIME_SQL = f"""
WITH bronze AS ({bronze_sql(extra=", request_feed.last_updated_at AS raw_last_updated_at")})
SELECT * FROM bronze WHERE last_updated_at IS NULL
"""


def bronze_preview(spark: SparkSession, folder: str, env: str = D.ENV, as_of: str = D.RUN_AS_OF) -> DataFrame:
    """Five bronze rows."""
    return preview(feed_as_bronze(spark, folder, env, as_of), 5)


def bronze_audit(spark: SparkSession, folder: str, env: str = D.ENV, as_of: str = D.RUN_AS_OF) -> DataFrame:
    """Total bronze rows and rows without a usable update time."""
    return _bronze_audit(feed_as_bronze(spark, folder, env, as_of))


BRONZE_AUDIT_SQL = f"""
SELECT count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE {parse_time_sql("last_updated_at")} IS NULL)::BIGINT
       AS missing_update_time
FROM request_feed
"""


def _store(spark: SparkSession, purpose: str) -> Layout:
    return Layout(work_root(spark, purpose), D.ENV)


def initial_silver_load(spark: SparkSession, folder: str, as_of: str = D.RUN_AS_OF) -> DataFrame:
    """First history build: no stored history exists, so every ticket gets one current version."""
    layout = _store(spark, "initial-load")
    refresh_silver(spark, layout, as_of, bronze=feed_as_bronze(spark, folder, as_of=as_of))
    return read_history(spark, layout)


INITIAL_SILVER_LOAD_SQL = f"WITH {latest_sql()} SELECT {HISTORY_COLUMNS_SQL} FROM latest"


def stage_counts(spark: SparkSession, folder: str, as_of: str = D.RUN_AS_OF) -> DataFrame:
    """Rows at each stage of a first history build."""
    bronze = feed_as_bronze(spark, folder, as_of=as_of)
    cleaned = clean_requests(bronze, as_of)
    latest = latest_per_key(normalize(bronze, as_of))
    loaded = open_versions(latest)
    return _stage_counts(
        spark,
        [("read", bronze), ("cleaned", cleaned), ("latest", latest), ("loaded", loaded),
         ("current", current_versions(loaded))],
    )


STAGE_COUNTS_SQL = f"""
SELECT 1::INT AS stage_no, 'read' AS stage, count(*)::BIGINT AS rows FROM request_feed
UNION ALL SELECT 2::INT, 'cleaned', count(*)::BIGINT FROM (
  SELECT DISTINCT request_id, {parse_time_sql("last_updated_at")} FROM request_feed WHERE request_id IS NOT NULL)
UNION ALL SELECT 3::INT, 'latest', count(DISTINCT trim(request_id, ' '))::BIGINT FROM request_feed
UNION ALL SELECT 4::INT, 'loaded', count(DISTINCT trim(request_id, ' '))::BIGINT FROM request_feed
UNION ALL SELECT 5::INT, 'current', count(DISTINCT trim(request_id, ' '))::BIGINT FROM request_feed
"""


def _refresh(
    spark: SparkSession,
    folder: str,
    as_of: str,
    purpose: str,
    tracked: Sequence[str] = (STATUS,),
    null_safe: bool = True,
) -> DataFrame:
    layout = _store(spark, purpose)
    refresh_silver(
        spark,
        layout,
        as_of,
        tracked=tracked,
        null_safe=null_safe,
        bronze=feed_as_bronze(spark, folder, as_of=as_of),
        initial_history=read_table(spark, folder, "ticket_history"),
    )
    return read_history(spark, layout)


def refresh_silver_history(spark: SparkSession, folder: str, as_of: str = D.RUN_AS_OF) -> DataFrame:
    """One history step over all of bronze, stored as a new complete snapshot."""
    return _refresh(spark, folder, as_of, "refresh")


def _merge_sql(close_when: str, match_when: str, bronze: str | None = None) -> str:
    keep = [c for c in HISTORY_COLUMNS if c not in ("effective_end_date", "is_current")]
    return f"""
WITH {latest_sql(bronze=bronze)},
cur AS (SELECT * FROM ticket_history WHERE is_current),
upd AS (
  SELECT {", ".join("c." + k for k in keep)},
         CASE WHEN l.request_id IS NOT NULL AND ({close_when}) THEN TIMESTAMP '{D.RUN_AS_OF}'
              ELSE c.effective_end_date END AS effective_end_date,
         CASE WHEN l.request_id IS NOT NULL AND ({close_when}) THEN false ELSE c.is_current END AS is_current
  FROM cur c LEFT JOIN latest l ON c.request_id = l.request_id
)
SELECT {HISTORY_COLUMNS_SQL} FROM ticket_history WHERE NOT is_current
UNION ALL SELECT {HISTORY_COLUMNS_SQL} FROM upd
UNION ALL SELECT {HISTORY_COLUMNS_SQL} FROM latest l
  WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.request_id = l.request_id AND ({match_when}))
"""


REFRESH_SILVER_HISTORY_SQL = _merge_sql(
    "c.current_status IS DISTINCT FROM l.current_status",
    "c.current_status IS NOT DISTINCT FROM l.current_status",
)


def scd2_merge_reference_nulls(spark: SparkSession, folder: str, as_of: str = D.RUN_AS_OF) -> DataFrame:
    """A history step where NULL statuses match nothing (never closed, inserted every run)."""
    return _refresh(spark, folder, as_of, "refresh-plain-nulls", null_safe=False)


SCD2_MERGE_REFERENCE_NULLS_SQL = _merge_sql(
    "c.current_status <> l.current_status",
    "c.current_status = l.current_status",
)

OWNER_TRACKED = (STATUS, "owner_name", "owner_email")


def scd2_track_status_and_owner(spark: SparkSession, folder: str, as_of: str = D.RUN_AS_OF) -> DataFrame:
    """A history step that opens a version when the status or the owner changes."""
    return _refresh(spark, folder, as_of, "refresh-owner", tracked=OWNER_TRACKED)


SCD2_TRACK_STATUS_AND_OWNER_SQL = _merge_sql(
    " OR ".join(f"c.{c} IS DISTINCT FROM l.{c}" for c in OWNER_TRACKED),
    " AND ".join(f"c.{c} IS NOT DISTINCT FROM l.{c}" for c in OWNER_TRACKED),
)


def run_changes(history: DataFrame, latest: DataFrame, as_of) -> DataFrame:
    """What one step changes: the current rows it closes and the versions it inserts."""
    _, updated, inserted = scd2_parts(history, latest, as_of)
    cols = [KEY, STATUS, "effective_start_date", "_cleaned_at"]
    closed = updated.filter(~F.col("is_current")).select(F.lit("closed").alias("change"), *cols)
    return closed.unionByName(inserted.select(F.lit("inserted").alias("change"), *cols))


def silver_run_changes(spark: SparkSession, folder: str, as_of: str = D.RUN_AS_OF) -> DataFrame:
    """The versions one history step closes and inserts."""
    history = read_table(spark, folder, "ticket_history")
    latest = newest_versions(feed_as_bronze(spark, folder, as_of=as_of), as_of).checkpoint(eager=True)
    return run_changes(history, latest, as_of)


SILVER_RUN_CHANGES_SQL = f"""
WITH {latest_sql()},
cur AS (SELECT * FROM ticket_history WHERE is_current)
SELECT 'closed' AS change, c.request_id, c.current_status, c.effective_start_date, c._cleaned_at
FROM cur c JOIN latest l ON c.request_id = l.request_id
WHERE c.current_status IS DISTINCT FROM l.current_status
UNION ALL
SELECT 'inserted', l.request_id, l.current_status, l.effective_start_date, l._cleaned_at FROM latest l
WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.request_id = l.request_id
                  AND c.current_status IS NOT DISTINCT FROM l.current_status)
"""


def untracked_attribute_drift(spark: SparkSession, folder: str, as_of: str = D.RUN_AS_OF) -> DataFrame:
    """Current versions whose newest landed state keeps the status but changes owner or place."""
    current = current_versions(read_table(spark, folder, "ticket_history"))
    latest = latest_per_key(normalize(feed_as_bronze(spark, folder, as_of=as_of), as_of))
    return _drift(current, latest)


UNTRACKED_ATTRIBUTE_DRIFT_SQL = f"""
WITH {latest_sql()}
SELECT h.request_id, h.current_status,
       h.owner_name AS history_owner_name, l.owner_name AS latest_owner_name,
       h.owner_email AS history_owner_email, l.owner_email AS latest_owner_email,
       h.department AS history_department, l.department AS latest_department,
       h.location AS history_location, l.location AS latest_location
FROM ticket_history h JOIN latest l
  ON h.request_id = l.request_id AND h.current_status IS NOT DISTINCT FROM l.current_status
WHERE h.is_current AND (h.owner_name IS DISTINCT FROM l.owner_name OR h.owner_email IS DISTINCT FROM l.owner_email
   OR h.department IS DISTINCT FROM l.department OR h.location IS DISTINCT FROM l.location)
"""


def rebuild_full_history(spark: SparkSession, folder: str, as_of: str = D.RUN_AS_OF) -> DataFrame:
    """A complete history with one version per status change, replacing the stored one in one write."""
    cleaned = normalize(feed_as_bronze(spark, folder, as_of=as_of), as_of)
    layout = _store(spark, "rebuild")
    HistoryStore(spark, layout.silver).commit(rebuild_from_states(cleaned, TIE_COLUMNS))
    return read_history(spark, layout)


REBUILD_FULL_HISTORY_SQL = f"""
WITH bronze AS ({bronze_sql()}),
cleaned AS ({cleaned_sql()}),
r AS (SELECT *, row_number() OVER (PARTITION BY request_id, last_updated_at ORDER BY {TIE_ORDER_SQL}) AS _rn
      FROM cleaned),
s AS (SELECT * FROM r WHERE _rn = 1),
k AS (SELECT *, lag(current_status) OVER w AS _p, row_number() OVER w AS _n FROM s
      WINDOW w AS (PARTITION BY request_id ORDER BY last_updated_at ASC NULLS FIRST)),
kept AS (SELECT * FROM k WHERE _n = 1 OR current_status IS DISTINCT FROM _p),
v AS (SELECT *, lead(last_updated_at) OVER w AS _next, lead(true) OVER w IS NULL AS _last FROM kept
      WINDOW w AS (PARTITION BY request_id ORDER BY last_updated_at ASC NULLS FIRST))
SELECT {CLEANED_COLUMNS_SQL}, last_updated_at AS effective_start_date, _next AS effective_end_date,
       _last AS is_current
FROM v
"""


def sla_breach_report(spark: SparkSession, folder: str, as_of: str = D.RUN_AS_OF) -> DataFrame:
    """Open tickets past their due time, per priority and department.

    Only files written after the schema change carry a priority and a due
    time; a ticket's state is the newest in any file.
    """
    old, new = (read_table(spark, folder, name) for name in ("request_feed", "request_feed_wide"))
    added = ["priority", "sla_due_at"]
    bronze = to_bronze(old.unionByName(new, allowMissingColumns=True), D.ENV, as_of, extra_columns=added)
    return sla_breaches(with_due_times(normalize(bronze, as_of, carry=added)), as_of)


SLA_BREACH_REPORT_SQL = f"""
WITH feeds AS (SELECT * FROM request_feed UNION ALL BY NAME SELECT * FROM request_feed_wide),
bronze AS ({bronze_sql(table="feeds")}), cleaned AS ({cleaned_sql()}),
newest AS (SELECT * FROM cleaned QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY {NEWEST_ORDER_SQL}) = 1),
w AS (SELECT trim(request_id, ' ') AS request_id, {parse_time_sql("last_updated_at")} AS t, priority,
             {parse_time_sql("sla_due_at")} AS due, sla_due_at
      FROM request_feed_wide WHERE priority IS NOT NULL OR sla_due_at IS NOT NULL),
p AS (SELECT request_id, priority FROM w WHERE priority IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY t DESC NULLS LAST, priority DESC) = 1),
d AS (SELECT request_id, due FROM w WHERE due IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY t DESC NULLS LAST, sla_due_at DESC) = 1)
SELECT p.priority, n.department, count(*)::BIGINT AS open_tickets,
       count(*) FILTER (WHERE d.due < TIMESTAMP '{D.RUN_AS_OF}')::BIGINT AS breached,
       count(*) FILTER (WHERE d.due IS NULL)::BIGINT AS no_due_time
FROM newest n LEFT JOIN p ON n.request_id = p.request_id LEFT JOIN d ON n.request_id = d.request_id
WHERE n.current_status IN ('PENDING', 'IN_PROGRESS', 'APPROVED', 'ON_HOLD') AND n.request_id IN (SELECT request_id FROM w)
GROUP BY ALL
"""


def incremental_silver_refresh(
    spark: SparkSession,
    folder: str,
    cut: str = D.RESUME_CUT,
    as_of1: str = D.RESUME_AS_OF_1,
    as_of2: str = D.RESUME_AS_OF_2,
) -> DataFrame:
    """Two history steps over the stored history, each reading only the rows it newly ingests.

    The first step takes files landed until ``cut`` (ingested at ``as_of1``),
    the second the rest (at ``as_of2``); a per-ticket newest-state table
    carries everything earlier. The history equals two steps that each
    reread all bronze so far.
    """
    feed = read_table(spark, folder, "request_feed")
    early = F.col("landing_mtime") <= F.lit(cut).cast("timestamp_ntz")
    layout = _store(spark, "incremental")
    history = read_table(spark, folder, "ticket_history")
    refresh_silver_incremental(spark, layout, to_bronze(feed.filter(early), D.ENV, as_of1), as_of1, 0, history)
    refresh_silver_incremental(spark, layout, to_bronze(feed.filter(~early), D.ENV, as_of2), as_of2, 1)
    return read_history(spark, layout)

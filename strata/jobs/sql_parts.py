"""Shared pieces of the reference SQL: landing rows as bronze, cleaning, newest row per ticket.

They state in plain SQL what ``strata.operators.bronze`` and
``strata.operators.clean`` compute, for tests that compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from strata.jobs import defaults as D

_EXACT = "'^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$'"


def parse_time_sql(col: str) -> str:
    """Exact ``yyyy-MM-dd HH:mm:ss`` text to a timestamp, else NULL."""
    return f"CASE WHEN regexp_matches({col}, {_EXACT}) THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END"


def bronze_sql(as_of: str = D.RUN_AS_OF, env: str = D.ENV, table: str = "request_feed", extra: str = "") -> str:
    """Landing rows of ``table`` as bronze rows, with ``extra`` select items appended."""
    return f"""
SELECT request_id, orderType, requested_by_name, {parse_time_sql("request_created_at")} AS request_created_at,
       current_status, {parse_time_sql("last_updated_at")} AS last_updated_at, latest_comment, owner_name,
       owner_email, location, department, TIMESTAMP '{as_of}' AS _ingested_at, landing_path AS _source_file,
       '{env}' AS _env{extra}
FROM {table}"""


CLEANED_COLUMNS_SQL = (
    "request_id, order_type, requested_by_name, request_created_at, current_status, last_updated_at, "
    "latest_comment, owner_name, owner_email, location, department, _ingested_at, _cleaned_at"
)
HISTORY_COLUMNS_SQL = CLEANED_COLUMNS_SQL + ", effective_start_date, effective_end_date, is_current"


def cleaned_sql(as_of: str | None = D.RUN_AS_OF, source: str = "bronze") -> str:
    """Cleaned rows of ``source``; ``as_of=None`` stamps each row with its own ingest time."""
    cleaned_at = "_ingested_at" if as_of is None else f"TIMESTAMP '{as_of}'"
    return f"""
SELECT trim(request_id, ' ') AS request_id, orderType AS order_type,
       trim(requested_by_name, ' ') AS requested_by_name, request_created_at,
       upper(trim(current_status, ' ')) AS current_status, last_updated_at,
       trim(coalesce(latest_comment, 'No comment'), ' ') AS latest_comment,
       trim(owner_name, ' ') AS owner_name, lower(trim(owner_email, ' ')) AS owner_email,
       trim(location, ' ') AS location, trim(department, ' ') AS department,
       _ingested_at, {cleaned_at} AS _cleaned_at, request_id AS _raw_key
FROM {source} WHERE request_id IS NOT NULL"""


# Tie order of rows at one update time: ascending, NULL last.
TIE_ORDER_SQL = ", ".join(
    f"{c} ASC NULLS LAST"
    for c in [
        "current_status", "order_type", "requested_by_name", "request_created_at", "last_updated_at",
        "latest_comment", "owner_name", "owner_email", "location", "department", "_ingested_at", "_cleaned_at",
    ]
)
NEWEST_ORDER_SQL = "last_updated_at DESC NULLS LAST, " + TIE_ORDER_SQL


def latest_sql(as_of: str = D.RUN_AS_OF, env: str = D.ENV, bronze: str | None = None) -> str:
    """CTEs ``bronze``, ``cleaned`` and ``latest`` (newest open version per ticket)."""
    return f"""
bronze AS ({bronze or bronze_sql(as_of, env)}),
cleaned AS ({cleaned_sql(as_of)}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY {NEWEST_ORDER_SQL}) AS _rn FROM cleaned),
latest AS (
  SELECT {CLEANED_COLUMNS_SQL}, last_updated_at AS effective_start_date,
         CAST(NULL AS TIMESTAMP) AS effective_end_date, true AS is_current
  FROM ranked WHERE _rn = 1
)"""


def replay_sql(env_filter: str = f"env = '{D.ENV}'", feed: str = "request_feed", added: Sequence[str] = ()) -> str:
    """CTE ``versions``: each environment's replayed history with ``added`` columns, by brute force.

    Every run where a ticket received rows re-picks its newest row among all
    rows ingested so far; versions are the runs where that row's status changes.
    """
    extra = "".join(f", {c}" for c in added)
    ties = "".join(f", {c} ASC NULLS LAST" for c in added)
    return f"""
runs AS (SELECT DISTINCT env, as_of FROM run_calendar WHERE {env_filter}),
arrived AS (
  SELECT r.env, f.*, (SELECT min(x.as_of) FROM runs x WHERE x.env = r.env AND x.as_of >= f.landing_mtime) AS arrival
  FROM {feed} f, (SELECT DISTINCT env FROM runs) r
),
bronze AS (
  SELECT env, request_id, orderType, requested_by_name, {parse_time_sql("request_created_at")} AS request_created_at,
         current_status, {parse_time_sql("last_updated_at")} AS last_updated_at, latest_comment, owner_name,
         owner_email, location, department, arrival AS _ingested_at{extra}
  FROM arrived WHERE arrival IS NOT NULL
),
cleaned AS (
  SELECT env, trim(request_id, ' ') AS request_id, orderType AS order_type,
         trim(requested_by_name, ' ') AS requested_by_name, request_created_at,
         upper(trim(current_status, ' ')) AS current_status, last_updated_at,
         trim(coalesce(latest_comment, 'No comment'), ' ') AS latest_comment, trim(owner_name, ' ') AS owner_name,
         lower(trim(owner_email, ' ')) AS owner_email, trim(location, ' ') AS location,
         trim(department, ' ') AS department, _ingested_at, _ingested_at AS _cleaned_at{extra}
  FROM bronze WHERE request_id IS NOT NULL
),
active AS (SELECT DISTINCT env, request_id, _ingested_at AS run FROM cleaned),
cand AS (SELECT a.run, c.* FROM active a JOIN cleaned c
         ON c.env = a.env AND c.request_id = a.request_id AND c._ingested_at <= a.run),
ranked AS (SELECT *, row_number() OVER (PARTITION BY env, request_id, run ORDER BY {NEWEST_ORDER_SQL}{ties}) AS _rn FROM cand),
chg AS (SELECT *, lag(current_status) OVER (PARTITION BY env, request_id ORDER BY run) AS _p,
               row_number() OVER (PARTITION BY env, request_id ORDER BY run) AS _k
        FROM ranked WHERE _rn = 1),
kept AS (SELECT * FROM chg WHERE _k = 1 OR current_status IS DISTINCT FROM _p),
versions AS (
  SELECT env, request_id, order_type, requested_by_name, request_created_at, current_status, last_updated_at,
         latest_comment, owner_name, owner_email, location, department, _ingested_at, run AS _cleaned_at,
         last_updated_at AS effective_start_date,
         lead(run) OVER (PARTITION BY env, request_id ORDER BY run) AS effective_end_date,
         lead(run) OVER (PARTITION BY env, request_id ORDER BY run) IS NULL AS is_current{extra}
  FROM kept
)"""

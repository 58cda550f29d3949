"""Jobs that run the pipeline: end-to-end runs, report refreshes, replays of a run calendar."""

from __future__ import annotations

import threading
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs import defaults as D
from strata.jobs.sql_parts import HISTORY_COLUMNS_SQL, latest_sql, replay_sql
from strata.jobs.silver import REFRESH_SILVER_HISTORY_SQL, feed_as_bronze
from strata.operators import reports
from strata.operators.history import current_versions
from strata.plans import replay
from strata.plans.layout import Layout
from strata.plans.pipeline import read_history, read_report, refresh_gold, refresh_silver, run_environment
from strata.schema import history_schema
from strata.sources.landing import write_landing_files
from strata.sources.history_store import HistoryStore
from strata.sources.storage import SnapshotStore, work_root
from strata.sources.tables import read_table


def _calendar(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "run_calendar")


def replay_scheduled_runs(spark: SparkSession, folder: str, env: str = D.ENV) -> DataFrame:
    """The history after replaying ``env``'s runs in order (computed in one pass)."""
    feed = read_table(spark, folder, "request_feed")
    history = replay.replay_history(feed, replay.schedule(_calendar(spark, folder), env))
    layout = Layout(work_root(spark, "replay"), env)
    HistoryStore(spark, layout.silver).commit(history)
    return read_history(spark, layout)


REPLAY_SCHEDULED_RUNS_SQL = f"WITH {replay_sql()} SELECT {HISTORY_COLUMNS_SQL} FROM versions"


ADDED_COLUMNS = ("priority", "sla_due_at")


def _drifted_history(spark: SparkSession, folder: str, env: str) -> DataFrame:
    old, new = (read_table(spark, folder, name) for name in ("request_feed", "request_feed_wide"))
    feed = old.unionByName(new, allowMissingColumns=True)
    return replay.replay_history(feed, replay.schedule(_calendar(spark, folder), env), ADDED_COLUMNS)


def replay_drifted_runs(spark: SparkSession, folder: str, env: str = D.ENV) -> DataFrame:
    """The replayed history over landing files from before and after they gained a priority and a due time."""
    layout = Layout(work_root(spark, "drifted"), env)
    HistoryStore(spark, layout.silver, history_schema(ADDED_COLUMNS)).commit(_drifted_history(spark, folder, env))
    return read_history(spark, layout, ADDED_COLUMNS)


_BOTH_FEEDS = "(SELECT * FROM request_feed UNION ALL BY NAME SELECT * FROM request_feed_wide)"
REPLAY_DRIFTED_RUNS_SQL = f"""
WITH {replay_sql(feed=_BOTH_FEEDS, added=ADDED_COLUMNS)}
SELECT {HISTORY_COLUMNS_SQL}, {", ".join(ADDED_COLUMNS)} FROM versions
"""


def priority_workload(spark: SparkSession, folder: str, env: str = D.ENV) -> DataFrame:
    """The owners' workload per priority after ``env``'s last run, stored as a report."""
    layout = Layout(work_root(spark, "priorities"), env)
    last = _calendar(spark, folder).where(F.col("env") == env).agg(F.max("as_of")).first()[0]
    report = reports.priority_workload(current_versions(_drifted_history(spark, folder, env)), F.lit(last))
    SnapshotStore(spark, layout.gold("priority_workload")).commit(report)
    return read_report(spark, layout, "priority_workload")


PRIORITY_WORKLOAD_SQL = f"""
WITH h AS ({REPLAY_DRIFTED_RUNS_SQL})
SELECT priority, owner_name, owner_email, count(*) AS total_requests,
       count(*) FILTER (current_status = 'PENDING') AS pending_requests,
       count(*) FILTER (current_status = 'COMPLETED') AS completed_requests,
       count(*) FILTER (current_status = 'FAILED') AS failed_requests,
       (SELECT max(as_of) FROM run_calendar WHERE env = '{D.ENV}') AS _updated_at
FROM h WHERE is_current GROUP BY ALL
"""


def replay_all_environments(spark: SparkSession, folder: str) -> DataFrame:
    """Every environment's replayed history, each separate, ``env`` first."""
    feed = read_table(spark, folder, "request_feed")
    return replay.replay_histories(feed, replay.schedule(_calendar(spark, folder)))


REPLAY_ALL_ENVIRONMENTS_SQL = f"WITH {replay_sql('env IS NOT NULL')} SELECT env, {HISTORY_COLUMNS_SQL} FROM versions"


def status_counts_per_run(spark: SparkSession, folder: str, env: str = D.ENV) -> DataFrame:
    """Status counts of the history after each of ``env``'s runs."""
    feed = read_table(spark, folder, "request_feed")
    calendar = _calendar(spark, folder).where(F.col("env") == env)
    histories = replay.replay_histories(feed, replay.schedule(calendar))
    return replay.status_counts_per_run(histories, calendar).drop("env")


STATUS_COUNTS_PER_RUN_SQL = f"""
WITH {replay_sql()}
SELECT c.run_no, c.as_of, v.current_status, count(DISTINCT v.request_id)::BIGINT AS tickets,
       count(*)::BIGINT AS versions
FROM run_calendar c JOIN versions v
  ON c.env = '{D.ENV}' AND v._cleaned_at <= c.as_of AND (v.effective_end_date IS NULL OR v.effective_end_date > c.as_of)
GROUP BY c.run_no, c.as_of, v.current_status
"""


def run_environment_end_to_end(
    spark: SparkSession, folder: str, env: str = D.ENV, as_of: str = D.RUN_AS_OF
) -> DataFrame:
    """Landing files to reports for one environment, starting empty."""
    layout = Layout(work_root(spark, "end-to-end"), env)
    write_landing_files(read_table(spark, folder, "request_feed"), layout.landing).count()
    return run_environment(spark, layout, as_of)


RUN_ENVIRONMENT_END_TO_END_SQL = f"""
WITH {latest_sql()}
SELECT current_status, count(request_id)::BIGINT AS total_requests, count(DISTINCT request_id)::BIGINT AS unique_requests,
       count(DISTINCT department)::BIGINT AS departments_affected, TIMESTAMP '{D.RUN_AS_OF}' AS _updated_at
FROM latest GROUP BY current_status
"""


def refresh_gold_reports(spark: SparkSession, folder: str, as_of: str = D.RUN_AS_OF) -> DataFrame:
    """Rewrite the four reports from the stored history; one summary row per report."""
    layout = Layout(work_root(spark, "gold"), D.ENV)
    return refresh_gold(spark, layout, as_of, history=read_table(spark, folder, "ticket_history"))


REFRESH_GOLD_REPORTS_SQL = """
WITH c AS (SELECT * FROM ticket_history WHERE is_current)
SELECT 'requests_by_status' AS report, count(*)::BIGINT AS groups, sum(n)::BIGINT AS requests
FROM (SELECT current_status, count(*) AS n FROM c GROUP BY ALL)
UNION ALL SELECT 'requests_by_department', count(*)::BIGINT, sum(n)::BIGINT
FROM (SELECT department, current_status, count(*) AS n FROM c GROUP BY ALL)
UNION ALL SELECT 'requests_by_location', count(*)::BIGINT, sum(n)::BIGINT
FROM (SELECT location, current_status, count(*) AS n FROM c GROUP BY ALL)
UNION ALL SELECT 'owner_workload', count(*)::BIGINT, sum(n)::BIGINT
FROM (SELECT owner_name, owner_email, department, count(*) AS n FROM c GROUP BY ALL)
"""


def resume_silver_after_stop(
    spark: SparkSession, folder: str, as_of: str = D.RUN_AS_OF, stop_after: float = 1.0
) -> DataFrame:
    """A history refresh stopped part-way, then rerun from a new session.

    The first attempt runs under a job tag and is interrupted after
    ``stop_after`` seconds (or finishes first). The rerun finds the newest
    complete snapshot from storage alone and gives the uninterrupted result.
    """
    layout = Layout(work_root(spark, "resume"), D.ENV)
    history = read_table(spark, folder, "ticket_history")

    def attempt(session: SparkSession) -> None:
        refresh_silver(
            session, layout, as_of, bronze=feed_as_bronze(session, folder, as_of=as_of), initial_history=history
        )

    tag = f"strata-refresh-{id(layout)}"
    errors: list[BaseException] = []

    def first() -> None:
        spark.addTag(tag)
        try:
            attempt(spark)
        except Exception as exc:
            errors.append(exc)
        finally:
            spark.removeTag(tag)

    worker = threading.Thread(target=first)
    worker.start()
    time.sleep(stop_after)
    spark.interruptTag(tag)
    worker.join()
    fresh = spark.newSession()
    done = HistoryStore(fresh, layout.silver).latest_version()
    if done is None:
        history = read_table(fresh, folder, "ticket_history")
        attempt(fresh)
    return read_history(fresh, layout)


# Stopped or not, the stored history ends as one uninterrupted refresh.
RESUME_SILVER_AFTER_STOP_SQL = REFRESH_SILVER_HISTORY_SQL

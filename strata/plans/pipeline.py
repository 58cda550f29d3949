"""The pipeline's runs: bronze ingestion, the history refresh, the report refresh.

Each function performs one layer for one environment and returns when its
writes are complete, so layers run strictly in order on one session.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.time import ts
from strata.operators.clean import finished_before, latest_per_key, normalize, without_tickets
from strata.operators.history import current_versions, not_current, open_versions, scd2_merge, scd2_parts
from strata.operators.reports import GOLD_REPORTS, REPORT_ORDER
from strata.plans.layout import Layout
from strata.schema import HISTORY_COLUMNS, KEY, STATUS, history_schema
from strata.sources.catalog import point_table, publish_history
from strata.sources.history_store import HistoryStore
from strata.sources.storage import SnapshotStore, UpsertLog
from strata.streaming.ingest import ingest_bronze, publish_bronze, read_bronze, rewrite_bronze

# Columns the four reports read from the current versions.
REPORT_INPUT = ["request_id", "order_type", "current_status", "owner_name", "owner_email", "location", "department"]


def newest_versions(bronze: DataFrame, as_of, added: Sequence[str] = ()) -> DataFrame:
    """Open versions for the newest cleaned state of each ticket in ``bronze``.

    The raw-key deduplication is skipped here: it uses the same order as the
    newest-state choice, so the chosen row is the same and one shuffle is saved.
    ``added`` columns of bronze are carried along.
    """
    newest = latest_per_key(normalize(bronze, as_of, carry=added), added=added)
    return open_versions(newest, columns=[*HISTORY_COLUMNS, *added])


def history_step(
    history: DataFrame | None,
    bronze: DataFrame,
    as_of,
    tracked: Sequence[str] = (STATUS,),
    null_safe: bool = True,
) -> DataFrame:
    """The whole history after one refresh, not stored: the first load when ``history`` is None, else a merge."""
    latest = newest_versions(bronze, as_of)
    if history is None:
        return latest
    return scd2_merge(history, latest.checkpoint(eager=True), as_of, tracked=tracked, null_safe=null_safe)


def apply_step(
    store: HistoryStore,
    latest: DataFrame,
    as_of,
    tracked: Sequence[str] = (STATUS,),
    null_safe: bool = True,
    initial_history: DataFrame | None = None,
) -> str:
    """Store one history step: the first load if nothing is stored yet, else a merge with ``latest``.

    ``latest`` holds each ticket's newest state as an open version; the merge
    reads it twice, so it should be stored or checkpointed. Only current
    versions are read and written again, with those the step closes.
    ``initial_history`` stands in for the stored history while there is none.
    """
    stored = store.read()
    history = initial_history if stored is None else stored
    if history is None:
        return store.commit(latest)
    _, updated, inserted = scd2_parts(history, latest, as_of, tracked=tracked, null_safe=null_safe, columns=latest.columns)
    changed = updated.unionByName(inserted)
    return store.append(changed) if stored is not None else store.commit(not_current(history), changed)


def ingest(spark: SparkSession, layout: Layout, as_of, extra_columns: Sequence[str] = ()) -> int:
    """Bronze ingestion for one environment; returns rows appended."""
    return ingest_bronze(
        spark, layout.landing, layout.bronze, layout.checkpoint, layout.env, as_of, extra_columns=extra_columns
    )


def refresh_silver(
    spark: SparkSession,
    layout: Layout,
    as_of,
    tracked: Sequence[str] = (STATUS,),
    null_safe: bool = True,
    bronze: DataFrame | None = None,
    initial_history: DataFrame | None = None,
    added: Sequence[str] = (),
) -> str | None:
    """Apply one history step from the newest states in all of bronze.

    The stored history is found from its folder (newest complete version),
    not from a session's catalog, so a new session continues it.
    ``initial_history`` stands in for the stored one when the store is still
    empty. ``added`` names columns that bronze has gained: new versions carry
    them, stored ones read NULL there. Returns the new version's path, or None
    when bronze is still empty.
    """
    if bronze is None:
        bronze = read_bronze(spark, layout.bronze)
        if bronze is None:
            return None
    store = HistoryStore(spark, layout.silver, history_schema(added))
    latest = newest_versions(bronze, as_of, added)
    if initial_history is not None or store.latest_version() is not None:
        # The merge reads it twice: bronze is reduced a single time, and a lost executor does not repeat that.
        latest = latest.checkpoint(eager=True)
    return apply_step(store, latest, as_of, tracked, null_safe, initial_history)


def _purges(spark: SparkSession, layout: Layout) -> SnapshotStore:
    """The retention limit of each purge."""
    return SnapshotStore(spark, f"{layout.root}/{layout.env}/silver/purges")


def newest_state_table(spark: SparkSession, layout: Layout) -> UpsertLog:
    """Each ticket's newest cleaned row over all bronze so far, as an upsert log; a purge starts a new one."""
    root = f"{layout.root}/{layout.env}/silver/newest_state-{_purges(spark, layout).latest_version() or 0}"
    return UpsertLog(spark, root, [KEY], pick=latest_per_key)


def purge_finished(
    spark: SparkSession, layout: Layout, as_of, days: int, bronze: DataFrame | None = None, history: DataFrame | None = None
) -> None:
    """Remove tickets from bronze and history that finished over ``days`` days before ``as_of``.

    A ticket goes with all its rows if its newest state in bronze is final and
    that old. The history is replaced first: after a stop between the two, the
    next purge finds the same tickets in bronze again. The stream that writes
    bronze does not take the removed rows up again. ``bronze`` and ``history``
    stand in for tables not stored yet.
    """
    stored = read_bronze(spark, layout.bronze)
    bronze = bronze if stored is None else stored
    limit = ts(as_of) - F.make_dt_interval(F.lit(days))
    gone = finished_before(normalize(bronze, as_of), limit).checkpoint(eager=True)
    store = HistoryStore(spark, layout.silver)
    kept = store.read()
    store.commit((history if kept is None else kept).join(gone, KEY, "left_anti"))
    _purges(spark, layout).commit(spark.range(1).select(limit.alias("finished_before")))
    rewrite_bronze(spark, layout.bronze, lambda rows: without_tickets(rows, gone), bronze)


def incremental_step(
    history: HistoryStore,
    newest: UpsertLog,
    new_bronze: DataFrame,
    as_of,
    run_id: int,
    initial_history: DataFrame | None = None,
) -> str:
    """One history step from new bronze rows only; see ``refresh_silver_incremental``."""
    fresh = latest_per_key(normalize(new_bronze, as_of))
    old = newest.read()
    if old is not None:
        prior = old.join(fresh.select(KEY), KEY, "left_semi").withColumn("_cleaned_at", ts(as_of))
        fresh = latest_per_key(prior.unionByName(fresh))
    fresh = fresh.checkpoint(eager=True)
    newest.append(fresh, run_id)
    return apply_step(history, open_versions(fresh), as_of, initial_history=initial_history)


def refresh_silver_incremental(
    spark: SparkSession,
    layout: Layout,
    new_bronze: DataFrame,
    as_of,
    run_id: int,
    initial_history: DataFrame | None = None,
) -> str:
    """One history step that reads only the bronze rows ingested since the last step.

    The newest-state table is folded with the new rows (touched tickets only)
    and the step runs for those tickets alone: a ticket without new rows keeps
    its newest state, so the step could not change it. The result equals a
    step over all of bronze, at the cost of the new rows plus one row per
    touched ticket. ``run_id`` numbers the steps in order.
    """
    return incremental_step(
        HistoryStore(spark, layout.silver), newest_state_table(spark, layout), new_bronze, as_of, run_id,
        initial_history,
    )


def read_history(spark: SparkSession, layout: Layout, added: Sequence[str] = ()) -> DataFrame | None:
    """The newest complete history, with ``added`` columns if named, or None before the first refresh."""
    return HistoryStore(spark, layout.silver, history_schema(added)).read()


def refresh_gold(spark: SparkSession, layout: Layout, as_of, history: DataFrame | None = None) -> DataFrame:
    """Replace the four reports from one read of the current versions.

    Each report is written as a new complete version that readers switch to
    when it is done, so its previous contents are replaced without deleting
    anything. The narrow current rows are persisted once and feed all four
    aggregates.
    Returns one row per report: its name, row count and summed total_requests.
    """
    if history is None:
        history = read_history(spark, layout)
    current = current_versions(history).select(*REPORT_INPUT).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name in GOLD_REPORTS:
            replace_report(spark, layout, name, current, as_of)
    finally:
        current.unpersist()
    return report_summary(spark, layout)


def replace_report(spark: SparkSession, layout: Layout, name: str, current: DataFrame, as_of) -> DataFrame:
    """Store report ``name`` of the ``current`` versions as its new complete version, and return it as stored."""
    SnapshotStore(spark, layout.gold(name)).commit(GOLD_REPORTS[name](current, as_of))
    return read_report(spark, layout, name)


def read_report(spark: SparkSession, layout: Layout, name: str) -> DataFrame:
    """The report's newest complete version in its order; earlier versions stay on disk, unread."""
    return REPORT_ORDER[name](SnapshotStore(spark, layout.gold(name)).read())


def report_summary(spark: SparkSession, layout: Layout) -> DataFrame:
    """One row per report: its name, row count and summed total_requests."""
    parts = [
        read_report(spark, layout, name).agg(
            F.lit(name).alias("report"),
            F.count(F.lit(1)).alias("groups"),
            F.coalesce(F.sum("total_requests"), F.lit(0)).cast("bigint").alias("requests"),
        )
        for name in GOLD_REPORTS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_tables(spark: SparkSession, layout: Layout) -> None:
    """Name the environment's tables in the session catalog: ``<env>_bronze.raw_requests`` (a view),
    ``<env>_silver.requests_scd`` (a view) and ``<env>_gold.<report>``."""
    publish_bronze(spark, layout.bronze_table, layout.bronze)
    publish_history(spark, layout.silver_table, HistoryStore(spark, layout.silver))
    for name in GOLD_REPORTS:
        reports = SnapshotStore(spark, layout.gold(name))
        version = reports.latest_version()
        if version is not None:
            point_table(spark, layout.gold_table(name), reports.path(version), reports.read().schema)


def _applied(spark: SparkSession, layout: Layout) -> SnapshotStore:
    """What the newest-state table and the history hold together: run time and history version of the last step."""
    return SnapshotStore(spark, f"{layout.root}/{layout.env}/silver/applied")


def unapplied_rows(spark: SparkSession, layout: Layout, as_of) -> DataFrame | None:
    """Bronze rows that an incremental step at ``as_of`` has to read; None without bronze.

    These are the rows ingested since the last completed incremental step,
    that step's own included, because applying a row again changes nothing.
    All of bronze is read if the history has changed since by other means, if
    that step was stopped before it was recorded, or if ``as_of`` lies before it.
    Parquet statistics on ``_ingested_at`` skip the files of earlier runs.
    """
    bronze = read_bronze(spark, layout.bronze)
    record = _applied(spark, layout).read()
    if bronze is None or record is None:
        return bronze
    last = record.select("*", (F.col("as_of") <= ts(as_of)).alias("in_order")).first()
    if last["version"] != HistoryStore(spark, layout.silver).latest_version() or not last["in_order"]:
        return bronze
    return bronze.filter(F.col("_ingested_at") >= F.lit(last["as_of"]))


def run_environment(
    spark: SparkSession, layout: Layout, as_of, publish: bool = True, incremental: bool = False
) -> DataFrame:
    """One full run: ingest new landing files, refresh the history, republish the reports.

    Each layer starts after the previous one has finished writing. With
    ``incremental`` the history step reads only the bronze rows not applied yet
    and the newest-state table instead of all of bronze (same result, also
    after stopped runs and between full ones). With
    ``publish`` the tables are then named in the session catalog. Returns
    the status report as written.
    """
    ingest(spark, layout, as_of)
    if incremental:
        new_rows = unapplied_rows(spark, layout, as_of)
        if new_rows is not None:
            refresh_silver_incremental(spark, layout, new_rows, as_of, newest_state_table(spark, layout).next_batch())
            version = HistoryStore(spark, layout.silver).latest_version()
            done = spark.range(1).select(ts(as_of).alias("as_of"), F.lit(version).cast("bigint").alias("version"))
            _applied(spark, layout).commit(done)
            refresh_gold(spark, layout, as_of)
    elif refresh_silver(spark, layout, as_of) is not None:
        refresh_gold(spark, layout, as_of)
    if publish:
        publish_tables(spark, layout)
    return read_report(spark, layout, "requests_by_status")


def replay_runs(
    spark: SparkSession,
    layout: Layout,
    land_until,
    run_times: Sequence[_dt.datetime],
) -> DataFrame | None:
    """Run ingestion and one history refresh per run time, in order.

    ``land_until(t)`` must make every landing file with a landing time up to
    ``t`` present under ``layout.landing``. This is the operational form: one
    streaming ingest and one snapshot per run. ``strata.plans.replay`` gives
    the same history in one pass for long calendars.
    """
    for t in sorted(set(run_times)):
        land_until(t)
        ingest(spark, layout, t)
        refresh_silver(spark, layout, t)
    return read_history(spark, layout)

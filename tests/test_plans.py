"""Plan shape: built-in expressions only, no pair-producing joins, filters and pruning reach the scan."""

import pytest

from strata.jobs import history, silver
from strata.jobs.silver import feed_as_bronze
from strata.operators.clean import TIE_COLUMNS, latest_per_key, normalize
from strata.operators.history import current_versions, rebuild_from_states
from strata.operators.reports import owner_workload, requests_by_status
from strata.plans.pipeline import history_step
from strata.sources.history_store import HistoryStore

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]

AS_OF = "2024-09-01 07:00:00"


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_stored_results_are_made_without_python_or_pair_joins(spark, small):
    # The jobs return what they have stored, so the plans are looked at before that.
    stored, bronze = spark.read.parquet(f"{small}/ticket_history.parquet"), feed_as_bronze(spark, small)
    for made in (
        history_step(stored, bronze, AS_OF),
        rebuild_from_states(normalize(bronze, AS_OF), TIE_COLUMNS),
        requests_by_status(current_versions(stored), AS_OF),
        owner_workload(current_versions(stored), AS_OF),
    ):
        plan = _plan(made)
        assert "Scan" in plan and not [node for node in FORBIDDEN if node in plan]


def test_current_filter_and_pruning_reach_the_scan(spark, small):
    stored = spark.read.parquet(f"{small}/ticket_history.parquet")
    plan = _plan(requests_by_status(current_versions(stored), "2024-09-01 07:00:00"))
    assert "PushedFilters: [IsNotNull(is_current), EqualTo(is_current,true)]" in plan
    assert "latest_comment" not in plan


def test_newest_state_combines_before_the_shuffle(spark, small):
    latest = latest_per_key(normalize(feed_as_bronze(spark, small), "2024-09-01 07:00:00"))
    assert "partial_min" in _plan(latest)


def test_current_versions_prune_to_the_current_folder(spark, small, scratch):
    snaps = HistoryStore(spark, f"{scratch}/history")
    snaps.commit(spark.read.parquet(f"{small}/ticket_history.parquet"))
    current = current_versions(snaps.read())
    plan = _plan(current)
    assert "PartitionFilters: [isnotnull(is_current" in plan and "(is_current" in plan
    assert current.count() == spark.read.parquet(f"{small}/ticket_history.parquet").filter("is_current").count()
    assert snaps.read().schema == spark.read.parquet(f"{small}/ticket_history.parquet").schema

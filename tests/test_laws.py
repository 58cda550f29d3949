"""Invariants each job promises, checked on the small and the odd tables."""

import os

import pytest
from pyspark.sql import functions as F

from strata.jobs import checks, history, silver
from strata.operators.history import expire_conflicting
from strata.sources.tables import read_table
from tests.helpers import multiset


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _history(spark, folder):
    return read_table(spark, folder, "ticket_history")


def test_expiry_twice_equals_once(spark, folder):
    once = expire_conflicting(_history(spark, folder), "2024-09-01 07:00:00")
    twice = expire_conflicting(once, "2024-09-01 07:00:00")
    assert once.count() == _history(spark, folder).count()
    assert multiset(once.collect()) == multiset(twice.collect())


def test_snapshot_after_every_time_is_the_open_rows(spark, folder):
    # Rows without an end stay in force; where every closed row has an end
    # (the small tables) these are exactly the current rows.
    late = history.history_as_of_snapshot(spark, folder, t="2100-01-01 00:00:00")
    h = _history(spark, folder)
    open_rows = h.filter("effective_end_date IS NULL AND effective_start_date IS NOT NULL")
    assert multiset(late.collect()) == multiset(open_rows.select(*late.columns).collect())
    if h.filter("NOT is_current AND effective_end_date IS NULL").count() == 0:
        current = h.filter("is_current AND effective_start_date IS NOT NULL")
        assert multiset(late.collect()) == multiset(current.select(*late.columns).collect())


def test_counts_at_an_instant_sum_to_the_snapshot(spark, folder):
    versions = history.status_counts_as_of(spark, folder).agg(F.sum("versions")).first()[0] or 0
    assert versions == history.history_as_of_snapshot(spark, folder).count()


def test_transitions_and_versions(spark, folder):
    h = _history(spark, folder)
    pairs = history.status_transition_counts(spark, folder).agg(F.sum("transitions")).first()[0]
    assert pairs == h.count() - h.select("request_id").distinct().count()
    assert history.reopened_tickets(spark, folder).filter("reopenings > versions - 1").count() == 0
    assert history.ticket_lifecycle_summary(spark, folder).agg(F.sum("versions")).first()[0] == h.count()


def test_reports_sum_to_current_rows(spark, folder):
    n = _history(spark, folder).filter("is_current").count()
    for job in (history.requests_by_status, history.requests_by_department, history.requests_by_location,
                history.owner_workload):
        assert job(spark, folder).agg(F.sum("total_requests")).first()[0] == n
    assert history.current_status_distribution(spark, folder).agg(F.sum("count")).first()[0] == n
    audit = history.history_audit(spark, folder).first()
    assert audit.current_rows + audit.closed_rows == audit.total_rows
    assert history.current_ticket_versions(spark, folder).count() + history.closed_history_versions(
        spark, folder).count() == audit.total_rows


def test_feed_checks_account_for_every_row(spark, folder):
    feed = read_table(spark, folder, "request_feed")
    n = feed.count()
    assert checks.validate_landing_files(spark, folder).agg(F.sum("rows")).first()[0] == n
    assert checks.daily_update_volume(spark, folder).agg(F.sum("updates")).first()[0] == n
    assert checks.late_arrival_rows(spark, folder).filter("newer_seen <= last_updated_at").count() == 0


def test_bronze_audits_agree(spark, folder):
    audit = silver.bronze_audit(spark, folder).first()
    assert audit.total_rows == read_table(spark, folder, "request_feed").count()
    assert audit.missing_update_time == silver.rows_missing_update_time(spark, folder).count()
    stages = [r.rows for r in silver.stage_counts(spark, folder).orderBy("stage_no").collect()]
    assert stages == sorted(stages, reverse=True) and stages[2] == stages[3] == stages[4]


def test_first_load_has_one_row_per_key(spark, folder):
    load = silver.initial_silver_load(spark, folder)
    keys = read_table(spark, folder, "request_feed").filter("request_id IS NOT NULL").select(
        F.trim("request_id")).distinct().count()
    assert load.count() == keys == load.select("request_id").distinct().count()


def test_refresh_keeps_closed_rows_and_changes_match(spark, folder):
    before = _history(spark, folder)
    after = silver.refresh_silver_history(spark, folder)
    assert before.filter("NOT is_current").exceptAll(after).count() == 0
    changes = silver.silver_run_changes(spark, folder)
    closed = changes.filter("change = 'closed'").count()
    inserted = changes.filter("change = 'inserted'").count()
    assert after.count() == before.count() + inserted
    assert after.filter("NOT is_current").count() == before.filter("NOT is_current").count() + closed

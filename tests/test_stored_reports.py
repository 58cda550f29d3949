"""The four reports replace what they stored before, and come in their order."""

import pytest
from pyspark.sql import functions as F

from strata.jobs import history
from strata.plans.layout import Layout
from strata.plans.pipeline import read_report
from strata.jobs.defaults import ENV
from strata.sources.tables import read_table, table_path
from tests.helpers import multiset

REPORTS = ["requests_by_status", "requests_by_department", "requests_by_location", "owner_workload"]


@pytest.mark.parametrize("name", REPORTS)
def test_second_report_replaces_the_first(spark, small, scratch, name):
    fewer = read_table(spark, small, "ticket_history").where(F.col("current_status") == "PENDING")
    fewer.write.parquet(table_path(f"{scratch}/fewer", "ticket_history"))
    job = getattr(history, name)
    first = job(spark, small, root=f"{scratch}/reports").collect()
    second = job(spark, f"{scratch}/fewer", root=f"{scratch}/reports").collect()
    assert sum(r.total_requests for r in second) < sum(r.total_requests for r in first)
    assert multiset(read_report(spark, Layout(f"{scratch}/reports", ENV), name).collect()) == multiset(second)


@pytest.mark.parametrize("name", REPORTS)
def test_reports_come_in_order(spark, small, scratch, name):
    rows = getattr(history, name)(spark, small, root=scratch).collect()
    group = {"requests_by_department": "department", "requests_by_location": "location"}.get(name)
    if group is None:
        counts = [r.total_requests for r in rows]
        assert counts == sorted(counts, reverse=True)
        return
    named = [(r[group], r.total_requests) for r in rows if r[group] is not None]
    assert named == sorted(named, key=lambda r: (r[0].encode(), r[1]), reverse=True)
    assert all(r[group] is None for r in rows[len(named):])

"""A hand-written three-run history scenario covering the tricky cases of a type-2 refresh."""

import datetime as dt

import pytest

from strata.operators.bronze import to_bronze
from strata.operators.reports import owner_workload, requests_by_status
from strata.operators.history import current_versions
from strata.plans.pipeline import history_step
from tests.helpers import landing_rows, multiset, ts

RUNS = ["2024-03-02 00:00:00", "2024-03-03 00:00:00", "2024-03-04 00:00:00"]

# Ticket states made up for this test: (batch, request_id, current_status, last_updated_at, owner_name).
INPUT = [
    (1, "R1", "pending", "2024-03-01 09:00:00", "Ann"),
    (1, "R1", "pending", "2024-03-01 09:00:00", "Ann"),
    (2, "R1", "completed", "2024-03-02 09:00:00", "Ann"),
    (3, "R1", "pending", "2024-03-03 09:00:00", "Ann"),
    (1, "R2", "pending", "2024-03-01 09:00:00", "Ann"),
    (2, "R2", " Pending ", "2024-03-02 09:00:00", "Bo"),
    (1, "R3", "pending", "2024-03-01 09:00:00", "Bo"),
    (2, "R3", "failed", "2024-03-02 09:00:00", "Bo"),
    (2, "R3", "pending", "2024-03-02 10:00:00", "Bo"),
    (1, "R4", "pending", "2024-03-01 09:00:00", "Bo"),
    (2, "R4", "pending", "2024-03-02 12:00:00", "Bo"),
    (3, "R4", "failed", "2024-03-02 08:00:00", "Bo"),
    (1, " R5 ", "failed", "2024-03-01 09:00:00", "Cy"),
    (1, "R5", "failed", "2024-03-01 09:00:00", "Cy"),
    (1, "R6", "approved", "n/a", "Cy"),
    (2, "R6", "completed", "2024-03-02 09:00:00", "Cy"),
    (1, "R7", "pending", "2024-03-01 09:00:00", "Cy"),
    (2, "R7", None, "2024-03-02 09:00:00", "Cy"),
    (3, "R8", "pending", "2024-03-03 09:00:00", "Ann"),
    (3, "R8", "failed", "2024-03-03 09:00:00", "Ann"),
    (1, "  ", "pending", "2024-03-01 09:00:00", "Ann"),
    (1, None, "pending", "2024-03-01 09:00:00", "Ann"),
]

EXPECTED_NULL_SAFE = [
    ("", "PENDING", "Ann", "2024-03-01 09:00:00", None, True),
    ("R1", "PENDING", "Ann", "2024-03-01 09:00:00", "2024-03-03 00:00:00", False),
    ("R1", "COMPLETED", "Ann", "2024-03-02 09:00:00", "2024-03-04 00:00:00", False),
    ("R1", "PENDING", "Ann", "2024-03-03 09:00:00", None, True),
    ("R2", "PENDING", "Ann", "2024-03-01 09:00:00", None, True),
    ("R3", "PENDING", "Bo", "2024-03-01 09:00:00", None, True),
    ("R4", "PENDING", "Bo", "2024-03-01 09:00:00", None, True),
    ("R5", "FAILED", "Cy", "2024-03-01 09:00:00", None, True),
    ("R6", "APPROVED", "Cy", None, "2024-03-03 00:00:00", False),
    ("R6", "COMPLETED", "Cy", "2024-03-02 09:00:00", None, True),
    ("R7", "PENDING", "Cy", "2024-03-01 09:00:00", "2024-03-03 00:00:00", False),
    ("R7", None, "Cy", "2024-03-02 09:00:00", None, True),
    ("R8", "FAILED", "Ann", "2024-03-03 09:00:00", None, True),
]


def _bronze(spark, upto):
    rows = [
        {"request_id": k, "current_status": s, "last_updated_at": t, "owner_name": o,
         "landing_path": f"batch={b}/f.parquet"}
        for b, k, s, t, o in INPUT
        if b <= upto
    ]
    df = landing_rows(spark, rows)
    parts = []
    for b in range(1, upto + 1):
        part = df.filter(df.landing_path == f"batch={b}/f.parquet")
        parts.append(to_bronze(part, "test", RUNS[b - 1]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _replay(spark, null_safe):
    history = None
    for run in range(1, 4):
        history = history_step(history, _bronze(spark, run), RUNS[run - 1], null_safe=null_safe)
        history = spark.createDataFrame(history.collect(), history.schema)
    return history


def _view(history):
    return [
        (r.request_id, r.current_status, r.owner_name, r.effective_start_date, r.effective_end_date, r.is_current)
        for r in history.collect()
    ]


def test_null_safe_history(spark):
    got = _view(_replay(spark, True))
    want = [(k, s, o, ts(a), ts(b), c) for k, s, o, a, b, c in EXPECTED_NULL_SAFE]
    assert multiset(got) == multiset(want)


def test_reference_null_handling(spark):
    history = _replay(spark, False)
    rows = history.collect()
    assert (len(rows), sum(r.is_current for r in rows), sum(not r.is_current for r in rows)) == (14, 11, 3)
    r7 = sorted((r.current_status or "", r.is_current) for r in rows if r.request_id == "R7")
    assert r7 == [("", True), ("", True), ("PENDING", True)]


@pytest.mark.parametrize("null_safe,counts,owners", [
    (True, {"PENDING": 5, "FAILED": 2, "COMPLETED": 1, None: 1},
     {"Ann": (4, 3, 0, 1), "Bo": (2, 2, 0, 0), "Cy": (3, 0, 1, 1)}),
    (False, {"PENDING": 6, "FAILED": 2, "COMPLETED": 1, None: 2},
     {"Ann": (4, 3, 0, 1), "Bo": (2, 2, 0, 0), "Cy": (5, 1, 1, 1)}),
])
def test_reports_on_scenario(spark, null_safe, counts, owners):
    current = current_versions(_replay(spark, null_safe))
    status = {r.current_status: r.total_requests for r in requests_by_status(current, RUNS[-1]).collect()}
    assert status == counts
    work = {
        r.owner_name: (r.total_requests, r.pending_requests, r.completed_requests, r.failed_requests)
        for r in owner_workload(current, RUNS[-1]).collect()
    }
    assert work == owners


def test_rerun_changes_nothing(spark):
    history = _replay(spark, True)
    again = history_step(history, _bronze(spark, 3), RUNS[-1])
    assert multiset(again.collect()) == multiset(history.collect())


def test_run_time_is_the_end_of_closed_versions(spark):
    history = _replay(spark, True)
    ends = {r.effective_end_date for r in history.collect() if not r.is_current}
    assert ends <= {dt.datetime.fromisoformat(t) for t in RUNS}

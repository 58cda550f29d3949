"""Approximate reports stay within their stated error of the exact values."""

import math

from pyspark.sql import functions as F

from strata.jobs import history
from strata.operators.analytics import resolution_hours
from strata.sources.tables import read_table


def _close(est, exact):
    return abs(est - exact) <= 2 if exact < 40 else abs(est - exact) <= 0.05 * exact


def test_distinct_estimates(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {r.current_status: r for r in history.approx_unique_requests_by_status(spark, folder).collect()}
    current = read_table(spark, folder, "ticket_history").filter("is_current")
    exact = current.groupBy("current_status").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("request_id").alias("u"), F.count_distinct("department").alias("d")
    ).collect()
    assert len(got) == len(exact)
    for r in exact:
        g = got[r.current_status]
        assert g.total_requests == r.n
        assert _close(g.approx_unique_requests, r.u) and _close(g.approx_departments, r.d)


def test_quantile_ranks(spark, data_root):
    folder = f"{data_root}/sf0.01"
    hist = read_table(spark, folder, "ticket_history")
    per_dept = {}
    for r in resolution_hours(hist).collect():
        per_dept.setdefault(r.department, []).append(r.hours)
    for r in history.approx_resolution_time_quantiles(spark, folder).collect():
        values = sorted(per_dept[r.department])
        n = len(values)
        assert r.tickets == n
        for q, v in ((0.5, r.p50_hours), (0.9, r.p90_hours)):
            lo = max(0, math.floor((q - 0.01) * n) - 1)
            hi = min(n - 1, math.ceil((q + 0.01) * n))
            assert values[lo] <= v <= values[hi]

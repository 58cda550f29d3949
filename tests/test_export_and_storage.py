"""The incremental export with its high-water mark, and complete snapshots of the history."""

import datetime as dt
import os
import uuid

import pytest

from strata.jobs import runs, silver
from strata.sources.storage import SnapshotStore, exists
from strata.sources.tables import read_table
from tests.helpers import multiset


def test_partial_snapshot_is_never_read(spark, scratch):
    snaps = SnapshotStore(spark, f"{scratch}/t")
    snaps.commit(spark.range(3))
    os.makedirs(f"{scratch}/t/v=00000002")
    with open(f"{scratch}/t/v=00000002/part-0.parquet", "w") as fh:
        fh.write("half written")
    assert snaps.latest_version() == 1
    assert snaps.read().count() == 3
    path = snaps.commit(spark.range(5))
    assert path.endswith("v=00000003") and exists(spark, f"{path}/_SUCCESS")
    assert snaps.read().count() == 5


@pytest.mark.parametrize("stop_after", [0.0, 2.0, 60.0])
def test_restart_after_stop_gives_uninterrupted_result(spark, small, stop_after):
    resumed = runs.resume_silver_after_stop(spark, small, stop_after=stop_after)
    straight = silver.refresh_silver_history(spark, small)
    assert multiset(resumed.collect()) == multiset(straight.collect())


def test_reports_replace_previous_contents(spark, small):
    summary = {r.report: (r.groups, r.requests) for r in runs.refresh_gold_reports(spark, small).collect()}
    current = read_table(spark, small, "ticket_history").filter("is_current")
    n = current.count()
    assert all(req == n for _, req in summary.values())
    assert summary["requests_by_status"][0] == current.select("current_status").distinct().count()


def test_end_to_end_run_names_its_tables(spark, small):
    report = runs.run_environment_end_to_end(spark, small, env="catalogtest").collect()
    silver_rows = spark.table("catalogtest_silver.requests_scd")
    assert dict(silver_rows.dtypes)["is_current"] == "boolean"
    assert silver_rows.filter("is_current").count() == sum(r.total_requests for r in report)
    gold = spark.table("catalogtest_gold.requests_by_status").collect()
    assert multiset(gold) == multiset(report)
    assert spark.table("catalogtest_bronze.raw_requests").count() == read_table(spark, small, "request_feed").count()


def _files(root):
    return [os.path.join(d, f) for d, _, names in os.walk(root) for f in names]


def test_upsert_log_compaction_reads_the_same(spark, scratch):
    from strata.sources.storage import UpsertLog

    # Made-up keyed rows: key "a" changes every batch, NULL is a key like any other.
    plain = UpsertLog(spark, f"{scratch}/plain", ["k"], compact_every=0)
    packed = UpsertLog(spark, f"{scratch}/packed", ["k"], compact_every=2)
    for b in range(5):
        rows = spark.createDataFrame([("a", b), (None, b), (f"k{b}", b)], "k string, v int")
        plain.append(rows, b)
        packed.append(rows, b)
    assert packed.base.latest_version() == 4
    assert multiset(plain.read().collect()) == multiset(packed.read().collect())
    assert {(r.k, r.v) for r in packed.read().collect() if r.k in ("a", None)} == {("a", 4), (None, 4)}

"""Streaming ingestion and stateful streams over landing files."""

import datetime as dt
import os

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from strata.jobs import silver
from strata.plans.layout import Layout
from strata.plans.pipeline import ingest
from strata.streaming.ingest import read_bronze
from tests.helpers import multiset

AS_OF = "2024-09-01 07:00:00"


def _write(path, columns, mtime=None):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(pa.table(columns), path)
    if mtime is not None:
        stamp = mtime.replace(tzinfo=dt.timezone.utc).timestamp()
        os.utime(path, (stamp, stamp))


def _row(key, **more):
    base = {c: ["v"] for c in ["orderType", "requested_by_name", "current_status", "latest_comment",
                               "owner_name", "owner_email", "location", "department"]}
    base.update({"request_id": [key], "request_created_at": ["2024-01-01 00:00:00"],
                 "last_updated_at": ["2024-01-02 00:00:00"]})
    base.update(more)
    return base


def test_landing_folder_scenarios(spark, scratch):
    # Made-up landing files for this test.
    layout = Layout(scratch, "test")
    _write(f"{layout.landing}/a/b/deep.parquet", _row("K1"), dt.datetime(2024, 6, 1))
    assert ingest(spark, layout, AS_OF) == 1
    bronze = read_bronze(spark, layout.bronze).collect()
    assert [(r.request_id, r._source_file) for r in bronze] == [("K1", "a/b/deep.parquet")]

    assert ingest(spark, layout, AS_OF) == 0

    drift = _row("K2", unknown=["?"])
    del drift["latest_comment"]
    _write(f"{layout.landing}/drift.parquet", drift, dt.datetime(2024, 6, 2))
    _write(f"{layout.landing}/old.parquet", _row("K3"), dt.datetime(2024, 5, 1))
    assert ingest(spark, layout, AS_OF) == 2
    rows = {r.request_id: r for r in read_bronze(spark, layout.bronze).collect()}
    assert rows["K2"].latest_comment is None and "unknown" not in rows["K2"].asDict()
    assert "K3" in rows

    _write(f"{layout.landing}/typed.parquet", _row("K4", request_id=pa.array([4], pa.int64())), dt.datetime(2024, 6, 3))
    with pytest.raises(Exception):
        ingest(spark, layout, AS_OF)

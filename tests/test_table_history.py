"""The history of any table, read and stored by name."""

import uuid

import duckdb

from strata.jobs.tables import KEEP_HISTORY_OF_ANY_TABLE_SQL, keep_history_of_any_table
from strata.plans.table_history import keep_history
from strata.sources.tables import table_path
from tests.helpers import multiset


def test_history_of_events_equals_plain_sql(spark, small):
    got = keep_history_of_any_table(spark, small)
    assert got.columns[-3:] == ["effective_start_date", "effective_end_date", "is_current"]
    db = duckdb.connect()
    db.execute(f"CREATE VIEW events AS SELECT * FROM '{table_path(small, 'events')}'")
    want = db.execute(KEEP_HISTORY_OF_ANY_TABLE_SQL)
    names = [c[0] for c in want.description]
    assert multiset(got.select(*names).collect()) == multiset(want.fetchall())


def test_several_keys_and_tracked_columns(spark):
    # Made-up prices per shop and item; NULL is a value of a tracked column, and no key.
    name = f"prices_{uuid.uuid4().hex[:8]}"
    schema = "shop string, item int, price int, unit string, at timestamp_ntz"

    def step(rows, day):
        frame = spark.createDataFrame([(*r[:4], None) for r in rows], schema.replace("timestamp_ntz", "string"))
        frame.selectExpr("shop", "item", "price", "unit", f"timestamp_ntz'{day}' as at").createOrReplaceTempView(name)
        out = keep_history(spark, name, f"{name}_history", ["shop", "item"], ["price", "unit"], "at", day)
        return sorted((r.shop, r.item, r.price, r.unit or "", r.is_current) for r in out.collect())

    step([("a", 1, 5, None), ("a", 2, 5, "kg"), (None, 1, 1, "kg")], "2024-01-01 00:00:00")
    rows = [("a", 1, 5, "kg"), ("a", 2, 5, "kg"), ("b", 1, 7, None)]
    want = [("a", 1, 5, "", False), ("a", 1, 5, "kg", True), ("a", 2, 5, "kg", True), ("b", 1, 7, "", True)]
    assert step(rows, "2024-01-02 00:00:00") == want
    assert step(rows, "2024-01-02 00:00:00") == want

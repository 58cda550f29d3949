"""Tickets purged from bronze and history stay away, while ingestion goes on."""

import datetime as dt
import uuid
from strata.operators.clean import without_tickets
from tests.helpers import landing_rows, multiset


def states(df):
    return multiset(df.select("request_id", "current_status").collect())


def test_rows_of_busy_tickets_are_not_sorted_to_remove_others(spark):
    # Made-up keys; large tables are joined without a broadcast.
    rows = landing_rows(spark, [{"request_id": k} for k in ("busy", " busy", "old", " old ", None)])
    gone = spark.createDataFrame([("old",)], "request_id string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = without_tickets(rows, gone)
        assert {r.request_id for r in left.collect()} == {"busy", " busy", None}
        plan = left._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "ShuffledHashJoin" in plan and "Sort " not in plan

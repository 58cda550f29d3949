"""Properties of the history step on generated landing rows."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.operators.bronze import to_bronze
from strata.plans.pipeline import history_step
from strata.plans.replay import replay_history
from tests.helpers import as_runs, landing_rows, multiset

# Generated landing rows are made up for the test, with padded keys, mixed case and bad times.
RUNS = [dt.datetime(2024, 3, d, 7) for d in (2, 3, 4)]
KEYS = ["A", " A", "B", "b", "  ", None]
STATUSES = ["pending", "FAILED", " Failed ", "done", None]
TIMES = ["2024-03-01 09:00:00", "2024-03-01 10:00:00", "2024-03-02 09:00:00", "n/a", None]

row = st.tuples(st.integers(0, 2), st.sampled_from(KEYS), st.sampled_from(STATUSES), st.sampled_from(TIMES),
                st.sampled_from(["Ann", "Bo"]))


def _landing(spark, rows):
    return landing_rows(spark, [
        {"request_id": k, "current_status": s, "last_updated_at": t, "owner_name": o,
         "landing_path": f"f{b}.parquet", "landing_mtime": RUNS[b] - dt.timedelta(hours=1)}
        for b, k, s, t, o in rows
    ])


def _run_by_run(spark, feed):
    history = None
    for i, t in enumerate(RUNS):
        arrived = feed.filter(feed.landing_mtime <= t)
        parts = [to_bronze(arrived.filter(arrived.landing_mtime == RUNS[j] - dt.timedelta(hours=1)), "", RUNS[j])
                 for j in range(i + 1)]
        bronze = parts[0]
        for p in parts[1:]:
            bronze = bronze.unionByName(p)
        if bronze.filter(bronze.request_id.isNotNull()).isEmpty() and history is None:
            continue
        history = history_step(history, bronze, t)
        history = spark.createDataFrame(history.collect(), history.schema)
    return history


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=12))
def test_one_pass_replay_equals_steps(spark, rows):
    feed = _landing(spark, rows)
    stepped = _run_by_run(spark, feed)
    one_pass = replay_history(feed, as_runs(spark, RUNS))
    if stepped is None:
        assert one_pass.count() == 0
        return
    got = stepped.collect()
    assert multiset(one_pass.collect()) == multiset(got)
    current = [r.request_id for r in got if r.is_current]
    assert len(current) == len(set(current))
    again = history_step(stepped, to_bronze(feed, "", RUNS[-1]), RUNS[-1])
    assert multiset(again.collect()) == multiset(got)


def test_input_order_does_not_matter(spark, small):
    from pyspark.sql import functions as F

    from strata.jobs.silver import feed_as_bronze
    from strata.sources.tables import read_table

    history = read_table(spark, small, "ticket_history")
    bronze = feed_as_bronze(spark, small)
    shuffled = bronze.repartition(7, F.rand(3)).sortWithinPartitions(F.rand(5))
    one = history_step(history, bronze, "2024-09-01 07:00:00").collect()
    other = history_step(history, shuffled, "2024-09-01 07:00:00").collect()
    assert multiset(one) == multiset(other)

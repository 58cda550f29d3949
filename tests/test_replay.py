"""The one-pass replay equals running ingestion and one history step per run."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.jobs import runs, silver
from strata.plans import replay
from strata.sources.tables import read_table
from tests.helpers import as_runs, multiset


def run_times(calendar):
    """Run times of prod in order."""
    return [r.as_of for r in replay.schedule(calendar, "prod").orderBy("as_of").collect()]


@pytest.fixture(scope="module")
def calendar_times(spark, small):
    times = run_times(read_table(spark, small, "run_calendar"))
    return [times[i] for i in (0, 1, 2, 30, 100, len(times) - 1)]


def test_replay_laws(spark, small):
    history = runs.replay_scheduled_runs(spark, small)
    rows = history.collect()
    current = [r for r in rows if r.is_current]
    keys = [r.request_id for r in current]
    assert len(keys) == len(set(keys))
    assert {r.request_id for r in rows} == set(keys)
    first_load = {r.request_id: r.current_status for r in silver.initial_silver_load(spark, small).collect()}
    assert {r.request_id: r.current_status for r in current} == first_load
    times = set(run_times(read_table(spark, small, "run_calendar")))
    assert {r.effective_end_date for r in rows if not r.is_current} <= times


def test_environments_are_separate(spark, small):
    all_envs = runs.replay_all_environments(spark, small)
    prod = runs.replay_scheduled_runs(spark, small, env="prod")
    only_prod = all_envs.filter(F.col("env") == "prod").drop("env")
    assert multiset(only_prod.collect()) == multiset(prod.collect())
    finals = {}
    for r in all_envs.filter("is_current").collect():
        finals.setdefault(r.env, set()).add((r.request_id, r.current_status))
    assert len(set(map(frozenset, finals.values()))) == 1


def test_counts_per_run_match_brute_force(spark, small):
    calendar = read_table(spark, small, "run_calendar")
    feed = read_table(spark, small, "request_feed")
    times = run_times(calendar)
    per_run = runs.status_counts_per_run(spark, small).collect()
    for k in (0, 5, 57, len(times) - 1):
        upto = replay.replay_history(feed, as_runs(spark, times[: k + 1])).filter("is_current")
        brute = {
            (r.current_status, r.tickets, r.versions)
            for r in upto.groupBy("current_status").agg(
                F.count_distinct("request_id").alias("tickets"), F.count(F.lit(1)).alias("versions")
            ).collect()
        }
        got_rows = [r for r in per_run if r.as_of == times[k]]
        run_nos = {r.run_no for r in got_rows}
        for run_no in run_nos:
            got = {(r.current_status, r.tickets, r.versions) for r in got_rows if r.run_no == run_no}
            assert got == brute
        if brute:
            assert run_nos


def test_incremental_refresh_equals_full_rereads(spark, small):
    from strata.jobs import defaults as D
    from strata.operators.bronze import to_bronze
    from strata.plans.pipeline import history_step

    got = silver.incremental_silver_refresh(spark, small)
    feed = read_table(spark, small, "request_feed")
    early = F.col("landing_mtime") <= F.lit(D.RESUME_CUT).cast("timestamp_ntz")
    first_bronze = to_bronze(feed.filter(early), D.ENV, D.RESUME_AS_OF_1)
    step1 = history_step(read_table(spark, small, "ticket_history"), first_bronze, D.RESUME_AS_OF_1)
    step1 = spark.createDataFrame(step1.collect(), step1.schema)
    all_bronze = first_bronze.unionByName(to_bronze(feed.filter(~early), D.ENV, D.RESUME_AS_OF_2))
    step2 = history_step(step1, all_bronze, D.RESUME_AS_OF_2)
    assert multiset(got.collect()) == multiset(step2.collect())


def test_long_calendars_are_replayed(spark, small):
    feed = read_table(spark, small, "request_feed")
    hourly = spark.sql("SELECT explode(sequence(timestamp'2010-01-01', timestamp'2025-01-01', interval 1 hour)) t")
    history = replay.replay_history(feed, hourly.select(F.col("t").cast("timestamp_ntz").alias("as_of")))
    assert history.where("is_current").count() == feed.select(F.trim("request_id")).dropna().distinct().count()

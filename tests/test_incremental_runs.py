"""Incremental runs give the history of full runs, whatever was stopped or switched in between."""

import datetime as dt

import pytest

from strata.functions.time import format_time, parse_exact_time
from tests.helpers import multiset

RUNS = ["2024-03-01 07:00:00", "2024-03-02 07:00:00", "2024-03-03 07:00:00"]
# Made-up ticket states per run: (ticket, status, update time). Older states of A and B land late.
LANDED = [
    [("A", "PENDING", "2024-02-01 00:00:00"), ("B", "COMPLETED", "2024-02-20 00:00:00")],
    [("A", "COMPLETED", "2024-02-25 00:00:00"), ("C", "PENDING", "2024-02-26 00:00:00")],
    [("B", "PENDING", "2024-02-02 00:00:00"), ("A", "IN_PROGRESS", "2024-02-03 00:00:00"), ("D", "FAILED", "2024-03-02 00:00:00")],
]


def test_time_text_ignores_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("SELECT timestamp_ntz'2024-03-10 02:30:00.5' t, '2024-03-10 02:30:00\n' s")
        got = row.select(format_time("t"), parse_exact_time("s"), parse_exact_time(format_time("t"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(got) == ("2024-03-10 02:30:00", None, dt.datetime(2024, 3, 10, 2, 30))

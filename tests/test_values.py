"""Single values: time parsing, text normalisation and report ordering."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions.text import normalize_email, normalize_status, strip_spaces, text_or_default
from strata.functions.time import parse_exact_time
from strata.operators.reports import sort_by_group_volume


def _one(spark, expr, value):
    df = spark.createDataFrame([(value,)], "s string")
    return df.select(expr(F.col("s")).alias("v")).first()["v"]


def test_parse_valid(spark):
    assert _one(spark, parse_exact_time, "2024-01-01 00:00:07") == dt.datetime(2024, 1, 1, 0, 0, 7)


@pytest.mark.parametrize("text", [
    "n/a", "", "2024-01-01", "2024-01-01T00:00:07", "2024-01-01 00:00:07.123", "2024-02-30 00:00:00",
    "2024-1-1 0:0:7", " 2024-01-01 00:00:07", "2024-01-01 00:00:07 ", "2024-01-01 24:00:00",
    "2024-01-01 00:00:60", "01-02-2024 00:00:00", None,
])
def test_parse_invalid_is_null(spark, text):
    assert _one(spark, parse_exact_time, text) is None


def test_parse_does_not_depend_on_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert _one(spark, parse_exact_time, "2024-03-10 02:30:00") == dt.datetime(2024, 3, 10, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_strip_only_plain_spaces(spark):
    assert _one(spark, strip_spaces, " a\t ") == "a\t"
    assert _one(spark, strip_spaces, " a ") == " a"


def test_email_and_status(spark):
    assert _one(spark, normalize_email, " Owner1@Example.COM") == "owner1@example.com"
    assert _one(spark, normalize_status, " In_Progress ") == "IN_PROGRESS"
    assert _one(spark, normalize_status, None) is None


@pytest.mark.parametrize("text,want", [(None, "No comment"), ("  ", ""), (" ok ", "ok")])
def test_default_comment(spark, text, want):
    assert _one(spark, lambda c: text_or_default(c, "No comment"), text) == want


def test_group_then_volume_both_descending(spark):
    df = spark.createDataFrame([("a", 1), ("b", 1), ("b", 2), (None, 9)], "g string, n long")
    got = [(r.g, r.n) for r in sort_by_group_volume(df, "g", "n").collect()]
    assert got == [("b", 2), ("b", 1), ("a", 1), (None, 9)]

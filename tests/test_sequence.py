"""Neighbour rows per (ticket, day) agree with a plain per-ticket window."""

import datetime as dt
import random

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.operators.sequence import with_neighbour


def _rows():
    rng = random.Random(7)
    rows = []
    # Made-up rows: a busy ticket spanning many days, a quiet one, and a NULL time.
    for i in range(400):
        day = dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randrange(0, 24 * 20))
        rows.append(("HOT", day + dt.timedelta(seconds=i), rng.choice(["A", "B", None])))
    rows += [("Q", None, "A"), ("Q", dt.datetime(2024, 1, 5), "B"), ("Q", dt.datetime(2024, 2, 5), "C")]
    return rows


def test_previous_and_next_match_window(spark):
    df = spark.createDataFrame(_rows(), "k string, t timestamp_ntz, s string")
    w = Window.partitionBy("k").orderBy(F.col("t").asc_nulls_first())
    want = df.select("k", "t", "s", F.lag("s").over(w).alias("p"), F.lead("t").over(w).alias("n"),
                     (F.row_number().over(w) == 1).alias("first"),
                     F.lead(F.lit(1)).over(w).isNull().alias("last"))
    prev = with_neighbour(df, "k", ["t"], ["s"])
    both = with_neighbour(prev, "k", ["t"], ["t"], "_next", following=True)
    got = both.select("k", "t", "s", F.col("_prev")["s"].alias("p"), F.col("_next")["t"].alias("n"),
                      F.col("_prev").isNull().alias("first"), F.col("_next").isNull().alias("last"))
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)

"""Replaying a calendar of refresh runs in one pass.

Run by run, a replay ingests the files landed since the previous run and
applies one history step from the newest state of every ticket. Doing that
literally rereads all of bronze once per run. The same history follows from
three facts, computed here as one Spark plan:

1. A row is ingested by the first run at or after its file's landing time.
2. A ticket's newest state after run ``k`` is the best of the best rows of
   each run up to ``k``: a running ``min`` over at most one row per run.
3. With NULL-safe comparison every ticket keeps exactly one current version,
   so the history is the runs at which that newest state changes status,
   each version closed by the next such run.

Step 1 joins rows with the days between two runs, so that each day's rows meet
only the runs around it. The calendar stays a DataFrame, however long. Step 2
reduces rows per (environment, ticket, run) with a map-side combinable
aggregate before any shuffle, so a ticket holding a large share of all rows
never lands whole in one task; the windows then see at most one row per run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.functions.ordering import best_first_key
from strata.operators.bronze import to_bronze
from strata.operators.clean import TIE_COLUMNS, normalize
from strata.schema import CLEANED_COLUMNS, HISTORY_COLUMNS, KEY, LANDING_COLUMNS, STATUS


def schedule(calendar: DataFrame, env: str | None = None) -> DataFrame:
    """Distinct run times (``env``, ``as_of``) of one environment or all: a retry repeats a time and adds nothing."""
    runs = calendar.where(F.col("env") == env) if env is not None else calendar
    return runs.select("env", "as_of").dropna().distinct()


def run_intervals(runs: DataFrame) -> DataFrame:
    """(env, day, t_lo, t_hi): run ``t_hi`` ingests files landed in (t_lo, t_hi].

    Each interval is listed once per calendar day it touches. The first run of
    an environment takes everything before it (``t_lo`` NULL); its interval
    begins on the day of the earliest run of all.
    """
    earliest = runs.agg(F.min(F.to_date("as_of"))).first()[0]
    before = F.lag("as_of").over(Window.partitionBy("env").orderBy("as_of"))
    spans = runs.select("env", before.alias("t_lo"), F.col("as_of").alias("t_hi"))
    begin = F.coalesce(F.to_date("t_lo"), F.lit(earliest).cast("date"))
    return spans.select("env", F.explode(F.sequence(begin, F.to_date("t_hi"))).alias("day"), "t_lo", "t_hi")


def with_arrival(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """Each feed row once per environment whose runs ingest it: adds ``env`` and ``_run_at``.

    A row is ingested by the first run at or after its landing time; rows
    landed after an environment's last run are not ingested there. Rows from
    before the earliest run meet the first runs on that run's day.
    """
    iv = run_intervals(runs)
    earliest = F.lit(runs.agg(F.min(F.to_date("as_of"))).first()[0]).cast("date")
    mtime = F.col("landing_mtime")
    keyed = feed.withColumn("_day", F.greatest(F.to_date(mtime), earliest))
    cond = (keyed["_day"] == iv["day"]) & (mtime <= iv["t_hi"]) & (iv["t_lo"].isNull() | (mtime > iv["t_lo"]))
    return keyed.join(iv, cond).select(*[keyed[c] for c in feed.columns], iv["env"], iv["t_hi"].alias("_run_at"))


def replay_histories(feed: DataFrame, runs: DataFrame, added: Sequence[str] = ()) -> DataFrame:
    """Each environment's history after its last of the ``runs`` (see ``schedule``), ``env`` first.

    ``feed`` holds landing rows with ``landing_path`` and ``landing_mtime``.
    Environments share only the feed; each has its own ingest times and history.
    ``added`` names text columns that later landing files have gained. Versions
    carry them unchanged, at the end; they also break ties that the rest leaves.
    """
    rows = with_arrival(feed.select(*LANDING_COLUMNS, "landing_path", "landing_mtime", *added), runs)
    bronze = to_bronze(rows, "", F.col("_run_at"), extra_columns=["env", *added])
    cleaned = normalize(bronze, F.col("_ingested_at"), carry=["env", *added])

    # Best row of each (env, ticket, run): combined map-side before the shuffle.
    payload = [c for c in (*CLEANED_COLUMNS, *added) if c != KEY]
    # Every payload column is a tie column, so the sort struct carries the whole row.
    packed = F.struct(*best_first_key("last_updated_at", [*TIE_COLUMNS, *added]))
    per_run = cleaned.groupBy("env", KEY, F.col("_ingested_at").alias("_run_at")).agg(F.min(packed).alias("_best"))

    # Newest state after each run, and whether its status changed.
    by_run = Window.partitionBy("env", KEY).orderBy("_run_at")
    newest = per_run.withColumn(
        "_newest", F.min("_best").over(by_run.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).withColumn("_status", F.struct(F.col("_newest")[STATUS].alias("s")))
    prev = F.lag("_status").over(by_run)
    changed = newest.withColumn("_keep", prev.isNull() | ~F.col("_status.s").eqNullSafe(prev["s"]))
    kept = changed.filter("_keep").withColumn("_next", F.lead("_run_at").over(by_run))

    row = F.col("_newest")
    cols = {c: row[c] for c in payload}
    cols[KEY] = F.col(KEY)
    cols["_cleaned_at"] = F.col("_run_at")
    cols["effective_start_date"] = row["last_updated_at"]
    cols["effective_end_date"] = F.col("_next")
    cols["is_current"] = F.col("_next").isNull()
    return kept.select("env", *[cols[c].alias(c) for c in (*HISTORY_COLUMNS, *added)])


def replay_history(feed: DataFrame, runs: DataFrame, added: Sequence[str] = ()) -> DataFrame:
    """One environment's history after the last of its ``runs``, which need only ``as_of`` (see ``replay_histories``)."""
    return replay_histories(feed, schedule(runs.select(F.lit("").alias("env"), "as_of")), added).drop("env")


def status_counts_per_run(histories: DataFrame, calendar: DataFrame) -> DataFrame:
    """Status counts of each run's history, from the final replayed histories.

    A version counts from the run that inserted it (``_cleaned_at``) up to the
    run before the one that closed it. Counts are built from +1/-1 changes per
    (env, status, run), summed along the runs, and spread over the runs until
    the next change; only the output rows are ever produced. Retries share
    their run time and so repeat its counts.
    """
    runs = schedule(calendar).withColumn("i", F.row_number().over(Window.partitionBy("env").orderBy("as_of")))
    runs = runs.withColumn("last", F.count("*").over(Window.partitionBy("env")))

    starts = histories.select("env", STATUS, F.col("_cleaned_at").alias("as_of"), F.lit(1).alias("d"))
    ends = histories.select("env", STATUS, F.col("effective_end_date").alias("as_of"), F.lit(-1).alias("d"))
    deltas = starts.unionByName(ends.dropna(subset=["as_of"])).groupBy("env", STATUS, "as_of").agg(F.sum("d").alias("d"))
    along = Window.partitionBy("env", STATUS).orderBy("i")
    level = deltas.join(runs, ["env", "as_of"]).select(
        "env",
        STATUS,
        "i",
        F.sum("d").over(along.rowsBetween(Window.unboundedPreceding, 0)).alias("n"),
        F.coalesce(F.lead("i").over(along) - 1, "last").alias("until"),
    )
    spread = level.where("n > 0").select("env", STATUS, "n", F.explode(F.sequence(F.col("i").cast("long"), "until")).alias("i"))
    times = spread.join(runs.select("env", "i", "as_of"), ["env", "i"])
    return times.join(calendar.select("run_no", "env", "as_of"), ["env", "as_of"]).select(
        "env", "run_no", "as_of", STATUS, F.col("n").alias("tickets"), F.col("n").alias("versions")
    )

"""Checks on landing rows and on the history's agreement with other sources.

They count or list the defects the history build absorbs silently: padded
or missing keys, bad times, repeated rows, late files, status ties, key
variants, owners under several names, and attributes the history ignores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.functions.ordering import pick_best
from strata.functions.text import normalize_email, normalize_status, strip_spaces
from strata.functions.time import parse_exact_time
from strata.operators.sequence import with_neighbour
from strata.schema import KEY, LANDING_COLUMNS, STATUS


def validate_landing_files(feed: DataFrame, path_col: str = "landing_path") -> DataFrame:
    """Per landing file: rows and counts of each defect.

    Repeated rows are counted as rows minus distinct rows within the file,
    comparing all landing fields (NULL equal to NULL). Identical rows share
    every defect flag, so the defects are summed over the distinct rows.
    """
    key = F.col("request_id")
    upd = F.col("last_updated_at")
    distinct_rows = feed.groupBy(path_col, *LANDING_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")

    def count_where(cond):
        return F.sum(F.when(cond, n).otherwise(F.lit(0))).cast("bigint")

    return distinct_rows.groupBy(path_col).agg(
        F.sum(n).cast("bigint").alias("rows"),
        count_where(key.isNull()).alias("null_keys"),
        count_where(key.isNotNull() & (strip_spaces(key) != key)).alias("padded_keys"),
        count_where(upd.isNotNull() & parse_exact_time(upd).isNull()).alias("bad_update_times"),
        count_where(upd.isNull()).alias("missing_update_times"),
        count_where(F.col(STATUS).isNull()).alias("null_status"),
        (F.sum(n) - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
    )


def _keyed_times(feed: DataFrame) -> DataFrame:
    """Rows with a stripped key and a parsed update time (others dropped)."""
    return feed.select(
        strip_spaces("request_id").alias(KEY),
        parse_exact_time("last_updated_at").alias("last_updated_at"),
        "landing_path",
        "landing_mtime",
    ).filter(F.col(KEY).isNotNull() & F.col("last_updated_at").isNotNull())


def late_arrivals(feed: DataFrame) -> DataFrame:
    """Rows that landed after a newer state of the same ticket had landed in an earlier file.

    Per ticket and landing time, the newest update time is aggregated first;
    a running maximum over strictly earlier landing times then gives what had
    already been seen. The window holds one row per (ticket, file time), so a
    busy ticket spreads over many small rows rather than one task.
    """
    rows = _keyed_times(feed)
    per_file = rows.groupBy(KEY, "landing_mtime").agg(F.max("last_updated_at").alias("_newest"))
    before = Window.partitionBy(KEY).orderBy("landing_mtime").rowsBetween(Window.unboundedPreceding, -1)
    seen = per_file.select(KEY, "landing_mtime", F.max("_newest").over(before).alias("newer_seen"))
    late = rows.join(seen, [KEY, "landing_mtime"]).filter(F.col("newer_seen") > F.col("last_updated_at"))
    return late.select(KEY, "last_updated_at", "landing_path", "landing_mtime", "newer_seen")


def conflicting_status_ties(feed: DataFrame) -> DataFrame:
    """(ticket, update time) pairs holding two or more distinct normalised statuses."""
    keyed = feed.select(
        strip_spaces("request_id").alias(KEY),
        parse_exact_time("last_updated_at").alias("last_updated_at"),
        normalize_status(STATUS).alias("_s"),
    ).filter(F.col(KEY).isNotNull() & F.col("last_updated_at").isNotNull())
    out = keyed.groupBy(KEY, "last_updated_at").agg(
        (F.count_distinct("_s") + F.max(F.col("_s").isNull()).cast("int")).cast("bigint").alias("statuses"),
        F.count(F.lit(1)).alias("rows"),
        F.min("_s").alias("winning_status"),
    )
    return out.filter(F.col("statuses") >= 2)


def key_variant_collisions(feed: DataFrame) -> DataFrame:
    """Stripped keys written in two or more raw forms."""
    raw = F.col("request_id")
    out = feed.filter(raw.isNotNull()).groupBy(strip_spaces(raw).alias(KEY)).agg(
        F.count_distinct(raw).alias("raw_forms"), F.count(F.lit(1)).alias("rows")
    )
    return out.filter(F.col("raw_forms") >= 2)


def daily_update_volume(feed: DataFrame) -> DataFrame:
    """Landed updates and distinct tickets per update day and normalised status."""
    rows = feed.select(
        F.to_date(parse_exact_time("last_updated_at")).alias("day"),
        normalize_status(STATUS).alias("status"),
        strip_spaces("request_id").alias("_k"),
    )
    return rows.groupBy("day", "status").agg(
        F.count(F.lit(1)).alias("updates"), F.count_distinct("_k").alias("tickets")
    )


def owner_identity_conflicts(feed: DataFrame) -> DataFrame:
    """Cleaned owner emails that appear under two or more cleaned owner names."""
    rows = feed.select(
        normalize_email("owner_email").alias("owner_email"), strip_spaces("owner_name").alias("_name")
    ).filter(F.col("owner_email").isNotNull())
    out = rows.groupBy("owner_email").agg(F.count_distinct("_name").alias("names"), F.count(F.lit(1)).alias("rows"))
    return out.filter(F.col("names") >= 2)


DRIFT_COLUMNS = ["owner_name", "owner_email", "department", "location"]


def untracked_attribute_drift(current: DataFrame, newest: DataFrame) -> DataFrame:
    """Current versions whose ticket's newest state has the same status but other attributes.

    The history tracks only the status, so such changes never reach it.
    """
    h = current.select(KEY, STATUS, *[F.col(c).alias(f"history_{c}") for c in DRIFT_COLUMNS])
    n = newest.select(
        F.col(KEY).alias("_k"), F.col(STATUS).alias("_s"), *[F.col(c).alias(f"latest_{c}") for c in DRIFT_COLUMNS]
    )
    cond = (F.col(KEY) == F.col("_k")) & F.col(STATUS).eqNullSafe(F.col("_s"))
    differs = F.lit(False)
    for c in DRIFT_COLUMNS:
        differs = differs | ~F.col(f"history_{c}").eqNullSafe(F.col(f"latest_{c}"))
    out = h.join(n, cond).filter(differs)
    cols = [KEY, STATUS]
    for c in ["owner_name", "owner_email", "department", "location"]:
        cols += [f"history_{c}", f"latest_{c}"]
    return out.select(*cols)


def reconcile_store_with_history(items: DataFrame, current: DataFrame) -> DataFrame:
    """Tickets missing from the store or the history, or whose statuses disagree."""
    store = items.select(F.col(KEY).alias("_sk"), normalize_status(STATUS).alias("store_status"), F.lit(True).alias("_in_store"))
    hist = current.select(F.col(KEY).alias("_hk"), F.col(STATUS).alias("history_status"), F.lit(True).alias("_in_hist"))
    both = store.join(hist, F.col("_sk") == F.col("_hk"), "full_outer")
    kind = (
        F.when(F.col("_in_hist").isNull(), F.lit("missing_in_history"))
        .when(F.col("_in_store").isNull(), F.lit("missing_in_store"))
        .when(~F.col("store_status").eqNullSafe(F.col("history_status")), F.lit("status_differs"))
    )
    out = both.select(
        F.coalesce(F.col("_sk"), F.col("_hk")).alias(KEY),
        kind.alias("kind"),
        F.when(F.col("_in_store").isNotNull(), F.col("store_status")).alias("store_status"),
        F.when(F.col("_in_hist").isNotNull(), F.col("history_status")).alias("history_status"),
    )
    return out.filter(F.col("kind").isNotNull())


def owner_handoffs(cleaned: DataFrame, tie_cols) -> DataFrame:
    """Per ticket: how often the owner changed between consecutive landed states.

    States are the tie winners per ticket and update time, ordered by update
    time (NULL first), as in a full history rebuild. A handoff is a pair of
    consecutive states whose owner name or email differ (NULL equal to NULL).
    Only tickets with at least one handoff are listed. The reduced states are
    read twice, so they are checkpointed once.
    """
    states = pick_best(cleaned, [KEY, "last_updated_at"], None, tie_cols).checkpoint(eager=True)
    marked = with_neighbour(states, KEY, ["last_updated_at"], ["owner_name", "owner_email"])
    prev = F.col("_prev")
    moved = prev.isNotNull() & (
        ~F.col("owner_name").eqNullSafe(prev["owner_name"]) | ~F.col("owner_email").eqNullSafe(prev["owner_email"])
    )
    last = F.max(F.struct(F.col("last_updated_at"), F.col("owner_name"))).alias("_last")
    out = marked.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("states"),
        F.count_if(moved).cast("bigint").alias("handoffs"),
        F.count_distinct("owner_email").alias("owners"),
        last,
    )
    return out.filter(F.col("handoffs") > 0).select(
        KEY, "states", "handoffs", "owners", F.col("_last.owner_name").alias("last_owner_name")
    )


def landing_delay_by_day(feed: DataFrame) -> DataFrame:
    """Per landing day: rows, rows with a usable update time, and how long they took to land.

    Delay is the landing file's time minus the row's update time, in hours;
    ``over_one_day`` counts rows that landed more than 24 hours late.
    """
    upd = parse_exact_time("last_updated_at")
    rows = feed.select(
        F.to_date("landing_mtime").alias("landing_day"),
        (F.timestamp_diff("SECOND", upd, F.col("landing_mtime")) / F.lit(3600.0)).alias("_h"),
    )
    return rows.groupBy("landing_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("_h").alias("dated_rows"),
        F.avg("_h").alias("avg_delay_hours"),
        F.max("_h").alias("max_delay_hours"),
        F.count_if(F.col("_h") > F.lit(24.0)).cast("bigint").alias("over_one_day"),
    )

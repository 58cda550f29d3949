"""Bronze to cleaned rows, and the newest cleaned state of each ticket."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.ordering import pick_best
from strata.functions.text import normalize_email, normalize_status, strip_spaces, text_or_default
from strata.functions.time import ts
from strata.schema import CLEANED_COLUMNS, DEFAULT_COMMENT, FINAL_STATUSES, KEY, UPDATED

# Trimmed text fields; order_type is deliberately left as it came.
STRIPPED = ["request_id", "requested_by_name", "owner_name", "location", "department"]

# Rows of one ticket at the same update time are ranked by these cleaned
# values, ascending with NULL last; the first wins.
TIE_COLUMNS = [
    "current_status",
    "order_type",
    "requested_by_name",
    "request_created_at",
    "last_updated_at",
    "latest_comment",
    "owner_name",
    "owner_email",
    "location",
    "department",
    "_ingested_at",
    "_cleaned_at",
]


def drop_null_keys(df: DataFrame, key: str = KEY) -> DataFrame:
    """Discard rows without a key; an all-space key is kept (it strips to "")."""
    return df.filter(F.col(key).isNotNull())


def trim_columns(df: DataFrame, cols: Sequence[str] = STRIPPED) -> DataFrame:
    """Strip U+0020 spaces at both ends of ``cols``."""
    return df.withColumns({c: strip_spaces(c) for c in cols})


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns, values untouched."""
    return df.withColumnsRenamed(mapping)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Email stripped and lower-cased, status stripped and upper-cased, missing comment defaulted."""
    return df.withColumns(
        {
            "owner_email": normalize_email("owner_email"),
            "current_status": normalize_status("current_status"),
            "latest_comment": text_or_default("latest_comment", DEFAULT_COMMENT),
        }
    )


def restamp_lineage(df: DataFrame, cleaned_at: str | _dt.datetime | Column) -> DataFrame:
    """Drop the file and environment lineage, keep the ingest time, add the cleaning time."""
    cleaned = cleaned_at if isinstance(cleaned_at, Column) else ts(cleaned_at)
    return df.drop("_source_file", "_env").withColumn("_cleaned_at", cleaned)


def normalize(
    bronze: DataFrame,
    cleaned_at: str | _dt.datetime | Column,
    keep_raw_key: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Normalise bronze rows; NULL keys are dropped.

    Keys, names, location and department lose surrounding spaces; email is
    also lower-cased; status is stripped and upper-cased; a missing comment
    becomes ``No comment``. ``orderType`` becomes ``order_type`` unchanged.
    Lineage is reduced to ``_ingested_at`` plus ``_cleaned_at``. ``carry``
    names further columns to keep unchanged at the end. Catalyst collapses
    the steps into one projection.
    """
    df = drop_null_keys(bronze)
    if keep_raw_key:
        df = df.withColumn("_raw_key", F.col("request_id"))
    df = trim_columns(df)
    df = rename_columns(df, {"orderType": "order_type"})
    df = normalize_columns(df)
    df = restamp_lineage(df, cleaned_at)
    extra = (["_raw_key"] if keep_raw_key else []) + list(carry)
    return df.select(*CLEANED_COLUMNS, *extra)


def deduplicate(cleaned: DataFrame, keys: Sequence[str] = ("_raw_key", UPDATED)) -> DataFrame:
    """One row per ``keys`` (NULL equal to NULL), chosen by the tie order."""
    return pick_best(cleaned, list(keys), None, TIE_COLUMNS).select(*CLEANED_COLUMNS)


def clean_requests(bronze: DataFrame, cleaned_at: str | _dt.datetime | Column) -> DataFrame:
    """Deduplicate on raw key and update time, then normalise.

    Deduplication sees the raw key, so ``' SR1 '`` and ``'SR1'`` at one time
    both survive; the newest-state step merges them later.
    """
    return deduplicate(normalize(bronze, cleaned_at, keep_raw_key=True))


def latest_per_key(cleaned: DataFrame, key: str = KEY, added: Sequence[str] = ()) -> DataFrame:
    """The newest cleaned row of each ticket (greatest update time, NULL lowest); ``added`` columns break the last ties."""
    return pick_best(cleaned, [key], UPDATED, [*TIE_COLUMNS, *added]).select(*cleaned.columns)


def finished_before(cleaned: DataFrame, t: str | _dt.datetime | Column) -> DataFrame:
    """Keys of tickets whose newest state is final and older than ``t``."""
    newest = pick_best(cleaned, [KEY], UPDATED, TIE_COLUMNS)
    old = F.col(UPDATED) < (t if isinstance(t, Column) else ts(t))
    return newest.where(F.col("current_status").isin(FINAL_STATUSES) & old).select(KEY)


def without_tickets(bronze: DataFrame, gone: DataFrame) -> DataFrame:
    """Bronze rows whose stripped key is not in ``gone``; rows without a key stay.

    A hash table of the keys is kept in memory and the rows stream past it. A
    merge join would sort all rows of a busy ticket in one task.
    """
    keys = gone.select(F.col(KEY).alias("_gone")).hint("shuffle_hash")
    return bronze.join(keys, strip_spaces(KEY) == F.col("_gone"), "left_anti")

"""Landing rows to bronze rows: parse times, keep the business fields, add lineage."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.time import parse_exact_time, ts
from strata.schema import BRONZE_COLUMNS, LANDING_COLUMNS, TIME_COLUMNS


def parse_timestamps(df: DataFrame, cols: Sequence[str] = TIME_COLUMNS) -> DataFrame:
    """Parse landing time text in place; malformed or missing text gives NULL."""
    return df.withColumns({c: parse_exact_time(c) for c in cols})


def project_columns(df: DataFrame, cols: Sequence[str] = LANDING_COLUMNS) -> DataFrame:
    """Keep ``cols`` in the given order."""
    return df.select(*cols)


def add_lineage(
    df: DataFrame,
    env: str,
    ingested_at: str | _dt.datetime | Column,
    source_file: str | Column = "landing_path",
) -> DataFrame:
    """Add ingest time, source file and environment after the existing columns."""
    ingested = ingested_at if isinstance(ingested_at, Column) else ts(ingested_at)
    source = F.col(source_file) if isinstance(source_file, str) else source_file
    return df.select("*", ingested.alias("_ingested_at"), source.alias("_source_file"), F.lit(env).alias("_env"))


def to_bronze(
    landing: DataFrame,
    env: str,
    ingested_at: str | _dt.datetime | Column,
    source_file: str | Column = "landing_path",
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Bronze rows from landing rows.

    The eleven landing fields are copied unchanged except the two times, which
    are parsed. Lineage columns follow: ingest time, source file and
    environment. ``extra_columns`` (fields added to the landing schema later)
    are appended after the lineage as text.
    """
    with_lineage = add_lineage(parse_timestamps(landing), env, ingested_at, source_file)
    return with_lineage.select(*BRONZE_COLUMNS, *extra_columns)


def missing_update_time(bronze: DataFrame) -> DataFrame:
    """Bronze rows whose parsed update time is NULL."""
    return bronze.filter(F.col("last_updated_at").isNull())


def quarantine_missing_time(
    landing: DataFrame,
    env: str,
    ingested_at: str | _dt.datetime | Column,
    source_file: str | Column = "landing_path",
) -> DataFrame:
    """Bronze rows with no usable update time, with the original text alongside.

    The text sits in ``raw_last_updated_at`` so the reason each row failed stays visible.
    """
    with_raw = landing.withColumn("raw_last_updated_at", F.col("last_updated_at"))
    bronze = to_bronze(with_raw, env, ingested_at, source_file, extra_columns=["raw_last_updated_at"])
    return missing_update_time(bronze)


def bronze_audit(bronze: DataFrame) -> DataFrame:
    """One row: all rows, and rows whose parsed update time is missing."""
    return bronze.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("last_updated_at").isNull()).cast("bigint").alias("missing_update_time"),
    )


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """A quick look: ``n`` whole rows of ``df`` (which rows is not specified)."""
    return df.limit(n)


__all__ = [
    "BRONZE_COLUMNS",
    "bronze_audit",
    "missing_update_time",
    "quarantine_missing_time",
    "parse_timestamps",
    "preview",
    "project_columns",
    "to_bronze",
]

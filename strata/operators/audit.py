"""Audits: row counts at pipeline stages, in one pass per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def history_audit(history: DataFrame) -> DataFrame:
    """One row: total, current and closed versions."""
    cur = F.col("is_current")
    return history.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(cur).cast("bigint").alias("current_rows"),
        F.count_if(~cur).cast("bigint").alias("closed_rows"),
    )


def stage_counts(spark: SparkSession, counts: list[tuple[str, DataFrame]]) -> DataFrame:
    """Row count of each named stage, numbered from 1 in the given order.

    Each stage is one global aggregate; the union runs them as one job.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(i + 1).cast("int").alias("stage_no"), F.lit(name).alias("stage"), "rows"
        )
        for i, (name, df) in enumerate(counts)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

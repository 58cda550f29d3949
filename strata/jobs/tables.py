"""Jobs over tables other than the tickets."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.time import ts
from strata.plans.table_history import keep_history
from strata.sources.tables import read_table

FIRST_RUN, SECOND_RUN = "2024-01-16 00:00:00", "2024-02-01 00:00:00"


def keep_history_of_any_table(
    spark: SparkSession,
    folder: str,
    source: str = "events",
    keys: Sequence[str] = ("user_id",),
    tracked: Sequence[str] = ("event_type",),
    time_col: str = "ts",
) -> DataFrame:
    """The history of a table after two runs: one on the rows from before its own time, one on all rows."""
    rows = read_table(spark, folder, source)
    name = f"{source}_{uuid.uuid4().hex[:12]}"
    rows.where(F.col(time_col) < ts(FIRST_RUN)).createOrReplaceTempView(name)
    keep_history(spark, name, f"{name}_history", keys, tracked, time_col, FIRST_RUN)
    rows.createOrReplaceTempView(name)
    return keep_history(spark, name, f"{name}_history", keys, tracked, time_col, SECOND_RUN)


_NEWEST = """SELECT * FROM events WHERE user_id IS NOT NULL AND {rows}
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, event_type NULLS LAST,
                           event_id NULLS LAST, value NULLS LAST, props NULLS LAST) = 1"""
KEEP_HISTORY_OF_ANY_TABLE_SQL = f"""
WITH a AS ({_NEWEST.format(rows=f"ts < TIMESTAMP '{FIRST_RUN}'")}), b AS ({_NEWEST.format(rows="true")})
SELECT a.*, a.ts AS effective_start_date,
       CASE WHEN a.event_type IS DISTINCT FROM b.event_type THEN TIMESTAMP '{SECOND_RUN}' END AS effective_end_date,
       a.event_type IS NOT DISTINCT FROM b.event_type AS is_current
FROM a JOIN b ON a.user_id = b.user_id
UNION ALL
SELECT b.*, b.ts, NULL, true FROM b LEFT JOIN a ON a.user_id = b.user_id
WHERE a.user_id IS NULL OR a.event_type IS DISTINCT FROM b.event_type
"""

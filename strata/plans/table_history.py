"""A type-2 history of any catalog table, read and stored by name."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from strata.functions.ordering import pick_best
from strata.operators.history import open_versions, scd2_merge
from strata.schema import VALIDITY_COLUMNS


def keep_history(
    spark: SparkSession, source: str, history: str, keys: Sequence[str], tracked: Sequence[str], time_col: str, as_of
) -> DataFrame:
    """Apply one history step of table ``source`` to table ``history``, which the first step creates.

    Each key's newest row counts: the greatest ``time_col``, NULL lowest, ties
    by ascending tracked, then other columns, NULL last. Rows with a NULL in
    ``keys`` are left out. Repeating a step changes no row.

    ``history`` is a view on a managed table that each step writes anew, so
    its readers always find a complete history. Earlier tables are kept.
    """
    rows = spark.table(source)
    columns = [*rows.columns, *VALIDITY_COLUMNS]
    ties = [*tracked, *(c for c in rows.columns if c not in tracked)]
    newest = pick_best(rows.dropna(subset=list(keys)), keys, time_col, ties)
    latest = open_versions(newest, time_col, columns)
    if spark.catalog.tableExists(history):
        latest = latest.checkpoint()
        latest = scd2_merge(spark.table(history), latest, as_of, keys, tracked, columns=columns)
    stored = f"{history}_{uuid.uuid4().hex}"
    latest.write.format("parquet").saveAsTable(stored)
    spark.sql(f"CREATE OR REPLACE VIEW {history} AS SELECT * FROM {stored}")
    return spark.table(history)

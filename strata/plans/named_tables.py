"""A scheduled refresh that finds everything in the catalog: it is given only names.

One environment's tables are ``<env>_<layer>.<table>``: ``raw_requests`` in
the bronze layer, ``requests_scd`` in silver, the four reports in gold.
"""

from __future__ import annotations

import functools

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.history import current_versions
from strata.operators.reports import GOLD_REPORTS
from strata.plans.pipeline import REPORT_INPUT, history_step
from strata.sources.catalog import replace_table

RAW, HISTORY = "raw_requests", "requests_scd"


def refresh_named_tables(
    spark: SparkSession, env: str, as_of, bronze: str = "bronze", silver: str = "silver", gold: str = "gold"
) -> DataFrame:
    """Apply one history step to ``requests_scd`` and rebuild the four reports from it, all by name.

    Every table is replaced by one statement once its new contents are
    complete, so readers always find a whole table. The first run creates
    those that are missing. Returns ``layer``, ``table_name`` and ``row_count``
    of the environment's six tables.
    """
    stored = f"{env}_{silver}.{HISTORY}"
    history = spark.table(stored) if spark.catalog.tableExists(stored) else None
    replace_table(spark, stored, history_step(history, spark.table(f"{env}_{bronze}.{RAW}"), as_of))
    current = current_versions(spark.table(stored)).select(*REPORT_INPUT).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, report in GOLD_REPORTS.items():
            replace_table(spark, f"{env}_{gold}.{name}", report(current, as_of))
    finally:
        current.unpersist()
    tables = [(bronze, RAW), (silver, HISTORY), *((gold, name) for name in GOLD_REPORTS)]
    counts = [
        spark.table(f"{env}_{layer}.{name}").agg(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.count("*").alias("row_count")
        )
        for layer, name in tables
    ]
    return functools.reduce(DataFrame.unionByName, counts)

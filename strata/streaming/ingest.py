"""Landing files to the append-only bronze table with Structured Streaming.

The query is stateless: each micro-batch parses and stamps the new files'
rows and appends them to Parquet. Progress lives in the checkpoint, so a
file is taken exactly once across runs and sessions, and a run with no new
file appends nothing. ``availableNow`` drains the backlog present at start
(in as many micro-batches as the rate options allow) and then stops.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strata.operators.bronze import to_bronze
from strata.schema import BRONZE_COLUMNS, LANDING_SCHEMA
from strata.sources.catalog import point_table
from strata.sources.landing import drain_stream, landing_stream
from strata.sources.storage import SnapshotStore, exists


def landing_schema(extra_columns: Sequence[str] = ()) -> StructType:
    """The declared landing schema, widened by ``extra_columns`` (text)."""
    return StructType(list(LANDING_SCHEMA.fields) + [StructField(c, StringType(), True) for c in extra_columns])


def ingest_bronze(
    spark: SparkSession,
    landing_root: str,
    bronze_path: str,
    checkpoint: str,
    env: str,
    as_of: str | _dt.datetime | Column,
    extra_columns: Sequence[str] = (),
    max_files_per_trigger: int | None = None,
) -> int:
    """Append every landing file not yet consumed to bronze; returns rows appended.

    Adding ``extra_columns`` widens the bronze table from this run on; older
    files read NULL in them (see ``read_bronze``).
    """
    stream = landing_stream(spark, landing_root, landing_schema(extra_columns), max_files_per_trigger)
    bronze = to_bronze(stream, env, as_of, source_file="landing_path", extra_columns=extra_columns)
    writer = bronze.writeStream.format("parquet").outputMode("append").option("path", bronze_path)
    query = drain_stream(spark, writer, checkpoint)
    return sum(int(p.get("numInputRows", 0)) for p in query.recentProgress)


def _rewritten(spark: SparkSession, bronze_path: str) -> tuple[SnapshotStore, SnapshotStore]:
    """Bronze as last rewritten: its rows, and the names of the ingested files that they stand for."""
    return SnapshotStore(spark, f"{bronze_path}_rewritten/rows"), SnapshotStore(spark, f"{bronze_path}_rewritten/files")


def read_bronze(spark: SparkSession, bronze_path: str) -> DataFrame | None:
    """Batch read of bronze through the sink's commit log, widened schemas merged.

    Columns come in bronze order, then any added columns. None when nothing
    was ever ingested. Files that ``rewrite_bronze`` has replaced are skipped.
    """
    parts = []
    rows, files = _rewritten(spark, bronze_path)
    version = rows.latest_version()
    if version is not None:
        parts.append(rows.read())
    if exists(spark, bronze_path):
        ingested = spark.read.option("mergeSchema", "true").parquet(bronze_path)
        if version is not None:
            # As many names as the file source lists on the driver itself.
            done = {r.file for r in spark.read.parquet(files.path(version)).collect()}
            later = [unquote(f) for f in ingested.inputFiles() if f.rsplit("/", 1)[-1] not in done]
            ingested = spark.read.option("mergeSchema", "true").parquet(*later) if later else None
        parts += [ingested] if ingested is not None else []
    if not parts:
        return None
    df = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1], allowMissingColumns=True)
    extra = [c for c in df.columns if c not in BRONZE_COLUMNS]
    return df.select(*BRONZE_COLUMNS, *[F.col(c) for c in extra])


def rewrite_bronze(
    spark: SparkSession, bronze_path: str, change: Callable[[DataFrame], DataFrame], rows: DataFrame | None = None
) -> None:
    """Replace the rows ingested so far by ``change`` of them, while the stream keeps its progress.

    The stream's own files stay as they are, and its next run adds new ones.
    Readers skip the files that were rewritten once the new rows are complete.
    ``rows`` stand in for bronze while nothing is ingested.
    """
    known = spark.read.parquet(bronze_path).inputFiles() if exists(spark, bronze_path) else []
    stored = read_bronze(spark, bronze_path)
    kept, files = _rewritten(spark, bronze_path)
    version = max([0, *kept._versions(), *files._versions()]) + 1
    files.commit(spark.createDataFrame([(f.rsplit("/", 1)[-1],) for f in known], "file string").coalesce(1), version)
    kept.commit(change(rows if stored is None else stored), version)


def publish_bronze(spark: SparkSession, name: str, bronze_path: str) -> None:
    """Let view ``name`` show bronze as ``read_bronze`` gives it, files to come included."""
    rows, files = _rewritten(spark, bronze_path)
    version, bronze = rows.latest_version(), read_bronze(spark, bronze_path)
    if bronze is None:
        return
    columns = ", ".join(f"`{c}`" for c in bronze.columns)
    parts = []
    if exists(spark, bronze_path):
        point_table(spark, f"{name}_ingested", bronze_path, bronze.schema)
        parts.append(f"SELECT {columns} FROM {name}_ingested")
    if version is not None:
        point_table(spark, f"{name}_rewritten_{version}", rows.path(version), bronze.schema)
        point_table(spark, f"{name}_files_{version}", files.path(version), spark.read.parquet(files.path(version)).schema)
        parts = [f"{p} WHERE _metadata.file_name NOT IN (SELECT file FROM {name}_files_{version})" for p in parts]
        parts.append(f"SELECT {columns} FROM {name}_rewritten_{version}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {' UNION ALL '.join(parts)}")

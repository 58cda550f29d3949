"""Tables found by name, replaced without a moment in which readers find none or half of one.

New contents are written to a folder of their own first. One statement then
points the name at it, so a failed write changes nothing and a query that is
running keeps the files it has begun to read. Nothing is deleted.

Other sessions may hold on to the earlier contents, complete as well, until
they refresh the table or their metadata cache expires.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strata.sources.history_store import HistoryStore


def _quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _is_view(spark: SparkSession, name: str) -> bool:
    return spark.catalog.getTable(name).tableType == "VIEW"


def _make_database(spark: SparkSession, name: str) -> str:
    """The database that ``name`` lies in, made if it is missing."""
    database = name.split(".")[0] if "." in name else spark.catalog.currentDatabase()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    return database


def point_table(spark: SparkSession, name: str, path: str, schema: StructType) -> None:
    """Let table ``name`` show the Parquet files under ``path``, which have this schema.

    A table that is missing is created. One that exists may gain columns, but
    the types of its columns must stay, and those it has more read NULL;
    otherwise the table is left as it is and ``ValueError`` is raised.
    """
    if not spark.catalog.tableExists(name):
        _make_database(spark, name)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        spark.sql(f"CREATE TABLE {_quoted(name)} ({columns}) USING parquet LOCATION '{path}'")
        return
    if _is_view(spark, name):
        raise ValueError(f"{name} is a view, not a table")
    types = {f.name: f.dataType for f in spark.table(name).schema}
    changed = [f.name for f in schema if types.get(f.name, f.dataType) != f.dataType]
    if changed:
        raise ValueError(f"{name} has other types for {', '.join(changed)}")
    added = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema if f.name not in types)
    if added:
        spark.sql(f"ALTER TABLE {_quoted(name)} ADD COLUMNS ({added})")
    spark.sql(f"ALTER TABLE {_quoted(name)} SET LOCATION '{path}'")


def replace_table(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Replace the contents of table ``name``, managed or not, by ``rows``, which may be computed from it."""
    database = _make_database(spark, name)
    home = spark.catalog.getDatabase(database).locationUri.rstrip("/")
    path = f"{home}/{name.split('.')[-1]}-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    point_table(spark, name, path, rows.schema)


def publish_history(spark: SparkSession, name: str, store: HistoryStore) -> None:
    """Let view ``name`` show the newest complete history in ``store``.

    The view reads table ``<name>_parts``, which gains each version's two
    folders as partitions. Until the view is replaced, it skips new ones.
    """
    chain = store.chain()
    if not chain:
        return
    _make_database(spark, name)
    parts = f"{name}_parts_{uuid.uuid5(uuid.NAMESPACE_URL, store.root).hex[:8]}"
    columns = store.schema.fieldNames()
    if not spark.catalog.tableExists(parts):
        types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in store.schema)
        spark.sql(f"CREATE TABLE {_quoted(parts)} ({types}, v string) USING parquet PARTITIONED BY (v, is_current) LOCATION '{store.root}'")
    gained = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in store.schema if f.name not in spark.table(parts).columns)
    if gained:
        spark.sql(f"ALTER TABLE {_quoted(parts)} ADD COLUMNS ({gained})")
    known = {row[0].split("/")[0][2:] for row in spark.sql(f"SHOW PARTITIONS {_quoted(parts)}").collect()}
    for version in chain:
        if version not in known:
            both = " ".join(
                f"PARTITION (v = '{version}', is_current = {flag}) LOCATION '{store.root}/v={version}/is_current={flag}'"
                for flag in ("true", "false")
            )
            spark.sql(f"ALTER TABLE {_quoted(parts)} ADD IF NOT EXISTS {both}")
    newest, oldest = chain[0], chain[-1]
    spark.sql(
        f"CREATE OR REPLACE VIEW {_quoted(name)} AS SELECT {', '.join(f'`{c}`' for c in columns)} FROM {_quoted(parts)} "
        f"WHERE (is_current AND v = '{newest}') OR (NOT is_current AND v BETWEEN '{oldest}' AND '{newest}')"
    )

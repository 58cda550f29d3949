"""Tables replaced under their names, and the history published in parts."""

import threading
import uuid

import pytest
from pyspark.sql import functions as F

from strata.schema import HISTORY_SCHEMA
from strata.sources.catalog import publish_history, replace_table
from strata.sources.history_store import HistoryStore
from tests.helpers import multiset


@pytest.fixture()
def database(spark):
    name = f"named_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


def test_replaced_under_its_name_while_it_is_read(spark, database):
    name, seen, stop = f"{database}.t", [], threading.Event()
    spark.range(100).withColumn("run", F.lit(0)).write.saveAsTable(name)

    def look():
        while not stop.is_set():
            seen.append(tuple(spark.table(name).agg(F.count("*"), F.count_distinct("run")).first()))

    reader = threading.Thread(target=look)
    reader.start()
    for run in range(1, 6):
        replace_table(spark, name, spark.table(name).withColumn("run", F.lit(run)))
    stop.set()
    reader.join()
    assert set(seen) == {(100, 1)}
    assert spark.table(name).select("run").distinct().collect() == [(5,)]


def test_failed_write_and_other_types_leave_the_table(spark, database):
    name = f"{database}.t"
    replace_table(spark, name, spark.range(3))
    with pytest.raises(Exception):
        replace_table(spark, name, spark.range(9).withColumn("id", F.raise_error(F.lit("made to fail")).cast("long")))
    with pytest.raises(ValueError):
        replace_table(spark, name, spark.range(9).select(F.col("id").cast("string")))
    assert spark.table(name).count() == 3
    replace_table(spark, name, spark.range(2).withColumn("added", F.lit("x")))
    assert multiset(spark.table(name).collect()) == {(0, "x"): 1, (1, "x"): 1}


def versions(spark, rows):
    """History rows from (ticket, status, is_current)."""
    short = spark.createDataFrame(rows, "request_id string, current_status string, is_current boolean")
    blank = [F.lit(None).cast(f.dataType).alias(f.name) for f in HISTORY_SCHEMA if f.name not in short.columns]
    return short.select("*", *blank).select(*HISTORY_SCHEMA.fieldNames())


def read(df):
    return multiset(df.select("request_id", "current_status", "is_current").collect())


def test_history_grows_by_what_a_refresh_closes(spark, scratch, database):
    store, name = HistoryStore(spark, f"{scratch}/history"), f"{database}.requests"
    assert store.read() is None
    store.commit(versions(spark, [("a", "OLD", False), ("a", "NEW", True), ("b", "NEW", True)]))
    publish_history(spark, name, store)
    before = read(spark.table(name))
    store.append(versions(spark, [("a", "NEW", False), ("a", "DONE", True), ("b", "NEW", True)]))
    assert read(spark.table(name)) == before
    # A refresh that was stopped: its folder is never marked complete.
    stopped = store.append(versions(spark, [("b", "NEW", False)]))
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{stopped}/_SUCCESS")
    files = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.delete(marker, False)
    store.append(versions(spark, [("a", "DONE", True), ("b", "NEW", False), ("b", "DONE", True)]))
    # The stopped refresh ends after all, too late.
    files.create(marker).close()
    publish_history(spark, name, store)
    want = {("a", "OLD", False): 1, ("a", "NEW", False): 1, ("a", "DONE", True): 1, ("b", "NEW", False): 1, ("b", "DONE", True): 1}
    assert read(store.read()) == want and read(spark.table(name)) == want
    closed = {r.current_status + r.request_id: r.closed_in for r in store.read(closed_in=True).collect() if not r.is_current}
    assert closed == {"OLDa": 0, "NEWa": 2, "NEWb": 4}
    store.commit(versions(spark, [("c", "NEW", True)]))
    publish_history(spark, name, store)
    assert read(store.read()) == read(spark.table(name)) == {("c", "NEW", True): 1}

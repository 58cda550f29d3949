"""Helpers the text operators share: stored intermediate tables and fixed-size key filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.storage import work_root

#: Words end at these characters only: space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"
#: Lower-casing of A to Z only; other letters stay as they are.
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

_FILTER_ROWS, _ROW_BITS = 2048, 32768


class Scratch:
    """Tables written once under the cluster's shared folder, so later steps never recompute them.

    Lost executors then cost a reread, not a rerun. ``drop`` removes a table
    this object wrote, once no later step reads it.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = work_root(spark, purpose)
        self._written: set[str] = set()

    def store(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.option("compression", "zstd").parquet(path)
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        for name in names:
            self._written.remove(name)
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def lower_ascii(text: Column) -> Column:
    return F.translate(text, UPPER, LOWER)


def _slot(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(_FILTER_ROWS * _ROW_BITS))


def key_filter(keys: DataFrame, key: Column) -> DataFrame:
    """A bitmap of the hashed ``key`` values: at most 2048 rows of 4 KB, however many keys there are."""
    slots = keys.select(_slot(key).alias("slot"))
    return slots.groupBy(F.expr(f"cast(slot div {_ROW_BITS} as int)").alias("_row")).agg(
        F.bitmap_construct_agg(F.col("slot") % _ROW_BITS).alias("_bits")
    )


def flag_keys(df: DataFrame, key: Column, bits: DataFrame, name: str) -> DataFrame:
    """Add boolean ``name``: false only if ``key`` is surely not in the filter.

    The filter's size is fixed, so broadcasting it is safe at any input size.
    When it fills up, more rows are flagged than need be; none is missed.
    """
    slot = df.withColumn("_slot", _slot(key)).withColumn("_row", F.expr(f"cast(_slot div {_ROW_BITS} as int)"))
    byte = F.expr(f"conv(hex(substring(_bits, cast((_slot % {_ROW_BITS}) div 8 as int) + 1, 1)), 16, 10)").cast("int")
    bit = F.expr("shiftleft(1, cast(_slot % 8 as int))")
    return (
        slot.join(F.broadcast(bits), "_row", "left")
        .withColumn(name, F.coalesce(byte.bitwiseAND(bit) != 0, F.lit(False)))
        .drop("_row", "_slot", "_bits")
    )

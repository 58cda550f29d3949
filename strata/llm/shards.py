"""Dealing records out to shards through a fixed set of virtual slots.

A record's slot follows from its id alone and never changes. Which shard holds
a slot is written in a small table that is stored in versions. Rebalancing
sums the bytes of every slot and edits that table: overfull shards give up
slots, the rest stay where they are, so only the records of moved slots move.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.shared import Scratch
from strata.sources.storage import SnapshotStore

SLOTS = 4096
#: Rows that are numbered in one window; slots with more are numbered in parts.
PART_ROWS = 100_000


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a record; null is a key like any other."""
    return F.pmod(F.xxhash64(key.isNull(), key), F.lit(slots)).cast("int")


def edit_map(sizes: np.ndarray, shards: int, old: np.ndarray | None = None) -> np.ndarray:
    """The shard of each slot, so that the shards' summed ``sizes`` are about equal.

    Slots keep their ``old`` shard (-1: none yet) unless it is gone or holds
    more than its share. What an overfull shard has too much it gives up, large
    slots first; free slots then go to the emptiest shards.
    """
    shard = np.full(len(sizes), -1) if old is None else np.where(old < shards, old, -1)
    load = np.bincount(shard[shard >= 0], sizes[shard >= 0], shards)
    surplus = load - sizes.sum() / shards
    order = np.argsort(-sizes, kind="stable")
    for slot in order[shard[order] >= 0]:
        if 0 < sizes[slot] <= surplus[shard[slot]]:
            surplus[shard[slot]] -= sizes[slot]
            load[shard[slot]] -= sizes[slot]
            shard[slot] = -1
    emptiest = [(float(size), k) for k, size in enumerate(load)]
    heapq.heapify(emptiest)
    for slot in order[shard[order] < 0]:
        size, shard[slot] = emptiest[0]
        heapq.heapreplace(emptiest, (size + float(sizes[slot]), int(shard[slot])))
    return shard


class ShardMap:
    """The stored map from slots to shards: every rebalancing that changes it adds a version.

    The number of slots is set by the first version and never changes.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.versions = SnapshotStore(spark, root)

    def read(self) -> DataFrame | None:
        """(``slot``, ``shard``) of the newest version, or None before the first."""
        return self.versions.read()

    def rebalance(self, sizes: DataFrame, shards: int, slots: int = SLOTS) -> DataFrame:
        """Fit the map to the summed ``size`` of each ``slot`` in ``sizes`` and to the number of shards."""
        stored = self.read()
        old = None if stored is None else np.array([r.shard for r in stored.orderBy("slot").collect()])
        found = np.zeros(slots if old is None else len(old))
        # One row for each slot, whatever the number of records.
        for r in sizes.collect():
            found[r["slot"]] = r["size"]
        new = edit_map(found, shards, old)
        if old is None or (new != old).any():
            rows = [(slot, int(shard)) for slot, shard in enumerate(new)]
            self.versions.commit(self.spark.createDataFrame(rows, "slot int, shard int").coalesce(1))
        return self.read()


def deal_out(docs: DataFrame, root: str, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rebalance the map under ``root`` for ``docs`` and place every record.

    Returns the id, ``size`` (UTF-8 bytes of the text and one more),
    ``text_crc32``, ``virtual_slot``, ``shard`` and ``place``, which numbers a
    shard's records from 0 without gaps, slot by slot. A null text has no
    bytes. Ids should be distinct: rows that share one share a slot.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        slot_of(F.col(id_col)).alias("slot"),
    )
    rows = Scratch(spark, "shards").store(rows, "records")
    totals = rows.groupBy("slot").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    held = totals.agg(F.max("rows").alias("most")).first().most or 0
    shard_of = ShardMap(spark, root).rebalance(totals, shards)

    part = F.pmod(F.xxhash64("_id", "text_crc32", "size"), F.lit(held // PART_ROWS + 1))
    rows = rows.withColumn("_part", part).join(F.broadcast(shard_of), "slot")
    before = F.expr("sum(rows) over (partition by shard order by slot, _part) - rows")
    parts = rows.groupBy("shard", "slot", "_part").agg(F.count("*").alias("rows")).withColumn("_before", before)
    within = F.expr("row_number() over (partition by slot, _part order by _id, text_crc32, size) - 1")
    placed = rows.withColumn("_within", within).join(parts.select("slot", "_part", "_before"), ["slot", "_part"])
    return placed.select(
        F.col("_id").alias(id_col),
        "size",
        "text_crc32",
        F.col("slot").alias("virtual_slot"),
        "shard",
        (F.col("_before") + F.col("_within")).alias("place"),
    )

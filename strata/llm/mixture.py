"""Mixing sources to target weights.

Sources rarely come in the proportions a model should see. Each source gets a
target number of words; the corpus is split into shards; in every shard, seats
for equal-sized blocks of words go to the sources by highest quotient
(Sainte-Lague), and a seeded choice picks the blocks that fill them. A source
with more seats than blocks repeats its blocks evenly.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.shared import WORD, Scratch

BLOCK_WORDS = 128
#: A source spreads over as many shards as it can give this many blocks each.
CELL_BLOCKS = 100
SHARD_WORDS = 2_000_000
#: Block i of n comes (i * STRIDE + shift) mod n in the seeded order; a large prime shares no factor with n.
STRIDE = 2_147_483_647


def cycled_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, repeating, for the distinct ``source`` values by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.select("source").distinct().withColumn("weight", ((place - 1) % 3 + 1).cast("double"))


def source_targets(sources: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Add ``target`` to a table of ``source``, ``source_size`` and ``weight``.

    The targets share the total size by weight, but none exceeds
    ``max_repeats`` times its source's size; what that leaves over goes to the
    others by weight. In order of cap by weight, the capped sources come
    first, so one running sum finds them. The table has one row per source.
    """
    cap = F.col("source_size") * float(max_repeats)
    order = Window.orderBy(F.try_divide(cap, F.col("weight")).asc_nulls_last(), F.col("source").asc_nulls_last())
    before, all_rows = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(0))
    room = F.sum("source_size").over(all_rows) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    shared = sources.withColumn("_cap", cap).withColumn("_level", F.try_divide(room, weight_left))
    open_level = F.when(F.col("_level") * F.col("weight") < F.col("_cap"), F.col("_level"))
    shared = shared.withColumn("_level", F.max(open_level).over(all_rows))
    target = F.when(F.col("weight") > 0, F.least("_cap", F.coalesce(F.col("_level") * F.col("weight"), F.col("_cap"))))
    return shared.withColumn("target", F.coalesce(target, F.lit(0.0))).drop("_cap", "_level")


def award_seats(demand: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """Sainte-Lague: round(sum of demand) seats, one by one to the highest demand / (2 * seats + 1), up to each limit."""
    seats = np.zeros(len(demand), np.int64)
    queue = [(-d, i) for i, d in enumerate(demand.tolist()) if d > 0 and limit[i] > 0]
    heapq.heapify(queue)
    for _ in range(round(float(demand.sum()))):
        if not queue:
            break
        _, i = queue[0]
        seats[i] += 1
        if seats[i] < limit[i]:
            heapq.heapreplace(queue, (-demand[i] / (2 * seats[i] + 1), i))
        else:
            heapq.heappop(queue)
    return seats


def mix(
    docs: DataFrame,
    weights: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    max_repeats: int = 3,
    seed: int = 1,
) -> DataFrame:
    """How much of each document the mix takes.

    Per row of ``docs``: the id, ``source``, ``size`` (words), ``source_size``,
    ``target`` (its source's), ``passes`` (times the whole text is taken),
    ``spans`` (word ranges taken once more) and ``taken`` (words in all).
    ``weights`` has ``source`` and ``weight``; without it, weights cycle. Null
    is a source like any other, a null text has no words, and a source without
    weight gets nothing. The same rows and seed give the same mix.
    """
    scratch = Scratch(docs.sparkSession, "mixture")
    size = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD)).cast("long")
    sized = scratch.store(docs.select(F.col(id_col), F.col(source_col).alias("source"), size.alias("size")), "sized")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = cycled_weights(sources) if weights is None else weights
    sources = sources.join(weights.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")), "left")
    sources = sources.drop("_s").withColumn("weight", F.coalesce("weight", F.lit(0.0)))
    sources = scratch.store(source_targets(sources, max_repeats), "sources")

    total = sources.agg(F.sum("source_size")).first()[0] or 0
    shards = max(1, math.ceil(total / SHARD_WORDS))
    spread = F.least(F.greatest(F.expr(f"source_size div {BLOCK_WORDS * CELL_BLOCKS}"), F.lit(1)), F.lit(shards))
    placed = sized.withColumnRenamed("source", "_s").join(sources, F.col("_s").eqNullSafe(F.col("source"))).drop("_s", "weight")
    draw = F.xxhash64(F.col(id_col), F.lit(seed))
    home = F.pmod(F.xxhash64("source"), F.lit(shards))
    placed = placed.withColumn("_shard", (home + F.pmod(draw, spread)) % shards).withColumn("_draw", draw)

    cells = placed.where("size > 0").groupBy("_shard", "source")
    cells = cells.agg(F.sum("size").alias("_words"), F.first("source_size").alias("_of"), F.first("target").alias("_target"))

    def seats(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("source", na_position="last", kind="stable")
        blocks = np.maximum(1, np.rint(rows["_words"] / BLOCK_WORDS)).astype(np.int64).to_numpy()
        demand = (rows["_target"] / rows["_of"]).to_numpy() * blocks
        return rows[["_shard", "source", "_words"]].assign(_blocks=blocks, _seats=award_seats(demand, blocks * max_repeats))

    kind = sized.schema["source"].dataType.simpleString()
    quotas = cells.groupBy("_shard").applyInPandas(seats, f"_shard long, source {kind}, _words long, _blocks long, _seats long")
    quotas = scratch.store(quotas.withColumnsRenamed({"source": "_s", "_shard": "_h"}), "quotas")

    # A cell's documents lie end to end in seeded order; its words are cut into equal blocks across them.
    tape = Window.partitionBy("_shard", "source").orderBy("_draw", id_col, "size")
    end = F.sum("size").over(tape.rowsBetween(Window.unboundedPreceding, 0))
    worded = placed.where("size > 0").withColumn("_end", end).withColumn("_start", F.col("_end") - F.col("size"))
    worded = worded.join(quotas, (F.col("_shard") == F.col("_h")) & F.col("source").eqNullSafe(F.col("_s")))
    blocks = F.sequence(F.expr("((_start + 1) * _blocks - 1) div _words"), F.expr("(_end * _blocks - 1) div _words"))
    shift = F.pmod(F.xxhash64("_shard", "source", F.lit(seed)), F.col("_blocks"))

    def chosen(i: Column) -> Column:
        return (i * STRIDE + shift) % F.col("_blocks") < F.col("_seats") % F.col("_blocks")

    def edge(i: Column) -> Column:
        return F.floor(i * F.col("_words") / F.col("_blocks"))

    def span(i: Column) -> Column:
        start, end = F.greatest(edge(i), F.col("_start")), F.least(edge(i + 1), F.col("_end"))
        return F.struct((start - F.col("_start")).alias("start"), (end - F.col("_start")).alias("end"))

    worded = worded.withColumn("passes", F.expr("_seats div _blocks")).withColumn("spans", F.transform(F.filter(blocks, chosen), span))
    empty = placed.where("size = 0").withColumn("passes", F.lit(0).cast("long")).withColumn("spans", F.array().cast(worded.schema["spans"].dataType))
    columns = [id_col, "source", "size", "source_size", "target", "passes", "spans"]
    extra = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return worded.select(*columns).unionByName(empty.select(*columns)).withColumn("taken", F.col("passes") * F.col("size") + extra)


def take_words(text: Column, spans: Column) -> Column:
    """The words of ``text`` in the word ranges ``spans``, each with the space after it."""
    words = F.regexp_extract_all(text, F.lit(rf"{WORD}[\x20\x09-\x0D]*"), F.lit(0))
    parts = F.transform(spans, lambda s: F.slice(words, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))
    return F.array_join(F.flatten(parts), "")


def apply_mix(docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` as ``mixed`` takes them: once per pass, and once more with the words of its spans.

    Documents the mix takes nothing of are gone. Ids must be unique.
    """
    plan = mixed.where("taken > 0").select(F.col(id_col), F.col("passes").alias("_passes"), F.col("spans").alias("_spans"))
    part = F.when(F.size("_spans") > 0, F.array(take_words(F.col(text_col), F.col("_spans")))).otherwise(F.array())
    texts = F.concat(F.array_repeat(F.col(text_col), F.col("_passes").cast("int")), part)
    rows = docs.join(plan, id_col).withColumn(text_col, F.explode(texts))
    return rows.select(*docs.columns)

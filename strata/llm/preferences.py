"""Formatting chosen and rejected conversations for preference training.

The turns both conversations begin with become the prompt, rendered once. What
follows becomes two completions, in which only the assistant's words count for
the loss. Everything stays one row per turn, so that no conversation, however
long, has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.llm.shared import Scratch

START, BREAK, END = "<|", "|>\n", "<|end|>\n"


def format_pairs(turns: DataFrame, pair_col: str = "pair_id", answering: str = "assistant") -> DataFrame:
    """Rendered turns of preference pairs.

    ``turns`` has the pair's id, ``side`` (``chosen`` or ``rejected``),
    ``turn``, ``role`` and ``text``. Returns per turn the pair's id, ``part``
    (``prompt``, ``chosen`` or ``rejected``), ``turn``, ``nth`` (from 1, among
    the rows of one side that share a turn), ``rendered``, and ``loss_start`` and ``loss_end``: the characters of ``rendered`` that are
    trained on (equal: none). The parts' rows in order of turn and ``nth`` are the sample.

    A null text is empty, a null role is ``user`` and a null turn comes first.
    Rows that share a pair, side and turn follow each other by role and text;
    repeated ones count once.
    If one side is missing, there is no prompt; if both are equal, there are no
    completions.
    """
    said = F.struct(F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sides = [F.min(F.when(F.col("side") == side, F.col("said"))).alias(side) for side in ("chosen", "rejected")]
    rows = turns.select(pair_col, "side", F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"), said.alias("said")).distinct()
    rows = rows.withColumn("nth", F.row_number().over(Window.partitionBy(pair_col, "side", "turn").orderBy("said")))
    both = rows.groupBy(pair_col, "turn", "nth").agg(*sides)
    scratch = Scratch(turns.sparkSession, "preferences")
    both = scratch.store(both, "turns")
    differs = both.where(~F.col("chosen").eqNullSafe(F.col("rejected"))).groupBy(F.col(pair_col).alias("_pair"))
    forks = scratch.store(differs.agg(F.min(F.struct("turn", "nth")).alias("_fork")), "forks")

    joined = both.join(forks, F.col(pair_col).eqNullSafe(F.col("_pair")), "left")
    shared = F.col("_fork").isNull() | (F.struct("turn", "nth") < F.col("_fork"))
    parts = F.when(shared, F.array(F.struct(F.lit("prompt").alias("part"), F.col("chosen").alias("said")))).otherwise(
        F.array(*[F.struct(F.lit(side).alias("part"), F.col(side).alias("said")) for side in ("chosen", "rejected")])
    )
    rows = joined.select(pair_col, "turn", "nth", F.inline(parts)).where("said is not null")
    before = F.concat(F.lit(START), F.col("said.role"), F.lit(BREAK))
    trained = (F.col("part") != "prompt") & (F.col("said.role") == answering)
    start = F.length(before)
    end = F.when(trained, start + F.length("said.text") + len(END)).otherwise(start)
    return rows.select(
        pair_col,
        "part",
        "turn",
        "nth",
        F.concat(before, F.col("said.text"), F.lit(END)).alias("rendered"),
        start.alias("loss_start"),
        end.alias("loss_end"),
    )

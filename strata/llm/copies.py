"""Exact duplicate removal by progressive refinement.

Texts are compared by ever costlier marks: byte length, then a hash of the
first bytes, then a digest of the whole text. The digest is taken only where
length and prefix already agree with another row, and texts themselves are
never shuffled to find copies, only their marks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.shared import Scratch, flag_keys, key_filter

PREFIX_CHARS = 64


def _marked(docs: DataFrame, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.withColumn("_size", F.octet_length(text)).withColumn(
        "_prefix", F.xxhash64(F.substring(text, 1, PREFIX_CHARS))
    )


def _suspects(docs: DataFrame, text_col: str) -> DataFrame:
    """Filter of the (length, prefix hash) pairs that more than one row has."""
    groups = _marked(docs.select(text_col), text_col).groupBy("_size", "_prefix").count()
    return key_filter(groups.where("count > 1"), F.struct("_size", "_prefix"))


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` without its text, with the group of equal texts it belongs to.

    Adds ``keep_id`` (the greatest id of the group, whose row stays),
    ``group_size`` (rows in the group) and ``kept``. A null text counts as
    empty; a null id sorts lowest. Rows repeating one id are copies of one
    document and share its ``kept``. Other columns pass through, unless they
    have one of these three names or start with an underscore.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    marked = flag_keys(_marked(docs, text_col), F.struct("_size", "_prefix"), _suspects(docs, text_col), "_suspect")
    marked = marked.withColumn("_digest", F.when(F.col("_suspect"), F.sha2(text, 256))).drop(text_col, "_prefix")
    groups = (
        marked.where("_suspect")
        .groupBy("_size", "_digest")
        .agg(F.max(id_col).alias("_keep"), F.count("*").alias("_rows"))
        .where("_rows > 1")
    )
    # Read back from storage, the groups are either small enough to broadcast or shuffled for the join
    # alone, and then Spark can split the rows of a text that makes up a large share of the table.
    groups = Scratch(docs.sparkSession, "copies").store(groups, "groups")
    joined = marked.join(groups, ["_size", "_digest"], "left")
    return joined.select(
        *[c for c in docs.columns if c not in (text_col, "keep_id", "group_size", "kept")],
        F.when(F.col("_rows").isNull(), F.col(id_col)).otherwise(F.col("_keep")).alias("keep_id"),
        F.coalesce("_rows", F.lit(1)).alias("group_size"),
    ).withColumn("kept", F.col("keep_id").eqNullSafe(F.col(id_col)))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts: the one with the greatest id.

    Of rows that also repeat the id, one stays. Only rows whose length and
    prefix occur again are shuffled with their text.
    """
    flagged = flag_keys(_marked(docs, text_col), F.struct("_size", "_prefix"), _suspects(docs, text_col), "_suspect")
    suspects = flagged.where("_suspect").select(*docs.columns)
    rest = flagged.where("not _suspect").select(*docs.columns)
    text = F.coalesce(F.col(text_col), F.lit(""))
    best = (
        suspects.withColumn("_digest", F.sha2(text, 256))
        .groupBy("_digest")
        .agg(F.max_by(F.struct(*docs.columns), F.struct(F.col(id_col).isNotNull(), F.col(id_col))).alias("_row"))
    )
    return rest.unionByName(best.select("_row.*"))

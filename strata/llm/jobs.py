"""The text operators applied to a folder of tables.

Each job takes a Spark session and the folder holding ``documents``, ``pages``
and ``conversations`` and returns a DataFrame with one digest row per input
row, made from the operator's own output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import alignment, chunks, copies, language, licenses, mixture, near_copies, packing, shards, urls
from strata.llm import repeated_text as repeated_text_removal
from strata.sources.storage import work_root
from strata.sources.tables import read_table


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the copy that stays of all documents with the same text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    found = copies.find_copies(docs.withColumn("text_sha256", digest))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    ranked = licenses.rank_notice_words(docs)
    found = [find(docs, ranked=ranked).select("doc_id", "label", "containment") for find in (licenses.find_notices, licenses.find_wrapped_notices)]
    notices = found[0].union(found[1]).groupBy("doc_id").agg(
        F.collect_set("label").alias("notice_labels"), F.max("containment").alias("containment")
    )
    found = licenses.find_phrases(docs).join(notices, "doc_id", "left")
    labels = F.array_sort(F.array_union("phrase_labels", F.coalesce("notice_labels", F.array().cast("array<string>"))))
    return found.select(
        "doc_id",
        "n_words",
        F.col("n_places").alias("n_base"),
        "first_word",
        "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.when(F.col("n_places") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.train(docs.where(~held_out))
    found = language.predict(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's tokens in sequences of 1024; ``tokenizer`` defaults to a file in ``TOKENIZER_DIR``."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(packing.cut_pieces(read_table(spark, folder, "documents"), tokenizer))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The words a mix with cycling source weights takes from each document."""
    mixed = mixture.mix(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "source", "size", "source_size", "target", "taken")


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other, over links of at least 0.75."""
    return near_copies.find_near_copies(read_table(spark, folder, "documents"))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier one has."""
    found = repeated_text_removal.remove_repeats(read_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl every page's URL again."""
    return urls.judge(read_table(spark, folder, "pages").select("page_id", "url")).drop("url")


def recognised_edits(spark: SparkSession, folder: str) -> DataFrame:
    """How alike every document's fingerprint is to a half-replaced copy's and to the next document's."""
    return chunks.compare_with_next(read_table(spark, folder, "documents"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of 8 and the place in it of every document, for shards of near equal size."""
    placed = shards.deal_out(read_table(spark, folder, "documents"), f"{work_root(spark, 'shard-map')}/slots")
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Links between two tokenizers' tokens in every document; their folder defaults to ``TOKENIZER_DIR``."""
    files = [os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return alignment.count_links(read_table(spark, folder, "documents"), *files)

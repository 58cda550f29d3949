"""From raw documents to packed training sequences.

Documents in no known language go, then exact copies, then near copies; the
sources that remain are mixed to their target weights and packed into token
sequences. Every stage reads what the one before wrote, so a lost executor
never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import copies, language, mixture, near_copies, packing
from strata.llm.shared import Scratch
from strata.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text is in one of the languages their ``lang`` labels teach."""
    return language.predict(docs, language.train(docs)).where("lang_accepted").select(*docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return copies.drop_copies(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents, repeated or shortened so that sources reach their target weights."""
    return mixture.apply_mix(docs, mixture.mix(docs)).withColumn("n_chars", F.length("text").cast("long"))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every remaining document's tokens, placed in sequences of 1024."""
    return packing.pack(packing.cut_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


STAGES = [
    ("language", known_languages),
    ("exact copies", distinct_texts),
    ("near copies", distinct_documents),
    ("mixture", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``; returns the placed pieces."""
    scratch = Scratch(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = scratch.store(stage(spark, docs, folder), f"stage{i}")
        if i:
            scratch.drop(f"stage{i - 1}")
    return docs

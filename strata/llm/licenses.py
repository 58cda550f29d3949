"""License notices in text: exact phrases, and text blocks that contain most of a notice's words.

The second search is a set-similarity join. Each block of a document is a set
of words, each notice a small template set, and a block matches when it holds
at least ``threshold`` of the template's words. Blocks are the lines, and short
runs of words across line breaks, as notices are often wrapped. Words are
ranked by how often they occur over all documents, rarest first. A matching
block must then hold one of the template's few rarest words (its prefix), must
be long enough, and must match early enough in rank order; only blocks that
pass are compared in full. Everything is built-in Spark expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.shared import lower_ascii

#: Words are runs of digits, letters a to z and all characters beyond ASCII.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrase, label.
PHRASES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)

#: Label, opening or grant sentence of the license's usual notice, and the words in it that no other license's notice has.
NOTICES = (
    ("apache", "licensed under the apache license version 2 0", "apache"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution binary"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", "creative commons attribution"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "gnu general"),
    ("gpl", "this work is licensed under the gnu general public license version 3", "gnu general"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission granted"),
    ("mit", "released under the mit license", "mit"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla"),
)


def _spaced(text):
    """Lower-cased words with one space before, between and after them."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(lower_ascii(text), NOT_WORD, " ")), F.lit(" "))


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def find_phrases(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases=PHRASES) -> DataFrame:
    """Where each phrase's words stand consecutively.

    Per row of ``docs``: the id, ``n_words``, ``n_places`` (places of all
    phrases, overlapping ones too), ``first_word`` and ``last_word`` (smallest
    and greatest word index a place starts at, else null) and ``phrase_labels``
    (sorted, distinct). A null text has no words.
    """
    spaced = _spaced(F.coalesce(F.col(text_col), F.lit("")))
    found = docs.select(F.col(id_col), spaced.alias("_spaced")).withColumn(
        "n_words", F.when(F.length("_spaced") > 2, _spaces(F.col("_spaced")) - 1).otherwise(0).cast("long")
    )
    places = []
    for phrase, label in phrases:
        # The text is cut before each place; the look-ahead consumes nothing, so places may overlap.
        pieces = F.split("_spaced", f"(?= {phrase} )")
        at_start = F.col("_spaced").startswith(f" {phrase} ")
        place = F.struct(
            (F.size(pieces) - F.when(at_start, 0).otherwise(1)).alias("n"),
            F.when(at_start, 0).otherwise(_spaces(pieces[0])).alias("first"),
            (F.col("n_words") + 1 - _spaces(F.element_at(pieces, -1))).alias("last"),
            F.lit(label).alias("label"),
        )
        places.append(F.when(F.col("_spaced").contains(f" {phrase} "), place))
    found = found.withColumn("_places", F.array_compact(F.array(*places)))
    return found.select(
        id_col,
        "n_words",
        F.aggregate("_places.n", F.lit(0), lambda total, n: total + n).cast("long").alias("n_places"),
        F.array_min("_places.first").cast("long").alias("first_word"),
        F.array_max("_places.last").cast("long").alias("last_word"),
        F.array_sort(F.array_distinct("_places.label")).alias("phrase_labels"),
    )


def rank_words(docs: DataFrame, words: list[str], text_col: str = "text") -> list[str]:
    """``words`` by the number of rows of ``docs`` that hold them, rarest first; ties by the word itself."""
    held = F.array_intersect(F.array(*map(F.lit, words)), F.split(_spaced(F.col(text_col)), " "))
    counts = {r[0]: r[1] for r in docs.select(F.explode(held).alias("word")).groupBy("word").count().collect()}
    return sorted(words, key=lambda w: (counts.get(w, 0), w))


def rank_notice_words(docs: DataFrame, text_col: str = "text", notices=NOTICES) -> list[str]:
    """All words of ``notices``, in the order of ``rank_words``."""
    return rank_words(docs, sorted({w for _, text, _ in notices for w in text.split()}), text_col)


def _prefixes(ranked: list[str], notices, threshold: float) -> list[dict]:
    """One entry for each rare word that a block may share with a notice first, in rank order."""
    entries = []
    for i, (label, text, naming) in enumerate(notices):
        template = set(text.split())
        in_order = [w for w in ranked if w in template]
        need = math.ceil(threshold * len(in_order) - 1e-9)
        span = math.ceil(len(text.split()) / threshold - 1e-9)
        for at, word in enumerate(in_order[: len(in_order) - need + 1]):
            entry = {"_word": word, "_at": at, "notice": i, "label": label, "_need": need, "_span": span}
            entries.append(entry | {"_template": in_order, "_naming": naming.split()})
    return entries


def _rare(entries: list[dict]) -> Column:
    return F.array(*[F.lit(w) for w in sorted({e["_word"] for e in entries})])


def _matches(blocks: DataFrame, ranked: list[str], entries: list[dict]) -> DataFrame:
    """Each of the ``blocks`` with each notice of which its ``_words`` hold enough, those in ``_shared``."""
    index = blocks.sparkSession.range(1).select(F.inline(F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in e.items()]) for e in entries])))
    blocks = blocks.where(F.arrays_overlap("_words", _rare(entries)))
    # Intersecting from the ranked list keeps rank order.
    blocks = blocks.withColumn("_held", F.array_intersect(F.array(*map(F.lit, ranked)), "_words"))
    probes = blocks.withColumn("_word", F.explode(F.array_intersect("_held", _rare(entries))))
    behind = F.size("_held") - F.array_position("_held", F.col("_word"))
    pairs = probes.join(F.broadcast(index), "_word").where(
        (F.size("_held") >= F.col("_need")) & (F.least(behind, F.size("_template") - 1 - F.col("_at")) + 1 + F.col("_at") >= F.col("_need"))
    )
    pairs = pairs.withColumn("_shared", F.array_intersect("_template", "_held"))
    # Of the rare words a pair shares, only the first in rank order reports it.
    named = F.size(F.array_except("_naming", "_shared")) == 0
    return pairs.where((F.size("_shared") >= F.col("_need")) & (F.col("_shared")[0] == F.col("_word")) & named)


def find_notices(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    notices=NOTICES,
    threshold: float = 0.8,
    ranked: list[str] | None = None,
) -> DataFrame:
    """Every (line, notice) pair where the line names the license and holds ``threshold`` of the notice's distinct words.

    Returns the id, ``line`` (index from 0), ``block`` (the line itself),
    ``notice`` (index in ``notices``), ``label`` and ``containment`` (0 to 1).
    Rows without text give nothing. ``ranked`` is the result of
    ``rank_notice_words``, if known.
    """
    ranked = ranked or rank_notice_words(docs, text_col, notices)
    lines = docs.where(F.col(text_col).isNotNull()).select(id_col, F.posexplode(F.split(text_col, "\n")).alias("line", "block"))
    lines = lines.withColumn("_words", F.split(_spaced(F.col("block")), " "))
    found = _matches(lines, ranked, _prefixes(ranked, notices, threshold))
    return found.select(id_col, "line", "block", "notice", "label", (F.size("_shared") / F.size("_template")).alias("containment"))


def find_wrapped_notices(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    notices=NOTICES,
    threshold: float = 0.8,
    ranked: list[str] | None = None,
) -> DataFrame:
    """Notices in runs of words, wherever the lines break.

    A notice is found where a run of consecutive words holds at least
    ``threshold`` of its distinct words, its naming words among them. The run may be longer than the notice,
    by about as many words as may be missing from it. Returns the id,
    ``notice``, ``label`` and ``containment`` of the best run, once or more
    for each notice of a text. ``ranked`` is as in ``find_notices``.
    """
    ranked = ranked or rank_notice_words(docs, text_col, notices)
    entries = _prefixes(ranked, notices, threshold)
    step = max(e["_span"] for e in entries)
    texts = docs.where(F.col(text_col).isNotNull()).select(id_col, F.split(F.trim(_spaced(F.col(text_col))), " ").alias("_all"))
    texts = texts.where(F.arrays_overlap("_all", _rare(entries)))
    # Stretches of two steps overlap by one, so every run lies within a stretch.
    starts = F.sequence(F.lit(1), F.greatest(F.size("_all") - step, F.lit(1)), F.lit(step))
    stretches = texts.select(id_col, F.explode(F.transform(starts, lambda at: F.slice("_all", at, 2 * step))).alias("_words"))
    runs = F.sequence(F.lit(1), F.greatest(F.size("_words") - F.col("_span") + 1, F.lit(1)))

    def held_from(at: Column) -> Column:
        run = F.slice("_words", at, F.col("_span"))
        return F.when(F.size(F.array_except("_naming", run)) == 0, F.size(F.array_intersect("_template", run))).otherwise(0)

    found = _matches(stretches, ranked, entries).withColumn("_most", F.array_max(F.transform(runs, held_from))).where("_most >= _need")
    return found.select(id_col, "notice", "label", (F.col("_most") / F.size("_template")).alias("containment"))

import itertools
import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from strata.llm.packing import best_fit_decreasing, cut_pieces, fewest_bins, load_encoding, pack

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
REFERENCE = Tokenizer.from_file(VOCABULARY)


@given(st.text(max_size=80))
@settings(max_examples=300, deadline=None)
def test_ids_equal_the_tokenizers_library(text):
    for t in (text, text + "<|endoftext|>  \n\t" + text):
        assert load_encoding(VOCABULARY).encode(t, allowed_special="all") == REFERENCE.encode(t, add_special_tokens=False).ids


@given(st.lists(st.integers(1, 12), min_size=1, max_size=7))
@settings(max_examples=200, deadline=None)
def test_bound_never_exceeds_the_optimum(lengths):
    def fits(k):
        return any(
            max(sum(x for x, b in zip(lengths, where) if b == i) for i in range(k)) <= 12
            for where in itertools.product(range(k), repeat=len(lengths))
        )

    fewest = next(k for k in range(1, 8) if fits(k)) if len(lengths) < 6 else len(set(best_fit_decreasing(np.array(lengths), 12)[0]))
    assert fewest_bins(np.array(lengths), 12) <= fewest


def check_sequences(rows, capacity):
    by = {}
    for r in rows:
        by.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by)


def test_documents_come_back_whole(spark):
    texts = [None, "", "a b c", "word " * 3000, "x" * 5000, "ß<|endoftext|>é", "a b c"] + [f"text {i} " * (i % 90) for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pack(cut_pieces(docs, VOCABULARY, capacity=256, with_ids=True), capacity=256, part_pieces=60).collect()
    total = 0
    for i, text in enumerate(texts):
        ids = [*REFERENCE.encode(text or "", add_special_tokens=False).ids, 2]
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(len(pieces)))
        assert sum((r.ids for r in pieces), []) == ids
        assert all(r.start == sum(p.length for p in pieces[: r.piece]) for r in pieces)
        assert all(r.length == 256 for r in pieces[1:])
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in pieces)
        total += len(ids)
    assert check_sequences(rows, 256) <= -(-total // 256) * 1.02 + 1


def test_hard_lengths_and_empty_table(spark):
    pieces = spark.range(999).selectExpr("id doc_id", "cast(array(130, 90, 40)[id % 3] as long) length")
    # 381 sequences are needed: only 130 + 90, 130 + 3 * 40 and 2 * 90 + 40 use them well.
    assert 381 <= check_sequences(pack(pieces, 256, 100).collect(), 256) <= 392
    assert pack(pieces.limit(0)).count() == 0

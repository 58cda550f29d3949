import collections
import hashlib
import os

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer as Reference

from strata.llm.alignment import Incidence, align, align_texts, count_links, load_tokenizer, product

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = ["The cat sat on the mat.", "the thermometer, naïve Ünicode 你好 ▁ no", "<|endoftext|></s> ß\n\ttab  two", "",
         None, " ", "Öffentlichkeitsarbeit 12345678 " * 30, "x" * 700, "naïve 你好 🙂 é", "The cat sat on the mat."]


def tokens_of(text):
    """(id, bytes) of both tokenizers' tokens by their own libraries, or nothing if bytes are lost."""
    plain = Reference.from_file(FILES[0])
    plain.encode_special_tokens = True
    char = {c: b for b, c in byte_letters().items()}
    a = [(i, bytes(char[c] for c in plain.id_to_token(i))) for i in plain.encode(f" {text}", add_special_tokens=False).ids]
    model = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    b = []
    for i in model.encode(text or ""):
        piece = model.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()))
    whole = f" {text}".encode()
    return (a, b) if text and all(b"".join(t for _, t in side) == whole for side in (a, b)) else ([], [])


def byte_letters():
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


def ends_of(tokens):
    return np.cumsum([len(t) for _, t in tokens]).tolist()


@given(st.lists(st.lists(st.integers(0, 1), min_size=4, max_size=4), max_size=6), st.lists(st.lists(st.integers(0, 1), min_size=5, max_size=5), min_size=4, max_size=4))
@settings(max_examples=200, deadline=None)
def test_product_equals_dense_matrices(a, b):
    def sparse(rows, width):
        return Incidence(np.cumsum([0, *map(sum, rows)]), np.array([j for r in rows for j, x in enumerate(r) if x], np.int64), width)

    dense = np.array(a, int).reshape(-1, 4) @ np.array(b)
    row, column, value = product(sparse(a, 4), sparse(b, 5))
    assert list(zip(row, column, value)) == [(i, j, dense[i, j]) for i, j in zip(*np.nonzero(dense))]
    back = sparse(b, 5).transposed()
    assert sorted(zip(np.repeat(np.arange(5), np.diff(back.starts)), back.columns)) == [(j, i) for j, i in zip(*np.nonzero(np.array(b).T))]


def test_links_equal_brute_force():
    for text in TEXTS:
        a, b = tokens_of(text)
        found = align_texts([text], *map(load_tokenizer, FILES))
        assert found.ids[0].tolist() == [i for i, _ in a] and found.ids[1].tolist() == [i for i, _ in b]
        p, q = ([range(e - len(t), e) for e, (_, t) in zip(ends_of(s), s)] for s in (a, b))
        shared = [(i, j, len(set(x) & set(y))) for i, x in enumerate(p) for j, y in enumerate(q)]
        assert list(zip(*map(np.ndarray.tolist, found.overlaps()))) == [s for s in shared if s[2]]
        cuts = sorted(set(ends_of(a)) & set(ends_of(b)))
        group = [[sum(c < e for c in cuts) for e in ends_of(s)] for s in (a, b)]
        pairs = [(i, j) for i, g in enumerate(group[0]) for j, h in enumerate(group[1]) if g == h]
        assert list(zip(*map(np.ndarray.tolist, found.shared_groups()))) == pairs


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")


def test_counts_equal_brute_force(spark, docs):
    links, groups = {}, {}
    for i, text in enumerate(TEXTS):
        a, b = tokens_of(text)
        end_a, end_b = ends_of(a), ends_of(b)
        links[i] = [(x, y) for (x, _), e in zip(a, end_a) for (y, _), f in zip(b, end_b) if e == f]
        parts, low = [], 0
        for cut in sorted(set(end_a) & set(end_b)):
            parts.append("|".join(",".join(str(x) for (x, _), e in zip(s, ends) if low < e <= cut) for s, ends in ((a, end_a), (b, end_b))))
            low = cut
        groups[i] = (len(a), len(b), len(parts), hashlib.sha256(";".join(parts).encode()).hexdigest() if parts else "")
    count = collections.Counter(x for found in links.values() for x in found)
    best = collections.Counter()
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    got = {r.doc_id: r for r in count_links(docs, *FILES).collect()}
    assert len(got) == len(TEXTS) and sum(bool(g[0]) for g in groups.values()) >= 6
    for i, found in links.items():
        r = got[i]
        assert (r.n_a, r.n_b, r.n_groups, r.groups_sha256) == groups[i]
        assert (r.n_links, r.n_best, r.count_sum) == (len(found), sum(count[x] == best[x[1]] for x in found), sum(count[x] for x in found))
    assert count_links(docs.limit(0), *FILES).count() == 0


def test_aligned_rows_carry_ids_groups_and_links(docs):
    for r in align(docs, *FILES).collect():
        found = align_texts([TEXTS[r.doc_id]], *map(load_tokenizer, FILES))
        assert r.a_ids == found.ids[0].tolist() and r.b_ids == found.ids[1].tolist()
        assert r.a_groups == np.searchsorted(found.cuts, found.ends[0]).tolist()
        assert r.b_groups == np.searchsorted(found.cuts, found.ends[1]).tolist()
        assert list(zip(r.link_a, r.link_b, r.link_bytes)) == list(zip(*map(np.ndarray.tolist, found.overlaps())))

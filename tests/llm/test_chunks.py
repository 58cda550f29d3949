import hashlib
import random

import numpy as np
import pytest

from strata.llm.chunks import chunk, compare_with_next, fingerprint, likeness
from strata.sources.storage import list_dirs


def chunks(text):
    return chunk(np.frombuffer(text.encode(), np.uint8))


def prose(rng, n):
    return "".join(rng.choice("abcdefgh é") for _ in range(n))


def test_an_insertion_changes_few_chunks():
    rng = random.Random(1)
    text = prose(rng, 20_000)
    assert likeness(chunks(text), chunks(text[:9000] + "inserted" + text[9000:])) > 0.95
    assert likeness(chunks(text), chunks(text[4000:12_000])) > 0.95
    assert likeness(chunks(text), chunks(prose(rng, 20_000))) == 0
    assert likeness({}, {}) == 1 and likeness({}, chunks("a")) == 0


def test_half_replaced_short_texts_are_recognised():
    rng = random.Random(3)
    texts = [prose(rng, rng.randrange(80, 250)) for _ in range(300)]
    near = [likeness(chunks(a), chunks(a[: len(a) - len(a) // 2] + b[: len(a) // 2])) for a, b in zip(texts, texts[1:])]
    far = [likeness(chunks(a), chunks(b)) for a, b in zip(texts, texts[1:])]
    assert sum(x > 0 for x in near) > 0.95 * len(near) and sum(near) > 0.25 * len(near) and not any(far)


def test_every_document_meets_the_next_one(spark):
    rng = random.Random(2)
    texts = [None, "", "a", "ß" * 700] + [prose(rng, rng.randrange(3000)) for _ in range(60)] + ["x" * 100_000]
    rng.shuffle(texts)
    ids = rng.sample(range(10_000), len(texts))
    rows = sorted((i, t or "") for i, t in zip(ids, texts))
    got = {r.doc_id: r for r in compare_with_next(spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")).collect()}
    assert len(got) == len(rows)
    for k, (i, text) in enumerate(rows):
        after = rows[(k + 1) % len(rows)][1]
        edited = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
        r = got[i]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (r.fingerprint, r.edited_fingerprint) == (fingerprint(chunks(text)), fingerprint(chunks(edited)))
        assert r.near_edited == pytest.approx(likeness(chunks(text), chunks(edited)))
        assert r.near_next == pytest.approx(likeness(chunks(text), chunks(after)))


def test_small_tables(spark):
    one = spark.createDataFrame([(1, "abcd")], "doc_id long, text string")
    assert [r.edited_sha256 for r in compare_with_next(one).collect()] == [hashlib.sha256(b"abab").hexdigest()]
    assert compare_with_next(one.limit(0)).count() == 0


def test_no_text_is_stored_on_the_way(spark):
    docs = spark.createDataFrame([(i, f"text {i} " * 20) for i in range(50)], "doc_id long, text string")
    shared = f"{spark.conf.get('spark.checkpoint.dir', None) or spark.sparkContext.getCheckpointDir()}/strata"
    before = list_dirs(spark, shared)
    assert len(compare_with_next(docs).collect()) == 50
    assert list_dirs(spark, shared) == before


@pytest.mark.parametrize("ids", [[None] * 9 + [5] * 9 + list(range(20)), [7] * 10, [None] * 3, [-(2**63), 2**63 - 1, 2**63 - 2, 2**53, 2**53 + 1]])
def test_repeated_missing_and_extreme_ids(spark, ids):
    rows = [(i, None if n == 3 else f"{n % 7} and more") for n, i in enumerate(ids)]
    got = compare_with_next(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    rows = sorted(((i, t or "") for i, t in rows), key=lambda row: (row[0] is not None, row[0] or 0, row[1]))
    expected = []
    for (i, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        edited = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
        expected.append((str(i), len(text), hashlib.sha256(edited.encode()).hexdigest()))
    assert sorted((str(r.doc_id), r.n_chars, r.edited_sha256) for r in got) == sorted(expected)

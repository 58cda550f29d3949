import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm import repeated_text
from strata.llm.repeated_text import earliest, remove_repeats, suffix_sort


@given(st.lists(st.integers(0, 1), min_size=12, max_size=90), st.integers(1, 4))
@settings(max_examples=200, deadline=None)
def test_suffix_sort_orders_by_group_and_bytes(bits, groups):
    data = np.array(bits, np.uint8)
    starts = np.arange(len(data) - 7)
    group = np.sort(starts % groups)
    want = sorted(range(len(starts)), key=lambda k: (group[k], data[starts[k] : starts[k] + 8].tobytes(), k))
    assert suffix_sort(data, starts, group, 8).tolist() == want
    owner = np.array([(k * 7) % 11 for k in range(len(starts))])
    text = [(group[k], data[s : s + 8].tobytes()) for k, s in enumerate(starts)]
    least = [min(owner[j] for j in range(len(text)) if text[j] == text[k]) for k in range(len(text))]
    assert earliest(data, starts, group, owner, 8).tolist() == least


def plain_removal(docs, length=50):
    """Look every string up in a table of the first document it starts in."""
    first = {}
    for i, raw in sorted(docs.items()):
        for p in range(len(raw) - length + 1):
            first.setdefault(raw[p : p + length], i)
    out = {}
    for i, raw in docs.items():
        gone = np.zeros(len(raw) + 1, int)
        for p in range(len(raw) - length + 1):
            if first[raw[p : p + length]] < i:
                gone[p] += 1
                gone[min(p + length, len(raw))] -= 1
        mask = np.cumsum(gone)[:-1] > 0
        out[i] = (len(raw), int(mask.sum()), int((np.diff(mask.astype(int), prepend=0) == 1).sum()), bytes(np.frombuffer(raw, np.uint8)[~mask]))
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    line = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    shared = [line(n) for n in (49, 50, 51, 120, 400)]
    out = [None, "", "ab" * 400, "ab" * 300 + "c", "x" * 3000, "y" + "x" * 70, line(49), line(50)]
    for _ in range(80):
        parts = [rng.choice(shared)[rng.randrange(20) :] if rng.random() < 0.4 else line(rng.randrange(120)) for _ in range(rng.randrange(1, 9))]
        out.append("".join(parts))
    out += out[10:14] + [out[20][:300] + "!" + out[20][300:]]
    rng.shuffle(out)
    return out


def test_removal_equals_looking_up_every_string(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {}
    for r in remove_repeats(docs).collect():
        got[r.doc_id] = (r.n_bytes, sum(s.end - s.start for s in r.spans), len(r.spans), bytes(r.kept))
    assert got == plain_removal({i: (t or "").encode() for i, t in enumerate(texts)})


def test_no_task_sorts_all_segments_of_a_common_phrase(spark, texts, monkeypatch):
    def guarded(length, inner=repeated_text._repeated):
        settle = inner(length)

        def checked(table):
            keys = table.column("key").to_pylist()
            assert all(keys.count(k) <= 3 for k in set(keys))
            return settle(table)

        return checked

    monkeypatch.setattr(repeated_text, "MANY", 3)
    monkeypatch.setattr(repeated_text, "_repeated", guarded)
    test_removal_equals_looking_up_every_string(spark, texts)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0

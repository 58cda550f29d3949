import heapq
import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm.conversations import FOLLOW, apply_edits, cheapest_edits, find_edits, report_repairs

#: Also lets the assistant begin, so that a turn may get either role under one name.
EITHER = (("", "sua"), ("s", "u"), ("u", "a"), ("a", "u"))


def brute_force(turns, follow):
    """The least (cost, edits) by searching all edits in order of cost, then name."""
    allowed, heap, done = dict(follow), [(0, "", 0, "")], set()
    while heap:
        cost, audit, i, last = heapq.heappop(heap)
        if i == len(turns) and last in ("", "a"):
            return cost, audit
        if (i, last) in done:
            continue
        done.add((i, last))
        for x in "ua":
            if x in allowed[last]:
                heapq.heappush(heap, (cost + 3, audit + "I", i, x))
        if i < len(turns):
            role, fault = turns[i]
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, last))
            if fault != 1:
                add = 3 * (fault == 2)
                if "suax"[role] in allowed[last]:
                    heapq.heappush(heap, (cost + add, audit + "K", i + 1, "suax"[role]))
                for x in "ua":
                    if x in allowed[last]:
                        heapq.heappush(heap, (cost + add + 3, audit + "R", i + 1, x))


@given(st.lists(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 2)), min_size=1, max_size=9), max_size=6),
       st.sampled_from([FOLLOW, EITHER]), st.sampled_from([3, 7, 1000]))
@settings(max_examples=400, deadline=None)
def test_edits_equal_brute_force(conversations, follow, stretch):
    turns = list(itertools.chain(*conversations))
    role, fault = (np.array([t[k] for t in turns], np.int64) for k in (0, 1))
    first = np.cumsum([0, *map(len, conversations)])
    audits, _, costs = cheapest_edits(role, fault, first, follow, stretch=stretch)
    assert list(zip(costs, audits)) == [brute_force(c, follow) for c in conversations]


def test_one_long_conversation_is_ranked_stretch_by_stretch():
    role = np.tile([1, 2, 2, 1, 0, 3, 1], 3000)
    fault = np.tile([0, 2, 0, 0, 1, 0, 0, 0, 2], 2334)[: len(role)]
    first = np.array([0, len(role)])
    whole, cut = (cheapest_edits(role, fault, first, stretch=s) for s in (1 << 20, 1000))
    assert whole[0] == cut[0] and whole[2] == cut[2]


# Turns made up for the test.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello."),
    (2, 0, "user", "One?"), (2, 0, "user", "One?"), (2, 3, "assistant", "Two, thr"), (2, 4, "user", " \t\n"),
    (3, None, None, "Who?"), (3, 5, "assistant", None),
    (4, 7, "assistant", "Yes."),
]


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string").withColumnRenamed("conv_id", "chat")


def test_faults_and_repaired_turns(spark, turns):
    edits = find_edits(turns, "chat")
    got = {r.chat: tuple(r)[1:9] for r in edits.collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", "sua"),
        2: (2, 1, 1, 1, 1, 11, "KDKD", "u-a-"),
        3: (0, 1, 0, 0, 1, 8, "DD", "--"),
        4: (0, 0, 0, 0, 0, 3, "IK", "ua"),
    }
    rows = apply_edits(turns, edits, "chat").collect()
    assert [(r.turn, r.role, r.text) for r in rows if r.chat == 2] == [(0, "user", "One?"), (1, "assistant", "Two, thr")]
    assert [(r.turn, r.role, r.text) for r in rows if r.chat == 4] == [(0, "user", ""), (1, "assistant", "Yes.")]
    assert not [r for r in rows if r.chat == 3]


def test_conversations_without_turns_are_reported(spark, turns):
    ids = spark.createDataFrame([(1,), (9,), (None,)], "chat long")
    got = {r.chat: r for r in report_repairs(turns, ids, "chat").collect()}
    assert set(got) == {1, 9, None}
    assert got[9].audit == "" and got[9].repaired_sha256.startswith("e3b0c442") and got[9].cost == 0
    assert report_repairs(turns.limit(0), ids.limit(0), "chat").count() == 0

from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.llm.mixture import award_seats, mix, take_words


def plain_targets(sizes, weights, times=3):
    """Share by weight, fix every source above its cap, share the rest again."""
    open_, fixed = set(sizes), {}
    while open_:
        rest = sum(sizes.values()) - sum(fixed.values())
        share = {s: Fraction(rest * weights[s], sum(weights[x] for x in open_)) for s in open_}
        over = {s for s in open_ if share[s] > times * sizes[s]}
        if not over:
            return fixed | share
        fixed |= {s: times * sizes[s] for s in over}
        open_ -= over
    return fixed


@given(st.lists(st.floats(0, 50), min_size=1, max_size=6))
@settings(max_examples=200, deadline=None)
def test_seats_are_the_highest_quotients(demand):
    demand = np.array(demand)
    seats = award_seats(demand, np.full(len(demand), 10_000))
    assert seats.sum() == (round(float(demand.sum())) if demand.any() else 0)
    given_, next_ = demand / np.maximum(2 * seats - 1, 1), demand / (2 * seats + 1)
    if seats.any():
        assert given_[seats > 0].min() >= next_.max() - 1e-9


@pytest.fixture(scope="module")
def docs(spark):
    # Source "tiny" is far too small for its share; "hot" holds most rows.
    rows = [(i, "w " * (i % 700), "hot" if i % 3 else f"s{i % 7}") for i in range(900)]
    rows += [(1000, "one two three", "tiny"), (1001, None, "tiny"), (1002, "a b c", None), (1003, "", "void"), (1004, "w\n" * 20_000, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_mix_meets_its_targets(docs):
    rows = mix(docs).collect()
    assert len(rows) == docs.count()
    sizes, taken = {}, {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        assert 0 <= r.taken <= 3 * r.size
        assert r.taken == r.passes * r.size + sum(s.end - s.start for s in r.spans)
    order = sorted(sizes, key=lambda s: (s is None, s))
    want = plain_targets(sizes, {s: i % 3 + 1 for i, s in enumerate(order)})
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(float(want[r.source]), rel=1e-9)
    for s in sizes:
        assert abs(taken[s] - want[s]) <= max(128, 0.02 * want[s]), s


def test_reruns_agree_whatever_the_partitions(docs):
    assert sorted(map(str, mix(docs).collect())) == sorted(map(str, mix(docs.repartition(7)).collect()))


def test_own_weights_and_empty_table(spark, docs):
    weights = spark.createDataFrame([("hot", 1.0)], "source string, weight double")
    taken = {r[0]: r[1] for r in mix(docs, weights).groupBy("source").agg(F.sum("taken")).collect()}
    assert taken.pop("hot") > 0 and set(taken.values()) == {0}
    assert mix(docs.limit(0)).count() == 0


def test_words_of_a_span_keep_their_spacing(spark):
    df = spark.sql("SELECT ' a b\n\nc  d e' text, array(named_struct('start', 1L, 'end', 3L), named_struct('start', 4L, 'end', 5L)) spans")
    assert df.select(take_words(F.col("text"), F.col("spans"))).first()[0] == "b\n\nc  e"

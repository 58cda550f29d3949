import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.llm.shards import ShardMap, deal_out, edit_map


@given(st.lists(st.integers(0, 50), min_size=200, max_size=300), st.integers(1, 9), st.integers(1, 9))
@settings(max_examples=200, deadline=None)
def test_shards_stay_even_and_few_slots_move(sizes, before, after):
    sizes = np.array(sizes, float)
    old = edit_map(sizes, before)
    for shards, m in ((before, old), (after, edit_map(sizes, after, old))):
        assert m.min() >= 0 and m.max() < shards
        load = np.bincount(m, sizes, shards)
        assert load.max() - load.min() <= 2 * 50
    if after == before:
        assert np.bincount(old != m, sizes)[1:].sum() <= 50 * before


def test_one_more_shard_takes_only_what_it_needs():
    sizes = np.random.default_rng(1).integers(90, 110, 4096).astype(float)
    old = edit_map(sizes, 8)
    new = edit_map(sizes, 9, old)
    assert sizes[old != new].sum() <= sizes.sum() / 9 * 1.02


def test_every_record_has_one_place(spark, scratch):
    rows = [(i, "ß" * (i % 7) if i % 11 else None) for i in range(3000)] + [(None, "no id"), (None, "no id"), (5, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("shard", F.lit("other"))
    got = deal_out(docs, f"{scratch}/map", shards=3).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.size, r.text_crc32) for r in got) == sorted(
        (i is None, i or 0, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    for shard in range(3):
        mine = sorted((r for r in got if r.shard == shard), key=lambda r: r.place)
        assert [r.place for r in mine] == list(range(len(mine)))
        assert [r.virtual_slot for r in mine] == sorted(r.virtual_slot for r in mine)
    load = [sum(r.size for r in got if r.shard == k) for k in range(3)]
    assert max(load) - min(load) <= 20


def test_stored_map_is_edited_not_rewritten(spark, scratch):
    docs = spark.range(4000).selectExpr("id doc_id", "repeat('x', cast(id % 50 as int)) text")
    first = {r.doc_id: r.shard for r in deal_out(docs, f"{scratch}/map", 4).collect()}
    again = {r.doc_id: r.shard for r in deal_out(docs, f"{scratch}/map", 4).collect()}
    assert again == first and ShardMap(spark, f"{scratch}/map").versions.latest_version() == 1
    more = {r.doc_id: r.shard for r in deal_out(docs, f"{scratch}/map", 5).collect()}
    assert ShardMap(spark, f"{scratch}/map").versions.latest_version() == 2
    moved = sum(more[i] != first[i] for i in first)
    assert 0.15 < moved / len(first) < 0.25
    assert deal_out(docs.limit(0), f"{scratch}/empty", 4).count() == 0

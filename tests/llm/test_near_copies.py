import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import near_copies
from strata.llm.near_copies import find_near_copies, tree_pairs
from strata.llm.shared import Scratch


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_components(docs):
    sets = {i: plain_set(t) for i, t in docs}
    name = {i: i for i in sets}

    def top(i):
        while name[i] != i:
            i = name[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((top(a), top(b)))
            name[high] = low
    return {i: (len(sets[i]), top(i)) for i in sets}


def edited(words, rng, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return words


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    quote = [f"quoted{i}" for i in range(60)]
    out = [None, "", " \t\n", "one", "ONE", "one two three four", "one two three four five", "ß É", "ß É", "w " * 40_000]
    for _ in range(12):
        base = [f"w{rng.randrange(10**6)}" for _ in range(rng.choice([8, 40, 150, 400]))]
        out.append(" ".join(base))
        # A chain: each text close to the one before, the ends far apart.
        for _ in range(rng.choice([1, 3, 9])):
            base = edited(base, rng, max(1, len(base) // 60))
            out.append("  ".join(base).title() if rng.random() < 0.3 else " ".join(base))
    out += [" ".join(quote + [f"x{rng.random()}" for _ in range(rng.randrange(60))]) for _ in range(60)]
    rng.shuffle(out)
    return list(enumerate(out + out[:5]))


@pytest.mark.parametrize("frequent", [near_copies.FREQUENT, 1000])
def test_components_equal_comparing_all_pairs(spark, texts, frequent, monkeypatch):
    monkeypatch.setattr(near_copies, "FREQUENT", frequent)
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in find_near_copies(docs).collect()}
    assert got == plain_components(texts)


def test_full_filter_repeats_no_set(spark, texts, monkeypatch):
    # A filter that lets every row through, as one does that many keys have filled.
    monkeypatch.setattr(near_copies, "flag_keys", lambda df, key, bits, name: df.withColumn(name, F.lit(True)))
    seen, store = [], Scratch.store

    def watched(self, df, name):
        kept = store(self, df, name)
        if name == "points" or name.endswith("-sets"):
            seen.append(kept.groupBy("mark").count().where("count > 1").count())
        return kept

    monkeypatch.setattr(Scratch, "store", watched)
    docs = spark.createDataFrame(texts * 3, "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in find_near_copies(docs).collect()}
    assert got == plain_components(texts) and seen and not any(seen)


def test_components_stay_the_same_when_shingles_are_dealt_out_in_blocks(spark, texts, monkeypatch):
    monkeypatch.setattr(near_copies, "PART_ROWS", 5)
    # With every shingle frequent, the quoted passage brings its 60 documents together.
    monkeypatch.setattr(near_copies, "FREQUENT", 1000)
    used, pairs = [], near_copies._block_pairs
    monkeypatch.setattr(near_copies, "_block_pairs", lambda *a: used.append(1) or pairs(*a))
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in find_near_copies(docs).collect()}
    assert got == plain_components(texts) and used


def test_no_two_blocks_hold_a_whole_shingle_and_no_pair_is_lost(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "PART_ROWS", 20)
    rng = random.Random(4)
    sets = {m: (rng.choice([1, 1, 1, 2, m]), rng.randrange(50, 150)) for m in range(10, 310)}
    rows = spark.createDataFrame([(key, m, root) for key in (1, 2) for m, (root, _) in sets.items()], "key long, mark long, root long")
    sizes = spark.createDataFrame([(m, n) for m, (_, n) in sets.items()], "mark long, n long")
    blocks = near_copies._in_blocks(rows, sizes).checkpoint()
    units = {}
    for r in near_copies._block_pairs(blocks, 0.75).collect():
        units.setdefault((r.key, r.left, r.right), []).append((r.mark, r.side))
    assert max(map(len, units.values())) <= 40
    met = [
        (key, *sorted((a, b)))
        for (key, left, right), members in units.items()
        for (a, s), (b, t) in itertools.combinations(members, 2)
        if left == right or s != t
    ]
    assert len(met) == len(set(met))
    linked = {
        (key, a, b)
        for key in (1, 2)
        for a, b in itertools.combinations(sorted(sets), 2)
        if sets[a][0] != sets[b][0] and min(sets[a][1], sets[b][1]) >= 0.75 * max(sets[a][1], sets[b][1])
    }
    assert linked <= set(met)


def test_tree_finds_every_pair_the_bound_allows():
    rng = np.random.default_rng(3)
    counts = rng.poisson(2, (300, 16)).astype("<u4")
    counts[150:] = counts[:150] + rng.poisson(0.1, (150, 16))
    sizes = counts.sum(axis=1).astype(np.int64)
    want = {
        (i, j)
        for i, j in itertools.combinations(range(300), 2)
        if np.minimum(counts[i], counts[j]).sum() >= near_copies._needed(sizes[i], sizes[j], 0.75)
    }
    assert len(want) >= 100
    for parts in (np.arange(300), np.arange(300) % 7, np.maximum(np.arange(300), 200)):
        found = zip(*map(np.ndarray.tolist, tree_pairs(counts, sizes, parts, 0.75)))
        assert {tuple(sorted(p)) for p in found} == {(i, j) for i, j in want if parts[i] != parts[j]}
        sides = np.arange(300) // 100 % 2
        found = zip(*map(np.ndarray.tolist, tree_pairs(counts, sizes, parts, 0.75, sides)))
        assert {tuple(sorted(p)) for p in found} == {(i, j) for i, j in want if parts[i] != parts[j] and sides[i] != sides[j]}


def test_empty_table(spark):
    assert find_near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0

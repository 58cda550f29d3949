"""Near-duplicate documents: a similarity join on sets of word shingles.

Two documents link when their shingle sets have a Jaccard similarity of at
least ``threshold``. The join works in narrowing steps, each of them exact:

1. Equal sets form one class, and only classes are compared.
2. Linked sets must share one of their few first shingles in any fixed order
   of all shingles. The order puts frequent shingles last, so passages that
   many documents quote bring few of them together.
3. Shingles are hashed into groups, and a set's group counts are a point. The
   summed minima of two points' coordinates bound the overlap of their sets.
   An R-tree over the points of one shingle skips whole boxes by that bound.
4. Pairs that remain are compared shingle by shingle.

Steps 3 and 4 first compare every class with one hub of its shingle, then with
one partner that the tree allows. Most groups of copies are one component after
that, so that few pairs between different components are left to compare.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.arrow import slices
from strata.llm.repeats import SLICE, in_bitmap, repeated_hashes
from strata.llm.shared import Scratch, flag_keys, key_filter
from strata.llm.shingles import mixed, shingle_sets

#: Groups of shingles: so many that texts which share no more than the threshold asks for rarely seem to share more.
GROUPS, FANOUT = 2048, 16
BLOCKS = ("left", "right", "side")
#: Rows that one task compares through trees. The sets of a shingle that has more are dealt out in blocks of this size.
PART_ROWS = 10_000
#: Shingles in at least this many documents are ordered last. Only hashes in the first ``EARLY`` part
#: of their range are counted: the first quarter of a set's shingles rarely reaches further.
FREQUENT, EARLY = 4, 0.45


def _mark(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _early(data: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """The shingles with small hashes, from which a set's first ones come."""
    return [s[: np.searchsorted(s, np.uint64(EARLY * 2**64))] for s in shingle_sets(data, at)]


def _index(docs: DataFrame, last: np.ndarray, threshold: float) -> DataFrame:
    """Per row: id, set size ``n``, ``mark`` of the set, and its first shingles (once per set and task)."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            sizes, marks, keys = [], [], []
            for _, data, at in slices(batch.column(1), SLICE):
                for s in shingle_sets(data, at):
                    mark = _mark(s) if len(s) else None
                    sizes.append(len(s))
                    marks.append(mark)
                    if mark is None or mark in seen:
                        keys.append(s[:0])
                        continue
                    seen.add(mark)
                    put_last = in_bitmap(last, s)
                    keep = len(s) - math.ceil(threshold * len(s) - 1e-9) + 1
                    keys.append(np.concatenate([s[~put_last], s[put_last]])[:keep])
            ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            flat = np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64)
            columns = [pa.array(sizes, pa.int64()), pa.array(marks, pa.int64()), pa.ListArray.from_arrays(ends, flat)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n", "mark", "keys"])

    return docs.mapInArrow(index, f"id {docs.schema[0].dataType.simpleString()}, n long, mark long, keys array<long>")


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (key, mark) rows sorted by both, those of keys with several marks, with the key's first mark as hub.

    A hash of all its marks replaces the key: a quoted passage brings the same
    sets together under many shingles, which then are one.
    """

    def several(rows: np.ndarray) -> pa.RecordBatch:
        rows = rows[:, np.append(True, (rows[:, 1:] != rows[:, :-1]).any(axis=0))[: rows.shape[1]]]
        first = np.flatnonzero(np.append(True, rows[0, 1:] != rows[0, :-1])[: rows.shape[1]])
        length = np.diff(np.append(first, rows.shape[1]))
        members = np.add.reduceat(mixed(rows[1].view(np.uint64)), first) if len(first) else np.zeros(0, np.uint64)
        new = np.zeros(len(first), bool)
        new[np.unique(members, return_index=True)[1]] = True
        keep = np.repeat(new & (length > 1), length)
        columns = (np.repeat(members.view(np.int64), length), rows[1], np.repeat(rows[1, first], length))
        return pa.RecordBatch.from_arrays([pa.array(c[keep]) for c in columns], ["key", "mark", "hub"])

    held = np.zeros((2, 0), np.int64)
    for batch in batches:
        held = np.concatenate([held, np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])], axis=1)
        # The last key may go on in the next batch.
        done = int(np.searchsorted(held[0], held[0, -1])) if held.shape[1] else 0
        yield several(held[:, :done])
        held = held[:, done:]
    yield several(held)


def _sets(counted: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Mark, size and either group counts or shingles of each text's set."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s for _, data, at in slices(batch.column(0), SLICE) for s in shingle_sets(data, at) if len(s)]
            if counted:
                groups = ((s % np.uint64(GROUPS)).astype(np.int64) for s in found)
                counts = (np.bincount(g, minlength=GROUPS) for g in groups)
                held = [c.astype(np.min_scalar_type(c.max()).newbyteorder("<")).tobytes() for c in counts]
            else:
                held = [s.tobytes() for s in found]
            columns = [pa.array(map(_mark, found), pa.int64()), pa.array(map(len, found), pa.int64()), pa.array(held, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["mark", "n", "held"])

    return sets


def _points(held: Iterable[bytes]) -> np.ndarray:
    """Group counts as rows of a matrix. Each was written in as few bytes a count as its greatest one needs."""
    held = list(held)
    widths = {len(h) // GROUPS for h in held}
    if len(widths) == 1:
        return np.frombuffer(b"".join(held), f"<u{widths.pop()}").reshape(-1, GROUPS)
    return np.array([np.frombuffer(h, f"<u{len(h) // GROUPS}") for h in held], f"<u{max(widths, default=1)}").reshape(-1, GROUPS)


def _needed(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """The least overlap with which sets of ``a`` and ``b`` shingles reach the threshold."""
    return np.maximum(threshold / (1 + threshold) * (a + b), threshold * np.maximum(a, b)) - 1e-6


def tree_pairs(
    counts: np.ndarray, sizes: np.ndarray, parts: np.ndarray, threshold: float, sides: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of points whose summed coordinate minima allow the threshold, found through an R-tree.

    Points of one of the ``parts`` need no pairs among themselves. They are
    sorted by part, if it has several, and size, and packed ``FANOUT`` to a box.
    A box keeps the greatest count of each group and the range of its sizes and
    parts. Pairs of boxes are opened from the root down while their bound allows
    a pair, so a large part costs only its comparison with the others. With
    ``sides``, only pairs of points on different sides are wanted.
    """
    _, part, members = np.unique(parts, return_inverse=True, return_counts=True)
    side = np.zeros(len(sizes), np.int64) if sides is None else sides
    order = np.lexsort((counts[:, 0], sizes, np.where(members[part] > 1, part, -1), side))
    levels = [(counts[order], *(x[order] for x in (sizes, sizes, part, part, side, side)))]
    while len(levels[-1][0]) > 1:
        cut = np.arange(0, len(levels[-1][0]), FANOUT)
        folds = (np.maximum, *(np.minimum, np.maximum) * 3)
        levels.append(tuple(fold.reduceat(x, cut) for fold, x in zip(folds, levels[-1], strict=True)))
    left = right = np.zeros(min(1, len(order)), np.int64)
    for depth, (high, least, most, first, last, low_side, high_side) in enumerate(reversed(levels)):
        if depth:
            child = np.arange(FANOUT)
            left, right = (left[:, None, None] * FANOUT + child[:, None], right[:, None, None] * FANOUT + child)
            left, right = (x.ravel() for x in np.broadcast_arrays(left, right))
        inside = (left <= right) & (right < len(high))
        left, right = left[inside], right[inside]
        apart = np.minimum(first[left], first[right]) < np.maximum(last[left], last[right])
        if sides is not None:
            apart &= np.minimum(low_side[left], low_side[right]) < np.maximum(high_side[left], high_side[right])
        left, right = left[apart], right[apart]
        # The greatest size on one side is never smaller than what the other side must overlap.
        near = np.minimum(most[left], most[right]) >= threshold * np.maximum(least[left], least[right]) - 1e-6
        left, right = left[near], right[near]
        keep = np.zeros(len(left), bool)
        for at in range(0, len(left), 4096):
            i, j = left[at : at + 4096], right[at : at + 4096]
            keep[at : at + 4096] = np.minimum(high[i], high[j]).sum(axis=1) >= _needed(least[i], least[j], threshold)
        left, right = left[keep], right[keep]
    return order[left], order[right]


def components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """(mark, root) for every mark in ``links`` (a, b): root is the smallest mark it is connected with.

    Every mark takes the smallest root among its neighbours, then its root's
    root, until nothing changes.
    """
    both = links.select("a", "b").union(links.select(F.col("b"), F.col("a")))
    both = scratch.store(both.distinct(), f"{name}-edges")
    roots = scratch.store(both.groupBy(F.col("a").alias("mark")).agg(F.least(F.col("a"), F.min("b")).alias("root")), f"{name}-0")
    turn = 0
    while True:
        turn += 1
        of = roots.select(F.col("mark").alias("b"), F.col("root").alias("_near"))
        lower = both.join(of, "b").groupBy(F.col("a").alias("mark")).agg(F.min("_near").alias("_near"))
        step = roots.join(lower, "mark").select("mark", "root", F.least("root", "_near").alias("_next"))
        jump = roots.select(F.col("mark").alias("_next"), F.col("root").alias("_far"))
        step = step.join(jump, "_next").select("mark", F.least("_next", "_far").alias("_next"), F.col("root").alias("_was"))
        step = scratch.store(step, f"{name}-{turn}")
        scratch.drop(f"{name}-{turn - 1}")
        roots = step.select("mark", F.col("_next").alias("root"))
        if step.where("_next != _was").isEmpty():
            return roots


def find_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.75) -> DataFrame:
    """Per row of ``docs``: the id, ``n_shingles`` and ``component_id``.

    A component holds all documents reachable over links of at least
    ``threshold``, and is named by its smallest id. A text without words links
    with nothing and is its own component; so is a null text. Sets are told
    apart by 64-bit hashes of their shingles.
    """
    scratch = Scratch(docs.sparkSession, "near-copies")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    late = repeated_hashes(docs.select("text"), _early, FREQUENT)
    keyed = scratch.store(_index(docs, late, threshold), "keyed")
    postings = keyed.select(F.explode("keys").alias("key"), "mark").repartition("key").sortWithinPartitions("key", "mark")
    shared = scratch.store(postings.mapInArrow(_shared, "key long, mark long, hub long").distinct(), "shared")
    indexed = scratch.store(keyed.drop("keys"), "indexed")
    scratch.drop("keyed")

    # Texts are read again where they are needed, one row of each set, picked by a filter of fixed size.
    # Rows that slip through the filter repeat a set, so one of each is kept before anything is joined with it.
    first_ids = indexed.where("mark is not null").groupBy("mark").agg(F.min("id").alias("id"), F.min("n").alias("n"))
    first_ids = scratch.store(first_ids, "ids")

    def read(marks: DataFrame, counted: bool) -> DataFrame:
        ids = first_ids.join(marks.distinct(), "mark")
        rows = flag_keys(docs, F.col("id"), key_filter(ids, F.col("id")), "_read").where("_read").select("text")
        return rows.mapInArrow(_sets(counted), "mark long, n long, held binary").dropDuplicates(["mark"])

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        marks = pairs.select(F.explode(F.array("a", "b")).alias("mark"))
        return scratch.store(_verified(pairs, scratch.store(read(marks, False), f"{name}-sets"), threshold), name)

    points = scratch.store(read(shared.select("mark"), True), "points")
    hubs = shared.where("mark != hub").select(F.col("hub").alias("a"), F.col("mark").alias("b")).distinct()
    first = verified(scratch.store(_bounded(hubs, points, threshold), "near-hubs"), "hub-links")
    scratch.drop("hub-links-sets")
    links, compared, roots = first, hubs, components(first, scratch, "hubs")

    # What is still apart after that is compared within each shingle, through its tree. Copies whose hub is no
    # copy of theirs would all pair up there, so each set meets one partner before all that are left do.
    # The hubs themselves have been compared with all sets of their shingle.
    for name, every in (("partners", False), ("rest", True)):
        rooted = shared.where("mark != hub").select("key", "mark").join(roots, "mark", "left")
        rooted = rooted.withColumn("root", F.coalesce("root", "mark"))
        split = rooted.groupBy("key").agg(F.min("root").alias("_low"), F.max("root").alias("_high"), F.count("*").alias("_rows"))
        rest = scratch.store(rooted.join(split.where("_low < _high").select("key", "_rows"), "key"), name)
        units = rest.where(F.col("_rows") <= PART_ROWS).select("key", "mark", "root", *(F.lit(0).cast("long").alias(c) for c in BLOCKS))
        many = rest.where(F.col("_rows") > PART_ROWS).drop("_rows")
        if not many.isEmpty():
            blocks = scratch.store(_in_blocks(many, first_ids.select("mark", "n")), f"{name}-blocks")
            units = units.unionByName(_block_pairs(blocks, threshold))
        parts = F.lit(units.count() // PART_ROWS + 1)
        rest = units.join(points, "mark").groupBy(F.pmod(F.xxhash64("key", "left", "right"), parts))
        pairs = rest.applyInPandas(_tree_join(threshold, every), "a long, b long").distinct()
        pairs = scratch.store(pairs.join(compared, ["a", "b"], "left_anti"), f"near-{name}")
        links, compared = links.union(verified(pairs, f"{name}-links")), compared.union(pairs)
        scratch.drop(name, f"{name}-links-sets")
        roots = components(links, scratch, f"{name}-components")

    member = indexed.join(roots, "mark", "left").withColumn("root", F.coalesce("root", "mark"))
    names = scratch.store(member.where("root is not null").groupBy("root").agg(F.min("id").alias("_name")), "names")
    named = member.join(names, "root", "left")
    return named.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("_name", "id").alias("component_id"))


def _in_blocks(rows: DataFrame, sizes: DataFrame) -> DataFrame:
    """(key, mark, root) rows with set size ``n`` and ``block``: at most ``PART_ROWS`` rows of a key share one.

    Blocks follow the order of large components, then of sizes, so that most
    pairs of blocks can't hold a link. No task needs all rows of a key. Store
    the result before use: another run may cut other blocks.
    """
    large = rows.groupBy("key", "root").count().where(F.col("count") > PART_ROWS).select("key", "root", F.col("root").alias("_large"))
    order = ["key", "_large", "n", "mark"]
    rows = rows.join(sizes, "mark").join(large, ["key", "root"], "left").repartitionByRange(*order).sortWithinPartitions(*order)
    return rows.select("key", "mark", "root", "n", F.expr(f"monotonically_increasing_id() div {PART_ROWS}").alias("block"))


def _block_pairs(blocks: DataFrame, threshold: float) -> DataFrame:
    """The rows of every two blocks of one key that may hold a link, each block with itself included.

    ``left`` and ``right`` name the two blocks, and ``side`` is the block a row comes from.
    """
    ends = [f(c).alias(f"{name}_{c}") for c in ("n", "root") for f, name in ((F.min, "low"), (F.max, "high"))]
    ranges = blocks.groupBy("key", "block").agg(*ends)
    one, two = ranges.alias("one"), ranges.alias("two")
    apart = F.least("one.low_root", "two.low_root") < F.greatest("one.high_root", "two.high_root")
    near = F.least("one.high_n", "two.high_n") >= threshold * F.greatest("one.low_n", "two.low_n") - 1e-6
    pairs = one.join(two, (F.col("one.key") == F.col("two.key")) & (F.col("one.block") <= F.col("two.block")) & apart & near)
    pairs = pairs.select("one.key", F.col("one.block").alias("left"), F.col("two.block").alias("right"))
    sides = pairs.withColumn("side", F.explode(F.array_distinct(F.array("left", "right"))))
    return blocks.withColumnRenamed("block", "side").join(sides, ["key", "side"]).select("key", "mark", "root", *BLOCKS)


def _bounded(pairs: DataFrame, points: DataFrame, threshold: float) -> DataFrame:
    """Those of the (a, b) pairs that their group counts allow to reach the threshold."""

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, m = batch.column("_n").to_numpy(), batch.column("_m").to_numpy()
            p, q = (_points(batch.column(c).to_pylist()) for c in ("_p", "_q"))
            yield batch.select(["a", "b"]).filter(pa.array(np.minimum(p, q).sum(axis=1) >= _needed(n, m, threshold)))

    left = points.select(F.col("mark").alias("a"), F.col("n").alias("_n"), F.col("held").alias("_p"))
    right = points.select(F.col("mark").alias("b"), F.col("n").alias("_m"), F.col("held").alias("_q"))
    near = F.least("_n", "_m") >= threshold * F.greatest("_n", "_m") - 1e-6
    return pairs.join(left, "a").join(right, "b").where(near).mapInArrow(bound, "a long, b long")


def _verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Those of the (a, b) pairs whose shingle sets do reach the threshold."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for p, q in zip(batch.column("_p"), batch.column("_q"), strict=True):
                p, q = np.frombuffer(p.as_py(), np.uint64), np.frombuffer(q.as_py(), np.uint64)
                both = len(np.intersect1d(p, q, assume_unique=True))
                keep.append(both >= threshold * (len(p) + len(q) - both) - 1e-9)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("mark").alias("a"), F.col("held").alias("_p"))
    right = sets.select(F.col("mark").alias("b"), F.col("held").alias("_q"))
    return pairs.join(left, "a").join(right, "b").mapInArrow(compare, "a long, b long")


def _tree_join(threshold: float, every: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Candidate pairs among the sets that share one shingle but aren't in one component yet.

    Without ``every``, each set comes with the first of its candidates only,
    or the first in each pair of blocks.
    """

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["key", "left", "right", "mark"])
        counts = _points(rows["held"])
        size, root, mark, side = (rows[c].to_numpy() for c in ("n", "root", "mark", "side"))
        unit = rows[["key", "left", "right"]].to_numpy()
        found = [np.zeros((0, 2), np.int64)]
        for at in np.split(np.arange(len(rows)), np.flatnonzero((unit[1:] != unit[:-1]).any(axis=1)) + 1):
            two = unit[at[0], 1] != unit[at[0], 2]
            i, j = tree_pairs(counts[at], size[at], root[at], threshold, side[at] if two else None)
            i, j = at[np.minimum(i, j)], at[np.maximum(i, j)]
            if not every:
                order = np.lexsort((i, j))
                j, first = np.unique(j[order], return_index=True)
                i = i[order][first]
            found.append(np.stack([mark[i], mark[j]], axis=1))
        # Copies meet under many shingles of one task.
        return pd.DataFrame(np.unique(np.concatenate(found), axis=0), columns=["a", "b"])

    return join


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.75) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest id."""
    found = Scratch(docs.sparkSession, "near-copies").store(find_near_copies(docs, id_col, text_col, threshold), "found")
    gone = found.where(~F.col("component_id").eqNullSafe(F.col(id_col))).select(id_col)
    flagged = flag_keys(docs, F.col(id_col), key_filter(gone, F.col(id_col)), "_maybe")
    doubtful = flagged.where("_maybe").join(gone.distinct(), id_col, "left_anti")
    return flagged.where("not _maybe").select(*docs.columns).unionByName(doubtful.select(*docs.columns))

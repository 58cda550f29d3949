"""Removing long repeated strings: a suffix sort over the places where texts repeat.

A byte goes when a string of ``length`` bytes covering it also starts in an
earlier document. Every such string is filed under its smallest hashed k-gram,
so equal strings always meet, and neighbouring strings with one k-gram form a
segment. Segments whose k-gram occurs in one document only are done. The
others are brought together by k-gram: equal segments are settled at once, and
the strings of segments that differ are suffix-sorted. The sort compares two
suffixes through prefix hashes: a binary search finds how far they agree, the
next byte decides. Neighbours found equal are compared byte by byte.
Where a k-gram has very many segments, one of each is kept and filed again
under longer k-grams, until few differing segments share one.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.arrow import slices
from strata.llm.repeats import SLICE, in_bitmap, repeated_hashes
from strata.llm.shared import Scratch, flag_keys, key_filter
from strata.llm.shingles import mixed, prefix_hashes

GRAM = 20
#: A k-gram with more segments than this is lengthened before their strings are sorted.
MANY = 1000
SEGMENT = "key long, id long, start long, end long, part binary"


def _filed(data: np.ndarray, length: int, gram: int = GRAM) -> np.ndarray:
    """For the string of ``length`` bytes from each position on, the smallest hash of its k-grams."""
    if len(data) < length:
        return np.zeros(0, np.uint64)
    sums, down = prefix_hashes(data)
    low = mixed((sums[gram:] - sums[:-gram]) * down[: len(data) - gram + 1])
    width, want = 1, length - gram + 1
    while width * 2 <= want:
        low, width = np.minimum(low[:-width], low[width:]), width * 2
    if want > width:
        low = np.minimum(low[: width - want], low[want - width :])
    # The smallest of many hashes is small; mixing spreads them over the whole range again.
    return mixed(low)


def _grams(length: int) -> Callable[[np.ndarray, np.ndarray], list[np.ndarray]]:
    def grams(data: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
        filed = _filed(data, length)
        return [np.unique(filed[a : max(a, b - length + 1)]) for a, b in zip(at[:-1], at[1:], strict=True)]

    return grams


def _segments(length: int, gram: int = GRAM, shared: np.ndarray | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Segments of (id, text, start) rows, of ``shared`` k-grams only if given: key, id, start, end, bytes.

    ``start`` is the text's own place in its document. A segment that an
    earlier document of the batch has, too, comes without its bytes: it is
    repeated as a whole. Such segments that touch come as one.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(pa.compute.sort_indices(batch.column(0)))
            ids, bases, seen = batch.column(0).to_numpy(), batch.column(2).to_numpy(), {}
            out: tuple[list, ...] = ([], [], [], [], [])
            for row, data, at in slices(batch.column(1), SLICE):
                filed, raw = _filed(data, length, gram), data.tobytes()
                for i, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist(), strict=True), row):
                    keys = filed[a : max(a, b - length + 1)]
                    if not len(keys):
                        continue
                    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
                    last = np.append(first[1:], len(keys)) + length - 1
                    hit = slice(None) if shared is None else in_bitmap(shared, keys[first])
                    owner, base = int(ids[i]), int(bases[i])
                    for key, s, e in zip(keys[first[hit]].view(np.int64).tolist(), first[hit].tolist(), last[hit].tolist()):
                        part = raw[a + s : a + e]
                        whole = seen.setdefault(part, owner) < owner
                        s, e = base + s, base + e
                        if whole and out[4] and out[4][-1] is None and out[1][-1] == owner and out[2][-1] <= s <= out[3][-1]:
                            out[3][-1] = max(out[3][-1], e)
                            continue
                        for column, value in zip(out, (key, owner, s, e, None if whole else part)):
                            column.append(value)
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, kinds)], ["key", "id", "start", "end", "part"])

    return cut


def agreement(sums: np.ndarray, down: np.ndarray, i: np.ndarray, j: np.ndarray, length: int) -> np.ndarray:
    """How many of the next ``length`` bytes from ``i`` and from ``j`` on agree, by binary search over prefix hashes."""
    agreed = np.full(len(i), length)
    # Most suffixes of a passage that many texts quote agree in full, which one comparison tells.
    open_ = np.flatnonzero((sums[i + length] - sums[i]) * down[i] != (sums[j + length] - sums[j]) * down[j])
    i, j = i[open_], j[open_]
    low, high = np.zeros(len(i), np.int64), np.full(len(i), length - 1)
    for _ in range(length.bit_length()):
        mid = (low + high + 1) >> 1
        same = (sums[i + mid] - sums[i]) * down[i] == (sums[j + mid] - sums[j]) * down[j]
        low, high = np.where(same, mid, low), np.where(same, high, np.maximum(mid - 1, low))
    agreed[open_] = low
    return agreed


def suffix_sort(data: np.ndarray, starts: np.ndarray, group: np.ndarray, length: int, salt: int = 0) -> np.ndarray:
    """Order of ``starts`` by group, then by the ``length`` bytes from there on; ``group`` must be sorted.

    Suffixes are dealt out by group and first bytes, and all that then still
    tie are merge-sorted at once: each suffix finds its place in the
    neighbouring run by binary search.
    """
    sums, down = prefix_hashes(data, salt)
    head = np.zeros(len(starts), np.uint64)
    for k in range(min(8, length)):
        head = head << np.uint64(8) | data[starts + k]
    order, width = np.lexsort((head, group)), 1
    new = np.append(True, (np.diff(group[order]) != 0) | (np.diff(head[order]) != 0))[: len(order)]
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, len(order)))
    first, size = np.repeat(first, size), np.repeat(size, size)
    while (active := np.flatnonzero(size > width)).size:
        base = first[active]
        run = (active - base) // width
        own = base + run * width
        other = base + (run ^ 1) * width
        stop = np.minimum(other + width, base + size[active])
        other = np.minimum(other, stop)
        low, high, right = other.copy(), stop.copy(), run % 2 == 1
        mine = starts[order[active]]
        while (open_ := np.flatnonzero(low < high)).size:
            mid = (low[open_] + high[open_]) >> 1
            i, j = starts[order[mid]], mine[open_]
            same = agreement(sums, down, i, j, length)
            equal, at = same == length, np.minimum(same, length - 1)
            # Among equal suffixes those of the left run come first.
            before = np.where(equal, right[open_], data[i + at] < data[j + at])
            low[open_], high[open_] = np.where(before, mid + 1, low[open_]), np.where(before, high[open_], mid)
        place = np.minimum(own, other) + (active - own) + (low - other)
        order[place] = order[active]
        width *= 2
    return order


def earliest(data: np.ndarray, starts: np.ndarray, group: np.ndarray, owner: np.ndarray, length: int) -> np.ndarray:
    """For each start, the smallest owner of a start in its group with the same ``length`` bytes."""
    window = np.arange(length)
    for salt in range(8):
        order = suffix_sort(data, starts, group, length, salt)
        i, j = starts[order[:-1]], starts[order[1:]]
        sums, down = prefix_hashes(data, salt)
        same = (group[order[:-1]] == group[order[1:]]) & (agreement(sums, down, i, j, length) == length)
        pairs = np.flatnonzero(same)
        if all((data[i[p][:, None] + window] == data[j[p][:, None] + window]).all() for p in np.array_split(pairs, len(pairs) // 4096 + 1)):
            break
        # Two different strings have one hash: sort again with other hashes.
    else:
        raise ArithmeticError("strings could not be told apart by their hashes")
    runs = np.flatnonzero(np.append(True, ~same)[: len(order)])
    least = np.minimum.reduceat(owner[order], runs) if len(runs) else owner
    out = np.empty(len(order), owner.dtype)
    out[order] = np.repeat(least, np.diff(np.append(runs, len(order))))
    return out


def _repeated(length: int) -> Callable[[pa.Table], pa.Table]:
    """Repeated stretches (id, start, end) of the segments of some k-grams."""

    def settle(table: pa.Table) -> pa.Table:
        table = table.sort_by([("key", "ascending"), ("id", "ascending")])
        key, owner, start, end = (table.column(c).to_numpy() for c in ("key", "id", "start", "end"))
        codes = table.column("part").combine_chunks().dictionary_encode()
        code, parts = codes.indices.to_numpy(), codes.dictionary
        # Rows are in order of key and id, and equal segments have one key: the first row is the earliest.
        _, rep = np.unique(code, return_index=True)
        later = owner > owner[rep[code]] if len(code) else np.zeros(0, bool)
        found = [np.stack([owner[later], start[later], end[later]])]

        # What is left are differing segments of one k-gram.
        _, of_key, many = np.unique(key[rep], return_inverse=True, return_counts=True)
        rep = rep[many[of_key] > 1]
        if len(rep):
            texts = [parts[int(c)].as_py() for c in code[rep]]
            data = np.frombuffer(b"".join(texts), np.uint8)
            sizes = np.array([len(t) for t in texts])
            strings = sizes - length + 1
            first = np.cumsum(strings) - strings
            starts = np.arange(strings.sum()) + np.repeat(np.cumsum(sizes) - sizes - first, strings)
            owners = np.repeat(owner[rep], strings)
            again = earliest(data, starts, np.repeat(key[rep], strings), owners, length) < owners
            # Every row of the earliest document with this segment has the same repeats in it.
            slot = np.full(len(parts), -1)
            slot[code[rep]] = np.arange(len(rep))
            rows = np.flatnonzero(~later & (slot[code] >= 0))
            for r in rows:
                k = slot[code[r]]
                hit = np.flatnonzero(again[first[k] : first[k] + strings[k]])
                if len(hit):
                    cut = np.flatnonzero(np.diff(hit) > 1)
                    a, b = hit[np.append(0, cut + 1)], hit[np.append(cut, len(hit) - 1)]
                    found.append(np.stack([np.full(len(a), owner[r]), start[r] + a, start[r] + b + length]))
        columns = np.concatenate(found, axis=1)
        return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(("id", "start", "end"), columns, strict=True)})

    return settle


def _stretches(segments: DataFrame, scratch: Scratch, length: int, parts: int) -> DataFrame:
    """All repeated stretches (id, start, end) of the segments; few segments of one k-gram meet in a task."""
    place, gram, found = ["id", "start", "end"], GRAM, []
    while True:
        found.append(segments.where("part is null").select(place))
        many = segments.where("part is not null")
        if gram < length:
            common = scratch.store(many.groupBy("key").count().where(F.col("count") > MANY).select("key"), f"common-{gram}")
            # All segments of a k-gram go the same way, also those that slip through the filter.
            flagged = flag_keys(many, F.col("key"), key_filter(common, F.col("key")), "_many")
            few, many = flagged.where("not _many").drop("_many"), flagged.where("_many")
            found.append(few.groupBy(F.pmod(F.xxhash64("key"), F.lit(parts))).applyInArrow(_repeated(length), "id long, start long, end long"))
            if common.isEmpty():
                break
        # Equal segments are settled as a whole. Only the earliest document's can differ from all before it.
        first = many.groupBy("part").agg(F.min("id").alias("_first"))
        settled = scratch.store(many.join(first, "part").select(*place, "part", "_first"), f"settled-{gram}")
        found.append(settled.where("id > _first").select(place))
        if gram == length:
            break
        gram = length if length - gram < 8 else (gram + length + 1) // 2
        longer = settled.where("id = _first").select("id", "part", "start").mapInArrow(_segments(length, gram), SEGMENT)
        segments = scratch.store(longer, f"segments-{gram}")
    return functools.reduce(DataFrame.union, found)


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the repeated stretches of (id, text, stretches) rows and cut them out."""
    for batch in batches:
        out: tuple[list, ...] = ([], [], [])
        for text, stretches in zip(batch.column(1), batch.column(2), strict=True):
            raw, spans = text.as_py().encode(), []
            for s in sorted((x["start"], x["end"]) for x in stretches.as_py()):
                if spans and s[0] <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], s[1])
                else:
                    spans.append(list(s))
            edges = [0, *(e for s in spans for e in s), len(raw)]
            for column, value in zip(out, (len(raw), [dict(zip(("start", "end"), s)) for s in spans], b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))):
                column.append(value)
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(out, (pa.int64(), span, pa.binary())))], ["id", "n_bytes", "spans", "kept"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """Per row of ``docs``: the id, ``n_bytes``, removed ``spans`` (start and end byte) and the bytes ``kept``.

    Removed is each byte covered by a string of ``length`` bytes (at least 20)
    that also starts in a row with a smaller id; strings are judged on the
    input. Ids are integers and not null. A null text is empty. Cuts may fall
    inside a character, so ``kept`` is binary.
    """
    scratch = Scratch(docs.sparkSession, "repeats")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    shared = repeated_hashes(docs.select("text"), _grams(length), 2, bits=27)
    placed = docs.withColumn("start", F.lit(0).cast("long"))
    segments = scratch.store(placed.mapInArrow(_segments(length, shared=shared), SEGMENT), "segments")
    stretches = scratch.store(_stretches(segments, scratch, length, docs.count() // 1000 + 1), "stretches")
    scratch.drop("segments")
    cuts = stretches.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("stretches"))

    flagged = flag_keys(docs, F.col("id"), key_filter(stretches, F.col("id")), "_cut")
    schema = "id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    untouched = F.array().cast("array<struct<start: long, end: long>>")
    whole = [F.octet_length("text").cast("long").alias("n_bytes"), untouched.alias("spans"), F.encode("text", "UTF-8").alias("kept")]
    cut = flagged.where("_cut").join(cuts, "id", "left").select("id", "text", F.coalesce("stretches", untouched).alias("s"))
    out = flagged.where("not _cut").select("id", *whole).unionByName(cut.mapInArrow(_kept, schema))
    return out.withColumnRenamed("id", id_col)

"""Packing documents into training sequences of a fixed token length.

Documents are tokenised and only those longer than a sequence are cut. The
pieces are then packed partition by partition with best-fit decreasing.
Dual feasible functions give a lower bound on the sequences a partition
needs: one that meets its bound is proven optimal and final. The others keep
their full sequences, exchange the rest of their pieces and pack again.
"""

from __future__ import annotations

import functools
import json
import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.shared import Scratch

#: Splits text before byte-pair merging, as the vocabulary was trained.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_ID = 2
ROUNDS = 4


@functools.lru_cache(maxsize=4)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a ``tokenizers`` JSON file; its special tokens count in text, too.

    The same ids as the ``tokenizers`` library gives, several times faster.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    # The file writes each byte as one printable character: itself where printable, else from U+0100 on.
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    char = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - plain))}
    ranks = {bytes(char[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def cut_pieces(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 1024,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenise every text, end it with token 2, and cut what is longer than ``capacity``.

    Returns the id, ``piece`` (from 0), ``start`` (tokens before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers) and,
    if asked for, ``ids``. All pieces but a text's first are full. A null text
    is empty: one piece with the end token alone. ``tokenizer`` is a file every
    executor can open.
    """
    names = ["piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    kinds = ["int", "long", "long", "long"] + ["array<int>"] * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoding(tokenizer).encode_to_numpy
        for batch in batches:
            rows: list[tuple] = []
            for i, text in enumerate(batch.column(1)):
                ids = np.append(encode(text.as_py() or "", allowed_special="all"), END_ID).astype("<u4")
                first = (len(ids) - 1) % capacity + 1
                for k, start in enumerate([0, *range(first, len(ids), capacity)]):
                    part = ids[start : start + capacity] if k else ids[:first]
                    rows.append((i, k, start, len(part), zlib.crc32(part.tobytes()), part.astype(np.int32)))
            i, *columns = zip(*rows, strict=True) if rows else [()] * 6
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            if with_ids:
                arrays.append(pa.array(columns[4], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(i, pa.int64())), *arrays], [id_col, *names])

    narrow = docs.select(id_col, text_col)
    schema = ", ".join([f"`{id_col}` {narrow.schema[0].dataType.simpleString()}", *map(" ".join, zip(names, kinds))])
    return narrow.mapInArrow(cut, schema)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item: longest first, each into the fullest bin that still holds it."""
    order = np.argsort(-lengths, kind="stable")
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
    opened, i = 0, 0
    while i < len(order):
        length = int(lengths[order[i]])
        end = i + int(np.searchsorted(-lengths[order[i:]], -length, "right"))
        free = length
        while i < end:
            while free <= capacity and not by_free[free]:
                free += 1
            if free > capacity:
                at, left, opened = opened, capacity, opened + 1
            else:
                at, left = by_free[free].pop(), free
            # What remains after a fit is the fullest bin, so it takes further items of this length first.
            while i < end and left >= length:
                bins[order[i]], offsets[order[i]] = at, capacity - left
                left, i = left - length, i + 1
            by_free[left].append(at)
    return bins, offsets


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins any packing needs, from two families of dual feasible functions."""
    count = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    best = int(count @ size)
    for small in range(1, capacity // 2 + 1):
        # Items too long to share a bin with one of size ``small`` count as whole bins, smaller ones not at all.
        value = np.where(size > capacity - small, capacity, np.where(size < small, 0, size))
        best = max(best, int(count @ value))
    best = -(-best // capacity)
    for k in range(1, 32):
        # Sizes rounded to k-ths of a bin; exact multiples of 1/(k + 1) keep their value.
        scaled = (k + 1) * size
        value = np.where(scaled % capacity, (scaled // capacity) * capacity * 1.0 / k, size)
        best = max(best, math.ceil(float(count @ value) / capacity - 1e-6))
    return best


def _packer(capacity: int, last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Packs one partition; marks what is final: everything if no packing is better, else full sequences."""

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        length = rows["length"].to_numpy()
        bins, offsets = best_fit_decreasing(length, capacity)
        filled = np.bincount(bins, length)
        final = last or len(filled) == fewest_bins(length, capacity)
        names = np.full(len(filled), np.iinfo(np.int64).max)
        np.minimum.at(names, bins, rows["_row"].to_numpy())
        settled = final | (filled == capacity)[bins]
        return rows.assign(sequence_id=names[bins], offset=offsets, _settled=settled)

    return settle


def pack(pieces: DataFrame, capacity: int = 1024, part_pieces: int = 20_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each of them lies, without gaps from 0.

    ``length`` must be from 1 to ``capacity``. A sequence's id is a number
    without further meaning. Partitions hold about ``part_pieces`` pieces.
    """
    scratch = Scratch(pieces.sparkSession, "packing")
    pieces = scratch.store(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")

    left = pieces.where(F.col("length") < capacity).select("_row", "length")
    full = pieces.where(F.col("length") == capacity)
    places = [full.select("_row", F.col("_row").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))]
    for turn in range(ROUNDS):
        count = left.count()
        if not count and turn:
            break
        parts = math.ceil(count / part_pieces) or 1
        last = parts == 1 or turn == ROUNDS - 1
        dealt = left.groupBy(F.pmod(F.xxhash64("_row", F.lit(turn)), F.lit(parts)))
        schema = "_row long, length long, sequence_id long, offset long, _settled boolean"
        packed = dealt.applyInPandas(_packer(capacity, last), schema)
        packed = scratch.store(packed, f"round{turn}")
        places.append(packed.where("_settled").select("_row", "sequence_id", "offset"))
        left = packed.where("not _settled").select("_row", "length")
        if last:
            break
    return pieces.join(functools.reduce(DataFrame.unionByName, places), "_row").drop("_row")

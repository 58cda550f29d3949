"""Aligning the tokens that two tokenizers make of the same text.

Which bytes a token covers is a row of a sparse incidence matrix, kept as row
starts and column numbers. The product of one tokenizer's matrix with the
other's transpose, built row by row, links all tokens that overlap and counts
the bytes they share. Byte offsets where tokens of both sides end cut a text
into groups; the same product of the token-group matrices links all tokens
that share a group.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.packing import load_encoding
from strata.llm.shared import Scratch

#: Bytes of text that are aligned at once; a longer text is aligned alone.
SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class Incidence:
    """A sparse matrix of ones: row i has them in ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    def transposed(self) -> Incidence:
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        starts = np.append(0, np.cumsum(np.bincount(self.columns, minlength=self.width)))
        return Incidence(starts, rows[np.argsort(self.columns, kind="stable")], len(self.starts) - 1)


def tokens_by_bytes(ends: np.ndarray) -> Incidence:
    """The bytes each token covers, for tokens that end at the offsets ``ends`` and leave no gap."""
    size = int(ends[-1]) if len(ends) else 0
    return Incidence(np.append(0, ends), np.arange(size), size)


def tokens_by_groups(ends: np.ndarray, cuts: np.ndarray) -> Incidence:
    """The group each token lies in, for groups that end at the offsets ``cuts``."""
    return Incidence(np.arange(len(ends) + 1), np.searchsorted(cuts, ends), len(cuts))


def product(a: Incidence, b: Incidence) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The entries of ``a`` times ``b``: row, column and value, in order.

    Each entry (i, j) of ``a`` adds row j of ``b`` to row i of the result.
    """
    row = np.repeat(np.arange(len(a.starts) - 1), np.diff(a.starts))
    added = np.diff(b.starts)[a.columns]
    begin = np.cumsum(added) - added
    at = np.arange(int(added.sum())) + np.repeat(b.starts[a.columns] - begin, added)
    place = np.repeat(row, added) * b.width + b.columns[at]
    if (place[1:] < place[:-1]).any():
        place.sort()
    new = np.flatnonzero(np.append(True, place[1:] != place[:-1])[: len(place)])
    row, column = np.divmod(place[new], max(b.width, 1))
    return row, column, np.diff(np.append(new, len(place)))


class Tokenizer:
    """Ids and their bytes: a byte-level BPE of a ``tokenizers`` file (.json), else a ``sentencepiece`` model.

    The first takes a text after a space, which the second adds by itself.
    Special tokens are ordinary text.
    """

    def __init__(self, path: str):
        if path.endswith(".json"):
            encoding = load_encoding(path)
            self.encode = lambda texts: [encoding.encode_to_numpy(f" {t}", disallowed_special=()) for t in texts]
            self.bytes = [encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)]
        else:
            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.encode = lambda texts: model.encode(texts, num_threads=1, return_type="numpy")
            pieces = ((model.id_to_piece(i), model.is_byte(i)) for i in range(model.get_piece_size()))
            self.bytes = [bytes([int(p[1:-1], 16)]) if b else p.replace("\u2581", " ").encode() for p, b in pieces]
        self.bytes = np.array(self.bytes, object)
        self.length = np.array(list(map(len, self.bytes)))
        self.digits = np.array([list(f"{i:\0>6}".encode()) for i in range(len(self.bytes))], np.uint8)

    def covers(self, ids: np.ndarray, text: bytes) -> bool:
        """Whether the bytes of the tokens ``ids`` make up ``text``."""
        return int(self.length[ids].sum()) == len(text) and b"".join(self.bytes[ids].tolist()) == text


@functools.lru_cache(maxsize=4)
def load_tokenizer(path: str) -> Tokenizer:
    return Tokenizer(path)


@dataclass(frozen=True)
class Alignment:
    """Tokens of several texts, one text after another, as two tokenizers cut them.

    ``ids`` and ``ends`` have an array for each tokenizer, ``texts`` the first
    token of each text and of what would follow the last.
    """

    ids: tuple[np.ndarray, np.ndarray]
    ends: tuple[np.ndarray, np.ndarray]
    texts: tuple[np.ndarray, np.ndarray]

    @functools.cached_property
    def cuts(self) -> np.ndarray:
        """Byte offsets where tokens of both tokenizers end."""
        return np.intersect1d(*self.ends, assume_unique=True)

    def overlaps(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of the first and of the second tokenizer that overlap, and the bytes they share."""
        a, b = map(tokens_by_bytes, self.ends)
        return product(a, b.transposed())

    def shared_groups(self) -> tuple[np.ndarray, np.ndarray]:
        """All tokens of the first and of the second tokenizer that lie in one group."""
        a, b = (tokens_by_groups(ends, self.cuts) for ends in self.ends)
        return product(a, b.transposed())[:2]


def align_texts(texts: Sequence[str | None], a: Tokenizer, b: Tokenizer) -> Alignment:
    """Align the tokens of each text.

    A text that is null, empty, or not given back by its tokens' bytes has no tokens.
    """
    found: tuple[list, list] = ([], [])
    filled = [t for t in texts if t]
    pairs = zip(a.encode(filled), b.encode(filled), strict=True) if filled else iter(())
    for text in texts:
        ids = next(pairs) if text else ()
        whole = f" {text}".encode() if text else b""
        same = len(ids) == 2 and all(t.covers(i, whole) for t, i in zip((a, b), ids))
        for side, i in zip(found, ids if same else ((), ())):
            side.append(np.array(i, np.int64))
    ids = tuple(np.concatenate([np.zeros(0, np.int64), *side]) for side in found)
    ends = tuple(np.cumsum(t.length[i]) for t, i in zip((a, b), ids))
    return Alignment(ids, ends, tuple(np.cumsum([0, *map(len, side)]) for side in found))


def _slices(texts: pa.Array) -> Iterator[list[str | None]]:
    held, size = [], 0
    for text in texts.to_pylist():
        if held and size + len(text or "") > SLICE_BYTES:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text or "")
    if held:
        yield held


def align(docs: DataFrame, first: str, second: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The tokens of every text by two tokenizers, and how they are linked.

    ``first`` and ``second`` are files that every executor can open (see
    ``Tokenizer``). Returns the id, each side's ids (``a_ids``, ``b_ids``) and
    the group of each token (``a_groups``, ``b_groups``), and the overlapping
    tokens (``link_a``, ``link_b``, places from 0) with the bytes they share
    (``link_bytes``). Tokens share a group if their group numbers are equal.
    Texts without tokens have empty lists (see ``align_texts``).
    """
    names = ["a_ids", "b_ids", "a_groups", "b_groups", "link_a", "link_b", "link_bytes"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = load_tokenizer(first), load_tokenizer(second)
        for batch in batches:
            done = 0
            for texts in _slices(batch.column(1)):
                found = align_texts(texts, a, b)
                link_a, link_b, shared = found.overlaps()
                links = np.searchsorted(link_a, found.texts[0])
                groups = [np.searchsorted(found.cuts, ends) for ends in found.ends]
                of_link, of_token = (np.repeat(np.arange(len(texts)), np.diff(x)) for x in (links, found.texts[0]))
                opened = np.zeros(len(texts), np.int64)
                opened[of_token[::-1]] = groups[0][::-1]
                of_b = np.repeat(np.arange(len(texts)), np.diff(found.texts[1]))
                lists = [
                    (found.texts[0], found.ids[0]), (found.texts[1], found.ids[1]),
                    (found.texts[0], groups[0] - opened[of_token]), (found.texts[1], groups[1] - opened[of_b]),
                    (links, link_a - found.texts[0][of_link]), (links, link_b - found.texts[1][of_link]), (links, shared),
                ]
                arrays = [pa.ListArray.from_arrays(at.astype(np.int32), x.astype(np.int32)) for at, x in lists]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(texts)), *arrays], [id_col, *names])
                done += len(texts)

    narrow = docs.select(id_col, text_col)
    kinds = ", ".join(f"{name} array<int>" for name in names)
    return narrow.mapInArrow(rows, f"`{id_col}` {narrow.schema[0].dataType.simpleString()}, {kinds}")


def linkable_ids(first: str, second: str) -> np.ndarray:
    """All pairs of ids whose tokens can end together, as sorted numbers ``a * 2**32 + b``.

    One token's bytes must then end with the other's, so that the
    vocabularies alone bound the number of pairs.
    """
    a, b = load_tokenizer(first), load_tokenizer(second)
    pairs = set()
    by_bytes: tuple[dict, dict] = ({}, {})
    for side, tokenizer in zip(by_bytes, (a, b)):
        for i, token in enumerate(tokenizer.bytes):
            side.setdefault(token, []).append(i)
    for token, ids in by_bytes[0].items():
        for k in range(len(token)):
            pairs.update((i << 32) + j for j in by_bytes[1].get(token[k:], ()) for i in ids)
    for token, ids in by_bytes[1].items():
        for k in range(1, len(token)):
            pairs.update((i << 32) + j for i in by_bytes[0].get(token[k:], ()) for j in ids)
    return np.array(sorted(pairs))


def _group_digests(found: Alignment, a: Tokenizer, b: Tokenizer) -> list[str]:
    """Per text the SHA-256 of its groups, written as ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
    groups = [np.searchsorted(found.cuts, ends) for ends in found.ends]
    sizes = [np.bincount(g, minlength=len(found.cuts)) for g in groups]
    places = [np.arange(len(groups[0])) + (np.cumsum(sizes[1]) - sizes[1])[groups[0]],
              np.arange(len(groups[1])) + np.cumsum(sizes[0])[groups[1]]]
    # Every token has six places for digits and one for what follows it; unused ones are zero and drop out.
    written = np.zeros((len(groups[0]) + len(groups[1]), 7), np.uint8)
    for place, ids, tokenizer, mark, group in zip(places, found.ids, (a, b), b"|;", groups):
        written[place, :6] = tokenizer.digits[ids]
        written[place, 6] = np.where(np.append(group[1:] != group[:-1], True)[: len(group)], mark, ord(","))
    at = found.texts[0] + found.texts[1]
    written[at[1:][np.diff(at) > 0] - 1, 6] = 0
    parts = (written[i:j].ravel() for i, j in zip(at[:-1], at[1:]))
    return [hashlib.sha256(part[part != 0].tobytes()).hexdigest() if len(part) else "" for part in parts]


def count_links(docs: DataFrame, first: str, second: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How usual the links of every text are among those of all texts.

    Only overlapping tokens that also end together count as linked here. Per
    row: the id; the numbers of tokens (``n_a``, ``n_b``), ``n_groups`` and
    ``n_links``; ``n_best``, the links whose pair of ids is the most frequent
    one of its second id, ties included; ``count_sum``, the summed frequencies
    of its links; and ``groups_sha256``, a digest of its groups. All are zero
    or empty for texts without tokens (see ``align_texts``).
    """
    scratch = Scratch(docs.sparkSession, "alignment")
    narrow = docs.select(id_col, text_col)
    kind = f"`{id_col}` {narrow.schema[0].dataType.simpleString()}"
    names = [id_col, "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "_pairs"]

    # Found once and sent along with the functions below: some hundred thousand numbers.
    pairs = linkable_ids(first, second)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = load_tokenizer(first), load_tokenizer(second)
        for batch in batches:
            done = 0
            for texts in _slices(batch.column(1)):
                found = align_texts(texts, a, b)
                link_a, link_b, _ = found.overlaps()
                together = found.ends[0][link_a] == found.ends[1][link_b]
                link_a, link_b = link_a[together], link_b[together]
                links = np.searchsorted(link_a, found.texts[0])
                code = np.searchsorted(pairs, (found.ids[0][link_a] << 32) + found.ids[1][link_b])
                last = found.texts[0]
                ends = np.append(0, found.ends[0])[last]
                counts = [np.diff(last), np.diff(found.texts[1]), np.diff(np.searchsorted(found.cuts, ends, "right")), np.diff(links)]
                arrays = [*map(pa.array, counts), pa.array(_group_digests(found, a, b)),
                          pa.ListArray.from_arrays(links.astype(np.int32), code.astype(np.int32))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(texts)), *arrays], names)
                done += len(texts)

    schema = f"{kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, _pairs array<int>"
    found = scratch.store(narrow.mapInArrow(summarise, schema), "texts")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(pairs), np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["pair", "n"])

    counted = found.select("_pairs").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    # At most one row for each of the linkable ids, however many texts there are.
    counted = counted.toArrow()
    frequency = np.zeros(len(pairs), np.int64)
    frequency[counted.column("pair").to_numpy()] = counted.column("n").to_numpy()
    second_id = pairs & 0xFFFFFFFF
    most = np.zeros(int(second_id.max(initial=0)) + 1, np.int64)
    np.maximum.at(most, second_id, frequency)
    best = frequency == most[second_id]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(6)
            pair = lists.flatten().to_numpy()
            at = np.cumsum([0, *lists.value_lengths().to_pylist()])
            sums = [np.diff(np.append(0, np.cumsum(x[pair]))[at]) for x in (best, frequency)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *map(pa.array, sums), batch.column(5)],
                                             [*names[:5], "n_best", "count_sum", names[5]])

    schema = f"{kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return found.mapInArrow(weigh, schema)

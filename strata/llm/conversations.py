"""Repairing conversations whose turns were lost, repeated, emptied or given the wrong role.

A conversation should be an optional system turn and then user and assistant
in turns. The cheapest edits that make it one are found in two steps:

1. Dynamic programming from the last turn back gives what each place still
   costs. An edit is optimal if it leads to a place that costs as much less.
2. Of all paths over optimal edits, the one that is first in ASCII order is
   taken. Places are ranked by their next edit, then by their next 2, 4, 8
   edits and so on: each ranking joins two ranks of the one before. The ranks
   decide between edits of equal name, and doubled pointers mark the path.

Turns are edited in order of their number. Only a few bytes of each turn are
needed to find the edits; the texts are read again to apply them.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.shared import Scratch

ROLES = {"s": "system", "u": "user", "a": "assistant"}
#: What may follow the start (empty) and each role, by initials, and where a conversation may end.
FOLLOW = (("", "su"), ("s", "u"), ("u", "a"), ("a", "u"))
FINAL = ("", "a")
#: Costs of the edits, and what an unfinished turn adds while it stays.
REROLE, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
#: Every edit with the role it gives a turn, in the order of their names.
EDITS = (("D", "-"), ("I", "u"), ("I", "a"), ("K", ""), ("R", "u"), ("R", "a"))
NAMES = np.array([1, 2, 2, 3, 4, 4])

FINE, MUST_GO, CUT_OFF = range(3)
#: A place's kind: 3 * role + fault of the turn there (role 3: any other), or the end.
END = 12
FAR = 1 << 20
#: Places that are ranked at once. Longer conversations are ranked from their end, stretch by stretch.
STRETCH = 1 << 16

WHITE, ENDINGS = " \t\n\v\f\r", (".", "!", "?")
NO_TURN = -(2**63)


@functools.cache
def edit_table(follow: tuple[tuple[str, str], ...]) -> tuple[np.ndarray, np.ndarray]:
    """Cost and next state of every edit, by kind of place and state (the last role so far, 0: none)."""
    states = [role for role, _ in follow]
    cost = np.full((END + 1, len(states), len(EDITS)), FAR)
    to = np.zeros_like(cost)
    for kind in range(END + 1):
        role, fault = divmod(kind, 3)
        for state, (_, allowed) in enumerate(follow):
            for i, (name, given) in enumerate(EDITS):
                given = given or "sua-"[min(role, 3)]
                if name == "D" and kind != END:
                    cost[kind, state, i], to[kind, state, i] = DELETE, state
                elif given in allowed and (name == "I" or kind != END and fault != MUST_GO):
                    price = {"I": INSERT, "R": REROLE, "K": 0}[name]
                    cost[kind, state, i] = price + UNFINISHED * (name != "I" and fault == CUT_OFF)
                    to[kind, state, i] = states.index(given)
    return cost, to


@functools.lru_cache(maxsize=1 << 16)
def _costs_before(kind: int, after: tuple[int, ...], follow, final) -> tuple[tuple[int, ...], int]:
    """What a place of this kind still costs in each state, less the least of them, and that least."""
    cost, to = (t[kind] for t in edit_table(follow))
    inserts = np.array([name == "I" for name, _ in EDITS])
    if kind == END:
        here = np.array([0 if role in final else FAR for role, _ in follow])
    else:
        here = (cost + np.array(after)[to])[:, ~inserts].min(axis=1)
    for _ in follow:
        here = np.minimum(here, (cost + here[to])[:, inserts].min(axis=1))
    return tuple(map(int, here - here.min())), int(here.min())


def _least_edits(kind, left, shift, tail, follow) -> tuple[np.ndarray, np.ndarray]:
    """The edit to take at each place (by state) so that the edits up to the last place come first in order.

    ``tail`` ranks the states of the last place, where the next stretch begins; its own edits are not chosen.
    Also returns the ranks of the first place's states.
    """
    cost, to = (t[kind] for t in edit_table(follow))
    states, place = len(follow), np.arange(len(kind))
    stay = NAMES == 2
    ahead = np.minimum(place[:, None] + ~stay, len(kind) - 1)[:, None, :]
    price = cost + left[ahead, to] + np.where(stay, 0, -shift[:, None, None])
    good = (price == left[:, :, None]) & (cost < FAR)
    good[-1] = False
    name = np.where(good, NAMES, 9).min(axis=2)
    done = ~good.any(axis=2)
    name[done] = 0
    name[-1] = 10 + tail

    # After 1, 2, 4, ... edits: the rank of those edits, the place they lead to, and the states they may lead to.
    first = good & (NAMES == name[:, :, None])
    ends = np.stack([(first & (to == s)).any(axis=2) for s in range(states)], axis=2)
    ends |= done[:, :, None] & np.eye(states, dtype=bool)
    at = np.minimum(place[:, None] + (~done & (name != 2)), len(kind) - 1)
    rank = np.unique(name, return_inverse=True)[1].reshape(name.shape)
    while True:
        reach = np.where(ends, rank[at], FAR * FAR)
        then = reach.min(axis=2)
        best = ends & (reach == then[:, :, None])
        further = (best[:, :, :, None] & ends[at]).any(axis=2)
        at_next = at[at, best.argmax(axis=2)]
        rank = np.unique(rank * (rank.max() + 1) + then, return_inverse=True)[1].reshape(name.shape)
        if (at_next == at).all() and (further == ends).all():
            break
        at, ends = at_next, further
    choice = np.where(first, rank[ahead, to], FAR * FAR).argmin(axis=2).astype(np.int8)
    choice[done] = -1
    return choice, rank[0]


def _walk(kind, choice, start, follow) -> tuple[np.ndarray, np.ndarray, int]:
    """Places and edits of the paths from the ``start`` nodes, in order, and the node of the last place that is reached."""
    to = edit_table(follow)[1]
    states = len(follow)
    place, state = np.divmod(np.arange(choice.size), states)
    edit = choice.ravel()
    jump = (place + (NAMES[edit] != 2)) * states + to[kind[place], state, edit]
    stop = (edit < 0) | (place == len(kind) - 1)
    jump[stop] = np.flatnonzero(stop)
    steps = (~stop).astype(np.int64)
    on = np.zeros(choice.size, bool)
    on[start] = True
    while steps[jump].any():
        on[jump[on]] = True
        steps, jump = steps + steps[jump], jump[jump]
    on[jump[on]] = True
    last = np.flatnonzero(on & (place == len(kind) - 1))
    on &= ~stop
    # Inserted turns share their place, so the number of edits still to come orders them.
    nodes = np.flatnonzero(on)
    nodes = nodes[np.lexsort((-steps[nodes], place[nodes]))]
    return place[nodes], edit[nodes], int(last[0] % states) if len(last) else -1


def cheapest_edits(
    role: np.ndarray, fault: np.ndarray, first: np.ndarray, follow=FOLLOW, final=FINAL, stretch: int = STRETCH
) -> tuple[list[str], list[str], np.ndarray]:
    """The cheapest edits of each conversation, what role they give, and their cost.

    Conversation i has the turns from ``first[i]`` to ``first[i + 1]``, with
    roles 0 to 3 (system, user, assistant, other) and faults. Edits are named
    K (keep), R (give another role), D (delete) and I (insert an empty turn).
    """
    count = len(first) - 1
    ends = first[1:] + np.arange(count)
    kind = np.full(len(role) + count, END)
    kind[np.delete(np.arange(len(kind)), ends)] = 3 * role + fault
    left = np.zeros((len(kind), len(follow)), np.int64)
    shift = np.zeros(len(kind), np.int64)
    after: tuple[int, ...] = (0,) * len(follow)
    for i in range(len(kind) - 1, -1, -1):
        after, shift[i] = _costs_before(int(kind[i]), after, follow, final)
        left[i] = after
    begins = first[:-1] + np.arange(count)
    cost = np.add.reduceat(shift, begins) + left[begins, 0] if count else shift

    # One place is added as the last of all; a stretch ends where the next begins.
    kind, left, shift = np.append(kind, END), np.append(left, left[:1], axis=0), np.append(shift, 0)
    choice, tail = np.full(left.shape, -1, np.int8), np.zeros(len(follow), np.int64)
    cuts = [*range(0, len(kind) - 1, stretch), len(kind) - 1]
    for a, b in reversed(list(zip(cuts, cuts[1:]))):
        best, tail = _least_edits(kind[a : b + 1], left[a : b + 1], shift[a : b + 1], tail, follow)
        choice[a:b] = best[:-1]
    places, edits, entry = [], [], -1
    for a, b in zip(cuts, cuts[1:]):
        start = (begins[(begins >= a) & (begins < b)] - a) * len(follow)
        start = np.append(start, entry).astype(np.int64) if entry >= 0 else start
        p, e, entry = _walk(kind[a : b + 1], choice[a : b + 1], start, follow)
        places.append(p + a)
        edits.append(e)
    place, edit = np.concatenate([np.zeros(0, np.int64), *places]), np.concatenate([np.zeros(0, np.int8), *edits])
    cut = np.searchsorted(place, np.append(begins, len(kind)))
    kept = np.array(list("sua-"))[np.minimum(kind[place] // 3, 3)]
    given = np.where(edit == 3, kept, np.array([r for _, r in EDITS])[edit]) if len(edit) else kept
    names, given = "".join(np.array([n for n, _ in EDITS])[edit]), "".join(given)
    return [names[a:b] for a, b in zip(cut, cut[1:])], [given[a:b] for a, b in zip(cut, cut[1:])], cost


def _summaries(rows: np.ndarray, first: np.ndarray) -> list:
    """Gaps, faults, edits and their cost for the conversations that begin at the columns ``first`` of ``rows``."""
    _, turn, role, blank, cut_off, same = rows
    n, starts = len(first) - 1, first[:-1]
    of = np.repeat(np.arange(n), np.diff(first))
    order = np.lexsort((same, of))
    seen = np.zeros(len(of), bool)
    seen[order[1:]] = (same[order[1:]] == same[order[:-1]]) & (of[order[1:]] == of[order[:-1]])
    seen &= blank == 0
    cut_off = (cut_off == 1) & (blank == 0) & ~seen
    fault = np.where((blank == 1) | seen, MUST_GO, np.where(cut_off, CUT_OFF, FINE))
    within = of[1:] == of[:-1]
    legal = np.isin(role[:-1] * 4 + role[1:], [4 * "sua".index(a) + "sua".index(b) for a, b in ("su", "ua", "au")])
    illegal = np.append(False, within & ~legal)
    known = turn != NO_TURN
    new = known & np.append(True, (turn[1:] != turn[:-1]) | ~within)
    low = np.minimum.reduceat(np.where(known, turn, -NO_TURN - 1), starts)
    high = np.maximum.reduceat(turn, starts)
    gaps = np.where(high == NO_TURN, 0, high - low + 1 - np.bincount(of[new], minlength=n))
    counts = [np.bincount(of, x, minlength=n).astype(np.int64) for x in (blank, seen, cut_off, illegal)]
    audit, given, cost = cheapest_edits(role, fault, first)
    return [gaps, *counts, cost, audit, given]


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _ordered(turns: DataFrame, conv_col: str) -> DataFrame:
    """Turns with the columns that order them: by number (none first), role, then text."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    return turns.select(
        F.col(conv_col).alias("conv"),
        F.xxhash64(F.col(conv_col).isNull(), conv_col).alias("_key"),
        F.coalesce(F.col("turn").cast("long"), F.lit(NO_TURN)).alias("_turn"),
        role.alias("role"),
        text.alias("text"),
        F.substring(text, 1, 64).alias("_begin"),
        F.xxhash64(role, text).alias("_same"),
    )


ORDER = ["_key", "_turn", "role", "_begin", "_same"]


def find_edits(turns: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """What is wrong with each conversation of ``turns`` (with ``turn``, ``role`` and ``text``), and how to mend it.

    Per conversation: ``gaps`` in its turn numbers; turns that are ``blank``,
    else ``duplicate`` (role and text came before), else ``truncated`` (no
    full stop, exclamation or question mark at the end); ``illegal``
    neighbours; the ``cost`` of the cheapest edits, their names in order as
    ``audit``, and in ``given`` the initial of the role each leaves (``-``: none).

    A null text or role is empty, which makes a turn blank or its role
    unknown. Turns without a number come first. Rows of one number are ordered
    by role and text. Roles count by their first letter. One task
    reads a conversation's turns, but none of their texts.
    """
    rows = _ordered(turns, conv_col)
    said = F.rtrim(F.col("text"), F.lit(WHITE))
    role = F.instr(F.lit("sua"), F.substring("role", 1, 1)) - 1
    narrow = rows.select(
        "conv", *ORDER,
        F.when((role < 0) | (F.col("role") == ""), 3).otherwise(role).cast("long").alias("_role"),
        (said == "").cast("long").alias("_blank"),
        (~F.right(said, F.lit(1)).isin(*ENDINGS)).cast("long").alias("_cut_off"),
    )
    narrow = narrow.repartition("_key").sortWithinPartitions(*ORDER)
    narrow = narrow.select("conv", "_key", "_turn", "_role", "_blank", "_cut_off", "_same")
    kind = narrow.schema["conv"].dataType.simpleString()

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, names = np.zeros((6, 0), np.int64), None

        def finish(rows: np.ndarray, names: pa.Array) -> pa.RecordBatch:
            first = np.flatnonzero(np.append(True, rows[0, 1:] != rows[0, :-1]))
            found = _summaries(rows, np.append(first, rows.shape[1]))
            return pa.RecordBatch.from_arrays([names, *map(pa.array, found)], ["conv", *COUNTS, "audit", "given"])

        for batch in batches:
            if not batch.num_rows:
                continue
            new = np.stack([c.to_numpy() for c in batch.columns[1:]])
            before = held[0, -1] if held.shape[1] else None
            starts = np.flatnonzero(np.append(new[0, 0] != before, new[0, 1:] != new[0, :-1]))
            first = batch.column(0).take(pa.array(starts))
            names = first if names is None else pa.concat_arrays([names, first])
            held = np.concatenate([held, new], axis=1)
            # The last conversation may go on in the next batch.
            done = int(np.flatnonzero(held[0] != held[0, -1])[-1]) + 1 if len(names) > 1 else 0
            if done >= STRETCH // 4:
                yield finish(held[:, :done], names[:-1])
                held, names = held[:, done:], names[-1:]
        if names is not None:
            yield finish(held, names)

    counts = ", ".join(f"{c} long" for c in COUNTS)
    found = narrow.mapInArrow(summarise, f"conv {kind}, {counts}, audit string, given string")
    return found.withColumnRenamed("conv", conv_col)


def apply_edits(turns: DataFrame, edits: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """The repaired turns: conversation, ``turn`` (from 0), ``role`` and ``text``.

    ``edits`` comes from ``find_edits``. A conversation's turns follow each
    other in one partition, so that further steps may read them as a stream.
    """
    rows = _ordered(turns, conv_col).withColumn("_given", F.lit(None).cast("string"))
    plan = edits.select(
        F.col(conv_col).alias("conv"),
        F.xxhash64(F.col(conv_col).isNull(), conv_col).alias("_key"),
        F.lit(NO_TURN).alias("_turn"),
        F.lit("").alias("role"),
        F.col("audit").alias("text"),
        F.lit("").alias("_begin"),
        F.lit(NO_TURN).alias("_same"),
        F.col("given").alias("_given"),
    )
    # Each conversation's edits come before its turns, which then stream past them.
    both = rows.unionByName(plan).repartition("_key")
    both = both.sortWithinPartitions("_key", F.col("_given").isNull(), *ORDER[1:]).select("conv", "role", "text", "_given")
    kind = both.schema["conv"].dataType.simpleString()

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, given, at, turn = "", "", 0, 0
        for batch in batches:
            out: list[tuple] = []
            columns = (batch.column(i).to_pylist() for i in (1, 2, 3))
            for i, (role, text, plan) in enumerate(zip(*columns)):
                if plan is not None:
                    audit, given, at, turn = text, plan, 0, 0
                    continue
                used = False
                while at < len(audit) and (not used or audit[at] == "I"):
                    edit, initial = audit[at], given[at]
                    at += 1
                    used |= edit != "I"
                    if edit != "D":
                        role_now = role if edit == "K" else ROLES[initial]
                        out.append((i, turn, role_now, "" if edit == "I" else text))
                        turn += 1
            i, *rest = zip(*out) if out else [()] * 4
            arrays = [pa.array(c, t) for c, t in zip(rest, (pa.int64(), pa.string(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(i, pa.int64())), *arrays],
                                             ["conv", "turn", "role", "text"])

    return both.mapInArrow(repair, f"conv {kind}, turn long, role string, text string").withColumnRenamed("conv", conv_col)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each conversation from its repaired turns, which come in order."""
    digest, last = None, None

    def row(conv: pa.Array, digest) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([conv, pa.array([digest.hexdigest()])], ["conv", "repaired_sha256"])

    for batch in batches:
        turns, roles, texts = (batch.column(i).to_pylist() for i in (1, 2, 3))
        for i, (turn, role, text) in enumerate(zip(turns, roles, texts)):
            if turn == 0:
                if digest:
                    yield row(last, digest)
                digest, last = hashlib.sha256(), batch.column(0).slice(i, 1)
            digest.update(f"{chr(10) if turn else ''}{role}:{text}".encode())
    if digest:
        yield row(last, digest)


def report_repairs(turns: DataFrame, conversations: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Faults, edits and a digest of the repaired text for every id in ``conversations``, also those without turns."""
    edits = Scratch(turns.sparkSession, "conversations").store(find_edits(turns, conv_col), "edits")
    repaired = apply_edits(turns, edits, conv_col)
    kind = repaired.schema[conv_col].dataType.simpleString()
    digests = repaired.mapInArrow(_digests, f"conv {kind}, repaired_sha256 string")

    def same(other: DataFrame, name: str) -> Column:
        return F.col("_conv").eqNullSafe(other[name])

    ids = conversations.select(F.col(conv_col).alias("_conv")).distinct()
    found = ids.join(edits, same(edits, conv_col), "left").join(digests, same(digests, "conv"), "left")
    return found.select(
        F.col("_conv").alias(conv_col),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in COUNTS],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )

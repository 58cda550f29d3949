"""Sets of hashed word shingles, computed for many texts at once."""

from __future__ import annotations

import functools

import numpy as np

_RNG = np.random.default_rng(20)
_LETTER = _RNG.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


@functools.lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and their inverses."""
    up, down = np.full(length, _BASE, np.uint64), np.full(length, pow(_BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(32))) * _STEP
    return (x ^ (x >> np.uint64(32))) * _STEP


def prefix_hashes(data: np.ndarray, salt: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Polynomial hashes of all prefixes, and factors that make differences of them independent of place.

    The bytes from i to j hash to ``(sums[j] - sums[i]) * down[i]``. Another
    ``salt`` gives other hashes.
    """
    up, down = _powers(1 << max(18, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LETTER if not salt else mixed(_LETTER + np.uint64(salt)))[data] * up[: len(data)], out=sums[1:])
    return sums, down


def word_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word of the texts ``data[at[i]:at[i + 1]]``, and each text's offsets in them.

    Words end at ASCII white space; A to Z count as small letters.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    low = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
    word = ~((low == 32) | ((low >= 9) & (low <= 13)))
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = ~word[:-1]
    edge[at] = True
    starts = np.flatnonzero(word & edge[:-1])
    edge[:-1] = ~word
    edge[at] = True
    ends = np.flatnonzero(word & edge[1:]) + 1
    sums, down = prefix_hashes(low)
    return mixed((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, at)


def shingle_sets(data: np.ndarray, at: np.ndarray, width: int = 5) -> list[np.ndarray]:
    """Each text's distinct shingles of ``width`` words as sorted 64-bit hashes.

    A text with fewer words has one shingle of all of them; without words, none.
    """
    words, first = word_hashes(data, at)
    rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        rolled = rolled * np.uint64(_BASE) + words[k : k + len(rolled)]
    rolled = mixed(rolled)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= width:
            out.append(np.unique(rolled[a : b - width + 1]))
        elif b > a:
            whole = np.uint64(b - a)
            with np.errstate(over="ignore"):
                for w in words[a:b]:
                    whole = whole * np.uint64(_BASE) + w
            out.append(mixed(np.array([whole])))
        else:
            out.append(rolled[:0])
    return out

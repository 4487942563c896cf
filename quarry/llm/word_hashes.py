"""64-bit hashes of the words of a text and of runs of words, computed on whole arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. Its hash is a polynomial in its bytes, taken as a difference of running sums, so no word
is handled on its own.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BLOCK = 1 << 20
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: A random number for every byte, and the same with A-Z counted as a-z.
BYTES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)
FOLDED = BYTES.copy()
FOLDED[ord("A") : ord("Z") + 1] = BYTES[ord("a") : ord("z") + 1]


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse modulo 2**64."""
    both = []
    for base in (BASE, INVERSE):
        powers = np.full(n, base, np.uint64)
        powers[0] = 1
        both.append(np.cumprod(powers, dtype=np.uint64))
    return both[0], both[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits; distinct numbers stay distinct."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _blocks(data: np.ndarray):
    """Cut at white space into blocks of about ``BLOCK`` bytes; a longer word stays whole."""
    at = 0
    while at < len(data):
        end = at + BLOCK
        while end < len(data) and not IS_SPACE[data[end]]:
            ahead = IS_SPACE[data[end : end + BLOCK]]
            end += int(ahead.argmax()) if ahead.any() else len(ahead)
        yield data[at:end]
        at = end


def word_hashes(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """The hash of every word of a UTF-8 text, in order; ``fold_case`` takes A-Z as a-z."""
    values, found = FOLDED if fold_case else BYTES, []
    for block in _blocks(data):
        inside = np.zeros(len(block) + 2, np.int8)
        inside[1:-1] = ~IS_SPACE[block]
        edges = np.diff(inside)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        powers, inverse = _powers(1 << max(12, len(block).bit_length()))
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(values[block] * powers[: len(block)], out=sums[1:])
        found.append(mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64)))
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` words, by its first word."""
    n = max(0, len(words) - size + 1)
    found = np.zeros(n, np.uint64)
    for i in range(size):
        found = mix(found * np.uint64(BASE) + words[i : i + n])
    return found

"""Words, and 64-bit names for runs of words.

A word is a maximal run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return, taken unchanged.  Equal word runs get equal
names in every task and every run of a job, so names can be compared across
documents without exchanging the words.
"""

from __future__ import annotations

import numpy as np
import xxhash

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def utf8(text: str) -> bytes:
    """UTF-8 bytes of ``text``; half surrogate pairs, which UTF-8 lacks, become ``?``."""
    return text.encode("utf-8", "replace")


def split_words(text: str | None) -> list[bytes]:
    """The words of ``text`` as UTF-8 bytes (none for null)."""
    # bytes.split() breaks at exactly the six ASCII white-space characters.
    return utf8(text).split() if text else []


def name_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit name for each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def scramble(x: np.ndarray) -> np.ndarray:
    """A fixed one-to-one map of 64-bit numbers whose results look random."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def name_windows(names: np.ndarray, size: int) -> np.ndarray:
    """A name for every run of ``size`` consecutive words, by its start.

    Runs of 1, 2, 4, ... words are named by doubling, and those that make up
    ``size`` are chained, so the cost grows with log2(size).
    """
    count = len(names) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out, covered, block, width = None, 0, names, 1
    while True:
        if size & width:
            part = block[covered:covered + count]
            out = part if out is None else scramble(out * MULTIPLIER + part)
            covered += width
        if covered == size:
            return out
        block = scramble(block[:-width] * MULTIPLIER + block[width:])
        width *= 2


def covered_words(starts: np.ndarray, size: int, n_words: int) -> np.ndarray:
    """Which words lie in a window of ``size`` words that starts where ``starts`` is true."""
    edges = np.zeros(n_words + 1, np.int64)
    at = np.flatnonzero(starts)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + size, -1)
    return np.cumsum(edges[:-1]) > 0


def occurs_twice(names: np.ndarray) -> np.ndarray:
    """Which entries have an equal elsewhere in ``names``."""
    order = np.argsort(names)
    ranked = names[order]
    same = ranked[1:] == ranked[:-1]
    found = np.zeros(len(names), bool)
    found[order[1:]] = same
    found[order[:-1]] |= same
    return found

"""Non-decreasing integers in little memory, searched without unpacking them.

Elias-Fano coding splits each number: the low bits stand in a packed array, the high
bits as gaps of a bit vector, about two bits a number.  Everything lies in a few flat
arrays, which can be views of one memory-mapped buffer.
"""

from __future__ import annotations

import mmap

import numpy as np

ONE, LAST_BIT = np.uint64(1), np.uint64(63)


def place_of_bit(word: np.ndarray, number: np.ndarray) -> np.ndarray:
    """Where set bit ``number`` (from 0) of each 64-bit word stands."""
    place = np.zeros(len(word), np.int64)
    for width in (32, 16, 8, 4, 2, 1):
        inside = np.bitwise_count(word & np.uint64((1 << width) - 1)).astype(np.int64)
        above = number >= inside
        number = np.where(above, number - inside, number)
        word = np.where(above, word >> np.uint64(width), word)
        place += above * width
    return place


class MonotoneSequence:
    """Searchable Elias-Fano code of a non-decreasing sequence of non-negative integers."""

    def __init__(self, values: np.ndarray):
        values = values.astype(np.uint64)
        self.count, self.last = len(values), int(values[-1]) if len(values) else -1
        self.low_bits = max(0, ((self.last + 1) // max(1, self.count)).bit_length() - 1)
        at = (values >> np.uint64(self.low_bits)).astype(np.int64) + np.arange(self.count)
        bits = np.zeros((self.count + (max(self.last, 0) >> self.low_bits)) // 64 * 64 + 128, np.uint8)
        bits[at] = 1
        self.high = np.packbits(bits, bitorder="little").view(np.uint64)
        self.ones = np.concatenate([[0], np.cumsum(np.bitwise_count(self.high), dtype=np.int64)])
        self.low = self.packed(values & np.uint64((1 << self.low_bits) - 1))

    def packed(self, low: np.ndarray) -> np.ndarray:
        start = np.arange(self.count) * self.low_bits
        word, shift = start >> 6, (start & 63).astype(np.uint64)
        out = np.zeros(self.count * self.low_bits // 64 + 2, np.uint64)
        np.bitwise_or.at(out, word, low << shift)
        np.bitwise_or.at(out, word + 1, (low >> (LAST_BIT - shift)) >> ONE)
        return out

    def low_at(self, i: np.ndarray) -> np.ndarray:
        start = i * self.low_bits
        word, shift = start >> 6, (start & 63).astype(np.uint64)
        both = (self.low[word] >> shift) | ((self.low[word + 1] << (LAST_BIT - shift)) << ONE)
        return (both & np.uint64((1 << self.low_bits) - 1)).astype(np.int64)

    def at(self, i: np.ndarray) -> np.ndarray:
        """The numbers at positions ``i``."""
        word = np.searchsorted(self.ones, i, side="right") - 1
        place = word * 64 + place_of_bit(self.high[word], i - self.ones[word])
        return ((place - i) << self.low_bits) | self.low_at(i)

    def below_high(self, high: np.ndarray) -> np.ndarray:
        """How many numbers have high bits under ``high``: those before its gap."""
        zeros = np.arange(len(self.ones)) * 64 - self.ones
        gap = np.maximum(high - 1, 0)
        word = np.searchsorted(zeros, gap, side="right") - 1
        place = word * 64 + place_of_bit(~self.high[word], gap - zeros[word])
        return np.where(high > 0, place - gap, 0)

    def successor(self, x: np.ndarray) -> np.ndarray:
        """The position of the first number that is at least ``x`` (the count, if none is)."""
        inside = np.minimum(x, max(self.last, 0))
        high, low = inside >> self.low_bits, inside & ((1 << self.low_bits) - 1)
        start, end = self.below_high(high), self.below_high(high + 1)
        while (open_ := np.flatnonzero(start < end)).size:
            middle = (start[open_] + end[open_]) >> 1
            smaller = self.low_at(middle) < low[open_]
            start[open_] = np.where(smaller, middle + 1, start[open_])
            end[open_] = np.where(smaller, end[open_], middle)
        return np.where(x > self.last, self.count, start)

    def arrays(self) -> dict[str, np.ndarray]:
        return {"high": self.high, "ones": self.ones, "low": self.low}


def memory_mapped(parts: list[MonotoneSequence]) -> mmap.mmap:
    """Move the arrays of ``parts`` into one memory map that they then read from."""
    arrays = [(part, name, array) for part in parts for name, array in part.arrays().items()]
    room = mmap.mmap(-1, max(8, sum(array.nbytes for _, _, array in arrays)))
    start = 0
    for part, name, array in arrays:
        view = np.frombuffer(room, array.dtype, len(array), start)
        view[:] = array
        setattr(part, name, view)
        start += array.nbytes
    return room

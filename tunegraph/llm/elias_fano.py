"""Elias-Fano coding of sorted 64-bit numbers, with access by place and successor search, in numpy.

The low bytes of the numbers are kept as they are. The high parts are a bit string: for each value the
high part can take, as many ones as numbers have it, then a zero. All arrays are memory-mapped files
without a name, which vanish with the process.
"""

from __future__ import annotations

import tempfile

import numpy as np


def mapped(values: np.ndarray) -> np.ndarray:
    """A read-only memory-mapped copy of an array."""
    if not values.nbytes:
        return values
    with tempfile.TemporaryFile() as f:
        f.write(np.ascontiguousarray(values).data)
        f.flush()
        return np.memmap(f, values.dtype, "r", shape=values.shape)


def _select_in_word(words: np.ndarray, nth: np.ndarray) -> np.ndarray:
    """Place of the nth one (from 0) in each 64-bit word."""
    place = np.zeros(len(words), np.int64)
    for width in (32, 16, 8, 4, 2, 1):
        below = np.bitwise_count(words & np.uint64((1 << width) - 1)).astype(np.int64)
        above = nth >= below
        nth = nth - below * above
        place += width * above
        words = np.where(above, words >> np.uint64(width), words)
    return place


class MonotoneSequence:
    """A non-decreasing sequence of numbers below 2**63."""

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        top = int(values[-1]) if self.size else 0
        self._low_bytes = max(0, (top // max(1, self.size)).bit_length() - 1) // 8
        shift = np.uint64(8 * self._low_bytes)
        raw = np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8)
        self._low = mapped(raw[:, :self._low_bytes].copy())
        high = (values >> shift).astype(np.int64)
        bits = np.zeros((self.size + (top >> 8 * self._low_bytes) + 1 + 63) // 64 * 64, np.uint8)
        bits[high + np.arange(self.size)] = 1
        words = np.packbits(bits, bitorder="little").view("<u8").astype(np.uint64)
        self._words = mapped(words)
        self._ones = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))
        self._zeros = np.arange(len(self._ones)) * 64 - self._ones

    def _select(self, counts: np.ndarray, nth: np.ndarray, flip: bool) -> np.ndarray:
        word = np.searchsorted(counts, nth, side="right") - 1
        found = self._words[word]
        return word * 64 + _select_in_word(~found if flip else found, nth - counts[word])

    def _low_parts(self, places: np.ndarray) -> np.ndarray:
        parts = np.zeros((len(places), 8), np.uint8)
        parts[:, :self._low_bytes] = self._low[places]
        return parts.view("<u8").ravel()

    def at(self, places: np.ndarray) -> np.ndarray:
        """The numbers at these places."""
        high = self._select(self._ones, places, False) - places
        return high.astype(np.uint64) << np.uint64(8 * self._low_bytes) | self._low_parts(places)

    def successor(self, values: np.ndarray) -> np.ndarray:
        """For each value the place of the first number not below it, or the sequence's size."""
        high = (values >> np.uint64(8 * self._low_bytes)).astype(np.int64)
        last = int(self._zeros[-1]) - 1
        inside = np.minimum(high, last)
        before = np.where(inside > 0, self._select(self._zeros, np.maximum(inside - 1, 0), True) - inside + 1, 0)
        end = self._select(self._zeros, inside, True) - inside
        end = np.minimum(end, self.size)
        place = np.where(high > last, self.size, np.minimum(before, self.size))
        low = values & np.uint64((1 << 8 * self._low_bytes) - 1)
        open_ = np.flatnonzero(place < end)
        while len(open_):  # numbers that share a high part are few
            open_ = open_[self._low_parts(place[open_]) < low[open_]]
            place[open_] += 1
            open_ = open_[place[open_] < end[open_]]
        return place

"""Words of whole texts as 64-bit hashes, computed with numpy over Arrow string buffers.

A text is cut at separator bytes; A-Z count as a-z. Separators are ASCII, so the bytes of a
multi-byte UTF-8 character always stay inside one word. Equal words have equal hashes in every
process; different words share a hash with a probability of about 2**-60 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61),
                          *range(0x7B, 0x80)])

_BASE = 0x9E3779B97F4A7C15
_PIECE_BYTES = 1 << 20
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over all bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_codes = np.arange(256, dtype=np.uint64)
_codes[65:91] += np.uint64(32)
BYTE_VALUES = mix((_codes + np.uint64(1)) * np.uint64(_BASE))


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, grown to the length asked for."""
    global _powers, _inverse_powers
    if len(_powers) < length:
        size = max(length, _PIECE_BYTES + 1)
        for name, base in (("_powers", _BASE), ("_inverse_powers", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            globals()[name] = np.multiply.accumulate(steps)
    return _powers, _inverse_powers


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; a null text has no bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), offsets


def pieces(offsets: np.ndarray, most: int = _PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of consecutive texts that hold at most `most` bytes together, or one longer text."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def word_hashes(texts: pa.Array, separators: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, offsets): text i has the word hashes[offsets[i]:offsets[i + 1]], in order.

    A null, empty or separators-only text has no words.
    """
    data, offsets = text_bytes(texts)
    in_word = np.ones(256, bool)
    in_word[list(separators)] = False
    found, bounds, total = [], np.zeros(len(offsets), np.int64), 0
    for first, last in pieces(offsets):
        start, end = int(offsets[first]), int(offsets[last])
        chunk = data[start:end]
        n = len(chunk)
        inner = offsets[first:last + 1] - start
        word = np.zeros(n + 2, bool)
        word[1:-1] = in_word[chunk]
        edge = np.zeros(n + 1, bool)
        edge[inner] = True
        starts = np.flatnonzero(word[1:-1] & (~word[:-2] | edge[:-1]))
        ends = np.flatnonzero(word[1:-1] & (~word[2:] | edge[1:])) + 1
        powers, inverse = _power_tables(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(BYTE_VALUES[chunk] * powers[:n], out=sums[1:])
        found.append(mix((sums[ends] - sums[starts]) * inverse[starts]))
        bounds[first + 1:last + 1] = total + np.searchsorted(starts, inner[1:])
        total += len(starts)
    return np.concatenate(found) if found else np.zeros(0, np.uint64), bounds


def combine(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of each run of k consecutive values; the result is k - 1 values shorter."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:n].copy()
    for i in range(1, k):
        total = mix(total + np.uint64(_BASE)) + hashes[i:i + n]
    return mix(total)


def signed(hashes: np.ndarray) -> np.ndarray:
    """The same 64 bits as the signed integers that Spark's long columns hold."""
    return hashes.view(np.int64)

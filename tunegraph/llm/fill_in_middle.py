"""Rearrange documents for fill-in-the-middle training: prefix, suffix and middle, cut between words.

Where a cut falls depends on the words of the whole text, so each text is counted first. A rolling hash cuts
it into chunks at places that its content sets. Passages that many documents share give the same chunks
again, and a cache of chunks, which compares their whole content, has counted them already. It holds for each
chunk how many words end inside it and whether its first and last byte belong to a word; that is enough to
join the counts of neighbouring chunks. A cut is then searched for in a single chunk.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunegraph.llm.words import BYTE_VALUES, WHITE_SPACE, pieces, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: A chunk ends where this many bits of the rolling hash are zero: every 512 bytes on average.
CHUNK_BITS = 9
WINDOW_BYTES = 16
CACHED_BYTES = 1 << 25
LONGEST_CACHED = 1 << 14
_FACTOR = 0x9E3779B97F4A7C15
_WORD_END = re.compile(rb"[^\x20\x09-\x0d](?=[\x20\x09-\x0d])")
_INSIDE_CHARACTERS = bytes(range(0x80, 0xC0))


class Chunk(NamedTuple):
    """What a chunk adds to the counts of a text."""

    word_ends: int
    characters: int
    begins_in_word: bool
    ends_in_word: bool


class ChunkCounts(dict):
    """Chunk -> its counts; counts those that it doesn't hold yet."""

    def __init__(self):
        super().__init__()
        self._bytes = 0

    def __missing__(self, chunk: bytes) -> Chunk:
        found = Chunk(sum(1 for _ in _WORD_END.finditer(chunk)), len(chunk.translate(None, _INSIDE_CHARACTERS)),
                      chunk[0] not in WHITE_SPACE, chunk[-1] not in WHITE_SPACE)
        if len(chunk) <= LONGEST_CACHED:
            self._bytes += len(chunk)
            if self._bytes > CACHED_BYTES:
                self.clear()
                self._bytes = len(chunk)
            self[chunk] = found
        return found


_counts = ChunkCounts()


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Places behind which the content of the last `WINDOW_BYTES` bytes ends a chunk."""
    rolling, width = BYTE_VALUES[data], 1
    while width < WINDOW_BYTES:
        longer = rolling.copy()
        longer[width:] += rolling[:-width] * np.uint64(pow(_FACTOR, width, 1 << 64))
        rolling, width = longer, 2 * width
    hit = rolling >> np.uint64(64 - CHUNK_BITS) == 0
    hit[1:] &= ~hit[:-1]  # a run of one repeated character stays whole
    return np.flatnonzero(hit) + 1


class CountedText:
    """The words of one text, counted chunk by chunk."""

    def __init__(self, chunks: list[bytes]):
        self._chunks = chunks
        self._ends, self._characters = [0], [0]  # words and characters that end with each chunk or before
        ends = characters = 0
        in_word = False
        for chunk in chunks:
            found = _counts[chunk]
            if in_word and not found.begins_in_word:
                ends += 1
                self._ends[-1] = ends
            ends += found.word_ends
            characters += found.characters
            in_word = found.ends_in_word
            self._ends.append(ends)
            self._characters.append(characters)
        if in_word:
            self._ends[-1] += 1
        self.units = self._ends[-1] + (bool(chunks) and not in_word)

    def characters_until(self, unit: int) -> int:
        """Length of the text's first `unit` units, in characters."""
        if unit == 0:
            return 0
        if unit > self._ends[-1]:
            return self._characters[-1]
        k = bisect_left(self._ends, unit) - 1
        chunk, nth = self._chunks[k], unit - self._ends[k]
        if nth > _counts[chunk].word_ends:  # the word ends with the chunk
            return self._characters[k + 1]
        end = next(islice(_WORD_END.finditer(chunk), nth - 1, None)).end()
        return self._characters[k] + len(chunk[:end].translate(None, _INSIDE_CHARACTERS))


def counted_texts(texts: pa.Array) -> Iterator[CountedText]:
    data, offsets = text_bytes(texts)
    for first, last in pieces(offsets):
        start = int(offsets[first])
        part = data[start:int(offsets[last])]
        ends, whole = chunk_ends(part), part.tobytes()
        for a, b in zip((offsets[first:last] - start).tolist(), (offsets[first + 1:last + 1] - start).tolist(), strict=True):
            # The hash near a text's beginning also covers the text before it.
            inner = ends[np.searchsorted(ends, a + WINDOW_BYTES):np.searchsorted(ends, b)].tolist()
            edges = [a, *inner, b]
            yield CountedText([whole[i:j] for i, j in zip(edges, edges[1:], strict=False)] if b > a else [])


def cuts(text: Column, draw: Column, other_draw: Column) -> Column:
    """struct(n, first, second): units of each text, and the places of two cuts drawn between them, in characters."""

    @F.arrow_udf("n long, first long, second long")
    def cut(texts: pa.Array, draws: pa.Array, other_draws: pa.Array) -> pa.Array:
        rows = []
        for counted, a, b in zip(counted_texts(texts), draws.to_pylist(), other_draws.to_pylist(), strict=True):
            first, second = sorted((a % (counted.units + 1), b % (counted.units + 1)))
            rows.append((counted.units, counted.characters_until(first), counted.characters_until(second)))
        columns = list(zip(*rows, strict=True)) or [[], [], []]
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["n", "first", "second"])

    return cut(text, draw, other_draw)


def rearranged(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with n_units, form, prefix_chars, middle_chars and output for each whole text.

    A unit is a word with the white space before it, or white space at the end. `percent` of the texts are
    rearranged: form is `spm` (suffix, prefix, middle) for `suffix_first_percent` of them and `psm` for the
    others. Empty and null texts, and those that hold one of the three marks, stay `plain`; their
    output is the text, null as an empty one, and prefix_chars and middle_chars are null. All draws
    depend on the seed and the id only: rows that share an id are drawn alike, and a null id counts as an
    empty one. Columns of these names are replaced; all others stay. An empty table gives an empty one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))).cast("binary"), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    found = cuts(text, draws[0], draws[1])
    first, second = found["first"].cast("int"), found["second"].cast("int")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (F.when((text == "") | marked | (draws[2] % 100 >= percent), "plain")
            .when(draws[3] % 100 < suffix_first_percent, "spm").otherwise("psm"))
    prefix = F.concat(F.lit(PREFIX), F.substr(text, F.lit(1), first))
    middle = F.concat(F.lit(MIDDLE), F.substr(text, first + 1, second - first))
    suffix = F.concat(F.lit(SUFFIX), F.substr(text, second + 1))
    return docs.withColumns({
        "n_units": found["n"], "form": form,
        "prefix_chars": F.when(form != "plain", found["first"]),
        "middle_chars": F.when(form != "plain", found["second"] - found["first"]),
        "output": F.when(form == "plain", text).when(form == "spm", F.concat(suffix, prefix, middle))
        .otherwise(F.concat(prefix, suffix, middle))})


def original(output: Column | str, form: Column | str) -> Column:
    """The text that an output was made of."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "plain", output).when(form == "spm", F.concat(part[2], part[3], part[1]))
            .otherwise(F.concat(part[1], part[3], part[2])))

"""Pack tokenized documents into training windows of one length, with next to no padding.

Documents arrive one by one. One that is longer than a window fills whole windows first. What is left of it goes to
the fill level that keeps the sum of squared counts of partly filled windows least: so no level piles up, and
later documents of any length find a window that they fill. A level array holds how many windows stand
at each level. If more than `MOST_OPEN` windows are partly filled, and after a task's last document, their
pieces are cut anew so that they fill windows completely.

Each task packs the documents of its partition by itself. What remains of its last window is cut at powers
of two, lengths that need no padding.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tunegraph.llm.bpe import byte_alphabet
from tunegraph.llm.held import held
from tunegraph.llm.token_counts import SPLIT_PATTERN

TOKENIZER_FILE = "byte_bpe_50k.json"
WINDOW = 1024
MOST_OPEN = 1024
END_TOKEN = 0
OUTPUT_WINDOWS = 1024
PIECES = "doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"

_OTHER = re.compile("[^\x00-\u2fff]").search

#: (document's id, its tokens, place of the piece in it, the piece's tokens)
Piece = tuple[int | None, int, int, np.ndarray]


class Packer:
    """Windows being filled; those that are full wait in `full`."""

    def __init__(self, window: int = WINDOW):
        self.window = window
        self.full: list[list[Piece]] = []
        self.counts = np.zeros(window + 1)
        self._open: list[list[list[Piece]]] = [[] for _ in range(window + 1)]

    def add(self, doc_id: int | None, tokens: np.ndarray) -> None:
        whole = len(tokens) // self.window * self.window
        for start in range(0, whole, self.window):
            self.full.append([(doc_id, len(tokens), start, tokens[start:start + self.window])])
        if whole < len(tokens):
            self._place((doc_id, len(tokens), whole, tokens[whole:]))
            if self.counts.sum() > MOST_OPEN:
                self._refill()

    def best_level(self, size: int) -> int:
        """The level, 0 for a new window, from which `size` more tokens add least to the sum of squares."""
        # Half of what moving one window from its level to the one `size` higher adds.
        levels = np.flatnonzero(self.counts[:self.window - size + 1])
        added = self.counts[levels + size] - self.counts[levels] + 1.0
        added[levels + size == self.window] -= 0.5  # full windows don't count
        best = len(added) - 1 - int(np.argmin(added[::-1])) if len(added) else -1
        return int(levels[best]) if best >= 0 and added[best] <= self.counts[size] + 0.5 else 0

    def _place(self, piece: Piece) -> None:
        size = len(piece[3])
        level = self.best_level(size)
        pieces_there = []
        if level:
            pieces_there = self._open[level].pop()
            self.counts[level] -= 1
        pieces_there.append(piece)
        if level + size == self.window:
            self.full.append(pieces_there)
        else:
            self._open[level + size].append(pieces_there)
            self.counts[level + size] += 1

    def _refill(self) -> None:
        """Cut the pieces of all open windows so that at most one stays open."""
        waiting = [piece for level in reversed(self._open) for one in level for piece in one]
        self._open = [[] for _ in range(self.window + 1)]
        self.counts[:] = 0
        now, level = [], 0
        for doc_id, total, start, tokens in waiting:
            while len(tokens):
                part, tokens = tokens[:self.window - level], tokens[self.window - level:]
                now.append((doc_id, total, start, part))
                start, level = start + len(part), level + len(part)
                if level == self.window:
                    self.full.append(now)
                    now, level = [], 0
        if now:
            self._open[level].append(now)
            self.counts[level] = 1

    def finish(self) -> None:
        """Close all windows. The last one is cut into windows as long as powers of two."""
        self._refill()
        left = [piece for level in self._open for one in level for piece in one]
        self._open = [[] for _ in range(self.window + 1)]
        self.counts[:] = 0
        total = sum(len(piece[3]) for piece in left)
        for bit in reversed(range(total.bit_length())):
            size, now = total & 1 << bit, []
            while size:
                doc_id, doc_tokens, start, tokens = left.pop(0)
                now.append((doc_id, doc_tokens, start, tokens[:size]))
                if len(tokens) > size:
                    left.insert(0, (doc_id, doc_tokens, start + size, tokens[size:]))
                size -= len(now[-1][3])
            if now:
                self.full.append(now)


class Encoder:
    """Token ids of whole texts by a byte-level tokenizer file.

    Two libraries read the same vocabulary. The faster one takes texts whose characters all stand below U+3000:
    there the two split alike. Other texts, and those that may hold the special token, go to the other.
    """

    def __init__(self, path: str):
        self._exact = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            vocabulary = json.load(f)["model"]["vocab"]
        code = {character: byte for byte, character in enumerate(byte_alphabet())}
        self._fast = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, special_tokens={}, mergeable_ranks={
            bytes(map(code.__getitem__, token)): i for token, i in vocabulary.items()})

    def encode(self, text: str) -> np.ndarray:
        if "<|" in text or _OTHER(text):
            return np.array(self._exact.encode(text, add_special_tokens=False).ids, np.uint32)
        return self._fast.encode_to_numpy(text)


def _rows(windows: list[list[Piece]], first_id: int) -> pa.RecordBatch:
    rows = []
    for sequence_id, window in enumerate(windows, first_id):
        offset = 0
        for doc_id, doc_tokens, start, tokens in window:
            rows.append((doc_id, start, len(tokens), tokens.astype("<u4").tobytes(), doc_tokens, sequence_id, offset))
            offset += len(tokens)
    kinds = {"token_ids": pa.binary()}
    names = ["doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"]
    return pa.record_batch([pa.array(c, kinds.get(n, pa.int64())) for n, c in zip(names, zip(*rows, strict=True), strict=True)], names)


def packed_windows(docs: DataFrame, window: int = WINDOW, path: str | None = None,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: which tokens of which document lie where in which window.

    A document's tokens are those of its whole text and an end token; a null text has only that. start: its tokens
    before the piece; token_ids: little-endian 32-bit integers; doc_tokens: all of its tokens; offset: the
    piece's place in the window sequence_id, without gaps from 0. Each token lies in exactly one piece. Windows
    hold `window` tokens, a power of two, or another power of two below it. Rows that share an id, or have none, are
    packed as documents of their own under it. Other columns are ignored; an empty table gives an empty result.

    Sequence ids hold the number of the partition, so write the result before it is used more than once.
    """
    if window.bit_count() != 1:
        raise ValueError("a window's length must be a power of two")
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = held(("encoder", path), lambda: Encoder(path))
        packer, next_id = Packer(window), TaskContext.get().partitionId() << 33

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                packer.add(doc_id, np.append(encoder.encode(text.as_py() or ""), np.uint32(END_TOKEN)))
                if len(packer.full) >= OUTPUT_WINDOWS:
                    yield _rows(packer.full, next_id)
                    next_id += len(packer.full)
                    packer.full = []
        packer.finish()
        if packer.full:
            yield _rows(packer.full, next_id)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(pack, PIECES)

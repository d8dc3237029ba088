"""Exact byte-pair encoding in linear time, and decoding by an offset table.

Aho-Corasick finds every vocabulary token inside a word in one pass. The encoder takes the longest
token at each place whose pair with the token before it is *compatible*, and steps back where none
is. Two tokens are compatible if merging their joined text would leave exactly these two; then the
path found is the one that applying all merges by rank would give.

Supported are tokenizer files with a byte alphabet, an end-of-word suffix, and NFC, white-space and
lower-case normalization.
"""

from __future__ import annotations

import json
import os
import re
import struct
from itertools import pairwise
from unicodedata import normalize

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunegraph.llm.held import held

TOKENIZER_FILE = "word_bpe_49k.json"
KEPT_WORDS = 1 << 18
_NEVER = float("inf")
_WORD_END = "\n"
# What the usual split pattern finds in lower-case text of these letters, digits and ASCII signs; much faster.
_WESTERN_WORDS = re.compile("'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-ÿ]+|[0-9]|[^\\sa-zß-öø-ÿ0-9]+")
_OTHER = re.compile("[^\\x00-\\x1b\\x20-\\x7fß-öø-ÿ]").search


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class WordTokens(dict):
    """Word -> its token ids as little-endian 32-bit integers; encodes what it doesn't hold yet."""

    def __init__(self, tokenizer: BpeTokenizer):
        super().__init__()
        self._tokenizer = tokenizer

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.clear()
        ids = self._tokenizer.encode_word(word)
        found = self[word] = struct.pack(f"<{len(ids)}I", *ids)
        return found


class CompatibleTokens(dict):
    """The table of token pairs: (left, right) -> whether merging would leave them as they are."""

    def __init__(self, tokenizer: BpeTokenizer):
        super().__init__()
        self._tokenizer = tokenizer

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= KEPT_WORDS:
            self.clear()
        found = self[pair] = self._tokenizer.first_merge(*pair) == _NEVER
        return found


class BpeTokenizer:
    """One tokenizer file, ready to encode and decode."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
        steps = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or steps != ["NFC", "Replace", "Lowercase"]:
            raise ValueError(f"{path}: only lower-casing BPE with word ends is supported")
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"]
        self.words = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self._alphabet = byte_alphabet()

        self._rank, self._parts, self._edges = {}, {}, ({}, {})
        for rank, (left, right) in enumerate(model["merges"]):
            pair, merged = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            if merged in self._parts or any(self._parts.get(t, (0, 0, -1))[2] >= rank for t in pair):
                raise ValueError(f"{path}: merges must build each token once, from earlier ones")
            self._rank[pair], self._parts[merged] = rank, (*pair, rank)
        self._length, self._found, keys = {}, ahocorasick.Automaton(), {}
        for text, token in vocabulary.items():
            if token in self._parts:
                left, right, rank = self._parts[token]
                if self.first_merge(left, right) != rank:
                    continue  # merging its text gives other tokens
            key = text.removesuffix(suffix) + _WORD_END if text.endswith(suffix) else text
            self._length[token] = len(key)
            self._found.add_word(key, token)
            keys[key] = token
        self._found.make_automaton()
        #: The next shorter token that a token's text begins with.
        self._shorter = {token: next((keys[key[:n]] for n in range(len(key) - 1, 0, -1) if key[:n] in keys), None)
                         for key, token in keys.items()}
        self._compatible = CompatibleTokens(self)
        self._word_tokens = WordTokens(self)

        texts = {i: t for t, i in (vocabulary | self.special).items()}
        pieces = [(texts.get(i, "") + " ").encode() for i in range(max(texts) + 1)]
        self._offsets = np.concatenate(([0], np.cumsum([len(p) for p in pieces])))
        self._buffer = np.frombuffer(b"".join(pieces), np.uint8)

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """What stands at one edge of a token while it is built: (token, rank of the merge that ends it)."""
        edge = self._edges[side].get(token)
        if edge is not None:
            return edge
        until, edge = _NEVER, []
        self._edges[side][token] = edge
        while True:
            edge.append((token, until))
            if token not in self._parts:
                return edge
            until = self._parts[token][2]
            token = self._parts[token][side]

    def first_merge(self, left: int, right: int) -> float:
        """Rank of the first merge across the border of two adjacent tokens' texts."""
        first, ranks = _NEVER, self._rank
        ends = self._edge(left, 1)
        for b, b_until in self._edge(right, 0):
            for a, a_until in ends:
                if (a, b) in ranks:
                    rank = ranks[a, b]
                    # Of two merges of equal rank the left one comes first.
                    if rank < first and rank < a_until and rank <= b_until:
                        first = rank
        return first

    def encode_word(self, word: str) -> list[int]:
        text = "".join(map(self._alphabet.__getitem__, word.encode())) + _WORD_END
        compatible, length, shorter = self._compatible, self._length, self._shorter
        to_try, at = {}, 0
        for _, token in self._found.iter_long(text):
            to_try[at] = token
            at += length[token]
        if at == len(text) and all(map(compatible.__getitem__, pairwise(to_try.values()))):
            return list(to_try.values())  # the longest token fitted each time
        path, at = [], 0
        while at < len(text):
            if at in to_try:
                token = to_try[at]
            else:
                token = next(self._found.iter_long(text, at), (0, None))[1]
            while token is not None and path and not compatible[path[-1], token]:
                token = shorter[token]
            to_try[at] = token
            if token is None:
                # Only one compatible path leads here, so this place never needs another token.
                at -= length[path[-1]]
                to_try[at] = shorter[path.pop()]
            else:
                path.append(token)
                at += length[token]
        return path

    def _split(self, text: str) -> list[str]:
        return (self.words if _OTHER(text) else _WESTERN_WORDS).findall(text)

    def encode(self, text: str | None) -> bytes:
        """Token ids of a whole text as little-endian 32-bit integers; null counts as empty."""
        if not text:
            return b""
        parts = self._special_split.split(text) if "<|" in text else [text]
        found = []
        for part in parts:
            if part in self.special:
                found.append(np.array([self.special[part]], "<u4").tobytes())
            else:
                # A capital sigma lower-cases by itself, whatever follows it.
                clean = normalize("NFC", part).replace("Σ", "σ").lower()
                found += map(self._word_tokens.__getitem__, self._split(clean))
        return b"".join(found)

    def decode(self, ids: bytes | None) -> bytes:
        """UTF-8 text of token ids: their vocabulary texts, separated by spaces."""
        tokens = np.frombuffer(ids or b"", "<u4").astype(np.int64)
        if not len(tokens):
            return b""
        starts = self._offsets[tokens]
        lengths = self._offsets[tokens + 1] - starts
        ends = np.cumsum(lengths)
        places = np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])
        return self._buffer[places[:-1]].tobytes()


def tokenizer(path: str) -> BpeTokenizer:
    """The tokenizer of a file, loaded once in each Python process."""
    return held(("tokenizer", path), lambda: BpeTokenizer(path))


def tokenizer_file(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def encode(text: Column | str, path: str | None = None) -> Column:
    """Token ids of a text column as binary: little-endian 32-bit integers. A null text has none."""
    path = tokenizer_file(path)

    @F.arrow_udf("binary")
    def token_ids(texts: pa.Array) -> pa.Array:
        one = tokenizer(path)
        return pa.array((one.encode(t.as_py()) for t in texts), pa.binary(), size=len(texts))

    return token_ids(text)


def decode(ids: Column | str, path: str | None = None) -> Column:
    """Text of a column of token ids as `encode` gives them. Null gives an empty text."""
    path = tokenizer_file(path)

    @F.arrow_udf("string")
    def text_of(ids: pa.Array) -> pa.Array:
        one = tokenizer(path)
        return pa.array([one.decode(i.as_py()) for i in ids], pa.binary()).cast(pa.string())

    return text_of(ids)


def encode_and_decode(text: Column | str, path: str | None = None) -> Column:
    """struct(token_ids, decoded) of a text column, so that one Python process per task holds the tokenizer."""
    path = tokenizer_file(path)

    @F.arrow_udf("token_ids binary, decoded string")
    def coded(texts: pa.Array) -> pa.Array:
        one = tokenizer(path)
        ids = [one.encode(t.as_py()) for t in texts]
        decoded = pa.array(map(one.decode, ids), pa.binary(), size=len(ids)).cast(pa.string())
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), decoded], ["token_ids", "decoded"])

    return coded(text)


def with_tokens(docs: DataFrame, path: str | None = None, text_col: str = "text") -> DataFrame:
    """`docs` with token_ids, n_tokens and decoded for each whole text.

    Columns of these names are replaced; all other columns and repeated rows stay as they are.
    """
    coded = encode_and_decode(text_col, path)
    return docs.withColumns({"token_ids": coded["token_ids"],
                             "n_tokens": (F.octet_length(coded["token_ids"]) / 4).cast("long"),
                             "decoded": coded["decoded"]})

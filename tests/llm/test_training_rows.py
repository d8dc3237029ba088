"""Fill-in-the-middle rows and packed windows against plain Python. All texts are made up for these tests."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tunegraph.llm import fill_in_middle, packing
from tunegraph.llm.fill_in_middle import counted_texts, original, rearranged
from tunegraph.llm.packing import Encoder, Packer, packed_windows

SHARED = " ".join(f"shared{i % 91} é{i}" for i in range(400))
TEXTS = [None, "", " ", "\n\n", "one", " one", "one ", "日本 x  y\t", "a<S>b c", "<P", "x <M", SHARED, "other start " + SHARED,
         SHARED + "\x0b", "ab" * 3000, "a" * 5000, " " * 3000, "  a" * 3000, "\U0001f923 <|endoftext|> \U0001f923", SHARED * 40]
UNITS = re.compile("[\x20\x09-\x0d]*[^\x20\x09-\x0d]+|[\x20\x09-\x0d]+")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i % 50 else None, TEXTS[i % len(TEXTS)], i, "kept") for i in range(12 * len(TEXTS))]
    return spark.createDataFrame(rows, "doc_id long, text string, output long, n string").repartition(3)


def test_chunk_counts_find_every_word(monkeypatch):
    monkeypatch.setattr(fill_in_middle, "CHUNK_BITS", 4)
    fill_in_middle._counts.clear()
    for text, found in zip(TEXTS, counted_texts(pa.array(TEXTS)), strict=True):
        ends = [0, *(m.end() for m in UNITS.finditer(text or ""))]
        assert found.units == len(ends) - 1
        assert [found.characters_until(u) for u in range(len(ends))][:500] == ends[:500]


def _expected(doc_id, text):
    text, key = text or "", "" if doc_id is None else doc_id
    digest = sha256(f"42:{key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    units = UNITS.findall(text)
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h4 % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_rearranged_and_restored(docs):
    found = rearranged(docs)
    rows = found.select("doc_id", "text", "n", "n_units", "form", "prefix_chars", "middle_chars", "output",
                        original("output", "form").alias("restored")).collect()
    assert len(rows) == docs.count() and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output) == _expected(r.doc_id, r.text)
        assert r.restored == (r.text or "") and r.n == "kept"
    assert rearranged(docs.limit(0)).count() == 0


def test_both_tokenizer_libraries_agree_below_the_limit():
    encoder = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    for code in range(0x3000):
        c = chr(code)
        text = f"{c}a{c}b 1{c}2 !{c}?  {c} {c}{c}  x\n{c}\n{c}"
        assert encoder.encode(text).tolist() == encoder._exact.encode(text, add_special_tokens=False).ids


def test_levels_are_chosen_by_the_sum_of_squares():
    rng = np.random.default_rng(3)
    packer = Packer(16)
    for size in rng.integers(1, 16, 400).tolist():
        before = packer.counts.copy()
        costs = {}
        for level in range(17 - size):
            if level == 0 or before[level]:
                after = before.copy()
                after[level] -= level > 0
                after[level + size] += level + size < 16
                costs[level] = (after ** 2).sum()
        assert costs[packer.best_level(size)] == min(costs.values())
        packer.add(0, np.arange(size))


def test_few_windows_stay_open_whatever_the_sizes(monkeypatch):
    monkeypatch.setattr(packing, "MOST_OPEN", 20)
    packer = Packer(16)
    for _ in range(500):
        packer.add(0, np.arange(11))
        assert packer.counts.sum() <= 20
    packer.finish()
    filled = [sum(len(piece[3]) for piece in window) for window in packer.full]
    assert sum(filled) == 5500 and filled.count(16) == 5500 // 16 and sorted(set(filled)) == [4, 8, 16]


def test_every_token_lies_in_one_window(docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    one_each = docs.where("doc_id is not null")
    windows, documents = defaultdict(list), defaultdict(list)
    for r in packed_windows(one_each).collect():
        assert r.length == len(r.token_ids) // 4
        windows[r.sequence_id].append((r.offset, r.length))
        documents[r.doc_id].append(r)
    for pieces in windows.values():
        pieces.sort()
        assert [o for o, _ in pieces] == np.cumsum([0, *(n for _, n in pieces)])[:-1].tolist()
        assert sum(n for _, n in pieces).bit_count() == 1 and sum(n for _, n in pieces) <= 1024
    assert sum(sum(n for _, n in w) < 1024 for w in windows.values()) <= 3 * 10
    for row in one_each.collect():
        pieces = sorted(documents[row.doc_id], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.token_ids for r in pieces), "<u4").tolist()
        assert ids == [*library.encode(row.text or "", add_special_tokens=False).ids, 0]
        assert {r.doc_tokens for r in pieces} == {len(ids)}
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
    assert packed_windows(docs.where("doc_id is null")).count() >= 5
    assert packed_windows(docs.limit(0)).count() == 0

"""Score texts with a bigram model over all words of the corpus, held in Elias-Fano tries.

The model is Dirichlet-smoothed: P(w | v) = (n(v, w) + m * P(w)) / (n(v) + m). A text is read as a ring:
its end token comes before its first word. Every token is then once the word and once the context,
so the score is a sum of terms that each need the counts of one word only. That lets one shuffle by word
bring training counts and the tokens to be scored together, at any size of the corpus.

Each shard of words builds a trie of the words and, below each, the words seen before it. A key of the
second level is the word's place followed by 32 bits of the context's hash, so the level rises throughout and
is searched relative to the word. A word with more tokens than a shard should hold is spread by its context.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunegraph.llm.elias_fano import MonotoneSequence, mapped
from tunegraph.llm.words import mix, signed, word_hashes
from tunegraph.session import stored

SMOOTHING = 500.0
SHARD_TOKENS = 2_000_000
BLOCK_TOKENS = 1_000_000
LEVELS = 1 << 16
END = np.uint64(0x5851F42D4C957F2D)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with one end token after each text."""
    hashes, offsets = word_hashes(texts)
    return np.insert(hashes, offsets[1:], END), offsets + np.arange(len(offsets))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word stands in training texts and in all texts."""
    for batch in batches:
        for learned in (True, False):
            texts = batch.filter(pc.equal(batch.column(0), learned)).column(1)
            words, counts = np.unique(_tokens(texts)[0], return_counts=True)
            yield pa.record_batch([pa.array(signed(words)), pa.array(counts * learned), pa.array(counts)], ["word", "n", "all"])


def _deal(shards: int, frequent: np.ndarray):
    """Tasks that sort blocks of tokens by shard and word; one row for each block and shard."""

    def block(number: int, ids: list[pa.Array], learned: list[pa.Array], words: list[np.ndarray], texts: list[np.ndarray]) -> pa.RecordBatch:
        ids, learned = (pa.concat_arrays(x) for x in (ids, learned))
        sizes = np.concatenate([np.diff(o) for o in texts])
        word, doc = np.concatenate(words), np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        ends = np.cumsum(sizes)
        context = np.roll(word, 1)
        context[ends - sizes] = END
        context = (mix(context) >> np.uint64(32)).astype(np.uint32)
        spread = np.where(np.isin(word, frequent), mix(word ^ context), word) if len(frequent) else word
        order = np.argsort(spread)
        word, context, doc = word[order], context[order], doc[order]
        # Shards are ranges of the hash, so the tokens are sorted by shard too.
        shard = ((spread[order] >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
        rows, ids, learned = [], ids.to_numpy(zero_copy_only=False), learned.to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.concatenate(([True], shard[1:] != shard[:-1]))).tolist()
        for a, b in zip(starts, [*starts[1:], len(shard)], strict=True):
            docs, places = np.unique(doc[a:b], return_inverse=True)
            new = np.flatnonzero(np.concatenate(([True], word[a + 1:b] != word[a:b - 1])))
            rows.append((number, int(shard[a]), ids[docs].astype("<i8").tobytes(), learned[docs].astype(np.uint8).tobytes(),
                         word[a:b][new].tobytes(), np.diff(np.append(new, b - a)).astype("<u4").tobytes(),
                         context[a:b].tobytes(), places.astype("<u4").tobytes()))
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), *[pa.binary()] * 6), strict=True)],
                               ["block", "shard", "ids", "learned", "words", "runs", "contexts", "docs"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, number = [[], [], [], []], TaskContext.get().partitionId() << 32
        for batch in batches:
            if batch.num_rows:
                words, texts = _tokens(batch.column(2))
                for kept, new in zip(held, (batch.column(0), batch.column(1), words, texts), strict=True):
                    kept.append(new)
                if sum(map(len, held[2])) >= BLOCK_TOKENS:
                    yield block(number, *held)
                    held, number = [[], [], [], []], number + 1
        if held[0]:
            yield block(number, *held)

    return deal


class Trie:
    """The words of a shard and the contexts seen before each, with the logarithm of each smoothed count."""

    def __init__(self, words: np.ndarray, contexts: np.ndarray, share):
        """Sorted by word and context. share: smoothed count of a word without regard to the context."""
        new_word = np.concatenate(([True], words[1:] != words[:-1])) if len(words) else np.zeros(0, bool)
        new_pair = new_word.copy()
        new_pair[1:] |= contexts[1:] != contexts[:-1]
        firsts, pairs = np.flatnonzero(new_word), np.flatnonzero(new_pair)
        self.words = MonotoneSequence(words[firsts] >> np.uint64(1))
        self._exact = mapped(words[firsts])
        self.counts = mapped(np.diff(np.append(firsts, len(words))))
        place = (np.cumsum(new_word) - 1)[pairs].astype(np.uint64)
        self.below = MonotoneSequence((place << np.uint64(32)) | contexts[pairs])
        values = np.log10(np.diff(np.append(pairs, len(words))) + share(words[pairs], self.counts[place.astype(np.int64)]))
        self._floor = float(values.min()) if len(values) else 0.0
        self._step = (float(values.max()) - self._floor) / (LEVELS - 1) if len(values) else 0.0
        self._values = mapped(np.rint((values - self._floor) / (self._step or 1.0)).astype(np.uint16))

    def find_word(self, words: np.ndarray) -> np.ndarray:
        """Place of each word, or -1."""
        if not self.words.size:
            return np.full(len(words), -1)
        place = self.words.successor(words >> np.uint64(1))
        at = np.minimum(place, self.words.size - 1)
        # Two hashes that differ in the last bit only stand side by side.
        at = np.where((self._exact[at] != words) & (at + 1 < self.words.size), at + 1, at)
        return np.where(self._exact[at] == words, at, -1)

    def find_context(self, places: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(known, logarithm of the smoothed count) of contexts below known words."""
        keys = (places.astype(np.uint64) << np.uint64(32)) | contexts
        at = np.minimum(self.below.successor(keys), self.below.size - 1)
        return self.below.at(at) == keys, self._floor + self._step * self._values[at]


def _score(total: int, distinct: int, frequent: np.ndarray, frequent_counts: np.ndarray):
    """Tasks that build the trie of a shard and score the shard's tokens."""

    def known_count(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The whole corpus's count where the word is spread over shards."""
        if not len(frequent):
            return counts
        at = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
        return np.where(frequent[at] == words, frequent_counts[at], counts)

    def share(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return SMOOTHING * (known_count(words, counts) + 0.5) / (total + 0.5 * (distinct + 1))

    def score(shard: pa.Table) -> pa.Table:
        def read(name: str, kind: str) -> list[np.ndarray]:
            return [np.frombuffer(b.as_buffer(), kind) for b in shard[name]]

        ids, doc_places = read("ids", "<i8"), read("docs", "<u4")
        starts = np.concatenate(([0], np.cumsum([len(i) for i in ids])))[:-1]
        docs = np.concatenate([d + np.int64(s) for d, s in zip(doc_places, starts, strict=True)])
        words = np.concatenate([np.repeat(w, r) for w, r in zip(read("words", "<u8"), read("runs", "<u4"), strict=True)])
        contexts, learned = np.concatenate(read("contexts", "<u4")), np.concatenate(read("learned", "u1"))[docs].astype(bool)
        order = np.lexsort((contexts, words))
        words, contexts, docs, learned = words[order], contexts[order], docs[order], learned[order]
        trie = Trie(words[learned], contexts[learned], share)

        first = np.flatnonzero(np.concatenate(([True], (words[1:] != words[:-1]) | (contexts[1:] != contexts[:-1]))))
        pair_words, runs = words[first], np.diff(np.append(first, len(words)))
        place = trie.find_word(pair_words)
        seen = place >= 0
        count = known_count(pair_words, np.where(seen, trie.counts[place], 0) if trie.words.size else np.zeros(len(first), np.int64))
        value = np.log10(share(pair_words, count))
        if seen.any():
            known, found = trie.find_context(place[seen], contexts[first][seen])
            value[seen] = np.where(known, found, value[seen])
        value -= np.log10(count + SMOOTHING)

        def by_doc(values: np.ndarray) -> pa.Array:
            sums = np.bincount(docs, np.repeat(values, runs), minlength=int(starts[-1]) + len(ids[-1]))
            return pa.array([part.tobytes() for part in np.split(sums, starts[1:])], pa.binary())

        return pa.table({"block": shard["block"], "ids": shard["ids"], "n_tokens": by_doc(np.ones(len(first))),
                         "n_known": by_doc((count > 0).astype(float)), "base": by_doc(np.log10(count + 0.5)), "score": by_doc(value)})

    return score


def _add_up(parts: pa.Table) -> pa.Table:
    """The sums of each document in a block, from those that the shards found."""
    ids, *sums = (np.frombuffer(b"".join(parts[c].to_pylist()), kind) for c, kind in
                  (("ids", "<i8"), ("n_tokens", "<f8"), ("n_known", "<f8"), ("base", "<f8"), ("score", "<f8")))
    ids, place = np.unique(ids, return_inverse=True)
    n_tokens, n_known, base, score = (np.bincount(place, s) for s in sums)
    return pa.table({"id": ids, "n_tokens": n_tokens.astype(np.int64), "n_known": n_known.astype(np.int64), "base": base, "score": score})


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score) of every text.

    The model learns from all rows for which `learn` is true. Words stand between white space, A-Z count as
    a-z, and one end token follows each text; a null text has only that. n_known: tokens found in training;
    train_tokens: all of those; base_score: log10 probability by word counts alone; score: by the model.
    Rows that share an id are added up; a null id stays null. Other columns are ignored. An empty table gives
    an empty result, and a table without training rows knows no word.
    """
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-1 << 63)).alias("id"),
                       F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text_col).alias("text"))
    counts = stored(rows.select("learn", "text").mapInArrow(_count, "word long, n long, all long")
                    .groupBy("word").agg(F.sum("n").alias("n"), F.sum("all").alias("all")), "word-counts")
    sums = counts.agg(F.sum("n").alias("total"), F.count_if(F.col("n") > 0).alias("distinct"), F.sum("all").alias("all")).first()
    total, distinct, everything = sums["total"] or 0, sums["distinct"], sums["all"] or 0
    shards = max(1, -(-everything // SHARD_TOKENS))
    # No more words than shards can have more tokens than a shard's share.
    often = (counts.where(F.col("all") > max(1, everything // shards)).select("word", "n").toPandas()
             .sort_values("word", key=lambda w: w.astype("uint64")))
    frequent, frequent_counts = often["word"].to_numpy(np.int64).view(np.uint64), often["n"].to_numpy(np.int64)
    dealt = rows.mapInArrow(_deal(shards, frequent), "block long, shard long, ids binary, learned binary, words binary, "
                                                     "runs binary, contexts binary, docs binary")
    # A shard's sums travel as one row for each block of texts, so rows grow with the tokens, not with texts times shards.
    parts = dealt.groupBy("shard").applyInArrow(_score(total, distinct, frequent, frequent_counts),
                                                "block long, ids binary, n_tokens binary, n_known binary, base binary, score binary")
    scored = parts.groupBy("block").applyInArrow(_add_up, "id long, n_tokens long, n_known long, base double, score double")
    base = F.sum("base") - F.sum("n_tokens") * F.log10(F.lit(total + 0.5 * (distinct + 1)))
    return (scored.groupBy("id").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        base.alias("base_score"), F.sum("score").alias("score"))
        .withColumn("id", F.nullif("id", F.lit(-1 << 63))).withColumnRenamed("id", id_col))

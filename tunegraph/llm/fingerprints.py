"""Document fingerprints that change little when the text changes little.

Every byte triplet inside a sliding window of five bytes is hashed into one of `BUCKETS` counters.
The fingerprint holds, for each counter, the quartile it falls in (two bits), and a code for the
text's length. Two fingerprints are compared counter by counter; the likeness is 1 for equal
fingerprints and about 0 for unrelated byte statistics.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 256
WINDOW = 5
# Which two earlier bytes of the window stand with the newest one.
EARLIER = ((1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4))
LENGTH_STEP = 1.1
#: Mean step between the quartiles of two unrelated counters, when a step of three counts twice.
_UNRELATED = 1.625
_STEP_COST = np.array([0, 1, 2, 6], np.int64)
_PIECE = 1 << 20


def triplet_counts(data: np.ndarray) -> np.ndarray:
    """Hashed triplets of a byte array per bucket. Texts under five bytes count as padded with zeros."""
    counts = np.zeros(BUCKETS, np.int64)
    if not len(data):
        return counts
    data = np.concatenate((data, np.zeros(max(0, WINDOW - len(data)), np.uint8)))
    for start in range(0, len(data) - WINDOW + 1, _PIECE):
        piece = data[start:start + _PIECE + WINDOW - 1].astype(np.uint32)
        end = len(piece)
        newest = piece[WINDOW - 1:] * np.uint32(0x9E3779B1)
        for salt, (i, j) in enumerate(EARLIER, 1):
            key = (newest + piece[WINDOW - 1 - i:end - i] * np.uint32(0x85EBCA77)
                   + piece[WINDOW - 1 - j:end - j] * np.uint32(0xC2B2AE3D) + np.uint32(salt * 0x27D4EB2F & 0xFFFFFFFF))
            key ^= key >> np.uint32(15)
            key *= np.uint32(0x2C1B3C6D)
            counts += np.bincount(key >> np.uint32(24), minlength=BUCKETS)
    return counts


def digest(data: np.ndarray) -> np.ndarray:
    """Length code, then the quartile (0 to 3) of each bucket."""
    counts = triplet_counts(data)
    ordered = np.sort(counts)
    quartiles = ordered[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    length = min(255, round(np.log1p(len(data)) / np.log(LENGTH_STEP)))
    return np.concatenate(([length], (counts[:, None] > quartiles).sum(axis=1))).astype(np.uint8)


def as_text(found: np.ndarray) -> str:
    """A digest as lowercase hex: two digits of length, then four buckets in two digits."""
    body = found[1:].reshape(-1, 4)
    packed = body[:, 0] << 6 | body[:, 1] << 4 | body[:, 2] << 2 | body[:, 3]
    return bytes([found[0], *packed.tolist()]).hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """1 for equal digests, falling with each bucket's quartile step and with the length, at least 0."""
    apart = np.abs(a.astype(np.int64) - b)
    score = _STEP_COST[apart[1:]].sum() + min(int(apart[0]), BUCKETS // 4)
    return float(1 - min(1.0, score / (_UNRELATED * BUCKETS)))


def _compare_with_next(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream rows in order, holding one text back until the next one of its range is there."""
    held = None
    for batch in batches:
        out = []
        for part, guest, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            made = digest(np.frombuffer(text.encode(), np.uint8))
            if held and held[0] == part:
                _, old_id, old, old_digest = held
                replaced = len(old) // 4
                edited = old[:len(old) - replaced] + text[:replaced]
                new = digest(np.frombuffer(edited.encode(), np.uint8))
                out.append((old_id, len(old), edited, as_text(old_digest), as_text(new),
                            likeness(old_digest, new), likeness(old_digest, made)))
            held = None if guest else (part, doc_id, text, made)
        columns = list(zip(*out, strict=True)) or [[]] * len(_RESULT)
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, _RESULT.values(), strict=True)], list(_RESULT))


_RESULT = {"id": pa.int64(), "n_chars": pa.int64(), "edited": pa.string(), "fingerprint": pa.string(),
           "edited_fingerprint": pa.string(), "near_edited": pa.float64(), "near_next": pa.float64()}


def fingerprints_of_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each text and an edit of it, and tell how alike they are.

    The edit replaces the last quarter of the code points (rounded down) by the first as many of the
    next document, by ascending id; the first document follows the last. Returns the id, n_chars,
    edited (text), fingerprint, edited_fingerprint, near_edited and near_next (likeness to the edit
    and to the next document). A null text counts as empty; rows with equal ids follow each other by
    text; null ids come first. Other columns are ignored; an empty table gives an empty result.

    Texts are shuffled once, into ranges of ids. Each range also gets a copy of the row that follows
    it, so tasks stream through their rows and hold two texts at a time.
    """
    least = -(1 << 63)
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(least)).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)]
    found = rows.agg(F.min("id").alias("first"), F.percentile_approx("id", shares or [0.5], 100 * ranges).alias("borders")).first()
    borders = np.array(sorted({found["first"], *found["borders"]}) if found["borders"] else [least], np.int64)

    @F.arrow_udf("array<int>")
    def places(ids: pa.Array) -> pa.Array:
        ids = ids.to_numpy(zero_copy_only=False)
        at = np.searchsorted(borders, ids, side="right") - 1
        return pa.array([[a, (a - 1) % len(borders)] if borders[a] == i else [a]
                         for a, i in zip(at.tolist(), ids.tolist(), strict=True)], pa.list_(pa.int32()))

    placed = (rows.select("*", F.posexplode(places("id")).alias("guest", "part"))
              .repartition(ranges, "part").sortWithinPartitions("part", "guest", "id", "text")
              .select("part", "guest", "id", "text"))
    schema = "id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return placed.mapInArrow(_compare_with_next, schema).withColumn("id", F.nullif("id", F.lit(least))).withColumnRenamed("id", id_col)

"""Nearest vectors by cosine, found by counting collisions on many one-dimensional projections.

Unit vectors are projected onto `PROJECTIONS` random lines and sorted along each. Around a query a window
is opened on every line, as wide as the search radius asks for. Vectors inside enough windows are
compared exactly. The radius grows, and with it all windows, until the k nearest found lie within it.

Vectors are dealt into blocks of bounded size. Each query is searched in its own block first. The distance of its
k-th neighbour there is the radius for all other blocks, so that each of them is searched in one step.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunegraph.session import stored

BLOCK = 4096
BLOCK_QUERIES = 16384
PROJECTIONS = 64
# Half a window's width in radii: a vector at the radius is in a window with a probability of 0.77.
WINDOW = 1.2
LEAST_COLLISIONS = 38
FIRST_RADIUS, GROWTH = 0.4, 1.3
LEAST_RADIUS = 1e-6
# Projections of unit vectors on these lines stay far within half of this, so all lines fit into one sorted array.
LINE_LENGTH = 1024.0
LONG, DOUBLE, VECTOR = pa.int64(), pa.float64(), pa.list_(pa.float64())


def _scaled(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    """The vectors, each divided by a power of two so that its length neither overflows nor vanishes."""
    vectors = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


class ProjectionIndex:
    """Sorted projections of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        """ids: ascending, each once."""
        self.ids, self.vectors, self.lengths = ids, vectors, _lengths(vectors)
        self.lines = np.random.default_rng(7).standard_normal((vectors.shape[1], PROJECTIONS))
        self._starts = np.arange(PROJECTIONS) * LINE_LENGTH
        projected = ((self.vectors / self.lengths[:, None]) @ self.lines).T
        order = np.argsort(projected, axis=1)
        self._sorted = (np.take_along_axis(projected, order, axis=1) + self._starts[:, None]).ravel()
        self._order = order.astype(np.uint32).ravel()

    def nearest(self, query_id: int, query: np.ndarray, k: int, least: float | None = None) -> list[tuple[float, int]]:
        """(cosine, id) of the k nearest other vectors, ties to the smaller id; only those of `least` or more if given."""
        length = np.sqrt((query * query).sum())
        centre = (query / length) @ self.lines + self._starts
        hits, scores = np.zeros(len(self.ids), np.int64), np.full(len(self.ids), -np.inf)
        others = self.ids != query_id
        # Unit vectors at distance r have the cosine 1 - r * r / 2.
        radius = FIRST_RADIUS if least is None else max(LEAST_RADIUS, np.sqrt(max(0.0, 2 - 2 * least)))
        begin = end = np.searchsorted(self._sorted, centre)
        while True:
            a, b = (np.searchsorted(self._sorted, centre + side * WINDOW * radius) for side in (-1, 1))
            new_parts = [self._order[i:j] for i, j in zip([*a.tolist(), *end.tolist()], [*begin.tolist(), *b.tolist()], strict=True)]
            begin, end = a, b
            hits += np.bincount(np.concatenate(new_parts), minlength=len(hits))
            new = np.flatnonzero((hits >= LEAST_COLLISIONS) & others & np.isneginf(scores))
            scores[new] = (self.vectors[new] * query).sum(axis=1) / (self.lengths[new] * length)
            found = np.count_nonzero(~np.isneginf(scores))
            everything = int((end - begin).sum()) == len(self._order)
            if everything or least is not None or found >= k and np.partition(scores, -k)[-k] >= 1 - radius * radius / 2:
                best = [i for i in np.argsort(-scores, kind="stable")[:k] if scores[i] >= (-np.inf if least is None else least)]
                return [(float(scores[i]), int(self.ids[i])) for i in best if not np.isneginf(scores[i])]
            radius *= GROWTH


def _index(table: pa.Table) -> tuple[ProjectionIndex, np.ndarray]:
    """The block's index, and which of its vectors ask. Of rows that share an id the least vector counts."""
    ids, vectors, asks = table["id"].to_numpy(), _scaled(table["vector"], len(table)), table["asks"].to_numpy()
    order = np.lexsort((*vectors.T[::-1], ids))
    _, first = np.unique(ids[order], return_index=True)
    return ProjectionIndex(ids[order][first], vectors[order][first]), np.maximum.reduceat(asks[order], first)


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 5, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): for each row where `queries` is true, its k nearest other rows.

    score is the cosine in double precision; ranks start at 1, ties go to the smaller id. Vectors that are
    null, zero, or hold a null or a number that isn't finite take no part, nor do rows without an id; vectors
    of different lengths never meet. Rows that share an id count as one. Other columns are ignored. An empty
    table, or one without queries, gives an empty result.
    """
    value = F.col("vector")
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          F.coalesce(queries, F.lit(False)).alias("asks")).where(F.col("id").isNotNull() & sound)
    count = rows.agg(F.count("*").alias("all"), F.count_if("asks").alias("asking")).first()
    blocks, parts = max(1, -(-count["all"] // BLOCK)), max(1, -(-count["asking"] // BLOCK_QUERIES))
    data = rows.withColumns({"length": F.size("vector"), "block": F.pmod(F.xxhash64("id"), F.lit(blocks))})

    def search_own_block(table: pa.Table) -> pa.Table:
        index, asks = _index(table)
        found = [index.nearest(int(index.ids[i]), index.vectors[i], k) for i in np.flatnonzero(asks)]
        return pa.table([
            pa.array(index.ids[asks], LONG), pa.array(list(index.vectors[asks]), VECTOR),
            pa.array([near[-1][0] if len(near) == k else None for near in found], DOUBLE),
            pa.array([[i for _, i in near] for near in found], pa.list_(LONG)), pa.array([[s for s, _ in near] for near in found], VECTOR),
            pa.repeat(table["length"][0], len(found)), pa.repeat(table["block"][0], len(found)),
        ], ["query_id", "vector", "least", "ids", "scores", "length", "own_block"])

    asked = stored(data.groupBy("length", "block").applyInArrow(
        search_own_block, "query_id long, vector array<double>, least double, ids array<long>, scores array<double>, "
                          "length int, own_block long"), "own-block-neighbours")

    def search_other_block(data: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(data) and len(asked):
            index, _ = _index(data)
            for query_id, query, least in zip(asked["query_id"].to_pylist(), _scaled(asked["vector"], len(asked)),
                                              asked["least"].to_pylist(), strict=True):
                found += [(query_id, other, score) for score, other in index.nearest(query_id, query, k, least)]
        columns = list(zip(*found, strict=True)) or [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (LONG, LONG, DOUBLE), strict=True)], ["query_id", "id", "score"])

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    key = ["length", "block", "part"]
    elsewhere = (asked.select("query_id", "vector", "least", "length", "own_block", every(blocks).alias("block"),
                              F.pmod(F.xxhash64("query_id"), F.lit(parts)).alias("part")).where("block != own_block"))
    others = data.withColumn("part", every(parts)).groupBy(*key).cogroup(elsewhere.groupBy(*key)).applyInArrow(
        search_other_block, "query_id long, id long, score double")
    own = asked.select("query_id", F.explode(F.arrays_zip("ids", "scores")).alias("n")).select("query_id", "n.ids", "n.scores")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return own.union(others).toDF("query_id", "id", "score").withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")

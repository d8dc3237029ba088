"""Exact k nearest tracks by Euclidean distance over unit-range audio features.

Comparing every two tracks is quadratic. The search deals the tracks into cells of neighbours instead:

* Tracks with the same feature vector are one search point that carries its ``k + 1`` smallest track ids
  (window group limit before the exchange), so a vector shared by a third of the catalog costs one point.
* The cells come from halving a bounded sample of the points again and again along its widest feature. The
  sample only sets the work: every point lies in a cell, and each cell's true bounds are taken from all its points.
* Each point is first compared with its own cell. The distance of its ``k + 1``-th candidate then tells which other
  cells can hold a nearer one, and the point is compared with exactly those. No farther cell can change the result.

A task holds one cell and the points that visit it. Between tasks travel a visit per point and cell near it
and the few candidates found there, never the pairs compared.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunegraph.session import stored

# The seven unit-range features of the distance, in the order the distance sums them.
NEIGHBOR_FEATURES = [
    "danceability", "energy", "valence", "acousticness", "speechiness", "liveness",
    "instrumentalness",
]

MOST_CELLS = 8192
SAMPLED_PER_CELL = 32
# Pairs compared at once by a task.
_PAIRS = 1 << 20
# Covers the rounding of squared distances, so that no tie is cut off before it is ranked.
_SLACK = 1 + 1e-9


def _vector_reader(width: int) -> Callable[[pa.Array | pa.ChunkedArray], np.ndarray]:
    """Reads a list column as a matrix. An inner function travels to the tasks whole, so they need no installed package."""

    def vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        return flat.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)

    return vectors


def _cells(sample: np.ndarray, wanted: int, dims: list[int]) -> Callable[[np.ndarray], np.ndarray]:
    """Halve the sample along its widest feature until about ``wanted`` parts are left; gives each vector's part."""
    least, nodes, open_parts = max(1, len(sample) // wanted), [[0, np.inf, 0, 0]], [(0, sample)]
    while open_parts:
        node, part = open_parts.pop()
        if len(part) <= least:
            nodes[node] = [0, np.inf, node, node]
            continue
        dim = max(dims, key=lambda d: part[:, d].std())
        cut = np.median(part[:, dim])
        below = part[:, dim] <= cut
        if below.all():  # most values are the largest one
            below = part[:, dim] < cut
            cut = np.nextafter(cut, -np.inf)
        if below.all() or not below.any():
            nodes[node] = [0, np.inf, node, node]
            continue
        nodes[node] = [dim, cut, len(nodes), len(nodes) + 1]
        open_parts += [(len(nodes), part[below]), (len(nodes) + 1, part[~below])]
        nodes += [None, None]
    dim, cut, low, high = (np.array(c) for c in zip(*nodes, strict=True))

    def cell_of(vectors: np.ndarray) -> np.ndarray:
        at = np.zeros(len(vectors), np.int64)
        while True:
            after = np.where(vectors[np.arange(len(vectors)), dim[at]] <= cut[at], low[at], high[at])
            if (after == at).all():
                return at
            at = after

    return cell_of


def _compare(keep: int, width: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Compare visiting points (vid, v, bound) with a cell's points (held, ids): the candidates up to the bound.

    ``bound`` is a squared distance; without one, it is that of the ``keep``-th nearest point of the cell.
    """
    vectors = _vector_reader(width)

    def compare(visitors: pa.Table, cell: pa.Table) -> pa.Table:
        asked, held = vectors(visitors["v"]), vectors(cell["held"])
        bounds = visitors["bound"].to_numpy()
        found = []
        step = max(1, _PAIRS // max(1, len(held)))
        for start in range(0, len(asked) if len(held) else 0, step):
            part, squares = asked[start:start + step], None
            for d in range(width):
                apart = part[:, d, None] - held[None, :, d]
                squares = apart * apart if squares is None else squares + apart * apart
            bound = bounds[start:start + step]
            if np.isnan(bound).any():
                bound = np.partition(squares, keep - 1, axis=1)[:, keep - 1] if len(held) >= keep else np.full(len(part), np.inf)
            row, column = np.nonzero(squares <= bound[:, None] * _SLACK)
            found.append((row + start, column, np.sqrt(squares[row, column])))
        rows, columns, distances = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3
        return pa.table({"vid": visitors["vid"].take(pa.array(rows)), "distance": pa.array(distances, pa.float64()),
                         "ids": cell["ids"].take(pa.array(columns))})

    return compare


def nearest_tracks(tracks: DataFrame, k: int = 5, features: list[str] | None = None,
                   grid_dims: int = 7, per_cell: float = 1024.0) -> DataFrame:
    """track_id, rank (1..k), neighbor_id, distance for tracks with every feature set.

    Ranking is by distance, then neighbor id. A track with fewer than ``k`` other
    eligible tracks gets as many rows as there are. Cells hold about ``per_cell`` points and are cut along the
    ``grid_dims`` features with the widest spread; both only set the work.
    """
    features = list(features or NEIGHBOR_FEATURES)
    width, keep = len(features), k + 1
    vectors = _vector_reader(width)
    eligible = stored(tracks.select("track_id", *features).dropna(subset=features), "eligible-tracks")

    by_vector = Window.partitionBy(*features).orderBy("track_id")
    points = stored(
        eligible.withColumn("r", F.row_number().over(by_vector)).filter(F.col("r") <= keep)
        .groupBy(*features).agg(F.array_sort(F.collect_list("track_id")).alias("ids"))
        .select(F.col("ids")[0].alias("vid"), F.array(*features).alias("v"), "ids"), "points")
    n = points.count()
    if n == 0:
        return tracks.sparkSession.createDataFrame([], "track_id string, rank int, neighbor_id string, distance double")

    wanted = int(min(MOST_CELLS, max(1, n // max(1.0, per_cell))))
    step = max(1, n // (wanted * SAMPLED_PER_CELL))
    sample = vectors(points.where(F.pmod(F.xxhash64("vid"), F.lit(step)) == 0).select("v").toArrow()["v"])
    spread = sample.std(axis=0) if len(sample) else np.zeros(width)
    cell_of = _cells(sample, wanted, sorted(range(width), key=lambda d: -spread[d])[:max(1, grid_dims)])

    @F.arrow_udf("long")
    def cell(v: pa.Array) -> pa.Array:
        return pa.array(cell_of(vectors(v)))

    points = stored(points.withColumn("cell", cell("v")), "points-in-cells")
    edges = points.groupBy("cell").agg(*[f(F.col("v")[d]).alias(f"{f.__name__}{d}") for f in (F.min, F.max) for d in range(width)]).toPandas()
    cells, low, high = edges["cell"].to_numpy(), edges.iloc[:, 1:width + 1].to_numpy(), edges.iloc[:, width + 1:].to_numpy()

    @F.arrow_udf("array<long>")
    def cells_near(v: pa.Array, own: pa.Array, bound: pa.Array) -> pa.Array:
        near = []
        for vector, home, most in zip(vectors(v), own.to_pylist(), bound.to_pylist(), strict=True):
            outside = np.maximum(np.maximum(low - vector, vector - high), 0.0)
            near.append(cells[((outside * outside).sum(axis=1) <= most * _SLACK) & (cells != home)])
        return pa.array(near, pa.list_(pa.int64()))

    def visit(visitors: DataFrame) -> DataFrame:
        held = points.select(F.col("cell").alias("at"), F.col("v").alias("held"), F.col("ids").alias("ids"))
        return visitors.groupBy("cell").cogroup(held.groupBy("at")).applyInArrow(
            _compare(keep, width), "vid string, distance double, ids array<string>")

    def nearest(found: DataFrame) -> DataFrame:
        each = found.select("vid", "distance", F.explode("ids").alias("neighbor_id"))
        return each.groupBy("vid").agg(F.slice(F.array_sort(F.collect_list(F.struct("distance", "neighbor_id"))), 1, keep).alias("near"))

    at_home = stored(nearest(visit(points.select("vid", "v", "cell", F.lit(float("nan")).alias("bound")))), "near-in-cell")
    farthest = F.when(F.size("near") == keep, F.element_at("near", -1)["distance"]).otherwise(float("inf"))
    bounded = points.join(at_home, "vid").select("vid", "v", "cell", (farthest * farthest).alias("bound"))
    away = visit(bounded.select("vid", "v", "bound", F.explode(cells_near("v", "cell", "bound")).alias("cell")))
    found = nearest(at_home.select("vid", F.explode("near").alias("e")).select(
        "vid", "e.distance", F.array("e.neighbor_id").alias("ids")).unionByName(away))

    owners = eligible.join(points.select("vid", *[F.col("v")[d].alias(f) for d, f in enumerate(features)]), features)
    return (
        owners.join(found, "vid")
        .select("track_id", F.slice(
            F.filter("near", lambda e: e["neighbor_id"] != F.col("track_id")), 1, k).alias("near"))
        .select("track_id", F.posexplode("near").alias("pos", "e"))
        .select("track_id", (F.col("pos") + 1).cast("int").alias("rank"),
                F.col("e.neighbor_id").alias("neighbor_id"), F.col("e.distance").alias("distance"))
    )

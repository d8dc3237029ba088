"""Exact nearest tracks on the grid search against a brute-force ranking on made-up rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tunegraph.operators.neighbors import NEIGHBOR_FEATURES, _cells, nearest_tracks

SCHEMA = "track_id string, " + ", ".join(f"{f} double" for f in NEIGHBOR_FEATURES)


def brute_force(rows, k):
    eligible = [r for r in rows if all(v is not None for v in r[1:])]
    out = {}
    for a in eligible:
        ranked = sorted(
            (math.sqrt(sum((x - y) ** 2 for x, y in zip(a[1:], b[1:]))), b[0])
            for b in eligible if b[0] != a[0])
        for rank, (dist, nid) in enumerate(ranked[:k], start=1):
            out[(a[0], rank)] = (nid, dist)
    return out


def made_up_rows():
    """Invented tracks: a dense cluster, far outliers, one vector shared by many, and nulls."""
    rng = random.Random(11)
    rows = []
    for i in range(120):
        rows.append((f"C{i:03d}", *[0.5 + rng.uniform(-0.05, 0.05) for _ in NEIGHBOR_FEATURES]))
    for i in range(15):
        rows.append((f"F{i:02d}", *[rng.random() for _ in NEIGHBOR_FEATURES]))
    shared = [0.1, 0.9, 0.2, 0.8, 0.3, 0.7, 0.4]
    for i in range(30):  # one feature vector held by many tracks
        rows.append((f"S{i:02d}", *shared))
    rows.append(("N01", None, *[0.5] * (len(NEIGHBOR_FEATURES) - 1)))
    rows.append(("E00", *[1.0] * len(NEIGHBOR_FEATURES)))
    rows.append(("E01", *[0.0] * len(NEIGHBOR_FEATURES)))
    return rows


@pytest.mark.parametrize("per_cell,grid_dims", [(2.0, 3), (0.05, 2), (50.0, 1)])
def test_matches_brute_force(spark, per_cell, grid_dims):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.track_id, r.rank): (r.neighbor_id, r.distance)
           for r in nearest_tracks(df, k=5, per_cell=per_cell, grid_dims=grid_dims).collect()}
    want = brute_force(rows, 5)
    assert set(got) == set(want)
    for key, (nid, dist) in want.items():
        assert got[key][0] == nid
        assert got[key][1] == pytest.approx(dist, rel=1e-12, abs=1e-12)


def test_fewer_tracks_than_k(spark):
    rows = [("A", *[0.1] * 7), ("B", *[0.2] * 7), ("C", None, *[0.3] * 6)]
    got = nearest_tracks(spark.createDataFrame(rows, SCHEMA), k=5).collect()
    assert sorted((r.track_id, r.rank, r.neighbor_id) for r in got) == [("A", 1, "B"), ("B", 1, "A")]


def test_cells_part_a_crowd_of_equal_values():
    """Made-up points that differ in the last feature only, a third of them hardly: no cell holds much more than its share."""
    rng = np.random.default_rng(3)
    points = np.zeros((4096, 7))
    points[1365:, 6] = rng.random(2731)
    points[:1365, 6] = rng.random(1365) * 1e-6
    _, sizes = np.unique(_cells(points, 64, list(range(7)))(points), return_counts=True)
    assert sizes.sum() == 4096 and sizes.max() <= 64

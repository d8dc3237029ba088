"""Catalog statistics, estimates, pairs, models and graph algorithms."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.frames import assert_matches_sql, run_sql
from tunegraph import jobs
from tunegraph.operators import catalog_stats_sql as CS
from tunegraph.operators import pairs_sql as PS
from tunegraph.operators.models import UNIT_RANGE_FEATURES
from tunegraph.plans import graph_sql

CASES = [
    (jobs.popularity_drift, CS.POPULARITY_DRIFT_SQL),
    (jobs.featured_history, CS.FEATURED_HISTORY_SQL),
    (jobs.country_top_tracks, CS.COUNTRY_TOP_TRACKS_SQL),
    (jobs.track_country_reach, CS.TRACK_COUNTRY_REACH_SQL),
    (jobs.genre_avg_stats, CS.GENRE_AVG_STATS_SQL),
    (jobs.explicit_share_by_country, CS.EXPLICIT_SHARE_BY_COUNTRY_SQL),
    (jobs.artist_reach, CS.ARTIST_REACH_SQL),
    (jobs.market_genre_trend, CS.MARKET_GENRE_TREND_SQL),
    (jobs.genre_cooccurrence, PS.GENRE_COOCCURRENCE_SQL),
    (jobs.artist_collaborations, PS.ARTIST_COLLABORATIONS_SQL),
    (jobs.country_similarity, PS.COUNTRY_SIMILARITY_SQL),
    (jobs.playlist_overlap, PS.PLAYLIST_OVERLAP_SQL),
    (jobs.similar_tracks, PS.SIMILAR_TRACKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_matches_reference_sql(spark, data_root, which, job, sql):
    data_dir = f"{data_root}/{which}"
    assert_matches_sql(job(spark, data_dir), data_dir, sql, rel=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_distinct_estimates_within_five_percent(spark, data_root, which):
    data_dir = f"{data_root}/{which}"
    est = jobs.approx_country_distinct_tracks(spark, data_dir).toPandas().set_index("country_code")
    exact = run_sql(data_dir, CS.EXACT_COUNTRY_DISTINCT_TRACKS_SQL).set_index("country_code")
    assert sorted(est.index) == sorted(exact.index)
    joined = est.join(exact)
    assert ((joined.est_tracks - joined.tracks).abs() <= 0.05 * joined.tracks).all()


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_quantiles_within_rank_error(spark, data_root, which):
    data_dir = f"{data_root}/{which}"
    got = jobs.approx_feature_quantiles(spark, data_dir).toPandas().set_index("country_code")
    values = run_sql(data_dir, """
        SELECT country_code,
          CASE WHEN isfinite(try_cast(energy AS DOUBLE)) THEN try_cast(energy AS DOUBLE) END AS energy,
          CASE WHEN isfinite(try_cast(tempo AS DOUBLE)) THEN try_cast(tempo AS DOUBLE) END AS tempo
        FROM playlist_tracks""")
    for code, grp in values.groupby("country_code"):
        for feat in ["energy", "tempo"]:
            vals = np.sort(grp[feat].dropna().to_numpy())
            for q, col in [(0.5, f"{feat}_p50"), (0.9, f"{feat}_p90")]:
                v = got.loc[code, col]
                if len(vals) == 0:
                    assert v is None or math.isnan(v)
                    continue
                n = len(vals)
                target = math.ceil(q * n)
                ranks = np.nonzero(vals == v)[0] + 1
                assert len(ranks) > 0, (code, feat, v)
                assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (code, feat, q)


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_heavy_hitters(spark, data_root, which):
    data_dir = f"{data_root}/{which}"
    got = jobs.approx_top_tracks(spark, data_dir).toPandas().set_index("track_id")
    exact = run_sql(data_dir, CS.EXACT_TRACK_ROWS_SQL).set_index("track_id")
    total = float(exact.total.iloc[0])
    share = exact.rows / total
    must = set(share[share >= 0.005].index)
    never = set(share[share < 0.004].index)
    assert must <= set(got.index)
    assert not (set(got.index) & never)
    for t, row in got.iterrows():
        assert abs(row.est_rows - exact.loc[t, "rows"]) <= 0.001 * total


def test_regression_matches_least_squares(spark, sf001):
    from tunegraph.operators.models import REGRESSION_FEATURES
    got = dict(jobs.popularity_regression(spark, sf001).toPandas().values)
    tracks = run_sql(sf001, graph_sql.NODE_TRACKS_SQL)
    data = tracks[["popularity", *REGRESSION_FEATURES]].astype(float).dropna()
    x = np.column_stack([np.ones(len(data)), data[REGRESSION_FEATURES].to_numpy()])
    y = data["popularity"].to_numpy()
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    assert got["intercept"] == pytest.approx(coef[0], rel=1e-6, abs=1e-6)
    for f, b in zip(REGRESSION_FEATURES, coef[1:]):
        assert got[f] == pytest.approx(b, rel=1e-6, abs=1e-6)
    resid = y - x @ coef
    r2 = 1 - (resid @ resid) / ((y - y.mean()) @ (y - y.mean()))
    assert got["r2"] == pytest.approx(r2, rel=1e-6, abs=1e-9)


def test_clusters_assign_nearest_centre(spark, odd_dir):
    got = jobs.track_clusters(spark, odd_dir).toPandas()
    assert got.track_id.is_unique
    assert got.cluster.between(0, 7).all()
    assert (got.distance >= 0).all()
    tracks = run_sql(odd_dir, graph_sql.NODE_TRACKS_SQL)
    eligible = tracks.dropna(subset=UNIT_RANGE_FEATURES)
    assert set(got.track_id) == set(eligible.track_id)
    placed = got.merge(eligible[["track_id", *UNIT_RANGE_FEATURES]], on="track_id")
    points = placed[UNIT_RANGE_FEATURES].to_numpy(float)
    centres = placed.groupby("cluster")[UNIT_RANGE_FEATURES].mean()
    apart = ((points[:, None] - centres.to_numpy(float)[None]) ** 2).sum(axis=2) ** 0.5
    own = apart[range(len(placed)), centres.index.get_indexer(placed.cluster)]
    # A centre is the mean of its tracks, up to the last round's small move.
    assert (own <= apart.min(axis=1) + 0.02).all()
    assert (abs(own - placed.distance) < 0.02).all()


def _union_find_components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, p in pairs:
        ra, rp = find(("a", a)), find(("p", p))
        if ra != rp:
            parent[max(ra, rp)] = min(ra, rp)
    return find


def test_components_match_union_find(spark, odd_dir):
    got = jobs.artist_playlist_components(spark, odd_dir).toPandas().set_index("artist_id")
    edges = run_sql(odd_dir, graph_sql.EDGE_ARTIST_PLAYLISTS_SQL)
    find = _union_find_components(edges.itertuples(index=False, name=None))
    groups = {}
    for a in set(edges.artist_id):
        groups.setdefault(find(("a", a)), []).append(a)
    assert set(got.index) == set(edges.artist_id)
    for members in groups.values():
        least = min(members)
        for a in members:
            assert got.loc[a, "component"] == least
            assert got.loc[a, "size"] == len(members)


def test_track_rank_matches_dense_solution(spark, odd_dir):
    got = jobs.track_rank(spark, odd_dir).toPandas().set_index("track_id")
    edges = run_sql(odd_dir, graph_sql.EDGE_ADDED_TO_SQL)
    verts = sorted({("t", t) for t in edges.track_id} | {("p", p) for p in edges.playlist_id})
    pos = {v: i for i, v in enumerate(verts)}
    n = len(verts)
    adj = np.zeros((n, n))
    for t, p in edges.itertuples(index=False, name=None):
        adj[pos[("t", t)], pos[("p", p)]] = 1
        adj[pos[("p", p)], pos[("t", t)]] = 1
    walk = adj / adj.sum(axis=0, keepdims=True)
    rank = np.linalg.solve(np.eye(n) - 0.85 * walk, np.full(n, 0.15 / n))
    assert rank.sum() == pytest.approx(1.0)
    for t in set(edges.track_id):
        assert got.loc[t, "rank"] == pytest.approx(rank[pos[("t", t)]], rel=1e-3)


def test_ranks_settle_in_few_rounds(spark, monkeypatch):
    """Made-up path of 60 vertices: plain rounds shrink the error by 0.85 each and need over 40."""
    from tunegraph.operators import graph_algorithms
    rounds, write = [], graph_algorithms.stored
    monkeypatch.setattr(graph_algorithms, "stored", lambda df, purpose: rounds.append(purpose) or write(df, purpose))
    edges = spark.createDataFrame([(f"v{i:02d}", f"v{i + 1:02d}") for i in range(59)], "u string, v string")
    ranks = graph_algorithms.pagerank(edges, rel_tol=1e-6)
    assert sum(r["rank"] for r in ranks.collect()) == pytest.approx(1.0, rel=1e-5)
    assert 4 < rounds.count("ranks") <= 33


def test_partition_summary_needs_no_installed_package(tmp_path):
    import os
    import subprocess
    import sys

    from pyspark import cloudpickle

    from tunegraph.operators import approx

    blob = cloudpickle.dumps(approx._misra_gries)
    # A fresh interpreter outside the repository, as a Python worker on a cluster node.
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    code = ("import pickle, sys; import pandas as pd; f = pickle.loads(sys.stdin.buffer.read()); "
            "out = next(f(iter([pd.DataFrame({'key': ['a', 'a', 'b']})]), 4)); "
            "print(sorted(zip(out.key.astype(str), out.est)))")
    done = subprocess.run([sys.executable, "-c", code], input=blob, cwd=tmp_path, env=env,
                          capture_output=True, timeout=120)
    assert done.returncode == 0, done.stderr.decode()
    assert done.stdout.decode().strip() == "[('None', 3), ('a', 2), ('b', 1)]"

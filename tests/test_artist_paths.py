"""Shortest chains of artists, and graphs without edges."""

from __future__ import annotations

from collections import defaultdict

from tunegraph import jobs
from tunegraph.operators import graph_algorithms
from tunegraph.operators.graph_algorithms import artist_paths, track_rank


def _expected(links, start):
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    start = start or min(near, key=lambda a: (-len(near[a]), a))
    found, last, steps = {start: (0, None)}, [start], 0
    while last:
        steps += 1
        new = {b for a in last for b in near[a]} - set(found)
        found |= {b: (steps, min(a for a in last if b in near[a])) for b in new}
        last = sorted(new)
    return sorted((artist, *row) for artist, row in found.items())


def test_chains_are_shortest(spark, sf001):
    links = [(r.artist_a, r.artist_b) for r in jobs.artist_collaborations(spark, sf001).collect()]
    assert sorted(map(tuple, jobs.artist_paths(spark, sf001).collect())) == _expected(links, None)


def test_long_chains_and_no_links(spark):
    links = [(f"a{i:02}", f"a{i + 1:02}") for i in range(12)] + [("x", "y")]
    frame = spark.createDataFrame(links, "artist_a string, artist_b string")
    assert sorted(map(tuple, artist_paths(frame, "a00").collect())) == _expected(links, "a00")
    assert artist_paths(frame.limit(0)).count() == 0 and artist_paths(frame, "nobody").count() == 0


def test_links_dealt_over_many_tasks_count_once(spark, monkeypatch):
    monkeypatch.setattr(graph_algorithms, "LINKS_PER_TASK", 3)
    links = [("b", "c"), ("c", "b"), ("b", "c"), ("b", "b"), ("a", "d"), ("a", "e"), ("a", "f"), ("a", "g"), ("d", "h"), ("e", "h"), ("h", "c")]
    frame = spark.createDataFrame(links, "artist_a string, artist_b string")
    assert sorted(map(tuple, artist_paths(frame).collect())) == _expected(links, None)


def test_a_graph_without_tracks_has_no_ranks(spark):
    assert track_rank(spark.createDataFrame([], "track_id string, playlist_id string")).count() == 0

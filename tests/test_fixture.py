"""Hand-worked expectations on six made-up rows that hit the loader's traps.

The rows are invented for the test: a playlist collected for two markets (it
belongs to the market of its first row), a track whose later rows name another
artist, an empty genre list, a double-quoted genre with an apostrophe, a repeated
track in one playlist, and two display names shared by different ids.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tunegraph.operators import analytics
from tunegraph.operators.cleaning import norm_tempo
from tunegraph.plans.graph import CatalogGraph
from tunegraph.schemas import PLAYLIST_TRACKS_SCHEMA

# seq, playlist, code, country, track, name, artist_id, artist, album, genre text, tempo, energy
ROWS = [
    (1, "P1", "AA", "Alpha", "T1", "Song", "R1", "Ann", "L1", "['pop', 'rock']", "100.0", "0.5"),
    (2, "P1", "AA", "Alpha", "T2", "Song", "R2", "Bob", "L2", "[]", "80.0", "0.7"),
    (3, "P1", "BB", "Beta", "T1", "Song", "R2", "Bob", "L1", "['pop', 'rock']", "100.0", "0.5"),
    (4, "P2", "BB", "Beta", "T1", "Song", "R1", "Ann", "L1", "['rock', 'pop']", "100.0", "0.9"),
    (5, "P2", "BB", "Beta", "T3", "Other", "R3", "Ann", "L1", "[\"children's music\", 'pop']", "9.0", "0.1"),
    (6, "P2", "BB", "Beta", "T3", "Other", "R3", "Ann", "L1", "[\"children's music\", 'pop']", "9.0", "0.1"),
]


@pytest.fixture(scope="module")
def graph(spark):
    import datetime as dt
    records = []
    for seq, pl, code, country, track, name, aid, artist, album, genre, tempo, energy in ROWS:
        values = {
            "artist": artist, "artist_id": aid, "album": f"Album {album}", "album_id": album,
            "track_name": name, "track_id": track, "genre": genre, "popularity": "50",
            "explicit": "False", "key": "1", "tempo": tempo, "time_signature": "4",
            "valence": "0.5", "liveness": "0.1", "energy": energy, "danceability": "0.6",
            "loudness": "-5.0", "speechiness": "0.05", "acousticness": "0.2",
            "instrumentalness": "0.0", "mode": "1", "duration_ms": "200000", "playlist_id": pl,
            "top_playlist_name": f"List {pl}", "country_code": code, "country": country,
            "index": seq, "landed_at": dt.datetime(2026, 1, 5, 0, 0, seq),
        }
        records.append(tuple(values[f.name] for f in PLAYLIST_TRACKS_SCHEMA.fields))
    return CatalogGraph(spark.createDataFrame(records, PLAYLIST_TRACKS_SCHEMA))


def pairs(df, a, b):
    return sorted((r[a], r[b]) for r in df.collect())


def test_nodes(graph):
    pl = {r.playlist_id: r for r in graph.playlists.collect()}
    assert pl["P1"].country_code == "AA" and pl["P2"].country_code == "BB"
    assert pl["P1"].track_ids == ["T1", "T2", "T1"] and pl["P2"].track_ids == ["T1", "T3", "T3"]
    tr = {r.track_id: r for r in graph.tracks.collect()}
    assert (tr["T1"].artist_id, tr["T1"].energy, tr["T1"].genres) == ("R1", 0.5, ["pop", " rock"])
    assert (tr["T2"].artist_id, tr["T2"].energy, tr["T2"].genres) == ("R2", 0.7, [""])
    assert (tr["T3"].artist_id, tr["T3"].energy, tr["T3"].genres) == ("R3", 0.1, ['"childrens music"', " pop"])
    assert pairs(graph.albums, "album_id", "artist_id") == [("L1", "R1"), ("L2", "R2")]
    assert pairs(graph.genres, "genre_name", "total_songs") == sorted(
        [("pop", 1), (" rock", 1), (" pop", 1), ("", 1), ('"childrens music"', 1)])


def test_edges(graph):
    assert pairs(graph.performs, "artist_id", "track_id") == [("R1", "T1"), ("R2", "T2"), ("R3", "T3")]
    assert pairs(graph.creates, "artist_id", "album_id") == [("R1", "L1"), ("R2", "L2")]
    assert pairs(graph.contains, "album_id", "track_id") == [("L1", "T1"), ("L1", "T3"), ("L2", "T2")]
    assert pairs(graph.added_to, "track_id", "playlist_id") == [
        ("T1", "P1"), ("T1", "P2"), ("T2", "P1"), ("T3", "P2")]
    assert pairs(graph.popular_in, "playlist_id", "country_code") == [("P1", "AA"), ("P2", "BB")]
    assert pairs(graph.country_tracks, "country_code", "track_id") == [
        ("AA", "T1"), ("AA", "T2"), ("BB", "T1"), ("BB", "T3")]
    assert pairs(graph.country_genre, "country_code", "genre_name") == sorted(
        [("AA", "pop"), ("AA", " rock"), ("AA", ""),
         ("BB", "pop"), ("BB", " rock"), ("BB", " pop"), ("BB", '"childrens music"')])
    assert pairs(graph.artist_playlists, "artist_id", "playlist_id") == [
        ("R1", "P1"), ("R1", "P2"), ("R2", "P1"), ("R3", "P2")]


def test_questions(graph):
    assert pairs(analytics.track_playlist_count(graph), "track_id", "playlist_count") == [
        ("T1", 2), ("T2", 1), ("T3", 1)]
    q3 = {r.country: r for r in analytics.country_avg_stats(graph).collect()}
    assert (q3["Alpha"].track_count, q3["Beta"].track_count) == (2, 2)
    assert q3["Alpha"].energy == pytest.approx(0.6) and q3["Beta"].energy == pytest.approx(0.3)
    q4 = {r.country: r.energy for r in analytics.country_stats_diff(graph).collect()}
    assert q4["Alpha"] == pytest.approx(0.166667, abs=1e-6)
    assert q4["Beta"] == pytest.approx(-0.133333, abs=1e-6)
    assert pairs(analytics.artist_playlist_count(graph), "artist_name", "playlist_count") == [
        ("Ann", 3), ("Bob", 1)]
    q6 = {r.artist_name: r for r in analytics.artist_avg_stats(graph).collect()}
    assert (q6["Ann"].track_count, q6["Bob"].track_count) == (2, 1)
    assert q6["Ann"].energy == pytest.approx(0.3) and q6["Bob"].energy == pytest.approx(0.7)


def test_relative_tempo_numeric_and_text(graph):
    numeric = {r["index"]: r.norm_tempo for r in norm_tempo(graph.rows).collect()}
    assert [numeric[i] for i in range(1, 7)] == pytest.approx([0.25, 0, 0, 91 / 9, 0, 0])
    text = {r["index"]: r.norm_tempo for r in norm_tempo(graph.rows, text_min=True).collect()}
    assert [text[i] for i in range(1, 7)] == pytest.approx([0, -0.2, 0, 0, -0.91, -0.91])


def test_results_do_not_depend_on_partitioning(spark, graph):
    shuffled = CatalogGraph(graph.rows.repartition(5, F.rand(3)))
    for fn in [analytics.country_avg_stats, analytics.artist_playlist_count]:
        assert sorted(map(tuple, fn(shuffled).collect())) == sorted(map(tuple, fn(graph).collect()))
    assert sorted(map(tuple, shuffled.playlists.collect())) == sorted(map(tuple, graph.playlists.collect()))

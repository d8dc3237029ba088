"""Graph tables and questions agree with independent reference SQL over whole tables."""

from __future__ import annotations

import pytest

from tests.frames import assert_matches_sql
from tunegraph import jobs
from tunegraph.plans import graph_sql as S

CASES = [
    (jobs.playlist_nodes, S.NODE_PLAYLISTS_SQL),
    (jobs.track_nodes, S.NODE_TRACKS_SQL),
    (jobs.artist_nodes, S.NODE_ARTISTS_SQL),
    (jobs.album_nodes, S.NODE_ALBUMS_SQL),
    (jobs.country_nodes, S.NODE_COUNTRIES_SQL),
    (jobs.genre_nodes, S.NODE_GENRES_SQL),
    (jobs.performs_edges, S.EDGE_PERFORMS_SQL),
    (jobs.creates_edges, S.EDGE_CREATES_SQL),
    (jobs.contains_edges, S.EDGE_CONTAINS_SQL),
    (jobs.added_to_edges, S.EDGE_ADDED_TO_SQL),
    (jobs.popular_in_edges, S.EDGE_POPULAR_IN_SQL),
    (jobs.country_tracks_edges, S.EDGE_COUNTRY_TRACKS_SQL),
    (jobs.is_type_edges, S.EDGE_IS_TYPE_SQL),
    (jobs.country_genre_edges, S.EDGE_COUNTRY_GENRE_SQL),
    (jobs.artist_playlists_edges, S.EDGE_ARTIST_PLAYLISTS_SQL),
    (jobs.track_playlist_count, S.TRACK_PLAYLIST_COUNT_SQL),
    (jobs.feature_correlation, S.FEATURE_CORRELATION_SQL),
    (jobs.country_avg_stats, S.COUNTRY_AVG_STATS_SQL),
    (jobs.country_stats_diff, S.COUNTRY_STATS_DIFF_SQL),
    (jobs.artist_playlist_count, S.ARTIST_PLAYLIST_COUNT_SQL),
    (jobs.artist_avg_stats, S.ARTIST_AVG_STATS_SQL),
    (jobs.genre_song_count, S.GENRE_SONG_COUNT_SQL),
    (jobs.country_genre_count, S.COUNTRY_GENRE_COUNT_SQL),
    (jobs.country_genre_local_count, S.COUNTRY_GENRE_LOCAL_COUNT_SQL),
    (jobs.view_playlist_paths, S.VIEW_PLAYLIST_PATHS_SQL),
    (jobs.view_track_countries, S.VIEW_TRACK_COUNTRIES_SQL),
    (jobs.view_country_tracks, S.VIEW_COUNTRY_TRACKS_SQL),
    (jobs.view_country_genre, S.VIEW_COUNTRY_GENRE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_graph_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql, rel=1e-7, abs_tol=1e-7)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_graph_at_sf001(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql, rel=1e-7, abs_tol=1e-7)

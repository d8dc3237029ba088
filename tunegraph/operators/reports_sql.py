"""Reference SQL (DuckDB dialect) for the result tables in reading order, used by the tests."""

from __future__ import annotations

from tunegraph.plans import graph_sql

_BY_PROFILE = "round(popularity, 6) DESC NULLS LAST, round(energy, 6) DESC NULLS LAST"

# Report, its result, the order it is read in, the columns of a row's name, market code and value.
_REPORTS = [
    ("q_track_playlist_count", graph_sql.TRACK_PLAYLIST_COUNT_SQL, "playlist_count DESC NULLS LAST, track_id", "track_id", "NULL", "playlist_count"),
    ("q_country_avg_stats", graph_sql.COUNTRY_AVG_STATS_SQL, f"{_BY_PROFILE}, country NULLS LAST", "country", "NULL", "popularity"),
    ("q_country_stats_diff", graph_sql.COUNTRY_STATS_DIFF_SQL, f"{_BY_PROFILE}, country NULLS LAST", "country", "NULL", "popularity"),
    ("q_artist_playlist_count", graph_sql.ARTIST_PLAYLIST_COUNT_SQL, "playlist_count DESC NULLS LAST, artist_name NULLS LAST", "artist_name",
     "NULL", "playlist_count"),
    ("q_artist_avg_stats", graph_sql.ARTIST_AVG_STATS_SQL, f"{_BY_PROFILE}, artist_name NULLS LAST", "artist_name", "NULL", "popularity"),
    ("q_genre_song_count", graph_sql.GENRE_SONG_COUNT_SQL, "total_songs DESC NULLS LAST, genre NULLS LAST", "genre", "NULL", "total_songs"),
    ("q_country_genre_count", graph_sql.COUNTRY_GENRE_COUNT_SQL,
     "country DESC NULLS LAST, total_songs DESC NULLS LAST, country_code NULLS LAST, genre NULLS LAST", "genre", "country_code", "total_songs"),
]

RESULT_REPORTS_SQL = " UNION ALL ".join(
    f"SELECT '{report}' AS report, row_number() OVER (ORDER BY {order}) AS position, {name} AS name, "
    f"CAST({code} AS VARCHAR) AS country_code, CAST({value} AS DOUBLE) AS value FROM ({sql})"
    for report, sql, order, name, code, value in _REPORTS)

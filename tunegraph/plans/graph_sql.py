"""Reference SQL (DuckDB dialect) for the graph tables and the questions over them.

Written independently of the Spark plans: first rows come from ``row_number()``
instead of ``min_by``, list membership from ``unnest``. The tests run these over
the same Parquet tables (registered as views under their names) and compare.
Each constant is a complete statement: the shared ``WITH`` prefix builds the graph.
"""

from __future__ import annotations


def _double(c: str) -> str:
    return f"CASE WHEN isfinite(try_cast({c} AS DOUBLE)) THEN try_cast({c} AS DOUBLE) END"


def _bigint(c: str) -> str:
    return f"try_cast(trunc({_double(c)}) AS BIGINT)"


TYPED_COLUMNS_SQL = ",\n    ".join(
    ["CASE lower(explicit) WHEN 'true' THEN true WHEN 'false' THEN false END AS explicit"]
    + [f"{_bigint(c)} AS {c}" for c in ["duration_ms", "key", "mode", "popularity"]]
    + [f"{_double(c)} AS {c}" for c in [
        "acousticness", "danceability", "energy", "instrumentalness", "liveness",
        "loudness", "speechiness", "tempo", "time_signature", "valence"]]
)

PROFILE = [
    "acousticness", "danceability", "duration_ms", "energy", "instrumentalness", "key",
    "liveness", "loudness", "norm_tempo", "popularity", "speechiness", "tempo",
    "time_signature", "valence",
]

GRAPH_WITH = f"""
WITH typed AS (
  SELECT track_id, track_name, artist_id, album_id, playlist_id, country_code, "index",
    {TYPED_COLUMNS_SQL},
    string_split(translate(genre, '[]''', ''), ',') AS genres
  FROM playlist_tracks
),
floors AS (
  SELECT country_code, playlist_id, min(tempo) AS min_tempo FROM typed GROUP BY ALL
),
first_track AS (
  SELECT * FROM typed QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY "index") = 1
),
tracks AS (
  SELECT f.track_id, f.track_name, f.artist_id, f.album_id, f."index", f.explicit,
    f.duration_ms, f.key, f.mode, f.popularity, f.acousticness, f.danceability, f.energy,
    f.instrumentalness, f.liveness, f.loudness, f.speechiness, f.tempo, f.time_signature,
    f.valence,
    CASE WHEN m.min_tempo <> 0 THEN (f.tempo - m.min_tempo) / m.min_tempo END AS norm_tempo,
    f.genres
  FROM first_track f LEFT JOIN floors m USING (country_code, playlist_id)
),
playlist_first AS (
  SELECT playlist_id, top_playlist_name AS playlist_name, country_code FROM playlist_tracks
  QUALIFY row_number() OVER (PARTITION BY playlist_id ORDER BY "index") = 1
),
playlists AS (
  SELECT f.playlist_id, f.playlist_name, f.country_code, l.track_ids
  FROM playlist_first f JOIN (
    SELECT playlist_id, list(track_id ORDER BY "index") AS track_ids FROM playlist_tracks GROUP BY 1
  ) l USING (playlist_id)
),
artists AS (
  SELECT artist_id, artist AS artist_name FROM playlist_tracks
  QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY "index") = 1
),
albums AS (
  SELECT album_id, album AS album_name, artist_id FROM playlist_tracks WHERE album_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY album_id ORDER BY "index") = 1
),
countries AS (
  SELECT country_code, country FROM playlist_tracks
  QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY "index") = 1
),
genres AS (
  SELECT g AS genre_name, count(*) AS total_songs FROM tracks, unnest(genres) AS u(g) GROUP BY 1
),
performs AS (SELECT artist_id, track_id FROM tracks WHERE artist_id IS NOT NULL),
creates AS (SELECT artist_id, album_id FROM albums WHERE artist_id IS NOT NULL),
contains AS (SELECT album_id, track_id FROM tracks WHERE album_id IS NOT NULL),
added_to AS (SELECT DISTINCT track_id, playlist_id FROM playlist_tracks),
popular_in AS (SELECT playlist_id, country_code FROM playlist_first),
country_tracks AS (
  SELECT DISTINCT p.country_code, a.track_id FROM added_to a JOIN popular_in p USING (playlist_id)
),
is_type AS (SELECT DISTINCT track_id, g AS genre_name FROM tracks, unnest(genres) AS u(g)),
country_genre AS (
  SELECT DISTINCT c.country_code, i.genre_name FROM country_tracks c JOIN is_type i USING (track_id)
),
artist_playlists AS (
  SELECT DISTINCT p.artist_id, a.playlist_id FROM performs p JOIN added_to a USING (track_id)
)
"""

NODE_PLAYLISTS_SQL = GRAPH_WITH + "SELECT * FROM playlists"
NODE_TRACKS_SQL = GRAPH_WITH + "SELECT * FROM tracks"
NODE_ARTISTS_SQL = GRAPH_WITH + "SELECT * FROM artists"
NODE_ALBUMS_SQL = GRAPH_WITH + "SELECT * FROM albums"
NODE_COUNTRIES_SQL = GRAPH_WITH + "SELECT * FROM countries"
NODE_GENRES_SQL = GRAPH_WITH + "SELECT * FROM genres"

EDGE_PERFORMS_SQL = GRAPH_WITH + "SELECT * FROM performs"
EDGE_CREATES_SQL = GRAPH_WITH + "SELECT * FROM creates"
EDGE_CONTAINS_SQL = GRAPH_WITH + "SELECT * FROM contains"
EDGE_ADDED_TO_SQL = GRAPH_WITH + "SELECT * FROM added_to"
EDGE_POPULAR_IN_SQL = GRAPH_WITH + "SELECT * FROM popular_in"
EDGE_COUNTRY_TRACKS_SQL = GRAPH_WITH + "SELECT * FROM country_tracks"
EDGE_IS_TYPE_SQL = GRAPH_WITH + "SELECT * FROM is_type"
EDGE_COUNTRY_GENRE_SQL = GRAPH_WITH + "SELECT * FROM country_genre"
EDGE_ARTIST_PLAYLISTS_SQL = GRAPH_WITH + "SELECT * FROM artist_playlists"

_PROFILE_T = ", ".join(f"t.{f}" for f in PROFILE)
_PROFILE_AVG = ", ".join(f"avg(t.{f}) AS {f}" for f in PROFILE)

TRACK_PLAYLIST_COUNT_SQL = GRAPH_WITH + f"""
SELECT t.track_id, t.track_name, n.playlist_count, {_PROFILE_T}
FROM tracks t JOIN (SELECT track_id, count(*) AS playlist_count FROM added_to GROUP BY 1) n
USING (track_id)
"""

_CORR_COLS = ["playlist_count"] + PROFILE
FEATURE_CORRELATION_SQL = GRAPH_WITH + f""",
q AS (
  SELECT t.track_id, CAST(n.playlist_count AS DOUBLE) AS playlist_count,
    {", ".join(f"CAST(t.{f} AS DOUBLE) AS {f}" for f in PROFILE)}
  FROM tracks t JOIN (SELECT track_id, count(*) AS playlist_count FROM added_to GROUP BY 1) n
  USING (track_id)
),
long AS (UNPIVOT q ON {", ".join(_CORR_COLS)} INTO NAME col VALUE v),
names AS (SELECT unnest([{", ".join(repr(c) for c in _CORR_COLS)}]) AS col),
pairs AS (
  SELECT a.col AS x, b.col AS y, corr(a.v, b.v) AS r, count(*) AS n
  FROM long a JOIN long b USING (track_id) GROUP BY 1, 2
)
SELECT nx.col AS x, ny.col AS y,
  CASE WHEN p.n >= 2 AND NOT isnan(p.r) THEN greatest(-1.0, least(1.0, p.r)) END AS r
FROM names nx CROSS JOIN names ny LEFT JOIN pairs p ON p.x = nx.col AND p.y = ny.col
"""

COUNTRY_AVG_STATS_SQL = GRAPH_WITH + f"""
SELECT c.country, count(*) AS track_count, {_PROFILE_AVG}
FROM country_tracks e JOIN countries c USING (country_code) JOIN tracks t USING (track_id)
GROUP BY c.country
"""

COUNTRY_STATS_DIFF_SQL = GRAPH_WITH + f""",
q AS (
  SELECT c.country, count(*) AS track_count, {_PROFILE_AVG}
  FROM country_tracks e JOIN countries c USING (country_code) JOIN tracks t USING (track_id)
  GROUP BY c.country
),
overall AS (SELECT {_PROFILE_AVG} FROM tracks t)
SELECT q.country, q.track_count, {", ".join(f"q.{f} - o.{f} AS {f}" for f in PROFILE)}
FROM q CROSS JOIN overall o
"""

ARTIST_PLAYLIST_COUNT_SQL = GRAPH_WITH + """
SELECT a.artist_name, count(*) AS playlist_count
FROM artist_playlists e JOIN artists a USING (artist_id) GROUP BY a.artist_name
"""

ARTIST_AVG_STATS_SQL = GRAPH_WITH + f"""
SELECT a.artist_name, count(*) AS track_count, {_PROFILE_AVG}
FROM performs e JOIN artists a USING (artist_id) JOIN tracks t USING (track_id)
GROUP BY a.artist_name
"""

GENRE_SONG_COUNT_SQL = GRAPH_WITH + "SELECT genre_name AS genre, total_songs FROM genres"

COUNTRY_GENRE_COUNT_SQL = GRAPH_WITH + """
SELECT e.country_code, c.country, e.genre_name AS genre, g.total_songs
FROM country_genre e JOIN countries c USING (country_code) JOIN genres g USING (genre_name)
"""

COUNTRY_GENRE_LOCAL_COUNT_SQL = GRAPH_WITH + """
SELECT ct.country_code, it.genre_name AS genre, count(*) AS songs
FROM country_tracks ct JOIN is_type it USING (track_id) GROUP BY 1, 2
"""

_PATHS = """
SELECT a.track_id, t.track_name, a.playlist_id, p.playlist_name, p.country_code, c.country
FROM added_to a JOIN tracks t USING (track_id) JOIN playlist_first p USING (playlist_id)
JOIN countries c ON c.country_code = p.country_code
"""
VIEW_PLAYLIST_PATHS_SQL = GRAPH_WITH + _PATHS
VIEW_TRACK_COUNTRIES_SQL = GRAPH_WITH + _PATHS + "WHERE t.track_name = 'Moon'"

VIEW_COUNTRY_TRACKS_SQL = GRAPH_WITH + """
SELECT e.country_code, c.country, e.track_id, t.track_name
FROM country_tracks e JOIN countries c USING (country_code) JOIN tracks t USING (track_id)
"""

VIEW_COUNTRY_GENRE_SQL = GRAPH_WITH + """
SELECT e.country_code, c.country, e.genre_name AS genre
FROM country_genre e JOIN countries c USING (country_code)
"""

# Row counts of the fifteen stored tables of a whole graph load.
LOAD_CATALOG_GRAPH_SQL = GRAPH_WITH + """
SELECT 'node_playlists' AS name, count(*) AS rows FROM playlists
UNION ALL SELECT 'node_tracks', count(*) FROM tracks
UNION ALL SELECT 'node_artists', count(*) FROM artists
UNION ALL SELECT 'node_albums', count(*) FROM albums
UNION ALL SELECT 'node_countries', count(*) FROM countries
UNION ALL SELECT 'node_genres', count(*) FROM genres
UNION ALL SELECT 'edge_performs', count(*) FROM performs
UNION ALL SELECT 'edge_creates', count(*) FROM creates
UNION ALL SELECT 'edge_contains', count(*) FROM contains
UNION ALL SELECT 'edge_added_to', count(*) FROM added_to
UNION ALL SELECT 'edge_popular_in', count(*) FROM popular_in
UNION ALL SELECT 'edge_is_type', count(*) FROM is_type
UNION ALL SELECT 'edge_country_tracks', count(*) FROM country_tracks
UNION ALL SELECT 'edge_artist_playlists', count(*) FROM artist_playlists
UNION ALL SELECT 'edge_country_genre', count(*) FROM country_genre
"""

# Older rows merged into the graph of the newer ones: stored nodes win, so the newer rows count as the earlier ones.
_BACKFILL_BEFORE = "TIMESTAMPTZ '2026-04-06 00:00:00+00'"
_NEWER_ROWS = f"FROM (SELECT * FROM playlist_tracks WHERE landed_at >= {_BACKFILL_BEFORE})"
_NEWER_ROWS_FIRST = f"""FROM (SELECT * REPLACE ("index" + CASE WHEN landed_at < {_BACKFILL_BEFORE} THEN 1000000000000000000 ELSE 0 END AS "index")
  FROM playlist_tracks)"""


def after_backfill(sql: str) -> str:
    """A statement over the graph tables, as they stand after the merge."""
    return sql.replace("FROM playlist_tracks", _NEWER_ROWS_FIRST)


MERGE_BACKFILL_SQL = f"""
SELECT name, b.rows AS before, a.rows - b.rows AS added, a.rows
FROM ({LOAD_CATALOG_GRAPH_SQL.replace("FROM playlist_tracks", _NEWER_ROWS)}) b
JOIN ({after_backfill(LOAD_CATALOG_GRAPH_SQL)}) a USING (name)
"""

_PURGED = GRAPH_WITH + """,
kept AS (SELECT DISTINCT track_id FROM playlist_tracks WHERE landed_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00'),
left_tracks AS (SELECT * FROM tracks WHERE track_id IN (FROM kept)),
left_added AS (SELECT * FROM added_to WHERE track_id IN (FROM kept)),
left_types AS (SELECT * FROM is_type WHERE track_id IN (FROM kept)),
left_albums AS (SELECT * FROM albums WHERE album_id IN (SELECT album_id FROM left_tracks)),
left_reach AS (SELECT DISTINCT country_code, track_id FROM left_added JOIN popular_in USING (playlist_id))
"""

# Row counts of the fifteen tables once tracks without a row since June are deleted.
PURGE_TRACKS_SQL = f"""
SELECT name, b.rows AS before, b.rows - a.rows AS removed, a.rows FROM ({LOAD_CATALOG_GRAPH_SQL}) b JOIN ({_PURGED}
  SELECT 'node_playlists' AS name, count(DISTINCT playlist_id) AS rows FROM left_added
  UNION ALL SELECT 'node_tracks', count(*) FROM left_tracks
  UNION ALL SELECT 'node_artists', count(DISTINCT artist_id) FROM left_tracks
  UNION ALL SELECT 'node_albums', count(*) FROM left_albums
  UNION ALL SELECT 'node_countries', count(*) FROM countries
  UNION ALL SELECT 'node_genres', count(DISTINCT genre_name) FROM left_types
  UNION ALL SELECT 'edge_performs', count(artist_id) FROM left_tracks
  UNION ALL SELECT 'edge_creates', count(*) FROM left_albums WHERE artist_id IN (SELECT artist_id FROM left_tracks)
  UNION ALL SELECT 'edge_contains', count(album_id) FROM left_tracks
  UNION ALL SELECT 'edge_added_to', count(*) FROM left_added
  UNION ALL SELECT 'edge_popular_in', count(DISTINCT playlist_id) FROM left_added
  UNION ALL SELECT 'edge_is_type', count(*) FROM left_types
  UNION ALL SELECT 'edge_country_tracks', count(*) FROM left_reach
  UNION ALL SELECT 'edge_artist_playlists', count(DISTINCT (artist_id, playlist_id)) FROM left_tracks JOIN left_added USING (track_id) WHERE artist_id IS NOT NULL
  UNION ALL SELECT 'edge_country_genre', count(DISTINCT (country_code, genre_name)) FROM left_reach JOIN left_types USING (track_id)
) a USING (name)
"""

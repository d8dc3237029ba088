"""Reference SQL (DuckDB dialect) for the cleaning and quality queries, used by the tests."""

from __future__ import annotations

from tunegraph.plans.graph_sql import GRAPH_WITH, TYPED_COLUMNS_SQL

TYPED_CASTS_SQL = f"SELECT \"index\", {TYPED_COLUMNS_SQL} FROM playlist_tracks"

CLEAN_GENRES_SQL = """
SELECT "index", string_split(translate(genre, '[]''', ''), ',') AS genres FROM playlist_tracks
"""

CLEAN_GENRES_TRIMMED_SQL = """
SELECT "index",
  list_filter(
    list_transform(regexp_extract_all(genre, '''[^'']*''|"[^"]*"'), lambda x: trim(x[2:-2])),
    lambda x: x <> '') AS genres
FROM playlist_tracks
"""

_TEMPO = "CASE WHEN isfinite(try_cast(tempo AS DOUBLE)) THEN try_cast(tempo AS DOUBLE) END"

NORM_TEMPO_SQL = f"""
WITH r AS (SELECT "index", country_code, playlist_id, track_id, {_TEMPO} AS tempo FROM playlist_tracks),
m AS (SELECT country_code, playlist_id, min(tempo) AS m FROM r GROUP BY 1, 2)
SELECT r."index", r.country_code, r.playlist_id, r.track_id, r.tempo,
  CASE WHEN m.m <> 0 THEN (r.tempo - m.m) / m.m END AS norm_tempo
FROM r JOIN m USING (country_code, playlist_id) WHERE m.m IS NOT NULL
"""

NORM_TEMPO_TEXT_MIN_SQL = f"""
WITH t AS (
  SELECT country_code, playlist_id, min(tempo) AS t FROM playlist_tracks GROUP BY 1, 2
),
m AS (
  SELECT country_code, playlist_id,
    CASE WHEN isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) END AS m FROM t
)
SELECT r."index", r.country_code, r.playlist_id, r.track_id, m.m AS min_tempo,
  CASE WHEN m.m <> 0 THEN ({_TEMPO} - m.m) / m.m END AS norm_tempo
FROM playlist_tracks r JOIN m USING (country_code, playlist_id) WHERE m.m IS NOT NULL
"""

DROP_REPEATED_ROWS_SQL = "SELECT DISTINCT * FROM playlist_tracks"

CHECK_UNIQUE_KEYS_SQL = GRAPH_WITH + """
SELECT label, key_value, nodes FROM (
  SELECT 'node_playlists' AS label, playlist_id AS key_value, count(*) AS nodes FROM playlists GROUP BY 2
  UNION ALL SELECT 'node_tracks', track_id, count(*) FROM tracks GROUP BY 2
  UNION ALL SELECT 'node_artists', artist_id, count(*) FROM artists GROUP BY 2
  UNION ALL SELECT 'node_albums', album_id, count(*) FROM albums GROUP BY 2
  UNION ALL SELECT 'node_countries', country_code, count(*) FROM countries GROUP BY 2
  UNION ALL SELECT 'node_genres', genre_name, count(*) FROM genres GROUP BY 2
) WHERE key_value IS NULL OR nodes > 1
"""

KEY_CONFLICTS_SQL = """
SELECT 'track' AS entity, track_id AS id, count(*) AS versions
FROM (SELECT DISTINCT track_id, track_name, artist_id, album_id, genre FROM playlist_tracks)
GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'artist', artist_id, count(*) FROM (SELECT DISTINCT artist_id, artist FROM playlist_tracks)
GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'album', album_id, count(*) FROM (SELECT DISTINCT album_id, album FROM playlist_tracks)
GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'playlist', playlist_id, count(*)
FROM (SELECT DISTINCT playlist_id, top_playlist_name, country_code FROM playlist_tracks)
GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'country', country_code, count(*) FROM (SELECT DISTINCT country_code, country FROM playlist_tracks)
GROUP BY 2 HAVING count(*) > 1
"""

_NUMBER_TEXTS = [
    "popularity", "danceability", "energy", "key", "loudness", "mode", "speechiness",
    "acousticness", "instrumentalness", "liveness", "valence", "tempo", "duration_ms",
    "time_signature",
]
_BAD_NUMBER = " OR ".join(
    f"({c} <> '' AND NOT coalesce(isfinite(try_cast({c} AS DOUBLE)), false))" for c in _NUMBER_TEXTS)

QUARANTINE_BAD_ROWS_SQL = f"""
SELECT DISTINCT "index", 'unknown_country' AS reason FROM playlist_tracks
WHERE country_code NOT IN (SELECT country_code FROM country_codes)
UNION
SELECT DISTINCT "index", 'bad_number' FROM playlist_tracks WHERE {_BAD_NUMBER}
UNION
SELECT DISTINCT "index", 'bad_flag' FROM playlist_tracks
WHERE explicit <> '' AND lower(explicit) NOT IN ('true', 'false')
"""

LATE_ROWS_SQL = """
WITH f AS (SELECT country_code, playlist_id, min(landed_at) AS first_landed FROM playlist_tracks GROUP BY 1, 2)
SELECT DISTINCT r."index", r.country_code, r.playlist_id, r.track_id, r.landed_at,
  (epoch_us(r.landed_at) - epoch_us(f.first_landed)) / 3600000000.0 AS delay_hours
FROM playlist_tracks r JOIN f USING (country_code, playlist_id)
WHERE epoch_us(r.landed_at) - epoch_us(f.first_landed) > 24 * 3600000000
"""

"""Reference SQL (DuckDB dialect) for the ingest queries, used by the tests.

Lists are 1-based in DuckDB; item positions are reported 0-based.
"""

from __future__ import annotations

_ITEMS = """
items AS (
  SELECT playlist_id, playlist_name, country_code, page, fetched_at,
    CAST(i AS INTEGER) AS item_pos, items[i + 1] AS item
  FROM (SELECT *, unnest(range(len(items))) AS i FROM {pages})
)
"""

_TRACK_FIELDS = """
  item.track.id AS track_id, item.track.name AS track_name,
  item.track.popularity AS popularity, item.track.explicit AS explicit,
  item.track.album.id AS album_id, item.track.album.name AS album_name,
  item.track.artists[1].id AS artist_id, item.track.artists[1].name AS artist_name,
  item.track.artists[1].genres AS genres
"""

FLATTEN_PAYLOAD_SQL = "WITH " + _ITEMS.format(pages="playlist_pages") + f"""
SELECT playlist_id, playlist_name, country_code, page, item_pos, fetched_at,
  item.added_at AS added_at, {_TRACK_FIELDS}
FROM items WHERE item.track IS NOT NULL
"""

FILTER_VALID_TRACKS_SQL = "WITH " + _ITEMS.format(pages="playlist_pages") + """
SELECT playlist_id, page, fetched_at, item_pos, item.track.id AS track_id
FROM items
WHERE item.track IS NOT NULL AND item.track.id IS NOT NULL
  AND item.track.id IN (SELECT track_id FROM audio_features)
"""

_LATEST_FEATURES = """
latest_features AS (
  SELECT track_id, danceability, energy, "key", loudness, "mode", speechiness, acousticness,
    instrumentalness, liveness, valence, tempo, duration_ms, time_signature, fetched_at
  FROM audio_features
  QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY fetched_at DESC) = 1
)
"""

ATTACH_FEATURES_SQL = "WITH " + _LATEST_FEATURES + "SELECT * FROM latest_features"

ATTACH_COUNTRY_SQL = """
SELECT p.playlist_id, p.page, p.fetched_at, p.country_code, c.country
FROM playlist_pages p JOIN country_codes c ON c.country_code = p.country_code
"""

BUILD_FLAT_ROWS_SQL = "WITH latest_pages AS (" + """
  SELECT DISTINCT p.* FROM playlist_pages p JOIN (
    SELECT country_code, playlist_id, page, max(fetched_at) AS fetched_at FROM playlist_pages GROUP BY 1, 2, 3
  ) m USING (country_code, playlist_id, page, fetched_at)
),""" + _ITEMS.format(pages="latest_pages") + "," + _LATEST_FEATURES + f""",
kept AS (
  SELECT i.country_code, c.country, i.playlist_id, i.playlist_name,
    CAST(i.page * 100 + i.item_pos AS INTEGER) AS item_pos, {_TRACK_FIELDS},
    f.danceability, f.energy, f."key", f.loudness, f."mode", f.speechiness, f.acousticness,
    f.instrumentalness, f.liveness, f.valence, f.tempo, f.duration_ms, f.time_signature
  FROM items i
  JOIN latest_features f ON f.track_id = i.item.track.id
  JOIN country_codes c ON c.country_code = i.country_code
  WHERE i.item.track IS NOT NULL
),
floors AS (SELECT country_code, playlist_id, min(tempo) AS m FROM kept GROUP BY 1, 2)
SELECT k.country_code, k.country, k.playlist_id, k.playlist_name, k.item_pos, k.track_id,
  k.track_name, k.artist_id, k.artist_name, k.album_id, k.album_name, k.genres, k.popularity,
  k.explicit, k.danceability, k.energy, k."key", k.loudness, k."mode", k.speechiness,
  k.acousticness, k.instrumentalness, k.liveness, k.valence, k.tempo, k.duration_ms,
  k.time_signature, CASE WHEN f.m <> 0 THEN (k.tempo - f.m) / f.m END AS norm_tempo
FROM kept k JOIN floors f USING (country_code, playlist_id)
WHERE f.m IS NOT NULL
"""

TOP_PLAYLIST_PER_COUNTRY_SQL = """
SELECT country_code, playlist_id, playlist_name, position, listed_at
FROM featured_playlists
QUALIFY row_number() OVER (
  PARTITION BY country_code ORDER BY listed_at DESC, position, playlist_id) = 1
"""

DIM_COUNTRIES_SQL = "SELECT country_code, country FROM country_codes WHERE length(country_code) = 2"

COUNTRIES_AVAILABLE_SQL = """
SELECT country_code, country FROM country_codes
WHERE country_code IN (SELECT country_code FROM playlist_tracks)
"""

COUNTRIES_UNAVAILABLE_SQL = """
SELECT country_code, country FROM country_codes
WHERE country_code NOT IN (SELECT country_code FROM playlist_tracks)
"""

COUNT_COUNTRY_AVAILABILITY_SQL = """
SELECT count(*) FILTER (WHERE seen) AS available, count(*) FILTER (WHERE NOT seen) AS unavailable
FROM (
  SELECT country_code IN (SELECT country_code FROM playlist_tracks) AS seen FROM country_codes
)
"""

# Items of the latest pages not turned into rows, by the first reason that applies.
FLAT_ROW_DROPS_SQL = "WITH latest_pages AS (" + """
  SELECT DISTINCT p.* FROM playlist_pages p JOIN (
    SELECT country_code, playlist_id, page, max(fetched_at) AS fetched_at FROM playlist_pages GROUP BY 1, 2, 3
  ) m USING (country_code, playlist_id, page, fetched_at)
),""" + _ITEMS.format(pages="latest_pages") + "," + _LATEST_FEATURES + """,
tagged AS (
  SELECT i.country_code, i.playlist_id, f.tempo, f.track_id AS has_features,
    c.country_code AS known, i.item.track IS NULL OR i.item.track.id IS NULL AS no_track
  FROM items i
  LEFT JOIN latest_features f ON f.track_id = i.item.track.id
  LEFT JOIN country_codes c ON c.country_code = i.country_code
),
floors AS (
  SELECT country_code, playlist_id, min(tempo) AS m FROM tagged
  WHERE NOT no_track AND has_features IS NOT NULL AND known IS NOT NULL GROUP BY 1, 2
)
SELECT reason, count(*) AS items FROM (
  SELECT CASE
    WHEN t.no_track THEN 'null track'
    WHEN t.has_features IS NULL THEN 'no features'
    WHEN t.known IS NULL THEN 'unknown market'
    WHEN f.m IS NULL THEN 'null group minimum'
  END AS reason
  FROM tagged t LEFT JOIN floors f USING (country_code, playlist_id)
) WHERE reason IS NOT NULL GROUP BY 1
"""

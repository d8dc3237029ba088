"""Reference SQL (DuckDB dialect) for the catalog statistics, used by the tests."""

from __future__ import annotations

from tunegraph.plans.graph_sql import GRAPH_WITH

_POP = "try_cast(trunc(CASE WHEN isfinite(try_cast(popularity AS DOUBLE)) THEN try_cast(popularity AS DOUBLE) END) AS BIGINT)"

POPULARITY_DRIFT_SQL = f"""
WITH r AS (SELECT track_id, landed_at, "index", {_POP} AS pop FROM playlist_tracks),
f AS (SELECT track_id, pop AS first FROM r
      QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY landed_at, "index") = 1),
l AS (SELECT track_id, pop AS last FROM r
      QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY landed_at DESC, "index" DESC) = 1),
n AS (SELECT track_id, count(DISTINCT "index") AS rows FROM r GROUP BY 1)
SELECT track_id, first, last, last - first AS change, rows FROM f JOIN l USING (track_id) JOIN n USING (track_id)
"""

FEATURED_HISTORY_SQL = """
WITH t AS (
  SELECT country_code, count(DISTINCT listed_at) AS listings, count(DISTINCT playlist_id) AS playlists
  FROM featured_playlists GROUP BY 1
),
f AS (
  SELECT country_code, playlist_id, count(*) AS n
  FROM (SELECT DISTINCT country_code, listed_at, playlist_id FROM featured_playlists WHERE position = 1)
  GROUP BY 1, 2
),
b AS (
  SELECT country_code, playlist_id, n FROM f
  QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY n DESC, playlist_id) = 1
)
SELECT t.country_code, t.listings, t.playlists, b.playlist_id AS top_playlist, coalesce(b.n, 0) AS top_count
FROM t LEFT JOIN b USING (country_code)
"""

COUNTRY_TOP_TRACKS_SQL = """
WITH c AS (
  SELECT country_code, track_id, count(DISTINCT playlist_id) AS playlists FROM playlist_tracks GROUP BY 1, 2
)
SELECT country_code, CAST(rank AS INTEGER) AS rank, track_id, playlists FROM (
  SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY playlists DESC, track_id) AS rank FROM c
) WHERE rank <= 10
"""

TRACK_COUNTRY_REACH_SQL = """
SELECT track_id, count(DISTINCT country_code) AS markets, count(DISTINCT playlist_id) AS playlists,
  count(DISTINCT "index") AS rows
FROM playlist_tracks GROUP BY 1
"""

GENRE_AVG_STATS_SQL = GRAPH_WITH + """
SELECT i.genre_name AS genre, count(*) AS tracks, avg(t.energy) AS energy,
  avg(t.danceability) AS danceability, avg(t.valence) AS valence, avg(t.tempo) AS tempo,
  avg(t.loudness) AS loudness, avg(t.popularity) AS popularity
FROM is_type i JOIN tracks t USING (track_id) GROUP BY 1
"""

EXPLICIT_SHARE_BY_COUNTRY_SQL = GRAPH_WITH + """
SELECT e.country_code, count(*) AS tracks, count(*) FILTER (WHERE t.explicit) AS explicit_tracks,
  CASE WHEN count(t.explicit) > 0
    THEN (count(*) FILTER (WHERE t.explicit)) / count(t.explicit) END AS share
FROM country_tracks e JOIN tracks t USING (track_id) GROUP BY 1
"""

# Exact counts the estimates are checked against.
EXACT_COUNTRY_DISTINCT_TRACKS_SQL = """
SELECT country_code, count(DISTINCT track_id) AS tracks FROM playlist_tracks GROUP BY 1
"""
EXACT_TRACK_ROWS_SQL = """
SELECT track_id, count(*) AS rows, sum(count(*)) OVER () AS total FROM playlist_tracks GROUP BY 1
"""

ARTIST_REACH_SQL = GRAPH_WITH + """
SELECT a.artist_id, n.artist_name, t.tracks, r.playlists, r.markets
FROM (
  SELECT ap.artist_id, count(*) AS playlists, count(DISTINCT p.country_code) AS markets
  FROM artist_playlists ap JOIN popular_in p USING (playlist_id) GROUP BY 1
) r
JOIN (SELECT artist_id, count(*) AS tracks FROM performs GROUP BY 1) t USING (artist_id)
JOIN (SELECT DISTINCT artist_id FROM artist_playlists) a USING (artist_id)
LEFT JOIN artists n USING (artist_id)
"""

MARKET_GENRE_TREND_SQL = GRAPH_WITH + """,
weekly AS (
  SELECT DISTINCT country_code, CAST(date_trunc('week', landed_at AT TIME ZONE 'UTC') AS DATE) AS week,
    track_id
  FROM playlist_tracks
)
SELECT w.country_code, w.week, i.genre_name AS genre, count(*) AS songs,
  any_value(t.week_songs) AS week_songs, count(*) / any_value(t.week_songs) AS share
FROM weekly w JOIN is_type i USING (track_id)
JOIN (SELECT country_code, week, count(*) AS week_songs FROM weekly GROUP BY 1, 2) t
  USING (country_code, week)
GROUP BY 1, 2, 3
"""

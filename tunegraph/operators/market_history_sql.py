"""Reference SQL (DuckDB dialect) for the market history queries."""

from __future__ import annotations

from tunegraph.plans.graph_sql import GRAPH_WITH

PLAYLIST_CHURN_SQL = """
WITH fetches AS (
  SELECT *, lag(fetched_at) OVER (PARTITION BY country_code, playlist_id ORDER BY fetched_at) AS previous
  FROM (SELECT DISTINCT country_code, playlist_id, fetched_at FROM playlist_fetches)),
held AS (
  SELECT DISTINCT country_code, playlist_id, fetched_at, i.track.id AS track_id
  FROM (SELECT country_code, playlist_id, fetched_at, unnest(items) AS i FROM playlist_fetches)
  WHERE i.track.id IS NOT NULL)
SELECT f.country_code, f.playlist_id, f.fetched_at, h.track_id, 'entered' AS change, f.previous AS previous_fetched_at
FROM fetches f JOIN held h USING (country_code, playlist_id, fetched_at)
WHERE f.previous IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM held o WHERE o.country_code = f.country_code AND o.playlist_id = f.playlist_id
    AND o.fetched_at = f.previous AND o.track_id = h.track_id)
UNION ALL
SELECT f.country_code, f.playlist_id, f.fetched_at, h.track_id, 'left', f.previous
FROM fetches f JOIN held h
  ON h.country_code = f.country_code AND h.playlist_id = f.playlist_id AND h.fetched_at = f.previous
WHERE NOT EXISTS (
  SELECT 1 FROM held o WHERE o.country_code = f.country_code AND o.playlist_id = f.playlist_id
    AND o.fetched_at = f.fetched_at AND o.track_id = h.track_id)
"""

MARKET_LEAD_LAG_SQL = """
WITH f AS (SELECT country_code, track_id, min(landed_at) AS t FROM playlist_tracks GROUP BY ALL)
SELECT a.country_code AS code_a, b.country_code AS code_b, count(*) AS shared,
  count(*) FILTER (a.t < b.t) AS a_first, count(*) FILTER (b.t < a.t) AS b_first,
  avg((epoch_us(b.t) - epoch_us(a.t)) / 86400000000.0) AS mean_lag_days
FROM f a JOIN f b ON a.track_id = b.track_id AND a.country_code < b.country_code GROUP BY ALL
"""

WEEKLY_MARKET_CHART_SQL = """
WITH held AS (
  SELECT country_code, CAST(date_trunc('week', landed_at AT TIME ZONE 'UTC') AS DATE) AS week, track_id,
    count(DISTINCT playlist_id) AS playlists,
    max(try_cast(trunc(CASE WHEN isfinite(try_cast(popularity AS DOUBLE)) THEN try_cast(popularity AS DOUBLE) END) AS BIGINT)) AS popularity
  FROM playlist_tracks GROUP BY ALL),
chart AS (
  SELECT *, row_number() OVER (PARTITION BY country_code, week ORDER BY playlists DESC, popularity DESC NULLS LAST, track_id) AS place
  FROM held QUALIFY place <= 50)
SELECT c.country_code, c.week, CAST(c.place AS INTEGER) AS place, c.track_id, c.playlists, c.popularity,
  (SELECT CAST(max(p.place) AS INTEGER) FROM chart p
   WHERE p.country_code = c.country_code AND p.track_id = c.track_id AND p.week = c.week - 7) AS previous,
  (SELECT CAST(min(p.place) AS INTEGER) FROM chart p
   WHERE p.country_code = c.country_code AND p.track_id = c.track_id AND p.week <= c.week) AS best,
  (SELECT count(*) FROM chart p WHERE p.country_code = c.country_code AND p.track_id = c.track_id AND p.week <= c.week) AS weeks
FROM chart c
"""

# Follows each song fetch by fetch: it is at risk at every fetch but the last, and departs if the next one lacks it.
PLAYLIST_RETENTION_SQL = """
WITH RECURSIVE fetches AS (
  SELECT *, row_number() OVER (PARTITION BY country_code, playlist_id ORDER BY fetched_at) AS n,
    count(*) OVER (PARTITION BY country_code, playlist_id) AS last
  FROM (SELECT DISTINCT country_code, playlist_id, fetched_at FROM playlist_fetches)),
held AS (
  SELECT DISTINCT f.country_code, f.playlist_id, f.n, f.last, i.track.id AS track_id
  FROM (SELECT country_code, playlist_id, fetched_at, unnest(items) AS i FROM playlist_fetches)
  JOIN fetches f USING (country_code, playlist_id, fetched_at) WHERE i.track.id IS NOT NULL),
followed AS (
  SELECT h.*, 1 AS fetches FROM held h
  WHERE h.n > 1 AND NOT EXISTS (SELECT 1 FROM held b WHERE b.country_code = h.country_code AND b.playlist_id = h.playlist_id
    AND b.track_id = h.track_id AND b.n = h.n - 1)
  UNION ALL
  SELECT h.*, f.fetches + 1 FROM followed f JOIN held h ON h.country_code = f.country_code AND h.playlist_id = f.playlist_id
    AND h.track_id = f.track_id AND h.n = f.n + 1),
risks AS (
  SELECT f.country_code, f.fetches, count(*) AS at_risk, count(*) FILTER (NOT EXISTS (
    SELECT 1 FROM held h WHERE h.country_code = f.country_code AND h.playlist_id = f.playlist_id
      AND h.track_id = f.track_id AND h.n = f.n + 1)) AS departed
  FROM followed f WHERE f.n < f.last GROUP BY ALL)
SELECT country_code, fetches, at_risk, departed,
  product(1 - departed / at_risk) OVER (PARTITION BY country_code ORDER BY fetches) AS retention
FROM risks
"""

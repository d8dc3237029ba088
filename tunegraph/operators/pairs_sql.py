"""Reference SQL (DuckDB dialect) for the pair queries, used by the tests."""

from __future__ import annotations

from tunegraph.plans.graph_sql import GRAPH_WITH

GENRE_COOCCURRENCE_SQL = GRAPH_WITH + """
SELECT a.genre_name AS genre_a, b.genre_name AS genre_b, count(*) AS tracks
FROM is_type a JOIN is_type b ON a.track_id = b.track_id AND a.genre_name < b.genre_name
GROUP BY 1, 2
"""

ARTIST_COLLABORATIONS_SQL = """
WITH items AS (SELECT unnest(items) AS item FROM playlist_pages),
credits AS (
  SELECT DISTINCT item.track.id AS track_id, a.id AS artist_id
  FROM items, unnest(item.track.artists) AS u(a)
  WHERE item.track IS NOT NULL AND item.track.id IS NOT NULL AND a.id IS NOT NULL
)
SELECT x.artist_id AS artist_a, y.artist_id AS artist_b, count(*) AS tracks
FROM credits x JOIN credits y ON x.track_id = y.track_id AND x.artist_id < y.artist_id
GROUP BY 1, 2
"""

COUNTRY_SIMILARITY_SQL = GRAPH_WITH + """,
v AS (
  SELECT ct.country_code, it.genre_name AS genre, count(*) AS songs
  FROM country_tracks ct JOIN is_type it USING (track_id) GROUP BY 1, 2
),
norms AS (SELECT country_code, sqrt(sum(songs * songs)) AS norm FROM v GROUP BY 1),
dots AS (
  SELECT a.country_code AS code_a, b.country_code AS code_b, sum(a.songs * b.songs) AS dot,
    count(*) AS shared_genres
  FROM v a JOIN v b ON a.genre = b.genre AND a.country_code < b.country_code GROUP BY 1, 2
)
SELECT na.country_code AS code_a, nb.country_code AS code_b,
  least(1.0, coalesce(d.dot, 0) / (na.norm * nb.norm)) AS cosine,
  coalesce(d.shared_genres, 0) AS shared_genres
FROM norms na JOIN norms nb ON na.country_code < nb.country_code
LEFT JOIN dots d ON d.code_a = na.country_code AND d.code_b = nb.country_code
"""

PLAYLIST_OVERLAP_SQL = """
WITH m AS (SELECT DISTINCT playlist_id, track_id FROM playlist_tracks),
n AS (SELECT playlist_id, count(*) AS n FROM m GROUP BY 1),
s AS (
  SELECT a.playlist_id AS playlist_a, b.playlist_id AS playlist_b, count(*) AS shared
  FROM m a JOIN m b ON a.track_id = b.track_id AND a.playlist_id < b.playlist_id
  GROUP BY 1, 2
)
SELECT s.playlist_a, s.playlist_b, s.shared, s.shared / (na.n + nb.n - s.shared) AS jaccard
FROM s JOIN n na ON na.playlist_id = s.playlist_a JOIN n nb ON nb.playlist_id = s.playlist_b
WHERE s.shared >= 5
"""

_NEIGHBOR_FEATURES = [
    "danceability", "energy", "valence", "acousticness", "speechiness", "liveness",
    "instrumentalness",
]

SIMILAR_TRACKS_SQL = GRAPH_WITH + f""",
e AS (
  SELECT track_id, {", ".join(_NEIGHBOR_FEATURES)} FROM tracks
  WHERE {" AND ".join(f"{f} IS NOT NULL" for f in _NEIGHBOR_FEATURES)}
),
d AS (
  SELECT a.track_id, b.track_id AS neighbor_id,
    sqrt({" + ".join(f"(a.{f} - b.{f}) * (a.{f} - b.{f})" for f in _NEIGHBOR_FEATURES)}) AS distance
  FROM e a JOIN e b ON a.track_id <> b.track_id
),
r AS (SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY distance, neighbor_id) AS rank FROM d)
SELECT track_id, CAST(rank AS INTEGER) AS rank, neighbor_id, distance FROM r WHERE rank <= 5
"""

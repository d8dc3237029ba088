"""Whole graph load: node tables first, then edges built from the stored nodes.

Each node table is written once; edges read the stored nodes back instead of
re-deriving them from the rows, so the input is aggregated once per node table
and the two-hop edges join stored one-hop edges. The load fails when a node key
is null or repeated, before any edge is written.

Tables that do not read each other are written as concurrent Spark jobs, one
driver thread per table of a level: the five node tables over the rows share the
cluster instead of queueing behind each other, and a level's short jobs fill the
slots left idle by the tail of a long one.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunegraph.operators.quality import assert_unique_keys
from tunegraph.plans import store as graph_store
from tunegraph.plans.graph import CatalogGraph

# Table name -> graph attribute, in write order: every table follows the ones it reads.
NODE_ORDER = [
    ("node_playlists", "playlists"),
    ("node_tracks", "tracks"),
    ("node_artists", "artists"),
    ("node_albums", "albums"),
    ("node_countries", "countries"),
    ("node_genres", "genres"),
]
EDGE_ORDER = [
    ("edge_performs", "performs"),
    ("edge_creates", "creates"),
    ("edge_contains", "contains"),
    ("edge_added_to", "added_to"),
    ("edge_popular_in", "popular_in"),
    ("edge_is_type", "is_type"),
    ("edge_country_tracks", "country_tracks"),
    ("edge_artist_playlists", "artist_playlists"),
    ("edge_country_genre", "country_genre"),
]
TABLE_NAMES = [n for n, _ in NODE_ORDER] + [n for n, _ in EDGE_ORDER]

# Kept so that later rows can be added to a stored graph: first rows of tracks, least tempo of playlists.
TRACK_FIRST = "state_track_first"
FLOORS = "state_playlist_floors"

# Write levels: a table reads only tables of earlier levels (or the rows).
NODE_LEVELS = [
    [TRACK_FIRST, FLOORS, "node_playlists", "node_artists", "node_albums", "node_countries"],
    ["node_tracks", "node_genres"],
]
EDGE_LEVELS = [
    ["edge_performs", "edge_creates", "edge_contains", "edge_added_to", "edge_popular_in",
     "edge_is_type"],
    ["edge_country_tracks", "edge_artist_playlists"],
    ["edge_country_genre"],
]
# The column by which each table is dealt into buckets.
BUCKET_KEYS = {
    TRACK_FIRST: "track_id", FLOORS: "playlist_id", "node_playlists": "playlist_id", "node_tracks": "track_id",
    "node_artists": "artist_id", "node_albums": "album_id", "node_countries": "country_code", "node_genres": "genre_name",
    "edge_performs": "track_id", "edge_creates": "album_id", "edge_contains": "track_id", "edge_added_to": "track_id",
    "edge_popular_in": "playlist_id", "edge_is_type": "track_id", "edge_country_tracks": "track_id",
    "edge_artist_playlists": "playlist_id", "edge_country_genre": "genre_name",
}
# The table written last: a load or micro-batch that finished it has finished all tables.
LAST_TABLE = EDGE_LEVELS[-1][-1]
_ATTRIBUTES = dict(NODE_ORDER + EDGE_ORDER) | {TRACK_FIRST: "track_first_rows", FLOORS: "tempo_floors"}


def table_counts(spark, store: str, names: list[str] = TABLE_NAMES) -> DataFrame:
    """(name, rows) of every stored table, counted from storage."""
    parts = [
        graph_store.read_table(spark, store, n).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(n).alias("name"), "rows")
        for n in names
    ]
    return reduce(DataFrame.unionByName, parts)


def _store_level(g: CatalogGraph, store: str, names: list[str], tag: str, buckets: bool = False) -> None:
    """Write the tables of one level concurrently; the first failure is raised."""
    # Plans are built on this thread, so lazy graph attributes are resolved once.
    frames = {name: getattr(g, _ATTRIBUTES[name]) for name in names}
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        done = [pool.submit(graph_store.write_buckets, frames[name], store, name, BUCKET_KEYS[name], tag) if buckets
                else pool.submit(graph_store.write_table, frames[name], store, name, tag) for name in names]
        for future in done:
            future.result()
    for name in names:
        # Later tables of this graph read the stored copy instead of recomputing it.
        _use_stored(g, g.rows.sparkSession, store, name)


def _use_stored(g: CatalogGraph, spark: SparkSession, store: str, name: str) -> None:
    attr = _ATTRIBUTES[name]
    g.__dict__[attr] = graph_store.read_table(spark, store, name)
    g.stored.add(attr)
    if attr == "playlists":
        g.__dict__["playlist_markets"] = g.__dict__["playlists"].select(
            "playlist_id", "playlist_name", "country_code")


def stored_graph(spark: SparkSession, store: str) -> CatalogGraph:
    """The graph of a finished load, every node and edge table read from ``store``.

    Questions over it scan the stored tables (latest finished versions) instead of
    rebuilding nodes from the collected rows: load once, ask many times.
    """
    g = CatalogGraph(None)
    for name in TABLE_NAMES:
        _use_stored(g, spark, store, name)
    return g


def load_graph(g: CatalogGraph, store: str, check_keys: bool = True, buckets: bool = False) -> DataFrame:
    """Write the six node and nine edge tables to ``store``; return their stored row counts.

    With ``buckets`` later merges rewrite only the parts of each table that they change.
    """
    tag = uuid.uuid4().hex
    for level in NODE_LEVELS:
        _store_level(g, store, level, tag, buckets)
    if check_keys:
        assert_unique_keys({name: getattr(g, attr) for name, attr in NODE_ORDER})
    for level in EDGE_LEVELS:
        _store_level(g, store, level, tag, buckets)
    return table_counts(g.rows.sparkSession, store)

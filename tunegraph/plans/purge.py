"""Delete tracks from a stored catalog graph, with everything that only they kept in it."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunegraph.plans import store as graph_store
from tunegraph.plans.load import BUCKET_KEYS, FLOORS, TRACK_FIRST

REMOVED = "removed_tracks"


def purge_tracks(spark: SparkSession, store: str, stale: DataFrame) -> None:
    """Remove the tracks in ``stale`` (track_id), and every artist, album, playlist and genre left without a track.

    Countries stay, and so do all attributes of the other nodes. The removed ids are stored as a table of their own.
    Each table gets a new version, so readers of the old ones aren't disturbed, and a purge that was cut off can
    be run again.
    """
    tag = uuid.uuid4().hex
    old = {name: graph_store.read_table(spark, store, name) for name in BUCKET_KEYS}
    graph_store.write_table(stale.select("track_id").distinct(), store, REMOVED, tag)
    gone = graph_store.read_table(spark, store, REMOVED)

    def put(name: str, rows: DataFrame) -> DataFrame:
        if graph_store.is_bucketed(spark, store, name):
            graph_store.write_buckets(rows.select(*old[name].columns), store, name, BUCKET_KEYS[name], tag)
        else:
            graph_store.write_table(rows.select(*old[name].columns), store, name, tag)
        return graph_store.read_table(spark, store, name)

    def put_all(tables: dict[str, DataFrame]) -> list[DataFrame]:
        """Write tables that don't read each other's new versions as concurrent jobs; the stored ones back."""
        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            return list(pool.map(put, tables.keys(), tables.values()))

    songs = old["node_tracks"].join(gone, "track_id").select(F.explode("genres").alias("genre_name"))
    fewer = songs.groupBy("genre_name").agg(F.count("*").alias("fewer"))
    entries = old["node_playlists"].select("playlist_id", F.posexplode("track_ids").alias("place", "track_id"))
    lists = entries.join(gone, "track_id", "left_anti").groupBy("playlist_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "track_id")))["track_id"].alias("track_ids"))
    of_tracks = ("edge_performs", "edge_contains", "edge_is_type", "edge_added_to", TRACK_FIRST, "node_tracks")
    playlists, performs, contains, is_type, added, *_ = put_all(
        {"node_playlists": old["node_playlists"].drop("track_ids").join(lists, "playlist_id")}
        | {name: old[name].join(gone, "track_id", "left_anti") for name in of_tracks})

    artists, albums, popular_in, *_ = put_all({
        "node_artists": old["node_artists"].join(performs, "artist_id", "left_semi"),
        "node_albums": old["node_albums"].join(contains, "album_id", "left_semi"),
        "edge_popular_in": old["edge_popular_in"].join(playlists, "playlist_id", "left_semi"),
        "node_genres": old["node_genres"].join(is_type, "genre_name", "left_semi").join(fewer, "genre_name", "left")
        .withColumn("total_songs", F.col("total_songs") - F.coalesce("fewer", F.lit(0))),
        FLOORS: old[FLOORS].join(playlists, "playlist_id", "left_semi"),
        "edge_artist_playlists": performs.join(added, "track_id").select("artist_id", "playlist_id").distinct(),
    })
    country_tracks, _ = put_all({
        "edge_country_tracks": added.join(popular_in, "playlist_id").select("country_code", "track_id").distinct(),
        "edge_creates": old["edge_creates"].join(albums, "album_id", "left_semi").join(artists, "artist_id", "left_semi"),
    })
    put("edge_country_genre", country_tracks.join(is_type, "track_id").select("country_code", "genre_name").distinct())

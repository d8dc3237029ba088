"""The catalog property graph as node and edge DataFrames.

Nodes take the attributes of each key's first collected row (least ``order``,
by default the ingest sequence ``index``). Edges are two-column tables of distinct
id pairs. Every table is a lazy DataFrame built once per graph object, so a query
that needs three edges plans exactly those three and Catalyst prunes the rest.

Plan shape at scale: each node table is one partial-then-final aggregation over
the rows; edges are equi-joins on ids followed by a partial ``distinct``. The only
list-valued attribute, a playlist's track list, holds one element per collected
row of that playlist (its size is the data, not a blow-up).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunegraph.operators.cleaning import playlist_tempo_floor, relative_tempo, typed_rows
from tunegraph.operators.first_wins import first_by_key
from tunegraph.schemas import TRACK_NODE_COLUMNS, TYPED_COLUMNS


class CatalogGraph:
    """Graph over collected playlist-track rows (the landed text columns plus ``index``).

    ``rows`` may be None for a graph whose tables all come from storage
    (``tunegraph.plans.load.stored_graph``); only the tables are used then.
    """

    def __init__(self, rows: DataFrame | None, order: Column | None = None):
        self.rows = rows
        self.order = order if order is not None else F.col("index")
        # Attributes whose table has been stored and is read back from storage.
        self.stored: set[str] = set()

    # ---------------------------------------------------------------- nodes
    @cached_property
    def typed(self) -> DataFrame:
        return typed_rows(self.rows)

    @cached_property
    def playlist_markets(self) -> DataFrame:
        """Name and market of each playlist's first row (the playlist node without its list)."""
        named = self.rows.withColumnRenamed("top_playlist_name", "playlist_name")
        return first_by_key(named, ["playlist_id"], ["playlist_name", "country_code"], self.order)

    @cached_property
    def playlists(self) -> DataFrame:
        """playlist_id, playlist_name, country_code, track_ids (every row's track, in row order)."""
        entries = F.array_sort(F.collect_list(F.struct(self.order.alias("o"), F.col("track_id"))))
        first = F.min_by(
            F.struct(F.col("top_playlist_name").alias("playlist_name"), F.col("country_code")),
            self.order,
        )
        return self.rows.groupBy("playlist_id").agg(first.alias("f"), entries.alias("l")).select(
            "playlist_id", "f.playlist_name", "f.country_code",
            F.transform("l", lambda e: e["track_id"]).alias("track_ids"),
        )

    @cached_property
    def track_first_rows(self) -> DataFrame:
        """The typed first row of each track, with the market playlist it stood in."""
        values = ["track_name", "artist_id", "album_id", "index", *TYPED_COLUMNS, "genres",
                  "country_code", "playlist_id"]
        return first_by_key(self.typed, ["track_id"], values, self.order)

    @cached_property
    def tempo_floors(self) -> DataFrame:
        return playlist_tempo_floor(self.rows)

    @cached_property
    def tracks(self) -> DataFrame:
        """One typed record per track from its first row, with that row's relative tempo."""
        return self.track_first_rows.join(self.tempo_floors, ["country_code", "playlist_id"], "left").withColumn(
            "norm_tempo", relative_tempo(F.col("tempo"), F.col("min_tempo"))
        ).select(*TRACK_NODE_COLUMNS)

    def first_track(self, values: Sequence[str]) -> DataFrame:
        """track_id and ``values`` (typed attributes, ids, ``genres``) of each track's first row.

        Catalyst cannot prune fields inside the first-row aggregation, so a table
        that needs one attribute asks for that one: an edge of the track's artist
        shuffles one id per track, not the whole typed record. Once the track table
        is stored, it is read instead.
        """
        for table in ("tracks", "track_first_rows"):
            if table in self.stored:
                return getattr(self, table).select("track_id", *values)
        return first_by_key(self.typed, ["track_id"], list(values), self.order)

    @cached_property
    def artists(self) -> DataFrame:
        named = self.rows.withColumnRenamed("artist", "artist_name")
        return first_by_key(named, ["artist_id"], ["artist_name"], self.order)

    @cached_property
    def albums(self) -> DataFrame:
        named = self.rows.filter(F.col("album_id").isNotNull()).withColumnRenamed("album", "album_name")
        return first_by_key(named, ["album_id"], ["album_name", "artist_id"], self.order)

    @cached_property
    def countries(self) -> DataFrame:
        return first_by_key(self.rows, ["country_code"], ["country"], self.order)

    @cached_property
    def genres(self) -> DataFrame:
        """genre_name, total_songs: occurrences over all track nodes' lists (a repeat counts twice)."""
        return (
            self.first_track(["genres"]).select(F.explode("genres").alias("genre_name"))
            .groupBy("genre_name").agg(F.count(F.lit(1)).alias("total_songs"))
        )

    # ---------------------------------------------------------------- edges
    @cached_property
    def performs(self) -> DataFrame:
        return self.first_track(["artist_id"]).filter(F.col("artist_id").isNotNull()).select(
            "artist_id", "track_id")

    @cached_property
    def creates(self) -> DataFrame:
        return self.albums.filter(F.col("artist_id").isNotNull()).select("artist_id", "album_id")

    @cached_property
    def contains(self) -> DataFrame:
        return self.first_track(["album_id"]).filter(F.col("album_id").isNotNull()).select(
            "album_id", "track_id")

    @cached_property
    def added_to(self) -> DataFrame:
        return self.rows.select("track_id", "playlist_id").distinct()

    @cached_property
    def popular_in(self) -> DataFrame:
        return self.playlist_markets.select("playlist_id", "country_code")

    @cached_property
    def country_tracks(self) -> DataFrame:
        """Tracks reachable from a market through the playlists whose first row is in it."""
        return (
            self.added_to.join(self.popular_in, "playlist_id")
            .select("country_code", "track_id").distinct()
        )

    @cached_property
    def is_type(self) -> DataFrame:
        return self.first_track(["genres"]).select(
            "track_id", F.explode("genres").alias("genre_name")).distinct()

    @cached_property
    def country_genre(self) -> DataFrame:
        return (
            self.country_tracks.join(self.is_type, "track_id")
            .select("country_code", "genre_name").distinct()
        )

    @cached_property
    def artist_playlists(self) -> DataFrame:
        return (
            self.performs.join(self.added_to, "track_id")
            .select("artist_id", "playlist_id").distinct()
        )

    # ---------------------------------------------------------------- sets
    def node_tables(self) -> dict[str, DataFrame]:
        return {
            "node_playlists": self.playlists,
            "node_tracks": self.tracks,
            "node_artists": self.artists,
            "node_albums": self.albums,
            "node_countries": self.countries,
            "node_genres": self.genres,
        }

    def edge_tables(self) -> dict[str, DataFrame]:
        return {
            "edge_performs": self.performs,
            "edge_creates": self.creates,
            "edge_contains": self.contains,
            "edge_added_to": self.added_to,
            "edge_popular_in": self.popular_in,
            "edge_country_tracks": self.country_tracks,
            "edge_is_type": self.is_type,
            "edge_country_genre": self.country_genre,
            "edge_artist_playlists": self.artist_playlists,
        }

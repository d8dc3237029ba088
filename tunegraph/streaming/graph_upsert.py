"""Keep the stored catalog graph current while collected rows arrive as a stream.

Each micro-batch upserts into the stored graph: new keys are added with the
attributes of their first row (earliest landed_at, then lowest index), existing
nodes keep theirs, playlists append the new rows' track ids, genre totals count
only the newly added tracks, and every edge is added once. A track's relative
tempo depends on the slowest track of its market playlist over *all* rows, so the
per-playlist tempo floors are kept as state and track nodes are re-derived from
them; the final tables equal a one-shot load over all rows.

The store may be empty, come from ``load_graph``, or from another stream.

Exactly-once: the stream's checkpoint records finished batches, and every table
version names its stream and batch, so a batch replayed after a crash skips the
tables it already finished and rewrites only the rest (in new folders). It builds on
the last load or batch that finished all tables.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunegraph.functions.genres import parse_genres_legacy
from tunegraph.operators.cleaning import relative_tempo, typed_expressions
from tunegraph.operators.first_wins import first_by_key
from tunegraph.plans import store as graph_store
from tunegraph.plans.graph import CatalogGraph
from tunegraph.plans.load import FLOORS, LAST_TABLE, TRACK_FIRST, table_counts
from tunegraph.schemas import PLAYLIST_TRACKS_SCHEMA, TRACK_NODE_COLUMNS, TYPED_COLUMNS


# Rows of each micro-batch, as they landed.
BATCH_ROWS = "batch_rows"


def stream_order() -> Column:
    return F.struct(F.col("landed_at"), F.col("index"))


class _BatchWriter:
    """Writes this batch's version of each table once and hands back the stored copy."""

    def __init__(self, spark: SparkSession, store: str, batch_id: int):
        self.spark, self.store = spark, store
        self.tag = graph_store.batch_tag(spark, batch_id)
        self.complete = graph_store.finished_tags(spark, store, LAST_TABLE)

    def previous(self, name: str) -> DataFrame | None:
        """The table as the last complete load or batch left it; None in an empty store."""
        found = [v for v in graph_store.versions(self.spark, self.store, name)
                 if graph_store.version_tag(v) in self.complete - {self.tag}]
        if not found:
            if self.complete - {self.tag}:
                raise ValueError(f"{self.store} has a graph without table {name}; load it again")
            return None
        return graph_store.read_version(self.spark, self.store, name, found)

    def current(self, name: str) -> DataFrame:
        """The table as this batch has written it."""
        return graph_store.read_table(self.spark, self.store, name)

    def put(self, name: str, df: DataFrame) -> DataFrame:
        """Write this batch's version of a table unless it is there already; the stored copy back."""
        done = [v for v in graph_store.versions(self.spark, self.store, name)
                if graph_store.version_tag(v) == self.tag]
        path = f"{graph_store.table_dir(self.store, name)}/{done[-1]}" if done else \
            graph_store.write_table(df, self.store, name, self.tag)
        return self.spark.read.parquet(path)

    def add(self, name: str, candidates: DataFrame, keys: list[str]) -> DataFrame:
        """Append the rows of new keys to a table, stored rows win; the added rows back.

        They are stored by themselves first, so that neither the table nor what follows from them finds them again.
        """
        old = self.previous(name)
        if old is None:
            return self.put(name, candidates)
        added = self.put(f"added_{name}", candidates.join(old.select(*keys), keys, "left_anti"))
        self.put(name, old.unionByName(added))
        return added

    def together(self, **steps: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        """Run steps that do not read each other's tables as concurrent jobs; their results by name."""
        with ThreadPoolExecutor(max_workers=len(steps)) as pool:
            futures = {name: pool.submit(step) for name, step in steps.items()}
            return {name: f.result() for name, f in futures.items()}


def _first_tracks(rows: DataFrame) -> DataFrame:
    """The graph's typed first row of each track. Most rows repeat a track, so text is typed once the first rows are found."""
    ids, place, types = ["track_name", "artist_id", "album_id", "index"], ["country_code", "playlist_id"], typed_expressions()
    return first_by_key(rows, ["track_id"], [*ids, *TYPED_COLUMNS, "genre", *place], stream_order()).select(
        "track_id", *ids, *[types[c].alias(c) for c in TYPED_COLUMNS], parse_genres_legacy("genre").alias("genres"), *place)


def _playlists(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """Stored playlists keep name and market; every playlist appends the batch's tracks."""
    if old is None:
        return new
    o, n = old.alias("o"), new.alias("n")
    stored = F.col("o.playlist_id").isNotNull()
    none = F.array().cast(T.ArrayType(T.StringType()))
    return o.join(n, F.col("o.playlist_id") == F.col("n.playlist_id"), "full").select(
        F.coalesce("o.playlist_id", "n.playlist_id").alias("playlist_id"),
        *[F.when(stored, F.col(f"o.{c}")).otherwise(F.col(f"n.{c}")).alias(c) for c in ("playlist_name", "country_code")],
        F.concat(F.coalesce("o.track_ids", none), F.coalesce("n.track_ids", none)).alias("track_ids"),
    )


def _merged(old: DataFrame | None, new: DataFrame, keys: list[str], value: Column) -> DataFrame:
    """Both tables' rows, those of the same keys as one with ``value``."""
    return new if old is None else old.unionByName(new).groupBy(*keys).agg(value)


def upsert_batch(batch: DataFrame, batch_id: int, store: str) -> None:
    """Fold one micro-batch of collected rows into the stored graph.

    The batch is stored once, so that each table reads only its own columns of it. Tables are written level by
    level; the tables of one level read only the batch, previous versions and tables of earlier levels, so each
    level is written as concurrent Spark jobs.
    """
    w = _BatchWriter(batch.sparkSession, store, batch_id)
    if w.tag in w.complete:
        return
    rows = w.put(BATCH_ROWS, batch)
    if rows.isEmpty():
        return
    g = CatalogGraph(rows, stream_order())

    # -- level 1: state, nodes and memberships from the batch and previous versions
    level = w.together(
        tracks=lambda: w.add(TRACK_FIRST, _first_tracks(rows), ["track_id"]),
        playlists=lambda: w.put("node_playlists", _playlists(w.previous("node_playlists"), g.playlists)),
        memberships=lambda: w.add("edge_added_to", g.added_to, ["track_id", "playlist_id"]),
        floors=lambda: w.put(FLOORS, _merged(w.previous(FLOORS), g.tempo_floors, ["country_code", "playlist_id"],
                                             F.min("min_tempo").alias("min_tempo"))),
        albums=lambda: w.add("node_albums", g.albums, ["album_id"]),
        artists=lambda: w.add("node_artists", g.artists, ["artist_id"]),
        countries=lambda: w.add("node_countries", g.countries, ["country_code"]),
    )
    tracks, albums, memberships = level["tracks"], level["albums"], level["memberships"]

    # -- level 2: track nodes from the stored state; genre totals and one-hop edges of new nodes only
    genres = tracks.select("track_id", F.explode("genres").alias("genre_name"))
    w.together(
        nodes=lambda: w.put("node_tracks", w.current(TRACK_FIRST).join(
            level["floors"], ["country_code", "playlist_id"], "left").withColumn(
            "norm_tempo", relative_tempo(F.col("tempo"), F.col("min_tempo"))).select(*TRACK_NODE_COLUMNS)),
        genres=lambda: w.put("node_genres", _merged(
            w.previous("node_genres"), genres.groupBy("genre_name").agg(F.count(F.lit(1)).alias("total_songs")),
            ["genre_name"], F.sum("total_songs").alias("total_songs"))),
        is_type=lambda: w.add("edge_is_type", genres.distinct(), ["track_id", "genre_name"]),
        performs=lambda: w.add("edge_performs", tracks.filter(F.col("artist_id").isNotNull()).select(
            "artist_id", "track_id"), ["artist_id", "track_id"]),
        contains=lambda: w.add("edge_contains", tracks.filter(F.col("album_id").isNotNull()).select(
            "album_id", "track_id"), ["album_id", "track_id"]),
        creates=lambda: w.add("edge_creates", albums.filter(F.col("artist_id").isNotNull()).select(
            "artist_id", "album_id"), ["artist_id", "album_id"]),
        popular_in=lambda: w.add("edge_popular_in", level["playlists"].select("playlist_id", "country_code"), ["playlist_id"]),
    )

    # -- levels 3 and 4: two-hop edges; a new path always uses a new membership, as a new track has no other
    reached = w.together(
        country_tracks=lambda: w.add("edge_country_tracks", memberships.join(
            w.current("edge_popular_in"), "playlist_id").select("country_code", "track_id").distinct(),
            ["country_code", "track_id"]),
        artist_playlists=lambda: w.add("edge_artist_playlists", memberships.join(
            w.current("edge_performs"), "track_id").select("artist_id", "playlist_id").distinct(),
            ["artist_id", "playlist_id"]),
    )
    w.add("edge_country_genre", reached["country_tracks"].join(w.current("edge_is_type"), "track_id").select(
        "country_code", "genre_name").distinct(), ["country_code", "genre_name"])


def run_incremental_upsert(spark: SparkSession, landing_dir: str, store: str, checkpoint: str,
                           files_per_batch: int = 1) -> DataFrame:
    """Consume every landed row file as a stream and keep ``store`` current.

    Returns the stored row count of every graph table once the stream is drained.
    Re-running with the same checkpoint resumes after the last finished batch.
    """
    stream = (
        spark.readStream.schema(PLAYLIST_TRACKS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
    query = (
        stream.writeStream
        .foreachBatch(lambda df, batch_id: upsert_batch(df, batch_id, store))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table_counts(spark, store)

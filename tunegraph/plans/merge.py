"""Merge more collected rows, older or newer ones, into a stored catalog graph.

Stored nodes keep every attribute. New keys take their first row of the merged rows, playlists append the tracks
of theirs, and totals and edges follow. Tables are kept in buckets by a key; a merge reads and rewrites
only the buckets that its rows fall into, so its cost follows the rows and not the graph.

A merge has a name. Each table's new version carries it, so a merge that was cut off goes on where it
stopped, and one that has finished is not done again.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunegraph.operators.quality import assert_unique_keys
from tunegraph.plans import store as graph_store
from tunegraph.plans.graph import CatalogGraph
from tunegraph.plans.load import BUCKET_KEYS, FLOORS, LAST_TABLE, NODE_ORDER, TRACK_FIRST
from tunegraph.session import stored


class GraphMerge:
    """Writes the changes of one merge to each table and knows which rows it added."""

    def __init__(self, spark: SparkSession, store: str, name: str):
        self.spark, self.store, self.name = spark, store, name
        self.added: dict[str, DataFrame] = {}

    def before(self, table: str, only: set[int] | None = None) -> DataFrame:
        """A table, or some of its buckets, as it was before this merge."""
        found = graph_store.versions(self.spark, self.store, table)
        earlier = [v for v in found if graph_store.version_tag(v) != self.name]
        return graph_store.read_version(self.spark, self.store, table, earlier, only)

    def now(self, table: str) -> DataFrame:
        return graph_store.read_table(self.spark, self.store, table)

    def _finished(self, table: str) -> bool:
        return self.name in graph_store.finished_tags(self.spark, self.store, table)

    def _buckets(self, rows: DataFrame, table: str) -> set[int]:
        """The buckets of a table that these rows fall into: `BUCKETS` numbers at most."""
        bucket = graph_store.bucket_of(BUCKET_KEYS[table])
        return {r["bucket"] for r in rows.select(bucket.alias("bucket")).distinct().collect()}

    def add(self, table: str, rows: DataFrame, keys: list[str]) -> None:
        """Add the rows whose keys the table doesn't hold yet."""
        rows = stored(rows, f"{table}-candidates")
        old = self.before(table, self._buckets(rows, table))
        self.added[table] = stored(rows.join(old.select(*keys), keys, "left_anti").select(*old.columns), f"{table}-added")
        if not self._finished(table):
            changed = self.before(table, self._buckets(self.added[table], table))
            self._write(table, changed.unionByName(self.added[table]))

    def combine(self, table: str, rows: DataFrame, keys: list[str], *values) -> None:
        """Join the rows to the table's rows of the same keys by aggregation; both sides are marked by ``is_new``."""
        if not self._finished(table):
            rows = stored(rows, f"{table}-candidates")
            old = self.before(table, self._buckets(rows, table))
            both = old.withColumn("is_new", F.lit(False)).unionByName(rows.withColumn("is_new", F.lit(True)))
            self._write(table, both.groupBy(*keys).agg(*values).select(*old.columns))

    def _write(self, table: str, changed: DataFrame) -> None:
        # A graph stored without buckets gets them with its first merge.
        bucketed = graph_store.is_bucketed(self.spark, self.store, table)
        graph_store.write_buckets(changed, self.store, table, BUCKET_KEYS[table], self.name, changes=bucketed)

    def together(self, *steps) -> None:
        """Run steps that don't read each other's tables as concurrent jobs."""
        with ThreadPoolExecutor(max_workers=len(steps)) as pool:
            for done in [pool.submit(*step) for step in steps]:
                done.result()


def merge_rows(rows: DataFrame, store: str, name: str) -> bool:
    """Merge collected rows into the graph in ``store``; False if a merge of this name has finished before.

    The relative tempo of a new track rests on the merged rows alone. Null and repeated keys stop the merge
    before any edge is written.
    """
    spark = rows.sparkSession
    if name in graph_store.finished_tags(spark, store, LAST_TABLE):
        return False
    g, m = CatalogGraph(rows), GraphMerge(spark, store, name)
    old_first = F.min_by(F.struct("playlist_name", "country_code"), "is_new")
    # The stored list first: false sorts before true.
    lists = F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("is_new", "track_ids"))), lambda part: part["track_ids"]))
    m.together(
        (m.add, "node_tracks", g.tracks, ["track_id"]),
        (m.add, TRACK_FIRST, g.track_first_rows, ["track_id"]),
        (m.add, "node_artists", g.artists, ["artist_id"]),
        (m.add, "node_albums", g.albums, ["album_id"]),
        (m.add, "node_countries", g.countries, ["country_code"]),
        (m.add, "edge_popular_in", g.popular_in, ["playlist_id"]),
        (m.add, "edge_added_to", g.added_to, ["track_id", "playlist_id"]),
        (m.combine, FLOORS, g.tempo_floors, ["country_code", "playlist_id"], F.min("min_tempo").alias("min_tempo")),
        (m.combine, "node_playlists", g.playlists, ["playlist_id"], old_first["playlist_name"].alias("playlist_name"),
         old_first["country_code"].alias("country_code"), lists.alias("track_ids")),
    )
    tracks, albums, memberships = (m.added[t] for t in ("node_tracks", "node_albums", "edge_added_to"))
    genres = tracks.select("track_id", F.explode("genres").alias("genre_name"))
    m.combine("node_genres", genres.groupBy("genre_name").agg(F.count("*").alias("total_songs")), ["genre_name"],
              F.sum("total_songs").alias("total_songs"))
    assert_unique_keys({table: m.now(table) for table, _ in NODE_ORDER})
    m.together(
        (m.add, "edge_performs", tracks.where("artist_id is not null").select("artist_id", "track_id"), ["artist_id", "track_id"]),
        (m.add, "edge_contains", tracks.where("album_id is not null").select("album_id", "track_id"), ["album_id", "track_id"]),
        (m.add, "edge_creates", albums.where("artist_id is not null").select("artist_id", "album_id"), ["artist_id", "album_id"]),
        (m.add, "edge_is_type", genres.distinct(), ["track_id", "genre_name"]),
    )
    # A new path always has a new membership: a new track stood in no stored playlist.
    m.together(
        (m.add, "edge_country_tracks", memberships.join(m.now("edge_popular_in"), "playlist_id")
         .select("country_code", "track_id").distinct(), ["country_code", "track_id"]),
        (m.add, "edge_artist_playlists", memberships.join(m.now("edge_performs"), "track_id")
         .select("artist_id", "playlist_id").distinct(), ["artist_id", "playlist_id"]),
    )
    m.add("edge_country_genre", m.added["edge_country_tracks"].join(m.now("edge_is_type"), "track_id")
          .select("country_code", "genre_name").distinct(), ["country_code", "genre_name"])
    return True

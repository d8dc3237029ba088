"""Ready-to-run jobs: each takes a session and a folder of landed Parquet tables.

Every job reads whole tables and returns a lazy DataFrame; the caller decides
whether to show, write or collect it. Jobs that must store tables write them to a
fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tunegraph.operators import (
    analytics, approx, catalog_stats, cleaning, graph_algorithms, ingest, market_history,
    models, neighbors, pairs, quality, reports, set_similarity,
)
from tunegraph.plans import purge
from tunegraph.plans import store as graph_store
from tunegraph.plans.graph import CatalogGraph
from tunegraph.plans.load import NODE_ORDER, load_graph, stored_graph, table_counts
from tunegraph.plans.merge import merge_rows
from tunegraph.session import new_work_dir, stored
from tunegraph.sources import landing, tables


def catalog_graph(spark: SparkSession, data_dir: str) -> CatalogGraph:
    """The graph over all collected playlist-track rows of ``data_dir``."""
    return CatalogGraph(tables.playlist_tracks(spark, data_dir))


# ------------------------------------------------------------------ node tables
def playlist_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_graph(spark, data_dir).playlists


def track_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_graph(spark, data_dir).tracks


def artist_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_graph(spark, data_dir).artists


def album_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_graph(spark, data_dir).albums


def country_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_graph(spark, data_dir).countries


def genre_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_graph(spark, data_dir).genres


# ------------------------------------------------------------------ edge tables
def performs_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_graph(spark, data_dir).performs


def creates_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_graph(spark, data_dir).creates


def contains_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_graph(spark, data_dir).contains


def added_to_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_graph(spark, data_dir).added_to


def popular_in_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_graph(spark, data_dir).popular_in


def country_tracks_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_graph(spark, data_dir).country_tracks


def is_type_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_graph(spark, data_dir).is_type


def country_genre_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_graph(spark, data_dir).country_genre


def artist_playlists_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_graph(spark, data_dir).artist_playlists


# ------------------------------------------------------------------ questions
def track_playlist_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.track_playlist_count(catalog_graph(spark, data_dir))


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.feature_correlation(catalog_graph(spark, data_dir))


def country_avg_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.country_avg_stats(catalog_graph(spark, data_dir))


def country_stats_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.country_stats_diff(catalog_graph(spark, data_dir))


def artist_playlist_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.artist_playlist_count(catalog_graph(spark, data_dir))


def artist_avg_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.artist_avg_stats(catalog_graph(spark, data_dir))


def genre_song_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.genre_song_count(catalog_graph(spark, data_dir))


def country_genre_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.country_genre_count(catalog_graph(spark, data_dir))


def country_genre_local_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.country_genre_local_count(catalog_graph(spark, data_dir))


def view_playlist_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.view_playlist_paths(catalog_graph(spark, data_dir))


def view_track_countries(spark: SparkSession, data_dir: str,
                         name: str = analytics.DEFAULT_TRACK_TITLE) -> DataFrame:
    return analytics.view_track_countries(catalog_graph(spark, data_dir), name)


def view_country_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.view_country_tracks(catalog_graph(spark, data_dir))


def view_country_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.view_country_genre(catalog_graph(spark, data_dir))


# ------------------------------------------------------------------ ingest
def flatten_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.flatten_payload(tables.playlist_pages(spark, data_dir))


def filter_valid_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.filter_valid_tracks(
        tables.playlist_pages(spark, data_dir), tables.audio_features(spark, data_dir))


def attach_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.latest_features(tables.audio_features(spark, data_dir))


def attach_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.attach_country(
        tables.playlist_pages(spark, data_dir), tables.country_codes(spark, data_dir))


def build_flat_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole collection ingest, written partitioned by market with a drop report beside it.

    Returns the stored rows read back. The tagged items are persisted for the two
    writes (rows and report); lost blocks are recomputed from their lineage.
    """
    out_dir = out_dir or new_work_dir(spark, "flat-rows")
    tagged = ingest.tag_items(
        tables.playlist_pages(spark, data_dir), tables.audio_features(spark, data_dir),
        tables.country_codes(spark, data_dir),
    ).persist()
    try:
        rows = ingest.flat_rows_from_tagged(tagged)
        graph_store.clustered_for_write(rows, "country_code").write.mode("error") \
            .partitionBy("country_code").parquet(os.path.join(out_dir, "rows"))
        ingest.drop_report(tagged).write.mode("error").parquet(os.path.join(out_dir, "dropped"))
    finally:
        tagged.unpersist()
    return landing.read_by_market(spark, os.path.join(out_dir, "rows"), rows.schema).select(
        *ingest.FLAT_ROW_COLUMNS)


def flat_row_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload items the ingest did not turn into rows, counted per reason."""
    return ingest.drop_report(ingest.tag_items(
        tables.playlist_pages(spark, data_dir), tables.audio_features(spark, data_dir),
        tables.country_codes(spark, data_dir)))


def top_playlist_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.top_playlist_per_country(tables.featured_playlists(spark, data_dir))


def dim_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.dim_countries(tables.country_codes(spark, data_dir))


def countries_available(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.countries_available(
        tables.country_codes(spark, data_dir), tables.playlist_tracks(spark, data_dir))


def countries_unavailable(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.countries_unavailable(
        tables.country_codes(spark, data_dir), tables.playlist_tracks(spark, data_dir))


def count_country_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.count_country_availability(
        tables.country_codes(spark, data_dir), tables.playlist_tracks(spark, data_dir))


# ------------------------------------------------------------------ cleaning
def typed_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.typed_casts(tables.playlist_tracks(spark, data_dir))


def clean_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_genres(tables.playlist_tracks(spark, data_dir))


def clean_genres_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_genres_trimmed(tables.playlist_tracks(spark, data_dir))


def norm_tempo(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.norm_tempo(tables.playlist_tracks(spark, data_dir))


def norm_tempo_text_min(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.norm_tempo(tables.playlist_tracks(spark, data_dir), text_min=True)


def drop_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_repeated_rows(tables.playlist_tracks(spark, data_dir))


# ------------------------------------------------------------------ quality
def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    g = catalog_graph(spark, data_dir)
    return quality.key_violations({name: getattr(g, attr) for name, attr in NODE_ORDER})


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.key_conflicts(tables.playlist_tracks(spark, data_dir))


def quarantine_bad_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write loadable rows and the quarantine (index, reason) as separate tables."""
    out_dir = out_dir or new_work_dir(spark, "quarantine")
    clean, bad = quality.quarantine(
        tables.playlist_tracks(spark, data_dir), tables.country_codes(spark, data_dir))
    bad.write.mode("error").parquet(os.path.join(out_dir, "quarantine"))
    clean.write.mode("error").parquet(os.path.join(out_dir, "loadable"))
    return spark.read.parquet(os.path.join(out_dir, "quarantine"))


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_rows(tables.playlist_tracks(spark, data_dir))


# ------------------------------------------------------------------ landing and load
def read_landed_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the collected rows as headered CSV and read them back as all-text rows."""
    out_dir = out_dir or new_work_dir(spark, "landed-csv")
    landing.write_landed_csv(tables.playlist_tracks(spark, data_dir), out_dir)
    return landing.read_landed_csv(spark, out_dir)


def load_catalog_graph(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and store the six node and nine edge tables; (name, rows) read from storage."""
    out_dir = out_dir or new_work_dir(spark, "graph")
    return load_graph(catalog_graph(spark, data_dir), out_dir)


def merge_backfill(spark: SparkSession, data_dir: str, since: str = "2026-04-06", out_dir: str | None = None) -> DataFrame:
    """Store the graph of all rows landed since a day (UTC), then merge the older ones; rows of each table before and after."""
    store = out_dir or new_work_dir(spark, "merged-graph")
    rows = tables.playlist_tracks(spark, data_dir)
    newer = F.col("landed_at") >= F.lit(datetime.fromisoformat(since).replace(tzinfo=UTC))
    before = stored(load_graph(CatalogGraph(rows.where(newer)), store, buckets=True).toDF("name", "before"), "counts-before")
    merge_rows(rows.where(~newer), store, "backfill")
    return before.join(table_counts(spark, store), "name").select("name", "before", (F.col("rows") - F.col("before")).alias("added"), "rows")


def purge_tracks(spark: SparkSession, data_dir: str, since: str = "2026-06-01", out_dir: str | None = None) -> DataFrame:
    """Store the graph, then delete the tracks without a row landed since a day (UTC); rows of each table before and after."""
    store = out_dir or new_work_dir(spark, "purged-graph")
    g = catalog_graph(spark, data_dir)
    before = stored(load_graph(g, store).toDF("name", "before"), "counts-before")
    recent = g.rows.where(F.col("landed_at") >= F.lit(datetime.fromisoformat(since).replace(tzinfo=UTC)))
    purge.purge_tracks(spark, store, g.tracks.join(recent, "track_id", "left_anti"))
    return before.join(table_counts(spark, store), "name").select("name", "before", (F.col("before") - F.col("rows")).alias("removed"), "rows")


def result_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None, top: int | None = None) -> DataFrame:
    """All result tables in reading order, each stored sorted; only the first ``top`` rows of each if given."""
    out_dir = out_dir or new_work_dir(spark, "reports")
    load_graph(catalog_graph(spark, data_dir), os.path.join(out_dir, "graph"))
    reports.write_reports(stored_graph(spark, os.path.join(out_dir, "graph")), os.path.join(out_dir, "reports"))
    return reports.report_rows(spark, os.path.join(out_dir, "reports"), top)


def exported_track_nodes(spark: SparkSession, export_dir: str) -> DataFrame:
    """Track nodes from a folder of JSON array files, whose rows carry no ingest sequence."""
    return CatalogGraph(landing.read_json_export(spark, export_dir), F.col("place")).tracks


def stored_catalog_graph(spark: SparkSession, store: str) -> CatalogGraph:
    """The graph written by ``load_catalog_graph`` to ``store``, read back from storage.

    Pass it to the functions of ``tunegraph.operators.analytics`` (or
    ``catalog_stats``) to ask questions of a stored graph without rebuilding it.
    """
    return stored_graph(spark, store)


def read_stored_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    return graph_store.read_table(spark, store, name)


def market_batch_summary(spark: SparkSession, path: str) -> DataFrame:
    """Rows and distinct batches stored under each market code of a partitioned folder."""
    rows = landing.read_by_market(spark, path, StructType([StructField(c, StringType()) for c in ("batch_id", "country_code")]))
    return rows.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("batch_id").alias("batches"))


# ------------------------------------------------------------------ market history
def playlist_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_history.playlist_churn(tables.playlist_fetches(spark, data_dir))


def market_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_history.market_lead_lag(tables.playlist_tracks(spark, data_dir))


def weekly_market_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_history.weekly_market_chart(tables.playlist_tracks(spark, data_dir))


def playlist_retention(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How long songs stay in the playlists of each market; every stay is stored as a table of its own."""
    path = os.path.join(out_dir or new_work_dir(spark, "playlist-retention"), "stays")
    market_history.playlist_stays(tables.playlist_fetches(spark, data_dir)).write.mode("error").parquet(path)
    return market_history.playlist_retention(spark.read.parquet(path))


def song_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_history.song_releases(catalog_graph(spark, data_dir))


# ------------------------------------------------------------------ catalog statistics
def popularity_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_stats.popularity_drift(tables.playlist_tracks(spark, data_dir))


def featured_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_stats.featured_history(tables.featured_playlists(spark, data_dir))


def country_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_stats.country_top_tracks(tables.playlist_tracks(spark, data_dir))


def track_country_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_stats.track_country_reach(tables.playlist_tracks(spark, data_dir))


def genre_avg_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_stats.genre_avg_stats(catalog_graph(spark, data_dir))


def explicit_share_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_stats.explicit_share_by_country(catalog_graph(spark, data_dir))


def artist_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_stats.artist_reach(catalog_graph(spark, data_dir))


def market_genre_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    g = catalog_graph(spark, data_dir)
    return catalog_stats.market_genre_trend(g, g.rows)


# ------------------------------------------------------------------ estimates
def approx_country_distinct_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_country_distinct_tracks(tables.playlist_tracks(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_feature_quantiles(tables.playlist_tracks(spark, data_dir))


def approx_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_tracks(tables.playlist_tracks(spark, data_dir))


# ------------------------------------------------------------------ pairs
def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs.genre_cooccurrence(catalog_graph(spark, data_dir))


def artist_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs.artist_collaborations(tables.playlist_pages(spark, data_dir))


def country_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs.country_similarity(catalog_graph(spark, data_dir))


def playlist_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return set_similarity.playlist_overlap(tables.playlist_tracks(spark, data_dir))


def similar_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    g = catalog_graph(spark, data_dir)
    return neighbors.nearest_tracks(g.first_track(neighbors.NEIGHBOR_FEATURES))


# ------------------------------------------------------------------ models and graph algorithms
def popularity_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.popularity_regression(catalog_graph(spark, data_dir))


def track_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.track_clusters(catalog_graph(spark, data_dir))


def artist_playlist_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_algorithms.artist_playlist_components(catalog_graph(spark, data_dir).artist_playlists)


def artist_paths(spark: SparkSession, data_dir: str, start: str | None = None) -> DataFrame:
    """How every artist is joined to one artist by tracks on which artists are credited together."""
    return graph_algorithms.artist_paths(pairs.artist_collaborations(tables.playlist_pages(spark, data_dir)), start)


def track_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_algorithms.track_rank(catalog_graph(spark, data_dir).added_to)

"""Questions over the catalog graph: counts, average profiles, genre totals, browse views.

Grouped profiles are computed in two levels: partial sums and counts per id
(country code, artist id) first, then merged per display name. The first level
shrinks the edge-sized input to one row per id before names are attached, so no
node table has to be broadcast on trust and no join carries edge-sized data twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunegraph.operators.stats import (
    merge_partials, pairwise_correlation, partials_to_means, profile_partials,
)
from tunegraph.plans.graph import CatalogGraph
from tunegraph.schemas import PROFILE_FEATURES

DEFAULT_TRACK_TITLE = "Moon"


def track_playlist_count(g: CatalogGraph) -> DataFrame:
    """How many playlists each song is on, with its 14-feature profile unchanged."""
    counts = g.added_to.groupBy("track_id").agg(F.count(F.lit(1)).alias("playlist_count"))
    return g.tracks.join(counts, "track_id").select(
        "track_id", "track_name", "playlist_count", *PROFILE_FEATURES)


def feature_correlation(g: CatalogGraph) -> DataFrame:
    """Pearson matrix (long form x, y, r) of playlist count and the 14 features across songs."""
    return pairwise_correlation(track_playlist_count(g), ["playlist_count", *PROFILE_FEATURES])


def _profile_by_name(edges: DataFrame, id_col: str, names: DataFrame, name_col: str,
                     g: CatalogGraph, count_name: str) -> DataFrame:
    """Average track profile over ``edges`` (id, track_id), grouped by the id's display name."""
    per_id = (
        edges.join(g.tracks.select("track_id", *PROFILE_FEATURES), "track_id")
        .groupBy(id_col)
        .agg(F.count(F.lit(1)).alias("_edges"), *profile_partials(PROFILE_FEATURES))
    )
    return (
        per_id.join(names, id_col)
        .groupBy(name_col)
        .agg(F.sum("_edges").alias(count_name), *merge_partials(PROFILE_FEATURES))
        .select(name_col, count_name, *partials_to_means(PROFILE_FEATURES))
    )


def country_avg_stats(g: CatalogGraph) -> DataFrame:
    """Average profile of the songs reachable from each market, grouped by market name."""
    return _profile_by_name(g.country_tracks, "country_code", g.countries, "country", g, "track_count")


def country_stats_diff(g: CatalogGraph) -> DataFrame:
    """Each market's average song minus the average over all track nodes (each once).

    The collection-wide profile is a global aggregate, so exactly one row: it is
    broadcast and subtracted column by column, and nothing is multiplied out. Both
    sides stay in one plan, so the shuffle that builds the track nodes runs once and
    is reused by the second branch.
    """
    # Collected rows always name their track, so the filter keeps every node; it
    # matches the not-null filter the market branch's join pushes into the scan,
    # which lets both branches plan the same track-node exchange and share it.
    overall = g.tracks.filter(F.col("track_id").isNotNull()).agg(
        *[F.avg(F.col(f).cast("double")).alias(f"_all_{f}") for f in PROFILE_FEATURES])
    by_country = country_avg_stats(g)
    return by_country.crossJoin(F.broadcast(overall)).select(
        "country", "track_count",
        *[(F.col(f) - F.col(f"_all_{f}")).alias(f) for f in PROFILE_FEATURES],
    )


def artist_playlist_count(g: CatalogGraph) -> DataFrame:
    """Playlists carrying each artist, by display name (same-named artists add up)."""
    per_id = g.artist_playlists.groupBy("artist_id").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_id.join(g.artists, "artist_id")
        .groupBy("artist_name").agg(F.sum("_n").alias("playlist_count"))
    )


def artist_avg_stats(g: CatalogGraph) -> DataFrame:
    """Track count and average profile of each artist, by display name."""
    return _profile_by_name(g.performs, "artist_id", g.artists, "artist_name", g, "track_count")


def genre_song_count(g: CatalogGraph) -> DataFrame:
    """Songs of each genre across the collection (the genre node totals)."""
    return g.genres.select(F.col("genre_name").alias("genre"), "total_songs")


def country_genre_count(g: CatalogGraph) -> DataFrame:
    """Genres present in each market, each with its collection-wide song total."""
    return (
        g.country_genre.join(g.countries, "country_code")
        .join(g.genres, "genre_name")
        .select("country_code", "country", F.col("genre_name").alias("genre"), "total_songs")
    )


def country_genre_local_count(g: CatalogGraph) -> DataFrame:
    """Songs of each genre inside each market (distinct tracks reachable from it)."""
    return (
        g.country_tracks.join(g.is_type, "track_id")
        .groupBy("country_code", F.col("genre_name").alias("genre"))
        .agg(F.count(F.lit(1)).alias("songs"))
    )


def view_playlist_paths(g: CatalogGraph, tracks: DataFrame | None = None) -> DataFrame:
    """Every track-playlist-market path with names (one row per track-playlist edge)."""
    track_names = (tracks if tracks is not None else g.first_track(["track_name"])).select(
        "track_id", "track_name")
    return (
        g.added_to.join(track_names, "track_id")
        .join(g.playlist_markets, "playlist_id")
        .join(g.countries, "country_code")
        .select("track_id", "track_name", "playlist_id", "playlist_name", "country_code", "country")
    )


def view_track_countries(g: CatalogGraph, name: str = DEFAULT_TRACK_TITLE) -> DataFrame:
    """Paths of every track whose title equals ``name`` exactly, whatever its id."""
    titled = g.first_track(["track_name"]).filter(F.col("track_name") == F.lit(name))
    return view_playlist_paths(g, titled)


def view_country_tracks(g: CatalogGraph) -> DataFrame:
    """Market-to-track links with the market's and the track's names."""
    return (
        g.country_tracks.join(g.countries, "country_code")
        .join(g.first_track(["track_name"]), "track_id")
        .select("country_code", "country", "track_id", "track_name")
    )


def view_country_genre(g: CatalogGraph) -> DataFrame:
    """Market-to-genre links with the market's name."""
    return (
        g.country_genre.join(g.countries, "country_code")
        .select("country_code", "country", F.col("genre_name").alias("genre"))
    )


def largest_first(result: DataFrame, columns: str | Sequence[str], top: int | None = None) -> DataFrame:
    """Any result sorted by one or more columns, each from its largest value down, nulls last.

    Only the first `top` rows are kept if given. Ties are sorted by the other columns, so these are always the same.
    """
    columns = [columns] if isinstance(columns, str) else list(columns)
    others = [F.col(f"`{c}`") for c in result.columns if c not in columns]
    ordered = result.orderBy(*[F.col(f"`{c}`").desc_nulls_last() for c in columns], *others)
    return ordered if top is None else ordered.limit(top)

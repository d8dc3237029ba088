"""Per-market, per-track and per-genre statistics over collected rows and the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunegraph.functions.casts import text_to_bigint
from tunegraph.plans.graph import CatalogGraph

GENRE_PROFILE = ["energy", "danceability", "valence", "tempo", "loudness", "popularity"]


def popularity_drift(rows: DataFrame) -> DataFrame:
    """Popularity of each track at its first and last collected row, and the change."""
    order = F.struct("landed_at", "index")
    pop = text_to_bigint("popularity")
    return (
        rows.select("track_id", "landed_at", "index", pop.alias("pop"))
        .groupBy("track_id")
        .agg(
            F.min_by("pop", order).alias("first"),
            F.max_by("pop", order).alias("last"),
            F.count_distinct("index").alias("rows"),
        )
        .select("track_id", "first", "last", (F.col("last") - F.col("first")).alias("change"), "rows")
    )


def featured_history(featured: DataFrame) -> DataFrame:
    """Listings, distinct playlists and the most frequent first-placed playlist per market."""
    totals = featured.groupBy("country_code").agg(
        F.count_distinct("listed_at").alias("listings"),
        F.count_distinct("playlist_id").alias("playlists"),
    )
    firsts = (
        featured.filter(F.col("position") == 1)
        .select("country_code", "listed_at", "playlist_id").distinct()
        .groupBy("country_code", "playlist_id").agg(F.count(F.lit(1)).alias("n"))
    )
    best = firsts.groupBy("country_code").agg(
        F.min_by(F.struct("playlist_id", "n"), F.struct(-F.col("n"), F.col("playlist_id"))).alias("b"))
    return totals.join(best, "country_code", "left").select(
        "country_code", "listings", "playlists",
        F.col("b.playlist_id").alias("top_playlist"),
        F.coalesce(F.col("b.n"), F.lit(0)).alias("top_count"),
    )


def country_top_tracks(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` tracks in the most playlists of each market (ties by track id).

    The rank filter is planned as a window group limit: every map task keeps only
    its own top ``k`` per market before the shuffle, so the market holding a tenth
    of all rows sends ``k`` rows per task instead of all of its tracks.
    """
    per_track = (
        rows.select("country_code", "track_id", "playlist_id").distinct()
        .groupBy("country_code", "track_id").agg(F.count(F.lit(1)).alias("playlists"))
    )
    w = Window.partitionBy("country_code").orderBy(F.col("playlists").desc(), F.col("track_id"))
    return (
        per_track.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("country_code", "rank", "track_id", "playlists")
    )


def track_country_reach(rows: DataFrame) -> DataFrame:
    """Markets, playlists and distinct rows of each track."""
    return rows.groupBy("track_id").agg(
        F.count_distinct("country_code").alias("markets"),
        F.count_distinct("playlist_id").alias("playlists"),
        F.count_distinct("index").alias("rows"),
    )


def genre_avg_stats(g: CatalogGraph) -> DataFrame:
    """Track count and average energy, danceability, valence, tempo, loudness, popularity per genre."""
    return (
        g.is_type.join(g.first_track(GENRE_PROFILE), "track_id")
        .groupBy(F.col("genre_name").alias("genre"))
        .agg(F.count(F.lit(1)).alias("tracks"),
             *[F.avg(F.col(c).cast("double")).alias(c) for c in GENRE_PROFILE])
    )


def explicit_share_by_country(g: CatalogGraph) -> DataFrame:
    """Share of explicit songs among the songs reachable from each market."""
    return (
        g.country_tracks.join(g.first_track(["explicit"]), "track_id")
        .groupBy("country_code")
        .agg(
            F.count(F.lit(1)).alias("tracks"),
            F.count_if(F.col("explicit")).alias("explicit_tracks"),
            F.count(F.col("explicit")).alias("_known"),
        )
        .select("country_code", "tracks", "explicit_tracks",
                F.try_divide(F.col("explicit_tracks").cast("double"), F.col("_known")).alias("share"))
    )


def artist_reach(g: CatalogGraph) -> DataFrame:
    """Tracks, playlists and markets each artist reaches through the tracks it performs.

    Playlists come from the artist-playlist edges, markets from those playlists' own
    market. Each artist-playlist edge meets exactly one market, so one grouped pass
    counts both; the distinct market count is planned as a grouping by (artist,
    market) first, so an artist present everywhere is reduced per map task before
    its single final group.
    """
    reach = (
        g.artist_playlists.join(g.popular_in, "playlist_id")
        .groupBy("artist_id")
        .agg(F.count(F.lit(1)).alias("playlists"), F.count_distinct("country_code").alias("markets"))
    )
    tracks = g.performs.groupBy("artist_id").agg(F.count(F.lit(1)).alias("tracks"))
    return (
        reach.join(tracks, "artist_id")
        .join(g.artists, "artist_id", "left")
        .select("artist_id", "artist_name", "tracks", "playlists", "markets")
    )


def market_genre_trend(g: CatalogGraph, rows: DataFrame) -> DataFrame:
    """Songs of each genre collected in each market per landing week, and their share.

    A song counts once per (market, week) in which any of its rows landed, with the
    genres of its track node. ``share`` is its genre's songs over all songs of that
    market and week, so the genre make-up of a market can be followed week by week.
    """
    weekly = rows.select(
        "country_code",
        F.to_date(F.date_trunc("week", "landed_at")).alias("week"),
        "track_id",
    ).distinct()
    totals = weekly.groupBy("country_code", "week").agg(F.count(F.lit(1)).alias("week_songs"))
    per_genre = (
        weekly.join(g.is_type, "track_id")
        .groupBy("country_code", "week", F.col("genre_name").alias("genre"))
        .agg(F.count(F.lit(1)).alias("songs"))
    )
    return per_genre.join(totals, ["country_code", "week"]).select(
        "country_code", "week", "genre", "songs", "week_songs",
        (F.col("songs") / F.col("week_songs")).alias("share"),
    )

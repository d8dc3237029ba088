"""How market playlists and songs move over the collection period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunegraph.functions.casts import text_to_bigint
from tunegraph.plans.graph import CatalogGraph

# What follows a song's title when the same song is released again.
RELEASE_SUFFIX = r" \(feat\.| - remastered"


def playlist_churn(fetches: DataFrame) -> DataFrame:
    """Tracks that enter or leave each market playlist between one fetch and the next.

    Fetches are numbered per market playlist. A track that is in fetch n but not in n - 1 entered at n;
    one that is in n but not in n + 1 left at n + 1. Each track's own fetch numbers tell both, so no two
    track lists are joined.
    """
    playlist = ["country_code", "playlist_id"]
    in_time = Window.partitionBy(*playlist).orderBy("fetched_at")
    numbered = fetches.select(*playlist, "fetched_at").distinct().select(
        "*", F.row_number().over(in_time).alias("n"), F.lag("fetched_at").over(in_time).alias("before"),
        F.lead("fetched_at").over(in_time).alias("after"))
    tracks = fetches.select(*playlist, "fetched_at", F.explode("items.track.id").alias("track_id")).where(
        "track_id is not null").distinct().join(numbered, [*playlist, "fetched_at"])
    own = Window.partitionBy(*playlist, "track_id").orderBy("n")
    moves = tracks.select(
        *playlist, "track_id",
        F.when(F.col("before").isNotNull() & (F.coalesce(F.lag("n").over(own), F.lit(0)) < F.col("n") - 1), F.struct(
            F.lit("entered").alias("change"), F.col("fetched_at").alias("at"), F.col("before").alias("previous"))).alias("entered"),
        F.when(F.col("after").isNotNull() & (F.coalesce(F.lead("n").over(own), F.lit(0)) != F.col("n") + 1), F.struct(
            F.lit("left").alias("change"), F.col("after").alias("at"), F.col("fetched_at").alias("previous"))).alias("gone"))
    return moves.select(*playlist, "track_id", F.explode(F.array_compact(F.array("entered", "gone"))).alias("m")).select(
        *playlist, F.col("m.at").alias("fetched_at"), "track_id", "m.change", F.col("m.previous").alias("previous_fetched_at"))


def market_lead_lag(rows: DataFrame) -> DataFrame:
    """For every two markets that share songs: which had them first, and by how many days on average.

    A song meets itself once per pair of markets it reached; the number of markets is fixed.
    """
    first = rows.groupBy("country_code", "track_id").agg(F.min("landed_at").alias("at"))
    a, b = first.alias("a"), first.alias("b")
    lag = (F.unix_micros("b.at") - F.unix_micros("a.at")) / 86_400_000_000
    return (a.join(b, "track_id").where(F.col("a.country_code") < F.col("b.country_code"))
            .select(F.col("a.country_code").alias("code_a"), F.col("b.country_code").alias("code_b"), lag.alias("lag"))
            .groupBy("code_a", "code_b").agg(
                F.count("*").alias("shared"), F.count_if(F.col("lag") > 0).alias("a_first"),
                F.count_if(F.col("lag") < 0).alias("b_first"), F.avg("lag").alias("mean_lag_days")))


def song_releases(graph: CatalogGraph) -> DataFrame:
    """Songs that an artist released under several track ids, with the playlists that hold any of them."""
    title = F.regexp_replace(F.split(F.lower("track_name"), RELEASE_SUFFIX, 2)[0], r"(?U)^\s+|\s+$", "")
    titled = graph.tracks.where("track_name is not null").select("track_id", "artist_id", title.alias("title"))
    song = ["artist_id", "title"]
    held = titled.join(graph.added_to, "track_id", "left").select(*song, "track_id", "playlist_id").distinct()
    top = (held.groupBy(*song, "track_id").agg(F.count("playlist_id").alias("n"))
           .groupBy(*song).agg(F.count("*").alias("releases"), F.min(F.struct(-F.col("n"), "track_id"))["track_id"].alias("top_track_id"))
           .where("releases > 1"))
    playlists = held.select(*song, "playlist_id").distinct().groupBy(*song).agg(F.count("playlist_id").alias("playlists"))
    return top.join(playlists, song).select(*song, "releases", "playlists", "top_track_id")


def weekly_market_chart(rows: DataFrame, places: int = 50) -> DataFrame:
    """The tracks on most playlists of each market in each week, with their history on the market's chart.

    A week begins on Monday, UTC. Ties go to the more popular track, then to the smaller id. previous: place in
    the calendar week before; best and weeks: least place and number of charts so far, this week's included.
    """
    day = F.floor(F.unix_micros("landed_at") / F.lit(86_400_000_000))
    week = F.date_from_unix_date((day - F.pmod(day + 3, F.lit(7))).cast("int"))
    held = rows.groupBy("country_code", week.alias("week"), "track_id").agg(
        F.count_distinct("playlist_id").alias("playlists"), F.max(text_to_bigint("popularity")).alias("popularity"))
    order = Window.partitionBy("country_code", "week").orderBy(F.desc("playlists"), F.desc_nulls_last("popularity"), "track_id")
    chart = held.withColumn("place", F.row_number().over(order)).where(F.col("place") <= places)
    own = Window.partitionBy("country_code", "track_id").orderBy("week")
    previous = F.when(F.lag("week").over(own) == F.date_sub("week", 7), F.lag("place").over(own))
    return chart.select("country_code", "week", "place", "track_id", "playlists", "popularity", previous.alias("previous"),
                        F.min("place").over(own).alias("best"), F.count("*").over(own).alias("weeks"))


def playlist_stays(fetches: DataFrame) -> DataFrame:
    """Every stay of a track in a market playlist: consecutive fetches that all hold it.

    start and fetches: number of its first fetch, from 1, and how many they are; last: number of the playlist's last fetch.
    """
    playlist = ["country_code", "playlist_id"]
    numbered = fetches.select(*playlist, "fetched_at").distinct().select(
        "*", F.row_number().over(Window.partitionBy(*playlist).orderBy("fetched_at")).alias("n"),
        F.count("*").over(Window.partitionBy(*playlist)).alias("last"))
    held = fetches.select(*playlist, "fetched_at", F.explode("items.track.id").alias("track_id")).where(
        "track_id is not null").distinct().join(numbered, [*playlist, "fetched_at"])
    # Within a stay the fetch number and the track's own count rise together.
    own = F.row_number().over(Window.partitionBy(*playlist, "track_id").orderBy("n"))
    return held.withColumn("stay", F.col("n") - own).groupBy(*playlist, "track_id", "stay").agg(
        F.min("n").alias("start"), F.count("*").alias("fetches"), F.max("last").alias("last"),
        F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at")).drop("stay")


def playlist_retention(stays: DataFrame) -> DataFrame:
    """Share of the songs of each market that are still in their playlist after n more fetches.

    A product-limit estimate: a song counts for as long as it is followed, so those that are still there aren't taken for
    short stays. Stays since a playlist's first fetch are left out, as nobody knows when they began.
    """
    followed = F.least("fetches", F.col("last") - F.col("start"))
    lengths = (stays.where("start > 1").groupBy("country_code", followed.alias("followed"))
               .agg(F.count("*").alias("stays"), F.count_if(F.col("fetches") == followed).alias("ended")).where("followed > 0"))
    risks = lengths.select("*", F.explode(F.sequence(F.lit(1), F.col("followed").cast("int"))).alias("n")).groupBy("country_code", "n").agg(
        F.sum("stays").alias("at_risk"), F.sum(F.when(F.col("n") == F.col("followed"), F.col("ended")).otherwise(0)).alias("departed"))
    until = Window.partitionBy("country_code").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    return risks.select("country_code", F.col("n").alias("fetches"), "at_risk", "departed",
                        F.product(1 - F.col("departed") / F.col("at_risk")).over(until).alias("retention"))

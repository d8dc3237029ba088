"""Ingest of landed playlist payloads into typed playlist-track rows.

The collector's per-country loop (fetch pages, keep tracks with audio features,
look up the market name, normalize tempo per playlist) becomes one set-based plan
over all landed pages: explode, equi-joins, a grouped minimum. Each dropped item
is tagged with its reason in the same pass, so the drop report costs no second read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunegraph.operators.cleaning import relative_tempo
from tunegraph.schemas import AUDIO_FEATURE_COLUMNS, PAGE_SIZE

FLAT_ROW_COLUMNS = [
    "country_code", "country", "playlist_id", "playlist_name", "item_pos", "track_id",
    "track_name", "artist_id", "artist_name", "album_id", "album_name", "genres",
    "popularity", "explicit", "danceability", "energy", "key", "loudness", "mode",
    "speechiness", "acousticness", "instrumentalness", "liveness", "valence", "tempo",
    "duration_ms", "time_signature", "norm_tempo",
]

# Reasons an item of a landed page does not become a row, in the order they are checked.
DROP_NULL_TRACK = "null track"
DROP_NO_FEATURES = "no features"
DROP_UNKNOWN_MARKET = "unknown market"
DROP_NULL_MINIMUM = "null group minimum"


def _exploded_items(pages: DataFrame) -> DataFrame:
    return pages.select(
        "playlist_id", "playlist_name", "country_code", "page", "fetched_at",
        F.posexplode("items").alias("item_pos", "item"),
    )


def _track_fields(track: F.Column) -> list[F.Column]:
    first_artist = F.get(track["artists"], 0)
    return [
        track["id"].alias("track_id"),
        track["name"].alias("track_name"),
        track["popularity"].alias("popularity"),
        track["explicit"].alias("explicit"),
        track["album"]["id"].alias("album_id"),
        track["album"]["name"].alias("album_name"),
        first_artist["id"].alias("artist_id"),
        first_artist["name"].alias("artist_name"),
        first_artist["genres"].alias("genres"),
    ]


def flatten_payload(pages: DataFrame) -> DataFrame:
    """One row per track item of every page row (null tracks give none).

    Artist and genres come from the first credited artist; a page copy gives
    repeated rows.
    """
    items = _exploded_items(pages).filter(F.col("item.track").isNotNull())
    return items.select(
        "playlist_id", "playlist_name", "country_code", "page", "item_pos", "fetched_at",
        F.col("item.added_at").alias("added_at"),
        *_track_fields(F.col("item.track")),
    )


def filter_valid_tracks(pages: DataFrame, features: DataFrame) -> DataFrame:
    """Items that name a track id having at least one audio-features row."""
    known = features.select("track_id").distinct()
    items = _exploded_items(pages).select(
        "playlist_id", "page", "fetched_at", "item_pos", F.col("item.track.id").alias("track_id"),
    ).filter(F.col("track_id").isNotNull())
    return items.join(known, "track_id", "left_semi").select(
        "playlist_id", "page", "fetched_at", "item_pos", "track_id")


def latest_features(features: DataFrame) -> DataFrame:
    """One audio-feature record per track id: its latest fetch, nulls kept as fetched."""
    latest = F.max_by(F.struct(*AUDIO_FEATURE_COLUMNS, "fetched_at"), F.col("fetched_at"))
    return features.groupBy("track_id").agg(latest.alias("f")).select(
        "track_id", *[F.col(f"f.{c}").alias(c) for c in AUDIO_FEATURE_COLUMNS],
        F.col("f.fetched_at").alias("fetched_at"),
    )


def attach_country(pages: DataFrame, countries: DataFrame) -> DataFrame:
    """Page identity with the market name; pages of unknown codes are dropped."""
    return pages.select("playlist_id", "page", "fetched_at", "country_code").join(
        countries.select("country_code", "country"), "country_code"
    ).select("playlist_id", "page", "fetched_at", "country_code", "country")


def latest_pages(pages: DataFrame) -> DataFrame:
    """The latest fetch of every page of a market's playlist; copies of one fetch count once."""
    cols = pages.columns
    latest = F.max_by(F.struct(*cols), F.col("fetched_at"))
    return pages.groupBy("country_code", "playlist_id", "page").agg(latest.alias("p")).select("p.*")


def _typed_items(pages: DataFrame, features: DataFrame, countries: DataFrame) -> DataFrame:
    """Every item of the latest pages with its own columns, and why it alone can't be a row (null = it can)."""
    items = _exploded_items(latest_pages(pages)).select(
        "playlist_id", "playlist_name", "country_code", "page",
        (F.col("page") * PAGE_SIZE + F.col("item_pos")).cast("int").alias("item_pos"),
        *_track_fields(F.col("item.track")),
        F.col("item.track").isNull().alias("_no_track"),
    )
    feats = latest_features(features).drop("fetched_at").withColumn("_has_features", F.lit(True))
    names = countries.select("country_code", "country").withColumn("_known", F.lit(True))
    reason = (
        F.when(F.col("_no_track") | F.col("track_id").isNull(), F.lit(DROP_NULL_TRACK))
        .when(F.col("_has_features").isNull(), F.lit(DROP_NO_FEATURES))
        .when(F.col("_known").isNull(), F.lit(DROP_UNKNOWN_MARKET))
    )
    return items.join(feats, "track_id", "left").join(names, "country_code", "left").withColumn("drop_reason", reason)


def page_rows(pages: DataFrame, features: DataFrame, countries: DataFrame) -> DataFrame:
    """The rows that the latest pages give by themselves: with their page, without the tempo relative to other pages."""
    return _typed_items(pages, features, countries).filter(F.col("drop_reason").isNull()).select(
        "page", *[c for c in FLAT_ROW_COLUMNS if c != "norm_tempo"])


def tag_items(pages: DataFrame, features: DataFrame, countries: DataFrame) -> DataFrame:
    """Every item of the latest pages with its flat-row columns and a drop reason (null = kept)."""
    items = _typed_items(pages, features, countries)
    floors = (
        items.filter(F.col("drop_reason").isNull()).groupBy("country_code", "playlist_id")
        .agg(F.min("tempo").alias("min_tempo"))
    )
    reason = F.coalesce("drop_reason", F.when(F.col("min_tempo").isNull(), F.lit(DROP_NULL_MINIMUM)))
    return items.join(floors, ["country_code", "playlist_id"], "left").withColumns({
        "norm_tempo": relative_tempo(F.col("tempo"), F.col("min_tempo")), "drop_reason": reason})


def build_flat_rows(pages: DataFrame, features: DataFrame, countries: DataFrame) -> DataFrame:
    """Typed playlist-track rows of the whole collection, tempo normalized per market playlist."""
    return flat_rows_from_tagged(tag_items(pages, features, countries))


def flat_rows_from_tagged(tagged: DataFrame) -> DataFrame:
    return tagged.filter(F.col("drop_reason").isNull()).select(*FLAT_ROW_COLUMNS)


def drop_report(tagged: DataFrame) -> DataFrame:
    """Items not turned into rows, counted per reason."""
    return tagged.filter(F.col("drop_reason").isNotNull()).groupBy(
        F.col("drop_reason").alias("reason")).agg(F.count(F.lit(1)).alias("items"))


def top_playlist_per_country(featured: DataFrame) -> DataFrame:
    """The playlist shown first in each market's most recent listing.

    Order: latest listed_at, then least position, then least playlist_id.
    """
    order = F.struct(-F.unix_micros("listed_at"), F.col("position"), F.col("playlist_id"))
    pick = F.min_by(F.struct("playlist_id", "playlist_name", "position", "listed_at"), order)
    return featured.groupBy("country_code").agg(pick.alias("t")).select(
        "country_code", "t.playlist_id", "t.playlist_name", "t.position", "t.listed_at")


def dim_countries(codes: DataFrame) -> DataFrame:
    """Typed market dimension: rows whose code has exactly two characters."""
    return codes.filter(F.length("country_code") == 2).select("country_code", "country")


def _seen_codes(rows: DataFrame) -> DataFrame:
    return rows.select("country_code").distinct()


def countries_available(codes: DataFrame, rows: DataFrame) -> DataFrame:
    """Dimension markets with at least one collected row (exact code match)."""
    return codes.join(_seen_codes(rows), "country_code", "left_semi").select("country_code", "country")


def countries_unavailable(codes: DataFrame, rows: DataFrame) -> DataFrame:
    """Dimension markets with no collected row."""
    return codes.join(_seen_codes(rows), "country_code", "left_anti").select("country_code", "country")


def count_country_availability(codes: DataFrame, rows: DataFrame) -> DataFrame:
    """One row: how many dimension markets have rows and how many do not."""
    seen = _seen_codes(rows).withColumn("_seen", F.lit(1))
    flagged = codes.select("country_code").join(seen, "country_code", "left")
    return flagged.agg(
        F.count(F.col("_seen")).alias("available"),
        F.count_if(F.col("_seen").isNull()).alias("unavailable"),
    )

"""Cleaning and typing of collected playlist-track rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunegraph.functions.casts import text_to_bigint, text_to_boolean, text_to_double
from tunegraph.functions.genres import parse_genres_legacy, parse_genres_trimmed
from tunegraph.schemas import BIGINT_COLUMNS, DOUBLE_COLUMNS, TYPED_COLUMNS

_ID_COLUMNS = [
    "track_id", "track_name", "artist_id", "artist", "album_id", "album",
    "playlist_id", "top_playlist_name", "country_code", "country", "index",
]


def typed_expressions() -> dict[str, F.Column]:
    """Typed form of every text attribute, keyed by output column."""
    exprs = {"explicit": text_to_boolean("explicit")}
    exprs.update({c: text_to_bigint(c) for c in BIGINT_COLUMNS})
    exprs.update({c: text_to_double(c) for c in DOUBLE_COLUMNS})
    return exprs


def typed_casts(rows: DataFrame) -> DataFrame:
    """Index plus every attribute typed; bad text becomes null, repeated rows stay."""
    exprs = typed_expressions()
    return rows.select("index", *[exprs[c].alias(c) for c in TYPED_COLUMNS])


def typed_rows(rows: DataFrame) -> DataFrame:
    """Ids and names as landed, typed attributes and the parsed genre list.

    Rows collected without an ``index`` get a null one.
    """
    if "index" not in rows.columns:
        rows = rows.withColumn("index", F.lit(None).cast("long"))
    exprs = typed_expressions()
    extra = [c for c in ("landed_at", "place") if c in rows.columns]
    return rows.select(
        *_ID_COLUMNS, *extra,
        *[exprs[c].alias(c) for c in TYPED_COLUMNS],
        parse_genres_legacy("genre").alias("genres"),
    )


def clean_genres(rows: DataFrame) -> DataFrame:
    """Index and genre list parsed as the graph loader does (spaces kept, '[]' gives [''])."""
    return rows.select("index", parse_genres_legacy("genre").alias("genres"))


def clean_genres_trimmed(rows: DataFrame) -> DataFrame:
    """Index and clean genre names: unquoted, trimmed, no empty names."""
    return rows.select("index", parse_genres_trimmed("genre").alias("genres"))


def playlist_tempo_floor(rows: DataFrame, text_min: bool = False) -> DataFrame:
    """Least tempo per exact (country_code, playlist_id) market playlist.

    Numeric by default. With ``text_min`` the least tempo *text* in code-point order
    is taken first and then read as a number, as a loader that kept the features as
    text did ('100.01' sorts before '76.0'). Partial aggregation keeps a hot
    playlist from landing in one task.
    """
    if text_min:
        least = text_to_double(F.min(F.col("tempo")))
    else:
        least = F.min(text_to_double("tempo"))
    return rows.groupBy("country_code", "playlist_id").agg(least.alias("min_tempo"))


def relative_tempo(tempo: F.Column, floor: F.Column) -> F.Column:
    """(tempo - floor) / floor, null when either is null or the floor is 0."""
    return F.try_divide(tempo - floor, floor)


def norm_tempo(rows: DataFrame, text_min: bool = False) -> DataFrame:
    """Tempo of each row relative to the slowest track of its market playlist.

    Groups whose floor is null are dropped; repeated rows stay repeated.
    """
    floors = playlist_tempo_floor(rows, text_min).filter(F.col("min_tempo").isNotNull())
    joined = rows.select(
        "index", "country_code", "playlist_id", "track_id",
        text_to_double("tempo").alias("tempo"),
    ).join(floors, ["country_code", "playlist_id"])
    normalized = relative_tempo(F.col("tempo"), F.col("min_tempo")).alias("norm_tempo")
    if text_min:
        return joined.select("index", "country_code", "playlist_id", "track_id", "min_tempo", normalized)
    return joined.select("index", "country_code", "playlist_id", "track_id", "tempo", normalized)


def drop_repeated_rows(rows: DataFrame) -> DataFrame:
    """One copy of every row that landed more than once.

    Copies share their ingest sequence number, so deduplicating on it is exact and
    hashes one column instead of all of them.
    """
    return rows.dropDuplicates(["index"])

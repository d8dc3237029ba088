"""Column names and declared schemas of the landed tables and the graph."""

from __future__ import annotations

from pyspark.sql import types as T

# Text attributes of a collected playlist-track row, in landing order.
RAW_TEXT_COLUMNS = [
    "artist", "artist_id", "album", "album_id", "track_name", "track_id", "genre",
    "popularity", "explicit", "key", "tempo", "time_signature", "valence", "liveness",
    "energy", "danceability", "loudness", "speechiness", "acousticness",
    "instrumentalness", "mode", "duration_ms", "playlist_id", "top_playlist_name",
    "country_code", "country",
]

# Decimal audio features carried as text; time_signature is typed as a double too.
DECIMAL_FEATURES = [
    "acousticness", "danceability", "energy", "instrumentalness", "liveness",
    "loudness", "speechiness", "tempo", "valence",
]
DOUBLE_COLUMNS = DECIMAL_FEATURES + ["time_signature"]
# Integer attributes carried as text; decimals truncate toward zero.
BIGINT_COLUMNS = ["duration_ms", "key", "mode", "popularity"]

# Order of the typed columns produced by typed_casts.
TYPED_COLUMNS = [
    "explicit", "duration_ms", "key", "mode", "popularity", "acousticness",
    "danceability", "energy", "instrumentalness", "liveness", "loudness",
    "speechiness", "tempo", "time_signature", "valence",
]

# The 14 features of every per-song profile, in report order.
PROFILE_FEATURES = [
    "acousticness", "danceability", "duration_ms", "energy", "instrumentalness", "key",
    "liveness", "loudness", "norm_tempo", "popularity", "speechiness", "tempo",
    "time_signature", "valence",
]

# Track node attributes after the id, in stored order.
TRACK_NODE_COLUMNS = [
    "track_id", "track_name", "artist_id", "album_id", "index", "explicit",
    "duration_ms", "key", "mode", "popularity", "acousticness", "danceability",
    "energy", "instrumentalness", "liveness", "loudness", "speechiness", "tempo",
    "time_signature", "valence", "norm_tempo", "genres",
]

# Features that numeric (not text) tables of audio analysis carry, as fetched.
AUDIO_FEATURE_COLUMNS = [
    "danceability", "energy", "key", "loudness", "mode", "speechiness", "acousticness",
    "instrumentalness", "liveness", "valence", "tempo", "duration_ms", "time_signature",
]

PLAYLIST_TRACKS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in RAW_TEXT_COLUMNS]
    + [T.StructField("index", T.LongType()), T.StructField("landed_at", T.TimestampType())]
)

LANDED_TEXT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in RAW_TEXT_COLUMNS]
    + [T.StructField("index", T.LongType())]
)

_ARTIST = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("genres", T.ArrayType(T.StringType())),
])
_TRACK = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("popularity", T.LongType()),
    T.StructField("explicit", T.BooleanType()),
    T.StructField("album", T.StructType([
        T.StructField("id", T.StringType()), T.StructField("name", T.StringType()),
    ])),
    T.StructField("artists", T.ArrayType(_ARTIST)),
])
PLAYLIST_PAGES_SCHEMA = T.StructType([
    T.StructField("playlist_id", T.StringType()),
    T.StructField("playlist_name", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("total_tracks", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("added_at", T.TimestampType()),
        T.StructField("track", _TRACK),
    ]))),
])

# Items per page of a playlist payload; item positions continue across pages.
PAGE_SIZE = 100

NODE_KEYS = {
    "node_playlists": "playlist_id",
    "node_tracks": "track_id",
    "node_artists": "artist_id",
    "node_albums": "album_id",
    "node_countries": "country_code",
    "node_genres": "genre_name",
}

"""Data-quality checks on collected rows and on the built graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunegraph.functions.casts import is_bad_flag, is_bad_number
from tunegraph.schemas import DECIMAL_FEATURES, NODE_KEYS

REASON_UNKNOWN_COUNTRY = "unknown_country"
REASON_BAD_NUMBER = "bad_number"
REASON_BAD_FLAG = "bad_flag"

# Numeric texts whose content must parse: popularity and the 13 audio features.
CHECKED_NUMBERS = ["popularity", *DECIMAL_FEATURES, "key", "mode", "duration_ms", "time_signature"]

# Descriptive attributes per entity that first-row-wins loading silently reconciles.
CONFLICT_ATTRIBUTES = {
    "track": ("track_id", ["track_name", "artist_id", "album_id", "genre"]),
    "artist": ("artist_id", ["artist"]),
    "album": ("album_id", ["album"]),
    "playlist": ("playlist_id", ["top_playlist_name", "country_code"]),
    "country": ("country_code", ["country"]),
}


class KeyViolation(Exception):
    """A node key is null or held by more than one node."""


def key_violations(node_tables: dict[str, DataFrame]) -> DataFrame:
    """(label, key_value, nodes) for every node key that is null or not unique."""
    parts = []
    for label, df in node_tables.items():
        key = NODE_KEYS[label]
        counted = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("nodes"))
        parts.append(
            counted.filter(F.col("key_value").isNull() | (F.col("nodes") > 1))
            .select(F.lit(label).alias("label"), F.col("key_value").cast("string"), "nodes")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def assert_unique_keys(node_tables: dict[str, DataFrame]) -> None:
    """Fail the load when any node key is null or repeated (one small job per table)."""
    bad = key_violations(node_tables).limit(20).collect()
    if bad:
        raise KeyViolation(f"node key violations: {[tuple(r) for r in bad]}")


def key_conflicts(rows: DataFrame) -> DataFrame:
    """(entity, id, versions) for ids whose rows carry more than one attribute tuple.

    One pass over the rows gives each id with its attributes. Distinct tuples come first, with
    partial aggregation, so a hit track held by many rows is reduced to its few versions
    before the count.
    """
    cells = F.array(*[
        F.struct(F.lit(entity).alias("entity"), F.col(key).alias("id"), F.array(*attrs).alias("v"))
        for entity, (key, attrs) in CONFLICT_ATTRIBUTES.items()
    ])
    return (
        rows.select(F.inline(cells)).distinct()
        .groupBy("entity", "id").agg(F.count(F.lit(1)).alias("versions"))
        .filter(F.col("versions") > 1)
    )


def bad_row_reasons(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """Every row with its list of quarantine reasons (empty list = loadable)."""
    known = codes.select("country_code").withColumn("_known", F.lit(True))
    bad_number = F.lit(False)
    for c in CHECKED_NUMBERS:
        bad_number = bad_number | is_bad_number(c)
    reasons = F.array_compact(F.array(
        F.when(F.col("_known").isNull(), F.lit(REASON_UNKNOWN_COUNTRY)),
        F.when(bad_number, F.lit(REASON_BAD_NUMBER)),
        F.when(is_bad_flag("explicit"), F.lit(REASON_BAD_FLAG)),
    ))
    return rows.join(known, "country_code", "left").withColumn("reasons", reasons).drop("_known")


def quarantine(rows: DataFrame, codes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into (loadable rows, quarantine of (index, reason)), one reason per row."""
    tagged = bad_row_reasons(rows, codes)
    clean = tagged.filter(F.size("reasons") == 0).drop("reasons")
    bad = (
        tagged.filter(F.size("reasons") > 0)
        .select("index", F.explode("reasons").alias("reason"))
        .distinct()
    )
    return clean, bad


def late_rows(rows: DataFrame, hours: float = 24.0) -> DataFrame:
    """Rows that landed more than ``hours`` after the first row of their market playlist."""
    first = rows.groupBy("country_code", "playlist_id").agg(F.min("landed_at").alias("first_landed"))
    micros = F.unix_micros("landed_at") - F.unix_micros("first_landed")
    return (
        rows.select("index", "country_code", "playlist_id", "track_id", "landed_at")
        .join(first, ["country_code", "playlist_id"])
        .filter(micros > F.lit(int(hours * 3_600_000_000)))
        .withColumn("delay_hours", micros / F.lit(3_600_000_000.0))
        .dropDuplicates(["index"])
        .select("index", "country_code", "playlist_id", "track_id", "landed_at", "delay_hours")
    )

"""Column expressions built from Spark's own functions (no Python UDFs)."""

from tunegraph.functions.casts import text_to_bigint, text_to_boolean, text_to_double
from tunegraph.functions.genres import parse_genres_legacy, parse_genres_trimmed

__all__ = [
    "text_to_bigint", "text_to_boolean", "text_to_double",
    "parse_genres_legacy", "parse_genres_trimmed",
]

"""Parsing of the genre-list text of a collected row, e.g. ``['pop', 'indie rock']``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the graph loader deletes from genre text before splitting it on commas.
LEGACY_DELETED_CHARS = "[]'"

# One quoted list item: single-quoted, or double-quoted when it holds an apostrophe; a backslash
# before a character takes it as it is.
_QUOTED_ITEM = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_genres_legacy(c: str | Column) -> Column:
    """Genre list exactly as the graph loader builds it, quirks included.

    Deletes every '[', ']' and single quote, then splits on ',' without trimming:
    "['pop', 'rock']" gives 'pop' and ' rock'; '[]' gives one empty-string genre;
    a double-quoted item keeps its double quotes. Null text stays null.
    """
    return F.split(F.translate(_col(c), LEGACY_DELETED_CHARS, ""), ",", -1)


def parse_genres_trimmed(c: str | Column) -> Column:
    """Genre names read as the list literal they are: quotes removed, trimmed, no empty names.

    "[\"children's music\", 'pop']" gives children's music and pop; '[]' gives an
    empty list; null text stays null.
    """
    items = F.regexp_extract_all(_col(c), F.lit(_QUOTED_ITEM), F.lit(0))
    unquoted = F.transform(
        items,
        lambda x: F.regexp_replace(F.regexp_replace(
            F.substring(x, 2, F.length(x) - 2), r"\\(.)", "$1"), r"(?U)^\s+|\s+$", ""),
    )
    return F.filter(unquoted, lambda x: x != "")

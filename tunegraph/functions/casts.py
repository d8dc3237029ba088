"""Lenient typing of landed text.

Collected attributes arrive as text ('57', '57.0', '', 'NaN', 'True', 'false').
Loading must never fail on bad text under ANSI mode, so every cast is a
``try_cast`` and anything that is not a finite number becomes null, which
averages and correlations then skip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_DOUBLE = 1.7976931348623157e308
# Plain decimal text. A cast alone would also take type suffixes and hexadecimal digits: '1d', '0x1p3'.
_DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_to_double(c: str | Column) -> Column:
    """Decimal text as a double; empty, NaN, infinite or non-numeric text gives null."""
    d = _col(c).try_cast("double")
    return F.when(_col(c).cast("string").rlike(_DECIMAL) & d.between(-_MAX_DOUBLE, _MAX_DOUBLE), d)


def text_to_bigint(c: str | Column) -> Column:
    """Integer text read as a decimal and truncated toward zero ('57.9' -> 57, '-3.7' -> -3)."""
    return text_to_double(c).try_cast("bigint")


def text_to_boolean(c: str | Column) -> Column:
    """'true' / 'false' in any letter case; any other text gives null."""
    low = F.lower(_col(c))
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def is_bad_number(c: str | Column) -> Column:
    """True when the text is non-empty and not a finite decimal number (NaN is bad)."""
    col = _col(c)
    return col.isNotNull() & (col != "") & text_to_double(col).isNull()


def is_bad_flag(c: str | Column) -> Column:
    """True when the text is non-empty and neither true nor false in any case."""
    col = _col(c)
    return col.isNotNull() & (col != "") & text_to_boolean(col).isNull()

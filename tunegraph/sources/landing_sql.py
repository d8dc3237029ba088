"""Reference SQL (DuckDB dialect) for the landing round trips, used by the tests."""

from __future__ import annotations

from tunegraph.schemas import RAW_TEXT_COLUMNS

_TEXT = ", ".join(f"coalesce({c}, '') AS {c}" for c in RAW_TEXT_COLUMNS)

# Landed CSV read back: all text, nulls as empty text, index as a number.
READ_LANDED_CSV_SQL = f'SELECT {_TEXT}, "index" FROM playlist_tracks'

# Landed CSV converted to JSON Lines and read back: index as its decimal text.
CONVERT_CSV_TO_JSON_SQL = (
    f"SELECT {', '.join(f'{c}' for c in sorted(RAW_TEXT_COLUMNS + ['index']))} FROM ("
    f'SELECT {_TEXT}, CAST("index" AS VARCHAR) AS "index" FROM playlist_tracks)'
)

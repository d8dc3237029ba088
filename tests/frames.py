"""Comparison of Spark results with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

PROJECT_TABLES = [
    "playlist_tracks", "playlist_pages", "playlist_fetches", "audio_features", "featured_playlists", "country_codes",
]


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return np.datetime64(v, "us")
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64()
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        col = df[c]
        if pd.api.types.is_datetime64_any_dtype(col):
            if getattr(col.dt, "tz", None) is not None:
                col = col.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = col.astype("datetime64[us]").reset_index(drop=True)
        else:
            out[c] = pd.Series([_norm_value(v) for v in col.tolist()], dtype=object)
    return out


def _sort_key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, round(v, 6))
    return (2, repr(v))


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9,
                        abs_tol: float = 1e-9) -> None:
    """Same columns, same multiset of rows; floats compared with a tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"rows: got {len(actual)}, expected {len(expected)}"
    a, e = _normalize(actual), _normalize(expected)
    float_cols = [c for c in a.columns if any(isinstance(v, float) for v in a[c]) or any(isinstance(v, float) for v in e[c])]
    exact_cols = [c for c in a.columns if c not in float_cols]
    order = exact_cols + float_cols

    def rows(df):
        recs = list(df[order].itertuples(index=False, name=None))
        return sorted(recs, key=lambda r: tuple(_sort_key(x) for x in r))

    ra, re_ = rows(a), rows(e)
    for i, (x, y) in enumerate(zip(ra, re_)):
        for name, u, v in zip(order, x, y):
            if name in float_cols and u is not None and v is not None:
                if isinstance(u, pd.Timestamp) or isinstance(u, np.datetime64):
                    assert u == v, (name, i, x, y)
                    continue
                assert math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_tol), (name, i, x, y)
            else:
                if isinstance(u, np.datetime64) or isinstance(v, np.datetime64):
                    assert pd.Timestamp(u) == pd.Timestamp(v), (name, i, x, y)
                else:
                    assert u == v, (name, i, x, y)


def assert_matches_sql(df, data_dir: str, sql: str, **tol) -> None:
    assert_frames_match(df.toPandas(), run_sql(data_dir, sql), **tol)

"""Result tables in reading order: sorted from the top down, each row with its position."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunegraph.operators import analytics
from tunegraph.plans import store as graph_store
from tunegraph.plans.graph import CatalogGraph


@dataclass(frozen=True)
class Report:
    """What a report holds, and the columns it is read by: `largest` from the top value down, then `key` upwards."""

    result: Callable[[CatalogGraph], DataFrame]
    largest: Sequence[str]
    key: Sequence[str]
    name: str
    value: str
    code: str | None = None
    decimals: int | None = None

    def order(self) -> list[Column]:
        values = [F.col(c) if self.decimals is None else F.round(c, self.decimals) for c in self.largest]
        return [*[v.desc_nulls_last() for v in values], *[F.col(c).asc_nulls_last() for c in self.key]]


def _profile(result: Callable[[CatalogGraph], DataFrame], name: str) -> Report:
    """Averages are compared by six decimals, so that the order doesn't hang on how they were added up."""
    return Report(result, ["popularity", "energy"], [name], name, "popularity", decimals=6)


REPORTS = {
    "q_track_playlist_count": Report(analytics.track_playlist_count, ["playlist_count"], ["track_id"], "track_id", "playlist_count"),
    "q_country_avg_stats": _profile(analytics.country_avg_stats, "country"),
    "q_country_stats_diff": _profile(analytics.country_stats_diff, "country"),
    "q_artist_playlist_count": Report(analytics.artist_playlist_count, ["playlist_count"], ["artist_name"], "artist_name", "playlist_count"),
    "q_artist_avg_stats": _profile(analytics.artist_avg_stats, "artist_name"),
    "q_genre_song_count": Report(analytics.genre_song_count, ["total_songs"], ["genre"], "genre", "total_songs"),
    "q_country_genre_count": Report(analytics.country_genre_count, ["country", "total_songs"], ["country_code", "genre"], "genre",
                                    "total_songs", code="country_code"),
}


def write_reports(g: CatalogGraph, store: str) -> None:
    """Store every report with all its columns as a sorted table of its own."""
    frames = {name: (report.result(g), report.order()) for name, report in REPORTS.items()}
    with ThreadPoolExecutor(max_workers=len(frames)) as pool:
        for done in [pool.submit(graph_store.write_sorted, *frame, store, name) for name, frame in frames.items()]:
            done.result()


def read_report(spark: SparkSession, store: str, name: str, top: int | None = None) -> DataFrame:
    """A stored report with the position of each row; only its first `top` rows if given."""
    return graph_store.read_sorted(spark, store, name, top)


def report_rows(spark: SparkSession, store: str, top: int | None = None) -> DataFrame:
    """(report, position, name, country_code, value) of all stored reports."""
    parts = [read_report(spark, store, name, top).select(
        F.lit(name).alias("report"), "position", F.col(report.name).alias("name"),
        (F.col(report.code) if report.code else F.lit(None).cast("string")).alias("country_code"),
        F.col(report.value).cast("double").alias("value")) for name, report in REPORTS.items()]
    return reduce(DataFrame.unionByName, parts)

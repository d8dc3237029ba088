"""Market history queries agree with reference SQL; song releases with rows worked out by hand."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from tests.frames import assert_matches_sql
from tunegraph import jobs
from tunegraph.operators import market_history
from tunegraph.operators import market_history_sql as S


@pytest.mark.parametrize("job,sql", [
    (jobs.playlist_churn, S.PLAYLIST_CHURN_SQL), (jobs.market_lead_lag, S.MARKET_LEAD_LAG_SQL),
    (jobs.weekly_market_chart, S.WEEKLY_MARKET_CHART_SQL), (jobs.playlist_retention, S.PLAYLIST_RETENTION_SQL)])
def test_market_history(spark, odd_dir, sf0001, job, sql):
    for folder in (odd_dir, sf0001):
        assert_matches_sql(job(spark, folder), folder, sql, rel=1e-7, abs_tol=1e-7)


def test_song_releases_share_a_title(spark):
    tracks = spark.createDataFrame([
        ("t1", "a", "Blue (feat. Someone)"), ("t2", "a", " blue\u00a0"), ("t3", "a", "Blue - Remastered 2011"),
        ("t4", "b", "Blue"), ("t5", "a", None)], "track_id string, artist_id string, track_name string")
    added = spark.createDataFrame([("t1", "p1"), ("t2", "p1"), ("t2", "p2"), ("t4", "p1")], "track_id string, playlist_id string")
    found = market_history.song_releases(SimpleNamespace(tracks=tracks, added_to=added)).collect()
    assert [tuple(r) for r in found] == [("a", "blue", 3, 2, "t2")]

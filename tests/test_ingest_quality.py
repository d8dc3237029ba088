"""Ingest, cleaning and quality queries agree with independent reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.frames import assert_matches_sql
from tunegraph import jobs
from tunegraph.operators import cleaning_sql as C
from tunegraph.operators import ingest
from tunegraph.operators import ingest_sql as I
from tunegraph.sources import tables

CASES = [
    (jobs.flatten_payload, I.FLATTEN_PAYLOAD_SQL),
    (jobs.filter_valid_tracks, I.FILTER_VALID_TRACKS_SQL),
    (jobs.attach_features, I.ATTACH_FEATURES_SQL),
    (jobs.attach_country, I.ATTACH_COUNTRY_SQL),
    (jobs.build_flat_rows, I.BUILD_FLAT_ROWS_SQL),
    (jobs.flat_row_drops, I.FLAT_ROW_DROPS_SQL),
    (jobs.top_playlist_per_country, I.TOP_PLAYLIST_PER_COUNTRY_SQL),
    (jobs.dim_countries, I.DIM_COUNTRIES_SQL),
    (jobs.countries_available, I.COUNTRIES_AVAILABLE_SQL),
    (jobs.countries_unavailable, I.COUNTRIES_UNAVAILABLE_SQL),
    (jobs.count_country_availability, I.COUNT_COUNTRY_AVAILABILITY_SQL),
    (jobs.typed_casts, C.TYPED_CASTS_SQL),
    (jobs.clean_genres, C.CLEAN_GENRES_SQL),
    (jobs.clean_genres_trimmed, C.CLEAN_GENRES_TRIMMED_SQL),
    (jobs.norm_tempo, C.NORM_TEMPO_SQL),
    (jobs.norm_tempo_text_min, C.NORM_TEMPO_TEXT_MIN_SQL),
    (jobs.drop_repeated_rows, C.DROP_REPEATED_ROWS_SQL),
    (jobs.check_unique_keys, C.CHECK_UNIQUE_KEYS_SQL),
    (jobs.key_conflicts, C.KEY_CONFLICTS_SQL),
    (jobs.quarantine_bad_rows, C.QUARANTINE_BAD_ROWS_SQL),
    (jobs.late_rows, C.LATE_ROWS_SQL),
]


def test_a_playlist_fetched_for_several_markets_has_rows_in_each(spark, sf001):
    rows = ingest.build_flat_rows(tables.playlist_fetches(spark, sf001), tables.audio_features(spark, sf001),
                                  tables.country_codes(spark, sf001))
    assert not rows.groupBy("playlist_id").agg(F.count_distinct("country_code").alias("n")).where("n > 1").isEmpty()
    assert_matches_sql(rows, sf001, I.BUILD_FLAT_ROWS_SQL.replace("playlist_pages", "playlist_fetches"))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql, rel=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_at_sf001(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql, rel=1e-9, abs_tol=1e-9)

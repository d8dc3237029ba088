"""Streaming jobs resume from their checkpoint without losing or repeating a batch."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.frames import assert_matches_sql
from tunegraph.operators import ingest
from tunegraph.plans import graph_sql
from tunegraph.plans import store as graph_store
from tunegraph.plans.graph import CatalogGraph
from tunegraph.plans.load import TABLE_NAMES, load_graph
from tunegraph.sources import tables
from tunegraph.streaming import genre_totals, graph_upsert, page_ingest


def _stage(df, landing, parts):
    """Write ``df`` as ``parts`` files in landed_at order (a landing folder filling up)."""
    keyed = df.withColumn("_part", F.ntile(parts).over(Window.orderBy("landed_at", "index")))
    for p in range(1, parts + 1):
        keyed.filter(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(landing)


def test_upsert_resumes_and_equals_one_shot_load(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="upsert-")
    landing, store, ckpt = (os.path.join(work, x) for x in ("landing", "graph", "ckpt"))
    rows = tables.playlist_tracks(spark, odd_dir)
    cut = rows.approxQuantile("index", [0.5], 0.0)[0]
    _stage(rows.filter(F.col("index") <= cut), landing, 2)
    graph_upsert.run_incremental_upsert(spark, landing, store, ckpt, files_per_batch=1)
    first_versions = len(graph_store.versions(spark, store, "node_tracks"))
    # Stop, more files land, restart from the same checkpoint.
    _stage(rows.filter(F.col("index") > cut), landing, 1)
    counts = graph_upsert.run_incremental_upsert(spark, landing, store, ckpt, files_per_batch=1)
    assert len(graph_store.versions(spark, store, "node_tracks")) == first_versions + 1
    assert_matches_sql(counts, odd_dir, graph_sql.LOAD_CATALOG_GRAPH_SQL)
    for name, sql in [("node_tracks", graph_sql.NODE_TRACKS_SQL),
                      ("node_genres", graph_sql.NODE_GENRES_SQL),
                      ("edge_country_genre", graph_sql.EDGE_COUNTRY_GENRE_SQL),
                      ("edge_artist_playlists", graph_sql.EDGE_ARTIST_PLAYLISTS_SQL)]:
        assert_matches_sql(graph_store.read_table(spark, store, name), odd_dir, sql)


def test_stream_continues_a_loaded_graph(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="continue-")
    landing, store, whole, ckpt = (os.path.join(work, x) for x in ("landing", "graph", "whole", "ckpt"))
    rows = tables.playlist_tracks(spark, odd_dir)
    cut = rows.approxQuantile("index", [0.5], 0.0)[0]
    order = graph_upsert.stream_order()
    load_graph(CatalogGraph(rows.filter(F.col("index") <= cut), order), store)
    _stage(rows.filter(F.col("index") > cut), landing, 2)
    graph_upsert.run_incremental_upsert(spark, landing, store, ckpt)
    load_graph(CatalogGraph(rows, order), whole)
    for name in TABLE_NAMES:
        found, expected = (graph_store.read_table(spark, s, name) for s in (store, whole))
        found = found.select(*expected.columns)
        assert found.exceptAll(expected).union(expected.exceptAll(found)).isEmpty(), name


def test_what_a_batch_adds_is_found_once(spark, odd_dir, tmp_path):
    """The added rows are stored by themselves, and later tables of the batch read those."""
    store, rows = str(tmp_path), tables.playlist_tracks(spark, odd_dir)
    cut = rows.approxQuantile("index", [0.5], 0.0)[0]
    graph_upsert.upsert_batch(rows.filter(F.col("index") <= cut), 0, store)
    names = ("edge_added_to", "edge_country_tracks", "node_albums")
    before = {name: graph_store.read_table(spark, store, name) for name in names}
    graph_upsert.upsert_batch(rows.filter(F.col("index") > cut), 1, store)
    for name in names:
        added = graph_store.read_table(spark, store, f"added_{name}")
        assert not added.isEmpty() and _same_rows(graph_store.read_table(spark, store, name), before[name].unionByName(added)), name


def test_fresh_checkpoint_on_a_used_store_loses_nothing(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="fresh-")
    rows = tables.playlist_tracks(spark, odd_dir)
    cut = rows.approxQuantile("index", [0.5], 0.0)[0]
    for name, part in [("a", F.col("index") <= cut), ("b", F.col("index") > cut)]:
        landing = os.path.join(work, f"landing-{name}")
        _stage(rows.filter(part), landing, 1)
        totals = genre_totals.run_genre_totals(
            spark, landing, os.path.join(work, "store"), os.path.join(work, f"ckpt-{name}"))
    assert_matches_sql(totals, odd_dir, graph_sql.GENRE_SONG_COUNT_SQL)


def test_replayed_batch_changes_nothing(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="replay-")
    store = os.path.join(work, "genres")
    rows = tables.playlist_tracks(spark, odd_dir)
    genre_totals.count_batch(rows, 0, store)
    # A crash after the batch finished but before the stream recorded it replays batch 0.
    genre_totals.count_batch(rows, 0, store)
    # The same rows again as a later batch: every track is already counted.
    genre_totals.count_batch(rows, 1, store)
    result = graph_store.read_table(spark, store, genre_totals.TOTALS)
    assert_matches_sql(result, odd_dir, graph_sql.GENRE_SONG_COUNT_SQL)


def _same_rows(found, expected):
    found = found.select(*expected.columns)
    return found.exceptAll(expected).union(expected.exceptAll(found)).isEmpty()


def _page_tables(spark, data_dir, read=tables.playlist_pages):
    pages = read(spark, data_dir)
    at = F.unix_micros("fetched_at")
    cuts = pages.select(at.alias("at")).approxQuantile("at", [0.4, 0.7], 0.0)
    parts = [pages.where(at <= cuts[0]), pages.where((at > cuts[0]) & (at <= cuts[1])), pages.where(at > cuts[1])]
    return pages, parts, tables.audio_features(spark, data_dir), tables.country_codes(spark, data_dir)


@pytest.mark.parametrize("read", [tables.playlist_pages, tables.playlist_fetches])
def test_page_ingest_resumes_from_its_checkpoint(spark, odd_dir, read):
    """The second table has playlists that are fetched for several markets."""
    work = tempfile.mkdtemp(prefix="pages-")
    landing, store, ckpt = (os.path.join(work, x) for x in ("landing", "store", "ckpt"))
    pages, parts, features, countries = _page_tables(spark, odd_dir, read)
    for part in (parts[0], parts[1].union(parts[2])):
        part.coalesce(1).write.mode("append").parquet(landing)
        found = page_ingest.run_page_ingest(spark, landing, features, countries, store, ckpt)
    assert len(graph_store.versions(spark, store, page_ingest.ROWS)) == 2
    assert _same_rows(found, ingest.build_flat_rows(pages, features, countries))


def test_page_batch_that_failed_half_way_is_made_up_for(spark, odd_dir, monkeypatch):
    store = os.path.join(tempfile.mkdtemp(prefix="pages-"), "store")
    pages, parts, features, countries = _page_tables(spark, odd_dir)
    page_ingest.ingest_batch(parts[0], 0, features, countries, store)
    with monkeypatch.context() as broken:
        broken.setattr(page_ingest, "_fetches", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            page_ingest.ingest_batch(parts[1], 1, features, countries, store)
    assert len(graph_store.versions(spark, store, page_ingest.ROWS)) == 2
    # Its rows are stored, but not what makes them count: readers still see the batch before it.
    assert _same_rows(page_ingest.current_rows(spark, features, countries, store),
                      ingest.build_flat_rows(parts[0], features, countries))
    page_ingest.ingest_batch(parts[2], 2, features, countries, store)
    page_ingest.ingest_batch(parts[1], 1, features, countries, store)
    assert _same_rows(page_ingest.current_rows(spark, features, countries, store),
                      ingest.build_flat_rows(pages, features, countries))


def test_page_batch_stores_nothing_of_earlier_batches(spark, odd_dir):
    store = os.path.join(tempfile.mkdtemp(prefix="pages-"), "store")
    pages, parts, features, countries = _page_tables(spark, odd_dir)
    for i, part in enumerate([*parts, parts[0]]):
        page_ingest.ingest_batch(part, i, features, countries, store)
        path = os.path.join(store, page_ingest.ROWS, graph_store.versions(spark, store, page_ingest.ROWS)[-1])
        assert spark.read.parquet(path).count() == ingest.page_rows(part, features, countries).count()
    # The last batch brought old fetches again.
    assert _same_rows(page_ingest.current_rows(spark, features, countries, store),
                      ingest.build_flat_rows(pages, features, countries))

"""Merging more rows into a stored graph."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.frames import assert_matches_sql
from tunegraph import jobs
from tunegraph.plans import graph_sql
from tunegraph.plans import store as graph_store
from tunegraph.plans.graph import CatalogGraph
from tunegraph.plans.load import TABLE_NAMES, load_graph, table_counts
from tunegraph.plans.merge import merge_rows
from tunegraph.sources import tables

TABLE_SQL = {name: getattr(graph_sql, f"{name.upper()}_SQL") for name in TABLE_NAMES if name != "node_tracks"}


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_backfill_joins_the_stored_graph(spark, data_root, which, tmp_path):
    data_dir, store = f"{data_root}/{which}", str(tmp_path)
    assert_matches_sql(jobs.merge_backfill(spark, data_dir, out_dir=store), data_dir, graph_sql.MERGE_BACKFILL_SQL)
    for name, sql in TABLE_SQL.items():
        assert_matches_sql(graph_store.read_table(spark, store, name), data_dir, graph_sql.after_backfill(sql))
    before = {r.name: r.rows for r in table_counts(spark, store).collect()}
    older = tables.playlist_tracks(spark, data_dir).where("landed_at < timestamp '2026-04-06'")
    assert not merge_rows(older, store, "backfill") and merge_rows(older, store, "again")
    assert {r.name: r.rows for r in table_counts(spark, store).collect()} == before


def test_a_merge_rewrites_only_the_buckets_it_changes(spark, odd_dir, tmp_path):
    store, rows = str(tmp_path), tables.playlist_tracks(spark, odd_dir).where("artist_id is not null")
    one = rows.agg(F.min("artist_id")).first()[0]
    tempo = "round(norm_tempo, 9)"
    load_graph(CatalogGraph(rows.where(F.col("artist_id") != one)), store, buckets=True)
    kept = graph_store.read_table(spark, store, "node_tracks").selectExpr("track_id", tempo)
    known = sorted(map(tuple, kept.collect()))
    merge_rows(rows.where(F.col("artist_id") == one), store, "one artist")
    last = graph_store.versions(spark, store, "node_artists")[-1]
    changed = [f for f in os.listdir(f"{store}/node_artists/{last}") if f.startswith("bucket=")]
    assert len(changed) == 1 and graph_store.read_table(spark, store, "node_artists").where(F.col("artist_id") == one).count() == 1
    assert set(known) <= set(map(tuple, graph_store.read_table(spark, store, "node_tracks").selectExpr("track_id", tempo).collect()))
    assert graph_store.read_table(spark, store, "node_artists").count() == rows.select("artist_id").distinct().count()


def test_a_merge_that_was_cut_off_goes_on(spark, odd_dir, tmp_path, monkeypatch):
    rows = tables.playlist_tracks(spark, odd_dir)
    half = rows.approxQuantile("index", [0.5], 0.0)[0]
    first, second = rows.where(F.col("index") <= half), rows.where(F.col("index") > half)
    load_graph(CatalogGraph(first), str(tmp_path))  # stored without buckets
    with monkeypatch.context() as broken:
        broken.setattr("tunegraph.plans.merge.assert_unique_keys", lambda _: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            merge_rows(second, str(tmp_path), "second half")
    assert merge_rows(second, str(tmp_path), "second half")
    for name, sql in TABLE_SQL.items():
        assert_matches_sql(graph_store.read_table(spark, str(tmp_path), name), odd_dir, sql)

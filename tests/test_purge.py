"""Deleting tracks from a stored graph."""

from __future__ import annotations

from threading import Barrier

import pytest

from tests.frames import assert_matches_sql
from tunegraph import jobs
from tunegraph.plans import store as graph_store
from tunegraph.plans.graph_sql import PURGE_TRACKS_SQL
from tunegraph.plans.load import load_graph, table_counts
from tunegraph.plans.purge import REMOVED, purge_tracks


@pytest.mark.parametrize("which", ["odd", "sf0.001"])
def test_nothing_is_left_of_removed_tracks(spark, data_root, which, tmp_path):
    data_dir, store = f"{data_root}/{which}", str(tmp_path)
    found = jobs.purge_tracks(spark, data_dir, out_dir=store)
    assert_matches_sql(found, data_dir, PURGE_TRACKS_SQL)
    gone = graph_store.read_table(spark, store, REMOVED)
    assert gone.count() == found.where("name = 'node_tracks'").first().removed > 0
    listed = graph_store.read_table(spark, store, "node_playlists").selectExpr("playlist_id", "explode(track_ids) as track_id")
    assert listed.join(gone, "track_id").isEmpty()
    assert listed.distinct().count() == graph_store.read_table(spark, store, "edge_added_to").count()
    songs = graph_store.read_table(spark, store, "node_tracks").selectExpr("explode(genres) as genre_name").groupBy("genre_name").count()
    assert graph_store.read_table(spark, store, "node_genres").exceptAll(songs).isEmpty()
    if which == "odd":
        before = {r.name: r.rows for r in table_counts(spark, store).collect()}
        purge_tracks(spark, store, gone)
        assert {r.name: r.rows for r in table_counts(spark, store).collect()} == before


def test_tables_are_purged_side_by_side(spark, data_root, tmp_path, monkeypatch):
    """Each of these writes waits for the others to begin."""
    store, write = str(tmp_path), graph_store.write_table
    g = jobs.catalog_graph(spark, f"{data_root}/sf0.001")
    load_graph(g, store)
    begun = Barrier(3)

    def write_table(df, store, name, *rest):
        if name in ("edge_performs", "edge_contains", "node_playlists"):
            begun.wait(timeout=60)
        return write(df, store, name, *rest)

    monkeypatch.setattr(graph_store, "write_table", write_table)
    purge_tracks(spark, store, g.tracks.limit(5))

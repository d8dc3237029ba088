"""Tables that grow by many small versions."""

from __future__ import annotations

from tunegraph.plans import store as graph_store


def test_many_versions_are_read_from_few_folders(spark, tmp_path):
    store, rows = str(tmp_path), spark.range(1)
    before = None
    for i in range(31):
        graph_store.write_table(rows.selectExpr(f"id + {i} as id"), store, "numbers")
        graph_store.join_versions(spark, store, "numbers", rows.schema, run=3)
        paths = graph_store.appended_paths(spark, store, "numbers")
        found = graph_store.read_appended(spark, paths, rows.schema)
        assert len(paths) <= 2 * 4
        if i == 8:
            assert len(paths) == 1
            before = found
        if i in (7, 8, 30):
            assert sorted(r.id for r in found.collect()) == list(range(i + 1))
    assert sorted(r.id for r in before.collect()) == list(range(9))
    assert len(graph_store.versions(spark, store, "numbers")) == 31
    first = graph_store.versions(spark, store, "numbers")[:20]
    some = graph_store.read_appended(spark, graph_store.appended_paths(spark, store, "numbers", first), rows.schema)
    assert sorted(r.id for r in some.collect()) == list(range(20))

"""Landing round trips and the stored graph load."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tests.frames import assert_matches_sql, run_sql
from tunegraph import jobs
from tunegraph.operators import analytics
from tunegraph.plans import graph_sql
from tunegraph.plans import store as graph_store
from tunegraph.sources import landing
from tunegraph.sources.landing_sql import CONVERT_CSV_TO_JSON_SQL, READ_LANDED_CSV_SQL


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_landed_csv_round_trip_keeps_text(spark, data_root, which):
    data_dir = f"{data_root}/{which}"
    out = tempfile.mkdtemp(prefix="csv-") + "/landed"
    assert_matches_sql(jobs.read_landed_csv(spark, data_dir, out), data_dir, READ_LANDED_CSV_SQL)


def test_csv_keeps_quotes_commas_and_spaces(spark, tmp_path):
    from tunegraph.schemas import LANDED_TEXT_SCHEMA
    # Made-up row for the test: genre text with both quote kinds, commas and a trailing space.
    values = {c: f"v-{c}" for c in LANDED_TEXT_SCHEMA.fieldNames() if c != "index"}
    values["genre"] = "[\"children's music\", 'pop, rock']"
    values["track_name"] = "  Café, \"Live\"  "
    values["artist"] = None
    row = tuple(values.get(c) if c != "index" else 7 for c in LANDED_TEXT_SCHEMA.fieldNames())
    df = spark.createDataFrame([row], LANDED_TEXT_SCHEMA)
    landing.write_landed_csv(df, str(tmp_path / "csv"))
    back = landing.read_landed_csv(spark, str(tmp_path / "csv")).collect()[0].asDict()
    assert back["genre"] == values["genre"]
    assert back["track_name"] == values["track_name"]
    assert back["artist"] == ""
    assert back["index"] == 7


def test_large_tasks_write_several_files(spark, odd_dir, tmp_path, monkeypatch):
    """Landed files can't be split, so one task's rows must not end in one file; compressed ones read back the same."""
    from tunegraph.schemas import RAW_TEXT_COLUMNS
    from tunegraph.sources import tables
    monkeypatch.setattr(landing, "ROWS_PER_FILE", 5000)
    csv, json_lines = tmp_path / "csv", tmp_path / "json"
    landing.write_landed_csv(tables.playlist_tracks(spark, odd_dir).coalesce(1), str(csv), compression="gzip")
    assert len(list(csv.glob("part-*.csv.gz"))) == 3
    landing.convert_csv_to_json(spark, str(csv), str(json_lines), compression="gzip")
    assert list(json_lines.glob("part-*.json.gz"))
    assert_matches_sql(landing.read_json_text(spark, str(json_lines), sorted(RAW_TEXT_COLUMNS + ["index"])), odd_dir, CONVERT_CSV_TO_JSON_SQL)


def test_compressed_files_hold_like_rows_side_by_side(spark, tmp_path):
    from tunegraph.schemas import LANDED_TEXT_SCHEMA
    rows = spark.range(0, 60, 1, 1).select(*[
        "id" if c == "index" else F.concat(F.lit(c), (F.col("id") % 3).cast("string")) for c in LANDED_TEXT_SCHEMA.fieldNames()
    ]).toDF(*LANDED_TEXT_SCHEMA.fieldNames())
    landing.write_landed_csv(rows, str(tmp_path / "csv"), compression="gzip")
    back = [(r["track_id"], r["index"]) for r in landing.read_landed_csv(spark, str(tmp_path / "csv")).collect()]
    assert [track for track, _ in back] == [f"track_id{i}" for i in range(3) for _ in range(20)]
    assert sorted(index for _, index in back) == list(range(60))


def test_csv_to_json_lines(spark, odd_dir, tmp_path):
    from tunegraph.schemas import RAW_TEXT_COLUMNS
    from tunegraph.sources import tables
    landing.write_landed_csv(tables.playlist_tracks(spark, odd_dir), str(tmp_path / "csv"))
    landing.convert_csv_to_json(spark, str(tmp_path / "csv"), str(tmp_path / "json"))
    cols = sorted(RAW_TEXT_COLUMNS + ["index"])
    first_line = next(p for p in (tmp_path / "json").glob("part-*")).read_text(encoding="utf-8").splitlines()[0]
    import json
    obj = json.loads(first_line)
    assert list(obj.keys()) == cols
    assert all(isinstance(v, str) for v in obj.values())
    back = landing.read_json_text(spark, str(tmp_path / "json"), cols)
    assert_matches_sql(back, odd_dir, CONVERT_CSV_TO_JSON_SQL)


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_load_catalog_graph_counts_and_tables(spark, data_root, which):
    data_dir = f"{data_root}/{which}"
    store = tempfile.mkdtemp(prefix="graph-")
    counts = jobs.load_catalog_graph(spark, data_dir, store)
    assert_matches_sql(counts, data_dir, graph_sql.LOAD_CATALOG_GRAPH_SQL)
    # Stored tables equal their definitions, not only in size.
    for name, sql in [("node_tracks", graph_sql.NODE_TRACKS_SQL),
                      ("edge_country_genre", graph_sql.EDGE_COUNTRY_GENRE_SQL),
                      ("node_playlists", graph_sql.NODE_PLAYLISTS_SQL)]:
        assert_matches_sql(graph_store.read_table(spark, store, name), data_dir, sql)
    # A second load writes new versions; readers see the newest, nothing is removed.
    jobs.load_catalog_graph(spark, data_dir, store)
    assert len(graph_store.versions(spark, store, "node_tracks")) == 2
    assert run_sql(data_dir, graph_sql.LOAD_CATALOG_GRAPH_SQL).shape[0] == 15


STORED_QUESTIONS = [
    ("track_playlist_count", graph_sql.TRACK_PLAYLIST_COUNT_SQL),
    ("country_avg_stats", graph_sql.COUNTRY_AVG_STATS_SQL),
    ("country_stats_diff", graph_sql.COUNTRY_STATS_DIFF_SQL),
    ("artist_playlist_count", graph_sql.ARTIST_PLAYLIST_COUNT_SQL),
    ("artist_avg_stats", graph_sql.ARTIST_AVG_STATS_SQL),
    ("genre_song_count", graph_sql.GENRE_SONG_COUNT_SQL),
    ("country_genre_count", graph_sql.COUNTRY_GENRE_COUNT_SQL),
    ("country_genre_local_count", graph_sql.COUNTRY_GENRE_LOCAL_COUNT_SQL),
    ("view_playlist_paths", graph_sql.VIEW_PLAYLIST_PATHS_SQL),
    ("view_track_countries", graph_sql.VIEW_TRACK_COUNTRIES_SQL),
]


def test_questions_over_stored_graph(spark, odd_dir):
    store = tempfile.mkdtemp(prefix="graph-")
    jobs.load_catalog_graph(spark, odd_dir, store)
    g = jobs.stored_catalog_graph(spark, store)
    for name, sql in STORED_QUESTIONS:
        result = getattr(analytics, name)(g)
        # Every scan of the plan reads a stored table, none the collected rows.
        plan = result._jdf.queryExecution().optimizedPlan().toString()
        assert "playlist_tracks" not in plan, name
        assert_matches_sql(result, odd_dir, sql)


def test_union_of_many_batches_does_not_check_the_first_ones_again_and_again(spark, monkeypatch):
    union, checked = landing.DataFrame.unionByName, []

    def counted(left, right):
        both = union(left, right)
        checked.append(both._jdf.queryExecution().analyzed().collectLeaves().size())
        return both

    monkeypatch.setattr(landing.DataFrame, "unionByName", counted)
    batches = [spark.range(i, i + 1).select("id", (-F.col("id")).alias("minus")) for i in range(17)]
    batches[3] = batches[3].select("minus", "id")
    rows = landing.union_batches([*batches, batches[0]])
    assert rows.columns == ["id", "minus"]
    assert sorted(map(tuple, rows.collect())) == sorted([(0, 0), *((i, -i) for i in range(17))])
    assert sum(checked) <= 18 * 5  # each batch once per doubling

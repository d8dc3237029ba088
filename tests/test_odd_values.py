"""Values that collected tables rarely hold. All of them are made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunegraph.functions.casts import is_bad_number, text_to_double
from tunegraph.functions.genres import parse_genres_trimmed
from tunegraph.operators.analytics import largest_first
from tunegraph.operators.cleaning import typed_rows
from tunegraph.operators.graph_algorithms import connected_components
from tunegraph.operators.quality import KeyViolation, assert_unique_keys, key_violations
from tunegraph.operators.stats import pairwise_correlation
from tunegraph.schemas import RAW_TEXT_COLUMNS
from tunegraph.sources import landing, tables


def test_only_decimal_text_is_a_number(spark):
    texts = ["1d", "57f", "0x1p3", "57.0", "-.5", "1e3", " 7 ", "", None, "NaN", "Infinity"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(text_to_double("t"), is_bad_number("t")).collect()
    assert [r[0] for r in rows] == [None, None, None, 57.0, -0.5, 1000.0, 7.0, None, None, None, None]
    assert [r[1] for r in rows] == [True, True, True, False, False, False, False, False, False, True, True]


def test_escaped_quotes_and_wide_spaces_in_genres(spark):
    text = r"""['it\'s "x"', 'pop', "\u00a0rock\u2003"]""".replace(r"\u00a0", "\u00a0").replace(r"\u2003", "\u2003")
    assert spark.createDataFrame([(text,)], "g string").select(parse_genres_trimmed("g")).first()[0] == ['it\'s "x"', "pop", "rock"]


def test_constant_column_has_no_correlation(spark):
    rows = spark.range(147).repartition(3).select(F.lit(4.1).alias("a"), (F.col("id") * 0.37).alias("b"))
    assert {(r.x, r.y): r.r for r in pairwise_correlation(rows, ["a", "b"]).collect()} == {
        ("a", "a"): None, ("a", "b"): None, ("b", "a"): None, ("b", "b"): 1.0}


def test_line_breaks_survive_landing(spark, tmp_path):
    titles = ["one\ntwo", "one\rtwo", "one\r\ntwo", 'say "x", y', " end "]
    rows = spark.createDataFrame(list(enumerate(titles)), "index long, track_name string")
    rows = rows.select(*[F.col(c) if c == "track_name" else F.lit("x").alias(c) for c in RAW_TEXT_COLUMNS], "index")
    landing.write_landed_csv(rows, str(tmp_path / "csv"))
    found = landing.read_landed_csv(spark, str(tmp_path / "csv")).orderBy("index").collect()
    assert [r.track_name for r in found] == titles


def test_long_chain_is_one_component(spark):
    chain = spark.range(1000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    other = spark.createDataFrame([(5000, 5000), (7000, 6000), (None, 1)], "a long, b long")
    found = {r.vertex: r.label for r in connected_components(chain.union(other), "a", "b").collect()}
    assert found == {**dict.fromkeys(range(1001), 0), 5000: 5000, 6000: 6000, 7000: 6000}


def test_null_and_repeated_node_keys_are_reported(spark):
    genres = spark.createDataFrame([("pop",), ("pop",), (None,), ("rock",)], "genre_name string")
    assert {tuple(r) for r in key_violations({"node_genres": genres}).collect()} == {("node_genres", "pop", 2), ("node_genres", None, 1)}
    with pytest.raises(KeyViolation):
        assert_unique_keys({"node_genres": genres})
    assert_unique_keys({"node_genres": genres.where("genre_name = 'rock'")})


def test_rows_without_an_index_and_json_arrays(spark, odd_dir, tmp_path):
    rows = tables.playlist_tracks(spark, odd_dir).drop("index")
    assert typed_rows(rows).where("index is not null").isEmpty()
    # Made up for this test: one array over several lines.
    (tmp_path / "rows.json").write_text('[\n {"track_id": "a",\n  "tempo": "90"},\n {"track_id": "b"}\n]')
    found = landing.read_json_text(spark, str(tmp_path), ["track_id", "tempo"], arrays=True)
    assert sorted(map(tuple, found.collect())) == [("a", "90"), ("b", None)]


def test_largest_first_settles_ties_and_keeps_nulls_last(spark):
    rows = spark.createDataFrame([("b", 2), ("x", None), ("c", 3), ("a", 2)], "name string, n int")
    assert [r.name for r in largest_first(rows, "n").collect()] == ["c", "a", "b", "x"]
    assert [r.name for r in largest_first(rows, "n", top=2).collect()] == ["c", "a"]
    assert [r.name for r in largest_first(rows, ["n", "name"]).collect()] == ["c", "b", "a", "x"]


def test_moments_merge_like_one_pass_over_all_rows(spark):
    rng = np.random.default_rng(1)
    values = np.column_stack([1e9 + rng.standard_normal(3000), rng.random(3000), np.full(3000, 0.1), rng.random(3000)])
    values[:, 3] += values[:, 0] - 1e9
    values[rng.random(values.shape) < 0.2] = np.nan
    rows = [[None if np.isnan(v) else v for v in row] for row in values.tolist()]
    frame = spark.createDataFrame(rows, "a double, b double, c double, d double").repartition(7)
    found = {(r.x, r.y): r.r for r in pairwise_correlation(frame, list("abcd")).collect()}
    for i, x in enumerate("abcd"):
        for j, y in enumerate("abcd"):
            both = values[~np.isnan(values[:, [i, j]]).any(axis=1)]
            expected = None if "c" in (x, y) else np.corrcoef(both[:, i], both[:, j])[0, 1]
            assert found[x, y] == (expected if expected is None else pytest.approx(expected, abs=1e-6)) and found[x, y] == found[y, x]

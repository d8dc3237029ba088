"""Nearest vectors against brute force, and the whole pipeline. Odd rows are made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tunegraph.llm import nearest_vectors as nearest_module
from tunegraph.llm.nearest_vectors import nearest_vectors
from tunegraph.session import stored


@pytest.mark.parametrize("block", [4096, 120])
def test_nearest_vectors_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(nearest_module, "BLOCK", block)
    monkeypatch.setattr(nearest_module, "BLOCK_QUERIES", block)
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((900, 16)) + 2 * rng.standard_normal((9, 16)).repeat(100, axis=0)
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1010, [0.0] * 16), (1020, [float("nan")] * 16), (1030, [None] * 16), (1040, [1.0] * 3)]
    twice = [(110, vectors[110].tolist()), (7, vectors[7].tolist())]
    rows[120] = 120, (vectors[120] * 2.0 ** -700).tolist()
    rows[130] = 130, (vectors[130] * 2.0 ** 600).tolist()
    frame = spark.createDataFrame(rows + odd + twice, "vec_id long, embedding array<double>")
    found = nearest_vectors(frame, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for query, near in found.groupby("query_id"):
        scores = np.round(unit @ unit[query], 12)
        scores[query] = -2
        hits += len(set(np.lexsort((np.arange(900), -scores))[:5]) & set(near.vec_id))
    assert found.query_id.nunique() == 90 and hits / 450 > 0.97
    assert not found.duplicated(["query_id", "vec_id"]).any() and (found.groupby("query_id").size() == 5).all()
    for query in (110, 120, 130):
        assert found[found.query_id == query].vec_id.tolist() == [100, 101, 102, 103, 104]
    assert nearest_vectors(frame.limit(0), F.lit(True)).count() == 0


def test_pipeline_keeps_one_of_each_and_encodes(spark, sf0001):
    found = corpus_pipeline.run(spark, sf0001).toPandas()
    given = spark.read.parquet(f"{sf0001}/documents.parquet").toPandas()
    assert 0 < found.doc_id.nunique() < len(given) and set(found.doc_id) <= set(given.doc_id)
    assert found.groupby("doc_id").size().max() <= 2
    assert (found.token_ids.str.len() == 4 * found.n_tokens).all() and (found.n_tokens > 0).all()
    assert found.drop_duplicates("doc_id").text.is_unique


def test_pipeline_tells_rows_without_an_id_and_repeated_rows_apart(spark, sf0001):
    def deduplicated(docs):
        for name, stage in corpus_pipeline.STAGES[:3]:
            docs = stored(stage(spark, docs, sf0001), f"test-{name.replace(' ', '-')}")
        return docs

    clean = deduplicated(spark.read.parquet(f"{sf0001}/documents.parquet").where("doc_id < 60"))
    odd = clean.withColumn("doc_id", F.when(F.col("doc_id") % 3 > 0, F.col("doc_id")))
    found = deduplicated(odd.union(odd))
    assert found.columns == clean.columns and found.where("doc_id IS NULL").count() > 1
    assert sorted(r.text for r in found.collect()) == sorted(r.text for r in clean.collect())
    mixed = corpus_pipeline.mix_sources(spark, found, sf0001)
    assert mixed.groupBy("text").count().agg(F.max("count")).first()[0] <= 2

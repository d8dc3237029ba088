"""The ready-to-run queries on a small table with odd rows, which is made up for these tests."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from tunegraph.llm import queries

PASSAGE = "one line of a passage\nits second line\nand its third"
TEXTS = [(i, f"document {i} says\n" + " ".join(f"word{(i * j) % 37}" for j in range(20 + i))) for i in range(60)]
ROWS = [*TEXTS, (3, "another row of this id\nwith a line\nof its own"), (3, PASSAGE), (70, PASSAGE), (71, "x\n" + PASSAGE), (72, None), (73, ""),
        *[(None, f"no id but text {i} of its own") for i in range(40)]]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text, ["web", "books", None][n % 3], "en" if n % 2 else "fr") for n, (i, text) in enumerate(ROWS)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").write.parquet(f"{path}/documents.parquet")
    return path


def test_rows_that_share_an_id_lose_only_their_own_repeats(spark, data_dir):
    found = Counter((r.doc_id, r.text) for r in queries.deduplicated_lines(spark, data_dir).collect())
    expected = Counter((i, {70: "", 71: "x"}.get(i, text)) for i, text in ROWS)
    assert found == expected


def test_each_source_reaches_its_target_without_ids(spark, data_dir):
    rows = queries.mixed_sources(spark, data_dir).toPandas()
    assert len(rows) == len(ROWS) and (rows.taken <= 2 * rows["size"]).all()
    for _, source in rows.groupby("target"):
        assert abs(source.taken.sum() - source.target.iloc[0]) <= source["size"].max()


def test_held_out_folds_and_whole_rows(spark, data_dir):
    languages = queries.document_languages(spark, data_dir).collect()
    scores = queries.document_scores(spark, data_dir).where("doc_id is not null").collect()
    for rows, folds, held in ((languages, 4, 2), (scores, 5, 1)):
        assert all(r.held_out == (crc32(str(r.doc_id).encode()) % folds == held) for r in rows if r.doc_id is not None)
    assert len(languages) == len(ROWS)


def test_digests_restore_every_text(spark, data_dir):
    rows = queries.fill_in_middle_digests(spark, data_dir).collect()
    assert Counter(r.restored_sha256 for r in rows) == Counter(sha256((t or "").encode()).hexdigest() for _, t in ROWS)
    assert sum(r.length for r in queries.packed_documents(spark, data_dir).collect()) >= len(ROWS)

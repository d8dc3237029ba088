"""Ready-to-run queries of (spark, data_dir) over the tables `documents` and `embeddings`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunegraph.llm.bpe import with_tokens
from tunegraph.llm.fill_in_middle import original, rearranged
from tunegraph.llm.fingerprints import fingerprints_of_edits
from tunegraph.llm.language_id import identify, language_samples
from tunegraph.llm.language_model import score_texts
from tunegraph.llm.licenses import license_places
from tunegraph.llm.line_dedup import without_repeated_lines
from tunegraph.llm.mixing import mixing_plan, with_copies, word_count
from tunegraph.llm.nearest_vectors import nearest_vectors
from tunegraph.llm.packing import packed_windows
from tunegraph.session import stored


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _fold(folds: int) -> Column:
    """A fixed fold of each document by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document, with digests of its token ids and of the text they decode to."""
    return with_tokens(_documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document and of an edit of it, and how alike they are."""
    found = fingerprints_of_edits(_documents(spark, data_dir))
    return found.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                        "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_vectors(vectors, F.col("vec_id") % 50 == 0)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that stood in an earlier one."""
    return without_repeated_lines(_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document; a quarter of them is held out from learning."""
    docs = _documents(spark, data_dir)
    held_out = _fold(4) == 2
    found = docs.select("doc_id", held_out.alias("held_out"), identify("text", language_samples(docs.where(~held_out))).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    sized = stored(_documents(spark, data_dir).select(key.alias("id"), "source", word_count("text").alias("size")), "document-sizes")
    return with_copies(sized, mixing_plan(sized)).select(
        F.col("id.doc_id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License names and notices in each document."""
    return license_places(_documents(spark, data_dir))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document; a fifth of them is held out from training."""
    held_out = _fold(5) == 1
    found = score_texts(_documents(spark, data_dir), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def fill_in_middle_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document rearranged for fill-in-the-middle training, with digests of the result and of what it gives back."""
    found = rearranged(_documents(spark, data_dir).select("doc_id", "text"))
    return found.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                        F.sha2(original("output", "form").cast("binary"), 256).alias("restored_sha256"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the pieces of each document lie in training windows, with a checksum of their tokens."""
    return packed_windows(_documents(spark, data_dir)).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")

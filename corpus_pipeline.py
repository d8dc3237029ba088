"""Turn raw documents into a token-encoded training mix.

`run(spark, data_dir)` applies STAGES to the table `documents`. Each stage takes what the one before it kept;
its result is written to the shared folder and read back. All stages but the last return the columns of
`documents`. The first adds `row_key`, the id with a number of the row, until near duplicates are gone: it
tells rows apart that have no id or share one, and orders them by id, those without one first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunegraph.llm.bpe import with_tokens
from tunegraph.llm.jaccard_join import near_duplicate_groups
from tunegraph.llm.language_id import UNKNOWN, identify, language_samples
from tunegraph.llm.line_dedup import without_repeated_lines
from tunegraph.llm.mixing import mixing_plan, with_copies, word_count
from tunegraph.llm.rows import ROW, packed, unpacked
from tunegraph.session import pass_long_rows, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without any letter or language, set each document's language to the one found, and key the rows."""
    pass_long_rows(spark)
    found = packed(docs, found=identify("text", language_samples(docs))).where(F.col("found.lang") != UNKNOWN)
    key = F.struct(F.col(ROW).getField("doc_id").alias("doc_id"), F.monotonically_increasing_id().alias("number"))
    return unpacked(found, docs.columns, lang=F.col("found.lang"), row_key=key)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out passages that stood in an earlier document; a document that has nothing else goes."""
    left = without_repeated_lines(docs, "row_key").where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    numbered = docs.withColumn("number", F.col("row_key.number"))
    first = (near_duplicate_groups(numbered, id_col="number").join(numbered.select("number", "row_key"), "number")
             .groupBy("component_id").agg(F.min("row_key")["number"].alias("number")))
    return numbered.join(first, "number", "left_semi").drop("number", "row_key")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share; a document taken twice has two rows.

    No two texts are equal here, so that the id and a hash of the text tell all documents apart.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    sized = stored(docs.select(key.alias("id"), "source", word_count("text").alias("size")), "document-sizes")
    taken = with_copies(packed(docs, id=key, source="source", size=word_count("text")), mixing_plan(sized)).where("copies > 0")
    return unpacked(taken.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))), docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids of each text, their number, and the text they decode to."""
    pass_long_rows(spark)
    return with_tokens(docs)


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", remove_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

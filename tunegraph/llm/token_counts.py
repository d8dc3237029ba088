"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A batch of changes is reduced to what it adds to or takes from each total, and stored under the batch's
name. Totals are the sum over all stored batches. A batch that is committed again, or was cut off while
it was written, changes nothing: only the first finished copy of each batch counts.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunegraph.plans.store import list_children, versions, write_table

RANK_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEY = ("source", "lang", "tokenizer")


@lru_cache(maxsize=4)
def _encoding(path: str) -> tiktoken.Encoding:
    """Loaded once in each Python process."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_count(text: Column | str, path: str | None = None) -> Column:
    """Tokens of each whole text by a rank file; null counts as empty."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        encode = _encoding(path).encode_ordinary
        return pa.array([len(encode(t)) if t else 0 for t in texts.to_pylist()], pa.int64())

    return count(text)


def signed_totals(changes: DataFrame) -> DataFrame:
    """(source, lang, tokenizer, documents, tokens) that a batch adds; negative where it takes away.

    Each change has tokens_before and tokens_after: only the latter for a new document, only the former for
    one deleted, both for a revised count. Null sources, languages and tokenizers are groups of their own.
    """
    before, after = F.col("tokens_before"), F.col("tokens_after")
    return changes.groupBy(*KEY).agg(
        F.sum(after.isNotNull().cast("long") - before.isNotNull().cast("long")).alias("documents"),
        F.sum(F.coalesce(after, F.lit(0)) - F.coalesce(before, F.lit(0))).alias("tokens"))


def commit_batch(changes: DataFrame, store: str, batch: str) -> bool:
    """Add a batch of changes to the totals in the folder `store`; False if it is in already."""
    if versions(changes.sparkSession, store, batch):
        return False
    write_table(signed_totals(changes), store, batch)
    return True


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """Current totals over all batches. Groups whose documents are all gone are left out."""
    finished = {batch: versions(spark, store, batch) for batch in list_children(spark, store)}
    paths = [f"{store}/{batch}/{found[0]}" for batch, found in finished.items() if found]
    schema = "source string, lang string, tokenizer string, documents long, tokens long"
    rows = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    return (rows.groupBy(*KEY).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents != 0 or tokens != 0"))

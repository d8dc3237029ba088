"""Remove passages of three or more lines, or of over fifty words, that stood in the corpus before.

Every run of three consecutive lines is hashed, and so is every line and every pair of lines with over
`LONG_WORDS` words. Of the places that share a hash, the first by (id, line) stays; the lines that the
others cover are taken out. All of it is DataFrame work: only hashes and line numbers are shuffled to
find repeats, and a passage that very many texts share is reduced to its first place before it is
joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunegraph.llm.mixing import word_count
from tunegraph.llm.rows import packed, unpacked

WINDOW = 3
LONG_WORDS = 50


def _windows(lines: Column, words: Column, size: int) -> Column:
    """(line, size, hash) of every `size` consecutive lines that are a passage: `WINDOW` lines that are not all
    blank, or fewer with over `LONG_WORDS` words."""
    count = F.greatest(F.size(lines) - size + 1, F.lit(0))
    runs = F.arrays_zip(*[F.slice(lines, i + 1, count).alias(f"l{i}") for i in range(size)],
                        *[F.slice(words, i + 1, count).alias(f"w{i}") for i in range(size)])

    def window(run: Column, line: Column) -> Column:
        texts = [run[f"l{i}"] for i in range(size)]
        passage = F.trim(F.concat(*texts)) != "" if size == WINDOW else sum(run[f"w{i}"] for i in range(size)) > LONG_WORDS
        return F.struct(line.alias("line"), F.lit(size).alias("size"), F.xxhash64(*texts).alias("hash"), passage.alias("passage"))

    return F.filter(F.transform(runs, window), lambda w: w["passage"])


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with repeated passages taken out of the text, and n_removed: how many lines went.

    Lines end at a line feed and are compared exactly. A text of fewer than three lines and at most
    `LONG_WORDS` words, an empty text and a null text stay as they are. A text that only repeats others
    becomes empty; its row stays. Rows are told apart by id and text: equal ones count as one document, and rows
    without an id come after all others. A struct as id is taken as a key of the rows and used as it is.
    All other columns and repeated rows are kept; an empty table gives an empty result.
    """
    lines, key = F.split(text_col, "\n"), F.col(id_col)
    if not isinstance(docs.schema[id_col].dataType, StructType):
        key = F.struct(key.isNull().alias("last"), key.alias("id"), F.xxhash64(text_col).alias("text"))
    windows = (docs.where(F.col(text_col).isNotNull())
               .select(key.alias("id"), lines.alias("lines"))
               .select("id", "lines", F.transform("lines", word_count).alias("words"))
               .select("id", F.explode(F.concat(*[
                   _windows(F.col("lines"), F.col("words"), size) for size in range(1, WINDOW + 1)])).alias("w"))
               .select("id", "w.line", "w.size", "w.hash"))
    first = (windows.groupBy("size", "hash").agg(F.min(F.struct("id", "line")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("size", "hash", "first"))
    # Where a repeat overlaps the first place itself, the lines of the first place stay.
    begins = F.greatest("line", F.when(F.col("id") == F.col("first.id"), F.col("first.line") + F.col("size")).otherwise(0))
    covered = (windows.join(first, ["size", "hash"]).where(F.struct("id", "line") != F.col("first"))
               .select("id", begins.alias("begin"), (F.col("line") + F.col("size")).alias("end")).where("begin < end")
               .groupBy("id").agg(F.array_distinct(F.flatten(F.collect_set(
                   F.sequence("begin", F.col("end") - 1)))).alias("covered")))
    rows = packed(docs, id=key, text=text_col).join(covered, "id", "left").select(
        "*", F.when(F.col("covered").isNotNull(), F.split("text", "\n")).alias("lines"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "covered")
    left = F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")
    return unpacked(rows, docs.columns, **{
        text_col: F.when(F.col("covered").isNull(), F.col("text")).otherwise(left),
        "n_removed": F.when(F.col("covered").isNull(), 0).otherwise(F.size("covered")).cast("long")})

"""Landing-zone formats: headered CSV, JSON Lines, and market-partitioned Parquet.

All writers run on the executors (no collect); each batch appends its own files,
so a re-run of a failed task never duplicates rows of a finished one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunegraph.plans.store import clustered_for_write
from tunegraph.schemas import LANDED_TEXT_SCHEMA, RAW_TEXT_COLUMNS

# CSV dialect of the landing zone: a header line, fields quoted when needed, an embedded
# double quote written twice, and no trimming of leading or trailing spaces.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "multiLine": "true",  # quoted text may hold line breaks
}
# Such a file can't be split for reading, so a task that writes many rows writes several files.
ROWS_PER_FILE = 200_000


def write_landed_csv(rows: DataFrame, path: str, mode: str = "error", compression: str = "none") -> None:
    """Write the text columns and ``index`` of collected rows as headered CSV files of at most ``ROWS_PER_FILE`` rows.

    Rows of one artist, album and track repeat most of their text. Files to be compressed hold them side by side,
    as compression finds repeats only nearby; what is made of these files in their order gets smaller too.
    """
    if compression != "none":
        rows = rows.sortWithinPartitions("artist_id", "album_id", "track_id")
    rows.select(*RAW_TEXT_COLUMNS, "index").write.mode(mode).options(
        **CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE, compression=compression).csv(path)


def read_landed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read landed CSV back as all-text rows with a declared schema.

    Quoted commas and both quote kinds survive; a null written as an empty field
    comes back as empty text.
    """
    df = spark.read.schema(LANDED_TEXT_SCHEMA).options(**CSV_OPTIONS).csv(path)
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in RAW_TEXT_COLUMNS], "index")


def convert_csv_to_json(spark: SparkSession, csv_path: str, json_path: str, compression: str = "none") -> None:
    """Landed CSV to JSON Lines: every value text, keys in code-point order, empties kept.

    One object per CSV row; non-ASCII text is written as is. Each row repeats all keys, so that ``gzip`` takes
    a small part of the space; compressed files can't be split and hold at most ``ROWS_PER_FILE`` rows.
    """
    text = read_landed_csv(spark, csv_path).withColumn("index", F.col("index").cast("string"))
    keys = sorted(text.columns)
    text.select(*keys).write.mode("error").options(
        ignoreNullFields="false", maxRecordsPerFile=ROWS_PER_FILE, compression=compression).json(json_path)


def read_json_text(spark: SparkSession, path: str, columns: list[str], arrays: bool = False) -> DataFrame:
    """JSON Lines as text columns; with ``arrays`` each file is one JSON array over several lines.

    A file with an array can't be split, so it is read by one task; prefer JSON Lines for large files.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.schema(schema).option("multiLine", arrays).json(path)


def read_json_export(spark: SparkSession, path: str) -> DataFrame:
    """Collected rows from files that each hold one JSON array, with their `place` among all rows.

    Exports carry no ingest sequence. A row's place is its file's path and its position in the array, so files must
    be named in the order in which they were collected. Spark reads a whole array in one task and in order, hence
    a running number of the task tells which of a file's rows came first.
    """
    rows = read_json_text(spark, path, RAW_TEXT_COLUMNS, arrays=True)
    return rows.withColumn("place", F.struct(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("row")))


def append_by_market(rows: DataFrame, path: str, batch_id: str) -> None:
    """Append one batch to a folder partitioned by exact country_code.

    Rows carry the id of the batch that wrote them, so every stored row can be traced
    to its batch and a summary can tell how many batches fed each market. Rows are
    grouped by market first, so a batch adds few files per market.
    """
    tagged = rows.withColumn("batch_id", F.lit(batch_id))
    clustered_for_write(tagged, "country_code").write.mode("append") \
        .partitionBy("country_code").parquet(path)


def read_by_market(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a market-partitioned folder with a declared schema (codes are never re-typed)."""
    return spark.read.schema(schema).parquet(path)


def union_batches(batches: list[DataFrame]) -> DataFrame:
    """Bag union by column name: every row of every batch once per occurrence.

    Spark checks a union's whole plan when it is made, so neighbours are joined in pairs, then pairs of pairs:
    one batch after the other would check the first one as often as there are batches.
    """
    while len(batches) > 1:
        batches = [reduce(DataFrame.unionByName, batches[i:i + 2]) for i in range(0, len(batches), 2)]
    return batches[0]

"""Stored graph: one folder per node or edge table, holding immutable versions.

Replacing a table writes a new version folder (``<store>/<name>/v<sequence>-<tag>``);
readers take the latest version that finished (has a ``_SUCCESS`` marker). Nothing
is deleted, so a reader never sees a half-replaced table and a failed write leaves
the previous version current. Old versions can be expired by the store's owner.

A table can be kept in buckets by the hash of a key. A later version may then hold only the buckets
that changed; readers take each bucket from the latest version that has it.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKETS = 32
_BUCKET = "bucket"
# Ends the name of a version that holds changed buckets only.
_CHANGES = ".changes"
# Begins the name of a folder that holds the rows of several versions.
_RUN = "run-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath)]


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def table_dir(store: str, name: str) -> str:
    return os.path.join(store, name)


def versions(spark: SparkSession, store: str, name: str) -> list[str]:
    """Finished versions of a table, oldest first."""
    base = table_dir(store, name)
    found = sorted(v for v in list_children(spark, base) if v.startswith("v"))
    return [v for v in found if path_exists(spark, os.path.join(base, v, "_SUCCESS"))]


def version_tag(version: str) -> str:
    """What a version's name says about its writer: the load or micro-batch it belongs to."""
    return version.partition("-")[2].removesuffix(_CHANGES)


def batch_tag(spark: SparkSession, batch_id: int) -> str:
    """Names one micro-batch of one stream.

    A stream restarted from its checkpoint keeps its id, so a replayed batch has the same tag. A stream
    with a fresh checkpoint counts from 0 again but has another id, so its batches are new ones.
    """
    stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "no-stream"
    return f"{stream}-{batch_id}"


def finished_tags(spark: SparkSession, store: str, name: str) -> set[str]:
    """Tags of all loads and micro-batches that finished a version of table ``name``."""
    return {version_tag(v) for v in versions(spark, store, name)}


def clustered_for_write(df: DataFrame, column: str) -> DataFrame:
    """Rows grouped by ``column`` before a write partitioned by it.

    Without it every task writes one file per value it holds (tasks x values small
    files); a plain repartition by the value would put a value holding a third of
    all rows into one task. The rebalance hint shuffles by the value and lets
    adaptive execution split oversized partitions and merge small ones.
    """
    return df.hint("rebalance", column)


def bucket_of(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def _current_buckets(spark: SparkSession, store: str, name: str, found: list[str]) -> dict[int, str]:
    """Folder of each bucket as the last of these versions left it."""
    whole = max(i for i, version in enumerate(found) if not version.endswith(_CHANGES))
    folders = {}
    for version in found[whole:]:
        path = os.path.join(table_dir(store, name), version)
        folders |= {int(child.partition("=")[2]): os.path.join(path, child)
                    for child in list_children(spark, path) if child.startswith(f"{_BUCKET}=")}
    return folders


def is_bucketed(spark: SparkSession, store: str, name: str) -> bool:
    found = versions(spark, store, name)
    return bool(found and _current_buckets(spark, store, name, found))


def read_version(spark: SparkSession, store: str, name: str, found: list[str], only: set[int] | None = None) -> DataFrame:
    """A table as the last of these versions, oldest first, left it; of a table in buckets only those in ``only`` if given."""
    folders = _current_buckets(spark, store, name, found)
    if not folders:
        return spark.read.parquet(os.path.join(table_dir(store, name), found[-1]))
    wanted = [path for bucket, path in folders.items() if only is None or bucket in only]
    some = spark.read.parquet(*(wanted or list(folders.values())[:1]))
    return some if wanted else some.limit(0)


def write_buckets(df: DataFrame, store: str, name: str, key: str, tag: str = "", changes: bool = False) -> None:
    """Write a new version of table ``name`` in buckets by ``key``; with ``changes`` other buckets stay as they are."""
    write_table(df.withColumn(_BUCKET, bucket_of(key)), store, name, (tag or uuid.uuid4().hex) + changes * _CHANGES, _BUCKET)
    if not changes and not is_bucketed(df.sparkSession, store, name):
        write_table(df, store, name, tag)  # an empty table has no bucket that could hold its columns


def write_table(df: DataFrame, store: str, name: str, tag: str = "",
                partition_by: str | None = None) -> str:
    """Write a new version of table ``name``; it becomes current once complete.

    Loads and streams share one increasing sequence, so each continues what the other stored. A run
    repeated after a failure writes a fresh folder; an unfinished one is never read, so nothing has to
    be deleted. A table has one writer at a time.
    """
    taken = [int(v[1:21]) for v in list_children(df.sparkSession, table_dir(store, name)) if v.startswith("v")]
    path = os.path.join(table_dir(store, name), f"v{max(taken, default=0) + 1:020d}-{tag or uuid.uuid4().hex}")
    if partition_by:
        df = clustered_for_write(df, partition_by)
    writer = df.write.mode("error")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return path


def _runs(spark: SparkSession, store: str, name: str) -> dict[tuple[int, int], str]:
    """Finished folders that hold several versions together: (first, behind the last) -> path."""
    base = table_dir(store, name)
    found = [c for c in list_children(spark, base) if c.startswith(_RUN) and path_exists(spark, os.path.join(base, c, "_SUCCESS"))]
    return {tuple(map(int, c.split("-")[1:3])): os.path.join(base, c) for c in found}


def appended_paths(spark: SparkSession, store: str, name: str, found: list[str] | None = None) -> list[str]:
    """Folders that together hold the rows of all versions of a table, or of the first ones given in ``found``.

    Where versions were joined into runs, the longest runs stand for them.
    """
    found = versions(spark, store, name) if found is None else found
    runs, paths, at = _runs(spark, store, name), [], 0
    while at < len(found):
        end = max((end for begin, end in runs if begin == at and end <= len(found)), default=None)
        paths.append(runs[at, end] if end else os.path.join(table_dir(store, name), found[at]))
        at = end or at + 1
    return paths


def join_versions(spark: SparkSession, store: str, name: str, schema: StructType, run: int = 16) -> None:
    """Join the last versions of a table that grows by small ones, so that readers open few folders.

    Every ``run`` versions become one folder, every ``run`` of these a larger one, and so on: each row is rewritten
    once per step, and n versions are read from at most ``run`` folders per step. Versions stay where they are, so
    a reader that has begun with them isn't disturbed, and a join that was cut off is never read.
    """
    found = versions(spark, store, name)
    length = run
    while found and len(found) % length == 0:
        first, joined = len(found) - length, _runs(spark, store, name)
        if (first, len(found)) not in joined:
            parts = appended_paths(spark, store, name)
            # Runs never reach over the beginning of a longer one, so the last parts are exactly these versions.
            parts = parts[len(appended_paths(spark, store, name, found[:first])):]
            path = os.path.join(table_dir(store, name), f"{_RUN}{first}-{len(found)}-{uuid.uuid4().hex}")
            read_appended(spark, parts, schema).write.mode("error").parquet(path)
        length *= run


def read_appended(spark: SparkSession, paths: list[str], schema: StructType) -> DataFrame:
    """Rows of these folders; folders inside them are read too."""
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*paths)


def write_sorted(df: DataFrame, order: Sequence[Column], store: str, name: str) -> str:
    """Write a new version of table ``name`` with its rows sorted; ``read_sorted`` numbers them.

    Each task of the sort writes one range of the rows and numbers them from 0, so no task sees all rows.
    """
    part = F.spark_partition_id()
    return write_table(df.orderBy(*order).withColumns({
        "_part": part, "_place": F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)}), store, name)


def read_sorted(spark: SparkSession, store: str, name: str, top: int | None = None) -> DataFrame:
    """A sorted table with each row's ``position``: 1, 2, 3 ... without gaps; only the first ``top`` rows if given.

    The ranges' sizes add up to where each range starts. With ``top``, Parquet's statistics skip what lies behind.
    """
    rows = read_table(spark, store, name)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    if top is not None:
        rows = rows.where(F.col("_place") < top)
    numbered = rows.join(F.broadcast(starts), "_part").withColumn("position", F.col("_start") + F.col("_place") + 1)
    return (numbered if top is None else numbered.where(F.col("position") <= top)).drop("_part", "_place", "_start")


def read_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    found = versions(spark, store, name)
    if not found:
        raise FileNotFoundError(f"no stored version of table {name} in {store}")
    return read_version(spark, store, name, found)

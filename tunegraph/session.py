"""Spark session settings and the shared work folder for stored tables and checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins from runtime sizes,
# coalesces small shuffle partitions and splits skewed join partitions (one market
# holds a large share of rows, hit tracks sit in playlists everywhere).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "tunegraph", master: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def pass_long_rows(spark: SparkSession) -> None:
    """From now on the session passes rows to Python a thousand at a time, not ten thousand.

    Whole texts and what is made of them are long rows; each executor core holds such a batch several times.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by the cluster for checkpoints and stored tables.

    Read from the session (``spark.checkpoint.dir`` or the SparkContext's checkpoint
    folder). Only a local-mode session without one gets a fresh folder of its own;
    a cluster session without one is an error, since a machine-local folder is not
    visible to other executors.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            sc.setCheckpointDir(found)
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="tunegraph-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-reused folder under the shared checkpoint folder for one job run."""
    base = checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
        while base.startswith("//"):
            base = base[1:]
    return os.path.join(base, "runs", f"{purpose}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a frame to a fresh folder shared by all executors and read it back.

    The result has no lineage and its true size is known to the planner. Spark deletes the
    shuffle files of a finished plan only once the JVM collects its objects, so that is asked for
    here; otherwise the disks hold the shuffles of all steps of a long job.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/stored/{purpose}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    df.sparkSession.sparkContext._jvm.System.gc()
    return df.sparkSession.read.schema(df.schema).parquet(path)

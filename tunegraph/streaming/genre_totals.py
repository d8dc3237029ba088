"""Running song count per genre over a stream of collected rows.

Each track counts once, with the genre text of its first row (earliest landed_at,
then lowest index). The tracks already counted are kept as state, so a
repeated row or a later row of a known track adds nothing; each micro-batch adds a
version with its new tracks only, and the versions of all finished batches together
are the state, so none of them may be expired. A micro-batch first
reduces itself to one row per track (partial aggregation, so a hit track's many
rows never meet in one task), drops tracks already seen, and adds the new tracks'
genres to the stored totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tunegraph.functions.genres import parse_genres_legacy
from tunegraph.operators.first_wins import first_by_key
from tunegraph.plans import store as graph_store
from tunegraph.schemas import PLAYLIST_TRACKS_SCHEMA

SEEN = "state_seen_tracks"
TOTALS = "genre_totals"
SEEN_SCHEMA = StructType([StructField("track_id", StringType())])


def count_batch(rows: DataFrame, batch_id: int, store: str) -> None:
    spark = rows.sparkSession
    tag = graph_store.batch_tag(spark, batch_id)
    finished = graph_store.finished_tags(spark, store, TOTALS)
    if tag in finished:
        return
    order = F.struct(F.col("landed_at"), F.col("index"))
    new = first_by_key(rows, ["track_id"], ["genre"], order)
    stored = graph_store.versions(spark, store, SEEN)
    counted = [v for v in stored if graph_store.version_tag(v) in finished]
    if counted == stored[:len(counted)]:
        seen = graph_store.appended_paths(spark, store, SEEN, counted)
    else:  # a batch that never finished left its tracks behind
        seen = [f"{graph_store.table_dir(store, SEEN)}/{v}" for v in counted]
    new = new.join(graph_store.read_appended(spark, seen, SEEN_SCHEMA), "track_id", "left_anti")
    if tag not in graph_store.finished_tags(spark, store, SEEN):
        graph_store.write_table(new.select("track_id"), store, SEEN, tag)
    counts = new.select(F.explode(parse_genres_legacy("genre")).alias("genre")).groupBy(
        "genre").agg(F.count(F.lit(1)).alias("total_songs"))
    if finished:
        counts = graph_store.read_table(spark, store, TOTALS).unionByName(counts).groupBy("genre").agg(
            F.sum("total_songs").alias("total_songs"))
    graph_store.write_table(counts, store, TOTALS, tag)
    if len(counted) == len(stored):
        graph_store.join_versions(spark, store, SEEN, SEEN_SCHEMA)


def run_genre_totals(spark: SparkSession, landing_dir: str, store: str, checkpoint: str,
                     files_per_batch: int = 1) -> DataFrame:
    """Consume all landed row files; return (genre, total_songs) after the last batch."""
    stream = (
        spark.readStream.schema(PLAYLIST_TRACKS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
    query = (
        stream.writeStream
        .foreachBatch(lambda df, batch_id: count_batch(df, batch_id, store))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return graph_store.read_table(spark, store, TOTALS)

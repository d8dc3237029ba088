"""Continuous ingest of landed playlist pages into typed playlist-track rows.

Pages arrive as a file stream. A micro-batch reads its own pages only, however much was ingested before.
It adds their rows to the store, and then one short line per page: when it was fetched, and its slowest track.

What depends on other pages is settled on reading, from these lines: which fetch of a page is the latest,
and the slowest track of the whole market playlist, to which tempo is relative. Rows of a batch count only
once its lines are stored, so a batch that failed half way is not seen, and one that is repeated adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunegraph.operators import ingest
from tunegraph.operators.cleaning import relative_tempo
from tunegraph.plans import store as graph_store
from tunegraph.schemas import PLAYLIST_PAGES_SCHEMA

FETCHES = "page_fetches"
ROWS = "page_rows"
_PAGE = ["country_code", "playlist_id", "page"]
_FETCHES_SCHEMA = StructType([PLAYLIST_PAGES_SCHEMA[c] for c in (*_PAGE, "fetched_at")]).add("min_tempo", "double").add("batch", "string")


def _rows_schema(spark: SparkSession, features: DataFrame, countries: DataFrame) -> StructType:
    no_pages = spark.createDataFrame([], PLAYLIST_PAGES_SCHEMA)
    return ingest.page_rows(no_pages, features, countries).schema.add("batch", "string")


def _stored(spark: SparkSession, store: str, name: str, schema: StructType) -> DataFrame:
    return graph_store.read_appended(spark, graph_store.appended_paths(spark, store, name), schema)


def _fetches(pages: DataFrame, rows: DataFrame) -> DataFrame:
    """(country_code, playlist_id, page, fetched_at, min_tempo) of each page; pages without rows have no tempo."""
    return (pages.select(*_PAGE, "fetched_at", F.lit(None).cast("double").alias("tempo"))
            .unionByName(rows.select(*_PAGE, "tempo"), allowMissingColumns=True)
            .groupBy(*_PAGE).agg(F.max("fetched_at").alias("fetched_at"), F.min("tempo").alias("min_tempo"))
            .where(F.col("fetched_at").isNotNull()))


def ingest_batch(pages: DataFrame, batch_id: int, features: DataFrame, countries: DataFrame,
                 store: str) -> None:
    spark = pages.sparkSession
    tag = graph_store.batch_tag(spark, batch_id)
    if tag in graph_store.finished_tags(spark, store, FETCHES):
        return
    schema = _rows_schema(spark, features, countries)
    written = [v for v in graph_store.versions(spark, store, ROWS) if graph_store.version_tag(v) == tag]
    if written:
        path = f"{graph_store.table_dir(store, ROWS)}/{written[0]}"
    else:
        rows = ingest.page_rows(pages, features, countries)
        # The folders are named by a copy of the market, so that the files keep the column itself.
        path = graph_store.write_table(rows.withColumns({"batch": F.lit(tag), "market": F.col("country_code")}),
                                       store, ROWS, tag, partition_by="market")
    fetches = _fetches(pages, graph_store.read_appended(spark, [path], schema))
    graph_store.write_table(fetches.withColumn("batch", F.lit(tag)), store, FETCHES, tag)
    graph_store.join_versions(spark, store, ROWS, schema)
    graph_store.join_versions(spark, store, FETCHES, _FETCHES_SCHEMA)


def current_rows(spark: SparkSession, features: DataFrame, countries: DataFrame, store: str) -> DataFrame:
    """Rows of all pages ingested so far (columns as the batch ingest)."""
    latest = F.max_by(F.struct("batch", "min_tempo"), F.struct("fetched_at", "batch"))
    pages = (_stored(spark, store, FETCHES, _FETCHES_SCHEMA).groupBy(*_PAGE).agg(latest.alias("latest"))
             .select("country_code", "playlist_id", F.struct("page", "latest.batch").alias("fetch"),
                     F.min("latest.min_tempo").over(Window.partitionBy("country_code", "playlist_id")).alias("min_tempo"))
             .where(F.col("min_tempo").isNotNull()))
    rows = _stored(spark, store, ROWS, _rows_schema(spark, features, countries)).withColumn("fetch", F.struct("page", "batch"))
    return (rows.join(pages, ["country_code", "playlist_id", "fetch"])
            .withColumn("norm_tempo", relative_tempo(F.col("tempo"), F.col("min_tempo"))).select(*ingest.FLAT_ROW_COLUMNS))


def run_page_ingest(spark: SparkSession, landing_dir: str, features: DataFrame, countries: DataFrame,
                    store: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Consume all landed page files; return the current rows (columns as the batch ingest)."""
    stream = (
        spark.readStream.schema(PLAYLIST_PAGES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
    query = (
        stream.writeStream
        .foreachBatch(lambda df, batch_id: ingest_batch(df, batch_id, features, countries, store))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_rows(spark, features, countries, store)

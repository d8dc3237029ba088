"""Readers of the landed Parquet tables (one folder holds one table per name)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def playlist_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "playlist_tracks")


def playlist_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "playlist_pages")


def playlist_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "playlist_fetches")


def audio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "audio_features")


def featured_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "featured_playlists")


def country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "country_codes")

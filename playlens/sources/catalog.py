"""Track catalog tables: metadata (the item universe), social tags and audio features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_track_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per catalog track: track_id, title, song_id, release, artist_id, artist_name, ..."""
    return spark.read.parquet(_path(data_dir, "track_meta"))


def read_track_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Social tags: (track_id, tag, score), many rows per track."""
    return spark.read.parquet(_path(data_dir, "track_tags"))


def read_track_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audio features, one row per track: tempo, loudness, ..., timbre_mean array<float>."""
    return spark.read.parquet(_path(data_dir, "track_features"))

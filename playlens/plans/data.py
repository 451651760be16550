"""One data folder seen through the shared label tables.

``PlayData`` reads the play splits and the catalog of a folder, fits the user and track label
tables once (checkpointed, so every later use reads the same labels), and hands out labeled
splits. The jobs and named queries in this package start from it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators import indexing
from playlens.sources import catalog, plays
from playlens.sources.plays import SPLITS


class PlayData:
    """Tables of one data folder, and the label tables fitted on it."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, split: str, *, with_position: bool = False) -> DataFrame:
        """A play split as stored (validated schema): user_id, count, track_id [, position]."""
        return plays.read_split(self.spark, self.data_dir, split, with_position=with_position)

    @cached_property
    def train(self) -> DataFrame:
        return self.raw("train")

    @cached_property
    def validation(self) -> DataFrame:
        return self.raw("validation")

    @cached_property
    def test(self) -> DataFrame:
        return self.raw("test")

    def splits(self) -> dict[str, DataFrame]:
        return {"train": self.train, "validation": self.validation, "test": self.test}

    @cached_property
    def track_meta(self) -> DataFrame:
        return catalog.read_track_meta(self.spark, self.data_dir)

    @cached_property
    def track_tags(self) -> DataFrame:
        return catalog.read_track_tags(self.spark, self.data_dir)

    @cached_property
    def track_features(self) -> DataFrame:
        return catalog.read_track_features(self.spark, self.data_dir)

    @cached_property
    def user_labels(self) -> DataFrame:
        """(user_id, rows, user_label) fitted on all train rows."""
        return indexing.user_labels(self.train)

    @cached_property
    def track_labels(self) -> DataFrame:
        """(track_id, track_label) fitted on the catalog."""
        return indexing.track_labels(self.track_meta)

    @cached_property
    def labeled(self) -> DataFrame:
        """(split, user_label, track_label, count bigint) for all splits."""
        return indexing.labeled_plays(self.splits(), self.user_labels, self.track_labels)

    def labeled_split(self, split: str) -> DataFrame:
        if split not in SPLITS:
            raise ValueError(f"unknown split {split!r}")
        return self.labeled.filter(F.col("split") == F.lit(split)).drop("split")

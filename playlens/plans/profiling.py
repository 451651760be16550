"""Data-check jobs over a data folder: loading, quarantine, split sizes, overlaps, tails.

Each function takes (spark, data_dir) plus optional parameters and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from playlens.operators import profile, subset
from playlens.plans.data import PlayData
from playlens.session import work_path
from playlens.sources import load_plays as _load_plays
from playlens.sources import read_table, write_table

DEFAULT_THRESHOLDS = (1, 2, 5)
DEFAULT_TAIL_SIZES = (1_000, 10_000, 100_000, 6_000_000)


def load_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """All play rows tagged by split: (split, user_id, track_id, count bigint)."""
    return _load_plays(spark, data_dir)


def quarantine_bad_plays(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Rows unusable for training or evaluation, with the first failing check, written aside.

    The quarantine table is written to ``output`` (default: a new folder below the session's
    checkpoint folder) and returned as read back from there.
    """
    data = PlayData(spark, data_dir)
    bad = profile.quarantine_plays(data.splits(), data.track_meta)
    path = output or work_path(spark, "quarantine")
    write_table(bad, path)
    return read_table(spark, path)


def split_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """(split, rows, users, tracks) per split."""
    return profile.split_profile(PlayData(spark, data_dir).splits())


def profile_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """(split, rows, rows_count_gt_1, users, users_in_train) per split."""
    data = PlayData(spark, data_dir)
    return profile.profile_splits(data.train, data.validation, data.test)


def count_threshold_profile(spark: SparkSession, data_dir: str,
                            thresholds: Sequence[int] = DEFAULT_THRESHOLDS) -> DataFrame:
    """(t, train_rows, train_users, validation_users, test_users) per threshold t."""
    data = PlayData(spark, data_dir)
    return profile.count_threshold_profile(data.train, data.validation, data.test, thresholds)


def tail_coverage(spark: SparkSession, data_dir: str, sizes: Sequence[int] = DEFAULT_TAIL_SIZES) -> DataFrame:
    """How many evaluation listeners the last-N train rows keep, for each N."""
    data = PlayData(spark, data_dir)
    return subset.tail_coverage(data.raw("train", with_position=True), data.validation, data.test, sizes)

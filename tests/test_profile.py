"""Data checks: split sizes, overlaps, thresholds, quarantine, schema validation."""

from __future__ import annotations

import os
import tempfile

import pytest

from playlens.operators import profile
from playlens.plans import profiling
from playlens.sources import read_plays
from playlens.sources.plays import LOAD_PLAYS_SQL
from tests.conftest import assert_same_rows, duck_for


def test_profiles_match_sql(spark, mid_dir):
    con = duck_for(mid_dir)
    assert_same_rows(profiling.load_plays(spark, mid_dir), con, LOAD_PLAYS_SQL)
    assert_same_rows(profiling.split_profile(spark, mid_dir), con, profile.SPLIT_PROFILE_SQL)
    assert_same_rows(profiling.profile_splits(spark, mid_dir), con, profile.PROFILE_SPLITS_SQL)
    assert_same_rows(profiling.count_threshold_profile(spark, mid_dir, [0, 1, 2, 5]), con,
                     profile.COUNT_THRESHOLD_PROFILE_SQL.replace("{thresholds}", "[0, 1, 2, 5]"))


def test_quarantine_matches_sql_and_partitions_rows(spark, data_root):
    odd = f"{data_root}/odd"
    con = duck_for(odd)
    bad = profiling.quarantine_bad_plays(spark, odd)
    assert_same_rows(bad, con, profile.QUARANTINE_SQL)
    stored = con.sql("SELECT (SELECT COUNT(*) FROM plays_train) + (SELECT COUNT(*) FROM plays_validation)"
                     " + (SELECT COUNT(*) FROM plays_test)").fetchall()[0][0]
    passing = con.sql(profile.QUARANTINE_SQL.replace("WHERE reason IS NOT NULL", "WHERE reason IS NULL")
                      .replace("SELECT split, user_id, track_id, count, reason FROM r", "SELECT COUNT(*) FROM r")
                      ).fetchall()[0][0]
    assert bad.count() + passing == stored


def test_unreadable_play_table_is_rejected_with_its_name(spark):
    folder = tempfile.mkdtemp(prefix="bad-plays-")
    path = os.path.join(folder, "plays_train.parquet")
    spark.createDataFrame([("u", 1.5, "t")], "user_id string, count double, track_id string") \
        .write.parquet(path)
    with pytest.raises(ValueError, match="plays_train.parquet"):
        read_plays(spark, path)


def test_missing_position_column_loads_the_same(spark):
    folder = tempfile.mkdtemp(prefix="plays-")
    path = os.path.join(folder, "plays_test.parquet")
    spark.createDataFrame([("u", 3, "t")], "user_id string, count int, track_id string").write.parquet(path)
    assert [tuple(r) for r in read_plays(spark, path).collect()] == [("u", 3, "t")]

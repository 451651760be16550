"""The stored run: later plays change nothing, interrupted parts are made again, and stored truth is not shuffled."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from playlens.operators import ranking
from playlens.plans import modeling, tuning
from playlens.sources import read_bucketed, write_bucketed

POINTS = [(4, 0.1, 0.01), (6, 0.4, 0.1)]


def folder(parent: str, prefix: str) -> str:
    return next(os.path.join(parent, name) for name in os.listdir(parent) if name.startswith(prefix))


def test_stored_truth_is_grouped_and_joined_in_place(spark, tmp_path):
    rows = spark.range(1000).select((F.col("id") % 70).cast("int").alias("user_label"), F.col("id").cast("int").alias("track_label"))
    write_bucketed(rows, str(tmp_path / "it's here"), "user_label", 8)
    with pytest.raises(FileExistsError):
        write_bucketed(rows, str(tmp_path / "it's here"), "user_label", 8)
    stored = read_bucketed(spark, str(tmp_path / "it's here"), "user_label", 8)
    assert sorted(stored.collect()) == sorted(rows.collect())
    plan = ranking.truth_sizes(stored)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = ranking.scored_users(ranking.truth_sizes(stored), rows)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Exchange hashpartitioning") == 1  # only the other side
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("bucketed")]


def test_interrupted_first_point_is_fitted_again(spark, small_dir, tmp_path):
    inputs = tuning.tuning_inputs(modeling.PlayData(spark, small_dir).labeled)
    progress = tuning.progress_path(str(tmp_path), inputs, "map_value", 20, tuning.ITERATIONS, tuning.SEED)
    os.makedirs(f"{tuning.point_path(progress, *POINTS[0])}/_temporary/0")
    assert tuning.run_grid(spark, POINTS[:1], inputs, output=str(tmp_path), k=20, save_best=False).count() == 1
    inputs.release()


def test_a_tuned_model_needs_its_labels(spark, small_dir):
    with pytest.raises(ValueError, match="labeled splits"):
        tuning.evaluate_test_top500(spark, small_dir, tuned="somewhere")

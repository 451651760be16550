"""Grid bookkeeping: best-point rules, shard merging, restart, and the failure when nothing scores."""

from __future__ import annotations

import math
import tempfile

import pytest

from playlens.operators import factors
from playlens.plans import evaluation, tuning
from playlens.plans.data import PlayData
from playlens.plans.labeling import DEFAULT_TAIL_ROWS, prepare_indexed_splits
from playlens.sources import read_table


def test_mark_best_first_of_equals_wins():
    rows = [{"m": 0.2}, {"m": 0.5}, {"m": 0.5}, {"m": float("nan")}]
    assert [r["is_best"] for r in tuning.mark_best(rows, "m", higher_is_better=True)] == [False, True, False, False]
    rmse = [{"m": 3.0}, {"m": float("nan")}, {"m": 2.0}, {"m": 2.0}]
    assert [r["is_best"] for r in tuning.mark_best(rmse, "m", higher_is_better=False)] == [False, False, True, False]


def test_mark_best_fails_without_a_score():
    with pytest.raises(tuning.GridError):
        tuning.mark_best([{"m": 0.0}, {"m": float("nan")}], "m", higher_is_better=True)


def test_merge_shards_later_shard_wins_and_grid_order_breaks_ties(spark):
    schema = "rank int, alpha double, reg_param double, map_value double"
    one = spark.createDataFrame([(10, 0.1, 0.0, 0.3), (20, 0.1, 0.0, 0.1)], schema)
    two = spark.createDataFrame([(20, 0.1, 0.0, 0.3), (40, 0.1, 0.0, float("nan"))], schema)
    merged = {(r["rank"]): r for r in tuning.merge_shard_tables(
        [one, two], [(10, 0.1, 0.0), (20, 0.1, 0.0), (40, 0.1, 0.0)]).collect()}
    assert merged[20]["map_value"] == pytest.approx(0.3)
    assert merged[10]["is_best"] and not merged[20]["is_best"] and not merged[40]["is_best"]
    assert math.isnan(merged[40]["map_value"])


def test_fits_use_as_few_blocks_as_hold_the_ratings():
    assert tuning.fits_at_once(6_000_000, 12) == (12, 1)
    assert tuning.fits_at_once(64_000_000, 12) == (1, 12)
    assert tuning.fits_at_once(6_000_000, 12, parallelism=1) == (1, 12)
    assert tuning.fits_at_once(400_000_000, 12, parallelism=4) == (4, 40)


def test_grid_fits_side_by_side_with_few_blocks_and_the_longest_first(spark, small_dir, monkeypatch):
    inputs = tuning.tuning_inputs(PlayData(spark, small_dir).labeled.select("split", "user_label", "track_label", "count"))
    fitted, fit = [], factors.fit_als
    monkeypatch.setattr(factors, "fit_als", lambda *a, **o: fitted.append((o["rank"], o["blocks"])) or fit(*a, **o))
    monkeypatch.setattr(tuning, "default_parallelism", lambda _: 2)
    try:
        table = tuning.run_grid(spark, [(2, 0.1, 0.01), (3, 0.4, 0.01), (4, 0.4, 0.01)], inputs, metric="rmse",
                                output=tempfile.mkdtemp(prefix="grid-") + "/g", parallelism=None, save_best=False)
        assert [r["rank"] for r in table.collect()] == [2, 3, 4]
    finally:
        inputs.release()
    assert {blocks for _, blocks in fitted} == {1} and fitted[-1][0] == 2


def test_grid_restart_skips_finished_points(spark, small_dir, monkeypatch):
    data = PlayData(spark, small_dir)
    labeled = data.labeled.select("split", "user_label", "track_label", "count")
    inputs = tuning.tuning_inputs(labeled)
    out = tempfile.mkdtemp(prefix="grid-") + "/g"
    points = [(2, 0.1, 0.01), (3, 0.4, 0.0)]
    try:
        first = tuning.run_grid(spark, points[:1], inputs, output=out, k=20, save_best=False)
        assert first.count() == 1
        fitted, fit = [], factors.fit_als
        monkeypatch.setattr(factors, "fit_als", lambda *a, **o: fitted.append(o["rank"]) or fit(*a, **o))
        # The finished point has moved to another place in the list.
        again = tuning.run_grid(spark, points[::-1], inputs, output=out, k=20, save_best=False)
        assert fitted == [3]
        again = tuning.run_grid(spark, points, inputs, output=out, k=20)
        assert len(fitted) == 2  # only the best point again, to save its model
        tuning.run_grid(spark, points[:1], inputs, output=out, k=10, save_best=False)
        assert fitted[2:] == [2]  # another k is another result
        again = tuning.run_grid(spark, points, inputs, output=out, k=20)
        assert again.count() == 2
        assert sum(r["is_best"] for r in again.collect()) == 1
        assert read_table(spark, f"{out}/best_model/itemFactors").count() > 0
    finally:
        inputs.release()


def test_popularity_grid_marks_one_best(spark, mid_dir):
    rows = evaluation.grid_best(spark, mid_dir).collect()
    assert [r["k"] for r in sorted(rows, key=lambda r: r["run_no"])] == [10, 50, 100]
    assert sum(r["is_best"] for r in rows) == 1


def test_baseline_fits_on_every_train_row(spark, small_dir, monkeypatch):
    """A short tail limits the tuning jobs, not the baseline, which is defined on the whole train split."""
    fitted, fit = [], tuning._fit_point
    monkeypatch.setattr(tuning, "_fit_point", lambda inputs, *a: fitted.append(inputs.train.count()) or fit(inputs, *a))
    monkeypatch.setattr(tuning, "prepare_indexed_splits", lambda spark, data_dir, n: prepare_indexed_splits(
        spark, data_dir, 100 if n == DEFAULT_TAIL_ROWS else n))
    tuning.als_baseline_map(spark, small_dir, k=5)
    assert fitted == [factors.als_input(PlayData(spark, small_dir).labeled_split("train")).count()]
    assert tuning.indexed_splits(spark, small_dir).filter("split = 'train'").count() <= 100


def test_saved_model_keeps_its_labels(spark, small_dir, tmp_path):
    """The labels stored with a model decide, so the score does not depend on later train rows."""
    labeled, model = str(tmp_path / "labeled"), str(tmp_path / "model")
    prepare_indexed_splits(spark, small_dir, output=labeled)
    inputs = tuning.tuning_inputs(tuning.indexed_splits(spark, small_dir, labeled))
    factors.save_model(tuning._fit_point(inputs, (5, 0.1, 0.01)), model)
    first = tuning.evaluate_saved_model(spark, small_dir, 5, model, labeled).first()
    assert first == tuning.evaluate_saved_model(spark, "no such folder", 5, model, labeled).first()
    assert 0 <= first["map_value"] <= 1 and first["users"] > 0
    with pytest.raises(ValueError):
        tuning.evaluate_saved_model(spark, small_dir, 5, model)


def test_labeled_splits_are_written_whole_or_not_at_all(spark, small_dir, tmp_path):
    (tmp_path / "test").mkdir()
    with pytest.raises(FileExistsError):
        prepare_indexed_splits(spark, small_dir, output=str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["test"]

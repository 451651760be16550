"""What the fitted-model queries promise about their rows, whatever the fit: which rows there are, where
their values come from, and which relations hold between them."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlens.operators import explore, subset, topk
from playlens.plans import exploration, labeling, modeling, tuning
from playlens.sources import SPLITS

TAGS = [("TR0", "rock"), ("TR0", "rock"), ("TR0", None), ("TR1", "Rock"), ("TR1", "jazz"), ("TR9", "rock"), ("7", "odd")]


@pytest.fixture(scope="module")
def fitted(spark, small_dir):
    return modeling.fit_default(spark, small_dir)


@pytest.fixture
def one_fit(fitted, monkeypatch):
    """Let the queries use one fitted model, so that their rows can be compared with it."""
    for module in (modeling, exploration):
        monkeypatch.setattr(module, "fit_default", lambda *_, **__: fitted)
    return fitted


@pytest.fixture
def factor_rows(spark):
    """Factor rows of two named tracks, one that has no name, and one without a vector."""
    return spark.createDataFrame([(0, [1.5, -2.0]), (1, [0.0, 3.0]), (7, [1.0, 1.0]), (2, None)], "id int, features array<float>")


@pytest.fixture
def track_names(spark):
    return spark.createDataFrame([("TR0", 0), ("TR1", 1), ("TR2", 2)], "track_id string, track_label int")


def test_random_subset_takes_rows_of_the_splits_and_labels_each_sample(spark, small_dir):
    fractions = {"train": 0.3, "validation": 0.5, "test": 0.4}
    rows = labeling.random_subset_job(spark, small_dir, fractions, seed=5).collect()
    for split in SPLITS:
        source = Counter(map(tuple, modeling.PlayData(spark, small_dir).raw(split).select("user_id", "count", "track_id").collect()))
        own = [r for r in rows if r.split == split]
        assert not Counter((r.user_id, r["count"], r.track_id) for r in own) - source
        # The few rows with a null id are dropped after sampling.
        usable = sum(n for (user, _, track), n in source.items() if user is not None and track is not None)
        assert abs(len(own) - fractions[split] * usable) <= 4 * math.sqrt(usable * fractions[split] * (1 - fractions[split])) + 1
    sample = [r for r in rows if r.split == "train"]
    assert len({(r.user_id, r.user_label) for r in sample}) == len({r.user_id for r in sample}) == len({r.user_label for r in sample})


def test_bernoulli_sample_is_repeatable_and_keeps_its_share(spark):
    rows = spark.range(20_000, numPartitions=4)
    first = {r.id for r in subset.bernoulli_sample(rows, 0.2, 3).collect()}
    assert first == {r.id for r in subset.bernoulli_sample(rows, 0.2, 3).collect()} != {
        r.id for r in subset.bernoulli_sample(rows, 0.2, 4).collect()}
    assert abs(len(first) - 4000) <= 4 * math.sqrt(20_000 * 0.2 * 0.8)
    assert subset.bernoulli_sample(rows, 0.0, 1).count() == 0 and subset.bernoulli_sample(rows, 1.0, 1).count() == 20_000


def test_flattened_lists(spark):
    lists = spark.createDataFrame([(1, [(5, 2.0), (3, 1.0)]), (2, []), (3, None), (4, [(3, 0.5)])],
                                  "user int, recommendations array<struct<item:int,score:double>>")
    assert sorted(map(tuple, topk.flatten_lists(lists).collect())) == [(1, 1, 5, 2.0), (1, 2, 3, 1.0), (4, 1, 3, 0.5)]


def test_flat_recommendations_hold_every_list(spark, small_dir, one_fit):
    flat = modeling.recommend_flat(spark, small_dir, 4).collect()
    lists = {r.user: r.recommendations for r in modeling.dot_top_k(spark, small_dir, 4).collect()}
    assert len(flat) == sum(map(len, lists.values())) > 0
    assert all((r.item, r.score) == tuple(lists[r.user][r.rank - 1]) for r in flat)


def test_factor_columns_have_a_row_per_dimension(spark, small_dir, one_fit, factor_rows):
    rows = sorted(map(tuple, explore.factor_columns(factor_rows).collect()))
    assert rows == [(0, 0, 1.5), (0, 1, -2.0), (1, 0, 0.0), (1, 1, 3.0), (7, 0, 1.0), (7, 1, 1.0)]
    stored = {(r.id, r.dim): r.value for r in modeling.factor_columns(spark, small_dir).collect()}
    assert stored == {(r.id, i): x for r in one_fit.item_factors.collect() for i, x in enumerate(r.features)}


def test_exported_factors_carry_the_catalog_names(spark, small_dir, one_fit):
    rows = {r.track_id: r for r in modeling.export_item_factors(spark, small_dir).collect()}
    labels = {r.track_label: r.track_id for r in one_fit.data.track_labels.collect()}
    meta = {r.track_id: r for r in one_fit.data.track_meta.collect()}
    expected = {labels[r.id]: r.features for r in one_fit.item_factors.collect()}
    assert {track: r.features for track, r in rows.items()} == expected
    assert all((r.title, r.artist_name) == (meta[track].title, meta[track].artist_name) for track, r in rows.items())


def test_approximate_lists_reach_the_recall_target_with_exact_scores(spark, small_dir, one_fit):
    users = {r.id: np.array(r.features, float) for r in one_fit.user_factors.collect()}
    items = {r.id: np.array(r.features, float) for r in one_fit.item_factors.collect()}
    wanted = {r.user_label for r in one_fit.data.labeled_split("validation").collect()} & set(users)
    lists = {r.user: r.recommendations for r in modeling.approx_top_k(spark, small_dir, 5, 0.9).collect()}
    assert set(lists) == wanted
    shares = []
    for user, own in lists.items():
        assert len({e.item for e in own}) == len(own) <= 5
        assert [e.score for e in own] == pytest.approx([users[user] @ items[e.item] for e in own], rel=1e-6)
        assert [e.score for e in own] == sorted((e.score for e in own), reverse=True)
        last = sorted((users[user] @ v for v in items.values()), reverse=True)[4]
        shares.append(sum(e.score >= last - 1e-9 for e in own) / 5)
    assert np.mean(shares) >= 0.9


def test_tags_of_factors(factor_rows, track_names, spark):
    tags = spark.createDataFrame(TAGS, "track_id string, tag string")
    found = Counter((r.id, r.track_id, r.tag, tuple(r.features)) for r in explore.factor_tags(factor_rows, track_names, tags).collect())
    # Track label 7 has no name, so it is looked up as the text '7'.
    assert found == {(0, "TR0", "rock", (1.5, -2.0)): 2, (1, "TR1", "Rock", (0.0, 3.0)): 1, (1, "TR1", "jazz", (0.0, 3.0)): 1,
                     (7, "7", "odd", (1.0, 1.0)): 1}


def test_top_tags_filter_the_tags_of_factors(spark, small_dir, one_fit):
    top = {r.tag for r in exploration.top_tags(spark, small_dir, 3).collect()}
    every, kept = (Counter((r.id, r.track_id, r.tag) for r in rows.collect()) for rows in (
        exploration.factor_tags(spark, small_dir), exploration.factors_top_tags(spark, small_dir, 3)))
    assert kept == {key: n for key, n in every.items() if key[2] in top} and kept


def test_user_map_lies_on_the_main_axes(spark, small_dir, one_fit):
    rows = {r.id: r for r in exploration.users_pca_map(spark, small_dir).collect()}
    labels = {r.user_label: r for r in one_fit.data.user_labels.collect()}
    factors_ = {r.id: np.array(r.features, float) for r in one_fit.user_factors.collect()}
    assert set(rows) == set(factors_)
    assert all((r.user_id, r.rows) == (labels[i].user_id, labels[i].rows) for i, r in rows.items())
    centred = np.stack([*factors_.values()]) - np.mean([*factors_.values()], axis=0)
    axes = np.linalg.svd(centred, full_matrices=False)[2][:2]
    for axis, name in zip(axes, "xy"):
        found, wanted = np.array([rows[i][name] for i in factors_]), centred @ axis
        found = found - found.mean()
        assert min(np.abs(found - wanted).max(), np.abs(found + wanted).max()) < 1e-5


def test_early_training_job_has_every_track_once(spark, small_dir, tmp_path):
    labeled = str(tmp_path / "labeled")
    labeling.prepare_indexed_splits(spark, small_dir, output=labeled)
    rows = tuning.train_als_single(spark, small_dir, labeled_dir=labeled, output=str(tmp_path / "model")).collect()
    tracks = {int(r.track_label) for r in spark.read.parquet(f"{labeled}/train").filter("count is not null").collect()}
    assert sorted(r.id for r in rows) == sorted(tracks)
    assert all(len(r.features) == 5 and np.isfinite(r.features).all() for r in rows)


def test_rmse_grid_takes_the_lowest_error(spark, small_dir):
    points = [(2, 0.25, 0.01), (3, 1.0, 0.5)]
    rows = {(r["rank"], r.alpha, r.reg_param): r for r in tuning.tune_als_rmse_grid(spark, small_dir, points).collect()}
    assert set(rows) == set(points) and all(r.rmse >= 0 for r in rows.values())
    assert [r.rmse for r in rows.values() if r.is_best] == [min(r.rmse for r in rows.values())]


def test_count_transforms_use_the_rows_and_strengths_they_name(spark, small_dir, monkeypatch):
    seen, fit = [], tuning._fit_point
    monkeypatch.setattr(tuning, "_fit_point", lambda inputs, *a, **o: seen.append(inputs.train.agg(
        F.sum("rating"), F.count("*")).first()) or fit(inputs, *a, **o))
    rows = {r.variant: r for r in tuning.compare_count_transforms(spark, small_dir, 2, k=10).collect()}
    counts = [r["count"] for r in modeling.PlayData(spark, small_dir).labeled_split("train").collect() if r["count"] is not None]
    expected = {"raw": counts, "log": [math.log(c + 1) for c in counts], "drop_gt_2": [c for c in counts if c > 2]}
    for (name, strengths), (total, number) in zip(expected.items(), seen):
        assert rows[name].train_rows == number == len(strengths) and total == pytest.approx(sum(strengths), rel=1e-5)
        assert 0 <= rows[name].map_value <= 1 and rows[name].users > 0


def test_log_count_job_fits_on_log_counts(spark, small_dir, monkeypatch):
    seen, fit = [], tuning.factors.fit_als
    monkeypatch.setattr(tuning.factors, "fit_als", lambda triples, **o: seen.append(triples.agg(F.sum("rating")).first()[0]) or fit(triples, **o))
    row = tuning.tune_als_log_counts(spark, small_dir).first()
    counts = [r["count"] for r in modeling.PlayData(spark, small_dir).labeled_split("train").collect() if r["count"] is not None]
    assert seen[0] == pytest.approx(sum(math.log(c + 1) for c in counts), rel=1e-5)
    assert (row["rank"], row.alpha, row.reg_param, row.is_best) == (10, 0.1, 0.01, True) and 0 < row.map_value <= 1

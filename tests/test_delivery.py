"""Delivered recommendation lists against brute force over the saved model."""

from __future__ import annotations

import numpy as np

from playlens.plans import modeling
from playlens.session import work_path


def test_delivered_lists_equal_brute_force_and_need_only_the_saved_folder(spark, small_dir):
    saved, k = work_path(spark, "saved"), 7
    fitted = modeling.fit_default(spark, small_dir)
    modeling.save_with_labels(fitted, saved)
    rows = modeling.deliver_recommendations(spark, "no such folder", k, saved).collect()
    users = {r["user_label"]: r["user_id"] for r in fitted.data.user_labels.collect()}
    tracks = {r["track_label"]: r["track_id"] for r in fitted.data.track_labels.collect()}
    items = sorted((r["id"], r["features"]) for r in fitted.item_factors.collect())
    vectors = np.array([features for _, features in items], float)
    expected = {}
    for user in fitted.user_factors.collect():
        scores = vectors @ np.array(user["features"], float)
        for position, at in enumerate(np.argsort(-scores, kind="stable")[:k], 1):
            expected[users[user["id"]], position] = tracks[items[at][0]], scores[at]
    assert len(rows) == len(expected)
    for row in rows:
        track, score = expected[row["user_id"], row["position"]]
        assert abs(row["rating"] - score) <= 1e-6
        # Scores that differ only by rounding may change places.
        assert row["track_id"] == track or any(
            abs(expected[row["user_id"], p][1] - score) < 1e-9 for p in range(1, k + 1) if p != row["position"])

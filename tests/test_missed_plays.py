"""Found and missed plays by band, against lists made one by one."""

from __future__ import annotations

import numpy as np
import pytest

from playlens.operators import missed
from playlens.plans import modeling


@pytest.mark.parametrize("users_per_block", [10, 4096])
def test_counts_by_band_equal_plain_lists(spark, users_per_block):
    rng = np.random.default_rng(9)
    users, items = ({i: rng.normal(size=3) for i in range(n)} for n in (60, 130))
    train = {(u, int(i)) for u in users for i in rng.zipf(1.3, 1 + u) if i < 120}
    truth = {(u, int(i)) for u in range(10, 70) for i in rng.integers(0, 140, 6)}  # some without factors
    frames = [spark.createDataFrame([(i, v.tolist()) for i, v in side.items()], "id int, features array<double>") for side in (users, items)]
    pairs = [spark.createDataFrame(sorted(p), "user int, item int") for p in (train, truth)]
    catalog = spark.createDataFrame([(i,) for i in range(140)], "id int")
    found = {(r.user_band, r.track_band): r for r in missed.missed_plays(
        *frames, *pairs, catalog, 20, users_per_block=users_per_block).collect()}
    user_band, item_band = ({i: len(str(n)) if (n := sum(p[side] == i for p in train)) else 0 for i in ids}
                            for side, ids in enumerate((users, range(140))))
    expected = {}
    for u in {u for u, _ in truth} & set(users):
        scores = np.stack([*items.values()]) @ users[u]
        listed = {int(i) for i in np.argsort(-scores)[:20]}
        for i in range(140):
            counts = expected.setdefault((user_band[u], item_band[i]), [0, 0, 0])
            counts[0] += (u, i) in truth
            counts[1] += i in listed
            counts[2] += (u, i) in truth and i in listed
    assert {key: [r.truth_pairs, r.rec_pairs, r.found_pairs] for key, r in found.items()} == expected
    assert all(r.recall == (r.found_pairs / r.truth_pairs if r.truth_pairs else None) for r in found.values())


def test_listed_pairs_add_up(spark, small_dir):
    rows = modeling.missed_plays_analysis(spark, small_dir, 50).collect()
    fitted = modeling.fit_default(spark, small_dir)
    users = fitted.data.labeled_split("test").select("user_label").distinct().join(
        fitted.user_factors.withColumnRenamed("id", "user_label"), "user_label").count()
    assert sum(r.rec_pairs for r in rows) == users * min(50, fitted.item_factors.count())
    assert sum(r.rec_pairs for r in rows if r.track_band == 0) == 0

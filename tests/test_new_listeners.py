"""Listeners whom a saved model doesn't know: their vectors and lists against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from playlens.operators import factors
from playlens.operators.fold_in import NormalEquations, fold_in
from playlens.plans import modeling
from playlens.session import work_path


def plain_vector(items: dict[int, np.ndarray], plays: list[tuple[int, float]], alpha: float, reg: float) -> np.ndarray:
    y = np.stack([*items.values()])
    left, right = y.T @ y, np.zeros(y.shape[1])
    for item, rating in plays:
        left += alpha * abs(rating) * np.outer(items[item], items[item]) + reg * (rating > 0) * np.eye(y.shape[1])
        right += (1 + alpha * abs(rating)) * (rating > 0) * items[item]
    return np.linalg.solve(left, right)


@pytest.mark.parametrize("batch_rows", [3, 10_000])
def test_fold_in_solves_the_equation_of_the_fit(spark, batch_rows):
    rng = np.random.default_rng(1)
    items = {i: rng.normal(size=5) for i in range(40)}
    plays = [(int(rng.zipf(1.5)) % 30, int(rng.integers(45)), float(rng.integers(-1, 6))) for _ in range(600)]
    plays += [(50, 3, 0.0), (51, 44, 2.0), (52, 7, None)]  # no rating above 0, no known item, no rating
    table = spark.createDataFrame([(i, v.tolist()) for i, v in items.items()] + [(99, None)], "id int, features array<double>")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        rows = fold_in(spark.createDataFrame(plays, "user int, item int, rating float"), table, alpha=0.4, reg_param=0.1).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    own = {}
    for user, item, rating in plays:
        if item in items and rating is not None:
            own.setdefault(user, []).append((item, rating))
    own = {user: rated for user, rated in own.items() if any(r > 0 for _, r in rated)}
    assert {r.id for r in rows} == set(own) and len(rows) == len(own)
    for r in rows:
        assert r.features == pytest.approx(plain_vector(items, own[r.id], 0.4, 0.1), rel=1e-8)


def test_fewer_items_than_factors_without_regularization():
    item = np.array([[1.0, 2.0, 0.0]])
    found = NormalEquations(item.T @ item, 1.0, 0.0).solve([4], (item.T @ item)[None], 2 * item, np.array([1.0]))
    assert np.dot(found.column("features")[0].as_py(), item[0]) == pytest.approx(1.0)


def test_new_listeners_get_exact_lists_and_the_model_stays(spark, mid_dir):
    saved, output, k = work_path(spark, "saved"), work_path(spark, "new"), 20
    fitted = modeling.fit_default(spark, mid_dir)
    modeling.save_with_labels(fitted, saved)
    rows = modeling.recommend_new_listeners(spark, mid_dir, k, saved, output).collect()
    labels = {r.track_id: r.track_label for r in fitted.data.track_labels.collect()}
    items = {r["id"]: np.array(r["features"], float) for r in fitted.item_factors.orderBy("id").collect()}
    known = {r.user_id for r in fitted.data.user_labels.collect() if r.rows} & {
        r.user_id for r in fitted.data.train.filter("count is not null").collect() if r.track_id in labels}
    own = {}
    for play in fitted.data.validation.union(fitted.data.test).collect():
        if play.user_id is not None and play.user_id not in known and play["count"] is not None and labels.get(play.track_id) in items:
            own.setdefault(play.user_id, []).append((labels[play.track_id], float(play["count"])))
    own = {user: plays for user, plays in own.items() if any(c > 0 for _, c in plays)}
    assert own and {r.user_id for r in rows} == set(own)
    assert len(rows) == len({(r.user_id, r.position) for r in rows}) == len(own) * k
    ids, y = np.array([*items]), np.stack([*items.values()])
    names = {label: track for track, label in labels.items()}
    found = {(r.user_id, r.position): r for r in rows}
    for user, plays in own.items():
        scores = y @ plain_vector(items, plays, fitted.settings["alpha"], fitted.settings["reg_param"])
        best = np.argsort(-scores, kind="stable")[:k]
        assert [found[user, p].rating for p in range(1, k + 1)] == pytest.approx(scores[best], abs=1e-9)
        assert {found[user, p].track_id for p in range(1, k + 1)} == {names[i] for i in ids[best]}
    assert {r.user_id for r in spark.read.parquet(f"{output}/vectors").collect()} == set(own)
    before, after = (sorted(map(tuple, factors.factor_table(m).collect())) for m in (fitted.model, factors.load_model(f"{saved}/model")))
    assert before == after

"""Factor models: the implicit ALS normal equations, determinism, input checks, scoring,
exact top-k against brute force, save and load."""

from __future__ import annotations

import time

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlens.operators import factors, topk
from playlens.plans.data import PlayData


@pytest.fixture(scope="module")
def fitted(spark, small_dir):
    data = PlayData(spark, small_dir)
    triples = factors.als_input(data.labeled_split("train")).cache()
    model = factors.fit_als(triples, rank=6, max_iter=5, reg_param=0.05, alpha=0.4, seed=3)
    return data, triples, model


def test_user_factors_solve_the_implicit_normal_equations(fitted):
    _, triples, model = fitted
    alpha, lam = 0.4, 0.05
    items = {r["id"]: np.array(r["features"], dtype=np.float64) for r in model.itemFactors.collect()}
    users = {r["id"]: np.array(r["features"], dtype=np.float64) for r in model.userFactors.collect()}
    ids = sorted(items)
    Y = np.stack([items[i] for i in ids])
    gram = Y.T @ Y
    ratings = {}
    for r in triples.collect():
        ratings.setdefault(r["user"], []).append((r["item"], float(r["rating"])))
    worst = 0.0
    for u, rows in ratings.items():
        a = gram.copy()
        b = np.zeros(Y.shape[1])
        n_u = 0
        for i, r in rows:
            y = items[i]
            c = 1.0 + alpha * abs(r)
            a += (c - 1.0) * np.outer(y, y)
            if r > 0:
                b += c * y
                n_u += 1  # Spark scales the regularization by the user's positive ratings
        a += lam * n_u * np.eye(Y.shape[1])
        x = users[u]
        worst = max(worst, np.linalg.norm(a @ x - b) / max(np.linalg.norm(b), 1e-12))
    assert worst < 1e-4


def test_same_seed_gives_same_factors(fitted):
    _, triples, model = fitted
    again = factors.fit_als(triples, rank=6, max_iter=5, reg_param=0.05, alpha=0.4, seed=3)
    first = sorted((r["id"], tuple(r["features"])) for r in model.itemFactors.collect())
    second = sorted((r["id"], tuple(r["features"])) for r in again.itemFactors.collect())
    assert first == second


def test_non_integral_ids_are_rejected(spark):
    halves = spark.createDataFrame([(0.5, 1.0, 3)], "user_label double, track_label double, count int")
    with pytest.raises(ValueError, match="whole numbers"):
        factors.als_input(halves)
    text = spark.createDataFrame([("0", 1.0, 3), ("x", 1.0, 2)], "user_label string, track_label double, count int")
    with pytest.raises(ValueError, match="whole numbers"):
        factors.als_input(text)
    fine = spark.createDataFrame([(2.0, 1.0, None), (2.0, 1.0, 0)], "user_label double, track_label double, count int")
    assert [tuple(r) for r in factors.als_input(fine).collect()] == [(2, 1, 0.0)]


def _brute_force(users, items, k):
    out = {}
    ids = np.array(sorted(items))
    mat = np.stack([np.asarray(items[i], dtype=np.float64) for i in ids])
    for u, vec in users.items():
        scores = mat @ np.asarray(vec, dtype=np.float64)
        order = np.lexsort((ids, -scores))[:k]
        out[u] = [(int(ids[j]), float(scores[j])) for j in order]
    return out


@pytest.mark.parametrize("per_block", [(4096, 16384), (7, 11)])
def test_dot_top_k_equals_brute_force(spark, fitted, per_block):
    _, _, model = fitted
    users = {r["id"]: r["features"] for r in model.userFactors.collect()}
    items = {r["id"]: r["features"] for r in model.itemFactors.collect()}
    got = topk.dot_top_k(model.userFactors, model.itemFactors, 5, queries_per_block=per_block[0],
                         candidates_per_step=per_block[1]).collect()
    expected = _brute_force(users, items, 5)
    assert len(got) == len(users)
    for row in got:
        assert [(e["item"], pytest.approx(e["score"], rel=1e-9)) for e in row["recommendations"]] == \
            [(i, pytest.approx(s, rel=1e-9)) for i, s in expected[row["user"]]]


def test_running_top_k_skips_items_too_short_to_matter():
    rng = np.random.default_rng(7)
    items = rng.normal(size=(5000, 8)) * rng.pareto(1.5, 5000)[:, None]
    items[100:140] = items[:40]
    users = rng.normal(size=(60, 8))
    order = np.argsort(-np.linalg.norm(items, axis=1))
    best = topk.RunningTopK(np.arange(60), users, 10)
    for at in range(0, 5000, 500):
        best.add(order[at:at + 500], items[order[at:at + 500]])
    scores = users @ items.T
    expected = np.argsort(-scores, axis=1, kind="stable")[:, :10]
    assert (best.items == expected).all()
    assert best.scored < 0.5 * scores.size


def test_dot_top_k_ties_go_to_lower_item_id(spark):
    users = spark.createDataFrame([(1, [1.0, 0.0])], "id int, features array<float>")
    items = spark.createDataFrame([(9, [2.0, 0.0]), (4, [2.0, 5.0]), (6, [2.0, 1.0]), (2, [1.0, 0.0])],
                                  "id int, features array<float>")
    lst = topk.dot_top_k(users, items, 3).first()["recommendations"]
    assert [e["item"] for e in lst] == [4, 6, 9]


def test_recommendations_from_model_equal_exact_search(fitted):
    _, _, model = fitted
    users = model.userFactors.select(F.col("id").alias("user_label"))
    built_in = factors.recommend_for_users(model, users, 5).collect()
    exact = {r["user"]: r["recommendations"] for r in
             topk.dot_top_k(model.userFactors, model.itemFactors, 5).collect()}
    for row in built_in:
        ours = exact[row["user_label"]]
        assert [e["rating"] for e in row["recommendations"]] == pytest.approx([e["score"] for e in ours], rel=1e-5)


def test_recommend_all_covers_every_user_with_exact_lists(fitted):
    _, _, model = fitted
    users = {r["id"]: r["features"] for r in model.userFactors.collect()}
    items = {r["id"]: r["features"] for r in model.itemFactors.collect()}
    got = factors.recommend_all(model, 5).collect()
    assert sorted(r["user_label"] for r in got) == sorted(users)
    expected = _brute_force(users, items, 5)
    for row in got:
        assert [e["track_label"] for e in row["recommendations"]] == [i for i, _ in expected[row["user_label"]]]
        assert [e["rating"] for e in row["recommendations"]] == \
            pytest.approx([s for _, s in expected[row["user_label"]]], rel=1e-6)


def test_similar_items_are_symmetric_and_exclude_self(spark, fitted):
    _, _, model = fitted
    sims = topk.similar_items(model.itemFactors, 4).collect()
    assert all(r["id"] != r["neighbour_id"] for r in sims)
    assert all(-1.0 - 1e-9 <= r["similarity"] <= 1.0 + 1e-9 for r in sims)
    table = {(r["id"], r["neighbour_id"]): r["similarity"] for r in sims}
    for (a, b), s in table.items():
        if (b, a) in table:
            assert table[(b, a)] == pytest.approx(s, abs=1e-12)


def test_model_roundtrip(spark, fitted):
    _, _, model = fitted
    path = tempfile.mkdtemp(prefix="model-") + "/m"
    factors.save_model(model, path)
    with pytest.raises(Exception):
        factors.save_model(model, path)
    factors.save_model(model, path, overwrite=True)
    loaded = factors.load_model(path)
    before = sorted((r["side"], r["id"], tuple(r["features"])) for r in factors.factor_table(model).collect())
    after = sorted((r["side"], r["id"], tuple(r["features"])) for r in factors.factor_table(loaded).collect())
    assert before == after


def test_files_of_finished_fits_are_freed(spark):
    rows = spark.createDataFrame([(u, (u * 7 + i) % 40, 1.0) for u in range(60) for i in range(5)], "user int, item int, rating float")

    def stored():
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    before = stored()
    model = factors.fit_als(rows, rank=2, max_iter=1, blocks=2)
    kept = stored() - before
    assert kept
    del model
    deadline = time.monotonic() + 20
    while kept & stored() and time.monotonic() < deadline:
        factors.free_finished_fits(spark)
        time.sleep(0.5)
    assert not kept & stored()

"""Exact search over stored items: what it moves and writes grows with the tables, not with their product."""

from __future__ import annotations

import numpy as np

from playlens.operators import topk


def _vectors(spark, rng, n, name):
    return spark.createDataFrame([(i, f"{name}{i}", [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(n, 4)))],
                                 "id int, name string, features array<double>")


def test_items_are_not_copied_for_each_block_of_users(spark):
    rng = np.random.default_rng(1)
    users, items = _vectors(spark, rng, 600, "u"), _vectors(spark, rng, 300, "t")
    plan = topk.dot_top_k(users, items, 5, queries_per_block=20)._jdf.queryExecution().optimizedPlan()
    nodes = plan.toString()
    assert "Generate" not in nodes and "Union" not in nodes and "Aggregate" not in nodes
    assert nodes.count("Repartition") == 1


def test_named_lists_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    users, items = _vectors(spark, rng, 50, "u"), _vectors(spark, rng, 90, "t")
    got = {}
    for row in topk.named_top_k(users, items, 7, queries_per_block=20).orderBy("query", "rank").collect():
        got.setdefault(row["query"], []).append((row["cand"], round(row["score"], 9)))
    vectors = np.array([r.features for r in items.orderBy("id").collect()])
    for user in users.collect():
        scores = vectors @ np.array(user.features)
        assert got[user.name] == [(f"t{i}", round(scores[i], 9)) for i in np.argsort(-scores, kind="stable")[:7]]


def test_search_orders_scores_that_single_precision_cannot_tell_apart():
    rng = np.random.default_rng(5)
    users, items = rng.normal(size=(40, 6)), rng.normal(size=(1, 6)) + 1e-9 * rng.normal(size=(3000, 6))
    best = topk.RunningTopK(np.arange(40), users, 7, exclude_self=True)
    for at in range(0, 3000, 500):
        best.add(np.arange(at, at + 500), items[at:at + 500])
    for user, vector in enumerate(users):
        scores = items @ vector
        scores[user] = -np.inf
        found = np.sort(scores[best.items[user]])
        assert user not in best.items[user] and np.allclose(found, np.sort(scores)[-7:], rtol=0, atol=1e-14)

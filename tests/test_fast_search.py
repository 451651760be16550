"""The stored search index: exact when read whole, and cheaper with little loss when read in part."""

from __future__ import annotations

import math

import numpy as np
import pytest

from playlens.operators.fast_search import build_search_index, recall_of, search_index
from playlens.plans import modeling


def test_whole_index_is_exact_and_its_longest_part_finds_most(spark, tmp_path):
    rng = np.random.default_rng(6)
    items = rng.normal(size=(4000, 6)) * rng.pareto(1.2, 4000)[:, None]
    users = rng.normal(size=(50, 6))
    table, queries = (spark.createDataFrame([*enumerate(side.tolist()), (9999, None)], "id int, features array<double>") for side in (items, users))
    build_search_index(table, str(tmp_path / "index"))
    lists = {share: search_index(spark, str(tmp_path / "index"), queries, 10, share).persist() for share in (0.1, 0.5, 1.0)}
    best = np.argsort(-(users @ items.T), axis=1)[:, :10]
    assert {r.id: r["items"] for r in lists[1.0].collect()} == {i: row.tolist() for i, row in enumerate(best)}
    every = search_index(spark, str(tmp_path / "index"), queries, 10, skip=False)
    assert every.agg({"scored": "sum"}).first()[0] == 50 * 4000
    recalls, scored = zip(*[(recall_of(rows, every), rows.agg({"scored": "sum"}).first()[0]) for rows in lists.values()])
    found = np.mean([len(set(r["items"]) & set(best[r.id].tolist())) / 10 for r in lists[0.1].collect()])
    assert recalls[0] == pytest.approx(found) and 0.9 < recalls[0] <= recalls[1] <= recalls[2] == 1
    assert list(scored) == sorted(scored) and scored[0] <= 50 * 400
    assert math.isnan(recall_of(lists[1.0], every.limit(0)))


def test_evaluation_obeys_its_laws(spark, mid_dir):
    rows = sorted(modeling.fast_search_evaluation(spark, mid_dir, 20).collect())
    assert [r.setting for r in rows] == [1, 2, 3, 4, 5] and rows[-1].recall == 1
    assert [r.scored_share for r in rows] == sorted(r.scored_share for r in rows)
    assert any(r.recall >= 0.9 and r.scored_share < 0.5 for r in rows)

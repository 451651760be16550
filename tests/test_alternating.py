"""The implicit fit over stored factors: its equations, and how much a fit moves."""

from __future__ import annotations

import os

import numpy as np
import pytest

from playlens.operators import alternating, factors
from playlens.session import checkpoint_root


@pytest.mark.parametrize("cells", [60, 2_000_000])
def test_block_solves_the_equation_of_each_id(monkeypatch, cells):
    monkeypatch.setattr(alternating, "CELLS", cells)
    rng = np.random.default_rng(5)
    vectors, rank, alpha, reg = rng.normal(size=(40, 4)).astype(np.float32), 4, 0.4, 0.1
    ids = np.sort(np.concatenate([rng.zipf(1.4, 300) % 25, [30] * 150, [31]])).astype(np.int32)
    place, rating = rng.integers(40, size=len(ids)), rng.integers(-1, 5, len(ids)).astype(np.float32)
    rating[-1] = 0  # id 31 liked nothing
    gram = vectors.astype(float).T @ vectors.astype(float)
    found = {}
    for some, solved in alternating.solve_block(ids, place, rating, vectors, gram, alpha, reg):
        found |= dict(zip(some.tolist(), solved))
    assert set(found) == set(ids.tolist()) and not found[31].any()
    for one, vector in found.items():
        left, right = gram.copy(), np.zeros(rank)
        for p, r in zip(place[ids == one], rating[ids == one].astype(float)):
            y = vectors[p].astype(float)
            left += alpha * abs(r) * np.outer(y, y) + reg * (r > 0) * np.eye(rank)
            right += (1 + alpha * abs(r)) * (r > 0) * y
        assert left @ vector == pytest.approx(right, abs=1e-8)


def test_a_fit_does_not_copy_its_factors_to_every_block(spark):
    rank, steps = 30, 5
    rows = spark.createDataFrame([(u, (u * 7 + i * i) % 300, 1.0) for u in range(300) for i in range(20)],
                                 "user int, item int, rating float").cache()
    rows.count()

    def on_disk() -> dict[str, int]:
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {(file := files.apply(i)).getPath(): file.length() for i in range(files.size())}

    before, folders = on_disk(), set(os.listdir(checkpoint_root(spark).removeprefix("file:")))
    model = factors.fit_als(rows, rank=rank, max_iter=steps, blocks=16)
    moved = sum(size for path, size in on_disk().items() if path not in before)
    assert moved < steps * 600 * rank * 4  # one copy of all vectors in each step
    assert set(os.listdir(checkpoint_root(spark).removeprefix("file:"))) == folders
    assert model.userFactors.count() == 300


def test_no_ratings_cannot_be_fitted(spark):
    with pytest.raises(ValueError, match="no ratings"):
        factors.fit_als(spark.createDataFrame([], "user int, item int, rating float"))

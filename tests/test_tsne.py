"""t-SNE map pieces against brute force: neighbours, perplexity search, affinities, the grid
repulsion and one gradient step, and the map of well separated clusters."""

from __future__ import annotations

import math
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from playlens.operators import tsne


def _points(spark, mat, ids=None):
    ids = list(range(len(mat))) if ids is None else ids
    return spark.createDataFrame([(int(i), [float(v) for v in row]) for i, row in zip(ids, mat)],
                                 "id int, features array<double>")


def _exact_gradient(pos, pmat, exaggeration):
    diff = pos[:, None, :] - pos[None, :, :]
    q = 1.0 / (1.0 + (diff ** 2).sum(axis=2))
    np.fill_diagonal(q, 0.0)
    z = q.sum()
    att = ((pmat * q)[:, :, None] * diff).sum(axis=1)
    rep = ((q * q)[:, :, None] * diff).sum(axis=1) / z
    return 4.0 * (exaggeration * att - rep), z


def test_nearest_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    mat = rng.normal(size=(60, 5))
    mat[7] = mat[3]  # a repeated vector: distance 0 to its twin
    df = _points(spark, mat).unionByName(
        spark.createDataFrame([(99, None)], "id int, features array<double>"))
    got = {(r["id"], r["nbr"]): r["d2"] for r in tsne.nearest_neighbours(df, 6).collect()}
    d2 = ((mat[:, None, :] - mat[None, :, :]) ** 2).sum(axis=2)
    for i in range(len(mat)):
        order = sorted((d2[i, j], j) for j in range(len(mat)) if j != i)[:6]
        assert {j for _, j in order} == {j for (a, j) in got if a == i}
        for dist, j in order:
            assert got[(i, j)] == pytest.approx(dist, rel=1e-9, abs=1e-9)
    assert not any(a == 99 or b == 99 for a, b in got)


def test_conditional_probabilities_hit_the_perplexity():
    rng = np.random.default_rng(5)
    d2 = rng.uniform(0.0, 50.0, size=(40, 30))
    d2[0, 10:] = np.inf  # a short row padded with infinite distances
    p = tsne.conditional_probabilities(d2, 5.0)
    assert np.allclose(p.sum(axis=1), 1.0)
    assert np.all(p[0, 10:] == 0.0)
    entropy = -(np.where(p > 0, p * np.log(np.where(p > 0, p, 1.0)), 0.0)).sum(axis=1)
    assert np.allclose(entropy, math.log(5.0), atol=1e-4)


def test_joint_probabilities_are_symmetric_and_sum_to_one(spark):
    rng = np.random.default_rng(8)
    mat = rng.normal(size=(40, 4))
    n = len(mat)
    edges = tsne.joint_probabilities(tsne.nearest_neighbours(_points(spark, mat), 12), 4.0, n).collect()
    p = {(r["i"], r["j"]): r["p"] for r in edges}
    assert sum(p.values()) == pytest.approx(1.0)
    assert all(p[(j, i)] == pytest.approx(v) for (i, j), v in p.items())


def test_grid_repulsion_close_to_exact(spark):
    rng = np.random.default_rng(11)
    pos = np.concatenate([rng.normal(0, 3, size=(150, 2)), rng.normal(8, 1, size=(50, 2))])
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(pos)], "id int, x double, y double")
    extent = float(np.ptp(pos, axis=0).max())
    h = tsne.grid_spacing(extent)
    field = tsne.repulsion_field(tsne.splat(df, h).toPandas(), h, len(pos))
    _, z = _exact_gradient(pos, np.zeros((len(pos), len(pos))), 0.0)
    assert field.z == pytest.approx(z, rel=1e-2)
    sx, sy = pos[:, 0] / h, pos[:, 1] / h
    ax, ay = np.floor(sx).astype(int) - field.gx0, np.floor(sy).astype(int) - field.gy0
    got = np.stack([tsne._bilinear(field.fx, ax, ay, sx - np.floor(sx), sy - np.floor(sy)),
                    tsne._bilinear(field.fy, ax, ay, sx - np.floor(sx), sy - np.floor(sy))], axis=1)
    diff = pos[:, None, :] - pos[None, :, :]
    q = 1.0 / (1.0 + (diff ** 2).sum(axis=2))
    np.fill_diagonal(q, 0.0)
    exact = ((q * q)[:, :, None] * diff).sum(axis=1)
    assert np.linalg.norm(got - exact) / np.linalg.norm(exact) < 0.02


def test_gradient_step_matches_exact_gradient(spark):
    rng = np.random.default_rng(13)
    n = 80
    pos = rng.normal(0, 2, size=(n, 2))
    pmat = rng.uniform(size=(n, n)) * (rng.uniform(size=(n, n)) < 0.1)
    pmat = pmat + pmat.T
    pmat /= pmat.sum()
    edges = spark.createDataFrame([(i, j, float(pmat[i, j])) for i in range(n) for j in range(n) if pmat[i, j] > 0],
                                  "i int, j int, p double")
    positions = spark.createDataFrame(
        [(i, float(a), float(b), 0.0, 0.0, 1.0, 1.0) for i, (a, b) in enumerate(pos)], tsne.POSITION_SCHEMA)
    moved, _ = tsne.gradient_step(edges, positions, n, exaggeration=4.0, momentum=0.5, learning_rate=1.0)
    got = {r["id"]: (r["ux"], r["uy"]) for r in moved.collect()}
    grad, _ = _exact_gradient(pos, pmat, 4.0)
    # first step from zero updates with unit gains: the gains shrink to 0.8, so the update is
    # -learning_rate * 0.8 * grad
    step = np.array([got[i] for i in range(n)])
    assert np.linalg.norm(step + 0.8 * grad) / np.linalg.norm(grad) < 0.03


def _splat(pos, h):
    scaled = pos / h
    base = np.floor(scaled).astype(int)
    frac = scaled - base
    parts = []
    for dx in (0, 1):
        for dy in (0, 1):
            w = (frac[:, 0] if dx else 1 - frac[:, 0]) * (frac[:, 1] if dy else 1 - frac[:, 1])
            parts.append(pd.DataFrame({"gx": base[:, 0] + dx, "gy": base[:, 1] + dy, "mass": w}))
    return pd.concat(parts).groupby(["gx", "gy"], as_index=False)["mass"].sum()


def _single_machine_map(mat, start, perplexity, params):
    """The same optimiser on one machine: brute-force neighbours and affinities, the same grid."""
    n = len(mat)
    k = min(n - 1, int(3 * perplexity + 1))
    d2 = ((mat[:, None] - mat[None]) ** 2).sum(axis=2)
    np.fill_diagonal(d2, np.inf)
    nbr = np.argsort(d2, axis=1, kind="stable")[:, :k]
    cond = tsne.conditional_probabilities(np.take_along_axis(d2, nbr, axis=1), perplexity)
    pmat = np.zeros((n, n))
    pmat[np.repeat(np.arange(n), k), nbr.ravel()] = cond.ravel()
    pmat = (pmat + pmat.T) / (2 * n)
    pos = start / start[:, 0].std() * params.init_scale
    upd, gain = np.zeros_like(pos), np.ones_like(pos)
    rate = max(n / params.exaggeration / 4.0, 50.0)
    spacing = tsne.grid_spacing(np.ptp(pos, axis=0).max())
    for it in range(params.iterations):
        early = it < params.exaggeration_iterations
        field = tsne.repulsion_field(_splat(pos, spacing), spacing, n)
        scaled = pos / spacing
        base = np.floor(scaled)
        frac = scaled - base
        ax, ay = base[:, 0].astype(int) - field.gx0, base[:, 1].astype(int) - field.gy0
        rep = np.stack([tsne._bilinear(field.fx, ax, ay, frac[:, 0], frac[:, 1]),
                        tsne._bilinear(field.fy, ax, ay, frac[:, 0], frac[:, 1])], axis=1) / field.z
        diff = pos[:, None, :] - pos[None, :, :]
        q = 1.0 / (1.0 + (diff ** 2).sum(axis=2))
        att = ((pmat * q)[:, :, None] * diff).sum(axis=1)
        grad = 4.0 * ((params.exaggeration if early else 1.0) * att - rep)
        gain = np.maximum(np.where(upd * grad < 0, gain + 0.2, gain * 0.8), 0.01)
        upd = (0.5 if early else 0.8) * upd - rate * gain * grad
        pos = pos + upd
        spacing = tsne.grid_spacing(1.1 * max(field.fx.shape) * field.h)
    return pos


def test_map_follows_the_single_machine_optimiser(spark):
    rng = np.random.default_rng(21)
    centres = rng.normal(0, 10, size=(3, 8))
    mat = np.concatenate([c + rng.normal(0, 0.5, size=(40, 8)) for c in centres])
    pts = _points(spark, mat)
    start = pts.select("id", F.col("features")[0].alias("x"), F.col("features")[1].alias("y"))
    # a few steps of both phases: later, rounding differences grow about a thousandfold per step
    # (gain updates follow signs, and points cross grid cells), as with any reordering of sums
    params = tsne.TsneParams(perplexity=10.0, iterations=4, exaggeration_iterations=2)
    coords = tsne.tsne_map(pts, start, tempfile.mkdtemp(prefix="tsne-"), params).collect()
    assert len(coords) == len(mat)
    got = np.array([(r["x"], r["y"]) for r in sorted(coords, key=lambda r: r["id"])])
    expected = _single_machine_map(mat, mat[:, :2], 10.0, params)
    assert np.abs(got - expected).max() <= 1e-6 * np.abs(expected).max()


def test_step_moves_points_without_shuffling_edges(spark):
    edges = spark.createDataFrame([(0, 1, 0.5), (1, 0, 0.5)], "i int, j int, p double")
    positions = spark.createDataFrame([(i, float(i), 0.0, 0.0, 0.0, 1.0, 1.0) for i in range(3)], tsne.POSITION_SCHEMA)
    moved, _ = tsne.gradient_step(edges, positions, 3, exaggeration=1.0, momentum=0.5, learning_rate=0.1)
    plan = moved._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan
    # The last point has no neighbours: it is pushed away, not lost.
    assert {r["id"]: r["x"] for r in moved.collect()}[2] > 2.0

"""Near-duplicate embeddings: all pairs of one label above a cosine threshold, by cover trees.

Equal vectors are collapsed first. The vectors of a label are dealt into cells of bounded size,
and each pair of cells is one task: both cells get a cover tree, nested levels of balls with
halving radii, and the two trees are walked together, dropping node pairs that lie too far apart
to hold a link. Cosines decide in double precision, so the pairs are exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.llm.linking import components
from playlens.llm.tables import materialize

MIN_COSINE = 0.98
CELL_VECTORS = 2048
LEVEL_RADII = (0.8, 0.4, 0.2, 0.1)
PAIR_CHUNK = 100_000
ROUNDING = 1e-9


@dataclass
class Level:
    """Balls of one level: centre rows, true covering radii, and the child balls (or rows) of each."""

    centers: np.ndarray
    radii: np.ndarray
    child_starts: np.ndarray
    children: np.ndarray


def _grouped(labels: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    return np.searchsorted(np.sort(labels), np.arange(count + 1)), np.argsort(labels, kind="stable")


def cover_tree(unit: np.ndarray) -> list[Level]:
    """Levels from coarse to fine over unit vectors. Centres stay centres on finer levels; each
    ball lies inside one ball of the level above; the finest balls hold the vectors."""
    distance = np.sqrt(np.maximum(0, 2 - 2 * (unit @ unit.T)))
    n = len(unit)
    parent, centers, balls = np.zeros(n, int), np.array([0]), []
    for radius in LEVEL_RADII:
        ball, found = np.full(n, -1), []
        for i in np.concatenate([centers, np.arange(n)]):
            if ball[i] < 0:
                ball[(ball < 0) & (parent == parent[i]) & (distance[i] <= radius)] = len(found)
                ball[i] = len(found)
                found.append(i)
        centers = np.array(found)
        balls.append((ball, centers))
        parent = ball
    levels = []
    for depth, (ball, centers) in enumerate(balls):
        radii = np.zeros(len(centers))
        np.maximum.at(radii, ball, distance[np.arange(n), centers[ball]])
        finer = balls[depth + 1][1] if depth + 1 < len(balls) else np.arange(n)
        levels.append(Level(centers, radii, *_grouped(ball[finer], len(centers))))
    return levels


def _expand(level_a: Level, level_b: Level, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a child of ``a`` and a child of ``b``, for arrays of ball pairs."""
    count_a = np.diff(level_a.child_starts)[a]
    count_b = np.diff(level_b.child_starts)[b]
    total = count_a * count_b
    pair = np.repeat(np.arange(len(a)), total)
    inside = np.arange(total.sum()) - np.repeat(np.cumsum(total) - total, total)
    return (level_a.children[level_a.child_starts[a][pair] + inside // count_b[pair]],
            level_b.children[level_b.child_starts[b][pair] + inside % count_b[pair]])


def _cosines(left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = np.empty(len(a))
    for low in range(0, len(a), PAIR_CHUNK):
        run = slice(low, low + PAIR_CHUNK)
        out[run] = np.einsum("ij,ij->i", left[a[run]], right[b[run]])
    return out


def close_pairs(left: np.ndarray, right: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of two sets of unit vectors whose cosine is at least ``min_cosine``, by a dual traversal."""
    reach = np.sqrt(2 - 2 * min_cosine) + ROUNDING
    trees = cover_tree(left), cover_tree(right)
    top_a, top_b = trees[0][0], trees[1][0]
    distance = np.sqrt(np.maximum(0, 2 - 2 * (left[top_a.centers] @ right[top_b.centers].T)))
    a, b = np.nonzero(distance <= top_a.radii[:, None] + top_b.radii + reach)
    for depth, (level_a, level_b) in enumerate(zip(*trees)):
        last = depth + 1 == len(LEVEL_RADII)
        kept = []
        # Ball pairs are expanded in runs so that the pairs of vectors held at once stay bounded.
        size = np.diff(level_a.child_starts)[a] * np.diff(level_b.child_starts)[b]
        runs = np.flatnonzero(np.diff(np.cumsum(size) // PAIR_CHUNK)) + 1
        for run_a, run_b in zip(np.split(a, runs), np.split(b, runs)):
            x, y = _expand(level_a, level_b, run_a, run_b)
            if last:
                near = _cosines(left, right, x, y) >= min_cosine
            else:
                finer_a, finer_b = trees[0][depth + 1], trees[1][depth + 1]
                cosine = _cosines(left, right, finer_a.centers[x], finer_b.centers[y])
                near = np.sqrt(np.maximum(0, 2 - 2 * cosine)) <= finer_a.radii[x] + finer_b.radii[y] + reach
            kept.append((x[near], y[near]))
        a, b = (np.concatenate(side) for side in zip(*kept))
    return a, b


def _cell_pair_links(min_cosine: float):
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(rows["vector"].to_numpy()).astype(np.float64)
        vectors /= np.abs(vectors).max(axis=1)[:, None]
        unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
        ids, copies, own = (rows[c].to_numpy() for c in ("id", "copies", "own_cell"))
        if rows["cell_a"].iloc[0] == rows["cell_b"].iloc[0]:
            a, b = close_pairs(unit, unit, min_cosine)
            a, b = a[a < b], b[a < b]
        else:
            left, right = (np.flatnonzero(own == rows[c].iloc[0]) for c in ("cell_a", "cell_b"))
            if not len(left) or not len(right):
                return pd.DataFrame({"id": [], "links": [], "near": []})
            a, b = close_pairs(unit[left], unit[right], min_cosine)
            a, b = left[a], right[b]
        count = np.zeros(len(ids), np.int64)
        np.add.at(count, a, copies[b])
        np.add.at(count, b, copies[a])
        # One link per vector is enough to connect the groups of this task.
        lowest, before = ids.copy(), None
        while before is None or (before != lowest).any():
            before = lowest.copy()
            np.minimum.at(lowest, a, before[b])
            np.minimum.at(lowest, b, before[a])
        linked = count > 0
        return pd.DataFrame({"id": ids[linked], "links": count[linked], "near": lowest[linked]})

    return links


def near_duplicate_vectors(table: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", min_cosine: float = MIN_COSINE,
                           cell_vectors: int = CELL_VECTORS) -> DataFrame:
    """One row per vector: id, n_links, component_id and kept.

    Vectors of one label and length are linked if their cosine is at least ``min_cosine``. n_links
    counts the other vectors linked directly, component_id is the smallest id reachable. Vectors
    without a label, and those that are null, empty, zero or hold a null or non-finite component,
    link with nothing and are kept. Ids are unique integers; other columns are ignored.
    """
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                        F.col(vector_col).cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    valid = rows.filter(F.col("label").isNotNull() & sound & F.exists("vector", lambda x: x != 0))
    content = F.sha2(F.to_json(F.struct("label", "vector")), 256)
    valid = valid.withColumn("content", content)
    classes = materialize(valid.groupBy("content").agg(
        F.min("id").alias("first"), F.count("*").alias("copies")), "vector-classes")
    firsts = valid.join(classes, (F.col("id") == F.col("first")) & (valid["content"] == classes["content"])).select(
        "id", "label", "vector", "copies", F.size("vector").alias("length"))
    cells = firsts.groupBy("label", "length").agg(F.ceil(F.count("*") / cell_vectors).cast("int").alias("cells"))
    dealt = firsts.join(cells, ["label", "length"]).withColumn(
        "own_cell", F.pmod(F.xxhash64("id"), "cells").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
    dealt = dealt.select("id", "label", "length", "vector", "copies", "own_cell",
                         F.least("own_cell", "other").alias("cell_a"), F.greatest("own_cell", "other").alias("cell_b"))
    found = materialize(dealt.groupBy("label", "length", "cell_a", "cell_b").applyInPandas(
        _cell_pair_links(min_cosine), "id long, links long, near long"), "vector-links")
    groups = components(found.select(F.col("id").alias("a"), F.col("near").alias("b")))
    linked = found.groupBy("id").agg(F.sum("links").alias("links")).join(groups, "id", "left")
    of_class = classes.join(linked.withColumnRenamed("id", "first"), "first", "left")
    return (rows.select("id").join(valid.select("id", "content"), "id", "left").join(of_class, "content", "left")
            .withColumn("component_id", F.coalesce("component", "first", "id"))
            .select(F.col("id").alias(id_col),
                    (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                    "component_id", (F.col("id") == F.col("component_id")).alias("kept")))

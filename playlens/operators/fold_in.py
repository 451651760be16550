"""Vectors for listeners whom a fitted factor model doesn't know, from their own plays.

With the item factors fixed, a listener's vector solves one small linear system: the last half-step
of the implicit fit. Its largest part, the sum over all items, is the same for everyone and is
computed once. The rest needs only the items that the listener played.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions.vectors import to_double_array
from playlens.operators.joins import lookup_join

# Numbers in the products of item vectors that are held at once.
PRODUCT_CELLS = 2_000_000


def gram_matrix(item_factors: DataFrame) -> np.ndarray:
    """Sum of the outer products of all item vectors; rank x rank numbers come to the driver."""
    wide = item_factors.select(to_double_array("features").alias("f"))
    cells = wide.select("f", F.posexplode("f").alias("i", "x")).select("i", "x", F.posexplode("f").alias("j", "y"))
    sums = cells.groupBy("i", "j").agg(F.sum(F.col("x") * F.col("y")).alias("s")).collect()
    gram = np.zeros((1 + max((r["i"] for r in sums), default=-1),) * 2)
    for r in sums:
        gram[r["i"], r["j"]] = r["s"]
    return gram


class NormalEquations:
    """Solves the systems of listeners whose rows arrive one after the other, sorted by listener."""

    def __init__(self, gram: np.ndarray, alpha: float, reg_param: float):
        self.gram, self.alpha, self.reg_param = gram, alpha, reg_param
        rank = len(gram)
        self.user, self.left, self.right, self.likes = None, np.zeros((rank, rank)), np.zeros(rank), 0

    def solve(self, users: list, left: np.ndarray, right: np.ndarray, likes: np.ndarray) -> pa.RecordBatch:
        """Vectors of listeners from the sums over their plays; those without a rating above 0 get none."""
        users, left, right, likes = np.asarray(users)[likes > 0], left[likes > 0], right[likes > 0], likes[likes > 0]
        left = left + self.gram + self.reg_param * likes[:, None, None] * np.eye(len(self.gram))
        try:
            found = np.linalg.solve(left, right[:, :, None])[:, :, 0]
        except np.linalg.LinAlgError:  # no regularization, and fewer independent items than factors
            found = np.stack([np.linalg.lstsq(a, b)[0] for a, b in zip(left, right)])
        return pa.RecordBatch.from_arrays([pa.array(users, pa.int32()), pa.array(found.tolist(), pa.list_(pa.float64()))],
                                          ["id", "features"])

    def add(self, batch: pa.RecordBatch) -> pa.RecordBatch | None:
        """Take in rows; returns the vectors of listeners who are complete by now."""
        users, y = batch.column("user").to_numpy(), batch.column("features").flatten().to_numpy().reshape(len(batch), -1)
        weight, liked, likes = (batch.column(c).to_numpy() for c in ("weight", "liked", "likes"))
        first = np.flatnonzero(np.append(True, users[1:] != users[:-1]))
        left = np.add.reduceat((self.alpha * weight[:, None] * y)[:, :, None] * y[:, None, :], first)
        right = np.add.reduceat((likes + self.alpha * liked)[:, None] * y, first)
        likes = np.add.reduceat(likes, first)
        if users[0] == self.user:
            left[0] += self.left
            right[0] += self.right
            likes[0] += self.likes
        elif self.user is not None:
            first = np.append(-1, first)
            left, right = np.concatenate([self.left[None], left]), np.concatenate([self.right[None], right])
            likes = np.append(self.likes, likes)
        names = [self.user if i < 0 else users[i] for i in first]
        self.user, self.left, self.right, self.likes = names[-1], left[-1], right[-1], likes[-1]
        return self.solve(names[:-1], left[:-1], right[:-1], likes[:-1]) if len(names) > 1 else None

    def last(self) -> pa.RecordBatch:
        return self.solve([self.user], self.left[None], self.right[None], np.array([self.likes]))


def fold_in(triples: DataFrame, item_factors: DataFrame, *, alpha: float, reg_param: float) -> DataFrame:
    """(id, features array<double>) for the users of (user, item, rating) triples, with the item factors as they are.

    Solves the equation of the implicit fit: every row with a rating counts, repeated ones each time, and
    regularization grows with the number of ratings above 0. Rows with unknown items are left out, and so are
    users without a rating above 0. Rows are added up by user and item first, so a user brings at most one row
    per item, and their equation is summed up batch by batch.
    """
    gram = gram_matrix(item_factors)
    up = F.col("rating") > 0
    pairs = triples.filter(F.col("rating").isNotNull()).groupBy("user", "item").agg(
        F.sum(F.abs(F.col("rating").cast("double"))).alias("weight"),
        F.sum(F.when(up, F.col("rating").cast("double")).otherwise(0.0)).alias("liked"),
        F.sum(F.when(up, 1.0).otherwise(0.0)).alias("likes"))
    items = item_factors.select(F.col("id").alias("item"), to_double_array("features").alias("features"))
    rated = lookup_join(pairs, items.filter("features is not null"), "item",
                        key_rows=pairs.groupBy("item").agg(F.count("*").alias("rows")))
    step = max(1, PRODUCT_CELLS // max(1, gram.size))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        equations = NormalEquations(gram, alpha, reg_param)
        for batch in batches:
            for at in range(0, len(batch), step):
                done = equations.add(batch.slice(at, step))
                if done is not None:
                    yield done
        if equations.user is not None:
            yield equations.last()

    return rated.repartition("user").sortWithinPartitions("user").mapInArrow(solve, "id int, features array<double>")

"""The steps of the implicit fit: factors of one side from the ratings and the factors of the other side.

The ratings are stored twice, in blocks by user and in blocks by item. The task of a block reads its own ratings and,
from the stored factors of the other side, the vectors that they need. So each step writes every vector once, however
many blocks need it, and the volume of a fit grows with users and items, not with their number times the blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators.topk import read_stored
from playlens.sources.tables import write_table

# Ratings that one task holds, together with at most as many vectors of the other side.
RATINGS_PER_TASK = 4_000_000
# Numbers in the vectors or equations that are held at once.
CELLS = 2_000_000
FACTORS = "id int, features array<float>"


@dataclass(frozen=True)
class RatingBlocks:
    """The files of the ratings by user and by item; each holds all ratings of its ids, in their order."""

    users: list[str]
    items: list[str]


def store_ratings(triples: DataFrame, path: str, blocks: int) -> RatingBlocks:
    """Write (user, item, rating) rows to a new folder in at least ``blocks`` blocks of each side."""
    spark, count = triples.sparkSession, triples.count()
    if not count:
        raise ValueError("there are no ratings to fit")
    blocks = max(blocks, math.ceil(count / RATINGS_PER_TASK))

    def store(side: str, other: str) -> list[str]:
        rows = triples.select(F.col(side).cast("int").alias("id"), F.col(other).cast("int").alias("other"),
                              F.col("rating").cast("float").alias("rating"))
        write_table(rows.repartition(blocks, "id").sortWithinPartitions("id", "other", "rating"), f"{path}/{side}")
        return sorted(spark.read.schema(rows.schema).parquet(f"{path}/{side}").inputFiles())
    return RatingBlocks(store("user", "item"), store("item", "user"))


def _factor_batches(ids: np.ndarray, vectors: np.ndarray) -> Iterator[pa.RecordBatch]:
    bounds = pa.array(np.arange(len(ids) + 1) * vectors.shape[1], pa.int32())
    yield pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int32()), pa.ListArray.from_arrays(bounds, pa.array(vectors.astype(np.float32).ravel()))], ["id", "features"])


def solve_equations(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solutions of many small systems; the shortest one where a system has several."""
    try:
        return np.linalg.solve(left, right[:, :, None])[:, :, 0]
    except np.linalg.LinAlgError:  # no regularization, and fewer independent vectors than factors
        return np.stack([np.linalg.lstsq(a, b)[0] for a, b in zip(left, right)])


def solve_block(ids: np.ndarray, place: np.ndarray, rating: np.ndarray, vectors: np.ndarray, gram: np.ndarray,
                alpha: float, reg_param: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ids, factors) of a block, from ratings sorted by id; ``place`` is the row in ``vectors`` of the rated one.

    Ids with about equally many ratings are solved together, the shorter ones filled up with ratings of weight 0.
    """
    rank = len(gram)
    first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    count = np.diff(np.append(first, len(ids)))
    likes = np.add.reduceat((rating > 0).astype(np.float64), first)
    width = np.ceil(np.log2(count)).astype(int)
    for power in np.unique(width):
        group = np.flatnonzero(width == power)
        piece = min(2 ** int(power), max(1, CELLS // rank))
        step = max(1, CELLS // (rank * max(piece, rank)))
        for at in range(0, len(group), step):
            some = group[at:at + step]
            left = gram + reg_param * likes[some, None, None] * np.eye(rank)
            right = np.zeros((len(some), rank))
            for start in range(0, int(count[some].max()), piece):
                offset = np.arange(start, start + piece)
                real = offset < count[some, None]
                rows = np.where(real, first[some, None] + offset, 0)
                y, value = vectors[place[rows]].astype(np.float64), np.where(real, rating[rows], 0).astype(np.float64)
                weight = alpha * np.abs(value)
                left += (y * weight[:, :, None]).transpose(0, 2, 1) @ y
                right += (((1 + weight) * (value > 0))[:, None, :] @ y)[:, 0]
            solved = np.zeros((len(some), rank))
            liked = likes[some] > 0
            if liked.any():
                solved[liked] = solve_equations(left[liked], right[liked])
            yield ids[first[some]], solved


def _ratings(file: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    batches = list(read_stored([file], ["id", "other", "rating"]))
    return tuple(np.concatenate([b.column(c).to_numpy() for b in batches]) if batches else np.zeros(0, np.int32)
                 for c in ("id", "other", "rating"))


def _first_vectors(files: Sequence[str], rank: int, seed: int) -> Callable:
    """Random vectors of length 1 to begin with."""
    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (int(b) for batch in batches for b in batch.column("id").to_numpy()):
            ids = np.unique(_ratings(files[block])[0])
            vectors = np.random.default_rng([seed % 2 ** 64, block]).standard_normal((len(ids), rank))
            yield from _factor_batches(ids, vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    return start


def _next_vectors(files: Sequence[str], others: Sequence[str], rank: int, alpha: float, reg_param: float) -> Callable:
    """The vectors that fit best while those in ``others`` stay as they are."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (int(b) for batch in batches for b in batch.column("id").to_numpy()):
            ids, rated, rating = _ratings(files[block])
            if not len(ids):
                continue
            needed, place = np.unique(rated, return_inverse=True)
            vectors, gram = np.zeros((len(needed), rank), np.float32), np.zeros((rank, rank))
            for batch in read_stored(others, ["id", "features"]):
                found = batch.column("features").flatten().to_numpy().reshape(len(batch), rank)
                wide = found.astype(np.float64)
                gram += wide.T @ wide
                at = np.minimum(np.searchsorted(needed, batch.column("id").to_numpy()), len(needed) - 1)
                hit = needed[at] == batch.column("id").to_numpy()
                vectors[at[hit]] = found[hit]
            for solved in solve_block(ids, place, rating, vectors, gram, alpha, reg_param):
                yield from _factor_batches(*solved)
    return step


def alternate(spark: SparkSession, ratings: RatingBlocks, path: str, *, rank: int, iterations: int, alpha: float,
              reg_param: float, seed: int) -> tuple[DataFrame, DataFrame]:
    """User and item factors (id, features) after ``iterations`` steps of each side, stored below ``path``."""
    def run(side: str, files: Sequence[str], task: Callable) -> DataFrame:
        spark.range(0, len(files), 1, max(1, len(files))).mapInArrow(task, FACTORS).write.mode("overwrite").parquet(f"{path}/{side}")
        return spark.read.schema(FACTORS).parquet(f"{path}/{side}")

    users = run("users", ratings.users, _first_vectors(ratings.users, rank, seed))
    items = run("items", ratings.items, _first_vectors(ratings.items, rank, seed)) if not iterations else None
    for _ in range(iterations):
        items = run("items", ratings.items, _next_vectors(ratings.items, sorted(users.inputFiles()), rank, alpha, reg_param))
        users = run("users", ratings.users, _next_vectors(ratings.users, sorted(items.inputFiles()), rank, alpha, reg_param))
    return users, items

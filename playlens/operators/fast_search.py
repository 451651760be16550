"""A stored search index over item factors: the longest vectors first, so that a search can stop early.

A dot product grows with the lengths of both vectors, so most of a listener's best items are long ones. The
index holds all items in order of length. A search reads only its first part, a share of the items that
sets how thorough it is, and skips within it what a listener's k-th best score rules out. With the whole
index the lists are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions.vectors import norm, to_double_array
from playlens.operators.indexing import dense_index
from playlens.operators.topk import RunningTopK, search_stored, stored_files
from playlens.sources import read_table, write_table

LISTS = "id long, items array<int>, scores array<double>, scored long"


def build_search_index(item_factors: DataFrame, path: str) -> None:
    """Write the items as (place, id, features), by length descending; null vectors are left out."""
    items = item_factors.select(F.col("id").cast("int").alias("id"), to_double_array("features").alias("features")).filter(
        "features is not null")
    ordered = dense_index(items.withColumn("length", norm("features")), [F.col("length").desc(), F.col("id").asc()], "place")
    write_table(ordered.select("place", "id", "features"), path)


def _lists(best: RunningTopK, _: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per user; the block's number of dot products stands in its first row."""
    scored = np.zeros(len(best.user_ids), np.int64)
    scored[0] = best.scored
    yield pa.RecordBatch.from_arrays([pa.array(best.user_ids), *best.lists(), pa.array(scored)], ["id", "items", "scores", "scored"])


def search_index(spark: SparkSession, path: str, users: DataFrame, k: int, share: float = 1.0, *,
                 skip: bool = True) -> DataFrame:
    """The best ``k`` items of each user (id, features) in the longest ``share`` of a stored index.

    Output: (id, items, scores, scored), best first, ties by item id; the sum of ``scored`` is the number of dot products
    computed. Without ``skip`` every item read is compared with every user.
    """
    first = math.ceil(share * read_table(spark, path).count())
    return search_stored(users.select("id", "features"), stored_files(spark, path), k, first=first, skip=skip,
                         finish=_lists, schema=LISTS)


def recall_of(lists: DataFrame, exact: DataFrame) -> float:
    """Mean share of each user's exact list that ``lists`` found; items tied with its last score count. NaN without users."""
    last = exact.filter(F.size("scores") > 0).select("id", F.element_at("scores", -1).alias("last"), F.size("scores").alias("size"))
    tied = F.col("last") - F.abs(F.col("last")) * 1e-9
    found = last.join(lists.select("id", "scores"), "id", "left").select(
        (F.coalesce(F.size(F.filter("scores", lambda s: s >= tied)), F.lit(0)) / F.col("size")).alias("share"))
    mean = found.agg(F.avg("share")).first()[0]
    return float("nan") if mean is None else mean

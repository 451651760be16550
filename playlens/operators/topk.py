"""Top-k lists: popularity, exact dot-product search over factor tables, flattening.

Exact top-k by dot product is a search over every (user, item) pair, but the pairs are never rows, and
many are never scored. The items are stored once, the longest vectors first. Users are cut into blocks; the
task of a block reads the stored items from start to end and keeps the best k per user. A user's k-th best
score is a bound: items too short to reach it are skipped for that user, and reading stops when they are
too short for all. Only the users and the stored items move, so the volume grows with both tables, not with
their product, and the lists leave the task whole.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlens.functions.vectors import norm, to_double_array
from playlens.operators.indexing import frequency_labels
from playlens.operators.joins import lookup_join
from playlens.session import default_parallelism, work_path
from playlens.sources.tables import read_table, write_table

# Users whose lists one task keeps at a time, each with k items and scores.
USERS_PER_BLOCK = 4096
# Blocks are made smaller than that, down to this number of users, to keep all task slots busy.
LEAST_USERS_PER_BLOCK = 256
# Items compared first; then the bound is known, and each step takes twice as many.
ITEMS_PER_STEP = 2048
# Stored items read at once, and the most that one step compares.
_READ_ITEMS = 16384
# Vectors that one task receives when items are searched group by group.
ROWS_PER_PARTITION = 200_000
# Users of a block whose scores are computed at once (bounds task memory to chunk x items doubles).
_SCORE_CHUNK = 512
# Longer vectors, or products of lengths, are not compared in single precision.
_SINGLE_LIMIT = 1e30

POPULARITY_TOP_K_SQL = """
-- the k tracks with the largest train play totals (ties by label), from labeled train rows
WITH ul AS (SELECT user_id FROM plays_train WHERE user_id IS NOT NULL GROUP BY user_id),
     tl AS (SELECT track_id, CAST(row_number() OVER (ORDER BY track_id) - 1 AS INTEGER) AS track_label FROM track_meta),
     totals AS (SELECT tl.track_label, SUM(p.count)::BIGINT AS total
                FROM plays_train p JOIN ul ON p.user_id = ul.user_id JOIN tl ON p.track_id = tl.track_id
                WHERE p.count IS NOT NULL GROUP BY tl.track_label)
SELECT CAST(row_number() OVER (ORDER BY total DESC, track_label) AS INTEGER) AS position, track_label, total
FROM totals ORDER BY total DESC, track_label LIMIT {k}
"""

SCORED_ITEM = T.StructType([T.StructField("item", T.IntegerType()), T.StructField("score", T.DoubleType())])


def popularity_top_k(labeled_train: DataFrame, k: int, item_col: str = "track_label",
                     count_col: str = "count") -> DataFrame:
    """(position, track_label, total): the k items with the largest summed count.

    Totals are partially aggregated before the shuffle; the top k are taken per partition and
    merged (TakeOrderedAndProject), so only k rows meet in the final step.
    """
    totals = (labeled_train.filter(F.col(count_col).isNotNull())
              .groupBy(item_col).agg(F.sum(count_col).cast("bigint").alias("total")))
    top = totals.orderBy(F.col("total").desc(), F.col(item_col).asc()).limit(k)
    order = Window.orderBy(F.col("total").desc(), F.col(item_col).asc())
    return top.select(F.row_number().over(order).cast("int").alias("position"),
                      F.col(item_col).cast("int").alias(item_col), "total")


def _top_columns(scores: np.ndarray, keep: int) -> np.ndarray:
    """Column indices of the ``keep`` largest scores per row, by score descending and, among
    equal scores, by column ascending (columns are in ascending item id order).

    A partial selection finds the candidates; only rows where equal scores straddle the cut
    are fully sorted, so the tie rule stays exact.
    """
    n = scores.shape[1]
    if keep >= n:
        return np.argsort(-scores, axis=1, kind="stable")
    part = np.sort(np.argpartition(-scores, keep - 1, axis=1)[:, :keep], axis=1)
    values = np.take_along_axis(scores, part, axis=1)
    cut = values.min(axis=1)
    straddle = (scores == cut[:, None]).sum(axis=1) > (values == cut[:, None]).sum(axis=1)
    for row in np.flatnonzero(straddle):
        part[row] = np.sort(np.argsort(-scores[row], kind="stable")[:keep])
        values[row] = scores[row, part[row]]
    order = np.argsort(-values, axis=1, kind="stable")
    return np.take_along_axis(part, order, axis=1)


def _block_scorer(k: int, exclude_self: bool):
    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        users = pdf[pdf["side"] == "q"]
        items = pdf[pdf["side"] == "c"]
        if users.empty or items.empty:
            return pd.DataFrame({"query": pd.Series([], dtype="int32"),
                                 "cand": pd.Series([], dtype="int32"),
                                 "score": pd.Series([], dtype="float64"),
                                 "brank": pd.Series([], dtype="int32")})
        items = items.sort_values("id", kind="stable")
        item_ids = items["id"].to_numpy(dtype=np.int64)
        item_mat = np.stack(items["features"].to_numpy()).astype(np.float64)
        user_ids = users["id"].to_numpy(dtype=np.int64)
        user_mat = np.stack(users["features"].to_numpy()).astype(np.float64)
        keep = min(k, len(item_ids))
        out_q, out_c, out_s, out_r = [], [], [], []
        for start in range(0, len(user_ids), _SCORE_CHUNK):
            q = user_ids[start:start + _SCORE_CHUNK]
            scores = user_mat[start:start + _SCORE_CHUNK] @ item_mat.T
            if exclude_self:
                scores[q[:, None] == item_ids[None, :]] = -np.inf
            order = _top_columns(scores, keep)
            picked = np.take_along_axis(scores, order, axis=1)
            valid = np.isfinite(picked)
            out_q.append(np.repeat(q, keep)[valid.ravel()])
            out_c.append(item_ids[order].ravel()[valid.ravel()])
            out_s.append(picked.ravel()[valid.ravel()])
            out_r.append(np.tile(np.arange(1, keep + 1), len(q))[valid.ravel()])
        return pd.DataFrame({"query": np.concatenate(out_q).astype(np.int32),
                             "cand": np.concatenate(out_c).astype(np.int32),
                             "score": np.concatenate(out_s),
                             "brank": np.concatenate(out_r).astype(np.int32)})
    return score


class RunningTopK:
    """The best ``k`` items of some users, by score descending and id ascending, among all items added so far.

    ``scored`` counts the dot products computed. Items may come in any order; fewest are computed if the
    longest vectors come first. Without ``skip`` all are.
    """

    def __init__(self, user_ids: np.ndarray, vectors: np.ndarray, k: int, exclude_self: bool = False,
                 skip: bool = True):
        self.user_ids, self.vectors, self.k = user_ids, vectors, k
        self.exclude_self, self.skip = exclude_self, skip
        self.lengths = np.linalg.norm(vectors, axis=1)
        self.longest = self.lengths.max(initial=0.0)
        self.items = np.full((len(user_ids), k), -1, np.int64)
        self.scores = np.full((len(user_ids), k), -np.inf)
        self.scored = 0

    def _reaching(self, users: np.ndarray, vectors: np.ndarray, short: np.ndarray | None,
                  longest: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row in ``users``, column in ``vectors``, score) of all pairs that reach their user's bound.

        With ``short``, the vectors in single precision, pairs that miss the bound by more than its rounding are ruled
        out first, in half the time. The scores are those of double precision either way.
        """
        own, bound = self.vectors[users], self.scores[users, -1]
        if short is not None and np.isfinite(bound).all():
            width = own.shape[1]
            # Twice the largest error of a product in single precision, and what numbers near zero lose.
            error = (width + 4) * (2.0 ** -23 * self.lengths[users] * longest + 2.0 ** -126 * (1 + self.lengths[users] + longest))
            cut = np.nextafter((bound - error).astype(np.float32), np.float32(-np.inf))
            near = np.flatnonzero(own.astype(np.float32) @ short.T >= cut[:, None])
            if len(near) * width <= len(users) * len(vectors):
                row, column = np.divmod(near, len(vectors))
                score = np.einsum("ij,ij->i", own[row], vectors[column])
                kept = score >= bound[row]
                return row[kept], column[kept], score[kept]
        scores = own @ vectors.T
        row, column = np.nonzero(scores >= bound[:, None])
        return row, column, scores[row, column]

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        by_id = np.argsort(ids, kind="stable")
        ids, vectors = ids[by_id], vectors[by_id]
        # No score exceeds the product of both lengths; the margin covers rounding.
        longest = np.linalg.norm(vectors, axis=1).max()
        limit = self.lengths * longest * (1 + 1e-9)
        open_ = np.flatnonzero((limit >= self.scores[:, -1]) | (not self.skip))
        in_range = max(longest, self.longest, longest * self.longest) < _SINGLE_LIMIT
        short = vectors.astype(np.float32) if in_range else None
        for start in range(0, len(open_), _SCORE_CHUNK):
            users = open_[start:start + _SCORE_CHUNK]
            row, column, score = self._reaching(users, vectors, short, longest)
            self.scored += len(users) * len(vectors)
            wanted = np.isfinite(score)
            if self.exclude_self:
                wanted &= self.user_ids[users[row]] != ids[column]
            row, column, score = row[wanted], column[wanted], score[wanted]
            if len(row):
                # Only the scores that reach a user's bound go on, packed to the left in the order of their ids.
                kept, row, found = np.unique(row, return_inverse=True, return_counts=True)
                place = np.arange(len(row)) - np.repeat(np.cumsum(found) - found, found)
                better, better_ids = np.full((len(kept), found.max()), -np.inf), np.full((len(kept), found.max()), -1, np.int64)
                better[row, place], better_ids[row, place] = score, ids[column]
                users = users[kept]
                best = _top_columns(better, min(self.k, better.shape[1]))
                scores = np.concatenate([self.scores[users], np.take_along_axis(better, best, axis=1)], axis=1)
                items = np.concatenate([self.items[users], np.take_along_axis(better_ids, best, axis=1)], axis=1)
                order = np.lexsort((items, -scores), axis=1)[:, :self.k]
                self.scores[users] = np.take_along_axis(scores, order, axis=1)
                self.items[users] = np.take_along_axis(items, order, axis=1)

    def done(self, length: float) -> bool:
        """Whether no item of this length or shorter can enter a list."""
        return self.skip and not (self.lengths * length * (1 + 1e-9) >= self.scores[:, -1]).any()

    def lists(self) -> tuple[pa.Array, pa.Array]:
        """Items and scores of each user, best first."""
        found = np.isfinite(self.scores)
        bounds = pa.array(np.append(0, np.cumsum(found.sum(axis=1))), pa.int32())
        return (pa.ListArray.from_arrays(bounds, pa.array(self.items[found], pa.int32())),
                pa.ListArray.from_arrays(bounds, pa.array(self.scores[found])))

    def rows(self) -> pa.RecordBatch:
        """(query, rank, cand, score) of all lists."""
        user, rank = np.nonzero(np.isfinite(self.scores))
        return pa.RecordBatch.from_arrays(
            [pa.array(self.user_ids[user], pa.int32()), pa.array(rank + 1, pa.int32()),
             pa.array(self.items[user, rank], pa.int32()), pa.array(self.scores[user, rank])],
            ["query", "rank", "cand", "score"])


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("features").flatten().to_numpy().reshape(len(batch), -1).astype(np.float64, copy=False)


def _block_search(k: int, exclude_self: bool, step: int):
    """Search sorted rows: each block's queries, then all candidates from the longest vector to the shortest."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, waiting, best, size = None, [], None, step
        for batch in filter(len, batches):
            blocks, queries = batch.column("_qb").to_numpy(), batch.column("_query").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(blocks) != 0) | (np.diff(queries.astype(np.int8)) != 0)) + 1
            for low, high in zip([0, *cuts], [*cuts, len(batch)]):
                part = batch.slice(low, high - low)
                if blocks[low] != block:
                    if best is not None:
                        yield best.rows()
                    block, waiting, best = blocks[low], [], None
                if queries[low]:
                    waiting.append(part)
                    continue
                if best is None:
                    if not waiting:
                        continue
                    best = RunningTopK(np.concatenate([b.column("id").to_numpy() for b in waiting]),
                                       np.concatenate([_vectors(b) for b in waiting]), k, exclude_self)
                    size = step
                ids, vectors = part.column("id").to_numpy(), _vectors(part)
                at = 0
                while at < len(ids):
                    best.add(ids[at:at + size], vectors[at:at + size])
                    at, size = at + size, 2 * size
        if best is not None:
            yield best.rows()
    return search


def query_blocks(queries: DataFrame, queries_per_block: int = USERS_PER_BLOCK) -> int:
    """Into how many blocks to cut the queries of a search."""
    count = queries.count()
    return max(1, math.ceil(count / queries_per_block),
               min(default_parallelism(queries.sparkSession), count // LEAST_USERS_PER_BLOCK))


def store_items(items: DataFrame, path: str) -> None:
    """Write (id, features, ...) for :func:`search_stored`: the longest vectors first, null ones left out."""
    stored = items.filter("features is not null").withColumn("id", F.col("id").cast("long"))
    write_table(stored.withColumn("_length", norm("features")).orderBy(F.col("_length").desc(), "id").drop("_length"), path)


def stored_files(spark: SparkSession, path: str) -> list[str]:
    """The files of stored items, in their order."""
    return sorted(read_table(spark, path).inputFiles())


def read_stored(files: Sequence[str], columns: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Stored items from the first to the last."""
    for file in files:
        system, name = fs.FileSystem.from_uri(file)
        with system.open_input_file(name) as source:
            yield from filter(len, pq.ParquetFile(source).iter_batches(_READ_ITEMS, columns=list(columns)))


def _stored_search(files: Sequence[str], k: int, exclude_self: bool, step: int, first: int | None, finish: Callable, skip: bool):
    """Search the stored items for the queries of a partition, which are one block."""
    def compare(best: RunningTopK) -> None:
        left, size = math.inf if first is None else first, step
        for batch in read_stored(files, ["id", "features"]):
            batch = batch.slice(0, int(min(left, len(batch))))
            if not len(batch):
                return
            ids, vectors, at = batch.column("id").to_numpy(), _vectors(batch), 0
            if best.done(np.linalg.norm(vectors[0])):
                return
            while at < len(ids):
                best.add(ids[at:at + size], vectors[at:at + size])
                at, size = at + size, min(2 * size, max(step, _READ_ITEMS))
            left -= len(batch)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = [batch for batch in batches if len(batch)]
        if block:
            best = RunningTopK(np.concatenate([b.column("id").to_numpy() for b in block]),
                               np.concatenate([_vectors(b) for b in block]), k, exclude_self, skip)
            compare(best)
            yield from finish(best, block)
    return search


def _list_rows(best: RunningTopK, _: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    items, scores = best.lists()
    rows = pa.RecordBatch.from_arrays([pa.array(best.user_ids, pa.int32()), items, scores], ["query", "items", "scores"])
    # Spark takes in a batch as a whole, so it gets a part of the lists at a time.
    yield from (rows.slice(at, LEAST_USERS_PER_BLOCK) for at in range(0, len(rows), LEAST_USERS_PER_BLOCK))


def search_stored(queries: DataFrame, files: Sequence[str], k: int, *, exclude_self: bool = False,
                  queries_per_block: int = USERS_PER_BLOCK, candidates_per_step: int = ITEMS_PER_STEP,
                  first: int | None = None, skip: bool = True, finish: Callable = _list_rows,
                  schema: str = "query int, items array<int>, scores array<double>") -> DataFrame:
    """Exact top-k lists of ``queries`` (id, features, ...) among stored items, or the ``first`` of them.

    ``finish`` turns the lists of a block into Arrow batches of ``schema``. It takes the :class:`RunningTopK` and the
    batches of the block's queries with all their columns. Without ``skip`` every pair is scored.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    rows = queries.filter("features is not null").withColumn("id", F.col("id").cast("long"))
    return rows.repartition(query_blocks(rows, queries_per_block), "id").mapInArrow(
        _stored_search(files, k, exclude_self, candidates_per_step, first, finish, skip), schema)


def _named_rows(files: Sequence[str]) -> Callable:
    """The lists with the names of queries and items, which are read again from the stored items."""
    def finish(best: RunningTopK, block: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, scores = best.lists()
        listed, place = np.unique(items.flatten().to_numpy(), return_inverse=True)
        ids, names = [np.zeros(0, np.int64)], [pa.array([], pa.string())]
        for batch in read_stored(files, ["id", "name"]):
            found = np.isin(batch.column("id").to_numpy(), listed)
            ids.append(batch.column("id").to_numpy()[found])
            names.append(batch.column("name").filter(pa.array(found)))
        names = pa.concat_arrays(names).take(pa.array(np.argsort(np.concatenate(ids))))
        owners = pa.concat_arrays([batch.column("name") for batch in block])
        for at in range(0, len(owners), LEAST_USERS_PER_BLOCK):
            some = items.slice(at, LEAST_USERS_PER_BLOCK)
            start, end = items.offsets[at].as_py(), items.offsets[at + len(some)].as_py()
            bounds = pa.array(some.offsets.to_numpy() - start, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [owners.slice(at, len(some)), pa.ListArray.from_arrays(bounds, names.take(pa.array(place[start:end]))),
                 scores.slice(at, len(some))], ["query", "items", "scores"])
    return finish


def named_top_k(queries: DataFrame, candidates: DataFrame, k: int, **options) -> DataFrame:
    """Exact top-k candidates by dot product as flat rows of names: (query, rank, cand, score).

    Both inputs are (id int, name string, features) tables with unique ids. The names are put in where the lists are
    made, so that no row of a list has to be joined.
    """
    spark = queries.sparkSession
    path = work_path(spark, "search_items")
    store_items(candidates.select("id", "name", "features"), path)
    files = stored_files(spark, path)
    return _flat(search_stored(queries.select("id", "name", "features"), files, k, finish=_named_rows(files),
                               schema="query string, items array<string>, scores array<double>", **options))


def _flat(lists: DataFrame) -> DataFrame:
    return lists.select("query", F.posexplode(F.arrays_zip("items", "scores")).alias("_at", "_e")).select(
        "query", (F.col("_at") + 1).alias("rank"), F.col("_e.items").alias("cand"), F.col("_e.scores").alias("score"))


def top_lists(queries: DataFrame, candidates: DataFrame, k: int, **options) -> DataFrame:
    """Exact top-k candidates by dot product, one row per query: (query, items, scores), best first.

    Both inputs are (id int, features array<float|double>) tables; rows with null features are ignored. Ties are
    broken by candidate id ascending. With ``exclude_self`` a query never gets the candidate with its own id.
    """
    spark = queries.sparkSession
    path = work_path(spark, "search_items")
    store_items(candidates.select("id", "features"), path)
    found = search_stored(queries.select("id", "features"), stored_files(spark, path), k, **options)
    return found.filter(F.size("items") > 0)


def block_top_k(queries: DataFrame, candidates: DataFrame, k: int, **options) -> DataFrame:
    """The lists of :func:`top_lists` as flat rows (query, rank, cand, score)."""
    return _flat(top_lists(queries, candidates, k, **options))


def search_blocks(queries: DataFrame, candidates: DataFrame, k: int, partitions: int, exclude_self: bool = False,
                  step: int = ITEMS_PER_STEP) -> DataFrame:
    """Top-k candidates per query among those of its block ``_qb``: (query, rank, cand, score); both sides have
    (id, features, _qb)."""
    block, item = F.col("_qb").cast("long").alias("_qb"), F.col("id").cast("long").alias("id")
    rows = queries.select(block, F.lit(True).alias("_query"), item, "features", F.lit(0.0).alias("_length")).union(
        candidates.select(block, F.lit(False), item, "features", norm("features")))
    return (rows.repartition(partitions, "_qb")
            .sortWithinPartitions("_qb", F.col("_query").desc(), F.col("_length").desc(), "id")
            .mapInArrow(_block_search(k, exclude_self, step), "query int, rank int, cand int, score double"))


def lists_from_flat(flat: DataFrame, user_col: str = "user", item_col: str = "item",
                    score_col: str = "score", rank_col: str = "rank",
                    struct_item: str = "item", struct_score: str = "score") -> DataFrame:
    """Per-user lists from flat ranked rows: (user, recommendations array<struct>) in rank order.

    Each user's rows are at most k, so the collected list is bounded by k.
    """
    collected = flat.groupBy(user_col).agg(
        F.sort_array(F.collect_list(F.struct(F.col(rank_col).alias("r"), F.col(item_col).alias("i"),
                                             F.col(score_col).alias("s")))).alias("_l"))
    return collected.select(
        F.col(user_col),
        F.transform("_l", lambda e: F.struct(e["i"].alias(struct_item), e["s"].alias(struct_score)))
        .alias("recommendations"))


def recommendations(item: str, score: str, score_type: str = "double") -> Column:
    """The columns ``items`` and ``scores`` as one array<struct<item, score>>."""
    return F.arrays_zip("items", "scores").cast(f"array<struct<{item}:int,{score}:{score_type}>>").alias("recommendations")


def dot_top_k(user_factors: DataFrame, item_factors: DataFrame, k: int, **block_options) -> DataFrame:
    """(user, recommendations array<struct<item:int, score:double>>): the k items of highest dot
    product per user, ties by item id ascending; items already played are not removed."""
    return top_lists(user_factors, item_factors, k, **block_options).select(
        F.col("query").alias("user"), recommendations("item", "score"))


def flatten_lists(lists: DataFrame, user_col: str = "user", list_col: str = "recommendations",
                  item_field: str = "item", score_field: str = "score") -> DataFrame:
    """One row per list element: (user, rank 1-based, item, score); null or empty lists give none."""
    exploded = lists.select(F.col(user_col).alias("user"), F.posexplode(list_col).alias("_pos", "_e"))
    return exploded.select(
        "user", (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_e")[item_field].cast("int").alias("item"),
        F.col("_e")[score_field].cast("double").alias("score"))


def normalized(factors: DataFrame) -> DataFrame:
    """Unit-length copies of factor vectors in double; zero or null vectors are left out."""
    with_norm = factors.select("id", F.transform("features", lambda x: x.cast("double")).alias("_f")) \
        .withColumn("_n", F.sqrt(F.aggregate("_f", F.lit(0.0).cast("double"), lambda a, x: a + x * x)))
    return (with_norm.filter(F.col("_n").isNotNull() & (F.col("_n") > 0))
            .select("id", F.transform("_f", lambda x: x / F.col("_n")).alias("features")))


def similar_items(item_factors: DataFrame, n: int, **block_options) -> DataFrame:
    """For each item its n most similar other items by cosine: (id, position, neighbour_id, similarity)."""
    unit = normalized(item_factors)
    flat = block_top_k(unit, unit, n, exclude_self=True, **block_options)
    return flat.select(F.col("query").alias("id"), F.col("rank").alias("position"),
                       F.col("cand").alias("neighbour_id"),
                       F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "score")).alias("similarity"))


def similar_items_sharing(item_factors: DataFrame, groups: DataFrame, n: int, *,
                          queries_per_block: int = USERS_PER_BLOCK) -> DataFrame:
    """For each item the n most similar other items among those that share a group with it.

    ``groups`` has rows (id, group), such as the tags of tracks; repeated rows and null groups change nothing. Output:
    (id, position, neighbour_id, similarity, shared), with the number of shared groups. Every group is searched on its
    own, a large one in blocks of queries, and an item's best neighbours of all its groups are merged.
    """
    unit = normalized(item_factors)
    member = groups.select(F.col("id").cast("int").alias("id"), "group").filter("group is not null").distinct()
    member = member.join(unit.select("id"), "id", "left_semi")
    numbers = frequency_labels(member, "group", "number").filter("rows > 1").withColumn(
        "blocks", F.ceil(F.col("rows") / queries_per_block))
    placed = lookup_join(member, numbers, "group", key_rows=numbers.select("group", "rows")).join(unit, "id")
    first = F.shiftleft(F.col("number").cast("long"), 24)
    queries = placed.withColumn("_qb", first + F.pmod(F.xxhash64("id"), F.col("blocks")))
    candidates = placed.withColumn("_qb", F.explode(F.sequence(first, first + F.col("blocks") - 1)))
    work = numbers.agg(F.sum(F.col("rows") * F.col("blocks"))).first()[0] or 0
    partitions = max(default_parallelism(item_factors.sparkSession), math.ceil(work / ROWS_PER_PARTITION))
    found = search_blocks(queries, candidates, n, partitions, True, ITEMS_PER_STEP)
    best = Window.partitionBy("id").orderBy(F.col("similarity").desc(), F.col("neighbour_id").asc())
    nearest = (found.groupBy(F.col("query").alias("id"), F.col("cand").alias("neighbour_id"))
               .agg(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.max("score"))).alias("similarity"))
               .withColumn("position", F.row_number().over(best).cast("int")).filter(F.col("position") <= n))
    lists = member.groupBy("id").agg(F.collect_set("group").alias("groups"))
    popular = nearest.groupBy("neighbour_id").agg(F.count("*").alias("rows"))
    both = lookup_join(nearest, lists.withColumnsRenamed({"id": "neighbour_id", "groups": "theirs"}), "neighbour_id",
                       key_rows=popular).join(lists, "id")
    return both.select("id", "position", "neighbour_id", "similarity",
                       F.size(F.array_intersect("groups", "theirs")).alias("shared"))


# --- approximate search -----------------------------------------------------------------------

APPROX_USERS_PER_GROUP = 4096


@dataclass(frozen=True)
class ApproxReport:
    """Outcome of an approximate search: clusters probed per user, measured recall against
    exact search (ties counted as found), and wall time of both searches in seconds."""

    clusters: int
    probes: int
    recall: float
    approx_seconds: float
    exact_seconds: float


def _augmented_users(users: DataFrame) -> DataFrame:
    """User vectors with their norm appended, so a dot product with (centroid, radius) is the
    upper bound u.c + |u| r of the user's score for any item of that cluster."""
    f = F.transform("features", lambda x: x.cast("double"))
    n = F.sqrt(F.aggregate(f, F.lit(0.0).cast("double"), lambda a, x: a + x * x))
    return users.select("id", F.concat(f, F.array(n)).alias("features"))


def approx_top_k(user_factors: DataFrame, item_factors: DataFrame, k: int, *, recall_target: float = 0.9,
                 clusters: int | None = None, probes: int | None = None, seed: int = 1,
                 exact: DataFrame | None = None) -> tuple[DataFrame, ApproxReport]:
    """Approximate top-k items per user by searching only the most promising item clusters.

    Items are clustered with k-means; each user probes the clusters with the highest upper
    bound on its scores (u.c + |u| * radius) and scores their items exactly. The number of probes
    starts small and doubles until the measured recall against exact search reaches
    ``recall_target`` (probing every cluster is exact). Returns (user, recommendations
    array<struct<item, score>>) and an :class:`ApproxReport`.
    """
    import time

    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    spark = user_factors.sparkSession
    users = user_factors.filter(F.col("features").isNotNull()).select(
        F.col("id").cast("int").alias("id"), "features").cache()
    items = item_factors.filter(F.col("features").isNotNull()).select(
        F.col("id").cast("int").alias("id"), F.transform("features", lambda x: x.cast("double")).alias("features"))
    n_items = items.count()
    n_users = users.count()
    start = time.perf_counter()
    if exact is None:
        exact = block_top_k(users, items, k)
    exact = exact.cache()
    kth = exact.groupBy("query").agg(F.min("score").alias("_kth"), F.count(F.lit(1)).alias("_kn")).cache()
    kth.count()
    exact_seconds = time.perf_counter() - start

    start = time.perf_counter()
    n_clusters = clusters or max(1, int(round(math.sqrt(n_items))))
    km = KMeans(k=n_clusters, seed=seed, featuresCol="_v", predictionCol="cluster", maxIter=20)
    kmodel = km.fit(items.select(array_to_vector("features").alias("_v")))
    assigned = kmodel.transform(items.withColumn("_v", array_to_vector("features"))).drop("_v").cache()
    centers = spark.createDataFrame(
        [(i, [float(v) for v in c]) for i, c in enumerate(kmodel.clusterCenters())], "cluster int, center array<double>")
    radius = (assigned.join(F.broadcast(centers), "cluster")
              .select("cluster", F.sqrt(F.aggregate(F.zip_with("features", "center", lambda a, b: (a - b) * (a - b)),
                                                    F.lit(0.0).cast("double"), lambda s, x: s + x)).alias("_d"))
              .groupBy("cluster").agg(F.max("_d").alias("radius")))
    bounds = centers.join(radius, "cluster").select(
        F.col("cluster").alias("id"), F.concat("center", F.array("radius")).alias("features"))
    augmented = _augmented_users(users)
    n_real = assigned.select("cluster").distinct().count()
    p = probes or max(1, min(n_real, int(math.ceil(n_real / 16))))
    setup_seconds = time.perf_counter() - start
    while True:
        start = time.perf_counter()
        probe = block_top_k(augmented, bounds, p).select(F.col("query").alias("id"), F.col("cand").alias("cluster"))
        groups = max(1, int(math.ceil(n_users * p / (max(1, n_real) * APPROX_USERS_PER_GROUP))))
        q_rows = probe.join(users, "id").select(
            F.lit("q").alias("side"), "id", F.transform("features", lambda x: x.cast("double")).alias("features"),
            "cluster", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("_s"))
        c_rows = assigned.select(F.lit("c").alias("side"), "id", "features", "cluster",
                                 F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("_s"))
        scored = (q_rows.unionByName(c_rows).groupBy("cluster", "_s")
                  .applyInPandas(_block_scorer(k, False), "query int, cand int, score double, brank int"))
        best = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("cand").asc())
        flat = (scored.withColumn("rank", F.row_number().over(best).cast("int"))
                .filter(F.col("rank") <= F.lit(k)).select("query", "rank", "cand", "score")).cache()
        found = (flat.join(kth, "query")
                 .groupBy("query", "_kn").agg(F.sum(F.when(F.col("score") >= F.col("_kth") - F.abs(F.col("_kth")) * 1e-9,
                                                           1).otherwise(0)).alias("_f")))
        recall_row = kth.join(found.drop("_kn"), "query", "left").agg(
            F.avg(F.least(F.coalesce("_f", F.lit(0)), F.col("_kn")) / F.col("_kn")).alias("r")).first()
        recall = float(recall_row["r"] or 0.0)
        approx_seconds = setup_seconds + time.perf_counter() - start
        if recall >= recall_target or p >= n_real:
            break
        flat.unpersist()
        p = min(n_real, p * 2)
    report = ApproxReport(n_clusters, p, recall, approx_seconds, exact_seconds)
    lists = lists_from_flat(flat, user_col="query", item_col="cand").withColumnRenamed("query", "user")
    return lists, report

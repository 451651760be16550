"""Factor-model jobs: fitting, scoring, grid search, saved-model evaluation.

The tuning jobs fit implicit ALS on the labeled train split written by the preprocessing job,
recommend top-k tracks to the validation listeners and score the lists by mean average
precision (or score held-out pairs by RMSE). A grid search keeps one result row per point in a
results table; each finished point is also written on its own, so a restarted job skips the
points it already has. The best point (first best in grid order, NaN never wins) is saved as a
model folder; if no point scores, the job fails and saves nothing.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from threading import Lock

from pyspark import StorageLevel
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators import counts, factors, ranking, regression, topk
from playlens.plans.labeling import DEFAULT_TAIL_ROWS, prepare_indexed_splits, read_labeled_splits
from playlens.session import default_parallelism, passing_folder, work_path
from playlens.sources import path_exists, read_table, write_table

GRID_RANKS = (10, 20, 40, 60)
GRID_ALPHAS = (0.1, 0.2, 0.4)
GRID_REGS = (0.0, 0.001, 0.005, 0.01, 0.05, 0.1, 0.5)
RMSE_GRID_RANKS = (10, 25, 50, 100)
RMSE_GRID_ALPHAS = (0.25, 0.5, 0.75, 1.0)
RMSE_GRID_REGS = (0.01, 0.05, 0.1, 0.5, 1.0)
SHARD_POINTS = tuple(itertools.product((40, 60), (0.1, 0.2, 0.4), (0.001,)))
BASELINE_POINT = (20, 0.4, 0.0)
LOG_COUNT_POINT = (10, 0.1, 0.01)
ITERATIONS = 5
TUNING_K = 100
SEED = 1
# Ratings that one block of a fit holds: every block reads the factors, so fewer blocks read less.
RATINGS_PER_BLOCK = 10_000_000


class GridError(RuntimeError):
    """Raised when no grid point produced a usable metric."""


def mark_best(results: list[dict], metric: str, *, higher_is_better: bool) -> list[dict]:
    """Copy of ``results`` (in grid order) with ``is_best`` set on the first best row.

    NaN never wins. For a maximised metric a value of 0 does not count as a result either;
    when no row qualifies, :class:`GridError` is raised.
    """
    best_i, best_v = None, None
    for i, row in enumerate(results):
        v = row[metric]
        if v is None or (isinstance(v, float) and math.isnan(v)):
            continue
        if higher_is_better and v <= 0:
            continue
        if best_v is None or (v > best_v if higher_is_better else v < best_v):
            best_i, best_v = i, v
    if best_i is None:
        raise GridError(f"no grid point has a usable {metric} (all are {'0 or ' if higher_is_better else ''}NaN)")
    return [dict(row, is_best=(i == best_i)) for i, row in enumerate(results)]


# --- inputs ---------------------------------------------------------------------------------

@dataclass
class TuningInputs:
    """Persisted inputs shared by every fit of a job: train triples and evaluation truth."""

    train: DataFrame
    pairs: DataFrame
    sizes: DataFrame
    eval_rows: DataFrame
    _cached: list = field(default_factory=list)

    def release(self) -> None:
        for df in self._cached:
            df.unpersist()


def tuning_inputs(indexed: DataFrame, split: str = "validation", rating: str = "count") -> TuningInputs:
    """Train triples and truth of ``split`` from a labeled table (split, user_label,
    track_label, count [, log_count]) such as the preprocessing job's output."""
    train_rows = indexed.filter(F.col("split") == "train")
    train = factors.als_input(train_rows, rating_col=rating).persist(StorageLevel.MEMORY_AND_DISK)
    eval_rows = indexed.filter(F.col("split") == split).select(
        F.col("user_label").cast("int").alias("user_label"),
        F.col("track_label").cast("int").alias("track_label"), F.col("count").cast("bigint").alias("count"))
    pairs = ranking.truth_pairs(eval_rows).persist(StorageLevel.MEMORY_AND_DISK)
    sizes = ranking.truth_sizes(pairs).persist(StorageLevel.MEMORY_AND_DISK)
    return TuningInputs(train, pairs, sizes, eval_rows, [train, pairs, sizes])


def indexed_splits(spark: SparkSession, data_dir: str, labeled_dir: str | None = None,
                   n: int | None = DEFAULT_TAIL_ROWS) -> DataFrame:
    """The labeled splits stored in ``labeled_dir``, so that jobs and saved models share their labels.

    Without it the preprocessing job runs into a new work folder, on the last ``n`` train rows or
    on all of them if ``n`` is None.
    """
    if labeled_dir is not None:
        return read_labeled_splits(spark, labeled_dir)
    return prepare_indexed_splits(spark, data_dir, n)


# --- scoring a model ------------------------------------------------------------------------

def model_map(model: ALSModel, inputs: TuningInputs, k: int = TUNING_K) -> tuple[int, float]:
    """(users, MAP) of the model's top-k lists for the evaluation users that have factors."""
    recs = factors.recommend_for_users(model, inputs.sizes.select("user_label"), k).persist()
    try:
        hits = ranking.hits_from_lists(inputs.pairs, recs)
        users = ranking.scored_users(inputs.sizes, recs.select("user_label"))
        row = ranking.mean_average_precision(ranking.average_precision(hits, users), k).first()
        return int(row["users"]), float(row["map_value"])
    finally:
        recs.unpersist()


def exact_lists(model_or_factors, users: DataFrame, k: int) -> DataFrame:
    """Exact top-k lists (ties by track label) for ``users`` from a model or (user, item)
    factor tables: (user_label, recommendations array<struct<item, score>>)."""
    if isinstance(model_or_factors, ALSModel):
        uf, itf = model_or_factors.userFactors, model_or_factors.itemFactors
    else:
        uf, itf = model_or_factors
    wanted = uf.join(users.select(F.col(users.columns[0]).alias("id")).distinct(), "id", "left_semi")
    return topk.dot_top_k(wanted, itf, k).withColumnRenamed("user", "user_label")


def exact_map(model_or_factors, inputs: TuningInputs, k: int) -> tuple[int, float]:
    """(users, MAP) of exact top-k lists for the evaluation users with factors."""
    lists = exact_lists(model_or_factors, inputs.sizes.select("user_label"), k).persist()
    try:
        hits = ranking.hits_from_lists(inputs.pairs, lists, item_field="item")
        users = ranking.scored_users(inputs.sizes, lists.select("user_label"))
        row = ranking.mean_average_precision(ranking.average_precision(hits, users), k).first()
        return int(row["users"]), float(row["map_value"])
    finally:
        lists.unpersist()


def model_rmse(model_or_factors, inputs: TuningInputs) -> float:
    """RMSE of predicted preferences on evaluation pairs with a count; unknown pairs dropped."""
    if isinstance(model_or_factors, ALSModel):
        uf, itf = model_or_factors.userFactors, model_or_factors.itemFactors
    else:
        uf, itf = model_or_factors
    scored = factors.pair_scores(inputs.eval_rows.filter(F.col("count").isNotNull()), uf, itf, cold="drop")
    return float(regression.rmse(scored).first()["rmse"])


# --- grid search ----------------------------------------------------------------------------

def progress_path(output: str, inputs: TuningInputs, *settings) -> str:
    """Where results for these inputs and settings are kept; others have a folder of their own."""
    rows = [table.agg(F.count("*"), F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)"))).first()
            for table in (inputs.train, inputs.eval_rows)]
    key = repr(([tuple(row) for row in rows], settings))
    return f"{output.rstrip('/')}/progress/{hashlib.sha256(key.encode()).hexdigest()[:16]}"


def point_path(progress: str, rank: int, alpha: float, reg_param: float) -> str:
    """Where the result of one grid point is kept; it is finished if the folder has a _SUCCESS file."""
    return f"{progress}/point={rank}_{alpha}_{reg_param}"


def fits_at_once(ratings: int, slots: int, parallelism: int | None = None) -> tuple[int, int]:
    """(fits to run side by side, blocks of each): as few blocks as hold the ratings, as many fits as keep all slots busy.

    In each step of a fit every block reads the factors of the other side, so the reading grows with the blocks.
    """
    least = max(1, math.ceil(ratings / RATINGS_PER_BLOCK))
    fits = parallelism or max(1, slots // least)
    return fits, max(least, slots // fits)


def run_grid(
    spark: SparkSession,
    points: Sequence[tuple[int, float, float]],
    inputs: TuningInputs,
    *,
    metric: str = "map_value",
    k: int = TUNING_K,
    output: str,
    iterations: int = ITERATIONS,
    seed: int = SEED,
    parallelism: int | None = 1,
    save_best: bool = True,
) -> DataFrame:
    """Fit one model per (rank, alpha, reg_param) point and score it.

    ``output`` receives ``progress/`` (one row per finished point, reused by a restart with the same
    data, k, iterations and seed, also if the list of points changed), ``results/`` (the results table with ``is_best``) and ``best_model/``. ``metric`` is
    ``map_value`` (maximised) or ``rmse`` (minimised). ``parallelism`` > 1 fits several points
    at once from driver threads, None as many as the task slots allow; results keep grid order either way.
    """
    progress = progress_path(output, inputs, metric, k, iterations, seed)
    higher_is_better = metric == "map_value"
    points = [(int(r), float(a), float(g)) for r, a, g in points]
    finished: dict[tuple[int, float, float], float] = {}
    stored = [path for p in points if path_exists(spark, f"{(path := point_path(progress, *p))}/_SUCCESS")]
    if stored:
        for row in spark.read.parquet(*dict.fromkeys(stored)).collect():
            finished[(int(row["rank"]), float(row["alpha"]), float(row["reg_param"]))] = float(row[metric])
    done: dict[int, float] = {i: finished[p] for i, p in enumerate(points, start=1) if p in finished}
    best: dict[int, ALSModel] = {}  # only the best model so far: Spark stores the factors of each one held
    lock = Lock()
    parallelism, blocks = fits_at_once(inputs.train.count(), default_parallelism(spark), parallelism)

    def evaluate(run_no: int) -> None:
        rank, alpha, reg = points[run_no - 1]
        factors.free_finished_fits(spark)
        model = factors.fit_als(inputs.train, rank=rank, max_iter=iterations, reg_param=reg, alpha=alpha,
                                seed=seed, blocks=blocks, stored=stored)
        value = model_map(model, inputs, k)[1] if metric == "map_value" else model_rmse(model, inputs)
        row = spark.createDataFrame([(run_no, rank, alpha, reg, value)],
                                    f"run_no int, rank int, alpha double, reg_param double, {metric} double")
        write_table(row.coalesce(1), point_path(progress, rank, alpha, reg), mode="overwrite")
        with lock:
            done[run_no] = value
            rivals = sorted({run_no, *best})
            try:
                marks = mark_best([{metric: done[i]} for i in rivals], metric, higher_is_better=higher_is_better)
            except GridError:
                return
            if marks[rivals.index(run_no)]["is_best"]:
                best.clear()
                best[run_no] = model

    # The longest fits start first, so that none of them is left to run alone.
    todo = sorted((i for i in range(1, len(points) + 1) if i not in done), key=lambda i: -points[i - 1][0])
    with passing_folder(spark, "grid_ratings") as folder:
        stored = factors.store_ratings(inputs.train, folder, blocks) if todo else None
        if parallelism > 1:
            with ThreadPoolExecutor(max_workers=parallelism) as pool:
                list(pool.map(evaluate, todo))
        else:
            for run_no in todo:
                evaluate(run_no)

    results = [{"rank": points[i - 1][0], "alpha": points[i - 1][1], "reg_param": points[i - 1][2],
                metric: done[i]} for i in range(1, len(points) + 1)]
    marked = mark_best(results, metric, higher_is_better=higher_is_better)
    table = spark.createDataFrame(
        marked, f"rank int, alpha double, reg_param double, {metric} double, is_best boolean")
    # results and best model are rebuilt from the progress rows, so a restart replaces them
    write_table(table.coalesce(1), f"{output.rstrip('/')}/results", mode="overwrite")
    if save_best:
        best_no = next(i for i, row in enumerate(marked, start=1) if row["is_best"])
        model = best.get(best_no)
        if model is None:  # the best point was finished by an earlier run: refit it (same seed)
            rank, alpha, reg = points[best_no - 1]
            model = factors.fit_als(inputs.train, rank=rank, max_iter=iterations, reg_param=reg,
                                    alpha=alpha, seed=seed, blocks=blocks)
        factors.save_model(model, f"{output.rstrip('/')}/best_model", overwrite=True)
    return read_table(spark, f"{output.rstrip('/')}/results")


def full_grid() -> list[tuple[int, float, float]]:
    return list(itertools.product(GRID_RANKS, GRID_ALPHAS, GRID_REGS))


def rmse_grid() -> list[tuple[int, float, float]]:
    return list(itertools.product(RMSE_GRID_RANKS, RMSE_GRID_ALPHAS, RMSE_GRID_REGS))


# --- named jobs -----------------------------------------------------------------------------

def _fit_point(inputs: TuningInputs, point: tuple[int, float, float], iterations: int = ITERATIONS,
               seed: int = SEED, **options) -> ALSModel:
    rank, alpha, reg = point
    return factors.fit_als(inputs.train, rank=rank, max_iter=iterations, reg_param=reg, alpha=alpha,
                           seed=seed, **options)


def tune_als_map_grid(spark: SparkSession, data_dir: str,
                      points: Iterable[tuple[int, float, float]] | None = None,
                      output: str | None = None, parallelism: int | None = None,
                      labeled_dir: str | None = None) -> DataFrame:
    """The tuning job: an untuned fit first, then the rank x alpha x reg grid scored by MAP@100
    on validation; results table, progress for restarts, and the best model below ``output``."""
    inputs = tuning_inputs(indexed_splits(spark, data_dir, labeled_dir))
    try:
        baseline = _fit_point(inputs, BASELINE_POINT)
        users, value = model_map(baseline, inputs)
        print(f"untuned fit rank={BASELINE_POINT[0]} alpha={BASELINE_POINT[1]} reg={BASELINE_POINT[2]}: "
              f"MAP@{TUNING_K}={value:.6f} over {users} users")
        return run_grid(spark, list(points) if points is not None else full_grid(), inputs,
                        output=output or work_path(spark, "als_map_grid"), parallelism=parallelism)
    finally:
        inputs.release()


def tune_als_grid_shard(spark: SparkSession, data_dir: str,
                        points: Iterable[tuple[int, float, float]] = SHARD_POINTS,
                        output: str | None = None, parallelism: int | None = None,
                        labeled_dir: str | None = None) -> DataFrame:
    """One shard of the grid as its own job: results (first best within the shard), progress
    for restarts and the shard's best model below ``output``."""
    inputs = tuning_inputs(indexed_splits(spark, data_dir, labeled_dir))
    try:
        return run_grid(spark, list(points), inputs, output=output or work_path(spark, "als_grid_shard"),
                        parallelism=parallelism)
    finally:
        inputs.release()


def merge_shard_tables(shards: Sequence[DataFrame], grid_order: Sequence[tuple[int, float, float]],
                       metric: str = "map_value") -> DataFrame:
    """Merge shard result tables (rank, alpha, reg_param, metric): one row per point, the later
    shard in ``shards`` order wins; ``is_best`` = highest metric, ties to the earliest point of
    ``grid_order``; NaN never wins."""
    spark = shards[0].sparkSession
    tagged = None
    for i, shard in enumerate(shards):
        part = shard.select(F.col("rank").cast("int"), F.col("alpha").cast("double"),
                            F.col("reg_param").cast("double"), F.col(metric).cast("double"),
                            F.lit(i).alias("_shard"))
        tagged = part if tagged is None else tagged.unionByName(part)
    order = {(int(r), float(a), float(g)): n for n, (r, a, g) in enumerate(grid_order)}
    # a merged grid has at most one row per grid point, a bounded table
    latest = {}
    for row in tagged.collect():
        key = (row["rank"], row["alpha"], row["reg_param"])
        if key not in latest or row["_shard"] >= latest[key]["_shard"]:
            latest[key] = row.asDict()
    rows = sorted(latest.values(), key=lambda r: order.get((r["rank"], r["alpha"], r["reg_param"]), len(order)))
    marked = mark_best([{k: r[k] for k in ("rank", "alpha", "reg_param", metric)} for r in rows],
                       metric, higher_is_better=(metric == "map_value"))
    return spark.createDataFrame(marked, f"rank int, alpha double, reg_param double, {metric} double, is_best boolean")


def merge_grid_shards(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Run two shards of the grid (ranks {10, 20} and {40, 60}, alphas {0.1, 0.2, 0.4},
    reg 0.001) as separate jobs, then merge their result tables and pick the overall best."""
    shard_points = [list(itertools.product((10, 20), GRID_ALPHAS, (0.001,))),
                    list(itertools.product((40, 60), GRID_ALPHAS, (0.001,)))]
    base = output or work_path(spark, "als_grid_shards")
    labeled = f"{base}/labeled"
    prepare_indexed_splits(spark, data_dir, output=labeled)
    tables = [tune_als_grid_shard(spark, data_dir, pts, output=f"{base}/shard{i}", labeled_dir=labeled)
              for i, pts in enumerate(shard_points, start=1)]
    merged = merge_shard_tables(tables, full_grid())
    write_table(merged.coalesce(1), f"{base}/merged")
    return read_table(spark, f"{base}/merged")


def tune_als_rmse_grid(spark: SparkSession, data_dir: str,
                       points: Iterable[tuple[int, float, float]] | None = None,
                       output: str | None = None, parallelism: int | None = None,
                       labeled_dir: str | None = None) -> DataFrame:
    """Early tuning job: the grid scored by validation RMSE (unknown pairs dropped), lowest wins."""
    inputs = tuning_inputs(indexed_splits(spark, data_dir, labeled_dir))
    try:
        table = run_grid(spark, list(points) if points is not None else rmse_grid(), inputs, metric="rmse",
                         output=output or work_path(spark, "als_rmse_grid"), parallelism=parallelism)
        return table
    finally:
        inputs.release()


def tune_als_log_counts(spark: SparkSession, data_dir: str,
                        points: Iterable[tuple[int, float, float]] = (LOG_COUNT_POINT,),
                        output: str | None = None,
                        labeled_dir: str | None = None) -> DataFrame:
    """ALS with log(count + 1) as preference strength, scored by MAP@100 on validation."""
    indexed = counts.with_log_counts(indexed_splits(spark, data_dir, labeled_dir))
    inputs = tuning_inputs(indexed, rating="log_count")
    try:
        return run_grid(spark, list(points), inputs, output=output or work_path(spark, "als_log_counts"))
    finally:
        inputs.release()


def als_factors(spark: SparkSession, data_dir: str, rank: int = 10, iterations: int = ITERATIONS,
                reg_param: float = 0.1, alpha: float = 1.0, seed: int = SEED) -> DataFrame:
    """(side, id, features): user and item factors of implicit ALS on the labeled train rows."""
    from playlens.plans.data import PlayData

    triples = factors.als_input(PlayData(spark, data_dir).labeled_split("train"))
    model = factors.fit_als(triples, rank=rank, max_iter=iterations, reg_param=reg_param, alpha=alpha, seed=seed)
    return factors.factor_table(model)


def train_als_single(spark: SparkSession, data_dir: str, rank: int = 5, iterations: int = 2,
                     output: str | None = None,
                     labeled_dir: str | None = None) -> DataFrame:
    """Early training job: one fit (rank 5, 2 iterations, cold users dropped), saved; returns
    the item factors (id, features)."""
    inputs = tuning_inputs(indexed_splits(spark, data_dir, labeled_dir))
    try:
        model = factors.fit_als(inputs.train, rank=rank, max_iter=iterations, seed=SEED, cold_start="drop")
        path = output or work_path(spark, "als_single")
        factors.save_model(model, path)
        return factors.load_model(path).itemFactors.select("id", "features")
    finally:
        inputs.release()


def als_baseline_map(spark: SparkSession, data_dir: str, k: int = TUNING_K,
                     labeled_dir: str | None = None) -> DataFrame:
    """(rank, alpha, reg_param, users, map_value) of the untuned fit's top-100 on validation."""
    inputs = tuning_inputs(indexed_splits(spark, data_dir, labeled_dir, n=None))
    try:
        model = _fit_point(inputs, BASELINE_POINT)
        users, value = model_map(model, inputs, k)
    finally:
        inputs.release()
    rank, alpha, reg = BASELINE_POINT
    return spark.createDataFrame([(rank, alpha, reg, users, value)],
                                 "rank int, alpha double, reg_param double, users bigint, map_value double")


def compare_count_transforms(spark: SparkSession, data_dir: str, threshold: int = 2,
                             point: tuple[int, float, float] = LOG_COUNT_POINT, k: int = TUNING_K,
                             labeled_dir: str | None = None) -> DataFrame:
    """Validation MAP@100 of ALS fitted on raw counts, log counts and counts > ``threshold``."""
    indexed = counts.with_log_counts(indexed_splits(spark, data_dir, labeled_dir, n=None)).persist()
    variants = {
        "raw": (indexed, "count"),
        "log": (indexed, "log_count"),
        f"drop_gt_{threshold}": (indexed.filter((F.col("split") != "train") | (F.col("count") > threshold)), "count"),
    }
    rows = []
    try:
        for name, (table, rating) in variants.items():
            inputs = tuning_inputs(table, rating=rating)
            try:
                model = _fit_point(inputs, point)
                users, value = model_map(model, inputs, k)
                rows.append((name, inputs.train.count(), users, value))
            finally:
                inputs.release()
    finally:
        indexed.unpersist()
    return spark.createDataFrame(rows, "variant string, train_rows bigint, users bigint, map_value double")


def evaluate_saved_model(spark: SparkSession, data_dir: str, k: int = 10, model_path: str | None = None,
                         labeled_dir: str | None = None) -> DataFrame:
    """(k, users, map_value) of a saved model's exact top-k lists on the test split.

    A model given by ``model_path`` needs the ``labeled_dir`` it was fitted on: its factors are keyed
    by the labels stored there. Without ``model_path`` the untuned model is fitted and saved first, then loaded back.
    """
    if model_path is not None and labeled_dir is None:
        raise ValueError("a saved model can only be evaluated with the labeled splits it was fitted on")
    inputs = tuning_inputs(indexed_splits(spark, data_dir, labeled_dir), split="test")
    try:
        if model_path is None:
            model_path = work_path(spark, "saved_model")
            factors.save_model(_fit_point(inputs, BASELINE_POINT), model_path)
        model = factors.load_model(model_path)
        users, value = exact_map(model, inputs, k)
    finally:
        inputs.release()
    return spark.createDataFrame([(k, users, value)], "k int, users bigint, map_value double")


def evaluate_test_top500(spark: SparkSession, data_dir: str, ks: Sequence[int] = (10, 100, 500),
                         tuned: str | None = None,
                         labeled_dir: str | None = None) -> DataFrame:
    """Final test evaluation of the tuning job's best model: top-500 lists scored at each k.

    map_value is the mean average precision over the full lists, the same in every row.

    ``tuned`` is the output folder of :func:`tune_als_map_grid`, and ``labeled_dir`` the labels that it was
    tuned on: its factors are keyed by them. Without ``tuned`` the tuning job runs first, on ``labeled_dir`` if given.
    """
    if tuned is not None and labeled_dir is None:
        raise ValueError("a tuned model can only be evaluated with the labeled splits it was fitted on")
    if labeled_dir is None:
        labeled_dir = work_path(spark, "indexed_splits")
        prepare_indexed_splits(spark, data_dir, output=labeled_dir)
    if tuned is None:
        tuned = work_path(spark, "als_map_grid")
        tune_als_map_grid(spark, data_dir, output=tuned, labeled_dir=labeled_dir)
    model = factors.load_model(f"{tuned.rstrip('/')}/best_model")
    inputs = tuning_inputs(indexed_splits(spark, data_dir, labeled_dir), split="test")
    depth = max(ks)
    try:
        lists = exact_lists(model, inputs.sizes.select("user_label"), depth).persist()
        hits = ranking.hits_from_lists(inputs.pairs, lists, item_field="item").persist()
        users = ranking.scored_users(inputs.sizes, lists.select("user_label")).persist()
        at_k = ranking.ranking_at_k(hits, users, ks)
        full = ranking.mean_average_precision(ranking.average_precision(hits, users), depth).first()["map_value"]
        out = at_k.withColumn("map_value", F.lit(full).cast("double")).select(
            "k", "users", "map_value", "precision_at_k", "recall_at_k", "map_at_k", "ndcg_at_k")
        result = out.collect()
        lists.unpersist(), hits.unpersist(), users.unpersist()
    finally:
        inputs.release()
    return spark.createDataFrame(result, out.schema)


"""Factor-model queries: fitted factors, saved models, recommendations, pair scores, similar
tracks, exports.

Models are fitted on the labeled train rows of the shared label tables with the library's
default point (rank 10, 5 iterations, reg_param 0.1, alpha 1.0, seed 1) unless told otherwise.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators import factors, missed, ranking, regression, topk
from playlens.operators.fast_search import build_search_index, recall_of, search_index
from playlens.operators.fold_in import fold_in
from playlens.operators.indexing import apply_labels, frequency_labels, label_to_id
from playlens.operators.joins import key_filter, lookup_join
from playlens.plans.data import PlayData
from playlens.session import work_path
from playlens.sources import read_table, write_table

DEFAULT_POINT = {"rank": 10, "max_iter": 5, "reg_param": 0.1, "alpha": 1.0, "seed": 1}


@dataclass
class FittedModel:
    data: PlayData
    model: ALSModel
    settings: dict

    @property
    def user_factors(self) -> DataFrame:
        return self.model.userFactors

    @property
    def item_factors(self) -> DataFrame:
        return self.model.itemFactors


def fit_default(spark: SparkSession, data_dir: str, **overrides) -> FittedModel:
    """Fit ALS on the labeled train rows of a data folder."""
    data = PlayData(spark, data_dir)
    triples = factors.als_input(data.labeled_split("train"))
    settings = {**DEFAULT_POINT, **overrides}
    return FittedModel(data, factors.fit_als(triples, **settings), settings)


def model_roundtrip(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Fit, save the model folder, load it again; returns the loaded (side, id, features)."""
    fitted = fit_default(spark, data_dir)
    path = output or work_path(spark, "model")
    factors.save_model(fitted.model, path)
    return factors.factor_table(factors.load_model(path))


def save_with_labels(fitted: FittedModel, path: str) -> None:
    """Save a model together with its settings and the label tables that its factors are keyed by."""
    save_model_folder(fitted.model, fitted.settings, fitted.data.user_labels, fitted.data.track_labels, path)


def save_model_folder(model: ALSModel, settings: dict, users: DataFrame, tracks: DataFrame, path: str) -> None:
    """Write a new folder with a model, its settings and its label tables; the settings come last."""
    factors.save_model(model, f"{path}/model")
    write_table(users.select("user_id", "user_label"), f"{path}/user_labels")
    write_table(tracks.select("track_id", "track_label"), f"{path}/track_labels")
    write_table(users.sparkSession.createDataFrame([settings]).coalesce(1), f"{path}/settings")


def _named_lists(user_factors: DataFrame, item_factors: DataFrame, users: DataFrame, tracks: DataFrame, k: int) -> DataFrame:
    """(user_id, position, track_id, rating): the top ``k`` tracks of each user under the ids that the labels stand for."""
    named_users = lookup_join(user_factors, users.select(F.col("user_label").alias("id"), F.col("user_id").alias("name")), "id")
    named_items = lookup_join(item_factors, tracks.select(F.col("track_label").alias("id"), F.col("track_id").alias("name")), "id")
    return topk.named_top_k(named_users, named_items, k).toDF("user_id", "position", "track_id", "rating")


def deliver_recommendations(spark: SparkSession, data_dir: str, k: int = 500, saved: str | None = None,
                            output: str | None = None) -> DataFrame:
    """Every listener's top ``k`` tracks under their original ids: (user_id, position, track_id, rating), written.

    ``saved`` is a folder written by :func:`save_with_labels`. Only that folder is read then, so plays
    and tracks added since the fit change nothing. Without it a model is fitted and saved first.
    """
    if saved is None:
        saved = work_path(spark, "saved_model")
        save_with_labels(fit_default(spark, data_dir), saved)
    model = factors.load_model(f"{saved}/model")
    lists = _named_lists(model.userFactors, model.itemFactors, read_table(spark, f"{saved}/user_labels"),
                         read_table(spark, f"{saved}/track_labels"), k)
    path = output or work_path(spark, "recommendations")
    write_table(lists.withColumn("rating", F.col("rating").cast("float")), path)
    return read_table(spark, path)


def recommend_new_listeners(spark: SparkSession, data_dir: str, k: int = 500, saved: str | None = None,
                            output: str | None = None) -> DataFrame:
    """Top ``k`` tracks for listeners who joined after the fit: (user_id, position, track_id, rating).

    New are the listeners of the validation and test plays whom the model doesn't know. Their vectors come from
    their own plays there, with the model's item factors and settings; the model stays as it is. Listeners
    without a count above 0 on a known track are left out. ``saved`` is a folder written by
    :func:`save_with_labels`; without it a model is fitted and saved first. Below ``output``, ``vectors``
    receives the new listeners' vectors and ``lists`` the result.
    """
    if saved is None:
        saved = work_path(spark, "saved_model")
        save_with_labels(fit_default(spark, data_dir), saved)
    model, settings = factors.load_model(f"{saved}/model"), read_table(spark, f"{saved}/settings").first()
    tracks = read_table(spark, f"{saved}/track_labels")
    known = read_table(spark, f"{saved}/user_labels").withColumnRenamed("user_label", "id").join(
        model.userFactors.select("id"), "id", "left_semi")
    data = PlayData(spark, data_dir)
    plays = key_filter(data.validation.union(data.test).filter("user_id is not null"), known, "user_id", how="left_anti")
    users = frequency_labels(plays, "user_id", "user_label")
    triples = factors.als_input(apply_labels(plays, users, tracks))
    vectors = fold_in(triples, model.itemFactors, alpha=settings["alpha"], reg_param=settings["reg_param"])
    path = output or work_path(spark, "new_listeners")
    write_table(lookup_join(vectors.withColumnRenamed("id", "user_label"), users.drop("rows"), "user_label"), f"{path}/vectors")
    vectors = read_table(spark, f"{path}/vectors").select(F.col("user_label").alias("id"), "features")
    write_table(_named_lists(vectors, model.itemFactors, users, tracks, k), f"{path}/lists")
    return read_table(spark, f"{path}/lists")


def recommend_for_eval_users(spark: SparkSession, data_dir: str, k: int = 100,
                             split: str = "validation") -> DataFrame:
    """Top-k (track_label, rating) lists from the model for the listeners of an evaluation split."""
    fitted = fit_default(spark, data_dir)
    users = fitted.data.labeled_split(split).select("user_label").distinct()
    return factors.recommend_for_users(fitted.model, users, k)


def recommend_all_users(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Top-k (track_label, rating) lists for every listener the model knows."""
    return factors.recommend_all(fit_default(spark, data_dir).model, k)


def dot_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Exact top-k items per user by dot product of the fitted factor tables (ties by item id)."""
    fitted = fit_default(spark, data_dir)
    return topk.dot_top_k(fitted.user_factors, fitted.item_factors, k)


def recommend_flat(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The exact top-k lists flattened: (user, rank, item, score)."""
    return topk.flatten_lists(dot_top_k(spark, data_dir, k))


def _validation_pair_scores(spark: SparkSession, data_dir: str, cold: str) -> DataFrame:
    fitted = fit_default(spark, data_dir)
    pairs = fitted.data.labeled_split("validation").select("user_label", "track_label", "count")
    return factors.pair_scores(pairs, fitted.user_factors, fitted.item_factors, cold=cold)


def pair_scores_nan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted preference per labeled validation row; NaN where a side has no factors."""
    return _validation_pair_scores(spark, data_dir, "nan")


def pair_scores_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted preference per labeled validation row that both sides of the model know."""
    return _validation_pair_scores(spark, data_dir, "drop")


def rmse_cold_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of predictions on validation rows with a count, under the NaN and drop rules."""
    return regression.rmse_by_cold_strategy(pair_scores_nan(spark, data_dir))


def missed_plays_analysis(spark: SparkSession, data_dir: str, k: int = 500) -> DataFrame:
    """Found and missed test plays of the fitted model's top-k lists, by bands of listener activity and track popularity:
    (user_band, track_band, truth_pairs, rec_pairs, found_pairs, recall)."""
    fitted = fit_default(spark, data_dir)
    train = factors.als_input(fitted.data.labeled_split("train")).select("user", "item").distinct()
    truth = ranking.truth_pairs(fitted.data.labeled_split("test")).toDF("user", "item")
    catalog = fitted.data.track_labels.select(F.col("track_label").alias("id"))
    return missed.missed_plays(fitted.user_factors, fitted.item_factors, train, truth, catalog, k)


def similar_tracks(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For each item its n nearest other items by cosine similarity of the factor vectors."""
    return topk.similar_items(fit_default(spark, data_dir).item_factors, n)


def similar_tracks_by_tag(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For each item its n nearest other items among those that share a tag with it, exactly as stored:
    (id, position, neighbour_id, similarity, shared_tags, is_nearest). ``is_nearest`` tells whether the neighbour
    is also among the n nearest of all items."""
    fitted = fit_default(spark, data_dir)
    tags = lookup_join(fitted.data.track_tags.select("track_id", "tag"), fitted.data.track_labels, "track_id")
    by_tag = topk.similar_items_sharing(fitted.item_factors, tags.select(
        F.col("track_label").alias("id"), F.col("tag").alias("group")), n)
    nearest = topk.similar_items(fitted.item_factors, n).select("id", "neighbour_id", F.lit(True).alias("is_nearest"))
    return by_tag.withColumnRenamed("shared", "shared_tags").join(nearest, ["id", "neighbour_id"], "left").select(
        "id", "position", "neighbour_id", "similarity", "shared_tags", F.coalesce("is_nearest", F.lit(False)).alias("is_nearest"))


def factor_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item factors in long form (id, dim, value), read back from the saved model's files."""
    from playlens.operators.explore import factor_columns as long_form

    fitted = fit_default(spark, data_dir)
    path = work_path(spark, "model")
    factors.save_model(fitted.model, path)
    return long_form(read_table(spark, f"{path}/itemFactors"))


def export_item_factors(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Item vectors with original track ids, titles and artist names, written for outside search."""
    fitted = fit_default(spark, data_dir)
    data = fitted.data
    path_model = work_path(spark, "model")
    factors.save_model(fitted.model, path_model)
    item_factors = read_table(spark, f"{path_model}/itemFactors")
    ids = label_to_id(item_factors.select("id"), data.track_labels)
    named = item_factors.join(ids.distinct(), "id")
    meta = data.track_meta.select("track_id", "title", "artist_name")
    out = lookup_join(named, meta, "track_id", how="left").select("track_id", "title", "artist_name", "features")
    path = output or work_path(spark, "item_factor_export")
    write_table(out, path)
    return read_table(spark, path)


def fast_search_evaluation(spark: SparkSession, data_dir: str, k: int = 500, shares: Sequence[float] = (0.05, 0.1, 0.2, 0.4, 1.0),
                           output: str | None = None) -> DataFrame:
    """What a search in the stored index finds and saves against exact search, for the test listeners.

    One row per setting, a share of the index in ascending order: (setting, k, users, tracks, recall, scored_share, search_seconds,
    exact_seconds). Below ``output``, ``index`` keeps the index and ``lists-...`` the lists of each setting.
    """
    fitted = fit_default(spark, data_dir)
    path = output or work_path(spark, "fast_search")
    build_search_index(fitted.item_factors, f"{path}/index")
    tested = fitted.data.labeled_split("test").select(F.col("user_label").alias("id")).distinct()
    write_table(fitted.user_factors.join(tested, "id", "left_semi"), f"{path}/users")
    users = read_table(spark, f"{path}/users")

    def timed(name: str, share: float, skip: bool) -> tuple[DataFrame, float]:
        start = time.perf_counter()
        write_table(search_index(spark, f"{path}/index", users, k, share, skip=skip), f"{path}/lists-{name}")
        return read_table(spark, f"{path}/lists-{name}"), time.perf_counter() - start

    # The first search also starts workers and compiles code, so it isn't timed.
    search_index(spark, f"{path}/index", users, k, min(shares)).write.format("noop").mode("overwrite").save()
    exact, exact_seconds = timed("exact", 1.0, False)
    n_users, tracks, rows = users.count(), read_table(spark, f"{path}/index").count(), []
    for setting, share in enumerate(sorted(shares), 1):
        lists, seconds = timed(str(setting), share, True)
        scored = lists.agg(F.sum("scored")).first()[0] or 0
        rows.append((setting, k, n_users, tracks, recall_of(lists, exact), scored / max(1, n_users * tracks), seconds, exact_seconds))
    return spark.createDataFrame(rows, "setting int, k int, users long, tracks long, recall double, scored_share double, "
                                       "search_seconds double, exact_seconds double")


def approx_top_k(spark: SparkSession, data_dir: str, k: int = 10, recall_target: float = 0.9) -> DataFrame:
    """Approximate top-k items for the validation listeners by probing k-means item clusters,
    with recall and time measured against exact search (printed)."""
    fitted = fit_default(spark, data_dir)
    users = fitted.data.labeled_split("validation").select(F.col("user_label").alias("id")).distinct()
    wanted = fitted.user_factors.join(users, "id", "left_semi")
    lists, report = topk.approx_top_k(wanted, fitted.item_factors, k, recall_target=recall_target)
    print(f"approximate top-{k}: {report.probes} of {report.clusters} clusters probed, recall {report.recall:.4f}, "
          f"{report.approx_seconds:.2f}s against {report.exact_seconds:.2f}s for exact search")
    return lists

"""Evaluation jobs with the popularity recommender: lists, hits, ranking metrics, RMSE, error
analysis, readable lists.

The popularity recommender gives every user the same list (the k tracks with the largest train
play totals). It is the project's checkable reference model: every metric below can also be
computed for the factor models in :mod:`playlens.plans.tuning`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions.counts import decade
from playlens.operators import bias, hits, ranking, regression, topk
from playlens.operators.joins import lookup_join
from playlens.plans.data import PlayData
from playlens.session import work_path
from playlens.sources import read_table, write_table

DEFAULT_K = 100
DEFAULT_KS = (10, 100, 500)
DEFAULT_GRID_KS = (10, 50, 100)

RECOMMENDATIONS_WITH_METADATA_SQL = """
-- the popularity list of each validation listener (with train rows), with ids, titles and artists
WITH ul AS (SELECT user_id, CAST(row_number() OVER (ORDER BY rows DESC, user_id) - 1 AS INTEGER) AS user_label
            FROM (SELECT user_id, COUNT(*) AS rows FROM plays_train WHERE user_id IS NOT NULL GROUP BY user_id)),
     tl AS (SELECT track_id, CAST(row_number() OVER (ORDER BY track_id) - 1 AS INTEGER) AS track_label FROM track_meta),
     tr AS (SELECT ul.user_label, tl.track_label, p.count FROM plays_train p JOIN ul USING (user_id) JOIN tl USING (track_id)),
     pop AS (SELECT CAST(row_number() OVER (ORDER BY total DESC, track_label) AS INTEGER) AS position, track_label
             FROM (SELECT track_label, SUM(count) AS total FROM tr WHERE count IS NOT NULL GROUP BY track_label)
             ORDER BY total DESC, track_label LIMIT {k}),
     users AS (SELECT DISTINCT ul.user_label, ul.user_id FROM plays_validation p JOIN ul USING (user_id)
               JOIN tl USING (track_id) WHERE ul.user_label IN (SELECT user_label FROM tr))
SELECT u.user_id, p.position, tl.track_id, m.title, m.artist_name, CASE WHEN m.year = 0 THEN NULL ELSE m.year END AS year,
       EXISTS (SELECT 1 FROM tr WHERE tr.user_label = u.user_label AND tr.track_label = p.track_label) AS already_played
FROM users u, pop p JOIN tl USING (track_label) JOIN track_meta m USING (track_id)
"""


@dataclass
class SharedListEvaluation:
    """A shared list scored on an evaluation split: the list, truth pairs, scored users, hits."""

    shared: DataFrame
    pairs: DataFrame
    users: DataFrame
    hits: DataFrame


def evaluate_shared_list(data: PlayData, k: int, split: str = "validation") -> SharedListEvaluation:
    """Popularity top-k scored against ``split``: only users with truth and with labeled train
    rows (the users the list is given to) are scored."""
    train = data.labeled_split("train")
    shared = topk.popularity_top_k(train, k)
    pairs = ranking.truth_pairs(data.labeled_split(split))
    users = ranking.scored_users(ranking.truth_sizes(pairs), train.select("user_label"))
    scored_pairs = pairs.join(users.select("user_label"), "user_label", "left_semi")
    return SharedListEvaluation(shared, scored_pairs, users, ranking.hits_from_shared_list(scored_pairs, shared))


def _shared_list_literal(shared: DataFrame) -> F.Column:
    """The k labels of a shared list in order, as an array literal (k is bounded by the caller)."""
    labels = [r["track_label"] for r in shared.orderBy("position").select("track_label").collect()]
    return F.array(*[F.lit(int(x)) for x in labels]).cast("array<int>")


def popularity_top_k(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """(position, track_label, total): the k tracks with the most train plays."""
    return topk.popularity_top_k(PlayData(spark, data_dir).labeled_split("train"), k)


def truth_vs_recs(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, split: str = "validation") -> DataFrame:
    """(user_label, tracks, recommendations) for users with truth and a list."""
    data = PlayData(spark, data_dir)
    ev = evaluate_shared_list(data, k, split)
    truth = ranking.truth_lists(data.labeled_split(split)).join(ev.users.select("user_label"), "user_label")
    return truth.select("user_label", "tracks", _shared_list_literal(ev.shared).alias("recommendations"))


def user_average_precision(spark: SparkSession, data_dir: str, k: int = DEFAULT_K,
                           split: str = "validation") -> DataFrame:
    """(user_label, n_truth, hits, ap) of the popularity list per evaluation user."""
    ev = evaluate_shared_list(PlayData(spark, data_dir), k, split)
    return ranking.average_precision(ev.hits, ev.users)


def map_full(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, split: str = "validation") -> DataFrame:
    """(k, users, map_value): mean average precision of the popularity list."""
    ev = evaluate_shared_list(PlayData(spark, data_dir), k, split)
    return ranking.mean_average_precision(ranking.average_precision(ev.hits, ev.users), k)


def ranking_metrics_at_k(spark: SparkSession, data_dir: str, ks: Sequence[int] = DEFAULT_KS,
                         split: str = "validation") -> DataFrame:
    """(k, users, precision_at_k, recall_at_k, map_at_k, ndcg_at_k) for each cut-off k."""
    ev = evaluate_shared_list(PlayData(spark, data_dir), max(ks), split)
    return ranking.ranking_at_k(ev.hits, ev.users, ks)


def rec_hits(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, split: str = "test") -> DataFrame:
    """Test rows whose track is on the popularity list: (user_label, track_label, position,
    score, count)."""
    data = PlayData(spark, data_dir)
    shared = topk.popularity_top_k(data.labeled_split("train"), k)
    return hits.shared_list_hits(data.labeled_split(split), shared)


def hit_ranks_global(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Dense ranks of all hits by score and by true count (nulls last)."""
    h = rec_hits(spark, data_dir, k)
    ranked = hits.dense_rank_desc(hits.dense_rank_desc(h, "score", "score_rank"), "count", "count_rank")
    return ranked.select("user_label", "track_label", "score_rank", "count_rank")


def hit_ranks_per_user(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Dense ranks of each user's hits by score and by true count (nulls last)."""
    h = rec_hits(spark, data_dir, k)
    ranked = hits.dense_rank_desc(hits.dense_rank_desc(h, "score", "score_rank", ["user_label"]),
                                  "count", "count_rank", ["user_label"])
    return ranked.select("user_label", "track_label", "score_rank", "count_rank")


def item_mean_rmse(spark: SparkSession, data_dir: str, split: str = "validation") -> DataFrame:
    """(pairs, rmse) of each track's mean train count as the prediction."""
    data = PlayData(spark, data_dir)
    return regression.item_mean_rmse(data.labeled_split("train"), data.labeled_split(split))


def grid_best(spark: SparkSession, data_dir: str, ks: Sequence[int] = DEFAULT_GRID_KS,
              output: str | None = None) -> DataFrame:
    """A small grid over the popularity list length, scored by MAP, with the first best marked.

    The results table is written only when some point scores above 0; otherwise the job fails.
    """
    from playlens.plans.tuning import mark_best  # the grid bookkeeping is shared with ALS tuning

    data = PlayData(spark, data_dir)
    results = []
    for run_no, k in enumerate(ks, start=1):
        ev = evaluate_shared_list(data, k)
        row = ranking.mean_average_precision(ranking.average_precision(ev.hits, ev.users), k).first()
        results.append({"run_no": run_no, "k": int(k), "map_value": float(row["map_value"])})
    marked = mark_best(results, "map_value", higher_is_better=True)
    table = spark.createDataFrame(marked, "run_no int, k int, map_value double, is_best boolean")
    path = output or work_path(spark, "popularity_grid")
    write_table(table.coalesce(1), path)
    return read_table(spark, path)


def recommendations_with_metadata(spark: SparkSession, data_dir: str, k: int = DEFAULT_K,
                                  split: str = "validation") -> DataFrame:
    """Readable lists: (user_id, position, track_id, title, artist_name, year, already_played)."""
    data = PlayData(spark, data_dir)
    ev = evaluate_shared_list(data, k, split)
    listed = ev.users.select("user_label").select(
        "user_label", F.posexplode(_shared_list_literal(ev.shared)).alias("_pos", "track_label"))
    listed = listed.select("user_label", (F.col("_pos") + 1).cast("int").alias("position"), "track_label")
    played = (data.labeled_split("train").select("user_label", "track_label").distinct()
              .withColumn("already_played", F.lit(True)))
    with_played = listed.join(played, ["user_label", "track_label"], "left")
    users = data.user_labels.select("user_label", "user_id")
    meta = (data.track_labels.join(data.track_meta.select("track_id", "title", "artist_name", "year"), "track_id")
            .select("track_label", "track_id", "title", "artist_name",
                    F.when(F.col("year") == 0, F.lit(None).cast("int")).otherwise(F.col("year")).alias("year")))
    out = lookup_join(lookup_join(with_played, users, "user_label"), meta, "track_label")
    return out.select("user_id", "position", "track_id", "title", "artist_name", "year",
                      F.coalesce("already_played", F.lit(False)).alias("already_played"))


def _popularity_bias(data: PlayData, k: int, item_attrs: DataFrame, attr_col: str, split: str) -> DataFrame:
    ev = evaluate_shared_list(data, k, split)
    n_users = ev.users.count()
    return bias.share_bias(bias.shared_list_weights(ev.shared, n_users), bias.pair_weights(ev.pairs),
                           item_attrs, attr_col)


def tag_bias(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, split: str = "test") -> DataFrame:
    """Share of each tag among recommended pairs against its share among played pairs."""
    data = PlayData(spark, data_dir)
    attrs = (data.track_tags.filter(F.col("tag").isNotNull()).select("track_id", "tag")
             .join(data.track_labels, "track_id").select("track_label", "tag").distinct())
    return _popularity_bias(data, k, attrs, "tag", split)


def year_bias(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, split: str = "test") -> DataFrame:
    """Share of each release decade (null = unknown year) among recommended against played pairs."""
    data = PlayData(spark, data_dir)
    attrs = data.track_labels.join(data.track_meta.select("track_id", "year"), "track_id").select(
        "track_label", decade("year").alias("decade"))
    return _popularity_bias(data, k, attrs, "decade", split)


def artist_bias(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, split: str = "test") -> DataFrame:
    """Share of each artist among recommended pairs against played pairs."""
    data = PlayData(spark, data_dir)
    attrs = data.track_labels.join(data.track_meta.select("track_id", "artist_id"), "track_id").select(
        "track_label", "artist_id")
    return _popularity_bias(data, k, attrs, "artist_id", split)

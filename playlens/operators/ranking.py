"""Ranking evaluation as DataFrame queries: truth sets, hits, average precision, metrics at k.

Everything is computed from *hits*: (user, rank, item) rows where a recommended item is in the
user's truth set. A user's hits are at most the list length, so the per-user windows are
bounded, and a list shared by every user (popularity) never has to be copied per user: its
hits are the truth pairs joined to the list's k rows.

Definitions (binary relevance, T = distinct truth items, R = list, hits at 1-based ranks):

* AP (full list) = sum over hits of (hits so far / rank) / |T|
* precision@k = hits within the first k / k (k even if the list is shorter)
* recall@k = hits within the first k / |T|
* MAP@k = sum over hits within k of (hits so far / rank) / min(|T|, k)
* NDCG@k = sum over hits within k of 1/ln(rank+1), divided by the same sum over ranks
  1..min(|T|, k)

Only users present both in the truth and in the recommendations are averaged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LABELS_CTE = """ul AS (SELECT user_id, CAST(row_number() OVER (ORDER BY rows DESC, user_id) - 1 AS INTEGER) AS user_label
            FROM (SELECT user_id, COUNT(*) AS rows FROM plays_train WHERE user_id IS NOT NULL GROUP BY user_id)),
     tl AS (SELECT track_id, CAST(row_number() OVER (ORDER BY track_id) - 1 AS INTEGER) AS track_label FROM track_meta),
     lab AS (SELECT s.split, ul.user_label, tl.track_label, CAST(s.count AS BIGINT) AS count
             FROM (SELECT 'train' AS split, * FROM plays_train UNION ALL SELECT 'validation', * FROM plays_validation
                   UNION ALL SELECT 'test', * FROM plays_test) s
             JOIN ul ON s.user_id = ul.user_id JOIN tl ON s.track_id = tl.track_id),
     pop AS (SELECT CAST(row_number() OVER (ORDER BY total DESC, track_label) AS INTEGER) AS position, track_label
             FROM (SELECT track_label, SUM(count) AS total FROM lab WHERE split = 'train' AND count IS NOT NULL
                   GROUP BY track_label) ORDER BY total DESC, track_label LIMIT {k}),
     truth AS (SELECT DISTINCT user_label, track_label FROM lab WHERE split = '{split}'),
     users AS (SELECT user_label, COUNT(*) AS n_truth FROM truth
               WHERE user_label IN (SELECT user_label FROM lab WHERE split = 'train') GROUP BY user_label),
     hits AS (SELECT t.user_label, p.position AS rank,
                     row_number() OVER (PARTITION BY t.user_label ORDER BY p.position) AS h
              FROM truth t JOIN pop p ON t.track_label = p.track_label
              WHERE t.user_label IN (SELECT user_label FROM users))"""

TRUTH_LISTS_SQL = """
-- per validation listener: sorted distinct labeled tracks and their number
WITH {ctes}
SELECT user_label, list_sort(list(DISTINCT track_label)) AS tracks, CAST(COUNT(DISTINCT track_label) AS INTEGER) AS n_tracks
FROM lab WHERE split = 'validation' GROUP BY user_label
""".replace("{ctes}", _LABELS_CTE.replace("{k}", "1").replace("{split}", "validation"))

TRUTH_VS_RECS_SQL = """
-- validation listeners with train rows: truth set next to the popularity list
WITH {ctes}
SELECT u.user_label,
       (SELECT list_sort(list(track_label)) FROM truth t WHERE t.user_label = u.user_label) AS tracks,
       (SELECT list(track_label ORDER BY position) FROM pop) AS recommendations
FROM users u
""".replace("{ctes}", _LABELS_CTE.replace("{split}", "validation"))

USER_AVERAGE_PRECISION_SQL = """
-- average precision of the popularity list for each validation listener
WITH {ctes}
SELECT u.user_label, CAST(u.n_truth AS INTEGER) AS n_truth,
       CAST(COALESCE((SELECT COUNT(*) FROM hits WHERE hits.user_label = u.user_label), 0) AS INTEGER) AS hits,
       COALESCE((SELECT SUM(h / rank) FROM hits WHERE hits.user_label = u.user_label), 0) / u.n_truth AS ap
FROM users u
""".replace("{ctes}", _LABELS_CTE.replace("{split}", "validation"))

MAP_FULL_SQL = """
-- mean of per-listener average precision of the popularity list (validation)
WITH {ctes},
     ap AS (SELECT u.user_label, COALESCE((SELECT SUM(h / rank) FROM hits WHERE hits.user_label = u.user_label), 0)
                   / u.n_truth AS ap FROM users u)
SELECT CAST({k} AS INTEGER) AS k, COUNT(*)::BIGINT AS users,
       CASE WHEN COUNT(*) = 0 THEN 'NaN'::DOUBLE ELSE AVG(ap) END AS map_value FROM ap
""".replace("{ctes}", _LABELS_CTE.replace("{split}", "validation"))

RANKING_METRICS_AT_K_SQL = """
-- precision, recall, MAP and NDCG at each cut-off k of the popularity list (validation)
WITH {ctes},
     ks AS (SELECT unnest({ks}) AS k),
     per AS (SELECT ks.k, u.user_label, u.n_truth,
                    (SELECT COUNT(*) FROM hits WHERE hits.user_label = u.user_label AND rank <= ks.k) AS nh,
                    COALESCE((SELECT SUM(h / rank) FROM hits WHERE hits.user_label = u.user_label AND rank <= ks.k), 0) AS aps,
                    COALESCE((SELECT SUM(1 / ln(rank + 1)) FROM hits
                              WHERE hits.user_label = u.user_label AND rank <= ks.k), 0) AS dcg,
                    (SELECT SUM(1 / ln(i + 1)) FROM range(1, LEAST(u.n_truth, ks.k) + 1) r(i)) AS idcg
             FROM ks, users u)
SELECT CAST(k AS INTEGER) AS k, COUNT(*)::BIGINT AS users, AVG(nh / k) AS precision_at_k,
       AVG(nh / n_truth) AS recall_at_k, AVG(aps / LEAST(n_truth, k)) AS map_at_k, AVG(dcg / idcg) AS ndcg_at_k
FROM per GROUP BY k
""".replace("{ctes}", _LABELS_CTE.replace("{split}", "validation"))


def truth_pairs(labeled_eval: DataFrame, user_col: str = "user_label", item_col: str = "track_label") -> DataFrame:
    """Distinct (user, item) pairs a split's listeners played; counts do not matter."""
    return labeled_eval.select(user_col, item_col).filter(
        F.col(user_col).isNotNull() & F.col(item_col).isNotNull()).distinct()


def truth_sizes(pairs: DataFrame, user_col: str = "user_label") -> DataFrame:
    """(user, n_truth): number of distinct truth items per user."""
    return pairs.groupBy(user_col).agg(F.count(F.lit(1)).cast("int").alias("n_truth"))


def truth_lists(labeled_eval: DataFrame, user_col: str = "user_label", item_col: str = "track_label") -> DataFrame:
    """(user, tracks sorted distinct array<int>, n_tracks int).

    The pairs are de-duplicated in a shuffle keyed by (user, item) first, so a listener with
    many repeated rows does not pile them into one task; a list is bounded by the catalog size.
    """
    pairs = truth_pairs(labeled_eval, user_col, item_col)
    return pairs.groupBy(user_col).agg(
        F.sort_array(F.collect_list(F.col(item_col).cast("int"))).alias("tracks")
    ).select(F.col(user_col).cast("int").alias(user_col), "tracks", F.size("tracks").cast("int").alias("n_tracks"))


def scored_users(sizes: DataFrame, recommended_users: DataFrame, user_col: str = "user_label") -> DataFrame:
    """Users on both sides: (user, n_truth) for users of ``sizes`` present in ``recommended_users``."""
    rec = recommended_users.select(user_col).distinct()
    return sizes.join(rec, user_col, "left_semi")


def hits_from_shared_list(pairs: DataFrame, shared: DataFrame, user_col: str = "user_label",
                          item_col: str = "track_label", position_col: str = "position") -> DataFrame:
    """Hits of one list given to every user: (user, rank, item). ``shared`` has k rows, so it
    is broadcast; the truth pairs are never copied per list position."""
    return pairs.join(F.broadcast(shared.select(item_col, F.col(position_col).alias("rank"))), item_col) \
        .select(user_col, "rank", item_col)


def hits_from_lists(pairs: DataFrame, lists: DataFrame, user_col: str = "user_label",
                    list_col: str = "recommendations", item_field: str = "track_label",
                    item_col: str = "track_label") -> DataFrame:
    """Hits of per-user lists: (user, rank, item) for list entries in the user's truth set."""
    flat = lists.select(F.col(user_col), F.posexplode(list_col).alias("_pos", "_e")).select(
        user_col, (F.col("_pos") + 1).cast("int").alias("rank"), F.col("_e")[item_field].alias(item_col))
    return flat.join(pairs, [user_col, item_col]).select(user_col, "rank", item_col)


def _numbered(hits: DataFrame, user_col: str) -> DataFrame:
    order = Window.partitionBy(user_col).orderBy("rank")
    return hits.withColumn("_h", F.row_number().over(order))


def average_precision(hits: DataFrame, users: DataFrame, user_col: str = "user_label") -> DataFrame:
    """(user, n_truth, hits, ap) for every scored user (users without hits get ap 0)."""
    per_user = _numbered(hits, user_col).groupBy(user_col).agg(
        F.count(F.lit(1)).alias("_hits"), F.sum(F.col("_h") / F.col("rank")).alias("_aps"))
    joined = users.join(per_user, user_col, "left")
    return joined.select(
        F.col(user_col).cast("int").alias(user_col), F.col("n_truth").cast("int").alias("n_truth"),
        F.coalesce("_hits", F.lit(0)).cast("int").alias("hits"),
        (F.coalesce("_aps", F.lit(0.0)) / F.col("n_truth")).cast("double").alias("ap"))


def mean_average_precision(ap_rows: DataFrame, k: int) -> DataFrame:
    """(k, users, map_value): mean of ap over users; NaN when there are none."""
    return ap_rows.agg(F.count(F.lit(1)).alias("users"), F.avg("ap").alias("_m")).select(
        F.lit(k).cast("int").alias("k"), F.col("users").cast("bigint"),
        F.coalesce(F.col("_m"), F.lit(float("nan"))).cast("double").alias("map_value"))


def ranking_at_k(hits: DataFrame, users: DataFrame, ks: Sequence[int], user_col: str = "user_label") -> DataFrame:
    """One row per k: (k, users, precision_at_k, recall_at_k, map_at_k, ndcg_at_k), means over users."""
    ks = [int(k) for k in ks]
    numbered = _numbered(hits, user_col)
    per_user_aggs = []
    for i, k in enumerate(ks):
        within = F.col("rank") <= F.lit(k)
        per_user_aggs += [
            F.sum(F.when(within, 1).otherwise(0)).alias(f"_n{i}"),
            F.sum(F.when(within, F.col("_h") / F.col("rank")).otherwise(0.0)).alias(f"_a{i}"),
            F.sum(F.when(within, 1.0 / F.log(F.col("rank") + F.lit(1.0))).otherwise(0.0)).alias(f"_d{i}"),
        ]
    per_user = numbered.groupBy(user_col).agg(*per_user_aggs)
    joined = users.join(per_user, user_col, "left")
    means = []
    for i, k in enumerate(ks):
        m = F.least(F.col("n_truth"), F.lit(k))
        ideal = F.aggregate(F.sequence(F.lit(1), m), F.lit(0.0).cast("double"),
                            lambda acc, j: acc + 1.0 / F.log(j + F.lit(1.0)))
        n = F.coalesce(F.col(f"_n{i}"), F.lit(0))
        means += [
            F.avg(n / F.lit(float(k))).alias(f"p{i}"),
            F.avg(n / F.col("n_truth")).alias(f"r{i}"),
            F.avg(F.coalesce(F.col(f"_a{i}"), F.lit(0.0)) / m).alias(f"m{i}"),
            F.avg(F.coalesce(F.col(f"_d{i}"), F.lit(0.0)) / ideal).alias(f"d{i}"),
        ]
    one = joined.agg(F.count(F.lit(1)).alias("users"), *means)
    rows = [F.struct(F.lit(k).cast("int").alias("k"), F.col("users").cast("bigint").alias("users"),
                     F.col(f"p{i}").cast("double").alias("precision_at_k"),
                     F.col(f"r{i}").cast("double").alias("recall_at_k"),
                     F.col(f"m{i}").cast("double").alias("map_at_k"),
                     F.col(f"d{i}").cast("double").alias("ndcg_at_k"))
            for i, k in enumerate(ks)]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")

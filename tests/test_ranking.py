"""Ranking metrics: hand-computed cases, agreement with SQL and with Spark's RankingMetrics."""

from __future__ import annotations

import pytest
from pyspark.mllib.evaluation import RankingMetrics

from playlens.operators import ranking
from playlens.plans import evaluation
from tests.conftest import assert_same_rows, duck_for


def _lists(spark, rows):
    return spark.createDataFrame(
        [(u, [{"track_label": i, "rating": 1.0} for i in items]) for u, items in rows],
        "user_label int, recommendations array<struct<track_label:int,rating:float>>")


def _truth(spark, rows):
    return spark.createDataFrame([(u, i) for u, items in rows for i in items], "user_label int, track_label int")


def _score(spark, recs, truth, ks=(2,)):
    lists = _lists(spark, recs)
    pairs = ranking.truth_pairs(_truth(spark, truth))
    users = ranking.scored_users(ranking.truth_sizes(pairs), lists.select("user_label"))
    hits = ranking.hits_from_lists(pairs, lists)
    ap = {r["user_label"]: r["ap"] for r in ranking.average_precision(hits, users).collect()}
    at_k = {r["k"]: r.asDict() for r in ranking.ranking_at_k(hits, users, ks).collect()}
    return ap, at_k


def test_average_precision_basic(spark):
    ap, at_k = _score(spark, [(1, [1, 2, 3])], [(1, [1, 3])])
    assert ap[1] == pytest.approx(0.833333, abs=1e-6)
    assert at_k[2]["map_at_k"] == pytest.approx(0.5)
    assert at_k[2]["precision_at_k"] == pytest.approx(0.5)
    assert at_k[2]["recall_at_k"] == pytest.approx(0.5)
    assert at_k[2]["ndcg_at_k"] == pytest.approx(0.61315, abs=1e-5)


def test_average_precision_long_and_duplicate_truth(spark):
    assert _score(spark, [(1, [1, 2, 3])], [(1, [1, 3, 7, 8])])[0][1] == pytest.approx(0.416667, abs=1e-6)
    assert _score(spark, [(1, [1, 2, 3])], [(1, [1, 1, 3])])[0][1] == pytest.approx(0.833333, abs=1e-6)


def test_users_on_one_side_are_not_averaged(spark):
    ap, at_k = _score(spark, [(1, [1, 2, 3]), (3, [4])], [(1, [1, 3]), (2, [5])])
    assert set(ap) == {1}
    assert at_k[2]["users"] == 1


def test_metrics_equal_spark_ranking_metrics(spark, mid_dir):
    data = evaluation.PlayData(spark, mid_dir)
    ev = evaluation.evaluate_shared_list(data, 50)
    lists = evaluation.truth_vs_recs(spark, mid_dir, k=50).collect()
    rdd = spark.sparkContext.parallelize([([float(x) for x in r["recommendations"]],
                                           [float(x) for x in r["tracks"]]) for r in lists])
    reference = RankingMetrics(rdd)
    ap = ranking.mean_average_precision(ranking.average_precision(ev.hits, ev.users), 50).first()
    assert ap["map_value"] == pytest.approx(reference.meanAveragePrecision, abs=1e-9)
    at_k = {r["k"]: r for r in ranking.ranking_at_k(ev.hits, ev.users, [10, 50]).collect()}
    for k in (10, 50):
        assert at_k[k]["precision_at_k"] == pytest.approx(reference.precisionAt(k), abs=1e-9)
        assert at_k[k]["ndcg_at_k"] == pytest.approx(reference.ndcgAt(k), abs=1e-9)
        assert at_k[k]["recall_at_k"] == pytest.approx(reference.recallAt(k), abs=1e-9)
        assert at_k[k]["map_at_k"] == pytest.approx(reference.meanAveragePrecisionAt(k), abs=1e-9)


def test_popularity_metrics_match_sql(spark, mid_dir):
    con = duck_for(mid_dir)
    assert_same_rows(evaluation.popularity_top_k(spark, mid_dir, 100), con,
                     evaluation.topk.POPULARITY_TOP_K_SQL.replace("{k}", "100"))
    assert_same_rows(evaluation.truth_vs_recs(spark, mid_dir, 100), con,
                     ranking.TRUTH_VS_RECS_SQL.replace("{k}", "100"))
    assert_same_rows(evaluation.user_average_precision(spark, mid_dir, 100), con,
                     ranking.USER_AVERAGE_PRECISION_SQL.replace("{k}", "100"))
    assert_same_rows(evaluation.map_full(spark, mid_dir, 20), con, ranking.MAP_FULL_SQL.replace("{k}", "20"))
    assert_same_rows(evaluation.ranking_metrics_at_k(spark, mid_dir, [5, 100]), con,
                     ranking.RANKING_METRICS_AT_K_SQL.replace("{k}", "100").replace("{ks}", "[5, 100]"))


def test_no_users_gives_nan(spark):
    empty = spark.createDataFrame([], "user_label int, n_truth int, hits int, ap double")
    row = ranking.mean_average_precision(empty, 10).first()
    assert row["users"] == 0 and row["map_value"] != row["map_value"]

"""Positional tails, hash samples and the evaluation-preserving subset."""

from __future__ import annotations

from pyspark.sql import functions as F

from playlens.operators import subset
from playlens.plans import labeling, profiling
from tests.conftest import assert_same_rows, duck_for


def _rows(spark, rows):
    return spark.createDataFrame(rows, "user_id string, count int, track_id string, position bigint")


def test_tail_cut_between_copies(spark):
    # position 5 holds three copies of one row; the last 4 rows take two of them
    df = _rows(spark, [("a", 1, "t", 1), ("b", 1, "t", 3), ("c", 2, "t", 5), ("c", 2, "t", 5),
                       ("c", 2, "t", 5), ("d", 1, "t", 8), ("e", 1, "t", 9)])
    tail = subset.tail_rows(df, 4)
    assert sorted(r["position"] for r in tail.collect()) == [5, 5, 8, 9]
    assert subset.tail_rows(df, 100).count() == 7
    assert subset.tail_rows(df, 0).count() == 0


def test_tail_cut_over_many_buckets(spark):
    df = spark.range(0, 100_000).select(F.lit("u").alias("user_id"), F.lit(1).alias("count"),
                                        F.lit("t").alias("track_id"), (F.col("id") * 3).alias("position"))
    cut = subset.tail_cut(df, 12_345)
    assert cut.position == (100_000 - 12_345) * 3 and cut.copies_at_cut == 1
    assert subset.tail_rows(df, 12_345).count() == 12_345


def _brute_force_cut(positions, n):
    ordered = sorted(positions, reverse=True)
    if len(ordered) <= n:
        return None, 0
    if n == 0:
        return ordered[0] + 1, 0
    pos = ordered[n - 1]
    return pos, ordered[:n].count(pos)


def test_tail_cuts_at_once_equal_brute_force(spark):
    # repeated positions (copies), cuts in one bucket and in different buckets, and the edge sizes
    positions = [p for p in range(0, 200_000, 2) for _ in range(1 + (p % 7 == 0))]
    df = spark.createDataFrame([(p,) for p in positions], "position bigint")
    ns = [0, 1, 2, 3, 5, 40_000, 40_001, 100_000, len(positions), len(positions) + 5]
    for n, cut in zip(ns, subset.tail_cuts(df, ns)):
        assert (cut.position, cut.copies_at_cut) == _brute_force_cut(positions, n)
        assert cut.total_rows == len(positions)


def test_tail_coverage_matches_sql(spark, mid_dir):
    con = duck_for(mid_dir)
    sizes = [10, 1000, 30_000, 10_000_000]
    assert_same_rows(profiling.tail_coverage(spark, mid_dir, sizes), con,
                     subset.TAIL_COVERAGE_SQL.replace("{ns}", str(sizes)))


def test_hash_sample_matches_sql_and_keeps_users_whole(spark, mid_dir):
    con = duck_for(mid_dir)
    for f in (0, 37, 1000):
        assert_same_rows(labeling.sample_hash(spark, mid_dir, f), con,
                         subset.SAMPLE_HASH_SQL.replace("{per_mille}", str(f)))
    sample = labeling.sample_hash(spark, mid_dir, 250).select("user_id").distinct()
    train = spark.read.parquet(f"{mid_dir}/plays_train.parquet")
    kept_rows = train.join(sample, "user_id").count()
    assert kept_rows == labeling.sample_hash(spark, mid_dir, 250).count()


def test_subset_keep_eval_users_matches_sql(spark, data_root):
    odd = f"{data_root}/odd"
    con = duck_for(odd)
    assert_same_rows(labeling.subset_keep_eval_users(spark, odd, 50), con,
                     subset.SUBSET_KEEP_EVAL_USERS_SQL.replace("{per_mille}", "50"))

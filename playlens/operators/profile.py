"""Data checks over the play splits: sizes, overlaps between splits, thresholds, bad rows.

Ids are compared exactly as stored, so ids that differ only in case or surrounding spaces
count as different listeners or tracks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.operators.joins import lookup_join

SPLIT_PROFILE_SQL = """
-- rows, distinct non-null listeners and tracks per split
SELECT split, COUNT(*)::BIGINT AS rows, COUNT(DISTINCT user_id)::BIGINT AS users,
       COUNT(DISTINCT track_id)::BIGINT AS tracks
FROM (SELECT 'train' AS split, user_id, track_id FROM plays_train
      UNION ALL SELECT 'validation', user_id, track_id FROM plays_validation
      UNION ALL SELECT 'test', user_id, track_id FROM plays_test) AS p
GROUP BY split
"""

PROFILE_SPLITS_SQL = """
-- sizes, rows with count > 1, listeners, and listeners also in train rows with count > 1
WITH p AS (SELECT 'train' AS split, user_id, count FROM plays_train
           UNION ALL SELECT 'validation', user_id, count FROM plays_validation
           UNION ALL SELECT 'test', user_id, count FROM plays_test),
     t AS (SELECT DISTINCT user_id FROM plays_train WHERE count > 1 AND user_id IS NOT NULL)
SELECT split, COUNT(*)::BIGINT AS rows,
       COUNT(*) FILTER (WHERE count > 1)::BIGINT AS rows_count_gt_1,
       COUNT(DISTINCT user_id)::BIGINT AS users,
       (CASE WHEN split = 'train' THEN (SELECT COUNT(*) FROM t)
             ELSE COUNT(DISTINCT user_id) FILTER (WHERE user_id IN (SELECT user_id FROM t)) END)::BIGINT
         AS users_in_train
FROM p GROUP BY split
"""

COUNT_THRESHOLD_PROFILE_SQL = """
-- for each threshold t: train rows with count > t and listeners who keep train history
WITH ts AS (SELECT unnest({thresholds}) AS t)
SELECT ts.t::INTEGER AS t,
  (SELECT COUNT(*) FROM plays_train WHERE count > ts.t)::BIGINT AS train_rows,
  (SELECT COUNT(DISTINCT user_id) FROM plays_train WHERE count > ts.t)::BIGINT AS train_users,
  (SELECT COUNT(DISTINCT user_id) FROM plays_validation WHERE user_id IN
     (SELECT user_id FROM plays_train WHERE count > ts.t))::BIGINT AS validation_users,
  (SELECT COUNT(DISTINCT user_id) FROM plays_test WHERE user_id IN
     (SELECT user_id FROM plays_train WHERE count > ts.t))::BIGINT AS test_users
FROM ts
"""

QUARANTINE_SQL = """
-- rows unusable for training or evaluation, with the first failing check
WITH p AS (SELECT 'train' AS split, user_id, track_id, count FROM plays_train
           UNION ALL SELECT 'validation', user_id, track_id, count FROM plays_validation
           UNION ALL SELECT 'test', user_id, track_id, count FROM plays_test),
     r AS (SELECT p.*, CASE
             WHEN user_id IS NULL THEN 'null_user_id'
             WHEN track_id IS NULL THEN 'null_track_id'
             WHEN count IS NULL THEN 'null_count'
             WHEN track_id NOT IN (SELECT track_id FROM track_meta) THEN 'unknown_track'
             WHEN split <> 'train' AND user_id NOT IN
                  (SELECT user_id FROM plays_train WHERE user_id IS NOT NULL) THEN 'unknown_user'
           END AS reason FROM p)
SELECT split, user_id, track_id, count, reason FROM r WHERE reason IS NOT NULL
"""


def _tagged(splits: Mapping[str, DataFrame], *cols: str) -> DataFrame:
    out = None
    for name, df in splits.items():
        part = df.select(F.lit(name).alias("split"), *cols)
        out = part if out is None else out.unionByName(part)
    return out


def split_profile(splits: Mapping[str, DataFrame]) -> DataFrame:
    """(split, rows, users, tracks): stored rows and distinct non-null ids per split."""
    return _tagged(splits, "user_id", "track_id").groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("user_id").alias("users"),
        F.countDistinct("track_id").alias("tracks"),
    )


def profile_splits(train: DataFrame, validation: DataFrame, test: DataFrame) -> DataFrame:
    """(split, rows, rows_count_gt_1, users, users_in_train).

    users_in_train counts a split's listeners that also occur in train rows with count > 1;
    for train itself it is the number of listeners of those filtered rows.
    """
    active = (train.filter((F.col("count") > 1) & F.col("user_id").isNotNull())
              .select("user_id").distinct().withColumn("_active", F.lit(True)))
    tagged = _tagged({"train": train, "validation": validation, "test": test}, "user_id", "count")
    sizes = tagged.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("count") > 1, 1).otherwise(0)).cast("bigint").alias("rows_count_gt_1"),
    )
    users = (tagged.filter(F.col("user_id").isNotNull()).select("split", "user_id").distinct()
             .join(active, "user_id", "left")
             .groupBy("split").agg(
                 F.count(F.lit(1)).alias("users"),
                 F.count("_active").alias("users_in_train")))
    return (sizes.join(users, "split", "left")
            .select("split", "rows", "rows_count_gt_1",
                    F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
                    F.coalesce("users_in_train", F.lit(0)).cast("bigint").alias("users_in_train")))


def count_threshold_profile(train: DataFrame, validation: DataFrame, test: DataFrame,
                            thresholds: Sequence[int]) -> DataFrame:
    """For each t: train rows with count > t, their listeners, and evaluation listeners among them.

    One pass: a listener keeps train history at t exactly when their largest count exceeds t,
    so each listener's largest count answers every threshold.
    """
    ts = [int(t) for t in thresholds]
    row_counts = train.agg(*[
        F.sum(F.when(F.col("count") > F.lit(t), 1).otherwise(0)).cast("bigint").alias(f"r{i}")
        for i, t in enumerate(ts)])
    best = (train.filter(F.col("user_id").isNotNull() & F.col("count").isNotNull())
            .groupBy("user_id").agg(F.max("count").alias("_max")))
    val_users = validation.filter(F.col("user_id").isNotNull()).select("user_id").distinct()
    test_users = test.filter(F.col("user_id").isNotNull()).select("user_id").distinct()
    flagged = (best.join(val_users.withColumn("_val", F.lit(True)), "user_id", "left")
               .join(test_users.withColumn("_test", F.lit(True)), "user_id", "left"))
    user_counts = flagged.agg(*[
        agg
        for i, t in enumerate(ts)
        for agg in (
            F.sum(F.when(F.col("_max") > F.lit(t), 1).otherwise(0)).cast("bigint").alias(f"u{i}"),
            F.sum(F.when((F.col("_max") > F.lit(t)) & F.col("_val").isNotNull(), 1).otherwise(0))
            .cast("bigint").alias(f"v{i}"),
            F.sum(F.when((F.col("_max") > F.lit(t)) & F.col("_test").isNotNull(), 1).otherwise(0))
            .cast("bigint").alias(f"s{i}"),
        )])
    rows = [
        F.struct(F.lit(t).cast("int").alias("t"),
                 F.coalesce(F.col(f"r{i}"), F.lit(0)).cast("bigint").alias("train_rows"),
                 F.coalesce(F.col(f"u{i}"), F.lit(0)).cast("bigint").alias("train_users"),
                 F.coalesce(F.col(f"v{i}"), F.lit(0)).cast("bigint").alias("validation_users"),
                 F.coalesce(F.col(f"s{i}"), F.lit(0)).cast("bigint").alias("test_users"))
        for i, t in enumerate(ts)]
    one_row = row_counts.unionByName(user_counts, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in row_counts.columns + user_counts.columns])
    return one_row.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def quarantine_plays(splits: Mapping[str, DataFrame], track_meta: DataFrame,
                     train_split: str = "train") -> DataFrame:
    """Stored rows that fail a check, with the first failing reason.

    Checks in order: null_user_id, null_track_id, null_count, unknown_track (not exactly a
    catalog id), unknown_user (evaluation splits only: the listener has no train row).
    Output (split, user_id, track_id, count, reason); passing rows are not output.
    """
    tagged = _tagged(splits, "user_id", "track_id", "count")
    catalog = track_meta.select("track_id").filter(F.col("track_id").isNotNull()).distinct() \
        .withColumn("_known_track", F.lit(True))
    train_users = (splits[train_split].select("user_id").filter(F.col("user_id").isNotNull())
                   .distinct().withColumn("_known_user", F.lit(True)))
    checked = lookup_join(tagged, catalog, "track_id", how="left")
    # Only evaluation rows need the listener check; the split filter prunes union branches.
    train_rows = checked.filter(F.col("split") == F.lit(train_split)).withColumn("_known_user", F.lit(True))
    eval_rows = lookup_join(checked.filter(F.col("split") != F.lit(train_split)), train_users,
                            "user_id", how="left")
    checked = train_rows.unionByName(eval_rows)
    reason = (F.when(F.col("user_id").isNull(), "null_user_id")
              .when(F.col("track_id").isNull(), "null_track_id")
              .when(F.col("count").isNull(), "null_count")
              .when(F.col("_known_track").isNull(), "unknown_track")
              .when((F.col("split") != F.lit(train_split)) & F.col("_known_user").isNull(), "unknown_user"))
    return (checked.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("split", "user_id", "track_id", F.col("count").cast("int").alias("count"), "reason"))

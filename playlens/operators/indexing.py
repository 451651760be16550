"""Label tables: dense integer ids for listeners and tracks, shared by every split and job.

A factor model needs integer ids. Labels are fitted once, kept as tables, and applied to every
split by a join, so train, validation and test always agree:

* user labels: train listeners ranked by row count descending, ties by id ascending;
* track labels: catalog tracks ranked by id ascending (each catalog id occurs once);
* frequency labels: any key ranked by row count descending, ties by key ascending.

Ranks are computed with a distributed sort: the keys are range-partitioned and sorted, each
partition's size is counted, and a label is the row's position inside its partition plus the
sizes of all earlier partitions. Only the per-partition sizes (one row per partition) meet in
one place; the keys never do. Ids are compared exactly as stored (binary order, no trimming or
case folding).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.operators.joins import (
    DEFAULT_HOT_ROWS,
    DEFAULT_MAX_BROADCAST_ROWS,
    lookup_join,
)
from playlens.session import checkpoint_root

USER_LABELS_SQL = """
-- user labels: train listeners by row count descending, then id ascending, 0-based
SELECT user_id, rows, CAST(row_number() OVER (ORDER BY rows DESC, user_id ASC) - 1 AS INTEGER) AS user_label
FROM (SELECT user_id, COUNT(*) AS rows FROM plays_train WHERE user_id IS NOT NULL GROUP BY user_id) AS u
"""

TRACK_LABELS_SQL = """
-- track labels: catalog ids in ascending binary order, 0-based
SELECT track_id, CAST(row_number() OVER (ORDER BY track_id ASC) - 1 AS INTEGER) AS track_label
FROM track_meta
"""

LABELED_PLAYS_SQL = f"""
-- every split's rows whose user and track both have a label
WITH ul AS ({USER_LABELS_SQL}), tl AS ({TRACK_LABELS_SQL}),
plays AS (
  SELECT 'train' AS split, user_id, track_id, count FROM plays_train
  UNION ALL SELECT 'validation', user_id, track_id, count FROM plays_validation
  UNION ALL SELECT 'test', user_id, track_id, count FROM plays_test
)
SELECT p.split, ul.user_label, tl.track_label, CAST(p.count AS BIGINT) AS count
FROM plays p JOIN ul ON p.user_id = ul.user_id JOIN tl ON p.track_id = tl.track_id
"""


def dense_index(keys: DataFrame, order: Sequence[Column], label: str) -> DataFrame:
    """Attach ``label`` = 0-based position of each row of ``keys`` in ``order``.

    ``order`` must be a total order over the rows (end it with a unique key). The sorted keys
    are checkpointed to the session's shared checkpoint folder so the per-partition counting and
    the labeling read the same partitions; the per-partition sizes (one row per partition) are
    the only thing brought to the driver; the labeled table is checkpointed again, so later
    jobs read stored labels and a lost executor recomputes from there.
    """
    spark = keys.sparkSession
    checkpoint_root(spark)
    ordered = keys.orderBy(*order).checkpoint(eager=True)
    positioned = ordered.withColumn("_part", F.spark_partition_id()).withColumn(
        "_row", F.monotonically_increasing_id())
    sizes = sorted(positioned.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")).collect())
    offsets, total = [], 0
    for part, n, first in sizes:
        offsets.append((int(part), int(first), total))
        total += int(n)
    offset_table = spark.createDataFrame(offsets, "_part int, _first bigint, _offset bigint")
    labeled = (positioned.join(F.broadcast(offset_table), "_part")
               .withColumn(label, (F.col("_offset") + F.col("_row") - F.col("_first")).cast("int"))
               .drop("_part", "_row", "_first", "_offset"))
    return labeled.checkpoint(eager=True)


def frequency_labels(rows: DataFrame, key: str, label: str, count_col: str = "rows") -> DataFrame:
    """Labels for ``key`` by row count descending, ties by key ascending; null keys skipped.

    Output: key, ``count_col`` (rows of the key), label.
    """
    counts = rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    return dense_index(counts, [F.col(count_col).desc(), F.col(key).asc()], label)


def user_labels(train_plays: DataFrame) -> DataFrame:
    """The shared user label table: (user_id, rows, user_label), most active listener first."""
    return frequency_labels(train_plays, "user_id", "user_label", "rows").select(
        "user_id", "rows", "user_label")


def track_labels(track_meta: DataFrame) -> DataFrame:
    """The shared track label table fitted on the catalog: (track_id, track_label)."""
    ids = track_meta.select("track_id").filter(F.col("track_id").isNotNull())
    return dense_index(ids, [F.col("track_id").asc()], "track_label").select("track_id", "track_label")


def apply_labels(
    plays: DataFrame,
    users: DataFrame,
    tracks: DataFrame,
    *,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    hot_rows: int = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """Add ``user_label`` and ``track_label`` to play rows, dropping rows without both labels.

    ``users`` is a user label table (user_id, rows, user_label); its row counts identify hot
    listeners whose rows are spread over several tasks when the join has to shuffle.
    ``tracks`` is a track label table (track_id, track_label).
    """
    with_tracks = lookup_join(plays, tracks.select("track_id", "track_label"), "track_id",
                              max_broadcast_rows=max_broadcast_rows)
    return lookup_join(
        with_tracks,
        users.select("user_id", "user_label"),
        "user_id",
        key_rows=users.select("user_id", "rows"),
        max_broadcast_rows=max_broadcast_rows,
        hot_rows=hot_rows,
    )


def labeled_plays(
    splits: dict[str, DataFrame],
    users: DataFrame,
    tracks: DataFrame,
    **join_options,
) -> DataFrame:
    """All splits with string ids replaced by labels: (split, user_label, track_label, count bigint)."""
    tagged = None
    for name, df in splits.items():
        part = df.select(F.lit(name).alias("split"), "user_id", "track_id", "count")
        tagged = part if tagged is None else tagged.unionByName(part)
    labeled = apply_labels(tagged, users, tracks, **join_options)
    return labeled.select(
        "split", "user_label", "track_label", F.col("count").cast("bigint").alias("count"))


def label_to_id(ids: DataFrame, tracks: DataFrame, id_col: str = "id") -> DataFrame:
    """Map integer track labels back to track ids; unmapped labels keep their number as text.

    One output row per input row: (id, track_id); a null id gives a null track_id.
    """
    lookup = tracks.select(F.col("track_label").alias(id_col), F.col("track_id").alias("_mapped"))
    joined = lookup_join(ids.select(F.col(id_col).cast("int").alias(id_col)), lookup, id_col, how="left")
    return joined.select(
        id_col,
        F.when(F.col(id_col).isNull(), F.lit(None).cast("string"))
        .otherwise(F.coalesce(F.col("_mapped"), F.col(id_col).cast("string")))
        .alias("track_id"),
    )

"""Labeling and preprocessing jobs: label tables, labeled splits, subsets, count variants.

The preprocessing job of the project takes the last N train rows (which hold every evaluation
listener), fits user labels on them and track labels on the catalog, labels all three splits
and writes them. The other jobs read its output or repeat it with a different subset.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators import counts, factors, indexing, ranking, subset
from playlens.operators.joins import DEFAULT_HOT_ROWS, hot_keys
from playlens.plans.data import PlayData
from playlens.session import work_path
from playlens.sources import path_exists, read_table, write_table
from playlens.sources.plays import SPLITS

DEFAULT_TAIL_ROWS = 6_000_000
DEFAULT_SAMPLE_PER_MILLE = 100
DEFAULT_SUBSET_FRACTIONS = {"train": 0.00003, "validation": 0.01, "test": 0.001}
LABELED_COLUMNS = ("split", "user_id", "count", "track_id", "user_label", "track_label")

_INDEXED_CTE = """tail AS (SELECT user_id, count, track_id FROM plays_train ORDER BY __index_level_0__ DESC LIMIT {n}),
     ul AS (SELECT user_id, row_number() OVER (ORDER BY rows DESC, user_id) - 1 AS user_label
            FROM (SELECT user_id, COUNT(*) AS rows FROM tail WHERE user_id IS NOT NULL GROUP BY user_id)),
     tl AS (SELECT track_id, row_number() OVER (ORDER BY track_id) - 1 AS track_label FROM track_meta),
     s AS (SELECT 'train' AS split, user_id, count, track_id FROM tail
           UNION ALL SELECT 'validation', user_id, count, track_id FROM plays_validation
           UNION ALL SELECT 'test', user_id, count, track_id FROM plays_test),
     indexed AS (SELECT s.split, s.user_id, s.count, s.track_id, CAST(ul.user_label AS DOUBLE) AS user_label,
                        CAST(tl.track_label AS DOUBLE) AS track_label
                 FROM s JOIN ul USING (user_id) JOIN tl USING (track_id))"""

PREPARE_INDEXED_SPLITS_SQL = """
-- last N train rows, labels fitted on them and on the catalog, all splits labeled
WITH {ctes}
SELECT * FROM indexed
""".replace("{ctes}", _INDEXED_CTE)

DROP_LOW_COUNTS_SQL = """
-- labeled rows of every split with count > t
WITH {ctes}
SELECT * FROM indexed WHERE count > {t}
""".replace("{ctes}", _INDEXED_CTE)

LOG_COUNT_SQL = """
-- labeled train rows with count + 1 and its natural log
WITH {ctes}
SELECT user_id, count, track_id, user_label, track_label, CAST(count AS DOUBLE) + 1 AS inc_count,
       ln(CAST(count AS DOUBLE) + 1) AS log_count
FROM indexed WHERE split = 'train'
""".replace("{ctes}", _INDEXED_CTE)

PREPROCESS_FULL_SQL = """
-- user and track labels both fitted on all train rows by frequency, all splits labeled
WITH ul AS (SELECT user_id, row_number() OVER (ORDER BY rows DESC, user_id) - 1 AS user_label
            FROM (SELECT user_id, COUNT(*) AS rows FROM plays_train WHERE user_id IS NOT NULL GROUP BY user_id)),
     tl AS (SELECT track_id, row_number() OVER (ORDER BY rows DESC, track_id) - 1 AS track_label
            FROM (SELECT track_id, COUNT(*) AS rows FROM plays_train WHERE track_id IS NOT NULL GROUP BY track_id)),
     s AS (SELECT 'train' AS split, user_id, count, track_id FROM plays_train
           UNION ALL SELECT 'validation', user_id, count, track_id FROM plays_validation
           UNION ALL SELECT 'test', user_id, count, track_id FROM plays_test)
SELECT s.split, s.user_id, s.count, s.track_id, CAST(ul.user_label AS DOUBLE) AS user_label,
       CAST(tl.track_label AS DOUBLE) AS track_label
FROM s JOIN ul USING (user_id) JOIN tl USING (track_id)
"""


# --- named queries over the shared labels -------------------------------------------------

def user_labels(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The shared user label table (user_id, rows, user_label), written for later jobs."""
    labels = PlayData(spark, data_dir).user_labels
    path = output or work_path(spark, "user_labels")
    write_table(labels, path)
    return read_table(spark, path)


def track_labels(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The shared track label table (track_id, track_label), written for later jobs."""
    labels = PlayData(spark, data_dir).track_labels
    path = output or work_path(spark, "track_labels")
    write_table(labels, path)
    return read_table(spark, path)


def labeled_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """(split, user_label, track_label, count) for every row whose ids both have labels."""
    return PlayData(spark, data_dir).labeled


def truth_lists(spark: SparkSession, data_dir: str, split: str = "validation") -> DataFrame:
    """Per listener of an evaluation split: sorted distinct track labels they played."""
    return ranking.truth_lists(PlayData(spark, data_dir).labeled_split(split))


def als_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer (user, item, rating) triples of the labeled train rows."""
    return factors.als_input(PlayData(spark, data_dir).labeled_split("train"))


def sample_hash(spark: SparkSession, data_dir: str, per_mille: int = DEFAULT_SAMPLE_PER_MILLE) -> DataFrame:
    """All train rows of the listeners whose id hashes below ``per_mille`` thousandths."""
    return subset.sample_hash(PlayData(spark, data_dir).train, per_mille)


def subset_keep_eval_users(spark: SparkSession, data_dir: str,
                           per_mille: int = DEFAULT_SAMPLE_PER_MILLE) -> DataFrame:
    """Train rows of every evaluation listener plus a reproducible share of the others."""
    data = PlayData(spark, data_dir)
    return subset.subset_keep_eval_users(data.train, data.validation, data.test, per_mille)


# --- preprocessing jobs ---------------------------------------------------------------------

def partition_by_user(df: DataFrame, users: DataFrame, partitions: int | None = None,
                      hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Hash-partition rows by user_label so a listener's rows share files; a hot listener's
    rows are spread over ceil(rows / hot_rows) partitions instead of one."""
    hot = F.broadcast(hot_keys(users.select("user_label", "rows"), "user_label", "rows", hot_rows)
                      .withColumn("user_label", F.col("user_label").cast("double")))
    salted = df.join(hot, "user_label", "left").withColumn(
        "_salt", F.when(F.col("_fan").isNull(), F.lit(0))
        .otherwise(F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.col("_fan"))))
    parts = [partitions] if partitions else []
    return salted.repartition(*parts, "user_label", "_salt").drop("_fan", "_salt").select(*df.columns)


def label_splits(splits: Mapping[str, DataFrame], users: DataFrame, tracks: DataFrame) -> dict[str, DataFrame]:
    """Each split with labels attached as integral doubles:
    (user_id, count, track_id, user_label double, track_label double)."""
    out = {}
    for name, df in splits.items():
        labeled = indexing.apply_labels(df.select("user_id", "count", "track_id"), users, tracks)
        out[name] = labeled.select("user_id", "count", "track_id",
                                   F.col("user_label").cast("double").alias("user_label"),
                                   F.col("track_label").cast("double").alias("track_label"))
    return out


def write_labeled_splits(labeled: Mapping[str, DataFrame], users: DataFrame, tracks: DataFrame | None,
                         output: str, train_partitions: int | None = None) -> dict[str, str]:
    """Write the labeled splits (train hash-partitioned by user) and the label maps below
    ``output``; writes nothing and fails if any of the folders already exists. Returns the split paths."""
    names = [*labeled, "user_labels", *(["track_labels"] if tracks is not None else [])]
    taken = [name for name in names if path_exists(users.sparkSession, f"{output.rstrip('/')}/{name}")]
    if taken:
        raise FileExistsError(f"{output} already has {', '.join(taken)}; nothing was written")
    paths = {}
    for name, df in labeled.items():
        path = f"{output.rstrip('/')}/{name}"
        parts = train_partitions if name == "train" else None
        write_table(partition_by_user(df, users, parts), path)
        paths[name] = path
    write_table(users, f"{output.rstrip('/')}/user_labels")
    if tracks is not None:
        write_table(tracks, f"{output.rstrip('/')}/track_labels")
    return paths


def read_labeled_splits(spark: SparkSession, output: str, splits=SPLITS) -> DataFrame:
    """The written labeled splits as one table tagged by split."""
    out = None
    for name in splits:
        part = read_table(spark, f"{output.rstrip('/')}/{name}").select(F.lit(name).alias("split"), "*")
        out = part if out is None else out.unionByName(part)
    return out.select(*LABELED_COLUMNS)


def prepare_indexed_splits(spark: SparkSession, data_dir: str, n: int | None = DEFAULT_TAIL_ROWS,
                           output: str | None = None, train_partitions: int | None = None) -> DataFrame:
    """The preprocessing job: last ``n`` train rows (None: all), labels fitted on them and on the catalog,
    all three splits labeled and written below ``output`` (which must not exist yet).

    Returns the written splits as one table (split, user_id, count, track_id, user_label,
    track_label).
    """
    data = PlayData(spark, data_dir)
    tail = data.train if n is None else subset.tail_rows(data.raw("train", with_position=True), n).drop("position")
    users = indexing.user_labels(tail)
    tracks = data.track_labels
    labeled = label_splits({"train": tail, "validation": data.validation, "test": data.test}, users, tracks)
    path = output or work_path(spark, "indexed_splits")
    write_labeled_splits(labeled, users, tracks, path, train_partitions)
    return read_labeled_splits(spark, path)


def preprocess_full_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Early preprocessing: user and track labels both fitted on all train rows by frequency."""
    data = PlayData(spark, data_dir)
    users = data.user_labels
    tracks = indexing.frequency_labels(data.train, "track_id", "track_label").select("track_id", "track_label")
    labeled = label_splits(data.splits(), users, tracks)
    path = output or work_path(spark, "full_splits")
    write_labeled_splits(labeled, users, tracks, path)
    return read_labeled_splits(spark, path)


def random_subset_job(spark: SparkSession, data_dir: str,
                      fractions: Mapping[str, float] = DEFAULT_SUBSET_FRACTIONS, seed: int = 1,
                      output: str | None = None) -> DataFrame:
    """Development samples: each split sampled row by row, labeled with labels fitted on its
    own sample, and written."""
    data = PlayData(spark, data_dir)
    path = output or work_path(spark, "random_subset")
    for name in SPLITS:
        sample = subset.bernoulli_sample(data.raw(name), fractions[name], seed).checkpoint(eager=True)
        users = indexing.frequency_labels(sample, "user_id", "user_label", "rows")
        tracks = indexing.frequency_labels(sample, "track_id", "track_label", "rows").select("track_id", "track_label")
        labeled = label_splits({name: sample}, users, tracks)[name]
        write_table(labeled, f"{path.rstrip('/')}/{name}")
    return read_labeled_splits(spark, path)


def drop_low_counts_job(spark: SparkSession, data_dir: str, threshold: int = 2,
                        indexed: str | None = None, output: str | None = None) -> DataFrame:
    """Keep labeled rows with count > ``threshold`` and write each split again (no refit).

    ``indexed`` is the output folder of :func:`prepare_indexed_splits`; without it the
    preprocessing job runs first.
    """
    if indexed is None:
        indexed = work_path(spark, "indexed_splits")
        prepare_indexed_splits(spark, data_dir, output=indexed)
    users = read_table(spark, f"{indexed.rstrip('/')}/user_labels")
    path = output or work_path(spark, "drop_low_counts")
    for name in SPLITS:
        rows = counts.drop_low_counts(read_table(spark, f"{indexed.rstrip('/')}/{name}"), threshold)
        write_table(partition_by_user(rows, users), f"{path.rstrip('/')}/{name}")
    return read_labeled_splits(spark, path)


def log_count_job(spark: SparkSession, data_dir: str, indexed: str | None = None,
                  output: str | None = None) -> DataFrame:
    """Labeled train rows with inc_count = count + 1 and log_count = ln(count + 1), written."""
    if indexed is None:
        indexed = work_path(spark, "indexed_splits")
        prepare_indexed_splits(spark, data_dir, output=indexed)
    users = read_table(spark, f"{indexed.rstrip('/')}/user_labels")
    rows = counts.with_log_counts(read_table(spark, f"{indexed.rstrip('/')}/train"))
    path = output or work_path(spark, "log_counts")
    write_table(partition_by_user(rows, users), path)
    return read_table(spark, path).select(
        "user_id", "count", "track_id", "user_label", "track_label", "inc_count", "log_count")


def label_arriving_plays(spark: SparkSession, data_dir: str, incoming: str, output: str | None = None,
                         available_now: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    """Label play files arriving in ``incoming`` with the label tables of ``data_dir``.

    The user and track label tables are fitted on the data folder and written below ``output``
    (default: a new folder under the session's checkpoint folder), next to the stream's own
    checkpoint, so a restarted stream keeps the same labels and skips files it already took.
    With ``available_now`` the files present are processed and the labeled and quarantined rows
    are returned; otherwise the stream keeps running and this call waits for it.
    """
    from playlens.streaming import read_labeling_output, start_labeling_stream

    data = PlayData(spark, data_dir)
    root = (output or work_path(spark, "labeling-stream")).rstrip("/")
    for name, labels in (("user_labels", lambda: data.user_labels.select("user_id", "user_label")),
                         ("track_labels", lambda: data.track_labels)):
        if path_exists(spark, f"{root}/{name}/_SUCCESS"):
            continue
        if path_exists(spark, f"{root}/{name}"):
            raise RuntimeError(f"{root}/{name} was not written to its end; remove it and start again")
        write_table(labels(), f"{root}/{name}")
    query = start_labeling_stream(spark, incoming, f"{root}/user_labels", f"{root}/track_labels",
                                  f"{root}/out", f"{root}/stream-checkpoint", available_now=available_now,
                                  max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"labeling stream failed: {query.exception()}")
    return read_labeling_output(spark, f"{root}/out")

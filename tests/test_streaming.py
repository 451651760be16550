"""The labeling stream: arriving files are labeled and bad rows set aside, batch by batch."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from playlens.streaming import start_labeling_stream


def test_stream_labels_and_quarantines_new_files(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    users = spark.createDataFrame([("u1", 0), ("u2", 1)], "user_id string, user_label int")
    tracks = spark.createDataFrame([("TA", 0), ("TB", 1)], "track_id string, track_label int")
    users.write.parquet(f"{root}/users")
    tracks.write.parquet(f"{root}/tracks")
    # two small files of invented plays, one with bad rows
    spark.createDataFrame([("u1", 3, "TA"), ("u2", 1, "TB")], "user_id string, count int, track_id string") \
        .write.parquet(f"{root}/incoming/part1")
    spark.createDataFrame([("u1", 2, "TB"), ("u9", 1, "TA"), (None, 1, "TA"), ("u2", None, "TA"), ("u1", 1, "ta")],
                          "user_id string, count int, track_id string").write.parquet(f"{root}/incoming/part2")
    query = start_labeling_stream(spark, f"{root}/incoming/*", f"{root}/users", f"{root}/tracks",
                                  f"{root}/out", f"{root}/checkpoint", available_now=True)
    query.awaitTermination(120)
    labeled = spark.read.parquet(f"{root}/out/labeled")
    bad = spark.read.parquet(f"{root}/out/quarantine")
    assert sorted((r["user_label"], r["track_label"], r["count"]) for r in labeled.collect()) == \
        [(0, 0, 3), (0, 1, 2), (1, 1, 1)]
    assert sorted(r["reason"] for r in bad.select("reason").collect()) == \
        ["null_count", "null_user_id", "unknown_track", "unknown_user"]
    assert bad.filter(F.col("reason") == "unknown_track").first()["track_id"] == "ta"


def test_restarted_job_takes_only_new_files_and_keeps_labels(spark, small_dir):
    from playlens.plans.data import PlayData
    from playlens.plans.labeling import label_arriving_plays

    root = tempfile.mkdtemp(prefix="arriving-")
    data = PlayData(spark, small_dir)
    users = [r["user_id"] for r in data.user_labels.orderBy("user_label").limit(2).collect()]
    tracks = [r["track_id"] for r in data.track_labels.orderBy("track_label").limit(2).collect()]
    schema = "user_id string, count int, track_id string"
    # made-up plays of real listeners and tracks, plus one unknown listener
    spark.createDataFrame([(users[0], 2, tracks[0]), ("nobody", 1, tracks[1])], schema) \
        .write.parquet(f"{root}/incoming/a")
    first = label_arriving_plays(spark, small_dir, f"{root}/incoming/*", f"{root}/out").collect()
    assert len(first) == 2
    spark.createDataFrame([(users[1], 5, tracks[1])], schema).write.parquet(f"{root}/incoming/b")
    second = label_arriving_plays(spark, small_dir, f"{root}/incoming/*", f"{root}/out").collect()
    labels = {r["user_id"]: r["user_label"] for r in data.user_labels.collect()}
    track_labels = {r["track_id"]: r["track_label"] for r in data.track_labels.collect()}
    got = sorted((r["user_id"], r["track_id"], r["user_label"], r["track_label"], r["reason"]) for r in second)
    assert got == sorted([
        (users[0], tracks[0], labels[users[0]], track_labels[tracks[0]], None),
        (users[1], tracks[1], labels[users[1]], track_labels[tracks[1]], None),
        ("nobody", tracks[1], None, None, "unknown_user"),
    ])

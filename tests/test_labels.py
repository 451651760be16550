"""Label tables: order and tie rules, skipped keys, agreement with SQL, salted joins."""

from __future__ import annotations

from pyspark.sql import functions as F

from playlens.operators import indexing
from playlens.plans.data import PlayData
from tests.conftest import assert_same_rows, duck_for, rows_of


def test_frequency_labels_order_ties_and_nulls(spark):
    rows = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "key string")
    labels = {r["key"]: r["label"] for r in indexing.frequency_labels(rows, "key", "label").collect()}
    assert labels == {"c": 0, "a": 1, "b": 2}


def test_unseen_and_null_ids_are_dropped(spark):
    users = indexing.frequency_labels(
        spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "user_id string"),
        "user_id", "user_label", "rows")
    tracks = spark.createDataFrame([("t1", 0)], "track_id string, track_label int")
    plays = spark.createDataFrame([("a", 1, "t1"), ("z", 1, "t1"), (None, 1, "t1"), ("a", 2, "T1")],
                                  "user_id string, count int, track_id string")
    out = indexing.apply_labels(plays, users, tracks).select("user_label", "track_label", "count").collect()
    assert [tuple(r) for r in out] == [(1, 0, 1)]


def test_dense_index_spans_many_partitions(spark):
    keys = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("k")).repartition(13)
    labeled = indexing.dense_index(keys, [F.col("k").desc()], "label")
    got = sorted((r["k"], r["label"]) for r in labeled.collect())
    assert got == [(k, 4999 - k) for k in range(5000)]


def test_label_tables_match_sql(spark, mid_dir):
    data = PlayData(spark, mid_dir)
    con = duck_for(mid_dir)
    assert_same_rows(data.user_labels, con, indexing.USER_LABELS_SQL)
    assert_same_rows(data.track_labels, con, indexing.TRACK_LABELS_SQL)
    assert_same_rows(data.labeled, con, indexing.LABELED_PLAYS_SQL)


def test_labels_on_odd_rows(spark, data_root):
    odd = f"{data_root}/odd"
    data = PlayData(spark, odd)
    con = duck_for(odd)
    assert_same_rows(data.user_labels, con, indexing.USER_LABELS_SQL)
    assert_same_rows(data.labeled, con, indexing.LABELED_PLAYS_SQL)


def test_salted_join_equals_broadcast_join(spark, small_dir):
    data = PlayData(spark, small_dir)
    plain = indexing.labeled_plays(data.splits(), data.user_labels, data.track_labels)
    salted = indexing.labeled_plays(data.splits(), data.user_labels, data.track_labels,
                                    max_broadcast_rows=0, hot_rows=50)
    assert rows_of(plain.collect()) == rows_of(salted.collect())


def test_label_to_id_keeps_unmapped_numbers(spark):
    tracks = spark.createDataFrame([("TA", 0), ("TB", 1)], "track_id string, track_label int")
    ids = spark.createDataFrame([(0,), (1,), (7,), (None,), (1,)], "id int")
    got = sorted(((r["id"], r["track_id"]) for r in indexing.label_to_id(ids, tracks).collect()),
                 key=lambda t: (t[0] is None, t[0] or 0))
    assert got == [(0, "TA"), (1, "TB"), (1, "TB"), (7, "7"), (None, None)]

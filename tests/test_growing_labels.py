"""Labels that grow by deliveries: old ones stay, an interrupted delivery is repeated, and old models still fit."""

from __future__ import annotations

import pytest

from playlens.operators import factors
from playlens.plans import growing_labels as growing

SCHEMA = "user_id string, count int, track_id string"


def table(spark, output) -> dict:
    return {(r.side, r.id): (r.label, r.delivery) for r in growing.stored_labels(spark, output).collect()}


def test_new_ids_go_behind_the_old_ones(spark, tmp_path, monkeypatch):
    catalog = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "track_id string")
    one = spark.createDataFrame([("u", 1, "b"), ("v", 2, "b"), ("v", 0, "a"), (None, 3, "c"), ("w", None, "A"), ("v", 1, None)], SCHEMA)
    two = spark.createDataFrame([("z", 1, "d"), ("z", 1, "d"), ("y", 5, "b"), ("u", 7, "x"), ("V", 1, "a")], SCHEMA)
    output = str(tmp_path)
    assert table(spark, output) == {}
    growing.take_in_delivery(one, catalog, output, 1)
    first = {("user", "v"): (0, 1), ("user", "u"): (1, 1), ("user", "w"): (2, 1),
             ("track", "b"): (0, 1), ("track", "a"): (1, 1), ("track", "c"): (2, 1)}
    assert table(spark, output) == first
    growing.take_in_delivery(two, catalog, output, 1)  # this number is taken
    growing.take_in_delivery(one, catalog, output, 2)  # the same rows again bring no new id
    assert table(spark, output) == first

    write = growing.write_table
    monkeypatch.setattr(growing, "write_table", lambda df, path, **o: 1 / 0 if path.endswith("plays") else write(df, path, **o))
    with pytest.raises(ZeroDivisionError):
        growing.take_in_delivery(two, catalog, output, 3)
    assert table(spark, output) == first
    monkeypatch.undo()
    growing.take_in_delivery(two, catalog, output, 3)
    assert table(spark, output) == first | {("user", "z"): (3, 3), ("user", "V"): (4, 3), ("user", "y"): (5, 3), ("track", "d"): (3, 3)}
    assert sorted(map(tuple, growing.labeled_rows(spark, output, 3).collect())) == [(3, 3, 1), (3, 3, 1), (4, 1, 1), (5, 0, 5)]


def test_old_model_scores_the_same_after_more_deliveries(spark, tmp_path):
    catalog = spark.createDataFrame([(f"t{i}",) for i in range(30)], "track_id string")
    plays = [(f"u{i % 17}", 1 + i % 4, f"t{i * 7 % 20}") for i in range(200)]
    growing.take_in_delivery(spark.createDataFrame(plays, SCHEMA), catalog, str(tmp_path), 1)
    rows = growing.labeled_rows(spark, str(tmp_path), 1)
    model = factors.fit_als(factors.als_input(rows), rank=3)

    def scores():
        labels = growing.stored_labels(spark, str(tmp_path))
        known = {side: {r.id: r.label for r in labels.collect() if r.side == side} for side in ("user", "track")}
        pairs = [(u, t, known["user"][u], known["track"][t]) for u, _, t in plays[:40]]
        frame = spark.createDataFrame(pairs, "user_id string, track_id string, user_label int, track_label int")
        return sorted(map(tuple, factors.pair_scores(frame, model.userFactors, model.itemFactors).collect()))

    before = scores()
    growing.take_in_delivery(spark.createDataFrame([("new", 9, "t25")] * 300 + [("u1", 1, "t26")], SCHEMA), catalog, str(tmp_path), 2)
    assert scores() == before

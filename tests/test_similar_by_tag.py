"""Nearest tracks among those sharing a tag, against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from playlens.operators import topk
from playlens.plans import modeling


@pytest.mark.parametrize("queries_per_block", [16, 4096])
def test_neighbours_sharing_a_group_equal_brute_force(spark, queries_per_block):
    rng = np.random.default_rng(3)
    vectors = {i: rng.normal(size=4).tolist() for i in range(150)} | {200: None, 201: [0.0] * 4, 202: [1.0, 2.0, 3.0, 4.0]}
    tags = {i: {"everyone"} | {f"t{int(t)}" for t in rng.zipf(1.4, 3) if t < 40} for i in vectors if i % 3}
    tags |= {i: {f"T{i % 9}", f"t{i % 4}"} for i in vectors if i % 3 == 0}
    tags[202] = {"alone"}
    rows = [(i, t) for i, own in tags.items() for t in own] + [(5, "everyone"), (5, None), (999, "everyone"), (0, None)]
    found = topk.similar_items_sharing(
        spark.createDataFrame([*vectors.items()], "id int, features array<float>"),
        spark.createDataFrame(rows, "id int, group string"), 7, queries_per_block=queries_per_block).collect()
    unit = {i: np.array(v, np.float32).astype(float) for i, v in vectors.items() if v and any(v)}
    unit = {i: v / np.linalg.norm(v) for i, v in unit.items()}
    got = {(r.id, r.position): r for r in found}
    assert len(got) == len(found)
    for i in vectors:
        near = sorted((-float(unit[i] @ unit[j]), j) for j in unit if i in unit and j != i and tags[i] & tags[j])[:7]
        assert [got[i, p].neighbour_id for p in range(1, 8) if (i, p) in got] == [j for _, j in near]
        for p, (s, j) in enumerate(near, 1):
            assert got[i, p].similarity == pytest.approx(-s) and got[i, p].shared == len(tags[i] & tags[j])


def test_stored_tags_and_nearest_marks(spark, small_dir):
    rows = modeling.similar_tracks_by_tag(spark, small_dir, 5).collect()
    data = modeling.PlayData(spark, small_dir)
    names = {r.track_label: r.track_id for r in data.track_labels.collect()}
    tags = {}
    for r in data.track_tags.filter("tag is not null").collect():
        tags.setdefault(r.track_id, set()).add(r.tag)
    lists = {}
    for r in rows:
        assert r.shared_tags == len(tags[names[r.id]] & tags[names[r.neighbour_id]]) > 0
        lists.setdefault(r.id, []).append(r)
    assert lists
    for own in lists.values():
        own.sort(key=lambda r: r.position)
        assert [r.position for r in own] == list(range(1, len(own) + 1))
        assert [r.is_nearest for r in own] == sorted((r.is_nearest for r in own), reverse=True)
        assert all(a.similarity >= b.similarity for a, b in zip(own, own[1:]))

"""Shards of equal size from virtual slots, and maps that change no more than needed."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from playlens.llm import sharding
from playlens.session import work_path


def test_documents_fill_shards_evenly_and_keep_their_places(spark):
    rng = np.random.default_rng(2)
    texts = ["é" * int(n) for n in rng.geometric(0.002, 3000)]
    rows = [(i, t, "own") for i, t in enumerate(texts)] + [(5000, None, "own"), (5001, "", "own"), (None, "x", "own"), (7, texts[7], "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    path = work_path(spark, "map")
    found = sharding.shard_documents(docs, 10, path).collect()
    assert sorted((r.doc_id is None, r.doc_id, r.size, r.text_crc32) for r in found if r.doc_id is not None) == sorted(
        (False, i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t, _ in rows if i is not None)
    load = np.bincount([r.shard for r in found], [r.size for r in found], 10)
    assert np.ptp(load) <= 0.002 * load.mean()
    for shard in range(10):
        assert sorted(r.place for r in found if r.shard == shard) == list(range(sum(r.shard == shard for r in found)))
    assert {tuple(r) for r in sharding.shard_documents(docs.repartition(3), 10, path).collect()} == {tuple(r) for r in found}
    assert sharding.latest_map(spark, path)[0] == 1

    grown = sharding.shard_documents(docs, 11, path).collect()
    before, after = {r.doc_id: r.shard for r in found}, {r.doc_id: r.shard for r in grown}
    assert sum(before[i] != after[i] for i in before) < 0.15 * len(before)
    load = np.bincount([r.shard for r in grown], [r.size for r in grown], 11)
    assert np.ptp(load) <= 0.002 * load.mean() and sharding.latest_map(spark, path)[0] == 2
    fewer = sharding.shard_documents(docs, 4, path).collect()
    assert {r.shard for r in fewer} == {0, 1, 2, 3}

    output = work_path(spark, "shards")
    sharding.write_shards(docs, path, output, files=2)
    written = spark.read.parquet(output).collect()
    assert {(r.doc_id, r.shard) for r in written} == {(r.doc_id, r.shard) for r in fewer} and len(written) == len(rows)


def test_no_documents_and_a_map_of_another_size(spark):
    path = work_path(spark, "map")
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert sharding.shard_documents(docs, 3, path, slots=16).collect() == []
    with pytest.raises(ValueError, match="16 slots"):
        sharding.shard_documents(docs, 3, path, slots=32)


def test_one_huge_slot_gets_a_shard_of_its_own():
    sizes = np.array([1000.0] + [10.0] * 60)
    shard_of = sharding.balance(sizes, np.arange(61) % 4, 4)
    load = np.bincount(shard_of, sizes, 4)
    assert sorted(load) == [200, 200, 200, 1000]

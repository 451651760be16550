"""Embeddings, web archives and source mixing against brute force, round trips and exact sums."""

from __future__ import annotations

import hashlib
import io
import struct

import numpy as np
import pytest
import zstandard

from playlens.llm import embeddings, mixing, warc
from playlens.llm.linking import components


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 150)] + [(7, 7), (200, 199), (200, 199)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 150)}, 199: 199, 200: 199}


@pytest.mark.parametrize("cell_vectors", [60, 5000])
def test_vector_links_equal_brute_force(spark, cell_vectors):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 6))
    vectors[100:200] = vectors[:100] * 3 + rng.normal(size=(100, 6)) * 0.25
    vectors[200:230] = vectors[0]
    rows = [(i, v.tolist(), i % 3 if i < 290 else None) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 6, [float("nan")] * 6, [None] * 6, [float("inf")] + [1.0] * 5, [1.0]]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)]
    found = {r.vec_id: r for r in embeddings.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), cell_vectors=cell_vectors).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    label = np.array([r[2] if r[2] is not None else -i - 1 for i, r in enumerate(rows[:300])])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(300, dtype=bool)
    component = np.arange(300)
    for _ in range(300):
        component = np.minimum(component, np.where(linked, component, 10**6).min(axis=1))
    assert [(found[i].n_links, found[i].component_id, found[i].kept) for i in range(300)] == [
        (int(linked[i].sum()), int(c), i == c) for i, c in enumerate(component)]
    assert all((found[1000 + i].n_links, found[1000 + i].component_id) == (0, 1000 + i) for i in range(len(odd)))
    assert len(found) == len(rows)


def test_archives_return_what_was_written(spark):
    long_page, longer = "<p>ä</p>" * 200, "x" * 3_000_000
    pages = [(1, "http://a.example/\r\nX: y", long_page), (5, None, long_page), (3, "u", long_page), (2, "u", "short"),
             (4, "u", "short"), (6, "u", None), (7, "u", ""), (8, "u", longer)] + [(100 + i, "u", f"<b>{i}</b>" * 40) for i in range(50)]
    folder = warc.archive_folder(spark)
    archives = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    found = {int(r.record_id): r for r in warc.read_archives(archives, folder).collect()}
    assert len(found) == len(pages)
    for page_id, _, html in pages:
        payload, r = (html or "").encode(), found[page_id]
        revisit = page_id in (1, 3)
        assert (r.record_type, r.refers_to) == (("revisit", "5") if revisit else ("response", None))
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert r.payload == (None if revisit else payload)
    assert warc.read_archives(archives.limit(0), folder).count() == 0


def test_broken_archives_are_refused():
    record = warc.encode_record("1", "u", b"page", hashlib.sha1(b"page").hexdigest(), None)
    assert warc.decode_record(record)["payload"] == b"page"
    for broken in (record[:-5] + record[-4:], record.replace(b"page", b"pagf"), b"HTTP" + record, record.replace(b"WARC-Type", b"Type")):
        with pytest.raises(warc.InvalidRecord):
            warc.decode_record(broken)
    frame = zstandard.ZstdCompressor().compress(record)
    head = struct.pack("<II", warc.DICTIONARY_FRAME, 0)
    assert list(warc.read_frames(io.BytesIO(head + frame * 3))) == [record] * 3
    for broken in (frame, head + frame[:-3]):
        with pytest.raises((warc.InvalidRecord, struct.error)):
            list(warc.read_frames(io.BytesIO(broken)))


def test_targets_share_everything_within_the_repeat_limit():
    sizes = [10, 1000, 500, 5, 300, 200]
    targets = mixing.target_sizes(sizes, [5, 2, 1, 5, 2, 1], 3)
    assert sum(targets) == pytest.approx(sum(sizes))
    assert all(t <= 3 * s + 1e-9 for t, s in zip(targets, sizes))
    assert targets[0] == 30 and targets[3] == 15 and targets[1] == pytest.approx(2 * targets[2])


def test_quotas_are_dealt_exactly():
    quotas = np.array([1000, 0, 77, 5])
    dealt = mixing.split_quotas(quotas, 7, np.random.default_rng(1))
    assert dealt.shape == (7, 4) and (dealt.sum(axis=0) == quotas).all() and (dealt >= 0).all()
    assert np.ptp(dealt.sum(axis=1)) <= 2


def test_nearest_sum_is_the_best_of_all_subsets():
    rng = np.random.default_rng(4)
    for _ in range(200):
        sizes, wanted = rng.integers(1, 40, rng.integers(0, 9)).tolist(), int(rng.integers(0, 120))
        sums = [sum(s for i, s in enumerate(sizes) if subset >> i & 1) for subset in range(1 << len(sizes))]
        chosen = mixing.nearest_sum(sizes, wanted)
        assert len(set(chosen)) == len(chosen)
        assert abs(sum(sizes[i] for i in chosen) - wanted) == min(abs(s - wanted) for s in sums)


def test_mix_comes_near_its_targets_and_repeats(spark):
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(["w"] * int(rng.geometric(0.01))), [None, "a", "b", "c", "é"][int(rng.integers(5))], "x") for i in range(1500)]
    rows += [(2000, None, "a", "x"), (2001, "", "only-empty", "x"), (2002, " \n", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mix_shard string")
    plan = {r.doc_id: r for r in mixing.plan_mix(docs).collect()}
    assert len(plan) == len(rows)
    assert {i: r.size for i, r in plan.items()} == {r[0]: len((r[1] or "").split()) for r in rows}
    for source in {r[2] for r in rows}:
        own = [plan[r[0]] for r in rows if r[2] == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert sum(r.size * len(r.shards) for r in own) == pytest.approx(own[0].target, abs=20)
        assert max(len(r.shards) for r in own) <= 3
    again = {r.doc_id: r for r in mixing.plan_mix(docs.repartition(5)).collect()}
    assert again == plan
    mixed = mixing.mixed_documents(docs)
    assert mixed.count() == sum(len(r.shards) for r in plan.values())
    assert sorted(mixed.columns) == sorted(docs.columns)
    assert mixing.plan_mix(docs.limit(0)).count() == 0

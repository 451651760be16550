"""The whole pipeline on a small invented corpus: each stage's decision shows in the result."""

from __future__ import annotations

import random

import corpus_pipeline


def test_near_duplicates_go_from_80_percent_on(spark):
    text = [f"w{i}" for i in range(204)]
    edited = [f"x{i}" if i in (40, 80, 120, 160) else w for i, w in enumerate(text)]  # 180 of 220 shingles agree
    docs = spark.createDataFrame([(1, " ".join(text)), (2, " ".join(edited))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()] == [1]


def test_pipeline_drops_what_it_should_and_keeps_the_rest(spark, tmp_path):
    rng = random.Random(6)

    def text(words=80):
        return " ".join("".join(rng.choice(["ka", "to", "mi", "ru", "es"]) for _ in range(4)) for _ in range(words))

    clean = [(i, text(), "xx", f"s{i % 2}", 0) for i in range(60)]
    item, footer = text(20), "all rights reserved by the invented press"
    edited = clean[1][1].split()
    edited[40:42] = ["changed", "words"]
    rows = clean + [(100, clean[0][1], "xx", "s0", 0), (101, " ".join(edited), "xx", "s1", 0), (102, "12 34 !?", "xx", "s0", 0),
                    (103, None, None, None, None), (104, f"{text()} {item} {text()}", "xx", "s1", 0),
                    (105, f"{text()}\n{footer}", "xx", "s0", 0), (106, f"{text()}\n{footer}", "xx", "s1", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, str(tmp_path)), "stage")
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    everything = {r[0] for r in rows}
    assert everything - kept["language"].keys() == {102, 103}
    assert everything - kept["repeated lines"].keys() == {100, 102, 103}
    assert kept["repeated lines"][105].endswith(footer) and footer not in kept["repeated lines"][106]
    assert everything - kept["near duplicates"].keys() == {100, 101, 102, 103}
    assert kept["benchmark leaks"].keys() == everything - {100, 101, 102, 103, 104}
    assert kept["source mix"].keys() <= kept["benchmark leaks"].keys() and len(kept["source mix"]) > 20


def test_stages_keep_columns_named_like_results(spark):
    rows = [(i, f"invented line number {i} of the first kind\nthe same closing line everywhere", "xx" if i else None, 7.5, "own", [i], "p")
            for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, lang_pred string, "
                                       "repeated_lines array<int>, repeated_passages string")
    for stage in (corpus_pipeline.keep_known_languages, corpus_pipeline.remove_repeated_lines):
        found = stage(spark, docs, "")
        assert found.columns == docs.columns
        assert {r.doc_id: r[3:] for r in found.collect()} == {r[0]: r[3:] for r in rows}
    assert {r.lang for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {"xx"}

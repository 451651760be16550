"""Named queries of the training-data operators: (spark, data_dir) -> DataFrame over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm import (benchmark_leaks, embeddings, language, language_model, lines, mixing, near_duplicates,
                          passages, personal_data, quality, sharding, token_alignment, warc)
from playlens.llm.tables import materialize
from playlens.session import work_path

SHARDS = 24
BASE_KINDS = ("email", "ip", "card", "phone")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _id_remainder(count: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % count


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose word shingles agree to 85 percent, and the one of each group to keep."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out of training to measure accuracy."""
    docs = _table(spark, data_dir, "documents")
    model = language.fit_language_model(docs.filter(_id_remainder(4) != 2))
    return language.identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", (_id_remainder(4) == 2).alias("held_out"), "lang_pred", "score")


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, which lines repeat another line of the corpus, and which passages of the rest another document has."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    count = F.coalesce(F.size(F.split("text", "\n")), F.lit(0))
    docs = docs.withColumn("n_lines", F.when(F.col("text").isNull(), 0).otherwise(count))
    left = materialize(lines.drop_repeated_lines(docs), "lines-left")
    return left.join(passages.repeated_passages(left), "doc_id", "left").select(
        "doc_id", "n_lines", F.coalesce(F.size("repeated_lines"), F.lit(0)).alias("n_repeated"), "repeated_lines",
        "repeated_passages")


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item whose text it contains."""
    return benchmark_leaks.benchmark_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, counts of personal data by kind and a digest of where it stands."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *[of_kind(kind) for kind in BASE_KINDS],
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of the corpus; a seventh is held out of training."""
    docs = _table(spark, data_dir, "documents")
    model = language_model.fit_corpus_model(docs.filter(_id_remainder(7) != 2))
    return language_model.score_documents(docs, model).withColumn("held_out", _id_remainder(7) == 2)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.98, and the one of each group to keep."""
    return embeddings.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, read them back and report how each page was stored."""
    folder = warc.archive_folder(spark)
    archives = warc.write_archives(_table(spark, data_dir, "pages"), folder)
    return warc.read_archives(archives, folder, payloads=False).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words a mix of the sources by weight takes, repeats counted."""
    return mixing.plan_mix(_table(spark, data_dir, "documents")).withColumn(
        "taken", F.col("size") * F.size("shards")).select("doc_id", "size", "source_size", "target", "taken", "shards")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether its language's limit keeps it."""
    trusted = _table(spark, data_dir, "labels").filter("quality = 1 and toxic = 0")
    return quality.judge_quality(_table(spark, data_dir, "documents"), trusted)


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer match in every document, and how usual the matches are."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_alignment.align_tokens(_table(spark, data_dir, "documents"), f"{folder}/byte_bpe_50k.json",
                                        f"{folder}/piece_bpe_32k.model")


def sharded_documents(spark: SparkSession, data_dir: str, slot_map: str | None = None) -> DataFrame:
    """The shard of every document and its place there; the shards have nearly equal sizes in bytes."""
    placed = sharding.shard_documents(_table(spark, data_dir, "documents"), SHARDS,
                                      slot_map or work_path(spark, "slot-map"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("place").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")

"""Turn raw documents into a training mix: one function per stage, each writing a whole table.

Stages take (spark, docs, data_dir) and keep the columns of documents, so they can be run, checked
and restarted one by one; ``run`` applies them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm.benchmark_leaks import benchmark_leaks
from playlens.llm.language import UNKNOWN, fit_language_model, identify_language
from playlens.llm.lines import drop_repeated_lines
from playlens.llm.mixing import mixed_documents
from playlens.llm.near_duplicates import near_duplicates
from playlens.llm.passages import drop_repeated_passages
from playlens.llm.tables import materialize

TEXT_COLUMNS = ("doc_id", "text")


def set_aside(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but id and text renamed, so that no operator's result can replace one."""
    return docs.toDF(*[c if c in TEXT_COLUMNS else f"document_{c}" for c in docs.columns])


def put_back(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` under their own names, after :func:`set_aside`."""
    return found.select(*[F.col(c if c in TEXT_COLUMNS else f"document_{c}").alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which no language can be told (texts without letters, or no text) and fill in missing languages."""
    found = identify_language(set_aside(docs), fit_language_model(docs))
    found = found.filter(found["lang_pred"] != UNKNOWN).withColumn("document_lang", F.coalesce("document_lang", "lang_pred"))
    return put_back(found, docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines and long passages that the corpus has elsewhere, and documents of which nothing else is left."""
    left = materialize(drop_repeated_lines(set_aside(docs)), "lines-left")
    left = drop_repeated_passages(left)
    changed = left["repeated_lines"].isNotNull() | left["repeated_passages"].isNotNull()
    return put_back(left.filter(~(changed & (F.trim(left["text"]) == ""))), docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose word shingles agree to 80 percent."""
    return docs.join(near_duplicates(docs, min_percent=80).filter("kept").select("doc_id"), "doc_id", "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return docs.join(benchmark_leaks(docs, items).select("doc_id").distinct(), "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mixed_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", remove_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``data_dir``; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

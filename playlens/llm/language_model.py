"""Score documents with a trigram model learned from the corpus itself.

Every n-gram seen at least twice in training is in the model, at any size of the corpus, so the model
is a table: neither Spark's driver nor a task holds all of it. What an n-gram adds to a text's log
probability does not depend on the text. So a score is the sum of the values of all words, word pairs
and triples of the text, which are joined with the table. Only those that make up a fixed share of
all tokens, a limited number, are mapped into memory on every executor and never enter a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.llm.shared_files import open_shared, pack, share_file
from playlens.llm.tables import materialize
from playlens.llm.words import HashIndex, bounded, mix, word_hashes

ORDER = 3
# Longer n-grams than words are in the model from this count on.
MIN_COUNT = 2
# N-grams that make up one in so many training tokens are looked up in memory, not by a join.
SHARED_SHARE = 1 << 21
DISCOUNT = 0.5
END = int(mix(np.array([0xE0D]))[0])
FACTOR = np.uint64(0xD1342543DE82EF95)


@dataclass
class CorpusModel:
    """The table (gram, known, base, value), the shared file of its frequent n-grams, and the numbers of
    tokens and distinct words."""

    values: DataFrame
    frequent: str
    tokens: int
    distinct: int


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end token behind each text, and the text number of each token."""
    words, offsets = word_hashes(texts)
    return (np.insert(words, offsets[1:], np.uint64(END)),
            np.repeat(np.arange(len(texts)), np.diff(offsets) + 1))


def ngrams(tokens: np.ndarray, text: np.ndarray) -> Iterator[tuple]:
    """Per order: the hashes of all n-grams, of their first and of their last n - 1 words, and their text numbers."""
    yield tokens, tokens, tokens, text
    grams = tokens
    for order in range(2, ORDER + 1):
        first, last = grams[:-1], grams[1:]
        grams = mix(first * FACTOR + last + np.uint64(order))
        inside = text[order - 1:] == text[:len(grams)]
        yield grams[inside], first[inside], last[inside], text[order - 1:][inside]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches):
        for order, (grams, first, last, _) in enumerate(ngrams(*tokens_of(batch.column(0))), 1):
            _, at, counts = np.unique(grams, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(at), order, np.int32)), pa.array(grams[at].view(np.int64)),
                pa.array(first[at].view(np.int64)), pa.array(last[at].view(np.int64)), pa.array(counts)],
                ["size", "gram", "first", "last", "n"])


def fit_corpus_model(docs: DataFrame, *, text_col: str = "text") -> CorpusModel:
    """Learn from the words of all ``docs``; a null text counts as empty, which is one end token."""
    spark = docs.sparkSession
    found = docs.select(F.col(text_col).cast("string")).mapInArrow(_count, "size int, gram long, first long, last long, n long")
    counts = materialize(found.groupBy("size", "gram").agg(
        F.sum("n").alias("n"), F.min("first").alias("first"), F.min("last").alias("last")).filter(
        (F.col("size") == 1) | (F.col("n") >= MIN_COUNT)), "ngrams")
    words = counts.filter("size = 1")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # gain: what an n-gram adds to the log probability that its last word has after the shorter context.
    level = words.select("gram", "n", ((F.col("n") + 1) / F.lit(float(tokens + distinct + 1))).alias("p"),
                         F.log10(F.col("n") + 1.0).alias("gain"))
    parts = []
    for order in range(1, ORDER + 1):
        longer = counts.filter(F.col("size") == order + 1).select("first", "last", F.col("gram").alias("longer"), F.col("n").alias("times"))
        used = longer.groupBy(F.col("first").alias("gram")).agg(F.sum(F.col("times") - DISCOUNT).alias("used"))
        # rest: the share of its followers' probability that a context leaves to shorter contexts.
        rest = F.greatest(F.lit(1e-12), 1 - F.coalesce("used", F.lit(0.0)) / F.col("n"))
        level = materialize(level.join(used, "gram", "left").withColumn("rest", rest).drop("used"), "ngram-level")
        parts.append(level.select("gram", "n", F.lit(int(order == 1)).alias("known"), (F.col("gain") if order == 1 else F.lit(
            0.0)).alias("base"), (F.col("gain") + F.log10("rest")).alias("value")))
        if order < ORDER:
            below = level.select(F.col("gram").alias("last"), F.col("p").alias("below"))
            context = level.select(F.col("gram").alias("first"), F.col("n").alias("total"), "rest")
            p = (F.col("times") - DISCOUNT) / F.col("total") + F.col("rest") * F.col("below")
            level = longer.join(context, "first").join(below, "last").select(
                F.col("longer").alias("gram"), F.col("times").alias("n"), p.alias("p"),
                F.log10(p / F.col("rest") / F.col("below")).alias("gain"))
    values = parts[0].union(parts[1]).union(parts[2])
    is_frequent = F.col("n") * SHARED_SHARE >= tokens
    frequent = values.filter(is_frequent).drop("n").toPandas()
    grams = frequent["gram"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(grams)
    name = share_file(spark, pack([grams[order], *(frequent[c].to_numpy(t)[order] for c, t in (
        ("known", np.int8), ("base", np.float64), ("value", np.float64)))]), "ngrams")
    return CorpusModel(values.filter(~is_frequent).drop("n"), name, tokens, distinct)


def _score(name: str):
    """Per text one row of sums over its frequent n-grams, and one row for each other n-gram."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, *columns = open_shared(name)
        index = HashIndex(grams)
        for batch in bounded(batches, 1):
            ids, texts = batch.columns
            tokens, text = tokens_of(texts)
            sums, rare = np.zeros((3, len(texts))), []
            for own, _, _, place in ngrams(tokens, text):
                at = index.find(own)
                hit = at >= 0
                for i, column in enumerate(columns):
                    sums[i] += np.bincount(place[hit], column[at[hit]], len(texts))
                rare.append((own[~hit], place[~hit]))
            # The rows of sums match no n-gram; scattered keys keep them from meeting in one task.
            rare.append((mix(np.arange(len(texts)) + 1), np.arange(len(texts))))
            keys, places = (np.concatenate(x) for x in zip(*rare))
            total = pa.StructArray.from_arrays([
                pa.array(np.bincount(text, minlength=len(texts))), pa.array(sums[0].astype(np.int64)),
                pa.array(sums[1]), pa.array(sums[2])], ["n_tokens", "known", "base", "value"])
            of_text = np.append(np.full(len(keys) - len(texts), -1), np.arange(len(texts)))
            yield pa.RecordBatch.from_arrays([
                ids.take(pa.array(places)), pa.array(keys.view(np.int64)),
                total.take(pa.array(of_text, mask=of_text < 0))], ["id", "gram", "sums"])

    return score


def score_documents(docs: DataFrame, model: CorpusModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_tokens, n_known, train_tokens, base_score and score.

    base_score is the log10 probability of the words on their own with add-one smoothing, score that
    of the text under the trigram model. A null or empty text is one end token. Ids are unique.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    found = rows.mapInArrow(_score(model.frequent), f"id {dict(rows.dtypes)['id']}, gram long, "
                            "sums struct<n_tokens: long, known: long, base: double, value: double>")
    found = found.join(model.values, "gram", "left").filter("sums is not null or value is not null")

    def total(name: str) -> Column:
        return F.sum(F.coalesce(f"sums.{name}", F.lit(0)) + F.coalesce(name, F.lit(0))).alias(name)

    sums = found.groupBy("id").agg(F.sum("sums.n_tokens").alias("n_tokens"), total("known"), total("base"), total("value"))
    floor = F.col("n_tokens") * float(np.log10(model.tokens + model.distinct + 1))
    return sums.select(
        F.col("id").alias(id_col), "n_tokens", F.col("known").alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"), (F.col("base") - floor).alias("base_score"),
        (F.col("value") - floor).alias("score"))

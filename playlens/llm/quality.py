"""Judge document quality by the perplexity of a word model learned from trusted text.

The model is an interpolated trigram model with modified Kneser-Ney smoothing. It learns from all trusted
text but a held-out share, so it is a table: neither Spark's driver nor a task holds all of it. The log
probability of a text is a sum over its words, word pairs and triples of values that do not depend on the
text. They are joined with the table; only those that make up a fixed share of all tokens, a limited
number, are mapped into memory on every executor. A document is kept if its perplexity lies below a
quantile that the held-out trusted text of its language sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.llm.shared_files import open_shared, pack, share_file
from playlens.llm.tables import materialize
from playlens.llm.words import HashIndex, bounded, mix, word_hashes
from playlens.session import work_path

ORDER = 3
START, END = (int(x) for x in mix(np.array([0x57A27, 0xE0D])))
# N-grams that make up one in so many training tokens are looked up in memory, not by a join.
SHARED_SHARE = 1 << 21
# One in so many trusted documents is held out to set the thresholds.
HELD_OUT = 4
QUANTILE = 0.99
# Languages with fewer held-out documents take the quantile of all languages together.
MIN_LANGUAGE_DOCS = 30
FACTOR = np.uint64(0xD1342543DE82EF95)
LEVELS = tuple(range(1, ORDER + 1))


def padded_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words between ``ORDER`` - 1 start marks and an end mark, and the text number of each."""
    words, offsets = word_hashes(texts)
    text = np.arange(len(texts))
    sizes = np.diff(offsets)
    padded = np.full(len(words) + ORDER * len(texts), START, np.uint64)
    padded[np.arange(len(words)) + np.repeat(ORDER * text + ORDER - 1, sizes)] = words
    padded[offsets[1:] + ORDER * (text + 1) - 1] = END
    return padded, np.repeat(text, sizes + ORDER)


def ngrams(words: np.ndarray) -> dict[int, np.ndarray]:
    """Per order, the hash of the n-gram that ends at each word from the ``ORDER``-th on."""
    found = {0: np.zeros(max(0, len(words) - ORDER + 1), np.uint64)}
    for order in LEVELS:
        total = np.zeros(len(found[0]), np.uint64)
        for back in range(order):
            total = total * FACTOR + words[ORDER - 1 - back:len(words) - back]
        found[order] = mix(total + np.uint64(order))
    return found


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each n-gram of the highest order, its own hash and those of all n-grams and contexts inside it."""
    for batch in bounded(batches):
        words, text = padded_words(batch.column(0))
        inside = text[ORDER - 1:] == text[:len(text) - ORDER + 1]
        ending = ngrams(words)
        before = {k: np.append(np.zeros(1, np.uint64), v)[:len(v)] for k, v in ending.items()}
        # The context of an n-gram ends one word earlier; at a text's first word it is all start marks.
        starts = ngrams(np.full(ORDER, START, np.uint64))
        first = np.append(True, ~inside[:-1])[:len(inside)]
        columns = {f"g{k}": ending[k][inside] for k in LEVELS}
        columns |= {f"c{k}": np.where(first, starts[k], before[k])[inside] for k in range(1, ORDER)}
        yield pa.RecordBatch.from_pydict({k: pa.array(v.view(np.int64)) for k, v in columns.items()})


def _discounts(counts: DataFrame) -> list[float]:
    """The modified discounts for counts of one, two, and three or more, from the counts of counts."""
    times = {int(r[0]): r[1] for r in counts.filter("n <= 4").groupBy("n").count().collect()}
    share = times.get(1, 0) / max(1, times.get(1, 0) + 2 * times.get(2, 0))
    return [min(k, max(0.1, k - (k + 1) * share * times.get(k + 1, 0) / max(1, times.get(k, 0)))) if times.get(k) else 0.5
            for k in (1, 2, 3)]


def fit_trusted_model(texts: DataFrame) -> str:
    """Fit the model on all rows of a table of one text column; returns the name of a shared file.

    The file has the frequent words with their log probabilities and what they add as contexts, the other
    frequent n-grams with their values, the log probability of an unknown word, and the folder of the
    table (gram, value) of all other n-grams.
    """
    spark = texts.sparkSession
    rows = texts.mapInArrow(_count, ", ".join([*(f"g{k} long" for k in LEVELS), *(f"c{k} long" for k in range(1, ORDER))]))
    counts = rows.groupBy(*rows.columns).agg(F.count("*").alias("n")).withColumn("times", F.col("n"))
    tables = {ORDER: materialize(counts, "trusted-ngrams")}
    # Below the highest order an n-gram counts the different words seen before it.
    for order in range(ORDER - 1, 0, -1):
        inner = [*(f"g{k}" for k in range(1, order + 1)), *(f"c{k}" for k in range(1, order))]
        tables[order] = materialize(tables[order + 1].groupBy(*inner).agg(
            F.count("*").alias("n"), F.sum("times").alias("times")), "trusted-ngrams")
    lower, parts, unknown = None, [], 0.0
    for order in LEVELS:
        gram, table = f"g{order}", tables[order]
        one, two, more = _discounts(table)
        discount = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        sums = F.sum("n").alias("total"), F.sum(discount).alias("freed"), F.sum("times").alias("seen")
        if lower is None:
            total, freed, tokens, distinct = table.agg(*sums, F.count("*")).first()
            # One more word than was seen stands for all unknown words.
            below = F.lit(1.0 / (distinct + 1))
            table = table.withColumn("total", F.lit(total)).withColumn("freed", F.lit(freed))
            unknown = float(np.log10((freed / total if total else 1.0) / (distinct + 1)))
        else:
            context = f"c{order - 1}"
            contexts = table.groupBy(context).agg(*sums)
            parts.append(contexts.select(F.col(context).alias("gram"), F.log10(F.col("freed") / F.col("total")).alias("value"),
                                         F.lit(None).cast("double").alias("log"), F.col("seen").alias("times")))
            table, below = table.join(contexts, context).join(lower, f"g{order - 1}"), F.col("below")
        p = (F.col("n") - discount + F.col("freed") * below) / F.col("total")
        # What the n-gram adds to the log probability that its last word has after the shorter context.
        gain = F.log10(1 + (F.col("n") - discount) / (F.col("freed") * below))
        level = materialize(table.select(gram, p.alias("p"), gain.alias("value"), "times"), "trusted-level")
        lower = level.select(gram, F.col("p").alias("below"))
        parts.append(level.select(F.col(gram).alias("gram"), "value", (F.log10("p") if order == 1 else F.lit(None)).cast(
            "double").alias("log"), "times"))
    # An n-gram is also the context of longer ones.
    values = materialize(reduce(DataFrame.union, parts).groupBy("gram").agg(
        F.sum("value").alias("value"), F.max("log").alias("log"),
        (F.max("times") * SHARED_SHARE >= F.lit(tokens or 0)).alias("frequent")), "trusted-values")
    folder = work_path(spark, "trusted-model")
    values.filter("not frequent").select("gram", "value").write.parquet(folder)
    frequent = values.filter("frequent").toArrow()
    keys = frequent["gram"].to_numpy().view(np.uint64)
    by_key = np.argsort(keys)
    keys, value, log = keys[by_key], frequent["value"].to_numpy()[by_key], frequent["log"].to_numpy()[by_key].astype(float)
    word = ~np.isnan(log)
    return share_file(spark, pack([
        keys[word], log[word], value[word] + unknown - log[word], keys[~word], value[~word], np.array([unknown]),
        np.frombuffer(folder.encode(), np.uint8)]), "trusted-model")


def _known_parts(name: str):
    """Per text one row with its id, number of tokens and sum over frequent n-grams, and one row for each other n-gram."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, logs, after, longer, values, unknown, _ = open_shared(name)
        known_words, known_longer = (HashIndex(words), logs + after - unknown), (HashIndex(longer), values)
        starts = ngrams(np.full(ORDER, START, np.uint64))
        for batch in bounded(batches, 2):
            rows, ids, texts = batch.columns
            padded, text = padded_words(texts)
            text_at, each = text[ORDER - 1:], np.arange(len(texts))
            inside = text_at == text[:len(text_at)]
            places, ending = text_at[inside], ngrams(padded)
            sizes = np.bincount(places, minlength=len(texts))
            sums, others = sizes * unknown, []
            wanted = [(known_words if k == 1 else known_longer, ending[k][inside], places) for k in LEVELS]
            # The start marks are contexts of each text's first words.
            wanted += [(known_longer, np.repeat(starts[k], len(texts)), each) for k in range(1, ORDER)]
            for (index, value), grams, place in wanted:
                at = index.find(grams)
                hit = at >= 0
                sums += np.bincount(place[hit], value[at[hit]], len(texts))
                others.append((grams[~hit], place[~hit]))
            # The rows of sums match no n-gram; scattered keys keep them from meeting in one task.
            others.append((mix(each + 1), each))
            keys, place = (np.concatenate(x) for x in zip(*others))
            total = pa.StructArray.from_arrays([ids, pa.array(sizes), pa.array(sums)], ["id", "size", "log"])
            of_text = np.append(np.full(len(keys) - len(texts), -1), each)
            yield pa.RecordBatch.from_arrays([
                rows.take(pa.array(place)), pa.array(keys.view(np.int64)),
                total.take(pa.array(of_text, mask=of_text < 0))], ["row", "gram", "sums"])

    return score


def perplexities(docs: DataFrame, model: str) -> DataFrame:
    """(id, perplexity) for each row of ``docs`` (id, text) under a model of :func:`fit_trusted_model`."""
    values = docs.sparkSession.read.schema("gram long, value double").parquet(open_shared(model)[-1].tobytes().decode())
    parts = docs.select(F.monotonically_increasing_id().alias("row"), "id", "text").mapInArrow(
        _known_parts(model), f"row long, gram long, sums struct<id: {dict(docs.dtypes)['id']}, size: long, log: double>")
    found = parts.join(values, "gram", "left").filter("sums is not null or value is not null")
    log = F.sum("sums.log") + F.coalesce(F.sum("value"), F.lit(0.0))
    return found.groupBy("row").agg(F.max("sums.id").alias("id"), F.pow(F.lit(10.0), -log / F.sum("sums.size")).alias(
        "perplexity")).drop("row")


def language_quantiles(scored: DataFrame, quantile: float) -> DataFrame:
    """(lang, docs, threshold): each language's number of documents and exact, interpolated perplexity quantile.

    Counts of narrow perplexity ranges tell which of them hold the quantile, so only their values,
    not all of a language, come together in one task.
    """
    rows = scored.select("lang", "perplexity", F.floor(F.log("perplexity") * 256).alias("range"))
    counts = rows.groupBy("lang", "range").agg(F.count("*").alias("n"))
    language = Window.partitionBy("lang")
    counts = counts.withColumn("docs", F.sum("n").over(language)).withColumn(
        "before", F.sum("n").over(language.orderBy("range")) - F.col("n"))
    place = F.lit(quantile) * (F.col("docs") - 1)
    holding = counts.filter((F.col("before") <= F.ceil(place)) & (F.col("before") + F.col("n") > F.floor(place)))
    found = rows.join(F.broadcast(holding), ["lang", "range"]).groupBy("lang", "docs").agg(
        F.array_sort(F.collect_list("perplexity")).alias("values"), F.min("before").alias("before"))
    low, high = (F.get("values", (at(place) - F.col("before")).cast("int")) for at in (F.floor, F.ceil))
    return found.select("lang", "docs", (low + (high - low) * (place - F.floor(place))).alias("threshold"))


def judge_quality(docs: DataFrame, trusted: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", quantile: float = QUANTILE) -> DataFrame:
    """One row per document: id, perplexity, threshold and kept.

    ``trusted`` lists the ids of trusted documents in a column of the same name. A null or empty text
    is scored as an empty one. The model learns from the whole texts of all trusted documents that are not
    held out; all held-out documents set the thresholds. Documents without a language share the threshold of all languages;
    without held-out documents there is none, and everything is kept. Ids are unique.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.col(lang_col).alias("lang"))
    ids = trusted.select(F.col(id_col).alias("id")).distinct()
    held_out = F.pmod(F.xxhash64("id"), F.lit(HELD_OUT)) == 0
    training = rows.filter(F.length("text") > 0).join(ids.filter(~held_out), "id", "left_semi")
    model = fit_trusted_model(training.select("text"))
    scored = materialize(perplexities(rows.select("id", "text"), model), "perplexity")
    checked = materialize(scored.join(ids.filter(held_out), "id").join(rows.select("id", "lang"), "id"), "held-out")
    overall = language_quantiles(checked.withColumn("lang", F.lit("")), quantile).first()
    overall = overall and overall["threshold"]
    by_language = language_quantiles(checked.filter("lang is not null"), quantile).filter(
        F.col("docs") >= MIN_LANGUAGE_DOCS).drop("docs")
    threshold = F.coalesce("threshold", F.lit(overall).cast("double"))
    return (scored.join(rows.select("id", "lang"), "id").join(F.broadcast(by_language), "lang", "left")
            .select(F.col("id").alias(id_col), "perplexity", threshold.alias("threshold"),
                    F.coalesce(F.col("perplexity") <= threshold, F.lit(True)).alias("kept")))

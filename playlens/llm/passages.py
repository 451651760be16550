"""Remove long passages that several documents share inside otherwise different lines.

A passage is a run of fifty words or more. From the half-length windows of each text a few are chosen
as anchors, the smallest hash of each run of neighbours, so two texts with a common passage have a
common anchor. Only around shared anchors are all full windows compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.llm.linking import join_frequent
from playlens.llm.tables import materialize
from playlens.llm.words import bounded, mix, word_hashes

PASSAGE_WORDS = 50
WORD = re.compile("[^ \t-\r]+")
BASE = 0x9E3779B97F4A7C15


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on; the last ``size`` - 1 words start none."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    powers, inverse = (np.multiply.accumulate(np.append(np.uint64(1), np.full(len(words), x, np.uint64)))
                       for x in (BASE, pow(BASE, -1, 1 << 64)))
    total = np.append(np.uint64(0), np.cumsum(words * powers[:-1]))
    return mix((total[size:] - total[:-size]) * inverse[:len(words) - size + 1])


def lowest(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of the ``size`` values from each place on."""
    width = 1
    while 2 * width <= size:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    rest = size - width
    return np.minimum(values[:len(values) - rest], values[rest:])


def _anchors(passage_words: int):
    half = passage_words // 2

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, 1):
            ids, texts = batch.columns
            words, offsets = word_hashes(texts)
            text = np.repeat(np.arange(len(texts)), np.diff(offsets))
            if len(words) < passage_words:
                continue
            chosen = lowest(window_hashes(words, half), passage_words - half + 1)
            inside = text[:len(chosen)] == text[passage_words - 1:]
            # Neighbouring runs mostly choose the same anchor.
            inside[1:] &= (chosen[1:] != chosen[:-1]) | (text[1:len(chosen)] != text[:len(chosen) - 1])
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(text[:len(chosen)][inside])), pa.array(chosen[inside].view(np.int64))], ["doc", "anchor"])

    return find


def _windows(passage_words: int):
    """All full windows that hold one of a text's shared anchors."""
    half = passage_words // 2

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, anchors in zip(batch.column(0), batch.column(1), batch.column(2)):
                words, _ = word_hashes(pa.array([text.as_py()], pa.string()))
                at = np.flatnonzero(np.isin(window_hashes(words, half), anchors.values.to_numpy().view(np.uint64)))
                windows = window_hashes(words, passage_words)
                near = np.unique((at[:, None] - np.arange(passage_words - half + 1)).ravel())
                found = np.unique(windows[near[(near >= 0) & (near < len(windows))]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc.as_py()] * len(found), batch.schema.field(0).type), pa.array(found.view(np.int64))], ["doc", "window"])

    return find


def _places(passage_words: int):
    """Where the given windows lie in a text, as joined (start, end) pairs in code points."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, windows in zip(batch.column(1).to_pylist(), batch.column(2)):
                spans = [m.span() for m in WORD.finditer(text)]
                words, _ = word_hashes(pa.array([text], pa.string()))
                hit = np.isin(window_hashes(words, passage_words), windows.values.to_numpy().view(np.uint64))
                change = np.zeros(len(words) + 1, np.int64)
                starts = np.flatnonzero(hit)
                np.add.at(change, starts, 1)
                np.add.at(change, starts + passage_words, -1)
                covered = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
                edges = np.flatnonzero(covered[1:] != covered[:-1])
                out.append([{"start": spans[low][0], "end": spans[high - 1][1]}
                            for low, high in zip(edges[::2].tolist(), edges[1::2].tolist())])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.list_(pa.struct(
                [("start", pa.int32()), ("end", pa.int32())])))], ["doc", "repeated_passages"])

    return find


def repeated_passages(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                      passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Documents with passages that a document of smaller id has too: id and their (start, end) in the text.

    A passage is a run of words, A-Z lower-cased, whose every ``passage_words`` neighbours also stand
    together in the other document. Positions count code points, the end is exclusive; passages are
    in order and do not touch. Shorter, empty and null texts have none. Ids are unique.
    """
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    doc_type = dict(texts.dtypes)["doc"]

    def with_keys(rows: DataFrame, key: str) -> DataFrame:
        return texts.join(rows.groupBy("doc").agg(F.collect_set(key).alias("keys")), "doc").select("doc", "text", "keys")

    def shared(rows: DataFrame, key: str) -> DataFrame:
        owners = rows.groupBy(key).agg(F.count("*").alias("times"), F.min("doc").alias("owner"), F.max("doc").alias("last"))
        return join_frequent(rows, materialize(owners.filter("owner < last").drop("last"), f"shared-{key}s"), key)

    anchors = materialize(texts.mapInArrow(_anchors(passage_words), f"doc {doc_type}, anchor long"), "anchors")
    near = with_keys(shared(anchors, "anchor"), "anchor")
    windows = materialize(near.mapInArrow(_windows(passage_words), f"doc {doc_type}, window long"), "windows")
    copied = with_keys(shared(windows, "window").filter("doc > owner"), "window")
    return copied.mapInArrow(_places(passage_words), f"doc {doc_type}, repeated_passages array<struct<start: int, end: int>>"
                             ).withColumnRenamed("doc", id_col)


def drop_repeated_passages(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents without their repeated passages; all columns stay, and so do documents left empty.

    ``repeated_passages`` says where the removed text stood and is null where there was none. A column
    of that name is replaced. Options are those of :func:`repeated_passages`.
    """
    found = repeated_passages(docs, id_col=id_col, text_col=text_col, **options)
    text, spans = F.col(text_col), F.col("repeated_passages")
    start = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"]))
    end = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.length(text)))
    left = F.array_join(F.zip_with(start, end, lambda a, b: F.substring(text, a + 1, b - a)), "")
    return docs.drop("repeated_passages").join(found, id_col, "left").withColumn(
        text_col, F.when(spans.isNull(), text).otherwise(left))

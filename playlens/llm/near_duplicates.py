"""Near-duplicate documents by HyperMinHash sketches.

A text's set is its distinct five-word shingles. Its shingle hashes fall into 240 buckets; each
bucket keeps its smallest hash as a 16-bit register, the count of leading zeros and ten bits of
mantissa. Documents that agree in all registers of one band are candidates; the wanted similarity
sets how many registers a band has, five for 85 percent and four for 80. An estimate from the registers, corrected for accidental agreement, drops most wrong ones, and the
full sets decide about the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.llm.linking import link_buckets, shared_buckets
from playlens.llm.tables import materialize
from playlens.llm.words import bounded, mix, shingle_sets

BANDED = 120
# Twice as many registers as the bands need: the others sharpen the estimate.
REGISTERS = 2 * BANDED
# The chance that two documents at exactly the wanted similarity share no band stays below this.
MAX_MISSED = 1e-6
MANTISSA_BITS = 10
MIN_PERCENT = 85
# An estimate this many standard deviations below the wanted similarity rules a pair out.
ESTIMATE_MARGIN = 4.5
SKETCH_SCHEMA = ("id long, n_shingles long, content binary, registers binary, bands array<long>, "
                 "short array<long>")


def registers(shingles: np.ndarray) -> np.ndarray:
    """The compressed minimum of each bucket of a sorted set; 0 marks an empty bucket."""
    step = (1 << 64) // REGISTERS
    edges = np.arange(REGISTERS, dtype=np.uint64) * np.uint64(step)
    at = np.searchsorted(shingles, edges)
    least = shingles[np.minimum(at, len(shingles) - 1)] - edges
    full = (at < len(shingles)) & (np.append(at[1:], len(shingles)) > at)
    # The exponent of a double counts the leading zeros, the top of its fraction is the mantissa.
    bits = (least.astype(np.float64) + 1).view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)
    zeros = np.uint64(1023 + 58) - (bits >> np.uint64(MANTISSA_BITS))
    code = ((zeros << np.uint64(MANTISSA_BITS)) | (bits & np.uint64((1 << MANTISSA_BITS) - 1))) + np.uint64(1)
    return np.where(full, code, 0).astype(np.uint16)


def band_rows(min_percent: int) -> int:
    """The most registers a band can have without missing documents of the wanted similarity."""
    return max(rows for rows in range(1, BANDED + 1) if BANDED % rows == 0 and (
        rows == 1 or (1 - (min_percent / 100) ** rows) ** (BANDED // rows) <= MAX_MISSED))


def band_keys(sketches: np.ndarray, rows: int) -> np.ndarray:
    """A 64-bit key for each band of each sketch; an empty bucket borrows from the next full one."""
    n, bands = len(sketches), BANDED // rows
    twice = np.concatenate([sketches, sketches], axis=1)
    place = np.where(twice > 0, np.arange(2 * REGISTERS), 2 * REGISTERS)
    following = np.minimum.accumulate(place[:, ::-1], axis=1)[:, ::-1][:, :REGISTERS:2]
    filled = np.take_along_axis(twice, np.minimum(following, 2 * REGISTERS - 1), axis=1).astype(np.uint64)
    filled = filled.reshape(n, bands, rows)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (n, bands))
    for row in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + filled[:, :, row])
    return keys


def _sketch(rows: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, 1):
            ids, texts = batch.columns
            sets = shingle_sets(texts)
            full = np.array([len(s) > 0 for s in sets], bool)
            sketches = np.zeros((len(sets), REGISTERS), np.uint16)
            for i in np.flatnonzero(full):
                sketches[i] = registers(sets[i])
            bands = pa.array(band_keys(sketches, rows).view(np.int64).ravel()) if len(sets) else pa.array([], pa.int64())
            # Four bits of each register, sixteen to an integer; 0 still marks an empty bucket.
            short = np.where(sketches > 0, sketches % 15 + 1, 0).astype(np.uint8)
            short = (short[:, ::2] | short[:, 1::2] << 4).view(np.int64).ravel()
            yield pa.RecordBatch.from_arrays([
                ids.cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.array([s.tobytes() for s in sketches], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * (BANDED // rows), pa.int32()), bands),
                pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * (REGISTERS // 16), pa.int32()), pa.array(short)),
            ], ["id", "n_shingles", "content", "registers", "bands", "short"])

    return sketch


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches, 1):
        ids, texts = batch.columns
        sets = [s.view(np.int64) for s in shingle_sets(texts)]
        yield pa.RecordBatch.from_arrays([ids.cast(pa.int64()), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])


def accidental_agreement(size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Chance that a bucket's registers agree though its smallest hashes differ, for two set sizes."""
    zeros = np.arange(50)
    upper, lower = 2.0 ** -zeros, 2.0 ** -(zeros + 1.0)

    def octave(size):
        rate = np.asarray(size, float)[:, None] / REGISTERS
        return np.exp(-rate * lower) - np.exp(-rate * upper)

    return (octave(size_a) * octave(size_b)).sum(axis=1) / (1 << MANTISSA_BITS)


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> tuple:
    """Jaccard similarity of sketch pairs corrected for accidental agreement, and the buckets it rests on."""
    used = np.maximum(1, ((a > 0) | (b > 0)).sum(axis=1))
    equal = ((a == b) & (a > 0)).sum(axis=1) / used
    chance = accidental_agreement(size_a, size_b)
    return np.maximum(0, (equal - chance) / (1 - chance)), used


def _comparable(min_percent: int):
    """A first look at two documents of a bucket: their sizes, and how many short registers agree."""
    wanted = min_percent / 100

    def full(x: Column) -> Column:
        """How many of the sixteen registers in an integer are not zero."""
        for shift in (2, 1):
            x = x.bitwiseOR(F.shiftrightunsigned(x, shift))
        return F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0), lambda total, x: total + x)

    def comparable(a: Column, b: Column) -> Column:
        larger = F.greatest(a["n_shingles"], b["n_shingles"])
        used = total(F.zip_with(a["short"], b["short"], lambda x, y: full(x.bitwiseOR(y))))
        equal = used - total(F.zip_with(a["short"], b["short"], lambda x, y: full(x.bitwiseXOR(y))))
        # The fewer shingles stay outside the registers, the less the estimate can err.
        spread = F.sqrt(wanted * (1 - wanted) * used * F.greatest(F.lit(0.0), 1 - used / larger))
        return (F.least(a["n_shingles"], b["n_shingles"]) * 100 >= larger * min_percent) & (
            equal + 1 >= wanted * used - ESTIMATE_MARGIN * spread)

    return comparable


def _plausible(min_percent: int):
    wanted = min_percent / 100

    @F.pandas_udf("boolean")
    def plausible(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
        if not len(a):
            return pd.Series([], dtype=bool)
        left, right = (np.frombuffer(b"".join(x), np.uint16).reshape(-1, REGISTERS) for x in (a, b))
        similarity, used = estimated_similarity(left, right, size_a.to_numpy(), size_b.to_numpy())
        return pd.Series(similarity >= wanted - ESTIMATE_MARGIN * np.sqrt(wanted * (1 - wanted) / used))

    return plausible


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                    min_percent: int = MIN_PERCENT) -> DataFrame:
    """One row per document: id, n_shingles, component_id and kept.

    Documents are linked if their sets' Jaccard similarity is at least ``min_percent`` percent.
    component_id is the smallest id reachable by links, kept marks the document that has it. A
    null, empty or blank text has no shingles and no links, and is kept. Ids are unique integers;
    other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = materialize(texts.mapInArrow(_sketch(band_rows(min_percent)), SKETCH_SCHEMA), "sketches")
    classes = sketches.filter("content is not null").groupBy("content").agg(F.min("id").alias("first"))
    firsts = sketches.join(classes.select(F.col("first").alias("id")), "id")
    buckets = materialize(shared_buckets(firsts.select(F.explode("bands").alias("key"), "id")), "buckets")
    traits = sketches.select("id", F.struct("n_shingles", "short", "bands").alias("traits"))
    sets = materialize(texts.join(buckets.select("id").distinct(), "id", "left_semi").mapInArrow(
        _shingles, "id long, shingles array<long>"), "shingles")
    small = sketches.select("id", "n_shingles", "registers")
    plausible = _plausible(min_percent)

    def verify(pairs: DataFrame) -> DataFrame:
        def attach(df: DataFrame, table: DataFrame, side: str) -> DataFrame:
            return df.join(table.toDF(side, *[f"{c}_{side}" for c in table.columns[1:]]), side)

        likely = attach(attach(pairs, small, "a"), small, "b")
        likely = likely.filter(plausible("registers_a", "registers_b", "n_shingles_a", "n_shingles_b"))
        both = attach(attach(likely.select("a", "b"), sets, "a"), sets, "b")
        common = F.size(F.array_intersect("shingles_a", "shingles_b"))
        return both.withColumn("common", common).filter(
            F.col("common") * 100 >= (F.size("shingles_a") + F.size("shingles_b") - F.col("common")) * min_percent)

    groups = link_buckets(buckets, verify, _comparable(min_percent),
                          lambda a, b: F.array_min(F.array_intersect(a["bands"], b["bands"])), traits)
    groups = groups.withColumnRenamed("id", "first")
    return (sketches.select("id", "n_shingles", "content").join(classes, "content", "left")
            .join(groups, "first", "left")
            .withColumn("component_id", F.coalesce("component", "first", "id"))
            .select(F.col("id").alias(id_col), "n_shingles", "component_id",
                    (F.col("id") == F.col("component_id")).alias("kept")))

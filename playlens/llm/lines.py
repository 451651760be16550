"""Remove lines that repeat elsewhere in the corpus, also with a typing error.

Equal lines are collapsed first. The rest is a segment-partition join: a line is cut into
``max_edits`` + 1 segments, at least one of which must survive in any line within that many edits.
So segments are matched with the substrings of other lines, by length and near the same place, and
a bit-parallel edit distance limited to a band decides. Lines that state another number or another
short word may state another fact and are never taken for repeats.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.llm.linking import bucket_links, join_frequent, representatives
from playlens.llm.tables import materialize
from playlens.llm.words import mix

MAX_EDITS = 1
# Shorter lines (headings, list marks) repeat by nature and stay.
MIN_CHARS = 10
# Shorter lines must be equal: an edit would change too much of them.
MIN_EDIT_CHARS = 24
# In a shorter word, another letter likely makes another word.
MIN_WORD_CHARS = 5
WORD = re.compile("[^ \t-\r]+")
NUMBER = re.compile(r"\d+")
SIGN = re.compile(r"[\W_]+")
PIECE_CHARS = 1 << 18
BASE = 0x9E3779B97F4A7C15


def segment(length: np.ndarray, number: int, max_edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and size of a segment in lines of the given lengths; the longer segments come last."""
    count = max_edits + 1
    base, longer = np.divmod(length, count)
    return number * base + np.maximum(0, number - (count - longer)), base + (number >= count - longer)


def probes(max_edits: int) -> Iterator[tuple[int, int, int]]:
    """Where a line can hold a segment of a line no longer than itself.

    Each is (how much shorter the other line is, segment number, offset from the segment's start
    there). The edits before and behind the segment together stay within ``max_edits``, which limits
    the offset from both ends.
    """
    for shorter in range(max_edits + 1):
        for number in range(max_edits + 1):
            behind = max_edits - number
            for offset in range(max(-number, shorter - behind), min(number, shorter + behind) + 1):
                yield shorter, number, offset


def signature_keys(symbols: np.ndarray, length: np.ndarray, max_edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each line's segments, then of its substrings (0: the line has none there), and a mark per line.

    Lines are given as their characters, one line after the other, and their lengths. Keys also
    depend on the line's digits, which must agree. An edit changes at most two bits of a mark: they
    say which characters occur an odd number of times.
    """
    begin = np.cumsum(length) - length
    # Sums of character values times powers of a base; the inverse power moves a substring to the front.
    powers, inverse = (np.multiply.accumulate(np.append(np.uint64(1), np.full(len(symbols), x, np.uint64)))
                       for x in (BASE, pow(BASE, -1, 1 << 64)))
    values = mix(symbols)
    total = np.append(np.uint64(0), np.cumsum(values * powers[:-1]))
    digits = np.flatnonzero((symbols >= ord("0")) & (symbols <= ord("9")))
    digit_total = np.append(np.uint64(0), np.cumsum(values[digits] * powers[:len(digits)]))
    low, high = np.searchsorted(digits, begin), np.searchsorted(digits, begin + length)
    numbers = mix((digit_total[high] - digit_total[low]) * inverse[low])
    # A substring in the segment's own place has the segment's key.
    places = [(0, number, 0) for number in range(max_edits + 1)]
    places += [place for place in probes(max_edits) if place not in places]
    keys = np.zeros((len(length), len(places)), np.uint64)
    for column, (shorter, number, offset) in enumerate(places):
        other = length - shorter
        start, size = segment(other, number, max_edits)
        start = start + offset
        fits = np.flatnonzero((other >= 0) & (start >= 0) & (start + size <= length))
        low = (begin + start)[fits]
        value = (total[low + size[fits]] - total[low]) * inverse[low]
        place = (other[fits] * (max_edits + 1) + number + 1).astype(np.uint64) * np.uint64(0xD1342543DE82EF95)
        keys[fits, column] = mix(value ^ place ^ numbers[fits])
    marks = np.zeros(len(length), np.int64)
    if len(symbols):
        filled = np.flatnonzero(length)
        marks[filled] = np.bitwise_xor.reduceat(np.int64(1) << (symbols % 64).astype(np.int64), begin[filled])
    return keys, marks


def edit_distance(a: str, b: str, limit: int) -> int:
    """Edit distance up to ``limit``, or ``limit`` + 1 beyond it, by bit-parallel columns of a band.

    The band has 2 * ``limit`` + 1 rows and slides down the diagonal: in column j, bit i stands for
    row j - limit + i. Bits of ``plus`` and ``minus`` say where the distance rises and falls by one.
    """
    if abs(len(a) - len(b)) > limit:
        return limit + 1
    if a == b or not limit:
        return int(a != b)
    # A common end longer than the band changes no distance and spares short lines a special case.
    a, b = (text + "\0" * (limit + 1) for text in (a, b))
    width = 2 * limit + 1
    mask = (1 << width) - 1
    plus, minus, score = mask >> limit << limit, 0, limit
    for j, char in enumerate(b):
        match = 0
        for i in range(max(0, limit - j), min(width, len(a) - j + limit)):
            match |= (a[j - limit + i] == char) << i
        zero = (((match & plus) + plus) ^ plus | match | minus) & mask
        rise, fall = (minus | ~(zero | plus)) & mask, zero & plus
        if j + limit < len(a):
            score += 1 - (zero >> (width - 1))
            if score > 3 * limit:
                return limit + 1
        else:
            row = len(a) - 1 - j + limit
            score += (rise >> row & 1) - (fall >> row & 1)
        plus, minus = (fall | ~(zero >> 1 | rise)) & mask, zero >> 1 & rise
    return min(score, limit + 1)


def states_the_same(a: str, b: str) -> bool:
    """Whether two lines a few edits apart have the same numbers, and the same words but for errors in long ones."""
    if NUMBER.findall(a) != NUMBER.findall(b):
        return False
    if SIGN.sub("", a) == SIGN.sub("", b):
        return True
    x, y = WORD.findall(a), WORD.findall(b)
    return len(x) == len(y) and all(p == q or min(len(p), len(q)) >= MIN_WORD_CHARS for p, q in zip(x, y))


def _signatures(max_edits: int):
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.drop_duplicates("id")
            piece = batch["line"].str.len().cumsum() // PIECE_CHARS
            for _, part in batch.groupby(piece.to_numpy()):
                texts = part["line"].tolist()
                chars = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), np.uint32)
                size = np.fromiter(map(len, texts), np.int64, len(texts))
                keys, marks = signature_keys(chars, size, max_edits)
                yield pd.DataFrame({"id": part["id"].to_numpy(), "size": size.astype(np.int32), "marks": marks,
                                    "keys": list(keys.view(np.int64))})

    return sign


def _within(max_edits: int):
    @F.pandas_udf("boolean")
    def within(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([states_the_same(x, y) and edit_distance(x, y, max_edits) <= max_edits for x, y in zip(a, b)],
                         dtype=bool)

    return within


def repeated_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", max_edits: int = MAX_EDITS,
                   min_chars: int = MIN_CHARS, min_edit_chars: int = MIN_EDIT_CHARS) -> DataFrame:
    """Documents that have repeated lines: id and the ascending numbers (from 0) of those lines.

    Lines are compared trimmed and lower-cased, by a 64-bit hash where they are equal. Of equal lines the
    first stays, by document id and line number. Of lines within ``max_edits`` of each other that state
    the same (:func:`states_the_same`), the one with the most such neighbours stays, so each repeated
    line equals or nearly equals one that stays. Lines under ``min_chars`` are never repeated, and
    those under ``min_edit_chars`` only if equal. Null and empty texts have no lines of interest.
    """
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))

    def lines_of(table: DataFrame) -> DataFrame:
        lines = table.select("doc", F.posexplode(F.split("text", "\n")).alias("number", "line"))
        lines = lines.withColumn("line", F.lower(F.trim("line"))).filter(F.length("line") >= min_chars)
        return lines.withColumn("id", F.xxhash64("line"))

    places = materialize(lines_of(texts).select("doc", "number", "id"), "line-places")
    counted = places.groupBy("id").agg(F.min(F.struct("doc", "number")).alias("first"), F.count("*").alias("times"))
    long_lines = lines_of(texts).filter(F.length("line") >= min_edit_chars)
    signed = materialize(long_lines.select("id", "line").mapInPandas(
        _signatures(max_edits), "id long, size int, marks long, keys array<long>"), "line-keys")
    keys = signed.select("id", F.struct("size", "marks").alias("traits"), F.posexplode("keys").alias("place", "key")).filter("key <> 0")
    shared = keys.groupBy("key").agg(
        F.min("id").alias("lo"), F.max("id").alias("hi"), F.min("place").alias("place"))
    shared = materialize(shared.filter((F.col("lo") < F.col("hi")) & (F.col("place") <= max_edits)).select("key"), "shared-keys")
    buckets = materialize(keys.join(shared, "key").select("key", "id", "traits").distinct(), "line-buckets")
    firsts = places.join(buckets.select("id").distinct(), "id").groupBy("id").agg(F.min("doc").alias("doc"))
    firsts = materialize(firsts, "line-firsts")
    found = lines_of(texts.join(firsts.select("doc").distinct(), "doc", "left_semi")).select("doc", "id", "line").join(
        firsts, ["doc", "id"])
    contents = materialize(found.dropDuplicates(["id"]).select("id", "line"), "line-contents")
    within = _within(max_edits)

    def verify(pairs: DataFrame) -> DataFrame:
        both = pairs.join(contents.toDF("a", "line_a"), "a").join(contents.toDF("b", "line_b"), "b")
        return both.filter(within("line_a", "line_b"))

    links, _ = bucket_links(buckets, verify, lambda a, b: (F.abs(a["size"] - b["size"]) <= max_edits) & (
        F.bit_count(a["marks"].bitwiseXOR(b["marks"])) <= 2 * max_edits))
    repeats = counted.withColumn("kept", F.lit(None).cast("long"))
    if links is not None:
        repeats = counted.join(representatives(links), "id", "left")
    repeats = materialize(repeats.filter("times > 1 or kept is not null"), "line-repeats")
    repeated = join_frequent(places, repeats, "id").filter(F.col("kept").isNotNull() | (F.struct("doc", "number") != F.col("first")))
    return repeated.groupBy("doc").agg(F.array_sort(F.collect_list("number")).alias("repeated_lines")).withColumnRenamed(
        "doc", id_col)


def drop_repeated_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents without their repeated lines; all columns stay, and so do documents left empty.

    ``repeated_lines`` lists the numbers of the removed lines and is null where none was. A column
    of that name is replaced. Options are those of :func:`repeated_lines`.
    """
    repeated = repeated_lines(docs, id_col=id_col, text_col=text_col, **options)
    text = F.col(text_col)
    left = F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("repeated_lines", i))
    return docs.drop("repeated_lines").join(repeated, id_col, "left").withColumn(
        text_col, F.when(F.col("repeated_lines").isNull(), text).otherwise(F.array_join(left, "\n")))

"""Find benchmark items inside documents: BM25 search over an index of the items, then overlap.

Documents are read in overlapping passages, and every passage queries an inverted index of the test
items. Scores are scaled so that an item is retrieved at 1. Upper limits per
word and block of items rule out nearly all passages and blocks before any item is scored. What is retrieved
counts as a leak if the document contains the item's five-word shingles and the words of its answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.llm.words import SHINGLE_WORDS, HashIndex, bounded, shingle_hashes, word_hashes

PASSAGE_WORDS = 128
STRIDE = PASSAGE_WORDS // 2
K1, B = 1.2, 0.75
# A passage retrieves an item part with this share of the score that the part itself would get.
MIN_SCORE_SHARE = 0.5
MIN_OVERLAP = 0.8
BLOCK_PARTS = 2
# Words that together give no item part more than this are left out when passages are chosen.
MAX_COMMON_SCORE = 0.3
# Larger benchmarks are searched in several passes, each with an index of at most so many items and words.
ITEMS_PER_PASS = 20_000
WORDS_PER_PASS = 4_000_000


class ItemIndex:
    """Postings of item parts with block maxima.

    Long items are cut into parts of at most ``STRIDE`` words, so that some passage holds each part whole.
    """

    def __init__(self, questions: list[str], answers: list[str]):
        words, offsets = word_hashes(pa.array(questions, pa.string()))
        self.questions = [np.unique(shingle_hashes(words[a:b])) for a, b in zip(offsets[:-1], offsets[1:])]
        answer_words, answer_offsets = word_hashes(pa.array(answers, pa.string()))
        self.answers = [np.unique(answer_words[a:b]) for a, b in zip(answer_offsets[:-1], answer_offsets[1:])]
        parts = [(item, low, min(low + STRIDE, int(b))) for item, (a, b) in enumerate(zip(offsets[:-1], offsets[1:]))
                 for low in range(int(a), int(b), STRIDE)]
        self.item = np.array([p[0] for p in parts], int)
        sizes = np.array([high - low for _, low, high in parts], int)
        terms, term = np.unique(words, return_inverse=True)
        pairs, counts = np.unique(term * np.int64(max(1, len(parts))) + np.repeat(np.arange(len(parts)), sizes),
                                  return_counts=True)
        self.term, self.part = np.divmod(pairs, max(1, len(parts)))
        holding = np.bincount(self.term, minlength=len(terms))
        weight = np.log(1 + (len(parts) - holding + 0.5) / (holding + 0.5))
        length = K1 * (1 - B + B * sizes / max(1.0, sizes.mean() if len(sizes) else 1.0))
        score = weight[self.term] * counts * (K1 + 1) / (counts + length[self.part])
        own = np.bincount(self.part, score, len(parts))
        self.score = score / (MIN_SCORE_SHARE * own[self.part])
        self.starts = np.searchsorted(self.term, np.arange(len(terms) + 1))
        self.terms = HashIndex(terms)
        # One more entry answers for unknown words, whose place is -1.
        self.rare = np.append(np.ones(len(terms), bool), False)
        self.needed = 1 - self._set_common_terms_aside(holding)
        blocks = self.term * np.int64(1 << 32) + self.part // BLOCK_PARTS
        self.block_keys, block = np.unique(blocks, return_inverse=True)
        self.block_limit = np.zeros(len(self.block_keys))
        np.maximum.at(self.block_limit, block, self.score)
        self.block_starts = np.searchsorted(self.block_keys >> 32, np.arange(len(terms) + 1))

    def _set_common_terms_aside(self, holding: np.ndarray) -> float:
        """Mark the words most parts hold as not rare; returns the most they can add to any part's score.

        No passage can gain more from them than the part that holds most of them, so only the rarer
        words decide whether a passage is worth a look.
        """
        most = 0.0
        levels = np.unique(holding)[::-1]
        low, high = 0, len(levels)
        while low < high:
            middle = (low + high) // 2
            common = holding[self.term] >= levels[middle]
            total = np.bincount(self.part[common], self.score[common]).max(initial=0)
            if total <= MAX_COMMON_SCORE:
                most, low = float(total), middle + 1
            else:
                high = middle
        if low:
            self.rare[:-1][holding >= levels[low - 1]] = False
        return most

    def retrieve(self, terms: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """Items in ``blocks`` with a part that the distinct ``terms`` of a passage score at 1 or more."""
        at = _runs(self.starts[terms], self.starts[terms + 1])[0]
        at = at[np.isin(self.part[at] // BLOCK_PARTS, blocks)]
        scores = np.bincount(self.part[at], self.score[at])
        return np.unique(self.item[np.flatnonzero(scores >= 1 - 1e-9)])


def _runs(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of the runs [low, high), and the run each belongs to."""
    sizes = high - low
    run = np.repeat(np.arange(len(low)), sizes)
    return np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[run], run


def open_passages(terms: np.ndarray, offsets: np.ndarray, index: ItemIndex) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(document, distinct known terms, blocks) of each passage that could retrieve an item of those blocks.

    All documents of a batch are read at once. A passage is two neighbouring strides, and a word counts
    in the first place where the passage holds it.
    """
    sizes = np.diff(offsets)
    document = np.repeat(np.arange(len(sizes)), sizes)
    strides = np.maximum(1, -(-sizes // STRIDE))
    first_stride = np.cumsum(strides) - strides
    place = np.arange(len(terms)) - np.repeat(offsets[:-1], sizes)
    stride = first_stride[document] + place // STRIDE
    count = int(strides.sum())
    known = np.flatnonzero(index.rare[terms])
    by_term = known[np.argsort(document[known] * np.int64(len(index.rare)) + terms[known], kind="stable")]
    same = (terms[by_term[1:]] == terms[by_term[:-1]]) & (document[by_term[1:]] == document[by_term[:-1]])
    before = np.full(len(terms), -1)
    before[by_term[1:][same]] = stride[by_term[:-1][same]]
    count = int(strides.sum())
    here = known[before[known] < stride[known]]
    later = known[(before[known] < stride[known] - 1) & (stride[known] > first_stride[document[known]])]
    words, passage = np.append(here, later), np.append(stride[here], stride[later] - 1)
    at, run = _runs(index.block_starts[terms[words]], index.block_starts[terms[words] + 1])
    pairs = (passage[run] << 32) | (index.block_keys[at] & 0xFFFFFFFF)
    order = np.argsort(pairs)
    starts = np.flatnonzero(np.diff(pairs[order], prepend=-1))
    sums = np.add.reduceat(index.block_limit[at[order]], starts) if len(starts) else np.empty(0)
    found = pairs[order][starts[sums >= index.needed - 1e-6]]
    bounds = np.append(np.searchsorted(stride, np.arange(count)), len(terms))
    owner = np.repeat(np.arange(len(sizes)), strides)
    for i in np.unique(found >> 32).tolist():
        end = bounds[i + 2] if i + 1 < count and owner[i + 1] == owner[i] else bounds[i + 1]
        distinct = np.unique(terms[bounds[i]:end])
        blocks = found[np.searchsorted(found, i << 32):np.searchsorted(found, (i + 1) << 32)] & 0xFFFFFFFF
        yield int(owner[i]), distinct[distinct >= 0], blocks


def _search(index, item_ids: list):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = index.value
        for batch in bounded(batches, 1):
            ids, texts = batch.columns
            words, offsets = word_hashes(texts)
            terms = items.terms.find(words)
            rows, found = [], {}
            for i, known, blocks in open_passages(terms, offsets, items):
                for item in items.retrieve(known, blocks).tolist():
                    found.setdefault(i, set()).add(item)
            for i, retrieved in found.items():
                own = words[offsets[i]:offsets[i + 1]]
                shingles = shingle_hashes(own)
                for item in sorted(retrieved):
                    question, answer = items.questions[item], items.answers[item]
                    overlap = np.isin(question, shingles).mean() if len(question) else 0.0
                    answered = np.isin(answer, own).mean() if len(answer) else 1.0
                    rows.append((i, item_ids[item], overlap, answered))
            at, item, overlap, answered = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(at, pa.int64())), pa.array(item, pa.int64()), pa.array(overlap, pa.float64()),
                 pa.array(answered, pa.float64())], ["id", "item_id", "overlap", "answer_overlap"])

    return search


def benchmark_leaks(docs: DataFrame, items: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", question_col: str = "text", answer_col: str | None = None,
                    min_overlap: float = MIN_OVERLAP) -> DataFrame:
    """One row per leak: document id, item_id, overlap (share of the question's shingles) and answer_overlap.

    Both shares must reach ``min_overlap``; without an answer, the question decides. Items of fewer
    than five words are too common to prove a leak and match nothing, as do null and empty texts.
    Repeated items each match. Item ids are integers.
    """
    answer = F.coalesce(F.col(answer_col), F.lit("")) if answer_col else F.lit("")
    wanted = items.select(F.col(item_col).cast("long").alias("item"), F.col(question_col).cast("string").alias("question"),
                          answer.alias("answer"))
    wanted = wanted.filter(F.regexp_count("question", F.lit(r"[^\x20\x09-\x0D]+")) >= SHINGLE_WORDS)
    count, chars = wanted.agg(F.count("*"), F.coalesce(F.sum(F.length("question") + F.length("answer")), F.lit(0))).first()
    passes = max(1, -(-count // ITEMS_PER_PASS), -(-chars // (2 * WORDS_PER_PASS)))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    found = None
    for number in range(passes):
        part = wanted.filter(F.pmod(F.xxhash64("item", "question"), F.lit(passes)) == number).orderBy("item").collect()
        index = docs.sparkSession.sparkContext.broadcast(
            ItemIndex([r["question"] for r in part], [r["answer"] for r in part]))
        leaks = rows.mapInArrow(_search(index, [r["item"] for r in part]),
                                f"id {dict(rows.dtypes)['id']}, item_id long, overlap double, answer_overlap double")
        found = leaks if found is None else found.union(leaks)
    return found.filter((F.col("overlap") >= min_overlap) & (F.col("answer_overlap") >= min_overlap)).withColumnRenamed(
        "id", id_col)

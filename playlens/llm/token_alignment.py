"""Which tokens of two tokenizers stand for the same text, and how common each pairing is.

One tokenizer works on bytes (a ``tokenizers`` file with byte-level pieces), the other on pieces with
byte fallback (a ``sentencepiece`` model). Both start a new token at a space behind a visible
character. So texts fall into words, and each distinct word of a batch is encoded once, many words at
a time. The spans that the libraries report cut plain text; where characters of several bytes are
split between tokens, or tokens stand for single bytes, the decoded bytes of the tokens give the exact cuts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.llm.tables import materialize
from playlens.llm.words import bounded
from playlens.operators.joins import lookup_join

# Words encoded in one call.
WORDS_PER_CALL = 1000
# Token pairs sent to all executors for the lookup (about 50 bytes each); a larger table is joined by a shuffle.
MAX_BROADCAST_PAIRS = 3_000_000
# Token pairs of a group up to this number are listed one by one; larger groups are counted by distinct ids.
LISTED_PAIRS = 64
WORD_STARTS = re.compile(r"(?<=\S) (?!\Z)")
ENCODED = ("id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "pairs array<long>, times array<long>")


def byte_symbols() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself if it is printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of all ranges, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class TokenizerPair:
    """Both tokenizers with the bytes of their tokens."""

    def __init__(self, bytes_file: str, pieces_file: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.left, self.right = Tokenizer.from_file(bytes_file), SentencePieceProcessor(model_file=pieces_file)
        self.left.encode_special_tokens = True
        symbols, self.n_pieces = byte_symbols(), self.right.get_piece_size()
        self.left_bytes = {i: bytes(symbols.get(c, 0) for c in token) for token, i in self.left.get_vocab().items()}
        self.right_bytes = [
            bytes([int(piece[3:5], 16)]) if self.right.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.right.id_to_piece, range(self.n_pieces)))]
        self.ids = max(self.n_pieces, 1 + max(self.left_bytes))
        self.labels = [f"{i}{mark}" for mark in ",|;" for i in range(self.ids)]

    def encode(self, words: list[str]) -> Iterator[tuple | None]:
        """Ids and byte ends of both sides for runs of ``words``, each behind a space; None for a word that changes."""
        text = " ".join(words)
        spaced = f" {text}"
        left, right = self.left.encode(spaced, add_special_tokens=False), self.right.encode(text, return_type="proto").pieces
        a, b = left.ids, [piece.id for piece in right]
        a_bytes, b_bytes = [self.left_bytes[i] for i in a], [self.right_bytes[i] for i in b]
        if not b"".join(a_bytes) == b"".join(b_bytes) == spaced.encode():
            if len(words) == 1:
                yield None
            else:
                for word in words:
                    yield from self.encode([word])
        elif spaced.isascii():
            yield a, [end for _, end in left.offsets], b, [piece.end + 1 for piece in right]
        else:
            yield a, np.cumsum([*map(len, a_bytes)]), b, np.cumsum([*map(len, b_bytes)])


@lru_cache(maxsize=1)
def load_tokenizers(bytes_file: str, pieces_file: str) -> TokenizerPair:
    """The tokenizers of two files, kept for the next batches of a worker."""
    return TokenizerPair(bytes_file, pieces_file)


class AlignedWords:
    """Groups and links of distinct words.

    ``counts`` has a row per word: tokens of both sides, groups and links. ``texts`` are the ids by group, and
    word i links the id pairs ``pairs[first[i]:first[i + 1]]`` as often as ``times`` tells. ``changed`` marks
    words that a tokenizer doesn't give back.
    """

    def __init__(self, words: list[str], tokenizers: TokenizerPair):
        # A word with white space at its end would run into the next one.
        alone = np.array([not w or w[-1].isspace() for w in words], bool)
        runs = [*batched(np.flatnonzero(~alone).tolist(), WORDS_PER_CALL), *((i,) for i in np.flatnonzero(alone).tolist())]
        order = np.array([i for run in runs for i in run], np.int64)
        word_ends = np.cumsum([1 + len(words[i].encode()) for i in order])
        self.changed = np.zeros(len(words), bool)
        parts, at = [], 0
        for run in runs:
            for part in tokenizers.encode([words[i] for i in run]):
                if part is None:
                    word = np.searchsorted(word_ends, at, "right")
                    self.changed[order[word]] = True
                    at = word_ends[word]
                else:
                    a, a_ends, b, b_ends = part
                    parts.append((a, np.asarray(a_ends) + at, b, np.asarray(b_ends) + at))
                    at = parts[-1][1][-1]
        a, a_ends, b, b_ends = (np.concatenate([np.empty(0, np.int64), *side]).astype(np.int64)
                                for side in (zip(*parts) if parts else [[]] * 4))
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        n_a, n_b = np.bincount(a_group, minlength=len(cuts)), np.bincount(b_group, minlength=len(cuts))
        word = order[np.searchsorted(word_ends, cuts)]

        few = n_a * n_b <= LISTED_PAIRS
        listed = few[a_group]
        partners = n_b[a_group[listed]]
        pairs = [np.repeat(a[listed], partners) * tokenizers.n_pieces
                 + b[_ranges((np.cumsum(n_b) - n_b)[a_group[listed]], partners)]]
        times, owner = [np.ones(len(pairs[0]), np.int64)], [np.repeat(word[a_group[listed]], partners)]
        for group in np.flatnonzero(~few):
            (i, m), (j, n) = (np.unique(ids[slice(*np.searchsorted(groups, [group, group + 1]))], return_counts=True)
                              for ids, groups in ((a, a_group), (b, b_group)))
            pairs.append((i[:, None] * tokenizers.n_pieces + j).ravel())
            times.append((m[:, None] * n).ravel())
            owner.append(np.full(len(pairs[-1]), word[group]))
        pairs, times, owner = map(np.concatenate, (pairs, times, owner))
        by_word = np.argsort(owner, kind="stable")
        self.pairs, self.times = pairs[by_word], times[by_word]
        self.first = np.searchsorted(owner[by_word], np.arange(len(words) + 1))
        self.counts = np.stack([np.bincount(word, weights, len(words)) for weights in (n_a, n_b, np.ones(len(cuts)))]
                               + [np.bincount(owner, times, len(words))], axis=1).astype(np.int64)

        # Ids in the order of groups, each followed by a comma or by what ends its side of the group.
        codes = np.concatenate([a + tokenizers.ids * (np.diff(a_group, append=-1) != 0),
                                b + 2 * tokenizers.ids * (np.diff(b_group, append=-1) != 0)])
        codes = codes[np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")]
        labels = [tokenizers.labels[i] for i in codes.tolist()]
        ends = np.cumsum((self.counts[:, 0] + self.counts[:, 1])[order]).tolist()
        self.texts = [""] * len(words)
        for i, low, high in zip(order.tolist(), [0, *ends], ends):
            self.texts[i] = "".join(labels[low:high])


def align_texts(texts: list[str | None], tokenizers: TokenizerPair) -> list:
    """Columns with a row per text: the numbers of tokens, groups and links, the groups' hash, and the id pairs."""
    numbers: dict[str, int] = {}
    split = [[numbers.setdefault(word, len(numbers)) for word in WORD_STARTS.split(text)] if text else [] for text in texts]
    words = AlignedWords([*numbers], tokenizers)
    size = np.array([*map(len, split)], np.int64)
    word, text = np.concatenate([np.empty(0, np.int64), *split]).astype(np.int64), np.repeat(np.arange(len(texts)), size)
    good = size > 0
    good[text[words.changed[word]]] = False
    word, text = word[good[text]], text[good[text]]
    counts = [np.bincount(text, column[word], len(texts)).astype(np.int64) for column in words.counts.T]
    digests = [hashlib.sha256("".join([words.texts[i] for i in own])[:-1].encode()).hexdigest() if fine else ""
               for own, fine in zip(split, good.tolist())]

    both, repeats = np.unique(text * len(numbers) + word, return_counts=True)
    text, word = both // max(1, len(numbers)), both % max(1, len(numbers))
    links = words.first[word + 1] - words.first[word]
    place, text = _ranges(words.first[word], links), np.repeat(text, links)
    pairs, times = words.pairs[place], words.times[place] * np.repeat(repeats, links)
    order = np.lexsort((pairs, text))
    pairs, text = pairs[order], text[order]
    new = np.flatnonzero(np.append(True, (pairs[1:] != pairs[:-1]) | (text[1:] != text[:-1]))[:len(pairs)])
    times = np.add.reduceat(times[order], new) if len(new) else times
    bounds = pa.array(np.searchsorted(text[new], np.arange(len(texts) + 1)), pa.int32())
    return [*map(pa.array, counts), pa.array(digests, pa.string()),
            *[pa.ListArray.from_arrays(bounds, pa.array(values, pa.int64())) for values in (pairs[new], times)]]


def align_tokens(docs: DataFrame, bytes_file: str, pieces_file: str, *, id_col: str = "doc_id",
                 text_col: str = "text", max_broadcast_pairs: int = MAX_BROADCAST_PAIRS) -> DataFrame:
    """One row per document: how its tokens under both tokenizers match, and how usual their pairings are.

    Places where a token of each side ends cut the tokens into groups; tokens of one group are linked.
    A pair of ids counts in how many documents it is linked. Columns: id, n_a and n_b (tokens),
    n_groups, n_links, n_best (links that no other partner of the same first id beats in count),
    count_sum (the counts summed over all links) and groups_sha256 (hash of the ids by group). Null and
    empty texts, and texts that a tokenizer changes, have zeros and an empty hash. Repeated rows are
    documents of their own; other columns are ignored. Both files must be readable on every executor.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = load_tokenizers(bytes_file, pieces_file)
        for batch in bounded(batches, 1):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *align_texts(batch.column(1).to_pylist(), tokenizers)],
                ["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    encoded = materialize(texts.mapInArrow(encode, ENCODED).withColumn("row", F.monotonically_increasing_id()),
                          "token-pairs")
    counts = encoded.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("rows"))
    n_pieces = _piece_count(pieces_file)
    most = F.max("rows").over(Window.partitionBy(F.floor(F.col("pair") / n_pieces)))
    counts = materialize(counts.withColumn("best", (F.col("rows") == most).cast("long")), "pair-counts")
    links = encoded.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    sums = lookup_join(links, counts.withColumnRenamed("rows", "count"), "pair", key_rows=counts.select("pair", "rows"),
                       max_broadcast_rows=max_broadcast_pairs).groupBy("row").agg(
        F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    zero = F.lit(0).cast("long")
    return encoded.join(sums, "row", "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256")


def _piece_count(pieces_file: str) -> int:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=pieces_file).get_piece_size()

"""Words and word shingles of whole Arrow batches of text as 64-bit hashes.

Words are runs of characters other than space and the controls 9 to 13, with A-Z lower-cased.
All bytes of a batch are hashed together in numpy, in pieces of bounded size, so neither the
number of words nor a very long text costs Python calls or much memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
SLICE_BYTES = 8 << 20
SHINGLE_WORDS = 5


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = np.asarray(x, np.uint64).copy()
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


SEPARATORS = np.zeros(256, bool)
SEPARATORS[[32, *range(9, 14)]] = True
_BYTE_VALUES = mix(np.arange(1, 257)) | np.uint64(1)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_BYTE_VALUES[SEPARATORS] = 0
_POSITION_FACTORS = _powers(0x9E3779B97F4A7C15, 1 << 16)
_SHINGLE_FACTORS = _powers(0xD1342543DE82EF95, SHINGLE_WORDS)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column (null: empty), and where each text starts and the last ends."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8))[bounds[0]:bounds[-1]], bounds - bounds[0]


def _piece_end(data: np.ndarray, bounds: np.ndarray, end: int) -> int:
    """The first place from ``end`` on where no word is cut: a separator or the start of a text."""
    if end >= len(data):
        return len(data)
    start = int(bounds[np.searchsorted(bounds, end)])
    while end < start:
        found = np.flatnonzero(SEPARATORS[data[end:min(end + PIECE_BYTES, start)]])
        if len(found):
            return end + int(found[0])
        end = min(end + PIECE_BYTES, start)
    return start


def bounded(batches: Iterator[pa.RecordBatch], text: int = 0) -> Iterator[pa.RecordBatch]:
    """The batches in slices whose column ``text`` has about eight megabytes, or one longer text."""
    for batch in batches:
        _, bounds = text_bytes(batch.column(text))
        slices = np.flatnonzero(np.diff(bounds[:-1] // SLICE_BYTES, prepend=-1)).tolist()
        for low, high in zip(slices, [*slices[1:], len(batch)]):
            yield batch.slice(low, high - low)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for n texts n+1 offsets: text i has words [offsets[i], offsets[i+1])."""
    data, bounds = text_bytes(texts)
    hashes, places, low = [], [], 0
    while low < len(data):
        high = _piece_end(data, bounds, low + PIECE_BYTES)
        piece = data[low:high]
        separator = SEPARATORS[piece]
        first = ~separator
        first[1:] &= separator[:-1]
        starts = bounds[np.searchsorted(bounds, low):np.searchsorted(bounds, high)] - low
        first[starts] = ~separator[starts]
        word_starts = np.flatnonzero(first)
        if len(word_starts):
            own = piece[word_starts[0]:]
            lengths = np.diff(word_starts, append=len(piece))
            position = np.arange(word_starts[0], len(piece)) - np.repeat(word_starts, lengths)
            values = _BYTE_VALUES[own] * _POSITION_FACTORS[position & 0xFFFF]
            hashes.append(np.add.reduceat(values, word_starts - word_starts[0]))
            places.append(word_starts + low)
        low = high
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    return mix(np.concatenate(hashes)), np.searchsorted(np.concatenate(places), bounds)


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """Hash of the five words from each word on; the last four words start none."""
    count = max(0, len(words) - SHINGLE_WORDS + 1)
    out = np.zeros(count, np.uint64)
    for k, factor in enumerate(_SHINGLE_FACTORS):
        out += words[k:k + count] * factor
    return mix(out)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Each text's distinct five-word shingles, ascending; a shorter text is one shingle, an empty one has none."""
    words, offsets = word_hashes(texts)
    shingles = shingle_hashes(words)
    sets = []
    for low, high in zip(offsets[:-1], offsets[1:]):
        if high - low >= SHINGLE_WORDS:
            sets.append(np.unique(shingles[low:high - SHINGLE_WORDS + 1]))
        elif high > low:
            whole = (words[low:high] * _SHINGLE_FACTORS[:high - low]).sum(dtype=np.uint64) + np.uint64(high - low)
            sets.append(mix(np.array([whole])))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


class HashIndex:
    """Positions in an ascending array of distinct 64-bit hashes.

    Hashes are spread evenly, so their top bits lead to a run of a few entries to search.
    """

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        self.bits = max(1, len(hashes).bit_length())
        tops = (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        self.starts = np.searchsorted(tops, np.arange((1 << self.bits) + 1)).astype(np.int32)
        self.steps = int(np.diff(self.starts).max(initial=0)).bit_length()

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The position of each wanted hash, -1 where it is missing."""
        if not len(self.hashes):
            return np.full(len(wanted), -1)
        top = (wanted >> np.uint64(64 - self.bits)).astype(np.int64)
        low, high = self.starts[top], self.starts[top + 1]
        for _ in range(self.steps):
            middle = (low + high) >> 1
            after = (low < high) & (self.hashes[np.minimum(middle, len(self.hashes) - 1)] < wanted)
            low, high = np.where(after, middle + 1, low), np.where(after, high, middle)
        found = np.minimum(low, len(self.hashes) - 1)
        return np.where(self.hashes[found] == wanted, found, -1)

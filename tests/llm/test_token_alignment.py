"""Aligned tokens against whole texts encoded at once. The odd texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from playlens.llm.token_alignment import align_tokens, byte_symbols

ODD = ["hello world", "", None, " ", "   ", "a  b", " a   b \n  c ", "tab\t here\r\n \x0b x", "é à 漢字 😀😀 👩‍👩‍👧 x", "<|endoftext|> <s> </s> <0x41>",
       "▁ under▁score ▁▁x", "ha" * 300, "  nbsp　 wide   line", "\x00 nul \x1c sep \x85", "x" * 5000, "don't we'll I'M 1234567 --- !!!",
       "ﬁ ① Å", "漢字仮名交じり文、空白なし。" * 50, "﻿bom ​ zero", "a \x1c b \x1f  c", "हिन्दी ไทย עברית"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def whole_text_rows(texts: list[str | None], files) -> list[tuple]:
    left, right = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    left.encode_special_tokens = True
    symbols = byte_symbols()
    linked, rows = [], []
    for text in texts:
        groups, pairs = [], Counter()
        if text:
            a = [(i, bytes(symbols[c] for c in left.id_to_token(i))) for i in left.encode(f" {text}", add_special_tokens=False).ids]
            b = [(i, bytes([int(right.id_to_piece(i)[3:5], 16)]) if right.is_byte(i) else right.id_to_piece(i).replace("▁", " ").encode())
                 for i in right.encode(text)]
            if b"".join(t for _, t in a) == b"".join(t for _, t in b) == f" {text}".encode():
                ends = []
                for side in (a, b):
                    at, places = 0, {}
                    for n, (_, token) in enumerate(side, 1):
                        at += len(token)
                        places[at] = n
                    ends.append(places)
                x = y = 0
                for end in sorted(set(ends[0]) & set(ends[1])):
                    groups.append(([i for i, _ in a[x:ends[0][end]]], [i for i, _ in b[y:ends[1][end]]]))
                    x, y = ends[0][end], ends[1][end]
                pairs.update((i, j) for p, q in groups for i in p for j in q)
        linked.append(pairs)
        rows.append(groups)
    counts = Counter(pair for pairs in linked for pair in pairs)
    best = {}
    for (i, _), n in counts.items():
        best[i] = max(best.get(i, 0), n)
    return [(sum(len(p) for p, _ in groups), sum(len(q) for _, q in groups), len(groups), sum(pairs.values()),
             sum(n for (i, j), n in pairs.items() if counts[i, j] == best[i]), sum(n * counts[pair] for pair, n in pairs.items()),
             hashlib.sha256(";".join(f"{','.join(map(str, p))}|{','.join(map(str, q))}" for p, q in groups).encode()).hexdigest() if groups else "")
            for groups, pairs in zip(rows, linked)]


@pytest.mark.parametrize("max_broadcast_pairs", [1_000_000, 0])
def test_alignment_equals_whole_texts(spark, files, max_broadcast_pairs):
    rng = random.Random(5)
    alphabet = ["a", "the", "ing", "Z", "9", ".", " ", " ", "  ", "\n", "\t", "é", "漢", "😀", " ", "'s", "▁", "\x1c", "​", "<s>"]
    texts = ODD + ["".join(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, n_a int")
    found = {r.doc_id: tuple(r)[1:] for r in align_tokens(docs, *files, max_broadcast_pairs=max_broadcast_pairs).collect()}
    expected = whole_text_rows(texts, files)
    assert [(t, found[i]) for i, t in enumerate(texts) if found[i] != expected[i]] == []
    assert len(found) == len(texts)


def test_repeated_rows_and_empty_tables(spark, files):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "one")], "doc_id long, text string")
    rows = align_tokens(docs, *files).collect()
    assert sorted((r.n_a, r.count_sum) for r in rows) == [(1, 3), (2, 5), (2, 5)]
    assert align_tokens(docs.limit(0), *files).collect() == []

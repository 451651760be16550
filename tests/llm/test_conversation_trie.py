"""The conversation trie against a plain one built in Python. All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from playlens.llm.conversation_trie import conversation_trie


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                  sum(len(n) == len(node) + 1 for n in below),
                  sum(not any(m[:-1] == n for m in below if m) for n in below),
                  sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def trie_rows(spark, conversations, **options) -> list[tuple]:
    turns = [(c, i, role, text, "other") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")
    return [tuple(r) for r in conversation_trie(
        spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, depth string"),
        ids, **options).collect()]


@pytest.mark.parametrize("turns_per_partition", [5, 100_000])
def test_trie_of_random_conversations(spark, turns_per_partition):
    rng = random.Random(4)
    conversations = {}
    for c in range(150):
        turns = [(rng.choice(["user", "assistant"]), rng.choice(["hi", "hé", ""])) for _ in range(rng.choice([0, 1, 3, 5]))]
        conversations[c * 7 - 70] = turns
    for c in range(2000, 2060):  # one conversation in many copies, some of which go on
        conversations[c] = [("user", "hello")] * 3 + [("user", str(c))] * (c % 3 == 0)
    for c in range(3000, 3004):  # longer than the matrix is wide
        conversations[c] = [("user", "again")] * (33 if c < 3002 else 48) + [("user", "x" * (c % 2))] * (c - 2999)
    found = trie_rows(spark, conversations, turns_per_partition=turns_per_partition)
    assert len(found) == len(set(found))
    assert set(found) == plain_trie(conversations)


def test_turnless_and_missing_conversations(spark):
    assert set(trie_rows(spark, {5: [], 3: []})) == plain_trie({5: [], 3: []})
    assert set(trie_rows(spark, {5: []})) == plain_trie({5: []})
    assert trie_rows(spark, {}) == []


def test_order_nulls_and_repeated_turn_numbers(spark):
    rows = [(1, 2, "b", "2"), (1, None, None, None), (1, 1, "a", "1"), (2, 0, "", ""), (2, 7, "a", "1"), (None, 1, "a", "1"),
            (3, 1, "x", "y"), (3, 1, "x", "z"), (4, 1, "x", "z"), (4, 1, "x", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {(r.conv_id, r.depth): r for r in conversation_trie(turns).collect()}
    assert len(found) == 1 + 3 + 2
    assert found[1, 2].n_convs == 2 and found[1, 3].n_convs == 1 and found[1, 2].n_children == 1
    assert found[3, 2].n_convs == 2 and found[1, 0].n_convs == 4 and found[1, 0].n_leaves == 2

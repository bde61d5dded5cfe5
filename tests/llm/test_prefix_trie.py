"""The double array finds what was packed; nodes of shards of any size are those of one trie."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from plowline.llm.prefix_trie import DoubleArray, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, n long"


def rows_of(conversations):
    """Made-up turns, in any order, with extra columns."""
    rows = [(conv, turn, role, text, "x", 0) for conv, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return rows


def plain_trie(conversations):
    nodes = {}
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv)
    found = set()
    for node, convs in nodes.items():
        below = [other for other in nodes if other[: len(node)] == node]
        leaf = [other for other in below if not any(len(more) == len(other) + 1 and more[:-1] == other for more in below)]
        ends = ",".join(str(conv) for conv in convs if len(conversations[conv]) == len(node))
        found.add((convs[0], len(node), nodes[node[:-1]][0] if node else None, len(convs),
                   sum(len(other) == len(node) + 1 for other in below), len(leaf),
                   sum((len(nodes[other]) - 1) * len(other[-1][1]) for other in below if other),
                   hashlib.sha256(ends.encode()).hexdigest()))
    return found


def test_double_array_holds_exactly_its_sequences():
    chance = random.Random(3)
    sequences = sorted({tuple(chance.choices(range(1, 9), k=chance.randint(0, 6))) for _ in range(300)})
    trie = DoubleArray(np.array([[*row, *[0] * (6 - len(row))] for row in sequences]))
    prefixes = {row[:depth] for row in sequences for depth in range(len(row) + 1)}
    nodes = {(): 0}
    for prefix in sorted(prefixes, key=len)[1:]:
        nodes[prefix] = int(trie.walk(np.array([prefix[-1]]), np.array([nodes[prefix[:-1]]]))[0])
    assert len(set(nodes.values())) == len(prefixes) and min(nodes.values()) == 0
    for prefix in prefixes:
        for code in range(1, 10):
            known = trie.walk(np.array([code]), np.array([nodes[prefix]]))[0] >= 0
            assert known == ((*prefix, code) in prefixes)


@pytest.mark.parametrize("shard", [1, 7, 100_000])
def test_nodes_do_not_depend_on_shards(spark, shard):
    chance = random.Random(shard)
    turn = lambda: (chance.choice(["user", "assistant", ""]), chance.choice(["a", "b", "hé 雪", "", "long " * 50]))
    conversations = {chance.randrange(10**12): [turn() for _ in range(chance.randint(1, 5))] for _ in range(70)}
    start = [("user", "hi"), ("assistant", "hello")]
    conversations |= {number: start * 2 for number in range(2900, 3130)} | {1: start * 40, 2: start * 40 + [("user", "bye")], 3: start[:1]}
    found = prefix_trie(spark.createDataFrame(rows_of(conversations), SCHEMA), shard).collect()
    expected = plain_trie(conversations)
    assert len(found) == len(expected) and {tuple(row) for row in found} == expected


def test_odd_rows(spark):
    """No text, ties, repeated rows, a conversation without turns and turns without a conversation."""
    rows = [(5, None, None, "b"), (5, 0, "user", "a"), (5, 0, "user", "a"), (6, None, None, None), (None, 0, "user", "a")]
    frame = spark.createDataFrame([(*row, None, None) for row in rows], SCHEMA)
    found = {tuple(row) for row in prefix_trie(frame).collect()}
    assert found == plain_trie({5: [("", "b"), ("user", "a"), ("user", "a")], 6: []})
    assert prefix_trie(frame.where("false")).count() == 0

"""The conversation trie against one built in plain Python."""

import hashlib
import random

import numpy as np
import pytest

from netsift.llm import prefix_trie


def plain_trie(conversations):
    """Rows of the trie of {conv_id: [(role, text), ...]}."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = sorted(c for c in ids if len(conversations[c]) == len(node))
        rows.append((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
            sum(len(n) == len(node) + 1 for n in below),
            sum(not any(m[:-1] == n and m for m in below) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=lambda r: r[:2])


def made_up_conversations(seed):
    """Made-up chat turns that often share their beginnings."""
    random_ = random.Random(seed)
    conversations = {}
    for conv in random_.sample(range(-50, 9000), 120):
        known = random_.choice(list(conversations.values())) if conversations and random_.random() < .8 else []
        turns = known[:random_.randint(0, len(known))]
        turns = turns + [(random_.choice(["user", "assistant", ""]), random_.choice(["", "hi", "é😀", "long text"]))
                         for _ in range(random_.choice([0, 0, 1, 2, 9]))]
        conversations[conv] = turns
    return conversations


@pytest.mark.parametrize("blocks", [prefix_trie.BLOCKS, (1, 3, 63)])
def test_trie_equals_plain_one(spark, monkeypatch, blocks):
    monkeypatch.setattr(prefix_trie, "BLOCKS", blocks)
    monkeypatch.setattr(prefix_trie, "ENDS_BITS", 4)
    conversations = made_up_conversations(len(blocks) + blocks[0])
    conversations |= {20_000 + i: [("user", "same"), ("assistant", "answer")] for i in range(60)}
    turns = spark.createDataFrame(
        [(c, i or None, role or None, text or None, "x") for c, t in conversations.items() for i, (role, text) in enumerate(t)],
        "conv_id bigint, turn int, role string, text string, depth string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    rows = prefix_trie.prefix_trie(turns, ids).collect()
    assert sorted(map(tuple, rows), key=lambda r: r[:2]) == plain_trie(conversations)


def test_odd_input(spark):
    schema = "conv_id bigint, turn int, role string, text string"
    assert prefix_trie.prefix_trie(spark.createDataFrame([], schema)).count() == 0
    rows = prefix_trie.prefix_trie(spark.createDataFrame(
        [(None, 1, "user", "ignored"), (3, 1, "user", "twice"), (3, 1, "user", "twice")], schema)).collect()
    assert sorted((r.conv_id, r.depth, r.n_convs, r.n_leaves) for r in rows) == [(3, 0, 1, 1), (3, 1, 1, 1), (3, 2, 1, 1)]


def test_sums_over_a_deep_tree():
    """A path of 100,000 nodes with a leaf on each takes few steps."""
    n = 100_000
    path, leaves = np.arange(n), np.arange(n)
    # Conversation i leaves the path after node i; in preorder, the path comes first and its leaves from the end.
    first, last = np.concatenate([np.zeros(n, int), n - leaves[::-1]]), np.concatenate([n - path, n - leaves[::-1]])
    depth = np.concatenate([path, leaves[::-1] + 1])
    weight = np.concatenate([2 * (n - path), np.ones(n, int)])
    values = np.ones((2 * n, 1), np.int64)
    sums = prefix_trie.subtree_sums(np.zeros(2 * n, int), first, last, depth, weight, values)
    assert sums[:n, 0].tolist() == (2 * (n - path)).tolist() and (sums[n:] == 1).all()

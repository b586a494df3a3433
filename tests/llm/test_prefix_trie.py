"""The prefix trie against one built in memory. All chat turns are made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from starforge.llm import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role string, text string>>, depth string"


def plain_trie(rows):
    members, children = defaultdict(list), defaultdict(set)
    turns = {}
    for number, (conv_id, path, _) in enumerate(rows):
        if conv_id is None:
            continue
        path = turns[number] = tuple((r or "", t or "") for r, t in path or [])
        for depth in range(len(path) + 1):
            members[path[:depth]].append((conv_id, number))
            if depth:
                children[path[:depth - 1]].add(path[:depth])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    first = {node: min(found)[0] for node, found in members.items()}
    return sorted((first[node], len(node), first[node[:-1]] if node else -1, len(found),
                   len(children[node]), leaves[node], saved[node],
                   sha256(",".join(str(c) for c, n in sorted(found) if turns[n] == node).encode())
                   .hexdigest()) for node, found in members.items())


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    turns = [("user", "hi"), ("user", "é" * 9), ("assistant", None), (None, "hi"), ("user", "")]
    made = [(n, [rng.choice(turns) for _ in range(rng.randint(0, 6))], "x") for n in range(120)]
    hot = [(1000 + n, [turns[0]] * 4, None) for n in range(150)]
    return made + hot + [(5000, [turns[1]] * 300, None), (5001, None, None), (None, [turns[0]], None),
                         made[3], made[3]]


@pytest.mark.parametrize("shards", [1, 7])
def test_trie_equals_one_in_memory(spark, rows, shards, monkeypatch):
    monkeypatch.setattr(prefix_trie, "CHUNK_ROWS", 40)
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions",
                                             "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted(tuple(-1 if v is None else v for v in row) for row in found) == plain_trie(rows)


def test_no_conversations(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0

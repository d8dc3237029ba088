"""The prefix trie against a plain one. All turns are made up for these tests."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from tunegraph.llm.prefix_trie import conversation_paths, prefix_trie


def _expected(turns, ids):
    """Nodes of the trie of {id: [(role, text), ...]}."""
    members, ends = defaultdict(list), defaultdict(list)
    for i in sorted(ids):
        path = tuple(turns.get(i, ()))
        ends[path].append(i)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(i)
    rows = []
    for node, found in members.items():
        below = [n for n in members if n[:len(node)] == node]
        rows.append((found[0], len(node), members[node[:-1]][0] if node else None, len(found),
                     sum(len(n) == len(node) + 1 for n in below),
                     sum(not any(m[:-1] == n and m for m in below) for n in below),
                     sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n),
                     sha256(",".join(map(str, ends[node])).encode()).hexdigest()))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("hot", [0, 150])
def test_nodes_equal_a_plain_trie(spark, hot):
    rng = random.Random(hot)
    said = ["yes", "no and no", "", "a b\nc", "perhaps not"]
    turns = {i: [(rng.choice(["user", "bot"]), rng.choice(said)) for _ in range(rng.choice([1, 1, 2, 3, 5, 9]))] for i in range(-9, 200)}
    turns |= {1000 + i: [("user", "common first"), ("bot", "one answer")][:2 - (i % 50 == 0)] for i in range(hot)}
    rows = [(i, n, role, text, "kept") for i, path in turns.items() for n, (role, text) in enumerate(path)]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string")
    found = prefix_trie(conversation_paths(frame))
    assert sorted(map(tuple, found.collect()), key=repr) == _expected(turns, turns)


def test_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, None, None, None), (1, 0, "user", "hi"), (2, 0, "", ""), (2, 7, "user", "hi"), (None, 0, "user", "no id"),
            (3, 0, "user", "same row"), (3, 0, "user", "same row")]
    paths = conversation_paths(spark.createDataFrame(rows, schema))
    without_turns = paths.where("conv_id = 1").selectExpr("cast(9 as long) conv_id", "slice(path, 1, 0) path")
    turns = {1: [("", ""), ("user", "hi")], 2: [("", ""), ("user", "hi")], 3: [("user", "same row")] * 2}
    assert sorted(map(tuple, prefix_trie(paths.union(without_turns)).collect()), key=repr) == _expected(turns, {1, 2, 3, 9})
    assert prefix_trie(conversation_paths(spark.createDataFrame([], schema))).count() == 0

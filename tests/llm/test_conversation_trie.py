"""The prefix trie against a search of all beginnings, on chat turns made up for these tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from sparkloom.llm.conversation_trie import Node, insert, prefix_trie, turn_nodes

SCHEMA = "conv_id long, turn int, role string, text string, n long, path string"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(conversations):
        turns = tuple(conversations[c])
        ends[turns].append(c)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children, below = defaultdict(int), defaultdict(lambda: [0, 0])
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node in members:
        for d in range(len(node) + 1):
            below[node[:d]][0] += not children[node]
            below[node[:d]][1] += (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
    return {(m[0], len(node), members[node[:-1]][0] if node else None, len(m), children[node], *below[node],
             hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()) for node, m in members.items()}


@pytest.mark.parametrize("tree_bytes", [1, 150, 32_000_000])
def test_nodes_match_brute_force(spark, tree_bytes):
    rng = random.Random(tree_bytes)
    talks = {c: [(rng.choice(["user", ""]), rng.choice(["", "no", "ja", "é"])) for _ in range(rng.randint(0, 5))] for c in range(-3, 150)}
    talks |= {c: [("user", "hello"), ("bot", str(c % 70))] for c in range(200, 400)} | {c: talks[7] for c in range(500, 540)}
    rows = [(c, None if i == 0 and c % 2 else i, r or None, t or None, 1, "x") for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "nobody's", 1, "x")], SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = [tuple(r) for r in prefix_trie(turns, ids, tree_bytes).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(talks)


def test_a_node_takes_any_number_of_children():
    root, rng = Node(b""), random.Random(1)
    paths = sorted({rng.randbytes(1) * 20 + rng.randbytes(rng.choice([0, 20])) for _ in range(3000)})
    for i, path in enumerate(paths):
        insert(root, path, 1, i)
    assert root.children.room == 256
    assert {row[2]: None for row in turn_nodes(root)}.keys() == {0, 1, 2}
    assert sum(row[2] == 1 for row in turn_nodes(root)) == len({p[:20] for p in paths})


def test_empty_table(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0

"""The prefix trie of conversations against one built turn by turn. All conversations are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from barwise.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, n long, key string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Every opening with its figures, from the definition."""
    members, ends = defaultdict(list), defaultdict(list)
    for i, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(i)
        ends[tuple(turns)].append(i)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, ids in members.items():
        own = (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
        for d in range(len(node) + 1):
            saved[node[:d]] += own
            leaves[node[:d]] += not children[node]
    sha = lambda ids: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    return {
        (ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), children[node], leaves[node], saved[node], sha(ends[node]))
        for node, ids in members.items()
    }


def _conversations(seed: int, n: int) -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(seed)
    made = {}
    for i in rng.sample(range(300_000), n):
        made[i] = [(rng.choice(["user", "assistant"]), rng.choice(["", "a", "bc", "ünï", "d" * 50])) for _ in range(rng.randint(0, 6))]
    same = [("user", "the same question")] * 3
    return made | {1_000_000 + i: same[: rng.randint(0, 3)] for i in range(n // 2)}


@pytest.mark.parametrize("seed, n, partitions", [(1, 4, 1), (2, 60, 5), (3, 400, 40)])
def test_trie_equals_plain_trie(spark, seed, n, partitions):
    made = _conversations(seed, n)
    rows = [(i, t, r or None, x or None, 7, "other") for i, turns in made.items() for t, (r, x) in enumerate(turns)]
    random.Random(5).shuffle(rows)
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        ids = spark.createDataFrame([(i,) for i in made], "conv_id long")
        got = [tuple(r) for r in prefix_trie(spark.createDataFrame(rows, SCHEMA), ids).collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(got) == len(set(got)) and set(got) == plain_trie(made)


def test_odd_rows(spark):
    rows = [(1, None, "user", "first", 0, ""), (1, 5, None, None, 0, ""), (1, 5, None, None, 0, ""), (None, 0, "user", "lost", 0, "")]
    rows += [(2, 0, "user", "first", 0, ""), (2, 1, "", "", 0, "")]
    got = {tuple(r) for r in prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == plain_trie({1: [("user", "first"), ("", ""), ("", "")], 2: [("user", "first"), ("", "")]})
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0

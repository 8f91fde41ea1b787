"""Hard negatives against a comparison of every anchor with every row. All vectors are made up for the test."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwise.llm import hard_negatives as module
from barwise.llm.hard_negatives import SplitTree, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, part string, n int"


def _plain(rows: dict[int, tuple[list[float], int]], every: int) -> set[tuple]:
    whole = {i: ([math.floor(256 * x) for x in np.array(v, np.float32).astype(float)], l) for i, (v, l) in rows.items()}
    found = set()
    for a, (v, label) in whole.items():
        if a % every:
            continue
        scores = {i: sum(x * y for x, y in zip(v, w)) for i, (w, _) in whole.items()}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in order if i != a and whole[i][1] == label][:5]:
            near = [i for i in order if whole[i][1] != label and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            found |= {(a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(near[:5], 1)}
    return found


def _rows(seed: int, n: int) -> dict[int, tuple[list[float], int]]:
    """Clustered and scattered vectors, with many copies of one of them."""
    rng = random.Random(seed)
    centers = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = {i: ([c + rng.gauss(0, 0.1) for c in rng.choice(centers)], rng.randint(0, 3)) for i in range(n)}
    rows |= {i: (centers[0], rng.randint(0, 3)) for i in range(n, n + n // 3)}
    return rows | {5000 + i: ([rng.gauss(0, 1) for _ in range(rng.choice([0, 3, 6]))], 9) for i in range(20)}


@pytest.mark.parametrize("leaf_rows, part_rows", [(2048, 65536), (8, 16)])
def test_same_as_comparing_all(spark, monkeypatch, leaf_rows, part_rows):
    monkeypatch.setattr(module, "LEAF_ROWS", leaf_rows)
    monkeypatch.setattr(module, "PART_ROWS", part_rows)
    made = _rows(1, 600)
    rows = [(i, v, l, "x", 1) for i, (v, l) in made.items()]
    got = [tuple(r) for r in hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == _plain(made, 10)


def test_odd_rows(spark):
    nan = float("nan")
    made = {0: ([1.0, 0.0], 1), 1: ([1.0, 0.1], 1), 2: ([0.9, 0.0], 2), 3: ([0.85, 9.0], 3)}
    rows = [(i, v, l, "x", 1) for i, (v, l) in made.items()] * 2
    rows += [(None, [1.0, 0.0], 2, "x", 1), (10, None, 2, "x", 1), (11, [1.0, 0.0], None, "x", 1), (12, [1.0, None], 2, "x", 1)]
    rows += [(13, [1.0, nan], 2, "x", 1), (14, [1.0, float("inf")], 2, "x", 1), (15, [1e30, 0.0], 2, "x", 1)]
    table = spark.createDataFrame(rows, SCHEMA)
    assert {tuple(r) for r in hard_negatives(table, F.col("vec_id") % 10 == 0).collect()} == _plain(made, 10)
    assert hard_negatives(table.where("label IS NULL"), F.lit(True)).count() == 0


def test_tree_leaves_out_subtrees_without_an_answer():
    rng = np.random.default_rng(4)
    centers = rng.normal(0, 4000, (6, 8))
    vectors = (centers[rng.integers(0, 6, 3000)] + rng.normal(0, 100, (3000, 8))).astype(np.int64)
    tree = SplitTree(vectors[:500], 4)
    leaf, far = tree.place(vectors)
    for own in np.unique(leaf):
        tree.low[own], tree.high[own] = far[leaf == own].min(0), far[leaf == own].max(0)
    asked = vectors[:50]
    scores = asked @ vectors.T
    windows = np.stack([np.sort(scores, 1)[:, -20], scores.max(1)], 1).astype(float)
    visited = {(q, own) for own, asks in tree.leaves(asked, windows) for q in asks}
    hits = (scores >= windows[:, :1]) & (scores <= windows[:, 1:])
    assert {(q, leaf[i]) for q, i in zip(*np.nonzero(hits))} <= visited
    assert len(visited) < 0.5 * 50 * len(np.unique(leaf))

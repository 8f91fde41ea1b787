"""Hard negatives for contrastive training: wrong answers that look almost as right as a right one.

For each anchor, its positives are the nearest vectors of its own label. A
positive's hard negatives are the nearest vectors of other labels whose score is
just below the positive's own, so they are hard but not mislabeled copies.

Vectors lie in a tree of two levels. At each split point the node keeps the range
of distances to the vectors of every sibling subtree. A window of scores is an
annulus of distances around the anchor; by the triangle inequality a subtree whose
ranges do not meet the annulus holds no answer and is left out. The vectors of the
remaining leaves are compared exactly, in whole numbers.

The split points come from a sample of at most ``SAMPLE_ROWS`` rows; everything
else covers all rows. Large leaves are dealt out in parts of about ``PART_ROWS``
rows. A task holds one part at a time and lets the anchors pass by, however many.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.steps import stored
from barwise.llm.text import mix

SCALE = 256
SAMPLE_ROWS = 4096
LEAF_ROWS = 2048
PART_ROWS = 1 << 16
MOST_SPLITS = 16
# Components from here on are not usable: their products would leave the whole numbers.
LARGEST = 2**17
# Scores that one step of a task computes at once.
BLOCK_SCORES = 1 << 22

_RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
_ROW = "part int, asks boolean, vec_id long, label long, vector array<int>, windows array<struct<score: long, vec_id: long>>"


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """Usable rows, one per ``vec_id``, with every component x as ``floor(scale * x)``."""
    fits = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST)
    whole = F.transform(F.col("embedding"), lambda x: F.floor(x.cast("double") * scale).cast("int"))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("embedding", fits))
    row = F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"))
    return rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(row).alias("r")).select("vec_id", "r.*")


def _matrix(column: pa.Array, size: int, kind: type) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == size).all():
        return values.reshape(-1, size).astype(kind)
    out = np.zeros((len(column), size), kind)
    row = np.repeat(np.arange(len(column)), lengths)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return out


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    a, b = a.astype(float), b.astype(float)
    square = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T
    return np.sqrt(np.maximum(square, 0))


def _far_apart(points: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` different points, each far from those before it."""
    chosen, gap = [0], _distances(points, points[:1])[:, 0]
    while len(chosen) < count and gap.max() > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, _distances(points, points[chosen[-1:]])[:, 0])
        gap[chosen] = 0
    return points[chosen]


class SplitTree:
    """Split points of two levels and, per leaf, the ranges of distances to them.

    Leaf ``l`` lies below root split ``owner[l]``. ``low[l]`` and ``high[l]`` hold
    the ranges: first to the root's split points, then to those of its own node, and
    last the lengths of its vectors.
    """

    def __init__(self, sample: np.ndarray, splits: int) -> None:
        self.root = _far_apart(sample, splits)
        near = _distances(sample, self.root).argmin(1)
        self.nodes = [_far_apart(sample[near == i], splits) for i in range(len(self.root))]
        self.owner = np.repeat(np.arange(len(self.nodes)), [len(n) for n in self.nodes])
        self.begin = np.searchsorted(self.owner, np.arange(len(self.nodes)))
        self.low = np.full((len(self.owner), len(self.root) + splits + 1), np.inf)
        self.high = np.full_like(self.low, -np.inf)

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every vector's leaf, and its distances in the order of the ranges."""
        far = np.full((len(vectors), self.low.shape[1]), np.nan)
        far[:, : len(self.root)] = _distances(vectors, self.root)
        near, leaf = far[:, : len(self.root)].argmin(1), np.zeros(len(vectors), np.int64)
        for i, points in enumerate(self.nodes):
            own = np.flatnonzero(near == i)
            inside = _distances(vectors[own], points)
            far[own[:, None], len(self.root) + np.arange(len(points))] = inside
            leaf[own] = self.begin[i] + inside.argmin(1)
        far[:, -1] = np.sqrt((vectors.astype(float) ** 2).sum(1))
        return leaf, far

    def _meets(self, low: np.ndarray, high: np.ndarray, to: np.ndarray, size: np.ndarray, window: np.ndarray) -> np.ndarray:
        """Which queries can have an answer in a subtree with these ranges; ``to``: distances to its split points."""
        nearest = np.maximum(np.maximum(to - high[:-1], low[:-1] - to).max(1), 0)
        farthest = (to + high[:-1]).min(1)
        slack = 1e-6 * (1 + size + high[-1])
        outer = np.sqrt(np.maximum(size**2 + high[-1] ** 2 - 2 * window[:, 0], 0)) + slack
        inner = np.sqrt(np.maximum(size**2 + low[-1] ** 2 - 2 * window[:, 1], 0)) - slack
        return (nearest <= outer) & (farthest >= inner)

    def leaves(self, vectors: np.ndarray, windows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Per leaf, the queries that may have an answer there. ``windows``: lowest and highest score of each."""
        size, to_root = np.sqrt((vectors.astype(float) ** 2).sum(1)), _distances(vectors, self.root)
        k = len(self.root)
        for i, points in enumerate(self.nodes):
            own = slice(self.begin[i], self.begin[i] + len(points))
            low, high = self.low[own], self.high[own]
            among = np.r_[:k, -1]
            left = np.flatnonzero(self._meets(low[:, among].min(0), high[:, among].max(0), to_root, size, windows))
            to = np.hstack([to_root[left], _distances(vectors[left], points)])
            among = np.r_[: k + len(points), -1]
            for j in range(len(points)):
                if high[j, -1] >= 0:
                    yield self.begin[i] + j, left[self._meets(low[j, among], high[j, among], to, size[left], windows[left])]


def _ranges(tree: SplitTree, size: int) -> Callable:
    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf, far = tree.place(_matrix(batch.column("vector"), size, np.int64))
            for own in np.unique(leaf):
                rows = far[leaf == own]
                at = np.flatnonzero(~np.isnan(rows[0]))
                arrays = [np.full(len(at), own), at, rows[:, at].min(0), rows[:, at].max(0), np.full(len(at), len(rows))]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in arrays], ["leaf", "point", "low", "high", "n"])

    return ranges


def _placed(tree: SplitTree, parts: np.ndarray, size: int) -> Callable:
    """Every vector with the part of its leaf that holds it."""

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf, _ = tree.place(_matrix(batch.column("vector"), size, np.int64))
            spread = mix(batch.column("vec_id").to_numpy().view(np.uint64)) % np.diff(parts)[leaf].astype(np.uint64)
            part = parts[leaf] + spread.astype(np.int64)
            yield _rows(batch, np.arange(len(batch)), part, False)

    return placed


def _rows(batch: pa.RecordBatch, rows: np.ndarray, part: np.ndarray, asks: bool) -> pa.RecordBatch:
    taken = batch.take(pa.array(rows))
    arrays = [pa.array(part.astype(np.int32)), pa.array(np.full(len(rows), asks)), *(taken.column(c) for c in ("vec_id", "label", "vector", "windows"))]
    return pa.RecordBatch.from_arrays(arrays, ["part", "asks", "vec_id", "label", "vector", "windows"])


def _visits(tree: SplitTree, parts: np.ndarray, size: int, window: Callable) -> Callable:
    """Every anchor once per part that may hold an answer to one of its windows."""

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 1024):
                batch = whole.slice(start, 1024)
                vectors = _matrix(batch.column("vector"), size, np.int64)
                row, windows = window(batch, vectors)
                for leaf, asks in tree.leaves(vectors[row], windows):
                    own = np.unique(row[asks])
                    for part in range(parts[leaf], parts[leaf + 1]) if len(own) else ():
                        yield _rows(batch, own, np.full(len(own), part), True)

    return visits


def _first(scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, highest first; of equal ones the first places."""
    if len(scores) > count:
        edge = np.partition(scores, len(scores) - count)[len(scores) - count]
        above = np.flatnonzero(scores > edge)
        places = np.sort(np.concatenate([above, np.flatnonzero(scores == edge)[: count - len(above)]]))
    else:
        places = np.arange(len(scores))
    return places[np.argsort(-scores[places], kind="stable")]


def _answers(size: int, exact: type, answer: Callable) -> Callable:
    """Compares the anchors that visit a part with all its vectors. Rows come by part, vectors before anchors."""

    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, own = None, [], None
        for batch in batches:
            number, asks = batch.column("part").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            turns = np.flatnonzero((np.diff(number) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
            for a, b in zip([0, *turns], [*turns, len(batch)]):
                if a == b:
                    continue
                if number[a] != part:
                    part, held, own = number[a], [], None
                piece = batch.slice(a, b - a)
                ids, labels = piece.column("vec_id").to_numpy(), piece.column("label").to_numpy()
                vectors = _matrix(piece.column("vector"), size, exact)
                if not asks[a]:
                    held.append((ids, labels, vectors))
                    continue
                if own is None and not held:
                    continue
                if own is None:
                    own = [np.concatenate(x) for x in zip(*held)]
                    order = np.argsort(own[0])
                    own, held = [x[order] for x in own], []
                found, step = [], max(1, BLOCK_SCORES // len(own[0]))
                for c in range(0, len(ids), step):
                    scores = (vectors[c : c + step] @ own[2].T).astype(np.int64)
                    for i, row in enumerate(scores, c):
                        found += answer(ids[i], labels[i], piece.column("windows")[i], row, own[0], own[1])
                if found:
                    names = ["anchor_id", "positive_id", "positive_score", "other_id", "score"]
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], names)

    return answers


def _positives(count: int) -> Callable:
    def answer(anchor, label, _, scores, ids, labels):
        own = np.flatnonzero((labels == label) & (ids != anchor))
        return [(anchor, None, None, ids[j], scores[j]) for j in own[_first(scores[own], count)]]

    return answer


def _negatives(count: int, least: int) -> Callable:
    def answer(anchor, label, windows, scores, ids, labels):
        wanted = [(w["score"], w["vec_id"]) for w in windows.as_py()]
        high, low = max(wanted)[0], min(wanted)[0]
        near = np.flatnonzero((100 * scores >= least * low) & (scores <= high) & (labels != label))
        found = []
        for score, positive in wanted if len(near) else ():
            own = near[(100 * scores[near] >= least * score) & (scores[near] <= score)]
            found += [(anchor, positive, score, ids[j], scores[j]) for j in own[_first(scores[own], count)]]
        return found

    return answer


def hard_negatives(
    vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, least: int = 80, scale: int = SCALE
) -> DataFrame:
    """For the rows of ``vectors`` (``vec_id, embedding, label``) that ``anchor`` selects, their hard negatives.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``. A score is the inner product of two vectors whose components x
    count as ``floor(scale * x)``; equal scores go by smaller ``vec_id``. Each anchor
    has its first ``positives`` other rows of the same label. For each of them come the
    first ``negatives`` rows of other labels whose score is from ``least`` percent of the
    positive's score up to that score; a positive without such rows has none.

    Rows take no part if their id, label or vector is missing, or if a component is
    missing, not finite, or 2**17 or more in size. Rows with one ``vec_id`` count as one,
    the first by label and vector. Shorter vectors are filled up with zeros. Other
    columns are ignored.
    """
    rows = stored(whole_vectors(vectors, scale), "vectors")
    largest = F.greatest(F.coalesce(F.array_max("vector"), F.lit(0)), -F.coalesce(F.array_min("vector"), F.lit(0)))
    n, size, most = rows.agg(F.count("*"), F.max(F.size("vector")), F.max(largest)).first()
    if not n:
        return vectors.sparkSession.createDataFrame([], _RESULT)
    exact = float if size * most**2 < 2**53 else np.int64
    sample = pa.Table.from_pylist([r.asDict() for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).collect()])
    some = _matrix(sample["vector"].combine_chunks(), size, np.int64)
    some_ids, some_labels = sample["vec_id"].to_numpy(), sample["label"].to_numpy()
    tree = SplitTree(some, min(MOST_SPLITS, max(2, math.isqrt(n // LEAF_ROWS))))

    # One row per leaf and split point.
    ranges = rows.mapInArrow(_ranges(tree, size), "leaf long, point long, low double, high double, n long")
    parts = np.zeros(len(tree.owner), np.int64)
    for r in ranges.groupBy("leaf", "point").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n").alias("n")).collect():
        tree.low[r.leaf, r.point], tree.high[r.leaf, r.point], parts[r.leaf] = r.low, r.high, r.n
    parts = np.concatenate([[0], np.cumsum(np.maximum(1, -(-parts // PART_ROWS)))])
    rows = rows.withColumn("windows", F.lit(None).cast("array<struct<score: long, vec_id: long>>"))
    placed = rows.mapInArrow(_placed(tree, parts, size), _ROW)

    def search(anchors: DataFrame, window: Callable, answer: Callable) -> DataFrame:
        visits = anchors.mapInArrow(_visits(tree, parts, size, window), _ROW)
        met = placed.unionByName(visits).repartition("part").sortWithinPartitions("part", "asks")
        return met.mapInArrow(
            _answers(size, exact, answer), "anchor_id long, positive_id long, positive_score long, other_id long, score long"
        )

    def near_enough(batch: pa.RecordBatch, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """From the best rows of the sample: a score that the last positive has at least."""
        ids, labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
        scores = (own.astype(exact) @ some.T.astype(exact)).astype(float)
        scores[(labels[:, None] != some_labels) | (ids[:, None] == some_ids)] = -np.inf
        lowest = np.sort(scores, 1)[:, -positives] if scores.shape[1] >= positives else np.full(len(ids), -np.inf)
        return np.arange(len(ids)), np.stack([lowest, np.full(len(ids), np.inf)], 1)

    def below_positives(batch: pa.RecordBatch, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        windows = batch.column("windows")
        scores = windows.flatten().field("score").to_numpy().astype(float)
        return np.repeat(np.arange(len(batch)), np.diff(windows.offsets.to_numpy())), np.stack([scores * least / 100, scores], 1)

    anchors = rows.where(anchor)
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "other_id")
    best = search(anchors, near_enough, _positives(positives)).withColumn("rank", F.row_number().over(order))
    best = best.where(F.col("rank") <= positives).groupBy(F.col("anchor_id").alias("vec_id"))
    best = best.agg(F.collect_list(F.struct("score", F.col("other_id").alias("vec_id"))).alias("windows"))
    anchors = stored(anchors.drop("windows").join(best, "vec_id"), "anchors")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "other_id")
    found = search(anchors, below_positives, _negatives(negatives, least)).withColumn("rank", F.row_number().over(order))
    return found.where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )

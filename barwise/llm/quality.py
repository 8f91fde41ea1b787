"""A quality score learned from pairs of documents.

A Bradley-Terry model says how likely one document is better than another by
the difference of their scores. The score is a weighted sum of features of the
text, so the weights follow from logistic loss on feature differences of pairs
with a good and a bad document. Every labelled document is in such pairs: they
are dealt to blocks in which good and bad ones meet, and blocks only give sums.
A quantile of the scores, the share of bad documents among all labelled ones, is
the limit between keeping and rejecting.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.ranks import exact_quantile_edges
from barwise.llm.steps import dealt, read_corpus, stored
from barwise.llm.text import slices, word_hashes

# About this many labelled documents meet in one block.
BLOCK = 20_000
RIVALS = 50
PASSES = 25
LIMIT_SCORE = 0.3
FEATURES = [
    "words", "word_length", "capitals", "digits", "marks", "symbols", "line_ends", "not_ascii",
    "distinct_words", "repeated_neighbours", "marked_words", "top_word",
]


def _kind(chars: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(chars)] = True
    return out


_KINDS = [
    _kind(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _kind(b"0123456789"), _kind(b".,;:!?'\"()-"),
    _kind(b"#$%&*+/<=>@[\\]^_`{|}~"), _kind(b"\n"), _kind(bytes(range(128, 256))),
]


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, data, offsets in slices(batch):
            size = np.maximum(np.diff(offsets), 1)

            def count(flags: np.ndarray, ends: np.ndarray = offsets) -> np.ndarray:
                return np.diff(np.concatenate([[0], np.cumsum(flags)])[ends])

            words, before = word_hashes(data, offsets)
            n = np.diff(before)
            many = np.maximum(n, 1)
            kinds = [count(kind[data]) / size for kind in _KINDS]
            same = np.zeros(len(words), bool)
            same[1:] = words[1:] == words[:-1]
            odd = _KINDS[3][data] | (data == ord("!"))
            last = odd.copy()
            last[1:] &= ~odd[:-1]
            distinct, top = np.zeros(len(n)), np.zeros(len(n))
            for i, (a, b) in enumerate(zip(before[:-1], before[1:])):
                if b > a:
                    own = np.sort(words[a:b])
                    runs = np.diff(np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1], [True]])))
                    distinct[i], top[i] = len(runs), runs.max()
            columns = [
                np.log1p(n), np.diff(offsets) / many, *kinds, distinct / many, count(same, before) / many,
                count(last) / many, top / many,
            ]
            arrays = [part.column("doc_id"), *(pa.array(np.asarray(c, float)) for c in columns)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", *FEATURES])


def text_features(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the features of every text; null and empty texts have zeros."""
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(_features, "doc_id long, " + ", ".join(f"{f} double" for f in FEATURES))


def _pair_sums(weights: np.ndarray, rivals: int) -> Callable[[pa.Table], pa.Table]:
    """Gradient, curvature and number of a block's pairs. Each bad document meets ``rivals`` good ones or more."""

    def sums(block: pa.Table) -> pa.Table:
        columns = [block.column(c).to_numpy() for c in ("doc_id", *FEATURES)]
        order = np.lexsort(columns[::-1])
        x, good = np.column_stack(columns[1:])[order], block.column("good").to_numpy()[order]
        good, bad = np.flatnonzero(good), np.flatnonzero(~good)
        slope, curve, n = np.zeros(len(weights)), np.zeros((len(weights), len(weights))), 0
        if len(good) and len(bad):
            draw, n = np.random.default_rng(0), max(rivals * len(bad), len(good))
            for start in range(0, n, len(good)):
                # Every good document once, in a new order.
                pair = np.arange(start, min(start + len(good), n))
                d = x[draw.permutation(good)[: len(pair)]] - x[bad[pair % len(bad)]]
                p = 1 / (1 + np.exp(np.clip(d @ weights, -30, 30)))
                slope += d.T @ p
                curve += (d * (p * (1 - p))[:, None]).T @ d
        return pa.table({"sums": pa.array([np.concatenate([slope, curve.ravel(), [n]])], pa.list_(pa.float64()))})

    return sums


def fit_pairs(known: DataFrame, block: int = BLOCK, rivals: int = RIVALS, ridge: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights per feature and the score that parts good from bad.

    ``known`` has ``doc_id``, the features and ``good``. Without documents of
    both kinds the weights are zero and every score passes.
    """
    k = len(FEATURES)
    known = stored(known, "known")
    found = known.agg(
        F.count_if("good"), F.count_if(~F.col("good")), *(F.avg(f) for f in FEATURES), *(F.stddev_pop(f) for f in FEATURES)
    ).first()
    good, bad = found[:2]
    if not good or not bad:
        return np.zeros(k), 0.0
    middle, spread = np.array(found[2 : 2 + k]), np.array(found[2 + k :]) + 1e-9
    blocks = math.ceil((good + bad) / block)
    # Documents of a rare kind are in several blocks, so that all others meet some of them.
    copies = min(blocks, math.ceil(rivals * blocks / min(good, bad)))
    more = F.when(F.col("good") == F.lit(good < bad), copies).otherwise(1)
    place = F.explode(F.sequence(F.lit(0), more - 1))
    scaled = [((F.col(f) - F.lit(float(m))) / F.lit(float(s))).alias(f) for f, m, s in zip(FEATURES, middle, spread)]
    dealt_rows = known.select("doc_id", "good", *scaled, place.alias("copy")).withColumn(
        "block", F.pmod(F.xxhash64("doc_id") + F.col("copy"), F.lit(blocks))
    )
    met = dealt(dealt_rows.drop("copy"), "blocks", "block")
    w = np.zeros(k)
    for _ in range(PASSES):
        parts = met.groupBy("block").applyInArrow(_pair_sums(w, rivals), "sums array<double>")
        total = np.zeros(k + k * k + 1)
        for place, value in parts.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col")).collect():
            total[place] = value
        slope = total[:k] / total[-1] - ridge * w
        step = np.linalg.solve(total[k:-1].reshape(k, k) / total[-1] + ridge * np.eye(k), slope)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    w /= spread
    # The scores on both sides of the limit: as many are below it as documents are bad.
    scores = known.select(F.lit(0).alias("all"), sum(F.col(f) * float(v) for f, v in zip(FEATURES, w)).alias("score"))
    sides = [(bad - 0.5) / (good + bad), (bad + 0.5) / (good + bad)]
    edges = exact_quantile_edges(scores, ["all"], "score", sides, few_groups=True).collect()
    return w, sum(e["edge"] for e in edges) / len(edges)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, held_out, score, predicted``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). Documents whose
    CRC-32 of the id is divisible by 5 are held out: their labels are not used.
    ``score`` is 0 to 1, ``predicted`` is 1 from 0.3 on. Null labels are left
    out, null texts scored as empty ones. Without usable labels all pass.
    """
    features = stored(text_features(docs), "features")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    known = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int")).dropna().distinct()
    labelled = features.where(~held_out).join(known, "doc_id")
    weights, limit = fit_pairs(labelled.select("doc_id", *FEATURES, (F.col("quality") == 1).alias("good")))
    lead = sum((F.col(name) * float(w) for name, w in zip(FEATURES, weights)), F.lit(-limit))
    score = 1 / (1 + F.exp(-lead - math.log(LIMIT_SCORE / (1 - LIMIT_SCORE)) - 1e-9))
    return features.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= LIMIT_SCORE).cast("int")
    )


def score_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones."""
    return score_quality(read_corpus(spark, tables_dir), read_corpus(spark, tables_dir, "labels"))

"""The direction classifier of every period, each trained on all earlier bars, fitted together.

Fitting one period after the other reads the early bars again for every later
period, many times each. Here one pass over the bars serves all periods: a task
sums up loss, gradient and curvature of every classifier over its rows, and
Newton's method moves all of them at once. The classifiers are those of
``direction_model``: features standardized by their training rows, logistic
loss, the same penalty.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PASSES = 30
TOLERANCE = 1e-12
# A score this far out is a probability of one.
CERTAIN = 40.0
_EPOCH = dt.date(1970, 1, 1)


def _sums(starts: np.ndarray, middle: np.ndarray, spread: np.ndarray, weights: np.ndarray) -> Callable:
    """Per classifier: summed loss, gradient and upper triangle of the curvature over the rows before its start."""
    upper = np.triu_indices(weights.shape[1])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(starts), 1 + weights.shape[1] + len(upper[0])))
        for batch in batches:
            day, label, *values = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            x = np.column_stack([*((v - m) / s for v, m, s in zip(values, middle, spread)), np.ones(len(day))])
            before = day[:, None] < starts
            z = x @ weights.T
            p = 1 / (1 + np.exp(-np.clip(z, -700, 700)))
            total[:, 0] += np.where(before, np.logaddexp(0, z) - label[:, None] * z, 0).sum(axis=0)
            total[:, 1 : 1 + x.shape[1]] += np.where(before, p - label[:, None], 0).T @ x
            total[:, 1 + x.shape[1] :] += np.where(before, p * (1 - p), 0).T @ (x[:, upper[0]] * x[:, upper[1]])
        place = np.arange(total.size)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel())], ["place", "value"])

    return task


def fit_before(rows: DataFrame, names: Sequence[str], starts: Sequence[dt.date], reg: float = 0.01) -> np.ndarray:
    """For each of ``starts``: the weight of every feature and the intercept, trained on the rows before that date.

    ``rows`` are model inputs (see ``direction_model.model_inputs``) in stored
    form, with some row before each start.
    """
    days = np.array([(s - _EPOCH).days for s in starts])
    since = F.size(F.filter(F.array(*(F.lit(int(d)) for d in days)), lambda s: s <= F.unix_date("date")))
    columns = [F.count("*"), F.avg("label"), *(F.avg(n) for n in names), *(F.var_pop(n) for n in names)]
    found = np.array([list(r) for r in rows.groupBy(since.alias("since")).agg(*columns).orderBy("since").collect()], float)
    k = len(names)
    place, n, positive, mean, spread = found[:, 0], found[:, 1], found[:, 2], found[:, 3 : 3 + k], found[:, 3 + k :]

    def moments(own: np.ndarray) -> tuple[float, float, np.ndarray, np.ndarray]:
        size = n[own].sum()
        middle = n[own] @ mean[own] / size
        squares = n[own] @ (spread[own] + (mean[own] - middle) ** 2)
        return size, n[own] @ positive[own] / size, middle, np.sqrt(squares / max(size - 1, 1))

    _, _, middle, whole = moments(place >= 0)
    whole[whole == 0] = 1
    training = [moments(place <= i) for i in range(len(days))]
    size, share = np.array([t[0] for t in training]), np.array([t[1] for t in training])
    # Weights count in units of all rows; the penalty counts them in units of the training rows. A
    # feature that does not vary there gets no weight.
    ratio = np.array([t[3] for t in training]) / whole
    penalty = np.column_stack([np.where(ratio == 0, 1.0, reg * ratio**2), np.zeros(len(days))])
    weights = np.zeros((len(days), k + 1))
    both = (share > 0) & (share < 1)
    weights[~both, -1] = np.where(share[~both] > 0, CERTAIN, -CERTAIN)
    good, step, least = weights.copy(), np.zeros_like(weights), np.full(len(days), np.inf)
    upper = np.triu_indices(k + 1)
    inputs = rows.select(F.unix_date("date").alias("day"), "label", *names)
    for _ in range(PASSES):
        if not both.any():
            break
        sums = inputs.mapInArrow(_sums(days, middle, whole, weights), "place long, value double")
        total = np.zeros(len(days) * (2 + k + len(upper[0])))
        for r in sums.groupBy("place").agg(F.sum("value").alias("value")).collect():
            total[r.place] = r.value
        total = total.reshape(len(days), -1) / size[:, None]
        loss = total[:, 0] + (penalty * weights**2).sum(axis=1) / 2
        slope = total[:, 1 : k + 2] + penalty * weights
        curve = np.zeros((len(days), k + 1, k + 1))
        curve[:, upper[0], upper[1]] = curve[:, upper[1], upper[0]] = total[:, k + 2 :]
        curve += np.eye(k + 1) * (penalty + 1e-12)[:, None, :]
        better = both & (loss <= least + TOLERANCE)
        good[better], least[better] = weights[better], loss[better]
        # Where the last step went too far, half of it is tried.
        step[both & ~better] /= 2
        step[better] = -np.linalg.solve(curve[better], slope[better][:, :, None])[:, :, 0]
        weights = good + step
        if (better | ~both).all() and np.abs((step * slope)[both]).sum(axis=1).max() < TOLERANCE:
            break
    raw = weights[:, :-1] / whole
    return np.column_stack([raw, weights[:, -1] - raw @ middle])


def area_under_roc(scored: DataFrame, key: str, bins: int = 10_000) -> DataFrame:
    """Per ``key``: the exact area under the ROC curve of ``prob_up``, NULL without both classes.

    Values are ranked inside narrow bins of probability, so no task sorts a whole group.
    """
    values = scored.groupBy(key, "prob_up").agg(F.sum("label").alias("up"), F.sum(1 - F.col("label")).alias("down"))
    values = values.withColumn("bin", F.floor(F.col("prob_up") * bins))

    def below(*keys: str, order: str) -> F.Column:
        before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("down").over(before), F.lit(0.0))

    won = F.col("up") * (below(key, "bin", order="prob_up") + F.col("down") / 2)
    in_bins = values.withColumn("won", won).groupBy(key, "bin").agg(*(F.sum(c).alias(c) for c in ("up", "down", "won")))
    in_bins = in_bins.withColumn("won", F.col("won") + F.col("up") * below(key, order="bin"))
    pairs = F.nullif(F.sum("up") * F.sum("down"), F.lit(0.0))
    return in_bins.groupBy(key).agg((F.sum("won") / pairs).alias("auc"))

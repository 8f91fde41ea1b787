"""Recalibration against the least-squares step function found by brute force."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from barwise.operators import recalibration
from barwise.plans.common import feed
from barwise.sources.tables import read_table


def plain_fit(rows: list[tuple[float, int]]) -> tuple[list[float], list[float]]:
    """Each distinct probability's best value: the greatest, over starts, of the least mean that ends at or after it."""
    ups = defaultdict(list)
    for p, target in rows:
        ups[p].append(target)
    xs = sorted(ups)
    n, s = (np.concatenate([[0], np.cumsum([f(ups[x]) for x in xs])]) for f in (len, sum))
    mean = lambda a, b: (s[b + 1] - s[a]) / (n[b + 1] - n[a])
    lowest = [np.minimum.accumulate([mean(a, b) for b in range(a, len(xs))][::-1])[::-1] for a in range(len(xs))]
    return xs, [max(lowest[a][i - a] for a in range(i + 1)) for i in range(len(xs))]


def test_matches_brute_force(spark):
    # Made-up predictions with many equal probabilities; model "c" has no past ones.
    rng = random.Random(5)
    past = [("a", round(p, 2), int(rng.random() < p * p)) for p in (rng.random() for _ in range(600))]
    past += [("b", p, int(rng.random() < 0.5)) for p in (rng.random() for _ in range(120))]
    new = [(m, p) for m in "abc" for p in [0.0, 1.0, *(rng.random() for _ in range(150)), *(x[1] for x in past[::40])]]
    got = recalibration.recalibrated_predictions(
        spark.createDataFrame(new, "model_id string, prob_up double"),
        spark.createDataFrame(past, "model_id string, prob_up double, target int"),
    ).collect()
    assert len(got) == len(new)
    fits = {m: plain_fit([r[1:] for r in past if r[0] == m]) for m in "ab"}
    for r in got:
        if r.model_id == "c":
            assert (r.fit_rows, r.calibrated) == (0, None)
        else:
            assert r.fit_rows == {"a": 600, "b": 120}[r.model_id]
            assert r.calibrated == pytest.approx(np.interp(r.prob_up, *fits[r.model_id]), abs=1e-12)

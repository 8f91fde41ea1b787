"""Rewritten plans against brute-force Python on random small inputs with odd rows.

Cleaning, the delivery-order check and the fill report use plans that differ
from the written rules (aggregates and joins instead of ordered scans over
raw deliveries). Here random deliveries (made up for the tests: missing
values, NaN, repeated dates, replayed copies, bad dates) are run through
both the jobs and a direct Python reading of the rules.
"""

from __future__ import annotations

import datetime as dt
import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from barwise.functions.scans import prior_max
from barwise.operators import cleaning, quality
from barwise.sources.tables import normalize_feed

VALUES = ["open", "high", "low", "close", "volume", "adj_close"]
SCHEMA = (
    "symbol string, seq bigint, date string, open double, high double, low double, close double, "
    "volume bigint, adj_close double"
)


def deliveries(seed: int, n: int):
    rng = random.Random(seed)
    rows = []
    for seq in rng.sample(range(10_000), n):
        symbol = rng.choice(["AAA", " aaa\t", "BBB", None])
        date = rng.choice(["2024-01-0%d" % rng.randint(1, 6), "2024-01-03 23:30:00-05:00", "N/A", None])
        vals = [rng.choice([None, float("nan"), round(rng.uniform(-5, 50), 2)]) for _ in range(4)]
        volume = rng.choice([None, rng.randint(-3, 500)])
        adj = rng.choice([None, float("nan"), round(rng.uniform(1, 50), 2)])
        rows.append((symbol, seq, date, *vals, volume, adj))
    # Replayed copies: identical rows, same seq.
    rows += [rows[i] for i in range(0, len(rows), 5)]
    rng.shuffle(rows)
    return rows


def norm_py(rows):
    out = []
    for symbol, seq, date, o, h, lo, c, v, a in rows:
        sym = symbol.strip().upper() if symbol is not None and symbol.strip() else None
        d = None
        if date is not None and len(date.strip()) >= 10:
            try:
                d = dt.date.fromisoformat(date.strip()[:10])
            except ValueError:
                d = None
        vals = [None if x is None or (isinstance(x, float) and math.isnan(x)) else float(x) for x in (o, h, lo, c, v, a)]
        out.append((sym, seq, d, *vals))
    return out


def clean_py(rows):
    usable = sorted({r for r in norm_py(rows) if r[0] is not None and r[2] is not None}, key=lambda r: (r[0], r[2], r[1]))
    filled, last, prev_symbol = [], [None] * 6, None
    for r in usable:
        if r[0] != prev_symbol:
            last, prev_symbol = [None] * 6, r[0]
        vals = []
        for i, x in enumerate(r[3:]):
            if x is not None:
                last[i] = x
            vals.append(last[i])
        filled.append((r[0], r[2], r[1], vals))
    keep = {}
    for symbol, date, seq, vals in filled:
        if (symbol, date) not in keep or seq > keep[(symbol, date)][0]:
            keep[(symbol, date)] = (seq, vals)
    return {k: tuple(v[1]) for k, v in keep.items()}


def monotonicity_py(rows):
    out = {}
    for sym, seq, d, *_ in sorted({r for r in norm_py(rows) if r[0] is not None}, key=lambda r: (r[0], r[1])):
        rows_, breaks, latest = out.get(sym, (0, 0, None))
        broken = d is None or (latest is not None and d < latest)
        if d is not None:
            latest = d if latest is None else max(latest, d)
        out[sym] = (rows_ + 1, breaks + int(broken), latest)
    return {k: (v[0], v[1]) for k, v in out.items()}


def fill_report_py(rows):
    usable = sorted({r for r in norm_py(rows) if r[0] is not None and r[2] is not None}, key=lambda r: (r[0], r[2], r[1]))
    out = {}
    for i, col in enumerate(VALUES):
        seen = {}
        for r in usable:
            nulls, filled = out.get((r[0], col), (0, 0))
            if r[3 + i] is None:
                out[(r[0], col)] = (nulls + 1, filled + int(seen.get(r[0], False)))
            else:
                out[(r[0], col)] = (nulls, filled)
                seen[r[0]] = True
    return out


def close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-12))


@settings(max_examples=15, deadline=None)
@given(st.integers(0, 10_000), st.integers(1, 40))
def test_rewritten_plans_match_the_rules(spark, seed, n):
    rows = deliveries(seed, n)
    norm = normalize_feed(spark.createDataFrame(rows, SCHEMA))

    expected = clean_py(rows)
    got = {(r.symbol, r.date): tuple(r[c] for c in VALUES) for r in cleaning.clean_bars(norm).collect()}
    assert set(got) == set(expected)
    for k in got:
        assert all(close(x, y) for x, y in zip(got[k], expected[k])), (k, got[k], expected[k])

    mono = {r.symbol: (r.rows, r.breaks) for r in quality.date_monotonicity(norm).collect()}
    assert mono == monotonicity_py(rows)

    report = {(r.symbol, r.column_name): (r.nulls_before, r.filled) for r in cleaning.forward_fill_report(norm).collect()}
    assert report == fill_report_py(rows)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-1000, 1000)), min_size=1, max_size=300), st.integers(1, 6))
def test_prior_max_matches_a_running_maximum(spark, values, partitions):
    rows = [(i * 7 + 3, v) for i, v in enumerate(values)]
    shuffled = rows[:]
    random.Random(len(values)).shuffle(shuffled)
    df = spark.createDataFrame(shuffled, "s long, v long")
    got = {r.s: r.pm for r in prior_max(df, "s", "v", "pm", partitions).collect()}
    best = None
    for s, v in rows:
        assert got[s] == (None if best is None else float(best))
        if v is not None:
            best = v if best is None else max(best, v)

"""Feed-operation reports on small made-up tables with odd rows."""

from __future__ import annotations

import datetime as dt

from barwise.operators import coverage
from barwise.sources import vendor
from barwise.sources.tables import normalize_feed

D = dt.date
CLEAN = "symbol string, date date, open double, high double, low double, close double, volume double, adj_close double"


def test_reconciliation_statuses(spark):
    vendor_bars = spark.createDataFrame(
        [
            ("AAA", 1, 1, D(2024, 1, 2), None, None, None, 10.0, None, None),
            ("AAA", 2, 1, D(2024, 1, 2), None, None, None, 10.5, None, None),  # later frame wins
            ("BBB", 1, 1, D(2024, 1, 2), None, None, None, 20.0, None, None),
            ("CCC", 1, 1, D(2024, 1, 2), None, None, None, 30.0, None, None),
            ("DDD", 1, 1, D(2024, 1, 2), None, None, None, None, None, None),  # no close: not compared
            ("EEE", 1, 1, D(2024, 1, 2), None, None, None, 5.0, None, None),
        ],
        "symbol string, seq bigint, run_id bigint, date date, open double, high double, low double, "
        "close double, volume double, adj_close double",
    )
    clean = spark.createDataFrame(
        [
            ("AAA", D(2024, 1, 2), None, None, None, 10.5, None, None),
            ("BBB", D(2024, 1, 2), None, None, None, 20.1, None, None),
            ("EEE", D(2024, 1, 2), None, None, None, None, None, None),
        ],
        CLEAN,
    )
    got = {r.symbol: (r.vendor_close, r.feed_close, r.status) for r in vendor.reconcile(vendor_bars, clean).collect()}
    assert got == {
        "AAA": (10.5, 10.5, "match"),
        "BBB": (20.0, 20.1, "mismatch"),
        "CCC": (30.0, None, "missing_in_feed"),
        "EEE": (5.0, None, "mismatch"),
    }


def test_stale_and_unlisted_symbols(spark):
    instruments = spark.createDataFrame(
        [
            ("AAA", D(2020, 1, 1), None),
            ("BBB", D(2020, 1, 1), None),
            ("CCC", D(2020, 1, 1), D(2024, 1, 1)),  # delisted before the run day
            ("DDD", D(2025, 1, 1), None),  # not yet listed
            ("EEE", D(2020, 1, 1), None),  # no bars at all
        ],
        "symbol string, listed_on date, delisted_on date",
    )
    clean = spark.createDataFrame(
        [
            ("AAA", D(2024, 6, 28), None, None, None, 1.0, None, None),
            ("BBB", D(2024, 6, 20), None, None, None, 1.0, None, None),
            ("BBB", D(2024, 7, 3), None, None, None, 1.0, None, None),  # after the run day
            ("ZZZ", D(2024, 6, 28), None, None, None, 1.0, None, None),
        ],
        CLEAN,
    )
    stale = {r.symbol: (r.latest_date, r.days_old) for r in coverage.stale_symbols(clean, instruments, D(2024, 7, 1)).collect()}
    assert stale == {"BBB": (D(2024, 6, 20), 11), "EEE": (None, None)}
    unlisted = {r.symbol: (r.side, r.bars) for r in coverage.unlisted_symbols(clean, instruments).collect()}
    assert unlisted == {"ZZZ": ("feed_only", 1), "CCC": ("master_only", 0), "DDD": ("master_only", 0), "EEE": ("master_only", 0)}


def test_revision_audit_counts_distinct_deliveries(spark):
    rows = [
        ("AAA", 1, "2024-01-02", 10.0),
        ("AAA", 1, "2024-01-02", 10.0),  # replay of the same delivery
        ("AAA", 2, "2024-01-02", 10.0),
        ("AAA", 3, "2024-01-03", None),
        ("AAA", 4, "2024-01-03", 11.0),
        ("AAA", 5, "2024-01-04", 12.0),
    ]
    feed = normalize_feed(spark.createDataFrame(rows, "symbol string, seq bigint, date string, close double"))
    got = {r.date: (r.deliveries, r.first_close, r.last_close, r.revised) for r in coverage.revision_audit(feed).collect()}
    assert got == {D(2024, 1, 2): (2, 10.0, 10.0, False), D(2024, 1, 3): (2, None, 11.0, True)}

"""The replayed promotion gate against the evaluation SQL, run month by month over what was known then."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from barwise.operators import promotion
from barwise.sources.tables import normalize_feed


def test_older_close_and_late_bars(spark):
    at = lambda *ymd: dt.datetime(*ymd, 12, tzinfo=dt.timezone.utc)
    # Made-up bars: the close of 10 June is missing, so that of January stands in; 11 June arrives in August.
    feed = [
        (1, "A", "2025-01-10", 10.0, at(2025, 1, 10)),
        (2, "A", "2025-06-10", None, at(2025, 6, 10)),
        (3, "A", "2025-06-12", 9.0, at(2025, 6, 12)),
        (4, "A", "2025-06-11", 11.0, at(2025, 8, 3)),
        (5, "A", "2025-01-10", 8.0, at(2025, 7, 5)),
    ]
    norm = normalize_feed(spark.createDataFrame(feed, "seq long, symbol string, date string, close double, received_at timestamp"))
    july = 2025 * 12 + 6
    got = promotion.known_targets(norm, july, july + 2).where("bar_date >= '2025-06-01'").collect()
    assert {(r.gate - july, r.bar_date.day): r.target for r in got} == {(0, 10): 0, (1, 10): 1, (2, 10): 1, (2, 11): 0}


def test_without_predictions_or_champion(spark):
    empty = spark.createDataFrame([], "predicted_at timestamp")
    assert promotion.gate_range(empty) is None
    gate, judged = 2025 * 12, spark.createDataFrame([], "gate int, verdicts array<struct<model_id: string, right: int, rival: boolean>>, bars long")
    for champion in (None, "a"):
        rows = promotion.promotion_replay(judged, champion, gate, gate)
        assert rows == [(dt.date(2025, 1, 1), champion, None, 0, None, None, False)]

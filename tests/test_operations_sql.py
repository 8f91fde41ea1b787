"""Feed-operation and market jobs against their SQL restatements."""

from __future__ import annotations

import pytest

from barwise.operators import market
from barwise.plans import  operations
from barwise.sources import vendor


def test_vendor_column_names(spark, sf001):
    rows = operations.vendor_column_names(spark, sf001).orderBy("position").collect()
    got = [(r.vendor_name, r.standard_name, r.kept, r.required) for r in rows]
    assert got[:4] == [
        ("frame_id", "frame_id", False, False),
        ("run_id", "run_id", False, False),
        ("Date", "date", True, True),
        ("quotes", "quotes", False, False),
    ]
    by_name = {g[0]: g[1:] for g in got}
    assert by_name["Adj Close"] == ("adj_close", True, False)
    assert by_name["Stock Splits"] == ("stock_splits", False, False)
    assert by_name["Volume"] == ("volume", True, True)
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))


def test_vendor_frames_fail_without_required_field(spark):
    # A made-up frame whose quotes carry no Volume field.
    frames = spark.createDataFrame(
        [(1, 1, "2024-01-02", [("X", 1.0, 2.0, 0.5, 1.5)])],
        "frame_id bigint, run_id bigint, Date string, "
        "quotes array<struct<Ticker:string, Open:double, High:double, Low:double, Close:double>>",
    )
    with pytest.raises(ValueError, match="volume"):
        vendor.flatten_frames(frames)


def test_vendor_frames_fail_without_rows(spark, sf001):
    frames = spark.read.parquet(f"{sf001}/vendor_frames.parquet").limit(0)
    with pytest.raises(ValueError, match="no rows"):
        vendor.flatten_frames(frames)

"""Hand-computed series: dirty deliveries, a ramp, zero prices, and edge cases.

All rows here are made up for the tests. Expected values follow from the
rules by hand and are rounded to 6 places.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from barwise.operators import cleaning, features, labels, quality
from barwise.operators.features import FeatureSettings
from barwise.sources import vendor
from barwise.sources.tables import normalize_feed

D = dt.date
RAW = "symbol string, seq bigint, date string, open double, high double, low double, close double, volume bigint"


def r6(x):
    return None if x is None else (x if math.isinf(x) else round(x, 6))


def dirty(spark, symbol="AAA"):
    rows = [
        (symbol, 0, "2024-01-04", 11.0, 13.0, 10.0, 12.0, 300),
        (symbol, 1, "2024-01-02", 10.0, 11.0, 9.0, 10.0, None),
        (symbol, 2, "2024-01-03", 10.0, 12.0, 9.0, 11.0, 200),
        (symbol, 3, "2024-01-03", 10.0, 12.0, 9.0, None, 250),
        (symbol, 4, "2024-01-05", 12.0, 12.0, 12.0, 12.0, 0),
        (symbol, 5, "2024-01-08", 12.0, 11.0, 9.0, 9.0, -5),
    ]
    return normalize_feed(spark.createDataFrame(rows, RAW))


def ramp(spark, n=25, symbol="RMP"):
    rows = []
    for i in range(n):
        close = 100.0 + i
        rows.append((symbol, i, (D(2024, 1, 1) + dt.timedelta(days=i)).isoformat(), close - 0.5, close + 1, close - 3, close, 1000 + 10 * i))
    return normalize_feed(spark.createDataFrame(rows, RAW))


def closes(spark, values, symbol="ZER"):
    rows = [
        (symbol, i, (D(2024, 3, 1) + dt.timedelta(days=i)).isoformat(), float(c), float(c), float(c), float(c), 100)
        for i, c in enumerate(values)
    ]
    return normalize_feed(spark.createDataFrame(rows, RAW))


@pytest.fixture(params=["alone", "beside another symbol"])
def with_neighbour(request, spark):
    """Each fixture runs alone and again beside an unrelated symbol, which must not change it."""
    if request.param == "alone":
        return lambda df: df
    other = ramp(spark, 30, "ZZZ")
    return lambda df: df.unionByName(other)


def only(df, symbol):
    return df.where(F.col("symbol") == symbol)


def test_dirty_series_clean_and_label(spark, with_neighbour):
    norm = with_neighbour(dirty(spark))
    labeled = only(labels.label_bars(cleaning.clean_bars(norm)), "AAA")
    feats = features.add_features(labeled, FeatureSettings(lags=(), ma_windows=(), volatility_windows=(), volume_windows=()))
    got = [
        (r.date, r.close, r.volume, r6(r.daily_return), r6(r.next_day_return), r.target,
         r6(r.high_low_spread), r6(r.close_position_in_range))
        for r in feats.orderBy("date").collect()
    ]
    assert got == [
        (D(2024, 1, 2), 10.0, None, None, 0.1, 1, 0.2, 0.5),
        (D(2024, 1, 3), 11.0, 250.0, 0.1, 0.090909, 1, 0.272727, 0.666667),
        (D(2024, 1, 4), 12.0, 300.0, 0.090909, 0.0, 0, 0.25, 0.666667),
        (D(2024, 1, 5), 12.0, 0.0, 0.0, -0.25, 0, 0.0, 0.5),
    ]


def test_dirty_series_checks(spark, with_neighbour):
    norm = with_neighbour(dirty(spark))
    raw = only(norm, "AAA")
    missing = {
        c: raw.where(F.col(c).isNull()).count() for c in ("open", "high", "low", "close", "volume")
    }
    assert missing == {"open": 0, "high": 0, "low": 0, "close": 1, "volume": 1}
    dup = only(cleaning.duplicate_dates(norm), "AAA").first()
    assert (dup.duplicate_rows, dup.duplicate_dates) == (2, 1)
    neg = {r.column_name: r.negatives for r in only(cleaning.negative_values(cleaning.clean_bars(norm)), "AAA").collect()}
    assert neg == {"open": 0, "high": 0, "low": 0, "close": 0, "volume": 1}
    mono = only(quality.date_monotonicity(norm), "AAA").first()
    assert (mono.rows, mono.breaks, mono.monotonic) == (6, 3, False)
    ohlc = only(quality.ohlc_integrity(raw), "AAA").first()
    assert (ohlc.high_violations, ohlc.low_violations, ohlc.valid) == (1, 0, False)
    labeled = labels.label_bars(cleaning.clean_bars(norm))
    bal = only(quality.class_balance(labeled), "AAA").first()
    assert (bal.positive_share, bal.balanced) == (0.5, True)
    assert only(quality.freshness(labeled, D(2024, 1, 12)), "AAA").first().fresh is True
    assert only(quality.freshness(labeled, D(2024, 1, 13)), "AAA").first().fresh is False


def test_ramp_features(spark, with_neighbour):
    norm = with_neighbour(ramp(spark))
    clean = cleaning.clean_bars(norm)
    labeled = only(labels.label_bars(clean), "RMP")
    assert labeled.count() == 24
    assert labeled.where("target = 1").count() == 24
    dist = {r.target_class: r.n for r in quality.label_distribution(labeled).collect()}
    assert dist == {0: 0, 1: 24}
    matrix = only(features.generate_features(clean), "RMP").orderBy("date")
    rows = matrix.collect()
    assert [r.date for r in rows] == [D(2024, 1, 1) + dt.timedelta(days=i) for i in range(20, 24)]
    first = rows[0]
    expected = {
        "return_lag_1": 0.008475, "return_lag_10": 0.009174, "ma_5": 118.0, "ma_10": 115.5, "ma_20": 110.5,
        "price_to_ma_20": 0.085973, "volatility_5": 0.000116, "volatility_20": 0.000496,
        "volume_ma_20": 1105.0, "volume_ratio_20": 1.085973, "high_low_spread": 0.033333,
        "close_position_in_range": 0.75,
    }
    assert {k: r6(first[k]) for k in expected} == expected
    audit = {r.feature: r for r in only(features.warmup_audit(clean), "RMP").collect()}
    assert {f for f, r in audit.items() if r.all_null_in_head} == {
        "ma_20", "price_to_ma_20", "volatility_20", "volume_ma_20", "volume_ratio_20",
    }
    for f, r in audit.items():
        assert r.leading_nulls == r.expected_nulls, f


def test_zero_prices(spark, with_neighbour):
    clean = cleaning.clean_bars(with_neighbour(closes(spark, [10, 0, 5, 5, 0, 0, 2])))
    labeled = only(labels.label_bars(clean), "ZER")
    vol = features.add_features(labeled, FeatureSettings(lags=(), ma_windows=(), volatility_windows=(2,), volume_windows=(), price_features=False))
    got = [(r.close, r6(r.daily_return), r6(r.next_day_return), r.target, r6(r.volatility_2)) for r in vol.orderBy("date").collect()]
    inf = float("inf")
    assert got == [
        (10.0, None, -1.0, 0, None),
        (0.0, -1.0, inf, 1, None),
        (5.0, inf, 0.0, 0, None),
        (5.0, 0.0, -1.0, 0, None),
        (0.0, -1.0, None, 0, 0.707107),
        (0.0, None, inf, 1, None),
    ]


def test_label_alignment_positions(spark):
    values = [100.0 + (i % 7) for i in range(403)]
    labeled = labels.label_bars(cleaning.clean_bars(closes(spark, values)))
    bad = F.col("date").isin(D(2024, 3, 1) + dt.timedelta(days=100), D(2024, 3, 1) + dt.timedelta(days=101))
    corrupted = labeled.withColumn("next_day_return", F.when(bad, F.lit(9.0)).otherwise(F.col("next_day_return")))
    fixed = quality.label_alignment(corrupted).first()
    assert (fixed.checked, fixed.misaligned) == (4, 1)
    every = quality.label_alignment(corrupted, positions=None).first()
    assert (every.checked, every.misaligned) == (401, 2)


def test_balance_band_edges(spark):
    df = spark.createDataFrame(
        [("A", t) for t in [1, 1, 0, 0, 0]] + [("B", t) for t in [1, 1, 1, 0, 0]], "symbol string, target int"
    )
    got = {r.symbol: r.balanced for r in quality.class_balance(df).collect()}
    assert got == {"A": True, "B": True}


def test_zero_volume_window_and_missing_values_drop_rows(spark):
    rows = []
    for i in range(30):
        vol = 0 if 5 <= i < 27 else 100
        rows.append(("VVV", i, (D(2024, 5, 1) + dt.timedelta(days=i)).isoformat(), 10.0, 11.0, 9.0, 10.0 + i, vol))
    clean = cleaning.clean_bars(normalize_feed(spark.createDataFrame(rows, RAW)))
    feats = features.feature_matrix_all(clean)
    zero = feats.where(F.col("date") == D(2024, 5, 26)).first()
    assert zero.volume_ratio_20 is None
    kept = {r.date for r in features.generate_features(clean).collect()}
    assert D(2024, 5, 26) not in kept


def test_missing_high_gives_mid_position_and_missing_adj_close_drops(spark):
    df = spark.createDataFrame(
        [("P", D(2024, 1, 1), None, 9.0, 10.0, 1.0), ("P", D(2024, 1, 2), 8.0, 9.0, 10.0, None)],
        "symbol string, date date, high double, low double, close double, adj_close double",
    )
    price_only = FeatureSettings(lags=(), ma_windows=(), volatility_windows=(), volume_windows=())
    first_layer, _ = features.feature_columns(price_only)
    pos = [r.close_position_in_range for r in df.withColumns(first_layer).orderBy("date").collect()]
    assert pos == [0.5, 0.5]
    assert features.complete_rows(df.where("high is not null")).count() == 0


def test_price_features_disabled_gives_20(spark):
    assert len(FeatureSettings(price_features=False).feature_names()) == 20
    assert len(FeatureSettings().feature_names()) == 22


def test_vendor_header_conform(spark):
    df = spark.createDataFrame(
        [("2024-01-02 23:30:00-05:00", 1.0, 2.0, 0.5, 1.5, 1.4, 100, 0.1)],
        "Date string, Open double, High double, Low double, Close double, `Adj Close` double, Volume bigint, Dividends double",
    )
    out = vendor.conform_schema(df)
    assert out.columns == ["date", "open", "high", "low", "close", "volume", "adj_close"]
    assert out.first().date == D(2024, 1, 2)
    with pytest.raises(ValueError, match="volume"):
        vendor.conform_schema(df.drop("Volume"))


def test_one_bar_symbol_is_reported(spark):
    norm = dirty(spark).unionByName(closes(spark, [5.0], symbol="ONE"))
    guard = {r.symbol: r for r in labels.label_guard(cleaning.clean_bars(norm)).collect()}
    assert (guard["ONE"].bars, guard["ONE"].labeled_rows, guard["ONE"].passed) == (1, 0, False)
    assert guard["AAA"].passed


def test_keep_last_sort_select_and_class_counts(spark):
    norm = dirty(spark)
    last = {r.date: r for r in cleaning.dedupe_keep_last(norm).collect()}
    # The later delivery of 3 January wins and keeps its missing close (no filling here).
    assert last[D(2024, 1, 3)].seq == 3 and last[D(2024, 1, 3)].close is None
    ordered = [r.seq for r in cleaning.sort_bars(norm).collect()]
    assert ordered == [1, 2, 3, 0, 4, 5]
    labeled = labels.label_bars(cleaning.clean_bars(norm))
    counts = labels.class_counts(labeled).first()
    assert (counts.rows, counts.class_0, counts.class_1, counts.positive_share) == (4, 2, 2, 0.5)
    matrix = features.generate_features(cleaning.clean_bars(ramp(spark)))
    assert features.select_features(matrix).columns == ["symbol", "date", *features.DEFAULT_SETTINGS.feature_names()]

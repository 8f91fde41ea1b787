"""Properties: no look-ahead, independence, partitioning invariance, idempotence; plan shape."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import math
import os
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barwise.functions.expressions import safe_div
from barwise.operators import cleaning, features
from barwise.sources.tables import normalize_feed, read_feed

NAMES = features.DEFAULT_SETTINGS.feature_names()


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_later_bars_never_change_earlier_features(spark, sf001):
    clean = cleaning.clean_bars(read_feed(spark, sf001))
    cut = clean.agg(F.percentile_approx(F.unix_date("date"), 0.5)).first()[0]
    late = F.unix_date("date") > cut
    changed = clean.withColumns({c: F.when(late, F.col(c) * 3 + 1).otherwise(F.col(c)) for c in ("open", "high", "low", "close", "volume")})
    before = features.feature_matrix_all(clean).where(F.unix_date("date") <= cut).select("symbol", "date", *NAMES)
    after = features.feature_matrix_all(changed).where(F.unix_date("date") <= cut).select("symbol", "date", *NAMES)
    assert before.count() > 0
    assert same(before, after)


def test_symbols_do_not_affect_one_another(spark, sf001):
    norm = read_feed(spark, sf001)
    one = norm.where(F.col("symbol").isNotNull()).select("symbol").first()[0]
    alone = features.generate_features(cleaning.clean_bars(norm.where(F.col("symbol") == one)))
    together = features.generate_features(cleaning.clean_bars(norm)).where(F.col("symbol") == one)
    assert same(alone, together)


def test_row_order_and_partitioning_do_not_matter(spark, odd):
    norm = read_feed(spark, odd)
    base = cleaning.clean_bars(norm)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        shuffled = cleaning.clean_bars(norm.repartition(7).orderBy(F.rand(3)))
        assert same(base, shuffled)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_cleaning_is_idempotent(spark, odd):
    clean = cleaning.clean_bars(read_feed(spark, odd))
    again = cleaning.clean_bars(clean.withColumn("seq", F.lit(0).cast("bigint")))
    assert same(clean, again.select(*clean.columns))


def test_gap_free_series_loses_21_rows(spark):
    # Made-up gap-free series of 40 bars.
    rows = [
        ("G", i, (dt.date(2024, 1, 1) + dt.timedelta(days=i)).isoformat(), 10.0 + i, 11.0 + i, 9.0 + i, 10.0 + i, 100 + i, 10.0 + i)
        for i in range(40)
    ]
    df = spark.createDataFrame(
        rows, "symbol string, seq bigint, date string, open double, high double, low double, close double, volume bigint, adj_close double"
    )
    assert features.generate_features(cleaning.clean_bars(normalize_feed(df))).count() == 40 - 21


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.floats(allow_nan=True, width=32)), st.one_of(st.none(), st.floats(allow_nan=True, width=32))), min_size=1, max_size=20))
def test_safe_div_matches_rule(spark, pairs):
    df = spark.createDataFrame(pairs, "a double, b double").select("a", "b", safe_div("a", "b").alias("q"))
    for a, b, q in df.collect():
        if a is None or b is None or math.isnan(a) or math.isnan(b):
            assert q is None
            continue
        if b == 0:
            expected = None if a == 0 else math.copysign(math.inf, a)
        else:
            try:
                expected = a / b
            except OverflowError:
                expected = math.copysign(math.inf, a) * math.copysign(1, b)
            if math.isnan(expected):
                expected = None
        assert (q is None and expected is None) or q == expected or math.isclose(q, expected, rel_tol=1e-12)


def test_feature_plan_has_one_exchange_over_stored_bars(spark, sf001):
    path = os.path.join(tempfile.mkdtemp(prefix="plan-"), "clean")
    cleaning.clean_bars(read_feed(spark, sf001)).write.parquet(path)
    stored = spark.read.parquet(path)
    plan = plan_of(features.generate_features(stored))
    exchanges = [line for line in plan.splitlines() if "Exchange" in line and "+-" in line]
    assert len(exchanges) == 1, plan
    assert "Sort" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_symbol_filter_reaches_the_scan(spark, sf001):
    path = os.path.join(tempfile.mkdtemp(prefix="plan-"), "clean")
    cleaning.clean_bars(read_feed(spark, sf001)).write.parquet(path)
    stored = spark.read.parquet(path)
    plan = plan_of(features.generate_features(stored).where(F.col("symbol") == "ABC"))
    assert "PushedFilters: [IsNotNull(symbol), EqualTo(symbol,ABC)]" in plan, plan


def test_cleaning_combines_map_side(spark, sf001):
    plan = plan_of(cleaning.clean_bars(read_feed(spark, sf001)))
    assert "partial_max_by" in plan
    exchanges = [line for line in plan.splitlines() if "Exchange" in line and "+-" in line]
    assert len(exchanges) == 2, plan


def test_quality_report_reuses_the_label_partitioning(spark, sf001):
    from barwise.operators import labels, quality

    labeled = labels.label_bars(cleaning.clean_bars(read_feed(spark, sf001)))
    plan = plan_of(quality.quality_report(labeled, dt.date(2027, 1, 1)))
    exchanges = [line for line in plan.splitlines() if "Exchange" in line and "+-" in line]
    assert len(exchanges) == 2, plan


def test_delivery_order_checks_never_window_over_raw_deliveries(spark, sf001):
    from barwise.operators import quality

    norm = read_feed(spark, sf001)
    for df in (cleaning.clean_bars(norm), quality.date_monotonicity(norm), cleaning.forward_fill_report(norm)):
        plan = plan_of(df)
        windows = [line for line in plan.splitlines() if line.startswith("Arguments:") and "windowspecdefinition" in line]
        assert windows, plan
        for w in windows:
            partition_and_order = w.rsplit("], [", 2)[1:]
            assert not any(part.startswith("seq#") or ", seq#" in part for part in partition_and_order), w

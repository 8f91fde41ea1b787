"""Each job against its SQL restatement, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barwise.operators import cleaning, features, labels, quality
from barwise.plans import bars, reports
from compare import assert_same_rows

CASES = [
    ("clean_bars", bars.clean_bars, cleaning.CLEAN_BARS_SQL),
    ("label_bars", bars.label_bars, labels.LABEL_BARS_SQL),
    ("features_without_price_group", bars.features_without_price_group, features.FEATURES_WITHOUT_PRICE_GROUP_SQL),
    ("latest_feature_snapshot", bars.latest_feature_snapshot, features.LATEST_FEATURE_SNAPSHOT_SQL),
    ("warmup_audit", bars.warmup_audit, features.WARMUP_AUDIT_SQL),
    ("row_accounting", bars.row_accounting, features.ROW_ACCOUNTING_SQL),
    ("label_guard", bars.label_guard, labels.LABEL_GUARD_SQL),
    ("normalize_dates", bars.normalize_dates, cleaning.NORMALIZE_DATES_SQL),
    ("forward_fill_report", bars.forward_fill_report, cleaning.FORWARD_FILL_REPORT_SQL),
    ("duplicate_dates", bars.duplicate_dates, cleaning.DUPLICATE_DATES_SQL),
    ("negative_values", bars.negative_values, cleaning.NEGATIVE_VALUES_SQL),
    ("quarantined_rows", bars.quarantined_rows, cleaning.QUARANTINED_ROWS_SQL),
    ("symbol_variants", bars.symbol_variants, cleaning.SYMBOL_VARIANTS_SQL),
    ("load_bars", bars.load_bars, bars.LOAD_BARS_SQL),
    ("dataset_overview", reports.dataset_overview, quality.DATASET_OVERVIEW_SQL),
    ("missing_values", reports.missing_values, quality.MISSING_VALUES_SQL),
    ("date_monotonicity", reports.date_monotonicity, quality.DATE_MONOTONICITY_SQL),
    ("price_ranges", reports.price_ranges, quality.PRICE_RANGES_SQL),
    ("ohlc_integrity", reports.ohlc_integrity, quality.OHLC_INTEGRITY_SQL),
    ("volume_stats", reports.volume_stats, quality.VOLUME_STATS_SQL),
    ("return_stats", reports.return_stats, quality.RETURN_STATS_SQL),
    ("label_distribution", reports.label_distribution, quality.LABEL_DISTRIBUTION_SQL),
    ("class_balance", reports.class_balance, quality.CLASS_BALANCE_SQL),
    ("label_alignment", reports.label_alignment, quality.LABEL_ALIGNMENT_SQL),
    ("freshness", reports.freshness, quality.FRESHNESS_SQL),
    ("head_tail", reports.head_tail, quality.HEAD_TAIL_SQL),
    ("quality_report", reports.quality_report, quality.QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, name, job, sql):
    tables_dir = request.getfixturevalue(which)
    n = assert_same_rows(job(spark, tables_dir), tables_dir, sql)
    assert n > 0


def test_generate_features_matches_sql(spark, sf001):
    n = assert_same_rows(bars.generate_features(spark, sf001), sf001, features.GENERATE_FEATURES_SQL)
    assert n > 0


def test_load_bars_symbols_and_range(spark, sf001):
    some = bars.load_bars(spark, sf001, symbols=[" qvx\t"], start="2025-01-01", end="2025-02-01")
    got = some.select("symbol").distinct().collect()
    assert [r.symbol for r in got] == ["QVX"]
    assert some.where((F.col("date") < dt.date(2025, 1, 1)) | (F.col("date") >= dt.date(2025, 2, 1))).isEmpty()
    with pytest.raises(ValueError, match="no bars"):
        bars.load_bars(spark, sf001, symbols=["NOPE"])

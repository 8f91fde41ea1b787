"""Table-level jobs for feed operations: coverage, deliveries, runs, vendor frames, markets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barwise.operators import coverage, market, quality, sessions
from barwise.operators.cleaning import CLEAN_CTE, FEED_CTE
from barwise.operators.labels import LABELED_CTE
from barwise.plans.common import as_date, clean, default_as_of, feed, labeled
from barwise.sources import storage, vendor
from barwise.sources.tables import read_table


def symbol_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: first and last clean bar, bar count and calendar gaps."""
    return coverage.symbol_coverage(clean(spark, tables_dir))


def stale_symbols(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Listed instruments with no bar in the last seven days, or none at all."""
    day = as_date(as_of) or default_as_of(spark, tables_dir)
    return coverage.stale_symbols(clean(spark, tables_dir), read_table(spark, tables_dir, "instruments"), day)


def revision_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars delivered more than once, with the first and last close."""
    return coverage.revision_audit(feed(spark, tables_dir))


def late_delivery_report(spark: SparkSession, tables_dir: str, lag_days: int = coverage.LATE_DAYS) -> DataFrame:
    """Per bar month: deliveries, late deliveries and the longest delay."""
    return coverage.late_delivery_report(feed(spark, tables_dir), lag_days)


def fetch_run_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch run: what it landed, replays, symbols, late rows, duration, status."""
    return coverage.fetch_run_health(feed(spark, tables_dir), read_table(spark, tables_dir, "fetch_runs"))


def unlisted_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols traded but not in the master, and master symbols without bars."""
    return coverage.unlisted_symbols(clean(spark, tables_dir), read_table(spark, tables_dir, "instruments"))


def intraday_gap_report(
    spark: SparkSession, tables_dir: str, threshold: float = sessions.GAP_THRESHOLD
) -> DataFrame:
    """Per bar: the gap between its open and the previous close, flagged beyond ``threshold``."""
    return sessions.open_gaps(clean(spark, tables_dir), threshold)


def refetch_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date ranges in which a listed instrument should have bars but has none."""
    bars = storage.cut_lineage(clean(spark, tables_dir).select("symbol", "date"))
    return sessions.missing_sessions(bars, read_table(spark, tables_dir, "instruments"))


def daily_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date: advancers, decliners, unchanged, missing and the mean return."""
    return market.daily_breadth(labeled(spark, tables_dir))


def sector_daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sector and date: symbols and equal-weight mean return."""
    return market.sector_daily_returns(labeled(spark, tables_dir), read_table(spark, tables_dir, "instruments"))


def sector_return_dispersion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sector and date: how widely daily returns spread across the sector's symbols."""
    return market.sector_return_dispersion(labeled(spark, tables_dir), read_table(spark, tables_dir, "instruments"))


def label_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly positive share and its change from the month before."""
    return market.label_drift(labeled(spark, tables_dir))


def quality_scorecard_by_exchange(
    spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None
) -> DataFrame:
    """Per exchange: symbols and how many fail the OHLC, freshness and balance checks."""
    day = as_date(as_of) or default_as_of(spark, tables_dir)
    report = quality.quality_report(labeled(spark, tables_dir), day)
    return market.quality_scorecard_by_exchange(report, read_table(spark, tables_dir, "instruments"))


def vendor_frames_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flatten vendor frames into long raw bars, write them, and return the written table."""
    bars = vendor.flatten_frames(read_table(spark, tables_dir, "vendor_frames"))
    target = out_dir or storage.job_dir(spark, "vendor_frames_ingest")
    version = storage.replace_table(spark, {"raw_bars": bars}, target)
    return spark.read.parquet(f"{version}/raw_bars")


def vendor_column_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vendor field name, its standard name, and whether the bar schema keeps it."""
    return vendor.column_names_table(spark, read_table(spark, tables_dir, "vendor_frames"))


def vendor_feed_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor download closes against clean feed closes, per symbol and date."""
    bars = vendor.flatten_frames(read_table(spark, tables_dir, "vendor_frames"))
    return vendor.reconcile(bars, clean(spark, tables_dir))


# --- SQL restatements (DuckDB) ---------------------------------------------

_LAB = f"WITH {FEED_CTE}, {CLEAN_CTE}, {LABELED_CTE}"

QUALITY_SCORECARD_BY_EXCHANGE_SQL = (
    f"WITH qr AS ({quality.QUALITY_REPORT_SQL}), "
    f"m AS (SELECT upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol, min(exchange) AS exchange "
    "FROM instruments GROUP BY 1) "
    "SELECT m.exchange, CAST(count(*) AS BIGINT) AS symbols, CAST(count(*) FILTER (WHERE NOT ohlc_valid) AS BIGINT) AS ohlc_failures, "
    "CAST(count(*) FILTER (WHERE NOT fresh) AS BIGINT) AS stale, CAST(count(*) FILTER (WHERE NOT balanced) AS BIGINT) AS unbalanced, "
    "CAST(count(*) FILTER (WHERE misaligned > 0) AS BIGINT) AS misaligned_symbols "
    "FROM qr LEFT JOIN m ON m.symbol = qr.symbol GROUP BY m.exchange"
)

VENDOR_FEED_RECONCILIATION_SQL = (
    f"WITH {FEED_CTE}, {CLEAN_CTE}, vendor_bars AS ({vendor.VENDOR_FRAMES_INGEST_SQL}), "
    f"{vendor.VENDOR_FEED_RECONCILIATION_SQL_TAIL}"
)

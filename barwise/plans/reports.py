"""Table-level quality checks over the labeled bars, one row per symbol.

Jobs that depend on the run day take ``as_of``; without it they use the day
after the latest delivered bar, so reruns give the same answer.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barwise.operators import quality
from barwise.plans.common import as_date, default_as_of, feed, labeled


def dataset_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: labeled rows, first and last date, calendar-day span, columns."""
    return quality.dataset_overview(labeled(spark, tables_dir))


def missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and labeled column with missing values: how many."""
    return quality.missing_values(labeled(spark, tables_dir))


def date_monotonicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: dates that go backwards in delivery order."""
    return quality.date_monotonicity(feed(spark, tables_dir))


def price_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and price column: minimum and maximum."""
    return quality.price_ranges(labeled(spark, tables_dir))


def ohlc_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: bars whose high or low contradicts the other prices."""
    return quality.ohlc_integrity(labeled(spark, tables_dir))


def volume_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: volume minimum, maximum, mean and zero-volume days."""
    return quality.volume_stats(labeled(spark, tables_dir))


def return_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: daily-return mean, sample deviation, minimum and maximum."""
    return quality.return_stats(labeled(spark, tables_dir))


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and target class: count and share."""
    return quality.label_distribution(labeled(spark, tables_dir))


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: positive share and whether it is balanced."""
    return quality.class_balance(labeled(spark, tables_dir))


def label_alignment(
    spark: SparkSession,
    tables_dir: str,
    positions: Sequence[int] | None = quality.DEFAULT_POSITIONS,
) -> DataFrame:
    """Per symbol: recomputed next returns that disagree with the stored label."""
    return quality.label_alignment(labeled(spark, tables_dir), positions)


def freshness(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Per symbol: age of the latest labeled bar on the run day."""
    day = as_date(as_of) or default_as_of(spark, tables_dir)
    return quality.freshness(labeled(spark, tables_dir), day)


def head_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first three and last three labeled rows of each symbol."""
    return quality.head_tail(labeled(spark, tables_dir))


def quality_report(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """One row per symbol with the overview and every quality check."""
    day = as_date(as_of) or default_as_of(spark, tables_dir)
    return quality.quality_report(labeled(spark, tables_dir), day)

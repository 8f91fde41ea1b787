"""Shared pieces of the table-level jobs: reading the feed once, the run day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators.cleaning import clean_bars
from barwise.operators.labels import label_bars
from barwise.sources.tables import read_feed, usable_rows


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The normalized bar feed."""
    return read_feed(spark, tables_dir)


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean bars of the feed: one per symbol and date."""
    return clean_bars(feed(spark, tables_dir))


def labeled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labeled bars of the feed (each symbol's last bar dropped)."""
    return label_bars(clean(spark, tables_dir))


def latest_bar_date(norm: DataFrame) -> dt.date | None:
    """Latest valid bar date in the feed (one distributed aggregate)."""
    return usable_rows(norm).agg(F.max("date")).first()[0]


def default_as_of(spark: SparkSession, tables_dir: str) -> dt.date:
    """The run day used when none is given: the day after the latest delivered bar.

    Deriving it from the data keeps reruns reproducible, unlike the wall clock.
    """
    latest = latest_bar_date(feed(spark, tables_dir))
    if latest is None:
        raise ValueError("the bar feed has no usable rows")
    return latest + dt.timedelta(days=1)


def as_date(value: dt.date | str | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)

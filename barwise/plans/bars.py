"""Table-level jobs for cleaning, labeling and features.

Each job takes a Spark session and the folder holding the landed tables
(``<tables_dir>/<name>.parquet``) and returns a DataFrame; jobs that publish
tables also write them (see ``sources.storage``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import cleaning, features, labels
from barwise.operators.cleaning import FEED_CTE
from barwise.operators.features import DEFAULT_SETTINGS, FeatureSettings
from barwise.operators.labels import keep_labeled
from barwise.plans.common import as_date, clean, default_as_of, feed
from barwise.sources import csv_io, storage
from barwise.sources.tables import normalize_feed, read_table


def clean_bars(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One bar per symbol and date: dates parsed, gaps filled forward, last delivery kept.

    What cleaning found is written beside the bars, in the same committed
    version of ``out_dir``: missing cells per column before filling, rows that
    share a date, and negative values. Bars and reports come from one pass over the
    feed, which sums up every day of a symbol.
    """
    days = storage.cut_lineage(cleaning.day_summary(feed(spark, tables_dir)))
    target = out_dir or storage.job_dir(spark, "clean_bars")
    token, version = storage.begin_version(target)
    storage.write_parquet(cleaning.fill_forward(days), f"{version}/clean", ["symbol", "date"])
    bars = spark.read.parquet(f"{version}/clean")
    storage.write_parquet(cleaning.missing_cells(days), f"{version}/missing_cells")
    storage.write_parquet(cleaning.repeated_dates(days), f"{version}/duplicate_dates")
    storage.write_parquet(cleaning.negative_values(bars), f"{version}/negative_values")
    storage.commit_version(spark, target, token)
    return bars


def label_bars(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean bars with daily return, next-bar return and direction target; last bar dropped.

    Written beside them: per symbol, whether labeling left any row
    (``label_report``), and class counts with the positive share.
    """
    target = out_dir or storage.job_dir(spark, "label_bars")
    token, version = storage.begin_version(target)
    bars = storage.cut_lineage(clean(spark, tables_dir))
    storage.write_parquet(labels.label_bars(bars), f"{version}/labeled", ["symbol", "date"])
    labeled_bars = spark.read.parquet(f"{version}/labeled")
    storage.write_parquet(labels.label_guard(bars), f"{version}/label_report")
    storage.write_parquet(labels.class_counts(labeled_bars), f"{version}/class_counts")
    storage.commit_version(spark, target, token)
    return labeled_bars


def generate_features(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    fmt: str = "parquet",
) -> DataFrame:
    """Write the model-ready feature matrix and its audits; return the matrix as written.

    The matrix is written as Parquet or, with ``fmt="csv"``, as headed CSV
    (read back by header name with its types); audits are Parquet.

    The windows run once and write every row once: labeled bars with all features
    go to the matrix or, where a value is missing, to ``incomplete_rows`` beside it.
    The warm-up audit and the row accounting read both. In a Parquet matrix,
    ``position`` is the row's number among its symbol's labeled bars. Everything,
    including the ordered feature names, is committed together as one
    version of ``out_dir`` (a new folder under the shared folder by default).
    """
    cleaned = clean(spark, tables_dir)
    target = out_dir or storage.job_dir(spark, "generate_features")
    token, version = storage.begin_version(target)
    rows = features.with_position(keep_labeled(features.feature_matrix_all(cleaned, settings)))
    lacking = F.when(features.is_complete(rows), 0).otherwise(1)
    written = f"{version}/labeled_with_features"
    storage.write_parquet(rows.withColumn("lacking", lacking), written, ["lacking", "symbol", "date"], ["lacking"])
    full = spark.read.schema(rows.schema).parquet(written).select(rows.columns)
    names = spark.createDataFrame(
        [(i + 1, n) for i, n in enumerate(settings.feature_names())], "position int, feature string"
    )
    storage.write_parquet(features.warmup_audit_of(full, settings), f"{version}/warmup_audit")
    storage.write_parquet(features.row_accounting_of(full, settings), f"{version}/row_accounting")
    storage.write_parquet(names, f"{version}/feature_names")
    complete = "complete_rows" if fmt == "csv" else "features"
    for part, name in ((0, complete), (1, "incomplete_rows")):
        if storage.path_exists(spark, f"{written}/lacking={part}"):
            storage.replace_folder(spark, f"{written}/lacking={part}", f"{version}/{name}")
        else:
            storage.write_parquet(rows.limit(0), f"{version}/{name}")
    storage.remove_path(spark, written)
    matrix = spark.read.schema(rows.schema).parquet(f"{version}/{complete}").drop(features.POSITION)
    if fmt == "csv":
        csv_io.write_bars_csv(matrix, f"{version}/features", ["symbol", "date"])
    storage.commit_version(spark, target, token)
    if fmt == "csv":
        types = {**csv_io.LABELED_TYPES, **{n: "double" for n in settings.feature_names()}}
        return csv_io.read_bars_csv(spark, f"{version}/features", types)
    return matrix


def features_without_price_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 return, average, volatility and volume features, price features off."""
    return features.generate_features(
        clean(spark, tables_dir), FeatureSettings(price_features=False)
    )


def latest_feature_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's most recent bar with all 22 features, ready to score."""
    return features.latest_feature_snapshot(clean(spark, tables_dir))


def warmup_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and feature: leading missing rows against the expected warm-up."""
    return features.warmup_audit(clean(spark, tables_dir))


def row_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and in total: labeled rows in, complete rows out, rows dropped."""
    return features.row_accounting(clean(spark, tables_dir))


def label_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: did labeling leave rows and no missing target? Fails if no symbol passes."""
    report = labels.label_guard(clean(spark, tables_dir))
    if report.where("passed").isEmpty():
        raise ValueError("labeling left no usable rows for any symbol")
    return report


def normalize_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered row's date text, the calendar date it names, and whether it is valid."""
    return cleaning.normalize_dates_report(feed(spark, tables_dir))


def forward_fill_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and value column: missing cells, cells filling fills, cells left missing."""
    return cleaning.forward_fill_report(feed(spark, tables_dir))


def duplicate_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: rows that share a date with another delivery, and such dates."""
    return cleaning.duplicate_dates(feed(spark, tables_dir))


def negative_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and OHLCV column of the clean bars: negative values."""
    return cleaning.negative_values(clean(spark, tables_dir))


def quarantined_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered rows that cleaning cannot use, with the reason."""
    return cleaning.quarantined_rows(feed(spark, tables_dir))


def symbol_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored spellings of each symbol, with row counts."""
    return cleaning.symbol_variants(feed(spark, tables_dir))


def load_bars(
    spark: SparkSession,
    tables_dir: str,
    symbols: Sequence[str] | None = None,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Delivered bars of chosen symbols in ``[start, end)``, repeated rows included.

    An absent ``start`` is ``as_of`` - 730 days and an absent ``end`` is
    ``as_of``, each on its own; ``as_of`` defaults to the day after the
    latest delivered bar. ``symbols``
    match after trimming and upper-casing; ``None`` selects every symbol.
    Fails when no row matches.
    """
    as_of = as_date(as_of) or default_as_of(spark, tables_dir)
    start = as_date(start) or as_of - dt.timedelta(days=730)
    end = as_date(end) or as_of
    norm = normalize_feed(read_table(spark, tables_dir, "bar_feed"))
    cond = F.col("symbol").isNotNull() & (F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end))
    if symbols is not None:
        wanted = [s.strip().upper() for s in symbols if s is not None and s.strip()]
        cond = cond & F.col("symbol").isin(*wanted)
    out = norm.where(cond).select(
        "symbol", "seq", "date", "open", "high", "low", "close", "volume", "adj_close"
    )
    if out.isEmpty():
        raise ValueError(f"no bars for {symbols} in [{start}, {end})")
    return out


# --- SQL restatement (DuckDB) ----------------------------------------------

LOAD_BARS_SQL = (
    f"WITH {FEED_CTE}, usable AS (SELECT * FROM feed WHERE symbol IS NOT NULL AND date IS NOT NULL), "
    "a AS (SELECT max(date) + 1 AS as_of FROM usable) "
    "SELECT symbol, seq, date, open, high, low, close, volume, adj_close FROM usable, a "
    "WHERE date >= a.as_of - 730 AND date < a.as_of"
)

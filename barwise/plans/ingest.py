"""Batch ingest jobs that publish the clean and labeled bar tables.

Published tables are written as one committed version (see
``sources.storage``): a job stopped midway leaves the previous version in
place, and a rerun writes a complete new one. Each written table is read
back for the next step, which cuts the lineage so later steps read the
small clean table instead of recomputing it from the raw feed.

Exported tables lie in fixed folders, ``clean`` and ``labeled``, for readers that
know no versions; an export replaces what the folders held.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import cleaning, labels, merging
from barwise.operators.cleaning import CLEAN_CTE, FEED_CTE
from barwise.operators.labels import LABELED_CTE
from barwise.plans.common import as_date, default_as_of, feed
from barwise.sources import csv_io, storage, vendor
from barwise.sources.tables import CLEAN_COLUMNS, read_table, usable_rows

HISTORY_DAYS = 730
SORT_KEYS = ["symbol", "date"]


CLEAN_TYPES = {c: t for c, t in csv_io.LABELED_TYPES.items() if c in CLEAN_COLUMNS}
FORMATS = ("parquet", "csv")


def write_bars(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a bar table sorted within files by (symbol, date), as Parquet or headed CSV."""
    if fmt == "csv":
        csv_io.write_bars_csv(df, path, SORT_KEYS)
    elif fmt == "parquet":
        storage.write_parquet(df, path, SORT_KEYS)
    else:
        raise ValueError(f"format must be one of {FORMATS}")


def read_bars(spark: SparkSession, path: str, fmt: str = "parquet", labeled: bool = False) -> DataFrame:
    """Read back a bar table written by ``write_bars``, with its types."""
    if fmt == "csv":
        return csv_io.read_bars_csv(spark, path, csv_io.LABELED_TYPES if labeled else CLEAN_TYPES)
    return spark.read.parquet(path)


def _write_tables(spark: SparkSession, clean: DataFrame, folder: str, fmt: str = "parquet") -> DataFrame:
    """Write clean bars and their labels to new folders; return the labeled rows with the last bars."""
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}")
    write_bars(clean, f"{folder}/clean", fmt)
    with_labels = labels.add_labels(read_bars(spark, f"{folder}/clean", fmt))
    write_bars(labels.keep_labeled(with_labels), f"{folder}/labeled", fmt)
    return with_labels


def write_bar_tables(spark: SparkSession, norm: DataFrame, out_dir: str, fmt: str = "parquet") -> None:
    """Clean and label normalized deliveries, and write both tables (see ``replace_bar_tables``)."""
    replace_bar_tables(spark, cleaning.clean_bars(norm), out_dir, fmt)


def replace_bar_tables(spark: SparkSession, clean: DataFrame, out_dir: str, fmt: str = "parquet") -> None:
    """Write clean bars and their labels as ``clean`` and ``labeled``, replacing these folders of ``out_dir``.

    Both are complete before either is replaced, so a failed run changes nothing.
    """
    staged = f"{out_dir.rstrip('/')}/_staged-{storage.new_token()}"
    _write_tables(spark, clean, staged, fmt)
    for name in ("clean", "labeled"):
        storage.replace_folder(spark, f"{staged}/{name}", f"{out_dir.rstrip('/')}/{name}")
    storage.remove_path(spark, staged)


def _publish_bars(spark: SparkSession, norm: DataFrame, target: str, extra: dict[str, DataFrame]) -> str:
    """Clean, label and write both tables plus ``extra`` as one version; return its folder."""
    token, version = storage.begin_version(target)
    for name, df in extra.items():
        storage.write_parquet(df, f"{version}/{name}")
    with_labels = _write_tables(spark, cleaning.clean_bars(norm), version)
    report = with_labels.groupBy("symbol").agg(
        F.count("*").alias("rows_before"), F.count_if(labels.HAS_NEXT).alias("rows_after")
    )
    storage.write_parquet(report, f"{version}/label_report")
    storage.commit_version(spark, target, token)
    return version


def daily_ingest(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date | str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Load the trailing 730 days before ``as_of``, clean, label, and publish both tables.

    Rows are kept when their parsed date lies in [as_of - 730 days, as_of),
    so filling and returns start inside the window. Deliveries without a
    symbol or a parseable date are written to a quarantine table. Fails, and
    writes nothing, when the window holds no usable row. Returns the labeled
    table as written.
    """
    day = as_date(as_of) or default_as_of(spark, tables_dir)
    start = day - dt.timedelta(days=HISTORY_DAYS)
    norm = feed(spark, tables_dir)
    window = usable_rows(norm).where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(day)))
    if window.isEmpty():
        raise ValueError(f"no bars in [{start}, {day})")
    quarantine = cleaning.quarantined_rows(norm)
    target = out_dir or storage.job_dir(spark, "daily_ingest")
    version = _publish_bars(spark, window, target, {"quarantine": quarantine})
    return spark.read.parquet(f"{version}/labeled")


def bar_table_export(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Write the clean and labeled tables of the whole feed to folders; report rows and symbols of each.

    They are ``<out_dir>/clean`` and ``<out_dir>/labeled``; earlier content of these
    folders is replaced. ``fmt`` is ``parquet`` or ``csv`` (headed, empty fields for
    missing values).
    """
    target = out_dir or storage.job_dir(spark, "bar_table_export")
    write_bar_tables(spark, feed(spark, tables_dir), target, fmt)
    parts = [
        read_bars(spark, f"{target}/{name}", fmt, labeled=name == "labeled")
        .agg(F.count("*").alias("rows"), F.count_distinct("symbol").alias("symbols"))
        .select(F.lit(label).alias("table_name"), "rows", "symbols")
        for name, label in (("clean", "clean"), ("labeled", "labeled"))
    ]
    return parts[0].unionByName(parts[1])


def vendor_csv_backfill(
    spark: SparkSession, csv_path: str, out_dir: str | None = None, symbol: str | None = None
) -> DataFrame:
    """Load raw vendor CSV files, whose headers may differ, into the clean and labeled bar tables.

    Lines count as delivered in the order of file names and line numbers (see
    ``sources.csv_io.read_raw_bars_csv``). The folders ``clean`` and ``labeled`` of
    ``out_dir`` are replaced. Fails, and changes neither, when a file lacks a required
    field. Returns the labeled table as written.
    """
    target = out_dir or storage.job_dir(spark, "vendor_csv_backfill")
    write_bar_tables(spark, csv_io.read_raw_bars_csv(spark, csv_path, symbol), target)
    return spark.read.parquet(f"{target}/labeled")


def merge_vendor_downloads(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add refetched vendor downloads to the bar history, and label all bars anew.

    Downloads give the bars that the feed lacks and the cells that deliveries left
    empty (see ``operators.merging``). The folders ``clean`` and ``labeled`` of
    ``out_dir`` are replaced. Returns the labeled table as written.
    """
    target = out_dir or storage.job_dir(spark, "merge_vendor_downloads")
    downloads = vendor.flatten_frames(read_table(spark, tables_dir, "vendor_frames"), with_place=True)
    replace_bar_tables(spark, merging.merge_downloads(feed(spark, tables_dir), downloads), target)
    rows = spark.read.parquet(f"{target}/labeled")
    return rows.select(*[c for c in rows.columns if c != "vendor_cells"], "vendor_cells")


# --- SQL restatement (DuckDB) ----------------------------------------------

_USABLE = "usable AS (SELECT * FROM feed WHERE symbol IS NOT NULL AND date IS NOT NULL)"
_WINDOWED_CLEAN = CLEAN_CTE.replace(
    _USABLE,
    "all_usable AS (SELECT * FROM feed WHERE symbol IS NOT NULL AND date IS NOT NULL), "
    "usable AS (SELECT * FROM all_usable WHERE "
    f"date >= (SELECT max(date) + 1 FROM all_usable) - {HISTORY_DAYS} "
    "AND date < (SELECT max(date) + 1 FROM all_usable))",
)
DAILY_INGEST_SQL = f"WITH {FEED_CTE}, {_WINDOWED_CLEAN}, {LABELED_CTE} SELECT * FROM labeled"

BAR_TABLE_EXPORT_SQL = (
    f"WITH {FEED_CTE}, {CLEAN_CTE}, {LABELED_CTE} "
    "SELECT 'clean' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT symbol) AS BIGINT) AS symbols "
    "FROM clean UNION ALL SELECT 'labeled', CAST(count(*) AS BIGINT), CAST(count(DISTINCT symbol) AS BIGINT) FROM labeled"
)

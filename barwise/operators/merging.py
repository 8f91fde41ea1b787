"""Merging refetched vendor downloads into the bar history.

A download can add bars that the feed lacks and repair cells that a delivery
left empty. It never replaces a delivered value, and its values are never
carried to other dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions import sql_text as q
from barwise.functions.expressions import series_window
from barwise.operators.cleaning import CLEAN_CTE, FEED_CTE
from barwise.operators.labels import LABELED_CTE
from barwise.sources.tables import usable_rows, value_columns


def merge_downloads(norm: DataFrame, downloads: DataFrame) -> DataFrame:
    """Clean bars of feed and downloads together, with ``vendor_cells``, the values a download provided.

    ``norm`` holds the normalized deliveries. ``downloads`` holds flattened
    vendor frames with each quote's ``place``; per symbol and date the newest
    frame's last quote with a close counts. Each value is the first present one
    of: the latest delivery's, the download's, the feed's own filled forward.
    """
    values, keys = value_columns(norm), ["symbol", "date"]
    delivered = (
        usable_rows(norm)
        .groupBy(*keys)
        .agg(
            *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("seq"))).alias(c) for c in values],
            F.max_by(F.struct(*values), "seq").alias("_kept"),
        )
    )
    newest = (
        usable_rows(downloads)
        .where(F.col("close").isNotNull())
        .groupBy(*keys)
        .agg(F.max_by(F.struct(*values), F.struct("seq", "place")).alias("_vendor"))
    )
    upto = series_window().rowsBetween(Window.unboundedPreceding, 0)
    in_feed = F.col("_kept").isNotNull()
    filled = delivered.join(newest, keys, "full").select(
        *keys, "_kept", "_vendor", *[F.when(in_feed, F.last(c, ignorenulls=True).over(upto)).alias(c) for c in values]
    )
    repaired = [(F.col("_kept")[c].isNull() & F.col("_vendor")[c].isNotNull()).cast("int") for c in values]
    return filled.select(
        *keys,
        *[F.coalesce(F.col("_kept")[c], F.col("_vendor")[c], F.col(c)).alias(c) for c in values],
        sum(repaired, F.lit(0)).alias("vendor_cells"),
    )


# --- SQL restatement (DuckDB) ----------------------------------------------

_VALUES = ["open", "high", "low", "close", "volume", "adj_close"]
_ADJ_CLOSE = "qt['Adj Close']"
MERGE_VENDOR_DOWNLOADS_SQL = (
    f"WITH {FEED_CTE}, {CLEAN_CTE.replace('clean AS', 'feed_clean AS')}, "
    "kept AS (SELECT * FROM feed WHERE symbol IS NOT NULL AND date IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY seq DESC) = 1), "
    "quotes AS (SELECT frame_id, Date, unnest(quotes) AS qt, generate_subscripts(quotes, 1) AS place FROM vendor_frames), "
    f"raw AS (SELECT {q.sql_symbol('qt.Ticker')} AS symbol, {q.sql_bar_date('Date')} AS date, frame_id, place, "
    f"{q.sql_nan_null('qt.Open')} AS open, {q.sql_nan_null('qt.High')} AS high, {q.sql_nan_null('qt.Low')} AS low, "
    f"{q.sql_nan_null('qt.Close')} AS close, {q.sql_nan_null('qt.Volume')} AS volume, "
    f"{q.sql_nan_null(_ADJ_CLOSE)} AS adj_close FROM quotes), "
    "vendor AS (SELECT * FROM raw WHERE symbol IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY frame_id DESC, place DESC) = 1), "
    "merged AS (SELECT coalesce(c.symbol, v.symbol) AS symbol, coalesce(c.date, v.date) AS date, "
    + ", ".join(f"coalesce(k.{c}, v.{c}, c.{c}) AS {c}" for c in _VALUES)
    + ", CAST("
    + " + ".join(f"CAST(k.{c} IS NULL AND v.{c} IS NOT NULL AS INTEGER)" for c in _VALUES)
    + " AS INTEGER) AS vendor_cells FROM feed_clean c LEFT JOIN kept k ON k.symbol = c.symbol AND k.date = c.date "
    "FULL JOIN vendor v ON v.symbol = c.symbol AND v.date = c.date), "
    f"clean AS (SELECT * EXCLUDE (vendor_cells) FROM merged), {LABELED_CTE} "
    "SELECT l.*, m.vendor_cells FROM labeled l JOIN merged m ON m.symbol = l.symbol AND m.date = l.date"
)

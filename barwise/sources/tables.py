"""Reading the landed tables and the bar feed.

Every table lives as ``<tables_dir>/<name>.parquet``. The bar feed is read
as delivered and then normalized once (``normalize_feed``) so that all
jobs see the same symbol, date and missing-value rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.expressions import nan_to_null, normalize_symbol, parse_bar_date

# Value columns of a bar, in table order.
PRICE_COLUMNS = ["open", "high", "low", "close"]
BAR_VALUE_COLUMNS = ["open", "high", "low", "close", "volume", "adj_close"]
# Columns of the clean bar table.
CLEAN_COLUMNS = ["symbol", "date", *BAR_VALUE_COLUMNS]
# Columns that labeling adds.
LABEL_COLUMNS = ["daily_return", "next_day_return", "target"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def value_columns(df: DataFrame) -> list[str]:
    """The bar value columns present in ``df``, in table order."""
    return [c for c in BAR_VALUE_COLUMNS if c in df.columns]


def normalize_feed(feed: DataFrame) -> DataFrame:
    """Delivered rows with the shared normalization applied.

    ``symbol`` is trimmed and upper-cased (NULL when blank), ``date`` is the
    parsed bar date (NULL when the text is not a date), prices and volume are
    doubles with NaN as NULL. The stored texts stay in ``raw_symbol`` and
    ``raw_date``; delivery columns (``seq``, ``run_id``, ``received_at``)
    are carried when present. No row is removed.
    """
    carried = [c for c in ("seq", "run_id", "received_at") if c in feed.columns]
    return feed.select(
        normalize_symbol("symbol").alias("symbol"),
        *carried,
        parse_bar_date("date").alias("date"),
        *[nan_to_null(c).alias(c) for c in value_columns(feed)],
        F.col("symbol").alias("raw_symbol"),
        F.col("date").cast("string").alias("raw_date"),
    )


def usable_rows(norm: DataFrame) -> DataFrame:
    """Rows that cleaning can use: a symbol and a valid bar date."""
    return norm.where(F.col("symbol").isNotNull() & F.col("date").isNotNull())


def distinct_deliveries(norm: DataFrame) -> DataFrame:
    """One row per delivery: exact replays share ``seq`` and collapse to one.

    Implemented as an aggregate so that replays are combined map-side before
    the shuffle, however many copies one delivery has.
    """
    others = [c for c in norm.columns if c != "seq"]
    return norm.groupBy("seq").agg(*[F.first(c).alias(c) for c in others]).select(*norm.columns)


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The normalized bar feed of a tables folder."""
    return normalize_feed(read_table(spark, tables_dir, "bar_feed"))

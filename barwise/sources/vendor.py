"""Wide vendor download frames to long raw bars.

A vendor frame row holds one date and an array with one quote per requested
ticker, with vendor field names (capitals, spaces). Flattening turns each
(frame row, quote) into a raw bar with standardized names: lower case, each
space replaced by ``_``. Only the bar fields are kept; dividends and splits
are dropped. Flattening explodes each row where it is read, with no
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.functions import sql_text as q
from barwise.functions.expressions import nan_to_null, normalize_symbol, null_double, parse_bar_date

# Standardized bar fields a vendor frame must provide, then the optional one.
REQUIRED_FIELDS = ["date", "open", "high", "low", "close", "volume"]
KEPT_FIELDS = [*REQUIRED_FIELDS, "adj_close"]
QUOTES = "quotes"
TICKER = "Ticker"


def standard_name(vendor_name: str) -> str:
    """Vendor field name to bar column name: lower case, each space becomes ``_``."""
    return vendor_name.lower().replace(" ", "_")


def standardize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its standard name (lower case, spaces to ``_``)."""
    return df.toDF(*[standard_name(c) for c in df.columns])


def conform_schema(df: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """A flat vendor frame as raw bars: the required columns in order, ``adj_close`` if present.

    Column names are standardized first. Fails when a required column is
    missing. Other columns are dropped unless named in ``carried``. Dates are
    parsed to the written calendar date; prices and volume become doubles
    with NaN as NULL.
    """
    std = standardize_columns(df)
    missing = [c for c in REQUIRED_FIELDS if c not in std.columns]
    if missing:
        raise ValueError(f"bars lack required columns: {', '.join(missing)}")
    values = [c for c in KEPT_FIELDS if c in std.columns and c != "date"]
    return std.select(
        *[F.col(c) for c in carried],
        parse_bar_date("date").alias("date"),
        *[nan_to_null(c).alias(c) for c in values],
    )


def quote_fields(frames: DataFrame) -> list[str]:
    quotes = frames.schema[QUOTES].dataType
    if not isinstance(quotes, T.ArrayType) or not isinstance(quotes.elementType, T.StructType):
        raise ValueError("vendor frames need an array of quote structs")
    return [f.name for f in quotes.elementType.fields]


def column_names(frames: DataFrame) -> list[tuple[int, str, str, bool, bool]]:
    """(position, vendor name, standard name, kept, required) per column and quote field."""
    names = [f.name for f in frames.schema.fields]
    if QUOTES in names:
        names += quote_fields(frames)
    out = []
    for i, name in enumerate(names, start=1):
        std = standard_name(name)
        out.append((i, name, std, std in KEPT_FIELDS, std in REQUIRED_FIELDS))
    return out


def column_names_table(spark: SparkSession, frames: DataFrame) -> DataFrame:
    """The vendor-to-standard name mapping of a frames table, as a table."""
    return spark.createDataFrame(
        column_names(frames),
        "position int, vendor_name string, standard_name string, kept boolean, required boolean",
    )


def flatten_frames(frames: DataFrame, require_rows: bool = True, with_place: bool = False) -> DataFrame:
    """One raw bar per (frame row, quote), with standardized names and the bar schema.

    ``with_place`` adds ``place``, the quote's position in its frame.
    Fails when a required field is missing from the schema, and (unless
    ``require_rows`` is false, as for a stream) when there are no rows.
    """
    by_std = {standard_name(f): f for f in quote_fields(frames)}
    top = {standard_name(c): c for c in frames.columns if c != QUOTES}
    missing = [f for f in REQUIRED_FIELDS if f not in by_std and f not in top]
    if missing:
        raise ValueError(f"vendor frames lack required fields: {', '.join(missing)}")
    quote = F.col("_q")
    exploded = frames.select(
        F.col("frame_id").alias("seq"),
        "run_id",
        F.col(top.get("date", "Date")).alias("_date"),
        F.posexplode(QUOTES).alias("place", "_q"),
    )
    values = [
        nan_to_null(quote[by_std[c]]).alias(c) if c in by_std else null_double().alias(c)
        for c in ["open", "high", "low", "close", "volume", "adj_close"]
    ]
    out = exploded.select(
        normalize_symbol(quote[TICKER]).alias("symbol"),
        F.col("seq").cast("bigint").alias("seq"),
        F.col("run_id").cast("bigint").alias("run_id"),
        parse_bar_date("_date").alias("date"),
        *values,
        *(["place"] if with_place else []),
    )
    if require_rows and out.isEmpty():
        raise ValueError("vendor frames have no rows")
    return out


def latest_vendor_closes(bars: DataFrame) -> DataFrame:
    """Per (symbol, date): the close of the latest frame (highest ``seq``) that has one."""
    return (
        bars.where(F.col("close").isNotNull())
        .groupBy("symbol", "date")
        .agg(F.max_by("close", "seq").alias("vendor_close"))
    )


def reconcile(vendor_bars: DataFrame, clean: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Vendor closes against clean feed closes for the same symbol and date."""
    vendor = latest_vendor_closes(vendor_bars)
    feed = clean.select("symbol", "date", F.col("close").alias("feed_close"), F.lit(True).alias("_in_feed"))
    diff = F.abs(F.col("feed_close") - F.col("vendor_close"))
    status = (
        F.when(F.col("_in_feed").isNull(), F.lit("missing_in_feed"))
        .when(diff <= F.lit(rel_tol) * F.abs(F.col("vendor_close")), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return vendor.join(feed, ["symbol", "date"], "left").select(
        "symbol", "date", "vendor_close", "feed_close", status.alias("status")
    )


# --- SQL restatements (DuckDB) ---------------------------------------------

_ADJ_CLOSE = "qt['Adj Close']"
VENDOR_FRAMES_INGEST_SQL = (
    "WITH x AS (SELECT frame_id, run_id, Date, unnest(quotes) AS qt FROM vendor_frames) "
    f"SELECT {q.sql_symbol('qt.Ticker')} AS symbol, CAST(frame_id AS BIGINT) AS seq, "
    f"CAST(run_id AS BIGINT) AS run_id, {q.sql_bar_date('Date')} AS date, "
    f"{q.sql_nan_null('qt.Open')} AS open, {q.sql_nan_null('qt.High')} AS high, "
    f"{q.sql_nan_null('qt.Low')} AS low, {q.sql_nan_null('qt.Close')} AS close, "
    f"{q.sql_nan_null('qt.Volume')} AS volume, {q.sql_nan_null(_ADJ_CLOSE)} AS adj_close "
    "FROM x"
)

VENDOR_FEED_RECONCILIATION_SQL_TAIL = (
    "v AS (SELECT symbol, date, arg_max(close, seq) AS vendor_close FROM vendor_bars "
    "WHERE close IS NOT NULL GROUP BY symbol, date) "
    "SELECT v.symbol, v.date, v.vendor_close, c.close AS feed_close, "
    "CASE WHEN c.symbol IS NULL THEN 'missing_in_feed' "
    "WHEN abs(c.close - v.vendor_close) <= 1e-9 * abs(v.vendor_close) THEN 'match' ELSE 'mismatch' END AS status "
    "FROM v LEFT JOIN clean c ON c.symbol = v.symbol AND c.date = v.date"
)

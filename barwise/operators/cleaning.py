"""Cleaning delivered bars into one bar per symbol and date, and its reports.

Rules (applied per symbol):

1. Rows without a symbol or a valid bar date are set aside.
2. In (date, seq) order, each missing value takes the latest earlier
   non-missing value of its column, with no gap limit.
3. Then, per (symbol, date), only the delivery with the highest ``seq`` is
   kept, so it may carry values filled from a discarded twin.

Plan. Filling before deduplication is equivalent to: per (symbol, date) take
each column's non-missing value of the highest ``seq``, then fill forward
across dates. The first step is an aggregate, so re-deliveries and replays
(which can dominate the feed for one ticker) are combined map-side before
any shuffle; only the per-day result, at most one row per trading day per
symbol, reaches the per-symbol window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions import sql_text as q
from barwise.functions.expressions import series_window, trim_space
from barwise.sources.tables import CLEAN_COLUMNS, distinct_deliveries, usable_rows, value_columns

CHECKED_NEGATIVE_COLUMNS = ["open", "high", "low", "close", "volume"]


def per_day_last_values(norm: DataFrame, key: str = "symbol", order: str = "date") -> DataFrame:
    """Per (key, date): each column's latest non-missing value by ``seq``."""
    values = value_columns(norm)
    latest = [
        F.max_by(c, F.when(F.col(c).isNotNull(), F.col("seq"))).alias(c) for c in values
    ]
    return usable_rows(norm).groupBy(key, order).agg(*latest)


def per_day_values_at(norm: DataFrame, times: Sequence[dt.datetime], key: str = "symbol", order: str = "date") -> DataFrame:
    """``per_day_last_values``, and what each day's values were at each of ``times``.

    ``known_<i>`` says whether anything of the day had been delivered at the i-th time.
    ``then_<i>`` holds the values of that time where they differ from today's, else it is null;
    few do, so many times take little more room than one.
    """
    values = value_columns(norm)

    def latest(delivered: Column) -> list[Column]:
        return [F.max_by(c, F.when(delivered & F.col(c).isNotNull(), F.col("seq"))) for c in values]

    aggs = [x.alias(c) for c, x in zip(values, latest(F.lit(True)))]
    for i, time in enumerate(times):
        delivered = F.col("received_at") <= F.lit(time)
        aggs += [(F.count_if(delivered) > 0).alias(f"known_{i}")]
        aggs += [x.alias(f"{c}__{i}") for c, x in zip(values, latest(delivered))]
    per_day = usable_rows(norm).groupBy(key, order).agg(*aggs)
    today = F.struct(*values)
    versions = []
    for i in range(len(times)):
        then = F.struct(*(F.col(f"{c}__{i}").alias(c) for c in values))
        versions += [F.col(f"known_{i}"), F.when(F.col(f"known_{i}") & ~then.eqNullSafe(today), then).alias(f"then_{i}")]
    return per_day.select(key, order, *values, *versions)


def fill_forward(
    per_day: DataFrame, key: str | list[str] = "symbol", order: str = "date", carried: Sequence[str] = ()
) -> DataFrame:
    """Each missing value takes the latest earlier value of its column, per symbol; ``carried`` columns stay as they are."""
    keys = [key] if isinstance(key, str) else key
    values = value_columns(per_day)
    upto = series_window(key, order).rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select(
        *keys, order, *[F.last(c, ignorenulls=True).over(upto).alias(c) for c in values], *carried
    )


def clean_bars(norm: DataFrame, key: str = "symbol", order: str = "date") -> DataFrame:
    """One bar per (symbol, date), forward filled, last delivery kept.

    ``norm`` is a normalized feed (see ``sources.tables.normalize_feed``).
    """
    return fill_forward(per_day_last_values(norm, key, order), key, order)


def per_day_state(norm: DataFrame, key: str = "symbol", order: str = "date") -> DataFrame:
    """Mergeable per-day state: per column, the latest non-missing value and its ``seq``.

    Two states (for example, before and after new deliveries) combine with
    ``merge_day_states``; filling the combined state forward gives exactly the
    clean bars of all deliveries together, in any merge order.
    """
    values = value_columns(norm)
    aggs = []
    for c in values:
        seq_if_value = F.when(F.col(c).isNotNull(), F.col("seq"))
        aggs += [F.max_by(c, seq_if_value).alias(c), F.max(seq_if_value).alias(f"{c}__seq")]
    return usable_rows(norm).groupBy(key, order).agg(*aggs)


def merge_day_states(*states: DataFrame, key: str = "symbol", order: str = "date") -> DataFrame:
    """Combine per-day states: per column, the value with the highest ``seq`` wins."""
    union = states[0]
    for s in states[1:]:
        union = union.unionByName(s)
    values = [c for c in union.columns if f"{c}__seq" in union.columns]
    aggs = []
    for c in values:
        aggs += [F.max_by(c, f"{c}__seq").alias(c), F.max(f"{c}__seq").alias(f"{c}__seq")]
    return union.groupBy(key, order).agg(*aggs)


def clean_from_state(state: DataFrame, key: str | list[str] = "symbol", order: str = "date") -> DataFrame:
    keys = [key] if isinstance(key, str) else key
    values = [c for c in state.columns if f"{c}__seq" in state.columns]
    return fill_forward(state.select(*keys, order, *values), key, order)


def sort_bars(df: DataFrame, key: str = "symbol", order: str = "date") -> DataFrame:
    """Bars in (symbol, date, seq) order for output; jobs order inside their windows instead."""
    cols = [c for c in (key, order, "seq") if c in df.columns]
    return df.orderBy(*cols)


def dedupe_keep_last(norm: DataFrame, key: str = "symbol", order: str = "date") -> DataFrame:
    """Per (symbol, date), the delivery with the highest ``seq``, values as delivered (no filling)."""
    others = [c for c in norm.columns if c not in (key, order)]
    return (
        usable_rows(norm)
        .groupBy(key, order)
        .agg(F.max_by(F.struct(*others), F.col("seq")).alias("_last"))
        .select(key, order, "_last.*")
    )


def normalize_dates_report(norm: DataFrame) -> DataFrame:
    """Every delivered row: its stored date text, the parsed date and whether it parsed."""
    return norm.select(
        "seq", "raw_date", "date", F.col("date").isNotNull().alias("valid")
    )


def day_summary(norm: DataFrame, key: str = "symbol", order: str = "date") -> DataFrame:
    """Per (symbol, date): latest non-missing values as in ``per_day_last_values``, and what was delivered.

    ``deliveries`` counts the day's deliveries, replays once, and ``<c>__nulls`` those
    without a value in column ``c``. Replays collapse first, spread by delivery; the
    days are then summed up before they move, so no day's deliveries meet in one task.
    """
    values = value_columns(norm)
    rows = usable_rows(norm).groupBy(key, order, "seq").agg(*[F.first(c).alias(c) for c in values])
    return rows.groupBy(key, order).agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("seq"))).alias(c) for c in values],
        F.count("*").alias("deliveries"),
        *[F.count_if(F.col(c).isNull()).alias(f"{c}__nulls") for c in values],
    )


def forward_fill_report(norm: DataFrame, key: str = "symbol") -> DataFrame:
    """Per symbol and value column: missing cells, how many filling fills, how many stay.

    A missing cell is filled when an earlier row, in (date, seq) order, has
    a value. Plan, with no window over raw deliveries: per (symbol, date), an
    aggregate finds each column's first ``seq`` with a value; joining it back
    on (symbol, date) (adaptive execution splits a hot day) marks the
    missing cells that come before it in their day; a window over the per-day
    summary, one row per symbol and date, then tells whether an earlier day
    already had a value.
    """
    values = value_columns(norm)
    rows = distinct_deliveries(usable_rows(norm).select(key, "date", "seq", *values))
    firsts = rows.groupBy(key, "date").agg(
        *[F.min(F.when(F.col(c).isNotNull(), F.col("seq"))).alias(f"{c}__first") for c in values]
    )
    marked = rows.join(firsts, [key, "date"]).select(
        key,
        "date",
        *[F.col(c).isNull().alias(f"{c}__null") for c in values],
        *[
            (
                F.col(c).isNull()
                & (F.col(f"{c}__first").isNull() | (F.col("seq") < F.col(f"{c}__first")))
            ).alias(f"{c}__lead")
            for c in values
        ],
    )
    days = marked.groupBy(key, "date").agg(
        *[F.count_if(f"{c}__null").alias(f"{c}__nulls") for c in values],
        *[F.count_if(f"{c}__lead").alias(f"{c}__lead") for c in values],
        *[(F.count_if(~F.col(f"{c}__null")) > 0).alias(f"{c}__has") for c in values],
    )
    before = series_window(key, "date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        key,
        *[F.col(f"{c}__nulls") for c in values],
        *[
            F.when(
                F.coalesce(F.max(F.col(f"{c}__has").cast("int")).over(before), F.lit(0)) == 1,
                F.lit(0),
            )
            .otherwise(F.col(f"{c}__lead"))
            .alias(f"{c}__left")
            for c in values
        ],
    )
    per_symbol = days.groupBy(key).agg(
        *[F.sum(f"{c}__nulls").alias(f"{c}__nulls") for c in values],
        *[F.sum(f"{c}__left").alias(f"{c}__left") for c in values],
    )
    stacked = F.stack(
        F.lit(len(values)),
        *[x for c in values for x in (F.lit(c), F.col(f"{c}__nulls"), F.col(f"{c}__left"))],
    ).alias("column_name", "nulls_before", "left_null")
    return per_symbol.select(key, stacked).select(
        key,
        "column_name",
        F.col("nulls_before").cast("bigint").alias("nulls_before"),
        (F.col("nulls_before") - F.col("left_null")).cast("bigint").alias("filled"),
        F.col("left_null").cast("bigint").alias("left_null"),
    )


def missing_cells(days: DataFrame) -> DataFrame:
    """Per value column: cells that are missing before filling. ``days``: see ``day_summary``."""
    columns = value_columns(days)
    counts = days.agg(*(F.coalesce(F.sum(f"{c}__nulls"), F.lit(0)).alias(c) for c in columns))
    return counts.unpivot([], columns, "column_name", "missing")


def repeated_dates(days: DataFrame, key: str = "symbol") -> DataFrame:
    """Per symbol: rows sharing a date with another row (a pair counts 2), and such dates.

    ``days`` has the number of ``deliveries`` per symbol and date.
    """
    return days.groupBy(key).agg(
        F.sum(F.when(F.col("deliveries") > 1, F.col("deliveries")).otherwise(0)).cast("bigint").alias("duplicate_rows"),
        F.count_if(F.col("deliveries") > 1).alias("duplicate_dates"),
    )


def duplicate_dates(norm: DataFrame, key: str = "symbol") -> DataFrame:
    """``repeated_dates`` of delivered rows."""
    return repeated_dates(usable_rows(norm).groupBy(key, "date").agg(F.count_distinct("seq").alias("deliveries")), key)


def negative_values(clean: DataFrame, key: str = "symbol") -> DataFrame:
    """Per symbol and OHLCV column: the number of negative values and whether there is any."""
    cols = [c for c in CHECKED_NEGATIVE_COLUMNS if c in clean.columns]
    counts = clean.groupBy(key).agg(*[F.count_if(F.col(c) < 0).alias(c) for c in cols])
    stacked = F.stack(F.lit(len(cols)), *[x for c in cols for x in (F.lit(c), F.col(c))]).alias(
        "column_name", "negatives"
    )
    return counts.select(key, stacked).select(
        key, "column_name", "negatives", (F.col("negatives") > 0).alias("has_negative")
    )


def quarantined_rows(norm: DataFrame) -> DataFrame:
    """Distinct delivered rows that cleaning cannot use, with the reason."""
    bad = norm.where(F.col("symbol").isNull() | F.col("date").isNull())
    return (
        bad.groupBy("seq")
        .agg(
            F.first("raw_symbol").alias("raw_symbol"),
            F.first("raw_date").alias("raw_date"),
            F.first(F.col("symbol").isNull()).alias("no_symbol"),
        )
        .select(
            "seq",
            "raw_symbol",
            "raw_date",
            F.when(F.col("no_symbol"), F.lit("missing_symbol")).otherwise(F.lit("bad_date")).alias("reason"),
        )
    )


def symbol_variants(norm: DataFrame) -> DataFrame:
    """Each stored spelling of a symbol, its normalized form, rows and sibling spellings."""
    spellings = (
        norm.where(F.col("raw_symbol").isNotNull())
        .groupBy("raw_symbol")
        .agg(F.count("*").alias("rows"))
        .withColumn("symbol", F.upper(trim_space("raw_symbol")))
    )
    return spellings.select(
        "raw_symbol",
        "symbol",
        "rows",
        F.count("*").over(Window.partitionBy("symbol")).alias("variants"),
    )


# --- SQL restatements (DuckDB), over a view named bar_feed -----------------

_VALUES = ["open", "high", "low", "close", "volume", "adj_close"]

FEED_CTE = (
    "feed AS (SELECT seq, run_id, received_at, "
    f"{q.sql_symbol('symbol')} AS symbol, {q.sql_bar_date('date')} AS date, "
    + ", ".join(f"{q.sql_nan_null(c)} AS {c}" for c in _VALUES)
    + ", symbol AS raw_symbol, date AS raw_date FROM bar_feed)"
)

CLEAN_CTE = (
    "usable AS (SELECT * FROM feed WHERE symbol IS NOT NULL AND date IS NOT NULL), "
    "filled AS (SELECT symbol, date, seq, "
    + ", ".join(
        f"last_value({c} IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date, seq "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {c}"
        for c in _VALUES
    )
    + " FROM usable), "
    "clean AS (SELECT " + ", ".join(CLEAN_COLUMNS) + " FROM filled "
    "QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY seq DESC) = 1)"
)

CLEAN_BARS_SQL = f"WITH {FEED_CTE}, {CLEAN_CTE} SELECT * FROM clean"

NORMALIZE_DATES_SQL = (
    f"WITH {FEED_CTE} SELECT seq, raw_date, date, date IS NOT NULL AS valid FROM feed"
)

FORWARD_FILL_REPORT_SQL = (
    f"WITH {FEED_CTE}, usable AS (SELECT DISTINCT * FROM feed WHERE symbol IS NOT NULL AND date IS NOT NULL), "
    "marked AS (SELECT symbol, "
    + ", ".join(
        f"({c} IS NULL) AS {c}_null, ({c} IS NULL AND count({c}) OVER (PARTITION BY symbol ORDER BY date, seq "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0) AS {c}_lead"
        for c in _VALUES
    )
    + " FROM usable), "
    "per AS (SELECT symbol, "
    + ", ".join(
        f"CAST(count(*) FILTER (WHERE {c}_null) AS BIGINT) AS {c}_n, CAST(count(*) FILTER (WHERE {c}_lead) AS BIGINT) AS {c}_l"
        for c in _VALUES
    )
    + " FROM marked GROUP BY symbol) "
    + " UNION ALL ".join(
        f"SELECT symbol, '{c}' AS column_name, {c}_n AS nulls_before, {c}_n - {c}_l AS filled, "
        f"{c}_l AS left_null FROM per"
        for c in _VALUES
    )
)

DUPLICATE_DATES_SQL = (
    f"WITH {FEED_CTE}, d AS (SELECT symbol, date, count(DISTINCT seq) AS n FROM feed "
    "WHERE symbol IS NOT NULL AND date IS NOT NULL GROUP BY ALL) "
    "SELECT symbol, CAST(sum(CASE WHEN n > 1 THEN n ELSE 0 END) AS BIGINT) AS duplicate_rows, "
    "CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_dates FROM d GROUP BY symbol"
)

NEGATIVE_VALUES_SQL = (
    f"WITH {FEED_CTE}, {CLEAN_CTE}, n AS (SELECT symbol, "
    + ", ".join(f"CAST(count(*) FILTER (WHERE {c} < 0) AS BIGINT) AS {c}" for c in CHECKED_NEGATIVE_COLUMNS)
    + " FROM clean GROUP BY symbol) "
    + " UNION ALL ".join(
        f"SELECT symbol, '{c}' AS column_name, {c} AS negatives, {c} > 0 AS has_negative FROM n"
        for c in CHECKED_NEGATIVE_COLUMNS
    )
)

QUARANTINED_ROWS_SQL = (
    f"WITH {FEED_CTE} SELECT DISTINCT seq, raw_symbol, raw_date, "
    "CASE WHEN symbol IS NULL THEN 'missing_symbol' ELSE 'bad_date' END AS reason "
    "FROM feed WHERE symbol IS NULL OR date IS NULL"
)

SYMBOL_VARIANTS_SQL = (
    f"WITH {FEED_CTE}, s AS (SELECT raw_symbol, upper({q.sql_trim('raw_symbol')}) AS symbol, count(*) AS rows "
    "FROM feed WHERE raw_symbol IS NOT NULL GROUP BY raw_symbol) "
    "SELECT raw_symbol, symbol, CAST(rows AS BIGINT) AS rows, "
    "CAST(count(*) OVER (PARTITION BY symbol) AS BIGINT) AS variants FROM s"
)

"""Quality checks over labeled bars, each returned as a table with a row per symbol.

Every check is an aggregate grouped by symbol; the few that need row
position (label alignment, head and tail) add window columns that reuse the
labeling sort. ``quality_report`` fuses all checks into one aggregate.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions import sql_text as q
from barwise.functions.expressions import (
    INF,
    is_finite,
    nan_to_null,
    safe_div,
    series_window,
    within_tolerance,
)
from barwise.operators.cleaning import CLEAN_CTE, FEED_CTE
from barwise.operators.labels import LABELED_CTE
from barwise.sources.tables import PRICE_COLUMNS

DEFAULT_POSITIONS = (0, 100, 250, 400)
BALANCED_BAND = (0.4, 0.6)
FRESH_DAYS = 7


def _stack(values: Sequence[tuple[str, list[Column]]], names: Sequence[str]) -> Column:
    args = [x for label, cols in values for x in (F.lit(label), *cols)]
    return F.stack(F.lit(len(values)), *args).alias(*names)


def dataset_overview(labeled: DataFrame, key: str = "symbol") -> DataFrame:
    """Per symbol: rows, first and last date, calendar-day span and the column list."""
    columns = ",".join(labeled.columns)
    return labeled.groupBy(key).agg(
        F.count("*").alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    ).select(
        key,
        "rows",
        "first_date",
        "last_date",
        F.datediff("last_date", "first_date").alias("span_days"),
        F.lit(columns).alias("columns"),
    )


def _null_count(c: str, dtype: str) -> Column:
    x = F.col(c)
    missing = x.isNull() | F.isnan(x) if dtype in ("double", "float") else x.isNull()
    return F.count_if(missing)


def missing_values(labeled: DataFrame, key: str = "symbol") -> DataFrame:
    """Per symbol and column with at least one missing value: how many there are."""
    cols = [(c, t) for c, t in labeled.dtypes if c != key]
    counts = labeled.groupBy(key).agg(*[_null_count(c, t).alias(c) for c, t in cols])
    stacked = _stack([(c, [F.col(c)]) for c, _ in cols], ["column_name", "missing"])
    return counts.select(key, stacked).where(F.col("missing") > 0)


def date_monotonicity(norm: DataFrame, key: str = "symbol") -> DataFrame:
    """Per symbol: do dates never decrease in delivery (``seq``) order?

    A delivery breaks order when its date is missing or earlier than a date
    delivered before it. Plan, without ordering a symbol's deliveries in one
    task: a row dated ``d`` breaks exactly when its ``seq`` exceeds the
    smallest ``seq`` among rows dated after ``d``. That threshold is a
    suffix minimum over the per-day table (one row per symbol and date), which
    is then joined back on (symbol, date); adaptive execution splits a hot
    day in that join.
    """
    rows = norm.where(F.col(key).isNotNull()).select(key, "date", "seq").distinct()
    later = series_window(key, "date").rowsBetween(1, Window.unboundedFollowing)
    thresholds = (
        rows.where(F.col("date").isNotNull())
        .groupBy(key, "date")
        .agg(F.min("seq").alias("_min_seq"))
        .select(key, "date", F.min("_min_seq").over(later).alias("_later_min_seq"))
    )
    # A missing date never matches a threshold row and always breaks order.
    broken = F.col("date").isNull() | F.coalesce(F.col("seq") > F.col("_later_min_seq"), F.lit(False))
    return (
        rows.join(thresholds, [key, "date"], "left")
        .groupBy(key)
        .agg(F.count("*").alias("rows"), F.count_if(broken).alias("breaks"))
        .withColumn("monotonic", F.col("breaks") == 0)
    )


def price_ranges(labeled: DataFrame, key: str = "symbol") -> DataFrame:
    """Per symbol and price column: minimum and maximum."""
    aggs = [f(c).alias(f"{c}__{f.__name__}") for c in PRICE_COLUMNS for f in (F.min, F.max)]
    per = labeled.groupBy(key).agg(*aggs)
    stacked = _stack(
        [(c, [F.col(f"{c}__min"), F.col(f"{c}__max")]) for c in PRICE_COLUMNS],
        ["column_name", "min_value", "max_value"],
    )
    return per.select(key, stacked)


def _ohlc_violations() -> list[Column]:
    high, low, o, c = (F.col(x) for x in ("high", "low", "open", "close"))
    return [
        F.count_if(high < F.greatest(o, low, c)).alias("high_violations"),
        F.count_if(low > F.least(o, high, c)).alias("low_violations"),
    ]


def ohlc_integrity(labeled: DataFrame, key: str = "symbol") -> DataFrame:
    """Per symbol: rows with high below, or low above, the other prices."""
    return labeled.groupBy(key).agg(*_ohlc_violations()).withColumn(
        "valid", (F.col("high_violations") == 0) & (F.col("low_violations") == 0)
    )


def _volume_aggs() -> list[Column]:
    v = F.col("volume")
    return [
        F.min(v).alias("min_volume"),
        F.max(v).alias("max_volume"),
        F.avg(v).alias("mean_volume"),
        F.count_if(v == 0).alias("zero_volume_days"),
    ]


def volume_stats(labeled: DataFrame, key: str = "symbol") -> DataFrame:
    """Per symbol: minimum, maximum and mean volume and the zero-volume days."""
    return labeled.groupBy(key).agg(*_volume_aggs())


def _return_aggs(prefix: str) -> list[Column]:
    r = F.col("daily_return")
    finite = F.when(is_finite(r), r)
    has_pos = F.count_if(r == F.lit(INF)) > 0
    has_neg = F.count_if(r == F.lit(-INF)) > 0
    mean = (
        F.when(has_pos & has_neg, F.lit(None).cast("double"))
        .when(has_pos, F.lit(INF))
        .when(has_neg, F.lit(-INF))
        .otherwise(F.avg(finite))
    )
    std = F.when(has_pos | has_neg, F.lit(None).cast("double")).otherwise(
        nan_to_null(F.stddev_samp(finite))
    )
    return [
        mean.alias(f"{prefix}mean"),
        std.alias(f"{prefix}std"),
        F.min(r).alias(f"{prefix}min"),
        F.max(r).alias(f"{prefix}max"),
    ]


def return_stats(labeled: DataFrame, key: str = "symbol") -> DataFrame:
    """Per symbol: mean, sample standard deviation, minimum and maximum daily return.

    Infinite returns take part: a mean with only +inf among them is +inf; an
    undefined result (inf - inf, a spread involving inf) is NULL.
    """
    out = labeled.groupBy(key).agg(*_return_aggs("r_"))
    return out.select(
        key,
        F.col("r_mean").alias("mean_return"),
        F.col("r_std").alias("std_return"),
        F.col("r_min").alias("min_return"),
        F.col("r_max").alias("max_return"),
    )


def label_distribution(labeled: DataFrame, key: str = "symbol") -> DataFrame:
    """Per symbol and class (0 and 1, absent classes included): count and share."""
    per = labeled.groupBy(key).agg(
        F.count("*").alias("_rows"),
        F.count_if(F.col("target") == 0).alias("_c0"),
        F.count_if(F.col("target") == 1).alias("_c1"),
    )
    stacked = F.stack(F.lit(2), F.lit(0), F.col("_c0"), F.lit(1), F.col("_c1")).alias(
        "target_class", "n"
    )
    return per.select(key, "_rows", stacked).select(
        key,
        F.col("target_class").cast("int").alias("target_class"),
        "n",
        (F.col("n") / F.col("_rows")).alias("share"),
    )


def _balanced(share: Column) -> Column:
    lo, hi = BALANCED_BAND
    return (share >= F.lit(lo)) & (share <= F.lit(hi))


def class_balance(labeled: DataFrame, key: str = "symbol") -> DataFrame:
    """Per symbol: positive-class share and whether it lies in [0.4, 0.6]."""
    return labeled.groupBy(key).agg(F.avg("target").alias("positive_share")).withColumn(
        "balanced", _balanced(F.col("positive_share"))
    )


def _alignment_columns(key: str, positions: Sequence[int] | None) -> list[Column]:
    w = series_window(key, "date")
    pos = F.row_number().over(w) - 1
    has_next = F.lead("date").over(w).isNotNull()
    expected = safe_div(F.lead("close").over(w), F.col("close")) - F.lit(1.0)
    at_position = F.lit(True) if positions is None else pos.isin(*positions)
    checked = at_position & has_next
    aligned = within_tolerance(expected, F.col("next_day_return"))
    return [checked.alias("_checked"), (checked & ~aligned).alias("_misaligned")]


def label_alignment(
    labeled: DataFrame,
    positions: Sequence[int] | None = DEFAULT_POSITIONS,
    key: str = "symbol",
) -> DataFrame:
    """Per symbol: recompute next returns at fixed positions and count mismatches.

    ``positions`` are 0-based in date order; ``None`` checks every row.
    """
    return (
        labeled.select(key, *_alignment_columns(key, positions))
        .groupBy(key)
        .agg(
            F.count_if("_checked").cast("int").alias("checked"),
            F.count_if("_misaligned").cast("int").alias("misaligned"),
        )
    )


def freshness(labeled: DataFrame, as_of: dt.date, key: str = "symbol") -> DataFrame:
    """Per symbol: days from the latest bar to ``as_of`` and whether that is at most 7."""
    return (
        labeled.groupBy(key)
        .agg(F.max("date").alias("latest_date"))
        .withColumn("days_old", F.datediff(F.lit(as_of), F.col("latest_date")))
        .withColumn("fresh", F.col("days_old") <= FRESH_DAYS)
    )


def head_tail(labeled: DataFrame, n: int = 3, key: str = "symbol") -> DataFrame:
    """Per symbol, the ``n`` earliest (end = head) and ``n`` latest (end = tail) rows.

    One sort serves both ends: the tail rank comes from the row number and
    the symbol's row count over the same window.
    """
    w = series_window(key, "date")
    ranked = labeled.withColumns(
        {
            "_rn": F.row_number().over(w),
            "_cnt": F.count("*").over(Window.partitionBy(key)),
        }
    ).where((F.col("_rn") <= n) | (F.col("_rn") > F.col("_cnt") - n))
    ends = F.explode(
        F.array(
            F.when(F.col("_rn") <= n, F.struct(F.lit("head").alias("end"), F.col("_rn").alias("rank"))),
            F.when(
                F.col("_rn") > F.col("_cnt") - n,
                F.struct(F.lit("tail").alias("end"), (F.col("_cnt") - F.col("_rn") + 1).alias("rank")),
            ),
        )
    ).alias("_end")
    cols = [c for c in labeled.columns]
    return (
        ranked.select(ends, *cols)
        .where(F.col("_end").isNotNull())
        .select(F.col("_end.end").alias("end"), F.col("_end.rank").cast("int").alias("rank"), *cols)
    )


def quality_report(
    labeled: DataFrame,
    as_of: dt.date,
    positions: Sequence[int] | None = DEFAULT_POSITIONS,
    key: str = "symbol",
) -> DataFrame:
    """One row per symbol with the overview and all quality checks, in one aggregate."""
    data_cols = [(c, t) for c, t in labeled.dtypes]
    prepared = labeled.select(
        *labeled.columns, *_alignment_columns(key, positions)
    )
    null_cells = None
    for c, t in data_cols:
        term = _null_count(c, t)
        null_cells = term if null_cells is None else null_cells + term
    agg = prepared.groupBy(key).agg(
        F.count("*").alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        null_cells.alias("null_cells"),
        *_ohlc_violations(),
        *_volume_aggs(),
        *_return_aggs("return_"),
        F.count_if(F.col("target") == 0).alias("class_0"),
        F.count_if(F.col("target") == 1).alias("class_1"),
        F.count_if("_checked").cast("int").alias("checked"),
        F.count_if("_misaligned").cast("int").alias("misaligned"),
    )
    share = F.col("class_1") / F.col("rows")
    days_old = F.datediff(F.lit(as_of), F.col("last_date"))
    return agg.select(
        key,
        "rows",
        "first_date",
        "last_date",
        F.datediff("last_date", "first_date").alias("span_days"),
        "null_cells",
        "high_violations",
        "low_violations",
        ((F.col("high_violations") == 0) & (F.col("low_violations") == 0)).alias("ohlc_valid"),
        "min_volume",
        "max_volume",
        "mean_volume",
        "zero_volume_days",
        "return_mean",
        "return_std",
        "return_min",
        "return_max",
        "class_0",
        "class_1",
        share.alias("positive_share"),
        _balanced(share).alias("balanced"),
        "checked",
        "misaligned",
        days_old.alias("days_old"),
        (days_old <= FRESH_DAYS).alias("fresh"),
    )


# --- SQL restatements (DuckDB) ---------------------------------------------

_LAB = f"WITH {FEED_CTE}, {CLEAN_CTE}, {LABELED_CTE}"
_LABELED_COLUMNS = [
    "symbol", "date", "open", "high", "low", "close", "volume", "adj_close",
    "daily_return", "next_day_return", "target",
]
# The default run day: the day after the latest usable delivered bar.
DEFAULT_AS_OF_SQL = "(SELECT max(date) + 1 FROM usable)"

DATASET_OVERVIEW_SQL = (
    f"{_LAB} SELECT symbol, CAST(count(*) AS BIGINT) AS rows, min(date) AS first_date, "
    "max(date) AS last_date, CAST(max(date) - min(date) AS INTEGER) AS span_days, "
    f"'{','.join(_LABELED_COLUMNS)}' AS columns FROM labeled GROUP BY symbol"
)

MISSING_VALUES_SQL = (
    f"{_LAB}, m AS (SELECT symbol, "
    + ", ".join(f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS {c}" for c in _LABELED_COLUMNS[1:])
    + " FROM labeled GROUP BY symbol) SELECT * FROM ("
    + " UNION ALL ".join(
        f"SELECT symbol, '{c}' AS column_name, {c} AS missing FROM m" for c in _LABELED_COLUMNS[1:]
    )
    + ") WHERE missing > 0"
)

DATE_MONOTONICITY_SQL = (
    f"WITH {FEED_CTE}, r AS (SELECT DISTINCT symbol, seq, date FROM feed WHERE symbol IS NOT NULL), "
    "m AS (SELECT *, max(date) OVER (PARTITION BY symbol ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING "
    "AND 1 PRECEDING) AS prev_max FROM r) "
    "SELECT symbol, CAST(count(*) AS BIGINT) AS rows, "
    "CAST(count(*) FILTER (WHERE date IS NULL OR date < prev_max) AS BIGINT) AS breaks, "
    "count(*) FILTER (WHERE date IS NULL OR date < prev_max) = 0 AS monotonic FROM m GROUP BY symbol"
)

PRICE_RANGES_SQL = f"{_LAB} " + " UNION ALL ".join(
    f"SELECT symbol, '{c}' AS column_name, min({c}) AS min_value, max({c}) AS max_value "
    "FROM labeled GROUP BY symbol"
    for c in PRICE_COLUMNS
)

_HIGH_BAD = "high < greatest(open, low, close)"
_LOW_BAD = "low > least(open, high, close)"
OHLC_INTEGRITY_SQL = (
    f"{_LAB} SELECT symbol, CAST(count(*) FILTER (WHERE {_HIGH_BAD}) AS BIGINT) AS high_violations, "
    f"CAST(count(*) FILTER (WHERE {_LOW_BAD}) AS BIGINT) AS low_violations, "
    f"count(*) FILTER (WHERE {_HIGH_BAD}) = 0 AND count(*) FILTER (WHERE {_LOW_BAD}) = 0 AS valid FROM labeled GROUP BY symbol"
)

_VOLUME_SQL = (
    "min(volume) AS min_volume, max(volume) AS max_volume, avg(volume) AS mean_volume, "
    "CAST(count(*) FILTER (WHERE volume = 0) AS BIGINT) AS zero_volume_days"
)
VOLUME_STATS_SQL = f"{_LAB} SELECT symbol, {_VOLUME_SQL} FROM labeled GROUP BY symbol"


def _return_sql(prefix: str) -> str:
    pos = "count(*) FILTER (WHERE daily_return = CAST('Infinity' AS DOUBLE)) > 0"
    neg = "count(*) FILTER (WHERE daily_return = CAST('-Infinity' AS DOUBLE)) > 0"
    fin = "CASE WHEN isfinite(daily_return) THEN daily_return END"
    return (
        f"CASE WHEN {pos} AND {neg} THEN NULL WHEN {pos} THEN CAST('Infinity' AS DOUBLE) "
        f"WHEN {neg} THEN CAST('-Infinity' AS DOUBLE) ELSE avg({fin}) END AS {prefix}mean, "
        f"CASE WHEN {pos} OR {neg} THEN NULL ELSE stddev_samp({fin}) END AS {prefix}std, "
        f"min(daily_return) AS {prefix}min, max(daily_return) AS {prefix}max"
    )


RETURN_STATS_SQL = (
    f"{_LAB}, s AS (SELECT symbol, {_return_sql('r_')} FROM labeled GROUP BY symbol) "
    "SELECT symbol, r_mean AS mean_return, r_std AS std_return, r_min AS min_return, "
    "r_max AS max_return FROM s"
)

LABEL_DISTRIBUTION_SQL = (
    f"{_LAB}, c AS (SELECT symbol, count(*) AS n_rows, count(*) FILTER (WHERE target = 0) AS c0, "
    "count(*) FILTER (WHERE target = 1) AS c1 FROM labeled GROUP BY symbol) "
    "SELECT symbol, 0 AS target_class, CAST(c0 AS BIGINT) AS n, c0 / n_rows AS share FROM c "
    "UNION ALL SELECT symbol, 1, CAST(c1 AS BIGINT), c1 / n_rows FROM c"
)

CLASS_BALANCE_SQL = (
    f"{_LAB} SELECT symbol, avg(target) AS positive_share, "
    "avg(target) >= 0.4 AND avg(target) <= 0.6 AS balanced FROM labeled GROUP BY symbol"
)


def _alignment_cte(positions: Sequence[int] | None) -> str:
    e = f"({q.sql_div('_next_close', 'close')} - 1)"
    a = "next_day_return"
    aligned = (
        f"CASE WHEN {e} IS NULL OR {a} IS NULL THEN false "
        f"WHEN isfinite({e}) AND isfinite({a}) THEN abs({e} - {a}) <= 1e-8 + 1e-5 * abs({a}) "
        f"ELSE {e} = {a} END"
    )
    at = "true" if positions is None else f"_pos IN ({', '.join(str(p) for p in positions)})"
    return (
        "al1 AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) - 1 AS _pos, "
        "lead(close) OVER (PARTITION BY symbol ORDER BY date) AS _next_close, "
        "lead(date) OVER (PARTITION BY symbol ORDER BY date) IS NOT NULL AS _has_next_row FROM labeled), "
        f"al AS (SELECT *, ({at}) AND _has_next_row AS _checked, "
        f"({at}) AND _has_next_row AND NOT ({aligned}) AS _misaligned FROM al1)"
    )


LABEL_ALIGNMENT_SQL = (
    f"{_LAB}, {_alignment_cte(DEFAULT_POSITIONS)} SELECT symbol, "
    "CAST(count(*) FILTER (WHERE _checked) AS INTEGER) AS checked, CAST(count(*) FILTER (WHERE _misaligned) AS INTEGER) AS misaligned "
    "FROM al GROUP BY symbol"
)

FRESHNESS_SQL = (
    f"{_LAB} SELECT symbol, max(date) AS latest_date, "
    f"CAST({DEFAULT_AS_OF_SQL} - max(date) AS INTEGER) AS days_old, "
    f"{DEFAULT_AS_OF_SQL} - max(date) <= 7 AS fresh FROM labeled GROUP BY symbol"
)

HEAD_TAIL_SQL = (
    f"{_LAB}, r AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS _h, "
    "row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS _t FROM labeled) "
    f"SELECT 'head' AS \"end\", CAST(_h AS INTEGER) AS rank, {', '.join(_LABELED_COLUMNS)} FROM r WHERE _h <= 3 "
    f"UNION ALL SELECT 'tail', CAST(_t AS INTEGER), {', '.join(_LABELED_COLUMNS)} FROM r WHERE _t <= 3"
)

_NULL_CELLS = " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in _LABELED_COLUMNS)
QUALITY_REPORT_SQL = (
    f"{_LAB}, {_alignment_cte(DEFAULT_POSITIONS)}, agg AS (SELECT symbol, count(*) AS n_rows, "
    f"min(date) AS first_date, max(date) AS last_date, {_NULL_CELLS} AS null_cells, "
    f"count(*) FILTER (WHERE {_HIGH_BAD}) AS high_violations, count(*) FILTER (WHERE {_LOW_BAD}) AS low_violations, {_VOLUME_SQL}, "
    f"{_return_sql('return_')}, count(*) FILTER (WHERE target = 0) AS class_0, count(*) FILTER (WHERE target = 1) AS class_1, "
    "count(*) FILTER (WHERE _checked) AS checked, count(*) FILTER (WHERE _misaligned) AS misaligned FROM al GROUP BY symbol) "
    "SELECT symbol, CAST(n_rows AS BIGINT) AS rows, first_date, last_date, "
    "CAST(last_date - first_date AS INTEGER) AS span_days, CAST(null_cells AS BIGINT) AS null_cells, "
    "CAST(high_violations AS BIGINT) AS high_violations, CAST(low_violations AS BIGINT) AS low_violations, "
    "high_violations = 0 AND low_violations = 0 AS ohlc_valid, min_volume, max_volume, mean_volume, "
    "zero_volume_days, return_mean, return_std, return_min, return_max, CAST(class_0 AS BIGINT) AS class_0, "
    "CAST(class_1 AS BIGINT) AS class_1, class_1 / n_rows AS positive_share, "
    "class_1 / n_rows >= 0.4 AND class_1 / n_rows <= 0.6 AS balanced, CAST(checked AS INTEGER) AS checked, "
    f"CAST(misaligned AS INTEGER) AS misaligned, CAST({DEFAULT_AS_OF_SQL} - last_date AS INTEGER) AS days_old, "
    f"{DEFAULT_AS_OF_SQL} - last_date <= 7 AS fresh FROM agg"
)

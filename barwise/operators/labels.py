"""Returns and next-bar direction labels.

Per symbol, in date order: ``daily_return = close / previous close - 1``;
``next_day_return`` is the next row's return, however many days away;
``target`` is 1 when that next return is above zero and 0 otherwise (a
missing next return gives 0). Each symbol's last bar has no next bar and is
dropped. All windows share one partitioning and one sort with the features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions import sql_text as q
from barwise.functions.expressions import safe_div, series_window
from barwise.operators.cleaning import CLEAN_CTE, FEED_CTE

HAS_NEXT = "_has_next"


def add_labels(clean: DataFrame, key: str = "symbol", order: str = "date") -> DataFrame:
    """All clean rows plus the label columns and a ``_has_next`` flag (false on the last bar)."""
    w = series_window(key, order)
    with_return = clean.withColumns(
        {
            "daily_return": safe_div(F.col("close"), F.lag("close").over(w)) - F.lit(1.0),
            HAS_NEXT: F.lead(order).over(w).isNotNull(),
        }
    )
    nxt = F.lead("daily_return").over(w)
    return with_return.withColumns(
        {
            "next_day_return": nxt,
            "target": F.when(nxt > 0, F.lit(1)).otherwise(F.lit(0)).cast("int"),
        }
    )


def keep_labeled(df: DataFrame) -> DataFrame:
    """Drop each symbol's last bar and the helper flag."""
    return df.where(F.col(HAS_NEXT)).drop(HAS_NEXT)


def label_bars(clean: DataFrame, key: str = "symbol", order: str = "date") -> DataFrame:
    """Clean bars with ``daily_return``, ``next_day_return`` and ``target``; last bar dropped."""
    return keep_labeled(add_labels(clean, key, order))


def label_guard(clean: DataFrame, key: str = "symbol", order: str = "date") -> DataFrame:
    """Per symbol: clean bars, labeled rows, missing targets and whether labeling passed.

    A one-bar symbol is reported with zero labeled rows instead of aborting
    the run.
    """
    labeled = add_labels(clean, key, order)
    return (
        labeled.groupBy(key)
        .agg(
            F.count("*").alias("bars"),
            F.count_if(HAS_NEXT).alias("labeled_rows"),
            F.count_if(F.col(HAS_NEXT) & F.col("target").isNull()).alias("null_targets"),
        )
        .withColumn("passed", (F.col("labeled_rows") > 0) & (F.col("null_targets") == 0))
    )


def class_counts(labeled: DataFrame, key: str = "symbol") -> DataFrame:
    """Per symbol: labeled rows, class counts and positive share."""
    return labeled.groupBy(key).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("target") == 0).alias("class_0"),
        F.count_if(F.col("target") == 1).alias("class_1"),
        F.avg("target").alias("positive_share"),
    )


# --- SQL restatement (DuckDB) ----------------------------------------------

LABELED_CTE = (
    "lab1 AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS _prev_close, "
    "lead(date) OVER (PARTITION BY symbol ORDER BY date) AS _next_date FROM clean), "
    f"lab2 AS (SELECT *, {q.sql_div('close', '_prev_close')} - 1 AS daily_return FROM lab1), "
    "lab3 AS (SELECT *, lead(daily_return) OVER (PARTITION BY symbol ORDER BY date) AS next_day_return FROM lab2), "
    "labeled_all AS (SELECT symbol, date, open, high, low, close, volume, adj_close, daily_return, "
    "next_day_return, CAST(CASE WHEN next_day_return > 0 THEN 1 ELSE 0 END AS INTEGER) AS target, "
    "_next_date IS NOT NULL AS _has_next FROM lab3), "
    "labeled AS (SELECT * EXCLUDE (_has_next) FROM labeled_all WHERE _has_next)"
)

LABEL_BARS_SQL = f"WITH {FEED_CTE}, {CLEAN_CTE}, {LABELED_CTE} SELECT * FROM labeled"

LABEL_GUARD_SQL = (
    f"WITH {FEED_CTE}, {CLEAN_CTE}, {LABELED_CTE} "
    "SELECT symbol, CAST(count(*) AS BIGINT) AS bars, CAST(count(*) FILTER (WHERE _has_next) AS BIGINT) AS labeled_rows, "
    "CAST(count(*) FILTER (WHERE _has_next AND target IS NULL) AS BIGINT) AS null_targets, "
    "count(*) FILTER (WHERE _has_next) > 0 AND count(*) FILTER (WHERE _has_next AND target IS NULL) = 0 AS passed "
    "FROM labeled_all GROUP BY symbol"
)

"""Trading sessions: gaps between bars, and sessions in which a bar should exist but doesn't.

A session is a date on which any symbol has a clean bar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions import sql_text as q
from barwise.functions.expressions import normalize_symbol, safe_div, series_window
from barwise.operators.cleaning import CLEAN_CTE, FEED_CTE

GAP_THRESHOLD = 0.05


def open_gaps(clean: DataFrame, threshold: float = GAP_THRESHOLD) -> DataFrame:
    """Per bar: how far it opened from the symbol's previous close; gaps beyond ``threshold`` are flagged."""
    previous = F.lag("close").over(series_window())
    gap = safe_div("open", "previous_close") - F.lit(1.0)
    return (
        clean.select("symbol", "date", "open", previous.alias("previous_close"))
        .withColumn("gap", gap)
        .withColumn("flagged", F.coalesce(F.abs("gap") > threshold, F.lit(False)))
    )


def missing_sessions(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per symbol, date ranges to fetch again: unbroken runs of expected sessions without a bar.

    ``end_date`` is excluded. An instrument expects a bar from ``listed_on``
    until before ``delisted_on``. Its calendar days meet the sessions by date,
    so the work is one row per instrument and day, about the size of the bar
    table. ``bars`` is read several times and should be stored.
    """
    first, last = bars.agg(F.min("date"), F.max("date")).first()
    numbered = bars.select("date").distinct().withColumn("session", F.row_number().over(Window.orderBy("date")))
    listed = instruments.select(
        normalize_symbol("symbol").alias("symbol"),
        F.greatest("listed_on", F.lit(first).cast("date")).alias("begins"),
        F.least(F.date_sub("delisted_on", 1), F.lit(last).cast("date")).alias("ends"),
    ).where("symbol IS NOT NULL AND begins <= ends")
    missing = (
        listed.select("symbol", F.explode(F.sequence("begins", "ends")).alias("date"))
        .distinct()
        .join(numbered, "date")
        .join(bars.select("symbol", "date"), ["symbol", "date"], "left_anti")
    )
    run = F.col("session") - F.row_number().over(series_window())
    return (
        missing.withColumn("run", run)
        .groupBy("symbol", "run")
        .agg(
            F.min("date").alias("start_date"), F.date_add(F.max("date"), 1).alias("end_date"), F.count("*").alias("sessions")
        )
        .drop("run")
    )


# --- SQL restatements (DuckDB) ---------------------------------------------

INTRADAY_GAP_REPORT_SQL = (
    f"WITH {FEED_CTE}, {CLEAN_CTE}, "
    "p AS (SELECT symbol, date, open, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS previous_close FROM clean), "
    f"g AS (SELECT *, {q.sql_div('open', 'previous_close')} - 1 AS gap FROM p) "
    f"SELECT *, coalesce(gap > {GAP_THRESHOLD} OR gap < -{GAP_THRESHOLD}, false) AS flagged FROM g"
)

REFETCH_PLAN_SQL = (
    f"WITH {FEED_CTE}, {CLEAN_CTE}, "
    "s AS (SELECT date, row_number() OVER (ORDER BY date) AS session FROM (SELECT DISTINCT date FROM clean)), "
    f"e AS (SELECT DISTINCT {q.sql_symbol('i.symbol')} AS symbol, s.date, s.session FROM instruments i JOIN s "
    f"ON s.date >= i.listed_on AND (i.delisted_on IS NULL OR s.date < i.delisted_on) WHERE {q.sql_symbol('i.symbol')} IS NOT NULL), "
    "m AS (SELECT e.*, session - row_number() OVER (PARTITION BY e.symbol ORDER BY session) AS run FROM e "
    "ANTI JOIN clean c ON c.symbol = e.symbol AND c.date = e.date) "
    "SELECT symbol, min(date) AS start_date, max(date) + 1 AS end_date, CAST(count(*) AS BIGINT) AS sessions "
    "FROM m GROUP BY symbol, run"
)

"""Feed coverage and delivery reports: gaps, staleness, revisions, lateness, runs.

All reports aggregate first (per delivery, per symbol and date, or per run)
so replays and re-deliveries are combined map-side; joins then meet small,
already-aggregated tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions import sql_text as q
from barwise.functions.expressions import normalize_symbol, series_window, utc_date
from barwise.operators.cleaning import CLEAN_CTE, FEED_CTE
from barwise.sources.tables import usable_rows

LONG_GAP_DAYS = 4
STALE_DAYS = 7
LATE_DAYS = 3


def master(instruments: DataFrame) -> DataFrame:
    """The instrument master keyed by normalized symbol, one row per symbol.

    Should a symbol repeat after normalization, the smallest value of each
    attribute is taken, so the choice does not depend on row order.
    """
    attrs = [c for c in instruments.columns if c != "symbol"]
    return (
        instruments.withColumn("symbol", normalize_symbol("symbol"))
        .where(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(*[F.min(c).alias(c) for c in attrs])
    )


def symbol_coverage(clean: DataFrame, key: str = "symbol") -> DataFrame:
    """Per symbol: first and last bar, bars, widest calendar gap, gaps over 4 days."""
    gap = F.datediff(F.col("date"), F.lag("date").over(series_window(key, "date")))
    return (
        clean.select(key, "date", gap.alias("_gap"))
        .groupBy(key)
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("bars"),
            F.max("_gap").alias("max_gap_days"),
            F.count_if(F.col("_gap") > LONG_GAP_DAYS).alias("long_gaps"),
        )
    )


def stale_symbols(clean: DataFrame, instruments: DataFrame, as_of: dt.date) -> DataFrame:
    """Instruments listed on ``as_of`` whose latest bar is over 7 days old, or missing."""
    day = F.lit(as_of)
    listed = (
        instruments.where(
            (F.col("listed_on") <= day)
            & (F.col("delisted_on").isNull() | (F.col("delisted_on") > day))
        )
        .select(normalize_symbol("symbol").alias("symbol"))
        .where(F.col("symbol").isNotNull())
        .distinct()
    )
    latest = clean.where(F.col("date") <= day).groupBy("symbol").agg(F.max("date").alias("latest_date"))
    days_old = F.datediff(day, F.col("latest_date"))
    return (
        listed.join(latest, "symbol", "left")
        .select("symbol", "latest_date", days_old.alias("days_old"))
        .where(F.col("latest_date").isNull() | (F.col("days_old") > STALE_DAYS))
    )


def revision_audit(norm: DataFrame) -> DataFrame:
    """Bars delivered more than once: first and last delivered close, and whether it changed."""
    per = (
        usable_rows(norm)
        .groupBy("symbol", "date", "seq")
        .agg(F.first("close").alias("close"))
        .groupBy("symbol", "date")
        .agg(
            F.count("*").alias("deliveries"),
            F.min_by("close", "seq").alias("first_close"),
            F.max_by("close", "seq").alias("last_close"),
        )
        .where(F.col("deliveries") >= 2)
    )
    return per.withColumn("revised", ~F.col("first_close").eqNullSafe(F.col("last_close")))


def late_delivery_report(norm: DataFrame, lag_days: int = LATE_DAYS) -> DataFrame:
    """Per month of bar date: deliveries, late deliveries and the worst delay in days."""
    rows = (
        norm.where(F.col("date").isNotNull())
        .groupBy("seq")
        .agg(F.first("date").alias("date"), F.first("received_at").alias("received_at"))
    )
    delay = F.datediff(utc_date("received_at"), F.col("date"))
    return (
        rows.select(F.trunc("date", "month").alias("month"), delay.alias("_delay"))
        .groupBy("month")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_if(F.col("_delay") > lag_days).alias("late"),
            F.max("_delay").alias("max_delay_days"),
        )
    )


def fetch_run_health(norm: DataFrame, runs: DataFrame, lag_days: int = LATE_DAYS) -> DataFrame:
    """Per fetch run: landed and replayed rows, symbols, late rows, duration and status."""
    deliveries = norm.groupBy("seq").agg(
        F.first("run_id").alias("run_id"),
        F.first("symbol").alias("symbol"),
        F.first("date").alias("date"),
        F.first("received_at").alias("received_at"),
        F.count("*").alias("_copies"),
    )
    late = F.datediff(utc_date("received_at"), F.col("date")) > lag_days
    per_run = deliveries.groupBy("run_id").agg(
        F.sum("_copies").alias("landed_rows"),
        F.count("*").alias("_distinct"),
        F.count_distinct("symbol").alias("symbols"),
        F.count_if(late).alias("late_rows"),
    )
    duration = F.unix_micros("finished_at") / 1_000_000 - F.unix_micros("started_at") / 1_000_000
    return runs.join(per_run, "run_id", "left").select(
        "run_id",
        "status",
        F.coalesce("landed_rows", F.lit(0)).cast("bigint").alias("landed_rows"),
        F.coalesce(F.col("landed_rows") - F.col("_distinct"), F.lit(0)).cast("bigint").alias("replayed_rows"),
        F.coalesce("symbols", F.lit(0)).cast("bigint").alias("symbols"),
        F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"),
        F.floor(duration).cast("bigint").alias("duration_seconds"),
    )


def unlisted_symbols(clean: DataFrame, instruments: DataFrame) -> DataFrame:
    """Symbols only in the feed (with their clean bar count) or only in the master."""
    traded = clean.groupBy("symbol").agg(F.count("*").alias("bars"))
    listed = master(instruments).select("symbol", F.lit(True).alias("_listed"))
    joined = traded.join(listed, "symbol", "full_outer")
    return joined.where(F.col("bars").isNull() | F.col("_listed").isNull()).select(
        "symbol",
        F.when(F.col("bars").isNull(), F.lit("master_only")).otherwise(F.lit("feed_only")).alias("side"),
        F.coalesce("bars", F.lit(0)).cast("bigint").alias("bars"),
    )


# --- SQL restatements (DuckDB) ---------------------------------------------

_CLEAN = f"WITH {FEED_CTE}, {CLEAN_CTE}"
DEFAULT_AS_OF_SQL = "(SELECT max(date) + 1 FROM usable)"

SYMBOL_COVERAGE_SQL = (
    f"{_CLEAN}, g AS (SELECT symbol, date, date - lag(date) OVER (PARTITION BY symbol ORDER BY date) AS gap "
    "FROM clean) SELECT symbol, min(date) AS first_date, max(date) AS last_date, "
    "CAST(count(*) AS BIGINT) AS bars, CAST(max(gap) AS INTEGER) AS max_gap_days, "
    f"CAST(count(*) FILTER (WHERE gap > {LONG_GAP_DAYS}) AS BIGINT) AS long_gaps FROM g GROUP BY symbol"
)

STALE_SYMBOLS_SQL = (
    f"{_CLEAN}, a AS (SELECT {DEFAULT_AS_OF_SQL} AS as_of), "
    f"listed AS (SELECT DISTINCT {q.sql_symbol('symbol')} AS symbol FROM instruments, a "
    "WHERE listed_on <= a.as_of AND (delisted_on IS NULL OR delisted_on > a.as_of)), "
    "latest AS (SELECT symbol, max(date) AS latest_date FROM clean, a WHERE date <= a.as_of GROUP BY symbol) "
    "SELECT l.symbol, latest_date, CAST(a.as_of - latest_date AS INTEGER) AS days_old "
    "FROM listed l LEFT JOIN latest USING (symbol), a "
    f"WHERE l.symbol IS NOT NULL AND (latest_date IS NULL OR a.as_of - latest_date > {STALE_DAYS})"
)

REVISION_AUDIT_SQL = (
    f"WITH {FEED_CTE}, d AS (SELECT DISTINCT symbol, date, seq, close FROM feed "
    "WHERE symbol IS NOT NULL AND date IS NOT NULL), "
    "r AS (SELECT symbol, date, count(*) AS deliveries, "
    "first(close ORDER BY seq) AS first_close, last(close ORDER BY seq) AS last_close "
    "FROM d GROUP BY symbol, date HAVING count(*) >= 2) "
    "SELECT symbol, date, CAST(deliveries AS BIGINT) AS deliveries, first_close, last_close, "
    "first_close IS DISTINCT FROM last_close AS revised FROM r"
)

LATE_DELIVERY_REPORT_SQL = (
    f"WITH {FEED_CTE}, d AS (SELECT DISTINCT seq, date, received_at FROM feed WHERE date IS NOT NULL), "
    f"x AS (SELECT date_trunc('month', date) AS month, {q.sql_utc_date('received_at')} - date AS delay FROM d) "
    "SELECT CAST(month AS DATE) AS month, CAST(count(*) AS BIGINT) AS deliveries, "
    f"CAST(count(*) FILTER (WHERE delay > {LATE_DAYS}) AS BIGINT) AS late, CAST(max(delay) AS INTEGER) AS max_delay_days "
    "FROM x GROUP BY month"
)

FETCH_RUN_HEALTH_SQL = (
    f"WITH {FEED_CTE}, landed AS (SELECT run_id, count(*) AS n FROM feed GROUP BY run_id), "
    "d AS (SELECT DISTINCT seq, run_id, symbol, date, received_at FROM feed), "
    "per AS (SELECT run_id, count(*) AS n_distinct, count(DISTINCT symbol) AS symbols, "
    f"count(*) FILTER (WHERE {q.sql_utc_date('received_at')} - date > {LATE_DAYS}) AS late_rows FROM d GROUP BY run_id) "
    "SELECT r.run_id, r.status, CAST(coalesce(l.n, 0) AS BIGINT) AS landed_rows, "
    "CAST(coalesce(l.n - p.n_distinct, 0) AS BIGINT) AS replayed_rows, "
    "CAST(coalesce(p.symbols, 0) AS BIGINT) AS symbols, CAST(coalesce(p.late_rows, 0) AS BIGINT) AS late_rows, "
    "CAST(floor(epoch(r.finished_at) - epoch(r.started_at)) AS BIGINT) AS duration_seconds "
    "FROM fetch_runs r LEFT JOIN landed l ON l.run_id = r.run_id LEFT JOIN per p ON p.run_id = r.run_id"
)

UNLISTED_SYMBOLS_SQL = (
    f"{_CLEAN}, t AS (SELECT symbol, count(*) AS bars FROM clean GROUP BY symbol), "
    f"m AS (SELECT DISTINCT {q.sql_symbol('symbol')} AS symbol FROM instruments WHERE {q.sql_symbol('symbol')} IS NOT NULL) "
    "SELECT t.symbol, 'feed_only' AS side, CAST(t.bars AS BIGINT) AS bars FROM t "
    "WHERE t.symbol NOT IN (SELECT symbol FROM m) "
    "UNION ALL SELECT m.symbol, 'master_only', CAST(0 AS BIGINT) FROM m WHERE m.symbol NOT IN (SELECT symbol FROM t)"
)

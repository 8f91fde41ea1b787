"""Cross-sectional views of the labeled bars: breadth, sectors, label drift, scorecards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions import sql_text as q
from barwise.functions.expressions import is_finite
from barwise.operators.cleaning import CLEAN_CTE, FEED_CTE
from barwise.operators.coverage import master
from barwise.operators.labels import LABELED_CTE


def _finite_mean(c: str) -> F.Column:
    x = F.col(c)
    return F.avg(F.when(is_finite(x), x))


def daily_breadth(labeled: DataFrame) -> DataFrame:
    """Per date across symbols: advancing, declining, unchanged and missing counts, mean return."""
    r = F.col("daily_return")
    return labeled.groupBy("date").agg(
        F.count("*").alias("symbols"),
        F.count_if(r > 0).alias("advancers"),
        F.count_if(r < 0).alias("decliners"),
        F.count_if(r == 0).alias("unchanged"),
        F.count_if(r.isNull()).alias("missing"),
        _finite_mean("daily_return").alias("mean_return"),
    )


def sector_daily_returns(labeled: DataFrame, instruments: DataFrame) -> DataFrame:
    """Equal-weight mean daily return per sector and date; unknown sector is its own group.

    Bars are first reduced to (symbol, date) rows (they already are) and the
    master to one row per symbol, so the join meets at most one master row
    per bar and the optimizer may broadcast the master when it is small.
    """
    sectors = master(instruments).select("symbol", "sector")
    return (
        labeled.select("symbol", "date", "daily_return")
        .join(sectors, "symbol", "left")
        .groupBy("sector", "date")
        .agg(F.count("*").alias("symbols"), _finite_mean("daily_return").alias("mean_return"))
    )


def sector_return_dispersion(labeled: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per sector and date, over finite daily returns: count, mean, sample deviation, min, max.

    Unknown sectors form their own group. The aggregate combines map-side,
    so a crowded sector is summarized in pieces.
    """
    sectors = master(instruments).select("symbol", "sector")
    r = F.col("daily_return")
    return (
        labeled.where(is_finite(r))
        .select("symbol", "date", "daily_return")
        .join(sectors, "symbol", "left")
        .groupBy("sector", "date")
        .agg(
            F.count("*").alias("symbols"),
            F.avg(r).alias("mean_return"),
            F.stddev_samp(r).alias("std_return"),
            F.min(r).alias("min_return"),
            F.max(r).alias("max_return"),
        )
    )


def label_drift(labeled: DataFrame) -> DataFrame:
    """Monthly positive-class share across symbols and its change from the previous month.

    The change is a window over the monthly table, which has one row per
    month however large the bar table is, so a single ordered partition is
    appropriate there.
    """
    monthly = labeled.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("rows"), F.avg("target").alias("positive_share")
    )
    prev = F.lag("positive_share").over(Window.orderBy("month"))
    return monthly.withColumn("change", F.col("positive_share") - prev)


def quality_scorecard_by_exchange(report: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per exchange: symbols checked and how many fail the OHLC, freshness and balance checks."""
    exchanges = master(instruments).select("symbol", "exchange")
    return (
        report.join(exchanges, "symbol", "left")
        .groupBy("exchange")
        .agg(
            F.count("*").alias("symbols"),
            F.count_if(~F.col("ohlc_valid")).alias("ohlc_failures"),
            F.count_if(~F.col("fresh")).alias("stale"),
            F.count_if(~F.col("balanced")).alias("unbalanced"),
            F.count_if(F.col("misaligned") > 0).alias("misaligned_symbols"),
        )
    )


# --- SQL restatements (DuckDB) ---------------------------------------------

_LAB = f"WITH {FEED_CTE}, {CLEAN_CTE}, {LABELED_CTE}"
_FINITE_MEAN = "avg(CASE WHEN isfinite(daily_return) THEN daily_return END)"
_MASTER = (
    f"m AS (SELECT {q.sql_symbol('symbol')} AS symbol, min(sector) AS sector, min(exchange) AS exchange "
    "FROM instruments GROUP BY 1)"
)

DAILY_BREADTH_SQL = (
    f"{_LAB} SELECT date, CAST(count(*) AS BIGINT) AS symbols, CAST(count(*) FILTER (WHERE daily_return > 0) AS BIGINT) AS advancers, "
    "CAST(count(*) FILTER (WHERE daily_return < 0) AS BIGINT) AS decliners, CAST(count(*) FILTER (WHERE daily_return = 0) AS BIGINT) AS unchanged, "
    f"CAST(count(*) FILTER (WHERE daily_return IS NULL) AS BIGINT) AS missing, {_FINITE_MEAN} AS mean_return "
    "FROM labeled GROUP BY date"
)

SECTOR_DAILY_RETURNS_SQL = (
    f"{_LAB}, {_MASTER} SELECT m.sector, l.date, CAST(count(*) AS BIGINT) AS symbols, "
    "avg(CASE WHEN isfinite(l.daily_return) THEN l.daily_return END) AS mean_return "
    "FROM labeled l LEFT JOIN m ON m.symbol = l.symbol GROUP BY m.sector, l.date"
)

LABEL_DRIFT_SQL = (
    f"{_LAB}, mm AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS rows, "
    "avg(target) AS positive_share FROM labeled GROUP BY 1) "
    "SELECT month, rows, positive_share, positive_share - lag(positive_share) OVER (ORDER BY month) AS change FROM mm"
)

SECTOR_RETURN_DISPERSION_SQL = (
    f"{_LAB}, {_MASTER} SELECT m.sector, l.date, CAST(count(*) AS BIGINT) AS symbols, "
    "avg(l.daily_return) AS mean_return, stddev_samp(l.daily_return) AS std_return, "
    "min(l.daily_return) AS min_return, max(l.daily_return) AS max_return "
    "FROM labeled l LEFT JOIN m ON m.symbol = l.symbol WHERE isfinite(l.daily_return) GROUP BY m.sector, l.date"
)

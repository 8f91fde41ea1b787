"""Where each model can be trusted: accuracy by kind of instrument and by market condition.

Market conditions come from the equal-weight mean return of the last 20
trading dates: its mean gives the trend, its spread the volatility.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions import sql_text as q
from barwise.functions.expressions import normalize_symbol
from barwise.operators.evaluation import SCORED_CTE
from barwise.operators.market import daily_breadth

CONDITION_DATES = 20


def market_conditions(labeled: DataFrame, dates: int = CONDITION_DATES) -> DataFrame:
    """Per date: mean and sample deviation of the market's daily returns over the ``dates`` ending there.

    Both are NULL where a date is missing from the span or has no return. The window
    runs over one row per trading date, however many symbols trade.
    """
    last = Window.orderBy("date").rowsBetween(-(dates - 1), 0)
    whole = F.count("mean_return").over(last) == dates
    return daily_breadth(labeled).select(
        "date",
        F.when(whole, F.avg("mean_return").over(last)).alias("market_mean"),
        F.when(whole, F.stddev_samp("mean_return").over(last)).alias("market_spread"),
    )


def model_accuracy_by_segment(scored: DataFrame, labeled: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per model and segment: evaluated predictions, accuracy, Brier score and what a constant guess would reach.

    Every evaluated prediction counts once in each of the dimensions exchange,
    sector, trend and volatility. ``scored`` comes from
    ``evaluation.scored_predictions``. Volatility is high above the median of the
    dates that have evaluated predictions.
    """
    evaluated = scored.where(F.col("target").isNotNull())
    days = evaluated.select(F.col("bar_date").alias("date")).distinct().join(market_conditions(labeled), "date")
    usual = F.median("market_spread").over(Window.partitionBy(F.lit(0)))  # over one row per trading date
    conditions = days.withColumn("usual_spread", usual).select(
        F.col("date").alias("bar_date"),
        F.when(F.col("market_mean") > 0, "up").when(F.col("market_mean").isNotNull(), "down").alias("trend"),
        F.when(F.col("market_spread") > F.col("usual_spread"), "high")
        .when(F.col("market_spread").isNotNull(), "low")
        .alias("volatility"),
    )
    listed = (
        instruments.groupBy(normalize_symbol("symbol").alias("symbol"))
        .agg(F.min_by(F.struct("exchange", "sector"), "symbol").alias("listed"))
        .select("symbol", "listed.*")
    )
    dimensions = ["exchange", "sector", "trend", "volatility"]
    each = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dimensions])
    return (
        evaluated.join(listed, "symbol", "left")
        .join(conditions, "bar_date", "left")
        .select("model_id", "prob_up", "predicted", "target", F.inline(each))
        .groupBy("model_id", "dimension", "value")
        .agg(
            F.count("*").alias("n"),
            F.avg((F.col("predicted") == F.col("target")).cast("double")).alias("accuracy"),
            F.avg(F.pow(F.col("prob_up") - F.col("target"), 2)).alias("brier"),
            F.greatest(F.avg("target"), 1 - F.avg("target")).alias("baseline_accuracy"),
        )
    )


# --- SQL restatement (DuckDB) ----------------------------------------------

MODEL_ACCURACY_BY_SEGMENT_SQL = (
    f"WITH {SCORED_CTE}, e AS (SELECT * FROM scored WHERE target IS NOT NULL), "
    "b AS (SELECT date, avg(CASE WHEN isfinite(daily_return) THEN daily_return END) AS r FROM labeled GROUP BY date), "
    "w AS (SELECT date, count(r) OVER l AS n, avg(r) OVER l AS m, stddev_samp(r) OVER l AS s FROM b "
    f"WINDOW l AS (ORDER BY date ROWS {CONDITION_DATES - 1} PRECEDING)), "
    f"k AS (SELECT * FROM w WHERE n = {CONDITION_DATES} AND date IN (SELECT bar_date FROM e)), "
    "c AS (SELECT date, CASE WHEN m > 0 THEN 'up' ELSE 'down' END AS trend, "
    "CASE WHEN s > (SELECT median(s) FROM k) THEN 'high' ELSE 'low' END AS volatility FROM k), "
    f"i AS (SELECT {q.sql_symbol('symbol')} AS name, exchange, sector FROM instruments "
    f"QUALIFY row_number() OVER (PARTITION BY {q.sql_symbol('symbol')} ORDER BY symbol) = 1), "
    "j AS (SELECT e.*, i.exchange, i.sector, c.trend, c.volatility FROM e "
    "LEFT JOIN i ON i.name = e.symbol LEFT JOIN c ON c.date = e.bar_date), "
    "d AS ("
    + " UNION ALL ".join(
        f"SELECT model_id, prob_up, predicted, target, '{d}' AS dimension, {d} AS value FROM j"
        for d in ("exchange", "sector", "trend", "volatility")
    )
    + ") SELECT model_id, dimension, value, CAST(count(*) AS BIGINT) AS n, avg(CAST(predicted = target AS DOUBLE)) AS accuracy, "
    "avg((prob_up - target) * (prob_up - target)) AS brier, greatest(avg(target), 1 - avg(target)) AS baseline_accuracy "
    "FROM d GROUP BY ALL"
)

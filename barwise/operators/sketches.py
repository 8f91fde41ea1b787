"""Approximate summaries with mergeable sketches: quantiles and distinct counts.

Both sketches are built per partition and merged in the shuffle (partial
aggregation), so a hot symbol or month is summarized in pieces. Counts
reported beside them are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions.expressions import is_finite
from barwise.operators.coverage import master
from barwise.sources.tables import usable_rows

RETURN_QUANTILES = [0.01, 0.05, 0.5, 0.95, 0.99]
# Rank error of percentile_approx is at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch; 5% is 5 of them.
DISTINCT_RSD = 0.01


def approx_return_quantiles(labeled: DataFrame, qs: list[float] = RETURN_QUANTILES) -> DataFrame:
    """Per symbol with finite returns: n and an observed return near each quantile."""
    r = F.col("daily_return")
    per = labeled.where(is_finite(r)).groupBy("symbol").agg(
        F.count("*").alias("n"),
        F.percentile_approx(r, qs, QUANTILE_ACCURACY).alias("_v"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("value"))
    return per.select("symbol", "n", F.inline(pairs)).select(
        "symbol", F.col("q").cast("double").alias("q"), "n", "value"
    )


def approx_distinct_symbols_per_month(norm: DataFrame) -> DataFrame:
    """Per month of bar date: estimated distinct symbols (within 5%) and exact deliveries."""
    return (
        usable_rows(norm)
        .groupBy(F.trunc("date", "month").alias("month"))
        .agg(
            F.approx_count_distinct("symbol", DISTINCT_RSD).alias("symbols"),
            F.count("*").alias("deliveries"),
        )
    )


def approx_volume_quantiles_by_exchange(clean: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per exchange (unknown is its own group): n and observed volumes near the median and p95."""
    exchanges = master(instruments).select("symbol", "exchange")
    v = F.col("volume")
    per = (
        clean.where(v.isNotNull())
        .select("symbol", "volume")
        .join(exchanges, "symbol", "left")
        .groupBy("exchange")
        .agg(F.count("*").alias("n"), F.percentile_approx(v, [0.5, 0.95], QUANTILE_ACCURACY).alias("_v"))
    )
    return per.select("exchange", "n", F.col("_v")[0].alias("median"), F.col("_v")[1].alias("p95"))

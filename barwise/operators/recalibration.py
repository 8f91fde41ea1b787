"""Correcting a model's probabilities by what its past predictions turned out to be worth.

The correction is the non-decreasing step function of the probability that fits
past outcomes best (least squares): neighbouring probabilities whose outcomes
fall instead of rise are pooled until none do.

Pooling can start anywhere, so each range of probabilities is pooled in a task of
its own and only the pools meet per model. Pools have strictly rising shares of
whole counts, so a model with n past predictions keeps on the order of n^(2/3)
of them at most.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CUTOFF = dt.date(2026, 1, 1)
POOL_SCHEMA = "model_id string, low double, high double, n bigint, ups bigint"
CELLS = 1000


def pool_falling(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pools of rows sorted by (model, probability) such that the share of ups rises from pool to pool."""
    model, pools = None, []

    def finished() -> pd.DataFrame:
        return pd.DataFrame([(model, *p) for p in pools], columns=["model_id", "low", "high", "n", "ups"])

    for batch in batches:
        for row in batch[["model_id", "low", "high", "n", "ups"]].itertuples(index=False):
            if row.model_id != model:
                if pools:
                    yield finished()
                model, pools = row.model_id, []
            low, high, n, ups = row.low, row.high, int(row.n), int(row.ups)
            while pools and pools[-1][3] * n >= ups * pools[-1][2]:
                before = pools.pop()
                low, n, ups = before[0], n + before[2], ups + before[3]
            pools.append((low, high, n, ups))
    if pools:
        yield finished()


def fitted_pools(past: DataFrame) -> DataFrame:
    """Per model: ranges of ``prob_up`` and the ups among their past predictions (``model_id, prob_up, target``)."""
    values = past.groupBy("model_id", "prob_up").agg(F.count("*").alias("n"), F.sum("target").cast("bigint").alias("ups"))
    points = values.select("model_id", F.col("prob_up").alias("low"), F.col("prob_up").alias("high"), "n", "ups")
    order = ["model_id", "low"]
    ranges = points.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(pool_falling, POOL_SCHEMA)
    return ranges.repartition("model_id").sortWithinPartitions(*order).mapInPandas(pool_falling, POOL_SCHEMA)


def _cell(prob: Column) -> Column:
    return F.greatest(F.lit(0), F.least(F.lit(CELLS - 1), F.floor(prob * CELLS).cast("int")))


def recalibrated_predictions(predictions: DataFrame, past: DataFrame) -> DataFrame:
    """``predictions`` with ``fit_rows``, their model's past predictions, and ``calibrated``, NULL without any.

    Between two past probabilities the correction is interpolated; beyond them it stays
    as at the end. Predictions meet their range by cells of probability, so the
    predictions of one model spread over many tasks.
    """
    whole = Window.partitionBy("model_id")
    after = whole.orderBy("low")
    steps = fitted_pools(past).select(
        "model_id",
        F.when(F.row_number().over(after) > 1, F.col("low")).alias("_from"),
        F.col("high").alias("_high"),
        (F.col("ups") / F.col("n")).alias("_share"),
        F.lead("low").over(after).alias("_to"),
        F.lead(F.col("ups") / F.col("n")).over(after).alias("_next"),
        F.sum("n").over(whole).alias("fit_rows"),
    )
    first = F.when(F.col("_from").isNull(), 0).otherwise(_cell(F.col("_from")))
    last = F.when(F.col("_to").isNull(), CELLS - 1).otherwise(_cell(F.col("_to")))
    steps = steps.withColumn("_cell", F.explode(F.sequence(first, last)))
    inside = (F.col("_from").isNull() | (F.col("prob_up") >= F.col("_from"))) & (
        F.col("_to").isNull() | (F.col("prob_up") < F.col("_to"))
    )
    rows = predictions.withColumn("_cell", _cell(F.col("prob_up"))).alias("p")
    same = (F.col("p.model_id") == F.col("s.model_id")) & (F.col("p._cell") == F.col("s._cell"))
    way = (F.col("prob_up") - F.col("_high")) / (F.col("_to") - F.col("_high"))
    between = F.col("_to").isNotNull() & (F.col("prob_up") > F.col("_high"))
    return rows.join(steps.alias("s"), same & inside, "left").select(
        *[F.col(f"p.{c}") for c in predictions.columns],
        F.coalesce("fit_rows", F.lit(0)).cast("bigint").alias("fit_rows"),
        F.when(between, F.col("_share") + (F.col("_next") - F.col("_share")) * way).otherwise(F.col("_share")).alias("calibrated"),
    )

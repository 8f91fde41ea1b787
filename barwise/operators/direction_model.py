"""A next-bar direction classifier on the feature matrix, with Spark MLlib.

The classifier is a standardized logistic regression: MLlib trains it with
distributed L-BFGS passes over the partitions, so training data never has
to fit on one machine. Infinite feature values (a zero price gives one)
are treated as missing, and rows with a missing feature are left out of
training and scoring, as the feature matrix itself does.

Evaluation is by time: models are trained on bars before a cutoff and
scored on bars from the cutoff on, never on a random split, so no future
bar informs a past prediction.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.functions.expressions import finite_or_null

UP_THRESHOLD = 0.5
EPS = 1e-15


def model_inputs(matrix: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rows with all features finite, plus ``label`` (the target as a double) when present."""
    cols = [finite_or_null(n).alias(n) for n in names]
    extra = [F.col("target").cast("double").alias("label")] if "target" in matrix.columns else []
    keep = [c for c in ("symbol", "date", "target") if c in matrix.columns]
    out = matrix.select(*keep, *cols, *extra)
    return out.na.drop(subset=list(names))


def direction_pipeline(names: Sequence[str], reg: float = 0.01, max_iter: int = 100) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(names), outputCol="raw_features", handleInvalid="skip"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=max_iter),
        ]
    )


def fit_direction_model(train: DataFrame, names: Sequence[str], reg: float = 0.01) -> PipelineModel:
    """Fit the classifier on prepared rows (see ``model_inputs``)."""
    return direction_pipeline(names, reg).fit(train)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``prob_up``, the probability that the next bar closes higher."""
    scored = model.transform(rows)
    keep = [c for c in rows.columns]
    return scored.select(*keep, vector_to_array("probability")[1].alias("prob_up"))


def metric_columns(prob_col: str = "prob_up", label_col: str = "label") -> list[Column]:
    """Aggregates: rows, positive rate, accuracy, Brier score and log loss."""
    prob, label = F.col(prob_col), F.col(label_col)
    p = F.least(F.greatest(prob, F.lit(EPS)), F.lit(1 - EPS))
    predicted = (prob >= UP_THRESHOLD).cast("double")
    return [
        F.count("*").alias("rows"),
        F.avg(label).alias("positive_rate"),
        F.avg((predicted == label).cast("double")).alias("accuracy"),
        F.avg(F.pow(prob - label, 2)).alias("brier"),
        F.avg(-(label * F.log(p) + (1 - label) * F.log(1 - p))).alias("log_loss"),
    ]


def area_under_roc(scored: DataFrame) -> float | None:
    """Area under the ROC curve of scored rows (distributed), None without both classes."""
    classes = scored.agg(F.countDistinct("label")).first()[0]
    if classes < 2:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="prob_up", labelCol="label")
    return float(evaluator.evaluate(scored))


def date_at_fraction(rows: DataFrame, fraction: float) -> dt.date:
    """The date before which about ``fraction`` of the rows lie, from the number of rows per date."""
    days = sorted(rows.groupBy("date").count().collect())
    wanted = fraction * sum(n for _, n in days)
    reached = accumulate(n for _, n in days)
    return next(day for (day, _), total in zip(days, reached) if total >= wanted)

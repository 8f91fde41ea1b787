"""Completing the prediction log: scores that a model in service should have given but did not."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.expressions import is_finite, utc_date
from barwise.operators import evaluation, features
from barwise.plans.common import clean
from barwise.plans.model_audits import linear_score, models_with_settings, scoring_weights
from barwise.plans.models import prediction_log
from barwise.sources import storage
from barwise.sources.tables import read_table

BACKFILL_SCHEMA = "pred_id bigint, model_id string, symbol string, bar_date date, predicted_at timestamp, prob_up double"


def completed_log(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> DataFrame:
    """The landed predictions together with those that jobs added in ``log_dir``."""
    landed = read_table(spark, tables_dir, "predictions")
    if log_dir and storage.committed_tokens(spark, log_dir):
        return landed.unionByName(prediction_log(spark, log_dir))
    return landed


def prediction_backfill(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every bar since a model's registration that has all of its features but no counted probability.

    Covers registered models that are not retired and have scoring terms and valid
    settings. The new predictions are added to the log in ``out_dir`` as one
    commit, dated after all earlier ones, so that they count; ``completed_log``
    reads the whole log, and a second run adds nothing.
    """
    target = out_dir or storage.job_dir(spark, "prediction_backfill")
    log = completed_log(spark, tables_dir, target)
    last = log.agg(F.max("predicted_at")).first()[0]
    scored_at = F.lit(last or dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).cast("timestamp") + F.expr("INTERVAL 1 SECOND")
    counted = storage.cut_lineage(evaluation.latest_predictions(log).select("model_id", "symbol", "bar_date"))
    bars, all_terms = storage.cut_lineage(clean(spark, tables_dir)), read_table(spark, tables_dir, "model_terms")
    token, version = storage.begin_version(target)
    path = f"{version}/predictions"
    spark.createDataFrame([], BACKFILL_SCHEMA).write.parquet(path)
    for model, settings in models_with_settings(spark, tables_dir):
        name = F.lit(model["model_id"])
        terms = all_terms.where(F.col("model_id") == name)
        if model["role"] == "retired" or settings is None or terms.isEmpty():
            continue
        names = settings.feature_names()
        due = features.feature_matrix_all(bars, settings).where(F.col("date") >= utc_date(F.lit(model["registered_at"])))
        for n in names:
            due = due.where(is_finite(n))
        # Scored first, so that no features move to meet the log.
        score = linear_score(scoring_weights(terms, names), names)
        scored = due.select("symbol", F.col("date").alias("bar_date"), (1 / (1 + F.exp(-score))).alias("prob_up"))
        missing = scored.join(counted.where(F.col("model_id") == name), ["symbol", "bar_date"], "left_anti")
        missing.select(
            F.xxhash64(name, "symbol", "bar_date", F.lit("backfill"), scored_at).alias("pred_id"),
            name.alias("model_id"),
            "symbol",
            "bar_date",
            scored_at.alias("predicted_at"),
            "prob_up",
        ).write.mode("append").parquet(path)
    storage.commit_version(spark, target, token)
    return spark.read.schema(BACKFILL_SCHEMA).parquet(path).select("model_id", "symbol", "bar_date", "prob_up")

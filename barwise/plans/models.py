"""Model lifecycle jobs: training with a time holdout, walk-forward evaluation,
batch scoring with the champion, and accuracy-gated retraining.

Models are trained on the feature matrix of a ``feature_configs`` row. The
matrix is materialized once per job (``storage.cut_lineage``) because
training makes several passes over it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import asdict

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.expressions import series_window
from barwise.operators import evaluation, expanding_fit, features
from barwise.operators import direction_model as dm
from barwise.operators.features import FeatureSettings
from barwise.plans.common import as_date, clean, default_as_of, labeled
from barwise.plans.monitoring import model_for_role
from barwise.sources import storage
from barwise.sources.tables import read_table


HOLDOUT_FRACTION = 0.2
EVALUATION_DAYS = 91
METRICS_SCHEMA = (
    "split string, start_date date, end_date date, rows bigint, positive_rate double, "
    "accuracy double, brier double, log_loss double, auc double"
)
PROMOTED_SCHEMA = (
    "model_id string, lags array<int>, ma_windows array<int>, volatility_windows array<int>, volume_windows array<int>, "
    "price_col string, price_features boolean, config_id bigint"
)


def settings_for(spark: SparkSession, tables_dir: str, *, name: str | None = None, config_id: int | None = None) -> FeatureSettings:
    """Feature settings of one ``feature_configs`` row, chosen by name or id."""
    configs = read_table(spark, tables_dir, "feature_configs")
    row = configs.where(F.col("name") == name if name is not None else F.col("config_id") == config_id).first()
    if row is None:
        raise ValueError(f"no feature settings row {name or config_id}")
    return FeatureSettings.from_row(row).validate()


def training_rows(spark: SparkSession, tables_dir: str, settings: FeatureSettings) -> DataFrame:
    """Model inputs of the labeled feature matrix, materialized once."""
    matrix = features.generate_features(clean(spark, tables_dir), settings)
    return storage.cut_lineage(dm.model_inputs(matrix, settings.feature_names()))


def _metrics_row(scored: DataFrame, split: str, start: dt.date | None, end: dt.date | None) -> DataFrame:
    # Several passes follow; the model scores each row once.
    scored = storage.cut_lineage(scored.select("label", "prob_up"))
    auc = dm.area_under_roc(scored)
    return scored.agg(*dm.metric_columns()).select(
        F.lit(split).alias("split"),
        F.lit(start).cast("date").alias("start_date"),
        F.lit(end).cast("date").alias("end_date"),
        "rows",
        "positive_rate",
        "accuracy",
        "brier",
        "log_loss",
        F.lit(auc).cast("double").alias("auc"),
    )


def train_direction_model(
    spark: SparkSession,
    tables_dir: str,
    config_name: str = "default",
    holdout_fraction: float = HOLDOUT_FRACTION,
    out_dir: str | None = None,
) -> DataFrame:
    """Train on the earlier bars; hold out the latest bars, about ``holdout_fraction`` of the rows.

    Saves the fitted model under ``out_dir`` and returns one metrics row for
    the training part and one for the holdout.
    """
    settings = settings_for(spark, tables_dir, name=config_name)
    rows = training_rows(spark, tables_dir, settings)
    cutoff = dm.date_at_fraction(rows, 1 - holdout_fraction)
    train = rows.where(F.col("date") < F.lit(cutoff))
    holdout = rows.where(F.col("date") >= F.lit(cutoff))
    model = dm.fit_direction_model(train, settings.feature_names())
    target = out_dir or storage.job_dir(spark, "train_direction_model")
    model.write().overwrite().save(f"{target}/model")
    return _metrics_row(dm.score(model, train), "train", None, cutoff).unionByName(
        _metrics_row(dm.score(model, holdout), "holdout", cutoff, None)
    )


def walk_forward_evaluation(
    spark: SparkSession,
    tables_dir: str,
    config_name: str = "default",
    periods: int | None = None,
    unit: str = "quarter",
) -> DataFrame:
    """Retrain on all bars before each period and score that period; ``periods`` keeps the last ones only.

    One metrics row per period: the model never sees the period it scores. The
    models of all periods are fitted together (see ``operators.expanding_fit``).
    """
    settings = settings_for(spark, tables_dir, name=config_name)
    names = settings.feature_names()
    rows = training_rows(spark, tables_dir, settings)
    period = F.trunc("date", unit)
    starts = sorted(r[0] for r in rows.select(period).distinct().collect())
    scored_starts = [s for s in (starts[-periods:] if periods else starts) if s > starts[0]]
    if not scored_starts:
        return spark.createDataFrame([], METRICS_SCHEMA)
    fitted = expanding_fit.fit_before(rows, names, scored_starts)
    models = spark.createDataFrame(
        [(start, [float(w) for w in weights]) for start, weights in zip(scored_starts, fitted)],
        "_period date, _weights array<double>",
    )
    weight = F.col("_weights")
    odds = sum((F.col(name) * weight[i] for i, name in enumerate(names)), weight[len(names)])
    scored = storage.cut_lineage(
        rows.withColumn("_period", period)
        .join(F.broadcast(models), "_period")
        .select("_period", "date", "label", (1 / (1 + F.exp(-odds))).alias("prob_up"))
    )
    metrics = scored.groupBy("_period").agg(F.max("date").alias("end_date"), *dm.metric_columns())
    return metrics.join(expanding_fit.area_under_roc(scored, "_period"), "_period").select(
        F.lit("period").alias("split"),
        F.col("_period").alias("start_date"),
        "end_date",
        "rows",
        "positive_rate",
        "accuracy",
        "brier",
        "log_loss",
        "auc",
    )


def _fit_model_spec(spark: SparkSession, tables_dir: str, model_id: str):
    """Refit a registered model from its settings row and training dates; later bars are left out before features are built."""
    spec = read_table(spark, tables_dir, "models").where(F.col("model_id") == model_id).first()
    settings = settings_for(spark, tables_dir, config_id=spec["config_id"])
    matrix = features.generate_features(features.bars_until(clean(spark, tables_dir), spec["train_end"]), settings)
    train = matrix.where(F.col("date").between(F.lit(spec["train_start"]), F.lit(spec["train_end"])))
    train = storage.cut_lineage(dm.model_inputs(train, settings.feature_names()))
    return dm.fit_direction_model(train, settings.feature_names()), settings


def promote_model(
    spark: SparkSession, models_dir: str, model_id: str, settings: FeatureSettings, model: PipelineModel
) -> None:
    """Store a fitted model and its feature settings as the champion in service of ``models_dir``."""
    token, version = storage.begin_version(models_dir)
    model.write().save(f"{version}/model")
    registration = spark.createDataFrame([{"model_id": model_id, **asdict(settings)}], PROMOTED_SCHEMA)
    storage.write_parquet(registration, f"{version}/registration")
    storage.commit_version(spark, models_dir, token)


def champion_in_service(
    spark: SparkSession, tables_dir: str, models_dir: str | None = None
) -> tuple[str, FeatureSettings, PipelineModel]:
    """The model last promoted in ``models_dir``; without one, the registered champion, refit from its registration."""
    version = storage.current_version(spark, models_dir) if models_dir else None
    if version:
        row = spark.read.parquet(f"{version}/registration").first()
        return row["model_id"], FeatureSettings.from_row(row).validate(), PipelineModel.load(f"{version}/model")
    champion = model_for_role(spark, tables_dir, "champion")
    if champion is None:
        raise ValueError("no champion model is registered")
    model, settings = _fit_model_spec(spark, tables_dir, champion)
    return champion, settings, model


def batch_scoring(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date | str | None = None,
    out_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Score each symbol's latest complete feature snapshot before ``as_of`` with the champion; log the predictions.

    The champion is the model last promoted in ``models_dir`` (see
    ``gated_retraining``), or else the registered one. Predictions are added to
    the log in ``out_dir`` (see ``prediction_log``) and this run's are returned.
    Their ids name the model, the bar and the run day, so scoring a bar on
    another day gives a prediction of its own.
    """
    champion, settings, model = champion_in_service(spark, tables_dir, models_dir)
    day = as_date(as_of) or default_as_of(spark, tables_dir)
    bars = clean(spark, tables_dir).where(F.col("date") < F.lit(day))
    snapshot = dm.model_inputs(features.latest_feature_snapshot(bars, settings), settings.feature_names())
    scored = dm.score(model, snapshot)
    predicted_at = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    log_rows = scored.select(
        F.xxhash64(F.lit(champion), "symbol", "date", F.lit(day)).alias("pred_id"),
        F.lit(champion).alias("model_id"),
        "symbol",
        F.col("date").alias("bar_date"),
        F.lit(predicted_at).alias("predicted_at"),
        "prob_up",
    )
    target = out_dir or storage.job_dir(spark, "batch_scoring")
    version = storage.replace_table(spark, {"predictions": log_rows}, target)
    return spark.read.parquet(f"{version}/predictions")


def prediction_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Every prediction that ``batch_scoring`` logged in ``log_dir``; a day scored twice counts once."""
    runs = [f"{log_dir}/v-{token}/predictions" for token in storage.committed_tokens(spark, log_dir)]
    if not runs:
        raise FileNotFoundError(f"no predictions are logged in {log_dir}")
    return spark.read.parquet(*runs).dropDuplicates(["pred_id"])


def gated_retraining(
    spark: SparkSession,
    tables_dir: str,
    threshold: float = evaluation.UP_THRESHOLD,
    margin: float = 0.0,
    evaluation_days: int = EVALUATION_DAYS,
    as_of: dt.date | str | None = None,
    models_dir: str | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Retrain a challenger when the champion's monitored accuracy degrades; promote it only if it wins.

    Monitoring: the trailing accuracy of the champion in service on its logged
    predictions (as ``rolling_accuracy_monitor``), those of ``batch_scoring`` in
    ``log_dir`` included, at its latest evaluated bar date. If it is below
    ``threshold``, a challenger with the champion's settings is trained on all
    bars whose outcome was known before the evaluation window (the last
    ``evaluation_days`` before the run day), and both models are scored on that
    window. When the challenger's accuracy beats the champion's by more than
    ``margin``, it becomes the champion of ``models_dir``, which later runs and
    ``batch_scoring`` load. One row describes the decision.
    """
    target = models_dir or storage.job_dir(spark, "gated_retraining")
    champion, settings, model = champion_in_service(spark, tables_dir, target)
    logged = read_table(spark, tables_dir, "predictions")
    if log_dir and storage.committed_tokens(spark, log_dir):
        logged = logged.unionByName(prediction_log(spark, log_dir))
    own = logged.where(F.col("model_id") == champion)
    monitor = evaluation.rolling_accuracy_monitor(evaluation.scored_predictions(own, labeled(spark, tables_dir)), threshold)
    latest = monitor.orderBy(F.desc("bar_date")).select("trailing_accuracy").first()
    trailing = latest[0] if latest else None
    degraded = trailing is not None and trailing < threshold
    champion_acc = challenger_acc = promoted = None
    eval_rows = 0
    if degraded:
        day = as_date(as_of) or default_as_of(spark, tables_dir)
        start = day - dt.timedelta(days=evaluation_days)
        rows = training_rows(spark, tables_dir, settings)
        window = rows.where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(day)))
        next_dates = clean(spark, tables_dir).select("symbol", "date", F.lead("date").over(series_window()).alias("_known"))
        known = next_dates.where(F.col("_known") < F.lit(start)).select("symbol", "date")
        challenger = dm.fit_direction_model(rows.join(known, ["symbol", "date"], "left_semi"), settings.feature_names())
        a = dm.score(model, window).agg(*dm.metric_columns()).first()
        b = dm.score(challenger, window).agg(*dm.metric_columns()).first()
        champion_acc, challenger_acc, eval_rows = a["accuracy"], b["accuracy"], a["rows"]
        if champion_acc is not None and challenger_acc > champion_acc + margin:
            promoted = f"{champion.split('@')[0]}@{start}"
            promote_model(spark, target, promoted, settings, challenger)
    return spark.createDataFrame(
        [(champion, trailing, degraded, degraded, eval_rows, champion_acc, challenger_acc, promoted is not None, promoted)],
        "champion_id string, trailing_accuracy double, degraded boolean, retrained boolean, evaluation_rows bigint, "
        "champion_accuracy double, challenger_accuracy double, promote boolean, promoted_id string",
    )

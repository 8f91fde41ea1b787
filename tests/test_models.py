"""Direction model jobs: time-ordered splits, held-out accuracy, scoring and gating."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from barwise.operators import direction_model as dm
from barwise.operators import features
from barwise.plans import models
from barwise.plans.common import clean


def test_classifier_learns_a_learnable_rule(spark):
    # Made-up rows whose direction follows the sign of one feature, with noise features.
    rng = random.Random(7)
    rows = []
    start = dt.date(2020, 1, 1)
    for i in range(4000):
        x = rng.gauss(0, 1)
        rows.append(("S", start + dt.timedelta(days=i), int(x > 0), x, rng.gauss(0, 1), float("inf") if i == 5 else rng.random()))
    df = spark.createDataFrame(rows, "symbol string, date date, target int, a double, b double, c double")
    prepared = dm.model_inputs(df, ["a", "b", "c"])
    assert prepared.count() == 3999  # the infinite value is left out
    cutoff = dm.date_at_fraction(prepared, 0.75)
    model = dm.fit_direction_model(prepared.where(F.col("date") < F.lit(cutoff)), ["a", "b", "c"])
    held = dm.score(model, prepared.where(F.col("date") >= F.lit(cutoff)))
    m = held.agg(*dm.metric_columns()).first()
    assert m["rows"] > 800
    assert m["accuracy"] > 0.95
    assert dm.area_under_roc(held) > 0.99


def test_train_direction_model_splits_by_time(spark, sf001):
    out = models.train_direction_model(spark, sf001).collect()
    train, holdout = sorted(out, key=lambda r: r.split != "train")
    assert train.end_date == holdout.start_date
    total = features.generate_features(clean(spark, sf001)).count()
    assert train.rows + holdout.rows <= total and train.rows > holdout.rows
    assert 0 <= holdout.accuracy <= 1 and 0 <= holdout.brier <= 1


def test_walk_forward_never_trains_on_its_period(spark, sf001):
    out = sorted(models.walk_forward_evaluation(spark, sf001, periods=3).collect(), key=lambda r: r.start_date)
    assert 1 <= len(out) <= 3
    for r in out:
        assert r.start_date <= r.end_date and r.rows > 0


def test_periods_fitted_together_equal_single_fits(spark, sf001):
    settings = models.settings_for(spark, sf001, name="default")
    names = settings.feature_names()
    rows = models.training_rows(spark, sf001, settings)
    out = sorted(models.walk_forward_evaluation(spark, sf001, periods=2).collect(), key=lambda r: r.start_date)
    assert len(out) == 2
    for r in out:
        model = dm.fit_direction_model(rows.where(F.col("date") < F.lit(r.start_date)), names)
        held = dm.score(model, rows.where(F.col("date").between(F.lit(r.start_date), F.lit(r.end_date))))
        alone = held.agg(*dm.metric_columns()).first()
        assert r.rows == alone["rows"] and r.positive_rate == pytest.approx(alone["positive_rate"])
        assert r.brier == pytest.approx(alone["brier"], abs=1e-4) and r.log_loss == pytest.approx(alone["log_loss"], abs=1e-4)
        assert r.auc == pytest.approx(dm.area_under_roc(held), abs=2e-3)


def test_walk_forward_passes_do_not_grow_with_periods(spark, sf001):
    jobs, periods = [], []
    for unit in ("quarter", "month"):
        spark.sparkContext.setJobGroup(unit, "walk forward")
        periods.append(models.walk_forward_evaluation(spark, sf001, unit=unit).count())
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(unit)))
    spark.sparkContext.setJobGroup("", "")
    assert periods[1] > 2 * periods[0] and jobs[1] < 1.5 * jobs[0]


def test_batch_scoring_one_prediction_per_symbol(spark, sf001):
    preds = models.batch_scoring(spark, sf001)
    snapshot = features.latest_feature_snapshot(clean(spark, sf001))
    assert preds.count() == preds.select("symbol").distinct().count()
    assert preds.count() <= snapshot.count()
    assert preds.where((F.col("prob_up") < 0) | (F.col("prob_up") > 1)).isEmpty()


def test_promotion_changes_the_model_that_scores(spark, sf001, tmp_path):
    models_dir = str(tmp_path / "models")
    healthy = models.gated_retraining(spark, sf001, threshold=0.0, models_dir=models_dir).first()
    assert not healthy.degraded and not healthy.promote and healthy.challenger_accuracy is None
    beaten = models.gated_retraining(spark, sf001, threshold=1.1, margin=1.0, models_dir=models_dir).first()
    assert beaten.retrained and beaten.evaluation_rows > 0 and not beaten.promote
    before = models.champion_in_service(spark, sf001, models_dir)
    assert before[0] == beaten.champion_id == "dir-gbm-v1"

    won = models.gated_retraining(spark, sf001, threshold=1.1, margin=-1.0, models_dir=models_dir).first()
    assert won.promote and won.promoted_id.startswith("dir-gbm-v1@")
    champion, settings, _ = models.champion_in_service(spark, sf001, models_dir)
    assert (champion, settings) == (won.promoted_id, before[1])
    log_dir = str(tmp_path / "log")
    scored = models.batch_scoring(spark, sf001, out_dir=log_dir, models_dir=models_dir).collect()
    assert scored and {r.model_id for r in scored} == {won.promoted_id}
    again = models.gated_retraining(spark, sf001, models_dir=models_dir, log_dir=log_dir).first()
    assert again.champion_id == won.promoted_id and not again.degraded  # its predictions have no outcome yet


def test_two_scoring_days_share_one_log(spark, sf001, tmp_path):
    last = clean(spark, sf001).agg(F.max("date")).first()[0]
    days = [last - dt.timedelta(days=60), last + dt.timedelta(days=1)]
    runs = [models.batch_scoring(spark, sf001, day, str(tmp_path)).collect() for day in days]
    assert runs[0] and max(r.bar_date for r in runs[0]) < days[0]
    log = models.prediction_log(spark, str(tmp_path)).collect()
    assert len(log) == len({r.pred_id for r in log}) == len(runs[0]) + len(runs[1])

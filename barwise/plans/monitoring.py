"""Table-level jobs for model monitoring, feature settings and approximate summaries."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.expressions import series_window
from barwise.operators import diagnostics, drift, evaluation, features, outcomes, promotion, recalibration, segments, sketches
from barwise.operators.cleaning import CLEAN_CTE, FEED_CTE
from barwise.operators.features import DEFAULT_SETTINGS, FeatureSettings
from barwise.operators.labels import LABELED_CTE, add_labels
from barwise.plans.common import as_date, clean, default_as_of, feed, labeled
from barwise.sources import storage
from barwise.sources.tables import read_table

log = logging.getLogger(__name__)

# Default drift windows: the last 13 weeks against the 52 weeks before them.
CURRENT_DAYS = 91
REFERENCE_DAYS = 364


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.scored_predictions(
        read_table(spark, tables_dir, "predictions"), labeled(spark, tables_dir)
    )


def prediction_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model and month: predictions, evaluated, pending, accuracy and Brier score."""
    return evaluation.prediction_evaluation(_scored(spark, tables_dir))


def calibration_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model and probability decile: count, mean probability, observed up rate."""
    return evaluation.calibration_reliability(_scored(spark, tables_dir))


def model_accuracy_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model: accuracy by exchange, sector, market trend and volatility."""
    bars = storage.cut_lineage(labeled(spark, tables_dir))
    scored = evaluation.scored_predictions(read_table(spark, tables_dir, "predictions"), bars)
    return segments.model_accuracy_by_segment(scored, bars, read_table(spark, tables_dir, "instruments"))


def recalibrated_predictions(
    spark: SparkSession, tables_dir: str, cutoff: dt.date | str = recalibration.CUTOFF
) -> DataFrame:
    """Predictions for bars from ``cutoff`` on, corrected by those whose outcome lies before it."""
    day = F.lit(as_date(cutoff))
    counted = storage.cut_lineage(outcomes.counted_predictions(read_table(spark, tables_dir, "predictions")))
    following = F.lead("date").over(series_window())
    bars = add_labels(clean(spark, tables_dir)).select("symbol", F.col("date").alias("bar_date"), "target", following.alias("known"))
    past = counted.join(bars.where(F.col("known") < day), ["symbol", "bar_date"]).where(F.col("bar_date") < day)
    later = counted.where(F.col("bar_date") >= day).select("pred_id", "model_id", "symbol", "bar_date", "prob_up")
    return recalibration.recalibrated_predictions(later, past.select("model_id", "prob_up", "target"))


def model_for_role(spark: SparkSession, tables_dir: str, role: str) -> str | None:
    """The most recently registered model with ``role``, if any."""
    row = (
        read_table(spark, tables_dir, "models")
        .where(F.col("role") == role)
        .orderBy(F.col("registered_at").desc(), F.col("model_id").desc())
        .select("model_id")
        .first()
    )
    return row[0] if row else None


def champion_challenger_gate(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    margin: float = 0.0,
) -> DataFrame:
    """Champion against challenger on commonly scored bars; whether to promote."""
    return evaluation.champion_challenger_gate(
        _scored(spark, tables_dir),
        model_for_role(spark, tables_dir, "champion"),
        model_for_role(spark, tables_dir, "challenger"),
        as_date(start),
        as_date(end),
        margin,
    )


def promotion_replay(spark: SparkSession, tables_dir: str, margin: float = 0.0) -> DataFrame:
    """Per month: the model in charge, its best rival by what was known then, and whether that one took over."""
    predictions, models = read_table(spark, tables_dir, "predictions"), read_table(spark, tables_dir, "models")
    gates = promotion.gate_range(predictions)
    rows = []
    if gates:
        champion = models.where("role = 'champion'").agg(F.min("model_id")).first()[0]
        judged = storage.cut_lineage(promotion.judged_bars(predictions, feed(spark, tables_dir), models, *gates))
        rows = promotion.promotion_replay(judged, champion, *gates, margin)
    return spark.createDataFrame(rows, promotion.REPLAY_SCHEMA)


def rolling_accuracy_monitor(
    spark: SparkSession, tables_dir: str, threshold: float = evaluation.UP_THRESHOLD
) -> DataFrame:
    """Per model and bar date: daily and trailing accuracy, with a degradation alert."""
    return evaluation.rolling_accuracy_monitor(_scored(spark, tables_dir), threshold)


def prediction_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per logged prediction: when its outcome became known, and whether later deliveries reversed it."""
    return outcomes.prediction_outcomes(
        read_table(spark, tables_dir, "predictions"), feed(spark, tables_dir), clean(spark, tables_dir)
    )


def model_health_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model: volume, coverage, accuracy against a constant guess, and calibration."""
    return outcomes.model_health(
        evaluation.latest_predictions(read_table(spark, tables_dir, "predictions")),
        storage.cut_lineage(clean(spark, tables_dir)),
        read_table(spark, tables_dir, "models"),
    )


def drift_windows(as_of: dt.date) -> tuple[tuple[dt.date, dt.date], tuple[dt.date, dt.date]]:
    cur0 = as_of - dt.timedelta(days=CURRENT_DAYS)
    ref0 = cur0 - dt.timedelta(days=REFERENCE_DAYS)
    return (ref0, cur0), (cur0, as_of)


def feature_drift_psi(
    spark: SparkSession,
    tables_dir: str,
    reference: tuple[dt.date, dt.date] | None = None,
    current: tuple[dt.date, dt.date] | None = None,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """PSI of each default feature, current window against reference window.

    Without explicit windows, the current window is the 13 weeks before the
    run day and the reference window the 52 weeks before that.
    """
    if reference is None or current is None:
        day = as_date(as_of) or default_as_of(spark, tables_dir)
        ref_default, cur_default = drift_windows(day)
        reference = reference or ref_default
        current = current or cur_default
    # Only the compared dates need features, and few bars before them.
    matrix = features.generate_features(features.bars_since(clean(spark, tables_dir), min(reference[0], current[0])))
    return drift.population_stability(spark, matrix, DEFAULT_SETTINGS.feature_names(), reference, current)


def feature_target_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per default feature: correlation with the next-bar return and means on up and down bars."""
    matrix = features.generate_features(clean(spark, tables_dir))
    return diagnostics.feature_target_correlation(matrix, DEFAULT_SETTINGS.feature_names())


def approx_return_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: approximate 1, 5, 50, 95 and 99 percent daily-return quantiles."""
    return sketches.approx_return_quantiles(labeled(spark, tables_dir))


def approx_distinct_symbols_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: estimated distinct symbols delivered and exact deliveries."""
    return sketches.approx_distinct_symbols_per_month(feed(spark, tables_dir))


def approx_volume_quantiles_by_exchange(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exchange: approximate median and 95th percentile daily volume."""
    return sketches.approx_volume_quantiles_by_exchange(
        clean(spark, tables_dir), read_table(spark, tables_dir, "instruments")
    )


def feature_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid feature settings row: its ordered feature names."""
    return features.feature_names_table(read_table(spark, tables_dir, "feature_configs"))


def valid_settings(configs: DataFrame) -> Iterator[FeatureSettings]:
    """Valid settings rows as settings objects, one at a time in order of their id."""
    valid = configs.where(F.size(features.settings_problems_column()) == 0)
    for row in valid.orderBy("config_id").toLocalIterator():
        yield FeatureSettings.from_row(row)


def features_by_config(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The feature matrix of every valid settings row, in long form; invalid rows reported.

    Every distinct lag and window is computed once for all settings rows. Each of
    them then gets its own matrix in a ``config_id=`` folder, which is turned long
    on reading. The matrices and the report of rejected rows are committed together;
    the features that they share are removed once all matrices are written.
    """
    configs = read_table(spark, tables_dir, "feature_configs")
    rejected = features.invalid_settings(configs)
    for row in rejected.toLocalIterator():
        log.warning("feature settings %s (%s) rejected: %s", row["config_id"], row["name"], "; ".join(row["problems"]))
    target = out_dir or storage.job_dir(spark, "features_by_config")
    token, version = storage.begin_version(target)
    valid = list(valid_settings(configs))
    names = list(dict.fromkeys(n for s in valid for n in s.feature_names()))
    if valid:
        storage.write_parquet(features.features_of_all(clean(spark, tables_dir), valid), f"{version}/shared")
        shared = spark.read.parquet(f"{version}/shared")
    for settings in valid:
        matrix = features.matrix_of(shared, settings)
        storage.write_parquet(matrix, f"{version}/matrices/config_id={settings.config_id}")
    storage.remove_path(spark, f"{version}/shared")
    rejected.write.mode("overwrite").parquet(f"{version}/rejected_settings")
    storage.commit_version(spark, target, token)
    if not names:
        return spark.createDataFrame([], "config_id bigint, symbol string, date date, feature string, value double")
    schema = ", ".join(["config_id bigint", "symbol string", "date date", *(f"{n} double" for n in names)])
    matrices = spark.read.schema(schema).parquet(f"{version}/matrices")
    return features.long_features(matrices, names, ["config_id", "symbol", "date"])


# --- SQL restatements (DuckDB) ---------------------------------------------

_VALID = " AND ".join(
    f"{c} IS NOT NULL AND NOT list_bool_or(list_transform({c}, lambda x: x IS NULL OR x < 1)) "
    f"AND len(list_distinct({c})) = len({c})"
    for c in ("lags", "ma_windows", "volatility_windows", "volume_windows")
) + " AND price_col IN ('open', 'high', 'low', 'close', 'adj_close')"

FEATURE_NAMES_SQL = (
    f"WITH v AS (SELECT * FROM feature_configs WHERE {_VALID}), "
    "n AS (SELECT config_id, flatten([list_transform(lags, lambda k: 'return_lag_' || k), "
    "flatten(list_transform(ma_windows, lambda w: ['ma_' || w, 'price_to_ma_' || w])), "
    "list_transform(volatility_windows, lambda w: 'volatility_' || w), "
    "flatten(list_transform(volume_windows, lambda w: ['volume_ma_' || w, 'volume_ratio_' || w])), "
    "CASE WHEN coalesce(price_features, true) THEN ['high_low_spread', 'close_position_in_range'] "
    "ELSE CAST([] AS VARCHAR[]) END]) AS names FROM v) "
    "SELECT config_id, CAST(generate_subscripts(names, 1) AS INTEGER) AS position, unnest(names) AS feature FROM n"
)

_DEFAULT_AS_OF = "(SELECT max(date) + 1 FROM usable)"
_NAMES = DEFAULT_SETTINGS.feature_names()
FEATURE_DRIFT_PSI_SQL = (
    f"WITH {FEED_CTE}, {CLEAN_CTE}, {LABELED_CTE}, {features.features_cte()}, "
    f"matrix AS (SELECT * FROM feat_all WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in [
        "symbol", "date", "open", "high", "low", "close", "volume", "adj_close",
        "daily_return", "next_day_return", "target", *_NAMES,
    ])
    + "), "
    + drift.population_stability_sql(
        _NAMES,
        (f"{_DEFAULT_AS_OF} - {CURRENT_DAYS + REFERENCE_DAYS}", f"{_DEFAULT_AS_OF} - {CURRENT_DAYS}"),
        (f"{_DEFAULT_AS_OF} - {CURRENT_DAYS}", _DEFAULT_AS_OF),
    )
)

FEATURE_TARGET_CORRELATION_SQL = (
    f"WITH {FEED_CTE}, {CLEAN_CTE}, {LABELED_CTE}, {features.features_cte()}, "
    "matrix AS (SELECT * FROM feat_all WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in [
        "symbol", "date", "open", "high", "low", "close", "volume", "adj_close",
        "daily_return", "next_day_return", "target", *_NAMES,
    ])
    + ") "
    + diagnostics.feature_target_correlation_sql(_NAMES)
)

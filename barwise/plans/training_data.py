"""Jobs that start from stored labeled bars, and export of data sets for training elsewhere."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.expressions import is_finite, normalize_symbol, series_window
from barwise.operators import features, point_in_time, quality
from barwise.operators.cleaning import CLEAN_CTE, FEED_CTE
from barwise.operators.features import DEFAULT_SETTINGS, FeatureSettings
from barwise.operators.labels import LABELED_CTE, keep_labeled
from barwise.plans.common import as_date, clean, feed, labeled
from barwise.sources import storage
from barwise.sources.tables import CLEAN_COLUMNS, LABEL_COLUMNS, read_table

VALID_FROM = "2025-01-01"
TEST_FROM = "2026-01-01"
SPLITS = ("train", "valid", "test")


def check_stored_bars(
    spark: SparkSession,
    stored: str,
    as_of: dt.date | str | None = None,
    out_dir: str | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Quality report and feature matrix of a folder of labeled bars, from that folder alone.

    Stored returns and targets are used as they stand. The report, the matrix
    and the ordered feature names are written together; one summary row per
    symbol is returned. ``as_of`` defaults to the day after the latest stored
    bar. Fails when the folder has no rows or lacks a column.
    """
    bars = spark.read.parquet(stored)
    columns = [*CLEAN_COLUMNS, *LABEL_COLUMNS]
    if lacking := [c for c in columns if c not in bars.columns]:
        raise ValueError(f"{stored} lacks the columns {lacking}")
    bars = bars.select(columns)
    latest = bars.agg(F.max("date")).first()[0]
    if latest is None:
        raise ValueError(f"{stored} has no bars")
    day = as_date(as_of) or latest + dt.timedelta(days=1)
    names = spark.createDataFrame(list(enumerate(settings.feature_names(), 1)), "position int, feature string")
    version = storage.replace_table(
        spark,
        {
            "quality_report": quality.quality_report(bars, day),
            "features": features.features_of_labeled(bars, settings),
            "feature_names": names,
        },
        out_dir or storage.job_dir(spark, "check_stored_bars"),
    )
    matrix = spark.read.parquet(f"{version}/features").groupBy("symbol")
    found = matrix.agg(F.count("*").alias("feature_rows"), F.max("date").alias("last_feature_date"))
    report = spark.read.parquet(f"{version}/quality_report")
    return report.join(found, "symbol", "left").select(
        "symbol", "rows", "null_cells", "ohlc_valid", "positive_share", "balanced", "misaligned",
        F.coalesce("feature_rows", F.lit(0)).cast("bigint").alias("feature_rows"), "last_feature_date",
    )


def stored_bars_checks_and_features(
    spark: SparkSession, tables_dir: str, stored: str | None = None, as_of: dt.date | str | None = None
) -> DataFrame:
    """``check_stored_bars`` over ``stored``, or over labeled bars that this job stores first."""
    if stored is None:
        version = storage.replace_table(
            spark, {"labeled": labeled(spark, tables_dir)}, storage.job_dir(spark, "stored_bars"), ["symbol", "date"]
        )
        stored = f"{version}/labeled"
    return check_stored_bars(spark, stored, as_of)


def training_split_export(
    spark: SparkSession,
    tables_dir: str,
    valid_from: dt.date | str = VALID_FROM,
    test_from: dt.date | str = TEST_FROM,
    out_dir: str | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train, validation and test sets by date, standardized with the training rows' mean and deviation.

    A row whose target is decided by a bar of a later set is left out, so no
    later bar touches an earlier set. Each set has its own folder in the
    committed version; ``scaling`` beside them holds each feature's mean and
    deviation for use in scoring.
    """
    names = settings.feature_names()
    limits = [F.lit(as_date(valid_from)), F.lit(as_date(test_from))]

    def split(date: str) -> F.Column:
        return F.when(F.col(date) < limits[0], "train").when(F.col(date) < limits[1], "valid").otherwise("test")

    finite = F.lit(True)
    for name in names:
        finite = finite & is_finite(name)
    rows = features.feature_matrix_all(clean(spark, tables_dir), settings).withColumn(
        "decided_on", F.lead("date").over(series_window())
    )
    rows = features.complete_rows(keep_labeled(rows)).where(finite & (split("date") == split("decided_on")))
    rows = storage.cut_lineage(rows.select(split("date").alias("split"), "symbol", "date", "target", *names))
    found = rows.where("split = 'train'").agg(
        *(F.avg(n).alias(f"mean_{n}") for n in names), *(F.stddev_samp(n).alias(f"deviation_{n}") for n in names)
    ).first()
    scaling = [(n, found[f"mean_{n}"], found[f"deviation_{n}"]) for n in names]
    scaled = rows.select(
        "split", "symbol", "date", "target",
        *(((F.col(n) - F.lit(m)) / F.nullif(F.lit(s).cast("double"), F.lit(0.0))).alias(n) for n, m, s in scaling),
    )
    tables = {s: scaled.where(F.col("split") == s) for s in SPLITS}
    tables["scaling"] = spark.createDataFrame(scaling, "feature string, mean double, deviation double")
    version = storage.replace_table(spark, tables, out_dir or storage.job_dir(spark, "training_split_export"))
    return spark.read.parquet(*(f"{version}/{s}" for s in SPLITS))


def point_in_time_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged prediction with its features as the feed stood when it was made, and the outcome known since.

    ``bar_known`` is false, and all features NULL, where the scored bar had not
    been delivered yet. ``target`` is NULL while the prediction is pending.
    """
    logged = read_table(spark, tables_dir, "predictions").withColumn("symbol", normalize_symbol("symbol"))
    known = point_in_time.features_known_then(logged, feed(spark, tables_dir)).withColumn("_known", F.lit(True))
    truth = labeled(spark, tables_dir).select("symbol", F.col("date").alias("bar_date"), "target")
    return logged.join(truth, ["symbol", "bar_date"], "left").join(known, "pred_id", "left").select(
        "pred_id",
        "model_id",
        "symbol",
        "bar_date",
        "predicted_at",
        "prob_up",
        F.coalesce("_known", F.lit(False)).alias("bar_known"),
        *DEFAULT_SETTINGS.feature_names(),
        "target",
    )


# --- SQL restatements (DuckDB) ---------------------------------------------

_NAMES = DEFAULT_SETTINGS.feature_names()
_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in [*CLEAN_COLUMNS, *LABEL_COLUMNS, *_NAMES])
_MATRIX = f"{features.features_cte()}, matrix AS (SELECT * FROM feat_all WHERE {_COMPLETE})"

STORED_BARS_CHECKS_AND_FEATURES_SQL = (
    f"WITH report AS ({quality.QUALITY_REPORT_SQL}), {FEED_CTE}, {CLEAN_CTE}, {LABELED_CTE}, {_MATRIX}, "
    "m AS (SELECT symbol, count(*) AS n, max(date) AS last_feature_date FROM matrix GROUP BY symbol) "
    "SELECT r.symbol, r.rows, null_cells, ohlc_valid, positive_share, balanced, misaligned, "
    "CAST(coalesce(n, 0) AS BIGINT) AS feature_rows, last_feature_date FROM report r LEFT JOIN m ON m.symbol = r.symbol"
)


def _split_sql(date: str) -> str:
    return f"CASE WHEN {date} < DATE '{VALID_FROM}' THEN 'train' WHEN {date} < DATE '{TEST_FROM}' THEN 'valid' ELSE 'test' END"


TRAINING_SPLIT_EXPORT_SQL = (
    f"WITH {FEED_CTE}, {CLEAN_CTE}, {LABELED_CTE}, {_MATRIX}, "
    "n AS (SELECT symbol, date, lead(date) OVER (PARTITION BY symbol ORDER BY date) AS decided_on FROM clean), "
    f"k AS (SELECT {_split_sql('m.date')} AS split, m.* FROM matrix m JOIN n ON n.symbol = m.symbol AND n.date = m.date "
    f"WHERE {_split_sql('m.date')} = {_split_sql('decided_on')} AND " + " AND ".join(f"isfinite({n})" for n in _NAMES) + "), "
    "s AS (SELECT " + ", ".join(f"avg({n}) AS m_{n}, stddev_samp({n}) AS s_{n}" for n in _NAMES) + " FROM k WHERE split = 'train') "
    "SELECT split, symbol, date, target, " + ", ".join(f"({n} - m_{n}) / nullif(s_{n}, 0) AS {n}" for n in _NAMES) + " FROM k, s"
)

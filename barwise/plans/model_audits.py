"""What registered models rest on: which features carry them, and how their training data has changed since.

Both jobs go through the registered models one at a time and write each
model's rows before the next, so neither the number of models nor the size of
their matrices is limited.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterator, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F

from barwise.operators import features
from barwise.operators.cleaning import fill_forward, per_day_values_at
from barwise.operators.features import FeatureSettings
from barwise.operators.labels import HAS_NEXT
from barwise.plans.common import clean, feed
from barwise.plans.monitoring import valid_settings
from barwise.sources import storage
from barwise.sources.tables import CLEAN_COLUMNS, read_table, value_columns

log = logging.getLogger(__name__)

IMPORTANCE_SCHEMA = (
    "model_id string, feature string, standardized_coefficient double, n bigint, loss double, permuted_loss double"
)
REPRODUCTION_SCHEMA = (
    "model_id string, column_name string, rows_then bigint, rows_now bigint, added bigint, removed bigint, changed bigint"
)
SAME_WITHIN = 1e-9
# Each model adds columns to the table of days that a group of models shares.
MODELS_AT_ONCE = 8


def models_with_settings(spark: SparkSession, tables_dir: str) -> Iterator[tuple[Row, FeatureSettings | None]]:
    """Every registered model with its feature settings, None where they are missing or invalid."""
    configs = read_table(spark, tables_dir, "feature_configs")
    for model in read_table(spark, tables_dir, "models").distinct().orderBy("model_id").toLocalIterator():
        yield model, next(valid_settings(configs.where(F.col("config_id") == F.lit(model["config_id"]))), None)


def scoring_weights(terms: DataFrame, names: Sequence[str]) -> dict[str, float]:
    """The intercept and each feature's weight from one model's scoring terms; terms of one name add up."""
    used = terms.where(F.col("term").isin("intercept", *names)).groupBy("term").agg(F.sum("coefficient"))
    return {term: weight or 0.0 for term, weight in used.collect()}


def linear_score(weights: dict[str, float], names: Sequence[str]) -> Column:
    """The log odds that a linear model gives a row of features."""
    return sum((F.col(n) * F.lit(weights.get(n, 0.0)) for n in names), F.lit(weights.get("intercept", 0.0)))


class _Matrices:
    """Features and target of the complete rows over the whole feed, written once for each settings row."""

    def __init__(self, spark: SparkSession, tables_dir: str, folder: str) -> None:
        self.spark, self.tables_dir, self.folder = spark, tables_dir, folder
        self.bars: DataFrame | None = None
        self.written: set[int] = set()

    def of(self, settings: FeatureSettings) -> DataFrame:
        path = f"{self.folder}/config_{settings.config_id}"
        if settings.config_id not in self.written:
            if self.bars is None:
                self.bars = storage.cut_lineage(clean(self.spark, self.tables_dir))
            matrix = features.generate_features(self.bars, settings)
            storage.write_parquet(matrix.select("symbol", "date", *settings.feature_names(), "target"), path)
            self.written.add(settings.config_id)
        return self.spark.read.parquet(path)


def _report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if storage.path_exists(spark, path) else spark.createDataFrame([], schema)


def feature_importance(rows: DataFrame, names: Sequence[str], terms: dict[str, float], model: Row) -> DataFrame:
    """Per feature of one linear model: its standardized weight, and the loss when its values are exchanged.

    ``rows`` are complete and finite feature rows with ``target``. Weights are scaled by the
    feature's spread over the training dates. The loss is the mean squared
    error of the probability on later dates; it is taken again after each row
    gets the feature's value from the next symbol of its date.
    """
    by_symbol = Window.partitionBy("date").orderBy("symbol")
    training = F.col("date").between(F.lit(model["train_start"]), F.lit(model["train_end"]))
    values = F.struct(*names)
    # Only later rows meet the others of their date; training rows are summed up where they lie.
    spreads = rows.where(training).agg(F.struct(*(F.stddev_samp(name).alias(name) for name in names)).alias("_spread"))
    exchanged = (
        rows.where(F.col("date") > F.lit(model["train_end"]))
        .withColumn("_score", linear_score(terms, names))
        .withColumn("_next", F.coalesce(F.lead(values).over(by_symbol), F.first(values).over(by_symbol)))
    )

    def loss(z: Column) -> Column:
        return F.avg(F.pow(1 / (1 + F.exp(-z)) - F.col("target"), 2))

    weights = {name: F.lit(terms.get(name, 0.0)) for name in names}
    moved = [loss(F.col("_score") + w * (F.col("_next")[n] - F.col(n))).alias(n) for n, w in weights.items()]
    losses = exchanged.agg(F.count("*").alias("n"), loss(F.col("_score")).alias("loss"), F.struct(*moved).alias("_moved"))
    per_feature = [
        F.struct(
            F.lit(n).alias("feature"),
            (w * F.col("_spread")[n]).alias("standardized_coefficient"),
            F.col("_moved")[n].alias("permuted_loss"),
        )
        for n, w in weights.items()
    ]
    found = losses.crossJoin(spreads).withColumn("each", F.array(*per_feature))
    return found.select(F.lit(model["model_id"]).alias("model_id"), "n", "loss", F.inline("each")).select(
        "model_id", "feature", "standardized_coefficient", "n", "loss", "permuted_loss"
    )


def feature_importance_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which features carry each registered model that has scoring terms and valid settings."""
    target = out_dir or storage.job_dir(spark, "feature_importance")
    _, version = storage.begin_version(target)
    matrices, all_terms = _Matrices(spark, tables_dir, f"{version}/matrices"), read_table(spark, tables_dir, "model_terms")
    for model, settings in models_with_settings(spark, tables_dir):
        own = all_terms.where(F.col("model_id") == F.lit(model["model_id"]))
        if settings is None or own.isEmpty():
            log.warning("model %s has no valid feature settings or no scoring terms", model["model_id"])
            continue
        names = settings.feature_names()
        if not names:
            continue
        terms = scoring_weights(own, names)
        rows = matrices.of(settings)
        for name in names:
            rows = rows.where(F.abs(name) < float("inf"))
        feature_importance(rows, names, terms, model).write.mode("append").parquet(f"{version}/report")
    return _report(spark, f"{version}/report", IMPORTANCE_SCHEMA)


def comparison_counts(columns: Sequence[str]) -> dict[str, Column]:
    """Aggregates over rows with structs ``then`` and ``now``, null where a matrix lacks the row.

    Rows of both matrices, rows only in one of them, and per column, as
    ``changed_<i>``, the values that differ.
    """
    old, new = F.col("then").isNotNull(), F.col("now").isNotNull()

    def differs(name: str) -> Column:
        a, b = F.col("then")[name].cast("double"), F.col("now")[name].cast("double")
        size = F.greatest(F.lit(1.0), F.abs(a), F.abs(b))
        return (a != b) & ((size == F.lit(float("inf"))) | (F.abs(a - b) > SAME_WITHIN * size))

    return {
        "rows_then": F.count_if(old),
        "rows_now": F.count_if(new),
        "added": F.count_if(new & ~old),
        "removed": F.count_if(old & ~new),
        **{f"changed_{i}": F.count_if(differs(c)) for i, c in enumerate(columns)},
    }


def compare_matrices(then: DataFrame, now: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: rows of both matrices, rows only in one of them, and values that differ."""
    keys = ["symbol", "date"]
    both = then.select(*keys, F.struct(*columns).alias("then")).join(
        now.select(*keys, F.struct(*columns).alias("now")), keys, "full"
    )
    counts = both.agg(*(count.alias(name) for name, count in comparison_counts(columns).items()))
    changed = [F.struct(F.lit(c).alias("column_name"), F.col(f"changed_{i}").alias("changed")) for i, c in enumerate(columns)]
    return counts.select("rows_then", "rows_now", "added", "removed", F.inline(F.array(*changed)))


def days_until(days: DataFrame, end: dt.date) -> DataFrame:
    """The days up to ``end`` and each symbol's next one, which labels the last: the next of all and the next ``known``."""
    later = days.where(F.col("date") > F.lit(end))
    values = [c for c in days.columns if c not in ("symbol", "date")]

    def following(rows: DataFrame) -> DataFrame:
        return rows.groupBy("symbol").agg(F.min("date").alias("date"), *(F.min_by(c, "date").alias(c) for c in values))

    out = days.where(F.col("date") <= F.lit(end)).unionByName(following(later))
    return out.unionByName(following(later.where("known")))


def with_matrix_row(days: DataFrame, settings: FeatureSettings, key: list[str], name: str) -> DataFrame:
    """``days`` with struct ``name`` instead of their values: features and target, null where the matrix has no such row."""
    carried = [c for c in days.columns if c not in (*CLEAN_COLUMNS, *key)]
    wide = features.feature_matrix_all(fill_forward(days, key, carried=carried), settings, key)
    complete = F.col(HAS_NEXT) & features.is_complete(wide.drop(HAS_NEXT, *carried))
    return wide.select(*key, "date", *carried, F.when(complete, F.struct(*settings.feature_names(), "target")).alias(name))


def matrices_side_by_side(days: DataFrame, place: int, settings: FeatureSettings, start: dt.date, end: dt.date) -> DataFrame:
    """Rows of a feature matrix from ``start`` to ``end``: ``then`` as of one time, and ``now``.

    ``days`` and ``place`` are the result of ``per_day_values_at`` and the number of its time. Rows
    move once, by symbol: days unknown at that time are a series of their own, which is left out.
    """
    values = value_columns(days)
    then = F.col(f"then_{place}")
    both = days.select(
        "symbol",
        "date",
        F.col(f"known_{place}").alias("known"),
        *values,
        *(F.when(then.isNotNull(), then[c]).otherwise(F.col(c)).alias(f"then_{c}") for c in values),
    )
    moved = days_until(both, end).repartition("symbol")
    old = moved.select(
        "symbol", "known", "date", F.struct(*values).alias("now"), *(F.col(f"then_{c}").alias(c) for c in values)
    )
    old = with_matrix_row(old, settings, ["symbol", "known"], "then")
    new = with_matrix_row(old.select("symbol", "date", "known", "then", "now.*"), settings, ["symbol"], "now")
    return new.where(F.col("date").between(F.lit(start), F.lit(end))).select(
        "symbol", "date", F.when(F.col("known"), F.col("then")).alias("then"), "now"
    )


def _session_for_counts(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark``, to observe counts in.

    Once a session has observed any, Spark can't send its fitted models to tasks any more.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            session.conf.set(name, value)
    return session


def training_data_reproduction(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each model's training data as the feed stood at its registration, compared with today's.

    The matrices of that time are written to ``then/<model>`` beside the
    report, and the models whose settings are missing or invalid to
    ``rejected_models``; all are committed together.
    """
    target = out_dir or storage.job_dir(spark, "training_data_reproduction")
    token, version = storage.begin_version(target)
    report, rejected = [], []
    counting = _session_for_counts(spark)
    for group in batched(enumerate(models_with_settings(spark, tables_dir)), MODELS_AT_ONCE):
        for _, (model, settings) in group:
            if settings is None:
                log.warning("model %s has no valid feature settings", model["model_id"])
                rejected.append((model["model_id"], model["config_id"]))
        usable = [(place, model, settings) for place, (model, settings) in group if settings is not None]
        if not usable:
            continue
        times = [model["registered_at"] for _, model, _ in usable]
        days = storage.cut_lineage(per_day_values_at(feed(counting, tables_dir), times))
        for i, (place, model, settings) in enumerate(usable):
            columns = [*settings.feature_names(), "target"]
            both = matrices_side_by_side(days, i, settings, model["train_start"], model["train_end"])
            # The rows are counted while those of then are written, so neither matrix moves for the comparison.
            seen = Observation()
            counted = both.observe(seen, *(count.alias(name) for name, count in comparison_counts(columns).items()))
            matrix = counted.where(F.col("then").isNotNull()).select("symbol", "date", "then.*")
            storage.write_parquet(matrix, f"{version}/then/model_{place}")
            counts = [seen.get[name] for name in ("rows_then", "rows_now", "added", "removed")]
            report += [(model["model_id"], c, *counts, seen.get[f"changed_{n}"]) for n, c in enumerate(columns)]
    storage.write_parquet(spark.createDataFrame(report, REPRODUCTION_SCHEMA).coalesce(1), f"{version}/report")
    storage.write_parquet(spark.createDataFrame(rejected, "model_id string, config_id bigint"), f"{version}/rejected_models")
    storage.commit_version(spark, target, token)
    return _report(spark, f"{version}/report", REPRODUCTION_SCHEMA)

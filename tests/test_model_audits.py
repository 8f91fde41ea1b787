"""Feature importance and training data of registered models, against plain calculations."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from statistics import stdev

import pytest
from pyspark.sql import functions as F

from barwise.operators import direction_model as dm
from barwise.operators import features
from barwise.operators.cleaning import clean_bars, per_day_values_at
from barwise.plans import model_audits
from barwise.plans.common import clean, feed
from barwise.sources.tables import read_table


def test_feature_importance_matches_plain_calculation(spark, sf001):
    got = {(r.model_id, r.feature): r for r in model_audits.feature_importance_report(spark, sf001).collect()}
    model, settings = next(x for x in model_audits.models_with_settings(spark, sf001) if x[0].role == "champion")
    names = settings.feature_names()
    rows = [r.asDict() for r in dm.model_inputs(features.generate_features(clean(spark, sf001), settings), names).collect()]
    weights = defaultdict(float)
    for r in read_table(spark, sf001, "model_terms").where(F.col("model_id") == model.model_id).collect():
        weights[r.term] += r.coefficient or 0.0

    def error(row, name=None, value=None):
        z = weights["intercept"] + sum(weights[n] * (value if n == name else row[n]) for n in names)
        return (1 / (1 + math.exp(-z)) - row["target"]) ** 2

    days = defaultdict(list)
    for row in sorted(rows, key=lambda r: r["symbol"]):
        if row["date"] > model.train_end:
            days[row["date"]].append(row)
    held = [(row, day[(i + 1) % len(day)]) for day in days.values() for i, row in enumerate(day)]
    assert held
    for name in names:
        r = got[model.model_id, name]
        spread = stdev(x[name] for x in rows if model.train_start <= x["date"] <= model.train_end)
        assert r.n == len(held)
        assert r.standardized_coefficient == pytest.approx(weights[name] * spread, rel=1e-8, abs=1e-12)
        assert r.loss == pytest.approx(sum(error(a) for a, _ in held) / len(held), rel=1e-8)
        assert r.permuted_loss == pytest.approx(sum(error(a, name, b[name]) for a, b in held) / len(held), rel=1e-8)


def test_training_data_matches_plain_comparison(spark, sf001):
    got = {(r.model_id, r.column_name): r for r in model_audits.training_data_reproduction(spark, sf001).collect()}
    model, settings = next(x for x in model_audits.models_with_settings(spark, sf001) if x[0].role == "champion")
    columns = [*settings.feature_names(), "target"]

    def matrix(bars):
        kept = features.generate_features(clean_bars(bars), settings).collect()
        return {(r.symbol, r.date): r for r in kept if model.train_start <= r.date <= model.train_end}

    now = matrix(feed(spark, sf001))
    then = matrix(feed(spark, sf001).where(F.col("received_at") <= F.lit(model.registered_at)))
    both = now.keys() & then.keys()
    for c in columns:
        r = got[model.model_id, c]
        assert (r.rows_then, r.rows_now) == (len(then), len(now))
        assert (r.added, r.removed) == (len(now.keys() - then.keys()), len(then.keys() - now.keys()))
        assert r.changed == sum(not math.isclose(now[k][c], then[k][c], rel_tol=1e-9, abs_tol=1e-9) for k in both)


def test_compared_infinities_and_missing_rows(spark):
    inf = float("inf")
    schema = "symbol string, date string, x double"
    then = spark.createDataFrame([("A", "1", inf), ("B", "1", inf), ("C", "1", 2.0), ("D", "1", 1.0)], schema)
    now = spark.createDataFrame([("A", "1", inf), ("B", "1", -inf), ("C", "1", 2.0 + 1e-12), ("E", "1", 1.0)], schema)
    row = model_audits.compare_matrices(then, now, ["x"]).first()
    assert (row.rows_then, row.rows_now, row.added, row.removed, row.changed) == (4, 4, 1, 1, 1)
    assert model_audits.compare_matrices(then.limit(0), now.limit(0), ["x"]).first().rows_now == 0


def test_matrices_hold_only_what_models_use(spark, sf001, tmp_path):
    settings = features.FeatureSettings(config_id=1)
    kept = model_audits._Matrices(spark, sf001, str(tmp_path)).of(settings)
    assert kept.columns == ["symbol", "date", *settings.feature_names(), "target"]


def test_only_the_matrices_of_registration_are_stored(spark, tmp_path):
    # Bars made up for the test: one symbol, and a close that is revised after the first model's registration.
    def at(day, hour=22):
        return dt.datetime(2024, 1, 1, hour, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)

    bars = [(i, "AAA", str(at(i).date()), *[10.0 + i % 3] * 4, 100, 5.0, at(i)) for i in range(12)]
    bars.append((99, "AAA", str(at(5).date()), *[20.0] * 4, 100, 5.0, at(40)))
    columns = "seq bigint, symbol string, date string, open double, high double, low double, close double, volume bigint"
    spark.createDataFrame(bars, f"{columns}, adj_close double, received_at timestamp").write.parquet(f"{tmp_path}/bar_feed.parquet")
    models = [("early", 1, at(0).date(), at(8).date(), at(30)), ("empty", 1, dt.date(1990, 1, 1), dt.date(1990, 2, 1), at(30))]
    columns = "model_id string, config_id bigint, train_start date, train_end date, registered_at timestamp"
    spark.createDataFrame(models, columns).write.parquet(f"{tmp_path}/models.parquet")
    columns = "lags array<int>, ma_windows array<int>, volatility_windows array<int>, volume_windows array<int>"
    spark.createDataFrame(
        [(1, "short", [1], [2], [], [], "close", False)],
        f"config_id bigint, name string, {columns}, price_col string, price_features boolean",
    ).write.parquet(f"{tmp_path}/feature_configs.parquet")

    report = model_audits.training_data_reproduction(spark, str(tmp_path), f"{tmp_path}/out").collect()
    got = {(r.model_id, r.column_name): tuple(r)[2:] for r in report}
    # Complete rows are days 2 to 8; day 5's new close changes the returns of days 5 and 6, each the lag of the next day.
    assert got["early", "return_lag_1"] == (7, 7, 0, 0, 2)
    assert got["early", "ma_2"] == (7, 7, 0, 0, 2)
    assert got["empty", "ma_2"] == (0, 0, 0, 0, 0)
    (version,) = (tmp_path / "out").glob("v-*")
    assert {p.name for p in version.iterdir()} == {"then", "report", "rejected_models"}
    # The session can still fit and apply models afterwards.
    rows = spark.createDataFrame([(float(i), float(i % 2)) for i in range(8)], "x double, label double")
    assert len(dm.score(dm.fit_direction_model(rows, ["x"]), rows).collect()) == 8


def test_days_keep_what_was_known_at_a_time(spark):
    # Made up for the test: a late value, a revised one, and a day first delivered after the time.
    time = dt.datetime(2024, 1, 10, tzinfo=dt.timezone.utc)
    rows = [("A", 1, 1, 5.0, -1), ("A", 1, 2, None, 1), ("A", 2, 3, 6.0, -1), ("A", 2, 4, 7.0, 1), ("A", 3, 5, 8.0, 1)]
    norm = spark.createDataFrame(
        [(s, dt.date(2024, 1, d), seq, close, time + dt.timedelta(days=days)) for s, d, seq, close, days in rows],
        "symbol string, date date, seq bigint, close double, received_at timestamp",
    )
    got = {r.date.day: (r.close, r.known_0, r.then_0 and r.then_0.close) for r in per_day_values_at(norm, [time]).collect()}
    assert got == {1: (5.0, True, None), 2: (7.0, True, 6.0), 3: (8.0, False, None)}

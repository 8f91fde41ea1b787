"""Monitoring, settings and sketch jobs: SQL restatements, exact ranks and tolerances."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from barwise.functions.ranks import exact_quantile_edges
from barwise.operators import features
from barwise.plans import bars, monitoring
from barwise.sources import storage
from compare import duck_rows


def test_exact_edges_match_sorting(spark):
    # Values with heavy ties and a long tail, made up for the test.
    rows = [("a", float(i % 7)) for i in range(3000)] + [("b", float(i) ** 1.5) for i in range(1234)]
    rows += [("c", float(i)) for i in range(90)]
    df = spark.createDataFrame(rows, "g string, v double")
    fractions = [k / 10 for k in range(1, 10)]
    got = {(r.g, r.k): r.edge for r in exact_quantile_edges(df, ["g"], "v", fractions, accuracy=100).collect()}
    for g in ("a", "b", "c"):
        vals = sorted(v for gg, v in rows if gg == g)
        for k in range(1, 10):
            assert got[(g, k)] == vals[k * len(vals) // 10]


def test_features_by_config_matches_single_settings(spark, sf001):
    long = monitoring.features_by_config(spark, sf001)
    configs = {r.config_id for r in long.select("config_id").distinct().collect()}
    assert configs == {1, 2, 3, 4, 6}
    # The default settings row must give exactly the generate_features matrix.
    matrix = bars.features_without_price_group(spark, sf001)
    names = features.FeatureSettings(price_features=False).feature_names()
    stacked = matrix.select(
        "symbol", "date",
        F.stack(F.lit(len(names)), *[x for n in names for x in (F.lit(n), F.col(n))]).alias("feature", "value"),
    )
    four = long.where("config_id = 4").select("symbol", "date", "feature", "value")
    assert four.exceptAll(stacked).isEmpty() and stacked.exceptAll(four).isEmpty()


def test_invalid_settings_are_reported(spark, sf001):
    configs = spark.read.parquet(f"{sf001}/feature_configs.parquet")
    bad = {r.config_id: r.problems for r in features.invalid_settings(configs).collect()}
    assert set(bad) == {5}
    assert any("below 1" in p for p in bad[5]) and any("repeats" in p for p in bad[5])


def test_approx_return_quantiles_within_rank_tolerance(spark, sf001):
    got = monitoring.approx_return_quantiles(spark, sf001).collect()
    from barwise.operators.labels import LABEL_BARS_SQL

    _, rows = duck_rows(sf001, f"SELECT symbol, daily_return FROM ({LABEL_BARS_SQL}) WHERE isfinite(daily_return)")
    per = {}
    for s, r in rows:
        per.setdefault(s, []).append(r)
    assert {r.symbol for r in got} == set(per)
    for r in got:
        vals = sorted(per[r.symbol])
        n = len(vals)
        assert r.n == n
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.value]
        assert ranks, "value is not an observed return"
        assert min(abs(x - target) for x in ranks) <= 0.01 * n + 1


def test_approx_distinct_symbols_within_tolerance(spark, sf01):
    from barwise.operators.cleaning import FEED_CTE

    got = {r.month: r for r in monitoring.approx_distinct_symbols_per_month(spark, sf01).collect()}
    _, rows = duck_rows(
        sf01,
        f"WITH {FEED_CTE} SELECT CAST(date_trunc('month', date) AS DATE), count(DISTINCT symbol), count(*) "
        "FROM feed WHERE symbol IS NOT NULL AND date IS NOT NULL GROUP BY 1",
    )
    assert len(rows) == len(got)
    for month, exact, deliveries in rows:
        assert got[month].deliveries == deliveries
        assert abs(got[month].symbols - exact) <= 0.05 * exact


def test_approx_volume_quantiles(spark, sf001):
    got = monitoring.approx_volume_quantiles_by_exchange(spark, sf001).collect()
    assert got and all(r.n > 0 and r.median <= r.p95 for r in got)


def test_settings_matrices_leave_no_shared_copy(spark, sf001, tmp_path):
    rows = monitoring.features_by_config(spark, sf001, str(tmp_path))
    version = storage.current_version(spark, str(tmp_path))
    assert sorted(os.listdir(version)) == ["matrices", "rejected_settings"]
    assert not rows.isEmpty()


def test_an_intermediate_result_is_computed_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    kept = storage.cut_lineage(spark.range(100).mapInArrow(count, "id long"))
    assert kept.count() == 100 and seen.value == 100

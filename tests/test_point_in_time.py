"""Features as known at prediction time, against the feature SQL over the deliveries received by then."""

from __future__ import annotations

import duckdb
import pytest

from barwise.functions import sql_text as q
from barwise.operators import point_in_time
from barwise.operators.cleaning import CLEAN_CTE, FEED_CTE
from barwise.operators.features import DEFAULT_SETTINGS, features_cte
from barwise.operators.labels import LABELED_CTE
from barwise.plans import training_data
from barwise.plans.common import feed
from barwise.sources.tables import read_table, table_path
from compare import _same

NAMES = DEFAULT_SETTINGS.feature_names()


@pytest.mark.parametrize("which,step", [("sf001", 1), ("odd", 4)])
def test_matches_features_of_earlier_deliveries(spark, request, which, step):
    """Each compared prediction needs a SQL run of its own, so only every fourth is compared on the odd tables."""
    tables_dir = request.getfixturevalue(which)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE TABLE bars AS SELECT *, {q.sql_symbol('symbol')} AS ticker FROM read_parquet('{table_path(tables_dir, 'bar_feed')}')")
    got = training_data.point_in_time_training_set(spark, tables_dir).collect()
    assert len(got) == read_table(spark, tables_dir, "predictions").count()
    labels = f"WITH {FEED_CTE}, {CLEAN_CTE}, {LABELED_CTE} SELECT symbol, date, target FROM labeled"
    con.execute("CREATE VIEW bar_feed AS SELECT * EXCLUDE (ticker) FROM bars")
    targets = {(s, d): t for s, d, t in con.execute(labels).fetchall()}
    times = dict(con.execute(f"SELECT pred_id, CAST(predicted_at AS VARCHAR) FROM read_parquet('{table_path(tables_dir, 'predictions')}')").fetchall())
    seen = f"WITH {FEED_CTE}, {CLEAN_CTE}, {LABELED_CTE}, {features_cte(source='labeled_all')} SELECT {', '.join(NAMES)} FROM feat_all"
    assert all(r.target == targets.get((r.symbol, r.bar_date)) for r in got)
    for r in got[::step]:
        con.execute(
            "CREATE OR REPLACE VIEW bar_feed AS SELECT * EXCLUDE (ticker) FROM bars "
            f"WHERE ticker = '{r.symbol}' AND received_at <= TIMESTAMPTZ '{times[r.pred_id]}'"
        )
        row = con.execute(f"{seen} WHERE date = DATE '{r.bar_date}'").fetchone()
        assert r.bar_known == (row is not None)
        for name, value in zip(NAMES, row or [None] * len(NAMES)):
            assert _same(r[name], value), (r.pred_id, name, r[name], value)


def test_length_of_stretch_does_not_matter(spark, odd):
    predictions, norm = read_table(spark, odd, "predictions"), feed(spark, odd)
    short, long = (
        {r.pred_id: r for r in point_in_time.features_known_then(predictions, norm, spare_days=n).collect()} for n in (-20, 5000)
    )
    assert short.keys() == long.keys() and short
    assert all(_same(short[i][n], long[i][n]) for i in short for n in NAMES)


def test_predictions_do_not_meet_every_delivery_of_a_day(spark):
    """400 deliveries of each of 5 days and 300 predictions: no step may pair them all (600,000 rows)."""
    sent = spark.range(2000).selectExpr(
        "'AA' AS symbol", "date_add(DATE'2025-01-06', CAST(id % 5 AS INT)) AS date", "id AS seq",
        "timestamp_seconds(1736500000 + id) AS received_at",
        *(f"CAST(100 + id AS DOUBLE) AS {c}" for c in ("open", "high", "low", "close", "volume", "adj_close")),
    )
    asked = spark.range(300).selectExpr(
        "id AS pred_id", "'aa' AS symbol", "DATE'2025-01-10' AS bar_date", "timestamp_seconds(1736500000 + 5 * id) AS predicted_at"
    )
    views = point_in_time.feed_views(asked.withColumnRenamed("bar_date", "date").selectExpr("pred_id", "upper(symbol) AS symbol", "date", "predicted_at"), sent)
    assert views.where("seen_at = predicted_at").count() == 300
    known = point_in_time.days_known_then(views.selectExpr("pred_id AS view", "symbol", "date", "seen_at"), sent, ["close"])
    # The fifth day's deliveries are 4, 9, 14 ...; the first prediction came before any of them.
    assert {r.view: r.close for r in known.collect()} == {i: 99.0 + 5 * i for i in range(1, 300)}
    got = {r.pred_id: r.high_low_spread for r in point_in_time.features_known_then(asked, sent).collect()}
    assert got == {i: 0.0 for i in range(1, 300)}


def test_predictions_that_see_the_same_feed_share_a_view(spark):
    sent = spark.sql("SELECT 'AA' AS symbol, timestamp_seconds(1736500000) AS received_at")
    asked = spark.range(6).selectExpr("id AS pred_id", "'AA' AS symbol", "timestamp_seconds(1736499998 + id) AS predicted_at")
    seen = [r.seen_at.timestamp() for r in point_in_time.feed_views(asked, sent).orderBy("pred_id").collect()]
    assert seen == [1736467200, 1736467200, *[1736500000] * 4]

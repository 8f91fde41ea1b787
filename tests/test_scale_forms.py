"""Results that only show on larger inputs, tables stored as folders, and files that differ in form."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from barwise.functions.expressions import safe_div
from barwise.functions.scans import prior_max
from barwise.operators import direction_model as dm
from barwise.operators import features
from barwise.sources import csv_io, storage
from barwise.sources.tables import BAR_VALUE_COLUMNS
from barwise.streaming import feed_stream


def test_prior_max_is_exact_on_many_partitions(spark):
    n = 400_000
    rows = spark.range(n).select("id", (F.col("id") + F.pmod(F.xxhash64("id"), F.lit(50))).alias("v")).repartition(16)
    for _ in range(2):
        got = prior_max(rows, "id", "v", "before", 16).toPandas().sort_values("id")
        expected = got["v"].astype(float).cummax().shift()
        assert len(got) == n and got["before"].equals(expected.rename("before"))


def test_streams_read_tables_stored_as_folders(spark, sf001, tmp_path):
    feed = spark.read.parquet(os.path.join(sf001, "bar_feed.parquet"))
    feed.repartition(3).write.parquet(str(tmp_path / "bar_feed.parquet"))
    stream = feed_stream.read_feed_stream(spark, str(tmp_path))
    query = stream.writeStream.format("memory").queryName("folder_rows").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("folder_rows").count() == feed.count()


def test_csv_files_with_different_field_orders(spark, tmp_path):
    (tmp_path / "a.csv").write_text("symbol,open,close\nA,1.5,2.5\n")
    (tmp_path / "b.csv").write_text("close,symbol,open\n4.5,B,3.5\n")
    types = {"symbol": "string", "open": "double", "close": "double"}
    got = csv_io.read_bars_csv(spark, str(tmp_path), types).collect()
    assert sorted(map(tuple, got)) == [("A", 1.5, 2.5), ("B", 3.5, 4.5)]


def test_bars_since_decide_the_same_features(spark):
    settings = features.FeatureSettings(lags=(1, 2), ma_windows=(3,), volatility_windows=(3,), volume_windows=(2,))
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=2 * i) for i in range(40)]
    rows = [
        (symbol, day, *(float(1 + (7 * i + k) % 11) for k in range(6)))
        for symbol, own in (("LONG", days), ("NEW", days[-3:]), ("OLD", days[:12]))
        for i, day in enumerate(own)
    ]
    bars = spark.createDataFrame(rows, "symbol string, date date, " + ", ".join(f"{c} double" for c in BAR_VALUE_COLUMNS))
    start = days[30]
    kept = features.bars_since(bars, start, settings)
    # Ten bars from the start on, and those that the first of them looks back on.
    assert kept.where("symbol = 'LONG'").count() == 10 + settings.rows_needed - 1
    late = F.col("date") >= F.lit(start)
    whole = features.generate_features(bars, settings).where(late).orderBy("symbol", "date").collect()
    assert whole and features.generate_features(kept, settings).where(late).orderBy("symbol", "date").collect() == whole


def test_numbering_csv_lines_moves_no_lines(spark, tmp_path):
    spark.range(20).withColumn("x", F.lit("a")).write.option("header", True).csv(str(tmp_path / "lines"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        (numbered,) = csv_io.with_file_order(csv_io.read_by_header(spark, str(tmp_path / "lines")))
        plan = numbered._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert sorted(r.seq for r in numbered.collect()) == list(range(20))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_writes_keep_the_session_setting_for_generated_code(spark):
    before = spark.conf.get(storage.METHOD_LIMIT)
    with storage.compiled_methods(spark):
        assert int(spark.conf.get(storage.METHOD_LIMIT)) <= storage.COMPILED_BYTES
    assert spark.conf.get(storage.METHOD_LIMIT) == before


def test_cutoff_date_counts_the_rows_of_each_date(spark):
    day = dt.date(2024, 1, 1)
    rows = spark.createDataFrame([(day + dt.timedelta(days=i),) for i in range(4) for _ in range(i + 1)], "date date")
    assert [dm.date_at_fraction(rows, f) for f in (0.05, 0.3, 0.31, 0.6, 0.8)] == [day + dt.timedelta(days=i) for i in (0, 1, 2, 2, 3)]


def test_division_by_zero_and_missing_values(spark):
    inf, nan = float("inf"), float("nan")
    cases = [(1.0, 0.0, inf), (-1.0, 0.0, -inf), (1.0, -0.0, inf), (0.0, 0.0, None), (nan, 0.0, None), (1.0, nan, None),
             (None, 0.0, None), (1.0, None, None), (inf, 0.0, inf), (inf, inf, None), (3.0, 2.0, 1.5)]
    rows = spark.createDataFrame(cases, "n double, d double, expected double")
    assert rows.where(~safe_div("n", "d").eqNullSafe(F.col("expected"))).count() == 0


def test_rows_up_to_a_date_need_one_later_bar_of_each_symbol(spark):
    # Bars made up for the test; symbol 2 has none up to the last date wanted.
    day, end = dt.date(2024, 1, 1), dt.date(2024, 2, 20)
    values = [(10.0 + F.pmod(F.xxhash64("symbol", "date", F.lit(c)), F.lit(50)) / 10).alias(c) for c in BAR_VALUE_COLUMNS]
    dates = F.date_add(F.lit(day), (F.col("id") * 2 + F.when(F.col("symbol") == "2", 60).otherwise(0)).cast("int"))
    bars = spark.range(60).crossJoin(spark.range(3).select(F.col("id").cast("string").alias("symbol"))).select("symbol", dates.alias("date"))
    bars = bars.select("*", *values)
    kept = features.bars_until(bars, end)
    assert sorted(r.symbol for r in kept.where(F.col("date") > F.lit(end)).collect()) == ["0", "1"]
    wanted = features.generate_features(bars).where(F.col("date") <= F.lit(end))
    got = features.generate_features(kept).where(F.col("date") <= F.lit(end))
    assert got.count() == wanted.count() > 0 and got.exceptAll(wanted).isEmpty()

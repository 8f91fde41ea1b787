"""Publishing jobs: windowed ingest, export, committed versions, CSV round trips."""

from __future__ import annotations

import datetime as dt
import gzip
import math
import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from barwise.plans import bars, ingest
from barwise.sources import csv_io, storage
from barwise.sources.tables import BAR_VALUE_COLUMNS, read_feed, usable_rows
from compare import assert_same_rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_daily_ingest_matches_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    out = tempfile.mkdtemp(prefix="ingest-")
    assert_same_rows(ingest.daily_ingest(spark, tables_dir, out_dir=out), tables_dir, ingest.DAILY_INGEST_SQL)
    version = storage.current_version(spark, out)
    names = sorted(os.listdir(version))
    assert {"clean", "labeled", "quarantine", "label_report"} <= set(names)


def test_daily_ingest_fails_on_empty_window_and_writes_nothing(spark, sf001):
    out = tempfile.mkdtemp(prefix="ingest-")
    with pytest.raises(ValueError, match="no bars"):
        ingest.daily_ingest(spark, sf001, as_of=dt.date(1990, 1, 1), out_dir=out)
    assert storage.current_version(spark, out) is None
    assert os.listdir(out) == []


def test_rerun_after_a_stop_keeps_previous_version(spark, sf001):
    out = tempfile.mkdtemp(prefix="ingest-")
    first = ingest.daily_ingest(spark, sf001, out_dir=out)
    before = storage.current_version(spark, out)
    # A run stopped before its commit leaves a version folder without a marker.
    token, version = storage.begin_version(out)
    first.limit(3).write.parquet(f"{version}/labeled")
    assert storage.current_version(spark, out) == before
    again = ingest.daily_ingest(spark, sf001, out_dir=out)
    assert storage.current_version(spark, out) != before
    assert again.exceptAll(first).isEmpty() and first.exceptAll(again).isEmpty()


def test_bar_table_export_counts(spark, sf001):
    out = tempfile.mkdtemp(prefix="export-")
    assert_same_rows(ingest.bar_table_export(spark, sf001, out_dir=out), sf001, ingest.BAR_TABLE_EXPORT_SQL)


def test_export_replaces_the_content_of_its_folders(spark, sf001, tmp_path):
    from barwise.operators import cleaning, labels

    out = str(tmp_path)
    norm = read_feed(spark, sf001)
    ingest.write_bar_tables(spark, norm.where("date < '2020-01-01'"), out)
    earlier = spark.read.parquet(f"{out}/clean").count()
    ingest.write_bar_tables(spark, norm, out)
    assert_same_rows(spark.read.parquet(f"{out}/clean"), sf001, cleaning.CLEAN_BARS_SQL)
    assert_same_rows(spark.read.parquet(f"{out}/labeled"), sf001, labels.LABEL_BARS_SQL)
    # Earlier content stays aside, and nothing else is left.
    assert sorted(os.listdir(out)) == ["_replaced", "clean", "labeled"]
    aside = [d for d in os.listdir(f"{out}/_replaced") if d.startswith("clean")]
    assert len(aside) == 1 and spark.read.parquet(f"{out}/_replaced/{aside[0]}").count() == earlier


def test_csv_round_trip_keeps_nulls_infinities_and_dates(spark):
    # Made-up rows covering missing values, infinities and a zero price.
    rows = [
        ("AAA", dt.date(2024, 1, 2), 10.0, 11.0, 9.0, 10.0, None, None, None, 0.1, 1),
        ("AAA", dt.date(2024, 1, 3), 10.0, 12.0, 9.0, 0.0, 250.0, 1.5, float("inf"), -1.0, 0),
        ("BBB", dt.date(2024, 1, 3), 1.0, 1.0, 1.0, 1.0, 1200.0, 1.0, float("-inf"), None, 0),
    ]
    schema = ", ".join(f"{k} {'int' if v == 'int' else v}" for k, v in csv_io.LABELED_TYPES.items())
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "bars")
    csv_io.write_bars_csv(df.select(*reversed(df.columns)), path)
    back = csv_io.read_bars_csv(spark, path)
    assert back.columns == list(csv_io.LABELED_TYPES)
    got = sorted(back.collect(), key=lambda r: (r.symbol, r.date))
    for g, e in zip(got, sorted(rows, key=lambda r: (r[0], r[1]))):
        for x, y in zip(g, e):
            assert x == y or (isinstance(x, float) and isinstance(y, float) and math.isnan(x) and math.isnan(y))


def test_csv_symbol_parameter_when_missing(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "bars")
    df = spark.createDataFrame([(dt.date(2024, 1, 2), 1.0)], "date date, close double")
    csv_io.write_bars_csv(df, path)
    back = csv_io.read_bars_csv(spark, path, {"symbol": "string", "date": "date", "close": "double"}, symbol="XYZ")
    assert [tuple(r) for r in back.collect()] == [("XYZ", dt.date(2024, 1, 2), 1.0)]


def test_infer_column_types(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "t")
    # Made-up text fields for each inferred type, with empty fields.
    rows = [("1", "5000000000", "1.5", "2024-01-02", "x", "", "7"), ("", "1", "inf", "2024-01-03", "2", "", "1200.0")]
    spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string, g string").write.option(
        "header", True
    ).csv(path)
    got = [(r.position, r.column_name, r.inferred_type) for r in csv_io.infer_column_types(spark, path).collect()]
    assert got == [
        (1, "a", "int"), (2, "b", "bigint"), (3, "c", "double"), (4, "d", "date"),
        (5, "e", "string"), (6, "f", "string"), (7, "g", "double"),
    ]


def test_generate_features_writes_audits(spark, sf001):
    from barwise.operators import features
    from barwise.plans import bars

    out = tempfile.mkdtemp(prefix="features-")
    matrix = bars.generate_features(spark, sf001, out_dir=out)
    assert_same_rows(matrix, sf001, features.GENERATE_FEATURES_SQL)
    assert_same_rows(storage.read_current(spark, out, "warmup_audit"), sf001, features.WARMUP_AUDIT_SQL)
    assert_same_rows(storage.read_current(spark, out, "row_accounting"), sf001, features.ROW_ACCOUNTING_SQL)
    names = [r.feature for r in storage.read_current(spark, out, "feature_names").orderBy("position").collect()]
    assert names == features.DEFAULT_SETTINGS.feature_names()


def test_bar_table_export_csv_round_trip(spark, odd):
    from barwise.operators import cleaning, labels
    from barwise.plans.common import clean

    out = tempfile.mkdtemp(prefix="export-")
    counts = {r.table_name: r.rows for r in ingest.bar_table_export(spark, odd, out_dir=out, fmt="csv").collect()}
    back_clean = ingest.read_bars(spark, f"{out}/clean", "csv")
    back_labeled = ingest.read_bars(spark, f"{out}/labeled", "csv", labeled=True)
    expected_clean = clean(spark, odd)
    expected_labeled = labels.label_bars(expected_clean)
    assert counts == {"clean": expected_clean.count(), "labeled": expected_labeled.count()}
    assert_same_rows(back_clean, odd, cleaning.CLEAN_BARS_SQL)
    assert_same_rows(back_labeled, odd, labels.LABEL_BARS_SQL)


def test_generate_features_as_csv(spark, odd):
    from barwise.operators import features
    from barwise.plans import bars

    out = tempfile.mkdtemp(prefix="features-")
    assert_same_rows(bars.generate_features(spark, odd, out_dir=out, fmt="csv"), odd, features.GENERATE_FEATURES_SQL)


def test_raw_csv_rows_keep_file_order(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "raw")
    # Made-up raw vendor rows, numbered in the order they are written.
    rows = spark.range(3000).select(
        F.col("id").alias("n"),
        F.format_string("2024-%02d-%02d", (F.col("id") % 12) + 1, (F.col("id") % 28) + 1).alias("Date"),
        F.lit(1.0).alias("Open"), F.lit(2.0).alias("High"), F.lit(0.5).alias("Low"),
        (F.col("id") % 7).cast("double").alias("Close"), F.lit("12").alias("Volume"),
        F.when(F.col("id") == 5, F.lit("N/A")).otherwise(F.lit("1.0")).alias("Adj Close"),
    )
    rows.repartitionByRange(3, "n").sortWithinPartitions("n").write.option("header", True).csv(path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        bars = csv_io.read_raw_bars_csv(spark, path, symbol=" abc ")
        (raw,) = csv_io.with_file_order(csv_io.read_by_header(spark, path))
        assert raw.where(F.col("seq") != F.col("n").cast("bigint")).isEmpty()
        assert bars.select("seq").distinct().count() == 3000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    first = bars.where("seq = 5").first()
    assert first.symbol == "ABC" and first.adj_close is None and first.volume == 12.0
    assert {"symbol", "seq", "date", "open", "high", "low", "close", "volume", "adj_close", "raw_symbol", "raw_date"} == set(bars.columns)


def test_cleaning_and_labeling_write_their_reports(spark, odd, tmp_path):
    out = str(tmp_path / "clean")
    assert bars.clean_bars(spark, odd, out).count() == storage.read_current(spark, out, "clean").count()
    missing = {r.column_name: r.missing for r in storage.read_current(spark, out, "missing_cells").collect()}
    deliveries = usable_rows(read_feed(spark, odd)).dropDuplicates(["seq"])
    assert missing == {c: deliveries.where(f"{c} IS NULL").count() for c in BAR_VALUE_COLUMNS}
    assert storage.read_current(spark, out, "negative_values").count() > 0
    out = str(tmp_path / "labeled")
    rows = bars.label_bars(spark, odd, out).count()
    counts = storage.read_current(spark, out, "class_counts").collect()
    assert sum(r.class_0 + r.class_1 for r in counts) == rows
    report = storage.read_current(spark, out, "label_report").collect()
    assert sum(r.labeled_rows for r in report) == rows and all(r.passed == (r.labeled_rows > 0) for r in report)


def _write_csv(folder, name: str, lines: list[str]) -> None:
    folder.mkdir(exist_ok=True)
    data = "\n".join(lines).encode() + b"\n"
    (folder / name).write_bytes(gzip.compress(data) if name.endswith(".gz") else data)


def test_raw_files_with_different_headers(spark, tmp_path):
    # Made-up vendor files: other field order and case, further fields, no adjusted close, and an equal line twice.
    _write_csv(tmp_path / "in", "1.csv", ["Symbol,Date,Open,High,Low,Close,Volume", "a,2024-01-02,1,2,0.5,1.5,10", "a,2024-01-02,1,2,0.5,1.5,10"])
    _write_csv(tmp_path / "in", "2.csv.gz", ["ADJ CLOSE,CLOSE,DATE,Extra,SYMBOL,LOW,HIGH,VOLUME,OPEN", "1.4,1.6,2024-01-02,x, A ,0.4,2.1,11,1.1"])
    _write_csv(tmp_path / "in", "3.csv", ["Symbol,Date,Open,High,Low,Close,Volume", "A,2024-01-02,,,,1.7,12", "A,2024-01-03,1,2,0.5,3.4,13"])
    rows = csv_io.read_raw_bars_csv(spark, str(tmp_path / "in")).orderBy("seq").collect()
    assert [(r.seq, r.symbol, r.open, r.close, r.volume, r.adj_close) for r in rows] == [
        (0, "A", 1.0, 1.5, 10.0, None), (1, "A", 1.0, 1.5, 10.0, None), (2, "A", 1.1, 1.6, 11.0, 1.4),
        (3, "A", None, 1.7, 12.0, None), (4, "A", 1.0, 3.4, 13.0, None),
    ]
    labeled = ingest.vendor_csv_backfill(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    assert [(r.symbol, r.open, r.close, r.adj_close, r.next_day_return, r.target) for r in labeled] == [("A", 1.1, 1.7, 1.4, 1.0, 1)]


def test_a_raw_file_without_a_required_field_changes_nothing(spark, tmp_path):
    _write_csv(tmp_path / "in", "1.csv", ["Symbol,Date,Open,High,Low,Close,Volume", "a,2024-01-02,1,2,0.5,1.5,10"])
    _write_csv(tmp_path / "in", "2.csv", ["Symbol,Date,Open,High,Low,Close", "a,2024-01-03,1,2,0.5,1.5"])
    with pytest.raises(ValueError, match="volume"):
        ingest.vendor_csv_backfill(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_feature_rows_are_written_once(spark, sf001, tmp_path):
    out = str(tmp_path / "features")
    matrix = bars.generate_features(spark, sf001, out_dir=out)
    assert storage.read_current(spark, out, "features").drop("position").columns == matrix.columns
    written = {p.name for p in Path(storage.current_version(spark, out)).iterdir()}
    assert written == {"features", "incomplete_rows", "warmup_audit", "row_accounting", "feature_names"}
    total = storage.read_current(spark, out, "row_accounting").where("symbol IS NULL").first()
    assert storage.read_current(spark, out, "incomplete_rows").count() == total.dropped_rows
    assert matrix.count() == total.output_rows

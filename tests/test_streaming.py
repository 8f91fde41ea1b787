"""Streaming jobs: any batch split and a restart give the same final result as SQL."""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest

from barwise.sources import vendor
from barwise.streaming import jobs
from compare import assert_same_rows


def land_in_chunks(src_dir: str, table: str, order: str, chunks: int) -> tuple[str, list[str]]:
    """Split a landed table into files in landing order; return the folder and the file names."""
    data = pq.read_table(os.path.join(src_dir, f"{table}.parquet")).sort_by(order)
    landing = tempfile.mkdtemp(prefix="landing-")
    size = -(-data.num_rows // chunks)
    names = []
    for i in range(chunks):
        names.append(f"{table}-{i:03d}.parquet")
        pq.write_table(data.slice(i * size, size), os.path.join(landing, "." + names[-1]))
    return landing, names


def release(landing: str, names: list[str]) -> None:
    """Make hidden chunk files visible to the stream, one after another."""
    for n in names:
        os.rename(os.path.join(landing, "." + n), os.path.join(landing, n))
        time.sleep(0.02)


CASES = [
    ("bar_feed_stream_upsert", jobs.bar_feed_stream_upsert, jobs.BAR_FEED_STREAM_UPSERT_SQL),
    ("stream_latest_bars", jobs.stream_latest_bars, jobs.STREAM_LATEST_BARS_SQL),
    ("stream_quality_counters", jobs.stream_quality_counters, jobs.STREAM_QUALITY_COUNTERS_SQL),
    ("stream_daily_symbol_counts", jobs.stream_daily_symbol_counts, jobs.STREAM_DAILY_SYMBOL_COUNTS_SQL),
    ("stream_late_arrivals", jobs.stream_late_arrivals, jobs.STREAM_LATE_ARRIVALS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_in_batches_with_restart(spark, odd, name, job, sql):
    landing, names = land_in_chunks(odd, "bar_feed", "seq", 4)
    out = tempfile.mkdtemp(prefix="stream-")
    release(landing, names[:2])
    job(spark, landing, out_dir=out, max_files_per_trigger=1)
    release(landing, names[2:])
    result = job(spark, landing, out_dir=out, max_files_per_trigger=1)
    assert_same_rows(result, odd, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_one_shot(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


def test_vendor_frames_stream_equals_batch(spark, sf001):
    landing, names = land_in_chunks(sf001, "vendor_frames", "frame_id", 3)
    out = tempfile.mkdtemp(prefix="stream-")
    release(landing, names[:1])
    jobs.stream_vendor_frames_ingest(spark, landing, out_dir=out, max_files_per_trigger=1)
    release(landing, names[1:])
    result = jobs.stream_vendor_frames_ingest(spark, landing, out_dir=out, max_files_per_trigger=1)
    assert_same_rows(result, sf001, vendor.VENDOR_FRAMES_INGEST_SQL)

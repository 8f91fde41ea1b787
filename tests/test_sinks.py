"""Streaming sinks: a replayed micro-batch changes nothing."""

from __future__ import annotations

import os
import tempfile

from barwise.sources import storage
from barwise.streaming.feed_stream import BatchFolderSink, KeyedTableSink


def test_keyed_sink_upserts_and_replays_idempotently(spark):
    sink = KeyedTableSink(tempfile.mkdtemp(prefix="sink-"), ["k"])
    first = spark.createDataFrame([(1, 10), (None, 5)], "k int, v int")
    second = spark.createDataFrame([(1, 11), (2, 7)], "k int, v int")
    sink(first, 0)
    sink(second, 1)
    sink(second, 1)
    got = sorted((r.k if r.k is not None else -1, r.v) for r in sink.read(spark).collect())
    assert got == [(-1, 5), (1, 11), (2, 7)]


def test_batch_folder_sink_replaces_a_replayed_batch(spark):
    out = tempfile.mkdtemp(prefix="sink-")
    sink = BatchFolderSink(out)
    sink(spark.createDataFrame([(1,), (2,)], "x int"), 0)
    sink(spark.createDataFrame([(1,), (2,)], "x int"), 0)
    sink(spark.createDataFrame([(3,)], "x int"), 1)
    assert sorted(r.x for r in sink.read(spark, "x int").collect()) == [1, 2, 3]


def test_keyed_sink_keeps_only_its_latest_version(spark):
    root = tempfile.mkdtemp(prefix="sink-")
    sink = KeyedTableSink(root, ["k"])
    for i in range(4):
        sink(spark.createDataFrame([(i, i)], "k int, v int"), i)
    assert len(storage.committed_tokens(spark, root)) == 1
    assert len([d for d in os.listdir(root) if d.startswith("v-")]) == 1
    assert sorted(r.k for r in sink.read(spark).collect()) == [0, 1, 2, 3]

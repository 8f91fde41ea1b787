"""Passages that occur more than once anywhere in a corpus, removed to the byte.

A byte goes when a string of ``length`` bytes that covers it also starts
somewhere else. Suffixes are compared by prefix polynomial hashes, so any two
strings compare in one step whatever their length, and the extent of a common
passage is narrowed down by halving:

1. Every start belongs to the rarest-looking short string in its window, its
   anchor. Equal windows have equal anchors at equal distance, so starts with
   one anchor form a run, and only runs whose anchor occurs again matter.
2. A run that occurs again as a whole is settled. The others, at the ends of
   common passages, are cut into shorter runs and compared again, down to
   single starts.

Every comparison is a count of runs with equal hashes, and equal hashes only count
where a cryptographic digest of the bytes agrees. Runs are summed up by hash before
they move, and joins split a string that very many documents share over tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.steps import read_corpus, stored
from barwise.llm.text import mix, powers, slices, smallest

LENGTH = 400
ANCHOR = 64
SHORTER_RUNS = (16, 1)

_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(400).integers(1, 2**64, 256, dtype=np.uint64)
# A document is known by its id and a mark of its text, as two texts may have one id.
_DOC = "doc struct<doc_id: long, mark: long>"


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    return powers(base, n)


class PrefixHashes:
    """Hashes of any part of a byte string from its prefix hashes."""

    def __init__(self, data: np.ndarray) -> None:
        size = 1 << max(len(data), 1).bit_length()
        codes = _CODES[data] * _powers(_BASE, size)[: len(data)]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes, dtype=np.uint64)])
        self.shift = _powers(pow(_BASE, -1, 2**64), size)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.shift[start] + (end - start).astype(np.uint64))


def _digests(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A cryptographic digest of each part of ``data``, as a number."""
    view = memoryview(data)
    parts = (blake2b(view[a:b], digest_size=8).digest() for a, b in zip(start.tolist(), end.tolist()))
    return np.frombuffer(b"".join(parts), np.uint64)


def _columns(ids: pa.Array, owner: np.ndarray, *numbers: np.ndarray) -> pa.RecordBatch:
    arrays = [ids.take(pa.array(owner)), *(pa.array(x.view(np.int64) if x.dtype == np.uint64 else x) for x in numbers)]
    return pa.RecordBatch.from_arrays(arrays, ["doc", "first", "last", "at", "part", "whole", "digest"])


def _anchored(length: int, anchor: int) -> Callable:
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slices(batch):
                if len(data) < length:
                    continue
                hashes = PrefixHashes(data)
                begins = np.arange(len(data) - anchor + 1)
                bits = np.uint64(len(data).bit_length())
                keys = hashes.of(begins, begins + anchor) >> bits << bits | begins.astype(np.uint64)
                at = (smallest(keys, length - anchor + 1) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
                sizes = np.diff(offsets)
                owner = np.repeat(np.arange(len(sizes)), sizes)[: len(at)]
                inside = np.arange(len(at)) + length <= offsets[1:][owner]
                change = np.ones(len(at), bool)
                change[1:] = (at[1:] != at[:-1]) | (owner[1:] != owner[:-1])
                first = np.flatnonzero(change & inside)
                # A run ends where the next one or the first start without a full window begins.
                stops = np.flatnonzero(np.append(change | ~inside, True))
                last = stops[np.searchsorted(stops, first, "right")] - 1
                own, base = owner[first], offsets[:-1][owner[first]]
                at = at[first]
                whole = hashes.of(first, last + length) + mix((at - first).astype(np.uint64)), _digests(data, first, last + length)
                yield _columns(part.column("doc"), own, first - base, last - base, at - base, hashes.of(at, at + anchor), *whole)

    return runs


def _shorter(length: int, width: int) -> Callable:
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slices(batch, "passage", 1 << 20):
                hashes = PrefixHashes(data)
                starts = np.diff(offsets) - length + 1
                own = np.repeat(np.arange(len(starts)), starts)
                base = offsets[:-1][own]
                place = np.arange(len(own)) - np.repeat(np.cumsum(starts) - starts, starts) + base
                shift = part.column("first").to_numpy()[own] - base
                at = part.column("at").to_numpy()[own] - shift
                slot = (at - place) // width
                change = np.ones(len(own), bool)
                change[1:] = (slot[1:] != slot[:-1]) | (own[1:] != own[:-1])
                first = np.flatnonzero(change)
                last = place[np.append(first[1:], len(own)) - 1]
                own, at, shift, slot, first = own[first], at[first], shift[first], slot[first], place[first]
                core = at - slot * width
                shared = hashes.of(core, core - width + 1 + length) + mix(slot.astype(np.uint64))
                whole = hashes.of(first, last + length) + mix((at - first).astype(np.uint64)), _digests(data, first, last + length)
                yield _columns(part.column("doc"), own, first + shift, last + shift, at + shift, shared, *whole)

    return runs


def _cut(length: int) -> Callable:
    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, runs in zip(*(batch.column(c) for c in ("doc", "text", "runs"))):
                data = text.as_buffer().to_pybytes()
                rows += [
                    (doc.as_py(), r["first"], r["at"], data[r["first"] : r["last"] + length]) for r in runs.as_py()
                ]
            if rows:
                names = ["doc", "first", "at", "passage"]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    return passages


def _settle(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs that occur again as a whole, and one run of every kind that may share only a part with another kind."""
    # Written first, so that the joins read both sides from a shuffle and can split a frequent part over tasks.
    parts = stored(runs.groupBy("part").agg(F.count("*").alias("n")).where("n > 1").select("part"), "parts")
    shared = stored(runs.join(parts, "part", "left_semi"), "shared")
    whole = ["whole", "digest"]
    kinds = stored(
        shared.groupBy("part", *whole).agg(F.count("*").alias("n"), F.min(F.struct("doc", "first", "last", "at")).alias("run")),
        "kinds",
    )
    mixed = kinds.groupBy("part").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 AND least = 1")
    mixed = stored(mixed.select("part"), "mixed")
    found = shared.join(kinds.where("n > 1").select(*whole), whole, "left_semi").select("doc", "first", "last")
    return found, kinds.join(mixed, "part", "left_semi").select("run.*")


def repeated_runs(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc, first, last``: runs of starts whose next ``length`` bytes also start elsewhere. ``docs``: ``doc, text``."""
    schema = f"{_DOC}, first long, last long, at long, part long, whole long, digest long"
    anchored = stored(docs.select("doc", "text").mapInArrow(_anchored(length, ANCHOR), schema), "runs")
    found, rest = _settle(anchored)
    runs = rest.groupBy("doc").agg(F.collect_list(F.struct("first", "last", "at")).alias("runs"))
    passages = stored(
        docs.select("doc", "text").join(runs, "doc").mapInArrow(
            _cut(length), f"{_DOC}, first long, at long, passage binary"
        ),
        "passages",
    )
    for width in SHORTER_RUNS:
        shorter = stored(passages.mapInArrow(_shorter(length, width), schema), "runs")
        settled, rest = _settle(shorter)
        found = found.union(settled)
        if width > 1:
            whole = passages.withColumnRenamed("first", "begin").drop("at")
            inside = (F.col("first") >= F.col("begin")) & (
                F.col("last") + length <= F.col("begin") + F.octet_length("passage")
            )
            part = F.substring("passage", F.col("first") - F.col("begin") + 1, F.col("last") - F.col("first") + length)
            passages = stored(
                rest.join(whole, "doc").where(inside).select("doc", "first", "at", part.alias("passage")), "passages"
            )
    return found


def _strip(length: int) -> Callable:
    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            for text, runs in zip(batch.column("text"), batch.column("runs")):
                data, own, at = text.as_buffer().to_pybytes(), [], 0
                for first, last in sorted((r["first"], r["last"] + length) for r in runs.as_py() or []):
                    if own and first <= own[-1][1]:
                        own[-1][1] = max(own[-1][1], last)
                    else:
                        own.append([first, last])
                parts = []
                for first, last in own:
                    parts.append(data[at:first])
                    at = last
                kept.append(b"".join([*parts, data[at:]]))
                spans.append([{"start": a, "end": b} for a, b in own])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            arrays = [batch.column("doc_id"), batch.column("n_bytes"), pa.array(spans, kind), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_bytes", "removed", "kept"])

    return strip


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, removed`` (spans of bytes) and ``kept``, the remaining bytes.

    Null texts count as empty. Every row is a document of its own, also where rows
    share a ``doc_id`` or are equal; rows without an id are left as they are. Other
    columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    docs = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    docs = docs.withColumn("doc", F.struct("doc_id", F.xxhash64("text").alias("mark")))
    runs = repeated_runs(docs.where("doc_id IS NOT NULL"), length)
    runs = runs.groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    return (
        docs.withColumn("n_bytes", F.octet_length("text").cast("long"))
        .join(runs, "doc", "left")
        .select("doc_id", "n_bytes", "text", "runs")
        .mapInArrow(
            _strip(length), "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
        )
    )


def strip_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that occur more than once."""
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return remove_repeats(read_corpus(spark, tables_dir)).select(
        "doc_id",
        "n_bytes",
        size.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        # A cut inside a character leaves bytes that are no text; they show as replacement characters.
        F.make_valid_utf8(F.col("kept").cast("string")).alias("kept_text"),
    )

"""Passages that a document copies from earlier ones, removed to the word.

A word goes when ``length`` consecutive words that cover it also stand in a document
with a smaller id. Suffix automata decide that: an automaton of a piece of reference
text knows every string of words in it, and streaming a document through it gives, at
every word, the longest string ending there that the reference contains.

No automaton of a whole corpus would fit anywhere, so the reference comes in shards:

1. Every string of ``length`` words belongs to the rarest-looking short string inside
   it, its anchor. Starts with one anchor form a run. Runs whose anchor another document
   has too are compared by hashes, as a whole and where they differ start by start.
   That tells in which document a copied passage stands first.
2. First copies are the reference, in shards of ``SHARD_WORDS`` words of one document.
   Copies are sent to the shard they come from. A shard with many copies is sent to
   several tasks, each of which streams some of them through its automaton.

Texts are dealt out once; afterwards only runs, and the passages found, move.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.steps import dealt, read_corpus, stored
from barwise.llm.text import CASED_CODES, mix, powers, slices, smallest, word_hashes

LENGTH = 50
ANCHOR = 8
SHARD_WORDS = 1 << 15
# Words of copies that one task streams through a shard's automaton.
TASK_WORDS = 1 << 22

_BASE = 0x9E3779B97F4A7C15
_DOC = ["doc_id", "mark"]
_SOURCE = ["source", "source_mark", "shard", "share"]


class SuffixAutomaton:
    """All strings of words in the passages added to it."""

    def __init__(self) -> None:
        self.next: list[dict] = [{}]
        self.link, self.size, self.last = [-1], [0], 0

    def _add(self, word: object) -> None:
        new, at = len(self.next), self.last
        self.next.append({})
        self.link.append(0)
        self.size.append(self.size[at] + 1)
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            follower = self.next[at][word]
            if self.size[follower] == self.size[at] + 1:
                self.link[new] = follower
            else:
                copy = len(self.next)
                self.next.append(dict(self.next[follower]))
                self.link.append(self.link[follower])
                self.size.append(self.size[at] + 1)
                self.link[follower] = self.link[new] = copy
                while at >= 0 and self.next[at].get(word) == follower:
                    self.next[at][word] = copy
                    at = self.link[at]
        self.last = new

    def add(self, passage: Iterable[bytes]) -> None:
        for word in passage:
            self._add(word)
        self._add(object())  # no string reaches from one passage into the next

    def spans(self, words: Iterable[bytes], length: int) -> list[list[int]]:
        """The parts of ``words`` that common strings of at least ``length`` words cover."""
        following, link, size = self.next, self.link, self.size
        at, matched, found = 0, 0, []
        for end, word in enumerate(words, 1):
            after = following[at].get(word)
            while after is None and at:
                at = link[at]
                matched = size[at]
                after = following[at].get(word)
            if after is None:
                continue
            at, matched = after, matched + 1
            if matched >= length:
                if found and end - matched <= found[-1][1]:
                    found[-1][1] = end
                else:
                    found.append([end - matched, end])
        return found


class _WordHashes:
    """Hashes of any string of consecutive words."""

    def __init__(self, words: np.ndarray) -> None:
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers(_BASE, len(words)), dtype=np.uint64)])
        self.shift = powers(pow(_BASE, -1, 2**64), len(words) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.shift[start] + (end - start).astype(np.uint64))


def _runs(length: int, anchor: int) -> Callable:
    """Runs of starts with one anchor: ``first`` and ``last`` word they start at, hashes of anchor and of all they cover."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slices(batch):
                words, before = word_hashes(data, offsets, CASED_CODES)
                if len(words) < length:
                    continue
                hashes, begins = _WordHashes(words), np.arange(len(words) - anchor + 1)
                bits = np.uint64(len(words).bit_length())
                keys = hashes.of(begins, begins + anchor) >> bits << bits | begins.astype(np.uint64)
                at = (smallest(keys, length - anchor + 1) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
                owner = np.repeat(np.arange(len(before) - 1), np.diff(before))[: len(at)]
                inside = np.arange(len(at)) + length <= before[1:][owner]
                change = np.ones(len(at), bool)
                change[1:] = (at[1:] != at[:-1]) | (owner[1:] != owner[:-1])
                first = np.flatnonzero(change & inside)
                stops = np.flatnonzero(np.append(change | ~inside, True))
                last = stops[np.searchsorted(stops, first, "right")] - 1
                own, at = owner[first], at[first]
                base, ids = before[:-1][own], part.select(_DOC).take(pa.array(own))
                whole = hashes.of(first, last + length) + mix((at - first).astype(np.uint64))
                numbers = [first - base, last - base, hashes.of(at, at + anchor).view(np.int64), whole.view(np.int64)]
                arrays = [ids.column("doc_id"), ids.column("mark"), *map(pa.array, numbers)]
                yield pa.RecordBatch.from_arrays(arrays, [*_DOC, "first", "last", "anchor", "whole"])

    return runs


def _starts(length: int) -> Callable:
    """Every start in ``runs`` with the hash of its ``length`` words."""

    def starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slices(batch):
                words, before = word_hashes(data, offsets, CASED_CODES)
                hashes, runs = _WordHashes(words), part.column("runs")
                own = np.repeat(np.arange(len(part)), np.diff(runs.offsets.to_numpy()))
                first, last = (runs.flatten().field(c).to_numpy() for c in ("first", "last"))
                n = last - first + 1
                place = np.repeat(first, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                own = np.repeat(own, n)
                at = place + before[:-1][own]
                ids = part.select(_DOC).take(pa.array(own))
                arrays = [ids.column("doc_id"), ids.column("mark"), pa.array(place), pa.array(hashes.of(at, at + length).view(np.int64))]
                yield pa.RecordBatch.from_arrays(arrays, [*_DOC, "first", "whole"])

    return starts


def _first_copies(texts: DataFrame, length: int) -> DataFrame:
    """``doc_id, mark, first, last``: copied starts, and where they stand first: ``source, source_mark, source_first``."""
    searched = texts.where("doc_id IS NOT NULL")
    runs = stored(
        searched.mapInArrow(_runs(length, min(ANCHOR, length)), "doc_id long, mark long, first long, last long, anchor long, whole long"),
        "runs",
    )
    # Written first, so that the joins read both sides from a shuffle and can split a frequent anchor over tasks.
    anchors = runs.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    anchors = stored(anchors.select("anchor"), "anchors")
    shared = stored(runs.join(anchors, "anchor", "left_semi"), "shared")
    source = F.min(F.struct("doc_id", "mark", "first")).alias("s")
    named = [F.col("s.doc_id").alias("source"), F.col("s.mark").alias("source_mark"), F.col("s.first").alias("source_first")]
    kinds = stored(shared.groupBy("anchor", "whole").agg(source), "kinds")
    copies = shared.join(kinds, ["anchor", "whole"]).where("doc_id > s.doc_id").select(*_DOC, "first", "last", *named)
    # Runs that stand here first, but whose anchor has other runs too, may still share a part with them.
    mixed = stored(kinds.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "mixed")
    firsts = kinds.join(mixed, "anchor", "left_semi").select("anchor", "whole", F.col("s.doc_id").alias("doc_id"))
    unsettled = shared.join(firsts, ["anchor", "whole", "doc_id"], "left_semi").groupBy(*_DOC)
    unsettled = texts.join(unsettled.agg(F.collect_list(F.struct("first", "last")).alias("runs")), _DOC)
    starts = stored(unsettled.mapInArrow(_starts(length), "doc_id long, mark long, first long, whole long"), "starts")
    again = starts.groupBy("whole").agg(source, F.max("doc_id").alias("b")).where("s.doc_id < b").drop("b")
    again = starts.join(again, "whole").where("doc_id > s.doc_id")
    return copies.unionByName(again.select(*_DOC, "first", F.col("first").alias("last"), *named))


def _joined(ranges: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Ranges that overlap or touch, as one."""
    begin = end = None
    for a, b in sorted(ranges):
        if end is not None and a <= end:
            end = max(end, b)
            continue
        if end is not None:
            yield begin, end
        begin, end = a, b
    if end is not None:
        yield begin, end


def _passages(length: int) -> Callable:
    """The words of a document's copies, and of what others copy from it, addressed to the shard that compares them."""
    names = [*_SOURCE, "asks", *_DOC, "begin", "passage"]

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                doc_id, mark, text = (batch.column(c)[i].as_py() for c in (*_DOC, "text"))
                words, to = text.encode().split(), {}
                for r in batch.column("ranges")[i].as_py():
                    to.setdefault((*(r[c] for c in _SOURCE), r["asks"]), []).append((r["first"], r["last"] + length))
                rows = [(*key, doc_id, mark, a, b" ".join(words[a:b])) for key, ranges in to.items() for a, b in _joined(ranges)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    return passages


def _matched(length: int) -> Callable:
    """Streams copies through the automaton of their shard. Rows come by shard, reference text first."""

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, automaton = None, None
        for batch in batches:
            found = []
            for *key, asks, doc_id, mark, begin, passage in zip(*(c.to_pylist() for c in batch.columns)):
                if key != shard:
                    shard, automaton = key, SuffixAutomaton()
                words = passage.split()
                if asks:
                    found += [(doc_id, mark, begin + a, begin + b) for a, b in automaton.spans(words, length)]
                else:
                    automaton.add(words)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], [*_DOC, "start", "end"])

    return matched


def _strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        sizes, removed, kept = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            words, left, at = text.as_py().encode().split(), [], 0
            own = list(_joined([(s["start"], s["end"]) for s in spans.as_py() or []]))
            for start, end in own:
                left += words[at:start]
                at = end
            sizes.append(len(words))
            removed.append([{"start": a, "end": b} for a, b in own])
            kept.append(b" ".join(left + words[at:]).decode())
        arrays = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, kind), pa.array(kept, pa.string())]
        yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_words", "removed", "kept_text"])


def remove_copies(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per document: ``doc_id, n_words, removed`` (spans of words) and ``kept_text``, the rest joined by blanks.

    Words are separated by the six ASCII white-space characters and compared as they
    are. Null texts have no words. Rows without ``doc_id`` are left as they are and
    nobody copies from them. Rows with one ``doc_id`` do not copy from each other. Other
    columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long"), text.alias("text")).withColumn("mark", F.xxhash64("text"))
    texts = dealt(texts, "texts", *_DOC)
    shard = F.floor(F.col("source_first") / SHARD_WORDS).alias("shard")
    copies = stored(_first_copies(texts, length).select("*", shard), "copies")
    # One row per shard whose copies would keep a task busy for long.
    busy = copies.groupBy("source", "source_mark", "shard").agg(F.sum(F.col("last") - F.col("first") + length).alias("n"))
    busy = busy.where(F.col("n") > TASK_WORDS).withColumn("tasks", F.ceil(F.col("n") / TASK_WORDS)).drop("n")
    copies = copies.join(busy, ["source", "source_mark", "shard"], "left").withColumn("tasks", F.coalesce("tasks", F.lit(1).cast("long")))
    asks = copies.withColumn("share", F.pmod(F.xxhash64(*_DOC), "tasks")).withColumn("asks", F.lit(True))
    width = F.col("last") - F.col("first")
    reference = copies.select(
        F.col("source").alias("doc_id"), F.col("source_mark").alias("mark"), F.col("source_first").alias("first"),
        (F.col("source_first") + width).alias("last"), "source", "source_mark", "shard", "tasks", F.lit(False).alias("asks"),
    ).distinct().withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1)))
    row = F.struct("first", "last", *_SOURCE, "asks")
    ranges = asks.select(*_DOC, row.alias("r")).unionByName(reference.select(*_DOC, row.alias("r")))
    ranges = ranges.groupBy(*_DOC).agg(F.collect_list("r").alias("ranges"))
    addressed = "source long, source_mark long, shard long, share long, asks boolean, doc_id long, mark long, begin long, passage binary"
    passages = texts.join(ranges, _DOC).mapInArrow(_passages(length), addressed)
    spans = passages.repartition(*_SOURCE).sortWithinPartitions(*_SOURCE, "asks").mapInArrow(
        _matched(length), "doc_id long, mark long, start long, end long"
    )
    spans = spans.groupBy(*_DOC).agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return texts.join(spans, _DOC, "left").select("doc_id", "text", "spans").mapInArrow(
        _strip, "doc_id long, n_words long, removed array<struct<start: long, end: long>>, kept_text string"
    )


def strip_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages it copies from earlier ones."""
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return remove_copies(read_corpus(spark, tables_dir)).select(
        "doc_id", "n_words", size.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"), "kept_text"
    )

"""Exact duplicates: who owns a text, decided in compressed radix tries.

White space is taken out first. Tasks insert the remaining byte strings into a
Patricia trie whose terminal nodes hold the row that stays (most characters in
the original text, then smallest id) and how many rows share the text. Each
task does this for its own rows before anything moves, so thousands of copies
leave it as one row. The owners then meet by length and content hash, where
tries settle them. When a trie holds too many bytes, its largest subtrees are
passed on and freed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.steps import read_corpus

TRIE_BYTES = 32 << 20
_OWNERS = "size long, text_sha256 string, text binary, n_chars long, doc_id long, copies long"
_ARROW = pa.schema(
    [("size", pa.int64()), ("text_sha256", pa.string()), ("text", pa.binary()),
     ("n_chars", pa.int64()), ("doc_id", pa.int64()), ("copies", pa.int64())]
)


def _common(a: bytes, b: bytes, at: int) -> int:
    """How many bytes ``a`` shares with ``b`` from ``at`` on, by binary search."""
    low, high = 0, min(len(a), len(b) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[at + low : at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _better(a: tuple, b: tuple) -> tuple:
    """The owner that stays: most characters, then smallest id, a missing id last."""
    return min(a, b, key=lambda x: (-x[0], x[1] is None, x[1] or 0))


class OwnerTrie:
    """Byte strings in a Patricia trie; a node is ``[children by first byte, owner, copies]``."""

    def __init__(self) -> None:
        self.root: list = [{}, None, 0]
        self.held: dict[int, int] = {}

    def add(self, text: bytes, owner: tuple, copies: int = 1) -> None:
        node, at = self.root, 0
        while at < len(text):
            edge = node[0].get(text[at])
            if edge is None:
                leaf = [{}, None, 0]
                node[0][text[at]] = (text[at:], leaf)
                self.held[text[0]] = self.held.get(text[0], 0) + len(text) - at + 400
                node, at = leaf, len(text)
                break
            label, child = edge
            if text.startswith(label, at):
                node, at = child, at + len(label)
                continue
            same = _common(label, text, at)
            fork = [{label[same]: (label[same:], child)}, None, 0]
            node[0][text[at]] = (label[:same], fork)
            node, at = fork, at + same
        node[1] = owner if node[1] is None else _better(node[1], owner)
        node[2] += copies

    def size(self) -> int:
        return sum(self.held.values())

    def take(self, keep: int = 0) -> Iterator[tuple[bytes, tuple, int]]:
        """Hand over and free the largest subtrees until ``keep`` bytes are left; 0 takes all."""
        if not keep and self.root[1] is not None:
            yield b"", self.root[1], self.root[2]
            self.root[1:] = [None, 0]
        while self.held and self.size() >= max(keep, 1):
            first = max(self.held, key=self.held.get)
            del self.held[first]
            stack = [(b"", *self.root[0].pop(first))]
            while stack:
                before, label, (children, owner, copies) = stack.pop()
                text = before + label
                if owner is not None:
                    yield text, owner, copies
                stack += [(text, *edge) for edge in children.values()]


def _batches(rows: Iterator[tuple[bytes, tuple, int]]) -> Iterator[pa.RecordBatch]:
    out, held = [], 0
    for text, (n_chars, doc_id), copies in rows:
        out.append((len(text), hashlib.sha256(text).hexdigest(), text, n_chars, doc_id, copies))
        held += len(text) + 200
        if held > 4 << 20:
            yield _batch(out)
            out, held = [], 0
    if out:
        yield _batch(out)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW)], schema=_ARROW)


def _own_copies(limit: int) -> Callable:
    """Merges a task's own copies; a text may leave it more than once."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = OwnerTrie()
        for batch in batches:
            texts, chars, ids = (batch.column(c) for c in ("text", "n_chars", "doc_id"))
            for text, n, i in zip(texts, chars.to_pylist(), ids.to_pylist()):
                trie.add(text.as_py(), (n, i))
                if trie.size() > limit:
                    yield from _batches(trie.take(limit // 2))
        yield from _batches(trie.take())

    return merge


def _owners(limit: int) -> Callable:
    """Settles owners that arrive ordered by size and hash; equal texts are neighbours."""

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, last = OwnerTrie(), None
        for batch in batches:
            keys = zip(batch.column("size").to_pylist(), batch.column("text_sha256").to_pylist())
            rest = (batch.column(c).to_pylist() for c in ("n_chars", "doc_id", "copies"))
            for key, text, n, i, copies in zip(keys, batch.column("text"), *rest):
                if key != last and trie.size() > limit:
                    yield from map(_without_text, _batches(trie.take()))
                trie.add(text.as_py(), (n, i), copies)
                last = key
        yield from map(_without_text, _batches(trie.take()))

    return settle


def _without_text(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.select(["size", "text_sha256", "doc_id", "copies"]).rename_columns(
        ["size", "text_sha256", "keep_id", "group_size"]
    )


def exact_duplicates(docs: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical without white space (space, tab,
    line feed, vertical tab, form feed, carriage return). Null texts count as
    empty and equal each other. Rows without a ``doc_id`` take part, and are
    kept only where no other row of the group has one. Other columns are
    ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long"),
        F.length(text).cast("long").alias("n_chars"),
        F.translate(text, " \t\n\v\f\r", "").cast("binary").alias("text"),
    )
    owners = (
        rows.mapInArrow(_own_copies(trie_bytes), _OWNERS)
        .repartition("size", "text_sha256")
        .sortWithinPartitions("size", "text_sha256")
        .mapInArrow(_owners(trie_bytes), "size long, text_sha256 string, keep_id long, group_size long")
    )
    return (
        rows.select("doc_id", F.octet_length("text").cast("long").alias("size"), F.sha2("text", 256).alias("text_sha256"))
        .join(owners, ["size", "text_sha256"])
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )


def mark_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the corpus with the copy of its text that stays."""
    return exact_duplicates(read_corpus(spark, tables_dir))

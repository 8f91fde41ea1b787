"""How much more a document reads like target texts than like the whole corpus.

Two word-pair models share one vocabulary and one smoothing: one is counted
over the target texts, one over all documents. A document's score is the
difference of its mean losses per word under the two, lowest for texts most
like the target. A document's own words are taken out of the counts before it
is scored, so that no text is judged by a model that has seen it.

The models grow with the corpus and never meet in one place. Documents are
dealt once over blocks of bounded size, and the ids of the target texts with them.
A block counts its own words and pairs and sends the counts to cells, each
responsible for a range of the keys. A cell sums over all blocks and answers every
block with what the others counted for its keys, in the block's own order, so that
keys travel only once, and with its share of the corpus and vocabulary sizes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.steps import read_corpus
from barwise.llm.text import mix, slices, word_hashes

BLOCK_BYTES = 16 << 20
# Weight of a word's overall frequency beside the pairs seen, in words.
BACK_OFF = 16.0
_PAIR = np.uint64(0x9E3779B97F4A7C15)
_ONE = np.uint64(1)
_TOTALS = ["words", "target_words", "vocabulary"]
_SCORES = {
    "doc_id": pa.int64(), "n_words": pa.int64(), "target_loss": pa.float64(), "corpus_loss": pa.float64(), "difference": pa.float64()
}


class BlockCounts:
    """The words (even keys) and pairs of neighbouring words (odd keys) of a block's texts."""

    def __init__(self, texts: pa.Table, targets: pa.Table) -> None:
        words, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for batch in texts.combine_chunks().to_batches():
            for _, data, offsets in slices(batch):
                own, before = word_hashes(data, offsets)
                words.append(own)
                sizes.append(np.diff(before))
        word, self.sizes = np.concatenate(words), np.concatenate(sizes)
        self.owner = np.repeat(np.arange(len(self.sizes)), self.sizes)
        # Places of the words that have a word before them in their text.
        self.second = np.flatnonzero(self.owner[1:] == self.owner[:-1]) + 1
        pairs = mix(word[self.second - 1] * _PAIR + word[self.second]) | _ONE
        self.keys, self.at = np.unique(np.concatenate([word << _ONE, pairs]), return_inverse=True)
        self.owners = np.concatenate([self.owner, self.owner[self.second]])
        self.is_target = pc.is_in(texts.column("doc_id"), targets.column("doc_id"), skip_nulls=True).to_numpy()

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        """How often each key occurs in all texts and in the target texts."""
        n = len(self.keys)
        return np.bincount(self.at, minlength=n), np.bincount(self.at[self.is_target[self.owners]], minlength=n)

    def in_own_text(self) -> np.ndarray:
        """For every occurrence, how often its text has the same key."""
        _, same, counts = np.unique(self.owners * len(self.keys) + self.at, return_inverse=True, return_counts=True)
        return counts[same]

    def mean_losses(self, seen: np.ndarray, size: np.ndarray, vocabulary: int) -> np.ndarray:
        """Mean loss per word of every text; ``seen`` and ``size`` are counts without the text itself."""
        n = len(self.owner)
        p = (seen[:n] + 1.0) / (size[self.owner] + vocabulary)
        p[self.second] = (seen[n:] + BACK_OFF * p[self.second]) / (seen[self.second - 1] + BACK_OFF)
        loss = np.bincount(self.owner, -np.log(np.minimum(p, 1)), len(self.sizes))
        return loss / np.maximum(self.sizes, 1)


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers from 0 on, compressed: all lowest bytes first, the mostly empty highest ones last."""
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(packed: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 8 * n, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view("<u8").ravel()


def _ranges(keys: np.ndarray, cells: int) -> Iterator[tuple[int, int, int]]:
    """Every cell with the places where its part of the sorted ``keys`` starts and ends."""
    half = np.uint64(32)
    starts = np.searchsorted((keys >> half) * np.uint64(cells) >> half, np.arange(cells + 1, dtype=np.uint64)).tolist()
    yield from zip(range(cells), starts, starts[1:])


def _count(cells: int) -> Callable:
    def count(texts: pa.Table, targets: pa.Table) -> pa.Table:
        if not len(texts):
            return _table([], ["block", "cell", "n", "keys", "everything", "target"])
        block = BlockCounts(texts, targets)
        number, (everything, target) = texts.column("block")[0].as_py(), block.totals()
        rows = [
            (number, cell, b - a, pack(np.diff(block.keys[a:b], prepend=np.uint64(0))), pack(everything[a:b]), pack(target[a:b]))
            for cell, a, b in _ranges(block.keys, cells)
        ]
        return _table(rows, ["block", "cell", "n", "keys", "everything", "target"])

    return count


def _elsewhere(counts: pa.Table) -> pa.Table:
    """Per block, the counts of its keys in all other blocks, and the cell's words, words of target texts and vocabulary."""
    blocks, cells, sizes = (counts.column(c).to_pylist() for c in ("block", "cell", "n"))
    keys = [np.cumsum(unpack(x, n), dtype=np.uint64) for x, n in zip(counts.column("keys").to_pylist(), sizes)]
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    is_word = distinct & _ONE == 0
    ends, answers, totals = np.cumsum(sizes)[:-1], [], []
    for name in ("everything", "target"):
        own = np.concatenate([unpack(x, n) for x, n in zip(counts.column(name).to_pylist(), sizes)]).astype(np.int64)
        sums = np.bincount(at, own, len(distinct)).astype(np.int64)
        totals.append([int(sums[is_word].sum())] * len(blocks))
        others = sums[at] - own
        answers.append([pack(x) for x in np.split(others, ends)])
    totals.append([int(is_word.sum())] * len(blocks))
    return _table(list(zip(blocks, cells, *totals, *answers)), ["block", "cell", *_TOTALS, "everything", "target"])


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    kinds = [pa.binary() if name in ("keys", "everything", "target") else pa.int64() for name in names]
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _score(cells: int) -> Callable:
    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        # Answers and the ids of target texts come in one table, ids without a cell.
        targets = answers.filter(pc.is_null(answers.column("cell")))
        elsewhere = answers.filter(pc.is_valid(answers.column("cell")))
        if not len(texts):
            return pa.table({c: pa.array([], k) for c, k in _SCORES.items()})
        block = BlockCounts(texts, targets)
        words, target_words, vocabulary = (pc.sum(elsewhere.column(c)).as_py() for c in _TOTALS)
        places = {cell: (a, b) for cell, a, b in _ranges(block.keys, cells)}
        own, losses = block.in_own_text(), []
        for counts, name, n, inside in zip(
            block.totals(), ("everything", "target"), (words, target_words), (np.ones_like(block.is_target), block.is_target)
        ):
            for cell, packed in zip(elsewhere.column("cell").to_pylist(), elsewhere.column(name).to_pylist()):
                a, b = places[cell]
                counts[a:b] += unpack(packed, b - a).astype(np.int64)
            seen = counts[block.at] - own * inside[block.owners]
            losses.append(block.mean_losses(seen, n - block.sizes * inside, max(vocabulary, 1)))
        return pa.table({
            "doc_id": texts.column("doc_id"), "n_words": block.sizes, "target_loss": losses[1], "corpus_loss": losses[0],
            "difference": losses[1] - losses[0],
        })

    return score


def score_by_domain(docs: DataFrame, targets: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: ``doc_id, n_words, target_loss, corpus_loss, difference``.

    ``targets`` holds the ``doc_id`` of the target texts. Null texts and texts
    without words have losses of 0. Without targets the target model knows no
    word and gives each the same chance. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(size // block_bytes + 1)
    block = F.pmod(F.xxhash64(F.coalesce("doc_id", F.xxhash64("text"))), F.lit(parts)).alias("block")
    texts = rows.select("*", block).groupBy("block")
    known = targets.select(F.col("doc_id").cast("long")).dropna().distinct()
    known = known.select("doc_id", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("block"))
    counts = texts.cogroup(known.groupBy("block")).applyInArrow(
        _count(parts), "block long, cell long, n long, keys binary, everything binary, target binary"
    )
    totals = ", ".join(f"{c} long" for c in _TOTALS)
    elsewhere = counts.groupBy("cell").applyInArrow(
        _elsewhere, f"block long, cell long, {totals}, everything binary, target binary"
    )
    return texts.cogroup(elsewhere.unionByName(known, allowMissingColumns=True).groupBy("block")).applyInArrow(
        _score(parts), "doc_id long, n_words long, target_loss double, corpus_loss double, difference double"
    )


def score_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document against the texts that are labelled as good."""
    good = read_corpus(spark, tables_dir, "labels").where("quality = 1")
    return score_by_domain(read_corpus(spark, tables_dir), good)

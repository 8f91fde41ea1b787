"""Fingerprints of texts from their most improbable features.

Every window of 64 bytes has an entropy, measured by how many of its byte pairs
are equal. Entropies that are rare in the corpus rank first. A window that
ranks first among its neighbours again and again is a feature. Texts that repeat a
few bytes may have none; there every window that ranks first at least once is a
feature, and so is the whole text. In a short text few windows outlast an edit, so
there windows of 16 bytes are the features, drawn by their hashes, and the whole
text. Features go into Bloom filters of 2,048 bits, a new one whenever 160 features
fill the last, and the chain of filters is the fingerprint. Two fingerprints are as
alike as the bits that their filters share beyond chance.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.llm.steps import read_corpus
from barwise.llm.text import mix, powers, slices

WINDOW = 64
PAIRS = WINDOW * (WINDOW - 1) // 2
POPULAR = 16
FILTER_BITS = 2048
FILTER_FEATURES = 160
BITS_PER_FEATURE = 5
SLICE = 256 << 10
NEIGHBOURS = 4_000
# Texts of up to so many bytes have all their short windows as features.
SHORT_TEXT = 320
SHORT_WINDOW = 16
# Features that stand for a whole text, enough to tell it from one that goes on after it.
WHOLE = 3
_FACTORS = powers(0x9E3779B97F4A7C15, WINDOW // 8 + 1)[1:]


def equal_pairs(data: np.ndarray) -> np.ndarray:
    """For every window, its pairs of equal bytes: the more, the lower its (collision) entropy."""
    if len(data) < WINDOW:
        return np.zeros(0, np.int64)
    after, before = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for d in range(1, WINDOW):
        same = (data[:-d] == data[d:]).view(np.uint8)
        after[:-d] += same
        before[d:] += same
    first = np.bincount(data[:WINDOW], minlength=256)
    change = before[WINDOW:].astype(np.int64) - after[: len(data) - WINDOW]
    return np.cumsum(np.concatenate([[int((first * (first - 1) // 2).sum())], change]))


def _whole_windows(offsets: np.ndarray, n: int) -> np.ndarray:
    """Which windows lie inside one text."""
    ends = np.repeat(offsets[1:], np.diff(offsets))[:n]
    return np.arange(n) + WINDOW <= ends


def _entropies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(PAIRS + 1, np.int64)
    for batch in batches:
        for _, data, offsets in slices(batch, size=SLICE):
            pairs = equal_pairs(data)
            counts += np.bincount(pairs[_whole_windows(offsets, len(pairs))], minlength=PAIRS + 1)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["pairs", "n"])


def rarity_ranks(docs: DataFrame) -> np.ndarray:
    """Rank of every entropy by how seldom it occurs over all texts; at most 2,017 numbers."""
    counts = np.zeros(PAIRS + 1, np.int64)
    found = docs.select("text").mapInArrow(_entropies, "pairs long, n long").groupBy("pairs").agg(F.sum("n")).collect()
    for pairs, n in found:
        counts[pairs] = n
    return np.argsort(np.argsort(counts, kind="stable"), kind="stable").astype(np.uint64)


def _features(data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions and hashes of the features of a run of texts, and which texts have no window that wins often."""
    pairs = equal_pairs(data)
    if not len(pairs):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.ones(len(offsets) - 1, bool)
    n = len(pairs)
    inside = _whole_windows(offsets, n)
    keys = np.full(n + WINDOW, 2**63, np.uint64)
    keys[:n][inside] = (ranks[pairs[inside]] << np.uint64(40)) | np.flatnonzero(inside).astype(np.uint64)
    reach = 1
    while reach < WINDOW:
        keys = np.minimum(keys[:-reach], keys[reach:])
        reach *= 2
    first = (keys[:n][inside] & np.uint64(2**40 - 1)).astype(np.int64)
    wins = np.bincount(first, minlength=n)
    windows = np.repeat(np.maximum(np.diff(offsets) - WINDOW + 1, 0), np.diff(offsets))[:n]
    often = wins >= np.minimum(POPULAR, windows)
    plain = np.diff(np.searchsorted(np.flatnonzero((wins > 0) & often), offsets)) == 0
    at = np.flatnonzero((wins > 0) & (often | np.repeat(plain, np.diff(offsets))[:n]))
    bytes_ = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[at]
    return at, mix((mix(np.ascontiguousarray(bytes_).view(np.uint64)) * _FACTORS).sum(axis=1, dtype=np.uint64)), plain


def _short_features(data: np.ndarray) -> np.ndarray:
    """Hashes of the distinct short windows of a text: the smallest ones, so many as fill one filter with the whole text."""
    parts = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, SHORT_WINDOW)).view(np.uint64)
    return np.unique(mix((mix(parts) * _FACTORS[:2]).sum(axis=1, dtype=np.uint64)))[: FILTER_FEATURES - WHOLE]


def _whole(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(hashlib.blake2b(data.tobytes(), digest_size=8 * WHOLE).digest(), np.uint64)


def _filters(features: np.ndarray) -> bytes:
    chain = np.zeros((-(-len(features) // FILTER_FEATURES), FILTER_BITS), bool)
    row = np.arange(len(features)) // FILTER_FEATURES
    for k in range(BITS_PER_FEATURE):
        chain[row, (features >> np.uint64(11 * k)).astype(np.int64) % FILTER_BITS] = True
    return np.packbits(chain, axis=1).tobytes()


def fingerprints(texts: list[bytes], ranks: np.ndarray) -> list[bytes]:
    """The filters of every text. A text below 16 bytes is one feature; only an empty one has no filter."""
    out = []
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.large_binary())], ["text"])
    for part, data, offsets in slices(batch, size=SLICE):
        at, hashes, plain = _features(data, offsets, ranks)
        ends = np.searchsorted(at, offsets)
        for i, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
            text = data[offsets[i] : offsets[i + 1]]
            if SHORT_WINDOW <= len(text) <= SHORT_TEXT:
                out.append(_filters(np.append(_short_features(text), _whole(text))))
            elif plain[i] and len(text):
                out.append(_filters(np.append(np.unique(hashes[a:b]), _whole(text))))
            else:
                out.append(_filters(hashes[a:b]))
    return out


def likeness(a: bytes, b: bytes) -> float:
    """0 to 1: the mean over the shorter chain's filters of the best overlap beyond chance."""
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    x, y = (np.frombuffer(c, np.uint64).reshape(-1, FILTER_BITS // 64) for c in sorted((a, b), key=len))
    set_y = np.bitwise_count(y).sum(axis=1, dtype=np.int64)
    total = 0.0
    for own in x:
        n = int(np.bitwise_count(own).sum())
        shared = np.bitwise_count(y & own).sum(axis=1, dtype=np.int64)
        chance, most = n * set_y / FILTER_BITS, np.minimum(n, set_y)
        total += float(np.clip((shared - chance) / np.maximum(most - chance, 1e-9), 0, 1).max())
    return total / len(x)


def _edited(ranks: np.ndarray) -> Callable:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: list[tuple] = []
        for batch in batches:
            for part, _, _ in slices(batch):
                rows = last + list(zip(*(part.column(c).to_pylist() for c in ("range", "ahead", "doc_id", "text"))))
                last = rows[-1:]
                texts = [row[3] for row in rows]
                # A row that only ends its range belongs to the next one and isn't returned here.
                pairs = [i for i in range(len(rows) - 1) if not rows[i][1] and rows[i][0] == rows[i + 1][0]]
                cuts = [len(texts[i]) // 3 for i in pairs]
                edited = [(texts[i][: len(texts[i]) - n] + texts[i + 1][:n]).encode() for i, n in zip(pairs, cuts)]
                own, changed = fingerprints([t.encode() for t in texts], ranks), fingerprints(edited, ranks)
                out = [
                    (rows[i][2], len(texts[i]), hashlib.sha256(text).hexdigest(), own[i].hex(), after.hex(),
                     likeness(own[i], after), likeness(own[i], own[i + 1]))
                    for i, text, after in zip(pairs, edited, changed)
                ]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    return compare


def compare_with_edits(docs: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Fingerprints of all texts, each compared with an edited copy and with the next text.

    Documents are ordered by descending ``doc_id``, missing ids last; the last
    one's next is the first. The edited copy ends in the beginning of the next
    text instead of its own last third. Null texts count as empty. Returns
    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``; other columns are ignored.
    """
    order = F.coalesce(F.col("doc_id"), F.lit(-(2**63)))
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    ranks = rarity_ranks(docs)
    # One range of neighbours per task; each also gets the first document of the range after it.
    parts = max(1, min(docs.count() // neighbours, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    steps = [i / parts for i in range(1, parts)]
    limits = docs.agg(F.percentile_approx(order, steps)).first()[0] if steps else []
    splits = [-math.inf, *sorted({float(x) for x in limits or []}), math.inf]
    ranged = docs.withColumn("order", order).withColumn("place", F.col("order").cast("double"))
    if len(splits) > 2:
        ranged = Bucketizer(splits=splits, inputCol="place", outputCol="bucket").transform(ranged)
        ranged = ranged.withColumn("range", (F.lit(len(splits)) - F.col("bucket")).cast("int")).drop("bucket")
    else:
        ranged = ranged.withColumn("range", F.lit(0))
    heads = ranged.groupBy("range").agg(F.max("order").alias("order"))
    along = Window.orderBy("range")
    last = F.max("range").over(Window.partitionBy())
    heads = heads.select("order", F.coalesce(F.lag("range").over(along), last).alias("ends"))
    rows = (
        ranged.join(F.broadcast(heads), "order", "left")
        .withColumn("to", F.explode(F.array_compact(F.array(
            F.struct("range", F.lit(False).alias("ahead")),
            F.when(F.col("ends").isNotNull(), F.struct(F.col("ends").alias("range"), F.lit(True).alias("ahead"))),
        ))))
        .select("to.*", "order", "doc_id", "text")
    )
    return (
        rows.repartition(parts, "range")
        .sortWithinPartitions("range", "ahead", F.desc("order"), "text")
        .mapInArrow(
            _edited(ranks),
            "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double",
        )
    )


def fingerprint_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return compare_with_edits(read_corpus(spark, tables_dir))

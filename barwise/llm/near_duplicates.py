"""Near-duplicate documents by one-permutation MinHash.

A document's set holds its distinct runs of five words. Texts with equal sets
are one text from here on. Each set gets a signature from a single hash
function: the hash range is cut into bins, each bin keeps its smallest hash,
and an empty bin borrows from a full one that a random order fixed per bin
finds first (optimal densification). Signatures are cut into bands, and texts
that agree on a band share a bucket.

A bucket links its members only to one hub, so a bucket of n texts gives n - 1
pairs and never all pairs. The first hub is the member that meets most texts
over all bands, which finds the original of a group of edited copies. Groups
that are still apart in a bucket then meet under two further hubs.

Texts on one template can share buckets without being similar, and hide links
between some of them. So all texts in buckets that still hold several groups
are compared completely: two similar sets agree on one of their rarest runs,
and every pair of groups' members that does is tested. Runs that occur in one
group only can't link it to another and count as rarest of all, which leaves
few pairs. Every pair is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.components import connected_components
from barwise.llm.steps import read_corpus, stored
from barwise.llm.text import mix, powers, shingle_sets, slices

BANDS = 32
ROWS = 4
BINS = BANDS * ROWS
SHARE = 75
# Texts of one component with a run in common, from which on they are kept apart.
CROWD = 64

_BIN_STARTS = np.arange(BINS, dtype=np.uint64) << np.uint64(57)
_BORROW = np.argsort(np.random.default_rng(5).random((BINS, BINS)), axis=1)
_ROW_FACTORS = powers(0x9E3779B97F4A7C15, ROWS + 1)[1:]
_BAND_NUMBERS = powers(0xD1342543DE82EF95, BANDS + 1)[1:]


def signature(grams: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin; ``grams`` are sorted and not empty."""
    first = np.searchsorted(grams, _BIN_STARTS)
    full = np.append(first[1:], len(grams)) > first
    source = np.arange(BINS)
    empty = np.flatnonzero(~full)
    if len(empty):
        source[empty] = _BORROW[empty, full[_BORROW[empty]].argmax(axis=1)]
    return grams[first[source]]


def _band_keys(grams: np.ndarray) -> np.ndarray:
    rows = signature(grams).reshape(BANDS, ROWS)
    return mix((rows * _ROW_FACTORS).sum(axis=1, dtype=np.uint64) + _BAND_NUMBERS).view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, data, offsets in slices(batch):
            sizes, sums, others, bands = [], [], [], []
            for grams in shingle_sets(data, offsets):
                sizes.append(len(grams))
                sums.append(grams.sum(dtype=np.uint64))
                others.append(mix(grams).sum(dtype=np.uint64))
                bands.append(_band_keys(grams) if len(grams) else np.zeros(0, np.int64))
            ends = np.cumsum([0, *map(len, bands)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(np.array(sums, np.uint64).view(np.int64)),
                    pa.array(np.array(others, np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(bands))),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
            )


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, data, offsets in slices(batch):
            sets = [grams.tobytes() for grams in shingle_sets(data, offsets)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sets, pa.binary())], ["doc", "grams"])


def _similar(share: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column("grams_a"), batch.column("grams_b")
            chosen = []
            for i in range(len(batch)):
                a = np.frombuffer(left[i].as_buffer(), np.uint64)
                b = np.frombuffer(right[i].as_buffer(), np.uint64)
                at = np.searchsorted(a, b)
                both = int((a[np.minimum(at, len(a) - 1)] == b).sum())
                chosen.append(100 * both >= share * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(chosen, pa.bool_()))

    return keep


def _confirmed(pairs: DataFrame, grams: DataFrame, share: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets share at least ``share`` percent."""
    left = grams.select(F.col("doc").alias("a"), F.col("grams").alias("grams_a"))
    right = grams.select(F.col("doc").alias("b"), F.col("grams").alias("grams_b"))
    return pairs.join(right, "b").join(left, "a").mapInArrow(_similar(share), "a long, b long")


def _ordered(pairs: DataFrame) -> DataFrame:
    """Distinct pairs ``(a, b)`` with a below b."""
    return pairs.where("doc != hub").select(F.least("doc", "hub").alias("a"), F.greatest("doc", "hub").alias("b")).distinct()


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["run", "doc", "component", "size"]

    def rows(sets: list[np.ndarray], owners: list[tuple[int, int]]) -> pa.RecordBatch:
        sizes = np.array([len(x) for x in sets])
        own = np.repeat(np.column_stack([np.array(owners, np.int64), sizes]), sizes, axis=0)
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(sets)), *(pa.array(c.copy()) for c in own.T)], names)

    for batch in batches:
        sets, owners, held = [], [], 0
        for doc, component, grams in zip(*(batch.column(c) for c in ("doc", "component", "grams"))):
            sets.append(np.frombuffer(grams.as_buffer(), np.int64))
            owners.append((doc.as_py(), component.as_py()))
            held += len(sets[-1])
            if held > 1 << 17:
                yield rows(sets, owners)
                sets, owners, held = [], [], 0
        if sets:
            yield rows(sets, owners)


def _pairs_apart(texts: DataFrame, share: int) -> DataFrame:
    """Pairs ``(doc, hub)`` of different components that hold all whose sets share at least ``share`` percent.

    ``texts`` has ``doc``, ``component`` and ``grams``. Sets are ordered by how
    many texts have a run. From the first run that two sets share, both must
    have as many runs left as they need to have in common. Where a run is common
    to many texts of a component, these are only addressed to other components, so
    that members of one large group never meet each other.
    """
    runs = texts.select("doc", "component", "grams").mapInArrow(_runs, "run long, doc long, component long, size long")
    common = runs.groupBy("run").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    ordered = (
        runs.join(common.where("low < high").select("run", "n"), "run")
        .groupBy("doc", "component", "size")
        .agg(F.sort_array(F.collect_list(F.struct("n", "run"))).alias("runs"))
        .where(100 * F.size("runs") >= share * F.col("size"))
    )
    keys = ordered.select("doc", "component", "size", F.size("runs").alias("n"), F.posexplode("runs.run").alias("at", "run"))
    keys = keys.withColumn("rest", F.col("n") - F.col("at")).where(100 * F.col("rest") >= share * F.col("size"))
    keys = stored(keys.select("run", "doc", "component", "size", "rest"), "keys")
    crowds = keys.groupBy("run", "component").agg(F.count("*").alias("n")).where(F.col("n") > CROWD).drop("n")
    crowds = stored(crowds.withColumn("crowd", F.lit(True)), "crowds")
    keys = stored(keys.join(crowds, ["run", "component"], "left").withColumn("crowd", F.coalesce("crowd", F.lit(False))), "keys")
    small, large = keys.where((100 + share) * F.col("rest") >= 2 * share * F.col("size")), keys
    fits = (
        (F.col("s.component") != F.col("l.component"))
        & (F.col("s.size") <= F.col("l.size"))
        & ((100 + share) * F.least("s.rest", "l.rest") >= share * (F.col("s.size") + F.col("l.size")))
    )
    same_run = F.col("s.run") == F.col("l.run")
    others = crowds.select("run", F.col("component").alias("other"))
    addressed = small.where("crowd").join(others, "run").where("component != other")
    pairs = [
        small.where("NOT crowd").alias("s").join(large.alias("l"), same_run & fits),
        small.where("crowd").alias("s").join(large.where("NOT crowd").alias("l"), same_run & fits),
        addressed.alias("s").join(large.where("crowd").alias("l"), same_run & (F.col("s.other") == F.col("l.component")) & fits),
    ]
    return reduce(DataFrame.union, [p.select(F.col("s.doc").alias("doc"), F.col("l.doc").alias("hub")) for p in pairs])


def near_duplicates(docs: DataFrame, share: int = SHARE) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest document that a chain of links reaches,
    and that document is kept. Null texts and texts without words have an
    empty set and stand alone. ``doc_id`` must be unique; rows without one
    are returned alone as well. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = stored(
        docs.mapInArrow(_sketches, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"),
        "sketches",
    )
    same_set = ["n_shingles", "set_a", "set_b"]
    texts = (
        sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy(*same_set)
        .agg(F.min("doc_id").alias("doc"), F.first("bands").alias("bands"))
    )
    texts = stored(texts, "texts")
    spread = texts.select("doc", F.explode("bands").alias("bucket"))
    shared = spread.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    members = stored(spread.join(shared, "bucket"), "members")
    popular = stored(members.groupBy("doc").agg(F.sum("members").alias("meets")), "popular")
    grams = stored(docs.join(popular, docs.doc_id == popular.doc, "left_semi").mapInArrow(_grams, "doc long, grams binary"), "grams")

    meets = members.join(popular, "doc").select("bucket", "doc", "meets")
    hubs = meets.groupBy("bucket").agg(F.min(F.struct(-F.col("meets"), "doc")).alias("hub"))
    pairs = meets.join(hubs, "bucket").select("doc", F.col("hub.doc").alias("hub"))
    links = stored(_confirmed(_ordered(pairs), grams, share), "links")
    found = connected_components(links)

    # Groups that still share a bucket meet again there, each by a member that the bucket draws.
    placed = meets.join(found, meets.doc == found.node, "left").withColumn("component", F.coalesce("component", "doc"))
    draw = F.struct(F.xxhash64("bucket", "doc"), "doc")
    groups = placed.groupBy("bucket", "component").agg(F.min(draw).alias("drawn"), F.sum("meets").alias("meets"))
    groups = stored(groups.select("bucket", F.col("drawn.doc").alias("doc"), "meets"), "groups")
    centres = groups.groupBy("bucket").agg(
        F.count("*").alias("n"),
        F.min(F.struct(-F.col("meets"), "doc")).alias("largest"),
        F.min(F.struct(F.xxhash64("doc", "bucket"), "doc")).alias("other"),
    )
    again = groups.join(centres.where("n > 1"), "bucket").select(
        "doc", F.explode(F.array_distinct(F.array("largest.doc", "other.doc"))).alias("hub")
    )
    more = stored(_confirmed(_ordered(again), grams, share), "links")
    if more.limit(1).count():
        links = links.union(more)
        found = connected_components(links)

    # What still shares a bucket with another group is compared completely.
    placed = members.join(found, members.doc == found.node, "left").withColumn("component", F.coalesce("component", "doc"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    apart = stored(placed.join(mixed.select("bucket"), "bucket").select("doc", "component").distinct(), "apart")
    last = stored(_confirmed(_ordered(_pairs_apart(grams.join(apart, "doc"), share)), grams, share), "links")
    if last.limit(1).count():
        found = connected_components(links.union(last))

    component = texts.join(found, texts.doc == found.node, "left").select(
        *same_set, F.coalesce("component", "doc").alias("component_id")
    )
    return (
        sketches.drop("bands")
        .join(component, same_set, "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def mark_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the corpus with its group of near-duplicates."""
    return near_duplicates(read_corpus(spark, tables_dir))

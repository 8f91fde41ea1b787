"""The prefix trie of a set of conversations: which openings they share, and what sharing them saves.

A node is an opening, the first ``depth`` turns of one or more conversations.
Training or serving a shared opening once saves its text for every further
conversation that starts with it.

1. A turn becomes a digest of 16 bytes and a size, so texts are not moved again.
   Conversations become strings of digests, equal ones one row.
2. The strings are sorted over range partitions. Neighbours in that order share
   as many turns as any two strings around them do. In descending order of that
   depth, union-find joins neighbours; every merge is a branching node.
3. An opening that reaches over a border between partitions is a node of several
   of their forests. Each contributes sums, which are added up by opening; the
   partition in which the opening starts then returns it.

What a node holds is a sum over its conversations, so an opening that a third of
all conversations share costs each partition one row. One conversation's digests
are one row of 24 bytes a turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.steps import stored

DIGEST = 16
# Ids of equal conversations travel as texts of at most this many ids.
BLOCK_IDS = 1 << 16
NO_IDS = hashlib.sha256().hexdigest()

_SEQUENCES = "block int, key binary, sizes array<long>, n long, conv_id long, ends string"
_SUMS = ["n", "leaves", "children", "weighed", "fresh"]
_OPEN = "block int, node binary, conv_id long, " + ", ".join(f"{c} long" for c in _SUMS)
_NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string"
)


def _strings(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Per distinct string of turns and block of ids: ``key, sizes, n, conv_id`` and the ids as text."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    rows = turns.select(
        F.col("conv_id").cast("long"), F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size")).alias("t")
    ).where("conv_id IS NOT NULL")
    own = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL").distinct()
        own = ids.join(own, "conv_id", "left").withColumn("t", F.coalesce("t", F.array().cast(own.schema["t"].dataType)))
    key = F.unhex(F.array_join(F.transform("t", lambda t: t["digest"]), ""))
    part = F.floor(F.col("conv_id") / BLOCK_IDS).alias("part")
    strings = own.select("conv_id", part, key.alias("key"), F.transform("t", lambda t: t["size"]).alias("sizes"))
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    return strings.groupBy("key", "part").agg(
        F.first("sizes").alias("sizes"), F.count("*").alias("n"), F.min("conv_id").alias("conv_id"), ids.alias("ids")
    )


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring rows with one key become one; the digest of all their ids is updated row by row."""
    block, names = TaskContext.get().partitionId(), ["block", "key", "sizes", "n", "conv_id", "ends"]
    last, ends = None, None

    def made(rows: list[list]) -> pa.RecordBatch:
        kinds = [pa.int32(), pa.binary(), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    for batch in batches:
        done = []
        for key, sizes, n, conv_id, ids in zip(*(batch.column(c).to_pylist() for c in ("key", "sizes", "n", "conv_id", "ids"))):
            if last is not None and last[1] == key:
                ends.update(b"," + ids.encode())
                last[3] += n
                continue
            if last is not None:
                done.append([*last, ends.hexdigest()])
            last, ends = [block, key, sizes, n, conv_id], hashlib.sha256(ids.encode())
        if done:
            yield made(done)
    if last is not None:
        yield made([[*last, ends.hexdigest()]])


def common_turns(a: bytes | None, b: bytes | None) -> int:
    """How many turns two strings of digests begin with in common; -1 where one is missing."""
    if a is None or b is None:
        return -1
    low, high = 0, min(len(a), len(b)) // DIGEST
    while low < high:
        mid = (low + high + 1) // 2
        low, high = (mid, high) if a[low * DIGEST : mid * DIGEST] == b[low * DIGEST : mid * DIGEST] else (low, mid - 1)
    return low


class Forest:
    """The trie over sorted, distinct strings: ``first, last`` (rows), ``depth``, ``parent`` and ``merges`` of every node.

    ``common[i]`` is the number of turns that row ``i`` shares with the row before it.
    """

    def __init__(self, lengths: np.ndarray, common: np.ndarray) -> None:
        n = len(lengths)
        self.first, self.last, self.depth = list(range(n)), list(range(n)), lengths.tolist()
        self.parent, self.merges = [-1] * n, [0] * n
        leader, top = list(range(n)), list(range(n))

        def find(i: int) -> int:
            while leader[i] != i:
                leader[i] = i = leader[leader[i]]
            return i

        for i in (np.argsort(-common[1:n], kind="stable") + 1).tolist():
            depth, a, b = int(common[i]), find(i - 1), find(i)
            node, under = top[a], top[b]
            if self.depth[node] != depth:
                self.parent[node] = len(self.depth)
                self.first.append(self.first[node])
                self.last.append(self.last[node])
                self.depth.append(depth)
                self.parent.append(-1)
                self.merges.append(0)
                node = len(self.depth) - 1
            self.parent[under] = node
            self.merges[node] += 1
            self.last[node] = self.last[under]
            leader[b], top[a] = a, node


def _nodes(final: bool):
    """The nodes of one partition; or, unless ``final``, only the sums of those that reach over its borders."""

    def nodes(strings: pa.Table, border: pa.Table) -> pa.Table:
        strings = strings.sort_by("key")
        edge, n = border.to_pylist()[0], len(strings)
        keys, sizes = strings["key"].to_pylist(), strings["sizes"].combine_chunks()
        weight, conv, ends = (strings[c].to_numpy() for c in ("n", "conv_id", "ends"))
        lengths = np.array([len(k) // DIGEST for k in keys])
        around = [edge["before"], *keys, edge["after"]]
        common = np.array([common_turns(a, b) for a, b in zip(around, around[1:])])
        # upto[at[i] + d]: size of the first d turns of row i.
        at = np.concatenate([[0], np.cumsum(lengths + 1)])
        upto = np.zeros(at[-1], np.int64)
        flat = np.concatenate([[0], np.cumsum(sizes.flatten().to_numpy(zero_copy_only=False))]).astype(np.int64)
        begin = np.concatenate([[0], np.cumsum(lengths)])
        row = np.repeat(np.arange(n), lengths + 1)
        upto[:] = flat[begin[row] + np.arange(at[-1]) - at[row]] - flat[begin[row]]
        total = upto[at[1:] - 1]
        summed = lambda x: np.concatenate([[0], np.cumsum(x)]).astype(np.int64)
        all_n, all_weighed, all_leaves = summed(weight), summed(weight * total), summed(common[1:] < lengths)
        all_fresh = summed(total - upto[at[:-1] + np.maximum(common[:-1], 0)])

        forest = Forest(lengths, common[:-1])
        first, last, deep, parent, merges = (np.array(x) for x in (forest.first, forest.last, forest.depth, forest.parent, forest.merges))
        least = np.minimum.reduceat(np.append(conv, conv[-1]), np.stack([first, last + 1], 1).ravel())[::2]
        above = np.where(parent < 0, -1, deep[parent])
        # One entry for each node and each depth between its parent's and its own.
        stop = np.cumsum(deep - above)
        node = np.repeat(np.arange(len(deep)), deep - above)
        depth = np.arange(len(node)) - (stop - deep)[node] + 1
        first, last, up = first[node], last[node], np.maximum(depth - 1, 0)
        shared = np.maximum(common[first], up)
        sums = {
            "n": all_n[last + 1] - all_n[first],
            "leaves": all_leaves[last + 1] - all_leaves[first],
            "children": np.where(depth == deep[node], merges[node], 0) + ((common[first] <= depth) & (depth < lengths[first])),
            "weighed": all_weighed[last + 1] - all_weighed[first],
            "fresh": all_fresh[last + 1] - all_fresh[first + 1] + total[first] - upto[at[first] + shared],
        }
        least = least[node]
        earlier = (first == 0) & (depth <= common[0])
        over = np.flatnonzero(earlier | (last == n - 1) & (depth <= common[-1]))
        names = [hashlib.md5(keys[i][: d * DIGEST]).digest() for i, d in zip(first[over], depth[over])]
        if not final:
            found = {"block": pa.array(np.full(len(over), edge["block"], np.int32)), "node": pa.array(names, pa.binary()), "conv_id": least[over]}
            return pa.table(found | {c: sums[c][over] for c in _SUMS})
        whole = {x["node"]: x for x in edge["open"] or []}
        for i, name in zip(over, names):
            least[i] = whole[name]["conv_id"]
            for c in _SUMS:
                sums[c][i] = whole[name][c]
        inner = depth > above[node] + 1
        upper = np.where(inner, np.arange(len(node)) - 1, stop[parent[node]] - 1)
        saved = sums["weighed"] - sums["n"] * upto[at[first] + up] - sums["fresh"]
        own = np.where(lengths[first] == depth, ends[first], NO_IDS)
        kept = np.flatnonzero(~earlier)
        columns = [least, depth, pa.array(least[upper][kept], mask=depth[kept] == 0), sums["n"], sums["children"], sums["leaves"], saved, own]
        columns = [c if isinstance(c, pa.Array) else pa.array(c[kept]) for c in columns]
        return pa.Table.from_arrays(columns, [x.split()[0] for x in _NODES.split(", ")])

    return nodes


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (``conv_id, turn, role, text``).

    ``conv_id`` (the smallest conversation with this opening) and ``depth`` name a
    node, ``parent_conv_id`` its parent one turn up (null for the root, which has no
    turn). ``n_convs`` conversations start with it. ``n_children`` nodes follow it,
    ``n_leaves`` nodes at or below it have none. ``saved_tokens`` is the text, in
    UTF-8 bytes, that is not repeated at or below it when every opening is kept once.
    ``ends_sha256`` is the SHA-256 of the ids of the conversations that end here, in
    ascending order with commas between them.

    Turns are ordered by number, missing numbers first, equal numbers by content. A
    missing role or text counts as empty, and a turn without ``conv_id`` is left out.
    ``conversations`` (``conv_id``) adds those that may have no turn: they end at the
    root. No conversations give no rows. Other columns are ignored.
    """
    strings = _strings(turns, conversations).repartitionByRange("key").sortWithinPartitions("key", "part")
    strings = stored(strings.select("key", "sizes", "n", "conv_id", "ids").mapInArrow(_distinct, _SEQUENCES), "strings")
    # One row per partition from here to the end of this step.
    order = Window.orderBy("low")
    borders = strings.groupBy("block").agg(F.min("key").alias("low"), F.max("key").alias("high"))
    borders = stored(borders.select("block", F.lag("high").over(order).alias("before"), F.lead("low").over(order).alias("after")), "borders")
    parts = stored(
        strings.groupBy("block").cogroup(borders.groupBy("block")).applyInArrow(_nodes(False), _OPEN), "open_nodes"
    )
    sums = parts.groupBy("node").agg(F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in _SUMS))
    whole = parts.select("block", "node").join(sums, "node").groupBy("block").agg(
        F.collect_list(F.struct("node", "conv_id", *_SUMS)).alias("open")
    )
    return strings.groupBy("block").cogroup(borders.join(whole, "block", "left").groupBy("block")).applyInArrow(_nodes(True), _NODES)

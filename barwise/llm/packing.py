"""Packing tokenized documents into as few training sequences as can be.

Documents longer than a sequence are cut; everything else is packed whole.
Pieces are dealt at random over parts, and each part packs its own by best-fit
decreasing. Dual-feasible functions give a lower bound on the sequences that a
part needs. A part that meets its bound is certified and done; parts with a gap
exchange their pieces and pack again, and the better outcome stays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.steps import read_corpus, stored
from barwise.llm.tokens import token_ids

SEQUENCE = 1024
END_OF_TEXT = 2
PART_PIECES = 50_000
EXCHANGES = 3


def _pieces(folder: str | None, sequence: int, end: int) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, last = token_ids(folder), np.array([end], np.uint32).tobytes()
        rows: list[tuple] = []
        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encode(text.as_py() or "") + last
                n = len(ids) // 4
                starts = [0, *range(n % sequence or sequence, n, sequence)] if n > sequence else [0]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], n])):
                    rows.append((doc_id, piece, a, b - a, ids[4 * a : 4 * b]))
                held += len(ids)
                if held > 8 << 20:
                    yield _batch(rows)
                    rows, held = [], 0
        if rows:
            yield _batch(rows)

    return cut


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    names = ["doc_id", "piece", "start", "length", "ids"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def token_pieces(docs: DataFrame, folder: str | None = None, sequence: int = SEQUENCE, end: int = END_OF_TEXT) -> DataFrame:
    """``doc_id, piece, start, length, ids`` of every document, ``ids`` as little-endian 32-bit numbers.

    Each document ends in the id ``end``; null and empty texts are that id
    alone. A document longer than ``sequence`` is cut into full pieces after a
    first one that takes the rest.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(_pieces(folder, sequence, end), "doc_id long, piece int, start long, length long, ids binary")


def fewest_sequences(lengths: np.ndarray, sequence: int) -> int:
    """A lower bound on the sequences that these lengths need, the best over two families of dual-feasible functions."""
    x = np.asarray(lengths, dtype=np.int64)
    if not len(x):
        return 0
    best = -(-int(x.sum()) // sequence)
    counts = np.bincount(x, minlength=sequence + 1)
    many, total = np.cumsum(counts), np.cumsum(counts * np.arange(sequence + 1))
    for small in range(1, sequence // 2 + 1):
        # Pieces under `small` count nothing, those over sequence - small fill a sequence.
        top = sequence - small
        size = (many[-1] - many[top]) * sequence + total[top] - total[small - 1]
        best = max(best, -(-int(size) // sequence))
    kinds = np.flatnonzero(counts)
    for k in range(1, 32):
        steps, rest = np.divmod((k + 1) * kinds, sequence)
        # In units of 1 / (k * sequence): a whole step keeps its size, any other is rounded down to k-ths.
        size = np.where(rest == 0, k * kinds, steps * sequence)
        best = max(best, -(-int((size * counts[kinds]).sum()) // (k * sequence)))
    return best


def best_fit(lengths: np.ndarray, sequence: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Best-fit decreasing: per piece its sequence and offset, and the number of sequences."""
    where, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room: list[list[int]] = [[] for _ in range(sequence + 1)]
    open_ = used = 0  # bit r of open_: some sequence has room for exactly r more
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fits = open_ >> n
        if fits:
            left = n + (fits & -fits).bit_length() - 1
            own = room[left].pop()
            if not room[left]:
                open_ ^= 1 << left
        else:
            left, own, used = sequence, used, used + 1
        where[i], offset[i] = own, sequence - left
        room[left - n].append(own)
        open_ |= 1 << (left - n)
    return where, offset, used


def _pack_part(sequence: int) -> Callable:
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece"], ignore_index=True)
        lengths = rows["length"].to_numpy()
        own, offset, used = best_fit(lengths, sequence)
        return rows.assign(own=own, offset=offset, used=used, bound=fewest_sequences(lengths, sequence))

    return pack


def pack_pieces(pieces: DataFrame, sequence: int = SEQUENCE, part_pieces: int = PART_PIECES) -> DataFrame:
    """``pieces`` plus ``sequence_id`` and ``offset``, its place there; places have no gaps.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``sequence``); an
    empty table gives an empty one.
    """
    n = pieces.count()
    part_type = pieces.schema.simpleString()[7:-1].replace(":", " ").replace(",", ", ")
    schema = f"{part_type}, part long, own long, offset long, used long, bound long"
    done, todo, first = [], pieces, 0
    held, fewest = None, None  # the best packing of ``todo`` so far, and its sequences
    for turn in range(EXCHANGES):
        parts = max(1, -(-n // part_pieces))
        deal = F.pmod(F.xxhash64("doc_id", "piece", F.lit(turn)), F.lit(parts)) + first
        packed = stored(todo.withColumn("part", deal).groupBy("part").applyInPandas(_pack_part(sequence), schema), "packed")
        first += parts
        each = packed.groupBy("part").agg(F.first("used").alias("used"), F.first("bound").alias("bound"), F.count("*").alias("n"))
        open_ = F.col("used") > F.col("bound")
        used, used_open, parts_open, n_open = each.agg(
            F.sum("used"), F.sum(F.when(open_, F.col("used"))), F.count_if(open_), F.sum(F.when(open_, F.col("n")))
        ).first()
        if held is not None and used > fewest:
            continue
        done.append(packed.where("used <= bound"))
        held, fewest, n = packed.where("used > bound"), used_open, n_open
        todo = held.select(pieces.columns)
        if parts_open < 2:
            break
    done.append(held)
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    return out.select(*pieces.columns, (F.col("part") * (1 << 32) + F.col("own")).alias("sequence_id"), "offset")


def packed_sequences(pieces: DataFrame, placed: DataFrame) -> DataFrame:
    """The sequences themselves: ``sequence_id`` and its ``ids``, from token pieces and their places."""
    placed = placed.select("doc_id", "piece", "sequence_id", "offset")
    content = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return (
        pieces.join(placed, ["doc_id", "piece"])
        .groupBy("sequence_id")
        .agg(F.concat_ws("", F.transform(content, lambda x: F.hex(x["ids"]))).alias("ids"))
        .withColumn("ids", F.unhex("ids"))
    )


def pack_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = token_pieces(read_corpus(spark, tables_dir)).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(stored(pieces, "pieces"))

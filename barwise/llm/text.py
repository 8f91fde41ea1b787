"""Numpy helpers for texts that arrive in tasks as Arrow batches.

Texts are treated as UTF-8 bytes. A word is a run of bytes other than space,
tab, line feed, vertical tab, form feed and carriage return; those six bytes
never occur inside a longer UTF-8 character, so words can be found on bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\v\f\r"
# One pass of numpy work holds about this many bytes of text (a longer text goes alone).
SLICE_BYTES = 2 << 20
SHINGLE_WORDS = 5

_RNG = np.random.default_rng(20240607)
_BYTE_CODES = _RNG.integers(1, 2**64, 256, dtype=np.uint64)
# For words that differ by case.
CASED_CODES = _BYTE_CODES.copy()
_BYTE_CODES[np.arange(65, 91)] = _BYTE_CODES[np.arange(97, 123)]
_BYTE_CODES[list(WHITE_SPACE)] = CASED_CODES[list(WHITE_SPACE)] = 0
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(WHITE_SPACE)] = False
_STEP = 0x9E3779B97F4A7C15


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n."""
    out = np.ones(max(n, 1), dtype=np.uint64)
    done = 1
    while done < n:
        more = min(done, n - done)
        out[done : done + more] = out[:more] * np.uint64(pow(base, done, 2**64))
        done += more
    return out[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambler of 64-bit numbers, so that their order is random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def smallest(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours, by doubling."""
    reach = 1
    while 2 * reach <= width:
        keys = np.minimum(keys[:-reach], keys[reach:])
        reach *= 2
    return np.minimum(keys[: len(keys) - width + reach], keys[width - reach :]) if width > reach else keys


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of an Arrow batch with their texts as one byte array and its offsets.

    Null texts count as empty.
    """
    texts = batch.column(column)
    texts = texts.fill_null("") if texts.null_count else texts
    if not len(texts):
        return
    wide = texts.type in (pa.large_string(), pa.large_binary())
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    bytes_ = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        own = offsets[start : end + 1]
        yield batch.slice(start, end - start), bytes_[own[0] : own[-1]], own - own[0]
        start = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray = _BYTE_CODES) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word, A-Z counting as a-z by default, and per text the number of words before it."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = _IS_WORD[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    first[heads] = inside[heads]
    starts = np.flatnonzero(first)
    before = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), before
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    sums = codes[data[starts[0] :]] * powers(_STEP, int(lengths.max()))[place]
    return mix(np.add.reduceat(sums, starts - starts[0])), before


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Per text, its sorted distinct hashes of ``width`` consecutive words.

    A text with fewer words has one hash, of the whole sequence; a text
    without words has none.
    """
    words, before = word_hashes(data, offsets)
    factors = powers(0xD1342543DE82EF95, width + 1)[1:]
    runs = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for k in range(width):
        runs += words[k : k + len(runs)] * factors[k]
    runs = mix(runs)
    for a, b in zip(before[:-1], before[1:]):
        if b - a >= width:
            yield np.unique(runs[a : b - width + 1])
        elif b > a:
            yield mix((words[a:b] * factors[: b - a]).sum(keepdims=True) + np.uint64(b - a))
        else:
            yield np.zeros(0, np.uint64)

"""Numpy views of Arrow text columns: bytes, words and word-window hashes.

The functions work on one Arrow batch inside a task. Texts are joined end to end
in one byte array; words never cross from one text into the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 3 << 20


def byte_table(members: bytes) -> np.ndarray:
    """A table that is true at the given byte values."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


SPACE = byte_table(b" \t\n\x0b\x0c\r")
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Words(NamedTuple):
    """Byte range of every word; each text's first word and first byte (one more at the end)."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    text: np.ndarray


def slices(
    batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds about ``limit`` bytes of text, or one longer row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, before + limit, "right")))
            yield batch.slice(at, to - at)
            at = to


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offset of each (one more at the end); null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def find_words(data: np.ndarray, offsets: np.ndarray, outside: np.ndarray = SPACE) -> Words:
    """Maximal runs of bytes that ``outside`` does not mark."""
    inside = ~outside[data]
    edges = offsets[offsets < len(data)]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    starts[edges] = inside[edges]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    last = edges[edges > 0] - 1
    ends[last] = inside[last]
    start = np.flatnonzero(starts)
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets), offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
BASE = 0x5851F42D4C957F2D


@lru_cache(maxsize=4)
def _powers(count: int, base: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(count: int, base: int) -> np.ndarray:
    """``base**0 ... base**(count-1)`` modulo 2**64."""
    return _powers(1 << max(16, (count - 1).bit_length()), base)[:count]


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of ``values``; equal ranges hash alike wherever they stand."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values), BASE), dtype=np.uint64, out=sums[1:])
    back = powers(len(values) + 1, pow(BASE, -1, 1 << 64))
    return mix((sums[end] - sums[start]) * back[start] + (end - start).astype(np.uint64))


def word_hashes(data: np.ndarray, words: Words) -> np.ndarray:
    return range_hashes(BYTE_VALUE[data], words.start, words.end)


def windows(words: Words, size: int) -> np.ndarray:
    """Index of every word that begins a window of ``size`` words within one text."""
    begins = np.ones(len(words.start), bool)
    for back in range(1, size):
        at = words.first[1:] - back
        begins[at[at >= words.first[:-1]]] = False
    return np.flatnonzero(begins)


def covered(start: np.ndarray, length: int, count: int) -> np.ndarray:
    """Which of ``count`` places lie in a window of ``length`` that begins at one of ``start``."""
    steps = np.zeros(count + length + 1, np.int32)
    np.add.at(steps, start, 1)
    np.add.at(steps, start + length, -1)
    return np.cumsum(steps[:count]) > 0

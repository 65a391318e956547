"""Repeated byte strings by merging Burrows-Wheeler transforms.

A byte is removed if a string of ``size`` bytes that covers it also begins elsewhere, in the
same text or another. All such strings are judged on the texts as given, so the first copy
goes as well; texts are UTF-8 and strings never cross from one into the next.

Strings are dealt out by their minimiser, the smallest hash among the short strings inside,
so equal strings meet. Neighbouring strings mostly share it and form a run. A run that occurs
again as a whole needs no more work: counting finds it, with sums combined before the shuffle,
however many copies there are. What is left are the runs at the edge of repeated passages,
which share a minimiser but differ somewhere. One of each kind goes to a task, where those that
differ from all others on both sides of the minimiser are left out. The rest is put in shards.
Each shard is sorted by itself into its Burrows-Wheeler transform. The shards are then merged
by refining their interleave: one pass over the transforms for every eight bytes of the common
prefix, without sorting suffixes anew. In the end, suffixes with a common prefix of ``size``
bytes form an interval, and intervals of two or more are the repeated strings.

Null texts and texts shorter than ``size`` have nothing to remove. Text ids must be whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from math import gcd

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstock.llm.textarrays import BYTE_VALUE, range_hashes, slices, text_bytes
from coldstock.session import new_run_folder

SHORT = 32
SHARD_BYTES = 1 << 20
GROUP_BYTES = 2 << 20
# UTF-8 has no byte above 244; with a terminator, a block of eight symbols fits into 64 bits.
SYMBOLS = 246
BLOCK = 8
RUNS = "least long, digest long, inner boolean, id long, start long, length long"


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    reach, out = 1, values
    while reach * 2 <= width:
        out = np.minimum(out[:-reach], out[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(out[:-rest], out[rest:]) if rest else out


def _runs(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        data, offsets = text_bytes(part.column("text"))
        if len(data) < size:
            continue
        value = BYTE_VALUE[data]
        at = np.arange(len(data) - SHORT + 1)
        short = range_hashes(value, at, at + SHORT)
        least = sliding_minimum(short, size - SHORT + 1)
        at = np.arange(len(least))
        text = np.repeat(np.arange(part.num_rows), np.diff(offsets))[: len(least)]
        whole = at + size <= offsets[text + 1]
        new = np.ones(len(least), bool)
        new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | ~whole[:-1]
        start = np.flatnonzero(new & whole)
        if not len(start):
            continue
        edge = np.append(np.flatnonzero(new | ~whole), len(least))
        end = edge[np.searchsorted(edge, start, "right")]
        # a minimiser that begins a string other than the run's last one occurs in the run again
        begins = np.append(0, np.cumsum(short[: len(least)] == least))
        inner = begins[end - 1] > begins[start]
        digest = range_hashes(value, start, end + size - 1)
        columns = [
            pa.array(least[start].view(np.int64)),
            pa.array(digest.view(np.int64)),
            pa.array(inner),
            part.column("id").take(pa.array(text[start])),
            pa.array(start - offsets[text[start]]),
            pa.array(end - start),
        ]
        yield pa.RecordBatch.from_arrays(columns, _names(RUNS))


# --- Burrows-Wheeler transforms --------------------------------------------------------


def _order(numbers: np.ndarray) -> np.ndarray:
    """The stable order of numbers below 2**32. Sorting whole numbers is much faster in numpy than ``argsort``."""
    keys = numbers.astype(np.uint64) << np.uint64(32) | np.arange(len(numbers), dtype=np.uint64)
    keys.sort()
    return keys.astype(np.uint32)


def _ranks(numbers: np.ndarray) -> np.ndarray:
    """The rank of each number among the distinct ones, from 0."""
    bits = np.uint64(len(numbers).bit_length())
    if int(numbers.max()).bit_length() + int(bits) > 64:
        return np.unique(numbers, return_inverse=True)[1].astype(np.uint64)
    keys = numbers << bits | np.arange(len(numbers), dtype=np.uint64)
    keys.sort()
    at = keys & ((np.uint64(1) << bits) - np.uint64(1))
    keys >>= bits
    ranks = np.zeros(len(keys), np.uint64)
    ranks[at[1:]] = np.cumsum(keys[1:] != keys[:-1])
    return ranks


def transform(strings: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of the strings, sorted by their first ``depth`` bytes, and what stands before each.

    That is a block of as many symbols as one step of :func:`merge` takes, packed into a number.

    Each string closes with a terminator, symbol 0, which also stands before its first byte.
    """
    length = np.array([len(s) + 1 for s in strings])
    symbols = np.frombuffer(b"\0".join([*strings, b""]), np.uint8).astype(np.uint64) + np.uint64(1)
    end = np.cumsum(length)
    symbols[end - 1] = 0
    begin = np.repeat(end - length, length)
    place, length = np.arange(len(symbols)) - begin, np.repeat(length, length)
    width, reach, block = gcd(depth, BLOCK), 1, symbols
    while reach < width:
        block = block * np.uint64(SYMBOLS**reach) + block[begin + (place + reach) % length]
        reach *= 2
    rank = _ranks(block)
    while reach < depth:
        after = rank[begin + (place + reach) % length]
        rank = _ranks(rank * (rank.max() + np.uint64(1)) + after)
        reach *= 2
    order = _order(rank)
    return order, block[begin + (place - width) % length][order]


def merge(transforms: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave sorted shards by the first ``depth`` bytes of their suffixes.

    Returns the shard of every suffix in merged order, and the interval each belongs to;
    suffixes of one interval share their first ``depth`` bytes.
    """
    shard = np.repeat(np.arange(len(transforms), dtype=np.uint16), [len(t) for t in transforms])
    interval = np.zeros(len(shard), np.int32)
    own = _ranks(np.concatenate(transforms)).astype(np.uint32)
    blocks = np.empty(len(shard), np.uint32)
    for _ in range(depth // gcd(depth, BLOCK)):
        blocks[_order(shard)] = own
        order = _order(blocks)
        shard, before, blocks_now = shard[order], interval[order], blocks[order]
        new = (blocks_now[1:] != blocks_now[:-1]) | (before[1:] != before[:-1])
        interval[0] = 0
        np.cumsum(new, dtype=np.int32, out=interval[1:])
    return shard, interval


def repeated_starts(strings: list[bytes], own: list[int], size: int) -> list[np.ndarray]:
    """For each string, which of its first ``own`` places begin ``size`` bytes found at another such place."""
    total = np.cumsum([len(s) for s in strings])
    cuts = np.searchsorted(total, np.arange(SHARD_BYTES, total[-1], SHARD_BYTES)).tolist()
    bounds = sorted({0, *cuts, len(strings)})
    shards = [transform(strings[a:b], size) for a, b in zip(bounds, bounds[1:], strict=False)]
    shard, interval = merge([t for _, t in shards], size)
    of_shard = np.argsort(shard, kind="stable")  # the suffixes of each shard, in its own order
    base = np.cumsum([0, *(len(o) for o, _ in shards)])
    place = np.empty(len(shard), np.int64)
    place[of_shard] = np.concatenate([o + b for (o, _), b in zip(shards, base, strict=False)])
    begin = np.cumsum([0, *(len(s) + 1 for s in strings)])[:-1]
    counted = np.zeros(len(shard), bool)
    for b, n in zip(begin.tolist(), own, strict=True):
        counted[b : b + n] = True
    counted = counted[place]
    again = counted & (np.bincount(interval, counted)[interval] > 1)
    hit = np.zeros(len(shard), bool)
    hit[place[again]] = True
    return [hit[b : b + n] for b, n in zip(begin.tolist(), own, strict=True)]


def may_repeat(least: np.ndarray, strings: list[bytes], size: int) -> np.ndarray:
    """Which strings may hold ``size`` bytes that another one of the same minimiser holds too.

    Around its minimiser, a string of ``size`` bytes reaches half of the rest to the left or to the
    right, so two strings that share one are equal there. Strings are kept without this test where
    the minimiser occurs more than once in one of them.
    """
    data = np.frombuffer(b"".join(strings), np.uint8)
    end = np.cumsum([len(s) for s in strings])
    value = BYTE_VALUE[data]
    at = np.arange(len(data) - SHORT + 1)
    of = np.repeat(np.arange(len(strings)), np.diff(end, prepend=0))[: len(at)]
    hit = np.flatnonzero((range_hashes(value, at, at + SHORT) == least[of]) & (at + SHORT <= end[of]))
    of, first, count = np.unique(of[hit], return_index=True, return_counts=True)
    at, reach = hit[first], (size - SHORT) // 2
    keep = np.isin(least, least[of[count > 1]])
    begin = end - np.diff(end, prepend=0)
    for a, b in ((at - reach, at + SHORT), (at, at + SHORT + reach)):
        inside = np.flatnonzero((a >= begin[of]) & (b <= end[of]))
        _, which, uses = np.unique(range_hashes(value, a[inside], b[inside]), return_inverse=True, return_counts=True)
        keep[of[inside[uses[which] > 1]]] = True
    return keep


def _merged(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = sorted((row for batch in batches for row in batch.to_pylist()), key=lambda r: r["least"])
    group, total = [], 0
    for row, after in zip(rows, [*rows[1:], None], strict=True):
        group.append(row)
        total += len(row["bytes"])
        if after is None or total >= GROUP_BYTES and after["least"] != row["least"]:
            yield _repeats_of(group, size)
            group, total = [], 0


def _repeats_of(rows: list[dict], size: int) -> pa.RecordBatch:
    """The repeated strings among pieces that hold all those of their minimisers."""
    least = np.array([r["least"] for r in rows], np.int64).view(np.uint64)
    rows = [rows[i] for i in np.flatnonzero(may_repeat(least, [r["bytes"] for r in rows], size))]
    found = repeated_starts([r["bytes"] for r in rows], [r["length"] for r in rows], size) if rows else []
    out = []
    for row, hit in zip(rows, found, strict=True):
        edge = np.flatnonzero(np.diff(hit, prepend=False, append=False)).reshape(-1, 2)
        out += [(row["least"], row["digest"], int(a), int(b - a)) for a, b in edge]
    columns = list(zip(*out, strict=True)) or [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["least", "digest", "offset", "count"])


def repeated_strings(docs: DataFrame, size: int = 200) -> DataFrame:
    """Where repeated strings begin in ``docs`` (id, text): rows of (id, start, count), in bytes."""
    docs = docs.toDF("id", "text").select(F.col("id").cast("long"), "text")
    folder = new_run_folder(docs.sparkSession, "strings")
    docs.mapInArrow(lambda batches: _runs(size, batches), RUNS).write.parquet(f"{folder}/runs")
    runs = docs.sparkSession.read.parquet(f"{folder}/runs")
    again = runs.groupBy("least").agg(F.count("*").alias("n"), F.max("inner").alias("inner")).where("n > 1 or inner")
    runs.join(again.select("least"), "least", "left_semi").write.parquet(f"{folder}/again")
    runs = docs.sparkSession.read.parquet(f"{folder}/again")
    one = F.min(F.struct("id", "start", "length")).alias("one")
    kinds = runs.groupBy("least", "digest").agg(F.count("*").alias("n"), F.max("inner").alias("inner"), one)
    kinds.write.parquet(f"{folder}/kinds")
    kinds = docs.sparkSession.read.parquet(f"{folder}/kinds")
    mixed = kinds.groupBy("least").agg(F.count("*").alias("k"), F.max("inner").alias("any")).where("k > 1 or any")
    edges = kinds.join(mixed.select("least"), "least", "left_semi").select("least", "digest", "one.*")
    cut = edges.groupBy("id").agg(F.collect_list(F.struct("least", "digest", "start", "length")).alias("runs"))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            rows = []
            for text, found in zip(part.column("text").to_pylist(), part.column("runs").to_pylist(), strict=True):
                raw = text.encode()
                for r in found:
                    rows.append((r["least"], r["digest"], r["length"], raw[r["start"] : r["start"] + r["length"] + size - 1]))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["least", "digest", "length", "bytes"])

    strings = docs.join(cut, "id").mapInArrow(pieces, "least long, digest long, length long, bytes binary")
    merged = strings.repartition("least").mapInArrow(
        lambda batches: _merged(size, batches), "least long, digest long, offset long, count long"
    )
    copies = kinds.where("n > 1").select("least", "digest", F.lit(0).cast("long").alias("offset"), F.col("one.length").alias("count"))
    return runs.join(copies.union(merged), ["least", "digest"]).select(
        "id", (F.col("start") + F.col("offset")).alias("start"), "count"
    )


def _without(docs: DataFrame, size: int, show: Callable[[bytes], object], kind: str) -> DataFrame:
    key, text = docs.columns
    found = repeated_strings(docs, size).groupBy("id").agg(F.collect_list(F.struct("start", "count")).alias("found"))
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).join(found, "id", "left")
    schema = f"id long, n_bytes long, n_removed long, n_spans long, kept {kind}"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            rows = []
            for text, found in zip(part.column("text").to_pylist(), part.column("found").to_pylist(), strict=True):
                raw, left, at, spans, gone = (text or "").encode(), [], 0, 0, 0
                for a, n in sorted((f["start"], f["count"]) for f in found or ()):
                    if a > at or not spans:
                        left.append(raw[at:a])
                        spans += 1
                        at = a
                    gone += max(0, a + n + size - 1 - at)
                    at = max(at, a + n + size - 1)
                rows.append((len(raw), gone, spans, show(b"".join([*left, raw[at:]]))))
            columns = [pa.array(c) for c in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("id"), *columns], _names(schema))

    return docs.mapInArrow(cut, schema).withColumnRenamed("id", key)


def remove_repeated_strings(docs: DataFrame, size: int = 200) -> DataFrame:
    """``docs`` (id, text) without repeated strings: id, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept``.

    ``kept`` is binary, as a cut may fall inside a character.
    """
    return _without(docs, size, bytes, "binary")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of each document that lie in strings of 200 bytes found elsewhere as well.

    One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed stretches)
    and ``kept_sha256``, the digest of the bytes that are left.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = _without(docs, 200, lambda x: hashlib.sha256(x).hexdigest(), "string")
    return found.withColumnRenamed("kept", "kept_sha256")

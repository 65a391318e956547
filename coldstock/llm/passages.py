"""Repeated passages by compacting a De Bruijn graph of word windows.

Every window of ``size`` words is an edge of the graph. An edge that occurs again, later in
the order of text id and position, is repeated. Neighbouring repeated edges whose first
occurrences are neighbours as well form a path without branches and compact into one span,
which names its source: text and position of the first occurrence.

The edges are dealt out by their minimiser, the smallest hash among the short windows inside
an edge. Neighbouring edges mostly share it and travel together as one run. Each task first
drops repeats among its own rows, so a passage that stands in a third of all texts reaches
the next task once per slice of rows. Spans found in different tasks meet again by a join on
the text, where overlaps merge.

Null texts and texts of fewer than ``size`` words have no edges. Text ids must be whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstock.llm.textarrays import find_words, mix, range_hashes, slices, text_bytes, windows, word_hashes

SHORT = 8
SPANS = "id long, start long, length long, source_id long, source_start long"
# Packed numpy arrays: one value per run, then one hash per edge.
RUNS = {"minimiser": np.uint64, "id": np.int64, "start": np.int32, "length": np.int32, "edges": np.uint64}


def compact(ids: np.ndarray, start: np.ndarray, source_ids: np.ndarray, source_start: np.ndarray) -> pa.RecordBatch:
    """Join neighbouring repeated edges, sorted by place, whose sources are neighbours too."""
    if not len(ids):
        return pa.RecordBatch.from_arrays([pa.array([], pa.int64())] * 5, SPANS.replace(" long", "").split(", "))
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (np.diff(start) != 1) | (source_ids[1:] != source_ids[:-1]) | (np.diff(source_start) != 1)
    at = np.flatnonzero(new)
    length = np.diff(np.append(at, len(ids)))
    columns = [ids[at], start[at], length, source_ids[at], source_start[at]]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], SPANS.replace(" long", "").split(", "))


def first_occurrences(keys: list[np.ndarray], ids: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Index of the first occurrence of each edge, itself included; ``keys`` tell edges apart."""
    order = np.lexsort([start, ids, *keys])
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([k[order][1:] != k[order][:-1] for k in keys])
    first = np.empty(len(order), np.int64)
    first[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    return first


def _edges(size: int, buckets: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of edges by bucket of their minimiser, and the spans repeated within a slice of rows."""
    names = ["bucket", *RUNS, "spans"]
    for part in slices(batches, "text"):
        data, offsets = text_bytes(part.column("text"))
        words = find_words(data, offsets)
        at = windows(words, size)
        if not len(at):
            continue
        hashes = word_hashes(data, words)
        edge = range_hashes(hashes, at, at + size)
        text = np.searchsorted(words.first, at, "right") - 1
        ids, start = part.column("id").to_numpy()[text], at - words.first[text]
        first = first_occurrences([edge], ids, start)
        again = np.flatnonzero(first != np.arange(len(first)))
        again = again[np.lexsort([start[again], ids[again]])]
        spans = compact(ids[again], start[again], ids[first[again]], start[first[again]])

        short = np.arange(len(hashes) - SHORT + 1)
        short = range_hashes(hashes, short, short + SHORT)
        least = short[at]
        for step in range(1, size - SHORT + 1):
            least = np.minimum(least, short[at + step])
        own = np.flatnonzero(first == np.arange(len(first)))
        least, ids, start, edge = least[own], ids[own], start[own], edge[own]
        new = np.ones(len(own), bool)
        new[1:] = (least[1:] != least[:-1]) | (ids[1:] != ids[:-1]) | (np.diff(start) != 1)
        run = np.flatnonzero(new)
        length = np.diff(np.append(run, len(own)))
        bucket = (mix(least[run]) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        of_edge = np.argsort(np.repeat(bucket, length), kind="stable")
        edge = edge[of_edge]
        cut = np.searchsorted(bucket[order], np.arange(buckets + 1))
        edge_cut = np.append(0, np.cumsum(length[order]))[cut]
        columns = [x[run][order].astype(t) for x, t in zip((least, ids, start), RUNS.values(), strict=False)]
        columns.append(length[order].astype(np.int32))
        full = np.flatnonzero(np.diff(cut))
        blobs = [[c[cut[b] : cut[b + 1]].tobytes() for b in full] for c in columns]
        blobs.append([edge[edge_cut[b] : edge_cut[b + 1]].tobytes() for b in full])
        yield pa.RecordBatch.from_arrays(
            [pa.array(full), *(pa.array(b, pa.binary()) for b in blobs), pa.nulls(len(full), pa.binary())], names
        )
        if spans.num_rows:
            found = np.stack([c.to_numpy() for c in spans.columns], 1)
            pieces = [x.tobytes() for x in np.array_split(found, -(-len(found) // 20_000))]
            nothing = [pa.nulls(len(pieces), pa.binary())] * len(RUNS)
            key = pa.array([int(found[0, 0]) % buckets] * len(pieces), pa.int64())
            yield pa.RecordBatch.from_arrays([key, *nothing, pa.array(pieces, pa.binary())], names)


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated spans among all the runs of a partition."""
    parts: dict[str, list[bytes]] = {name: [] for name in RUNS}
    for batch in batches:
        for blob in batch.column("spans").drop_null():
            found = np.frombuffer(blob.as_buffer(), np.int64).reshape(-1, 5)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in found.T], SPANS.replace(" long", "").split(", "))
        for name, blobs in parts.items():
            blobs += batch.column(name).drop_null().to_pylist()
    least, ids, start, length, edge = (np.frombuffer(b"".join(parts.pop(n)), t) for n, t in RUNS.items())
    if not len(edge):
        return
    run = np.repeat(np.arange(len(ids)), length)
    start = start[run] + np.arange(len(edge)) - np.repeat(np.cumsum(length) - length, length)
    ids, least = ids[run], least[run]
    first = first_occurrences([edge, least], ids, start)
    again = np.flatnonzero(first != np.arange(len(first)))
    again = again[np.lexsort([start[again], ids[again]])]
    yield compact(ids[again], start[again], ids[first[again]], start[first[again]])


def repeated_spans(docs: DataFrame, size: int = 20) -> DataFrame:
    """Spans of ``docs`` (id, text) that repeat an earlier passage.

    One row per span: ``id``, ``start`` (word number), ``length`` (number of windows; the span
    has ``size - 1`` words more), ``source_id`` and ``source_start``.
    """
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.toDF("id", "text").select(F.col("id").cast("long"), "text")
    schema = "bucket long, " + ", ".join(f"{n} binary" for n in [*RUNS, "spans"])
    edges = docs.mapInArrow(lambda batches: _edges(size, buckets, batches), schema)
    return edges.repartition("bucket").mapInArrow(_repeats, SPANS)


def _without(docs: DataFrame, size: int, show: Callable[[bytes], str]) -> DataFrame:
    key, text = docs.columns
    spans = repeated_spans(docs, size).groupBy("id").agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).join(spans, "id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            data, offsets = text_bytes(part.column("text"))
            words = find_words(data, offsets)
            count = np.diff(words.first)
            spans = part.column("spans")
            found, lists = spans.flatten(), np.repeat(np.arange(part.num_rows), spans.value_lengths().fill_null(0).to_numpy())
            change = np.zeros(len(words.start) + 1, np.int64)
            begin = words.first[lists] + found.field("start").to_numpy()
            np.add.at(change, begin, 1)
            np.add.at(change, begin + found.field("length").to_numpy() + size - 1, -1)
            gone = np.cumsum(change[:-1]) > 0
            raw, left = data.tobytes(), np.flatnonzero(~gone)
            at = np.searchsorted(left, words.first)
            kept = [raw[a:b] for a, b in zip(words.start[left].tolist(), words.end[left].tolist(), strict=True)]
            texts = [show(b" ".join(kept[a:b])) for a, b in zip(at.tolist(), at[1:].tolist(), strict=False)]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(count, pa.int64()), pa.array(count - np.diff(at), pa.int64()), pa.array(texts, pa.string())],
                ["id", "n_words", "n_removed", "kept"],
            )

    cut_texts = docs.mapInArrow(cut, "id long, n_words long, n_removed long, kept string")
    return cut_texts.withColumnRenamed("id", key)


def remove_repeated_passages(docs: DataFrame, size: int = 20) -> DataFrame:
    """``docs`` (id, text) without the words of passages that stand earlier: id, ``n_words``, ``n_removed``, ``kept``."""
    return _without(docs, size, lambda x: x.decode())


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words that each document repeats from earlier passages of 20 words or more.

    One row per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256``, the digest
    of the words that are left.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return _without(docs, 20, lambda x: hashlib.sha256(x).hexdigest()).withColumnRenamed("kept", "kept_sha256")

"""Exact copies of texts, found batch by batch against snapshots of all earlier texts.

A snapshot holds the distinct texts that one batch added. It never changes, so it also keeps
binary-fuse filters of its digests: one small filter for each bucket of digests, about ten bits
a text. The digests of a new batch are grouped among themselves first. Those that pass a
snapshot's filters are joined with its texts, and only equal bytes count as a copy. Digests are
spread evenly over buckets and copies are combined before they are sent, so no text, however
often it occurs, gathers in one task.

Texts are equal when they are identical after each run of white space (space, tab, line and page
breaks) became one space. Null counts as empty, and all empty texts are copies of each other.
Of equal texts the row with the smallest id stays, of the earliest batch that has the text; if
the very same id and text occur again, one of these rows stays. A null id only stays where no
other row of its batch has the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstock.llm.textarrays import mix, text_bytes
from coldstock.session import new_run_folder

WHITE_SPACE = "[\\x20\\x09-\\x0D]+"
BUCKET_DIGESTS = 4096
LEAST_BUCKETS = 64


# Binary-fuse filters over 64-bit keys.


def _cells(keys: np.ndarray, seed: int, length: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """The three cells of each key, in neighbouring segments, and its 8-bit fingerprint."""
    h = mix(keys ^ mix(np.array([seed + 1], np.uint64)))
    first = (h >> np.uint64(32)) * np.uint64(segments * length) >> np.uint64(32)
    inner = np.uint64(length - 1)
    second = (first + np.uint64(length)) ^ (h >> np.uint64(18) & inner)
    third = (first + np.uint64(2 * length)) ^ (h & inner)
    return np.stack([first, second, third]).astype(np.int64), (mix(h) & np.uint64(255)).astype(np.uint8)


def fuse_filter(keys: np.ndarray) -> bytes:
    """A binary-fuse filter of distinct keys: three numbers (seed, segment length, segments), then its cells."""
    n = len(keys)
    length = 1 << int(np.log(max(n, 2)) / np.log(3.33) + 2.25)
    room = n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(n, 2)))
    segments = max(1, -int(-room // length) - 2)
    seed = 0
    while True:
        cells, prints = _cells(keys, seed, length, segments)
        if (order := _peeled(cells, (segments + 2) * length)) is not None:
            break
        seed += 1
        segments += seed % 8 == 0
    table = np.zeros((segments + 2) * length, np.uint8)
    for key, cell in reversed(order):
        table[cell] = prints[key] ^ np.bitwise_xor.reduce(table[cells[:, key]], axis=0)
    return np.array([seed, length, segments], np.int64).tobytes() + table.tobytes()


def _peeled(cells: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Keys with a cell that no key left has, round by round; None if some keys never get one."""
    left, order = np.arange(cells.shape[1]), []
    while len(left):
        own = cells[:, left]
        count = np.bincount(own.ravel(), minlength=size)
        alone = count[own] == 1
        free = alone.any(axis=0)
        if not free.any():
            return None
        key = left[free]
        order.append((key, own[alone.argmax(axis=0)[free], np.flatnonzero(free)]))
        left = left[~free]
    return order


def may_hold(fuse: bytes, keys: np.ndarray) -> np.ndarray:
    """Which keys the filter may hold: all that it was made of, and about one in 256 others."""
    seed, length, segments = np.frombuffer(fuse, np.int64, 3).tolist()
    cells, prints = _cells(keys, seed, length, segments)
    return np.bitwise_xor.reduce(np.frombuffer(fuse, np.uint8, offset=24)[cells], axis=0) == prints


# Snapshots of distinct texts.


def _keys(digests: pa.Array) -> np.ndarray:
    return text_bytes(digests)[0].reshape(-1, 32)[:, :8].copy().view(np.uint64).ravel()


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int")


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The parts of a batch sorted by its first column, bucket by bucket."""
    bucket = batch.column(0).to_numpy()
    edges = [0, *(np.flatnonzero(bucket[1:] != bucket[:-1]) + 1).tolist(), len(bucket)]
    for x, y in zip(edges, edges[1:], strict=False):
        if y > x:
            yield int(bucket[x]), batch.slice(x, y - x)


def normalised(docs: DataFrame) -> DataFrame:
    """``docs`` (id, text) with single spaces for white space, and the SHA-256 digest of that text."""
    text = F.regexp_replace(F.coalesce(F.col(docs.columns[1]), F.lit("")), WHITE_SPACE, " ")
    rows = docs.select(F.col(docs.columns[0]).alias("id"), text.alias("text"))
    return rows.withColumn("digest", F.unhex(F.sha2("text", 256)))


def write_snapshot(texts: DataFrame, folder: str) -> None:
    """Write a snapshot of distinct texts (``digest``, ``text`` and what tells the row) and its filters."""
    texts.write.parquet(f"{folder}/texts")
    digests = texts.sparkSession.read.parquet(f"{folder}/texts").select("digest")
    buckets = max(LEAST_BUCKETS, digests.count() // BUCKET_DIGESTS)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = lambda: pa.RecordBatch.from_arrays(
            [pa.array([bucket], pa.int32()), pa.array([fuse_filter(np.unique(np.concatenate(keys)))], pa.binary())], ["bucket", "filter"]
        )
        bucket, keys = -1, []
        for batch in batches:
            for own, part in _runs(batch):
                if own != bucket and keys:
                    yield row()
                    keys = []
                bucket = own
                keys.append(_keys(part.column(1)))
        if keys:
            yield row()

    dealt = digests.select(_bucket(buckets).alias("bucket"), "digest").repartition("bucket").sortWithinPartitions("bucket")
    filters = dealt.mapInArrow(build, "bucket int, filter binary")
    filters.withColumn("buckets", F.lit(buckets)).write.parquet(f"{folder}/filters")


def screen(digests: DataFrame, folder: str) -> DataFrame:
    """The digests that a snapshot's filters let through: all that it holds, and few others."""
    filters = digests.sparkSession.read.parquet(f"{folder}/filters")
    if (any_filter := filters.select("buckets").first()) is None:
        return digests.limit(0)
    held = filters.select("bucket", "filter", F.lit(None).cast("binary").alias("digest"))
    asked = digests.select(_bucket(any_filter.buckets).alias("bucket"), F.lit(None).cast("binary").alias("filter"), "digest")

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, fuse = -1, b""
        for batch in batches:
            for bucket, part in _runs(batch):
                if part.column(1)[0].is_valid:
                    of, fuse, part = bucket, part.column(1)[0].as_py(), part.slice(1)
                if bucket == of and part.num_rows:
                    passed = part.column(2).filter(pa.array(may_hold(fuse, _keys(part.column(2)))))
                    yield pa.RecordBatch.from_arrays([passed], ["digest"])

    # The filter of a bucket comes first, then all digests asked for.
    dealt = held.union(asked).repartition("bucket").sortWithinPartitions("bucket", F.col("filter").isNull())
    return dealt.mapInArrow(test, "digest binary")


def stored_copies(texts: DataFrame, digests: DataFrame, folder: str) -> DataFrame:
    """The snapshot's rows, without their text, that equal one of the distinct ``texts`` (digest, text).

    ``digests`` are those of ``texts``; they are screened before any text is read.
    """
    stored = texts.sparkSession.read.parquet(f"{folder}/texts").withColumnRenamed("text", "stored_text")
    both = screen(digests, folder).join(texts.select("digest", "text"), "digest").join(stored, "digest")
    return both.where(F.col("text") == F.col("stored_text")).drop("text", "stored_text")


def label_copies(batches: list[DataFrame]) -> DataFrame:
    """Label the rows of ``batches`` (id, text), which arrive one after another.

    Returns for every row its id, ``keep_id`` (id of the row that stays), ``group_size`` (equal
    texts in all batches), ``kept`` and ``text_sha256``, the digest of the normalised text.
    """
    spark = batches[0].sparkSession
    folder = new_run_folder(spark, "exact-duplicates")
    stays = ("keep_batch", "keep_row")
    for k, docs in enumerate(batches):
        rows = normalised(docs)
        rows.select(F.monotonically_increasing_id().alias("row"), "id", "digest").write.parquet(f"{folder}/rows/batch={k}")
        groups = spark.read.parquet(f"{folder}/rows/batch={k}").groupBy("digest").agg(
            F.lit(k).alias("keep_batch"),
            F.coalesce(F.min_by("row", "id"), F.min("row")).alias("keep_row"),
            F.min("id").alias("keep_id"),
            F.count("*").alias("n"),
        )
        texts = rows.groupBy("digest").agg(F.first("text").alias("text"))
        if k:
            snapshots = [f"{folder}/snapshots/{i}" for i in range(k)]
            found = reduce(DataFrame.union, [stored_copies(texts, groups.select("digest"), x) for x in snapshots])
            known = found.select("digest", F.struct(*stays, "keep_id").alias("stored"))
            own = F.struct(*stays, "keep_id")
            groups = groups.join(known, "digest", "left").select("digest", F.coalesce("stored", own).alias("x"), "n").select("digest", "x.*", "n")
        groups.write.parquet(f"{folder}/groups/batch={k}")
        if k < len(batches) - 1:
            new = spark.read.parquet(f"{folder}/groups/batch={k}").where(F.col("keep_batch") == k).drop("n")
            write_snapshot(texts.join(new, "digest"), f"{folder}/snapshots/{k}")

    groups = spark.read.parquet(f"{folder}/groups")
    sizes = groups.groupBy(*stays).agg(F.sum("n").alias("group_size"))
    groups.join(sizes, list(stays)).drop("n").write.parquet(f"{folder}/labels")
    labelled = spark.read.parquet(f"{folder}/rows").join(spark.read.parquet(f"{folder}/labels"), ["digest", "batch"])
    return labelled.select(
        F.col("id").alias(batches[0].columns[0]),
        "keep_id",
        "group_size",
        ((F.col("row") == F.col("keep_row")) & (F.col("batch") == F.col("keep_batch"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Exact copies among all documents; the upper half of the ids arrives after the lower half.

    One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    if low is None:
        return label_copies([docs])
    stored = F.col("doc_id") <= (low + high) // 2
    return label_copies([docs.where(stored), docs.where(stored.isNull() | ~stored)])

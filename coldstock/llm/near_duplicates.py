"""Near-duplicate texts: bottom-k sketches from one hash function, confirmed on full sets.

A text's set holds the hashes of its distinct word shingles. The ``SKETCH`` smallest are its
sketch. Texts with equal sets are one class from the start, so copies cost nothing later.

Two sets that are alike enough share many sketch values, so each class needs to be listed
only under its rarest ones: all but the ``need - 1`` most common. A class whose values are
mostly its own is listed nowhere. The inverted lists give candidate pairs, the joint sketch
of a pair estimates its similarity, and those near the threshold or above are confirmed on
the full sets. Links join classes into components.

Each list first pairs its members with the one next to them, in an order that all lists share,
and with its hub: the member that shares its values with most other texts, as an original
does among its edited copies. Members that meet in many lists are thus mostly paired with the
same few others, and the pairs grow with the texts, not with the squares of the lists.
Classes that are joined by then need no more links. Members of a list that are still apart are
compared by their full sets next: a similar pair must share one of the rarest values of both, so
texts that only have a common passage are not paired, and no link between components is lost.

Texts with fewer words than a shingle have one shingle of all their words. Null and empty
texts have none and are linked with nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldstock.llm.components import connected_components
from coldstock.llm.textarrays import LOWER, find_words, range_hashes, slices, text_bytes, windows, word_hashes
from coldstock.session import ensure_checkpoint_dir

SKETCH = 96
# Sets at the threshold share 77 of 96 values on average; fewer than 45 has a chance of 1e-13.
NEED = 45
# An estimate from 96 values strays from the true similarity by 0.04 as a rule.
MARGIN = 0.25
BATCH = 10_000


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    words = find_words(data, offsets)
    hashes = word_hashes(data, words)
    at = windows(words, size)
    shingles = range_hashes(hashes, at, at + size)
    first = np.searchsorted(at, words.first).tolist()
    count = np.diff(words.first)
    out = [np.unique(shingles[a:b]) for a, b in zip(first, first[1:], strict=False)]
    for i in np.flatnonzero((count > 0) & (count < size)):
        out[i] = range_hashes(hashes, words.first[i : i + 1], words.first[i + 1 : i + 2])
    return out


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sets = shingle_sets(part.column("text"), size)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64())),
                ],
                ["id", "n_shingles", "digest", "sketch"],
            )

    return docs.mapInArrow(run, "id long, n_shingles long, digest binary, sketch array<long>")


def _sets(docs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sets = [s.tobytes() for s in shingle_sets(part.column("text"), size)]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(sets, pa.binary())], ["id", "set"])

    return docs.mapInArrow(run, "id long, set binary")


def _listed(classes: DataFrame, threshold: float) -> DataFrame:
    """Each class under the sketch values that a similar one must share: (id, n, common, value).

    ``common`` counts how often all its values are used.
    """
    values = classes.select("id", F.col("n_shingles").alias("n"), F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("uses")).where("uses > 1")
    small = F.ceil(F.lit(threshold) * F.col("n"))
    need = F.when(F.col("n") <= int(SKETCH * threshold), small).otherwise(NEED)
    return (
        values.join(shared, "value")
        .groupBy("id", "n")
        .agg(F.sort_array(F.collect_list(F.struct("uses", "value"))).alias("v"))
        .where(F.size("v") >= need)
        .withColumn("common", F.aggregate("v", F.lit(0).cast("long"), lambda total, v: total + v["uses"]))
        .select("id", "n", "common", F.explode(F.slice("v", F.lit(1), (F.size("v") - need + 1).cast("int"))).alias("v"))
        .select("id", "n", "common", "v.value")
    )


def _first_pairs(listed: DataFrame) -> DataFrame:
    """Pairs (a, b) of each list's members (value, id, hub) with the one next to them and with the hub."""
    order = Window.partitionBy("value").orderBy(F.xxhash64("id"), "id")
    beside = listed.withColumn("next", F.lead("id").over(order))
    near = beside.select("id", F.explode(F.array("next", "hub")).alias("other")).where("id <> other")
    return near.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def _rare_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of ``sets`` (id, set, component) that may reach the threshold, from different components.

    The values of each set are put in one order, the rarest first. From the first value that a similar
    pair shares, both sets have at least ``threshold / (1 + threshold)`` of their joint size left, so
    only the first values of each set are compared, fewer for the smaller set of a pair.
    """

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                values = pa.array(np.frombuffer(row.column("set")[0].as_buffer(), np.int64))
                for at in range(0, len(values), BATCH):
                    part = values[at : at + BATCH]
                    same = [pa.repeat(x, len(part)) for x in (row.column("id")[0], len(values), row.column("component")[0])]
                    yield pa.RecordBatch.from_arrays([*same, part], ["id", "n", "component", "value"])

    values = sets.select("id", "component", "set").mapInArrow(explode, "id long, n long, component long, value long").checkpoint()
    shared = values.groupBy("value").agg(F.count("*").alias("uses")).where("uses > 1")
    ordered = values.join(shared, "value").groupBy("id", "n", "component").agg(
        F.sort_array(F.collect_list(F.struct("uses", "value"))).alias("v")
    )
    places = ordered.select("id", "n", "component", F.size("v").alias("size"), F.posexplode("v").alias("at", "v"))
    listed = places.select("id", "n", "component", "v.value", (F.col("size") - F.col("at")).alias("left"))
    need = lambda total: total * (threshold / (1 + threshold)) - 1e-6
    listed = listed.where(F.col("left") >= threshold * F.col("n") - 1e-6).checkpoint()
    small, large = listed.where(F.col("left") >= need(2 * F.col("n"))).alias("s"), listed.alias("l")
    fits = F.least("s.left", "l.left") >= need(F.col("s.n") + F.col("l.n"))
    fits &= (F.col("s.component") != F.col("l.component")) & (F.struct("s.n", "s.id") < F.struct("l.n", "l.id"))
    found = small.join(large, (F.col("s.value") == F.col("l.value")) & fits)
    return found.select(F.least("s.id", "l.id").alias("a"), F.greatest("s.id", "l.id").alias("b")).distinct()


def _similar(pairs: DataFrame, sketches: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose full sets reach the threshold."""

    def sides(table: DataFrame, column: str) -> DataFrame:
        left = table.select(F.col("id").alias("a"), F.col(column).alias("x"))
        return pairs.join(left, "a").join(table.select(F.col("id").alias("b"), F.col(column).alias("y")), "b")

    both = F.array_intersect("x", "y")
    union = F.slice(F.sort_array(F.array_union(F.transform("x", _order), F.transform("y", _order))), 1, SKETCH)
    hits = F.size(F.array_intersect(union, F.transform(both, _order)))
    near = sides(sketches, "sketch").where(hits >= (threshold - MARGIN) * F.size(union)).select("a", "b")
    pairs = near.checkpoint()

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                common = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * common >= round(100 * threshold) * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return sides(sets, "set").select("a", "b", "x", "y").mapInArrow(confirm, "a long, b long")


def _order(x):
    """Unsigned order for signed columns."""
    return x.bitwiseXOR(F.lit(-(1 << 63)))


def near_duplicate_components(docs: DataFrame, shingle: int = 5, threshold: float = 0.8) -> DataFrame:
    """Components of similar texts in ``docs`` (id, text), ids being whole numbers.

    Returns the id, ``n_shingles``, ``component_id`` (the smallest id that links lead to) and
    ``kept`` (whether that is the text itself).
    """
    ensure_checkpoint_dir(docs.sparkSession)
    key = docs.columns[0]
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(docs.columns[1]).alias("text"))
    sketches = _sketches(docs, shingle).checkpoint()
    classes = sketches.where("n_shingles > 0").groupBy("digest").agg(
        F.min_by(F.struct("id", "n_shingles", "sketch"), "id").alias("c")
    )
    classes = classes.select("digest", "c.*").checkpoint()
    listed = _listed(classes, threshold).checkpoint()

    lists = listed.groupBy("value").agg(
        F.count("*").alias("length"), F.max_by("id", F.struct("common", "id")).alias("hub")
    )
    listed = listed.join(lists.where("length > 1"), "value")
    pairs = _first_pairs(listed).checkpoint()
    long = listed.where("length > 2")

    members = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).union(long.select("id")).distinct()
    sets = _sets(docs.join(members, "id", "left_semi"), shingle).checkpoint()
    small = classes.select("id", "sketch")
    links = _similar(pairs, small, sets, threshold).checkpoint()
    joined = connected_components(links).checkpoint()

    placed = long.join(joined, long.id == joined.node, "left").select("id", "value", F.coalesce("component", "id").alias("component"))
    ends = placed.groupBy("value").agg(F.min("component").alias("x"), F.max("component").alias("y"))
    apart = placed.join(ends.where("x <> y"), "value").select("id", "component").distinct().checkpoint()
    rest = _rare_pairs(sets.join(apart, "id"), threshold)
    rest = rest.join(pairs, ["a", "b"], "left_anti").checkpoint()
    more = _similar(rest, small, sets, threshold).checkpoint()
    if not more.isEmpty():
        stars = joined.select(F.col("node").alias("a"), F.col("component").alias("b"))
        joined = connected_components(stars.union(more)).checkpoint()

    classes = classes.join(joined, classes.id == joined.node, "left").select(
        "digest", F.coalesce("component", "id").alias("component")
    )
    component = F.coalesce("component", "id")
    return sketches.join(classes, "digest", "left").select(
        F.col("id").alias(key), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one text of each component, the one with the smallest ``key``."""
    kept = near_duplicate_components(docs.select(key, text)).where("kept").select(key)
    return docs.join(kept, key, "left_semi").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents whose sets of four-word shingles are at least 80 % alike.

    One row per document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return near_duplicate_components(docs, shingle=4)

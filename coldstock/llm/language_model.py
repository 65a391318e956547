"""Hidden Markov language model, trained and scored with Spark.

A state emits word classes. The ``OWN`` most frequent words are classes by themselves; the
others are grouped by their ending. A word of such a group then has its share of the group's
tokens, so every word, also an unknown one, has a probability. Each text closes with an end
token.

Baum-Welch passes over all training texts, each as a whole, until a pass raises the log10
probability per token by less than ``LEAST_GAIN``. In a pass every task counts expected steps
and emissions, Spark adds them up by class, and the new weights go back to the tasks. Their
size depends on the number of classes, not on the corpus. Texts are scored whole by the scaled
forward recursion.

Counts of all words stay in a table. The most frequent ones, bounded in number, are sent to
the tasks; the rest are joined to the texts that hold them. Null and empty texts consist of
the end token. With nothing to train on, all words are unknown.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstock.llm.textarrays import (
    BYTE_VALUE,
    LOWER,
    find_words,
    range_hashes,
    slices,
    text_bytes,
    word_hashes,
)
from coldstock.session import new_run_folder

END = b"\n"  # no word is white space
SENT = 200_000
OWN = 12_000
ENDINGS = 2_048
CLASSES = OWN + ENDINGS
STATES = 8
LEAST_GAIN = 1e-3  # log10 probability per token
TOKENS = 400_000
PARTIAL_WORDS = 400_000


# --- words and classes ---------------------------------------------------------------


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and their counts, summed over as many rows as a bounded table holds."""
    total: Counter[bytes] = Counter()

    def rows() -> pa.RecordBatch:
        out = pa.RecordBatch.from_arrays(
            [pa.array(total.keys(), pa.binary()), pa.array(total.values(), pa.int64())], ["word", "n"]
        )
        total.clear()
        return out

    for part in slices(batches, "text"):
        data, offsets = text_bytes(part.column("text"))
        data = LOWER[data]
        words = find_words(data, offsets)
        _, one, count = np.unique(word_hashes(data, words), return_index=True, return_counts=True)
        raw = data.tobytes()
        for a, b, n in zip(words.start[one].tolist(), words.end[one].tolist(), count.tolist(), strict=True):
            total[raw[a:b]] += n
        total[END] += part.num_rows
        if len(total) > PARTIAL_WORDS:
            yield rows()
    if total:
        yield rows()


def endings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Class of each word by its last three bytes."""
    value = np.zeros(len(start), np.uint32)
    for back in (1, 2, 3):
        value = value * np.uint32(257) + np.where(end - back >= start, data[np.maximum(end - back, 0)], 0).astype(np.uint32)
    return OWN + (value * np.uint32(2654435761) >> np.uint32(21)).astype(np.int64) % ENDINGS


class Vocabulary(NamedTuple):
    """Frequent words by hash, with their counts and classes, and the size of every ending class."""

    hashes: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    group: np.ndarray
    end_class: int
    end_count: int


def _vocabulary(counts: DataFrame) -> Vocabulary:
    top = counts.orderBy(F.desc("n"), "word").limit(SENT).toPandas()
    data, offsets = text_bytes(pa.array([bytes(w) for w in top.word], pa.binary()))
    start, end = offsets[:-1], offsets[1:]
    hashes = range_hashes(BYTE_VALUE[data], start, end)
    classes = endings(data, start, end)
    classes[:OWN] = np.arange(min(OWN, len(classes)))

    def by_ending(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            d, o = text_bytes(batch.column("word"))
            yield pa.RecordBatch.from_arrays([pa.array(endings(d, o[:-1], o[1:])), batch.column("n")], ["class", "n"])

    group = np.ones(CLASSES)
    sums = counts.mapInArrow(by_ending, "class long, n long").groupBy("class").agg(F.sum("n") + F.count("*"))
    for k, size in sums.collect():
        group[k] += size
    own = endings(data, start, end)[:OWN]  # these words are no part of their ending's class
    np.subtract.at(group, own, top.n.to_numpy(np.float64)[:OWN] + 1)
    order = np.argsort(hashes)
    number = top.n.to_numpy(np.int64)
    is_end = [i for i, w in enumerate(top.word) if bytes(w) == END]
    end_class, end_count = (int(classes[is_end[0]]), int(number[is_end[0]])) if is_end else (int(endings(np.frombuffer(END, np.uint8), np.array([0]), np.array([1]))[0]), 0)
    return Vocabulary(hashes[order], number[order], classes[order], group, end_class, end_count)


def _encode(vocabulary, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    v: Vocabulary = vocabulary.value
    for part in slices(batches, "text"):
        data, offsets = text_bytes(part.column("text"))
        data = LOWER[data]
        words = find_words(data, offsets)
        hashes = word_hashes(data, words)
        at = np.minimum(np.searchsorted(v.hashes, hashes), max(len(v.hashes) - 1, 0))
        sent = v.hashes[at] == hashes if len(v.hashes) else np.zeros(len(hashes), bool)
        count = np.where(sent, v.counts[at], 0) if len(v.hashes) else np.zeros(len(hashes))
        classes = endings(data, words.start, words.end)
        if len(v.hashes):
            classes[sent] = v.classes[at[sent]]
        # a word's share of its class: 1 if it is one by itself; the count of rarer words is joined later
        grouped = classes >= OWN
        logs = np.log10(count + 1)
        share = np.where(grouped, np.where(sent, logs, 0) - np.log10(v.group[classes]), 0)
        total = lambda x: np.diff(np.append(0, np.cumsum(x))[words.first])
        raw, rare = data.tobytes(), np.flatnonzero(~sent)
        cut = np.searchsorted(rare, words.first).tolist()
        names = [raw[a:b] for a, b in zip(words.start[rare].tolist(), words.end[rare].tolist(), strict=True)]
        first, end = words.first.tolist(), np.array([v.end_class])
        sequences = [np.append(classes[a:b], end).astype(np.uint16).tobytes() for a, b in zip(first, first[1:], strict=False)]
        end_share = np.log10(v.end_count + 1) - np.log10(v.group[v.end_class]) if v.end_class >= OWN else 0.0
        yield pa.RecordBatch.from_arrays(
            [
                part.column("id"),
                part.column("held_out"),
                pa.array(np.diff(words.first) + 1, pa.int64()),
                pa.array(total(sent).astype(np.int64) + int(v.end_count > 0), pa.int64()),
                pa.array(total(np.where(sent, logs, 0)) + np.log10(v.end_count + 1)),
                pa.array(total(share) + end_share),
                pa.array(sequences, pa.binary()),
                pa.array([names[a:b] for a, b in zip(cut, cut[1:], strict=False)], pa.list_(pa.binary())),
            ],
            ["id", "held_out", "n_tokens", "known", "log_count", "share", "classes", "rare"],
        )


# --- the model -----------------------------------------------------------------------


class Model(NamedTuple):
    start: np.ndarray
    step: np.ndarray
    emit: np.ndarray  # class by state


def expected_counts(model: Model, sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """One expectation step over whole sequences: how often states start, follow each other and emit each class.

    The last value is the log10 probability of all sequences.
    """
    starts, steps, emits, score = np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((CLASSES, STATES)), 0.0
    sequences = sorted(sequences, key=len, reverse=True)
    total = np.cumsum([len(s) for s in sequences])
    cuts = np.flatnonzero(np.diff(total // TOKENS)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(sequences)], strict=True):
        # tokens ordered by place, then by sequence; the longest sequences come first
        length = np.array([len(s) for s in sequences[a:b]])
        active = np.searchsorted(-length, -np.arange(length[0]), "left")
        at = np.append(0, np.cumsum(active))
        row = np.repeat(np.arange(len(length)), length)
        place = np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)
        classes = np.empty(len(row), np.int64)
        classes[at[place] + row] = np.concatenate(sequences[a:b])
        emit = model.emit[classes]
        ahead, scale = np.empty_like(emit), np.empty(len(emit))
        bounds = list(zip(at.tolist(), at[1:].tolist(), strict=False))
        before = np.tile(model.start, (len(length), 1))
        for i, j in bounds:
            now = before[: j - i] * emit[i:j]
            scale[i:j] = now.sum(1)
            now /= scale[i:j, None]
            ahead[i:j] = now
            before = now @ model.step
        emit /= scale[:, None]
        state, after = ahead.copy(), np.ones((0, STATES))
        for i, j in reversed(bounds):
            n = len(after)
            state[i : i + n] *= after  # nothing follows the sequences that end here
            emit[i : i + n] *= after
            after = emit[i:j] @ model.step.T
        first = len(length)
        previous = np.arange(first, len(emit)) - np.repeat(active[:-1], active[1:])
        starts += state[:first].sum(0)
        steps += model.step * (ahead[previous].T @ emit[first:])
        for k in range(STATES):
            emits[:, k] += np.bincount(classes, state[:, k], CLASSES)
        score += float(np.log10(scale).sum())
    return starts, steps, emits, score


def new_model(starts: np.ndarray, steps: np.ndarray, emits: np.ndarray, prior: np.ndarray) -> Model:
    """Weights from counts; each state also gets a few tokens that follow the prior."""
    emits = emits + 20 * prior[:, None]
    return Model((starts + 1) / (starts + 1).sum(), (steps + 1) / (steps + 1).sum(1, keepdims=True), emits / emits.sum(0))


def log10_likelihoods(model: Model, sequences: list[np.ndarray]) -> np.ndarray:
    """log10 probability of each whole class sequence, by the scaled forward recursion."""
    length = np.array([len(s) for s in sequences])
    order = np.argsort(-length, kind="stable")
    at = np.append(0, np.cumsum(length))[:-1][order]
    flat, out = np.concatenate(sequences), np.zeros(len(sequences))
    active = np.searchsorted(-length[order], -np.arange(length.max()), "left")
    state = np.tile(model.start, (len(order), 1))
    for t, n in enumerate(active.tolist()):
        state = (state[:n] @ model.step if t else state[:n]) * model.emit[flat[at[:n] + t]]
        total = state.sum(1)
        state /= total[:, None]
        out[:n] += np.log10(total)
    result = np.empty_like(out)
    result[order] = out
    return result


def _sequences(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(s.as_buffer(), np.uint16).astype(np.int64) for s in batch.column("classes")]


def train(encoded: DataFrame, prior: np.ndarray) -> Model:
    """Baum-Welch over the rows of ``encoded``; ``prior`` is the share of every class."""
    spark = encoded.sparkSession
    rng = np.random.default_rng(7)
    noise = prior[:, None] * rng.uniform(0.5, 1.5, (CLASSES, STATES))
    model = new_model(np.ones(STATES), np.eye(STATES) * 50, noise * 1e5, prior)
    names, last = [f"s{k}" for k in range(STATES)], -np.inf
    schema = "row long, " + ", ".join(f"{n} double" for n in names)
    while True:
        shared = spark.sparkContext.broadcast(model)

        def count(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = np.zeros((CLASSES + STATES + 2, STATES))
            for part in slices(batches, "classes"):
                starts, steps, emits, score = expected_counts(shared.value, _sequences(part))
                total += np.vstack([emits, steps, starts, np.full(STATES, score)])
            rows = np.flatnonzero(total.any(1))
            yield pa.RecordBatch.from_arrays([pa.array(rows), *(pa.array(total[rows, k]) for k in range(STATES))], ["row", *names])

        sums = encoded.select("classes").mapInArrow(count, schema).groupBy("row").agg(*(F.sum(n) for n in names)).toPandas()
        if sums.empty:
            return model
        total = np.zeros((CLASSES + STATES + 2, STATES))
        total[sums.row] = sums.iloc[:, 1:]
        model = new_model(total[-2], total[CLASSES:-2], total[:CLASSES], prior)
        score = total[-1, 0] / total[:CLASSES].sum()
        if score - last < LEAST_GAIN:
            return model
        last = score


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score the texts of ``docs`` (id, text) with a model trained on those that ``held_out`` is false for.

    Returns the id, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by word counts alone, one added to
    each) and ``score`` (log10 probability by the model).
    """
    spark, key = docs.sparkSession, docs.columns[0]
    folder = new_run_folder(spark, "language-model")
    docs = docs.select(F.col(key).alias("id"), F.col(docs.columns[1]).alias("text"), held_out.alias("held_out"))
    counts = docs.where("not held_out").select("text").mapInArrow(_count_words, "word binary, n long")
    counts.groupBy("word").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    vocabulary = _vocabulary(counts)
    shared = spark.sparkContext.broadcast(vocabulary)
    kind = docs.schema["id"].dataType.simpleString()
    schema = f"id {kind}, held_out boolean, n_tokens long, known long, log_count double, share double, classes binary, rare array<binary>"
    docs.mapInArrow(lambda batches: _encode(shared, batches), schema).write.parquet(f"{folder}/encoded")
    encoded = spark.read.parquet(f"{folder}/encoded")

    prior = np.bincount(vocabulary.classes, vocabulary.counts, CLASSES)
    prior[OWN:] = vocabulary.group[OWN:]
    model = spark.sparkContext.broadcast(train(encoded.where("not held_out"), prior / prior.sum()))

    def likelihoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                score = log10_likelihoods(model.value, _sequences(batch))
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(score)], [*batch.schema.names[:-1], "chain"])

    scored = encoded.drop("rare").select("id", "held_out", "n_tokens", "known", "log_count", "share", "classes")
    scored = scored.mapInArrow(likelihoods, schema.replace("classes binary, rare array<binary>", "chain double"))
    rare = encoded.select("id", F.explode("rare").alias("word")).join(counts, "word")
    rare = rare.groupBy("id").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("log_more"))
    more = F.coalesce("log_more", F.lit(0.0))
    return scored.join(rare, "id", "left").select(
        F.col("id").alias(key),
        "held_out",
        "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("log_count") + more - F.col("n_tokens") * float(np.log10(tokens + distinct + 1))).alias("base_score"),
        (F.col("chain") + F.col("share") + more).alias("score"),
    )


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; each seventh, by a checksum of its id, is held out from training."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)

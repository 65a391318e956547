"""Benchmark decontamination with a generalised suffix automaton.

The words of all test items go into one automaton. Each training text streams
through it, which gives the longest stretch of item words that ends at each word.
Where that stretch is long enough, the words are a *hit*. Hits can be reported per
text, or cut out of it.

Normalisation: A-Z are lower-cased and words are runs of digits, letters a-z and
characters beyond ASCII. A window is ``window`` consecutive words of an item; an item
with fewer words is one window by itself, and an item without words matches nothing.

Null and empty texts have no words and no hits. Repeated items count once per item
id; items with a null id match but are not named. Repeated texts get equal results.

Items go to the executors in blocks of bounded size (``BLOCK_CHARS``), and every block
sees every text, so a benchmark collection of any size can be used.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coldstock.llm.textarrays import (
    LOWER,
    byte_table,
    find_words,
    slices,
    text_bytes,
    word_hashes,
)
from coldstock.session import ensure_checkpoint_dir

NOT_WORD = byte_table(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))
BLOCK_CHARS = 2_000_000
BLOCKS_AT_ONCE = 4
HIT, FOUND, FIRST = "hit words of the text", "items found in the text", "before the text"


class SuffixAutomaton:
    """Smallest automaton of all word sequences that occur in the items.

    ``windows`` holds, for the state of each item window, its length and the items that
    contain it; ``above`` leads from a state to the nearest such state among its suffixes.
    """

    def __init__(self, items: Iterable[tuple[str | None, list[int]]], window: int):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.windows: dict[int, dict[int, set[str | None]]] = {}
        for name, words in items:
            size, state = min(window, len(words)), 0
            for i, word in enumerate(words, 1):
                state = self.next[state][word]
                while self.length[self.link[state]] >= size:
                    state = self.link[state]
                if i >= size:
                    self.windows.setdefault(state, {}).setdefault(size, set()).add(name)
        self.above = [-1] * len(self.next)
        for state in sorted(range(len(self.next)), key=self.length.__getitem__):
            if state in self.windows:
                self.above[state] = state
            elif state:
                self.above[state] = self.above[self.link[state]]

    def _add(self, length: int, steps: dict[int, int], link: int) -> int:
        self.next.append(steps)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The state that ``state`` reaches by ``word``, cut off from longer sequences."""
        if self.length[target] == self.length[state] + 1:
            return target
        twin = self._add(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = twin
        while state != -1 and self.next[state].get(word) == target:
            self.next[state][word] = twin
            state = self.link[state]
        return twin

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new = self._add(self.length[last] + 1, {}, 0)
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last != -1:
            self.link[new] = self._split(last, word, self.next[last][word])
        return new

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, set[str | None]]]:
        """Each item window in ``words``: where it begins, where it ends, which items hold it."""
        state = length = 0
        for end, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word not in self.next[state]:
                continue
            state, length = self.next[state][word], length + 1
            found = self.above[state]
            while found != -1:
                for size, names in self.windows[found].items():
                    if size <= length:
                        yield end - size, end, names
                found = self.above[self.link[found]]


class ItemMatcher:
    """Finds item windows in Arrow text columns; built from ``(item id, text)`` rows."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        data, offsets = text_bytes(pa.array([text for _, text in items], pa.string()))
        data = LOWER[data]
        words = find_words(data, offsets, NOT_WORD)
        hashes = word_hashes(data, words)
        self.vocabulary, ids = np.unique(hashes, return_inverse=True)
        bounds = list(zip(words.first[:-1], words.first[1:], strict=True))
        self.shortest = min((min(window, b - a) for a, b in bounds if b > a), default=0)
        inner = np.setdiff1d(np.arange(1, len(ids)), words.first)
        self.pairs = np.unique(self._pair(ids, inner))
        self.automaton = SuffixAutomaton(
            ((name, ids[a:b].tolist()) for (name, _), (a, b) in zip(items, bounds, strict=True)), window
        )

    def _pair(self, ids: np.ndarray, second: np.ndarray) -> np.ndarray:
        return ids[second - 1].astype(np.int64) * len(self.vocabulary) + ids[second]

    def scan(self, column: pa.Array):
        """Words of the texts, and for each text with matches the hit words and the item ids.

        Only stretches whose every neighbouring pair of words occurs in an item can hold a
        window, so the automaton reads those and skips the rest.
        """
        data, offsets = text_bytes(column)
        data = LOWER[data]
        words = find_words(data, offsets, NOT_WORD)
        hits: dict[int, tuple[np.ndarray, set[str]]] = {}
        if not len(words.start) or not self.shortest:
            return words, hits
        hashes = word_hashes(data, words)
        ids = np.searchsorted(self.vocabulary, hashes)
        ids[ids == len(self.vocabulary)] = 0
        known = self.vocabulary[ids] == hashes
        joined = np.zeros(len(ids), bool)
        second = np.flatnonzero(known[1:] & known[:-1]) + 1
        joined[second] = np.isin(self._pair(ids, second), self.pairs)
        joined[words.first[words.first < len(ids)]] = False
        begin = np.flatnonzero(known & ~joined)
        after = np.flatnonzero(~joined)
        end = np.append(after, len(ids))[np.searchsorted(after, begin, "right")]
        long = end - begin >= self.shortest
        text_of = np.searchsorted(words.first, begin[long], "right") - 1
        for text, a, b in zip(text_of.tolist(), begin[long].tolist(), end[long].tolist(), strict=True):
            for start, stop, names in self.automaton.matches(ids[a:b].tolist()):
                if text not in hits:
                    hits[text] = (np.zeros(words.first[text + 1] - words.first[text], bool), set())
                hit, items = hits[text]
                at = a - words.first[text]
                hit[at + start : at + stop] = True
                items |= names
        return words, hits


def _blocks(items: DataFrame) -> list[list[tuple[str | None, str]]]:
    """The items in blocks of about ``BLOCK_CHARS`` characters, each small enough to broadcast."""
    items = items.toDF("i", "t").select(F.col("i").cast("string"), "t").where("t is not null")
    count = 1 + (items.agg(F.sum(F.length("t"))).first()[0] or 0) // BLOCK_CHARS
    block = F.pmod(F.xxhash64("i", "t"), F.lit(count))
    return [[tuple(row) for row in items.where(block == b).collect()] for b in range(count)]


def _run(
    docs: DataFrame,
    items: DataFrame,
    window: int,
    finish: Callable[[pa.RecordBatch, list, list, list], pa.RecordBatch],
    schema: str | StructType,
) -> DataFrame:
    """Pass ``docs`` (id, text, ...) by every block of ``items`` (id, text).

    ``finish`` gets a slice of rows and per row its words' byte ranges, which of them are
    hit, and the item ids found.
    """
    text = docs.columns[1]
    width = len(docs.columns)
    blocks = _blocks(items)
    docs = docs.select("*", F.lit(None).cast("binary").alias(HIT), F.lit(None).cast("array<string>").alias(FOUND))
    for n, block in enumerate(blocks, 1):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def step(batches, shared=shared, last=n == len(blocks)) -> Iterator[pa.RecordBatch]:
            matcher = ItemMatcher(shared.value, window)
            for part in slices(batches, text):
                words, hits = matcher.scan(part.column(text))
                flags, names = part.column(HIT).to_pylist(), part.column(FOUND).to_pylist()
                for i, (hit, ids) in hits.items():
                    old = np.frombuffer(flags[i], bool) if flags[i] else False
                    flags[i] = (hit | old).tobytes()
                    names[i] = sorted(ids.union(names[i] or ()) - {None})
                kept = part.columns[:width]
                if last:
                    yield finish(pa.RecordBatch.from_arrays(kept, part.schema.names[:width]), words, flags, names)
                else:
                    kept += [pa.array(flags, pa.binary()), pa.array(names, pa.list_(pa.string()))]
                    yield pa.RecordBatch.from_arrays(kept, part.schema.names)

        docs = docs.mapInArrow(step, schema if n == len(blocks) else docs.schema)
        if n % BLOCKS_AT_ONCE == 0 and n < len(blocks):
            ensure_checkpoint_dir(docs.sparkSession)
            docs = docs.checkpoint()
    return docs


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Per text of ``docs`` (id, text): the id, ``n_words``, ``n_hit`` and the sorted ids of ``items`` found in it."""

    def finish(part, words, flags, names):
        hit = [sum(x) if x else 0 for x in flags]
        return pa.RecordBatch.from_arrays(
            [
                part.column(0),
                pa.array(np.diff(words.first), pa.int64()),
                pa.array(hit, pa.int64()),
                pa.array([x or [] for x in names], pa.list_(pa.string())),
            ],
            ["id", "n_words", "n_hit", "items"],
        )

    kind = docs.schema[0].dataType.simpleString()
    found = _run(docs, items, window, finish, f"id {kind}, n_words long, n_hit long, items array<string>")
    return found.withColumnRenamed("id", docs.columns[0])


def decontaminate(
    docs: DataFrame, items: DataFrame, text: str = "text", window: int = 10, max_coverage: float = 0.5
) -> DataFrame:
    """Cut item passages out of ``docs`` and drop texts of which more than ``max_coverage`` is hit.

    Every other column stays as it is, whatever its name. White space around a cut stays,
    so the words before and after it do not join.
    """
    order = [text, *(c for c in docs.columns if c != text)]

    def finish(part, words, flags, _):
        texts, keep = part.column(1).to_pylist(), np.ones(part.num_rows, bool)
        for i, flag in enumerate(flags):
            if not flag:
                continue
            hit = np.frombuffer(flag, bool)
            keep[i] = hit.mean() <= max_coverage
            raw, edge = texts[i].encode(), np.flatnonzero(np.diff(hit, prepend=False, append=False))
            own = slice(words.first[i], words.first[i + 1])
            start, end = words.start[own] - words.text[i], words.end[own] - words.text[i]
            left, at = [], 0
            for a, b in edge.reshape(-1, 2).tolist():
                left.append(raw[at : start[a]])
                at = end[b - 1]
            texts[i] = b"".join([*left, raw[at:]]).decode()
        columns = part.columns[2:]
        columns.insert(place, pa.array(texts, part.schema.field(1).type))
        return pa.RecordBatch.from_arrays(columns, schema.names).filter(pa.array(keep))

    schema, place = docs.schema, docs.columns.index(text)
    numbered = docs.select(F.lit(0).alias(FIRST), *order)
    return _run(numbered, items, window, finish, schema)


def benchmark_decontamination(spark: SparkSession, root: str) -> DataFrame:
    """How far each document repeats benchmark items, and which ones.

    One row per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside item windows),
    ``n_items``, ``items_sha256`` (of the sorted item ids, comma-joined), ``contaminated``.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{root}/benchmark.parquet").select("item_id", "text")
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )

"""Alignment of two tokenizers over the same text, and how often their tokens meet.

A byte-level tokenizer (A) and a sentencepiece tokenizer (B) cut a text differently. Where
tokens of both end at the same byte, the text falls into groups; the A and B tokens of a group
are linked. Groups come from interval coalescing: all tokens are sorted by start, and a group
breaks where a start reaches the running maximum of the ends. For each pair of linked token
ids the corpus says how many documents link it, which tells the usual partner of every token.

Texts are cut into words where neither tokenizer can join the bytes on both sides, so no token
or group crosses a cut. A worker aligns each distinct word once and remembers it. One pass over the
texts stores what each document has and the pairs it links; then the pairs are counted and the
counts added. The most frequent pairs go to all tasks, up to a fixed number of them; all other
pairs are looked up by a join.

Null and empty texts, and texts that the tokens of A or B don't spell exactly, have no tokens:
all their numbers are zero and they count for no pair. Repeated rows count as documents of
their own. Ids may be null or repeated.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstock.llm.textarrays import BYTE_VALUE, range_hashes, slices, text_bytes
from coldstock.session import new_run_folder

#: Pairs sent to all tasks at most (16 bytes each); the others are joined.
SENT_PAIRS = 1 << 21
KEPT_WORDS = 40_000
KEPT_BYTES = 64
SLICE_BYTES = 1 << 20
#: How byte-level tokenizers of this kind split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NUMBERS = ("n_a", "n_b", "n_groups", "n_links")
LOW = 0xFFFFFFFF


class Word(NamedTuple):
    """An aligned word: its ``NUMBERS``, its groups as text, its pairs (A id << 32 | B id) and the links of each."""

    numbers: tuple[int, ...]
    groups: str
    pairs: bytes
    links: bytes


#: A word that the tokens of A or B don't spell.
UNSPELT = Word((-1, 0, 0, 0), "", b"", b"")


class Slice(NamedTuple):
    """The documents of one Arrow slice: their numbers, distinct words, and the words of each document in order."""

    numbers: np.ndarray
    words: list[Word]
    word: np.ndarray
    first: np.ndarray


def byte_level_tokens(definition: str) -> dict[int, bytes]:
    """The bytes of every ordinary token of a byte-level tokenizer, by id."""
    known = json.loads(definition)
    model, special = known["model"], {x["id"] for x in known["added_tokens"]}
    # Printable bytes stand for themselves, the others for the characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [x for x in range(256) if x not in printable]
    byte = {chr(x): x for x in printable} | {chr(256 + n): x for n, x in enumerate(other)}
    merged = [model["vocab"]["".join(x.split(" ") if isinstance(x, str) else x)] for x in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the merges of the byte-level tokenizer must be in the order of its ids")
    return {i: bytes(byte[c] for c in text) for text, i in model["vocab"].items() if i not in special}


class Aligner:
    """Aligns texts in one Python worker."""

    def __init__(self, byte_level: str, pieces: bytes):
        import sentencepiece
        import tiktoken

        known = byte_level_tokens(byte_level)
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks={x: i for i, x in known.items()}, special_tokens={})
        self.a_bytes = [known.get(i, b"") for i in range(max(known) + 1)]
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i in range(self.b.get_piece_size())
            for piece in [self.b.id_to_piece(i)]
        ]
        self.a_size, self.b_size = (np.array([len(x) for x in own]) for own in (self.a_bytes, self.b_bytes))
        self.decimal = [str(i) for i in range(max(len(self.a_bytes), len(self.b_bytes)))]
        self.inside = np.zeros((256, 256), bool)
        for token in chain(self.a_bytes, (x for i, x in enumerate(self.b_bytes) if not self.b.is_control(i))):
            of = np.frombuffer(token, np.uint8)
            self.inside[of[:-1], of[1:]] = True
        # Texts are encoded behind a line break, which keeps them apart and takes the space that B adds.
        added = self.b.encode("\n")
        if len(added) != 2 or any(b"\n" in x[1:] + x[:-1] for x in self.b_bytes):
            raise ValueError("the sentencepiece tokenizer must keep line breaks apart")
        self.line_break = added[1]
        self.words: dict[bytes, Word] = {}
        self.older: dict[bytes, Word] = {}

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Marks the bytes before which no token of A or B can begin, end or be split otherwise than in the whole text."""
        plain = (data > 32) & (data < 127) & (data != ord("'"))
        before, after = data[:-1], data[1:]
        ends = plain[:-1].copy()
        # The end of a two-byte character other than a space, and a single line break between words.
        ends[1:] |= (before[1:] >= 128) & (before[:-1] > 0xC2) & (before[:-1] < 0xE0)
        ends[1:] |= (before[1:] == 10) & plain[:-2] & plain[2:]
        begins = ((after < 128) | (after > 0xBF)) & (after != ord("'"))
        return np.append(True, ends & begins & ~self.inside[before, after])

    def _pieces(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """B's ids of all texts end to end, and how many each text has."""
        ids, sizes = [], []
        for at in range(0, len(texts), 256):
            block = texts[at : at + 256]
            flat = np.array(self.b.encode("".join(["\n" + x for x in block]))[1:])
            breaks = np.cumsum([0, *(1 + x.count("\n") for x in block[:-1])])
            ahead = np.flatnonzero(flat == self.line_break)[breaks]
            ids.append(np.delete(flat, ahead))
            sizes.append(np.diff(np.append(ahead, len(flat))) - 1)
        return np.concatenate(ids), np.concatenate(sizes)

    def align(self, words: list[bytes]) -> list[Word]:
        """Align words that no token crosses the ends of."""
        if not words:
            return []
        texts = [x.decode() for x in words]
        own = [self.a.encode_ordinary(x) for x in texts]
        a = np.fromiter(chain.from_iterable(own), np.int64)
        b, b_count = self._pieces(texts)
        spelt = [b"".join([table[i] for i in ids.tolist()]) for table, ids in ((self.a_bytes, a), (self.b_bytes, b))]
        if len(words) == 1 and spelt != [words[0]] * 2:
            return [UNSPELT]
        if spelt != [b"".join(words)] * 2:
            half = len(words) // 2
            return self.align(words[:half]) + self.align(words[half:])
        return self._coalesce(words, a, b)

    def _coalesce(self, words: list[bytes], a: np.ndarray, b: np.ndarray) -> list[Word]:
        ids, side = np.concatenate([a, b]), np.repeat([0, 1], [len(a), len(b)])
        size = np.concatenate([self.a_size[a], self.b_size[b]])
        end = np.concatenate([np.cumsum(size[: len(a)]), np.cumsum(size[len(a) :])])
        start = end - size
        order = np.lexsort((side, start))
        reach = np.maximum.accumulate(end[order])
        breaks = np.append(True, start[order][1:] >= reach[:-1])
        group = np.empty(len(ids), np.int64)
        group[order] = np.cumsum(breaks) - 1
        ends = np.cumsum([len(x) for x in words])
        word_of = np.searchsorted(ends, start[order][breaks], "right")
        per_word = lambda of: np.bincount(of, minlength=len(words))

        shown = np.lexsort((start, side, group))
        own, kind = group[shown], side[shown]
        mark = np.append(np.where(own[1:] != own[:-1], 2, kind[1:] != kind[:-1]), 3)
        bounds = np.append(0, np.cumsum(per_word(word_of[group])))
        mark[bounds[1:] - 1] = 3
        parts = [self.decimal[i] + ",|; "[m] for i, m in zip(ids[shown].tolist(), mark.tolist(), strict=True)]
        groups = ["".join(parts[x:y])[:-1] for x, y in zip(bounds.tolist(), bounds[1:].tolist(), strict=False)]

        # Equal ids of a group are linked together, so its links take no more room than its distinct ids.
        of_a, times_a = np.unique(group[: len(a)] << 32 | a, return_counts=True)
        of_b, times_b = np.unique(group[len(a) :] << 32 | b, return_counts=True)
        partners = np.bincount(of_b >> 32)
        first = np.cumsum(partners) - partners
        count = partners[of_a >> 32]
        i = np.repeat(np.arange(len(of_a)), count)
        j = np.arange(len(i)) + np.repeat(first[of_a >> 32] - np.cumsum(count) + count, count)
        pairs = (of_a[i] & LOW) << 32 | of_b[j] & LOW
        links = times_a[i] * times_b[j]
        own = np.append(0, np.cumsum(per_word(word_of[of_a[i] >> 32])))
        numbers = [
            per_word(word_of[group[: len(a)]]),
            per_word(word_of[group[len(a) :]]),
            per_word(word_of),
            np.diff(np.append(0, np.cumsum(links))[own]),
        ]
        of_word = zip(*(x.tolist() for x in numbers), strict=True)
        return [
            Word(own, text, pairs[x:y].tobytes(), links[x:y].tobytes())
            for own, text, x, y in zip(of_word, groups, own.tolist(), own[1:].tolist(), strict=False)
        ]

    def known(self, words: list[bytes]) -> list[Word]:
        """Aligned distinct words; short ones met lately are remembered."""
        if len(self.words) > KEPT_WORDS:
            self.older, self.words = self.words, {}
        found = [self.words.get(x) or self.older.get(x) for x in words]
        new = [i for i, x in enumerate(found) if x is None]
        for i, x in zip(new, self.align([words[i] for i in new]), strict=True):
            found[i] = x
        self.words.update((x, y) for x, y in zip(words, found, strict=True) if len(x) <= KEPT_BYTES)
        return found

    def column(self, texts: pa.Array) -> Slice:
        """Align every text of an Arrow column, with a space before it."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        spaced = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string()))
        data, offsets = text_bytes(pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, spaced))
        if not len(data):
            return Slice(np.zeros((len(texts), 4), np.int64), [], np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64))
        begins = self.cuts(data)
        begins[offsets[offsets < len(data)]] = True
        start = np.flatnonzero(begins)
        end = np.append(start[1:], len(data))
        _, one, word = np.unique(range_hashes(BYTE_VALUE[data], start, end), return_index=True, return_inverse=True)
        raw = data.tobytes()
        words = self.known([raw[x:y] for x, y in zip(start[one].tolist(), end[one].tolist(), strict=True)])
        first = np.searchsorted(start, offsets)
        of_word = np.array([x.numbers for x in words], np.int64)
        total = lambda x: np.diff(np.append(0, np.cumsum(x[word]))[first])
        numbers = np.stack([total(x) for x in of_word.T], axis=1)
        unspelt = total((of_word[:, 0] < 0).astype(np.int64)) > 0
        numbers[unspelt] = 0
        if unspelt.any():
            kept = ~np.repeat(unspelt, np.diff(first))
            word, first = word[kept], np.append(0, np.cumsum(np.where(unspelt, 0, np.diff(first))))
        return Slice(numbers, words, word, first)


def linked_pairs(of: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs that each document links, once for each document: (document, pair, links)."""
    size = np.array([len(x.pairs) // 8 for x in of.words], np.int64)
    if not size.sum() or not len(of.word):
        return (np.zeros(0, np.int64),) * 3
    pairs, pair = np.unique(np.frombuffer(b"".join([x.pairs for x in of.words]), np.int64), return_inverse=True)
    links = np.frombuffer(b"".join([x.links for x in of.words]), np.int64)
    document = np.repeat(np.arange(len(of.first) - 1), np.diff(of.first))
    held, times = np.unique(document * len(of.words) + of.word, return_counts=True)
    document, word = np.divmod(held, len(of.words))
    count = size[word]
    own = np.arange(count.sum()) + np.repeat((np.cumsum(size) - size)[word] - np.cumsum(count) + count, count)
    key = np.repeat(document, count) * len(pairs) + pair[own]
    order = np.argsort(key, kind="stable")
    key = key[order]
    begins = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    document, pair = np.divmod(key[begins], len(pairs))
    return document, pairs[pair], np.add.reduceat((links[own] * np.repeat(times, count))[order], begins)


_ALIGNERS: dict[str, Aligner] = {}


def _aligner(byte_level: str, pieces: bytes) -> Aligner:
    """The worker's aligner; it lives on between tasks, with the words it remembers."""
    key = hashlib.sha256(byte_level.encode() + pieces).hexdigest()
    if key not in _ALIGNERS:
        _ALIGNERS.clear()
        _ALIGNERS[key] = Aligner(byte_level, pieces)
    return _ALIGNERS[key]


def align_texts(docs: DataFrame, byte_level: str | Path, pieces: str | Path, sent_pairs: int = SENT_PAIRS) -> DataFrame:
    """Align the byte-level tokenizer (A) and the sentencepiece one (B) over ``docs`` (id, text).

    Returns the id, the numbers of A tokens, B tokens, groups and links, ``n_best`` (links to a
    partner that no other beats in documents), ``count_sum`` (documents of the pair, over all
    links) and ``groups``: ``a1,a2|b1;a3|b2,b3``, the ids of each group in order.
    """
    return _aligned(docs, byte_level, pieces, sent_pairs, "groups", lambda x: x)


def digest_alignments(docs: DataFrame, byte_level: str | Path, pieces: str | Path) -> DataFrame:
    """As ``align_texts``, with the SHA-256 digest ``groups_sha256`` in place of the groups; '' without tokens."""
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest() if x else ""
    return _aligned(docs, byte_level, pieces, SENT_PAIRS, "groups_sha256", digest)


def _aligned(
    docs: DataFrame, byte_level: str | Path, pieces: str | Path, sent_pairs: int, shown: str, show: Callable[[str], str]
) -> DataFrame:
    spark, text = docs.sparkSession, docs.columns[1]
    given = spark.sparkContext.broadcast((Path(byte_level).read_text(), Path(pieces).read_bytes()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*given.value)
        row = TaskContext.get().partitionId() << 40
        for part in slices(batches, text, SLICE_BYTES):
            done = aligner.column(part.column(1))
            groups = [x.groups for x in done.words]
            word, first = done.word.tolist(), done.first.tolist()
            document, pair, links = linked_pairs(done)
            bounds = pa.array(np.searchsorted(document, np.arange(part.num_rows + 1)).astype(np.int32))
            columns = [
                part.column(0),
                *(pa.array(x) for x in done.numbers.T),
                pa.array([show(";".join([groups[i] for i in word[x:y]])) for x, y in zip(first, first[1:], strict=False)], pa.string()),
                pa.array(np.arange(row, row + part.num_rows)),
                pa.ListArray.from_arrays(bounds, pa.array(pair)),
                pa.ListArray.from_arrays(bounds, pa.array(links)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", *NUMBERS, shown, "row", "pairs", "links"])
            row += part.num_rows

    numbers = ", ".join(f"{x} long" for x in NUMBERS)
    kind = docs.schema[0].dataType.simpleString()
    folder = new_run_folder(spark, "alignment")
    docs.mapInArrow(
        align, f"id {kind}, {numbers}, {shown} string, row long, pairs array<long>, links array<long>"
    ).write.parquet(f"{folder}/documents")
    aligned = spark.read.parquet(f"{folder}/documents")
    aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")).write.parquet(f"{folder}/pairs")
    counted = _add_counts(aligned, spark.read.parquet(f"{folder}/pairs"), sent_pairs)
    return counted.select(F.col("id").alias(docs.columns[0]), *NUMBERS, "n_best", "count_sum", shown)


def _add_counts(aligned: DataFrame, pairs: DataFrame, sent_pairs: int) -> DataFrame:
    """Add ``n_best`` and ``count_sum``, from the number of documents ``n`` of each pair."""
    # One row for each A token, so no more rows than the tokenizer has tokens.
    best = pairs.groupBy(F.shiftright("pair", 32).cast("int").alias("a")).agg(F.max("n").alias("most"))
    frequent = _frequent(pairs, sent_pairs)
    sent = pairs.where(F.col("n") >= frequent).join(F.broadcast(best), F.shiftright("pair", 32) == F.col("a"))
    table = sent.select("pair", "n", (F.col("n") == F.col("most")).alias("best")).toArrow().sort_by("pair")
    given = aligned.sparkSession.sparkContext.broadcast([table[x].to_numpy() for x in ("pair", "n", "best")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = given.value
        for part in batches:
            pair, links = (part[x].flatten().to_numpy() for x in ("pairs", "links"))
            bounds = np.append(0, np.cumsum(pc.list_value_length(part["pairs"]).to_numpy()))
            at = np.searchsorted(known, pair)
            at[at == len(known)] = 0
            found = known[at] == pair if len(known) else np.zeros(len(pair), bool)
            total = lambda x: pa.array(np.diff(np.append(0, np.cumsum(x))[bounds]))
            of_pair = lambda x: np.where(found, x[at], 0) if len(known) else np.zeros(len(pair), np.int64)
            left = pa.array(np.append(0, np.cumsum(~found))[bounds].astype(np.int32))
            done = {
                "n_best": total(links * of_pair(best)),
                "count_sum": total(links * of_pair(n)),
                "pairs": pa.ListArray.from_arrays(left, pa.array(pair[~found])),
                "links": pa.ListArray.from_arrays(left, pa.array(links[~found])),
            }
            names = [x for x in part.schema.names if x not in done]
            yield pa.RecordBatch.from_arrays([*(part[x] for x in names), *done.values()], [*names, *done])

    fixed = [f"{x} {kind}" for x, kind in aligned.dtypes if x not in ("pairs", "links")]
    counted = aligned.mapInArrow(count, ", ".join([*fixed, "n_best long, count_sum long, pairs array<long>, links array<long>"]))
    if frequent == 1:
        return counted
    left = counted.select("row", F.explode(F.arrays_zip("pairs", "links")).alias("x")).select("row", "x.pairs", "x.links")
    rare = pairs.where(F.col("n") < frequent).join(F.broadcast(best), F.shiftright("pair", 32) == F.col("a"))
    of_row = left.join(rare, F.col("pairs") == F.col("pair")).groupBy("row").agg(
        F.sum(F.when(F.col("n") == F.col("most"), F.col("links")).otherwise(0)).alias("more_best"),
        F.sum(F.col("n") * F.col("links")).alias("more_count"),
    )
    return counted.join(of_row, "row", "left").withColumns({
        "n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)),
        "count_sum": F.col("count_sum") + F.coalesce("more_count", F.lit(0)),
    })


def _frequent(pairs: DataFrame, limit: int) -> int:
    """The lowest power of two that at most ``limit`` pairs reach in documents."""
    power = F.floor(F.log2("n")).cast("int")
    # One row for each power of two.
    for x in pairs.groupBy(power.alias("power")).count().orderBy(F.desc("power")).collect():
        limit -= x["count"]
        if limit < 0:
            return 2 << x["power"]
    return 1


def document_alignments(spark: SparkSession, root: str) -> DataFrame:
    """Groups, links and pair counts of every document under two public tokenizers.

    The tokenizers are ``byte_bpe_50k.json`` (A) and ``piece_bpe_32k.model`` (B) in the folder that
    ``TOKENIZER_DIR`` names. One row per document: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``,
    ``n_links``, ``n_best``, ``count_sum``, ``groups_sha256``.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    folder = Path(os.environ["TOKENIZER_DIR"])
    return digest_alignments(docs, folder / "byte_bpe_50k.json", folder / "piece_bpe_32k.model")

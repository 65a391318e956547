"""BPE encoding and decoding that reuses content-defined chunks.

A rolling hash over neighbouring words cuts every text into chunks, so copies and shared
passages fall into the same chunks wherever they stand. Each Python worker encodes a
chunk once and keeps the result; a new chunk is put together from its words, which are
shared in the same way. Every kind of join is tried: where two words encode differently
side by side than apart, they go into one chunk, which is encoded again as a whole. So
the result is exactly that of encoding the whole text.

Null and empty texts have no tokens and decode to the empty text. The remembered chunks
and words are bounded in number, so memory does not grow with the corpus.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from coldstock.llm.textarrays import (
    LOWER,
    Words,
    byte_table,
    find_words,
    range_hashes,
    slices,
    text_bytes,
    windows,
    word_hashes,
)

MEAN_WORDS = 128
KEPT_CHUNKS = 8_000
KEPT_WORDS = 50_000
# A slice of text needs some 40 times its size while it is encoded.
ENCODED_BYTES = 1 << 20
LETTER = byte_table(bytes([*range(65, 91), *range(97, 123)]))
MARK = byte_table(b"0123456789!\"#$%&()*+,-./:;=?@[\\]^_`{}~")


class Encoded(NamedTuple):
    """Number of tokens, decimal ids joined by a space, and the decoded text, in UTF-8."""

    count: int
    ids: bytes
    text: bytes


def joined(parts: list[Encoded]) -> Encoded:
    parts = [x for x in parts if x.count]
    return Encoded(sum(x.count for x in parts), b" ".join([x.ids for x in parts]), b" ".join([x.text for x in parts]))


class ChunkEncoder:
    """Encodes texts with one tokenizer whose decoding puts a space between tokens."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self.tokenizer.decoder is not None:
            raise ValueError("chunks can only be decoded apart if the tokenizer has no decoder of its own")
        self.decimal = [str(i) for i in range(self.tokenizer.get_vocab_size())]
        self.words: dict[bytes, Encoded] = {}
        self.older: dict[bytes, Encoded] = {}
        self.chunks: dict[bytes, Encoded] = {}
        self.joins: dict[int, bool] = {}

    def encode(self, texts: list[bytes]) -> list[Encoded]:
        """Encode and decode each text as a whole."""
        out = []
        for x in self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False):
            ids = x.ids
            decoded = self.tokenizer.decode(ids, skip_special_tokens=False).encode()
            out.append(Encoded(len(ids), " ".join([self.decimal[i] for i in ids]).encode(), decoded))
        return out

    def encode_words(self, words: list[bytes]) -> list[Encoded]:
        """Encodings of distinct words; those met lately are remembered."""
        if len(self.words) > KEPT_WORDS:
            self.older, self.words = self.words, {}
        new = []
        for w in words:
            if w not in self.words:
                if w in self.older:
                    self.words[w] = self.older[w]
                else:
                    new.append(w)
        self.words.update(zip(new, self.encode(new), strict=True))
        return [self.words[w] for w in words]

    def differing(self, data: np.ndarray, words: Words) -> np.ndarray:
        """Index of each word that encodes differently side by side with the next one than apart.

        What a tokenizer does at a join depends on the characters that meet there, so each pair
        of bytes is tried once, with and without white space between them.
        """
        left = np.setdiff1d(np.arange(len(words.start) - 1), words.first - 1)
        touching = words.end[left] == words.start[left + 1]
        kind = data[words.end[left] - 1].astype(np.int32) << 9 | data[words.start[left + 1]].astype(np.int32) << 1
        kind |= touching
        seen = np.flatnonzero(np.bincount(kind, minlength=1))
        for k in set(seen.tolist()) - self.joins.keys():
            i = left[np.argmax(kind == k)]
            a, b, c, d = words.start[i], words.end[i], words.start[i + 1], words.end[i + 1]
            apart = self.encode([data[a:b].tobytes(), data[c:d].tobytes()])
            self.joins[k] = self.encode([data[a:d].tobytes()])[0] == joined(apart)
        wrong = [k for k in seen.tolist() if not self.joins[k]]
        return left[np.isin(kind, wrong)] if wrong else left[:0]

    def column(self, texts: pa.Array) -> list[Encoded]:
        """Encode every text of an Arrow column."""
        data, offsets = text_bytes(texts)
        raw = data.tobytes()
        if self.tokenizer.encode("A", add_special_tokens=False).ids == self.tokenizer.encode("a", add_special_tokens=False).ids:
            if b"<" not in raw:
                data = LOWER[data]
                raw = data.tobytes()
        words = split_words(data, find_words(data, offsets))
        hashes = word_hashes(data, words)
        _, one, word = np.unique(hashes, return_index=True, return_inverse=True)
        known = self.encode_words([raw[a:b] for a, b in zip(words.start[one].tolist(), words.end[one].tolist(), strict=True)])
        size, ids, decoded = (list(x) for x in zip(*known, strict=True)) if known else ([], [], [])
        size = np.array(size, np.int64)[word]
        total = np.append(0, np.cumsum(size)).tolist()
        silent = set(word[size == 0].tolist())
        differing = self.differing(data, words)
        pair = windows(words, 2)
        cut = pair[range_hashes(hashes, pair, pair + 2) % np.uint64(MEAN_WORDS) == 0] + 2
        cut = np.union1d(np.setdiff1d(cut, differing + 1), words.first)
        whole = set(np.searchsorted(cut, differing, "right").tolist())
        chunks = []
        at = np.append(words.end, 0)[cut - 1].tolist()
        for i, (a, b, x, y) in enumerate(
            zip(cut.tolist(), cut[1:].tolist(), words.start[cut[:-1]].tolist(), at[1:], strict=False), 1
        ):
            text = raw[x:y]
            if (chunk := self.chunks.get(text)) is None:
                if len(self.chunks) >= KEPT_CHUNKS:
                    self.chunks.clear()
                if i in whole:
                    chunk = self.encode([text])[0]
                else:
                    own = word[a:b].tolist()
                    if silent:
                        own = [w for w in own if w not in silent]
                    chunk = Encoded(total[b] - total[a], b" ".join([ids[w] for w in own]), b" ".join([decoded[w] for w in own]))
                self.chunks[text] = chunk
            chunks.append(chunk)
        own = np.searchsorted(cut, words.first).tolist()
        return [joined(chunks[a:b]) for a, b in zip(own, own[1:], strict=False)]


def split_words(data: np.ndarray, words: Words) -> Words:
    """Cut words further where an ASCII letter meets a digit or a plain punctuation mark."""
    letter, mark = LETTER[data], MARK[data]
    inner = np.flatnonzero(letter[1:] & mark[:-1] | mark[1:] & letter[:-1]) + 1
    inner = inner[~np.isin(inner, words.text)]
    start, end = np.sort(np.append(words.start, inner)), np.sort(np.append(words.end, inner))
    return Words(start, end, np.searchsorted(start, words.text), words.text)


_ENCODERS: dict[str, ChunkEncoder] = {}


def encoder(definition: str) -> ChunkEncoder:
    """The worker's encoder for a tokenizer; it lives on between tasks, with what it remembers."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = ChunkEncoder(definition)
    return _ENCODERS[key]


def encode_texts(docs: DataFrame, tokenizer: str | Path) -> DataFrame:
    """Encode and decode the texts of ``docs`` (id, text) with the tokenizer file at ``tokenizer``.

    Returns the id, ``n_tokens``, ``ids`` (decimal, joined by a space) and ``decoded``.
    """
    return _encoded(docs, tokenizer, "ids string, decoded string", lambda x: x.decode())


def digest_encodings(docs: DataFrame, tokenizer: str | Path) -> DataFrame:
    """As ``encode_texts``, with SHA-256 digests ``ids_sha256`` and ``decoded_sha256`` in place of the texts."""
    return _encoded(docs, tokenizer, "ids_sha256 string, decoded_sha256 string", lambda x: hashlib.sha256(x).hexdigest())


def _encoded(docs: DataFrame, tokenizer: str | Path, columns: str, show) -> DataFrame:
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text())
    names = ["id", "n_tokens", *(c.split()[0] for c in columns.split(", "))]
    text = docs.columns[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition.value)
        for part in slices(batches, text, ENCODED_BYTES):
            done = encode.column(part.column(1))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    pa.array([x.count for x in done], pa.int64()),
                    pa.array([show(x.ids) for x in done], pa.string()),
                    pa.array([show(x.text) for x in done], pa.string()),
                ],
                names,
            )

    schema = f"id {docs.schema[0].dataType.simpleString()}, n_tokens long, {columns}"
    return docs.mapInArrow(run, schema).withColumnRenamed("id", docs.columns[0])


def document_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document's token ids and decoded text.

    The tokenizer is ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    One row per document: ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256``.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return digest_encodings(docs, Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

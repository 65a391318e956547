"""Secret scans: fixed patterns and a linear-chain conditional random field.

The patterns find assignments (``token = "..."``), cloud access keys and long hexadecimal
strings. The field then tags every word as the begin of a secret, its inside or outside,
from the word's shape, the words before it and whether the text looks like code, and so
finds secrets that no pattern describes, and the rest of words that a pattern covers only in
part; such words are tagged whole. It learns from the pattern's own finds in at most
``SAMPLE`` texts with matches and as many others, chosen by hash; all texts are scanned.

A word whose best tag is *outside* whatever its neighbours are needs no search. Viterbi
decoding runs over the stretches between such words, which gives the same tags as decoding
the whole text.

Null and empty texts have no secrets. Without any match to learn from, the patterns work
alone. Spans are code points, end exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstock.llm.textarrays import (
    LOWER,
    Words,
    byte_table,
    find_words,
    slices,
    text_bytes,
    word_hashes,
)

PATTERNS = {
    "assign": re.compile(
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
    ),
    "access": re.compile(r"(AKIA[A-Z0-9]+)"),
    "hex": re.compile(r"([0-9a-f]+)"),
}
LEAST = {"assign": 6, "access": 20, "hex": 24}
LEARNED = "tagged"
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key", "key", "credential", "credentials", "auth")
HINTS = re.compile(rb"password|passwd|secret|token|api_?key")

SAMPLE = 1000
REACH = 8
OUTSIDE, BEGIN, INSIDE = range(3)


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, ordered by start and then by pattern."""
    return sorted(
        Span(m.start(), k, m.end())
        for k, (kind, pattern) in enumerate(PATTERNS.items())
        for m in pattern.finditer(text)
        if len(m[1]) >= LEAST[kind]
    )


# --- word features -------------------------------------------------------------------

CLASSES = {
    "digit": byte_table(b"0123456789"),
    "upper": byte_table(bytes(range(65, 91))),
    "lower": byte_table(bytes(range(97, 123))),
    "hex": byte_table(b"0123456789abcdef"),
    "assign": byte_table(b"=:"),
    "quote": byte_table(b"\"'`"),
    "address": byte_table(b"@/"),
    "beyond": byte_table(bytes(range(128, 256))),
}
FEATURES = (
    "length 8+", "length 16+", "length 24+", "length 36+", "digit", "half digits", "all digits", "upper and lower",
    "mostly hex", "assign", "ends in assign", "quote", "address", "beyond", "keyword", "after keyword",
    "after assign", "keyword two before", "code", "bias",
)


def feature_codes(data: np.ndarray, words: Words) -> np.ndarray:
    """One number per word with a bit for each of ``FEATURES``."""
    size = words.end - words.start
    count = {}
    for name, members in CLASSES.items():
        total = np.zeros(len(data) + 1, np.int32)
        np.cumsum(members[data], dtype=np.int32, out=total[1:])
        count[name] = total[words.end] - total[words.start]
    ends = CLASSES["assign"][data[words.end - 1]] if len(size) else np.zeros(0, bool)
    keyword = np.isin(word_hashes(LOWER[data], words), _keyword_hashes())
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    assigns = np.bincount(text, count["assign"] > 0, len(words.first) - 1)
    code = (assigns * 20 > np.diff(words.first))[text]

    def before(flag: np.ndarray, back: int) -> np.ndarray:
        out = np.zeros_like(flag)
        out[back:] = flag[:-back] & (text[back:] == text[:-back])
        return out

    flags = (
        size >= 8, size >= 16, size >= 24, size >= 36, count["digit"] > 0, count["digit"] * 2 >= size,
        count["digit"] == size, (count["upper"] > 1) & (count["lower"] > 1), count["hex"] * 10 >= size * 9,
        count["assign"] > 0, ends, count["quote"] > 0, count["address"] > 0, count["beyond"] > 0, keyword,
        before(keyword, 1), before(ends, 1), before(keyword, 2), code, np.ones(len(size), bool),
    )
    out = np.zeros(len(size), np.int32)
    for bit, flag in enumerate(flags):
        out |= flag.astype(np.int32) << bit
    return out


def _keyword_hashes() -> np.ndarray:
    forms = [b + k + e for k in KEYWORDS for b in ("", '"') for e in ("", ":", "=", '"', '":')]
    data, offsets = text_bytes(pa.array(forms))
    return word_hashes(data, find_words(data, offsets))


def feature_rows(codes: np.ndarray) -> np.ndarray:
    return (codes[..., None] >> np.arange(len(FEATURES)) & 1).astype(np.float64)


# --- the field -----------------------------------------------------------------------


class Field(NamedTuple):
    """Weights of a linear-chain conditional random field: feature by tag, and tag by next tag."""

    words: np.ndarray
    steps: np.ndarray

    def tags(self, codes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int]]:
        """Word ranges that the best tagging of each text marks as secrets."""
        seen, which = np.unique(codes, return_inverse=True)
        scores = feature_rows(seen) @ self.words
        gain = scores[:, 1:].max(1) - scores[:, OUTSIDE]
        swap = self.steps[:, None, :] + self.steps.T[None, :, :]  # from, to, tag between
        open_ = np.flatnonzero((gain + (swap[..., 1:] - swap[..., :1]).max() >= 0)[which])
        if not len(open_):
            return
        breaks = (np.diff(open_) > 1) | np.isin(open_[1:], first)
        for run in np.split(open_, np.flatnonzero(breaks) + 1):
            inner = np.isin(run[0], first, invert=True), np.isin(run[-1] + 1, first, invert=True)
            yield from self._viterbi(scores[which[run]], int(run[0]), *map(bool, inner))

    def _viterbi(self, scores: np.ndarray, offset: int, after: bool, ahead: bool) -> Iterator[tuple[int, int]]:
        best = scores[0] + (self.steps[OUTSIDE] if after else 0)
        back = []
        for score in scores[1:]:
            ways = best[:, None] + self.steps
            back.append(ways.argmax(0))
            best = ways.max(0) + score
        tag = int((best + (self.steps[:, OUTSIDE] if ahead else 0)).argmax())
        tags = [tag]
        for step in reversed(back):
            tags.append(tag := int(step[tag]))
        tags = [*tags[::-1], OUTSIDE]
        start = None
        for i, tag in enumerate(tags):
            if start is not None and tag != INSIDE:
                yield offset + start, offset + i
                start = None
            if tag != OUTSIDE and start is None:
                start = i


def train(codes: np.ndarray, tags: np.ndarray, rounds: int = 150, rate: float = 0.1, decay: float = 1e-5) -> Field:
    """Fit a field to equally long word sequences by gradient ascent on their likelihood."""
    flat = feature_rows(codes.ravel())
    count, length = codes.shape
    truth = np.eye(3)[tags]
    pairs = np.einsum("nta,ntb->ab", truth[:, :-1], truth[:, 1:])
    w, s = np.zeros((len(FEATURES), 3)), np.zeros((3, 3))
    moments = [np.zeros_like(p) for p in (w, w, s, s)]
    for n in range(1, rounds + 1):
        local, step = np.exp(np.clip(flat @ w, -30, 30)).reshape(truth.shape), np.exp(s)
        ahead, behind = np.empty_like(local), np.ones_like(local)
        ahead[:, 0] = local[:, 0]
        for t in range(length):
            if t:
                ahead[:, t] = ahead[:, t - 1] @ step * local[:, t]
            ahead[:, t] /= ahead[:, t].sum(1, keepdims=True)
        for t in range(length - 2, -1, -1):
            behind[:, t] = (behind[:, t + 1] * local[:, t + 1]) @ step.T
            behind[:, t] /= behind[:, t].sum(1, keepdims=True)
        one = ahead * behind
        one /= one.sum(2, keepdims=True)
        two = ahead[:, :-1, :, None] * step * (local * behind)[:, 1:, None, :]
        two /= two.sum((2, 3), keepdims=True)
        slopes = flat.T @ (truth - one).reshape(-1, 3), pairs - two.sum((0, 1))
        for i, (weights, slope) in enumerate(zip((w, s), slopes, strict=True)):
            slope = slope / count - decay * weights
            moments[2 * i] += 0.1 * (slope - moments[2 * i])
            moments[2 * i + 1] += 0.01 * (slope**2 - moments[2 * i + 1])
            weights += rate * (moments[2 * i] / (1 - 0.9**n)) / (np.sqrt(moments[2 * i + 1] / (1 - 0.99**n)) + 1e-8)
    return Field(w, s)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of tagged words: around every find, and around other words that look odd."""
    for part in slices(batches, "text"):
        data, offsets = text_bytes(part.column("text"))
        words = find_words(data, offsets)
        codes, tags = feature_codes(data, words), np.zeros(len(words.start), np.int8)
        for i, text in enumerate(part.column("text").to_pylist()):
            for span in pattern_spans(text or ""):
                a, b = (offsets[i] + len(text[:p].encode()) for p in (span.start, span.end))
                own = np.flatnonzero((words.end > a) & (words.start < b))
                own = own[(codes[own] >> FEATURES.index("digit") & 1) > 0]
                tags[own] = INSIDE
                tags[own[:1]] = BEGIN
        odd = np.flatnonzero((tags == BEGIN) | ((codes & 0b1111111100) > 0) | (np.arange(len(tags)) % 97 == 0))
        at = odd[:, None] + np.arange(-REACH, REACH + 1)
        at = at[(at[:, 0] >= 0) & (at[:, -1] < len(tags))]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([x.tobytes() for x in codes[at]], pa.binary()),
                pa.array([x.tobytes() for x in tags[at]], pa.binary()),
                pa.array((tags[at] > 0).any(1), pa.bool_()),
            ],
            ["codes", "tags", "secret"],
        )


def learn_field(texts: DataFrame, sample: int = SAMPLE) -> Field | None:
    """Train on ``sample`` texts with pattern matches and ``sample`` others; null if there are no matches."""
    texts = texts.toDF("text").where("text is not null")
    chosen = lambda rows: rows.orderBy(F.xxhash64("text"), "text").limit(sample)
    holds = lambda *words: reduce(or_, (F.contains(F.lower("text"), F.lit(w)) for w in words))
    hint = holds("password", "passwd", "secret", "token", "apikey", "api_key", "akia") & F.col("text").rlike("[0-9]")
    rows = chosen(texts.where(hint)).union(chosen(texts)).mapInArrow(_examples, "codes binary, tags binary, secret boolean")
    of = lambda secret: rows.where(F.col("secret") == secret).orderBy(F.xxhash64("codes", "tags")).limit(2 * sample)
    rows = of(True).union(of(False)).toPandas()
    if rows.empty:
        return None
    tags = np.frombuffer(b"".join(rows.tags), np.int8).reshape(len(rows), -1)
    return train(np.frombuffer(b"".join(rows.codes), np.int32).reshape(tags.shape), tags) if rows.secret.any() else None


# --- scanning ------------------------------------------------------------------------


def reaches_beyond(spans: list[Span], start: int, end: int) -> bool:
    """Whether ``spans``, ordered by start, leave out any place from ``start`` to ``end``."""
    for span in spans:
        if span.start > start:
            break
        start = max(start, span.end)
    return start < end


def scan(texts: pa.Array, field: Field | None) -> dict[int, tuple[list[Span], list[Span]]]:
    """For each text with secrets, what the patterns find and what the field adds."""
    data, offsets = text_bytes(texts)
    raw, lower = data.tobytes(), LOWER[data].tobytes()
    run = CLASSES["hex"][data]
    for width in (1, 2, 4, 8, 8):  # true where 24 hexadecimal digits begin
        run = run[width:] & run[:-width]
    places = [m.start() for p, s in ((HINTS, lower), (re.compile(rb"AKIA"), raw)) for m in p.finditer(s)]
    places = np.append(np.flatnonzero(run), np.array(places, np.int64))
    texts_with = np.unique(np.searchsorted(offsets, places, "right") - 1).tolist()
    found = {i: (spans, []) for i in texts_with if (spans := pattern_spans(raw[offsets[i] : offsets[i + 1]].decode()))}
    if field is None:
        return found
    words = find_words(data, offsets)
    for a, b in field.tags(feature_codes(data, words), words.first):
        i = int(np.searchsorted(words.first, a, "right")) - 1
        begin = int(offsets[i])
        start = len(raw[begin : words.start[a]].decode())
        end = start + len(raw[words.start[a] : words.end[b - 1]].decode())
        base, more = found.setdefault(i, ([], []))
        if reaches_beyond(base, start, end):
            more.append(Span(start, len(PATTERNS), end))
    return found


def written(spans: list[Span]) -> str:
    kinds = [*PATTERNS, LEARNED]
    return ",".join(f"{kinds[s.kind]}:{s.start}:{s.end}" for s in sorted(spans))


def find_secrets(docs: DataFrame, field: Field | None) -> DataFrame:
    """Secrets in the texts of ``docs`` (id, text): the id, a count per pattern, ``base`` and ``spans``."""
    counts = [f"n_{kind}" for kind in PATTERNS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            found = scan(part.column(1), field)
            rows = [found.get(i, ([], [])) for i in range(part.num_rows)]
            kinds = [pa.array([sum(s.kind == k for s in base) for base, _ in rows], pa.int64()) for k in range(len(counts))]
            lists = [pa.array([written(x) for x in y]) for y in ([b for b, _ in rows], [b + m for b, m in rows])]
            yield pa.RecordBatch.from_arrays([part.column(0), *kinds, *lists], ["id", *counts, "base", "spans"])

    text = docs.columns[1]
    kinds = ", ".join(f"{c} long" for c in counts)
    schema = f"id {docs.schema[0].dataType.simpleString()}, {kinds}, base string, spans string"
    return docs.mapInArrow(run, schema).withColumnRenamed("id", docs.columns[0])


def redact_secrets(docs: DataFrame, field: Field | None, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with ``mark`` in place of every secret in ``text``; all else stays as it is."""
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            texts = part.column(place).to_pylist()
            for i, (base, more) in scan(part.column(place), field).items():
                out, at = [], 0
                for span in sorted(base + more):
                    if span.start >= at:
                        out += [texts[i][at : span.start], mark]
                    at = max(at, span.end)
                texts[i] = "".join([*out, texts[i][at:]])
            yield part.set_column(place, part.schema.field(place), pa.array(texts, part.schema.field(place).type))

    return docs.mapInArrow(run, docs.schema)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document.

    One row per document: ``doc_id``, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256`` (of
    the pattern spans as ``kind:start:end``, comma-joined) and ``spans`` (those and the tagged ones).
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return find_secrets(docs, learn_field(docs.select("text"))).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"), "spans"
    )

"""Exact round trips: token ids against the tokenizer itself, pages through their archives."""

from __future__ import annotations

import base64
import hashlib
import os
from pathlib import Path

import pytest

from coldstock.llm import encoding, warc

TOKENIZER = Path(os.environ.get("TOKENIZER_DIR", "."), "word_bpe_49k.json")
TEXTS = [
    None, "", " \n ", "Hello, World! don't DON'T it's 12,5", "á b ́x é ç", "<|endoftext|> x<|startoftext|>y <|ENDOFTEXT|>",
    "x y z\x1cq\x85w", "Σ ΑΣ ΑΣ. İ ı ﬁ", "日本語 テキスト", "a" * 3000, "one two three " * 500, "tab\there -- (and) [more]",
]


@pytest.mark.skipif(not TOKENIZER.exists(), reason="needs the tokenizer file in TOKENIZER_DIR")
def test_chunks_encode_and_decode_like_the_whole_text(spark):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(str(TOKENIZER))
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "i long, t string")
    for row in encoding.encode_texts(docs, TOKENIZER).collect():
        ids = whole.encode(TEXTS[row.i] or "", add_special_tokens=False).ids
        assert (row.n_tokens, row.ids) == (len(ids), " ".join(map(str, ids)))
        assert row.decoded == whole.decode(ids, skip_special_tokens=False)
    assert encoding.encode_texts(docs.limit(0), TOKENIZER).isEmpty()


def test_pages_come_back_from_their_archives(spark, scratch):
    bodies = [None, "", "<p>é</p>", "<p>é</p>", "long " * 5000, "<p>é</p>", *(f"page {i}" for i in range(1200))]
    urls = [None, "http://b.example/x?q=1#f", *(f"https://h{i % 3}.example.org/{i}" for i in range(2, len(bodies)))]
    pages = list(zip(range(len(bodies)), urls, bodies, strict=True))
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    directory = warc.write_archives(table, scratch, partitions=2)
    found = {r.page_id: r for r in warc.read_archives(directory, scratch).collect()}
    assert len(found) == len(pages)
    for i, _, body in pages:
        raw = (body or "").encode()
        first = max(k for k, _, b in pages if (b or "") == (body or ""))
        sha1 = base64.b32encode(hashlib.sha1(raw).digest()).decode()
        row = found[i]
        assert (row.payload_bytes, row.payload_digest) == (len(raw), sha1)
        assert (row.record_type, row.refers_to) == (("response", None) if i == first else ("revisit", first))
    wanted = spark.createDataFrame([(urls[1],), (urls[700],), ("http://nowhere.example/",)], "url string")
    assert {r.page_id for r in warc.look_up(wanted, directory, scratch).collect()} == {1, 700}


def test_no_pages_make_no_archives(spark, scratch):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(none, scratch), scratch).isEmpty()

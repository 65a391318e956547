"""Exact copies against a dictionary of normalised texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from coldstock.llm.exact_duplicates import document_copies, fuse_filter, label_copies, may_hold, normalised, screen, write_snapshot


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 100, 5000, 60_000])
def test_filters_hold_their_keys_and_few_others(size):
    keys = np.random.default_rng(size).integers(0, 1 << 63, size + 20_000).astype(np.uint64)
    fuse = fuse_filter(keys[:size])
    assert may_hold(fuse, keys[:size]).all()
    assert may_hold(fuse, keys[size:]).mean() < 0.01
    assert len(fuse) <= 1.35 * size + 400


def by_dictionary(batches: list[list[tuple]]) -> list[tuple]:
    """(id, keep_id, group_size, text_sha256) of every row; ids are unique."""
    norm = lambda x: re.sub("[ \t-\r]+", " ", x or "")
    keep, size = {}, {}
    for batch in batches:
        for i, text in sorted(batch, key=lambda x: (x[0] is None, x[0])):
            keep.setdefault(norm(text), i)
            size[norm(text)] = size.get(norm(text), 0) + 1
    digest = lambda x: hashlib.sha256(norm(x).encode()).hexdigest()
    return [(i, keep[norm(x)], size[norm(x)], i == keep[norm(x)], digest(x)) for batch in batches for i, x in batch]


def odd_rows(count: int, first: int = 0) -> list[tuple]:
    """Made-up short texts that often differ in white space only; a third are one text."""
    pick = random.Random(count + first)
    bits = ["a", "A", " ", "  ", "\t", "\n", "\r\n", "\x0b", "\x0c", "\x1c", "\xa0", "é", "é", "\x00", "🙂"]
    rows = ["".join(pick.choices(bits, k=pick.randint(0, 3))) for _ in range(count)]
    rows[::3] = ["hot text"] * len(rows[::3])
    rows[:3] = [None, "", "long " * 50_000]
    ids = pick.sample(range(first, first + count), count)
    return list(zip(ids, rows, strict=True))


def test_copies_of_several_batches_equal_a_dictionary(spark):
    batches = [odd_rows(300), odd_rows(200, 300), [(None, "only here"), (600, "hot  text")], odd_rows(100, 700)]
    frames = [spark.createDataFrame(x, "id long, text string").repartition(3) for x in batches]
    got = label_copies(frames).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, by_dictionary(batches)))


def test_documents_query_keeps_the_smallest_id(spark, scratch):
    rows = odd_rows(400)
    docs = spark.createDataFrame([(i, x, i, "x") for i, x in rows], "doc_id long, text string, row long, digest string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    found = document_copies(spark, scratch)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, found.collect())) == sorted(by_dictionary([rows]))


def test_one_of_several_equal_rows_stays(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (None, "a"), (None, "c"), (None, "c")], "id long, text string")
    got = label_copies([docs]).collect()
    assert sorted((str(r.id), str(r.keep_id), r.group_size, r.kept) for r in got) == [
        ("1", "1", 1, True), ("1", "1", 3, False), ("1", "1", 3, True),
        ("None", "1", 3, False), ("None", "None", 2, False), ("None", "None", 2, True),
    ]


def test_screening_drops_most_unknown_digests(spark, scratch):
    texts = lambda a, b: normalised(spark.range(a, b).selectExpr("id", "concat('text ', id) as text"))
    write_snapshot(texts(0, 5000), scratch)
    passed = screen(texts(4000, 9000).select("digest"), scratch)
    assert passed.join(texts(4000, 5000), "digest").count() == 1000
    assert passed.count() < 1100


def test_empty_tables_give_no_rows(spark, scratch):
    empty = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert label_copies([empty, some, empty]).count() == 1
    empty.write.parquet(f"{scratch}/documents.parquet")
    assert document_copies(spark, scratch).collect() == []

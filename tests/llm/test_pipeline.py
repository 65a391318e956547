"""Each stage of the corpus pipeline on small made-up documents with null, empty and repeated texts."""

from __future__ import annotations

import hashlib

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: str, n: int = 80) -> str:
    return " ".join(hashlib.sha256(f"{seed}{k}".encode()).hexdigest()[: 3 + k % 5].translate(str.maketrans("0123456789", "ghijklmnop")) for k in range(n))


TEXTS = {
    1: prose("a"), 2: f"{prose('a')} end", 3: prose("b"), 4: None, 5: "", 6: " \n", 7: "too short",
    8: f"{prose('c')} {prose('item', 20)} {prose('d')}", 9: f"{prose('e')} AKIA{'Q7' * 8} {prose('f')}",
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "web", None if t is None else len(t)) for i, t in [*TEXTS.items(), (3, TEXTS[3])]]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture
def root(spark, scratch):
    items = [("q1", prose("item", 20)), ("q2", None), ("q3", "")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def kept(df, docs) -> list[tuple]:
    assert df.columns == docs.columns
    rows = df.collect()
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in rows)
    return sorted((r.doc_id, r.text or "") for r in rows)


def expected(*ids: int, **changed: str) -> list[tuple]:
    return sorted((i, changed.get(f"t{i}", TEXTS[i] or "")) for i in ids)


def test_quality_rules_drop_texts_without_words(spark, docs, root):
    assert kept(corpus_pipeline.quality_rules(spark, docs, root), docs) == expected(1, 2, 3, 3, 8, 9)


def test_one_near_copy_stays(spark, docs, root):
    assert kept(corpus_pipeline.near_dedup(spark, docs, root), docs) == expected(1, 3, 3, 4, 5, 6, 7, 8, 9)


def test_benchmark_passages_are_cut(spark, docs, root):
    found = dict(kept(corpus_pipeline.benchmark_decontamination(spark, docs, root), docs))
    assert found[8].split() == [*prose("c").split(), *prose("d").split()]
    assert {i: t for i, t in found.items() if i != 8} == {i: t or "" for i, t in TEXTS.items() if i != 8}


def test_secrets_are_replaced(spark, docs, root):
    found = kept(corpus_pipeline.secret_scan(spark, docs, root), docs)
    assert found == expected(*TEXTS, 3, t9=f"{prose('e')} [secret] {prose('f')}")


def test_every_text_is_encoded(spark, docs, root):
    rows = corpus_pipeline.token_encoding(spark, docs, root).collect()
    assert sorted(r.doc_id for r in rows) == sorted([*TEXTS, 3])
    assert [(r.doc_id, r.n_tokens) for r in rows if r.n_tokens != len(r.ids.split())] == []
    assert {r.doc_id for r in rows if r.n_tokens == 0} == {4, 5, 6}


def test_all_stages_in_a_row(spark, docs, root):
    docs.write.parquet(f"{root}/documents.parquet")
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, root).collect()) == [1, 3, 3, 8, 9]

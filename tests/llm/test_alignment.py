"""Alignment of two tokenizers against a version that encodes whole texts and compares all tokens."""

from __future__ import annotations

import hashlib
import json
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import pytest

from coldstock.llm.alignment import align_texts, document_alignments

FOLDER = Path(os.environ["TOKENIZER_DIR"])
A, B = FOLDER / "byte_bpe_50k.json", FOLDER / "piece_bpe_32k.model"
COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def whole_text_alignment(texts: list[str | None]) -> list[tuple]:
    """The same columns, from whole-text encodings and loops over all tokens."""
    import sentencepiece
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(str(A)), sentencepiece.SentencePieceProcessor(model_file=str(B))
    a.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(x): x for x in printable}
    byte |= {chr(256 + n): x for n, x in enumerate(x for x in range(256) if x not in printable)}

    def piece(i: int) -> bytes:
        return bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()

    found = []
    for text in texts:
        groups = []
        if text:
            ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)]
            spelt = [[bytes(byte[c] for c in a.id_to_token(i)) for i in ids[0]], [piece(i) for i in ids[1]]]
            if all(b"".join(x) == (" " + text).encode() for x in spelt):
                ends = [list(accumulate(map(len, x))) for x in spelt]
                last = 0
                for end in sorted(set(ends[0]) & set(ends[1])):
                    groups.append([[i for i, e in zip(ids[k], ends[k], strict=True) if last < e <= end] for k in (0, 1)])
                    last = end
        found.append(groups)
    linked = [Counter((x, y) for g in groups for x in g[0] for y in g[1]) for groups in found]
    held = Counter(pair for links in linked for pair in links)
    best = defaultdict(int)
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    return [
        (
            sum(len(g[0]) for g in groups),
            sum(len(g[1]) for g in groups),
            len(groups),
            sum(links.values()),
            sum(k for pair, k in links.items() if held[pair] == best[pair[0]]),
            sum(k * held[pair] for pair, k in links.items()),
            ";".join("|".join(",".join(map(str, x)) for x in g) for g in groups),
        )
        for groups, links in zip(found, linked, strict=True)
    ]


def odd_texts() -> list[str | None]:
    """Made-up texts of pieces that tokenizers treat in special ways."""
    bits = [" ", "  ", "\n", "\n\n", "\t", "\r\n", "'s", "'", "''", "don't", "the", "The", "ing", "é", "è ", "\xa0", "　",
            "▁", "<s>", "<|endoftext|>", ".", ",'", "'ll", "12", "345", "中文", "🙂", "\x00", "\x85", "-", "a", "zq", "ﬁ", "́"]
    pick = random.Random(3)
    texts = ["".join(pick.choices(bits, k=pick.randint(0, 25))) for _ in range(400)]
    return [*texts, *texts[:40], None, "", " ", "\n", "word " * 3000, "a" * 20_000, "ab" * 40 + "▁"]


@pytest.mark.parametrize("sent", [1 << 20, 40, 0])
def test_alignment_equals_whole_text_encoding_however_many_pairs_are_sent(spark, sent):
    texts = odd_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string").repartition(3)
    got = {r.id: (*(r[c] for c in COLUMNS), r.groups) for r in align_texts(docs, A, B, sent_pairs=sent).collect()}
    assert [got[i] for i in range(len(texts))] == whole_text_alignment(texts)


def test_documents_query_returns_digests_for_every_row(spark, scratch):
    # A repeated row, a null id and an extra column; empty texts have no digest.
    rows = [(1, "the cat's 12 hats", 7), (1, "the cat's 12 hats", 7), (None, "the hat", 8), (3, None, 9), (4, "", 9)]
    spark.createDataFrame(rows, "doc_id long, text string, row int").write.parquet(f"{scratch}/documents.parquet")
    found = document_alignments(spark, scratch)
    assert found.columns == ["doc_id", *COLUMNS, "groups_sha256"]
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest() if x else ""
    want = [(row[0], *x[:-1], digest(x[-1])) for row, x in zip(rows, whole_text_alignment([r[1] for r in rows]), strict=True)]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, want))


def test_empty_table_gives_no_rows(spark):
    assert align_texts(spark.createDataFrame([], "id long, text string"), A, B).collect() == []


def test_merges_out_of_order_are_refused(tmp_path, spark):
    changed = json.loads(A.read_text())
    changed["model"]["merges"].reverse()
    (tmp_path / "a.json").write_text(json.dumps(changed))
    docs = spark.createDataFrame([(1, "a text")], "id long, text string")
    with pytest.raises(Exception, match="order of its ids"):
        align_texts(docs, tmp_path / "a.json", B).collect()

"""Operators on texts, compared with brute force on small rows that hold odd cases."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from coldstock.llm import (
    decontamination,
    language_model,
    near_duplicates,
    passages,
    personal_data,
    quality,
    secrets,
    suffix_dedup,
)
from coldstock.llm.components import connected_components

WORD = re.compile("[^\x20\x09-\x0d]+")
SENTENCES = [f"the {a} of {b} is {i} near {c}" for i, (a, b, c) in enumerate(zip("abcdefghij", "klmnopqrst", "uvwxyzabcd", strict=True))]
BODY = " ".join(SENTENCES)
# Made-up texts: empty ones, copies, a near copy, one word many times, wide characters, long lines.
TEXTS = [
    None, "", "  \n\t ", "word", BODY, BODY, BODY.replace("near u", "near U"), "same " * 300, "é" * 400,
    f"Intro line here. {BODY} and an end", "a\nb\na\n\nb", f"{BODY[::-1]}\n{BODY[::-1]}", "x" * 5000,
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").cache()


def digest(x: str | bytes) -> str:
    return hashlib.sha256(x.encode() if isinstance(x, str) else x).hexdigest()


def by_id(df) -> dict:
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def test_item_windows_are_found_and_cut(spark, docs):
    items = [("long", f"unseen start {' '.join(BODY.split()[5:25])}"), ("short", "Word"), ("none", None), ("odd", "--")]
    items = spark.createDataFrame(items, "item_id string, text string")
    found = by_id(decontamination.find_contamination(docs, items))
    assert found[3] == (1, 1, ["short"])
    assert found[4] == found[5] == (len(BODY.split()), 20, ["long"])
    assert found[0] == found[1] == found[2] == (0, 0, [])
    cut = by_id(decontamination.decontaminate(docs.withColumn("row", F.lit(1)), items, max_coverage=0.9))
    assert 3 not in cut and cut[7] == (TEXTS[7], 1)
    assert cut[4][0].split() == BODY.split()[:5] + BODY.split()[25:]


def test_many_blocks_of_items_give_the_same_result(spark, docs, monkeypatch):
    items = spark.createDataFrame([(str(i), " ".join(BODY.split()[i : i + 12])) for i in range(9)], "item_id string, text string")
    whole = by_id(decontamination.find_contamination(docs, items))
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 80)
    assert by_id(decontamination.find_contamination(docs, items)) == whole


def test_repeated_passages(docs):
    seen, expected = set(), {}
    for i, text in enumerate(TEXTS):
        words, gone = WORD.findall(text or ""), set()
        for a in range(len(words) - 19):
            window = tuple(words[a : a + 20])
            gone |= set(range(a, a + 20)) if window in seen else set()
            seen.add(window)
        expected[i] = (len(words), len(gone), " ".join(w for a, w in enumerate(words) if a not in gone))
    assert by_id(passages.remove_repeated_passages(docs)) == expected


@pytest.mark.parametrize("pallets", [(234720, 320237), (75622, 84388)])
def test_passages_that_differ_in_one_word_stay(spark, pallets):
    """The hashes of these windows begin with the same 32 bits, and a phrase in both is their minimiser."""
    text = "aisle 76894 holds frozen mango in sealed boxes and pallet {} waits there until the next loading truck comes in"
    one, two = (spark.createDataFrame([(n, text.format(n))], "doc_id long, text string") for n in pallets)
    assert by_id(passages.remove_repeated_passages(one.union(two))) == {n: (20, 0, text.format(n)) for n in pallets}


def _passage_texts() -> list[str]:
    """A passage in a third of the texts, cut at either end, and periodic texts that share parts of a period."""
    rng = np.random.default_rng(2)
    own = lambda n: "".join(map(chr, rng.integers(97, 123, n)))
    passage, period = own(300), own(45)
    texts = [f"{own(60)}{passage[int(a) : 300 - int(b)]}{own(60)}" for a, b in rng.integers(0, 70, (40, 2))]
    return texts + [own(400) for _ in range(70)] + [own(30) + (period * 9)[i : 205 + 5 * i] + own(30) for i in range(9)]


@pytest.mark.parametrize("texts", [TEXTS, _passage_texts()], ids=["odd texts", "shared passage"])
def test_repeated_byte_strings(spark, monkeypatch, texts):
    monkeypatch.setattr(suffix_dedup, "GROUP_BYTES", 2000)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    raw, size = [(t or "").encode() for t in texts], 200
    count = Counter(b[a : a + size] for b in raw for a in range(len(b) - size + 1))
    found = by_id(suffix_dedup.remove_repeated_strings(docs, size))
    for i, b in enumerate(raw):
        gone = {k for a in range(len(b) - size + 1) if count[b[a : a + size]] > 1 for k in range(a, a + size)}
        spans = sum(k - 1 not in gone for k in gone)
        assert found[i] == (len(b), len(gone), spans, bytes(x for k, x in enumerate(b) if k not in gone))


@pytest.mark.parametrize("size", [5, 6, 8, 12])
def test_merged_transforms_sort_like_one(monkeypatch, size):
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 40)
    strings = [b"banana bandana", b"ananas", b"banana band", b"xyz" * 9]
    own = [len(s) - size + 1 for s in strings]
    found = suffix_dedup.repeated_starts(strings, own, size)
    count = Counter(s[a : a + size] for s, n in zip(strings, own, strict=True) for a in range(n))
    expected = [[count[s[a : a + size]] > 1 for a in range(n)] for s, n in zip(strings, own, strict=True)]
    assert [x.tolist() for x in found] == expected


def test_merge_takes_eight_bytes_a_pass(monkeypatch):
    sorts, order = [], suffix_dedup._order
    monkeypatch.setattr(suffix_dedup, "_order", lambda x: sorts.append(len(x)) or order(x))
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 300)
    strings = [b"0123456789" * 21 + bytes([x]) * 30 for x in b"abcabc"]
    found = suffix_dedup.repeated_starts(strings, [41] * 6, 200)
    assert all(x.all() for x in found)
    assert sorts.count(6 * 241) == 2 * 25


def test_near_duplicates_form_components(docs):
    found = by_id(near_duplicates.near_duplicate_components(docs, shingle=4))
    assert [found[i][1] for i in (4, 5, 6, 9)] == [4, 4, 4, 4]
    assert [found[i] for i in range(3)] == [(0, i, True) for i in range(3)]
    assert {i for i, x in found.items() if not x[2]} == {5, 6, 9}


def test_a_large_group_of_near_copies_is_one_component(spark):
    """More near copies than a short list holds, beside texts that only share a passage."""
    copies = [(i, f"{BODY} {BODY[::-1]} tail{i}") for i in range(90)]
    others = [(100 + i, f"{' '.join(SENTENCES[:3])} " + " ".join(f"own{i}x{k}" for k in range(80))) for i in range(60)]
    docs = spark.createDataFrame(copies + others, "doc_id long, text string")
    found = by_id(near_duplicates.near_duplicate_components(docs))
    assert {found[i][1] for i in range(90)} == {0}
    assert all(found[100 + i][1] == 100 + i for i in range(60))


def test_links_equal_those_of_all_pairs(spark):
    """Many edits of one text, some just too far apart, beside texts that share a long passage and little else."""
    rng = np.random.default_rng(5)
    base = [f"b{k}" for k in range(150)]
    texts = []
    for i in range(160):
        words = list(base)
        for k in rng.choice(150, 1 + i % 12, replace=False):
            words[k] = f"edit{i}x{k}" if i % 3 else f"edit{k}"
        texts.append(" ".join(words))
    passage = [f"p{k}" for k in range(100)]
    texts += [" ".join(passage + [f"own{i // 2}x{k}" for k in range(10 + i % 30)]) for i in range(160)]
    sets = [{tuple(w[a : a + 4]) for a in range(len(w) - 3)} for w in map(str.split, texts)]
    least = list(range(len(texts)))
    links = [(a, b) for b in least for a in range(b) if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])]
    for _ in texts:
        before = list(least)
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
        if least == before:
            break
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(near_duplicates.near_duplicate_components(docs, shingle=4))
    assert 20 < len(set(least)) < 300
    assert [found[i] for i in range(len(texts))] == [(len(s), c, c == i) for i, (s, c) in enumerate(zip(sets, least, strict=True))]


def test_quality_counts_and_verdict(docs):
    found = by_id(quality.judge_texts(docs.select("doc_id", "text", F.lit(None).cast("string").alias("lang"), F.lit("s").alias("source"))))
    for i, text in enumerate(TEXTS):
        words = WORD.findall(text or "")
        windows = [tuple(words[a : a + 3]) for a in range(len(words) - 2)]
        count = Counter(windows)
        repeated = {k for a, w in enumerate(windows) if count[w] > 1 for k in range(a, a + 3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        failed = len(words) < 50 or 2 * len(repeated) > len(words)
        assert found[i][:6] == (len(words), sum(map(len, words)), 0, len(lines) - len(set(lines)), len(repeated), failed)
        assert found[i][-1] == (not failed)


def test_outliers_of_a_group_are_rejected(spark):
    normal = [(i, " ".join(f"w{(i * 7 + k * k) % 997}ab" for k in range(80))) for i in range(120)]
    noisy = [(200 + i, " ".join(f"w{(i * 5 + k * k) % 997}ab###" for k in range(80))) for i in range(5)]
    docs = spark.createDataFrame(normal + noisy, "doc_id long, text string")
    kept = quality.keep_good_texts(docs.withColumns({"lang": F.lit("en"), "source": F.lit("s"), "group": F.lit(1)}))
    assert {r.doc_id for r in kept.collect()} == set(range(120))


def test_estimate_finds_the_tight_core_of_a_mixed_source(spark):
    """A third of the points lie in a distant, wider cloud; a source of two texts leans on its language."""
    rng = np.random.default_rng(4)
    core, cloud = rng.normal(1, 0.1, (400, 4)), rng.normal(3, 0.4, (130, 4))
    points = [("l", "big", i % quality.SALTS, *map(float, x)) for i, x in enumerate([*core, *cloud])]
    points += [("l", "tiny", 0, 1.0, 1.0, 1.0, 1.1), ("l", "tiny", 1, 1.1, 1.0, 1.0, 1.0)]
    schema = "lang string, source string, salt int, x0 double, x1 double, x2 double, x3 double"
    found = {r.source: r for r in quality.robust_estimates(spark.createDataFrame(points, schema)).collect()}
    for name, room in (("big", 0.1), ("tiny", 0.3)):
        assert [found[name][f"m{i}"] for i in range(4)] == pytest.approx([1] * 4, abs=room)
    lower = np.array([[found["big"][f"l{i}{j}"] if j <= i else 0 for j in range(4)] for i in range(4)])
    distance = lambda x: (np.linalg.solve(lower, (x - 1).T) ** 2).sum(0)
    assert (distance(core) < quality.CUTOFF).all() and (distance(cloud) > quality.CUTOFF).mean() > 0.95


def test_small_languages_are_judged_by_themselves(spark):
    """A language of three texts with much longer words than the rest is kept."""
    texts = [("en", " ".join(f"w{(i * 7 + k * k) % 997}ab" for k in range(80))) for i in range(120)]
    texts += [("de", " ".join(f"donaudampfschifffahrt{i}x{k}" for k in range(80))) for i in range(3)]
    docs = spark.createDataFrame([(i, t, lang, "s") for i, (lang, t) in enumerate(texts)], "i long, t string, lang string, s string")
    assert all(r.kept for r in quality.judge_texts(docs).collect())


def test_personal_data_spans(spark):
    # Made-up identifiers.
    texts = ["a@b.cc_d@e.f 😀 1.2.3.4.5.6.7.8 300.1.1.1", "4111 1111 1111 1111, +1 (310) 555-4510.", "", None]
    found = by_id(personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "i long, t string")))
    assert found[0][:5] == (2, 2, 0, 0, "email:0:6,email:6:12,ip:15:22,ip:23:30")
    assert found[1][:5] == (0, 0, 1, 1, "card:0:19,phone:21:38")
    assert found[2] == found[3] == (0, 0, 0, 0, "", "")


def _plain_personal_data(text: str) -> tuple:
    """Spans by Python's own patterns, one kind after the other."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind: str, match: str) -> bool:
        digits = [int(d) for d in re.sub("[^0-9]", "", match)]
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        if kind == "phone":
            return 9 <= len(digits) <= 15
        luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1]))
        return kind == "email" or 12 <= len(digits) <= 19 and luhn % 10 == 0

    found = [(m.start(), n, k, m.end()) for n, (k, p) in enumerate(patterns.items()) for m in re.finditer(p, text) if valid(k, m[0])]
    counts = Counter(k for _, _, k, _ in found)
    return *(counts[k] for k in patterns), ",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(found))


def test_patterns_of_personal_data_equal_plain_ones(spark):
    """Made-up identifiers and pieces of them in random order."""
    rng = np.random.default_rng(8)
    parts = ["a", "b-1", "@", "@x", ".", "..", "-", " ", " ", "+", "(", ")", "7", "42", "255", "256", "4111 1111 1111 1111", "é", "😀"]
    parts += ["1.2.3.4", "+1 310 555", "user@mail.example", "\n", "5500-0000-0000-0004", "%", "_"]
    texts = ["".join(rng.choice(parts, rng.integers(1, 40))) for _ in range(3000)]
    found = by_id(personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "i long, t string")))
    assert {i: x[:5] for i, x in found.items()} == {i: _plain_personal_data(t) for i, t in enumerate(texts)}


def test_very_long_texts_of_identifiers(spark):
    """Tens of thousands of made-up identifiers in one text, and matches of any length."""
    texts = ["mail user7@mail.example now " * 50_000, "1 " * 300_000, f"a@b{'.c' * 300_000}", "9" * 600_000, f"say {'x' * 500} 12a"]
    found = by_id(personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "i long, t string")))
    assert found[0][0] == 50_000 and found[0][4].endswith(f"email:{28 * 49_999 + 5}:{28 * 49_999 + 23}")
    assert found[1][:5] == found[3][:5] == found[4][:5] == (0, 0, 0, 0, "")
    assert found[2][:5] == (1, 0, 0, 0, "email:0:600003")


def test_identifiers_in_spans_are_seeds(spark):
    spans, words = [(2, 0, 9), (20, 1, 22)], [(0, 2), (2, 9), (8, 12), (9, 12), (18, 20), (18, 21)]
    row = (1, spans, [(a, b, "7", ["c"]) for a, b in words])
    word = "struct<start:int,end:int,match:string,beside:array<string>>"
    found = spark.createDataFrame([row], f"id long, base array<struct<start:int,kind:int,end:int>>, words array<{word}>")
    seeds = {(r.start, r.end): r.seed for r in personal_data._identifiers(found).collect()}
    assert seeds == {(a, b): any(x < b and y > a for x, _, y in spans) for a, b in words}


def test_contexts_of_known_identifiers_reveal_others(spark):
    # Made-up people and addresses; the last three are written in a way that no pattern knows.
    known = [f"please write to the desk of user{i}@mail.example about it" for i in range(20)]
    unknown = [f"please write to the desk of person{i}(at)mail about it" for i in range(3)]
    docs = spark.createDataFrame(list(enumerate(known + unknown)), "i long, t string")
    found = by_id(personal_data.find_personal_data(docs))
    assert all(found[20 + i][5] == "context:28:43" for i in range(3))


def test_secrets_of_patterns_and_field(spark):
    # Made-up credentials.
    secret = [hashlib.sha256(str(i).encode()).hexdigest()[:40] for i in range(60)]
    texts = [f'{BODY} token = "{s}" {BODY}' for s in secret[:50]]
    texts += [f'{BODY} token = ("{s[:18]}-{s[18:34]}") {BODY}' for s in secret[50:]] + [BODY, "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "i long, text string")
    field = secrets.learn_field(docs.select("text"))
    found = by_id(secrets.find_secrets(docs, field))
    assert all(found[i][:3] == (1, 0, 1) for i in range(50))
    assert sum("tagged" in found[i][4] for i in range(50, 60)) >= 9
    assert found[60] == found[61] == found[62] == (0, 0, 0, "", "")
    clean = by_id(secrets.redact_secrets(docs, field))
    assert clean[60] == (BODY,) and clean[62] == (None,) and secret[0] not in clean[0][0]


def test_tagged_words_that_reach_beyond_a_pattern(spark):
    # Made-up credentials.
    pair, quoted, plain = f"AKIA{'Q7' * 8}:wJal/rXUt+nFEMI", 'password="Tr0ub4dor!xyz99"', "0123456789abcdef" * 2
    docs = spark.createDataFrame([(0, f"use {pair} now"), (1, f"use {quoted} now"), (2, f"use {plain} now")], "i long, text string")
    weights = np.zeros((len(secrets.FEATURES), 3))
    weights[secrets.FEATURES.index("length 24+"), secrets.BEGIN] = 2
    weights[secrets.FEATURES.index("bias"), secrets.OUTSIDE] = 1
    field = secrets.Field(weights, np.zeros((3, 3)))
    found = {i: row[3:] for i, row in by_id(secrets.find_secrets(docs, field)).items()}
    assert found == {
        0: ("access:4:24", f"access:4:24,tagged:4:{4 + len(pair)}"),
        1: ("assign:4:23", f"assign:4:23,tagged:4:{4 + len(quoted)}"),
        2: ("hex:4:36", "hex:4:36"),
    }
    assert by_id(secrets.redact_secrets(docs, field)) == dict.fromkeys(range(3), ("use [secret] now",))


def test_language_model_beats_word_counts_on_held_out_texts(spark):
    """Two made-up languages; a state that stays with one of them predicts the next word better."""
    words = [[f"{p}{k}" for k in range(40)] for p in ("ka", "lo")]
    texts = [" ".join(words[i % 2][(i * 31 + k * k) % 40] for k in range(60)) for i in range(300)] + ["", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "i long, t string")
    rows = language_model.score_texts(docs, F.col("i") % 5 == 0).collect()
    held = [r for r in rows if r.held_out and r.n_tokens > 1]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 5 * len(held)
    assert {r.n_tokens for r in rows if r.i >= 300} == {1}


def test_expected_counts_follow_whole_sequences():
    """Long sequences count as one, with the same sums as the forward and backward recursions step by step."""
    rng = np.random.default_rng(3)
    k = language_model.STATES
    weights = [rng.uniform(0.1, 1, shape) for shape in (k, (k, k), (language_model.CLASSES, k))]
    model = language_model.Model(weights[0] / weights[0].sum(), weights[1] / weights[1].sum(1, keepdims=True), weights[2])
    sequences = [rng.integers(0, 9, n) for n in (1, 150, 70, 2, 70)]
    starts, steps, emits, score = np.zeros(k), np.zeros((k, k)), np.zeros_like(model.emit), 0
    for s in sequences:
        ahead, behind = [model.start * model.emit[s[0]]], [np.ones(k)]
        for c in s[1:]:
            ahead.append(ahead[-1] @ model.step * model.emit[c])
        for c in s[:0:-1]:
            behind.insert(0, model.step @ (model.emit[c] * behind[0]))
        whole = ahead[-1].sum()
        starts += ahead[0] * behind[0] / whole
        for t, c in enumerate(s):
            emits[c] += ahead[t] * behind[t] / whole
            if t:
                steps += ahead[t - 1][:, None] * model.step * model.emit[c] * behind[t] / whole
        score += np.log10(whole)
    for found, expected in zip(language_model.expected_counts(model, sequences), (starts, steps, emits, score), strict=True):
        np.testing.assert_allclose(found, expected)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id string, text string")
    labelled = none.withColumns({"lang": F.lit("en"), "source": F.lit("s")})
    for result in (
        decontamination.find_contamination(none, items),
        near_duplicates.near_duplicate_components(none),
        passages.remove_repeated_passages(none),
        suffix_dedup.remove_repeated_strings(none),
        personal_data.find_personal_data(none),
        quality.keep_good_texts(labelled),
        secrets.find_secrets(none, secrets.learn_field(none.select("text"))),
        language_model.score_texts(none, F.lit(False)),
    ):
        assert result.isEmpty()
    assert by_id(decontamination.find_contamination(docs, items))[4][1] == 0


def test_texts_that_share_many_lists_are_paired_with_few_others(spark):
    members, values = 200, 50
    listed = spark.range(members * values).selectExpr(f"id % {members} AS id", f"id div {members} AS value", "0L AS hub")
    pairs = near_duplicates._first_pairs(listed)
    assert pairs.count() <= 2 * members
    assert connected_components(pairs).where("component = 0").count() == members

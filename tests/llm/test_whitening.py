"""Whitening against NumPy's own eigenvectors and exact integer sums."""

from __future__ import annotations

import numpy as np
import pytest

from coldstock.llm.whitening import leading_components, whitened_embeddings

SCHEMA = "label int, vec_id long, embedding array<float>, id string"


def write(spark, folder: str, vectors: list, ids=None) -> None:
    ids = range(len(vectors)) if ids is None else ids
    rows = [(1, i, None if v is None else [None if x is None else float(x) for x in v], "x") for i, v in zip(ids, vectors, strict=True)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/embeddings.parquet")


@pytest.mark.parametrize("kind", ["random", "repeated", "diagonal", "zero", "low rank", "one", "two"])
def test_components_are_those_of_the_matrix(kind):
    pick = np.random.default_rng(5)
    size = {"one": 1, "two": 2}.get(kind, 30)
    basis = np.linalg.qr(pick.standard_normal((size, size)))[0]
    values = {
        "repeated": np.repeat([9.0, 4.0, 1.0], 10), "zero": np.zeros(size), "low rank": np.append([5.0, 3.0], np.zeros(28)),
    }.get(kind, pick.random(size) * 100)
    matrix = np.diag(values) if kind == "diagonal" else (basis * values) @ basis.T
    count = min(12, size)
    found, vectors = leading_components((matrix + matrix.T) / 2, count)
    assert np.allclose(found, np.sort(values)[::-1][:count], atol=1e-11)
    assert np.allclose(vectors.T @ vectors, np.eye(count), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-10)


def test_whitened_embeddings_equal_a_direct_computation(spark, scratch):
    pick = np.random.default_rng(2)
    good = (pick.standard_normal((300, 12)) * np.linspace(0.1, 2, 12)).astype(np.float32)
    good[50:150] = good[0]
    odd = [None, [], [1.0] * 11, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1e30] * 12]
    write(spark, scratch, [*good.tolist(), *odd])
    rows = whitened_embeddings(spark, scratch).toPandas()
    assert len(rows) == 300 * 8 and set(rows.vec_id) == set(range(300))
    x = np.floor(good.astype(float) * 1024).astype(np.int64) + 100_000
    covariance = np.cov(x.T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    assert (rows.n == 300).all() and (rows.identity_error < 1e-9).all()
    deviation = ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert (rows.deviation.to_numpy() == deviation[rows.vec_id]).all()
    for k in range(1, 9):
        own = rows[rows.component == k].sort_values("vec_id")
        want = (x - x.mean(axis=0)) @ vectors[:, -k] / np.sqrt(values[-k])
        sign = np.sign(want @ own.whitened.to_numpy())
        assert np.allclose(own.whitened, sign * want, atol=1e-9)
        assert np.allclose(own.explained, values[-k] / np.trace(covariance))


def test_vectors_without_variance_have_no_values(spark, scratch):
    write(spark, scratch, [[1.0, 2.0, 3.0]] * 4, ids=[1, 1, None, 2])
    rows = whitened_embeddings(spark, scratch).collect()
    assert len(rows) == 12 and {r.component for r in rows} == {1, 2, 3}
    assert {(r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in rows} == {(4, 0, None, None, None)}


def test_large_entries_stay_exact_or_are_null(spark, scratch):
    # Entries of 2**20 and more; the sum of squares of the second table exceeds a long.
    write(spark, f"{scratch}/a", [[2.0**20, 1.0], [2.0**20 + 8, 2.0], [0.0, 3.0]])
    write(spark, f"{scratch}/b", [[2.0**40, 1.0], [0.0, 2.0]])
    x = [[1 << 30, 1024], [(1 << 30) + 8192, 2048], [0, 3072]]
    total = [sum(v[k] for v in x) for k in (0, 1)]
    want = {i: sum((3 * a - s) ** 2 for a, s in zip(v, total, strict=True)) for i, v in enumerate(x)}
    want = {i: d if d < 1 << 63 else None for i, d in want.items()}
    assert {r.vec_id: r.deviation for r in whitened_embeddings(spark, f"{scratch}/a").collect()} == want
    assert {r.deviation for r in whitened_embeddings(spark, f"{scratch}/b").collect()} == {None}


def test_no_usable_vector_gives_no_rows(spark, scratch):
    write(spark, scratch, [None, [], [None]])
    found = whitened_embeddings(spark, scratch)
    assert found.columns[:3] == ["vec_id", "component", "n"] and found.collect() == []

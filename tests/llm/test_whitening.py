"""Whitening against numpy's eigenvectors, and the bidiagonal solver on awkward matrices."""

from __future__ import annotations

import math

import numpy as np
import pytest

from procurelake.llm import whitening
from procurelake.llm.bidiagonal import right_singular

RNG = np.random.default_rng(5)
TALL = RNG.standard_normal((100, 20))
MATRICES = {
    "one": np.array([[-2.0]]),
    "plain": TALL,
    "zero": np.zeros((5, 5)),
    "equal values": np.eye(9) * 3,
    "repeated columns": np.hstack([TALL, TALL]),
    "a zero column": TALL * (np.arange(20) != 7),
    "few rows": np.vstack([TALL[:7], np.zeros((13, 20))]),
    "graded": TALL * 10.0 ** -np.arange(20),
    "two equal blocks": np.kron(np.eye(2), TALL[:10, :10]),
    "equal blocks": np.kron(np.eye(5), TALL[20:30, :8]),
    "small numbers": TALL * 1e-140,
}


@pytest.mark.parametrize("name", MATRICES)
def test_right_singular(name):
    matrix = np.linalg.qr(MATRICES[name], mode="r")
    values, vectors = right_singular(matrix)
    expected = np.linalg.svd(matrix, compute_uv=False)
    largest = expected[0] or 1.0
    assert np.abs(np.sqrt(values) - expected).max() <= 1e-13 * largest
    assert np.abs(vectors.T @ vectors - np.eye(len(matrix))).max() < 1e-10
    scaled = matrix / largest
    assert np.abs(scaled.T @ (scaled @ vectors) - vectors * (values / largest**2)).max() < 1e-12


def plain(codes: dict[int, list[int]], components: int):
    ids, x = list(codes), np.array(list(codes.values()), object)
    n, sums = len(x), x.sum(axis=0)
    far = n * x - sums
    centred = far.astype(float) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-values)[:components]
    scores = centred @ vectors[:, order] / np.sqrt(values[order])
    return dict(zip(ids, (far * far).sum(axis=1), strict=True)), scores, values[order] / values.sum()


def check(result, codes, components):
    got = result.toPandas().sort_values(["vec_id", "component"])
    deviations, scores, explained = plain(codes, components)
    assert len(got) == scores.size
    assert got.groupby("vec_id")["deviation"].first().to_dict() == deviations
    assert (got["n"] == len(codes)).all() and got["identity_error"].max() < 1e-9
    found = got["whitened"].to_numpy().reshape(scores.shape)
    expected = scores[np.argsort(list(codes))]
    signs = np.sign((found * expected).sum(axis=0))
    assert np.abs(found * signs - expected).max() < 1e-6
    assert np.abs(got["explained"].to_numpy()[:components] / explained - 1).max() < 1e-9


def test_whole_table(spark, medium, monkeypatch):
    monkeypatch.setattr(whitening, "_MERGED", 2)  # triangles are merged in several steps
    table = spark.read.parquet(f"{medium}/embeddings.parquet")
    codes = {r["vec_id"]: [math.floor(64 * float(c)) + 1_000_000 for c in r["embedding"]] for r in table.collect()}
    check(whitening.whiten_vectors(table.repartition(7)), codes, 32)


def test_odd_vectors(spark):
    good = {i: [float(x) for x in RNG.integers(-500, 500, 3)] for i in range(40)}
    bad = [None, [], [1.0, None, 2.0], [math.nan, 0.0, 0.0], [math.inf, 0.0, 0.0], [1e300, 0.0, 0.0], [1.0, 2.0], [1.0] * 4]
    rows = [(i, v, 1.0, "x") for i, v in [*good.items(), *((100 + i, v) for i, v in enumerate(bad))]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened double, codes string")
    codes = {i: [int(c) * 2 + 7 for c in v] for i, v in good.items()}
    check(whitening.whiten_vectors(table, 3, 2, 7), codes, 3)
    # Codes too far from zero for 64-bit products.
    far = {i: [int(c) * 2 + 10**15 for c in v] for i, v in good.items()}
    monkey = whitening.whiten_vectors(table, 3, 2, 10**15)
    check(monkey, far, 3)
    # Sums of squares beyond a long are null.
    wide = table.selectExpr("vec_id", "transform(embedding, x -> x * 1e6) as embedding").where("vec_id < 40")
    assert whitening.whiten_vectors(wide).where("deviation is not null").count() == 0


def test_vectors_that_do_not_vary(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    for rows in (table, table.limit(1), table.limit(0)):
        assert whitening.whiten_vectors(rows).count() == 0
    flat = spark.createDataFrame([(i, [float(i), 5.0, -float(i)]) for i in range(9)], "vec_id long, embedding array<double>")
    assert {r["component"] for r in whitening.whiten_vectors(flat).collect()} == {1}

"""Whitened embeddings against a dense eigenvalue solver."""

from __future__ import annotations

import numpy as np
import pytest

from fedipost.llm import whitening


@pytest.mark.parametrize(
    "matrix",
    [
        np.random.default_rng(0).normal(size=(40, 40)),
        np.diag([3.0, 3, 3, 1, 0, 0]),
        np.zeros((4, 4)),
        np.random.default_rng(1).normal(size=(9, 2)) @ np.random.default_rng(2).normal(size=(2, 9)),
        np.triu(np.random.default_rng(3).normal(size=(20, 20))) * 10.0 ** -np.arange(20)[:, None],
        np.array([[2.0]]),
    ],
)
def test_singular_values_and_directions(matrix):
    a, b, right = whitening.bidiagonal(matrix)
    values = whitening.squared_singular_values(a, b)
    assert values == pytest.approx(np.linalg.svd(matrix, compute_uv=False) ** 2, rel=1e-9, abs=1e-25)
    axes = right @ whitening.directions(a, b, values)
    assert axes.T @ axes == pytest.approx(np.eye(len(values)), abs=1e-8)
    assert matrix.T @ matrix @ axes == pytest.approx(axes * values, abs=1e-12 * max(values[0], 1))


def test_whitened_vectors(spark):
    rng = np.random.default_rng(7)
    vectors = (rng.normal(size=(300, 10)) * np.arange(1, 11)).astype(np.float32)
    odd = [None, [None] * 10, [float("nan")] * 10, [float("inf"), *[0.0] * 9], [1.0, 2.0], []]
    rows = [(i, v) for i, v in enumerate([*vectors.tolist(), *odd])] + [(None, vectors[0].tolist())]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, n int").repartition(40)
    got = whitening.whiten(df).toPandas()
    x = np.floor(np.vstack([vectors, vectors[:1]]).astype(float) * 1024).astype(int) + 100_000
    far = x * len(x) - x.sum(axis=0)
    values, axes = np.linalg.eigh((far / len(x)).T @ (far / len(x)) / len(x))
    values, axes = values[::-1], axes[:, ::-1]
    assert len(got) == 301 * 8 and set(got["n"]) == {301} and got["identity_error"].max() < 1e-9
    for c, own in got.groupby("component"):
        own = own.set_index("vec_id").loc[range(300)]
        want = (far / len(x) @ axes[:, c - 1] / np.sqrt(values[c - 1]))[:300]
        assert np.abs(own["whitened"].to_numpy()) == pytest.approx(np.abs(want), abs=1e-8)
        assert own["explained"].iloc[0] == pytest.approx(values[c - 1] / values.sum())
        assert [int(v) for v in own["deviation"]] == (far[:300] ** 2).sum(axis=1).tolist()


def test_vectors_without_variance_and_huge_ones(spark):
    schema = "vec_id long, embedding array<double>"
    assert whitening.whiten(spark.createDataFrame([], schema)).isEmpty()
    same = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).collect()
    assert [(r["whitened"], r["explained"], int(r["deviation"])) for r in same] == [(None, None, 0)] * 4
    huge = whitening.whiten(spark.createDataFrame([(1, [1e14, 0.0]), (2, [-1e14, 0.0])], schema)).collect()
    assert [abs(r["whitened"]) for r in huge if r["component"] == 1] == pytest.approx([1, 1])
    assert {int(r["deviation"]) for r in huge} == {(2 * 1024 * 10**14) ** 2}

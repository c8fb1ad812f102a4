"""Whitening against numpy's eigenvectors, with every matrix and vector made up for the tests."""

import numpy as np
import pytest

from carepath.llm.whitening import eigenvalues_above, largest_components, whiten

SCHEMA = "vec_id long, embedding array<float>, component string"


@pytest.mark.parametrize("spectrum", [
    [9, 7, 5, 3, 1, 0.5], [4, 4, 4, 4, 4, 4], [1e9, 3, 2, 1, 1, 1], [5, 4, 3, 2 + 1e-10, 2, 2], [3, 2, 0, 0, 0, 0], [0] * 6])
def test_components_equal_a_full_decomposition(spectrum):
    turn = np.linalg.qr(np.random.default_rng(3).standard_normal((6, 6)))[0]
    matrix = turn @ np.diag(spectrum) @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = largest_components(matrix, 4)
    expected = [s for s in spectrum[:4] if s]
    np.testing.assert_allclose(values, expected, atol=1e-13 * max(spectrum))
    np.testing.assert_allclose(matrix @ vectors, vectors * values, atol=1e-13 * max(spectrum))
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(expected)), atol=1e-13)


def test_inertia_counts_eigenvalues():
    matrix = np.random.default_rng(4).standard_normal((30, 30))
    matrix += matrix.T
    values = np.linalg.eigvalsh(matrix)
    for shift in np.linspace(-20, 20, 41):
        assert eigenvalues_above(matrix, shift) == (values > shift).sum()
    assert eigenvalues_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0) == 1


def test_whitened_rows(spark):
    rng = np.random.default_rng(5)
    x = (rng.standard_normal((300, 8)) * [9, 7, 5, 3, 2, 1, 1, 1]).astype(np.float32)
    x[200:] = x[3]
    rows = [(i // 2, [float(c) for c in v], "clash") for i, v in enumerate(x)]
    odd = [(900, None, ""), (901, [float("inf")] * 8, ""), (902, [None] * 8, ""), (903, [], ""), (None, rows[0][1], "")]
    got = whiten(spark.createDataFrame(rows + odd, SCHEMA)).toPandas()
    whole = np.floor(x.astype(np.float64) * 256).astype(np.int64)
    distinct = np.unique(whole, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert len(got) == 4 * (len(rows) + 1) and set(got.n) == {n} and got.identity_error.max() < 1e-9
    assert got.vec_id.isna().sum() == 4
    for k in range(1, 5):
        part = got[(got.component == k) & got.vec_id.notna()]
        axis, value = vectors[:, -k], values[-k]
        expected = (whole - sums / n) @ axis / np.sqrt(value)
        actual = part.whitened.to_numpy()
        assert np.allclose(np.sort(actual), np.sort(expected)) or np.allclose(np.sort(actual), np.sort(-expected))
        assert np.allclose(part.explained, value / values.sum())
        assert sorted(map(int, part.deviation)) == sorted(((n * whole - sums) ** 2).sum(axis=1).tolist())


def test_nothing_to_whiten(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], SCHEMA)
    assert whiten(same).count() == 0
    assert whiten(same.limit(0)).count() == 0


def test_lengths_are_fitted_apart(spark):
    rows = [(1, [1.0], ""), (2, [3.0], ""), (3, [1.0, 0.0], ""), (4, [2.0, 0.0], ""), (5, [6.0, 0.0], "")]
    got = {r.vec_id: (r.n, r.component, abs(r.whitened)) for r in whiten(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {k: v[:2] for k, v in got.items()} == {1: (2, 1), 2: (2, 1), 3: (3, 1), 4: (3, 1), 5: (3, 1)}
    assert got[1][2] == pytest.approx(1)

"""Whitened embeddings against numpy, and the exact steps against plain arithmetic. All vectors are made up."""

from decimal import Decimal
from math import inf, nan

import numpy as np

from shelfscope.llm.whitening import characteristic_polynomial, largest_roots, whiten_embeddings

SCHEMA = "vec_id long, embedding array<float>, component string"


def test_polynomial_and_roots_are_exact():
    # (x - 7)^2 (x - 3) x, in a basis in which the matrix is full
    basis = np.array([[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]], object)
    matrix = basis.T @ np.diag(np.array([7, 3, 0, 7], object)) @ basis
    polynomial = characteristic_polynomial(matrix)
    expected = np.array([1], object)
    for root in (28, 12, 0, 28):
        expected = np.append(expected, 0) - root * np.append(0, expected)
    assert polynomial == expected[::-1].tolist()
    roots = largest_roots(polynomial, 4)
    assert [round(root, 12) for root in roots] == [Decimal(28), Decimal(28), Decimal(12)]


def check(found, vectors, components):
    cells = {i: np.floor(64 * np.float64(v)).astype(np.int64) + 1_000_000 for i, v in vectors.items()}
    fit = np.array(sorted({tuple(c) for c in cells.values()}))
    n, sums = len(fit), fit.sum(axis=0)
    covariance = np.cov(fit.T, bias=True)
    values, columns = np.linalg.eigh(covariance)
    assert len(found) == len(vectors) * components
    for row in found:
        k = -row.component
        away = [n * int(x) - int(s) for x, s in zip(cells[row.vec_id], sums)]
        assert row.n == n and row.deviation == sum(x * x for x in away)
        assert abs(row.explained / (values[k] / np.trace(covariance)) - 1) < 1e-9
        whitened = (np.array(away) / n) @ columns[:, k] / np.sqrt(values[k])
        assert abs(abs(row.whitened) - abs(whitened)) < 1e-6
        assert row.identity_error < 1e-9


def test_vectors_are_whitened(spark):
    random = np.random.default_rng(1)
    made = random.normal(size=(300, 20)) @ random.normal(size=(20, 20)) / 5
    vectors = {i: v.astype(np.float32).tolist() for i, v in enumerate(made)}
    vectors |= {1_000 + i: vectors[7] for i in range(50)}
    odd = [(2_000, None), (2_001, []), (2_002, [nan] * 20), (2_003, [1.0] * 19 + [None]), (2_004, [inf] * 20),
           (2_005, [1.0] * 3), (2_006, [3e38] * 20)]
    rows = [(i, v, "x") for i, v in [*vectors.items(), *odd]]
    found = whiten_embeddings(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    check(found, vectors, 16)


def test_directions_without_variance_give_no_rows(spark):
    rows = [(i, [float(i % 5), 1.0, float(i % 5), float(i % 3)], "x") for i in range(60)]
    found = whiten_embeddings(spark.createDataFrame(rows, SCHEMA)).collect()
    check(found, {i: v for i, v, _ in rows}, 2)
    assert whiten_embeddings(spark.createDataFrame([(1, [1.0, 2.0], "x")] * 3, SCHEMA)).collect() == []
    assert whiten_embeddings(spark.createDataFrame([], SCHEMA)).collect() == []


def test_equal_variances_and_large_entries(spark):
    corners = [[a, b, c] for a in (-1e9, 1e9) for b in (-1e9, 1e9) for c in (-1e9, 1e9)]
    found = whiten_embeddings(spark.createDataFrame([(i, v, "x") for i, v in enumerate(corners)], SCHEMA)).collect()
    assert len(found) == 24 and all(row.identity_error < 1e-12 and row.deviation is None for row in found)
    assert all(abs(row.explained - 1 / 3) < 1e-12 for row in found)

"""Whitening against exact fractions and numpy."""

import random
from fractions import Fraction

import numpy as np

from shelfwise.llm.embedding_whitening import fit_whitening, whiten

ROWS = "vec_id long, vector array<long>, component string"


def _vectors(rng, n, offset):
    hidden = [[rng.gauss(0, 40) for _ in range(3)] for _ in range(n)]
    return [[offset + round(sum(h) + 9 * i * h[i % 3] + rng.gauss(0, 5)) for i in range(6)] for h in hidden]


def test_covariance_is_exact_beside_a_huge_offset(spark):
    vectors = _vectors(random.Random(1), 200, 10**15)
    model = fit_whitening(spark.createDataFrame([(v,) for v in vectors], "vector array<long>"), 6, 6)
    n, means = len(vectors), [Fraction(sum(column), len(vectors)) for column in zip(*vectors)]
    exact = np.array([[float(sum((v[i] - means[i]) * (v[j] - means[j]) for v in vectors) / n) for j in range(6)] for i in range(6)])
    rebuilt = model.directions @ np.diag(model.variances) @ model.directions.T
    assert np.allclose(rebuilt, exact, rtol=1e-12, atol=1e-9 * exact.max())


def test_rows_are_whitened_and_copies_do_not_weigh(spark):
    vectors = _vectors(random.Random(2), 300, 1_000_000)
    rows = [(i, v, "clash") for i, v in enumerate(vectors)] + [(1000 + i, vectors[0], None) for i in range(200)]
    odd = [(5000, None, None), (5001, [], None), (5002, [1, None, 3, 4, 5, 6], None), (5003, [1, 2], None)]
    got = whiten(spark.createDataFrame(rows + odd, ROWS), components=4).collect()
    assert {row.vec_id for row in got} == {row[0] for row in rows} and len(got) == 4 * len(rows)
    fit = np.unique(np.array(vectors), axis=0)
    white = {(row.vec_id, row.component): row.whitened for row in got}
    where = {tuple(v): i for i, v in enumerate(vectors)}
    table = np.array([[white[where[tuple(v)], c] for c in range(1, 5)] for v in fit.tolist()])
    assert np.abs(np.cov(table.T, bias=True) - np.eye(4)).max() < 1e-9
    assert white[1000, 1] == white[1199, 1]
    assert all(row.n == len(fit) and row.identity_error < 1e-9 for row in got)
    sums = fit.sum(axis=0)
    assert all(row.deviation == sum((len(fit) * x - int(s)) ** 2 for x, s in zip(dict((r[0], r[1]) for r in rows)[row.vec_id], sums)) for row in got)
    variances = np.sort(np.linalg.eigvalsh(np.cov(fit.T, bias=True)))[::-1]
    assert np.allclose([row.explained for row in got if row.vec_id == 0], variances[:4] / variances.sum())


def test_equal_vectors_have_no_variance(spark):
    got = whiten(spark.createDataFrame([(1, [7, 7], None), (2, [7, 7], None)], ROWS)).collect()
    assert len(got) == 4 and all(row.whitened is None and row.n == 1 and row.deviation == 0 for row in got)


def test_empty_table(spark):
    assert whiten(spark.createDataFrame([], ROWS)).count() == 0

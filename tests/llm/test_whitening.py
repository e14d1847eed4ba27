"""Whitened embeddings against numpy's own eigenvectors; the rows are made up."""

import math

import numpy as np
import pytest

from driftwood.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n long, component string"


def steps(rows):
    return np.array([[math.floor(1024 * float(np.float32(c))) + 100_000 for c in row] for row in rows])


def check(got, vectors, count):
    """``got``: rows by (vec_id, component); ``vectors``: the usable ones by id."""
    x = steps(vectors.values())
    n, sums = len(x), x.sum(axis=0)
    y = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(y.T @ y / n)
    values, directions = values[::-1][:count], directions[:, ::-1][:, :count]
    assert set(got) == {(key, k + 1) for key in vectors for k in range(count)}
    for k in range(count):
        want = y @ directions[:, k] / math.sqrt(values[k])
        have = np.array([got[key, k + 1].whitened for key in vectors])
        assert min(np.abs(have - want).max(), np.abs(have + want).max()) < 1e-6
    for key, row in zip(vectors, x):
        first = got[key, 1]
        assert first.n == n and first.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums))
        assert first.explained == pytest.approx(values[0] / np.trace(y.T @ y / n), rel=1e-9)
        assert 0 <= first.identity_error < 1e-9


def test_equals_numpy_and_leaves_unusable_vectors_out(spark):
    rng = np.random.default_rng(4)
    vectors = {k: (rng.standard_normal(12) * np.arange(1, 13) + 3).tolist() for k in range(300)}
    odd = [(900, None, 1, "x"), (901, [1.0] * 11 + [None], 1, "x"), (902, [math.nan] * 12, 1, "x"),
           (903, [math.inf] + [0.0] * 11, 1, "x")]
    df = spark.createDataFrame([(k, v, 1, "x") for k, v in vectors.items()] + odd, SCHEMA).repartition(5)
    check({(r.vec_id, r.component): r for r in whitening.whitened(df).collect()}, vectors, 8)


def test_repeated_short_and_null_keyed_rows(spark):
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [3.0]), (4, [0.5, 7.0]), (5, [])]
    got = whitening.whitened(spark.createDataFrame([(k, v, 1, "x") for k, v in rows], SCHEMA)).collect()
    assert sorted((r.vec_id or 0, r.component) for r in got) == sorted(2 * [(1, 1), (1, 2)] + [(k, c) for k in (0, 4, 5)
                                                                                             for c in (1, 2)])
    assert all(r.n == 5 for r in got)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [])], [(1, [2.0, 3.0])], [(k, [1.0, 1.0]) for k in range(9)]])
def test_no_rows_without_variance(spark, rows):
    df = spark.createDataFrame([(k, v, 1, "x") for k, v in rows], SCHEMA)
    assert whitening.whitened(df).collect() == []


def test_huge_entries(spark):
    rows = [(k, [3e38 if k == 1 else float(k), -1.0 * k], 1, "x") for k in range(5)]
    got = whitening.whitened(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) >= 5 and all(r.deviation is None for r in got)


@pytest.mark.parametrize("values", [np.ones(20), 0.5 ** np.arange(30), np.r_[9, 3, 3, 3, np.zeros(9)],
                                    np.r_[np.full(12, 5.0), np.ones(9)], np.linspace(1, 2, 40), [1e9, 2.0, 1.0]])
def test_components_of_spectra_with_ties_and_gaps(values):
    values = np.asarray(values, float)
    q, _ = np.linalg.qr(np.random.default_rng(2).standard_normal((len(values), len(values))))
    matrix = (q * values) @ q.T
    found, vectors = whitening.largest_components((matrix + matrix.T) / 2)
    assert np.allclose(found, np.sort(values)[::-1][:min(8, np.count_nonzero(values))], rtol=1e-6)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * values.max() * len(values)
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-10


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_embeddings_table(spark, request, tables):
    folder = request.getfixturevalue(tables)
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()
               if r.embedding is not None and all(c is not None and math.isfinite(c) for c in r.embedding)}
    check({(r.vec_id, r.component): r for r in whitening.whitened_embeddings(spark, folder).collect()}, vectors, 8)

"""Whitening and vector search against numpy, on small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import vector_search
from tessera.llm.vectors import fixed_point
from tessera.llm.whitening import bidiagonalise, fit_whitening, whiten

SCHEMA = "vec_id long, v array<double>, row string, whitened string"


def table(spark, vectors):
    """Vectors with columns that clash with names used inside."""
    rows = [(i, v and [c if c is None else float(c) for c in v], "clash", "clash") for i, v in vectors]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def random_vectors(n, width=6, seed=3):
    rng = np.random.default_rng(seed)
    return [(i, (rng.normal(size=width) * [9, 5, 3, 2, 1, 0.5][:width]).tolist()) for i in range(n)]


ODD = [(900, None), (901, [1.0, None, 1, 1, 1, 1]), (902, [float("nan")] * 6), (903, [float("-inf")] + [0.0] * 5)]


def test_vectors_become_whole_numbers(spark):
    rows = [(1, [0.5, -0.26]), (2, [1.0]), (3, []), (4, [1e300, -1e300]), *ODD[:1], (5, [float("nan"), 0.0]), (6, [None, 0.0])]
    got = {r.vec_id: r.x for r in fixed_point(table(spark, rows), "v", 4, 10).collect()}
    assert got == {1: [12, 8], 2: [14, 10], 3: [10, 10], 4: [10 + (1 << 26), 10 - (1 << 26)]}
    assert fixed_point(table(spark, []), "v", 4).count() == 0


@pytest.mark.parametrize("queries_at_once", [1 << 14, 7])
def test_search_equals_a_plain_one(spark, monkeypatch, queries_at_once):
    monkeypatch.setattr(vector_search, "QUERIES", queries_at_once)
    vectors = [*random_vectors(300), *[(i, [1.0, 2, 3, 4, 5, 6]) for i in range(300, 420)], *ODD]  # ties by the hundred
    rows = fixed_point(table(spark, [*vectors, vectors[0]]), "v", 64)
    got = sorted(map(tuple, vector_search.top_matches(rows, F.col("vec_id") % 10 == 0, k=5).collect()))
    whole = [(i, np.floor(np.array(v) * 64).astype(int)) for i, v in vectors if i < 900]
    want = []
    for i, q in whole[::10]:
        best = sorted((-int(q @ x), j) for j, x in whole if j != i)[:5]
        want += [(i, n + 1, j, -score) for n, (score, j) in enumerate(best)]
    assert got == sorted(want)


def test_search_in_small_tables(spark):
    rows = fixed_point(table(spark, [(0, [1.0, 1.0]), (1, [2.0, 0.0]), (1, [0.0, 3.0])]), "v", 1)
    assert sorted(map(tuple, vector_search.top_matches(rows, F.col("vec_id") == 0).collect())) == [(0, 1, 1, 3), (0, 2, 1, 2)]
    # Two vectors under one id are two queries, and each finds the other.
    assert sorted(map(tuple, vector_search.top_matches(rows, F.col("vec_id") == 1).collect())) == [(1, 1, 0, 2), (1, 1, 0, 3), (1, 2, 1, 0), (1, 2, 1, 0)]
    assert vector_search.top_matches(rows, F.col("vec_id") == 7).count() == 0
    assert vector_search.top_matches(rows.limit(0), F.col("vec_id") == 0).count() == 0


def test_whitening_equals_eigenvectors(spark):
    vectors = random_vectors(400)
    rows = fixed_point(table(spark, [*vectors, *vectors[:150], *ODD]), "v", 64, 1_000_000)
    fit = fit_whitening(rows, keep=4)
    x = np.unique(np.floor(np.array([v for _, v in vectors]) * 64).astype(int) + 1_000_000, axis=0)
    values, components = np.linalg.eigh(np.cov(x.T, bias=True))
    assert fit.n == len(x) and fit.identity_error < 1e-9
    assert fit.variances == pytest.approx(values[::-1][:4]) and fit.total == pytest.approx(values.sum())
    assert np.abs(fit.components @ components[:, ::-1][:, :4]) == pytest.approx(np.eye(4), abs=1e-9)
    placed = whiten(rows.select("vec_id", "x"), fit).where("vec_id = 7").first()
    own = np.floor(np.array(vectors[7][1]) * 64).astype(int) + 1_000_000
    assert np.abs(placed.whitened) == pytest.approx(np.abs((own - x.mean(axis=0)) @ components[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])))
    assert placed.deviation == sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(own, x.sum(axis=0)))


@pytest.mark.parametrize("vectors", [[], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, [])]])
def test_vectors_that_do_not_vary_have_no_components(spark, vectors):
    rows = fixed_point(table(spark, vectors), "v", 64).select("vec_id", "x")
    fit = fit_whitening(rows)
    assert len(fit.variances) == 0
    assert [(r.whitened, r.deviation) for r in whiten(rows, fit).collect()] == [([], 0)] * len(vectors)


def test_equal_and_missing_variances():
    x = np.diag([3.0, 3.0, 3.0, 1.0, 0.0])
    values, vectors = bidiagonalise(lambda w: (float((x @ w) @ (x @ w)), x.T @ (x @ w)), 5, 5)
    assert values == pytest.approx([3, 3, 3, 1, 0]) and vectors @ vectors.T == pytest.approx(np.eye(5))

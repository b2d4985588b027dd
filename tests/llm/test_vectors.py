"""Whitening and hard negatives, compared with direct computation."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpuslens.llm import hard_negatives, whitening

SCHEMA = "vec_id long, label int, embedding array<float>, vector string, n int"
#: Rows that take no part.
UNUSABLE = [(900, 1, None), (901, 1, [1.0, None, 0.0]), (902, 1, [float("nan")] * 3), (903, 1, [float("inf"), 0.0, 0.0])]


def _table(spark, rows: list[tuple]):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)


@pytest.mark.parametrize("size", [1, 2, 5, 12])
def test_jacobi_finds_small_eigenvalues(size):
    rng = np.random.default_rng(size)
    axes, _ = np.linalg.qr(rng.normal(size=(size, size)))
    values = 10.0 ** -np.arange(size)
    factor, rank = whitening.pivoted_cholesky(axes * values @ axes.T)
    found, components = whitening.jacobi(factor)
    assert rank == size and np.allclose(found, values, rtol=1e-3)
    assert np.allclose(np.abs((components * axes).sum(0)), 1, atol=1e-3)


def test_whitening_counts_copies_once(spark):
    rng = np.random.default_rng(1)
    data = [[float(x) for x in v] for v in rng.normal(size=(300, 3)) * [3, 1, 0.2] + [1000, 0, -5]]
    rows = [(i, 0, v) for i, v in enumerate(data)] + [(i, 0, data[0]) for i in range(300, 500)] + UNUSABLE
    found = whitening.whiten(_table(spark, rows), 2).toPandas().set_index("vec_id").sort_index()
    x = np.floor(256 * np.array([r[2] for r in rows[:500]], "f4").astype(float)).astype(int)
    distinct = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (x - distinct.mean(0)) @ axes[:, [2, 1]] / np.sqrt(values[[2, 1]])
    assert list(found.index) == list(range(500)) and set(found["n"]) == {300}
    assert np.allclose(np.abs(np.stack(found["whitened"])), np.abs(expected), atol=1e-8)
    assert [int(d) for d in found["deviation"]] == [int(d) for d in ((300 * x - distinct.sum(0)).astype(object) ** 2).sum(1)]
    assert np.allclose(found["explained"].iloc[0], values[[2, 1]] / values.sum())
    assert found["identity_error"].max() < 1e-9


def test_whitening_of_few_or_equal_vectors(spark):
    assert whitening.whiten(_table(spark, UNUSABLE)).collect() == []
    equal = whitening.whiten(_table(spark, [(1, 0, [1.0, 2.0]), (2, 0, [1.0, 2.0])])).collect()
    assert [(r["n"], r["whitened"], r["deviation"]) for r in equal] == [(1, [], 0), (1, [], 0)]
    # A shorter vector counts as zero in the dimensions it lacks.
    line = whitening.whiten(_table(spark, [(1, 0, [1.0, 2.0]), (2, 0, [1.0]), (3, 0, [])])).collect()
    assert {len(r["whitened"]) for r in line} == {2} and {r["n"] for r in line} == {3}


def test_intervals_hold_every_product():
    rng = np.random.default_rng(3)
    for dimension in (1, 3, 64, 100):
        rows, anchors = (np.floor(rng.normal(size=(n, dimension)) * 100) for n in (200, 50))
        codes, alignments, left_over = hard_negatives.encode(rows @ hard_negatives.rotation(dimension))
        low, high = hard_negatives._Anchors(anchors).bounds(codes, alignments, left_over, np.sqrt((rows**2).sum(1)))
        exact = anchors @ rows.T
        assert (low <= exact).all() and (exact <= high).all()
    lengths = np.sqrt((anchors**2).sum(1))[:, None] * np.sqrt((rows**2).sum(1))
    assert ((high - low) / lengths).mean() < 0.6  # of the 2 that lengths alone allow


def test_hard_negatives_as_by_comparing_all(spark):
    rng = np.random.default_rng(2)
    values = np.round(rng.normal(size=(700, 6)), 1)  # coarse, so that scores tie
    rows = [(i, int(rng.integers(4)), [float(x) for x in v]) for i, v in enumerate(values)]
    x = np.floor(256 * values.astype("f4").astype(float)).astype(int)
    expected = []
    for a in range(0, 700, 50):
        ranked = sorted((r for r in rows if r[0] != a), key=lambda r: (-int(x[a] @ x[r[0]]), r[0]))
        for p in [r[0] for r in ranked if r[1] == rows[a][1]][:5]:
            score = int(x[a] @ x[p])
            others = [r[0] for r in ranked if r[1] != rows[a][1] and 30 * score <= 100 * int(x[a] @ x[r[0]]) <= 90 * score]
            expected += [(a, p, k + 1, n, score, int(x[a] @ x[n])) for k, n in enumerate(others[:10])]
    odd = [*UNUSABLE, (904, None, [1.0] * 6), (None, 1, [1.0] * 6), rows[0], rows[60]]
    found = hard_negatives.mine_hard_negatives(_table(spark, rows + odd), F.col("vec_id") % 50 == 0)
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)


def test_hard_negatives_without_anchors_or_rows(spark):
    alone = [(0, 1, [1.0, 0.0]), (1, 2, [1.0, 0.0])]
    for rows in ([], UNUSABLE, alone, [*alone, (2, 1, [-1.0, 0.0])]):
        assert hard_negatives.mine_hard_negatives(_table(spark, rows), F.col("vec_id") == 0).collect() == []

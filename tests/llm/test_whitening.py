"""Exact sums against Python's integers, and whitened vectors against numpy on all rows at once."""

from __future__ import annotations

import math

import numpy as np
import pytest

from eventlens.llm import whitening

VECTORS = "vec_id long, embedding array<float>, label int, n int, component string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 1, 2, "c") for i, v in vectors], VECTORS)


def numbers(vectors) -> list[list[int]]:
    return [[math.floor(1024 * float(np.float32(c))) + 100_000 for c in v] for v in vectors]


@pytest.mark.parametrize("spread", [1, 700, 2**40])
def test_cross_products_are_exact(spread):
    rng = np.random.default_rng(2)
    x = rng.integers(-spread, spread, (131, 5))
    sums, products = whitening.cross_products(x)
    whole = x.astype(object)
    assert (sums == whole.sum(axis=0)).all()
    assert (products == np.triu(whole.T @ whole)).all()


def test_whitened_vectors(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK", 50)
    rng = np.random.default_rng(7)
    made = rng.normal(size=(400, 12)) * np.linspace(0.5, 0.02, 12)
    rows = [(i, v.tolist()) for i, v in enumerate(made)] + [(3, made[3].tolist())]
    odd = [(900, None), (901, []), (902, [None] * 12), (903, [math.nan] * 12), (904, [math.inf] + [0.0] * 11), (905, [1e30] * 12), (906, [0.1] * 5)]
    found = whitening.whiten(table(spark, rows + odd)).collect()
    x = np.array(numbers(v for _, v in rows))
    n, sums = len(x), x.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(found) == n * 8 and {r.n for r in found} == {n}
    for component in range(1, 9):
        of = [r for r in found if r.component == component]
        want = dict(zip((i for i, _ in rows), (x - sums / n) @ directions[:, -component] / math.sqrt(variances[-component])))
        turn = np.sign(of[0].whitened * want[of[0].vec_id])
        assert np.allclose([r.whitened for r in of], [turn * want[r.vec_id] for r in of], atol=1e-6)
        assert np.allclose([r.explained for r in of], variances[-component] / variances.sum())
    exact = {i: sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for (i, _), row in zip(rows, x)}
    assert all(int(r.deviation) == exact[r.vec_id] for r in found)
    assert max(r.identity_error for r in found) < 1e-9


def test_components_without_variance_do_not_exist(spark):
    flat = [(i, [0.01 * i, 0.02 * i, 5.0]) for i in range(50)]
    assert {r.component for r in whitening.whiten(table(spark, flat)).collect()} <= {1, 2}
    same = table(spark, [(1, [0.5, 0.5])] * 3)
    empty = whitening.whiten(table(spark, []))
    assert whitening.whiten(same).count() == 0 and empty.count() == 0
    assert empty.columns == whitening.whiten(table(spark, flat)).columns

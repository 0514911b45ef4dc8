"""Whitening against exact products and a plain eigendecomposition. All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tallyspark.llm import whitening as W
from tallyspark.llm.vectors import LARGEST, whole_vectors

SCHEMA = "vec_id long, embedding array<float>, deviation string, label int"


@pytest.mark.parametrize("rows, low, high", [(1, 0, 1), (64, -3, 3), (65, 0, 2**17), (200, -(2**40), 2**40), (130, 5, 6)])
def test_cross_products_are_exact(rows, low, high):
    x = np.random.default_rng(rows).integers(low, high, (rows, 5))
    assert (W.cross_products(x) == x.astype(object).T @ x.astype(object)).all()


def vectors() -> list[tuple]:
    draw = np.random.default_rng(8)
    base = draw.normal(size=(150, 12)) @ draw.normal(size=(12, 12)) / 4
    rows = [(i // 2, v.tolist(), "x", None) for i, v in enumerate(base.astype(np.float32))]
    odd = [None, [], [1.0] * 11, [None] + [0.1] * 11, [math.nan] + [0.1] * 11, [-math.inf] + [0.1] * 11]
    return [*rows, *rows[:40], (None, rows[0][1], None, None), *[(900 + i, v, None, 1) for i, v in enumerate(odd)]]


def test_whitened_rows_match_a_plain_computation(spark, scratch):
    rows = vectors()
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/embeddings.parquet")
    got = W.whitened_embeddings(spark, scratch).collect()
    kept = [(r[0], r[1]) for r in rows if r[1] and len(r[1]) == 12 and all(c is not None and math.isfinite(c) for c in r[1])]
    x = np.array([[math.floor(1024 * c) + 100_000 for c in v] for _, v in kept])
    n, sums = len(x), x.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    for k in range(1, 9):
        want = (x - sums / n) @ directions[:, -k] / math.sqrt(values[-k])
        mine = [r for r in got if r.component == k]
        sign = math.copysign(1, sum(r.whitened for r in mine if r.vec_id == 0) * sum(w for (i, _), w in zip(kept, want) if i == 0))
        pairs = sorted(((i, int(d), sign * w) for (i, _), d, w in zip(kept, ((n * x - sums) ** 2).sum(axis=1), want)), key=key)
        found = sorted(((r.vec_id, r.deviation, r.whitened) for r in mine), key=key)
        assert [p[:2] for p in pairs] == [f[:2] for f in found]
        assert np.allclose([p[2] for p in pairs], [f[2] for f in found], atol=1e-9)
        assert all(r.n == n and math.isclose(r.explained, values[-k] / values.sum(), rel_tol=1e-9) and r.identity_error < 1e-9 for r in mine)


def test_new_columns_keep_clear_of_others(spark):
    whole = whole_vectors(spark.createDataFrame(vectors()[:150], SCHEMA), "embedding")
    got = W.transform(whole, "embedding", W.fit(whole, "embedding"), 2)
    assert got.columns == ["vec_id", "embedding", "deviation", "label", "deviation_", "whitened"]
    assert {r.deviation for r in got.collect()} == {"x"}


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.5, 0.5])], [(i, [0.5, -0.5]) for i in range(9)]])
def test_without_variance_there_are_no_components(spark, scratch, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    assert W.whitened_embeddings(spark, scratch).count() == 0


def test_very_large_components_are_refused(spark):
    with pytest.raises(Exception, match="larger than"):
        whole_vectors(spark.createDataFrame([(1, [LARGEST * 2.0])], "vec_id long, v array<float>"), "v").collect()

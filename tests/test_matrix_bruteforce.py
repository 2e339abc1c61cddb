"""Iterative and sampled matrix operators against dense numpy results."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import matrix as M

SCHEMA = "i bigint, j bigint, v double"


def _entries(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _dense(rows, shape):
    """Summed cells (nulls skipped, NaN poisons its cell); non-finite cells are left out."""
    sums = {}
    for i, j, v in rows:
        if v is not None:
            sums[(i, j)] = sums.get((i, j), 0.0) + v
    a = np.zeros(shape)
    for (i, j), v in sums.items():
        if np.isfinite(v):
            a[i, j] = v
    return a


def test_dominant_singular_value(spark):
    rng = np.random.default_rng(3)
    rows = [(int(i), int(j), float(rng.normal())) for i in range(12) for j in range(9) if rng.random() < 0.5]
    # Odd rows: a repeated cell, a null, a non-finite value (dropped by the definition).
    rows += [(0, 0, 1.5), (0, 0, 2.0), (3, 4, None), (5, 5, float("nan"))]
    sigma = M.dominant_singular_value(_entries(spark, rows)).collect()[0]["sigma"]
    want = np.linalg.svd(_dense(rows, (12, 9)), compute_uv=False)[0]
    assert sigma == pytest.approx(want, rel=1e-6)


def test_dominant_singular_value_is_the_same_when_the_cells_are_shuffled(spark, monkeypatch):
    m = _entries(spark, [(i, (i * k) % 7, float(i - k)) for i in range(9) for k in range(1, 4)])
    kept = lambda: set(spark.sparkContext._jsc.getPersistentRDDs())
    before = kept()
    want = M.dominant_singular_value(m).first()["sigma"]
    assert kept() <= before
    monkeypatch.setattr(M, "COLUMNS_TO_BROADCAST", 0)
    assert M.dominant_singular_value(m).first()["sigma"] == pytest.approx(want, rel=1e-9)


def test_sampled_matmul_is_exact_at_rate_one(spark):
    rng = np.random.default_rng(5)
    m = [(int(i), int(k), float(rng.integers(-3, 4))) for i in range(6) for k in range(5) if rng.random() < 0.6]
    n = [(int(k), int(j), float(rng.integers(-3, 4))) for k in range(5) for j in range(4) if rng.random() < 0.6]
    got = {(r["i"], r["j"]): r["v"] for r in
           M.sampled_matmul(_entries(spark, m), _entries(spark, n), rate=1.0).collect()}
    want = _dense(m, (6, 5)) @ _dense(n, (5, 4))
    present = {(i, j) for i, k, _ in m for k2, j, _ in n if k == k2}
    assert set(got) == present
    for (i, j), v in got.items():
        assert v == pytest.approx(want[i, j])


def test_sampled_matmul_is_unbiased_over_seeds(spark):
    # One hot shared index: 60 M entries in column 0 against 40 N entries in row 0.
    m = [(i, 0, 1.0 + (i % 3)) for i in range(60)]
    n = [(0, j, 1.0) for j in range(40)]
    exact = _dense(m, (60, 1)) @ _dense(n, (1, 40))
    total = 0.0
    runs = 40
    for seed in range(runs):
        df = M.sampled_matmul(_entries(spark, m), _entries(spark, n), rate=0.1, seed=seed)
        total += df.agg(F.sum("v")).collect()[0][0] or 0.0
    assert total / runs == pytest.approx(exact.sum(), rel=0.1)


def test_low_rank_factors_fit_a_low_rank_matrix(spark):
    rng = np.random.default_rng(9)
    u, w = rng.normal(size=(20, 2)), rng.normal(size=(15, 2))
    full = u @ w.T
    cells = [(i - (1 << 40), j << 40, float(full[i, j])) for i in range(20) for j in range(15)]
    rows, cols = M.low_rank_factors(_entries(spark, cells), rank=4, iterations=20, reg=0.001)
    est = M.reconstruct(_entries(spark, cells), rows, cols)
    err = est.agg(F.sqrt(F.avg((F.col("v") - F.col("estimate")) ** 2))).collect()[0][0]
    assert err < 0.1 * float(np.sqrt((full ** 2).mean()))


def test_related_columns(spark):
    rng = np.random.default_rng(21)
    rows = [(int(i), int(j), float(rng.integers(-2, 4))) for i in range(15) for j in range(14) if rng.random() < 0.5]
    rows += [(0, 0, 1.5), (2, 3, None), (4, 5, float("nan")), (6, 6, float("inf"))]
    a = _dense(rows, (15, 14))
    norms = np.sqrt((a ** 2).sum(axis=0))
    want = {}
    for x in range(14):
        cos = [(-round(float(a[:, x] @ a[:, y] / (norms[x] * norms[y])), 6), y) for y in range(14) if y != x]
        for place, (s, y) in enumerate(sorted(c for c in cos if c[0] < 0)[:10], 1):
            want[x, place] = (y, -s)
    got = {(r["a"], r["place"]): (r["b"], r["similarity"]) for r in M.related_columns(_entries(spark, rows)).collect()}
    assert got == want


def test_merged_product_equals_the_product_of_all_entries(spark):
    m = [(0, 0, 2.0), (0, 1, 1.0), (1, 1, None), (5, 9, 4.0), (-1, 0, 3.0)]
    n = [(0, 0, 1.0), (1, 0, -2.0), (1, 3, 5.0)]
    more_m = [(0, 0, 1.0), (0, 0, 1.0), (7, 1, 2.0), (2, 4, float("nan"))]
    more_n = [(9, 2, 0.5), (4, 1, 1.0)]
    stored = M.matmul(_entries(spark, m), _entries(spark, n))
    got = {(r["i"], r["j"]): (r["old_v"], r["new_v"], r["touched"]) for r in M.merge_products(
        stored, *(_entries(spark, rows) for rows in (m, n, more_m, more_n)), pairs_per_salt=1).collect()}
    assert np.isnan(got.pop((2, 1))[1])
    assert got == {(0, 0): (0.0, 2.0, True), (0, 3): (5.0, 5.0, False), (1, 0): (None, None, False),
                   (1, 3): (None, None, False), (-1, 0): (3.0, 3.0, False), (7, 0): (None, -4.0, True),
                   (7, 3): (None, 10.0, True), (5, 2): (None, 2.0, True)}
    nothing = _entries(spark, [])
    assert M.merge_products(stored, _entries(spark, m), _entries(spark, n), nothing, nothing).where("touched").isEmpty()


def test_recommended_columns_with_a_hot_column(spark):
    # Column 0 has a value in every row; pairs_per_salt=5 spreads it over several tasks.
    rng = np.random.default_rng(4)
    rows = [(i, 0, 1.0) for i in range(20)]
    rows += [(int(i), int(j), float(rng.integers(-2, 5))) for i in range(20) for j in range(1, 9) if rng.random() < 0.4]
    rows += [(3, 0, -1.0), (4, 2, float("inf")), (5, 3, None)]
    a = _dense(rows, (20, 9))
    related = {(r["a"], r["b"]): r["similarity"] for r in M.related_columns(_entries(spark, rows), 4).collect()}
    want = {}
    for i in range(20):
        scores = [(-round(sum(a[i, x] * s for (x, y), s in related.items() if y == b), 8), b) for b in range(9) if a[i, b] == 0]
        for place, (score, b) in enumerate(sorted(s for s in scores if s[0] < 0)[:4], 1):
            want[i, place] = (b, -score)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = {(r["i"], r["place"]): (r["b"], r["score"]) for r in
               M.recommended_columns(_entries(spark, rows), 4, pairs_per_salt=5).collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert {k: b for k, (b, _) in got.items()} == {k: b for k, (b, _) in want.items()}
    assert all(got[k][1] == pytest.approx(want[k][1]) for k in want)

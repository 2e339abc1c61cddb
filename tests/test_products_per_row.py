"""Products are formed and summed up by the task of their row, so no partial sums are shuffled."""

from __future__ import annotations

import re

import numpy as np
import pytest

from tessera.operators import matrix as M

SCHEMA = "i bigint, j bigint, v double"
#: A shuffle that divides cells, rather than rows, among tasks.
BY_CELL = re.compile(r"hashpartitioning\(\w+#\d+L, \w+#\d+L")


def _wide(spark, seed=1):
    rng = np.random.default_rng(seed)
    m = [(int(i), int(k), float(rng.integers(-3, 4))) for i in range(12) for k in range(6) if rng.random() < 0.6]
    n = [(int(k), int(j), float(rng.integers(-3, 4))) for k in range(6) for j in range(20) if rng.random() < 0.7]
    m += [(3, 1, 2.0), (3, 1, 2.0), (4, 2, None), (-1, 0, 1.0), (5, 99, 1.0)]
    n += [(2, 3, 1.0), (2, 3, 1.0)]
    return m, n, spark.createDataFrame(m, SCHEMA), spark.createDataFrame(n, SCHEMA)


def _product(m, n):
    cells = {}
    for i, k, a in m:
        for k2, j, b in n:
            if k == k2:
                old = cells.get((i, j))
                cells[i, j] = old if a is None else (old or 0.0) + a * b
    return cells


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_product_shuffles_rows_and_no_cells(spark):
    m, n, left, right = _wide(spark)
    product = M.matmul(left, right)
    assert not BY_CELL.search(_plan(product))
    assert {(r.i, r.j): r.v for r in product.collect()} == _product(m, n)


def test_product_with_split_lists_and_crowded_rows(spark, monkeypatch, no_broadcast):
    monkeypatch.setattr(M, "ENTRIES_PER_PACK", 3)
    monkeypatch.setattr(M, "ENTRIES_PER_ROW_TASK", 5)
    m, n, left, right = _wide(spark, 2)
    assert 0 < M._crowded_rows(left).count() < 12
    got = M.matmul(left, right, pairs_per_salt=6).collect()
    assert len(got) == len(_product(m, n))
    assert {(r.i, r.j): r.v for r in got} == _product(m, n)


def test_merging_into_a_product_does_not_shuffle_its_cells_again(spark):
    m, n, left, right = _wide(spark, 3)
    more = [(2, 1, 1.5), (40, 3, 1.0)]
    merged = M.merge_products(M.matmul(left, right), left, right, spark.createDataFrame(more, SCHEMA), right.limit(0))
    assert not BY_CELL.search(_plan(merged))
    assert {(r.i, r.j): r.new_v for r in merged.collect()} == _product(m + more, n)


def test_top_cells_are_found_where_their_row_is_summed_up(spark):
    m, n, left, right = _wide(spark, 4)
    top = M.matmul_row_top_cells(left, right, 2)
    assert _plan(top).count("hashpartitioning(i#") == 1 and not BY_CELL.search(_plan(top))
    cells = _product(m, n)
    for i in {i for i, _ in cells}:
        best = sorted((-v, j) for (r, j), v in cells.items() if r == i and v is not None)[:2]
        assert [(-r.v, r.j) for r in sorted(top.where(f"i = {i}").collect(), key=lambda r: r.place)] == best


def test_sampled_product_is_divided_by_its_number_of_pairs(spark, monkeypatch):
    monkeypatch.setattr(M, "PAIRS_PER_TASK", 10)
    m, n, left, right = _wide(spark, 5)
    sampled = M.sampled_matmul(left, right, rate=1.0)
    pairs = sum(a is not None and k == k2 for _, k, a in m for k2, _, _ in n)
    assert f", {-(-pairs // 10)}), REPARTITION_BY_NUM" in _plan(sampled)
    assert {(r.i, r.j): r.v for r in sampled.collect()} == {c: v for c, v in _product([e for e in m if e[2] is not None], n).items()}


def test_a_task_sums_up_at_most_a_million_products(spark):
    assert M._tasks_for(spark.range(1), 300_000_000) == 300


def test_profile_divides_entries_by_cell_before_it_groups_them(spark, monkeypatch):
    left = _wide(spark, 6)[2]
    want = M.matrix_profile(left, "m").collect()
    monkeypatch.setattr(M, "ENTRIES_PER_TASK", 10)
    divided = M.matrix_profile(left, "m")
    assert f", {-(-left.count() // 10)}), REPARTITION_BY_NUM" in _plan(divided)
    assert divided.collect() == want

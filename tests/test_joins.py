"""Joins with a key that holds most rows, against plain joins."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators import joins
from tessera.operators.joins import fits_broadcast, hot_keys, skew_safe_join


@pytest.fixture(scope="module")
def sides(spark):
    # Key 0 holds 600 rows on one side and 30 on the other; key 1 forms one pair; keys 2 and null have no partner.
    big = [(0, x) for x in range(600)] + [(1, 1), (2, 2), (None, 3)]
    small = [(0, y) for y in range(30)] + [(1, 7), (None, 8), (5, 9)]
    return spark.createDataFrame(big, "k bigint, x bigint"), spark.createDataFrame(small, "k2 bigint, y bigint")


def test_salted_join_equals_plain_join(sides):
    big, small = sides
    plain = big.join(small, big["k"] == small["k2"])
    salted = skew_safe_join(big, small, ["k"], ["k2"], pairs_per_salt=1000, allow_broadcast=False)
    assert salted.columns == plain.columns
    assert sorted(salted.collect()) == sorted(plain.collect())


def test_salts_follow_the_pairs_of_both_sides(sides):
    big, small = sides
    assert [tuple(r) for r in hot_keys(big, small, ["k"], ["k2"], 1000).collect()] == [(0, 18)]
    assert hot_keys(big, small, ["k"], ["k2"], 18_000).isEmpty()


def test_a_key_with_many_rows_is_divided_though_it_forms_few_pairs(sides, monkeypatch):
    big, small = sides
    once = small.dropDuplicates(["k2"])
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    assert [tuple(r) for r in hot_keys(big, once, ["k"], ["k2"], 18_000).collect()] == [(0, 6)]
    salted = skew_safe_join(big, once.select("k2"), ["k"], ["k2"], allow_broadcast=False)
    assert sorted(tuple(r) for r in salted.collect()) == sorted([(0, x, 0) for x in range(600)] + [(1, 1, 1)])


@pytest.mark.parametrize("pairs_per_salt", [1000, 20_000])
def test_tasks_are_numbered_by_the_pairs(sides, monkeypatch, pairs_per_salt):
    big, small = sides
    monkeypatch.setattr(joins, "PAIRS_PER_TASK", 100)
    joined = skew_safe_join(big, small, ["k"], ["k2"], pairs_per_salt=pairs_per_salt, allow_broadcast=False)
    assert joined._jdf.queryExecution().executedPlan().toString().count(", 181), REPARTITION_BY_NUM") == 2
    assert sorted(joined.collect()) == sorted(big.join(small, big["k"] == small["k2"]).collect())


def test_small_file_with_many_rows_is_not_broadcast(spark, tmp_path):
    path = str(tmp_path / "lists")
    lists = spark.range(50).select("id", F.sequence(F.lit(0), F.lit(40_000)).alias("xs"))
    lists.write.parquet(path)
    exploded = spark.read.parquet(path).select("id", F.explode("xs").alias("x"))
    assert not fits_broadcast(exploded)
    assert fits_broadcast(spark.range(100))

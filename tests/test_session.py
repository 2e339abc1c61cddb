"""Scratch tables: what a job leaves behind."""

from __future__ import annotations

import os

import pytest

from tessera.session import RoundKeeper, checkpoint_root, cut_lineage, scratch_tables


def _folders(spark) -> set[str]:
    return {name for name in os.listdir(checkpoint_root(spark).removeprefix("file:")) if name.startswith("tessera-")}


def test_scratch_tables_are_deleted_with_their_block(spark, tmp_path):
    outside = cut_lineage(spark.range(5))
    before = _folders(spark)
    with scratch_tables(spark):
        keeper = RoundKeeper()
        state = keeper.keep(keeper.keep(cut_lineage(outside)))
        assert len(_folders(spark) - before) == 2
        state.write.parquet(f"{tmp_path}/result")
    assert _folders(spark) == before and outside.count() == 5
    assert spark.read.parquet(f"{tmp_path}/result").count() == 5


def test_scratch_tables_are_deleted_after_a_failure(spark):
    before = _folders(spark)
    with pytest.raises(KeyError), scratch_tables(spark):
        cut_lineage(spark.range(5))
        raise KeyError("a step failed")
    assert _folders(spark) == before
    cut_lineage(spark.range(5))
    assert len(_folders(spark) - before) == 1

"""Approximate per-key summaries against exact answers on the test tables."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd

from tessera.plans import tables


def _readings(root):
    df = pd.read_parquet(os.path.join(root, "measurements.parquet"))
    return df.drop_duplicates()


def test_quantiles_within_rank_error(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    got = tables.approx_quantiles_per_key(spark, root).toPandas().set_index("key")
    df = _readings(root)
    df = df[df["value"].notna() & ~np.isnan(df["value"].astype(float))]
    for key, g in df.groupby("key"):
        vals = np.sort(g["value"].to_numpy())
        n = len(vals)
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            rank = np.searchsorted(vals, got.loc[key, col], side="right")
            assert abs(rank - q * n) <= max(1.0, n / 10_000) + 1


def test_distinct_keys_per_day_close_to_exact(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    got = {r["day"]: r["keys"] for r in tables.approx_distinct_keys_per_day(spark, root).collect()}
    df = pd.read_parquet(os.path.join(root, "measurements.parquet"))
    df["day"] = df["recorded_at"].dt.tz_convert("UTC").dt.date
    exact = df.groupby("day")["key"].nunique()
    assert len(got) == len(exact.index) + int(df["day"].isna().any())
    for day, n in exact.items():
        assert abs(got[day] - n) <= max(2, 0.03 * n)


def test_heavy_keys_are_exact(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    got = {r["key"]: r["share"] for r in tables.approx_heavy_keys(spark, root).collect()}
    df = _readings(root)
    shares = df.groupby("key", dropna=False).size() / len(df)
    want = {k: v for k, v in shares.items() if v >= 0.01}
    assert set(got) == set(want)

"""Outliers, gaps and medians against plain Python on readings made up for the tests."""

from __future__ import annotations

import math
import statistics
from datetime import datetime, timedelta, timezone

import numpy as np

from tessera.operators import measurements as R

SCHEMA = "reading_id bigint, key bigint, value double, recorded_at timestamp"
START = datetime(2026, 1, 1, tzinfo=timezone.utc)


def _readings(spark):
    rng = np.random.default_rng(4)
    rows = []
    for k in range(6):
        time = START
        for _ in range([1, 2, 40, 41, 300, 0][k]):
            time += timedelta(hours=float(rng.exponential(14)))
            value = float(rng.choice([round(rng.normal(), 1), 0.0, 1e9], p=[0.7, 0.28, 0.02]))
            rows.append((len(rows), k, value, time))
    rows += [(len(rows), 1, None, START), (len(rows) + 1, 2, math.nan, START)]
    # Exactly 24 hours is no gap; one microsecond more is one.
    rows += [(9000, 7, 1.0, START), (9001, 7, 1.0, START + timedelta(hours=24)),
             (9002, 7, 2.0, START + timedelta(hours=48, microseconds=1))]
    return rows, spark.createDataFrame(rows + rows[:50], SCHEMA).repartition(5)


def test_outlier_readings(spark):
    rows, df = _readings(spark)
    values = {}
    for _, k, v, _ in rows:
        if v is not None and not math.isnan(v):
            values.setdefault(k, []).append(v)
    middle = {k: statistics.median(v) for k, v in values.items()}
    usual = {k: statistics.median([abs(x - middle[k]) for x in v]) for k, v in values.items()}
    want = {(i, k, v, middle[k]) for i, k, v, _ in rows
            if v is not None and 0.6745 * abs(v - middle[k]) > 3.5 * usual[k]}
    got = [tuple(r) for r in R.outlier_readings(df).collect()]
    assert want and len(got) == len(want) and set(got) == want


def test_reporting_gaps(spark):
    rows, df = _readings(spark)
    times = {}
    for _, k, _, t in rows:
        times.setdefault(k, set()).add(t)
    want = {(k, a, b) for k, ts in times.items() for a, b in zip(sorted(ts), sorted(ts)[1:]) if b - a > timedelta(hours=24)}
    got = {(r["key"], r["gap_start"].astimezone(timezone.utc), r["gap_end"].astimezone(timezone.utc))
           for r in R.reporting_gaps(df).collect()}
    assert got == want and len([g for g in got if g[0] == 7]) == 1

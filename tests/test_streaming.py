"""Streaming jobs fed by Parquet files written here in several deliveries.

Readings and lines are made up for the tests; they include copies of the
same reading delivered in different files, late readings and null values.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from tessera.operators import graph as G
from tessera.streaming import components, landing, measurements

T0 = dt.datetime(2026, 3, 1, 0, 0, tzinfo=dt.timezone.utc)


def _reading(rid, key, value, rec_min, delay_min):
    rec = T0 + dt.timedelta(minutes=rec_min)
    return (rid, key, value, rec, rec + dt.timedelta(minutes=delay_min))


DELIVERIES = [
    [_reading(1, 10, 1.0, 0, 1), _reading(2, 10, 3.0, 10, 1), _reading(3, 20, 5.0, 20, 2)],
    [_reading(2, 10, 3.0, 10, 1), _reading(4, 20, None, 70, 1), _reading(5, 30, 2.0, 75, 0)],
    [_reading(6, 10, 7.0, 5, 300), _reading(7, 10, 9.0, 200, 1), _reading(8, 30, 4.0, 190, 3)],
    [_reading(7, 10, 9.0, 200, 1), _reading(9, 20, 1.0, 400, 1)],
]


def _land(spark, folder, rows):
    spark.createDataFrame(rows, measurements.READING_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _distinct(deliveries):
    seen = {}
    for batch in deliveries:
        for r in batch:
            seen.setdefault(r[0], r)
    return pd.DataFrame(list(seen.values()), columns=["reading_id", "key", "value", "recorded_at", "ingested_at"])


def test_running_mean_counts_each_reading_once_across_restarts(spark, tmp_path):
    source, ck, out = str(tmp_path / "src"), str(tmp_path / "ck"), str(tmp_path / "out")
    for k, batch in enumerate(DELIVERIES):
        _land(spark, source, batch)
        table = measurements.stream_mean_per_key(spark, source, ck, out)
        got = {r["key"]: (r["readings"], r["mean"]) for r in measurements.current_means(spark, table).collect()}
        df = _distinct(DELIVERIES[: k + 1])
        for key, g in df.groupby("key"):
            assert got[key][0] == len(g)
            vals = g["value"].dropna()
            if len(vals):
                assert got[key][1] == pytest.approx(vals.mean())
            else:
                assert got[key][1] is None


def test_hourly_means_close_by_delivery_time_across_restarts(spark, tmp_path):
    # Made up: reading 100 is dated ten years ahead, and must not close the windows of the others.
    deliveries = [[*DELIVERIES[0], _reading(100, 10, 1.0, 5_256_000, -5_255_990)], *DELIVERIES[1:],
                  [_reading(10, 10, 2.0, 900, 0)], [_reading(11, 20, 8.0, 899, 5)]]
    source, ck, out = str(tmp_path / "src"), str(tmp_path / "ck"), str(tmp_path / "out")
    closed = set()
    for k, batch in enumerate(deliveries):
        _land(spark, source, batch)
        tables = measurements.stream_hourly_mean_with_lateness(spark, source, ck, out)
        rows = measurements.final_hourly_means(spark, tables).collect()
        got = {(r["key"], r["window_start"].replace(tzinfo=None)): (r["readings"], r["mean"]) for r in rows}
        df = _distinct(deliveries[:k + 1])
        late = (df["ingested_at"] - df["recorded_at"]) > pd.Timedelta(hours=2)
        assert {r["reading_id"] for r in tables["late"].read(spark).collect()} == set(df[late]["reading_id"])
        on_time = df[~late].copy()
        on_time["hour"] = on_time["recorded_at"].dt.floor("h").dt.tz_localize(None)
        want = {}
        for (key, hour), g in on_time.groupby(["key", "hour"]):
            vals = g["value"].dropna()
            want[(key, hour.to_pydatetime())] = (len(g), pytest.approx(vals.mean()) if len(vals) else None)
        assert len(rows) == len(got) and got == want
        now = {(r["key"], r["window_start"]) for r in tables["windows"].read(spark).collect()}
        assert closed <= now
        closed = now
    assert 3 <= len(closed) < len(want)


def test_hourly_means_leave_the_state_of_ids_out_of_their_plans(spark, tmp_path, monkeypatch):
    lineages, write = [], measurements.BatchTable.write

    def watched(table, df, batch_id):
        lineages.append(df._jdf.queryExecution().toRdd().toDebugString())
        write(table, df, batch_id)

    monkeypatch.setattr(measurements.BatchTable, "write", watched)
    _land(spark, str(tmp_path / "src"), DELIVERIES[0])
    measurements.stream_hourly_mean_with_lateness(spark, str(tmp_path / "src"), str(tmp_path / "ck"), str(tmp_path / "out"))
    assert lineages and not any("StateStore" in lineage for lineage in lineages)


def test_hourly_means_read_a_batch_once_per_table(spark, tmp_path, monkeypatch):
    read, cut = spark.sparkContext.accumulator(0), measurements.cut_lineage

    def counted(df):
        def seen(row):
            read.add(1)
            return row
        return spark.createDataFrame(cut(df).rdd.map(seen), df.schema)

    monkeypatch.setattr(measurements, "cut_lineage", counted)
    _land(spark, str(tmp_path / "src"), DELIVERIES[0])
    measurements.stream_hourly_mean_with_lateness(spark, str(tmp_path / "src"), str(tmp_path / "ck"), str(tmp_path / "out"))
    assert read.value == 3 * len(DELIVERIES[0])


def test_hourly_means_with_missing_and_older_delivery_times(spark, tmp_path):
    # Made up: one delivery has no times at all, and the last one is older than the one before.
    deliveries = [[_reading(1, 10, 1.0, 0, 1), _reading(2, 10, 3.0, 300, 1)], [(3, 10, 5.0, None, None), (4, None, None, T0, None)],
                  [_reading(5, 10, 7.0, 290, 1)]]
    source, ck, out = str(tmp_path / "src"), str(tmp_path / "ck"), str(tmp_path / "out")
    for batch in deliveries:
        _land(spark, source, batch)
        tables = measurements.stream_hourly_mean_with_lateness(spark, source, ck, out)
    rows = measurements.final_hourly_means(spark, tables).collect()
    assert sorted((r.key, r.window_start.hour, r.readings, r.mean) for r in rows) == [(10, 0, 1, 1.0), (10, 4, 1, 7.0), (10, 5, 1, 3.0)]
    assert tables["late"].read(spark).count() == 0


@pytest.mark.parametrize("job", ["stream_mean_per_key", "stream_reporting_sessions"])
def test_delivered_ids_are_kept_in_files_not_in_executor_memory(spark, tmp_path, monkeypatch, job):
    lineages, write = [], measurements.BatchTable.write

    def watched(table, df, batch_id):
        lineages.append(df._jdf.queryExecution().toRdd().toDebugString())
        write(table, df, batch_id)

    monkeypatch.setattr(measurements.BatchTable, "write", watched)
    for batch in DELIVERIES[:2]:
        _land(spark, str(tmp_path / "src"), batch)
    getattr(measurements, job)(spark, str(tmp_path / "src"), str(tmp_path / "ck"), str(tmp_path / "out"))
    assert lineages and not any("StateStore" in lineage for lineage in lineages)
    assert sorted(r.reading_id for r in spark.read.parquet(str(tmp_path / "ck" / "delivered")).collect()) == [1, 2, 2, 3, 4, 5]


def test_sessions_join_late_readings_across_restarts(spark, tmp_path):
    day = 24 * 60
    deliveries = [[_reading(1, 1, 1.0, 0, 1), _reading(2, 1, None, day, 1), _reading(3, 1, 1.0, 4 * day, 1), _reading(4, 2, 1.0, 7, 1)],
                  [_reading(3, 1, 1.0, 4 * day, 1), _reading(5, 1, 1.0, 2 * day + 1, 1), _reading(6, 2, 1.0, 9 * day, 1)],
                  [_reading(7, 1, 1.0, 3 * day + 1, 9999), _reading(8, 1, 1.0, 2 * day, 9999), _reading(1, 1, 1.0, 0, 1)]]
    source, ck, out = str(tmp_path / "src"), str(tmp_path / "ck"), str(tmp_path / "out")
    minutes = lambda t: int((t.replace(tzinfo=dt.timezone.utc) - T0).total_seconds() // 60)
    want = [[(1, 0, day, 2), (1, 4 * day, 4 * day, 1), (2, 7, 7, 1)],
            [(1, 0, day, 2), (1, 2 * day + 1, 2 * day + 1, 1), (1, 4 * day, 4 * day, 1), (2, 7, 7, 1), (2, 9 * day, 9 * day, 1)],
            [(1, 0, 4 * day, 6), (2, 7, 7, 1), (2, 9 * day, 9 * day, 1)]]
    for batch, expected in zip(deliveries, want):
        _land(spark, source, batch)
        table = measurements.stream_reporting_sessions(spark, source, ck, out)
        got = sorted((r.key, minutes(r.session_start), minutes(r.session_end), r.readings)
                     for r in measurements.current_sessions(spark, table).collect())
        assert got == expected


def test_loaded_lines_survive_restarts(spark, tmp_path):
    # The lines are made up; some break the rules of their file on purpose.
    deliveries = [[(1, "matrix/m/a", 1, "1,17,2.5"), (2, "matrix/m/a", 2, "1,x,2"), (3, "graph/a", 1, "5,6,7")],
                  [(4, "dept/a", 1, "Sales,3"), (5, "meas/a", 1, ""), (6, "meas/a", 2, "4,0.5")], [(7, "graph/b", 1, "8")]]
    source, ck, out = str(tmp_path / "src"), str(tmp_path / "ck"), str(tmp_path / "out")
    for k, batch in enumerate(deliveries):
        spark.createDataFrame(batch, landing.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        tables = landing.stream_load_lines(spark, source, ck, out)
        seen = sorted(r.line_id for r in tables["judged"].read(spark).collect())
        assert seen == [row[0] for rows in deliveries[:k + 1] for row in rows]
    assert sorted(r.line_id for r in tables["quarantine"].read(spark).collect()) == [2, 5]
    typed = {name.removeprefix("typed/"): t.read(spark).drop("batch") for name, t in tables.items() if name.startswith("typed/")}
    assert [(r.i, r.j, r.v) for r in typed["matrix"].collect()] == [(1, 17, 2.5)]
    assert sorted((r.vid, r.adj) for r in typed["graph"].collect()) == [(5, [6, 7]), (8, [])]
    assert typed["emp"].count() == 0 and typed["dept"].count() == typed["meas"].count() == 1


def test_incremental_components_match_a_full_run(spark, tmp_path):
    deliveries = [[(5, [6]), (9, [])], [(3, [5]), (6, [7])], [(1, [9]), (2, [1]), (6, [3])], [(0, [2])]]
    source, ck, out = str(tmp_path / "src"), str(tmp_path / "ck"), str(tmp_path / "out")
    everything = []
    for batch in deliveries:
        everything += batch
        spark.createDataFrame(batch, components.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    labels = components.stream_component_labels(spark, source, ck, out)
    got = {r["label"]: r["size"] for r in components.current_component_sizes(spark, labels).collect()}
    # Labels flow along directed edges from every vertex with a line.
    # 0 -> 2 -> 1 -> 9 gives {0, 1, 2, 9} label 0; 3 -> 5 -> 6 -> 3/7 gives {3, 5, 6, 7} label 3.
    assert got == {0: 4, 3: 4}


def test_component_stream_keeps_only_edges_between_groups(spark, tmp_path):
    source, ck, out = str(tmp_path / "src"), str(tmp_path / "ck"), str(tmp_path / "out")
    left = [{(1, 2), (3, 4)}, {(3, 4)}, {(1, 3)}]
    for lines, edges in zip([[(1, [2]), (3, [4])], [(2, [1])], [(4, [3, 1])]], left):
        spark.createDataFrame(lines, components.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        labels = components.stream_component_labels(spark, source, ck, out)
        kept = components.BatchTable(f"{out}/between", components.EDGE_SCHEMA).latest(spark)
        assert {(min(r), max(r)) for r in kept.collect()} == edges
    assert {r.label: r.size for r in components.current_component_sizes(spark, labels).collect()} == {1: 2, 3: 2}


def test_groups_that_merge_late_pass_their_label_on(spark, tmp_path):
    # 5 -> 8 -> 9 first; then 9 gets a smaller label from 7, and at last 5 turns out to belong with 2.
    deliveries = [[(5, [4, 8]), (8, [9]), (9, [10])], [(7, [9]), (4, [10])], [(3, [9]), (2, [5])], [(5, [2])]]
    source, ck, out = str(tmp_path / "src"), str(tmp_path / "ck"), str(tmp_path / "out")
    everything = []
    for batch in deliveries:
        everything += batch
        spark.createDataFrame(batch, components.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        table = components.stream_component_labels(spark, source, ck, out)
        full = G.connected_components(spark.createDataFrame(everything, components.LINE_SCHEMA))
        assert sorted(map(tuple, table.latest(spark).collect())) == sorted(map(tuple, full.collect()))

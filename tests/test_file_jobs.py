"""File-to-file jobs over comma-separated text written by the tests.

The input lines are made up for the tests and include a byte-order mark,
Windows line ends, blank lines, trailing commas and unparseable fields.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions.numtext import number_text
from tessera.operators import graph as G
from tessera.plans import jobs, recovery, tables
from tessera.session import StageMismatch


def _write(folder, name, lines, newline="\n"):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text(newline.join(lines) + newline, encoding="utf-8")
    return str(folder)


def test_multiply_matrix_files_writes_sorted_keyed_lines(spark, tmp_path):
    m = _write(tmp_path / "m", "part-0.txt",
               ["﻿0,0,1.5", "0,1,2", "1,0,-1", "", "1,1,3,", "2,x,4", "2,0,0.5"], newline="\r\n")
    n = _write(tmp_path / "n", "part-0.txt", ["0,0,2", "0,1,1", "1,1,4", "1,0,-0.5"])
    out = str(tmp_path / "out")
    jobs.multiply_matrix_files(spark, m, n, str(tmp_path / "stage"), out)
    lines = [r["value"] for r in spark.read.text(out).collect()]
    a = np.array([[1.5, 2.0], [-1.0, 3.0], [0.5, 0.0]])
    b = np.array([[2.0, 1.0], [-0.5, 4.0]])
    p = a @ b
    want = [f"{i} {j} \t{float(p[i, j])!r}" for i in range(3) for j in range(2)]
    assert lines == want
    rejected = spark.read.parquet(str(tmp_path / "stage" / "rejected" / "m" / "lines")).collect()
    assert len(rejected) == 2  # the blank line and the "x" field


def test_entries_as_keyed_text_lie_in_key_order(spark, tmp_path):
    # Made-up entries with a repeated place, a null value and odd numbers.
    rows = [(2, 1, 0.5), (-1, 3, 1e10), (2, 0, -0.0), (10, 0, float("nan")), (2, 1, 7.0), (5, 5, None)]
    spark.createDataFrame(rows, "i bigint, j bigint, v double").write.parquet(str(tmp_path / "lhs_entries.parquet"))
    lines = [r["line"] for r in tables.write_entries_keyed_text(spark, str(tmp_path)).collect()]
    assert sorted(lines[2:4]) == ["2 1 \t0.5", "2 1 \t7.0"]
    assert lines[:2] + lines[4:] == ["-1 3 \t1.0E10", "2 0 \t-0.0", "10 0 \tNaN"]


def test_text_is_read_once(spark, tmp_path, monkeypatch):
    src = _write(tmp_path / "meas", "m.txt", ["1,2", "x", "1,3", "", "2,5"])
    reads, original = [], jobs.stage_once

    def staged(df, folder):
        reads.extend([folder] * df._jdf.queryExecution().toString().count("FileScan text"))
        return original(df, folder)

    monkeypatch.setattr(jobs, "stage_once", staged)
    typed = jobs._typed(spark, src, "meas", str(tmp_path / "rejected"))
    assert reads == [f"{tmp_path}/rejected/judged"] and "FileScan text" not in typed._jdf.queryExecution().toString()
    assert sorted((r.key, r.value) for r in typed.collect()) == [(1, 2.0), (1, 3.0), (2, 5.0)]
    bad = spark.read.parquet(f"{tmp_path}/rejected/lines").orderBy("line_no").collect()
    assert [r.line_no for r in bad] == [2, 4]


def test_rerun_refuses_existing_output(spark, tmp_path):
    m = _write(tmp_path / "m", "a.txt", ["0,0,1"])
    out = str(tmp_path / "out")
    jobs.multiply_matrix_files(spark, m, m, str(tmp_path / "stage"), out)
    with pytest.raises(jobs.OutputExists):
        jobs.multiply_matrix_files(spark, m, m, str(tmp_path / "stage"), out)


def test_product_resumes_after_a_stop_before_its_products(spark, tmp_path, monkeypatch):
    m, n = _write(tmp_path / "m", "a.txt", ["0,0,2", "0,x,1"]), _write(tmp_path / "n", "a.txt", ["0,0,3"])
    stage, out = str(tmp_path / "stage"), str(tmp_path / "out")

    def stopped(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(jobs.M, "partial_products", stopped)
        with pytest.raises(KeyboardInterrupt):
            jobs.multiply_matrix_files(spark, m, n, stage, out)
    jobs.multiply_matrix_files(spark, m, n, stage, out)
    assert [r["value"] for r in spark.read.text(out).collect()] == ["0 0 \t6.0"]
    assert [r["line_no"] for r in spark.read.parquet(f"{stage}/rejected/m/lines").collect()] == [2]


def test_stage_of_other_input_is_refused(spark, tmp_path):
    m, n = _write(tmp_path / "m", "a.txt", ["0,0,2"]), _write(tmp_path / "n", "a.txt", ["0,0,3"])
    jobs.multiply_matrix_files(spark, m, m, str(tmp_path / "stage"), str(tmp_path / "out"))
    with pytest.raises(StageMismatch):
        jobs.multiply_matrix_files(spark, m, n, str(tmp_path / "stage"), str(tmp_path / "out2"))
    graph = lambda *lines: spark.createDataFrame(lines, "vid bigint, adj array<bigint>")
    G.propagate_labels(graph((1, [2])), 5, stage_dir=str(tmp_path / "labels"))
    with pytest.raises(StageMismatch):
        G.propagate_labels(graph((1, [3])), 5, stage_dir=str(tmp_path / "labels"))


def test_restarted_group_sizes_equal_an_unbroken_run(spark, tmp_path):
    lines = [(v, [v + 1]) for v in range(1, 300)]
    graph = spark.createDataFrame(lines, "vid bigint, adj array<bigint>")
    got = recovery.resumed_component_sizes(graph, str(tmp_path / "labels")).collect()
    assert all(r["size"] == r["uninterrupted_size"] for r in got)
    assert sum(r["size"] for r in got) == 300


def test_product_as_tuple_lines_keeps_negative_zero(spark, tmp_path):
    m, n = _write(tmp_path / "m", "a.txt", ["0,0,-0.0", "1,0,2"]), _write(tmp_path / "n", "a.txt", ["0,0,3"])
    out = str(tmp_path / "out")
    jobs.multiply_matrix_files_tuples(spark, m, n, out)
    assert sorted(r["value"] for r in spark.read.text(out).collect()) == ["((0,0),-0.0)", "((1,0),6.0)"]


def test_matrix_times_vector_file(spark, tmp_path):
    m, x = _write(tmp_path / "m", "a.txt", ["0,0,1", "0,1,2", "3,1,1"]), _write(tmp_path / "x", "a.txt", ["0,0,5", "1,0,7"])
    jobs.multiply_matrix_vector_files(spark, m, x, str(tmp_path / "stage"), str(tmp_path / "out"))
    assert [r["value"] for r in spark.read.text(str(tmp_path / "out")).collect()] == ["0 0 \t19.0", "3 0 \t7.0"]


def test_group_sizes_files(spark, tmp_path):
    g = _write(tmp_path / "g", "graph.txt", ["1,2,3", "2,3", "3,1", "5,5", "7,8", "8", "9,10,"])
    out = str(tmp_path / "out")
    jobs.group_sizes_files(spark, g, str(tmp_path / "stage"), out)
    lines = [r["value"] for r in spark.read.text(out).collect()]
    # Groups: {1,2,3} -> 1, {5} -> 5, {7,8} -> 7, {9,10} -> 9.
    assert lines == ["1\t3", "5\t1", "7\t2", "9\t2"]


def test_join_departments_files_layouts(spark, tmp_path):
    emp = _write(tmp_path / "emp", "e.txt", ["Ann,1,1 Main St", "Bob,2,x", "Cy,1,y", "Dee,9,z", "Eve,bad,w"])
    dept = _write(tmp_path / "dept", "d.txt", ["Sales,1", "Ops,2", "Ops2,2"])
    for layout, want in [
        ("keyed", {"1\tAnn Sales", "1\tCy Sales", "2\tBob Ops", "2\tBob Ops2"}),
        ("pairs", {"Ann Sales", "Cy Sales", "Bob Ops", "Bob Ops2"}),
        ("double_space", {"Ann  Sales", "Cy  Sales", "Bob  Ops", "Bob  Ops2"}),
    ]:
        out = str(tmp_path / f"out-{layout}")
        jobs.join_departments_files(spark, emp, dept, out, layout=layout)
        assert sorted(r["value"] for r in spark.read.text(out).collect()) == sorted(want)


def test_mean_per_key_files(spark, tmp_path):
    src = _write(tmp_path / "meas", "m.txt", ["1,2", "1,3", "2,0.0001", "3,12345678", "3,12345678", "4,abc"])
    out = str(tmp_path / "out")
    jobs.mean_per_key_files(spark, src, out)
    lines = [r["value"] for r in spark.read.text(out).collect()]
    assert lines == ["1\t2.5", "2\t1.0E-4", "3\t1.2345678E7"]


@pytest.mark.parametrize("value, text", [
    (0.0, "0.0"), (-0.0, "-0.0"), (1.0, "1.0"), (0.001, "0.001"), (0.002, "0.002"), (1e-4, "1.0E-4"),
    (9999999.0, "9999999.0"), (1e7, "1.0E7"), (2e23, "2.0E23"), (0.1 + 0.2, "0.30000000000000004"),
    (float("nan"), "NaN"), (float("inf"), "Infinity"), (float("-inf"), "-Infinity"), (-123.456, "-123.456"),
])
def test_number_text(spark, value, text):
    got = spark.createDataFrame([(value,)], "v double").select(number_text(F.col("v")).alias("t")).collect()
    assert got[0]["t"] == text

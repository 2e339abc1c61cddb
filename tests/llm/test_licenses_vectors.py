"""Licences on a small made-up tree, and vector search against comparing all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.licenses import full_texts, scan_licenses, url_path
from tessera.llm.near_vectors import near_vectors
from tessera.llm.permutation_index import InvertedFiles, nearest_vectors


def test_licences_and_inheritance(spark):
    rows = [(1, "http://h/a/LICENSE.txt", "Apache License\nVersion 2.0 ... Licensed under the Apache License"),
            (2, "http://h/a/b/c?x=1", "nothing"), (3, "http://h/a/b/d#y", "<p>Released under the MIT License.</p>"),
            (4, "http://h/a/e", None), (5, "http://h/z/", ""), (6, None, "Licensed under CC BY-NC 4.0."),
            (6, None, "Licensed under CC BY-NC 4.0."), (7, "http://g/q", "a licence to write about unrelated things entirely"),
            (None, "http://h/a/b/x/y", "text")]
    df = spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, license string")
    got = scan_licenses(df, url_path(F.col("url")), F.col("html"), id_col="page_id").collect()
    assert sorted(((r.page_id or 0, r.license, r.found) for r in got), key=str) == sorted([
        (1, "Apache-2.0", "notice"), (2, "MIT", "inherited"), (3, "MIT", "notice"), (4, "Apache-2.0", "inherited"),
        (5, None, None), (6, "CC-BY-NC-4.0", "notice"), (6, "CC-BY-NC-4.0", "notice"), (7, None, None),
        (0, "MIT", "inherited")], key=str)
    assert scan_licenses(df.limit(0), F.col("url"), F.col("html"), id_col="page_id").count() == 0


def test_full_licence_texts_and_wrapped_headers(spark):
    texts = {name: text for name, (text,) in full_texts().items()}
    rows = [(f"{name}/LICENSE", "Copyright (c) 2020 Some Body\n\n" + text, name) for name, text in texts.items()]
    rows += [(f"{name}/src/a.c", "int x;", name) for name in texts]
    gnu = ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {}General "
           "Public License as published by\n# the Free Software Foundation, either version {} of the License, or\n")
    mpl = ("/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL "
           "was not distributed with this\n * file, You can obtain one at https://mozilla.org/MPL/2.0/. */")
    rows += [("x/1.py", gnu.format("", 2), "GPL-2.0"), ("x/2.py", gnu.format("", 3), "GPL-3.0"),
             ("x/3.py", gnu.format("Lesser ", 3), "LGPL-3.0"), ("x/4.js", mpl, "MPL-2.0"), ("x/5.rs", texts["MIT"], "MIT"),
             ("y/COPYING", texts["BSD-3-Clause"][:900], "BSD-3-Clause"), ("z/LICENSE", "All rights reserved.", None)]
    df = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "id int, path string, text string, wanted string")
    got = {r.path: r.license for r in scan_licenses(df, F.col("path"), F.col("text"), id_col="id").collect()}
    assert got == {path: wanted for path, _, wanted in rows}


def test_a_long_line_with_many_different_words(spark):
    words = " ".join(f"w{k}" for k in range(60_000))
    rows = [(1, "a/x", f"{words} license {words}"), (2, "a/y", "Released under the MIT License"), (3, "b/LICENSE", words + " license")]
    df = spark.createDataFrame(rows, "id int, path string, text string")
    got = {r.id: (r.license, r.found) for r in scan_licenses(df, F.col("path"), F.col("text"), id_col="id").collect()}
    assert got == {1: ("MIT", "inherited"), 2: ("MIT", "notice"), 3: (None, None)}


ODD = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] + [1.0] * 15), (9004, [None] + [1.0] * 15),
       (9005, [float("inf")] * 16), (9020, [1.0, 2.0]), (None, [1.0] * 16)]


@pytest.fixture
def small_batches(spark):
    """Shards and their queries reach a task in many parts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 30)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.usefixtures("small_batches")
@pytest.mark.parametrize("shard_rows", [300, 10_000])
def test_nearest_vectors(spark, shard_rows):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(900, 16)).round(1)
    x[500:520] = x[20]  # ties
    df = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)] + ODD, "vec_id bigint, embedding array<double>")
    got = nearest_vectors(df, F.col("vec_id") % 20 == 0, 20, shard_rows=shard_rows).collect()
    found = {}
    for r in got:
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert sorted(found) == list(range(0, 900, 20)) and all(sorted(f) == list(range(1, 21)) for f in found.values())
    hits = 0
    for q, f in found.items():
        score = (x * x[q]).sum(1)
        best = sorted((k for k in range(900) if k != q), key=lambda k: (-score[k], k))[:20]
        hits += len(set(best) & {v for v, _ in f.values()})
        assert all(s == pytest.approx(score[v], abs=1e-12) for v, s in f.values())
    assert hits >= 0.93 * 20 * len(found)
    assert nearest_vectors(df.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_share_to_rank_again_suits_late_queries():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(2000, 16))
    x[:200] = x[0] + rng.normal(size=(200, 16)) * 0.01  # the first ids are easy: all in one tight group
    x[:200] *= 10
    files, ids = InvertedFiles(x, x[200:232] / np.linalg.norm(x[200:232], axis=1, keepdims=True), 8), np.arange(2000)
    asked = np.r_[0:60, 1000:1400]
    share = files.share_needed(x[asked], ids[asked], ids, 20, 0.97)
    found, truth = (files.search(x[asked], ids[asked], ids, 20, s) for s in (share, 1.0))
    assert np.mean([len(set(a) & set(b)) / 20 for (a, _), (b, _) in zip(found, truth)]) >= 0.95


def all_pairs(order, x, label):
    """What comparing all pairs gives: ``{id: (links, component, kept)}``."""
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    same = np.array([[a is not None and a == b for b in label] for a in label])
    linked = (u @ u.T >= 0.93) & same
    np.fill_diagonal(linked, True)
    smallest = order.copy()
    while True:
        new = np.array([smallest[row].min() for row in linked])
        if (new == smallest).all():
            break
        smallest = new
    links = linked.sum(1) - 1
    return {int(k): (links[n], smallest[n], smallest[n] == k) for n, k in enumerate(order)}


@pytest.mark.parametrize("shard_rows", [250, 10_000])
def test_groups_of_copies_that_link_only_to_each_other(spark, shard_rows):
    rng = np.random.default_rng(8)
    parts = []
    for copies in range(33, 61, 3):
        center = rng.normal(size=64)
        center /= np.linalg.norm(center)
        parts.append(np.tile(center, (copies, 1)))
        for cosine in (0.935, 0.945, 0.96):
            aside = rng.normal(size=64)
            aside -= aside @ center * center
            parts.append([cosine * center + (1 - cosine ** 2) ** 0.5 * aside / np.linalg.norm(aside)])
    x = np.concatenate(parts)
    order = rng.permutation(len(x))
    df = spark.createDataFrame([(int(k), v.tolist(), 1) for k, v in zip(order, x)], "vec_id bigint, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(df, shard_rows=shard_rows).collect()}
    assert got == all_pairs(order, x, [1] * len(x))


@pytest.mark.usefixtures("small_batches")
@pytest.mark.parametrize("shard_rows", [200, 10_000])
def test_near_vectors_equal_all_pairs(spark, shard_rows):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(1200, 16))
    for a, b, noise in ((0, 300, 0.03), (300, 340, 0.12), (340, 360, 0.0)):  # groups of near copies and of copies
        x[a:b] = x[a] + rng.normal(size=(b - a, 16)) * noise
    x *= rng.uniform(0.5, 2, (1200, 1))
    order = rng.permutation(1200)
    label = [None if k % 97 == 0 else int(k % 19 == 0) for k in range(1200)]
    rows = [(int(order[k]), v.tolist(), label[k]) for k, v in enumerate(x)]
    df = spark.createDataFrame(rows + [(*r, 1) for r in ODD], "vec_id bigint, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(df, shard_rows=shard_rows).collect()}

    want = all_pairs(order, x, label)
    want |= {r[0]: (0, r[0], True) for r in ODD}
    assert got == want
    assert near_vectors(df.limit(0)).count() == 0

"""Benchmark passages, term search and integer k-means against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import term_search
from tessera.llm.centroids import cluster_vectors
from tessera.llm.contamination import find_benchmark_passages
from tessera.llm.ranking import drawn_rows
from tessera.llm.term_search import search_terms


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def made_up_texts(seed, n, most):
    """Texts of few different words, so that passages of every length repeat; some are odd."""
    rng = random.Random(seed)
    vocabulary = ["a", "B", "ab", "Éa", "x9", "日本", "longerword", " z"]
    sep = [" ", "  ", ", ", "\n", "-", "\x00"]
    texts = ["".join(rng.choice(vocabulary) + rng.choice(sep) for _ in range(rng.randrange(most))) for _ in range(n)]
    return texts + [None, "", "...", texts[0], texts[0]]


@pytest.fixture(scope="module")
def corpus(spark):
    texts = made_up_texts(1, 60, 60)
    texts.append(" ".join(texts[:40]) * 30)  # much longer than the others
    items = made_up_texts(2, 25, 25) + ["longerword", "B ab", texts[3], texts[-1][500:900]]
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], "doc_id bigint, text string, item_id string, row int")
    bench = spark.createDataFrame([(k, t, 0) for k, t in enumerate(items)], "item_id bigint, text string, doc_id int")
    return texts, items, docs, bench


@pytest.mark.parametrize("span", [10, 3])
def test_benchmark_passages_equal_a_plain_search(corpus, span):
    texts, items, docs, bench = corpus
    passages = []
    for k, item in enumerate(map(words_of, items)):
        size = min(span, len(item))
        passages += [(str(k), tuple(item[s:s + size])) for s in range(len(item) - size + 1) if size]
    want = {}
    for k, text in enumerate(texts):
        words, hit, found = words_of(text), set(), set()
        seen = {}
        for size in {len(p) for _, p in passages}:
            for s in range(len(words) - size + 1):
                seen.setdefault(tuple(words[s:s + size]), []).append(s)
        for item, p in passages:
            for s in seen.get(p, []):
                found.add(item)
                hit.update(range(s, s + len(p)))
        want[k] = (len(words), len(hit), sorted(found))
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in find_benchmark_passages(docs, bench, span).collect()}
    assert got == want and any(n for _, n, _ in want.values())


def test_benchmark_passages_of_empty_tables(corpus):
    _, _, docs, bench = corpus
    assert find_benchmark_passages(docs.limit(0), bench).count() == 0
    clean = find_benchmark_passages(docs, bench.limit(0)).collect()
    assert len(clean) == docs.count() and all(r.n_hit == 0 and r["items"] == [] for r in clean)


@pytest.mark.parametrize("block_items", [2_000, 10])
def test_term_search_equals_a_plain_one(corpus, monkeypatch, block_items):
    texts, items, docs, bench = corpus
    monkeypatch.setattr(term_search, "BLOCK_ITEMS", block_items)
    pattern = re.compile(term_search.TERM)
    terms = [pattern.findall(lower(t)) for t in texts]
    n, total = sum(map(bool, terms)), sum(map(len, terms))
    want = []
    for item, text in enumerate(items):
        scores = []
        for doc, own in enumerate(terms):
            m = 100 - 50 + (50 * len(own) * n) // total
            score = 0
            for t in set(pattern.findall(lower(text))) & set(own):
                df = sum(t in other for other in terms)
                score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * ((10**9 * own.count(t)) // (1000 * own.count(t) + 20 * m))
            if score > 0:
                scores.append((-score, doc))
        want += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:7], 1)]
    assert sorted(tuple(r) for r in search_terms(docs, bench, 7).collect()) == want and want
    assert search_terms(docs.limit(0), bench).count() == search_terms(docs, bench.limit(0)).count() == 0


def plain_clusters(rows, k, rounds, dims, scale):
    kept = {i: [math.floor(scale * float(x)) for x in v] for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) and abs(x) < 1e5 for x in v)}
    centers = [kept[i] for i in sorted(kept, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:k]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centers))
    for _ in range(rounds):
        near = {i: nearest(v)[1] for i, v in kept.items()}
        for n in range(len(centers)):
            members = [kept[i] for i in kept if near[i] == n]
            if members:
                centers[n] = [sum(column) // len(members) for column in zip(*members)]
    final = {i: nearest(v) for i, v in kept.items()}
    sums = [sum(d for d, m in final.values() if m == n) for n in range(len(centers))]
    return {i: (n, d, sums[n], sum(sums), centers[n]) for i, (d, n) in final.items()}


def test_clusters_equal_plain_k_means(spark):
    rng = np.random.default_rng(5)
    x = (rng.normal(size=(300, 8)) + rng.integers(0, 5, (300, 1)) * 3).round(2)
    x[100:150] = x[100]  # copies, so some clusters start equal and one of them stays empty
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    rows += [(900, None), (901, []), (902, [1.0] * 7), (903, [None] + [1.0] * 7), (904, [float("nan")] * 8),
             (905, [float("inf")] * 8), (906, [1e300] * 8), (907, [0.0] * 8)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id bigint, embedding array<double>, cluster int")
    for clusters in (40, 5):
        got = {r.vec_id: tuple(r)[1:] for r in cluster_vectors(df, clusters, 4, dims=8).collect()}
        assert got == plain_clusters(rows, clusters, 4, 8, 256)
    assert len(cluster_vectors(df.where(F.col("vec_id") < 3), 40, 2, dims=8).collect()) == 3
    assert cluster_vectors(df.limit(0), dims=8).count() == 0


def test_drawn_rows_have_the_smallest_hashes(spark):
    rows = spark.range(20_000).select("id", F.when(F.col("id") % 50 == 0, "rare").otherwise("hot").alias("label"))
    got = {(r.label, r.id) for r in drawn_rows(rows, "label", 700, "id").collect()}
    hashed = rows.withColumn("h", F.xxhash64("id")).orderBy("h", "id").collect()
    want = {(label, i) for label in ("rare", "hot") for i in [r.id for r in hashed if r.label == label][:700]}
    assert got == want and len(got) == 1100

"""Cheapest routes, spanning forests, bridges and core numbers against plain searches."""

from __future__ import annotations

import heapq
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.operators import graph as G
from tessera.operators import weighted as W
from tessera.plans import tables


def made_up_links(seed, vertices=70, links=110):
    """Chains, a hub, loops, copies and zero weights."""
    rng = random.Random(seed)
    rows = [(k, k + 1, rng.randrange(4)) for k in range(20, 45)]
    rows += [(rng.randrange(vertices), rng.randrange(vertices), rng.choice([0, 1, 2, 3, 50, 900])) for _ in range(links)]
    rows += [(k, 1, rng.randrange(5)) for k in range(50, 70, 2)] + [(500, 501, 3), (501, 502, 0), (700, 700, 1)]
    return rows + rows[:10] + [(b, a, w + 1) for a, b, w in rows[:60]]


def frame(spark, rows):
    return spark.createDataFrame(rows, "src bigint, dst bigint, weight bigint")


def dijkstra(rows, hubs):
    back = defaultdict(list)
    for a, b, w in rows:
        back[b].append((a, w))
    known = {v for a, b, _ in rows for v in (a, b)}
    best, queue = {}, [(0, h, h) for h in hubs if h in known]
    while queue:
        d, hub, v = heapq.heappop(queue)
        if v not in best:
            best[v] = (d, hub)
            for u, w in back[v]:
                heapq.heappush(queue, (d + w, hub, u))
    return best


@pytest.mark.parametrize("bucket", [None, 3])
def test_cheapest_routes_equal_dijkstra(spark, bucket):
    rows = made_up_links(1)
    hubs = [1, 2, 30, 700, 9999]
    got = {r.vid: (r.distance, r.hub) for r in W.cheapest_routes(frame(spark, rows), hubs, bucket).collect()}
    assert got == dijkstra(rows, hubs) and 700 in got


def test_cheapest_routes_refuse_negative_weights(spark):
    with pytest.raises(ValueError):
        W.cheapest_routes(frame(spark, [(1, 2, -1)]), [1])
    assert W.cheapest_routes(frame(spark, []), [1]).count() == 0


class Sets(dict):
    def root(self, v):
        self.setdefault(v, v)
        while self[v] != v:
            v = self[v]
        return v


def kruskal(rows):
    sets, out = Sets(), set()
    for w, a, b in sorted((w, min(a, b), max(a, b)) for a, b, w in rows if a != b):
        x, y = sets.root(a), sets.root(b)
        if x != y:
            sets[x] = y
            out.add((a, b, w))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_spanning_forest_equals_kruskal(spark, seed):
    rows = made_up_links(seed)
    forest = W.spanning_forest(frame(spark, rows))
    found = [tuple(r) for r in forest.links.collect()]
    assert len(found) == len(set(found)) and set(found) == kruskal(rows)
    assert W.spanning_forest(frame(spark, [(3, 3, 1)])).links.count() == 0


def parts(pairs):
    sets = Sets()
    for a, b in pairs:
        sets[sets.root(a)] = sets.root(b)
    out = defaultdict(set)
    for v in list(sets):
        out[sets.root(v)].add(v)
    return {v: group for group in out.values() for v in group}


def test_bridges_equal_removing_each_link(spark):
    rows = made_up_links(3, vertices=90, links=45)
    pairs = {(min(a, b), max(a, b)) for a, b, _ in rows if a != b}
    want = set()
    for a, b in pairs:
        rest = parts(pairs - {(a, b)} | {(a, a), (b, b)})
        if b not in rest[a]:
            want.add((a, b, min(len(rest[a]), len(rest[b]))))
    got = [tuple(r) for r in W.bridge_edges(frame(spark, rows)).collect()]
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 10 and len(want) < len(pairs) - 10


def test_bridges_follow_only_stops_to_the_end_of_a_long_walk(spark, monkeypatch):
    sizes, keep = [], W.RoundKeeper.keep

    def watched(keeper, df):
        kept = keep(keeper, df)
        if "left" in df.columns:
            sizes.append(kept.count())
        return kept

    monkeypatch.setattr(W.RoundKeeper, "keep", watched)
    chain = frame(spark, [(k, k + 1, 1) for k in range(300)])
    assert {tuple(r) for r in W.bridge_edges(chain).collect()} == {(k, k + 1, min(k + 1, 300 - k)) for k in range(300)}
    assert sizes[0] == 600 and sizes[-1] < 150


def test_bridges_of_odd_links(spark):
    rows = [(None, 1, 1), (1, None, 1), (3, 3, 1), (4, 5, 1), (5, 4, 1), (4, 5, 1), (6, 7, None), (7, 8, 1), (8, 6, 1), (8, 9, 1)]
    assert sorted(tuple(r) for r in W.bridge_edges(frame(spark, rows)).collect()) == [(4, 5, 1), (8, 9, 1)]
    assert W.bridge_edges(frame(spark, rows[:3])).collect() == []


def test_core_numbers_equal_peeling(spark):
    rows = made_up_links(4, links=240)
    near = defaultdict(set)
    for a, b, _ in rows:
        near[a], near[b]
        if a != b:
            near[a].add(b)
            near[b].add(a)
    want, left, k = {}, {v: set(n) for v, n in near.items()}, 0
    while left:
        low = [v for v, n in left.items() if len(n) <= k]
        k += not low
        for v in low:
            want[v] = k
            for u in left.pop(v):
                left[u].discard(v)
    graph = frame(spark, rows).groupBy(F.col("src").alias("vid")).agg(F.collect_list("dst").alias("adj"))
    assert {r.vid: r.core for r in G.core_numbers(graph).collect()} == want and max(want.values()) >= 4


def test_queries_on_stored_tables(spark, tiny):
    rows = [tuple(r) for r in tables.table(spark, tiny, "weighted_edges").where("weight >= 0").select("src", "dst", "weight").collect()]
    routes = {r.vid: (r.distance, r.hub) for r in tables.weighted_shortest_paths(spark, tiny).collect()}
    assert routes == dijkstra(rows, range(1, 17))
    assert {tuple(r) for r in tables.minimum_spanning_forest(spark, tiny).collect()} == kruskal(rows)

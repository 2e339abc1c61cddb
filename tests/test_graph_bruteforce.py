"""Graph operators against plain-Python versions on small graphs built here.

The graphs include repeated vids, self-loops, listed ids without a line and
isolated vertices.
"""

from __future__ import annotations

import random

import numpy as np
import pytest

from tessera.operators import components
from tessera.operators import graph as G

LINES = [
    (1, [2, 3]), (2, [3]), (3, [1]), (3, [4]),          # cycle with a repeated vid
    (5, [5]),                                             # self-loop only
    (7, [8, 9]), (8, []), (9, [10]), (10, [11]),          # chain into 11, which has no line
    (12, []),                                             # isolated
    (20, [21]), (21, [22]), (22, [23]), (23, [24]), (24, [25]), (25, [26]), (26, [27]),
    (4, [16]), (16, [2]),
]


def _graph(spark, lines=LINES):
    return spark.createDataFrame(lines, "vid bigint, adj array<bigint>")


def _edges(lines=LINES):
    return sorted({(v, d) for v, adj in lines for d in adj})


def _vertices(lines=LINES):
    return sorted({v for v, _ in lines} | {d for _, adj in lines for d in adj})


def _brute_rounds(rounds, lines=LINES):
    """Synchronous minimum-label rounds; vertices without a line start unlabelled."""
    have_line = {v for v, _ in lines}
    label = {v: (v if v in have_line else None) for v in _vertices(lines)}
    trace = []
    for _ in range(rounds):
        nxt = dict(label)
        for s, d in _edges(lines):
            if label[s] is not None and (nxt[d] is None or label[s] < nxt[d]):
                nxt[d] = label[s]
        changed = sum(1 for v in label if nxt[v] != label[v] or label[v] is None)
        trace.append(changed)
        label = nxt
    return label, trace


def _as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_propagate_five_rounds(spark, tmp_path):
    got = _as_dict(G.propagate_labels(_graph(spark), 5, stage_dir=str(tmp_path / "labels")), "vid", "label")
    want, _ = _brute_rounds(5)
    assert got == want


def test_propagation_resumes_from_kept_rounds(spark, tmp_path):
    stage = str(tmp_path / "labels")
    first = _as_dict(G.propagate_labels(_graph(spark), 3, stage_dir=stage), "vid", "label")
    assert first == _brute_rounds(3)[0]
    resumed = _as_dict(G.propagate_labels(_graph(spark), 5, stage_dir=stage), "vid", "label")
    assert resumed == _brute_rounds(5)[0]


def test_connected_components_converge(spark):
    got = _as_dict(G.connected_components(_graph(spark)), "vid", "label")
    want, _ = _brute_rounds(50)
    assert got == want


def test_label_changes_per_round(spark):
    rows = sorted((r["round_no"], r["changed"]) for r in G.label_changes_per_round(_graph(spark)).collect())
    _, trace = _brute_rounds(50)
    stop = trace.index(0) + 1
    assert rows == list(enumerate(trace[:stop], start=1))


def test_hop_distances(spark):
    got = _as_dict(G.hop_distances(_graph(spark), [1, 7, 99]), "vid", "hops")
    adj = {}
    for s, d in _edges():
        adj.setdefault(s, []).append(d)
    want, frontier = {}, [v for v in (1, 7, 99) if v in set(_vertices())]
    for v in frontier:
        want[v] = 0
    while frontier:
        nxt = []
        for s in frontier:
            for d in adj.get(s, []):
                if d not in want:
                    want[d] = want[s] + 1
                    nxt.append(d)
        frontier = nxt
    assert got == want


def test_hop_distances_along_a_chain(spark):
    chain = spark.createDataFrame([(k, [k + 1]) for k in range(18)] + [(30, [0])], "vid bigint, adj array<bigint>")
    assert _as_dict(G.hop_distances(chain, [0]), "vid", "hops") == {k: k for k in range(19)}
    assert G.hop_distances(chain, [99]).count() == 0


def test_pagerank_matches_dense_solution(spark):
    got = _as_dict(G.pagerank(_graph(spark)), "vid", "score")
    vs = _vertices()
    index = {v: k for k, v in enumerate(vs)}
    n = len(vs)
    out = {}
    for s, d in _edges():
        out.setdefault(s, []).append(d)
    t = np.zeros((n, n))
    for s in vs:
        targets = out.get(s)
        if targets:
            for d in targets:
                t[index[d], index[s]] += 1.0 / len(targets)
        else:
            t[:, index[s]] += 1.0 / n
    a = np.eye(n) - 0.85 * t
    want = np.linalg.solve(a, np.full(n, 0.15 / n))
    assert set(got) == set(vs)
    for v in vs:
        assert got[v] == pytest.approx(want[index[v]], rel=1e-6)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-9)


def test_pagerank_is_the_same_with_a_source_too_large_for_one_task(spark, monkeypatch):
    want = _as_dict(G.pagerank(_graph(spark)), "vid", "score")
    monkeypatch.setattr(G, "EDGES_PER_TASK", 0)
    got = _as_dict(G.pagerank(_graph(spark)), "vid", "score")
    assert got == pytest.approx(want, rel=1e-9)
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_triangles_and_paths(spark):
    lines = [(1, [2, 3]), (2, [3, 1]), (3, [4]), (4, [1, 1]), (5, [5])]
    g = _graph(spark, lines)
    edges = _edges(lines)
    und = {(a, b) for a, b in edges if a != b} | {(b, a) for a, b in edges if a != b}
    vs = _vertices(lines)
    tri = {}
    for a in vs:
        for b in vs:
            for c in vs:
                if a < b < c and (a, b) in und and (b, c) in und and (a, c) in und:
                    for x in (a, b, c):
                        tri[x] = tri.get(x, 0) + 1
    assert _as_dict(G.triangle_counts(g), "vid", "triangles") == tri
    two = {}
    for a, b in edges:
        for c, d in edges:
            if b == c:
                two[(a, d)] = two.get((a, d), 0) + 1
    got = {(r["src"], r["dst"]): r["paths"] for r in G.two_hop_path_counts(g).collect()}
    assert got == two


def test_merge_lines(spark):
    schema = "vid bigint, adj array<bigint>"
    stored = spark.createDataFrame([(5, [6]), (7, []), (8, [9, 9]), (20, [20])], schema)
    added = spark.createDataFrame([(6, [8]), (3, [7]), (40, []), (6, [8])], schema)
    updated, groups = G.merge_lines(stored, added)
    assert {tuple(r) for r in groups.collect()} == {(5, 5, 2), (7, 3, 1), (8, 5, 2), (20, 20, 1)}
    assert _as_dict(updated, "vid", "label") == {3: 3, 5: 5, 6: 5, 7: 3, 8: 5, 9: 5, 20: 20, 40: 40}


def _mutual_labels(lines):
    vs, edges = _vertices(lines), _edges(lines)
    reach = {v: {v} for v in vs}
    grew = True
    while grew:
        grew = False
        for a, b in edges:
            if not reach[b] <= reach[a]:
                reach[a] |= reach[b]
                grew = True
    return {v: min(u for u in reach[v] if v in reach[u]) for v in vs}


def test_strongly_connected_components(spark):
    rng = np.random.default_rng(5)
    sparse = [(int(v), [int(x) for x in rng.integers(0, 40, rng.integers(0, 3))]) for v in rng.permutation(40)]
    # A one-way ring with a tail, a two-way chain closed by one-way edges, two rings joined one way, a repeated line.
    shapes = [(109, [104]), (104, [101]), (101, [109, 120]), (120, [121]), (121, []),
              (207, [203]), (203, [207, 201]), (201, [203, 202]), (202, [205]), (205, [207]), (205, [205, 205]),
              (301, [305]), (305, [301, 310]), (310, [302]), (302, [311]), (311, [310, 399])]
    for lines in (sparse, shapes):
        got = _as_dict(G.strongly_connected_components(_graph(spark, lines)), "vid", "label")
        assert got == _mutual_labels(lines)


def test_strongly_connected_components_of_no_lines(spark):
    assert G.strongly_connected_components(_graph(spark, []).where("false")).count() == 0


def _mixed_lines(seed: int) -> list[tuple[int, list[int]]]:
    """Lines of random vertices, most links listed by both ends, some ids without a line."""
    draw = random.Random(seed)
    listed = {v: set() for v in draw.sample(range(60), 50)}
    for _ in range(45):
        a, b = draw.sample(sorted(listed), 2)
        listed[a].add(b)
        if draw.random() < 0.8:
            listed[b].add(a)
    for v in draw.sample(sorted(listed), 8):
        listed[v].add(draw.randrange(70))
    return [(v, sorted(ids)) for v, ids in listed.items()]


def _reached_from(lines) -> dict[int, int]:
    """For every vertex the smallest id with a line that reaches it, by plain search."""
    listed = dict(lines)
    label = {}
    for start in sorted(listed):
        waiting = [start]
        while waiting:
            v = waiting.pop()
            if v not in label:
                label[v] = start
                waiting.extend(listed.get(v, []))
    return label


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_connected_components_with_links_listed_once_and_twice(spark, tmp_path, seed):
    lines = _mixed_lines(seed)
    stage = str(tmp_path / "rounds")
    for _ in range(2):  # the second run goes on from the kept rounds
        assert _as_dict(G.connected_components(_graph(spark, lines), stage_dir=stage), "vid", "label") == _reached_from(lines)


def test_a_long_chain_listed_both_ways_settles_in_one_round(spark, monkeypatch):
    counts = []
    run_rounds = G._run_rounds

    def counted(*args, **kwargs):
        run = run_rounds(*args, **kwargs)
        counts.append(run.rounds)
        return run

    monkeypatch.setattr(G, "_run_rounds", counted)
    chain = [(v, [u for u in (v - 1, v + 1) if 0 <= u < 40]) for v in range(40)]
    assert set(_as_dict(G.connected_components(_graph(spark, chain)), "vid", "label").values()) == {0}
    assert counts == [1]


def test_settled_components_take_no_part_in_later_rounds(spark, monkeypatch):
    kept, keep = [], components.RoundKeeper.keep

    def watched(keeper, df):
        state = keep(keeper, df)
        kept.append(state.count())
        return state

    monkeypatch.setattr(components.RoundKeeper, "keep", watched)
    stars = [(100 * s, 100 * s + k) for s in range(5) for k in range(1, 20)]
    chain = [(k, k + 1) for k in range(1000, 1200)]
    got = components.components_of_edges(spark.createDataFrame(stars + chain, "src bigint, dst bigint"))
    assert _as_dict(got, "vid", "label") == {**{v: v // 100 * 100 for edge in stars for v in edge},
                                             **{v: 1000 for edge in chain for v in edge}}
    assert kept[0] == len(stars) + len(chain) and kept[1] <= len(chain) and kept[-1] == 0
    assert len(kept) < 25


def test_edges_listed_both_ways_are_not_looked_at_again(spark, monkeypatch):
    seen, between = [], G.between_groups
    monkeypatch.setattr(G, "between_groups", lambda edges, groups: seen.append(edges.count()) or between(edges, groups))
    lines = [(1, [2]), (2, [1, 3]), (3, [2, 4]), (4, [4]), (5, [6]), (6, [5, 3])]
    got = G.connected_components(spark.createDataFrame(lines, "vid bigint, adj array<bigint>"))
    assert _as_dict(got, "vid", "label") == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 5}
    assert seen == [2]

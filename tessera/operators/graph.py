"""Graph operators on adjacency tables ``(vid BIGINT, adj ARRAY<BIGINT>)``.

A graph arrives as one line per vertex listing the ids it points to.  Edges
run from a line's ``vid`` to each listed id and are *not* symmetrized;
a vertex may have several lines (their lists add up), and a listed id may
have no line of its own.

The central job is synchronous minimum-label propagation: every vertex with
a line starts with its own id as label; in each round every vertex takes the
smallest label among its own and those sent along its incoming edges.  After
``r`` rounds the label of ``v`` is the smallest id ``u`` that has a line and
reaches ``v`` by a directed path of at most ``r`` edges.

Iteration is driven from the driver, but only a count per round comes back.
Each round touches only the *frontier* -- vertices whose label changed in the
previous round -- because a label that did not change has already been sent.
The edge table is deduplicated and written once and then reused by every
round; labels are cut from their lineage every round, into a
user-given staging folder (resumable) or the session's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.components import components_of_edges
from tessera.operators.joins import fits_broadcast, skew_safe_join
from tessera.session import RoundKeeper, claim_stage, cut_lineage, finished_attempt, stage_once

#: Edges of one vertex that a single task may hold.
EDGES_PER_TASK = 5_000_000

# -- edges, vertices and cleaning -------------------------------------------------


def neighbor_edges(graph: DataFrame) -> DataFrame:
    """One ``(src, dst)`` row per listed neighbor: repeats and self-loops kept."""
    return graph.select(F.col("vid").alias("src"), F.explode("adj").alias("dst"))


def distinct_edges(graph: DataFrame) -> DataFrame:
    """The distinct directed pairs ``(src, dst)``, self-loops included."""
    return neighbor_edges(graph).distinct()


def vertices(graph: DataFrame) -> DataFrame:
    """All vertex ids: every ``vid`` and every listed id, once each."""
    listed = graph.select(F.explode("adj").alias("vid"))
    return graph.select("vid").unionByName(listed).distinct()


def init_labels(graph: DataFrame) -> DataFrame:
    """Every vertex with a line labelled by its own id: ``(vid, label)``."""
    return graph.select("vid").distinct().select("vid", F.col("vid").alias("label"))


def label_candidates(graph: DataFrame) -> DataFrame:
    """Round-one messages: ``(v, v)`` per vertex with a line plus ``(dst, src)`` per edge row."""
    sent = neighbor_edges(graph).select(F.col("dst").alias("vid"), F.col("src").alias("label"))
    return init_labels(graph).unionByName(sent)


def min_label(candidates: DataFrame) -> DataFrame:
    """Each vertex's smallest candidate label (partial minimum before the shuffle)."""
    return candidates.groupBy("vid").agg(F.min("label").alias("label"))


def min_label_round(graph: DataFrame) -> DataFrame:
    """Labels after one synchronous round."""
    return min_label(label_candidates(graph))


def label_sizes(labels: DataFrame) -> DataFrame:
    """Vertices per label: ``(label, size)``."""
    return labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))


def merged_adjacency(graph: DataFrame) -> DataFrame:
    """One line per vertex: the sorted set of ids listed by any of its lines.

    Lists are merged as distinct ``(vid, id)`` pairs first, so a vertex
    listed on many lines never has its raw lists gathered into one row.
    """
    pairs = distinct_edges(graph)
    merged = pairs.groupBy(F.col("src").alias("vid")).agg(F.array_sort(F.collect_list("dst")).alias("adj"))
    empty = graph.select("vid").distinct().join(merged.select("vid"), "vid", "left_anti") \
        .select("vid", F.array().cast("array<bigint>").alias("adj"))
    return merged.unionByName(empty)


def out_degrees(graph: DataFrame) -> DataFrame:
    """Per vid: listed entries (repeats included) and distinct other ids listed."""
    listed = graph.groupBy("vid").agg(F.sum(F.size("adj")).cast("bigint").alias("listed"))
    distinct_other = (distinct_edges(graph).where(F.col("src") != F.col("dst"))
                      .groupBy(F.col("src").alias("vid")).agg(F.count(F.lit(1)).alias("out_degree")))
    return (listed.join(distinct_other, "vid", "left")
            .select("vid", "listed", F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree")))


def in_degrees(graph: DataFrame) -> DataFrame:
    """Per id listed by some other vid: the number of distinct other vids listing it."""
    return (distinct_edges(graph).where(F.col("src") != F.col("dst"))
            .groupBy(F.col("dst").alias("vid")).agg(F.count(F.lit(1)).alias("in_degree")))


def degree_histogram(graph: DataFrame) -> DataFrame:
    """How many vids have each out-degree."""
    return out_degrees(graph).groupBy("out_degree").agg(F.count(F.lit(1)).alias("vertices"))


def dangling_vertices(graph: DataFrame) -> DataFrame:
    """Ids listed somewhere but without a line, with the number of distinct vids listing them."""
    lined = graph.select(F.col("vid").alias("dst")).distinct()
    listed = distinct_edges(graph).join(lined, "dst", "left_anti")
    return listed.groupBy(F.col("dst").alias("vid")).agg(F.count(F.lit(1)).alias("listed_by"))


def duplicate_vertex_lines(graph: DataFrame) -> DataFrame:
    """Vids on several lines: their line count and distinct listed ids over all of them."""
    lines = graph.groupBy("vid").agg(F.count(F.lit(1)).alias("lines")).where(F.col("lines") > 1)
    neighbors = (distinct_edges(graph).groupBy(F.col("src").alias("vid"))
                 .agg(F.count(F.lit(1)).alias("neighbors")))
    return (lines.join(neighbors, "vid", "left")
            .select("vid", "lines", F.coalesce("neighbors", F.lit(0)).cast("bigint").alias("neighbors")))


def symmetrized_edges(graph: DataFrame) -> DataFrame:
    """Undirected edge set as ordered pairs both ways, no self-loops or repeats."""
    e = neighbor_edges(graph).where(F.col("src") != F.col("dst"))
    both = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.distinct()


def graph_profile(graph: DataFrame) -> DataFrame:
    """One data-quality row: lines, vertices, edges, dangling, isolated, split, self-loops, one-way."""
    graph = graph.select("vid", "adj")
    per_vid = graph.groupBy("vid").agg(F.count(F.lit(1)).alias("n"),
                                       F.sum(F.size("adj")).alias("entries"))
    pairs = cut_lineage(distinct_edges(graph))
    lined = per_vid.select("vid")
    listed_ids = pairs.select(F.col("dst").alias("vid")).distinct()
    listed_by_other = pairs.where(F.col("src") != F.col("dst")).select(F.col("dst").alias("vid")).distinct()
    reverse = pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    one_way = pairs.where(F.col("src") != F.col("dst")).join(reverse, ["src", "dst"], "left_anti")
    isolated = (per_vid.where(F.col("entries") == 0).select("vid")
                .join(listed_by_other, "vid", "left_anti"))
    counts = {
        "lines": graph.agg(F.count(F.lit(1))),
        "vertices": lined.unionByName(listed_ids).distinct().agg(F.count(F.lit(1))),
        "edge_entries": per_vid.agg(F.coalesce(F.sum("entries"), F.lit(0)).cast("bigint")),
        "edges": pairs.agg(F.count(F.lit(1))),
        "dangling": listed_ids.join(lined, "vid", "left_anti").agg(F.count(F.lit(1))),
        "isolated": isolated.agg(F.count(F.lit(1))),
        "split_vertices": per_vid.agg(F.count_if(F.col("n") > 1)),
        "self_loops": pairs.where(F.col("src") == F.col("dst")).agg(F.count(F.lit(1))),
        "one_way": one_way.agg(F.count(F.lit(1))),
    }
    row = None
    for name, df in counts.items():
        one = df.toDF(name).withColumn("__k", F.lit(0))
        row = one if row is None else row.join(one, "__k")
    return row.select(*[F.col(c).cast("bigint").alias(c) for c in counts])


# -- propagation ------------------------------------------------------------------


@dataclass
class Propagation:
    """Result of a propagation run: final labels and vertices changed per round."""

    labels: DataFrame
    changed_per_round: list[int]

    @property
    def rounds(self) -> int:
        return len(self.changed_per_round)


def iteration_table(df: DataFrame) -> DataFrame:
    """Materialise a table that every round of an iterative job joins.

    It is written once, in no particular layout: a hub may own a large share
    of the edges, and adaptive execution can split such a key only while it
    shuffles, not in a table that is already laid out by key.
    """
    return cut_lineage(df)


def _prepared_edges(graph: DataFrame) -> DataFrame:
    """Distinct edges without self-loops, materialised once for the rounds."""
    return iteration_table(distinct_edges(graph).where(F.col("src") != F.col("dst")))


def _round(labels: DataFrame, frontier: DataFrame, edges: DataFrame, senders: int | None = None) -> DataFrame:
    """One synchronous round; returns ``(vid, label, changed)`` for every labelled vertex.

    ``senders`` is the number of rows of ``frontier``, where that is known.
    """
    sending = F.broadcast(frontier) if fits_broadcast(frontier, senders) else frontier
    messages = (edges.join(sending.select(F.col("vid").alias("src"), "label"), "src")
                .groupBy(F.col("dst").alias("vid")).agg(F.min("label").alias("offer")))
    merged = labels.join(messages, "vid", "full_outer")
    best = F.least(F.col("label"), F.col("offer"))
    changed = F.col("label").isNull() | (F.col("offer") < F.col("label"))
    return merged.select("vid", best.alias("label"), F.coalesce(changed, F.lit(False)).alias("changed"))


def _jump(step: DataFrame, labels: DataFrame) -> DataFrame:
    """Let every vertex of a round also take what its label's own vertex was labelled before the round.

    Whatever reaches that vertex reaches this one too, so labels settle on the
    same values in far fewer rounds on long chains.
    """
    own = labels.select(F.col("vid").alias("label"), F.col("label").alias("offer")).where("offer < label")
    closer = F.col("offer").isNotNull()
    return (step.join(own, "label", "left")
            .select("vid", F.coalesce("offer", "label").alias("label"), (F.col("changed") | closer).alias("changed")))


def _round_dir(stage_dir: str, r: int) -> str:
    return f"{stage_dir.rstrip('/')}/round={r}"


def _last_staged(spark: SparkSession, stage_dir: str, limit: int | None) -> int:
    """Highest round ``r`` (within ``limit``) whose staged labels finished writing; 0 if none."""
    r = 0
    while (limit is None or r < limit) and finished_attempt(spark, _round_dir(stage_dir, r + 1)):
        r += 1
    return r


def propagate(graph: DataFrame, rounds: int | None = 5, *, stage_dir: str | None = None,
              on_round: Callable[[int, int], None] | None = None) -> Propagation:
    """Synchronous minimum-label rounds along listed edges.

    ``rounds`` fixes the number of rounds (no convergence test); ``None``
    runs until a round changes no label.  With ``stage_dir`` every round's
    labels are written to ``stage_dir/round=<r>`` and a rerun resumes after
    the last completely written round, with the same result; rounds of
    another graph or kind raise :class:`~tessera.session.StageMismatch`.
    """
    graph = graph.select("vid", "adj")
    if stage_dir is not None:
        claim_stage(graph.sparkSession, stage_dir, plain=graph)
    return _run_rounds(init_labels(graph), _prepared_edges(graph), rounds, stage_dir=stage_dir, on_round=on_round)


def _run_rounds(seed: DataFrame, edges: DataFrame, rounds: int | None, *, stage_dir: str | None = None,
                jump: bool = False, on_round: Callable[[int, int], None] | None = None) -> Propagation:
    """Rounds of :func:`propagate` over ``edges`` from the labels in ``seed``.

    ``jump`` also follows labels of labels, which changes how many rounds it
    takes to settle but not the settled labels.
    """
    spark = edges.sparkSession
    start = 0
    changed_counts: list[int] = []
    state = None
    if stage_dir is not None:
        start = _last_staged(spark, stage_dir, rounds)
        for r in range(1, start + 1):
            state = spark.read.parquet(finished_attempt(spark, _round_dir(stage_dir, r)))
            changed_counts.append(state.where("changed").count())
    if state is None:
        state = cut_lineage(seed.withColumn("changed", F.lit(True)))
    keeper = RoundKeeper()
    r = start
    while rounds is None or r < rounds:
        if rounds is None and changed_counts and changed_counts[-1] == 0:
            break
        labels = state.select("vid", "label")
        frontier = state.where("changed").select("vid", "label")
        r += 1
        step = _round(labels, frontier, edges, changed_counts[-1] if changed_counts else None)
        if jump:
            step = _jump(step, labels)
        state = keeper.keep(step) if stage_dir is None else stage_once(step, _round_dir(stage_dir, r))
        n_changed = state.where("changed").count()
        changed_counts.append(n_changed)
        if on_round is not None:
            on_round(r, n_changed)
    return Propagation(state.select("vid", "label"), changed_counts)


# -- vertices that list each other ------------------------------------------------


def linked_pairs(edges: DataFrame) -> DataFrame:
    """``(a, b, forth, back)`` per pair ``a < b`` that edges join: whether ``a`` lists ``b``, and ``b`` lists ``a``."""
    return (edges.where("src <> dst").groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
            .agg(F.bool_or(F.col("src") < F.col("dst")).alias("forth"), F.bool_or(F.col("src") > F.col("dst")).alias("back")))


def one_way_edges(pairs: DataFrame) -> DataFrame:
    """The edges ``(src, dst)`` of :func:`linked_pairs` that are listed in one direction only."""
    return pairs.where("forth <> back").select(
        F.when(F.col("forth"), F.col("a")).otherwise(F.col("b")).alias("src"),
        F.when(F.col("forth"), F.col("b")).otherwise(F.col("a")).alias("dst"))


def between_groups(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """The edges that are left when every group is one vertex, named by its label; repeats are kept."""
    group_of = lambda end: groups.select(F.col("vid").alias(end), F.col("label").alias(f"{end}_group"))
    return (edges.join(group_of("src"), "src", "left").join(group_of("dst"), "dst", "left")
            .select(F.coalesce("src_group", "src").alias("src"), F.coalesce("dst_group", "dst").alias("dst"))
            .where("src <> dst"))


def mutual_groups(graph: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Groups of vertices joined by edges that are listed in both directions, and the distinct edges between groups.

    Groups are ``(vid, label)`` with the smallest id as label.  All vertices of a
    group reach each other, so whatever reaches one reaches all.  Groups are found
    in few rounds however long their chains are.  An edge listed in both directions
    lies within a group, so only the others are looked at again.
    """
    pairs = iteration_table(linked_pairs(neighbor_edges(graph)))
    groups = cut_lineage(components_of_edges(pairs.where("forth and back"), "a", "b"))
    return groups, iteration_table(between_groups(one_way_edges(pairs), groups).distinct())


def labels_of_members(labels: DataFrame, groups: DataFrame) -> DataFrame:
    """``labels`` of groups and single vertices, with a row for every other member of each group."""
    members = groups.where("vid <> label").select(F.col("vid").alias("member"), F.col("label").alias("vid"))
    return labels.unionByName(members.join(labels, "vid").select(F.col("member").alias("vid"), "label"))


def propagate_labels(graph: DataFrame, rounds: int = 5, stage_dir: str | None = None) -> DataFrame:
    """Each vertex's label after exactly ``rounds`` rounds (no convergence test)."""
    return propagate(graph, rounds, stage_dir=stage_dir).labels


def connected_components(graph: DataFrame, stage_dir: str | None = None) -> DataFrame:
    """Labels after propagation converges: the smallest vid with a line reaching each vertex.

    Vertices that list each other end with the same label, so they are merged
    first.  Labels then travel only along the edges between these groups, which on a
    graph listed in both directions are few.  ``stage_dir`` keeps the rounds as in
    :func:`propagate`.
    """
    graph = graph.select("vid", "adj")
    if stage_dir is not None:
        claim_stage(graph.sparkSession, stage_dir, merged=graph)
    groups, edges = mutual_groups(graph)
    seed = init_labels(graph).join(groups.where("vid <> label").select("vid"), "vid", "left_anti")
    run = _run_rounds(seed, edges, None, stage_dir=stage_dir, jump=True)
    return labels_of_members(run.labels, groups)


def component_sizes(graph: DataFrame, rounds: int | None = 5, stage_dir: str | None = None) -> DataFrame:
    """The graph job: propagate (five rounds by default, ``None`` to converge), count per label."""
    return label_sizes(connected_components(graph, stage_dir) if rounds is None
                       else propagate_labels(graph, rounds, stage_dir))


def label_changes_per_round(graph: DataFrame) -> DataFrame:
    """``(round_no, changed)`` for every round up to and including the first with no change."""
    run = propagate(graph, None)
    rows = [(k + 1, int(c)) for k, c in enumerate(run.changed_per_round)]
    return graph.sparkSession.createDataFrame(rows, "round_no int, changed bigint")


def component_size_histogram(labels: DataFrame) -> DataFrame:
    """How many labels have each size."""
    return label_sizes(labels).groupBy("size").agg(F.count(F.lit(1)).alias("groups"))


def component_edge_counts(graph: DataFrame, labels: DataFrame) -> DataFrame:
    """Per label: vertices carrying it and distinct listed pairs whose vid carries it."""
    sizes = label_sizes(labels).withColumnRenamed("size", "vertices")
    pairs = distinct_edges(graph)
    owned = (pairs.join(labels.select(F.col("vid").alias("src"), "label"), "src")
             .groupBy("label").agg(F.count(F.lit(1)).alias("edges")))
    return (sizes.join(owned, "label", "left")
            .select("label", "vertices", F.coalesce("edges", F.lit(0)).cast("bigint").alias("edges")))


# -- undirected components -----------------------------------------------------------


def undirected_components(graph: DataFrame) -> DataFrame:
    """Components with direction ignored, labelled by their smallest vertex id."""
    linked = components_of_edges(neighbor_edges(graph))
    return (vertices(graph).join(linked, "vid", "left")
            .select("vid", F.coalesce("label", "vid").alias("label")))


def _settled(edges: DataFrame) -> DataFrame:
    """``(vid, label)`` for the vertices on ``edges``: the smallest id that reaches each, its own included."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("vid")).distinct()
    return converge_from(cut_lineage(ends.select("vid", F.col("vid").alias("label"), F.lit(True).alias("changed"))),
                         edges, jump=True)


def _edges_within(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """The edges whose two ends have the same label, with that label."""
    ends = lambda end, label: groups.select(F.col("vid").alias(end), F.col("label").alias(label))
    return (edges.join(ends("src", "label"), "src").join(ends("dst", "other"), "dst")
            .where("label = other").drop("other"))


def strongly_connected_components(graph: DataFrame) -> DataFrame:
    """``(vid, label)`` of every vertex: the smallest id of those it reaches and is reached by.

    Two vertices that list each other belong together, so groups of these are
    contracted first, in few rounds however long their chains are.  On what is
    left, every vertex learns the smallest id that reaches it.  Among the
    vertices that share such an id, those that also reach it are one component.
    The others can only be in one with a neighbor that shares both their
    smallest ids, forwards and backwards; all other edges are dropped, and the
    rest goes through the same steps until no edge remains.
    """
    merged, rest = mutual_groups(graph)

    found = merged.where(F.lit(False))
    while not rest.isEmpty():
        forwards = _settled(rest)
        inside = cut_lineage(_edges_within(rest, forwards))
        backwards = _settled(inside.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        found = found.unionByName(cut_lineage(forwards.join(backwards, ["vid", "label"])))
        rest = cut_lineage(_edges_within(inside.withColumnRenamed("label", "root"), backwards)
                           .where("label <> root").select("src", "dst"))

    # A vertex takes its group's id, and the group that of its component.
    final = found.select(F.col("vid").alias("label"), F.col("label").alias("final"))
    grouped = vertices(graph).join(merged, "vid", "left").select("vid", F.coalesce("label", "vid").alias("label"))
    return (grouped.join(final, "label", "left")
            .select("vid", F.coalesce("final", "label").alias("label")))


def merge_lines(graph: DataFrame, added: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add adjacency lines to a graph, with edge direction ignored.

    Returns the updated ``(vid, label)`` of every vertex, and per stored group
    ``(old_label, new_label, vertices)``: its smallest id, that of the updated
    group which holds it, and how many vertices it had.  Groups with an equal
    ``new_label`` have merged.  Only the links from each vertex to its group's
    smallest id enter the update, not the stored edges.
    """
    stored = cut_lineage(undirected_components(graph))
    links = stored.select(F.col("vid").alias("src"), F.col("label").alias("dst")).unionByName(neighbor_edges(added))
    known = stored.select("vid").unionByName(vertices(added)).distinct()
    updated = cut_lineage(known.join(components_of_edges(links), "vid", "left")
                          .select("vid", F.coalesce("label", "vid").alias("label")))
    groups = stored.groupBy(F.col("label").alias("old_label")).agg(F.count(F.lit(1)).alias("vertices"))
    moved = updated.select(F.col("vid").alias("old_label"), F.col("label").alias("new_label"))
    return updated, groups.join(moved, "old_label").select("old_label", "new_label", "vertices")


# -- reachability and walks ----------------------------------------------------------------


def hop_distances(graph: DataFrame, sources: list[int]) -> DataFrame:
    """Fewest listed edges from any of ``sources`` to every reachable vertex: ``(vid, hops)``.

    Breadth-first search by frontier: each round joins only the newly
    reached vertices with the edges, and writes only ids not seen before.
    """
    spark = graph.sparkSession
    edges = _prepared_edges(graph)
    wanted = spark.createDataFrame([(int(s),) for s in sources], "vid bigint")
    present = vertices(graph).join(F.broadcast(wanted), "vid")
    frontier = seen = cut_lineage(present.select("vid", F.lit(0).alias("hops")))
    hops = 0
    while (senders := frontier.count()) > 0:
        hops += 1
        sending = F.broadcast(frontier) if fits_broadcast(frontier, senders) else frontier
        reached = (edges.join(sending.select(F.col("vid").alias("src")), "src")
                   .select(F.col("dst").alias("vid")).distinct())
        frontier = cut_lineage(reached.join(seen.select("vid"), "vid", "left_anti").select("vid", F.lit(hops).alias("hops")))
        seen = seen.unionByName(frontier)
        if hops % 16 == 0:  # on long chains, keep the number of tables small
            seen = cut_lineage(seen)
    return seen.select("vid", F.col("hops").cast("int"))


def two_hop_path_counts(graph: DataFrame) -> DataFrame:
    """``A^2`` of the 0/1 adjacency matrix: distinct middle vertices per ``(src, dst)``."""
    e = distinct_edges(graph)
    first = e.select("src", F.col("dst").alias("__m"))
    second = e.select(F.col("src").alias("__m2"), F.col("dst"))
    pairs = skew_safe_join(first, second, ["__m"], ["__m2"])
    return pairs.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("paths"))


def three_hop_path_counts(graph: DataFrame) -> DataFrame:
    """``A^3``: directed three-step walks per ``(src, dst)``, from the aggregated ``A^2``."""
    two = cut_lineage(two_hop_path_counts(graph)).select("src", F.col("dst").alias("__m"), F.col("paths").alias("__c"))
    e = distinct_edges(graph).select(F.col("src").alias("__m2"), "dst")
    walks = skew_safe_join(two, e, ["__m"], ["__m2"])
    return walks.groupBy("src", "dst").agg(F.sum("__c").cast("bigint").alias("walks"))


def triangle_counts(graph: DataFrame) -> DataFrame:
    """Triangles per vertex of the undirected simple graph.

    Edges are oriented from the lower to the higher ``(degree, id)`` end, so
    each triangle is found once from its lowest-ranked vertex and no vertex
    expands more than about ``sqrt(edges)`` oriented neighbors.
    """
    sym = symmetrized_edges(graph)
    deg = sym.groupBy("src").agg(F.count(F.lit(1)).alias("d"))
    ranked = (sym.join(deg.select(F.col("src"), F.col("d").alias("ds")), "src")
              .join(deg.select(F.col("src").alias("dst"), F.col("d").alias("dd")), "dst"))
    lower = (F.col("ds") < F.col("dd")) | ((F.col("ds") == F.col("dd")) & (F.col("src") < F.col("dst")))
    oriented = ranked.where(lower).select("src", "dst")
    o1 = oriented.select(F.col("src").alias("a"), F.col("dst").alias("b"))
    o2 = oriented.select(F.col("src").alias("__a2"), F.col("dst").alias("c"))
    wedges = skew_safe_join(o1, o2, ["a"], ["__a2"]).where(F.col("b") < F.col("c")).select("a", "b", "c")
    closing = sym.select(F.col("src").alias("b"), F.col("dst").alias("c"))
    triangles = wedges.join(closing, ["b", "c"])
    members = triangles.select(F.explode(F.array("a", "b", "c")).alias("vid"))
    return members.groupBy("vid").agg(F.count(F.lit(1)).alias("triangles"))


def core_numbers(graph: DataFrame) -> DataFrame:
    """``(vid, core)``: the largest ``k`` such that the vertex lies in a set where all have ``k`` neighbors within it.

    Every vertex starts with its number of neighbors and then takes the
    largest ``k`` for which ``k`` of its neighbors hold at least ``k``, until
    no value changes.  Neighbors are counted per value before they are ranked,
    so a hub has as many rows as its neighbors have different values.  Only
    vertices next to a changed one are looked at again.
    """
    links = iteration_table(symmetrized_edges(graph))
    keeper = RoundKeeper()
    state = keeper.keep(links.groupBy(F.col("src").alias("vid")).agg(F.count(F.lit(1)).cast("int").alias("core"))
                        .withColumn("changed", F.lit(True)))
    while not state.where("changed").isEmpty():
        values = state.select(F.col("vid").alias("dst"), "core")
        touched = links.join(state.where("changed").select(F.col("vid").alias("dst")), "dst").select("src").distinct()
        held = (links.join(touched, "src", "left_semi").join(values, "dst")
                .groupBy("src", "core").agg(F.count(F.lit(1)).alias("n")))
        at_least = F.sum("n").over(Window.partitionBy("src").orderBy(F.desc("core")))
        reached = (held.withColumn("k", F.least(at_least.cast("int"), "core"))
                   .groupBy(F.col("src").alias("vid")).agg(F.max("k").alias("new")))
        lower = F.coalesce(F.col("new") < F.col("core"), F.lit(False))
        state = keeper.keep(state.join(reached, "vid", "left")
                            .select("vid", F.when(lower, F.col("new")).otherwise(F.col("core")).alias("core"), lower.alias("changed")))
    return (vertices(graph).join(state, "vid", "left")
            .select("vid", F.coalesce("core", F.lit(0)).cast("int").alias("core")))


def _extrapolation_weights(products: np.ndarray) -> np.ndarray:
    """Weights with sum one for which the weighted sum of some vectors is shortest.

    ``products`` holds the vectors' inner products.
    """
    length = np.sqrt(np.maximum(np.diag(products), 1e-300))
    scaled = products / np.outer(length, length) + 1e-14 * np.eye(len(length))
    weights = np.linalg.solve(scaled, 1 / length) / length
    return weights / weights.sum()


def _divided_by_source(edges: DataFrame, most: int) -> tuple[DataFrame, Callable[[], object]]:
    """Edges kept on the executors, divided and sorted by ``src``, and a function that lets them go.

    If one source has more than ``EDGES_PER_TASK`` edges (``most`` is the largest
    number), the table stays as it is, so that adaptive execution can split
    that source among tasks.
    """
    if most > EDGES_PER_TASK:
        return edges, lambda: None
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = edges.repartition(parts, "src").sortWithinPartitions("src").persist(StorageLevel.MEMORY_AND_DISK)
    return kept, kept.unpersist


def pagerank(graph: DataFrame, damping: float = 0.85, tolerance: float = 1e-11,
             max_iterations: int = 1000, steps_per_checkpoint: int = 8) -> DataFrame:
    """Stationary PageRank over the distinct listed edges, by power steps and extrapolation.

    Vertices without edges spread their score evenly over all ``n``
    vertices.  Because that spread and the teleport are both uniform, the
    scores are the solution ``y`` of ``y = 1/n + damping * P y`` (``P`` moves
    each vertex's value evenly along its out-edges; dangling vertices send
    nothing) divided by its sum, so no scalar has to come back to the driver
    between steps.

    Vertices without in-edges keep ``y = 1/n``, so what they send is summed
    once; the state holds only the vertices with in-edges, and the edges kept
    for the rounds are those leaving them.  Those edges stay on the executors,
    divided by source.  A step joins them with ``y``, which lies the same way, and
    sums per target, so only scores are shuffled.  A lost executor's share is
    read again from the written table.

    ``steps_per_checkpoint`` steps run as one plan.  Every vertex also keeps
    the values of the earlier steps, which travel along an edge from it to
    itself, as does what it gets from vertices without in-edges.  The next batch starts from the combination of these steps whose
    change per step is smallest (reduced rank extrapolation), which takes about
    a third of the plain steps.  A step shrinks the L1 distance to the solution
    by ``damping``, so the last change bounds what is left; iteration stops
    once that is below ``tolerance`` times the total.  Only sums over all
    vertices come back to the driver.
    """
    spark = graph.sparkSession
    e = cut_lineage(distinct_edges(graph))
    ends = (graph.select("vid", F.lit(0).alias("out"), F.lit(0).alias("in"))
            .unionByName(e.select(F.col("src").alias("vid"), F.lit(1).alias("out"), F.lit(0).alias("in")))
            .unionByName(e.select(F.col("dst").alias("vid"), F.lit(0).alias("out"), F.lit(1).alias("in"))))
    everyone = cut_lineage(ends.groupBy("vid").agg(F.sum("out").alias("out"), (F.sum("in") > 0).alias("stored")))
    n, stored, most = everyone.agg(F.count(F.lit(1)), F.count_if("stored"), F.max("out")).first()
    if n == 0:
        return spark.createDataFrame([], "vid bigint, score double")
    teleport = F.lit(1.0 / n)
    weighted = e.join(everyone.withColumnRenamed("vid", "src"), "src").select(
        "src", "dst", (F.lit(1.0) / F.col("out")).alias("wt"), "stored")
    fixed = weighted.where(~F.col("stored")).groupBy(F.col("dst").alias("vid")).agg((F.sum("wt") * teleport).alias("base"))
    to_itself = everyone.where("stored").join(fixed, "vid", "left").select(
        F.col("vid").alias("src"), F.col("vid").alias("dst"), F.lit(0.0).alias("wt"),
        F.coalesce("base", F.lit(0.0)).alias("base"), F.lit(True).alias("keeps"))
    moving = weighted.where("stored").select("src", "dst", "wt", F.lit(0.0).alias("base"), F.lit(False).alias("keeps"))
    edges, release = _divided_by_source(iteration_table(moving.unionByName(to_itself)), most)

    def step(state: DataFrame, k: int) -> DataFrame:
        """Add ``y<k+1>`` to a state ``(vid, y0, ..., yk)``."""
        earlier = [f"y{i}" for i in range(k + 1)]
        moved = edges.join(state.hint("merge"), F.col("src") == F.col("vid")).select(
            "dst", (F.col(f"y{k}") * F.col("wt") + F.col("base")).alias("share"),
            *[F.when(F.col("keeps"), F.col(c)).alias(c) for c in earlier])
        return moved.groupBy(F.col("dst").alias("vid")).agg(
            *[F.max(c).alias(c) for c in earlier], (teleport + F.lit(damping) * F.sum("share")).alias(f"y{k + 1}"))

    y = everyone.where("stored").select("vid", teleport.alias("y0"))
    keeper = RoundKeeper()
    done = 0
    try:
        while done < max_iterations:
            batch = min(steps_per_checkpoint, max_iterations - done)
            for k in range(batch):
                y = step(y, k)
            state = keeper.keep(y)
            done += batch
            change = [F.col(f"y{k + 1}") - F.col(f"y{k}") for k in range(batch)]
            pairs = [(a, b) for a in range(batch) for b in range(a + 1)]
            left, held, *sums = state.agg(F.sum(F.abs(change[-1])), F.sum(f"y{batch}"),
                                          *[F.sum(change[a] * change[b]) for a, b in pairs]).first()
            total = (held or 0.0) + (n - stored) / n
            if (left or 0.0) * damping / (1 - damping) <= tolerance * total:
                break
            products = np.zeros((batch, batch))
            for (a, b), value in zip(pairs, sums):
                products[a, b] = products[b, a] = value
            weights = _extrapolation_weights(products)
            y = state.select("vid", sum(F.lit(float(w)) * F.col(f"y{k + 1}") for k, w in enumerate(weights)).alias("y0"))
        else:
            raise RuntimeError(f"the scores have not settled after {max_iterations} steps")
    finally:
        release()
    scores = everyone.select("vid").join(state.select("vid", F.col(f"y{batch}").alias("y")), "vid", "left")
    return scores.select("vid", (F.coalesce("y", teleport) / F.lit(total)).alias("score"))


def converge_from(state: DataFrame, edges: DataFrame, *, jump: bool = False) -> DataFrame:
    """Run rounds from a ``(vid, label, changed)`` state until no label changes.

    Used to update labels incrementally: only the vertices marked
    ``changed`` send their labels in the first round.  ``jump`` also follows
    labels of labels, for which every label must have a row of its own.
    """
    keeper = RoundKeeper()
    while True:
        frontier = state.where("changed").select("vid", "label")
        senders = frontier.count()
        if senders == 0:
            break
        labels = state.select("vid", "label")
        step = _round(labels, frontier, edges, senders)
        state = keeper.keep(_jump(step, labels) if jump else step)
    return state.select("vid", "label")

"""Connected components of an edge table, by contraction.

In every round each vertex moves to the smallest id among itself and its
neighbors, and edges whose ends have met are dropped.  The vertices that are left get
new ids in a random order, so that their number shrinks by a steady factor even on
long chains.  The number of rounds therefore grows with the logarithm of a
component's size, and settled components take no part in later rounds.  At the end
every vertex follows its moves, beginning with the last and shortest table of them.

No neighborhood is ever gathered into one row: a round is a partial minimum
per vertex and joins back to the pairs, which adaptive execution splits when
one vertex holds many of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import RoundKeeper, cut_lineage


def _oriented(pairs: DataFrame) -> DataFrame:
    """Distinct ``(a, b)`` with ``a > b``; loops and pairs with a null dropped."""
    return (pairs.where(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _moves(state: DataFrame) -> DataFrame:
    """``(vid, to)``: the new id of the vertex that each one moves to.

    The hash gives different 64-bit ids different values.
    """
    both = state.select(F.col("a").alias("vid"), F.col("b").alias("next")).unionByName(
        state.select(F.col("b").alias("vid"), F.col("a").alias("next")))
    return (both.groupBy("vid").agg(F.min("next").alias("next"))
            .select("vid", F.xxhash64(F.least("vid", "next")).alias("to")))


def _moved(state: DataFrame, moves: DataFrame) -> DataFrame:
    end = lambda name: moves.select(F.col("vid").alias(name), F.col("to").alias(f"{name}_to"))
    return _oriented(state.join(end("a"), "a").join(end("b"), "b").select(F.col("a_to").alias("a"), F.col("b_to").alias("b")))


def components_of_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(vid, label)`` for every vertex on an edge to another vertex.

    ``label`` is the smallest vertex id of the component; edge direction,
    repeats, self-loops and pairs with a null are ignored.  A vertex without
    an edge to another vertex has no row: it is its own component.  Ids are
    64-bit integers.  Runs until no edge is left.
    """
    keeper = RoundKeeper()
    state = keeper.keep(_oriented(edges.select(F.col(src).cast("bigint").alias("a"), F.col(dst).cast("bigint").alias("b"))))
    rounds = [cut_lineage(_moves(state))]
    while not (state := keeper.keep(_moved(state, rounds[-1]))).isEmpty():
        rounds.append(cut_lineage(_moves(state)))
    ends = rounds.pop()
    while rounds:
        later = ends.select(F.col("vid").alias("to"), F.col("to").alias("end"))
        ends = rounds.pop().join(later, "to", "left").select("vid", F.coalesce("end", "to").alias("to"))
    ends = cut_lineage(ends)
    return ends.join(ends.groupBy("to").agg(F.min("vid").alias("label")), "to").select("vid", "label")

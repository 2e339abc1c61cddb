"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Every document keeps the smallest values of one hash function over its
shingles (a bottom-k sketch).

1. Documents with equal shingle sets count as one from here on.
2. A document is dropped from the search if too few of its retained values
   occur in any other document for a link to be possible.
3. Inverted lists of the smallest retained values give candidate pairs.  First
   every document meets only the head of each of its lists, so a list gives as
   many pairs as it has documents.
4. The union of two sketches estimates the similarity.  Each document's best
   pair is checked on the full sets, and the linked documents are joined to
   components.
5. Lists that still hold several components may hide links between those.
   The shingles of their documents are put in order from rare to common.  Two
   linked documents must share one of the first of these, and its place in
   both bounds their intersection.  Only pairs of different components that
   pass this bound are formed, estimated and checked.  A group of thousands of
   copies is one component by then, and a document that is merely close to it
   has too many rare shingles to meet it.

Confirmed links are exact.  A link at the threshold of 0.75 is missed only if
two large documents share none of the smallest 12 values of their union, or
fewer than half of the smallest 64: less than one such link in 100,000.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import fold_case, hash_runs, mix, text_slices, window_hashes, word_runs
from tessera.operators.components import components_of_edges
from tessera.session import cut_lineage

RETAINED = 64
LISTED = 12
SLACK = 0.25


def _shingle_sets(piece, size: int) -> Iterator[np.ndarray]:
    """Per text of a slice: its distinct shingles as sorted 63-bit hashes."""
    data = fold_case(piece.data)
    starts, ends, first = word_runs(data, piece.offsets)
    words = hash_runs(data, starts, ends)
    shingles = window_hashes(words, size)
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= size:
            own = np.sort(shingles[a:b - size + 1] >> np.uint64(1))
            yield own[np.concatenate([[True], own[1:] != own[:-1]])]
        elif b > a:  # too short for a shingle: the whole text is one, unlike any longer shingle
            yield window_hashes(words[a:b], int(b - a), seed=int(b - a)) >> np.uint64(1)
        else:
            yield shingles[:0]


def _sketches(size: int, retained: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch.column(1)):
                sets = list(_shingle_sets(piece, size))
                # Two sums over all members tell sets apart (128 bits), whatever their order.
                keys = [[int(f(s).sum(dtype=np.uint64).view(np.int64)) if len(s) else 0 for s in sets]
                        for f in (mix, lambda s: mix(s + np.uint64(1)))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(piece.first, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(keys[0], pa.int64()), pa.array(keys[1], pa.int64()),
                     pa.array([s[:retained].view(np.int64) for s in sets], pa.list_(pa.int64()))],
                    ["id", "n", "k1", "k2", "sketch"])
    return run


def _full_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch.column(1)):
                sets = [s.tobytes() for s in _shingle_sets(piece, size)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(piece.first, len(sets)),
                                                  pa.array(sets, pa.binary())], ["id", "shingles"])
    return run


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row ``(v, id)`` per shingle of each set."""
    for batch in batches:
        for first in range(0, batch.num_rows, 256):
            sets = [np.frombuffer(x.as_buffer(), np.int64) for x in batch.column(1).slice(first, 256)]
            ids = np.repeat(np.asarray(batch.column(0).slice(first, 256)), [len(s) for s in sets])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(sets)), pa.array(ids)], ["v", "id"])


def _alone(values: DataFrame) -> DataFrame:
    """``(id, alone)``: how many values of each id no other id has; ids without such values are missing."""
    single = values.groupBy("v").agg(F.count(F.lit(1)).alias("c"), F.min("id").alias("id")).where("c = 1")
    return single.groupBy("id").agg(F.count(F.lit(1)).alias("alone"))


def _pairs_across(docs: DataFrame, full: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``(a, b)`` of ``(id, n, label)`` rows with different labels that may be linked.

    None that is linked is left out.  A document's shingles are ordered by the
    number of documents that have them.  If the first one it shares with
    another is at place ``i`` of ``n``, their intersection has at most
    ``n - i`` members.
    """
    shingles = lambda ids: full.join(ids.select("id"), "id", "left_semi").mapInArrow(_members, "v bigint, id bigint")
    docs = cut_lineage(docs.join(_alone(shingles(docs)), "id", "left").withColumn("alone", F.coalesce("alone", F.lit(0)))
                       .where(F.col("n") - F.col("alone") >= threshold * F.col("n")))
    members = shingles(docs)
    shared = members.groupBy("v").agg(F.count(F.lit(1)).alias("c")).where("c > 1")
    ordered = (members.join(shared, "v").groupBy("id")
               .agg(F.array_sort(F.collect_list(F.struct("c", "v"))).alias("s")).join(docs, "id"))
    first = F.greatest(F.lit(0), F.floor((1 - threshold) * F.col("n")) + 1 - F.col("alone")).cast("int")
    place = ordered.select("id", "n", "label", "alone", F.posexplode(F.slice("s", F.lit(1), first)).alias("k", "s"))
    place = place.select("s.v", "id", "n", "label", (F.col("n") - F.col("alone") - F.col("k")).alias("most"))
    other = place.select("v", F.col("id").alias("b"), F.col("n").alias("m"), F.col("label").alias("other"),
                         F.col("most").alias("most_b"))
    possible = F.least("most", "most_b") * (1 + threshold) >= threshold * (F.col("n") + F.col("m"))
    return (place.join(other, "v").where((F.col("label") < F.col("other")) & possible)
            .select(F.col("id").alias("a"), "b").distinct())


def _confirm(percent: int):
    """Keep the pairs with ``100 * |intersection| >= percent * |union|``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([x, y]))
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * common >= percent * (len(both) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep))
    return run


def _estimated(pairs: DataFrame, sketches: DataFrame, least: float, retained: int) -> DataFrame:
    """Pairs ``(a, b)`` whose similarity, estimated from the union of both sketches, is at least ``least``."""
    side = lambda id_, s: sketches.select(F.col("id").alias(id_), F.col("sketch").alias(s))
    union = F.slice(F.array_sort(F.array_union("s", "t")), 1, retained)
    both = pairs.join(side("a", "s"), "a").join(side("b", "t"), "b").withColumn("u", union)
    overlap = F.size(F.array_intersect(F.array_intersect("s", "t"), "u"))
    return both.select("a", "b", (overlap / F.size("u")).alias("estimate")).where(F.col("estimate") >= least)


def near_duplicates(docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5, *, id_col: str = "doc_id",
                    text_col: str = "text", retained: int = RETAINED, listed: int = LISTED) -> DataFrame:
    """``(id_col, n_shingles, component_id, kept)``, one row per row of ``docs``.

    Words are split at ASCII white space and A-Z lower-cased.  Documents are
    linked if the distinct shingles they share are at least ``threshold`` of
    those in either.  ``component_id`` is the smallest id reachable by links;
    ``kept`` marks that document.  A text shorter than a shingle is one
    shingle.  Null, empty and blank texts have none and are linked with
    nothing, nor are rows without an id, whose component is null and which are
    kept.  Ids are integers; rows that share an id count as one document.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketched = cut_lineage(rows.mapInArrow(
        _sketches(shingle_words, retained), "id bigint, n bigint, k1 bigint, k2 bigint, sketch array<bigint>"))
    least = threshold - SLACK

    sets = (sketched.where("n > 0 and id is not null").groupBy("k1", "k2")
            .agg(F.min("id").alias("id")))
    one_each = sketched.join(sets.select("id", "k1", "k2"), ["id", "k1", "k2"], "left_semi").select("id", "n", "sketch")
    values = one_each.select("id", F.explode("sketch").alias("v"))
    searched = cut_lineage(one_each.join(_alone(values), "id", "left").where(
        F.coalesce("alone", F.lit(0)) <= (1 - least) * F.size("sketch")).drop("alone"))

    texts = rows.join(searched.select("id"), "id", "left_semi")
    full = cut_lineage(texts.mapInArrow(_full_sets(shingle_words), "id bigint, shingles binary"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        side = lambda id_, s: full.select(F.col("id").alias(id_), F.col("shingles").alias(s))
        both = pairs.select("a", "b").join(side("a", "x"), "a").join(side("b", "y"), "b").select("a", "b", "x", "y")
        return cut_lineage(both.mapInArrow(_confirm(round(100 * threshold)), "a bigint, b bigint"))

    lists = searched.select("id", "n", F.explode(F.slice("sketch", 1, listed)).alias("v"))
    heads = lists.groupBy("v").agg(F.min("id").alias("a"), F.count(F.lit(1)).alias("c")).where("c > 1")
    to_heads = lists.join(heads, "v").where("id <> a").select("a", F.col("id").alias("b")).distinct()
    best = (_estimated(to_heads, searched, least, retained)
            .groupBy("b").agg(F.max_by("a", "estimate").alias("a")).select("a", "b"))
    links = confirmed(best)
    labels = components_of_edges(links, "a", "b")

    joined = lists.join(labels, F.col("id") == F.col("vid"), "left").select(
        "v", "id", "n", F.coalesce("label", "id").alias("label"))
    several = joined.groupBy("v").agg(F.min("label").alias("lo"), F.max("label").alias("hi")).where("lo < hi")
    apart = cut_lineage(joined.join(several.select("v"), "v", "left_semi").select("id", "n", "label").distinct())
    across = _pairs_across(apart, full, threshold)
    links = links.unionByName(confirmed(_estimated(across, searched, least, retained)))
    labels = components_of_edges(links, "a", "b")

    component = (sets.join(labels, F.col("id") == F.col("vid"), "left")
                 .select("k1", "k2", F.coalesce("label", "id").alias("component_id")))
    return (sketched.select("id", "n", "k1", "k2").join(component, ["k1", "k2"], "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
            .withColumn("component_id", F.when(F.col(id_col).isNotNull(), F.col("component_id")))
            .withColumn("kept", F.col("component_id").eqNullSafe(F.col(id_col))))

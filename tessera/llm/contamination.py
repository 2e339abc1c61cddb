"""Benchmark passages in training documents, found by winnowed fingerprints.

A passage is a run of ``span`` words of a benchmark item (the whole item if it
is shorter).  The fingerprint of a passage is the smallest hash of the shorter
word runs inside it, each half as long.  Equal passages have equal
fingerprints, so every shared passage is found, and neighboring passages
mostly share theirs, so few distinct values have to be looked up.

Documents are scanned once.  A bit set of fixed size tells which fingerprints
no item has; the passages of all others are joined with those of the items,
first by fingerprint, and extended to the full passage by a 128-bit hash of
its words.  Overlapping hits are then merged to the words they cover.

Words are runs of digits, letters and non-ASCII characters; A-Z and a-z are
the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.words import TextSlice, fold_case, hash_runs, mix, runs, sliding_min, text_slices, window_hashes
from tessera.operators.joins import skew_safe_join
from tessera.session import cut_lineage

#: Places of the bit set of item fingerprints: 2 MB, however many items there are.
FILTER_BITS = 24

_WORD = np.zeros(256, dtype=bool)
_WORD[48:58] = _WORD[97:123] = _WORD[128:] = True
_PASSAGE = ["length", "print", "a", "b"]


def _hashed_words(piece: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a slice, and for each text the index of its first word."""
    data = fold_case(piece.data)
    starts, ends, first = runs(_WORD[data], piece.offsets)
    return hash_runs(data, starts, ends), first


def _fingerprints(words: np.ndarray, length: int) -> np.ndarray:
    """The fingerprint of the passage of ``length`` words that starts at each word."""
    part = (length + 1) // 2
    return sliding_min(window_hashes(words, part), length - part + 1)


def _passages(words: np.ndarray, starts: np.ndarray, length: int) -> list[np.ndarray]:
    """Two independent hashes of the words of every passage."""
    out = []
    for seed in (1, 2):
        h = np.full(len(starts), seed, np.uint64)
        for k in range(length):
            h = mix(h * np.uint64(2 * seed + 1) ^ words[starts + k])
        out.append(h)
    return out


def _within(first: np.ndarray, text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which passages end in the text they start in."""
    return starts + length <= first[text + 1]


def _item_passages(span: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch.column(1)):
                words, first = _hashed_words(piece)
                counts = np.diff(first)
                for length in np.unique(np.minimum(counts[counts > 0], span)).tolist():
                    prints = _fingerprints(words, length)
                    starts = np.arange(len(prints))
                    text = np.searchsorted(first, starts, side="right") - 1
                    keep = _within(first, text, starts, length) & (np.minimum(counts[text], span) == length)
                    starts, text = starts[keep], text[keep]
                    columns = [prints[starts], *_passages(words, starts, length)]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(text + piece.first)), pa.array(np.full(len(starts), length, np.int32)),
                         *(pa.array(c.view(np.int64)) for c in columns)], ["item", *_PASSAGE])
    return run


def _scanner(lengths: list[int], bits: np.ndarray):
    """Per document its number of words, and the passages whose fingerprint an item may have."""
    def possible(prints: np.ndarray) -> np.ndarray:
        place = prints >> np.uint64(64 - FILTER_BITS)
        return (bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch.column(1)):
                words, first = _hashed_words(piece)
                found = [[np.empty(0, np.int64)] * 6]
                for length in lengths:
                    prints = _fingerprints(words, length)
                    new = np.flatnonzero(np.append(True, prints[1:] != prints[:-1])[:len(prints)])
                    starts = np.flatnonzero(np.repeat(possible(prints[new]), np.diff(np.append(new, len(prints)))))
                    text = np.searchsorted(first, starts, side="right") - 1
                    inside = _within(first, text, starts, length)
                    starts, text = starts[inside], text[inside]
                    hashes = [h.view(np.int64) for h in (prints[starts], *_passages(words, starts, length))]
                    found.append([text, starts - first[text], np.full(len(starts), length), *hashes])
                text, start, length, *hashes = map(np.concatenate, zip(*found))
                order = np.argsort(text, kind="stable")
                fields = [start[order], length[order].astype(np.int32), *(h[order] for h in hashes)]
                hits = pa.StructArray.from_arrays([pa.array(f) for f in fields], ["start", *_PASSAGE])
                offsets = np.searchsorted(text[order], np.arange(piece.last - piece.first + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(piece.first, piece.last - piece.first), pa.array(np.diff(first)),
                     pa.ListArray.from_arrays(pa.array(offsets), hits)], ["id", "n_words", "hits"])
    return run


def _filter_of(known: DataFrame) -> np.ndarray:
    """The bit set of all fingerprints in ``known``."""
    place = F.shiftrightunsigned("print", 64 - FILTER_BITS)
    cells = (known.select(F.shiftright(place, 6).alias("cell"), place.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
             .groupBy("cell").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toPandas())
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bits[cells["cell"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.int64).view(np.uint64)
    return bits


def find_benchmark_passages(docs: DataFrame, items: DataFrame, span: int = 10, *, id_col: str = "doc_id",
                            text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``(id_col, n_words, n_hit, items)``, one row per row of ``docs``.

    ``n_hit`` counts the words inside passages that also stand in an item, and
    ``items`` lists the ids of these items as strings, in ascending order.
    Null and empty texts have no words; an item without words has no passage.
    Items that share an id count as one, and one without an id has its words
    counted but is not listed.  Documents that repeat an id or a text are
    judged each by itself.  Other columns are ignored.
    """
    item_rows = items.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("string").alias("text"))
    known = cut_lineage(item_rows.mapInArrow(
        _item_passages(span), "item string, length int, print bigint, a bigint, b bigint").distinct())
    lengths = sorted(r.length for r in known.select("length").distinct().collect())

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    hit_type = "array<struct<start: bigint, length: int, print: bigint, a: bigint, b: bigint>>"
    scanned = cut_lineage(rows.mapInArrow(_scanner(lengths, _filter_of(known)), f"id {id_type}, n_words bigint, hits {hit_type}")
                          .withColumn("row", F.monotonically_increasing_id()))

    # Passages that stand in the same items share a family, so a long copied text meets each item once.
    hashes = [F.sum(F.xxhash64("item", F.lit(seed)).cast("decimal(38,0)")).alias(f"f{seed}") for seed in (1, 2)]
    family = ["f1", "f2"]
    passages = known.groupBy(*_PASSAGE).agg(*hashes).select(*family, *(F.col(c).alias(f"item_{c}") for c in _PASSAGE))
    passages = cut_lineage(passages)
    one_each = passages.groupBy(*family).agg(F.min(F.struct(*(f"item_{c}" for c in _PASSAGE))).alias("p"))
    members = (one_each.select(*(F.col(c).alias(f"of_{c}") for c in family), *(F.col(f"p.item_{c}").alias(c) for c in _PASSAGE))
               .join(known.where("item is not null"), _PASSAGE).select("of_f1", "of_f2", "item"))

    asked = scanned.where(F.size("hits") > 0).select("row", F.inline("hits"))
    matched = cut_lineage(skew_safe_join(asked, passages, _PASSAGE, [f"item_{c}" for c in _PASSAGE])
                          .select("row", "start", "length", *family))
    end = F.col("start") + F.col("length")
    before = Window.partitionBy("row").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest(F.col("start"), F.coalesce(F.max(end).over(before), F.lit(0)))
    covered = (matched.withColumn("fresh", F.greatest(end - reached, F.lit(0)))
               .groupBy("row").agg(F.sum("fresh").alias("n_hit")))
    listed = (skew_safe_join(matched.select("row", *family).distinct(), cut_lineage(members), family, ["of_f1", "of_f2"])
              .groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items")))
    return (scanned.select("id", "n_words", "row").join(covered.join(listed, "row", "left"), "row", "left")
            .select(F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))

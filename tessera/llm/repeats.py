"""Removal of passages that repeat an earlier passage of the corpus.

A window is a run of ``window_words`` consecutive words of one document.  Each
word covered by a window whose word sequence also starts earlier (in a
document with a smaller id, or earlier in the same document) is removed.

Windows are searched level by level, each level twice as long as the one
before, and only windows repeated at one length are extended to the next:

1. At half the window length, every window is represented by the smallest
   hash among the half-length runs inside it (its *anchor*).  Equal windows
   have equal anchors, so a window whose anchor occurs once in the corpus
   cannot be repeated and is out.  Neighboring windows mostly share their
   anchor, so about a sixth of all word positions are counted.
2. At full length, the surviving windows alone are hashed (96 bits), and the
   first position of each distinct sequence is found with a minimum.

Both counts are aggregated before the shuffle, so a passage that a third of
the corpus repeats arrives as one row per task.  What goes back to the
documents are positions of single anchors and of first windows, never a list
of all places of one passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import hash_runs, rows_of, sliding_min, text_slices, window_hashes, word_runs
from tessera.session import cut_lineage

_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


class _Windows:
    """The windows of one slice: where they start, their text, and their anchors."""

    def __init__(self, piece, window: int) -> None:
        self.half = window // 2
        self.inside = window - self.half + 1
        starts, ends, self.words_from = word_runs(piece.data, piece.offsets)
        self.words = hash_runs(piece.data, starts, ends)
        self.at, self.text = rows_of(self.words_from, window)
        self.halves = window_hashes(self.words, self.half)
        self.anchor = sliding_min(self.halves, self.inside)[self.at]

    def anchor_positions(self) -> np.ndarray:
        """Word positions whose half-length run is the anchor of some window."""
        if not len(self.at):
            return self.at
        chosen = np.zeros(len(self.halves) + self.inside - 1, np.uint64)
        chosen[self.at + self.inside - 1] = self.anchor
        # The largest anchor of all windows around a position equals its own hash only if it is one.
        largest = ~sliding_min(~chosen, self.inside)
        return np.flatnonzero((largest == self.halves) & (largest > 0))

    def survivors(self, single: list[np.ndarray]) -> np.ndarray:
        """Indices of the windows whose anchor is not among the texts' ``single`` positions."""
        if not len(self.at):
            return self.at
        places = np.concatenate([p + self.words_from[k] for k, p in enumerate(single)])
        places = places[places < len(self.halves)]
        alone = np.full(len(self.halves), _NONE)
        alone[places] = self.halves[places]
        return np.flatnonzero(sliding_min(alone, self.inside)[self.at] != self.anchor)


def _positions(column: pa.Array, first: int, last: int) -> list[np.ndarray]:
    """The int lists of some rows as numpy arrays; null counts as empty."""
    part = column.slice(first, last - first)
    return [np.asarray(x.values) if x.is_valid else np.empty(0, np.int32) for x in part]


def _anchors(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch.column(0))
            for piece in text_slices(batch.column(1)):
                w = _Windows(piece, window)
                at = w.anchor_positions()
                text = np.searchsorted(w.words_from, at, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(w.halves[at].view(np.int64)), pa.array(ids[piece.first + text]),
                     pa.array((at - w.words_from[text]).astype(np.int32))], ["h", "id", "pos"])
    return run


def _full_windows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch.column(0))
            for piece in text_slices(batch.column(1)):
                w = _Windows(piece, window)
                alive = w.survivors(_positions(batch.column(2), piece.first, piece.last))
                at, text = w.at[alive], w.text[alive]
                h = window_hashes(w.words, window)[at]
                check = (window_hashes(w.words, window, seed=1)[at] >> np.uint64(32)).astype(np.uint32)
                order = np.lexsort((at, h, text))  # within a text, only the first of equal windows counts
                h, text, at, check = h[order], text[order], at[order], check[order]
                new = np.ones(len(h), bool)
                new[1:] = (h[1:] != h[:-1]) | (text[1:] != text[:-1]) | (check[1:] != check[:-1])
                h, text, at, check = h[new], text[new], at[new], check[new]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(h.view(np.int64)), pa.array(check.view(np.int32)),
                     pa.array(ids[piece.first + text]),
                     pa.array((at - w.words_from[text]).astype(np.int32))], ["h", "c", "id", "pos"])
    return run


def _without_repeats(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch.column(1)):
                w = _Windows(piece, window)
                single = _positions(batch.column(2), piece.first, piece.last)
                first = _positions(batch.column(3), piece.first, piece.last)
                alive = w.survivors(single)
                is_first = np.zeros(len(w.words) + 1, bool)
                for k, p in enumerate(first):
                    is_first[np.minimum(p + w.words_from[k], len(w.words))] = True
                again = w.at[alive][~is_first[w.at[alive]]]
                cover = np.zeros(len(w.words) + window + 1, np.int32)
                cover[again] += 1
                cover[again + window] -= 1
                keep = np.cumsum(cover)[:len(w.words)] == 0
                gone = np.concatenate([[0], np.cumsum(~keep)])
                texts = []
                for k in range(piece.last - piece.first):
                    a, b = w.words_from[k], w.words_from[k + 1]
                    own = piece.data[piece.offsets[k]:piece.offsets[k + 1]].tobytes().split()
                    texts.append(b" ".join(own if gone[a] == gone[b] else compress(own, keep[a:b].tolist())))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(piece.first, piece.last - piece.first),
                     pa.array(np.diff(w.words_from).astype(np.int64)),
                     pa.array(np.diff(gone[w.words_from]).astype(np.int64)),
                     pa.array(texts, pa.binary()).cast(pa.string())], ["id", "n_words", "n_removed", "kept_text"])
    return run


def remove_repeated_passages(docs: DataFrame, window_words: int = 20, *, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """``(id_col, n_words, n_removed, kept_text)``, one row per document.

    ``kept_text`` holds the words that stay, joined by one space.  A null or
    empty text has no words; a text shorter than a window keeps all.  Ids are
    integers.  Rows that share an id and a text count as one document and
    come out alike; a row without an id is neither compared nor changed.
    Other columns are ignored.
    """
    if window_words < 2:
        raise ValueError("a window needs at least two words")
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    named = rows.where("id is not null")
    counted = (named.mapInArrow(_anchors(window_words), "h bigint, id bigint, pos int")
               .groupBy("h").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("id"), F.min("pos").alias("pos")))
    single = cut_lineage(counted.where("n = 1").groupBy("id").agg(F.collect_list("pos").alias("single")))

    texts = named.repartition("id").join(single.hint("shuffle_hash"), "id", "left")
    first = (texts.mapInArrow(_full_windows(window_words), "h bigint, c int, id bigint, pos int")
             .groupBy("h", "c").agg(F.min("id").alias("id"), F.min_by("pos", "id").alias("pos"))
             .groupBy("id").agg(F.collect_list("pos").alias("first")))
    out = "id bigint, n_words bigint, n_removed bigint, kept_text string"
    done = texts.join(first.hint("shuffle_hash"), "id", "left").mapInArrow(_without_repeats(window_words), out)
    nameless = rows.where("id is null").select(
        "id", F.array_remove(F.split("text", "[ \\x09-\\x0D]+"), "").alias("w")).select(
        "id", F.coalesce(F.size("w"), F.lit(0)).cast("bigint"), F.lit(0).cast("bigint"),
        F.coalesce(F.array_join("w", " "), F.lit("")))
    return done.union(nameless).withColumnRenamed("id", id_col)

"""Ranked search for the terms of many items, straight from the texts.

No index of the documents is built.  The terms of all items form one
Aho-Corasick automaton, which every task runs over its texts.  Texts and terms
are guarded by a space on both sides, so only whole terms match.  A first scan
counts in how many documents each term occurs.  A second one counts the
terms of every document again, maps them to the items that hold them, and
keeps the best documents per item and task.

The automaton goes to every task, so items are searched in blocks of bounded
size; each block scans the documents once more.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.ranking import first_rows
from tessera.session import cut_lineage

#: Distinct pairs of item and term, and items, that one automaton takes on average.
BLOCK_TERMS = 500_000
BLOCK_ITEMS = 2_000
SLICE_DOCS = 256

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_GUARDED = bytes(c + 32 if 65 <= c < 91 else c if 48 <= c < 58 or 97 <= c < 123 or c >= 128 else 32 for c in range(256))


@dataclass
class ItemBlock:
    """Terms of some items; term ``t`` stands in the items ``holders[first[t]:first[t + 1]]``."""

    items: np.ndarray
    terms: list[str]
    first: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(cls, pairs: list[tuple[int, str]]) -> ItemBlock:
        items = np.unique([item for item, _ in pairs]).astype(np.int64)
        pairs = sorted((term, item) for item, term in pairs)
        terms, counts = [], []
        for term, _ in pairs:
            if not terms or terms[-1] != term:
                terms.append(term)
                counts.append(0)
            counts[-1] += 1
        return cls(items, terms, np.concatenate([[0], np.cumsum(counts)]), np.searchsorted(items, [i for _, i in pairs]))

    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for number, term in enumerate(self.terms):
            found.add_word(f" {term.encode().decode('latin-1')} ", number)
        found.make_automaton()
        return found


def _count_terms(automaton, text: bytes | None) -> tuple[int, Counter]:
    """Number of all terms of a text, and how often each item term occurs."""
    guarded = b" " + (text or b"").translate(_GUARDED) + b" "
    space = np.frombuffer(guarded, np.uint8) == 32
    # One character per byte: the automaton then works on the bytes of the text.
    found = automaton.iter(guarded.decode("latin-1"))
    return int(np.count_nonzero(space[:-1] > space[1:])), Counter(map(itemgetter(1), found))


def _statistics(block: ItemBlock):
    """One row per task: documents with each term, documents with any term, terms of all documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, total = block.automaton(), np.zeros(len(block.terms) + 2, np.int64)
        for batch in batches:
            for text in batch.column(0):
                length, counts = _count_terms(automaton, text.as_py())
                total[np.fromiter(counts, np.int64, len(counts))] += 1
                total[-2:] += length > 0, length
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.int64()))], ["n"])
    return run


def _best_documents(block: ItemBlock, weights: np.ndarray, n_docs: int, n_terms: int, limit: int):
    """The ``limit`` best documents of a task per item."""
    def scores(automaton, text: bytes) -> np.ndarray:
        length, counts = _count_terms(automaton, text)
        out = np.zeros(len(block.items), np.int64)
        if counts:
            term = np.fromiter(counts.keys(), np.int64, len(counts))
            tf = np.fromiter(counts.values(), np.int64, len(counts))
            spread = 50 + 50 * length * n_docs // n_terms
            worth = weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * spread))
            holders = block.first[term + 1] - block.first[term]
            place = np.arange(holders.sum()) - np.repeat(np.cumsum(holders) - holders - block.first[term], holders)
            np.add.at(out, block.holders[place], np.repeat(worth, holders))
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = block.automaton()
        best = np.zeros((len(block.items), 0), np.int64)
        best_ids = best
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE_DOCS):
                part = batch.slice(first, SLICE_DOCS)
                ids = part.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
                found = np.stack([scores(automaton, text.as_py()) for text in part.column(1)], axis=1)
                found = np.concatenate([best, found], axis=1)
                ids = np.concatenate([best_ids, np.broadcast_to(ids, (len(block.items), len(ids)))], axis=1)
                order = np.lexsort((ids, -found), axis=1)[:, :limit]
                best, best_ids = np.take_along_axis(found, order, 1), np.take_along_axis(ids, order, 1)
        item, place = np.nonzero(best > 0)
        yield pa.RecordBatch.from_arrays([pa.array(block.items[item]), pa.array(best_ids[item, place]),
                                          pa.array(best[item, place])], ["item", "id", "score"])
    return run


def search_terms(docs: DataFrame, items: DataFrame, limit: int = 50, *, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``(item_col, rank, id_col, score)``: the ``limit`` documents that match each item best.

    A term is a run of digits, letters and non-ASCII characters, with A-Z
    lower-cased.  Rare terms and repeated ones weigh more, long documents
    less, in integer arithmetic.  Equal scores are ordered by id.  Only
    documents with a positive score are returned.

    Null and empty texts have no terms: such documents are not counted and
    such items have no result.  Items that share an id are searched as one;
    without an id they are ignored.  A document without an id counts in the
    statistics but is not returned; repeated rows count each.
    """
    spark = docs.sparkSession
    lowered = F.translate(F.col(item_text_col).cast("string"), _UPPER, _LOWER)
    pairs = cut_lineage(items.where(F.col(item_col).isNotNull())
                        .select(F.col(item_col).cast("bigint").alias("item"), F.explode(F.regexp_extract_all(lowered, F.lit(TERM), F.lit(0))).alias("term"))
                        .distinct())
    n_pairs, n_items = pairs.agg(F.count(F.lit(1)), F.count_distinct("item")).first()
    blocks = max(math.ceil(n_pairs / BLOCK_TERMS), math.ceil(n_items / BLOCK_ITEMS))
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))

    found = spark.createDataFrame([], "item bigint, id bigint, score bigint")
    for number in range(blocks):
        in_block = pairs.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == number).collect()
        if not in_block:
            continue
        block = ItemBlock.of([tuple(r) for r in in_block])
        summed = (texts.select("text").mapInArrow(_statistics(block), "n array<bigint>")
                  .select(F.posexplode("n").alias("slot", "n")).groupBy("slot").agg(F.sum("n").alias("n")).collect())
        counted = {r.slot: r.n for r in summed}
        n_docs, n_terms = (counted.get(len(block.terms) + k, 0) for k in (0, 1))
        if not n_terms:
            break
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * counted[t] + 1))) for t in range(len(block.terms))])
        best = texts.where("id is not null").mapInArrow(
            _best_documents(block, weights, n_docs, n_terms, limit), "item bigint, id bigint, score bigint")
        found = found.unionByName(cut_lineage(best))
    ranked = first_rows(found, ["item"], [F.desc("score"), F.asc("id")], limit, F.col("id"))
    return ranked.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")

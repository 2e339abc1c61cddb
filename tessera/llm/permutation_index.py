"""Nearest vectors by inner product, through a permutation index.

A set of pivots is drawn from the data.  Every vector is represented by its
nearest pivots in order, and each pivot's inverted file lists the vectors that
have it, with its place in their order.  A query walks through the files of
its own pivots and adds up how far each pivot has moved (Spearman's footrule).
The vectors with the smallest sums are ranked again by the true measure.

The data is dealt into shards of bounded size, each with its own inverted
files, which are built once; queries visit every shard in batches.  How many
vectors are ranked again is decided for each batch: the share grows until the
nearest vectors of some test queries agree with a full comparison.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.ranking import drawn_rows
from tessera.llm.vectors import matrix, search_shards, usable_vectors

PIVOTS = 64
PREFIX = 24
SHARD_ROWS = 16_384
AUDITED = 48


def _nearest_pivots(x: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    near = x / np.linalg.norm(x, axis=1, keepdims=True) @ pivots.T
    return np.argsort(-near, axis=1, kind="stable")[:, :prefix]


class InvertedFiles:
    """Per pivot, the vectors that have it among their nearest, and its place there."""

    def __init__(self, x: np.ndarray, pivots: np.ndarray, prefix: int) -> None:
        self.x, self.pivots, self.prefix = x, pivots, min(prefix, len(pivots))
        order = _nearest_pivots(x, pivots, self.prefix)
        by_pivot = np.argsort(order.ravel(), kind="stable")
        self.files = np.split(by_pivot, np.searchsorted(order.ravel()[by_pivot], np.arange(1, len(pivots))))

    def footrule(self, order: np.ndarray) -> np.ndarray:
        """Distance of a query's pivot order to that of every vector, up to a constant."""
        total = np.zeros(len(self.x), np.int32)
        for place, pivot in enumerate(order):
            rows, places = np.divmod(self.files[pivot], self.prefix)
            total[rows] += np.abs(places - place) - self.prefix
        return total

    def search(self, q: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int, share: float):
        """Per query the ``k`` best (row, score); ``own`` is the id to leave out, ties go to smaller ids."""
        take = min(len(self.x), max(4 * k, int(share * len(self.x))))
        for v, order, me in zip(q, _nearest_pivots(q, self.pivots, self.prefix), own):
            rows = np.arange(len(self.x)) if take == len(self.x) else np.argpartition(self.footrule(order), take - 1)[:take]
            rough = self.x[rows] @ v
            if len(rows) > 2 * k + 2:  # leave room for ties that rounding tells apart
                rows = rows[rough >= np.partition(rough, -k - 2)[-k - 2] - 1e-9 * np.abs(rough).max()]
            rows = rows[ids[rows] != me]
            score = (self.x[rows] * v).sum(1)
            best = np.lexsort((ids[rows], -score))[:k]
            yield rows[best], score[best]

    def share_needed(self, q: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int, recall: float) -> float:
        """Smallest share of vectors to rank again at which test queries reach ``recall``."""
        audited = np.unique(np.linspace(0, len(q) - 1, AUDITED).astype(int))  # ids may follow time or source
        q, own = q[audited], own[audited]
        truth = [set(r.tolist()) for r, _ in self.search(q, own, ids, k, 1.0)]
        for share in (0.05, 0.1, 0.2, 0.35, 0.5, 0.7):
            found = sum(len(t & set(r.tolist())) for t, (r, _) in zip(truth, self.search(q, own, ids, k, share)))
            if found >= recall * sum(map(len, truth)):
                return share
        return 1.0


def _search_shard(pivots: dict[int, np.ndarray], prefix: int, k: int, recall: float):
    def open_shard(index: pd.DataFrame):
        index = index.sort_values("id")
        ids = index["id"].to_numpy()
        files = InvertedFiles(matrix(index["vector"]), pivots[index["dim"].iloc[0]], prefix)

        def search(queries: pd.DataFrame) -> pd.DataFrame:
            own, q = queries["id"].to_numpy(), matrix(queries["vector"])
            found = list(files.search(q, own, ids, k, files.share_needed(q, own, ids, k, recall)))
            return pd.DataFrame({"query_id": np.repeat(own, [len(r) for r, _ in found]),
                                 "vec_id": ids[np.concatenate([r for r, _ in found])],
                                 "score": np.concatenate([s for _, s in found])})
        return search
    return open_shard


def nearest_vectors(rows: DataFrame, is_query: Column, k: int = 20, *, id_col: str = "vec_id",
                    vector_col: str = "embedding", recall: float = 0.97, pivots: int = PIVOTS, prefix: int = PREFIX,
                    shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query row its ``k`` nearest other rows.

    ``is_query`` is a condition on ``id_col``.  The score is the inner product
    in double precision; ties go to the smaller id.  Vectors that are null,
    zero or hold null or non-finite parts take no part, and only vectors of
    equal length are compared.  Fewer than ``k`` others give fewer rows.
    """
    usable = usable_vectors(rows, id_col, vector_col).dropDuplicates(["id"])
    counts = usable.groupBy("dim").agg(F.count(F.lit(1)).alias("n")).collect()
    out = "query_id bigint, vec_id bigint, score double"
    if not counts:
        return rows.sparkSession.createDataFrame([], out).withColumn("rank", F.lit(0)).select(
            "query_id", "rank", "vec_id", "score")
    drawn = drawn_rows(usable.select("id", "dim"), "dim", pivots, "id")
    sample = usable.join(F.broadcast(drawn.select("id")), "id", "left_semi").collect()
    chosen = {}
    for c in counts:
        p = np.array([r.vector for r in sorted(sample, key=lambda r: r.id) if r.dim == c.dim])
        chosen[c.dim] = p / np.linalg.norm(p, axis=1, keepdims=True)

    shards = -(-max(c.n for c in counts) // shard_rows)
    index = usable.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    asked = (usable.withColumnRenamed("id", id_col).where(is_query).withColumnRenamed(id_col, "id")
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    found = search_shards(index, asked, ["dim", "shard"], shards * len(counts), _search_shard(chosen, prefix, k, recall), out)
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

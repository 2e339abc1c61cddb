"""Embedding rows that can be compared, their matrices, and searches of one shard after another."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str, *others: str) -> DataFrame:
    """``(id, vector, dim, ...)`` without vectors that are null, zero or hold null or non-finite parts."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    vector = F.col(vector_col).cast("array<double>")
    return (rows.select(F.col(id_col).cast("bigint").alias("id"), vector.alias("vector"), *others)
            .where(F.col("id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
            .withColumn("dim", F.size("vector")))


def matrix(column: pd.Series) -> np.ndarray:
    """Equally long vectors as the rows of a matrix."""
    return np.stack(column.to_list()).astype(np.float64) if len(column) else np.empty((0, 0))


def search_shards(index: DataFrame, queries: DataFrame, keys: list[str], shards: int,
                  open_shard: Callable[[pd.DataFrame], Callable[[pd.DataFrame], pd.DataFrame]], schema: str) -> DataFrame:
    """What each query row finds in the shard that its ``keys`` name.

    ``open_shard`` gets the index rows of a shard, once, and returns the
    function that answers a batch of queries.  Rows arrive sorted, so that a
    shard's index comes before its queries, which then stream past it: a task
    holds one shard and one batch, however many queries there are.  Queries of
    a shard without rows find nothing.  The keys are whole numbers.
    """
    marked = index.withColumn("asks", F.lit(False)).unionByName(
        queries.withColumn("asks", F.lit(True)), allowMissingColumns=True)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, parts, search = None, [], None
        for batch in batches:
            for (*key, asks), rows in batch.groupby([*keys, "asks"], sort=False):
                if key != shard:
                    shard, parts, search = key, [], None
                if not asks:
                    parts.append(rows)
                    continue
                if parts:
                    search, parts = open_shard(pd.concat(parts, ignore_index=True)), []
                if search is not None:
                    yield search(rows)

    # Twice as many tasks as shards, so that few tasks get several.
    return marked.repartition(2 * shards, *keys).sortWithinPartitions(*keys, "asks").mapInPandas(run, schema)

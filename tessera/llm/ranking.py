"""The first rows of every group, where a group may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 256
#: Ranges that hashes are counted in: 4,096, by their first twelve bits.
_RANGE_SHIFT = 52


def first_rows(rows: DataFrame, group: list[str], order: list[Column], limit: int, spread_by: Column,
               rank: str = "rank") -> DataFrame:
    """The first ``limit`` rows of every group with their ``rank`` from 1.

    A group is first cut to ``limit`` rows within each of ``BUCKETS`` parts,
    dealt by a hash of ``spread_by``, so no task sees a whole large group.
    """
    parts = rows.withColumn("__part", F.pmod(F.xxhash64(spread_by), F.lit(BUCKETS)))
    for keys in ([*group, "__part"], group):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        parts = parts.withColumn(rank, place).where(F.col(rank) <= limit)
    return parts.drop("__part")


def drawn_rows(rows: DataFrame, group: str, limit: int, id_col: str) -> DataFrame:
    """The ``limit`` rows of every group whose ids have the smallest hashes: a sample that reruns repeat.

    Rows are counted per group and range of hashes first.  Only the ranges that
    hold the smallest ``limit`` hashes are sorted, so no task sees a whole group.
    """
    hashed = rows.withColumn("__hash", F.xxhash64(id_col)).withColumn("__range", F.shiftright("__hash", _RANGE_SHIFT))
    counts = hashed.groupBy(group, "__range").agg(F.count(F.lit(1)).alias("__n"))
    before = F.sum("__n").over(Window.partitionBy(group).orderBy("__range")) - F.col("__n")
    wanted = counts.withColumn("__before", before).where(F.col("__before") < limit).select(group, "__range")
    place = F.row_number().over(Window.partitionBy(group).orderBy("__hash", id_col))
    return (hashed.join(F.broadcast(wanted), [group, "__range"]).withColumn("__place", place)
            .where(F.col("__place") <= limit).select(*rows.columns))

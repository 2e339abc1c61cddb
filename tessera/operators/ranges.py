"""Tables cut into ranges of a sort order, for running values over groups of any size.

A window per key sends all rows of the key to one task.  Here the rows are
range-partitioned first, so a large key covers several slices.  Windows then
run within a key's slice, and what earlier slices of the key add comes from one
row per key and slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage

SLICE = "__slice"


def in_slices(df: DataFrame, *order: str) -> DataFrame:
    """``df`` written in ranges of ``order``, with the number of its range.

    Rows that are equal in ``order`` share a slice, and slices ascend with it.
    The result is stored, since another run could cut the ranges elsewhere.
    """
    return cut_lineage(df.repartitionByRange(*order).withColumn(SLICE, F.spark_partition_id()))


def with_carry(sliced: DataFrame, group: str, within: dict[str, Column], earlier: dict[str, Column] | None = None,
               later: dict[str, Column] | None = None) -> DataFrame:
    """``sliced`` with values that the other slices of each row's group contribute.

    ``within`` names aggregates of a group's slice.  ``earlier`` and ``later``
    name aggregates over those, taken over all slices before or after; they are
    null where there are none.
    """
    per_slice = sliced.groupBy(group, SLICE).agg(*(c.alias(name) for name, c in within.items()))
    by_slice = Window.partitionBy(group)
    before = by_slice.orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    after = by_slice.orderBy(F.desc(SLICE)).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_slice.select(group, SLICE, *(c.over(before).alias(name) for name, c in (earlier or {}).items()),
                               *(c.over(after).alias(name) for name, c in (later or {}).items()))
    return sliced.join(carried, [group, SLICE])

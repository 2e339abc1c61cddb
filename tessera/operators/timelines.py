"""Readings of each key in time order: nearest usable readings, shifts of the usual level, sessions.

The first two work on slices of the time order (:mod:`tessera.operators.ranges`), so a
key with most of the readings is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.measurements import dedup_measurements
from tessera.operators.ranges import SLICE, in_slices, with_carry


def _usable(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value)


def nearest_reading_in_time(readings: DataFrame) -> DataFrame:
    """``(reading_id, key, value, source_id)``: readings without a usable value take the nearest one of their key.

    A value is usable if it is neither null nor NaN; such a reading keeps it and
    is its own source.  Of equally near readings the earlier one counts, then
    the smaller id.  Without any usable reading of the key, value and source
    are null.
    """
    rows = dedup_measurements(readings).select("reading_id", "key", "value", "recorded_at")
    sliced = in_slices(rows, "key", "recorded_at")
    usable = _usable(F.col("value"))
    # Of readings at the same time the smallest id wins; its complement makes it the largest.
    past = F.max(F.when(usable, F.struct("recorded_at", F.bitwise_not("reading_id").alias("id"), "value")))
    future = F.min(F.when(usable, F.struct("recorded_at", F.col("reading_id").alias("id"), "value")))
    carried = with_carry(sliced, "key", {"last": past, "first": future},
                         earlier={"last": F.max("last")}, later={"first": F.min("first")})
    here = Window.partitionBy("key", SLICE)
    so_far = lambda order: here.orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = (carried.withColumn("past", F.coalesce(past.over(so_far(F.asc("recorded_at"))), "last"))
            .withColumn("future", F.coalesce(future.over(so_far(F.desc("recorded_at"))), "first")))
    distance = lambda a, b: F.unix_micros(F.col(a)) - F.unix_micros(F.col(b))
    earlier = F.col("future").isNull() | (distance("recorded_at", "past.recorded_at") <= distance("future.recorded_at", "recorded_at"))
    from_past = F.col("past").isNotNull() & earlier
    return both.select(
        "reading_id", "key",
        F.when(usable, F.col("value")).when(from_past, F.col("past.value")).otherwise(F.col("future.value")).alias("value"),
        F.when(usable, F.col("reading_id")).when(from_past, F.bitwise_not("past.id")).otherwise(F.col("future.id")).alias("source_id"))


def level_shifts(readings: DataFrame) -> DataFrame:
    """``(key, shifted_at, statistic, p_value, mean_before, mean_after)`` of every key with two usable readings.

    The shift is where Pettitt's statistic is largest: the number of pairs
    across a split whose later value is greater, less those whose later value
    is smaller.  A reading moving over the split changes it by the number of
    the key's greater values less that of its smaller ones, so ranks and a running
    sum are enough.  On ties the earliest split counts.  Null and NaN values
    are left out.
    """
    usable = (dedup_measurements(readings).where(_usable(F.col("value")))
              .select("key", "reading_id", "recorded_at", (F.col("value") + 0.0).alias("value")))  # -0.0 becomes 0.0
    sliced = in_slices(usable, "key", "value")
    n = F.count(F.lit(1))
    by_value = with_carry(sliced, "key", {"here": n}, earlier={"below": F.sum("here")}, later={"above": F.sum("here")})
    here = Window.partitionBy("key", SLICE)
    smaller = F.coalesce("below", F.lit(0)) + F.rank().over(here.orderBy("value")) - 1
    greater = F.coalesce("above", F.lit(0)) + F.rank().over(here.orderBy(F.desc("value"))) - 1
    moves = by_value.select("key", "reading_id", "recorded_at", "value", (greater - smaller).alias("move"))

    by_time = with_carry(in_slices(moves, "key", "recorded_at", "reading_id"), "key", {"moved": F.sum("move"), "rows": n},
                         earlier={"moved": F.sum("moved"), "rows": F.sum("rows")})
    before = here.orderBy("recorded_at", "reading_id").rowsBetween(Window.unboundedPreceding, -1)
    u = F.coalesce("moved", F.lit(0)) + F.coalesce(F.sum("move").over(before), F.lit(0))
    place = F.coalesce("rows", F.lit(0)) + n.over(before)
    splits = by_time.select("key", "recorded_at", "reading_id", u.cast("bigint").alias("u"), place.alias("place"))
    best = F.min(F.when(F.col("place") > 0, F.struct((-F.abs("u")).alias("size"), "recorded_at", "reading_id", "u")))
    found = splits.groupBy("key").agg(best.alias("best"), n.alias("n")).where("n > 1")

    later = F.struct("recorded_at", "reading_id") >= F.struct("best.recorded_at", "best.reading_id")
    means = (usable.join(found, "key").groupBy("key")
             .agg(F.avg(F.when(~later, F.col("value"))).alias("mean_before"), F.avg(F.when(later, F.col("value"))).alias("mean_after"),
                  F.first("best").alias("best"), F.first("n").cast("double").alias("n")))
    u, n = F.col("best.u").cast("double"), F.col("n")
    chance = F.least(F.lit(1.0), 2 * F.exp(-6 * u * u / (n * n * n + n * n)))
    return means.select("key", F.col("best.recorded_at").alias("shifted_at"), F.col("best.u").alias("statistic"),
                        chance.alias("p_value"), "mean_before", "mean_after")


def _micros(gap: str) -> Column:
    return F.unix_micros(F.timestamp_micros(F.lit(0)) + F.expr(f"INTERVAL {gap}"))


def reading_blocks(readings: DataFrame, gap: str = "24 hours") -> DataFrame:
    """Distinct readings combined per key and stretch of time as long as ``gap``: parts of sessions.

    Readings in one such stretch are always close enough for one session, so
    a busy key is summed up before its rows meet.
    """
    block = F.floor(F.unix_micros("recorded_at") / _micros(gap))
    return (readings.groupBy("key", block.alias("block"))
            .agg(F.min("recorded_at").alias("session_start"), F.max("recorded_at").alias("session_end"),
                 F.count(F.lit(1)).alias("readings")).drop("block"))


def joined_sessions(parts: DataFrame, gap: str = "24 hours") -> DataFrame:
    """``(key, session_start, session_end, readings)``: parts of a key at most ``gap`` apart, joined."""
    by_start = Window.partitionBy("key").orderBy("session_start", "session_end")
    reached = F.max(F.unix_micros("session_end")).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.unix_micros("session_start") - reached > _micros(gap), F.lit(True))
    return (parts.withColumn("starts", starts.cast("int"))
            .withColumn("number", F.sum("starts").over(by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy("key", "number")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                 F.sum("readings").alias("readings")).drop("number"))


def reporting_sessions(readings: DataFrame, gap: str = "24 hours") -> DataFrame:
    """Longest periods of each key in which neighboring readings are at most ``gap`` apart; copies count once."""
    return joined_sessions(reading_blocks(dedup_measurements(readings), gap), gap)

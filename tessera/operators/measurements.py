"""Keyed readings ``(reading_id, key, value, recorded_at, ingested_at)``.

Readings can be delivered more than once (identical rows), values can be
null, NaN or outliers, and a few keys hold a large share of all rows.  All
per-key results here are hash aggregates with map-side partial states, so a
hot key is combined inside every task before anything is shuffled; the
approximate ones use Spark's fixed-size sketches (HyperLogLog++, frequent items
and the Greenwald-Khanna quantile summary), whose memory does not grow with the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage


def dedup_measurements(readings: DataFrame) -> DataFrame:
    """One row per reading_id (copies are identical, so any one is kept)."""
    return readings.dropDuplicates(["reading_id"])


def _mean(value: str = "value"):
    return F.avg(value)


def mean_per_key_deduped(readings: DataFrame) -> DataFrame:
    """Mean of non-null values per key over distinct readings, with the reading count."""
    return dedup_measurements(readings).groupBy("key").agg(
        _mean().alias("mean"), F.count(F.lit(1)).alias("readings"))


def key_stats(readings: DataFrame) -> DataFrame:
    """Per key over distinct readings: counts, nulls, NaNs, and min / max / mean of the rest."""
    v = F.col("value")
    good = F.when(v.isNotNull() & ~F.isnan(v), v)
    return dedup_measurements(readings).groupBy("key").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(v.isNull()).alias("nulls"),
        F.count_if(F.isnan(v)).alias("nans"),
        F.min(good).alias("lo"), F.max(good).alias("hi"), F.avg(good).alias("mean"))


def utc_hour(time: Column) -> Column:
    """Start of the UTC hour of a timestamp, whatever the session's time zone."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def hourly_mean_per_key(readings: DataFrame) -> DataFrame:
    """Per key and UTC hour of recording time: reading count and mean value."""
    hour = utc_hour(F.col("recorded_at")).alias("window_start")
    return dedup_measurements(readings).groupBy("key", hour).agg(
        F.count(F.lit(1)).alias("readings"), _mean().alias("mean"))


def late_arrivals(readings: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Readings ingested more than ``threshold_seconds`` after recording, with the whole-second delay."""
    micros = F.unix_micros("ingested_at") - F.unix_micros("recorded_at")
    delay = F.floor(micros / F.lit(1_000_000)).cast("bigint")
    late = readings.where(micros > F.lit(threshold_seconds * 1_000_000))  # copies are equal, so filter first
    return (dedup_measurements(late)
            .select("reading_id", "key", delay.alias("delay_seconds")))


def approx_quantiles_per_key(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50, p90 and p99 per key from a bounded-size quantile summary (rank error 1/accuracy)."""
    v = F.col("value")
    good = dedup_measurements(readings).where(v.isNotNull() & ~F.isnan(v))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return good.groupBy("key").agg(q.alias("__q")).select(
        "key", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99"))


def approx_distinct_keys_per_day(readings: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct keys per UTC day of recording time (HyperLogLog++, relative error ``rsd``)."""
    days = F.floor(F.unix_micros("recorded_at") / F.lit(86_400_000_000)).cast("int")
    day = F.date_add(F.lit("1970-01-01").cast("date"), days).alias("day")
    return readings.groupBy(day).agg(F.approx_count_distinct("key", rsd).alias("keys"))


def approx_heavy_keys(readings: DataFrame, share: float = 0.01, tracked: int = 65_536) -> DataFrame:
    """Keys holding at least ``share`` of the distinct readings, with their estimated share.

    A frequent-items sketch of at most ``tracked`` keys counts them in one pass,
    whatever the number of keys.  Its counts are never too low, and too high by
    at most about ``3.5 / tracked`` of all readings, so no heavy key is missed.
    """
    most = math.ceil(2 / share)  # more keys than can have that share
    top = F.expr(f"approx_top_k(key, {most}, {tracked})")
    sketch = dedup_measurements(readings).agg(top.alias("top"), F.count(F.lit(1)).alias("n"))
    return (sketch.select(F.explode("top").alias("t"), "n")
            .select(F.col("t.item").alias("key"), (F.col("t.count") / F.col("n")).alias("share"))
            .where(F.col("share") >= F.lit(share)))


def exact_medians(values: DataFrame, key: str, value: str) -> DataFrame:
    """``(key, median)`` of the non-null values of each key; the mean of the middle two for an even number.

    A key may hold more values than one task can: distinct values are counted,
    sorted by ranges over all tasks and ranked by running counts, so that no key
    is gathered in one place.
    """
    counted = values.where(F.col(value).isNotNull()).groupBy(F.col(key).alias("k"), F.col(value).alias("v")).agg(
        F.count(F.lit(1)).alias("c"))
    ranges = cut_lineage(counted.repartitionByRange("k", "v").withColumn("part", F.spark_partition_id()))
    parts = ranges.groupBy("k", "part").agg(F.sum("c").alias("in_part"))
    by_key = Window.partitionBy("k")
    parts = parts.select("k", "part", F.sum("in_part").over(by_key).alias("n"),
                         (F.sum("in_part").over(by_key.orderBy("part")) - F.col("in_part")).alias("before"))
    upto = F.col("before") + F.sum("c").over(Window.partitionBy("k", "part").orderBy("v"))
    ranked = ranges.join(parts, ["k", "part"]).withColumn("upto", upto)
    holds = lambda rank: (rank > F.col("upto") - F.col("c")) & (rank <= F.col("upto"))
    low, high = holds(F.floor((F.col("n") + 1) / 2)), holds(F.floor(F.col("n") / 2) + 1)
    middle = F.max(F.when(low, F.col("v"))) + F.max(F.when(high, F.col("v")))
    return ranked.where(low | high).groupBy(F.col("k").alias(key)).agg((middle / 2).alias("median"))


def outlier_readings(readings: DataFrame, limit: float = 3.5) -> DataFrame:
    """Distinct readings far from the median of their key: ``(reading_id, key, value, median)``.

    A reading is far if ``0.6745`` times its distance from the median is more
    than ``limit`` times the median distance of the key (the modified z-score).
    Null and NaN values take no part.
    """
    good = F.col("value").isNotNull() & ~F.isnan("value")
    distinct = cut_lineage(dedup_measurements(readings).where(good).select("reading_id", "key", "value"))
    medians = cut_lineage(exact_medians(distinct, "key", "value"))
    distance = F.when(F.col("value") == F.col("median"), 0.0).otherwise(F.abs(F.col("value") - F.col("median")))
    away = distinct.join(medians, "key").withColumn("distance", distance)
    usual = exact_medians(away, "key", "distance").withColumnRenamed("median", "usual")
    return (away.join(usual, "key").where(F.lit(0.6745) * F.col("distance") > F.lit(limit) * F.col("usual"))
            .select("reading_id", "key", "value", "median"))


def reporting_gaps(readings: DataFrame) -> DataFrame:
    """Periods of more than 24 hours in which a key recorded nothing: ``(key, gap_start, gap_end)``.

    Such a gap always spans midnight (UTC), so the first and last time of each
    day on which a key recorded anything are enough to find all of them.
    """
    day = F.floor(F.unix_micros("recorded_at") / F.lit(86_400_000_000))
    days = readings.where(F.col("recorded_at").isNotNull()).groupBy("key", day.alias("day")).agg(
        F.min("recorded_at").alias("first"), F.max("recorded_at").alias("gap_start"))
    following = F.lead("first").over(Window.partitionBy("key").orderBy("day"))
    length = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return (days.withColumn("gap_end", following).where(length > F.lit(86_400_000_000))
            .select("key", "gap_start", "gap_end"))

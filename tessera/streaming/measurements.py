"""Streaming aggregates over keyed readings arriving in delivery order.

* :func:`stream_mean_per_key` -- running mean and reading count per key,
  each ``reading_id`` counted once however far apart its copies arrive.
* :func:`stream_hourly_mean_with_lateness` -- hourly means by recording
  time; readings delivered more than ``lateness`` after recording go to a
  side table instead; each window is appended once no further reading can be
  delivered in time for it.  Only delivery times decide that, so a reading
  dated in the future closes nothing.
* :func:`stream_reporting_sessions` -- periods in which a key reported
  steadily, whatever order its readings arrive in.

The first and the last keep the ids of delivered readings as a table in the
checkpoint folder, which grows by one folder per batch, so they take no
executor memory between batches.

All run as ``availableNow`` micro-batch queries, so a scheduler can start
them repeatedly; a restart resumes from the checkpoint without losing or
counting a reading twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, LongType, StructField, StructType, TimestampType)

from tessera.operators.measurements import utc_hour
from tessera.operators.timelines import joined_sessions, reading_blocks
from tessera.session import cut_lineage, scratch_tables
from tessera.streaming.common import BatchTable, run_available

READING_SCHEMA = StructType([
    StructField("reading_id", LongType()), StructField("key", LongType()),
    StructField("value", DoubleType()), StructField("recorded_at", TimestampType()),
    StructField("ingested_at", TimestampType())])

MEAN_SCHEMA = StructType([StructField("key", LongType()), StructField("readings", LongType()),
                          StructField("mean", DoubleType())])

WINDOW_SCHEMA = StructType([StructField("key", LongType()), StructField("window_start", TimestampType()),
                            StructField("readings", LongType()), StructField("mean", DoubleType())])

_ID_SCHEMA = StructType([StructField("reading_id", LongType())])

_TOTAL_SCHEMA = StructType([StructField("key", LongType()), StructField("readings", LongType()),
                            StructField("valued", LongType()), StructField("total", DoubleType()),
                            StructField("changed", BooleanType())])

SESSION_SCHEMA = StructType([StructField("key", LongType()), StructField("session_start", TimestampType()),
                             StructField("session_end", TimestampType()), StructField("readings", LongType())])


def _source(spark: SparkSession, source: str, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(READING_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source))


def _new_readings(batch: DataFrame, checkpoint: str, batch_id: int) -> DataFrame:
    """The readings of a batch that no earlier batch delivered, once each; notes the batch's ids for later ones."""
    delivered = BatchTable(f"{checkpoint.rstrip('/')}/delivered", _ID_SCHEMA)
    delivered.write(batch, batch_id)
    once = batch.dropDuplicates(["reading_id"])
    earlier = delivered.read(batch.sparkSession, before=batch_id)
    return once.join(earlier.select("reading_id"), "reading_id", "left_anti")


def stream_mean_per_key(spark: SparkSession, source: str, checkpoint: str, output: str,
                        files_per_batch: int = 1) -> BatchTable:
    """Maintain ``(key, readings, mean)`` over the readings landing in ``source``.

    Each micro-batch writes the keys it changed to ``output/batch=<id>``;
    the current result is the newest row per key (:func:`current_means`).
    """
    table = BatchTable(output, MEAN_SCHEMA)
    totals = BatchTable(f"{checkpoint.rstrip('/')}/totals", _TOTAL_SCHEMA)

    def update(df: DataFrame, batch_id: int) -> None:
        sums = _new_readings(df, checkpoint, batch_id).groupBy("key").agg(
            F.count(F.lit(1)).alias("readings"), F.count("value").alias("valued"), F.sum("value").alias("total"),
            F.lit(True).alias("changed"))
        earlier = totals.latest(spark, before=batch_id)
        if earlier is not None:
            sums = sums.unionByName(earlier.withColumn("changed", F.lit(False))).groupBy("key").agg(
                *[F.sum(c).alias(c) for c in ("readings", "valued", "total")], F.bool_or("changed").alias("changed"))
        totals.write(sums, batch_id)
        table.write(totals.latest(spark, before=batch_id + 1).where("changed")
                    .withColumn("mean", F.try_divide("total", "valued")), batch_id)

    run_available(_source(spark, source, files_per_batch).writeStream.option("checkpointLocation", checkpoint)
                  .foreachBatch(update).trigger(availableNow=True).start())
    return table


def current_means(spark: SparkSession, table: BatchTable) -> DataFrame:
    """The newest ``(key, readings, mean)`` of every key in a mean table."""
    rows = table.read(spark)
    latest = rows.groupBy("key").agg(F.max_by(F.struct("readings", "mean"), "batch").alias("r"))
    return latest.select("key", "r.readings", "r.mean")


def stream_hourly_mean_with_lateness(spark: SparkSession, source: str, checkpoint: str, output: str,
                                     lateness: str = "2 hours", files_per_batch: int = 1) -> dict[str, BatchTable]:
    """Hourly means by recording time with a lateness cut, as three tables under ``output``.

    ``windows`` -- closed windows, appended once each;
    ``late``    -- readings delivered more than ``lateness`` after recording;
    ``open``    -- after every batch, the readings of the windows that can still
    change, which :func:`final_hourly_means` completes once the source is drained.

    Files may be out of delivery order by up to ``lateness``.
    """
    base, late_by = output.rstrip("/"), F.expr(f"INTERVAL {lateness}")
    tables = {"windows": BatchTable(f"{base}/windows", WINDOW_SCHEMA),
              "late": BatchTable(f"{base}/late", READING_SCHEMA),
              "open": BatchTable(f"{base}/open", READING_SCHEMA)}
    too_late = F.col("ingested_at") > F.col("recorded_at") + late_by
    last_delivery = utc_hour(F.col("recorded_at")) + F.expr("INTERVAL 1 hour") + late_by
    newest_delivery = F.max(F.unix_micros("ingested_at")).alias("newest")

    def update(df: DataFrame, batch_id: int) -> None:
        # Tasks report on the whole state of ids as long as their plan holds it, so the batch is written first.
        with scratch_tables(spark):
            written = Observation()
            df = cut_lineage(df.observe(written, newest_delivery))
            deliveries = [written.get["newest"]]
            tables["late"].write(df.where(too_late), batch_id)
            waiting = df.where(~too_late)
            held = tables["open"].latest(spark, before=batch_id)
            if held is not None:
                waiting = waiting.unionByName(held)
                deliveries.append(held.agg(newest_delivery).first()["newest"])
            newest = max((d for d in deliveries if d is not None), default=None)
            closed = F.unix_micros(last_delivery + late_by) <= F.lit(newest)
            tables["windows"].write(_hourly_means(waiting.where(closed)), batch_id)
            tables["open"].write(waiting.where(~closed), batch_id)

    # Copies of a reading are identical rows, delivery time included, so the ids
    # already seen can expire by delivery time.
    distinct = (_source(spark, source, files_per_batch).withWatermark("ingested_at", lateness)
                .dropDuplicates(["reading_id", "ingested_at"]))
    run_available(distinct.writeStream.option("checkpointLocation", checkpoint)
                  .foreachBatch(update).trigger(availableNow=True).start())
    return tables


def _hourly_means(readings: DataFrame) -> DataFrame:
    return readings.groupBy("key", utc_hour(F.col("recorded_at")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("value").alias("mean"))


def final_hourly_means(spark: SparkSession, tables: dict[str, BatchTable]) -> DataFrame:
    """Closed windows plus the windows still open once the whole source has arrived."""
    closed = tables["windows"].read(spark).select(*WINDOW_SCHEMA.fieldNames())
    still_open = tables["open"].latest(spark)
    return closed if still_open is None else closed.unionByName(_hourly_means(still_open))


def stream_reporting_sessions(spark: SparkSession, source: str, checkpoint: str, output: str, gap: str = "24 hours",
                              files_per_batch: int = 1) -> BatchTable:
    """Maintain :func:`~tessera.operators.timelines.reporting_sessions` of the readings landing in ``source``.

    Every batch writes all current sessions, a row each, so the newest batch is
    the result (:func:`current_sessions`).  A late reading can lengthen a
    session or join two.
    """
    table = BatchTable(output, SESSION_SCHEMA)

    def update(df: DataFrame, batch_id: int) -> None:
        parts = reading_blocks(_new_readings(df, checkpoint, batch_id), gap)
        earlier = table.latest(spark, before=batch_id)
        table.write(joined_sessions(parts if earlier is None else parts.unionByName(earlier), gap), batch_id)

    run_available(_source(spark, source, files_per_batch).writeStream.option("checkpointLocation", checkpoint)
                  .foreachBatch(update).trigger(availableNow=True).start())
    return table


def current_sessions(spark: SparkSession, table: BatchTable) -> DataFrame:
    """The newest sessions of a session table."""
    latest = table.latest(spark)
    return spark.createDataFrame([], SESSION_SCHEMA) if latest is None else latest

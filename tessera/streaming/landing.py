"""Continuous loading of landed text lines into typed tables.

Each micro-batch of raw lines is judged by the line rules once and written
to three kinds of tables under the output folder:

* ``judged``            -- every line's ``(line_id, path, line_no, accepted, reason)``;
* ``quarantine``        -- the rejected lines with their reason;
* ``typed/<layout>``    -- accepted lines as typed rows, one table per layout.

Batch folders are overwritten on replay and the query's progress lives in
its checkpoint folder, so every line is loaded exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from tessera.sources import landing as L
from tessera.streaming.common import BatchTable, run_available

LINE_SCHEMA = StructType([StructField("line_id", LongType()), StructField("path", StringType()),
                          StructField("line_no", LongType()), StructField("line", StringType())])

_READERS = {
    "matrix": L.read_matrix_lines, "graph": L.read_adjacency_lines, "emp": L.read_employee_lines,
    "dept": L.read_department_lines, "meas": L.read_measurement_lines,
}


def stream_load_lines(spark: SparkSession, source: str, checkpoint: str, output: str,
                      files_per_batch: int = 1) -> dict[str, BatchTable]:
    """Load the lines landing in ``source``; returns the output tables by name."""
    base = output.rstrip("/")
    judged_schema = StructType([StructField("line_id", LongType()), StructField("path", StringType()),
                                StructField("line_no", LongType()),
                                StructField("accepted", BooleanType()),
                                StructField("reason", StringType())])
    tables: dict[str, BatchTable] = {
        "judged": BatchTable(f"{base}/judged", judged_schema),
        "quarantine": BatchTable(f"{base}/quarantine", StructType([
            StructField("line_id", LongType()), StructField("path", StringType()),
            StructField("line_no", LongType()), StructField("reason", StringType())])),
    }
    typed_schemas = {}
    empty = spark.createDataFrame([], LINE_SCHEMA)
    for layout, reader in _READERS.items():
        typed_schemas[layout] = reader(empty).schema
        tables[f"typed/{layout}"] = BatchTable(f"{base}/typed/{layout}", typed_schemas[layout])

    def load(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        judged = L.judge_lines(batch)
        tables["judged"].write(judged.select("line_id", "path", "line_no",
                                             F.col("reason").isNull().alias("accepted"), "reason"), batch_id)
        tables["quarantine"].write(judged.where(F.col("reason").isNotNull()), batch_id)
        for layout, reader in _READERS.items():
            tables[f"typed/{layout}"].write(reader(batch), batch_id)
        batch.unpersist()

    query = (spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
             .parquet(source).writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(load).trigger(availableNow=True).start())
    run_available(query)
    return tables

"""Group sizes kept current while adjacency lines arrive as a stream.

Labels only ever decrease as lines arrive: a new line adds its own id as a
candidate for its vertex and new edges along which labels flow.  Vertices that
list each other always share a label.  Each micro-batch adds its lines to the
groups of such vertices, takes over the previous batch's labels, marks the groups
of the new lines as changed, and propagates only from them over the edges
between groups.  Of all earlier lines, only these edges are kept.  The final labels equal those of
:func:`tessera.operators.graph.connected_components` over all lines,
whatever the arrival order or batch sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tessera.operators import graph as G
from tessera.operators.components import components_of_edges
from tessera.session import cut_lineage, scratch_tables
from tessera.streaming.common import BatchTable, run_available

LINE_SCHEMA = StructType([StructField("vid", LongType()), StructField("adj", ArrayType(LongType()))])
LABEL_SCHEMA = StructType([StructField("vid", LongType()), StructField("label", LongType())])
EDGE_SCHEMA = StructType([StructField("src", LongType()), StructField("dst", LongType())])


def stream_component_labels(spark: SparkSession, source: str, checkpoint: str, output: str,
                            files_per_batch: int = 1) -> BatchTable:
    """Maintain converged labels under ``output/labels`` as lines land in ``source``."""
    base = output.rstrip("/")
    edges_table = BatchTable(f"{base}/between", EDGE_SCHEMA)
    labels_table = BatchTable(f"{base}/labels", LABEL_SCHEMA)
    groups_table = BatchTable(f"{base}/groups", LABEL_SCHEMA)

    def update(batch: DataFrame, batch_id: int) -> None:
        earlier = [table.latest(spark, before=batch_id) for table in (groups_table, labels_table, edges_table)]
        schemas = (LABEL_SCHEMA, LABEL_SCHEMA, EDGE_SCHEMA)
        groups, labels, edges = (spark.createDataFrame([], schema) if df is None else df for df, schema in zip(earlier, schemas))
        with scratch_tables(spark):
            added = G.between_groups(G.neighbor_edges(batch), groups)
            pairs = cut_lineage(G.linked_pairs(added.unionByName(edges)))
            groups_table.write(_grown_groups(groups, pairs), batch_id)
            groups = groups_table.latest(spark, before=batch_id + 1)
            edges_table.write(G.between_groups(G.one_way_edges(pairs), groups).distinct(), batch_id)
            state = _group_state(labels, batch, groups)
            settled = G.converge_from(cut_lineage(state), edges_table.latest(spark, before=batch_id + 1), jump=True)
            labels_table.write(G.labels_of_members(settled, groups), batch_id)

    query = (spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
             .parquet(source).writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(update).trigger(availableNow=True).start())
    run_available(query)
    return labels_table


def _grown_groups(groups: DataFrame, pairs: DataFrame) -> DataFrame:
    """``groups`` after those that list each other among ``pairs`` of groups and single vertices have merged."""
    merged = cut_lineage(components_of_edges(pairs.where("forth and back"), "a", "b"))
    new_label = merged.select(F.col("vid").alias("label"), F.col("label").alias("merged"))
    grown = groups.join(new_label, "label", "left").select("vid", F.coalesce("merged", "label").alias("label"))
    return grown.unionByName(merged.join(groups.select("vid"), "vid", "left_anti"))


def _group_state(labels: DataFrame, lines: DataFrame, groups: DataFrame) -> DataFrame:
    """``(vid, label, changed)`` per group and single vertex; those with new ``lines`` or a new label are changed.

    A label is the id of a vertex, so it too is replaced by that vertex's group, which may be new.
    """
    seeds = lines.select("vid").distinct().select("vid", F.col("vid").alias("seed"))
    known = labels.join(seeds, "vid", "full_outer").select(
        "vid", F.least("label", "seed").alias("label"), F.col("seed").isNotNull().alias("changed"))
    group_of = lambda column: groups.select(F.col("vid").alias(column), F.col("label").alias(f"{column}_group"))
    lower = F.coalesce(F.col("label_group") < F.col("label"), F.lit(False))
    return (known.join(group_of("vid"), "vid", "left").join(group_of("label"), "label", "left")
            .groupBy(F.coalesce("vid_group", "vid").alias("vid"))
            .agg(F.min(F.coalesce("label_group", "label")).alias("label"), F.bool_or(F.col("changed") | lower).alias("changed")))


def current_component_sizes(spark: SparkSession, labels_table: BatchTable) -> DataFrame:
    """Vertices per label from the newest labels."""
    latest = labels_table.latest(spark)
    if latest is None:
        return spark.createDataFrame([], "label bigint, size bigint")
    return G.label_sizes(latest)

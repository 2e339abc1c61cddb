"""A drill for the graph job: stop it in the middle, restart it, compare.

Long jobs keep each round's labels so that a stop costs one round.  This job
shows on the real graph that a restart gives what an unbroken run gives.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import graph as G
from tessera.session import cut_lineage, stage_once


class RecoveryError(RuntimeError):
    """Raised when a restarted run gives another result than an unbroken one."""


def _stop_while_writing(labels: DataFrame, folder: str) -> None:
    """Start to write a round's labels and fail at some of them."""
    failing = F.when(F.pmod(F.xxhash64("vid"), F.lit(64)) == 0, F.raise_error(F.lit("stopped on purpose")).cast("bigint"))
    try:
        stage_once(labels.withColumn("label", F.coalesce(failing, "label")), folder)
    except PySparkException as error:
        if "stopped on purpose" not in str(error):
            raise


def resumed_component_sizes(graph: DataFrame, stage_dir: str, rounds: int = 5, stop_in: int = 3) -> DataFrame:
    """``(label, size, uninterrupted_size)`` after ``rounds`` rounds of label propagation.

    The run for ``size`` is stopped while it writes round ``stop_in`` and goes on
    from the labels kept in ``stage_dir``; the other run keeps none.  Raises
    :class:`RecoveryError` if they differ.
    """
    kept = G.propagate(graph, stop_in - 1, stage_dir=stage_dir).labels
    _stop_while_writing(kept.withColumn("changed", F.lit(True)), f"{stage_dir.rstrip('/')}/round={stop_in}")
    size = G.component_sizes(graph, rounds, stage_dir=stage_dir)
    unbroken = G.component_sizes(graph, rounds).withColumnRenamed("size", "uninterrupted_size")
    both = cut_lineage(size.join(unbroken, "label", "full_outer"))
    if not both.where(~F.col("size").eqNullSafe(F.col("uninterrupted_size"))).isEmpty():
        raise RecoveryError(f"the labels restarted from {stage_dir} differ from an unbroken run")
    return both

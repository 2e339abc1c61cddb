"""k-means over integer vectors, in DataFrame expressions only.

Components are scaled and rounded down to integers, so distances, means and
results are exact and do not depend on how the rows are partitioned.  A round
is one job: every vector gets the nearest of the centroids, which are literals
of the plan, and partial column sums per cluster give the new ones.  What
comes back to the driver is one row of sums per cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage

#: Components of this size or more have squared distances beyond 64 bits.
LARGEST = 1 << 27


def _nearest(vector: str, centroids: list[list[int]]) -> Column:
    """``(distance, cluster)`` of the centroid with the smallest squared distance, then number."""
    known = F.expr(f"array({','.join(f'array({",".join(map(str, c))})' for c in centroids)})").cast("array<array<bigint>>")
    square = lambda x, y: (x - y) * (x - y)
    distance = lambda c: F.aggregate(F.zip_with(vector, c, square), F.lit(0).cast("bigint"), lambda total, d: total + d)
    return F.array_min(F.transform(known, lambda c, k: F.struct(distance(c).alias("distance"), k.alias("cluster"))))


def integer_vectors(rows: DataFrame, dims: int, scale: int, *, id_col: str, vector_col: str) -> DataFrame:
    """``(id, v)``: the vectors with ``dims`` usable components, each ``floor(scale * x)``."""
    x = F.col(vector_col).cast("array<double>")
    usable = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) * scale < LARGEST)
    return (rows.select(F.col(id_col).cast("bigint").alias("id"), x.alias("x"))
            .where((F.size("x") == dims) & F.forall("x", usable))
            .select("id", F.transform("x", lambda c: F.floor(c * F.lit(float(scale))).cast("bigint")).alias("v")))


def cluster_vectors(rows: DataFrame, clusters: int = 40, rounds: int = 5, *, dims: int = 64, scale: int = 256, seed: int = 2,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(id_col, cluster, distance, cluster_inertia, inertia, centroid)`` of every usable vector.

    Centroids start as the vectors whose ids have the smallest SHA-256 with
    ``seed``; a cluster that loses all vectors keeps its centroid.  Ties go to
    the smaller cluster number.  ``distance`` is squared, and the inertias sum
    it over the cluster and over all vectors (null beyond 64 bits).

    Vectors are left out if they are null, have another length than ``dims``,
    or hold a component that is null, not finite or ``LARGEST / scale`` or more
    in size.  Rows that repeat an id count each.  With fewer vectors than
    ``clusters`` each starts a cluster; without any the result is empty.
    """
    vectors = cut_lineage(integer_vectors(rows, dims, scale, id_col=id_col, vector_col=vector_col))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    centroids = [r.v for r in vectors.orderBy(order.asc_nulls_last(), "v").limit(clusters).collect()]
    if not centroids:
        types = "cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid array<bigint>"
        return rows.sparkSession.createDataFrame([], f"{id_col} bigint, {types}")

    sums = [F.sum(F.col("v")[k]).alias(f"s{k}") for k in range(dims)]
    for _ in range(rounds):
        totals = vectors.groupBy(_nearest("v", centroids)["cluster"].alias("cluster")).agg(F.count(F.lit(1)).alias("n"), *sums)
        for r in totals.collect():
            centroids[r.cluster] = [r[f"s{k}"] // r.n for k in range(dims)]

    assigned = cut_lineage(vectors.select("id", _nearest("v", centroids).alias("near")).select("id", "near.cluster", "near.distance"))
    inertia = [(r.cluster, r.total) for r in assigned.groupBy("cluster").agg(F.try_sum("distance").alias("total")).collect()]
    total = None if any(t is None for _, t in inertia) else sum(t for _, t in inertia)
    total = total if total is not None and total < 1 << 63 else None
    per_cluster = rows.sparkSession.createDataFrame(
        [(k, t, total, centroids[k]) for k, t in inertia],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return (assigned.join(F.broadcast(per_cluster), "cluster")
            .select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid"))

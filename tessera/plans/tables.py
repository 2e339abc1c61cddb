"""Queries over a folder of Parquet tables.

Each function takes a Spark session and a folder holding the tables
(``lhs_entries``, ``rhs_entries``, ``vector_entries``, ``adjacency``,
``employees``, ``departments``, ``measurements``, ``landing_lines`` as
``<name>.parquet``) and returns the result DataFrame of one job.  They read
only the columns they use, so the Parquet scans are pruned, and they leave
every decision about physical strategy to Catalyst and adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import graph as G
from tessera.operators import matrix as M
from tessera.operators import measurements as R
from tessera.operators import relational as J
from tessera.operators import solvers as V
from tessera.operators import timelines as T
from tessera.operators import weighted as W
from tessera.plans import recovery
from tessera.sources import landing as L
from tessera.sources import sinks as S
from tessera.session import cut_lineage, scratch_path


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """``df`` split over all cores when its scan is a single partition.

    A small table stored as one Parquet row group is read by a single task,
    and everything before the first shuffle (a broadcast join emitting
    partial products, say) would run in that task.  Large inputs are read
    in many splits and pass through unchanged, with no extra shuffle.
    """
    if df.rdd.getNumPartitions() == 1:
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return df


def _m(spark, root):
    return spread(table(spark, root, "lhs_entries").select("i", "j", "v"))


def _n(spark, root):
    return spread(table(spark, root, "rhs_entries").select("i", "j", "v"))


def _x(spark, root):
    return table(spark, root, "vector_entries").select("i", "j", "v")


def _g(spark, root):
    return table(spark, root, "adjacency").select("vid", "adj")


def _links(spark, root):
    """The usable weighted links, once the others are written as a quarantine table."""
    links = table(spark, root, "weighted_edges").select("src", "dst", "weight")
    links.where(~W.is_usable_link()).write.parquet(scratch_path(spark, "rejected-links"))
    return links.where(W.is_usable_link())


def _emp(spark, root):
    return table(spark, root, "employees")


def _dept(spark, root):
    return table(spark, root, "departments").select("name", "dno")


def _meas(spark, root):
    return table(spark, root, "measurements")


def _lines(spark, root):
    return table(spark, root, "landing_lines").select("line_id", "path", "line_no", "line")


# -- landing lines -------------------------------------------------------------------

def validate_landing_lines(spark: SparkSession, root: str) -> DataFrame:
    """The rejected lines, written as a quarantine table and read back."""
    return cut_lineage(L.validate_landing_lines(_lines(spark, root)))


def landing_file_report(spark: SparkSession, root: str) -> DataFrame:
    return L.landing_file_report(_lines(spark, root))


def _quarantined(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """All lines, once the rejected ones of the files below ``folder`` are written as a quarantine table."""
    lines = _lines(spark, root)
    rejected = L.validate_landing_lines(lines.where(F.col("path").startswith(folder)))
    rejected.write.parquet(scratch_path(spark, "rejected"))
    return lines


def read_matrix_lines(spark: SparkSession, root: str) -> DataFrame:
    return L.read_matrix_lines(_quarantined(spark, root, "matrix/"))


def read_adjacency_lines(spark: SparkSession, root: str) -> DataFrame:
    return L.read_adjacency_lines(_quarantined(spark, root, "graph/"))


def read_employee_lines(spark: SparkSession, root: str) -> DataFrame:
    return L.read_employee_lines(_quarantined(spark, root, "emp/"))


def read_department_lines(spark: SparkSession, root: str) -> DataFrame:
    return L.read_department_lines(_quarantined(spark, root, "dept/"))


def read_measurement_lines(spark: SparkSession, root: str) -> DataFrame:
    return L.read_measurement_lines(_quarantined(spark, root, "meas/"))


# -- writers and staging --------------------------------------------------------------

def write_entries_keyed_text(spark: SparkSession, root: str) -> DataFrame:
    """Write M's entries as ``i j <TAB>v`` lines in (i, j) order and read them back."""
    out = scratch_path(spark, "keyed-text")
    m = _m(spark, root).where(F.col("v").isNotNull())
    S.write_sorted_lines(m, out, S.keyed_cell_line(F.col("i"), F.col("j"), F.col("v")), ["i", "j"])
    return S.read_text_lines(spark, out)


def write_entries_tuple_lines(spark: SparkSession, root: str) -> DataFrame:
    """Write N's entries as ``((i,j),v)`` lines and read them back."""
    out = scratch_path(spark, "tuple-lines")
    S.write_lines(_n(spark, root), out, S.tuple_cell_line(F.col("i"), F.col("j"), F.col("v")))
    return S.read_text_lines(spark, out)


def stage_entries_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Stage M as Parquet in a new folder and read it back unchanged."""
    return S.stage_table(_m(spark, root), scratch_path(spark, "staged-entries"))


def format_join_rows(spark: SparkSession, root: str) -> DataFrame:
    """Join pairs rendered as ``ename<2 spaces>dname`` (null when a name is null)."""
    pairs = J.employee_department_pairs(_emp(spark, root), _dept(spark, root))
    return pairs.select(S.join_text(F.col("ename"), "  ", F.col("dname")).alias("line"))


# -- matrix -----------------------------------------------------------------------------

def sort_cells(spark: SparkSession, root: str) -> DataFrame:
    """Summed cells in row-major order with their 1-based position.

    The position is a global rank; it is computed from a range-partitioned
    sort plus per-partition offsets (``zipWithIndex``-style), never by a
    single-partition window.
    """
    cells = M.sum_cells(_m(spark, root)).orderBy("i", "j")
    return _with_position(cells)


def _with_position(ordered: DataFrame) -> DataFrame:
    """Append a 1-based ``pos`` to a sorted DataFrame without a single-partition window.

    After the range-partitioned sort, ``monotonically_increasing_id`` is
    consecutive within each partition and partitions follow the sort order.
    The sorted rows are checkpointed once, a table with one row per
    partition gives each partition's offset, and that small table is
    broadcast back.
    """
    ids = cut_lineage(ordered.withColumn("__id", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("__id"), 33)
    counts = ids.groupBy(part.alias("__part")).agg(
        F.count(F.lit(1)).alias("__n"), F.min("__id").alias("__first"))
    before = F.coalesce(F.sum("__n").over(
        Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = counts.select("__part", "__first", before.alias("__before"))
    numbered = ids.join(F.broadcast(offsets), part == F.col("__part"))
    pos = (F.col("__before") + F.col("__id") - F.col("__first") + F.lit(1)).cast("bigint")
    return numbered.select(*ordered.columns, pos.alias("pos")).orderBy("pos")


def partial_products(spark: SparkSession, root: str) -> DataFrame:
    return M.partial_products(_m(spark, root), _n(spark, root))


def sum_cells(spark: SparkSession, root: str) -> DataFrame:
    return M.sum_cells(_m(spark, root))


def matmul(spark: SparkSession, root: str) -> DataFrame:
    return M.matmul(_m(spark, root), _n(spark, root))


def matmul_vector(spark: SparkSession, root: str) -> DataFrame:
    return M.matmul_vector(_m(spark, root), _x(spark, root))


def gram_matrix(spark: SparkSession, root: str) -> DataFrame:
    return M.gram_matrix(_m(spark, root))


def row_sums(spark: SparkSession, root: str) -> DataFrame:
    return M.row_sums(_m(spark, root))


def column_sums(spark: SparkSession, root: str) -> DataFrame:
    return M.column_sums(_m(spark, root))


def matrix_profile(spark: SparkSession, root: str) -> DataFrame:
    parts = [M.matrix_profile(table(spark, root, name).select("i", "j", "v"), name)
             for name in ("lhs_entries", "rhs_entries", "vector_entries")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def frobenius_norm(spark: SparkSession, root: str) -> DataFrame:
    return M.frobenius_norm(_m(spark, root))


def matmul_row_top_cells(spark: SparkSession, root: str) -> DataFrame:
    return M.matmul_row_top_cells(_m(spark, root), _n(spark, root))


def invalid_matrix_entries(spark: SparkSession, root: str) -> DataFrame:
    """The flagged entries, written as a quarantine table and read back."""
    return cut_lineage(M.invalid_matrix_entries(_m(spark, root), _n(spark, root)))


def dominant_singular_value(spark: SparkSession, root: str) -> DataFrame:
    return M.dominant_singular_value(_m(spark, root))


def low_rank_factors(spark: SparkSession, root: str) -> DataFrame:
    """Row and column factors of M as ``(side, id, factors)``."""
    rows, cols = M.low_rank_factors(_m(spark, root))
    return (rows.select(F.lit("row").alias("side"), "id", "factors")
            .unionByName(cols.select(F.lit("col").alias("side"), "id", "factors")))


def truncated_svd(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest singular values of M; the left and right vectors are written as tables."""
    found = V.truncated_svd(_m(spark, root), 10)
    found.left.write.parquet(scratch_path(spark, "left-vectors"))
    found.right.write.parquet(scratch_path(spark, "right-vectors"))
    return found.values


def least_squares_solution(spark: SparkSession, root: str) -> DataFrame:
    """The ``x`` for which ``N x`` comes closest to the stored vector."""
    return V.least_squares(_n(spark, root), _x(spark, root))


def related_columns(spark: SparkSession, root: str) -> DataFrame:
    return M.related_columns(_m(spark, root))


def recommended_columns_per_row(spark: SparkSession, root: str) -> DataFrame:
    """The ten columns that best match each row of M among those it has no value in."""
    return M.recommended_columns(_m(spark, root))


def merge_landed_matrix_lines(spark: SparkSession, root: str) -> DataFrame:
    """Cells of M x N that the landed ``matrix/m/`` and ``matrix/n/`` lines touch; writes the whole updated product."""
    landed = cut_lineage(L.read_matrix_lines(_quarantined(spark, root, "matrix/")).where(F.col("matrix").isin("m", "n")))
    more_m, more_n = (landed.where(F.col("matrix") == name).select("i", "j", "v") for name in ("m", "n"))
    m, n = _m(spark, root), _n(spark, root)
    updated = S.stage_table(M.merge_products(M.matmul(m, n), m, n, more_m, more_n), scratch_path(spark, "updated-product"))
    return updated.where("touched").select("i", "j", "old_v", "new_v")


def sampled_matmul(spark: SparkSession, root: str) -> DataFrame:
    return M.sampled_matmul(_m(spark, root), _n(spark, root))


# -- graph ------------------------------------------------------------------------------

def init_labels(spark: SparkSession, root: str) -> DataFrame:
    return G.init_labels(_g(spark, root))


def neighbor_edges(spark: SparkSession, root: str) -> DataFrame:
    return G.neighbor_edges(_g(spark, root))


def label_candidates(spark: SparkSession, root: str) -> DataFrame:
    return G.label_candidates(_g(spark, root))


def min_label_round(spark: SparkSession, root: str) -> DataFrame:
    return G.min_label_round(_g(spark, root))


def label_sizes_one_round(spark: SparkSession, root: str) -> DataFrame:
    return G.label_sizes(G.min_label_round(_g(spark, root)))


def propagate_labels(spark: SparkSession, root: str) -> DataFrame:
    return G.propagate_labels(_g(spark, root), 5, stage_dir=scratch_path(spark, "labels"))


def component_sizes(spark: SparkSession, root: str) -> DataFrame:
    return G.component_sizes(_g(spark, root), 5, stage_dir=scratch_path(spark, "labels"))


def connected_components(spark: SparkSession, root: str) -> DataFrame:
    return G.connected_components(_g(spark, root), stage_dir=scratch_path(spark, "labels"))


def component_sizes_converged(spark: SparkSession, root: str) -> DataFrame:
    return G.label_sizes(G.connected_components(_g(spark, root)))


def component_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    return G.component_size_histogram(G.connected_components(_g(spark, root)))


def component_edge_counts(spark: SparkSession, root: str) -> DataFrame:
    g = _g(spark, root)
    return G.component_edge_counts(g, G.connected_components(g))


def label_changes_per_round(spark: SparkSession, root: str) -> DataFrame:
    return G.label_changes_per_round(_g(spark, root))


def merged_adjacency(spark: SparkSession, root: str) -> DataFrame:
    return G.merged_adjacency(_g(spark, root))


def out_degrees(spark: SparkSession, root: str) -> DataFrame:
    return G.out_degrees(_g(spark, root))


def in_degrees(spark: SparkSession, root: str) -> DataFrame:
    return G.in_degrees(_g(spark, root))


def degree_histogram(spark: SparkSession, root: str) -> DataFrame:
    return G.degree_histogram(_g(spark, root))


def dangling_vertices(spark: SparkSession, root: str) -> DataFrame:
    return G.dangling_vertices(_g(spark, root))


def duplicate_vertex_lines(spark: SparkSession, root: str) -> DataFrame:
    return G.duplicate_vertex_lines(_g(spark, root))


def symmetrized_edges(spark: SparkSession, root: str) -> DataFrame:
    return G.symmetrized_edges(_g(spark, root))


def undirected_components(spark: SparkSession, root: str) -> DataFrame:
    return G.undirected_components(_g(spark, root))


def strongly_connected_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of vertices that reach each other along listed edges."""
    return G.strongly_connected_components(_g(spark, root))


def merge_landed_graph_lines(spark: SparkSession, root: str) -> DataFrame:
    """Stored groups before and after the landed ``graph/`` lines are added; writes every vertex's new label."""
    added = L.read_adjacency_lines(_quarantined(spark, root, "graph/"))
    return G.merge_lines(_g(spark, root), added.select("vid", "adj"))[1]


def component_sizes_resume(spark: SparkSession, root: str) -> DataFrame:
    """Group sizes of a run that is stopped in round three and restarted, beside those of an unbroken run."""
    return recovery.resumed_component_sizes(_g(spark, root), scratch_path(spark, "stopped-labels"))


# The hub vertices of the adjacency table are the ids 1 to 16.
HUB_IDS = list(range(1, 17))


def hop_distances_from_hubs(spark: SparkSession, root: str) -> DataFrame:
    return G.hop_distances(_g(spark, root), HUB_IDS)


def two_hop_path_counts(spark: SparkSession, root: str) -> DataFrame:
    return G.two_hop_path_counts(_g(spark, root))


def three_hop_path_counts(spark: SparkSession, root: str) -> DataFrame:
    return G.three_hop_path_counts(_g(spark, root))


def triangle_counts(spark: SparkSession, root: str) -> DataFrame:
    return G.triangle_counts(_g(spark, root))


def pagerank(spark: SparkSession, root: str) -> DataFrame:
    return G.pagerank(_g(spark, root))


def core_numbers(spark: SparkSession, root: str) -> DataFrame:
    return G.core_numbers(_g(spark, root))


def bridge_edges(spark: SparkSession, root: str) -> DataFrame:
    """Links whose loss splits a group, with the size of the smaller part."""
    return W.bridge_edges(G.neighbor_edges(_g(spark, root)))


def weighted_shortest_paths(spark: SparkSession, root: str) -> DataFrame:
    """Cost of the cheapest route from every vertex to its nearest hub, and that hub."""
    return W.cheapest_routes(_links(spark, root), HUB_IDS)


def minimum_spanning_forest(spark: SparkSession, root: str) -> DataFrame:
    """The cheapest links that connect all that the weighted links connect."""
    return W.spanning_forest(_links(spark, root)).links


def graph_profile(spark: SparkSession, root: str) -> DataFrame:
    return G.graph_profile(_g(spark, root))


# -- relational -------------------------------------------------------------------------

def inner_join_departments(spark: SparkSession, root: str) -> DataFrame:
    return J.employee_department_pairs(_emp(spark, root), _dept(spark, root))


def department_headcount(spark: SparkSession, root: str) -> DataFrame:
    return J.department_headcount(_emp(spark, root), _dept(spark, root))


def employees_without_department(spark: SparkSession, root: str) -> DataFrame:
    return J.employees_without_department(_emp(spark, root), _dept(spark, root))


def duplicate_department_numbers(spark: SparkSession, root: str) -> DataFrame:
    return J.duplicate_department_numbers(_dept(spark, root))


# -- measurements -----------------------------------------------------------------------

def group_mean(spark: SparkSession, root: str) -> DataFrame:
    return J.group_mean(_meas(spark, root).select("key", "value"))


def dedup_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Distinct readings, written as a table and returned from it."""
    out = scratch_path(spark, "readings")
    return S.stage_table(R.dedup_measurements(_meas(spark, root)), out)


def key_stats(spark: SparkSession, root: str) -> DataFrame:
    return R.key_stats(_meas(spark, root))


def mean_per_key_deduped(spark: SparkSession, root: str) -> DataFrame:
    return R.mean_per_key_deduped(_meas(spark, root))


def hourly_mean_per_key(spark: SparkSession, root: str) -> DataFrame:
    return R.hourly_mean_per_key(_meas(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return R.late_arrivals(_meas(spark, root))


def approx_quantiles_per_key(spark: SparkSession, root: str) -> DataFrame:
    return R.approx_quantiles_per_key(_meas(spark, root))


def approx_distinct_keys_per_day(spark: SparkSession, root: str) -> DataFrame:
    return R.approx_distinct_keys_per_day(_meas(spark, root))


def approx_heavy_keys(spark: SparkSession, root: str) -> DataFrame:
    return R.approx_heavy_keys(_meas(spark, root))


def outlier_readings(spark: SparkSession, root: str) -> DataFrame:
    return R.outlier_readings(_meas(spark, root))


def reporting_gaps(spark: SparkSession, root: str) -> DataFrame:
    return R.reporting_gaps(_meas(spark, root))


def nearest_reading_in_time(spark: SparkSession, root: str) -> DataFrame:
    """Readings without a usable value filled from the nearest one of their key."""
    return T.nearest_reading_in_time(_meas(spark, root))


def level_shifts_per_key(spark: SparkSession, root: str) -> DataFrame:
    """When the usual level of each key changed most clearly."""
    return T.level_shifts(_meas(spark, root))


# -- file-to-file jobs over the landed lines ------------------------------------------------

def _landed(spark: SparkSession, root: str, prefix: str) -> DataFrame:
    lines = _lines(spark, root)
    return lines.where(F.col("path").startswith(prefix))


def multiply_matrix_files(spark: SparkSession, root: str) -> DataFrame:
    """The product job on the landed ``matrix/m/`` and ``matrix/n/`` lines, read back from its text."""
    from tessera.plans import jobs
    out = scratch_path(spark, "product")
    jobs.multiply_matrix_files(spark, _landed(spark, root, "matrix/m/"), _landed(spark, root, "matrix/n/"),
                               scratch_path(spark, "product-stage"), out)
    return jobs.read_keyed_cells(spark, out)


def multiply_matrix_files_tuples(spark: SparkSession, root: str) -> DataFrame:
    from tessera.plans import jobs
    out = scratch_path(spark, "product-tuples")
    jobs.multiply_matrix_files_tuples(spark, _landed(spark, root, "matrix/m/"),
                                      _landed(spark, root, "matrix/n/"), out)
    return jobs.read_tuple_cells(spark, out)


def multiply_matrix_vector_files(spark: SparkSession, root: str) -> DataFrame:
    from tessera.plans import jobs
    out = scratch_path(spark, "product-vector")
    jobs.multiply_matrix_vector_files(spark, _landed(spark, root, "matrix/m/"),
                                      _landed(spark, root, "matrix/v/"),
                                      scratch_path(spark, "product-vector-stage"), out)
    return jobs.read_keyed_cells(spark, out)


def group_sizes_files(spark: SparkSession, root: str) -> DataFrame:
    from tessera.plans import jobs
    out = scratch_path(spark, "group-sizes")
    jobs.group_sizes_files(spark, _landed(spark, root, "graph/"), scratch_path(spark, "group-stage"), out)
    return jobs.read_group_sizes(spark, out)


def _join_files(spark: SparkSession, root: str, layout: str) -> DataFrame:
    """Run the join job on the landed ``emp/`` and ``dept/`` lines; returns its pairs and lines."""
    from tessera.plans import jobs
    out = scratch_path(spark, f"join-{layout}")
    return jobs.join_departments_files(spark, _landed(spark, root, "emp/"), _landed(spark, root, "dept/"),
                                       out, layout=layout)


def join_departments_files(spark: SparkSession, root: str) -> DataFrame:
    """Pairs written as ``dno <TAB>ename dname``."""
    return _join_files(spark, root, "keyed").select("dno", "ename", "dname", "line")


def join_departments_pairs_files(spark: SparkSession, root: str) -> DataFrame:
    """Pairs written as ``ename dname``."""
    return _join_files(spark, root, "pairs").select("ename", "dname", "line")


def join_departments_double_space_files(spark: SparkSession, root: str) -> DataFrame:
    """Pairs written as ``ename  dname`` (two spaces)."""
    return _join_files(spark, root, "double_space").select("ename", "dname", "line")


def mean_per_key_files(spark: SparkSession, root: str) -> DataFrame:
    from tessera.plans import jobs
    out = scratch_path(spark, "means")
    jobs.mean_per_key_files(spark, _landed(spark, root, "meas/"), out)
    return jobs.read_means(spark, out)

"""File-to-file jobs: the four programs of the project, from raw text to text.

Each job takes its inputs as *line sources* -- a path (or list of paths) of
comma-separated text files, or a DataFrame of raw lines with ``path`` and
``line`` columns (for instance a landing table) -- and an output folder that
must not exist yet.  Lines the layout rejects are written, with their path,
line number and reason, to a quarantine folder instead of failing the job.

* :func:`multiply_matrix_files` -- sparse product, ``i j <TAB>v`` lines in
  row-major order; partial products are staged in the intermediate folder
  and a rerun resumes from them.
* :func:`multiply_matrix_files_tuples` -- the same cells as ``((i,j),v)``.
* :func:`multiply_matrix_vector_files` -- matrix times a column-vector file.
* :func:`group_sizes_files` -- five rounds of minimum-label propagation,
  every round staged (and resumable), then ``label <TAB>size`` lines.
* :func:`join_departments_files` and friends -- the employee/department join
  in its three text layouts.
* :func:`mean_per_key_files` -- ``key <TAB>mean`` lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numtext import number_text
from tessera.operators import graph as G
from tessera.operators import matrix as M
from tessera.operators import relational as J
from tessera.sources import sinks as S
from tessera.sources.landing import judge_lines, type_fields
from tessera.sources.text import number_lines, placed_lines
from tessera.session import claim_stage, cut_lineage, finished_attempt, path_exists, scratch_tables, stage_once

LineSource = str | list[str] | DataFrame


class OutputExists(FileExistsError):
    """Raised before any work when a job's output folder already exists."""


def _require_new(spark: SparkSession, *paths: str) -> None:
    for p in paths:
        if path_exists(spark, p):
            raise OutputExists(f"output folder already exists: {p}")


def _typed(spark: SparkSession, source: LineSource, layout: str, quarantine_dir: str) -> DataFrame:
    """Accepted lines of a source.

    The text is read once: that pass writes every line's fields, or why it is
    rejected, to ``quarantine_dir``.  The rejected lines and a digest of the
    input are taken from there.  A rerun reads the text only to compare it
    with that digest.
    """
    is_table = isinstance(source, DataFrame)
    lines = source if is_table else placed_lines(spark, source)
    place = [] if is_table else ["block", "place"]
    digest = F.xxhash64("line").alias("line_hash")
    folder = f"{quarantine_dir}/judged"
    is_rerun = finished_attempt(spark, folder) is not None
    judged = stage_once(judge_lines(lines, layout, digest, *place), folder)
    claim_stage(spark, quarantine_dir, lines=judged.select("line_hash"))
    if is_rerun:
        claim_stage(spark, quarantine_dir, lines=lines.select(digest))
    rejected = judged.where("reason is not null").drop("line_hash", "layout", "fields")
    stage_once(rejected if is_table else number_lines(rejected, judged), f"{quarantine_dir}/lines")
    return type_fields(judged, layout)


def _entries(spark: SparkSession, source: LineSource, quarantine_dir: str) -> DataFrame:
    return _typed(spark, source, "matrix", quarantine_dir).select("i", "j", "v")


# -- matrix products ----------------------------------------------------------------


def _staged_products(spark: SparkSession, m_source: LineSource, n_source: LineSource,
                     intermediate: str) -> DataFrame:
    """Partial products staged under ``intermediate``; reused when already complete."""
    base = intermediate.rstrip("/")
    m = _entries(spark, m_source, f"{base}/rejected/m")
    n = _entries(spark, n_source, f"{base}/rejected/n")
    return stage_once(M.partial_products(m, n), f"{base}/products")


def multiply_matrix_files(spark: SparkSession, m_source: LineSource, n_source: LineSource,
                          intermediate: str, output: str) -> str:
    """``M x N`` from coordinate text to ``i j <TAB>v`` lines ordered by ``(i, j)``.

    Step one stages every partial product in ``intermediate/products``
    (rejected input lines go to ``intermediate/rejected``); a rerun after a
    stop reuses a completely written stage, and raises
    :class:`~tessera.session.StageMismatch` if that was made from other
    lines.  Step two sums them per cell
    (a zero sum is written ``0.0``) and writes the sorted lines.
    """
    _require_new(spark, output)
    with scratch_tables(spark):
        cells = M.sum_cells(_staged_products(spark, m_source, n_source, intermediate))
        S.write_sorted_lines(cells, output, S.keyed_cell_line(F.col("i"), F.col("j"), F.col("v")), ["i", "j"])
    return output


def multiply_matrix_vector_files(spark: SparkSession, m_source: LineSource, x_source: LineSource,
                                 intermediate: str, output: str) -> str:
    """``M x x`` for a column-vector file (lines ``i,0,v``); same steps and layout as the product."""
    return multiply_matrix_files(spark, m_source, x_source, intermediate, output)


def multiply_matrix_files_tuples(spark: SparkSession, m_source: LineSource, n_source: LineSource,
                                 output: str, quarantine_dir: str | None = None) -> str:
    """``M x N`` written unordered as ``((i,j),v)`` lines; a cell of only ``-0.0`` products stays ``-0.0``."""
    _require_new(spark, output)
    rejected = (quarantine_dir or output.rstrip("/") + "-rejected").rstrip("/")
    with scratch_tables(spark):
        m = _entries(spark, m_source, f"{rejected}/m")
        n = _entries(spark, n_source, f"{rejected}/n")
        cells = M.matmul(m, n, keep_negative_zero=True)
        S.write_lines(cells, output, S.tuple_cell_line(F.col("i"), F.col("j"), F.col("v")))
    return output


def read_keyed_cells(spark: SparkSession, output: str) -> DataFrame:
    """Parse ``i j <TAB>v`` lines back into ``(i, j, v, line)``."""
    lines = S.read_text_lines(spark, output)
    key = F.split(F.substring_index("line", "\t", 1), " ")
    return lines.select(key[0].cast("bigint").alias("i"), key[1].cast("bigint").alias("j"),
                        F.substring_index("line", "\t", -1).cast("double").alias("v"), "line")


def read_tuple_cells(spark: SparkSession, output: str) -> DataFrame:
    """Parse ``((i,j),v)`` lines back into ``(i, j, v, line)``."""
    lines = S.read_text_lines(spark, output)
    parts = F.regexp_extract_all("line", F.lit(r"[^(),]+"), 0)
    return lines.select(parts[0].cast("bigint").alias("i"), parts[1].cast("bigint").alias("j"),
                        parts[2].cast("double").alias("v"), "line")


# -- graph groups ----------------------------------------------------------------------


def group_sizes_files(spark: SparkSession, graph_source: LineSource, intermediate: str,
                      output: str, rounds: int = 5) -> str:
    """The graph job: adjacency text to ``label <TAB>size`` lines after ``rounds`` rounds.

    Rejected lines go to ``intermediate/rejected``; the labels of every
    round are staged in ``intermediate/labels/round=<r>`` and a rerun
    resumes after the last complete round.  Lines are ordered by label.
    """
    _require_new(spark, output)
    base = intermediate.rstrip("/")
    graph = _typed(spark, graph_source, "graph", f"{base}/rejected").select("vid", "adj")
    line = F.concat(F.col("label").cast("string"), F.lit("\t"), F.col("size").cast("string"))
    with scratch_tables(spark):
        labels = G.propagate(graph, rounds, stage_dir=f"{base}/labels").labels
        S.write_sorted_lines(G.label_sizes(labels), output, line, ["label"])
    return output


def read_group_sizes(spark: SparkSession, output: str) -> DataFrame:
    """Parse ``label <TAB>size`` lines back into ``(label, size, line)``."""
    lines = S.read_text_lines(spark, output)
    parts = F.split("line", "\t")
    return lines.select(parts[0].cast("bigint").alias("label"), parts[1].cast("bigint").alias("size"), "line")


# -- employee / department join ------------------------------------------------------------


def _pairs(spark: SparkSession, emp_source: LineSource, dept_source: LineSource,
           rejected: str) -> DataFrame:
    emp = _typed(spark, emp_source, "emp", f"{rejected}/emp").select("name", "dno")
    dept = _typed(spark, dept_source, "dept", f"{rejected}/dept").select("name", "dno")
    return J.employee_department_pairs(emp, dept)


# Line layouts of the three join programs.
JOIN_LAYOUTS = {
    "keyed": lambda: F.concat(F.col("dno").cast("string"), F.lit("\t"), F.col("ename"), F.lit(" "), F.col("dname")),
    "pairs": lambda: F.concat(F.col("ename"), F.lit(" "), F.col("dname")),
    "double_space": lambda: F.concat(F.col("ename"), F.lit("  "), F.col("dname")),
}


def join_departments_files(spark: SparkSession, emp_source: LineSource, dept_source: LineSource,
                           output: str, layout: str = "keyed",
                           quarantine_dir: str | None = None) -> DataFrame:
    """Join employee and department text on dno and write one line per pair.

    ``layout`` is ``keyed`` (``dno <TAB>ename dname``), ``pairs``
    (``ename dname``) or ``double_space`` (``ename  dname``).  Returns the
    pairs with their ``line``, from the joined table that the lines are
    written from.
    """
    _require_new(spark, output)
    rejected = (quarantine_dir or output.rstrip("/") + "-rejected").rstrip("/")
    pairs = _pairs(spark, emp_source, dept_source, rejected)
    result = cut_lineage(pairs.select("dno", "ename", "dname", JOIN_LAYOUTS[layout]().alias("line")))
    S.write_lines(result, output, "line")
    return result


# -- mean per key ----------------------------------------------------------------------------


def mean_per_key_files(spark: SparkSession, source: LineSource, output: str,
                       quarantine_dir: str | None = None) -> str:
    """``key,value`` text to ``key <TAB>mean`` lines (every accepted line counts), ordered by key."""
    _require_new(spark, output)
    rejected = (quarantine_dir or output.rstrip("/") + "-rejected").rstrip("/")
    readings = _typed(spark, source, "meas", rejected)
    means = J.group_mean(readings, "key", "value")
    S.write_sorted_lines(means, output, S.keyed_line(F.col("key"), number_text(F.col("mean"))), ["key"])
    return output


def read_means(spark: SparkSession, output: str) -> DataFrame:
    """Parse ``key <TAB>mean`` lines back into ``(key, mean, line)``."""
    lines = S.read_text_lines(spark, output)
    parts = F.split("line", "\t")
    return lines.select(parts[0].cast("bigint").alias("key"), parts[1].cast("double").alias("mean"), "line")

"""Typed readers and validation for landed comma-separated text lines.

Input is any DataFrame of raw lines with at least ``path`` and ``line``
columns -- the landing table (``line_id, path, line_no, line``) or
:func:`tessera.sources.text.read_lines` over real files (``path, line_no,
line``).  The layout of a line comes from its path prefix (``matrix/``,
``graph/``, ``emp/``, ``dept/``, ``meas/``) unless one is forced.

Every function is a projection or filter over the lines, so judging and
typing fuse with the scan into one code-generated stage and never shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.lines import (
    LAYOUTS, UNKNOWN_LAYOUT, Layout, layout_of_path, line_fields, reject_reason, typed_columns)

_ID_COLUMNS = ("line_id", "path", "line_no")


def _ids(lines: DataFrame) -> list[str]:
    return [c for c in _ID_COLUMNS if c in lines.columns]


def judge_lines(lines: DataFrame, layout: str | None = None, *others: Column | str) -> DataFrame:
    """Lines with ``layout``, trimmed ``fields`` and ``reason`` (null when accepted).

    With a forced ``layout``, ``others`` are kept beside the identifying columns.
    """
    if layout is not None:
        return _judge_fixed(lines, LAYOUTS[layout], *others)
    fields = line_fields(F.col("line"))
    judged = lines.select(*_ids(lines), layout_of_path(F.col("path")).alias("layout"), fields.alias("fields"))
    reason = F.lit(UNKNOWN_LAYOUT)
    for name, lay in reversed(list(LAYOUTS.items())):
        reason = F.when(F.col("layout") == name, reject_reason(F.col("fields"), lay)).otherwise(reason)
    return judged.withColumn("reason", reason)


def _judge_fixed(lines: DataFrame, layout: Layout, *others: Column | str) -> DataFrame:
    judged = lines.select(*_ids(lines), *others, F.lit(layout.name).alias("layout"),
                          line_fields(F.col("line")).alias("fields"))
    return judged.withColumn("reason", reject_reason(F.col("fields"), layout))


def rejected_lines(lines: DataFrame, layout: str | None = None) -> DataFrame:
    """Lines the rules reject, with their identifying columns and ``reason``."""
    judged = judge_lines(lines, layout)
    return judged.where(F.col("reason").isNotNull()).select(*_ids(lines), "reason")


def validate_landing_lines(lines: DataFrame) -> DataFrame:
    """Rejected landing lines: ``(line_id, path, line_no, reason)``."""
    return rejected_lines(lines)


def landing_file_report(lines: DataFrame) -> DataFrame:
    """Per path: lines, accepted, rejected and blank counts (one partial aggregate)."""
    judged = judge_lines(lines)
    reason = F.col("reason")
    return judged.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(reason.isNull()).alias("accepted"),
        F.count_if(reason.isNotNull()).alias("rejected"),
        F.count_if(reason == "blank").alias("blank"))


def parse_lines(lines: DataFrame, layout: str) -> DataFrame:
    """Accepted lines typed by ``layout``, keeping the identifying columns."""
    return type_fields(_judge_fixed(lines, LAYOUTS[layout]), layout)


def type_fields(judged: DataFrame, layout: str) -> DataFrame:
    """The accepted ones of :func:`judge_lines` typed by ``layout``, keeping the identifying columns."""
    accepted = judged.where(F.col("reason").isNull())
    return accepted.select(*_ids(judged), *typed_columns(F.col("fields"), LAYOUTS[layout]))


def _under(lines: DataFrame, prefix: str) -> DataFrame:
    return lines.where(F.col("path").startswith(prefix))


def read_matrix_lines(lines: DataFrame) -> DataFrame:
    """Matrix lines under ``matrix/`` as ``(line_id, matrix, i, j, v)``; ``matrix`` is m, n or v."""
    typed = parse_lines(_under(lines, "matrix/"), "matrix")
    which = F.regexp_extract(F.col("path"), r"^matrix/([^/]+)/", 1)
    return typed.select(*[c for c in ("line_id",) if c in typed.columns], which.alias("matrix"), "i", "j", "v")


def read_adjacency_lines(lines: DataFrame) -> DataFrame:
    """Graph lines under ``graph/`` as ``(line_id, vid, adj)``."""
    typed = parse_lines(_under(lines, "graph/"), "graph")
    return typed.select(*[c for c in ("line_id",) if c in typed.columns], "vid", "adj")


def read_employee_lines(lines: DataFrame) -> DataFrame:
    """Employee lines under ``emp/`` as ``(line_id, name, dno, address)``."""
    typed = parse_lines(_under(lines, "emp/"), "emp")
    return typed.select(*[c for c in ("line_id",) if c in typed.columns], "name", "dno", "address")


def read_department_lines(lines: DataFrame) -> DataFrame:
    """Department lines under ``dept/`` as ``(line_id, name, dno)``."""
    typed = parse_lines(_under(lines, "dept/"), "dept")
    return typed.select(*[c for c in ("line_id",) if c in typed.columns], "name", "dno")


def read_measurement_lines(lines: DataFrame) -> DataFrame:
    """Measurement lines under ``meas/`` as ``(line_id, key, value)``."""
    typed = parse_lines(_under(lines, "meas/"), "meas")
    return typed.select(*[c for c in ("line_id",) if c in typed.columns], "key", "value")

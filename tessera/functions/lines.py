"""Line rules for the comma-separated text layouts.

Every raw line goes through the same steps before it is typed:

1. remove one leading byte-order mark (U+FEFF) and one trailing carriage return;
2. split on commas and drop trailing empty fields (so ``7,8,,`` has two fields);
3. trim spaces around each remaining field.

Each layout then needs a number of leading fields of given kinds:

========  ==============================  ======================
layout    fields                          extra fields
========  ==============================  ======================
matrix    integer i, integer j, double v  ignored
graph     integer vid, integers...        every field counts
emp       name, integer dno, address      ignored
dept      name, integer dno               ignored
meas      integer key, double value       ignored
========  ==============================  ======================

An integer is an optional sign and decimal digits that fit in 64 bits; a
double is an optional sign, digits with an optional fraction and exponent,
or ``NaN`` / ``Infinity``.  A rejected line gets the first matching reason:
``blank`` (no field left), ``missing_field`` (fewer fields than needed) or
``bad_number``.

All of it is built from Spark column expressions, so it is evaluated in
generated code next to the text scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DOUBLE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?|NaN|Infinity)\z"

BLANK = "blank"
MISSING_FIELD = "missing_field"
BAD_NUMBER = "bad_number"
UNKNOWN_LAYOUT = "unknown_layout"


@dataclass(frozen=True)
class Layout:
    """A positional text layout: the kinds of its leading fields."""

    name: str
    kinds: tuple[str, ...]          # "int", "double" or "string", one per needed field
    names: tuple[str, ...]          # output column names, one per needed field
    variadic_ints: bool = False     # graph lines: every field is an integer


MATRIX = Layout("matrix", ("int", "int", "double"), ("i", "j", "v"))
GRAPH = Layout("graph", ("int",), ("vid",), variadic_ints=True)
EMPLOYEE = Layout("emp", ("string", "int", "string"), ("name", "dno", "address"))
DEPARTMENT = Layout("dept", ("string", "int"), ("name", "dno"))
MEASUREMENT = Layout("meas", ("int", "double"), ("key", "value"))

LAYOUTS = {layout.name: layout for layout in (MATRIX, GRAPH, EMPLOYEE, DEPARTMENT, MEASUREMENT)}


def clean_line(line: Column) -> Column:
    """Step 1: one leading U+FEFF and one trailing CR removed."""
    return F.regexp_replace(F.regexp_replace(line, "^﻿", ""), "\r\\z", "")


def line_fields(line: Column) -> Column:
    """Steps 1-3: the trimmed fields of a raw line, an empty array when none remain."""
    body = F.regexp_replace(clean_line(line), r",+\z", "")
    parts = F.split(body, ",", -1)
    return F.when(body == "", F.array().cast("array<string>")).otherwise(
        F.transform(parts, lambda f: F.trim(f)))


def _to_long(field: Column) -> Column:
    return field.try_cast("bigint")


def to_integer(field: Column) -> Column:
    """Integer text to BIGINT; null when it is not a valid 64-bit integer."""
    return F.when(field.rlike(INTEGER_PATTERN), _to_long(field))


def to_double(field: Column) -> Column:
    """Double text to DOUBLE; null when it does not follow the double syntax."""
    unsigned = F.regexp_replace(field, r"^\+", "")
    return F.when(field.rlike(DOUBLE_PATTERN),
                  F.when(unsigned.endswith("NaN"), F.lit(float("nan")))
                  .otherwise(unsigned.try_cast("double")))


def _typed(field: Column, kind: str) -> Column:
    if kind == "int":
        return to_integer(field)
    if kind == "double":
        return to_double(field)
    return field


def reject_reason(fields: Column, layout: Layout) -> Column:
    """Reason a line with these fields is rejected by ``layout``; null if accepted."""
    n = F.size(fields)
    checks = [
        _typed(fields[k], kind).isNull()
        for k, kind in enumerate(layout.kinds) if kind != "string"
    ]
    if layout.variadic_ints:
        checks = [F.exists(fields, lambda f: to_integer(f).isNull())]
    bad = checks[0]
    for c in checks[1:]:
        bad = bad | c
    return (F.when(n == 0, F.lit(BLANK))
            .when(n < len(layout.kinds), F.lit(MISSING_FIELD))
            .when(bad, F.lit(BAD_NUMBER)))


def typed_columns(fields: Column, layout: Layout) -> list[Column]:
    """The typed leading fields of an accepted line, named by the layout."""
    cols = [_typed(fields[k], kind).alias(name)
            for k, (kind, name) in enumerate(zip(layout.kinds, layout.names))]
    if layout.variadic_ints:
        cols.append(F.transform(F.slice(fields, 2, F.size(fields)), to_integer).alias("adj"))
    return cols


def layout_of_path(path: Column) -> Column:
    """The layout name of a landing file from its path prefix; null when unknown."""
    return (F.when(path.startswith("matrix/"), F.lit("matrix"))
            .when(path.startswith("graph/"), F.lit("graph"))
            .when(path.startswith("emp/"), F.lit("emp"))
            .when(path.startswith("dept/"), F.lit("dept"))
            .when(path.startswith("meas/"), F.lit("meas")))

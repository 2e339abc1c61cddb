"""Number text: doubles written the way the text outputs expect.

The layout is the classic Java one: the shortest decimal that reads back as
the same double, with at least one fractional digit, switching to
``d.dddE<exp>`` when ``|v| >= 1e7`` or ``0 < |v| < 1e-3``; ``NaN``,
``Infinity`` and ``-Infinity`` for the special values.

Spark's ``cast(v AS STRING)`` already produces this layout, but the JDK 17
digit generator occasionally emits a spurious trailing zero (``0.0020``) or
more digits than needed (``1.9999999999999998E23`` for ``2e23``).  The
expression below keeps the cast when it is provably shortest and otherwise
searches the shortest round-tripping precision with ``format_string``.  It
stays inside the JVM (no Python UDF), so it is code-generated with the rest
of the projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest number of significant digits a double ever needs to round-trip.
_MAX_DIGITS = 17


def _strip_fraction_zeros(s: Column) -> Column:
    """``0.0020`` -> ``0.002``, ``2.50E-3`` -> ``2.5E-3``, ``1.00E7`` -> ``1.0E7``."""
    s = F.regexp_replace(s, r"(\.[0-9]*[1-9])0+(?=E|$)", "$1")
    return F.regexp_replace(s, r"\.0+(?=E|$)", ".0")


def _significant_digits(s: Column) -> Column:
    mantissa = F.regexp_extract(s, r"^-?([0-9.]+)", 1)
    digits = F.regexp_replace(F.regexp_replace(mantissa, r"\.", ""), r"^0+", "")
    return F.length(F.regexp_replace(digits, r"0+$", ""))


def _shortest_scientific(v: Column) -> Column:
    """First ``%.{p}e`` rendering of ``v`` (p = 0..16) that parses back to ``v``."""
    candidates = F.array(*[F.format_string(f"%.{p}e", v) for p in range(_MAX_DIGITS)])
    return F.element_at(F.filter(candidates, lambda t: t.cast("double") == v), 1)


def _java_layout(sci: Column) -> Column:
    """Render ``[-]d.ddde[+-]xx`` in the Java layout described in the module doc."""
    sign = F.when(sci.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    lead = F.regexp_extract(sci, r"^-?([0-9])", 1)
    frac = F.regexp_extract(sci, r"^-?[0-9]\.?([0-9]*)e", 1)
    exp = F.regexp_extract(sci, r"e([+-][0-9]+)$", 1).cast("int")
    digits = F.regexp_replace(F.concat(lead, frac), r"(?<=.)0+$", "")
    rest = F.substring(digits, 2, _MAX_DIGITS + 1)
    scientific = F.concat(sign, lead, F.lit("."),
                          F.when(rest == "", F.lit("0")).otherwise(rest),
                          F.lit("E"), exp.cast("string"))
    width = F.greatest(F.length(digits), exp + 1)
    padded = F.rpad(digits, width, F.lit("0"))
    whole = padded.substr(F.lit(1), exp + 1)
    tail = padded.substr(exp + 2, F.lit(_MAX_DIGITS + 400))
    plain_pos = F.concat(sign, whole, F.lit("."), F.when(tail == "", F.lit("0")).otherwise(tail))
    plain_neg = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    plain = F.when(exp >= 0, plain_pos).otherwise(plain_neg)
    return F.when((exp >= 7) | (exp < -3), scientific).otherwise(plain)


def number_text(v: Column) -> Column:
    """Shortest round-tripping Java-layout text of a DOUBLE column (null stays null)."""
    cast = _strip_fraction_zeros(v.cast("string"))
    special = F.isnan(v) | (v == F.lit(float("inf"))) | (v == F.lit(float("-inf"))) | (v == 0)
    short_enough = _significant_digits(cast) < 16
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(special | short_enough, cast)
            .otherwise(_java_layout(_shortest_scientific(v))))

"""Which rows a text classifier may learn from, and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.ranking import drawn_rows


def held_out(id_: Column) -> Column:
    """True for the quarter of all ids that no classifier learns from."""
    return F.coalesce(F.crc32(id_.cast("string")) % 4 == 2, F.lit(False))


def sample_per_class(rows: DataFrame, label: str, limit: int, id_col: str = "doc_id") -> DataFrame:
    """``(id_col, label)`` of at most ``limit`` rows of each class, picked by a hash of the id."""
    known = rows.where(F.col(label).isNotNull() & F.col(id_col).isNotNull()).select(id_col, label)
    return drawn_rows(known, label, limit, id_col)

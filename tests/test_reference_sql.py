"""Every table query against its reference SQL, run in DuckDB on the same tables.

Runs on the smallest scale and on the ``odd`` tables (nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

import os

import pytest

from tessera.plans import sql, tables

from .compare import duck, same_bag, spark_rows

NAMES = sorted(n for n in sql.BY_QUERY if hasattr(tables, n))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, data_root, folder, name):
    root = os.path.join(data_root, folder)
    got = spark_rows(getattr(tables, name)(spark, root))
    want = duck(root, sql.BY_QUERY[name])
    msg = same_bag(got, want)
    assert msg is None, msg

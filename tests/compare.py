"""Order-free comparison of two result sets, tolerant to float rounding."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = ["lhs_entries", "rhs_entries", "vector_entries", "adjacency", "employees",
          "departments", "measurements", "landing_lines"]


def duck(root: str, query: str) -> pd.DataFrame:
    """Run ``query`` in DuckDB with the Parquet tables of ``root`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(query)
    cols = [d[0] for d in cur.description]
    return pd.DataFrame.from_records(cur.fetchall(), columns=cols)


def spark_rows(df) -> pd.DataFrame:
    return pd.DataFrame.from_records([tuple(r) for r in df.collect()], columns=df.columns)


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("val", v)
    if isinstance(v, int) or (hasattr(v, "dtype") and getattr(v.dtype, "kind", "") in "iu"):
        return ("num", float(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("inf", v > 0)
        return ("num", v)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        v = pd.Timestamp(v)
        return ("ts", v.tz_convert(None) if v.tzinfo else v)
    try:
        if pd.isna(v):
            return ("null",)
    except (TypeError, ValueError):
        pass
    return ("val", v)


def _key(row):
    return repr(tuple(("num", round(x[1], 6)) if x[0] == "num" else x for x in row))


def same_bag(a: pd.DataFrame, b: pd.DataFrame, rel: float = 1e-9) -> str | None:
    """None when both frames hold the same rows (floats within ``rel``), else a message."""
    if list(a.columns) != list(b.columns):
        return f"columns differ: {list(a.columns)} vs {list(b.columns)}"
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    ra = sorted((tuple(_norm(v) for v in r) for r in a.itertuples(index=False)), key=_key)
    rb = sorted((tuple(_norm(v) for v in r) for r in b.itertuples(index=False)), key=_key)
    for x, y in zip(ra, rb):
        for u, w in zip(x, y):
            if u[0] == "num" and w[0] == "num":
                if not math.isclose(u[1], w[1], rel_tol=rel, abs_tol=1e-9):
                    return f"value differs: {x} vs {y}"
            elif u[0] == "ts" and w[0] == "ts":
                if pd.Timestamp(u[1]) != pd.Timestamp(w[1]):
                    return f"value differs: {x} vs {y}"
            elif u != w:
                return f"value differs: {x} vs {y}"
    return None

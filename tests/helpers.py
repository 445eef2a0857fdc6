"""Comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import re

import duckdb
import pandas as pd

from strata.plans import reference_sql


def duckdb_views(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for name in os.listdir(root):
        if name.endswith(".parquet"):
            con.sql(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{Path(root) / name}'")
    return con


_NUMBER = re.compile(r"^-?\d+(\.\d+)?([eE][-+]?\d+)?$")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (decimal.Decimal, float)):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, str) and _NUMBER.match(v):
        # Numbers shown as text (profile minima and maxima) compare by value:
        # engines print doubles differently (1.0E10 vs 10000000000.0).
        return float(v)
    return v


def _sort_key(row):
    return tuple((x is None, f"{x:.12g}" if isinstance(x, float) else str(x)) for x in row)


def rows_of(records, columns) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(out, key=_sort_key)


def same_rows(got: list[tuple], want: list[tuple], rel_tol: float = 1e-6) -> bool:
    """Equal row lists, floats compared with a relative tolerance (summation order differs between engines)."""
    if len(got) != len(want):
        return False
    for a, b in zip(got, want):
        if len(a) != len(b):
            return False
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-9):
                    return False
            elif x != y:
                return False
    return True


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return rows_of([r.asDict() for r in df.select(*columns).collect()], columns)


def reference_rows(con, name: str, columns):
    rel = con.sql(reference_sql.load(name))
    names = rel.columns
    recs = [dict(zip(names, r)) for r in rel.fetchall()]
    return rows_of(recs, columns)

"""Helpers to compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import decimal
import math
import os
from collections import Counter

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-9)
    return a == b


def _sort_key(row):
    return tuple((x is None, type(x).__name__, round(x, 3) if isinstance(x, float) else x) for x in row)


def same_rows(got: list, expected: list) -> tuple[bool, str]:
    """Multiset equality of rows; floats compared with a small relative tolerance."""
    g = [tuple(_norm(x) for x in r) for r in got]
    e = [tuple(_norm(x) for x in r) for r in expected]
    if Counter(g) == Counter(e):
        return True, ""
    if len(g) != len(e):
        return False, f"{len(g)} rows from Spark, {len(e)} expected; e.g. {list((Counter(g) - Counter(e)))[:3]}"
    gs, es = sorted(g, key=_sort_key), sorted(e, key=_sort_key)
    for a, b in zip(gs, es):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return False, f"first difference: {a} vs {b}"
    return True, ""

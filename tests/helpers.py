"""Comparison helpers for tests."""

from __future__ import annotations

import math
import os

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every Parquet table of the folder as a view."""
    con = duckdb.connect()
    for name in sorted(os.listdir(tables_dir)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{name}')")
    return con


def norm(v, digits: int = 6):
    """Values made comparable across engines: floats rounded, sequences as tuples."""
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) < 1e6 else float(f"{v:.{digits + 3}g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return norm(v.item(), digits)
    return v


def rows_of(rows, digits: int = 6) -> list:
    """Order-insensitive, rounded form of result rows."""
    return sorted((tuple(norm(x, digits) for x in r) for r in rows), key=repr)

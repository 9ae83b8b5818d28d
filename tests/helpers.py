"""Comparison helpers for tests: DuckDB over the input tables, and bag/ordered
comparison of result rows with tolerance for doubles."""

from __future__ import annotations

import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["mock_data", "landing_files", "source_columns"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{tables_dir}/{t}.parquet"
        if os.path.exists(path):
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{files}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    rows = rel.fetchall()
    con.close()
    return cols, rows


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    return v


def normalise(rows, digits: int = 9) -> list[tuple]:
    out = []
    for r in rows:
        vals = r.asDict().values() if hasattr(r, "asDict") else r
        out.append(tuple(_norm(v, digits) for v in vals))
    return out


def assert_same_bag(actual, expected, digits: int = 9) -> None:
    a = Counter(normalise(actual, digits))
    e = Counter(normalise(expected, digits))
    missing = e - a
    extra = a - e
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected rows, e.g. {list(extra)[:3]}"
    )


def assert_same_rows_in_order(actual, expected, digits: int = 9) -> None:
    a = normalise(actual, digits)
    e = normalise(expected, digits)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert x == y, f"row {i}: {x} != {y}"

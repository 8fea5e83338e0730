"""Comparison of Spark results with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = ("products", "inventory", "supplier_orders", "transportation", "hubs")


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()[:10]
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple(
        (0, "") if x is None else (1, round(x, 6)) if isinstance(x, float) else (2, str(x)) for x in row
    )


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    return a == b


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(columns, got, expected, label=""):
    """Same columns, and the same rows as multisets (floats to 1e-6 relative)."""
    exp_cols, exp_rows = expected
    assert list(columns) == list(exp_cols), f"{label}: columns {columns} != {exp_cols}"
    assert len(got) == len(exp_rows), f"{label}: {len(got)} rows, expected {len(exp_rows)}"
    for a, b in zip(sorted(got, key=_key), sorted(exp_rows, key=_key)):
        assert all(_close(x, y) for x, y in zip(a, b)), f"{label}: {a} != {b}"


def run_sql(con, sql):
    rel = con.execute(sql)
    cols = [c[0] for c in rel.description]
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]

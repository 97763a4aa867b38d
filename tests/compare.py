"""Compare a Spark DataFrame with SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

LANDED_TABLES = ["match_frames", "match_sheets", "match_events", "step_log"]


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in LANDED_TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same_rows(df, tables_dir: str, sql: str):
    """Equal column names and equal multisets of rows (floats to 9 digits)."""
    cols, expected = duckdb_rows(tables_dir, sql)
    assert list(df.columns) == list(cols), (df.columns, cols)
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
    want = sorted((tuple(_norm(x) for x in r) for r in expected), key=_key)
    assert len(got) == len(want), (len(got), len(want))
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, mismatches[:3]

"""Compare a Spark result with rows computed by DuckDB from the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["behavior_log", "watch_log", "video_catalog", "viewer_accounts", "event_messages"]


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sortable(v):
    if isinstance(v, float):
        return f"{v:.6g}"
    if isinstance(v, tuple):
        return tuple(_sortable(x) for x in v)
    return repr(v)


def _key(row):
    return tuple((0, "") if v is None else (1, _sortable(v)) for v in row)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, folder: str, sql: str):
    cols, got = spark_rows(df)
    ocols, want = duckdb_rows(folder, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in ocols], (cols, ocols)
    g, w = normalized(got), normalized(want)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        assert _close(a, b), f"first difference:\n spark  {a}\n duckdb {b}"


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-7, abs_tol=1e-9)
    return a == b

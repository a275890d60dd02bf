"""Row-multiset comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np

TABLES = ["papers", "paper_vectors", "search_requests", "country_days", "policy_levels"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (np.floating,)):
        return round(float(v), digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(type(x).__name__), x) for x in row)


def rows_of_spark(df, digits: int = 6):
    cols = df.columns
    return cols, sorted((tuple(_norm(r[c], digits) for c in cols) for r in df.collect()), key=_key)


def rows_of_duck(con, sql: str, cols, digits: int = 6):
    rel = con.sql(sql)
    names = rel.columns
    got = rel.fetchall()
    idx = [names.index(c) for c in cols]
    return sorted((tuple(_norm(r[i], digits) for i in idx) for r in got), key=_key)


def assert_same(df, con, sql: str, digits: int = 6):
    cols, left = rows_of_spark(df, digits)
    right = rows_of_duck(con, sql, cols, digits)
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    for a, b in zip(left, right):
        assert a == b, f"first difference:\n spark {a}\n duck  {b}"

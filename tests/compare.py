"""Comparing a Spark result with DuckDB SQL over the same tables, as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("vacc_raw", "feed_lines", "file_log", "supplier_orgs", "dose_intervals")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(v)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NaT:
        return None
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql: str, date_cols: set[str] | None = None) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    cols = rel.columns
    out = Counter()
    for r in rel.fetchall():
        out[tuple(_norm(x) for x in r)] += 1
    return cols, out


def _sort_key(row):
    return tuple(
        (0, "") if x is None else (1, f"{x:.4g}") if isinstance(x, float) else (1, str(x)) for x in row
    )


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, int):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def same_rows(got: Counter, expected: Counter) -> bool:
    """Multiset equality, with floats equal within a relative 1e-9."""
    if got == expected:
        return True
    g = sorted(got.elements(), key=_sort_key)
    e = sorted(expected.elements(), key=_sort_key)
    return len(g) == len(e) and all(
        len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y)) for x, y in zip(g, e)
    )


def assert_same(df, con, sql: str) -> int:
    """Assert Spark and DuckDB give the same multiset of rows and column names."""
    cols, expected = rows_of_duck(con, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = rows_of_spark(df)
    if not same_rows(got, expected):
        missing = list((expected - got).items())[:5]
        extra = list((got - expected).items())[:5]
        raise AssertionError(f"rows differ; missing {missing}; unexpected {extra}")
    return sum(expected.values())

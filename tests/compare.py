"""Run a reference SQL in DuckDB over the raw tables and compare with a job."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

RAW_TABLES = ["studios", "titles", "movies", "series", "episodes", "subscribers", "profiles",
              "progress", "plays", "payments", "change_requests"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v else str(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def compare(df, sql: str, base_dir: str, ordered: bool = False):
    """Return (ok, message).  Columns are matched by position."""
    con = duck(base_dir)
    expected = con.execute(sql).fetchall()
    got = spark_rows(df)
    if ordered:
        e = [tuple(_norm(v) for v in r) for r in expected]
        g = [tuple(_norm(v) for v in r) for r in got]
        if e == g:
            return True, f"{len(g)} rows, same order"
        for i, (a, b) in enumerate(zip(e, g)):
            if a != b:
                return False, f"row {i} differs: expected {a} got {b} ({len(e)} vs {len(g)})"
        return False, f"lengths differ: expected {len(e)} got {len(g)}"
    ce, cg = normalize_rows(expected), normalize_rows(got)
    if ce == cg:
        return True, f"{sum(cg.values())} rows match"
    missing = list((ce - cg).elements())[:5]
    extra = list((cg - ce).elements())[:5]
    return False, (f"expected {sum(ce.values())} rows, got {sum(cg.values())}; "
                   f"missing {missing}; extra {extra}")

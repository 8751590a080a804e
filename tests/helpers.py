"""Comparison helpers for tests: Spark results against DuckDB or Python expectations."""

from __future__ import annotations

import math

import duckdb


def duck(data_dir: str, sql: str):
    """Run ``sql`` with every table under ``data_dir`` registered as a view; rows as dicts."""
    import glob
    import os

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def _norm(v):
    if v is None:
        return ("",)
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return ("t", v.replace(tzinfo=None))
    return ("v", v)


def same_value(a, b, rel=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(same_value(x, y, rel) for x, y in zip(a, b))
    if hasattr(a, "tzinfo") and hasattr(b, "tzinfo"):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(spark_rows, duck_rows, key, rel=1e-9):
    """Same row count, and equal values row by row after sorting on ``key``."""
    got = sorted((r.asDict(recursive=True) for r in spark_rows), key=lambda d: tuple(_norm(d[k]) for k in key))
    want = sorted(duck_rows, key=lambda d: tuple(_norm(d[k]) for k in key))
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        for col, val in w.items():
            assert same_value(g[col], val, rel), f"{col}: {g[col]!r} != {val!r} in {g}"

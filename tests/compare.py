"""Order-insensitive comparison of query results with DuckDB reference SQL."""

from __future__ import annotations

import math
import os


def duck(base: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(base):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{base}/{name}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _coarse(v):
    if isinstance(v, float):
        return 0.0 if abs(v) < 1e-6 else float(f"{v:.6g}")
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sorted(rows):
    return sorted(rows, key=lambda r: repr(_coarse(r)))


def rows_of(df):
    return _sorted(tuple(_norm(x) for x in r) for r in df.collect())


def sql_rows(base: str, sql: str):
    con = duck(base)
    return _sorted(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def same_rows(got, want) -> bool:
    return len(got) == len(want) and all(_close(a, b) for a, b in zip(got, want))


def assert_same(df, base: str, sql: str):
    got, want = rows_of(df), sql_rows(base, sql)
    assert len(got) == len(want), (len(got), len(want))
    bad = [(a, b) for a, b in zip(got, want) if not _close(a, b)]
    assert not bad, bad[:3]

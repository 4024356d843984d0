"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "source_status",
    "target_dependencies",
    "target_config",
    "target_status",
    "load_requests",
    "raw_rows",
    "run_events",
]


def duck(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{tables_dir}/{t}.parquet"
        if os.path.isdir(path):
            path = f"{path}/*.parquet"
        elif not os.path.exists(path):
            continue  # a query that needs it fails by name
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    collected = df.collect()
    rows = []
    for r in collected:
        rows.append(tuple(_norm(r[c]) for c in cols))
    return cols, rows


def assert_same(df, tables_dir: str, sql: str, float_tol: float = 1e-6) -> int:
    """Spark DataFrame and DuckDB query hold the same multiset of rows."""
    cols, got = spark_rows(df)
    ref_cols, want = duck(tables_dir, sql)
    assert ref_cols == cols, (ref_cols, cols)
    got_sorted = sorted(got, key=_key)
    want_sorted = sorted(want, key=_key)
    assert len(got_sorted) == len(want_sorted), (len(got_sorted), len(want_sorted))
    for g, w in zip(got_sorted, want_sorted):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= float_tol * max(1.0, abs(b)), (g, w)
            else:
                assert a == b, (g, w)
    return len(got_sorted)

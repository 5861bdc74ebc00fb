"""Compare a Spark result with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["hospital", "patient", "apache_aps_var", "diagnosis", "lab", "medication", "past_history"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(df, columns=None, digits=6):
    columns = columns or df.columns
    return sorted((tuple(_norm(r[c], digits) for c in columns) for r in df.select(*columns).collect()),
                  key=repr)


def sql_rows(source_dir, sql, columns, digits=6):
    con = duck(source_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i], digits) for i in idx) for r in res.fetchall()), key=repr)


def close(a, b, rel=1e-6, abs_tol=1e-9):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_matches_sql(df, source_dir, sql, columns=None, digits=4):
    """Row sets equal; floats compared with a relative tolerance of 1e-6.

    Rows are sorted on values rounded to ``digits`` places before pairing.
    """
    columns = columns or df.columns
    got = rows_of(df, columns, 12)
    want = sql_rows(source_dir, sql, columns, 12)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    key = lambda r: repr(_norm(r, digits))
    for a, b in zip(sorted(got, key=key), sorted(want, key=key)):
        assert close(a, b), f"{a} != {b}"

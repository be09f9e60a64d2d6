"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("account_snapshot", "movements", "case_outcomes", "risk_scores")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        v = tuple(v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bool):
        return int(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df, columns):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def _close(a, e, rel: float) -> bool:
    if isinstance(a, float) and isinstance(e, (float, int)) and not isinstance(e, bool):
        return math.isclose(a, float(e), rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(e, tuple) and len(a) == len(e):
        return all(_close(x, y, rel) for x, y in zip(a, e))
    return a == e


def assert_matches_sql(df, sql: str, tables_dir: str, digits: int = 6, columns=None,
                       rel: float = 1e-9):
    """Spark rows equal DuckDB rows as multisets; doubles agree to ``rel`` (rows are
    paired after sorting on values rounded to ``digits`` significant digits)."""
    con = duck(tables_dir)
    rel_ = con.sql(sql)
    columns = list(columns or rel_.columns)
    quoted = ", ".join(f'"{c}"' for c in columns)
    expected = [tuple(_norm(v, 17) for v in r) for r in con.sql(f"SELECT {quoted} FROM ({sql})").fetchall()]
    actual = [tuple(_norm(v, 17) for v in r) for r in rows_of_spark(df, columns)]
    sort_key = lambda row: _key(tuple(_norm(v, digits) for v in row))
    expected.sort(key=sort_key)
    actual.sort(key=sort_key)
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    for a, e in zip(actual, expected):
        assert _close(a, e, rel), f"\nspark:  {a}\nduckdb: {e}"

"""Comparing a Spark result with the rows of a reference SQL query."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("train_posts", "predict_posts", "post_lines", "submission_lines")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return ("f", round(value, 6) if math.isfinite(value) else str(value))
    if isinstance(value, (list, tuple)):
        return ("l", tuple(_norm(v) for v in value))
    if isinstance(value, dict):
        return ("d", tuple(sorted((k, _norm(v)) for k, v in value.items())))
    if value is None:
        return ("n",)
    if isinstance(value, (dt.datetime, dt.date)):
        return ("t", value.isoformat())
    if hasattr(value, "asDict"):
        return _norm(tuple(value))
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, int):
        return ("f", float(value))
    return ("s", str(value))


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    if hasattr(a, "asDict"):
        a = tuple(a)
    if hasattr(b, "asDict"):
        b = tuple(b)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], rel) for k in a)
    return a == b


def assert_same_rows(df, con, sql: str, rel: float = 1e-9) -> None:
    """Same columns and the same multiset of rows (doubles to ``rel``)."""
    expected_rel = con.sql(sql)
    expected_cols = [c for c in expected_rel.columns]
    assert df.columns == expected_cols, (df.columns, expected_cols)
    got = sorted((tuple(r) for r in df.collect()), key=lambda r: _norm(r))
    want = sorted((tuple(r) for r in expected_rel.fetchall()), key=lambda r: _norm(r))
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert _close(g, w, rel), (g, w)

"""Comparing a Spark result with the DuckDB statement that states it."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb

TABLES = ("visit_log", "visit_lines", "gate_scans", "releases", "posts")


# DuckDB result types and the Spark types they stand for.
SPARK_TYPE = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "VARCHAR": "string",
    "DOUBLE": "double",
    "TIMESTAMP": "timestamp_ntz",
    "DATE": "date",
    "BOOLEAN": "boolean",
}


def _connect(root: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    rel = _connect(root).sql(sql)
    return list(rel.columns), rel.fetchall()


def duckdb_types(sql: str, root: str) -> list[str]:
    rel = _connect(root).sql(sql)
    return [SPARK_TYPE.get(str(t), str(t)) for t in rel.types]


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 6))
    if isinstance(v, bool):
        return (3, int(v))
    if isinstance(v, int):
        return (2, float(v))
    if isinstance(v, datetime):
        return (4, v.replace(tzinfo=None).isoformat())
    if isinstance(v, date):
        return (4, v.isoformat())
    return (5, str(v))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if isinstance(a, float) or isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        return a == b
    if isinstance(a, datetime) and isinstance(b, datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(df, sql: str, root: str, ordered: bool = False) -> None:
    """The Spark DataFrame and the statement give the same columns and rows (as multisets)."""
    cols, expected = duckdb_rows(sql, root)
    got_rows = [tuple(r) for r in df.collect()]
    assert list(df.columns) == cols, (df.columns, cols)
    assert [t for _, t in df.dtypes] == duckdb_types(sql, root), (df.dtypes, duckdb_types(sql, root))
    assert len(got_rows) == len(expected), (len(got_rows), len(expected))
    if not ordered:
        got_rows = sorted(got_rows, key=lambda r: [_norm(v) for v in r])
        expected = sorted(expected, key=lambda r: [_norm(v) for v in r])
    for g, e in zip(got_rows, expected):
        assert all(_close(a, b) for a, b in zip(g, e)), (g, e)

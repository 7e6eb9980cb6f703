"""Row-set comparison of a Spark report with its DuckDB reference SQL. Money and counts must
agree exactly, and in type; only floating-point figures may differ by rounding."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from coopaudit.sources.schemas import TABLE_SCHEMAS


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every stored table of ``root`` registered as a view."""
    con = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = f"{root}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normal(value):
    if isinstance(value, decimal.Decimal):
        return ("d", value)
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, int):
        return ("i", value)
    if isinstance(value, float):
        return ("f", value)
    if isinstance(value, (list, tuple)):
        return ("l", tuple(_normal(v) for v in value))
    if isinstance(value, dt.datetime):
        return ("t", value.replace(tzinfo=None))
    if value is None:
        return ("0", None)
    return ("s", value) if isinstance(value, str) else (type(value).__name__, value)


def _sort_key(row):
    return tuple((tag, "" if v is None else repr(v)) for tag, v in row)


def _close(a, b) -> bool:
    if a == b:
        return True
    if a[0] == b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    if a[0] == "l" and b[0] == "l" and len(a[1]) == len(b[1]):
        return all(_close(x, y) for x, y in zip(a[1], b[1]))
    return False


def rows_differ(spark_rows, sql_rows, columns: list[str], limit: int = 5) -> list[str]:
    """Describe differences between two row multisets (empty when they agree)."""
    left = sorted((tuple(_normal(v) for v in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(_normal(v) for v in r) for r in sql_rows), key=_sort_key)
    problems = []
    if len(left) != len(right):
        problems.append(f"row counts differ: spark {len(left)} vs sql {len(right)}")
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"first differing row:\n  spark {dict(zip(columns, a))}\n  sql   {dict(zip(columns, b))}")
            break
    return problems[:limit]

"""Compare a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("invoice_lines", "invoice_feed", "raw_invoice_text", "service_requests")


def duck_connect(data_dir: str, tables=TABLES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, places) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, round(x, 6) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def compare_rows(spark_rows, duck_rows, columns=None, rel: float = 1e-9, ordered: bool = False):
    """Return None when equal, else a message describing the first difference."""
    left = [tuple(_norm(v, 9) for v in r) for r in spark_rows]
    right = [tuple(_norm(v, 9) for v in r) for r in duck_rows]
    if len(left) != len(right):
        return f"row count {len(left)} != {len(right)}"
    if not ordered:
        left, right = sorted(left, key=_key), sorted(right, key=_key)
    for a, b in zip(left, right):
        if not _close(a, b, rel):
            return f"row differs:\n spark {a}\n duck  {b}"
    return None

"""Compare a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["ipps_charges", "hospital_general_info", "hospital_info_landings", "readmissions"]


def duck(raw_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{raw_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 4) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def compare(spark_rows, duck_rows, columns: list[str], ordered: bool = False) -> list[str]:
    """Differences between two results (empty when they agree)."""
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck_rows]
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    if not ordered:
        a.sort(key=_key)
        b.sort(key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        for c, u, v in zip(columns, x, y):
            if not _close(u, v):
                problems.append(f"row {i} column {c}: {u!r} != {v!r}")
                break
        if len(problems) > 10:
            break
    return problems

"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import math
from datetime import datetime

import duckdb

TABLES = ("engine_cycles", "labelled_cycles", "scoring_uploads", "whatif_readings", "snapshot_requests", "raw_cycles")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the tables of ``folder`` registered as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, 0.0, "") if v is None else (1, float(v), "") if isinstance(v, (int, float))
                 else (2, 0.0, repr(v)) for v in row)


def _close(a, b, rel: float, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, tuple) or isinstance(b, tuple):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=tol)
    if isinstance(a, datetime) and isinstance(b, datetime):
        return a == b
    return a == b


def mismatches(spark_rows, duck_rows, ordered_by: int = 0, rel: float = 1e-9, tol: float = 1e-9):
    """Differences between two row lists, as a list of messages (empty when they match).

    Rows are compared as multisets; with ``ordered_by = k`` the first ``k``
    columns must also appear in the same order on both sides.
    """
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck_rows]
    if len(a) != len(b):
        return [f"row count {len(a)} != {len(b)}"]
    if ordered_by and [r[:ordered_by] for r in a] != [r[:ordered_by] for r in b]:
        return ["rows are not in the same order"]
    a, b = sorted(a, key=_key), sorted(b, key=_key)
    out = []
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y) or not all(_close(p, q, rel, tol) for p, q in zip(x, y)):
            out.append(f"row {i}: {x} != {y}")
            if len(out) >= 3:
                break
    return out

"""Run SQL statements in DuckDB over the same parquet tables and compare rows."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duckdb_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def spark_rows(df) -> list[tuple]:
    return [_norm(tuple(r)) for r in df.collect()]


def same_multiset(a: list[tuple], b: list[tuple]) -> bool:
    return Counter(_norm(tuple(x)) for x in a) == Counter(_norm(tuple(x)) for x in b)


def diff(a: list[tuple], b: list[tuple], n: int = 5) -> str:
    ca = Counter(_norm(tuple(x)) for x in a)
    cb = Counter(_norm(tuple(x)) for x in b)
    only_a = list((ca - cb).items())[:n]
    only_b = list((cb - ca).items())[:n]
    return f"rows {sum(ca.values())} vs {sum(cb.values())}; only left {only_a}; only right {only_b}"

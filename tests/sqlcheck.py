"""Compare a Spark result with a SQL statement run on DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["workers", "attendance_logs", "scan_requests", "manual_punches", "worker_commands",
          "dismissals", "raw_reads"]


def duck(tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df):
    out = []
    for r in df.collect():
        out.append(tuple(_norm(x.asDict(recursive=True) if hasattr(x, "asDict") else
                               [y.asDict(recursive=True) if hasattr(y, "asDict") else y for y in x]
                               if isinstance(x, list) else x) for x in r))
    return out


def rows_of_sql(con, sql: str):
    rel = con.sql(sql)
    return [tuple(_norm(x) for x in r) for r in rel.fetchall()], rel.columns


def same_rows(a, b) -> bool:
    key = lambda r: repr(r)
    return sorted(a, key=key) == sorted(b, key=key)

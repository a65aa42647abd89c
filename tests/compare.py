"""Helpers to compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import json
import math
import os

import duckdb


def duckdb_result(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """(columns, rows) of a DuckDB statement with every table of the folder as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.10g}")
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, str) and v[:1] in "[{":
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    return v


def _sorted(rows):
    return sorted(rows, key=lambda r: json.dumps(r, default=str))


def normalized(rows) -> list[tuple]:
    return _sorted([tuple(_norm(x) for x in r) for r in rows])


def spark_rows(sdf, columns: list[str]) -> list[tuple]:
    rows = []
    for r in sdf.select(*columns).collect():
        rows.append(tuple(tuple(x) if hasattr(x, "asDict") else x for x in r))
    return normalized(rows)

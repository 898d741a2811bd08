"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "proxigrid" / "plans" / "sql"
TABLES = ("track_points", "landmark_points", "point_lines", "run_settings", "skewed_track_points")


class Result:
    def __init__(self, columns, rows):
        self.columns = list(columns)
        self.rows = rows


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def oracle(name: str, root: str) -> Result:
    cur = duck(root).execute((SQL_DIR / f"{name}.sql").read_text())
    return Result([d[0] for d in cur.description], cur.fetchall())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    return v


def _key(t):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in t)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same(spark_df, expected: Result, rel: float = 0.0) -> None:
    assert spark_df.columns == expected.columns, (spark_df.columns, expected.columns)
    a, b = normalized(spark_df.collect()), normalized(expected.rows)
    assert len(a) == len(b), (len(a), len(b), a[:5], b[:5])
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert u == v or abs(u - v) <= rel * max(abs(u), abs(v)), (x, y)
            else:
                assert u == v, (x, y)

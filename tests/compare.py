"""Comparing a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["hvfhv_trips", "weather_hourly", "holidays", "taxi_zones", "zone_shapes"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(records, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in records]
    return sorted(out, key=repr)


def spark_rows(df, digits: int = 9) -> tuple[list[str], list[tuple]]:
    return df.columns, rows_of([tuple(r) for r in df.collect()], digits)


def duck_rows(con, sql: str, digits: int = 9) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, rows_of(cur.fetchall(), digits)


def same_values(got: list[tuple], want: list[tuple]) -> bool:
    """Whether both hold equal rows, where a last digit of a float may fall on either side of its rounding."""
    rough = lambda row: repr(_norm(row, 6))

    def alike(a, b) -> bool:
        if isinstance(a, tuple) and isinstance(b, tuple):
            return len(a) == len(b) and all(map(alike, a, b))
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-9)
        return a == b

    return got == want or len(got) == len(want) and all(map(alike, sorted(got, key=rough), sorted(want, key=rough)))

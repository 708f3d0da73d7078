"""Shared test helpers: data folders, DuckDB views and result comparison."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def data_dir(scale: str) -> str:
    """Folder of one scale factor (``0.001``, ``0.01``, ``0.1``) or ``odd``."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale if scale == "odd" else f"sf{scale}")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every Parquet table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df) -> tuple[list[str], Counter]:
    """Column names and the multiset of normalised rows of a Spark DataFrame."""
    return list(df.columns), Counter(tuple(_norm(v) for v in r) for r in df.collect())


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    return list(rel.columns), Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())


def diff(expected: Counter, got: Counter, limit: int = 5) -> str:
    missing = list((expected - got).elements())[:limit]
    extra = list((got - expected).elements())[:limit]
    return f"missing {len(list((expected - got).elements()))}: {missing}\n" \
           f"extra {len(list((got - expected).elements()))}: {extra}"


def assert_same(df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    cols, got = rows_of(df)
    ecols, expected = sql_rows(con, sql)
    assert cols == ecols, f"columns {cols} != {ecols}"
    assert got == expected, diff(expected, got)


def geodesic_distance(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """Vincenty's inverse formula in plain Python, to check the Spark column version."""
    f, a, b = 1 / 298.257223563, 6378137.0, (1 - 1 / 298.257223563) * 6378137.0
    L = math.radians(lon2 - lon1)
    u1 = math.atan((1 - f) * math.tan(math.radians(lat1)))
    u2 = math.atan((1 - f) * math.tan(math.radians(lat2)))
    su1, cu1, su2, cu2 = math.sin(u1), math.cos(u1), math.sin(u2), math.cos(u2)
    lam = L
    for _ in range(200):
        sl, cl = math.sin(lam), math.cos(lam)
        ss = math.hypot(cu2 * sl, cu1 * su2 - su1 * cu2 * cl)
        if ss == 0:
            return 0.0
        cs = su1 * su2 + cu1 * cu2 * cl
        sg = math.atan2(ss, cs)
        sa = cu1 * cu2 * sl / ss
        c2a = 1 - sa * sa
        c2m = cs - 2 * su1 * su2 / c2a if c2a else 0.0
        c = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
        prev, lam = lam, L + (1 - c) * f * sa * (sg + c * ss * (c2m + c * cs * (-1 + 2 * c2m * c2m)))
        if abs(lam - prev) < 1e-12:
            break
    u_sq = c2a * (a * a - b * b) / (b * b)
    ac = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    bc = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    ds = bc * ss * (c2m + bc / 4 * (cs * (-1 + 2 * c2m * c2m)
                                    - bc / 6 * c2m * (-3 + 4 * ss * ss) * (-3 + 4 * c2m * c2m)))
    return b * ac * (sg - ds)

"""Helpers that compare a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = (
    "category", "app_user", "vendor", "product", "product_supplier", "stock",
    "purchase_order", "purchase_order_item", "sale_receipt", "activity_log",
    "access_log", "stock_change", "sale_line", "purchase_receipt",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of ``root`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = f"{root}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places)
    if isinstance(v, Decimal):
        return round(float(v), places) if v.as_tuple().exponent < -places else v.normalize() + 0
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 for x in row)


def rows_of(df) -> list[tuple]:
    return [tuple(canon(x) for x in r) for r in df.collect()]


def sql_rows(con, sql: str) -> list[tuple]:
    return [tuple(canon(x) for x in r) for r in con.execute(sql).fetchall()]


def normalise(rows: list[tuple]) -> list[tuple]:
    out = []
    for r in rows:
        out.append(tuple(float(x) if isinstance(x, Decimal) else x for x in r))
    return sorted(out, key=_sort_key)


def assert_same(df, con, sql: str, ordered: bool = False, tol: float = 1e-6) -> None:
    """Assert that a DataFrame holds exactly the rows the SQL returns."""
    got = rows_of(df)
    exp = sql_rows(con, sql)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    if ordered:
        g, e = [tuple(float(x) if isinstance(x, Decimal) else x for x in r) for r in got], \
               [tuple(float(x) if isinstance(x, Decimal) else x for x in r) for r in exp]
    else:
        g, e = normalise(got), normalise(exp)
    for a, b in zip(g, e):
        assert len(a) == len(b), (a, b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= tol * max(1.0, abs(y)), (a, b)
            else:
                assert x == y, (a, b)

"""Comparing a query's DataFrame with expected-result SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "product_sales", "products", "sellers", "shop_orders", "order_items", "customers",
    "order_lines", "nested_orders", "employees", "users", "transactions", "user_activity",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return value
    if isinstance(value, pd.Timestamp):
        if value is pd.NaT:
            return None
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value.asDict().values())
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item())
    return value


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        elif isinstance(v, tuple):
            out.append((2, str(v)))
        else:
            out.append((1, v))
    return out


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def same_value(a, b, rel=1e-9, abs_tol=1e-12) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_matches_sql(df, sql: str, folder: str, ordered: bool = False):
    con = duck(folder)
    names, expected = duck_rows(con, sql)
    assert df.columns == names, f"columns differ: {df.columns} vs {names}"
    got = spark_rows(df)
    assert len(got) == len(expected), f"row counts differ: {len(got)} vs {len(expected)}"
    if not ordered:
        got = sorted(got, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for i, (g, e) in enumerate(zip(got, expected)):
        assert all(same_value(a, b) for a, b in zip(g, e)), f"row {i} differs:\n spark  {g}\n duckdb {e}"

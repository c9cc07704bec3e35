"""Test helpers: run reference SQL in DuckDB over the same Parquet tables and compare."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("product_master", "trade_partners", "stores", "distribution_log", "scan_data", "purchase_orders",
          "shipments", "remittances", "deductions", "disputes", "chargebacks", "storefront_events", "documents",
          "promotions", "monthly_costs", "supplier_invoices", "production_lots")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "sf0.01") -> str:
    return os.path.join(data_root(), sf)


def duck(path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        f = os.path.join(path, f"{t}.parquet")
        if os.path.exists(f):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{f}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is None else "", x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def _sort_key(row):
    out = []
    for x in row:
        if x is None:
            out.append((0, ""))
        elif isinstance(x, (int, float)) and not isinstance(x, bool):
            out.append((1, f"{x:.6f}".rjust(40)))
        else:
            out.append((2, str(x)))
    return out


def assert_same(spark_rows, duck_rows, tol: float = 1e-6, label: str = ""):
    assert len(spark_rows) == len(duck_rows), f"{label}: {len(spark_rows)} spark rows vs {len(duck_rows)} reference rows"
    a = sorted(spark_rows, key=_sort_key)
    b = sorted(duck_rows, key=_sort_key)
    for i, (ra, rb) in enumerate(zip(a, b)):
        assert len(ra) == len(rb), f"{label}: width {len(ra)} vs {len(rb)}"
        for j, (x, y) in enumerate(zip(ra, rb)):
            assert _close(x, y, tol), f"{label}: row {i} col {j}: spark {ra} vs reference {rb}"

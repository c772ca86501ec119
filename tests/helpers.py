"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLE_NAMES = ("customers", "bookings", "support_logs", "customer_batch", "booking_batch", "churn_predictions")


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def close(a, b, rel: float = 1e-7, abs_tol: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(spark_df, sql: str, con, rel: float = 1e-7) -> None:
    """The Spark result equals the SQL result as a multiset of rows, doubles within tolerance."""
    got_cols = spark_df.columns
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = [tuple(r) for r in res.fetchall()]
    assert got_cols == want_cols, f"columns differ: {got_cols} vs {want_cols}"
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    got_s = sorted(got, key=lambda r: _sort_key(tuple(_norm(x) for x in r)))
    want_s = sorted(want, key=lambda r: _sort_key(tuple(_norm(x) for x in r)))
    for g, w in zip(got_s, want_s):
        assert all(close(a, b, rel) for a, b in zip(g, w)), f"row differs:\n spark {g}\n sql   {w}"

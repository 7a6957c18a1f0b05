"""Order-insensitive comparison of query results with reference results."""

from __future__ import annotations

import datetime
import decimal
from collections import Counter

import duckdb
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and v != v:
        return None
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        return (v.tz_convert("UTC") if v.tzinfo else v.tz_localize("UTC")).value // 1000
    if hasattr(v, "isoformat") and hasattr(v, "tzinfo") and hasattr(v, "hour"):
        ts = pd.Timestamp(v)
        return (ts.tz_convert("UTC") if ts.tzinfo else ts.tz_localize("UTC")).value // 1000
    if isinstance(v, bool):
        return v
    if isinstance(v, (list, tuple)) or (hasattr(v, "ndim") and getattr(v, "ndim", 0) > 0):
        return tuple(_norm(x) for x in list(v))
    if isinstance(v, (int, float, decimal.Decimal)) or type(v).__module__ == "numpy":
        if hasattr(v, "item"):
            v = v.item()
        if isinstance(v, bool):
            return v
        if isinstance(v, int):
            return v
        f = float(v)
        if f != f:
            return None
        if f.is_integer() and abs(f) < 2 ** 53:
            return int(f)
        return round(f, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, datetime.date):
        return pd.Timestamp(v).tz_localize("UTC").value // 1000
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows_of(pdf: pd.DataFrame) -> Counter:
    pdf = pdf.astype(object).where(pdf.notna(), None)
    return Counter(tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None))


def duck_rows(sql: str, tables: dict[str, str]) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name, path in tables.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = rows_of(actual), rows_of(expected)
    missing, extra = e - a, a - e
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}")
